"""A hidden Markov language model trained on the whole corpus, and exact scores under it.

Every word of the corpus has a count.  Frequent words are symbols of their own; all others share
classes by length and kind of letters, and within its class a word is as likely as its smoothed
count.  The latent states therefore see a vocabulary of bounded size, while every word keeps a
probability of its own.

Baum-Welch starts from a seeded guess.  In each pass tasks run the scaled forward and backward
recursions over whole texts, many of them side by side, and return expected counts; these are summed
by symbol with an ordinary aggregation, so what reaches Spark's driver is one row for each symbol, however
large the corpus.  The forward recursion then gives each text's exact log-likelihood.

A plain smoothed unigram score comes along as the base to compare with.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelforge.llm.frames import add_fields, fold, read_table, stored, text_bytes

STATES = 6
PASSES = 3
SYMBOLS = 30_000  # frequent words with a symbol of their own; all symbols fit into 16 bits
CLASSES = 64
END = b""  # the token after the last word; no word is empty
CHUNK = 256  # tokens of a text that the recursions take in one go


def word_class(word: bytes) -> int:
    """Class of a rare word: its length and whether it has digits, signs or letters beyond ASCII."""
    kind = 3 if not word.isascii() else 0 if word.isalpha() else 1 if any(48 <= c < 58 for c in word) else 2
    return kind * 16 + min(len(word), 16) - 1


def count_words(batches):
    """(word, n) with partial sums over the texts of a partition; memory stays bounded."""
    seen: Counter = Counter()

    def out():
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())],
                                         names=["word", "n"])
        seen.clear()

    for batch in batches:
        for start in range(0, batch.num_rows, 200):
            for text in batch.column(0)[start:start + 200]:
                seen.update((text.as_py() or b"").lower().split())
                seen[END] += 1
            if len(seen) > 400_000:
                yield from out()
    if seen:
        yield from out()


class Model:
    """Start, transition and emission probabilities; `emit` has a row for each symbol."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
        self.start, self.move, self.emit = start, move, emit

    @staticmethod
    def guess(counts: np.ndarray, seed: int = 4) -> "Model":
        rng = np.random.default_rng(seed)
        emit = counts[:, None] * rng.uniform(0.5, 1.5, (len(counts), STATES))
        move = np.full((STATES, STATES), 0.1 / (STATES - 1))
        np.fill_diagonal(move, 0.9)
        return Model(np.full(STATES, 1 / STATES), move, emit / emit.sum(0))

    def forward(self, steps: np.ndarray, filled: np.ndarray, first: np.ndarray, keep: bool = False):
        """Log-likelihood (base e) of each column of `steps`, its last state and, if kept, all states.

        Each step is scaled to sum 1 and the scales' logarithms add up, so long texts never underflow.
        `first` is each column's state distribution before its first symbol.
        """
        state, total, states, scales = first, np.zeros(steps.shape[1]), [], []
        for t in range(len(steps)):
            on = t < filled
            new = state * self.emit.take(steps[t], 0)
            scale = np.where(on, new.sum(1), new.dtype.type(1))
            new = np.where(on[:, None], new / scale[:, None], state)
            total += np.log(scale)
            if keep:
                states.append(new)
                scales.append(scale)
            state = np.where((t + 1 < filled)[:, None], new @ self.move, new)
        return total, state, states, scales

    def expected(self, texts: list[np.ndarray]):
        """Expected start, transition and emission counts of whole `texts`, the longest first.

        The forward recursion keeps one state for each chunk of a text.  The backward one comes from the end
        and repeats the forward steps of the chunk that it is in, so memory does not grow with every token.
        """
        chunks = [columns([t[at:at + CHUNK] for t in texts if len(t) > at]) for at in range(0, len(texts[0]), CHUNK)]

        def first(c: int) -> np.ndarray:
            return before[c] @ self.move if c else before[c]

        before = [np.repeat(self.start[None], len(texts), 0)]  # last states of the chunk before
        for c, (_, following) in enumerate(chunks[1:]):
            before.append(self.forward(*chunks[c], first(c))[1][:len(following)])
        emit, move, back = np.zeros(self.emit.shape), np.zeros((STATES, STATES)), np.ones((0, STATES), np.float32)
        for c in range(len(chunks) - 1, -1, -1):
            steps, filled = chunks[c]
            states, scales = self.forward(steps, filled, first(c), keep=True)[2:]
            back = np.concatenate([back, np.ones((len(filled) - len(back), STATES), back.dtype)])
            shares = np.zeros((*steps.shape, STATES), back.dtype)
            for t in range(len(steps) - 1, -1, -1):
                on = (t < filled)[:, None]
                shares[t] = states[t] * back * on
                if t or c:
                    seen = np.where(on, self.emit.take(steps[t], 0) * back / scales[t][:, None], 0)
                    move += (states[t - 1] if t else before[c]).T @ seen * self.move
                    back = np.where(on, seen @ self.move.T, back.dtype.type(1))
            for k in range(STATES):
                emit[:, k] += np.bincount(steps.ravel(), shares[:, :, k].ravel(), len(emit))
        return shares[0].sum(0), move, emit


def columns(texts: list[np.ndarray]):
    """Texts side by side, one column each, padded with symbol 0; and their lengths."""
    filled = np.array([len(t) for t in texts])
    steps = np.zeros((int(filled.max()), len(texts)), np.int32)
    for k, t in enumerate(texts):
        steps[:len(t), k] = t
    return steps, filled


def expected_counts(batches, model: Model):
    """(symbol, counts by state) summed over a partition; rows -1 and on hold starts and moves."""
    emit, start, move = np.zeros(model.emit.shape), np.zeros(STATES), np.zeros((STATES, STATES))
    for batch in batches:
        texts = sorted((np.frombuffer(row.as_py(), np.uint16) for row in batch.column(0)), key=len, reverse=True)
        for at in range(0, len(texts), 1024):
            for total, more in zip((start, move, emit), model.expected(texts[at:at + 1024])):
                total += more
    used = np.flatnonzero(emit.sum(1))
    rows = np.concatenate([emit[used], start[None], move])
    names = np.concatenate([used, -1 - np.arange(STATES + 1)])
    yield pa.RecordBatch.from_arrays(
        [pa.array(names, pa.int32()), *[pa.array(rows[:, k]) for k in range(STATES)]],
        names=["symbol", *[f"s{k}" for k in range(STATES)]])


def train(encoded: DataFrame, counts: np.ndarray, passes: int) -> Model:
    """Baum-Welch over all rows of `encoded` (`symbols`: 16-bit numbers as bytes)."""
    model = Model.guess(counts)
    names = [f"s{k}" for k in range(STATES)]
    for _ in range(passes):
        # Single precision does for expected counts; the final scores use double.
        shipped = encoded.sparkSession.sparkContext.broadcast(
            Model(*(x.astype(np.float32) for x in (model.start, model.move, model.emit))))
        sums = encoded.select("symbols").mapInArrow(
            lambda batches, shipped=shipped: expected_counts(batches, shipped.value),
            "symbol int, " + ", ".join(f"{n} double" for n in names)
        ).groupBy("symbol").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
        symbol = sums.column("symbol").to_numpy()
        values = np.stack([sums.column(n).to_numpy() for n in names], 1)
        # Every symbol keeps a small share of its overall frequency in each state.
        emit = 0.5 * np.repeat(counts[:, None] / counts.sum(), STATES, 1)
        emit[symbol[symbol >= 0]] += values[symbol >= 0]
        side = np.zeros((STATES + 1, STATES))
        side[-1 - symbol[symbol < 0]] = values[symbol < 0]
        start, move = side[0] + 0.1, side[1:] + 0.1
        model = Model(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))
    return model


def score_texts(df: DataFrame, learn_col: str, text_col: str = "text", passes: int = PASSES) -> DataFrame:
    """Replace the text by `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score`.

    The model learns from all rows whose `learn_col` is true.  Both scores are log10 probabilities of
    the whole text and its end.  Null text is empty: one end token.  Every row gets a result of its
    own, repeated rows too.  Without rows to learn from, the base score is 0 and the model sees all
    words alike.  Input columns with the names of the new ones are replaced.
    """
    training = df.where(F.col(f"`{learn_col}`"))
    spark = df.sparkSession
    sc = spark.sparkContext
    counts = stored(training.select(text_bytes(text_col).alias("text")).mapInArrow(
        count_words, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    totals = counts.agg(F.sum("n"), F.count(F.lit(1))).first()
    tokens, distinct = totals[0] or 0, totals[1]

    # The most frequent words have symbols: all above a count that at most SYMBOLS words reach.
    step = F.floor(F.log2("n") * 16)
    reached, least = 0, None
    for r in sorted(counts.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("v"), F.min("n").alias("n")).collect(),
                    key=lambda r: -r["step"]):
        reached += r["v"]
        if reached > SYMBOLS:
            break
        least = r["n"]
    frequent = F.col("n") >= least if least else F.lit(False)
    top = counts.where(frequent).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    words = {w: k for k, w in enumerate(top.column("word").to_pylist())}
    known = np.array(top.column("n").to_pylist(), np.int64)
    words.setdefault(END, len(words))
    known = np.append(known, np.zeros(len(words) - len(known), np.int64))
    table = sc.broadcast((words, known))

    @F.arrow_udf("int")
    def classes(rare: pa.Array) -> pa.Array:
        return pa.array([word_class(w.as_py()) for w in rare], pa.int32())

    rest = counts.where(~frequent)
    by_class = {r["class"]: (r["n"], r["v"]) for r in rest.select("n", classes("word").alias("class")).groupBy(
        "class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect()}
    class_sizes = np.array([sum(by_class.get(c, (0, 0))) + 1 for c in range(CLASSES)], np.float64)

    @F.arrow_udf("struct<symbols: binary, n_known: int, base: double, rare: array<binary>>")
    def encode(texts: pa.Array) -> pa.Array:
        words, known = table.value
        logs = np.log10(known + 1.0)
        symbols, hits, base, rare = [], [], [], []
        for text in texts:
            own = (text.as_py() or b"").lower().split()
            own.append(END)
            found = list(map(words.get, own))
            if None in found:
                unseen = [w for w, k in zip(own, found) if k is None]
                found = [len(words) + word_class(w) if k is None else k for w, k in zip(own, found)]
            else:
                unseen = []
            numbers = np.array(found, np.uint16)
            common = numbers[numbers < len(words)]
            symbols.append(numbers.tobytes())
            hits.append(int((known[common] > 0).sum()))
            base.append(float(logs[common].sum()))
            rare.append(unseen)
        return pa.StructArray.from_arrays(
            [pa.array(symbols, pa.binary()), pa.array(hits, pa.int32()), pa.array(base, pa.float64()),
             pa.array(rare, pa.list_(pa.binary()))], names=["symbols", "n_known", "base", "rare"])

    names = ["symbols", "n_known", "base", "rare"]
    packed = add_fields(df.withColumn("_row", F.monotonically_increasing_id()), encode(text_bytes(text_col)), names)
    keep = [c for c in packed.columns if c.lower() != text_col.lower()]
    encoded = stored(packed.select(*keep), "encoded-texts")

    # Rare words meet their counts in a join; the frequent ones, which would make it uneven, do not.
    each = encoded.select("_row", F.explode("rare").alias("word"))
    looked_up = each.join(rest, "word", "left").select("_row", F.coalesce("n", F.lit(0)).alias("n"))
    rare = looked_up.groupBy("_row").agg(F.sum((F.col("n") > 0).cast("int")).alias("rare_known"),
                                         F.sum(F.log10(F.col("n") + 1.0)).alias("rare_log"))

    symbol_counts = np.concatenate([known, [by_class.get(c, (0, 0))[0] for c in range(CLASSES)]]) + 0.5
    model = sc.broadcast(train(encoded.where(F.col(f"`{learn_col}`")), symbol_counts, passes))
    within = np.concatenate([np.zeros(len(words)), np.log10(class_sizes)])

    @F.arrow_udf("double")
    def likelihood(rows: pa.Array) -> pa.Array:
        texts = [np.frombuffer(r.as_py(), np.uint16) for r in rows]
        out = np.zeros(len(texts))
        order = np.argsort([len(t) for t in texts], kind="stable")
        for part in np.array_split(order, len(order) // 1024 + 1):
            if len(part):
                longest = max(len(texts[k]) for k in part)
                state = np.repeat(model.value.start[None], len(part), 0)
                for at in range(0, longest, CHUNK):
                    steps, filled = columns([texts[k][at:at + CHUNK] for k in part])
                    if at:  # the state after the last chunk has not moved on yet
                        state = np.where((filled > 0)[:, None], state @ model.value.move, state)
                    total, state, _, _ = model.value.forward(steps, filled, state)
                    out[part] += total
        return pa.array([float(o / np.log(10) - within[t].sum()) for o, t in zip(out, texts)], pa.float64())

    result = encoded.withColumn("_model", likelihood("symbols")).drop("rare").join(rare, "_row", "left")
    size = (F.octet_length("symbols") / 2).cast("bigint")
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    unit = float(np.log10(float(tokens + distinct + 1)))
    facts = F.struct(size.alias("n_tokens"), (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).cast("bigint").alias("n_known"),
                     F.lit(tokens).cast("bigint").alias("train_tokens"), (F.col("base") + rare_log - size * unit).alias("base_score"),
                     (F.col("_model") + rare_log).alias("score"))
    return add_fields(result, facts, ["n_tokens", "n_known", "train_tokens", "base_score", "score"]).drop(
        "_row", "_model", "symbols", "base", "rare_known", "rare_log")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document under a model of six sevenths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text").withColumn(
        "held_out", fold("doc_id", 7) == 2)
    return score_texts(docs.withColumn("learn", ~F.col("held_out")), "learn").select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
