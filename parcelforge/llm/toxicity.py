"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

Each word enters as the sum of a word vector and the mean vector of its character n-grams, so a
misspelt or compounded insult is still seen.  The network reads overlapping windows of words in
both directions, pools its states by attention and gives one logit for each window.  A logistic
layer turns a document's mean and highest window logits into its score.

Everything is trained in numpy, by one task, on a bounded sample of labelled documents; the driver
only passes the weights on.  Inside tasks, windows of many documents run through the network
together, and the input side of a word is computed once for each worker and word.  Null texts and
texts without a word score 0.
"""

from __future__ import annotations

import pickle
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelforge.llm.frames import add_fields, fold, read_table, text_bytes

WINDOW, STRIDE = 64, 48
EMBED, HIDDEN = 6, 8
BUCKETS = 1 << 16
GRAMS = (3, 4, 5, 6)
SLAB = 2048  # windows run at once
CACHE_WORDS = 200_000


def gram_buckets(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all character n-grams, word ends marked by a space, and each one's word."""
    text = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
    space = text == 32
    word = np.cumsum(space) - 1
    buckets, owners = [], []
    for n in GRAMS:
        count = len(text) - n + 1
        if count <= 0:
            continue
        inner = np.zeros(count, bool)
        code = np.zeros(count, np.uint64)
        for j in range(n):
            code = code * np.uint64(0x100000001B3) + text[j:j + count]
            if 0 < j < n - 1:
                inner |= space[j:j + count]
        code ^= code >> np.uint64(29)
        keep = np.flatnonzero(~inner)
        buckets.append(((code[keep] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64))
        owners.append(word[keep])
    return np.concatenate(buckets), np.concatenate(owners)


def window_starts(n: int) -> list[int]:
    """Starts of overlapping windows that cover `n` words; the last one ends with the text."""
    return [0] if n <= WINDOW else [*range(0, n - WINDOW, STRIDE), n - WINDOW]


class Numbering(dict):
    """Numbers words from 1 in the order in which they are first looked up."""

    def __init__(self):
        super().__init__()
        self._fresh: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self) + 1
        self._fresh.append(word)
        return number

    def take_fresh(self) -> list[bytes]:
        """Words numbered since the last call."""
        fresh, self._fresh = self._fresh, []
        return fresh


def _sums(rows: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Sum of the `values` rows that belong to each of `count` rows."""
    return np.stack([np.bincount(rows, values[:, k], count) for k in range(values.shape[1])], 1)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class ToxicityNetwork:
    """Weights, training and scoring; `vocabulary` numbers the words with a vector of their own."""

    def __init__(self, vocabulary: dict[bytes, int], seed: int = 3):
        rng = np.random.default_rng(seed)
        small = lambda *shape: rng.normal(0, 0.2, shape).astype(np.float32)
        self.vocabulary = vocabulary
        self.words = small(len(vocabulary) + 1, EMBED) * 0.1
        self.words[0] = 0
        self.grams = small(BUCKETS, EMBED) * 0.1
        self.enter = small(EMBED, 6 * HIDDEN)
        self.offset = np.zeros(6 * HIDDEN, np.float32)
        self.recur = small(2, HIDDEN, 3 * HIDDEN)
        self.attend = small(2 * HIDDEN)
        self.out = small(2 * HIDDEN)
        self.bias = np.zeros(1, np.float32)
        self.final = np.array([0.0, 1.0, 0.0])  # bias, weight of the mean and of the highest logit
        self.forget_inputs()

    # -- input side ---------------------------------------------------------------------------

    def forget_inputs(self) -> None:
        """Empty the input cache, which only serves the process that filled it."""
        self._cache = Numbering()
        self._inputs = np.zeros((0, 6 * HIDDEN), np.float32)

    def embed(self, words: list[bytes]) -> np.ndarray:
        buckets, owners = gram_buckets(words)
        sums = _sums(owners, self.grams[buckets], len(words))
        counts = np.maximum(np.bincount(owners, minlength=len(words)), 1)[:, None]
        own = self.words[[self.vocabulary.get(w, 0) for w in words]]
        return (own + sums / counts).astype(np.float32)

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """Rows of the input cache for `words`, computing those not seen by this worker."""
        if len(self._cache) > CACHE_WORDS or not len(self._inputs):
            self._cache, self._inputs = Numbering(), np.zeros((1024, 6 * HIDDEN), np.float32)
            self._inputs[0] = self.offset  # what pads short texts
        begin = len(self._cache) + 1
        found = np.fromiter(map(self._cache.__getitem__, words), np.int64, len(words))
        if fresh := self._cache.take_fresh():
            if begin + len(fresh) > len(self._inputs):
                grown = np.empty((2 * (begin + len(fresh)), 6 * HIDDEN), np.float32)
                grown[:begin] = self._inputs[:begin]
                self._inputs = grown
            self._inputs[begin:begin + len(fresh)] = self.embed(fresh) @ self.enter + self.offset
        return found

    # -- recurrent side -----------------------------------------------------------------------

    def states(self, inputs, length: int, rows: int, keep: bool = False):
        """Hidden states of both directions, shape (length, rows, 2 * HIDDEN).

        `inputs(t)` gives the projected input of step t.  With `keep`, gates are returned too.
        """
        states = np.zeros((length, rows, 2 * HIDDEN), np.float32)
        gates = []
        for d in range(2):
            h = np.zeros((rows, HIDDEN), np.float32)
            for t in range(length) if d == 0 else range(length - 1, -1, -1):
                x = inputs(t)[:, 3 * HIDDEN * d:3 * HIDDEN * (d + 1)]
                u = h @ self.recur[d]
                zr = x[:, :2 * HIDDEN] + u[:, :2 * HIDDEN]
                zr *= 0.5
                np.tanh(zr, out=zr)
                zr += 1
                zr *= 0.5
                z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
                n = np.tanh(x[:, 2 * HIDDEN:] + r * u[:, 2 * HIDDEN:])
                new = n + z * (h - n)
                if keep:
                    gates.append((d, t, h, z, r, n, u[:, 2 * HIDDEN:]))
                h = new
                states[t, :, HIDDEN * d:HIDDEN * (d + 1)] = h
        return states, gates

    def pool(self, states: np.ndarray, filled: np.ndarray):
        """Attention over the filled steps: weights, pooled states and logits."""
        a = states @ self.attend
        a[np.arange(len(a))[:, None] >= filled[None]] = -1e9
        a = np.exp(a - a.max(0))
        a /= a.sum(0)
        pooled = np.einsum("tb,tbh->bh", a, states)
        return a, pooled, pooled @ self.out + self.bias[0]

    def window_logits(self, numbers: np.ndarray, filled: np.ndarray) -> np.ndarray:
        """Logit of each window; `numbers` has a row of input numbers for each."""
        out = []
        for i in range(0, len(numbers), SLAB):
            part = np.ascontiguousarray(numbers[i:i + SLAB].T)
            length = int(filled[i:i + SLAB].max())
            states, _ = self.states(lambda t: self._inputs.take(part[t], 0), length, part.shape[1])
            out.append(self.pool(states, filled[i:i + SLAB])[2])
        return np.concatenate(out)

    def document_logits(self, texts: list[bytes]) -> list[np.ndarray]:
        """All window logits of each text; a text without words has none."""
        words = [t.lower().split() for t in texts]
        flat = self.numbers([w for ws in words for w in ws])
        starts, filled, counts, at = [], [], [], 0
        for ws in words:
            own = window_starts(len(ws)) if ws else []
            starts += [at + s for s in own]
            filled += [min(WINDOW, len(ws))] * len(own)
            counts.append(len(own))
            at += len(ws)
        if not starts:
            return [np.zeros(0)] * len(texts)
        filled = np.array(filled)
        steps = np.array(starts)[:, None] + np.arange(WINDOW)
        numbers = flat[np.minimum(steps, len(flat) - 1)]
        numbers[np.arange(WINDOW)[None] >= filled[:, None]] = 0
        return np.split(self.window_logits(numbers, filled), np.cumsum(counts)[:-1])

    def score(self, texts: list[bytes]) -> list[float]:
        return [float(_sigmoid(self.final @ (1, x.mean(), x.max()))) if len(x) else 0.0
                for x in self.document_logits(texts)]

    # -- training -----------------------------------------------------------------------------

    def train(self, texts: list[bytes], toxic: np.ndarray, weights: np.ndarray, epochs: int = 4,
              batch: int = 256, rate: float = 0.01, seed: int = 9) -> None:
        """Fit the network on windows, which take their document's label, then the last layer.

        Vectors start from how much likelier a word or n-gram is in toxic documents.  The last
        layer is fitted on documents that the network has not seen, weighted to true proportions.
        """
        rng = np.random.default_rng(seed)
        later = np.arange(len(texts)) % 4 == 3 if len(texts) >= 80 else np.zeros(len(texts), bool)
        words = [t.lower().split() for t in texts]
        self._start_from_odds([w for w, x in zip(words, later) if not x], toxic[~later])
        windows, labels = [], []
        for ws, y, x in zip(words, toxic, later):
            if ws and not x:
                starts = window_starts(len(ws))
                for s in rng.permutation(starts)[:8]:
                    windows.append(ws[s:s + WINDOW])
                    labels.append(y)
        self._descend(windows, np.array(labels, np.float32), epochs, batch, rate, rng)
        self._inputs = self._inputs[:0]
        rest = later if later.any() else ~later
        logits = self.document_logits([t for t, x in zip(texts, rest) if x])
        seen = [i for i, x in enumerate(logits) if len(x)]
        features = np.array([(1, logits[i].mean(), logits[i].max()) for i in seen], np.float64)
        y, w = toxic[rest][seen], weights[rest][seen]
        w = w / w.sum()
        start = self.final

        def loss(final: np.ndarray) -> float:
            margin = (features @ final) * np.where(y > 0, -1, 1)
            return float(w @ np.logaddexp(0, margin) + 5e-4 * ((final - start) ** 2).sum())

        for _ in range(50):  # Newton steps of a logistic regression held to its start, halved while too long
            p = _sigmoid(features @ self.final)
            slope = features.T @ (w * (p - y)) + 1e-3 * (self.final - start)
            curve = (features * (w * p * (1 - p))[:, None]).T @ features + 1e-3 * np.eye(3)
            move = np.linalg.solve(curve, slope)
            while loss(self.final - move) > loss(self.final) and np.abs(move).max() > 1e-6:
                move = move / 2
            self.final = self.final - move

    def _start_from_odds(self, words: list[list[bytes]], toxic: np.ndarray) -> None:
        seen = [Counter(), Counter()]
        grams = np.zeros((2, BUCKETS))
        for ws, y in zip(words, toxic):
            seen[int(y)].update(set(ws))
            if ws:
                np.add.at(grams[int(y)], np.unique(gram_buckets(list(set(ws)))[0]), 1)
        totals = [max(1, int((toxic == y).sum())) for y in (0, 1)]
        odds = lambda a, b: np.log((a + 0.3) / (totals[1] + 1)) - np.log((b + 0.3) / (totals[0] + 1))
        for word, k in self.vocabulary.items():
            self.words[k, 0] = odds(seen[1][word], seen[0][word])
        self.grams[:, 0] = np.where(grams.sum(0) > 1, odds(grams[1], grams[0]), 0)

    def _descend(self, windows, labels, epochs, batch, rate, rng) -> None:
        weights = [self.words, self.grams, self.enter, self.offset, self.recur, self.attend, self.out, self.bias]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        balance = np.where(labels > 0, len(labels) / max(1, 2 * labels.sum()),
                           len(labels) / max(1, 2 * (1 - labels).sum())).astype(np.float32)
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for i in range(0, len(order), batch):
                chosen = order[i:i + batch]
                step += 1
                found = self._gradients([windows[k] for k in chosen], labels[chosen], balance[chosen])
                for w, g, (m, v) in zip(weights, found, moments):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)

    def _gradients(self, windows, labels, balance):
        distinct = list({w for ws in windows for w in ws})
        place = {w: k + 1 for k, w in enumerate(distinct)}
        vectors = np.concatenate([np.zeros((1, EMBED), np.float32), self.embed(distinct)])
        filled = np.array([len(ws) for ws in windows])
        numbers = np.zeros((int(filled.max()), len(windows)), np.int64)
        for b, ws in enumerate(windows):
            numbers[:len(ws), b] = [place[w] for w in ws]
        x = vectors[numbers]
        inputs = x @ self.enter + self.offset
        states, gates = self.states(lambda t: inputs[t], len(numbers), len(windows), keep=True)
        a, pooled, logits = self.pool(states, filled)
        d_logit = ((_sigmoid(logits) - labels) * balance / len(windows)).astype(np.float32)
        d_pooled = d_logit[:, None] * self.out
        d_a = np.einsum("tbh,bh->tb", states, d_pooled)
        d_score = a * (d_a - (a * d_a).sum(0))
        d_states = a[:, :, None] * d_pooled + d_score[:, :, None] * self.attend
        d_inputs = np.zeros_like(inputs)
        d_recur = np.zeros_like(self.recur)
        carried = {0: 0.0, 1: 0.0}
        for d, t, h, z, r, n, u in reversed(gates):
            g = d_states[t, :, HIDDEN * d:HIDDEN * (d + 1)] + carried[d]
            d_n = g * (1 - z) * (1 - n * n)
            d_z = g * (h - n) * z * (1 - z)
            d_r = d_n * u * r * (1 - r)
            to_u = np.concatenate([d_z, d_r, d_n * r], 1)
            d_inputs[t, :, 3 * HIDDEN * d:3 * HIDDEN * (d + 1)] = np.concatenate([d_z, d_r, d_n], 1)
            d_recur[d] += h.T @ to_u
            carried[d] = g * z + to_u @ self.recur[d].T
        flat = d_inputs.reshape(-1, 6 * HIDDEN)
        d_vectors = _sums(numbers.ravel(), flat @ self.enter.T, len(vectors))
        d_words = _sums([self.vocabulary.get(w, 0) for w in distinct], d_vectors[1:], len(self.words))
        d_words[0] = 0
        buckets, owners = gram_buckets(distinct)
        share = d_vectors[1:] / np.maximum(np.bincount(owners, minlength=len(distinct)), 1)[:, None]
        return [d_words, _sums(buckets, share[owners], BUCKETS), x.reshape(-1, EMBED).T @ flat, flat.sum(0), d_recur,
                np.einsum("tb,tbh->h", d_score, states), pooled.T @ d_logit, d_logit.sum(keepdims=True)]


def train_on(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
             sample_docs: int, longest: int) -> ToxicityNetwork | None:
    """A network fitted on at most about `sample_docs` labelled documents, half of them toxic if
    there are enough.  Documents over `longest` characters are left out of the fitting only."""
    label = F.max(F.col(f"`{label_col}`").cast("int")).alias("toxic")
    labels = labels.where(F.col(f"`{label_col}`").isNotNull() & F.col(f"`{id_col}`").isNotNull()).groupBy(
        F.col(f"`{id_col}`").alias("id")).agg(label)
    sizes = {r[0]: r[1] for r in labels.groupBy("toxic").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return None
    share = {y: min(1.0, sample_docs / 2 / n) for y, n in sizes.items()}
    hashed = F.pmod(F.xxhash64("id"), F.lit(1 << 20))
    chosen = labels.where(hashed < F.when(F.col("toxic") == 1, share[1]).otherwise(share[0]) * (1 << 20))
    rows = (docs.where(F.length(F.col(f"`{text_col}`")) <= longest)
            .select(F.col(f"`{id_col}`").alias("id"), text_bytes(text_col).alias("text"))
            .join(F.broadcast(chosen.limit(2 * sample_docs)), "id")
            .orderBy(F.xxhash64("id"), "id", "text").limit(2 * sample_docs).select("text", "toxic"))

    def trained(batches):
        parts = [(b.column("text").to_pylist(), b.column("toxic").to_pylist()) for b in batches]
        network = fitted([t for texts, _ in parts for t in texts], np.array([y for _, ys in parts for y in ys], np.float64),
                         share)
        if network:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(network)], pa.binary())], names=["network"])

    # The sample is one partition, as a limit leaves it, in the order given.
    found = rows.mapInArrow(trained, "network binary").collect()
    return pickle.loads(found[0]["network"]) if found else None


def fitted(texts: list[bytes], toxic: np.ndarray, share: dict[int, float]) -> ToxicityNetwork | None:
    """A network fitted on `texts`, or None without texts of both kinds; `share` is the part of
    all texts of each kind that was drawn."""
    if len(set(toxic)) < 2:
        return None
    seen: Counter = Counter()
    for t in texts:
        seen.update(set(t.lower().split()))
    frequent = sorted(seen.items(), key=lambda x: (-x[1], x[0]))[:20_000]
    network = ToxicityNetwork({w: k + 1 for k, (w, n) in enumerate(frequent) if n > 2})
    network.train(texts, toxic, np.where(toxic == 1, 1 / share[1], 1 / share[0]))
    network.forget_inputs()
    return network


def add_toxicity(df: DataFrame, training: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic", sample_docs: int = 2_400,
                 longest: int = 20_000) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 from 0.5) to every row of `df`.

    `training` holds the documents whose `labels` may be learned from; an id with several labels
    counts as toxic if one of them says so.  Without labels of both kinds all rows score 0.  Input
    columns with the names of the new ones are replaced.
    """
    network = df.sparkSession.sparkContext.broadcast(
        train_on(training, labels, id_col, text_col, label_col, sample_docs, longest))

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        if network.value is None:
            return pa.array([0.0] * len(texts), pa.float64())
        out, part, size = [], [], 0
        for text in texts:
            part.append(text.as_py() or b"")
            size += len(part[-1])
            if size > 1_000_000:
                out += network.value.score(part)
                part, size = [], 0
        return pa.array(out + (network.value.score(part) if part else []), pa.float64())

    df = add_fields(df, F.struct(scored(text_bytes(text_col)).alias("score")), ["score"])
    return add_fields(df, F.struct((F.col("score") >= 0.5).cast("int").alias("predicted")), ["predicted"])


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text").withColumn(
        "held_out", fold("doc_id", 5) == 0)
    labels = read_table(spark, folder, "labels").where(fold("doc_id", 5) != 0)
    return add_toxicity(docs, docs.where("NOT held_out"), labels).select(
        "doc_id", "held_out", "score", "predicted")
