"""Language identification with a convolutional network over bytes.

Filters two, three and four bytes wide slide over windows of a fixed length; the strongest response
of each filter in a window feeds a softmax over the languages.  The weights are trained in numpy
on a bounded, seeded sample of labelled texts.  A text's windows cover all of it; its language has
the highest mean probability, which is the score.  Null texts and texts without a letter are `und`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelforge.llm.frames import add_fields, fold, read_table, text_bytes

WINDOW = 256
WIDEST = 4
FILTERS = 10  # for each width
SLAB = 1024  # windows scored at once
UNKNOWN = "und"


def windows(text: bytes) -> np.ndarray:
    """The lower-cased text as rows of `WINDOW` bytes; spaces fill the last row, at least three."""
    rows = len(text) // WINDOW + 1 + (len(text) % WINDOW > WINDOW - WIDEST + 1)
    return np.frombuffer(text.lower().ljust(rows * WINDOW), np.uint8).reshape(rows, WINDOW)


class ByteNetwork:
    """`taps[w][j]` holds each filter's weight for every byte at offset j of a width-w filter."""

    def __init__(self, languages: list[str], seed: int = 11):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.taps = {w: rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in (2, 3, WIDEST)}
        self.dense = rng.normal(0, 0.1, (3 * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)
        self._pairs = None

    def responses(self, rows: np.ndarray) -> np.ndarray:
        """Every filter's response at every position, shape (rows, WINDOW, filters).

        Two neighbouring bytes index one table, so that four taps cost two lookups.
        """
        if self._pairs is None:
            none = np.zeros((1, 1, FILTERS), np.float32)
            two, three, four = self.taps[2], self.taps[3], self.taps[4]
            first = [t[0][:, None] + t[1][None] for t in (two, three, four)]
            then = [none + np.zeros((256, 256, 1), np.float32), three[2][:, None] + np.zeros((1, 256, 1), np.float32),
                    four[2][:, None] + four[3][None]]
            self._pairs = [np.concatenate(p, 2).reshape(65536, -1).astype(np.float32) for p in (first, then)]
        # Every row ends in spaces of its own, so that no filter reaches into the next text.
        padded = np.concatenate([rows, np.full((len(rows), WIDEST), 32, np.uint8)], 1).astype(np.int32)
        codes = padded[:, :-1] * 256 + padded[:, 1:]
        found = self._pairs[0].take(codes[:, :WINDOW], 0)
        found += self._pairs[1].take(codes[:, 2:WINDOW + 2], 0)
        return found

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        scores = np.maximum(self.responses(rows).max(1), 0) @ self.dense + self.bias
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def train(self, rows: np.ndarray, labels: np.ndarray, epochs: int = 4, batch: int = 64,
              rate: float = 0.01, seed: int = 5) -> None:
        """Adam on the mean cross-entropy; only a filter's strongest position passes a gradient."""
        rng = np.random.default_rng(seed)
        weights = [*self.taps.values(), self.dense, self.bias]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(rows))
            for start in range(0, len(rows), batch):
                chosen = order[start:start + batch]
                x, self._pairs = rows[chosen], None
                x, gradients = self._gradients(x, labels[chosen])
                step += 1
                for w, g, (m, v) in zip(weights, gradients, moments):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-7)
        self._pairs = None

    def _forward(self, x: np.ndarray) -> np.ndarray:
        padded = np.concatenate([x, np.full((len(x), WIDEST), 32, np.uint8)], 1)
        return np.concatenate([sum(taps[j][padded[:, j:j + WINDOW]] for j in range(w))
                               for w, taps in self.taps.items()], 2)

    def _gradients(self, x: np.ndarray, labels: np.ndarray):
        response = self._forward(x)
        best = response.argmax(1)
        top = np.take_along_axis(response, best[:, None], 1)[:, 0]
        hidden = np.maximum(top, 0)
        scores = hidden @ self.dense + self.bias
        p = np.exp(scores - scores.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        p[np.arange(len(x)), labels] -= 1
        p /= len(x)
        back = (p @ self.dense.T) * (top > 0)
        padded = np.concatenate([x, np.full((len(x), WIDEST), 32, np.uint8)], 1)
        out = []
        for k, (w, taps) in enumerate(self.taps.items()):
            part = slice(k * FILTERS, (k + 1) * FILTERS)
            g = np.zeros_like(taps)
            for j in range(w):
                seen = np.take_along_axis(padded, best[:, part] + j, 1)
                np.add.at(g[j], (seen, np.arange(FILTERS)[None]), back[:, part])
            out.append(g)
        return x, [*out, hidden.T @ p, p.sum(0)]


def train_on(df: DataFrame, text_col: str, lang_col: str, sample_docs: int) -> ByteNetwork | None:
    """A network fitted on about `sample_docs` passages, as many from each language as there are.

    A passage is 1,000 characters from a hashed place of a hashed document.  The languages are
    collected to Spark's driver: they are label values, a handful to a few hundred.
    """
    text, lang = F.col(f"`{text_col}`"), F.col(f"`{lang_col}`")
    df = df.where(lang.isNotNull() & text.rlike(r"\p{L}"))
    sizes = {r[0]: r[1] for r in df.groupBy(lang).count().collect()}
    if not sizes:
        return None
    per_lang = max(20, sample_docs // len(sizes))
    place = F.xxhash64(text)
    share = F.lit(0.0)
    for name, count in sizes.items():
        share = F.when(lang == name, min(1.0, per_lang / count)).otherwise(share)
    at = F.pmod(F.shiftright(place, 20), F.greatest(F.length(text) - 1000, F.lit(1))).cast("int") + 1
    rows = (df.where(F.pmod(place, F.lit(1 << 20)) < share * (1 << 20))
            .select(lang.alias("lang"), text.substr(at, F.lit(1000)).cast("binary").alias("passage"))
            .distinct().orderBy("passage", "lang").limit(4 * max(sample_docs, 20 * len(sizes))).toArrow())
    languages = sorted(sizes)
    cut = [windows(t) for t in rows.column("passage").to_pylist()]
    labels = np.repeat([languages.index(x) for x in rows.column("lang").to_pylist()], [len(c) for c in cut])
    network = ByteNetwork(languages)
    network.train(np.concatenate(cut), labels)
    return network


def predict(network: ByteNetwork, texts: list[bytes]) -> list[tuple[str, float]]:
    """Language and mean probability of each text, windows of many texts scored together."""
    cut = [windows(t) for t in texts]
    starts = np.cumsum([0] + [len(c) for c in cut])
    rows = np.concatenate(cut)
    found = np.concatenate([network.probabilities(rows[i:i + SLAB]) for i in range(0, len(rows), SLAB)])
    mean = np.add.reduceat(found.astype(np.float64), starts[:-1], 0) / np.diff(starts)[:, None]
    best = mean.argmax(1)
    return [(network.languages[k], float(min(1.0, m[k]))) for k, m in zip(best, mean)]


def add_language(df: DataFrame, training: DataFrame, text_col: str = "text", lang_col: str = "lang",
                 sample_docs: int = 2_000) -> DataFrame:
    """Add `lang_pred` and `score` to `df`, learning from the text and language of `training`.

    Without any labelled text every row is `und` with score 0.  Each row is judged on its own text
    alone; input columns with the names of the new ones are replaced.
    """
    network = df.sparkSession.sparkContext.broadcast(train_on(training, text_col, lang_col, sample_docs))

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def judged(texts: pa.Array, letters: pa.Array) -> pa.Array:
        out = [(UNKNOWN, 0.0)] * len(texts)
        if network.value is not None:
            some: list[int] = []
            data: list[bytes] = []
            size = 0
            flags = letters.to_pylist()
            for i, text in enumerate(texts):
                if flags[i]:
                    some.append(i)
                    data.append(text.as_py())
                    size += len(data[-1])
                if data and (size > 4_000_000 or i == len(texts) - 1):
                    for k, answer in zip(some, predict(network.value, data)):
                        out[k] = answer
                    some, data, size = [], [], 0
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in out], pa.string()), pa.array([x[1] for x in out], pa.float64())],
            names=["lang_pred", "score"])

    letters = F.coalesce(F.col(f"`{text_col}`").rlike(r"\p{L}"), F.lit(False))
    return add_fields(df, judged(text_bytes(text_col), letters), ["lang_pred", "score"])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", fold("doc_id", 4) == 2)
    return add_language(docs, docs.where("NOT held_out")).select("doc_id", "held_out", "lang_pred", "score")
