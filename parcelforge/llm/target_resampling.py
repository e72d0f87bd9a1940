"""Draw the documents that look most like a target text collection, with a random part.

Words are counted in hash buckets over all documents and all target texts.  A bucket's gain is the
log ratio of its smoothed shares; a document's weight is the sum of the gains of its words, looked up
in one array.  Adding seeded Gumbel noise to the weights and taking the highest scores draws without
replacement in proportion to the likelihood ratio.

The cutoff score is found without sorting all documents.  Each partition reports the median of its
remaining keys; the median of these medians, weighted by the partitions' sizes, has at least a quarter
of the remaining keys on either side, so every pass discards that many, until the key of the last
drawn document is met exactly.  Only the drawn documents are sorted.
"""

from __future__ import annotations

import math
import re
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelforge.llm.byte_keys import id_bytes, joined, number_bytes
from parcelforge.llm.frames import read_table, stored, text_bytes

# Letters, digits and everything outside ASCII, in UTF-8 after lower-casing A-Z.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
CACHE_WORDS = 300_000
# Bits of monotonically_increasing_id below the partition's number.
ROW_BITS = 33
SIDES = "below bigint, below_median binary, above bigint, above_median binary"


class WordBuckets(dict):
    """Hash of each word, computed once for each worker and word."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = crc32(word)
        return value


_hashes = WordBuckets()


def features(text: bytes | None, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words and the bucket of every run of 1 to `longest` consecutive words."""
    words = WORD.findall((text or b"").lower())
    if len(_hashes) > CACHE_WORDS:
        _hashes.clear()
    found = list(map(_hashes.__getitem__, words))
    for width in range(2, longest + 1):
        found += [crc32(b" ".join(words[i:i + width])) for i in range(len(words) - width + 1)]
    return len(words), np.array(found, np.int64) % buckets


def bucket_counts(df: DataFrame, text_col: str, longest: int, buckets: int) -> np.ndarray:
    """Features of all texts in each bucket; the driver receives one number for each bucket."""
    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(features(text.as_py(), longest, buckets)[1], minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], names=["bucket", "n"])

    rows = df.select(text_bytes(text_col)).mapInArrow(count, "bucket bigint, n bigint") \
        .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[rows.column(0).to_numpy()] = rows.column(1).to_numpy()
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target to source share for each bucket, rounded down."""
    all_source, all_target = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def noise(seed: int, doc_id) -> int:
    """Thousandths of Gumbel noise, rounded down, from a hash of seed and id (null: empty)."""
    drawn = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2 ** 32)))


def order_keys(scores: pa.Array, ids: pa.Array, rows: pa.Array) -> np.ndarray:
    """Keys in drawing order: highest score, then smallest id, then row."""
    return joined(number_bytes(~scores.to_numpy(zero_copy_only=False)), id_bytes(ids),
                  number_bytes(rows.to_numpy(zero_copy_only=False)))


def weighted_median(medians: list[tuple[bytes, int]]) -> bytes:
    """The first median at which half of all keys are reached, each counting for its partition."""
    half, passed = sum(n for _, n in medians) / 2, 0
    for key, n in sorted(medians):
        passed += n
        if passed >= half:
            return key
    raise ValueError("no keys")


def cutoff(keys: DataFrame, wanted: int) -> bytes:
    """The `wanted`-th key (from 1) in the order of `order_keys` of all rows (`score`, `id`, `row`)."""
    width = 25
    low, high, pivot = b"", b"\xff" * width, b""

    def sides(low: bytes, high: bytes, pivot: bytes):
        def count(batches):
            found = [order_keys(*batch.columns) for batch in batches if len(batch)]
            found = np.sort(np.concatenate(found)) if found else np.zeros(0, f"S{width}")
            found = found[(found > low) & (found < high)]
            parts = found[found < pivot], found[found > pivot]
            row = [x for part in parts for x in (len(part), part[len(part) // 2].ljust(width, b"\0") if len(part) else None)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x], t) for x, t in zip(row, [pa.int64(), pa.binary()] * 2)],
                names=["below", "below_median", "above", "above_median"])
        return count

    while True:
        # One short row for each partition.
        found = keys.select("score", "id", "row").mapInArrow(sides(low, high, pivot), SIDES).collect()
        below = sum(r["below"] for r in found)
        if pivot and wanted == below + 1:
            return pivot
        if pivot and wanted <= below:
            high, left = pivot, [(bytes(r["below_median"]), r["below"]) for r in found if r["below"]]
        else:
            wanted -= below + 1 if pivot else 0
            low, left = pivot, [(bytes(r["above_median"]), r["above"]) for r in found if r["above"]]
        pivot = weighted_median(left)


def ranked(drawn: DataFrame, order: list[Column]) -> DataFrame:
    """Add `rank` = 1, 2, ... in `order`: sorted ranges, each offset by the rows before it."""
    placed = stored(drawn.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("place", F.monotonically_increasing_id()), "drawn-documents")
    placed = placed.withColumn("range", F.shiftright("place", ROW_BITS))
    sizes = sorted(map(tuple, placed.groupBy("range").count().collect()))  # one row for each range
    before = dict(zip([r for r, _ in sizes], np.cumsum([0] + [n for _, n in sizes]).tolist()))
    offsets = placed.sparkSession.createDataFrame(list(before.items()), "range bigint, before bigint")
    return placed.join(F.broadcast(offsets), "range").withColumn(
        "rank", F.col("before") + F.col("place") % (1 << ROW_BITS) + 1).drop("range", "place", "before")


def resample(df: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             target_text_col: str = "text", longest: int = 1, buckets: int = 10_000, min_words: int = 20,
             percent: int = 10, seed: int = 2024) -> DataFrame:
    """(`id_col`, `n_features`, `weight`, `score`, `rank`) for every row of `df`.

    `rank` numbers the drawn documents: `percent` of those with `min_words` words or more, by
    falling score, ties to the smaller id; others have none.  Null texts have no words and weigh 0.
    Rows with a null id share one noise value and come last among ties; repeated rows are drawn one
    by one.  An empty target is a table without words.  Ids are whole numbers.
    """
    source = df.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{text_col}`").alias("text"))
    gains = bucket_gains(bucket_counts(source, "text", longest, buckets),
                         bucket_counts(target, target_text_col, longest, buckets))

    @F.arrow_udf("struct<n_words: bigint, n_features: bigint, weight: bigint, score: bigint>")
    def scored(ids: pa.Array, texts: pa.Array) -> pa.Array:
        rows = []
        for doc_id, text in zip(ids.to_pylist(), texts):
            n_words, found = features(text.as_py(), longest, buckets)
            weight = int(gains[found].sum())
            rows.append((n_words, len(found), weight, weight + noise(seed, doc_id)))
        return pa.StructArray.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(4)],
                                          names=["n_words", "n_features", "weight", "score"])

    scores = stored(source.select("id", scored("id", text_bytes()).alias("s"), F.monotonically_increasing_id().alias("row"))
                    .select("id", "s.*", "row"), "target-scores")
    able = scores.where(F.col("n_words") >= min_words)
    wanted = percent * able.count() // 100
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    if not wanted:
        return scores.select(*columns, F.lit(None).cast("bigint").alias("rank"))
    last = np.frombuffer(cutoff(able, wanted), np.uint8)[None]

    @F.arrow_udf("boolean")
    def drawn(scores: pa.Array, ids: pa.Array, rows: pa.Array) -> pa.Array:
        return pa.array(order_keys(scores, ids, rows) <= joined(last)[0])

    chosen = scores.withColumn("drawn", drawn("score", "id", "row") & (F.col("n_words") >= min_words))
    order = [F.desc("score"), F.asc_nulls_last("id"), F.asc("row")]
    return ranked(chosen.where("drawn"), order).select(*columns, "rank").unionByName(
        chosen.where("NOT drawn").select(*columns, F.lit(None).cast("bigint").alias("rank")))


def document_draw(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark texts."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
