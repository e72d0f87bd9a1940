"""Near-duplicate documents by an exact Jaccard join on word shingles, using parity sketches.

A document's set holds its distinct five-word shingles.  The sketch deals a set's hashes into
blocks and keeps the XOR of each block, so every element in which two sets differ changes one
block at most: the number of differing blocks never exceeds the symmetric difference.  Two sets of
a size band that are similar enough can differ in `d` elements at most; with more than `d` blocks
some must agree, and a join on equal blocks finds every such pair (the pigeonhole principle).

1. Blocks are packed by hash range and shuffled as byte arrays; sets with equal content share one
   key, so exact copies travel and count once.
2. A set stays a candidate if as many of its blocks are shared as any similar partner would
   share.  Text that only quotes a common passage drops out here, however many documents quote it.
3. Candidates that share one of their rarer blocks form families.  Sets are compared exactly, in groups of
   bounded size that return a spanning forest.  A large family's texts first meet in a fixed
   number of groups each, most of them with texts that share a block; real near copies are one group
   then.
4. Texts of large families that are still in several groups are searched once more, now by single shingles:
   one stays a candidate if texts of other groups hold three quarters of its set.  Those that share one
   of their rarer shingles form new families, in which the texts outside the largest group are compared
   with all the others.

Nothing is sampled or capped: two similar sets share a block, so they are in one family, and unless they
are in one group already they share a rarer shingle and meet in the second comparison.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelforge.llm.frames import add_fields, read_table, stored, text_bytes
from parcelforge.operators.components import connected

WORDS = 5
# Similar means 4 * intersection >= 3 * union: a Jaccard similarity of 0.75 or more.
PART = 300  # sets of a family that are compared in one group, with as many others at most
ORDERS = 4  # further groups that each set of a large family takes part in
CACHE_WORDS = 300_000


class WordHashes(dict):
    """64-bit hash of each word, computed once for each worker and word."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return value


_words = WordHashes()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def shingles(text: bytes | None) -> np.ndarray:
    """Sorted distinct hashes of the text's five-word shingles; a shorter text is one shingle."""
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(_words) > CACHE_WORDS:
        _words.clear()
    hashes = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, np.uint64)
    for j in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[j:j + count]
    return np.unique(mix(total))


def set_key(found: np.ndarray) -> int:
    """A 64-bit key of the whole set, equal for equal sets."""
    with np.errstate(over="ignore"):
        return int((mix(found + np.uint64(len(found))).sum(dtype=np.uint64)).view(np.int64))


def size_bands(top: int) -> list[int]:
    """First size of each band, up to a size over `top`; similar sets lie in one band or in two
    neighbouring ones.  Sets under three shingles are only similar to equal ones."""
    bounds = [3, 4]
    while bounds[-1] <= top:
        bounds.append(4 * (bounds[-1] - 1) // 3 + 1)
    return bounds


def blocks(found: np.ndarray, bounds: list[int]):
    """Yield (band, signatures, needed) for the bands in which a set looks for partners.

    `needed` is how many of its signatures any similar set must share.  Empty blocks carry no
    signature; a set with so many of them that a partner might share nothing else adds one.
    """
    n = len(found)
    own = int(np.searchsorted(bounds, n, "right")) - 1
    for band in {own, max(0, own - 1)} if n >= 3 else ():
        largest = bounds[band + 1] - 1
        differ = (largest + 4 * largest // 3) // 7
        count = differ + differ // 4 + 6
        parity = np.zeros(count, np.uint64)
        place = (found % np.uint64(count)).astype(np.int64)
        np.bitwise_xor.at(parity, place, found)
        filled = np.flatnonzero(parity)
        salt = np.uint64(band * 1_000_003 + 17)
        marks = mix(parity[filled] + mix(filled.astype(np.uint64) + (salt << np.uint64(32))))
        needed = count - differ - (count - len(filled))
        if needed < 1:
            marks, needed = np.append(marks, mix(np.array([salt]))), 1
        yield band, marks, needed


def single_shingles(found: np.ndarray):
    """Yield one band with every shingle as a signature; any similar set has three quarters of them."""
    if len(found) >= 3:
        yield 0, found, -(-3 * len(found) // 4)


def pack(batches, buckets: int):
    """Signatures of all texts of a partition, packed by hash range; equal sets go out once.

    Signatures are blocks.  Where the texts come with the group each is in, they are single shingles.
    """
    seen: set[int] = set()
    for batch in batches:
        texts, labels = batch.column(0), batch.column(1).to_pylist() if batch.num_columns > 1 else None
        for start in range(0, len(texts), 500):
            marks, keys, needs, groups = [], [], [], []
            for at, text in enumerate(texts[start:start + 500], start):
                found = shingles(text.as_py())
                key = set_key(found)
                if len(found) < 3 or key in seen:
                    continue
                if len(seen) < 1_000_000:
                    seen.add(key)
                for band, own, needed in single_shingles(found) if labels else blocks(found, size_bands(len(found))):
                    marks.append(own)
                    keys.append(key)
                    groups.append(labels[at] if labels else key)
                    needs.append(band * 2 ** 24 + needed)
            if not marks:
                continue
            owner = np.repeat(np.arange(len(marks), dtype=np.int32), [len(m) for m in marks])
            flat = np.concatenate(marks)
            bucket = (flat >> np.uint64(32)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            flat, owner = flat[order], owner[order]
            keys, needs, groups = (np.array(c, np.int64) for c in (keys, needs, groups))
            rows = []
            for b in np.flatnonzero(np.diff(cuts)):
                part = slice(cuts[b], cuts[b + 1])
                used, local = np.unique(owner[part], return_inverse=True)
                rows.append((int(b), flat[part].tobytes(), local.astype(np.uint16).tobytes(),
                             keys[used].tobytes(), needs[used].tobytes(), groups[used].tobytes() if labels else b""))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 5)],
                names=["bucket", "marks", "owner", "keys", "needs", "groups"])


def shared(batches):
    """Signatures found in sets of at least two groups in this partition's hash ranges, with their number
    of sets.  Without groups each set is one of its own."""
    marks, keys, needs, groups = [], [], [], []
    for batch in batches:
        for row in batch.to_pylist():
            owner = np.frombuffer(row["owner"], np.uint16)
            marks.append(np.frombuffer(row["marks"], np.uint64).view(np.int64))
            keys.append(np.frombuffer(row["keys"], np.int64)[owner])
            needs.append(np.frombuffer(row["needs"], np.int64)[owner])
            groups.append(np.frombuffer(row["groups"], np.int64)[owner] if row["groups"] else keys[-1])
    if not marks:
        return
    marks, keys, needs, groups = map(np.concatenate, (marks, keys, needs, groups))
    ordered = np.sort(marks)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return
    at = np.minimum(np.searchsorted(twice, marks), len(twice) - 1)
    some = np.flatnonzero(twice[at] == marks)
    some = some[np.lexsort((keys[some], marks[some]))]
    m, k = marks[some], keys[some]
    some = some[np.append(True, (m[1:] != m[:-1]) | (k[1:] != k[:-1]))]
    m, g = marks[some], groups[some]
    first = np.flatnonzero(np.append(True, m[1:] != m[:-1]))
    sizes = np.diff(np.append(first, len(m)))
    several = np.repeat(np.minimum.reduceat(g, first) < np.maximum.reduceat(g, first), sizes)
    some, holders = some[several], np.repeat(sizes, sizes)[several]
    for i in range(0, len(some), 100_000):
        part = some[i:i + 100_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array(marks[part]), pa.array(keys[part]), pa.array(needs[part] >> 24),
             pa.array(needs[part] % 2 ** 24), pa.array(holders[i:i + 100_000])],
            names=["mark", "key", "band", "needed", "n"])


def forest(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Edges of a spanning forest of the similar pairs among `sets`, by exact intersections."""
    n = len(sets)
    flat, owner = np.concatenate(sets), np.repeat(np.arange(n), [len(s) for s in sets])
    values, column, counts = np.unique(flat, return_inverse=True, return_counts=True)
    common = counts[column] > 1
    column, owner = np.unique(column[common], return_inverse=True)[1], owner[common]
    width = int(column.max()) + 1 if len(column) else 0
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    both = np.zeros((n, n), np.float32)
    for start in range(0, width, 4096):
        part = slice(*np.searchsorted(column, (start, start + 4096)))
        hot = np.zeros((n, 4096), np.float32)
        hot[owner[part], column[part] - start] = 1
        both += hot @ hot.T
    sizes = np.array([len(s) for s in sets], np.float64)
    similar = 4 * both >= 3 * (sizes[:, None] + sizes - both)
    edges, left = [], np.ones(n, bool)
    for root in range(n):
        if left[root]:
            left[root], queue = False, [root]
            while queue:
                node = queue.pop()
                near = np.flatnonzero(similar[node] & left)
                left[near] = False
                queue += near.tolist()
                edges += [(node, int(k)) for k in near]
    return edges


def dealt(parts: str) -> Column:
    """The part of its family that a text is dealt to, of as many as the column `parts` says."""
    return F.pmod(F.xxhash64("key"), F.col(parts)).cast("int")


def compared(docs: DataFrame, text_col: str, seats: DataFrame) -> DataFrame:
    """Edges (`a`, `b`) that join the similar sets in each group (`family`, `low`, `high`) of `seats`."""
    @F.arrow_udf("binary")
    def hashes(texts: pa.Array) -> pa.Array:
        return pa.array([shingles(t.as_py()).tobytes() for t in texts], pa.binary())

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        # A repeated row may have brought in the same text again.
        sets = {key: found for key, found in zip(group["key"], (np.frombuffer(h, np.uint64) for h in group["hashes"]))
                if set_key(found) == key}
        keys = sorted(sets)
        edges = forest([sets[k] for k in keys])
        return pd.DataFrame({"a": [keys[i] for i, _ in edges], "b": [keys[j] for _, j in edges]}, dtype="int64")

    places = seats.groupBy("source", "key").agg(F.collect_set(F.struct("family", "low", "high")).alias("seats"))
    texts = docs.join(places, "source").select("key", "seats", hashes(text_bytes(text_col)).alias("hashes"))
    return texts.select("key", "hashes", F.inline("seats")).groupBy("family", "low", "high").applyInPandas(
        compare, "a bigint, b bigint")


def rare_signatures(texts: DataFrame, purpose: str) -> DataFrame:
    """(`mark`, `key`): the rarer signatures of the sets that may have a similar partner in another group.

    `texts` has the text as bytes and, for a search by single shingles, the group it is in.
    """
    buckets = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = texts.mapInArrow(lambda batches: pack(batches, buckets),
                              "bucket int, marks binary, owner binary, keys binary, needs binary, groups binary")
    found = packed.repartition(buckets, "bucket").mapInArrow(
        shared, "mark bigint, key bigint, band bigint, needed bigint, n bigint")
    # Similar sets share `needed` signatures or more.  Without its `needed - 1` most frequent ones a set
    # still keeps the rarest that it shares with any partner, while common passages no longer tie
    # unrelated texts together.  The rows ordered here are those of one text.
    own = Window.partitionBy("key", "band")
    return stored(found.select(
        "mark", "key", "needed", F.count(F.lit(1)).over(own).alias("held"),
        F.row_number().over(own.orderBy(F.desc("n"), "mark")).alias("place"))
        .where("held >= needed AND place >= needed").select("mark", "key"), purpose)


def families_of(found: DataFrame) -> DataFrame:
    """(`key`, `family`) of the sets that are tied by the signatures in `found`."""
    return connected(found.select(F.col("key").alias("node"), F.col("mark").alias("key"))).select(
        F.col("node").alias("key"), F.col("label").alias("family"))


def similar_sets(docs: DataFrame, sets: DataFrame, text_col: str) -> DataFrame:
    """Edges (`a`, `b`) between keys of different sets that join all similar ones.

    `sets` has one row for each set: `key` and the `source` of a document in `docs` that holds it.
    """
    found = rare_signatures(docs.select(text_bytes(text_col).alias("text")), "rare-blocks")
    families = families_of(found)
    side = families.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("parts"))
    members = stored(families.join(side, "family").join(sets, "key").withColumn("part", dealt("parts")), "family-members")

    # First every part for itself.  In large families texts also meet where they share a block: each joins
    # a few groups, named by the first of its blocks in as many random orders.
    large = members.where("parts > 1").select("source", "key")
    orders = F.explode(F.array(*[F.struct(F.lit(-1 - k).alias("high"), F.col(f"first{k}").alias("family")) for k in range(ORDERS)]))
    meetings = found.join(large, "key").groupBy("source", "key").agg(
        *[F.min(F.xxhash64("mark", F.lit(k))).alias(f"first{k}") for k in range(ORDERS)]).select(
        "source", "key", orders.alias("seat")).select("source", "key", "seat.*")
    sizes = meetings.groupBy("high", "family").agg(F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("parts"))
    meetings = meetings.join(sizes, ["high", "family"]).withColumn("low", dealt("parts"))
    seats = ["source", "key", "family", "low", "high"]
    first = stored(compared(docs, text_col, members.withColumn("low", F.col("part")).withColumn("high", F.lit(0)).select(seats)
                            .unionByName(meetings.select(seats))), "links")

    # Then the texts of large families that are still in several groups, in families by single shingles.
    groups = connected(first.select(F.explode(F.array("a", "b")).alias("node"), F.col("a").alias("key")))
    apart = members.where("parts > 1").join(groups.withColumnRenamed("node", "key"), "key", "left").select(
        "key", "source", "family", F.coalesce("label", "key").alias("label"))
    several = apart.groupBy("family").agg((F.min("label") < F.max("label")).alias("several")).where("several")
    apart = stored(apart.join(several, "family", "left_semi").drop("family"), "texts-apart")
    if apart.isEmpty():
        return first
    texts = docs.join(apart.select("source", "label"), "source").select(text_bytes(text_col).alias("text"), "label")
    apart = apart.join(families_of(rare_signatures(texts, "rare-shingles")), "key")
    largest = apart.groupBy("family", "label").count().groupBy("family").agg(
        F.max_by("label", F.struct("count", "label")).alias("largest"), F.sum("count").alias("texts"), F.max("count").alias("most"))
    outside = largest.where("most < texts").select(
        "family", "largest", F.ceil(F.col("texts") / PART).cast("int").alias("parts"),
        F.ceil((F.col("texts") - F.col("most")) / PART).cast("int").alias("outer_parts"))
    apart = stored(apart.join(outside, "family"), "second-families")
    rows = apart.withColumn("low", F.explode(F.sequence(F.lit(0), F.col("outer_parts") - 1))).withColumn("high", dealt("parts"))
    outer = apart.where("label != largest").withColumn("low", dealt("outer_parts")).withColumn(
        "high", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return first.unionByName(compared(docs, text_col, rows.unionByName(outer)))


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(`id_col`, `n_shingles`, `component_id`) for every row of `df`.

    `component_id` is the smallest id reachable over links between similar texts, the row's own
    included.  Null texts and texts without words have no shingles and are linked with nothing;
    repeated ids keep a row each.  Rows with a null id take part and get the others' smallest id.
    """
    docs = df.select(F.col(f"`{id_col}`").alias("row_id"), F.col(f"`{text_col}`").alias("text"))
    # Tells rows apart that share an id or have none; rows without an id come last.
    docs = docs.withColumn("source", F.struct(F.col("row_id").isNull().alias("no_id"), "row_id", F.xxhash64("text").alias("text")))

    @F.arrow_udf("struct<n_shingles: bigint, key: bigint>")
    def described(texts: pa.Array) -> pa.Array:
        rows = [(len(s), set_key(s)) for s in (shingles(t.as_py()) for t in texts)]
        return pa.StructArray.from_arrays(
            [pa.array([r[k] for r in rows], pa.int64()) for k in range(2)], names=["n_shingles", "key"])

    keys = stored(add_fields(docs, described(text_bytes()), ["n_shingles", "key"]).drop("text"), "shingle-sets")
    sets = keys.where("n_shingles > 0").groupBy("key").agg(
        F.min("row_id").alias("row_id"), F.min("source").alias("source"))
    edges = similar_sets(docs, sets.select("key", "source"), "text")
    labels = connected(edges.select(F.explode(F.array("a", "b")).alias("node"), F.col("a").alias("key")))
    groups = sets.join(labels.withColumnRenamed("node", "key"), "key", "left").withColumn(
        "label", F.coalesce("label", "key"))
    lowest = groups.groupBy("label").agg(F.min("row_id").alias("component_id"))
    by_key = groups.join(lowest, "label").select("key", "component_id")
    rows = keys.withColumn("key", F.when(F.col("n_shingles") > 0, F.col("key")))
    return rows.join(by_key, "key", "left").select(
        F.col("row_id").alias(id_col), "n_shingles", F.coalesce("component_id", "row_id").alias("component_id"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
