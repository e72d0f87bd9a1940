"""Exact duplicates by merging sorted runs of text digests.

Every partition sorts the digests of its texts into a run and keeps one entry for each digest: the
best id and the number of copies.  Partitions then merge their runs in rounds.  A round settles a few
bits of the digest: partitions whose numbers differ in these bits alone exchange pieces of their runs,
and each merges the pieces it receives, again with one entry for each digest.  After the last round a
partition holds the whole group of every digest whose low bits are its number.  So no task ever holds
more than its share, and a text with a billion copies is one entry from the first run on.

Entries compare by all 32 bytes of the SHA-256 digest; only texts with equal digests share a group.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelforge.llm.byte_keys import bytes_number, id_bytes, joined, number_bytes, split
from parcelforge.llm.frames import read_table, stored, text_bytes

DIGEST = 32
# A round settles this many bits, so that a partition merges the pieces of eight others.
ROUND_BITS = 3
# Entries of one stored piece of a run, 57 bytes each.
PIECE = 500_000
# Bits of monotonically_increasing_id below the partition's number.
ROW_BITS = 33

RUNS = "slot int, entries binary, copies binary"
GROUPS = "digest binary, keep_id bigint, keep_row bigint, copies bigint"


def merged(entries: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge the sorted runs in `entries` and keep each digest's first entry with all its copies.

    The stable sort finds runs that are in order already and merges these.
    """
    order = np.argsort(entries, kind="stable")
    entries, copies = entries[order], copies[order]
    digests = split(entries)[:, :DIGEST]
    first = np.flatnonzero(np.append(True, (digests[1:] != digests[:-1]).any(axis=1)))
    return entries[first], np.add.reduceat(copies, first)


def pieces(slot: int, entries: np.ndarray, copies: np.ndarray, mask: int) -> Iterator[pa.RecordBatch]:
    """Cut a run by the digest bits in `mask`; each piece goes to the slot that has these bits."""
    low_bits = bytes_number(split(entries)[:, DIGEST - 8:DIGEST])
    to = (slot & ~mask) | (low_bits & mask)
    for target in np.unique(to):
        own = np.flatnonzero(to == target)
        for start in range(0, len(own), PIECE):
            part = own[start:start + PIECE]
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(target)], pa.int32()), pa.array([entries[part].tobytes()], pa.binary()),
                 pa.array([copies[part].tobytes()], pa.binary())], names=["slot", "entries", "copies"])


def copy_groups(keys: DataFrame, largest: bool) -> DataFrame:
    """(`digest`, `keep_id`, `keep_row`, `copies`) of every digest that several rows of `keys` share.

    `keys` has `digest`, `id` and the unique `row`.  The largest or smallest id is kept; among rows
    with the same id it is the lowest `row`, and a null id only if there is no other.
    """
    bits = max(1, int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length()
    masks = [(1 << min(start + ROUND_BITS, bits)) - (1 << start) for start in range(0, bits, ROUND_BITS)]
    width = DIGEST + 17

    def first_runs(batches):
        slot = TaskContext.get().partitionId() % (1 << bits)
        for batch in batches:
            if len(batch):
                digests = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8).reshape(-1, DIGEST)
                rows = number_bytes(batch.column(2).to_numpy(zero_copy_only=False))
                entries = joined(digests, id_bytes(batch.column(1), largest), rows)
                yield from pieces(slot, *merged(entries, np.ones(len(entries), np.int64)), masks[0])

    def runs_by_slot(batches) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        runs = defaultdict(list)
        for batch in batches:
            for slot, entries, copies in zip(*(column.to_pylist() for column in batch.columns)):
                runs[slot].append((np.frombuffer(entries, f"S{width}"), np.frombuffer(copies, np.int64)))
        for slot, found in sorted(runs.items()):
            yield slot, *merged(*map(np.concatenate, zip(*found)))

    def exchange(mask: int):
        def merge(batches):
            for slot, entries, copies in runs_by_slot(batches):
                yield from pieces(slot, entries, copies, mask)
        return merge

    def finish(batches):
        for _, entries, copies in runs_by_slot(batches):
            several = copies > 1
            fields, copies = split(entries[several]), copies[several]
            ids = bytes_number(fields[:, DIGEST + 1:DIGEST + 9])
            yield pa.RecordBatch.from_arrays(
                [pa.array([d.tobytes() for d in fields[:, :DIGEST]], pa.binary()),
                 pa.array(~ids if largest else ids, pa.int64(), mask=fields[:, DIGEST] == 1),
                 pa.array(bytes_number(fields[:, DIGEST + 9:])), pa.array(copies)],
                names=["digest", "keep_id", "keep_row", "copies"])

    runs = keys.select("digest", "id", "row").mapInArrow(first_runs, RUNS).repartitionById(1 << bits, "slot")
    for mask in masks[1:]:
        runs = runs.mapInArrow(exchange(mask), RUNS).repartitionById(1 << bits, "slot")
    return runs.mapInArrow(finish, GROUPS)


def exact_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "largest") -> DataFrame:
    """(`id_col`, `keep_id`, `group_size`, `kept`, `text_sha256`) for every row of `df`.

    Texts are equal when they are identical after lower-casing A-Z; null counts as empty text.  Of
    equal texts the row with the largest (or `keep="smallest"`) id stays.  Exactly one row of a group
    is `kept`, also when ids repeat; a row with a null id stays only if the whole group has none.
    Ids are whole numbers.  Other columns are not read, whatever their names.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError("keep must be 'largest' or 'smallest'")

    @F.arrow_udf("binary")
    def digest(texts: pa.Array) -> pa.Array:
        return pa.array([sha256((t.as_py() or b"").lower()).digest() for t in texts], pa.binary())

    # The stored row numbers stay the same however often a task is repeated.
    keys = stored(df.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), digest(text_bytes(text_col)).alias("digest"),
                            F.monotonically_increasing_id().alias("row")), "text-digests")
    groups = stored(copy_groups(keys, keep == "largest"), "copy-groups")
    # A group's answer goes to each partition that holds copies, so no key collects all of them.
    keys = keys.withColumn("part", F.shiftright("row", ROW_BITS))
    answers = keys.select("digest", "part").distinct().join(groups, "digest")
    found = F.col("copies").isNotNull()
    return keys.join(answers, ["digest", "part"], "left").select(
        F.col("id").alias(id_col),
        F.when(found, F.col("keep_id")).otherwise(F.col("id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("bigint").alias("group_size"),
        (~found | (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group of exact copies of every document."""
    return exact_duplicates(read_table(spark, folder, "documents"))
