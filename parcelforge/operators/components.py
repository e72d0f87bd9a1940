"""Groups of rows that are tied together by shared keys, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelforge.session import stage


def _shared(pairs: DataFrame) -> DataFrame:
    """The distinct (`node`, `key`) pairs whose key has several nodes, stored in the shared folder."""
    several = pairs.groupBy("key").agg((F.min("node") < F.max("node")).alias("several")).where("several").select("key")
    return stage(pairs.join(several, "key", "left_semi").distinct(), "shared-keys")


def connected(members: DataFrame) -> DataFrame:
    """(`node`, `label`) of every node of `members` (`node`, `key`) that shares a key with another one.

    Nodes are whole numbers; those with an equal key are tied, and `label` is the smallest node
    reachable.  A key's members are never paired with each other.  Each pass replaces every node by the
    first one it shares a key with and drops keys that have one node left.  Nodes are ordered by a
    hash (one to one for whole numbers), so that a constant share of them disappears in each pass,
    also along a chain, and the work of all passes is a small multiple of the first one's.
    """
    members = members.where("node IS NOT NULL AND key IS NOT NULL").select(
        F.col("node").alias("id"), F.xxhash64(F.col("node").cast("bigint")).alias("node"), "key")
    links = _shared(members.select("node", "key"))
    passes = []
    while not passes or not links.isEmpty():
        lowest = links.groupBy("key").agg(F.min("node").alias("lowest"))
        moved = stage(links.join(lowest, "key").groupBy("node").agg(F.min("lowest").alias("label")), "moved-nodes")
        passes.append(moved)
        links = _shared(links.join(moved, "node").select(F.col("label").alias("node"), "key"))
    labels = passes.pop()
    while passes:
        later = labels.select(F.col("node").alias("label"), F.col("label").alias("later"))
        labels = passes.pop().join(later, "label", "left").select("node", F.coalesce("later", "label").alias("label"))
    named = stage(members.select("id", "node").distinct().join(labels, "node").select("id", "label"), "labels")
    smallest = named.groupBy("label").agg(F.min("id").alias("smallest"))
    return named.join(smallest, "label").select(F.col("id").alias("node"), F.col("smallest").alias("label"))
