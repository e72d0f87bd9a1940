"""Exactly-once publication of micro-batch results.

Each micro-batch writes its rows to a private folder and then commits version
`batch_id + 1` of a `VersionLog`.  When Spark replays a batch after a failure, the commit
of the first attempt is found and the replay is skipped, so a batch is published once.
Readers only see committed batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from parcelforge.sources.versions import ConcurrentRunError, VersionLog


def publish_batch(spark: SparkSession, root: str, batch_id: int,
                  write: Callable[[str], None]) -> bool:
    """Run `write(folder)` for a batch not yet committed, then commit it; False on replay."""
    log = VersionLog(spark, root)
    if batch_id + 1 in log.versions():
        return False
    name, folder = log.new_run()
    write(folder)
    try:
        log.commit(batch_id, name)
    except ConcurrentRunError:
        return False
    return True


def committed_folders(spark: SparkSession, root: str, full_every: int | None = None) -> list[tuple[int, str]]:
    """(batch id, folder) of the committed batches, in batch order.

    With `full_every`, each batch for which `is_full` holds repeats all that earlier ones left, so
    only the last such batch and its successors are returned.
    """
    log = VersionLog(spark, root)
    batches = [v - 1 for v in log.versions()]
    if full_every:
        start = max((b for b in batches if is_full(b, full_every)), default=0)
        batches = [b for b in batches if b >= start]
    return [(b, log.folder(b + 1)) for b in batches]


def is_full(batch_id: int, full_every: int) -> bool:
    """Whether a batch holds the whole result so far: each `full_every`-th one does."""
    return (batch_id + 1) % full_every == 0


def read_committed(spark: SparkSession, root: str, sub: str, schema, full_every: int | None = None) -> DataFrame:
    """The union of `sub` below the `committed_folders` (empty when there is none)."""
    paths = [f"{folder}/{sub}" for _, folder in committed_folders(spark, root, full_every)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
