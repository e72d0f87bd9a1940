"""Typed snapshots of expensive results, reused until a refresh is asked for.

A snapshot is a committed version of a `VersionLog`: readers see only complete snapshots,
and the types come from the declared schema, so text keeps its leading zeros.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parcelforge.sources.versions import VersionLog


def snapshot_or_load(spark: SparkSession, root: str, build: Callable[[], DataFrame],
                     schema: StructType, partition_by: Sequence[str] = (),
                     refresh: bool = False, sort_by: Sequence[str] = (),
                     check: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """The newest snapshot below `root`, or a new one built by `build()` when there is none
    or `refresh` is set.  Each written file is sorted by `sort_by` (no extra shuffle).
    Partition columns come back in the schema's column order.  `check` gets the stored rows before
    they become visible; if it raises, no snapshot is committed."""
    log = VersionLog(spark, root)
    latest = log.latest()
    if latest is None or refresh:
        base = latest[0] if latest else 0
        name, folder = log.new_run()
        rows = build().select(*schema.fieldNames())
        if sort_by:
            rows = rows.sortWithinPartitions(*sort_by)
        rows.write.partitionBy(*partition_by).parquet(f"{folder}/data")
        if check:
            check(spark.read.schema(schema).parquet(f"{folder}/data"))
        log.commit(base, name)
        latest = log.latest()
    return spark.read.schema(schema).parquet(f"{latest[1]}/data").select(*schema.fieldNames())


def publish_version(spark: SparkSession, root: str, df: DataFrame, schema: StructType,
                    part: str = "data") -> DataFrame:
    """Write `df` as `part` of the next version below `root` and return it read back from there.

    The previous versions stay readable; `VersionLog(spark, root).folder(n)` finds them.
    """
    log = VersionLog(spark, root)
    latest = log.latest()
    name, folder = log.new_run()
    df.select(*schema.fieldNames()).write.parquet(f"{folder}/{part}")
    version = log.commit(latest[0] if latest else 0, name)
    return spark.read.schema(schema).parquet(f"{log.folder(version)}/{part}")
