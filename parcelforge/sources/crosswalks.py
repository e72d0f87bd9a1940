"""The store of issued account numbers: one committed version for each run that issued any.

A version's folder holds only the entries it added, so a small run writes a small file however many
accounts there are.  Every `FULL_EVERY`th version also holds a full copy, which bounds the number of
folders that a read has to open.  Each entry carries the version that issued it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelforge.schemas import CROSSWALK
from parcelforge.sources.versions import VersionLog

# Parts of a version's folder: the entries it added, and now and then all entries up to it.
ADDED, FULL = "added_accounts", "crosswalk"
FULL_EVERY = 20

ENTRIES = T.StructType([*CROSSWALK.fields, T.StructField("version", T.LongType())])


def crosswalk_history(store: VersionLog, version: int | None = None) -> DataFrame:
    """(`version`, `county_record_id`, `ce_account_number`) of every entry up to `version` (default:
    the newest): the first version that holds it.  Versions that added nothing have no rows."""
    def part(number: int, name: str) -> DataFrame:
        rows = store.spark.read.schema(ENTRIES).parquet(f"{store.folder(number)}/{name}")
        # A full copy without version numbers counts as added by its own version.
        return rows.select(F.coalesce("version", F.lit(number)).cast("bigint").alias("version"), *CROSSWALK.fieldNames())

    parts = []
    for number in reversed([v for v in store.versions() if version is None or v <= version]):
        if store.holds(number, FULL):
            parts.append(part(number, FULL))
            break
        parts.append(part(number, ADDED))
    if not parts:
        return store.spark.createDataFrame([], ENTRIES).select("version", *CROSSWALK.fieldNames())
    return reduce(DataFrame.union, parts)


def current_crosswalk(store: VersionLog, first_crosswalk: DataFrame) -> tuple[int, DataFrame]:
    """(version, crosswalk) of the newest commit in `store`; (0, `first_crosswalk`) before any.

    Import runs, publications and the account stream can share one store: each starts from its newest
    version and only one can commit the next, so no two of them issue one number.
    """
    latest = store.latest()
    if latest is None:
        return 0, first_crosswalk
    return latest[0], crosswalk_history(store, latest[0]).select(*CROSSWALK.fieldNames())


def write_entries(store: VersionLog, base: int, folder: str, added: DataFrame) -> None:
    """Write the entries that version `base` + 1 adds below its run folder, before its commit."""
    version = base + 1
    added = added.select(*CROSSWALK.fieldNames(), F.lit(version).cast("bigint").alias("version"))
    added.write.parquet(f"{folder}/{ADDED}")
    if version % FULL_EVERY == 0:
        stored = store.spark.read.schema(ENTRIES).parquet(f"{folder}/{ADDED}")
        crosswalk_history(store, base).unionByName(stored).write.parquet(f"{folder}/{FULL}")


def publish_entries(store: VersionLog, added: DataFrame) -> int:
    """Commit `added` as the next version of `store` and return its number."""
    latest = store.latest()
    base = latest[0] if latest else 0
    name, folder = store.new_run()
    write_entries(store, base, folder, added)
    return store.commit(base, name)
