"""Issue account numbers to address records as they arrive in a stream.

An id gets its account the first time it is seen: ids of the crosswalk keep theirs, other
ids get the next numbers after the high-water mark.  `dropDuplicates` on the id (state in the
checkpoint) makes a repeated feature or a replayed file invisible.  Each micro-batch commits its
accounts to the crosswalk store before anything can read them.  A replayed batch finds them there,
so a restart never issues a second number, and import runs may use the same store meanwhile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelforge import schemas
from parcelforge.plans.ids import assign_and_publish
from parcelforge.sources.crosswalks import current_crosswalk
from parcelforge.sources.files import stream_parquet
from parcelforge.sources.snapshots import snapshot_or_load
from parcelforge.sources.versions import VersionLog
from parcelforge.streaming.batches import publish_batch, read_committed

ISSUED = T.StructType([
    T.StructField("county_record_id", T.LongType()), T.StructField("ce_account_number", T.StringType()),
    T.StructField("is_new", T.BooleanType()),
])

# Times a batch starts again when another writer commits accounts first.
ATTEMPTS = 10


def run_id_stream(spark: SparkSession, address_points_path: str, crosswalk: DataFrame,
                  state_dir: str, municipality: str | None = "LAKEVIEW CITY",
                  files_per_batch: int | None = None, available_now: bool = True,
                  accounts_dir: str | None = None):
    """Start (or restart) the account-issuing stream below `state_dir`.

    `accounts_dir` is the crosswalk store, shared with import runs or (by default) the stream's own;
    `crosswalk` counts only while that store is empty.  Accounts known at the stream's first start
    are stored once; `is_new` marks all others, also after restarts.
    """
    store = accounts_dir or f"{state_dir}/crosswalk"
    known = snapshot_or_load(spark, f"{state_dir}/known", lambda: current_crosswalk(
        VersionLog(spark, store), crosswalk)[1], schemas.CROSSWALK)
    points = stream_parquet(spark, address_points_path, schemas.ADDRESS_POINTS, files_per_batch)
    if municipality is not None:
        points = points.where(F.col("properties.MCDNAME") == municipality)
    first_seen = points.select("id").dropDuplicates(["id"])
    out = f"{state_dir}/accounts"

    def publish(batch: DataFrame, batch_id: int) -> None:
        def write(folder: str) -> None:
            batch.select("id").distinct().write.parquet(f"{folder}/ids")
            seen = spark.read.schema("id long").parquet(f"{folder}/ids")
            assigned = assign_and_publish(seen, known, store, attempts=ATTEMPTS).drop("is_new")
            earlier = known.select("county_record_id", F.lit(False).alias("is_new"))
            assigned.join(earlier, "county_record_id", "left").select(
                "county_record_id", "ce_account_number", F.coalesce("is_new", F.lit(True)).alias("is_new")
            ).write.parquet(f"{folder}/rows")

        publish_batch(spark, out, batch_id, write)

    writer = (first_seen.writeStream.outputMode("append").foreachBatch(publish)
              .option("checkpointLocation", f"{state_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def issued_accounts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every account the stream has committed: one row per id seen."""
    return read_committed(spark, f"{state_dir}/accounts", "rows", ISSUED)
