"""Follow the roll change log as a stream: per-parcel change counts and first and last times.

Late rows (a time earlier than rows logged before them) are counted, never dropped, so the
stream has no watermark.  A change id delivered again after a restart is dropped by
`dropDuplicates` on the id, whose state lives in the checkpoint.  The per-parcel state is a
count, a minimum, a maximum and the set of change days, which is bounded by the calendar
even for a parcel with a large share of all changes.

A micro-batch publishes the parcels that it changed; every `FULL_EVERY`-th one publishes all
parcels, so readers never open more than that many batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelforge import schemas
from parcelforge.sources.files import stream_parquet
from parcelforge.streaming.batches import is_full, publish_batch, read_committed

KEYS = ["swis", "parcel_id"]

# Part of the stored format: readers and later runs of one stream must use the same value.
FULL_EVERY = 20

CHANGE_SUMMARY = T.StructType([
    T.StructField("swis", T.StringType()), T.StructField("parcel_id", T.LongType()),
    T.StructField("changes", T.LongType()), T.StructField("first_change", T.TimestampNTZType()),
    T.StructField("last_change", T.TimestampNTZType()), T.StructField("change_days", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


def change_summary(changes: DataFrame) -> DataFrame:
    """Per parcel: all changes, first and last non-null time, distinct non-null change days."""
    return changes.dropDuplicates(["change_id"]).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("changes"), F.min("last_modified").alias("first_change"),
        F.max("last_modified").alias("last_change"),
        F.size(F.collect_set(F.to_date("last_modified"))).cast("long").alias("change_days"))


def run_change_stream(spark: SparkSession, track_mgr_path: str, state_dir: str,
                      files_per_batch: int | None = None, available_now: bool = True,
                      counted: Column | None = None):
    """Start (or restart from its checkpoint) the change-log stream below `state_dir`.

    `counted` limits it to the changes for which it holds; a restart must use the same one.

    With `available_now` the stream processes what has arrived and stops; otherwise it runs
    until stopped, with a micro-batch every ten seconds.
    """
    source = stream_parquet(spark, track_mgr_path, schemas.TRACK_MGR, files_per_batch)
    if counted is not None:
        source = source.where(counted)
    out = f"{state_dir}/summaries"

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        if is_full(batch_id, FULL_EVERY):
            earlier = read_committed(batch.sparkSession, out, "rows", CHANGE_SUMMARY, FULL_EVERY)
            rows = latest_summaries(earlier.unionByName(rows))
        publish_batch(spark, out, batch_id, lambda folder: rows.write.parquet(f"{folder}/rows"))

    writer = (change_summary(source).writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", f"{state_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def latest_summaries(rows: DataFrame) -> DataFrame:
    """Each parcel's row from the latest batch that has one."""
    latest = F.max_by(F.struct("changes", "first_change", "last_change", "change_days", "batch_id"), "batch_id")
    return rows.groupBy(*KEYS).agg(latest.alias("_s")).select(*KEYS, "_s.*")


def change_stream_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current per-parcel summary, from the committed batches."""
    rows = read_committed(spark, f"{state_dir}/summaries", "rows", CHANGE_SUMMARY, FULL_EVERY)
    return latest_summaries(rows).drop("batch_id")


# Tables whose changes alter what a property import says about a parcel.
IMPORT_TABLES = ("PARCEL", "OWNER", "PARCEL_TO_OWNER")


def accounts_to_refresh(spark: SparkSession, track_mgr_path: str, import_file: DataFrame, import_date,
                        state_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Accounts of an import file whose parcel or owners changed after its date.

    The changes since `import_date` are followed as a stream below `state_dir`, with a state of their own
    for each date; a later call continues from the last committed position.  `import_file` has
    one line for each county record.
    """
    state = f"{state_dir}/since-{import_date}"
    counted = F.col("table_name").isin(*IMPORT_TABLES) & (F.to_date("last_modified") > F.lit(import_date))
    run_change_stream(spark, track_mgr_path, state, files_per_batch, counted=counted)
    changed = change_stream_result(spark, state).groupBy("parcel_id").agg(
        F.sum("changes").alias("changes"), F.min("first_change").alias("first_change"), F.max("last_change").alias("last_change"))
    return import_file.join(changed, "parcel_id").select(
        "county_record_id", "ce_account_number", "parcel_id", "changes", "first_change", "last_change")


# SQL (DuckDB) stating what the stream's final result is. ---------------------------------

PARCEL_CHANGE_STREAM_SQL = """
SELECT swis, parcel_id, count(*) AS changes, min(last_modified) AS first_change,
       max(last_modified) AS last_change, count(DISTINCT CAST(last_modified AS DATE)) AS change_days
FROM (SELECT DISTINCT ON (change_id) * FROM track_mgr) GROUP BY swis, parcel_id
"""

ACCOUNTS_TO_REFRESH_SQL = f"""
WITH f AS (SELECT * FROM import_history WHERE import_date = (SELECT max(import_date) FROM import_history)
           QUALIFY row_number() OVER (PARTITION BY county_record_id ORDER BY seq DESC) = 1),
c AS (SELECT DISTINCT ON (change_id) * FROM track_mgr WHERE table_name IN {IMPORT_TABLES})
SELECT f.county_record_id, f.ce_account_number, f.parcel_id, count(*) AS changes,
       min(c.last_modified) AS first_change, max(c.last_modified) AS last_change
FROM f JOIN c ON c.parcel_id = f.parcel_id AND CAST(c.last_modified AS DATE) > f.import_date GROUP BY ALL
"""
