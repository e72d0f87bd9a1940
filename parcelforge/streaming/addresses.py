"""Match address points arriving as a stream to the roll parcel of their print key.

The roll side (one parcel per print key) is stored once per start.  Each point id is matched once
(`dropDuplicates` on the id).  A micro-batch stores its points and joins them as an ordinary batch
query, where adaptive execution splits a print key that many points share; a streaming join
would send them all to one task.  Batches are published exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelforge import schemas
from parcelforge.session import stage
from parcelforge.sources.files import stream_parquet
from parcelforge.streaming.batches import publish_batch, read_committed

POINT_SCHEMA = "id bigint, print_key string"
MATCH_SCHEMA = "id bigint, parcel_id bigint"


def parcel_per_print_key(parcel: DataFrame) -> DataFrame:
    """Per non-null print key, the parcel of lowest (swis, parcel_id)."""
    return (parcel.where(F.col("print_key").isNotNull()).groupBy("print_key")
            .agg(F.min(F.struct("swis", "parcel_id")).alias("_p"))
            .select("print_key", "_p.parcel_id"))


def run_address_match_stream(spark: SparkSession, address_points_path: str, parcel: DataFrame,
                             state_dir: str, municipality: str | None = "LAKEVIEW CITY",
                             files_per_batch: int | None = None, available_now: bool = True):
    """Start (or restart) the address matching stream below `state_dir`."""
    points = stream_parquet(spark, address_points_path, schemas.ADDRESS_POINTS, files_per_batch)
    if municipality is not None:
        points = points.where(F.col("properties.MCDNAME") == municipality)
    first_seen = points.select("id", F.col("properties.PRINTKEY").alias("print_key")).dropDuplicates(["id"])
    parcels = stage(parcel_per_print_key(parcel), "parcel-per-print-key")

    def publish(batch: DataFrame, batch_id: int) -> None:
        def write(folder: str) -> None:
            batch.write.parquet(f"{folder}/points")
            arrived = spark.read.schema(POINT_SCHEMA).parquet(f"{folder}/points")
            arrived.join(parcels, "print_key", "left").select("id", "parcel_id").write.parquet(f"{folder}/rows")

        publish_batch(spark, f"{state_dir}/matches", batch_id, write)

    writer = (first_seen.writeStream.outputMode("append").foreachBatch(publish)
              .option("checkpointLocation", f"{state_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def address_matches(spark: SparkSession, state_dir: str) -> DataFrame:
    """The matches of all committed batches."""
    return read_committed(spark, f"{state_dir}/matches", "rows", MATCH_SCHEMA)


# SQL (DuckDB) stating what the stream's final result is. ---------------------------------

ADDRESS_STREAM_MATCH_SQL = """
WITH pk AS (SELECT print_key, parcel_id FROM parcel WHERE print_key IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY print_key ORDER BY swis, parcel_id) = 1)
SELECT DISTINCT a.id, pk.parcel_id
FROM address_points a LEFT JOIN pk ON pk.print_key = a.properties.PRINTKEY
WHERE a.properties.MCDNAME = 'LAKEVIEW CITY'
"""
