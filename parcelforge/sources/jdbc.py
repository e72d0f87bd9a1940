"""Read a roll table through a JDBC connection, split into id ranges read in parallel.

Connection settings (URL, user, password, driver) come only from the caller.  Spark issues one
query per range of `partition_column`; rows below the first or above the last bound fall into
the outer ranges, so every row is read once whatever the number of ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_jdbc_table(spark: SparkSession, url: str, table: str, schema: StructType,
                    partition_column: str, num_partitions: int, properties: dict,
                    lower: int | None = None, upper: int | None = None) -> DataFrame:
    """Read `table` with the declared `schema`, split on `partition_column` into ranges.

    Without bounds, the minimum and maximum of the column are asked from the database first.
    """
    if lower is None or upper is None:
        bounds = spark.read.jdbc(
            url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b",
            properties=properties).first()
        lower, upper = bounds["lo"] or 0, bounds["hi"] or 0
    df = spark.read.jdbc(url, table, column=partition_column, lowerBound=int(lower),
                         upperBound=int(upper) + 1, numPartitions=max(1, num_partitions),
                         properties=properties)
    by_name = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(by_name[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema])
