"""Small file-system questions asked through Hadoop's FileSystem, so any scheme works."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(sc._jsc.hadoopConfiguration()), p


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether `path` is a folder."""
    fs, p = _fs(spark, path)
    return fs.getFileStatus(p).isDirectory()


def stream_parquet(spark: SparkSession, path: str, schema: StructType,
                   files_per_batch: int | None = None) -> DataFrame:
    """A streaming read of a Parquet table that is a folder of files or a single file.

    New files dropped into the folder are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_dir(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)
