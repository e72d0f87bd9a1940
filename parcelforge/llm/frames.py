"""Small DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelforge.session import fresh_dir

# One white-space character as the word rules of this package see it: space, or \t \n \v \f \r.
# Python's bytes.split() cuts at exactly these, so words are taken from UTF-8 bytes.
SPACE = "[ \\x09-\\x0D]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` below `folder`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_bytes(column: str = "text") -> Column:
    """The text as UTF-8 bytes; Python workers then skip decoding it."""
    return F.col(f"`{column}`").cast("binary")


def add_fields(df: DataFrame, struct: Column, names: Sequence[str]) -> DataFrame:
    """Append the fields `names` of `struct`; input columns with those names are replaced."""
    taken = {n.lower() for n in names}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in taken]
    packed = df.select(*kept, struct.alias("_added_fields"))
    return packed.select(*kept, *[F.col(f"_added_fields.{n}").alias(n) for n in names])


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to a new folder in the shared checkpoint folder and read it back.

    Later steps and retried tasks read the stored rows, so lost executors cost nothing twice.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(column: str, parts: int) -> Column:
    """The row's fold: crc32 of the column as text, modulo `parts`."""
    return F.crc32(F.col(f"`{column}`").cast("string").cast("binary")) % parts
