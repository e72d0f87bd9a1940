"""Nested columns as flat, dotted columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _flat(prefix: str, dtype) -> list[Column]:
    if isinstance(dtype, StructType):
        return [c for f in dtype.fields for c in _flat(f"{prefix}.{f.name}", f.dataType)]
    path = ".".join(f"`{part}`" for part in prefix.split("."))
    return [F.col(path).alias(prefix)]


def flatten(df: DataFrame) -> DataFrame:
    """Turn every struct column into one column per leaf, named by its dotted path
    (`properties.PRINTKEY`); arrays and other columns stay whole."""
    return df.select(*[c for f in df.schema.fields for c in _flat(f.name, f.dataType)])
