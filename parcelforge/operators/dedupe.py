"""Deterministic de-duplication: first row per key, and rows tied for a key's maximum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sort_key(order_by: Sequence[str | Column]) -> list[Column]:
    """Struct fields that sort ascending with nulls last: (is null, value) per order column."""
    fields = []
    for i, c in enumerate(order_by):
        c = F.col(c) if isinstance(c, str) else c
        fields += [c.isNull().alias(f"_null{i}"), c.alias(f"_value{i}")]
    return fields


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """Keep, for each key, the whole first row in ascending `order_by` order, nulls last.

    Null keys form one group.  The order must be total for the result to be deterministic.
    The work is one `min` over a struct of (sort key, row), an ordinary aggregate that Spark
    combines on the map side; unlike a ranking window it never brings all rows of a hot key
    to one task.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("_row")
    best = F.min(F.struct(*_sort_key(order_by), row)).alias("_best")
    return df.groupBy(*keys).agg(best).select("_best._row.*")


def rows_at_max(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows whose `value` equals the largest non-null `value` of their key; ties all stay.

    Rows with a null key or a null value never qualify.  The maximum is a partial
    aggregate and the rows are matched back with an equi-join on (keys, value), which
    AQE splits when a key is skewed.
    """
    present = df.where(F.col(value).isNotNull())
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    top = present.groupBy(*keys).agg(F.max(value).alias(value))
    return present.join(top, [*keys, value], "left_semi")
