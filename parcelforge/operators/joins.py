"""Joins on crowded keys, and joins and column renames for refreshing one file from another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelforge.operators.dedupe import first_per_key


def spread_join(left: DataFrame, right: DataFrame, keys: Sequence[str], matches: str,
                block: int = 10_000) -> DataFrame:
    """Inner join on `keys` (never null) that deals the pairs of a crowded key over many tasks.

    Both sides of a key are cut into blocks of about `block` rows, and every two blocks meet under a
    join key of their own.  `matches` names an added column: the number of `right` rows of the key.
    The other columns of the two sides must differ.
    """
    def sizes(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))

    def blocks(rows: str):
        return F.ceil(F.col(rows) / block).cast("int")

    common = sizes(left, "_left_rows").join(sizes(right, matches), list(keys))

    def dealt(side: DataFrame, own: str, own_rows: str, other: str, other_rows: str) -> DataFrame:
        place = F.pmod(F.xxhash64(*side.columns), blocks(own_rows)).cast("int")
        return side.join(common, list(keys)).withColumn(own, place).withColumn(
            other, F.explode(F.sequence(F.lit(0), blocks(other_rows) - 1)))

    rows = dealt(left, "_left_block", "_left_rows", "_right_block", matches).drop("_left_rows")
    others = dealt(right, "_right_block", matches, "_left_block", "_left_rows").drop("_left_rows", matches)
    return rows.join(others, [*keys, "_left_block", "_right_block"]).drop("_left_block", "_right_block")


def left_join_suffixed(left: DataFrame, right: DataFrame, on: Sequence[str],
                       suffixes: tuple[str, str] = ("_left", "_right")) -> DataFrame:
    """Left join on `on`; non-key columns present on both sides get a suffix on each side."""
    shared = (set(left.columns) & set(right.columns)) - set(on)
    left = left.withColumnsRenamed({c: c + suffixes[0] for c in shared})
    right = right.withColumnsRenamed({c: c + suffixes[1] for c in shared})
    return left.join(right, list(on), "left")


def drop_matching_columns(df: DataFrame, marker: str, also: Sequence[str] = ()) -> DataFrame:
    """Drop every column whose name contains `marker`, and the columns in `also` if present."""
    return df.drop(*[c for c in df.columns if marker in c or c in also])


def rename_matching_columns(df: DataFrame, marker: str) -> DataFrame:
    """Remove `marker` from every column name."""
    return df.withColumnsRenamed({c: c.replace(marker, "") for c in df.columns if marker in c})


def refresh_file(old: DataFrame, new: DataFrame, key: str, new_key: str | None = None,
                 order_by: Sequence[str] = ("seq",), drop: Sequence[str] = ("seq",)) -> DataFrame:
    """Keep `old`'s keys, one row each, taking every shared column from `new`.

    `new` is matched on `new_key` (default `key`), cast to text on both sides.  Each side
    keeps its first row per key in `order_by` order *before* the join, so the join is one
    to one.  A key missing from `new` gets nulls in the new columns, never the old values;
    keys only in `new` are dropped, and so are the `drop` columns (line numbers).  The result
    has the key and the old-only columns first, then `new`'s columns.
    """
    new_key = new_key or key
    old = first_per_key(old.withColumn(key, F.col(key).cast("string")), [key], [*order_by]).drop(*drop)
    new = new.withColumn(key, F.col(new_key).cast("string"))
    new = first_per_key(new, [key], [*order_by]).drop(*drop)
    marker_old, marker_new = "_old_side", "_new_side"
    joined = left_join_suffixed(old, new, [key], (marker_old, marker_new))
    return rename_matching_columns(drop_matching_columns(joined, marker_old), marker_new)
