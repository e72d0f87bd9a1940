"""Scans in one global order without a single-task window.

A global `row_number()` or running maximum over an unpartitioned window sends every row to
one task.  Here the order column is cut into ranges of about equal size, the small per-range
summary is folded into offsets, and each range is then scanned on its own.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _numbers(values: list) -> str:
    return ",".join(map(str, values))


class Ranges:
    """Slices of about equal size of an order column (a number, date or time).

    The slices are cut at approximate quantiles, computed once and kept in every plan as one literal: a
    lost executor or a second read cannot move a row to another range, and no copy is stored.
    """

    def __init__(self, df: DataFrame, order_col: str, ranges: int | None = None):
        n = max(1, ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        self.type = df.schema[order_col].dataType.simpleString()
        found = None
        if n > 1:
            shares = F.split(F.lit(_numbers([i / n for i in range(1, n)])), ",").cast("array<double>")
            quantiles = df.agg(F.percentile_approx(order_col, shares, max(10_000, 4 * n)).alias("cuts"))
            found = quantiles.select(F.array_join(F.array_distinct("cuts").cast("array<string>"), ",")).first()[0]
        self.cuts = found.split(",") if found else []

    def of(self, value: Column) -> Column:
        """Number of cuts below `value`, found by halving: the expression holds one step for each power
        of two, however many ranges there are."""
        if not self.cuts:
            return F.lit(0)
        cuts = F.split(F.lit(",".join(self.cuts)), ",").cast(f"array<{self.type}>")
        steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(self.cuts).bit_length()))])
        return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
            F.get(cuts, at + step - 1) < value, at + step).otherwise(at))

    def cut(self, number: int) -> Column:
        """The highest value of range `number`, for all ranges but the last."""
        return F.lit(self.cuts[number]).cast(self.type)


def _in_ranges(df: DataFrame, order_col: str, ranges: int | None) -> DataFrame:
    """Tag each row with `_range`, its slice of `order_col`."""
    return df.withColumn("_range", Ranges(df, order_col, ranges).of(F.col(order_col)))


def number_rows(df: DataFrame, order_col: str, name: str = "row_no",
                ranges: int | None = None) -> DataFrame:
    """Add `name` = 1, 2, ... in ascending `order_col` order, with no gap.

    `order_col` must be unique and not null.  The per-range counts form a table with one
    row per range, whose size is fixed by `ranges`; it is broadcast to offset each range.
    """
    ranged = _in_ranges(df, order_col, ranges)
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_range").orderBy(order_col)
    return (ranged.join(F.broadcast(offsets), "_range")
            .withColumn(name, F.col("_offset") + F.row_number().over(within))
            .drop("_range", "_offset"))


def max_before(df: DataFrame, order_col: str, value_col: str, name: str = "max_before",
               ranges: int | None = None) -> DataFrame:
    """Add `name`: the largest non-null `value_col` among rows with a smaller `order_col`."""
    ranged = _in_ranges(df, order_col, ranges)
    tops = ranged.groupBy("_range").agg(F.max(value_col).alias("_top"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = tops.select("_range", F.max("_top").over(before).alias("_carried"))
    within = Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(F.broadcast(carried), "_range")
            .withColumn(name, F.greatest(F.col("_carried"), F.max(value_col).over(within)))
            .drop("_range", "_carried"))


class OrderedPages:
    """Pages of `df` in ascending `order_col` order (unique, not null), each served on its own.

    An index with the row count of each range is built once; its size is the number of ranges.  A page
    then filters the source to the few ranges it overlaps, a filter that reaches the scan, and sorts
    only these.
    """

    def __init__(self, df: DataFrame, order_col: str, ranges: int | None = None):
        self.df, self.order_col = df, order_col
        self.ranges = Ranges(df, order_col, ranges)
        counts = dict(df.groupBy(self.ranges.of(F.col(order_col)).alias("range")).count().collect())
        self.ends = list(accumulate(counts.get(r, 0) for r in range(len(self.ranges.cuts) + 1)))

    def page(self, offset: int, size: int) -> DataFrame:
        """Up to `size` rows from `offset` (from 0) on, with `position`, their place in the whole order."""
        stop = min(offset + size, self.ends[-1])
        if offset < 0 or offset >= stop:
            return self.df.limit(0).withColumn("position", F.lit(0).cast("bigint"))
        first, last = bisect_right(self.ends, offset), bisect_left(self.ends, stop)
        rows, value = self.df, F.col(self.order_col)
        if first:
            rows = rows.where(value > self.ranges.cut(first - 1))
        if last < len(self.ranges.cuts):
            rows = rows.where(value <= self.ranges.cut(last))
        before = self.ends[first - 1] if first else 0
        placed = rows.orderBy(value).offset(offset - before).limit(stop - offset)
        # The rows of one answer: a client takes them as a whole, so one task may number them.
        return placed.withColumn("position", F.row_number().over(Window.orderBy(value)).cast("bigint") + (offset - 1))

    def all_pages(self, size: int) -> DataFrame:
        """Every row with its `position` and `result_offset`, the offset of the page of `size` it is in."""
        before = F.split(F.lit(_numbers([0, *self.ends[:-1]])), ",").cast("array<bigint>")
        within = Window.partitionBy("_range").orderBy(self.order_col)
        placed = self.df.withColumn("_range", self.ranges.of(F.col(self.order_col))).withColumn(
            "position", F.get(before, F.col("_range")) + F.row_number().over(within) - 1)
        return placed.withColumn("result_offset", F.col("position") - F.col("position") % size).drop("_range")


def ordered_page(df: DataFrame, order_col: str, offset: int, size: int,
                 ranges: int | None = None) -> DataFrame:
    """Rows `offset + 1` to `offset + size` in ascending `order_col` order (unique, not null)."""
    return OrderedPages(df, order_col, ranges).page(offset, size).drop("position")
