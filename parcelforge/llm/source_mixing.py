"""Mix overlapping sources to target amounts by a minimum-cost flow.

Documents with the same source memberships are interchangeable, so only their total size enters the
flow.  A source's quota is filled from the groups that belong to it; taking a group's words once
is cheap, each repetition costs more, so nothing repeats before all that is fresh is used.  The
flow gives each group an amount; documents are then taken in the order of a seeded hash.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelforge.llm.frames import SPACE, add_fields, read_table, stored

MOST_GROUPS = 100_000
CELLS = 4096


def cheapest_flow(groups: dict[str, tuple[list, int]], quotas: dict, repeats: int) -> dict[str, int]:
    """Words to take from each group (its sources and size) so that quotas are met most cheaply.

    Successive cheapest paths: quota -> group -> copy number, whose price rises with each copy;
    a path may take words back from one quota and serve it from another group.
    """
    taken = dict.fromkeys(groups, 0)
    given: dict[tuple, int] = {}  # (source, group): words
    members: dict = {}
    for g, (sources, _) in groups.items():
        for s in set(sources):
            members.setdefault(s, []).append(g)
    for source, quota in quotas.items():
        while quota > 0:
            # Cheapest chain of groups from this source; prices are those of the last group's next copy.
            came: dict = {}
            queue, seen, best = [source], {source}, None
            while queue:
                s = queue.pop(0)
                for g in members.get(s, ()):
                    if g in came:
                        continue
                    came[g] = s
                    size = groups[g][1]
                    copy = taken[g] // size if size else repeats
                    if copy < repeats and (best is None or (copy, g) < best[:2]):
                        best = (copy, g)
                    for other in groups[g][0]:
                        if other not in seen and given.get((other, g), 0) > 0:
                            seen.add(other)
                            came[("via", other)] = g
                            queue.append(other)
            if best is None:
                break
            copy, g = best
            amount = min(quota, (copy + 1) * groups[g][1] - taken[g])
            chain, at = [], g
            while True:
                s = came[at]
                chain.append((s, at, 1))
                if s == source:
                    break
                at = came[("via", s)]
                chain.append((s, at, -1))
                amount = min(amount, given[(s, at)])
            for s, at, sign in chain:
                given[(s, at)] = given.get((s, at), 0) + sign * amount
            taken[g] += amount
            quota -= amount
    return taken


def share_out(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """Split `total` by weight; a share stops at `most` times its size and the rest is split anew."""
    out: dict = {}
    left = dict(sizes)
    while left:
        unit = total / sum(weights[k] for k in left)
        full = [k for k in left if weights[k] * unit > most * sizes[k]]
        if not full:
            return out | {k: weights[k] * unit for k in left}
        for k in full:
            out[k] = float(most * left.pop(k))
            total -= out[k]
    return out


def mix_sources(df: DataFrame, sources_col: str, size_col: str, id_col: str,
                quotas: Callable[[dict], dict], repeats: int = 2, seed: int = 1) -> DataFrame:
    """Add `taken`: how many words of each row the mix takes, repetitions counted.

    `sources_col` is an array of the sources a row belongs to.  `quotas` turns the size of each
    source into its target.  Only whole rows are taken, at most `repeats` times; a group's sum
    misses its amount by at most half a row.  Equal input gives an equal mix.
    """
    df = df.withColumn("_group", F.to_json(F.array_sort(F.array_distinct(F.col(f"`{sources_col}`")))))
    totals = df.groupBy("_group").agg(F.first(f"`{sources_col}`").alias("sources"),
                                      F.sum(f"`{size_col}`").alias("size")).limit(MOST_GROUPS + 1).collect()
    if len(totals) > MOST_GROUPS:
        raise ValueError(f"more than {MOST_GROUPS} combinations of sources")
    groups = {r["_group"]: (sorted(set(r["sources"]), key=lambda s: (s is None, s or "")), r["size"] or 0)
              for r in sorted(totals, key=lambda r: r["_group"])}
    sizes: dict = {}
    for members, size in groups.values():
        for s in members:
            sizes[s] = sizes.get(s, 0) + size
    amounts = cheapest_flow(groups, {s: round(q) for s, q in quotas(sizes).items()}, repeats)
    plan = df.sparkSession.createDataFrame(
        [(g, amounts[g] // size, amounts[g] % size) for g, (_, size) in groups.items() if size]
        or [("", 0, 0)], "_group string, _copies bigint, _rest bigint")

    # The last copy takes rows in hash order until `_rest` words are reached.  Sums over hash cells
    # find the cell where that happens; only this cell's rows are ordered one by one.
    df = df.withColumn("_order", F.xxhash64(F.lit(seed), F.col(f"`{id_col}`"))).withColumn(
        "_cell", F.pmod("_order", F.lit(CELLS))).join(F.broadcast(plan), "_group", "left")
    before = Window.partitionBy("_group").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = df.groupBy("_group", "_cell", "_rest").agg(F.sum(f"`{size_col}`").alias("_sum")).withColumn(
        "_before", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
    cut = cells.where("_before < _rest AND _before + _sum >= _rest").groupBy("_group").agg(
        F.max("_cell").alias("_cut"), F.max("_before").alias("_sum_before"))
    df = df.join(F.broadcast(cut), "_group", "left")
    edge = F.col("_cell") == F.col("_cut")
    rows = Window.partitionBy("_group").orderBy("_order", F.col(f"`{id_col}`"), F.col(f"`{size_col}`")).rowsBetween(
        Window.unboundedPreceding, -1)
    inside = df.where(edge).withColumn(
        "_more", F.col("_sum_before") + F.coalesce(F.sum(f"`{size_col}`").over(rows), F.lit(0))
        + F.col(f"`{size_col}`") / 2 <= F.col("_rest"))
    outside = df.where(~F.coalesce(edge, F.lit(False))).withColumn(
        "_more", F.coalesce(F.col("_cell") < F.col("_cut"), F.lit(False)))
    taken = F.col(f"`{size_col}`") * (F.coalesce("_copies", F.lit(0)) + F.col("_more").cast("int"))
    return add_fields(inside.unionByName(outside), F.struct(taken.cast("bigint").alias("taken")), ["taken"]).drop(
        "_group", "_order", "_cell", "_copies", "_rest", "_cut", "_sum_before", "_more")


def weighted_targets(sizes: dict) -> dict:
    """Targets of the standard mix: one and a half times all words, shared by the weights 5, 2, 1 in
    turn over the sources in code point order, nulls last; no source gives more than twice its size."""
    ordered = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(ordered)}
    return share_out(sizes, weights, 1.5 * sum(sizes.values()), 2)


def word_count(column: str = "text"):
    """Number of words between white space; null has none."""
    text = F.trim(F.regexp_replace(F.col(f"`{column}`"), f"{SPACE}+", " "))
    words = F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1
    return F.when(F.length(text) > 0, words).otherwise(0).cast("bigint")


def mix_counted(docs: DataFrame) -> DataFrame:
    """Add `source_size`, `target` and `taken` to rows with `doc_id`, `source` and `size`."""
    facts: dict = {}

    def quotas(sizes: dict) -> dict:
        facts.update({s: (sizes[s], t) for s, t in weighted_targets(sizes).items()})
        return weighted_targets(sizes)

    mixed = mix_sources(docs.withColumn("_sources", F.array("source")), "_sources", "size", "doc_id", quotas)
    known = docs.sparkSession.createDataFrame(
        [(s, *v) for s, v in facts.items()], "_source string, source_size bigint, target double")
    mixed = mixed.drop("_sources", "source_size", "target")
    return mixed.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The standard mix over all documents; their texts are read once, to count the words."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", word_count().alias("size"))
    return mix_counted(stored(docs, "document-sizes")).select("doc_id", "size", "source_size", "target", "taken")
