"""Licence statements in texts, found with Spark SQL functions alone.

A text becomes its lower-cased words, each with its number: ` apache@0 license@1`.  So a match tells
where it stands, and no earlier part of the text is counted again.  A rule of `license_rules` is tried
only if its keyword is among the words and the letters it requires occur, so most texts meet no regular
expression.  Where detections overlap, one that lies inside another is dropped; of two over the same
words the rule with the lower priority number stays.  Plain phrases are counted besides, whatever the
rules decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelforge.llm.frames import add_fields, read_table
from parcelforge.llm.license_rules import rules

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

BREAKS = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PLACE = "struct<first: int, last: int, label: string, priority: int, sure: double>"


def _rule(values: tuple) -> Column:
    names = ("keyword", "required", "pattern", "label", "priority", "sure")
    return F.struct(*[F.lit(v).alias(n) for n, v in zip(names, values)])


def numbered(pattern: str) -> str:
    """`pattern`, written for words between single spaces, as a search of numbered words.

    It finds a match at every word, overlapping ones too; group 1 holds the matched words.
    """
    return " (?=(" + pattern.replace("[^ ]", "[^@]").replace(" ", "(?:@[0-9]+ )") + "@[0-9]+))"


def places(line: Column, rule: Column) -> Column:
    """Numbers of the first and last word of each match of `rule` in `line`."""
    def place(match: Column) -> Column:
        last = F.substring_index(match, "@", -1).cast("int")
        return F.struct((last - F.length(match) + F.length(F.replace(match, F.lit(" "), F.lit("")))).alias("first"),
                        last.alias("last"), rule.label.alias("label"), rule.priority.alias("priority"), rule.sure.alias("sure"))
    return F.transform(F.regexp_extract_all(line, rule.pattern, F.lit(1)), place)


def in_order(found: Column) -> Column:
    """Detections by first word; of those with the same one the longest, then the lowest priority number, leads."""
    return F.transform(F.array_sort(F.transform(found, lambda f: F.struct(
        f["first"].alias("first"), (-f["last"]).alias("end"), f.priority.alias("priority"), f.alias("one")))), lambda f: f.one)


def leading(ordered: Column) -> Column:
    """The first of the detections with the same first word; the others lie inside it."""
    return F.filter(ordered, lambda one, i: (i == 0) | (F.get(ordered, i - 1)["first"] != one["first"]))


def unsuppressed(found: Column, reach: Column) -> Column:
    """Detections, one for each first word, that lie in no earlier one.

    `reach` is the largest distance between first and last word: no more detections can reach over a later one.
    """
    def free(one: Column, i: Column) -> Column:
        near = F.least(i, reach)
        return ~F.exists(F.slice(found, i - near + 1, near), lambda other: other["last"] >= one["last"])
    return F.filter(found, free)


def scan_licenses(df: DataFrame, text_col: str = "text", phrases: dict[str, str] | None = None) -> DataFrame:
    """Add `n_words`, `n_base`, `first_word`, `last_word`, `base_labels`, `labels`, `score`, `found`.

    `n_base` counts all places of `phrases`; `found` lists the detections of the rules.  `score` is
    the surest detection, 0 without any.  Null and wordless texts have empty labels.  Input columns
    with the names of the new ones are replaced.
    """
    phrases = phrases or PHRASES
    known = rules()
    none = F.array().cast(f"array<{_PLACE}>")
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    # lower() also folds letters beyond A-Z.  That changes no word count and only opens the gate; the
    # rules see A-Z folded alone.
    df = df.withColumn("_words", F.split(F.lower(text), BREAKS))
    keywords = sorted({k for k, *_ in known} | {p.split()[0] for p in phrases})
    df = df.withColumn("_keys", F.array_intersect("_words", F.array(*map(F.lit, keywords))))
    folded = F.split(F.trim(F.regexp_replace(F.translate(text, UPPER, LOWER), BREAKS, " ")), " ")
    df = df.withColumn("_line", F.when(F.size("_keys") > 0, F.concat(F.lit(" "), F.array_join(
        F.transform(folded, lambda word, i: F.concat(word, F.lit("@"), i)), " "))))
    # Splitting leaves an empty string where the text begins or ends with a break.
    size = (F.size("_words") - (F.element_at("_words", 1) == "").cast("int")
            - ((F.size("_words") > 1) & (F.element_at("_words", -1) == "")).cast("int"))
    base = F.concat(*[F.when(F.array_contains("_keys", p.split()[0]), places(F.col("_line"), _rule(
        ("", "", numbered(p), label, 0, 0.5)))).otherwise(none) for p, label in phrases.items()])
    table = F.array(*[_rule((k, r, numbered(p), *rest)) for k, r, p, *rest in known])
    tried = F.filter(table, lambda r: F.array_contains("_keys", r.keyword) & F.contains(F.col("_line"), r.required))
    hits = F.flatten(F.transform(tried, lambda r: places(F.col("_line"), r)))
    df = df.withColumn("_base", base).withColumn("_hits", F.when(F.size("_keys") > 0, in_order(hits)).otherwise(none))
    df = df.withColumn("_first", leading(F.col("_hits")))
    df = df.withColumn("_reach", F.array_max(F.transform("_first", lambda f: f["last"] - f["first"])))
    df = df.withColumn("_found", unsuppressed(F.col("_first"), F.col("_reach")))

    def joined(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda f: f.label))), ",")

    names = {"n_words": size.cast("bigint"), "n_base": F.size("_base").cast("bigint"),
             "first_word": F.array_min(F.transform("_base", lambda f: f["first"])).cast("bigint"),
             "last_word": F.array_max(F.transform("_base", lambda f: f["first"])).cast("bigint"),
             "base_labels": joined(F.col("_base")), "labels": joined(F.concat("_base", "_found")),
             "score": F.coalesce(F.array_max(F.transform(F.concat("_base", "_found"), lambda f: f.sure)), F.lit(0.0)),
             "found": F.col("_found")}
    return add_fields(df, F.struct(*[c.alias(n) for n, c in names.items()]), list(names)).drop(
        "_words", "_keys", "_line", "_base", "_hits", "_first", "_reach", "_found")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    return scan_licenses(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
