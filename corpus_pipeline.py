"""Filter, de-duplicate, decontaminate and mix a corpus, one stored stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelforge.llm.compression_bands import add_quality
from parcelforge.llm.decontamination import leaked_items
from parcelforge.llm.frames import fold, read_table, stored
from parcelforge.llm.shingle_join import near_duplicates
from parcelforge.llm.source_mixing import mix_counted, word_count
from parcelforge.llm.toxicity import add_toxicity


def with_row(docs: DataFrame) -> DataFrame:
    """Add `_row`, the id and a hash of the text: different texts may share an id or have none."""
    return docs.withColumn("_row", F.struct("doc_id", F.xxhash64("text").alias("text")))


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the compression bands and the word rules."""
    return add_quality(docs.select("*", F.struct("*").alias("_document"))).where("kept").select("_document.*")


def not_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity network, trained on the labelled ones among `docs`, lets pass."""
    labels = read_table(spark, folder, "labels").where(fold("doc_id", 5) != 0)
    scored = add_toxicity(docs.select("*", F.struct("*").alias("_document")), docs, labels)
    return scored.where("predicted = 0").select("_document.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Of rows that repeat both id and text, one stays.
    """
    rows = with_row(docs)
    groups = near_duplicates(rows, "_row")
    dropped = groups.where("component_id < _row").select("_row").distinct()
    return rows.join(dropped, "_row", "left_anti").dropDuplicates(["_row"]).select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = with_row(docs)
    leaks = leaked_items(rows, read_table(spark, folder, "benchmark"), "_row").select("_row").distinct()
    return rows.join(leaks, "_row", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the standard mix takes, with `size`, `source_size`, `target` and `taken`."""
    rows = with_row(docs)
    sizes = stored(rows.select(F.col("_row").alias("doc_id"), "source", word_count().alias("size")), "document-sizes")
    taken = mix_counted(sizes).where("taken > 0").drop("source").withColumnRenamed("doc_id", "_row")
    return rows.join(taken, "_row").drop("_row")


STAGES = [
    ("quality rules", good_quality),
    ("toxicity", not_toxic),
    ("near duplicates", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("mixing sources", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the `documents` table; each one's result is stored before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
