"""The corpus pipeline: every stage narrows and columns stay; ids may repeat or be missing."""

import random

import corpus_pipeline
from parcelforge.llm.frames import read_table, stored


def test_stages(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, small_dir), "test-stage")
        assert 0 < docs.count() <= before, name
        before = docs.count()
        assert docs.columns[:len(columns)] == columns or "taken" in docs.columns
    assert docs.where("taken = 0").count() == 0


def test_rows_with_shared_or_missing_ids_are_told_apart(spark, tmp_path):
    # Texts of random words, made up for this test; 4 differs from 1 in its last word.
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(60)) for _ in range(5)]
    near = texts[1].rsplit(" ", 1)[0] + " other"
    rows = [(7, texts[0]), (7, texts[1]), (7, texts[1]), (8, near), (None, texts[2]), (None, texts[3]),
            (None, texts[0]), (9, texts[4]), (9, texts[3][:-1])]
    docs = spark.createDataFrame([(i, t, "web") for i, t in rows], "doc_id bigint, text string, source string")
    kept = stored(corpus_pipeline.without_near_copies(spark, docs, ""), "test-stage")
    found = {r["text"] for r in kept.collect()}
    assert kept.count() == 5
    assert texts[2] in found and texts[4] in found and len(found & {texts[1], near}) == 1

    spark.createDataFrame([(1, texts[4]), (2, texts[2])], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    clean = stored(corpus_pipeline.without_benchmark(spark, kept, str(tmp_path)), "test-stage")
    assert {r["text"] for r in clean.collect()} == found - {texts[2], texts[4]}
    mix = corpus_pipeline.mixed(spark, clean, "").collect()
    assert len(mix) == 3 and all(r["taken"] == r["size"] * (r["taken"] // r["size"]) for r in mix)
