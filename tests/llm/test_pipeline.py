"""The whole corpus pipeline on made-up documents with known faults."""

from __future__ import annotations

import random

import corpus_pipeline
from starmart.session import shared_path


def test_each_stage_drops_its_faults_and_keeps_the_rest(spark, documents):
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choices(["ka", "lo", "mi", "tu", "re"], k=rng.randint(1, 4))) for _ in range(n))
    passage = prose(30)
    clean = [(i, prose(80) + "\nSUBSCRIBE NOW", "xa", f"s{i}") for i in range(40)]
    faults = [(100, clean[3][1], "xa", "s1"), (101, clean[3][1].upper() + "  ", None, "s2"), (101, clean[3][1].upper() + "  ", None, "s2"),
              (102, prose(40) + " " + passage, "xa", "s3"), (103, None, "xa", "s4"), (104, "", None, None), (105, "1234 !!", "xa", "s5")]
    folder = shared_path(spark, "test-corpus", unique=True)
    documents(clean + faults).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    kept = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        kept.append(sorted(row.doc_id for row in docs.collect()))
        assert number == 4 or docs.columns == columns
    assert kept[0] == kept[1] == [*range(40), 100, 101, 101, 102]
    assert kept[2] == [*range(40), 102]
    assert kept[3] == kept[4] == [*range(40)]
    assert corpus_pipeline.run(spark, folder).count() == 40
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents([]), folder).count() == 0


def test_short_benchmark_items_drop_no_documents(spark, documents):
    folder = shared_path(spark, "test-short-items", unique=True)
    ten = "one two three four five six seven eight nine ten"
    spark.createDataFrame([(1, "Paris"), (2, ten)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = documents([(1, "We met in Paris.", None, None), (2, f"Count: {ten}!", None, None)])
    assert [row.doc_id for row in corpus_pipeline.benchmark_passages_removed(spark, docs, folder).collect()] == [1]
