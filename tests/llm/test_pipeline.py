"""The chain of corpus steps on a small made-up export."""

import tempfile

import pytest

import corpus_pipeline
from test_corpus_jobs import DDL, prose


@pytest.fixture(scope="module")
def export(spark):
    """Good, bad, repeated, NULL and empty texts, with columns that operators use themselves."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    texts = [(i, prose(i, 60)) for i in range(60)] + [(i, prose(1, 60)) for i in range(60, 70)]
    texts += [(100 + i, " ".join(f"{w}***" for w in prose(i, 40).split())) for i in range(30)]
    texts += [(200, None), (201, ""), (5, prose(5, 60)), (5, prose(5, 60))]
    rows = [(i, t, "en", "s", len(t or ""), "x", 1) for i, t in texts]
    spark.createDataFrame(rows, DDL).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100)) for i, _ in texts[:100]], "doc_id bigint, quality int").write.parquet(
        f"{folder}/labels.parquet")
    return folder


def test_pipeline_keeps_one_of_each_good_text(spark, export):
    got = corpus_pipeline.run(spark, export).collect()
    found = {r["doc_id"] for r in got} - {200, 201}
    assert found == set(range(60))
    assert len({(r["doc_id"], r["start"]) for r in got}) == len(got)


def test_pipeline_of_an_empty_table(spark, export):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("documents", "labels"):
        spark.read.parquet(f"{export}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
