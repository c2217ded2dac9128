"""The corpus pipeline stage by stage, with columns that carry the operators' own names."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from churnlens.llm.batches import store

CLASHING = {"doc_key": "text", "row_key": "7", "quality": "doc_id", "toxic": "'yes'", "n_words": "-1", "kept": "cast(null as int)",
            "other_columns": "array(1, 2)", "fingerprint": "'f'", "ids": "0", "lang.code": "'en'"}


@pytest.fixture(scope="module")
def docs(spark, small_dir):
    """Real documents with repeated and odd rows, and clashing columns."""
    whole = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (None, "ok " * 30)], whole.schema.simpleString()[7:-1].replace(":", " "))
    rows = whole.unionByName(whole.where("doc_id % 7 = 0")).unionByName(odd)
    return rows.select("*", *[F.expr(v).alias(k) for k, v in CLASHING.items()]).cache()


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES[:-1]])
def test_stages_return_whole_rows(spark, small_dir, docs, stage):
    kept = store(stage(spark, docs, small_dir), "stage")
    assert kept.columns == docs.columns
    assert kept.dtypes == docs.dtypes
    n = kept.count()
    assert docs.count() / 3 < n <= docs.count()
    assert kept.exceptAll(docs).isEmpty()
    if stage is corpus_pipeline.drop_near_duplicates:
        assert kept.groupBy("doc_id", "text").count().where("count > 1").isEmpty()
    else:
        # The same text gets the same verdict, so of repeated rows all or none stay.
        for each in (kept, docs.join(kept.select("text").distinct(), "text", "left_semi")):
            assert each.where("text is not null").count() == kept.where("text is not null").count()


def test_empty_tables_stay_empty(spark, small_dir, docs):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), small_dir).count() == 0, name


def test_the_pipeline_ends_in_token_ids(spark, small_dir):
    found = corpus_pipeline.run(spark, small_dir)
    assert "text" not in found.columns and found.where("ids is null or size(ids) < 20").isEmpty()
    assert found.count() == found.select("doc_id").distinct().count() > 0
