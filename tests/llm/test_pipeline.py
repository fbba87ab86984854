import os
from random import Random

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from stackroom.scratch import materialize
from tests.llm.corpora import apply_random_edits, prose, with_conflicting_columns
from tests.rows import create_df

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder"
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, data_dir, rows, benchmark_items):
    with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(
        spark, "item_id long, text string", enumerate(benchmark_items)
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


@pytest.fixture
def losing_executors(spark, monkeypatch):
    """Simulate executor loss by unregistering all shuffle outputs after each Parquet write."""
    spark_env = spark.sparkContext._jsc.sc().env()
    original_write = DataFrameWriter.parquet

    def write_and_drop_shuffle_outputs(writer, path):
        original_write(writer, path)
        spark_env.mapOutputTracker().removeOutputsOnHost(
            spark_env.blockManager().blockManagerId().host()
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_drop_shuffle_outputs)


def test_each_stage_removes_only_expected_documents(spark, tmp_path, losing_executors):
    rng = Random(0)
    original = prose(rng, 300)
    passage = prose(rng, 60)
    benchmark_item = prose(rng, 15)
    unique_text = prose(rng, 80)
    texts = [
        original,
        None,
        "",
        "12 !!",
        original,
        apply_random_edits(rng, original, 2),
        f"{prose(rng, 80)} {passage}",
    ]
    texts += [
        f"{passage} {unique_text}",
        passage,
        f"{prose(rng, 90)} {benchmark_item}",
        prose(rng, 50_000),
    ]
    rows = [
        (doc_id, text, "xx" if doc_id % 2 else None, None, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    docs_df = write_tables(
        spark,
        tmp_path,
        [*rows, rows[0], (None, "no id", "xx", "s", None)],
        [benchmark_item, None],
    )
    expected_ids_by_stage = {
        "language_id": {0, 4, 5, 6, 7, 8, 9, 10, None},
        "near_duplicates": {0, 6, 7, 8, 9, 10},
        "substring_dedup": {0, 6, 7, 9, 10},
        "decontamination": {0, 6, 7, 10},
        "packing": {0, 6, 7, 10},
    }
    assert [name for name, _ in corpus_pipeline.STAGES] == list(expected_ids_by_stage)
    for name, stage in corpus_pipeline.STAGES:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, str(tmp_path)))
        assert {
            row.doc_id for row in docs_df.select("doc_id").collect()
        } == expected_ids_by_stage[name]
        assert name == "packing" or docs_df.dtypes == input_df.dtypes
    assert input_df.filter("doc_id = 7").select("text", "n_chars").first() == (
        unique_text,
        len(unique_text),
    )


def test_empty_input_produces_no_sequences(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
