"""Test each stage of the corpus pipeline. The insult in the test data is made up."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    create_df_from_ddl,
)
from tracklake.llm.tables import load_standard_tokenizer
from tracklake.sources.scratch import materialize

CLEAN_DOCS = [(doc_id, generate_text(doc_id, 100)) for doc_id in range(100, 300)]
TOXIC_DOCS = [
    (doc_id, f"{generate_text(doc_id, 100)} grobbler") for doc_id in range(300, 350)
]
EXACT_COPY = (400, CLEAN_DOCS[0][1].upper())
NEAR_COPY = (401, f"{CLEAN_DOCS[1][1]} and a new end")


def write_corpus(spark, output_dir, rows: list[tuple]) -> str:
    """Write documents and labels as Parquet and return the directory. Some documents have a null source or language."""
    docs = documents(spark, rows).withColumns(
        {
            "source": F.when(F.col("doc_id") % 3 > 0, "web"),
            "lang": F.when(F.col("doc_id") % 2 > 0, "en"),
        }
    )
    labels = [(doc_id, int((doc_id, text) in TOXIC_DOCS)) for doc_id, text in rows]
    docs.write.parquet(f"{output_dir}/documents.parquet")
    create_df_from_ddl(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


def test_each_stage_drops_expected_rows_and_preserves_the_rest(spark, tmp_path):
    data_dir = write_corpus(
        spark,
        tmp_path,
        [*CLEAN_DOCS, *TOXIC_DOCS, EXACT_COPY, NEAR_COPY, *EDGE_CASE_ROWS],
    )
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    dropped_ids = {}
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs, data_dir))
        input_rows, output_rows = set(docs.collect()), set(filtered_df.collect())
        assert filtered_df.dtypes == docs.dtypes and output_rows <= input_rows
        docs, dropped_ids[name] = filtered_df, {
            row.doc_id for row in input_rows - output_rows
        }

    assert dropped_ids["toxicity"] == {doc_id for doc_id, _ in TOXIC_DOCS}
    assert dropped_ids["exact_dedup"] == {CLEAN_DOCS[0][0], 1, 4, 7, None, -(2**63)}
    assert dropped_ids["jaccard_join"] == {NEAR_COPY[0], 9, 11}
    assert len(dropped_ids["mixing"]) == pytest.approx(len(CLEAN_DOCS) / 2, rel=0.4)
    encoded_df = materialize(tokenize(spark, docs, data_dir))
    decoded_df = encoded_df.select(
        "doc_id",
        load_standard_tokenizer(spark).decode(F.col("token_ids")).cast("string"),
    )
    assert set(decoded_df.collect()) == {
        (row.doc_id, row.text or "") for row in output_rows
    }


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert (
        result_df.columns == ["doc_id", "token_ids", "n_tokens"] and result_df.isEmpty()
    )
