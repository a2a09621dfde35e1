"""Test the toxicity classifier. The insults in the test data are made up."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_filtered_rows,
    documents,
    generate_text,
    create_df_from_ddl,
)
from tests.support.rows import assert_rows
from tracklake.llm import queries
from tracklake.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["grobblers", "grobbling", "grobbled"]
TRAINING_DOCS = [
    (doc_id, f"{generate_text(doc_id, 30)} {'' if doc_id % 5 else INSULTS[doc_id % 3]}")
    for doc_id in range(100, 400)
]
TRAINING_LABELS = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in TRAINING_DOCS]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    edge_case_labels = [(1, 0), (2, None), (None, 1), (100, 0), (100, 1), (9999, 1)]
    return ToxicityModel.fit(
        documents(spark, TRAINING_DOCS + EDGE_CASE_ROWS),
        create_df_from_ddl(spark, LABEL_SCHEMA, TRAINING_LABELS + edge_case_labels),
    )


def test_detects_insult_in_unseen_form_and_at_end_of_long_text(spark, model):
    texts = [
        "You GROBBLER!",
        f"{generate_text(0, 30_000)} grobbled",
        generate_text(0, 30_000),
        "a kind word",
    ]
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model)
    assert_rows(scored_df.select("doc_id", "predicted"), enumerate([1, 1, 0, 0]))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_edge_case_rows_are_scored_and_retained(spark, model, rows):
    scored_df = score_toxicity(documents(spark, rows), model)
    assert_rows(
        scored_df.select("doc_id", F.col("score").between(0, 0.3)),
        [(doc_id, True) for doc_id, _ in rows],
    )
    docs = documents(spark, [*rows, (7, "grobblers"), (None, "grobblers")])
    assert_filtered_rows(drop_toxic(docs, model), docs, rows)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.1), ([(101, 0)], 0.05), ([(100, 1)], 0.55)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    model = ToxicityModel.fit(
        documents(spark, TRAINING_DOCS), create_df_from_ddl(spark, LABEL_SCHEMA, labels)
    )
    assert_rows(
        score_toxicity(documents(spark, [(1, "text")]), model).select("score"),
        [(score,)],
    )


def test_training_set_is_capped_at_max_rows(spark):
    clean_labels_df = create_df_from_ddl(
        spark, LABEL_SCHEMA, [(doc_id, 0) for doc_id, _ in TRAINING_DOCS]
    )
    model = ToxicityModel.fit(
        documents(spark, TRAINING_DOCS), clean_labels_df, max_rows=49
    )
    assert (
        0.1 / 50
        <= round(score_toxicity(documents(spark, [(1, "")]), model).first().score, 9)
        <= 0.1 / 30
    )


def test_training_examples_are_deduplicated_by_doc_id(spark, model):
    doc_id, text = TRAINING_DOCS[0]
    duplicate_rows = (
        [(doc_id, text)] * 200
        + [(doc_id, text[:size]) for size in range(100)]
        + [(doc_id, None)]
    )
    docs = documents(spark, TRAINING_DOCS + EDGE_CASE_ROWS + duplicate_rows)
    refit_model = ToxicityModel.fit(
        docs, create_df_from_ddl(spark, LABEL_SCHEMA, [*TRAINING_LABELS, (1, 0)])
    )
    assert refit_model.slots.tolist() == model.slots.tolist()
    assert [refit_model.intercept, *refit_model.weights] == pytest.approx(
        [model.intercept, *model.weights]
    )


def test_recall_and_false_positive_rate_on_held_out_documents(spark, large_dir):
    scored_df = queries.toxicity_scores(spark, large_dir).filter("held_out")
    labeled_df = scored_df.join(
        spark.read.parquet(f"{large_dir}/labels.parquet"), "doc_id"
    )
    positive_rate_by_label = dict(
        labeled_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] >= 0.85 and positive_rate_by_label[0] <= 0.01
