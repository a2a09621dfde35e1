"""Test language identification against a naive substring-search parser and check accuracy on held-out documents."""

from math import log2

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, documents, create_df_from_ddl
from tests.support.rows import assert_rows
from tracklake.llm import queries
from tracklake.llm.language_id import UNDETERMINED, LanguageModel, identify_languages

EXAMPLES = {
    "de": "der schnelle braune fuchs springt über den faulen hund und die katze",
    "en": "the quick brown fox jumps over the lazy dog and then the cat runs home",
    "ru": "быстрая лиса прыгает через собаку",
}


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    invalid_rows = [(None, "no label"), ("fr", None), ("fr", "123")]
    return LanguageModel.fit(
        create_df_from_ddl(
            spark, "lang string, text string", [*EXAMPLES.items()] * 2 + invalid_rows
        )
    )


def count_phrases(text: bytes, reference: bytes) -> int:
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        count, start = count + 1, end
    return count


def test_predicts_language_with_lowest_encoding_cost(spark, model):
    texts = ["the lazy cat", "über die katze", "лиса", "en", "fox und", "日本語 the"]
    expected = []
    for doc_id, text in enumerate(texts):
        references = {
            lang: f" {example} ".encode() for lang, example in EXAMPLES.items()
        }
        bit_costs = {
            lang: count_phrases(f" {text} ".encode(), ref) * log2(len(ref))
            for lang, ref in references.items()
        }
        best_lang = min(bit_costs, key=bit_costs.get)
        expected.append(
            (
                doc_id,
                best_lang,
                2 ** -bit_costs[best_lang]
                / sum(2**-cost for cost in bit_costs.values()),
            )
        )
    assert [lang for _, lang, _ in expected[:3]] == ["en", "de", "ru"]
    assert_rows(identify_languages(documents(spark, enumerate(texts)), model), expected)


def test_scores_full_text_ignoring_case_and_punctuation(spark, model):
    text = "the lazy dog " * 2000 + "DER, FAULE! HUND? " * 4000
    assert_rows(
        identify_languages(documents(spark, [(1, text)]), model), [(1, "de", 1.0)]
    )


def test_breaks_ties_by_language_name(spark):
    tied_model = LanguageModel.fit(
        create_df_from_ddl(
            spark, "lang string, text string", [("b", "same"), ("a", "same")]
        )
    )
    assert_rows(
        identify_languages(documents(spark, [(1, "same")]), tied_model), [(1, "a", 0.5)]
    )


@pytest.mark.parametrize("rows", [[*EDGE_CASE_ROWS, (12, "12 + 34 😀")], []])
def test_only_texts_without_letters_are_undetermined(spark, model, rows):
    predictions_df = identify_languages(documents(spark, rows), model)
    expected_undetermined = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]
    assert_rows(
        predictions_df.select("doc_id", F.col("lang_pred") == UNDETERMINED),
        expected_undetermined,
    )
    assert_rows(
        predictions_df.select("doc_id", F.col("score") == 0), expected_undetermined
    )


def test_model_without_training_data_predicts_undetermined(spark):
    empty_model = LanguageModel.fit(
        create_df_from_ddl(spark, "lang string, text string", [])
    )
    assert_rows(
        identify_languages(documents(spark, [(1, "text")]), empty_model),
        [(1, UNDETERMINED, 0.0)],
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir).filter("held_out")
    labeled_df = predictions_df.join(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id"
    )
    count, accuracy = labeled_df.agg(
        F.count("*"), F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
    ).first()
    assert count > 200 and accuracy >= 0.98
