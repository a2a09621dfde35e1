"""Test raking (iterative proportional fitting) to target shares and sampling with the fitted probabilities."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, documents, create_df_from_ddl
from tests.support.plans import get_final_plan
from tests.support.rows import assert_rows
from tracklake.llm import mixing, queries
from tracklake.llm.mixing import keyword_topic, mix, plan_mix, rake, tempered_targets

CELL_SCHEMA = "source string, lang string, n_tokens bigint"
TARGETS = {
    "source": {"s0": 0.25, "s1": 0.3, None: 0.45},
    "lang": {"en": 1, "de": 1},
    "topic": {"general": 0.7, "legal": 0.3},
}


@pytest.fixture(scope="module")
def skewed(spark):
    """A skewed corpus: one source has over a third of the rows, and language, topic and length depend on the source."""

    def hash_bucket(salt: int, num_buckets: int):
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(num_buckets))

    source = F.greatest(hash_bucket(1, 8) - 2, F.lit(0))
    words = F.repeat(F.lit("word "), (hash_bucket(2, 20) + source).cast("int"))
    return spark.range(40_000).select(
        F.col("id").alias("doc_id"),
        F.concat(
            words, F.when(hash_bucket(3, 12) <= source, "license").otherwise("")
        ).alias("text"),
        F.when(hash_bucket(4, 10) + source < 8, "en").otherwise("de").alias("lang"),
        F.when(source < 5, F.concat(F.lit("s"), source)).alias("source"),
    )


def compute_token_shares(plan_df, dimension: str, weight) -> dict:
    token_counts = dict(
        plan_df.groupBy(dimension).agg(F.sum(F.col("n_tokens") * weight)).collect()
    )
    return {
        value: count / sum(token_counts.values())
        for value, count in token_counts.items()
    }


def test_all_marginals_match_targets_in_expectation_and_approximately_in_sample(skewed):
    plan_df = plan_mix(skewed, TARGETS, keep_share=0.3)
    for dimension, value, share in [
        ("source", "s1", 0.3),
        ("lang", "de", 0.5),
        ("topic", "legal", 0.3),
    ]:
        assert compute_token_shares(plan_df, dimension, F.col("probability"))[
            value
        ] == pytest.approx(share, abs=1e-4)
        assert compute_token_shares(plan_df, dimension, F.col("sampled").cast("int"))[
            value
        ] == pytest.approx(share, abs=0.015)
    retained_share = F.sum(F.col("n_tokens") * F.col("probability")) / F.sum("n_tokens")
    assert plan_df.agg(retained_share).first()[0] == pytest.approx(0.3, abs=1e-4)


def test_sampling_avoids_shuffle_and_is_independent_of_partitioning(skewed):
    sample_df = mix(skewed, TARGETS, keep_share=0.3)
    expected_df = plan_mix(skewed.repartition(7), TARGETS, keep_share=0.3).filter(
        "sampled"
    )
    assert_rows(sample_df.select("doc_id"), expected_df.select("doc_id").collect())
    assert "Exchange" not in get_final_plan(sample_df)


def test_raking_preserves_cell_odds_ratio(spark):
    cells_df = create_df_from_ddl(
        spark,
        CELL_SCHEMA,
        [("a", "x", 400), ("a", "y", 100), ("b", "x", 100), ("b", "y", 100)],
    )
    fitted = rake(
        cells_df,
        {"source": {"a": 1, "b": 1, "absent": 5}, "lang": {"x": 1, "y": 1}},
        keep_share=3 / 14,
    )
    retained_tokens = [
        row[0]
        for row in cells_df.select(F.col("n_tokens") * fitted.probability()).collect()
    ]
    assert fitted.converged and retained_tokens == pytest.approx(
        [50, 25, 25, 50], rel=1e-4
    )


def test_infeasible_target_caps_probability_at_one_and_unlisted_values_get_zero(
    spark, caplog
):
    cells_df = create_df_from_ddl(
        spark, CELL_SCHEMA, [("rare", "x", 10), ("common", "x", 890), (None, "x", 100)]
    )
    fitted = rake(cells_df, {"source": {"rare": 1, "common": 1}}, keep_share=0.5)
    assert not fitted.converged and "cannot meet" in caplog.text
    assert_rows(
        cells_df.select("source", fitted.probability()),
        [("rare", 1.0), ("common", 250 / 890), (None, 0.0)],
    )


def test_tempering_flattens_shares_and_caps_boost_per_value(spark):
    cells_df = create_df_from_ddl(
        spark,
        CELL_SCHEMA,
        [("a", "x", 640), ("b", "y", 350), ("c", "y", 6), (None, "y", 4)],
    )
    targets = {
        dimension: dict(target_df.collect())
        for dimension, target_df in tempered_targets(
            cells_df, ["source", "lang"]
        ).items()
    }
    assert targets["lang"] == pytest.approx({"x": 4 / 7, "y": 3 / 7})
    assert (targets["source"]["c"], targets["source"][None]) == pytest.approx(
        (0.009, 0.006)
    )
    assert targets["source"]["a"] / targets["source"]["b"] == pytest.approx(
        (640 / 350) ** 0.5
    )
    assert sum(targets["source"].values()) == pytest.approx(1)


def test_dominant_source_is_downsampled_and_all_small_sources_meet_targets(spark):
    docs = spark.range(2997).select(
        F.col("id").alias("doc_id"),
        F.lit("word").alias("text"),
        F.lit("en").alias("lang"),
        F.when(F.col("id") < 999, "hot")
        .otherwise(F.concat(F.lit("s"), F.col("id") % 999))
        .alias("source"),
    )
    weights = {"hot": 999**0.5, **{f"s{i}": 2**0.5 for i in range(999)}}
    expected = {
        source: weight / sum(weights.values()) for source, weight in weights.items()
    }
    actual = compute_token_shares(plan_mix(docs), "source", F.col("probability"))
    assert actual["hot"] == pytest.approx(0.0219, abs=1e-4)
    assert actual == pytest.approx(expected)


def test_distributed_raking_matches_driver_raking(spark, monkeypatch):
    rows = [
        ("a", "x", 400),
        ("a", None, 210),
        (None, "x", 200),
        (None, None, 100),
        ("a", "y", 0),
        ("b", "x", None),
    ]
    cells_df = create_df_from_ddl(spark, CELL_SCHEMA, rows)
    targets = tempered_targets(cells_df, ["source", "lang"])

    def fit_probabilities() -> dict:
        return {
            (source, lang): prob
            for source, lang, prob in mixing.rake_cells(
                cells_df, targets, 0.5
            ).collect()
        }

    driver_probs = fit_probabilities()
    monkeypatch.setattr(mixing, "CELLS_ON_DRIVER", 0)
    distributed_probs = fit_probabilities()
    assert len(distributed_probs) == len(rows) and distributed_probs == pytest.approx(
        driver_probs, rel=1e-9
    )
    for dim_index, target_df in enumerate(targets.values()):
        for value, share in target_df.collect():
            retained_tokens = sum(
                distributed_probs[row[:2]] * (row[2] or 0)
                for row in rows
                if row[dim_index] == value
            )
            assert retained_tokens == pytest.approx(455 * share, rel=1e-5)


def test_assigns_first_topic_with_matching_keyword(spark):
    texts_df = create_df_from_ddl(
        spark,
        "text string",
        [("MIT License, see http://x",), ("a@b",), ("hello",), (None,)],
    )
    assert_rows(
        texts_df.select(keyword_topic(F.col("text"))),
        zip(["legal", "contact", "general", "general"]),
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:2], []])
def test_plan_covers_edge_case_rows_and_duplicates_are_sampled_together(spark, rows):
    docs = documents(spark, rows * 2).withColumns(
        dict.fromkeys(["source", "lang"], F.lit(None).cast("string"))
    )
    assert_rows(
        plan_mix(docs).select("doc_id", "probability"),
        [(doc_id, 0.5) for doc_id, _ in rows * 2],
    )
    sample_df = mix(docs)
    sampled_rows = sample_df.collect()
    assert sample_df.dtypes == docs.dtypes and all(
        sampled_rows.count(row) % 2 == 0 for row in sampled_rows
    )


def test_rebalances_languages_in_sample_corpus(spark, sample_dir):
    plan_df = queries.balanced_mix(spark, sample_dir)
    before = compute_token_shares(plan_df, "lang", 1)
    after = compute_token_shares(plan_df, "lang", F.col("probability"))
    assert max(after.values()) < max(before.values()) - 0.1
    assert min(after.values()) > min(before.values())
