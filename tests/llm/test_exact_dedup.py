"""Test exact deduplication and the Bloom filters that keep unique rows out of its shuffle."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_filtered_rows,
    assert_matches_sql,
    assert_no_python_udfs,
    documents,
)
from tests.support.plans import LARGE_DATA_CONF, get_final_plan, settings
from tests.support.rows import assert_rows
from tracklake.llm import queries
from tracklake.llm.bloom import MAX_WORDS, BloomFilter
from tracklake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates


def group_by_text(rows: list[tuple]) -> dict[bytes, list[tuple]]:
    """Group rows by normalized text. The last row of each group is the one that deduplication keeps."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        groups[(row[1] or "").encode().lower()].append(row)
    return groups


@pytest.mark.parametrize(
    ("rows", "max_words"),
    [(EDGE_CASE_ROWS, MAX_WORDS), (EDGE_CASE_ROWS, 1), ([], MAX_WORDS)],
)
def test_assigns_duplicate_groups_regardless_of_bloom_filter_size(
    spark, rows, max_words
):
    expected = [
        (
            doc_id,
            group[-1][0],
            len(group),
            doc_id == group[-1][0],
            sha256(text).hexdigest(),
        )
        for text, group in group_by_text(rows).items()
        for doc_id, _ in group
    ]
    assert_rows(find_exact_duplicates(documents(spark, rows), max_words), expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, [(1, "twice"), (1, "twice")], []])
def test_keeps_one_row_per_text(spark, rows):
    docs = documents(spark, rows)
    assert_filtered_rows(
        drop_exact_duplicates(docs),
        docs,
        [group[-1] for group in group_by_text(rows).values()],
    )


def test_sample_matches_sql_without_python_udfs(spark, sample_dir):
    duplicates_df = queries.exact_copies(spark, sample_dir)
    assert_matches_sql(duplicates_df, "exact_copies", sample_dir)
    assert_no_python_udfs(get_final_plan(duplicates_df))


def test_heavily_duplicated_text_triggers_skew_join(spark):
    text = (
        F.when(F.col("id") % 3 == 0, 0)
        .otherwise(F.floor(F.col("id") / 3))
        .cast("string")
    )
    docs = spark.range(30_000, numPartitions=4).select(
        F.xxhash64("id").alias("doc_id"), text.alias("text")
    )
    with settings(spark, LARGE_DATA_CONF):
        assert "skew=true" in get_final_plan(find_exact_duplicates(docs))


@pytest.mark.parametrize(
    ("max_words", "false_positives"), [(MAX_WORDS, 0.01), (1500, 0.05)]
)
def test_bloom_filter_matches_all_duplicates_with_few_false_positives(
    spark, max_words, false_positives
):
    keys_df = spark.range(20_000).union(spark.range(500))
    bloom_filter = BloomFilter.of_repeats(keys_df, "id", max_words)
    candidates_df, unique_df = bloom_filter.split(keys_df, "id")
    assert bloom_filter.words.count() <= max_words
    assert candidates_df.filter("id < 500").count() == 1000
    assert unique_df.count() >= (1 - false_positives) * 19_500


def test_bloom_filter_splits_rows_without_shuffle(spark):
    bloom_filter = BloomFilter.of(spark.range(100), "id")
    _, unmatched_df = BloomFilter(
        bloom_filter.words.checkpoint(), bloom_filter.size
    ).split(spark.range(1000), "id")
    assert "hashpartitioning" not in get_final_plan(unmatched_df)
    assert unmatched_df.agg(F.min("id")).first()[0] >= 100
