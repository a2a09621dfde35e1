"""Test the algebraic properties of fingerprints and their estimates of paragraph-level similarity."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    documents,
    generate_text,
    create_df_from_ddl,
)
from tests.support.plans import get_final_plan
from tracklake.llm.fingerprints import (
    LANES,
    fingerprint,
    fingerprint_documents,
    estimate_similarity,
    to_hex,
    remove_paragraphs,
    add_paragraphs,
)


def of(text: str | None):
    return fingerprint(F.lit(text).cast("string"))


def values(spark, *columns) -> list:
    return list(spark.range(1).select(*columns).first())


def test_fingerprint_ignores_order_and_line_endings_but_not_content_or_duplicates(
    spark,
):
    texts = ["a\nb\nb", "b\r\n\r\na\nb\n", "a\nb", "a\na\nb", "a\nb\nB", "a b b"]
    original, reordered, *others = values(spark, *(to_hex(of(text)) for text in texts))
    assert original == reordered
    assert len({original, *others}) == 5
    assert len(bytes.fromhex(original)) == 4 * LANES


def test_incremental_update_matches_recomputed_fingerprint(spark):
    updated = add_paragraphs(
        remove_paragraphs(of("a\nb\nc\nb"), F.lit("b\nc")), F.lit("d\na")
    )
    actual, expected = values(spark, updated, of("d\na\nb\na"))
    assert actual == expected


def test_lane_overflow_wraps_and_is_reversible(spark):
    max_lanes = F.array_repeat(F.lit(2**31 - 1), LANES)
    overflowed = add_paragraphs(max_lanes, F.lit("a"))
    wrapped, restored = values(
        spark, overflowed, remove_paragraphs(overflowed, F.lit("a"))
    )
    assert min(wrapped) < 0 and restored == [2**31 - 1] * LANES


def test_estimate_approximates_jaccard_similarity_of_paragraphs(spark):
    def build_text(seeds: range) -> str:
        return "\n".join(generate_text(seed, 5) for seed in seeds)

    pairs = [
        (
            build_text(range(40)),
            build_text(range(shift, 40 + shift)),
            (40 - shift) / (40 + shift),
        )
        for shift in range(41)
    ]
    similarity_col = estimate_similarity(
        fingerprint(F.col("one")), fingerprint(F.col("other"))
    )
    results = (
        create_df_from_ddl(spark, "one string, other string, share double", pairs)
        .select(similarity_col, "share")
        .collect()
    )
    assert results[0][0] == 1
    assert all(
        0 <= estimate <= 1 and abs(estimate - expected) < 0.15
        for estimate, expected in results
    )


def test_empty_texts_are_similar_only_to_each_other(spark):
    assert values(
        spark,
        of(None),
        estimate_similarity(of(None), of("\n")),
        estimate_similarity(of(""), of("a")),
    ) == [[0] * LANES, 1, 0]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_fingerprints_edge_case_rows_without_python_udfs_or_shuffle(spark, rows):
    fingerprints_df = fingerprint_documents(documents(spark, rows))
    actual = fingerprints_df.collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    distinct_pairs = {
        (text or "", tuple(row.fingerprint)) for (_, text), row in zip(rows, actual)
    }
    assert (
        len(distinct_pairs)
        == len({text for text, _ in distinct_pairs})
        == len({lanes for _, lanes in distinct_pairs})
    )
    plan = get_final_plan(fingerprints_df)
    assert_no_python_udfs(plan)
    assert "Exchange" not in plan
