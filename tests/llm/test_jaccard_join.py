"""Test the Jaccard similarity join and its helpers against brute-force pairwise comparison."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_filtered_rows,
    assert_matches_sql,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support.rows import assert_rows
from tracklake.llm import queries
from tracklake.llm.divide_skip import InvertedIndex, merge_skip
from tracklake.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from tracklake.llm.set_blocks import compute_blocking_keys

SMALL_SETS = st.sets(st.integers(0, 15), min_size=1)


def brute_force_jaccard_join(
    rows: list[tuple], width: int, percent: int
) -> list[tuple]:
    def build_shingles(words: list[bytes]) -> set:
        return (
            {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
            if words
            else set()
        )

    sets = [build_shingles((text or "").encode().lower().split()) for _, text in rows]
    valid_indices = [
        i for i, (doc_id, _) in enumerate(rows) if sets[i] and doc_id is not None
    ]
    neighbors = {
        i: {
            j
            for j in valid_indices
            if j != i
            and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
        }
        for i in valid_indices
    }
    results = []
    for i in range(len(rows)):
        component = [i]
        for member in component:
            component += neighbors.get(member, set()) - set(component)
        results.append(
            (
                rows[i][0],
                len(sets[i]),
                min(rows[j][0] for j in component),
                len(neighbors.get(i, ())),
            )
        )
    return results


@settings(database=None, deadline=None)
@given(st.lists(SMALL_SETS, max_size=8), st.integers(1, 8))
def test_merge_skip_finds_values_meeting_occurrence_threshold(
    posting_lists, min_occurrences
):
    counts = [
        (value, sum(value in postings for postings in posting_lists))
        for value in range(16)
    ]
    expected = [(value, count) for value, count in counts if count >= min_occurrences]
    assert (
        list(merge_skip(list(map(sorted, posting_lists)), min_occurrences)) == expected
    )


@settings(database=None, deadline=None)
@given(
    st.lists(SMALL_SETS, min_size=1, max_size=12),
    SMALL_SETS,
    st.integers(1, 8),
    st.integers(0, 3),
)
def test_index_search_finds_sets_meeting_overlap_threshold(
    sets, query, min_overlap, start
):
    search_range = range(min(start, len(sets)), len(sets))
    actual = InvertedIndex([np.array(list(elements)) for elements in sets]).search(
        np.array(list(query)), min_overlap, search_range
    )
    assert list(zip(*actual)) == [
        (i, len(sets[i] & query))
        for i in search_range
        if len(sets[i] & query) >= min_overlap
    ]


@settings(database=None, deadline=None, max_examples=500)
@given(st.integers(1, 600), st.integers(30, 99), st.floats(0, 1), st.integers(0, 2**32))
def test_sets_at_threshold_share_more_blocking_keys_than_either_can_prune(
    overlap, percent, left_fraction, seed
):
    difference_size = overlap * (100 - percent) // percent
    elements = np.random.default_rng(seed).integers(
        -(2**63), 2**63 - 1, overlap + difference_size
    )
    num_left_only = round(left_fraction * difference_size)
    left_keys, left_prune_limit = compute_blocking_keys(
        elements[: num_left_only + overlap], percent
    )
    right_keys, right_prune_limit = compute_blocking_keys(
        elements[num_left_only:], percent
    )
    assert not difference_size or len(set(left_keys) & set(right_keys)) > max(
        left_prune_limit, right_prune_limit
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_edge_case_rows_match_brute_force(spark, rows):
    assert_rows(
        find_near_duplicates(documents(spark, rows), 3, 90),
        brute_force_jaccard_join(rows, 3, 90),
    )


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (1, 50)])
def test_finds_all_links_in_dense_clusters_chains_and_boilerplate(
    spark, width, percent
):
    rng = Random(1)
    cluster_text = generate_text(0, 130)
    boilerplate = generate_text(1, 60)
    chain_words = generate_text(2, 400).split()
    texts = [apply_random_edits(cluster_text, rng, rng.randrange(6)) for _ in range(90)]
    texts += [
        f"{boilerplate} {generate_text(seed, rng.randrange(30))}"
        for seed in range(100, 160)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 5)]
    texts += [
        generate_text(seed, rng.randrange(14), vocabulary=9) for seed in range(200, 260)
    ]
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    assert_rows(
        find_near_duplicates(documents(spark, rows), width, percent, strip_sets=16),
        brute_force_jaccard_join(rows, width, percent),
    )


def test_keeps_one_row_per_connected_component(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    expected = [EDGE_CASE_ROWS[i] for i in (0, 1, 2, 3, 5, 6, 9, 11, 12, 13, 14, 16)]
    assert_filtered_rows(drop_near_duplicates(docs), docs, expected)


def test_sample_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.near_copies(spark, sample_dir), "near_copies", sample_dir
    )
