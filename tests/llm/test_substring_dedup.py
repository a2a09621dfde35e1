"""Test substring deduplication against a brute-force index of all word n-grams."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support.rows import assert_rows
from tracklake.llm import queries, substring_dedup
from tracklake.llm.substring_dedup import remove_repeated_spans
from tracklake.llm.suffix_automaton import SuffixAutomaton


def brute_force_substring_dedup(rows: list[tuple], width: int) -> list[tuple]:
    tokenized_rows = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, words in sorted(row for row in tokenized_rows if row[0] is not None):
        for i in range(len(words) - width + 1):
            first_doc_ids.setdefault(tuple(words[i : i + width]), doc_id)
    results = []
    for doc_id, words in tokenized_rows:
        starts = range(0 if doc_id is None else len(words) - width + 1)
        removed_indices = {
            i + j
            for i in starts
            if first_doc_ids[tuple(words[i : i + width])] < doc_id
            for j in range(width)
        }
        deduped_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        results.append(
            (doc_id, len(words), len(removed_indices), deduped_text.decode())
        )
    return results


@settings(database=None, deadline=None)
@given(
    st.lists(st.text("ab", max_size=12), max_size=5),
    st.text("abc", max_size=20),
    st.integers(0, 5),
)
def test_matching_statistics_are_the_longest_suffixes_in_earlier_sequences(
    sequences, query, cutoff_id
):
    def longest_match_length(end: int) -> int:
        lengths = (
            end - start
            for start in range(end)
            if any(query[start:end] in text for text in sequences[:cutoff_id])
        )
        return max(lengths, default=0)

    automaton = SuffixAutomaton.of(enumerate(sequences))
    assert list(automaton.matching_statistics(query, cutoff_id)) == [
        longest_match_length(end + 1) for end in range(len(query))
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_edge_case_rows_match_brute_force(spark, rows):
    assert_rows(
        remove_repeated_spans(documents(spark, rows)).drop("removed"),
        brute_force_substring_dedup(rows, 13),
    )


def test_removed_spans_are_maximal_and_require_thirteen_word_match_across_documents(
    spark,
):
    long_passage = generate_text(1, 200)
    short_passage = generate_text(2, 13)
    below_threshold = " ".join(short_passage.split()[1:])
    texts = [
        f"{long_passage} x {short_passage} y {short_passage}",
        f"a b\n{long_passage}\tc {short_passage}",
        f"{below_threshold} z {short_passage.upper()}",
    ]
    deduped_df = remove_repeated_spans(documents(spark, enumerate(texts, start=1)))
    removed_spans = {
        row.doc_id: list(map(tuple, row.removed)) for row in deduped_df.collect()
    }
    assert removed_spans == {1: [], 2: [(2, 202), (203, 216)], 3: []}


@pytest.mark.parametrize("max_broadcast_shards", [0, 1000])
def test_shuffle_and_broadcast_match_brute_force_with_many_shards_and_skew(
    spark, monkeypatch, max_broadcast_shards
):
    monkeypatch.setattr(substring_dedup, "_EXCERPTS_PER_BUNDLE", 20)
    rng = Random(1)
    frequent_passage = generate_text(0, 90)
    texts = [
        generate_text(seed, rng.randrange(200), vocabulary=4) for seed in range(60)
    ]
    texts += [
        f"{generate_text(seed, rng.randrange(70))} {apply_random_edits(frequent_passage, rng, 3)}"
        for seed in range(100, 160)
    ]
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    deduped_df = remove_repeated_spans(
        documents(spark, rows), 7, 2000, max_broadcast_shards
    )
    assert_rows(deduped_df.drop("removed"), brute_force_substring_dedup(rows, 7))


def test_sample_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.repeated_passages(spark, sample_dir), "repeated_passages", sample_dir
    )
