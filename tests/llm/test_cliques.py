"""Test clique detection in large near-duplicate clusters and verify that the similarity join remains exact."""

from itertools import combinations
from random import Random

from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_text,
    create_df_from_ddl,
)
from tests.support.rows import assert_rows
from tracklake.llm import jaccard_join
from tracklake.llm.cliques import find_cliques


def test_clique_radius_is_exactly_half_the_distance_threshold(spark):
    center = list(range(100))
    shingle_sets = [
        (0, center),
        (1, center[5:]),
        (2, center[:95]),
        (3, center[:50] + center[56:]),
        (4, [-1]),
        (5, [-2]),
    ]
    block_members = [
        *((set_id, 7, 4) for set_id in range(4)),
        (4, 8, 2),
        (5, 8, 2),
        (0, 9, 1),
    ]
    cliques_df = find_cliques(
        create_df_from_ddl(
            spark, "set_id bigint, block bigint, block_size bigint", block_members
        ),
        create_df_from_ddl(
            spark, "set_id bigint, shingles array<bigint>", shingle_sets
        ),
        percent=90,
    )
    assert_rows(cliques_df, [(0, 7), (1, 7), (2, 7)])


def test_clique_members_are_fully_linked_without_tile_search(spark, monkeypatch):
    def fail_on_tile_search(tile, percent):
        raise AssertionError("a tile was searched")

    monkeypatch.setattr(jaccard_join, "_search_tile", fail_on_tile_search)
    docs = documents(
        spark,
        [(doc_id, f"{generate_text(0, 120)} page{doc_id}") for doc_id in range(2000)],
    )
    counts_df = (
        jaccard_join.find_near_duplicates(docs)
        .groupBy("component_id", "n_links")
        .agg(F.count("*"))
    )
    assert_rows(counts_df, [(0, 1999, 2000)])


def test_links_within_between_and_outside_cliques_are_counted_once(spark):
    rng = Random(1)
    originals = [
        generate_text(0, 150),
        apply_random_edits(generate_text(0, 150), rng, 5),
        generate_text(1, 150),
    ]
    texts = [
        apply_random_edits(rng.choice(originals), rng, rng.randrange(6))
        for _ in range(300)
    ]
    shingle_sets = [
        set(zip(words, words[1:], words[2:])) for words in map(str.split, texts)
    ]
    link_counts, component_ids = [0] * len(texts), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if 100 * len(shingle_sets[i] & shingle_sets[j]) >= 80 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            link_counts[i] += 1
            link_counts[j] += 1
            merged_ids = {component_ids[i], component_ids[j]}
            component_ids = [
                min(merged_ids) if label in merged_ids else label
                for label in component_ids
            ]

    result_df = jaccard_join.find_near_duplicates(
        documents(spark, enumerate(texts)), shingle_words=3, percent=80, strip_sets=16
    )
    assert_rows(
        result_df,
        zip(range(len(texts)), map(len, shingle_sets), component_ids, link_counts),
    )
