"""Jaccard similarity self-join of documents on their word shingles, using T-occurrence search.

Identical shingle sets are deduplicated first. The sets are then assigned to blocks so that every similar pair shares
a block (`set_blocks`). Within a block, each set queries an inverted index of the smaller sets for those with the
required overlap (`divide_skip`). Large blocks are partitioned into strips, and pairs of strips (tiles) are searched
in parallel. A tile emits one summary row per matched set, never pairs, and connected components merge the summaries.
Close copies of one text in a large block are proven to match (`cliques`) and are compared only with the other sets.

Nothing is sampled or capped. Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm.bloom import BloomFilter, split_by_id
from tracklake.llm.cliques import find_cliques, with_core_cliques
from tracklake.llm.divide_skip import InvertedIndex
from tracklake.llm.set_blocks import assign_blocks, compute_blocking_keys
from tracklake.llm.shingles import shingle_hashes
from tracklake.llm.tasks import flat_map
from tracklake.llm.text import encode_utf8, version
from tracklake.operators.graph import connected_components, build_undirected_graph
from tracklake.operators.skew import explode_salts, salt, get_shuffle_partitions
from tracklake.sources.scratch import materialize

# Approximate number of sets or shingles per strip of a block. Each task compares one strip with another.
SETS_PER_STRIP = 256
_SHINGLES_PER_STRIP = 500_000

_TEXT_KEY_COLUMNS = ["doc_id", "version"]
_NO_CLIQUE = -1


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    strip_sets: int = SETS_PER_STRIP,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the lowest id in the connected component) and `n_links` per row.

    A document's set holds its distinct n-grams of `shingle_words` words, ASCII lower-cased; a shorter text forms one
    shingle. Two rows are linked if their Jaccard similarity is at least `percent`. `n_links` counts the other rows
    linked to a row, including duplicate texts and duplicate rows. Rows that share an id are each compared on their
    own text, of any length. A row with no words or a null id has no links and forms its own component.
    """
    rows = _assign_components(docs, shingle_words, percent, strip_sets)
    return rows.select(
        "doc_id",
        "n_shingles",
        F.coalesce("leader.doc_id", "doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the full row with the lowest id in each `find_near_duplicates` component, breaking ties by content."""
    linked = _assign_components(docs, shingle_words, percent, SETS_PER_STRIP).filter(
        F.col("n_links") > 0
    )
    leader_flags = materialize(
        linked.select(
            *_TEXT_KEY_COLUMNS,
            (F.struct(*_TEXT_KEY_COLUMNS) == F.col("leader")).alias("leads"),
        ).distinct()
    )
    candidates, unique_docs = split_by_id(docs, leader_flags)
    flagged = candidates.select("doc_id", version(), F.struct("*").alias("row")).join(
        leader_flags, _TEXT_KEY_COLUMNS, "left"
    )
    min_hash_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row")
    leaders = flagged.filter("leads").groupBy(*_TEXT_KEY_COLUMNS).agg(min_hash_row)
    return unique_docs.union(flagged.filter(F.isnull("leads")).select("row.*")).union(
        leaders.select("row.*")
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, percent: int, strip_sets: int
) -> DataFrame:
    """Return `doc_id`, `version`, `n_shingles`, `n_links` and `leader`, the component's lowest (id, version)."""
    if shingle_words < 1 or percent not in range(1, 101):
        raise ValueError(
            "shingles need at least one word, and the similarity is a whole percentage from 1 to 100"
        )
    texts = docs.select(
        F.col("doc_id").cast("bigint"), version(), encode_utf8("text").alias("text")
    )
    profiles = materialize(
        flat_map(
            texts,
            partial(_profile_document, shingle_words, percent),
            "doc_id bigint, version bigint, n_shingles bigint, digest binary, keys array<bigint>, spare int",
        ).withColumn("set_id", F.monotonically_increasing_id())
    )
    is_linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    sets = materialize(
        profiles.filter(is_linkable)
        .groupBy("digest")
        .agg(
            F.min(F.struct(*_TEXT_KEY_COLUMNS, "set_id")).alias("first"),
            F.count("*").alias("copies"),
        )
        .select("digest", "first.*", "copies")
    )

    members = materialize(
        assign_blocks(_deduplicate_profiles(profiles.filter(is_linkable), sets))
    )
    candidates = materialize(
        _with_shingles(sets.join(members, "set_id", "left_semi"), texts, shingle_words)
    )
    link_summaries = _search_blocks(members, candidates, percent, strip_sets)

    components = connected_components(
        build_undirected_graph(link_summaries.select("node", "least_linked"))
    )
    link_counts = link_summaries.groupBy("node").agg(
        F.sum("partners").alias("partners")
    )
    set_components = materialize(
        sets.withColumn("node", F.struct(*_TEXT_KEY_COLUMNS))
        .join(components.join(link_counts, "node"), "node", "left")
        .select(
            "digest",
            F.coalesce("component", "node").alias("leader"),
            (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"),
        )
    )
    unlinkable = profiles.filter(~is_linkable).withColumn("n_links", F.lit(0))
    rows = (
        profiles.filter(is_linkable)
        .join(set_components, "digest")
        .unionByName(unlinkable, allowMissingColumns=True)
    )
    return rows.select(*_TEXT_KEY_COLUMNS, "n_shingles", "n_links", "leader")


def _deduplicate_profiles(profiles: DataFrame, sets: DataFrame) -> DataFrame:
    """Keep one profile per distinct shingle set. Only duplicate candidates are shuffled."""
    duplicates = materialize(
        profiles.select("set_id", "doc_id").join(sets, "set_id", "left_anti")
    )
    candidates, unique_profiles = split_by_id(
        profiles.select("set_id", "doc_id", "keys", "spare"), duplicates
    )
    return unique_profiles.unionByName(
        candidates.join(duplicates, "set_id", "left_anti")
    )


def _with_shingles(sets: DataFrame, texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return `set_id`, `node`, `copies` and `shingles` for each set, computed from its representative text."""
    set_keys = materialize(sets.drop("digest"))
    set_texts = (
        split_by_id(texts, set_keys)[0]
        .dropDuplicates(_TEXT_KEY_COLUMNS)
        .join(set_keys, _TEXT_KEY_COLUMNS)
    )
    return flat_map(
        set_texts.select("set_id", F.struct(*_TEXT_KEY_COLUMNS), "copies", "text"),
        lambda set_id, node, copies, text: [
            (set_id, node, copies, _shingle_set(text, shingle_words))
        ],
        "set_id bigint, node struct<doc_id:bigint, version:bigint>, copies bigint, shingles array<bigint>",
    )


def _search_blocks(
    members: DataFrame, candidates: DataFrame, percent: int, strip_sets: int
) -> DataFrame:
    """Summarise links, each counted once, as `node`, `partners` (row count) and `least_linked` (lowest node reached)."""
    oversized_blocks = _find_oversized_blocks(members, strip_sets)
    if oversized_blocks.isEmpty():
        non_clique_members = members.withColumns(
            {"clique": F.lit(None).cast("bigint"), "in_core": F.lit(False)}
        )
        return materialize(
            _search_tiles(non_clique_members, candidates, percent, strip_sets)
        )
    member_shingles = _get_member_shingles(
        members.join(oversized_blocks, "block"), candidates
    )
    members = _split_oversized_blocks(
        members, oversized_blocks, member_shingles, percent
    )
    still_oversized = materialize(
        members.join(_find_oversized_blocks(members, strip_sets), "block")
    )
    cliques = materialize(find_cliques(still_oversized, member_shingles, percent))
    tile_summaries = _search_tiles(
        materialize(with_core_cliques(members, cliques)),
        candidates,
        percent,
        strip_sets,
    )
    return materialize(tile_summaries).unionByName(_clique_reports(cliques, candidates))


def _find_oversized_blocks(members: DataFrame, strip_sets: int) -> DataFrame:
    sizes = members.groupBy("block").agg(F.count("*").alias("block_size"))
    return materialize(sizes.filter(F.col("block_size") > strip_sets))


def _get_member_shingles(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return `set_id` and `shingles` for the given members. A Bloom filter avoids shuffling nearly all other sets."""
    member_ids = materialize(members.select("set_id"))
    bloom_matches, _ = BloomFilter.of(member_ids, "set_id").split(
        candidates.select("set_id", "shingles"), "set_id"
    )
    return materialize(bloom_matches.join(member_ids, "set_id", "left_semi"))


def _split_oversized_blocks(
    members: DataFrame, oversized: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Reassign the sets in oversized blocks by their rarest shingles, separating those that only share boilerplate."""
    min_overlap = F.ceil(F.size("shingles") * float(percent) / 100).cast("int")
    keyed_sets = sets.select(
        "set_id", F.col("shingles").alias("keys"), (min_overlap - 1).alias("spare")
    )
    return materialize(
        assign_blocks(keyed_sets)
        .unionByName(members.join(oversized, "block", "left_anti"))
        .distinct()
    )


def _clique_reports(cliques: DataFrame, candidates: DataFrame) -> DataFrame:
    """Summarise links within cliques, where each set is linked to every row of the clique's other sets."""
    sets = cliques.join(candidates.select("set_id", "node", "copies"), "set_id")
    totals = materialize(
        sets.groupBy("clique").agg(
            F.sum("copies").alias("rows"), F.min("node").alias("least_linked")
        )
    )
    link_count = (F.col("rows") - F.col("copies")).alias("partners")
    return materialize(
        sets.join(totals, "clique")
        .select("node", link_count, "least_linked")
        .filter("partners > 0")
    )


def _assign_strips(
    members: DataFrame, candidates: DataFrame, strip_sets: int
) -> DataFrame:
    """Return `set_id`, `clique` and `places`, which holds the set's `strip` and `reach` in each `block`.

    A strip is paired with the first `reach` strips. Core clique strips come last and are not paired with each other.
    """

    def count_strips(condition: Column) -> Column:
        set_count = F.count_if(condition)
        shingle_count = F.sum(F.when(condition, F.col("size")))
        return F.least(
            F.ceil(
                F.greatest(set_count / strip_sets, shingle_count / _SHINGLES_PER_STRIP)
            ),
            set_count,
        )

    in_core = F.col("in_core")
    n_non_core = F.col("outer")
    n_core = F.col("inner")
    strip_counts = materialize(
        members.join(
            candidates.select("set_id", F.size("shingles").alias("size")), "set_id"
        )
        .groupBy("block")
        .agg(
            count_strips(~in_core).alias("outer"), count_strips(in_core).alias("inner")
        )
    )
    assignment = F.struct(
        "block",
        F.when(in_core, n_non_core + salt("set_id", n_core))
        .otherwise(salt("set_id", n_non_core))
        .alias("strip"),
        F.when(in_core, n_non_core).otherwise(n_non_core + n_core).alias("reach"),
    )
    to_search = members.join(strip_counts.filter(n_non_core > 0), "block")
    return to_search.groupBy("set_id").agg(
        F.max("clique").alias("clique"), F.collect_list(assignment).alias("places")
    )


def _search_tiles(
    members: DataFrame, candidates: DataFrame, percent: int, strip_sets: int
) -> DataFrame:
    """Return one link summary per tile and linked set, excluding links within a clique."""
    tile_keys = ["block", "low", "high"]
    return (
        candidates.join(_assign_strips(members, candidates, strip_sets), "set_id")
        .select("*", F.col("places.block").alias("blocks"), F.inline("places"))
        .withColumn("other", explode_salts(F.col("reach")))
        .withColumns(
            {"low": F.least("strip", "other"), "high": F.greatest("strip", "other")}
        )
        .select(*tile_keys, "strip", "node.*", "copies", "clique", "blocks", "shingles")
        .repartition(get_shuffle_partitions(members), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(
            lambda tile: _search_tile(tile, percent),
            "node struct<doc_id:bigint, version:bigint>, partners bigint, "
            "least_linked struct<doc_id:bigint, version:bigint>",
        )
    )


def _search_tile(tile: pa.Table, percent: int) -> pa.Table:
    tile = tile.sort_by([(name, "ascending") for name in _TEXT_KEY_COLUMNS])
    copies = tile["copies"].to_numpy()
    n_links = np.zeros_like(copies)
    labels = np.arange(len(tile))
    for query, matches in _find_tile_links(tile, percent):
        n_links[query] += copies[matches].sum()
        n_links[matches] += copies[query]
        labels_to_merge = np.append(labels[matches], labels[query])
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    nodes = tile.select(_TEXT_KEY_COLUMNS).to_struct_array()
    return pa.table(
        {"node": nodes, "partners": n_links, "least_linked": nodes.take(labels)}
    ).filter(n_links > 0)


def _find_tile_links(tile: pa.Table, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each matching row's index in the tile with the indices of the smaller sets it is linked to.

    A pair is counted in its clique if both sets share one, and otherwise in its lowest shared block.
    """
    block, low, high = (tile[name][0].as_py() for name in ("block", "low", "high"))
    sets = [shingles.values.to_numpy() for shingles in tile["shingles"]]
    lower_blocks = [
        {other for other in blocks if other < block}
        for blocks in tile["blocks"].to_pylist()
    ]
    cliques = tile["clique"].fill_null(_NO_CLIQUE).to_numpy()
    sizes = np.array(list(map(len, sets)))
    size_order = np.argsort(sizes, kind="stable")
    strips = tile["strip"].to_numpy()[size_order]
    for query_strip, indexed_strip in {(low, high), (high, low)}:
        ranks = np.flatnonzero(strips == indexed_strip)
        if not len(ranks):
            continue
        indexed_rows = size_order[ranks]
        index = InvertedIndex([sets[row] for row in indexed_rows])
        indexed_sizes = sizes[indexed_rows]
        for rank in np.flatnonzero(strips == query_strip):
            query = size_order[rank]
            set_range = range(
                indexed_sizes.searchsorted(-(-percent * sizes[query] // 100)),
                ranks.searchsorted(rank),
            )
            if not set_range:
                continue
            min_overlaps = -(
                -percent * (sizes[query] + indexed_sizes) // (100 + percent)
            )
            positions, overlaps = index.search(
                sets[query], min_overlaps[set_range.start], set_range
            )
            matches = indexed_rows[positions[overlaps >= min_overlaps[positions]]]
            if cliques[query] != _NO_CLIQUE:
                matches = matches[cliques[matches] != cliques[query]]
            if lower_blocks[query]:
                matches = matches[
                    [
                        lower_blocks[query].isdisjoint(lower_blocks[row])
                        for row in matches
                    ]
                ]
            if len(matches):
                yield query, matches


def _profile_document(
    shingle_words: int, percent: int, doc_id: int | None, text_version: int, text: bytes
) -> Iterator[tuple]:
    shingles = _shingle_set(text, shingle_words)
    yield doc_id, text_version, len(shingles), xxhash.xxh3_128_digest(
        shingles
    ), *compute_blocking_keys(shingles, percent)


def _shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    hashes = np.sort(shingle_hashes(words, min(shingle_words, len(words))))
    return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
