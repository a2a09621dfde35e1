"""Substring deduplication: remove spans that occur in an earlier document, using sharded suffix automata.

The reference text is partitioned into shards of bounded size, each indexed by a word-level suffix automaton.
Documents are matched against the automata, whose matching statistics give the maximal spans to remove.

Matching every document against every shard would be quadratic in corpus size. Documents are therefore split into
overlapping excerpts, and hashes determine which excerpts to index and which shards each excerpt must probe.
The automata verify every match on the actual words, so hash collisions never cause false removals.
"""

import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise
from math import ceil
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm.bloom import split_by_id
from tracklake.llm.shingles import shingle_hashes
from tracklake.llm.suffix_automaton import SuffixAutomaton
from tracklake.llm.tasks import flat_map
from tracklake.llm.text import encode_utf8, version
from tracklake.operators.skew import explode_salts, get_shuffle_partitions
from tracklake.sources.scratch import materialize, materialize_with_metrics

# Bytes of reference text per shard. The serialized automaton is about eight times as large.
SHARD_BYTES = 512 << 10
# Maximum automata to broadcast. Above this, each shard is shuffled only to the tasks that need it and built there.
MAX_BROADCAST_SHARDS = 16

_WINDOWS_PER_EXCERPT = 64
_COLOCATED_EXCERPTS = 64
_EXCERPTS_PER_BUNDLE = 8192
_EXCERPT_KEY_COLUMNS = ["doc_id", "excerpt"]
_SPAN_SCHEMA = "doc_id bigint, version bigint, span array<int>"
_HALF_WINDOW_HASH_FACTOR = 0x2545F4914F6CDD1D


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = 13,
    shard_bytes: int = SHARD_BYTES,
    max_broadcast_shards: int = MAX_BROADCAST_SHARDS,
) -> DataFrame:
    """Remove every span of `min_words` or more words that also occurs in a document with a smaller ID.

    For each row, returns `doc_id`, `n_words`, `n_removed`, `removed` (end-exclusive ranges of word positions) and
    `kept_text` (the remaining words joined by single spaces). Words are compared without normalization, always against
    the original input. Null text is treated as empty. Rows sharing an ID are not deduplicated against each other, and
    rows with a null ID are excluded from matching. Long texts are distributed across multiple shards and tasks.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = docs.select(
        F.col("doc_id").cast("bigint"), version(), encode_utf8("text").alias("text")
    )
    shared_segments = materialize(
        _find_shared_segments(texts.filter(F.col("doc_id").isNotNull()), min_words)
    )
    excerpts = materialize(
        flat_map(
            split_by_id(texts, shared_segments)[0].join(
                shared_segments.drop("routes"), "doc_id"
            ),
            partial(_extract_excerpts, min_words),
            "doc_id bigint, version bigint, excerpt int, text binary, stray_windows array<bigint>",
        )
    )
    routes = materialize(
        shared_segments.select("doc_id", F.inline("routes"))
        .union(_route_unmatched_excerpts(excerpts))
        .distinct()
    )
    matches = _find_matches(
        excerpts.drop("stray_windows"),
        routes,
        min_words,
        shard_bytes,
        max_broadcast_shards,
    )
    spans = materialize(
        matches.groupBy("doc_id", "version").agg(F.collect_set("span").alias("spans"))
    )

    affected, unaffected = split_by_id(texts, spans)
    with_spans = affected.join(spans, ["doc_id", "version"], "left").unionByName(
        unaffected, allowMissingColumns=True
    )
    return flat_map(
        with_spans.select("doc_id", "text", "spans"),
        _remove_spans,
        "doc_id bigint, n_words bigint, n_removed bigint, removed array<struct<start:int, end:int>>, kept_text binary",
    ).withColumn("kept_text", F.col("kept_text").cast("string"))


def _find_shared_segments(texts: DataFrame, min_words: int) -> DataFrame:
    """Return the candidate `excerpts`, `strays` and `routes` of each document that shares an anchor with another.

    A window's anchor is the minimum hash of its half-length shingles, as in winnowing (Schleimer, Wilkerson and
    Aiken, 2003). Identical windows have identical anchors, and only one row is shuffled per segment (`stretch`) of
    consecutive windows with the same anchor. Each segment is routed to the earliest segment with its anchor. If their
    windows differ, as at the boundaries of a duplicated span, the segment is listed as unmatched in `strays`, and its
    windows may have a different source.
    """
    segments = flat_map(
        texts.select("doc_id", "text"),
        partial(_extract_segments, min_words),
        "doc_id bigint, anchor array<bigint>, stretch array<bigint>",
    ).select("doc_id", F.inline(F.arrays_zip("anchor", "stretch")))
    first_occurrences = segments.groupBy("anchor").agg(
        F.min("doc_id").alias("source_id"),
        F.min_by("stretch", "doc_id").alias("source"),
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
    )

    def start_position(segment_col: str) -> Column:
        return F.shiftright(segment_col, 32)

    def excerpt_index(segment_col: str) -> Column:
        return F.floor(start_position(segment_col) / _WINDOWS_PER_EXCERPT).cast("int")

    route = F.struct(
        excerpt_index("stretch").alias("excerpt"),
        "source_id",
        excerpt_index("source").alias("source_excerpt"),
    )
    is_unmatched = F.shiftleft("stretch", 32) != F.shiftleft("source", 32)
    return (
        segments.join(materialize(first_occurrences.filter("is_shared")), "anchor")
        .groupBy("doc_id")
        .agg(
            F.collect_set(excerpt_index("stretch")).alias("excerpts"),
            F.collect_set(F.when(is_unmatched, start_position("stretch"))).alias(
                "strays"
            ),
            F.collect_set(F.when(F.col("source_id") < F.col("doc_id"), route)).alias(
                "routes"
            ),
        )
    )


def _route_unmatched_excerpts(excerpts: DataFrame) -> DataFrame:
    """Route each window of an unmatched segment to its first occurrence among the unmatched segments."""
    windows = excerpts.select(
        *_EXCERPT_KEY_COLUMNS, F.explode("stray_windows").alias("hash")
    )
    first_occurrences = windows.groupBy("hash").agg(
        F.min("doc_id").alias("source_id"),
        F.min_by("excerpt", "doc_id").alias("source_excerpt"),
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
    )
    duplicates = windows.join(
        materialize(first_occurrences.filter("is_shared")), "hash"
    ).filter(F.col("source_id") < F.col("doc_id"))
    return duplicates.select(*_EXCERPT_KEY_COLUMNS, "source_id", "source_excerpt")


def _find_matches(
    excerpts: DataFrame,
    routes: DataFrame,
    min_words: int,
    shard_bytes: int,
    max_broadcast_shards: int,
) -> DataFrame:
    """Shard the source excerpts in `routes`, then match each excerpt against the shards it is routed to."""
    sources = (
        routes.select("source_id", "source_excerpt")
        .toDF(*_EXCERPT_KEY_COLUMNS)
        .distinct()
    )
    reference, metrics = materialize_with_metrics(
        excerpts.join(sources, _EXCERPT_KEY_COLUMNS), size=F.sum(F.length("text"))
    )
    num_shards = ceil((metrics["size"] or 1) / shard_bytes)
    sharded = reference.select(
        _shard_id(*_EXCERPT_KEY_COLUMNS, num_shards),
        F.struct("doc_id", "text").alias("source"),
    )
    shard_routes = routes.select(
        *_EXCERPT_KEY_COLUMNS, _shard_id("source_id", "source_excerpt", num_shards)
    ).distinct()

    # Salt hot shards to split their probe excerpts into bundles of bounded size.
    bundle_counts = materialize(
        shard_routes.groupBy("shard").agg(
            F.ceil(F.count("*") / _EXCERPTS_PER_BUNDLE).alias("bundles")
        )
    )
    salt = F.pmod(F.xxhash64(*_EXCERPT_KEY_COLUMNS), "bundles").alias("bundle")
    probe = F.struct(*excerpts.columns)
    salted_probes = (
        shard_routes.join(bundle_counts, "shard")
        .join(excerpts, _EXCERPT_KEY_COLUMNS)
        .select("shard", salt, probe.alias("visitor"))
    )

    if num_shards <= max_broadcast_shards:
        automata = flat_map(
            _collect_by_key(sharded, "shard"),
            lambda shard, texts: [
                (shard, pickle.dumps(tuple(_build_automaton(texts))))
            ],
            "shard bigint, automaton binary",
        )
        bundles = _collect_by_key(salted_probes, "shard", "bundle").join(
            F.broadcast(automata), "shard"
        )
        return flat_map(
            bundles.select("automaton", "visitor"),
            lambda pickled, probes: _find_matching_spans(
                SuffixAutomaton(*pickle.loads(pickled)), probes, min_words
            ),
            _SPAN_SCHEMA,
        )
    replicated_shards = sharded.join(bundle_counts, "shard").select(
        "shard", explode_salts(F.col("bundles")).alias("bundle"), "source"
    )
    bundles = _collect_by_key(
        replicated_shards.unionByName(salted_probes, allowMissingColumns=True),
        "shard",
        "bundle",
    )
    return flat_map(
        bundles.select("source", "visitor"),
        lambda texts, probes: _find_matching_spans(
            _build_automaton(texts), probes, min_words
        ),
        _SPAN_SCHEMA,
    )


def _shard_id(doc_id: str, excerpt: str, num_shards: int) -> Column:
    """Return an excerpt's shard ID, colocating adjacent excerpts so that a duplicate of them probes only one shard."""
    return F.pmod(
        F.xxhash64(doc_id, F.floor(F.col(excerpt) / _COLOCATED_EXCERPTS)),
        F.lit(num_shards),
    ).alias("shard")


def _collect_by_key(rows: DataFrame, *key: str) -> DataFrame:
    """Collect non-key columns into lists by key. Groups are small but CPU-heavy, so the partition count is fixed."""
    agg_exprs = (
        F.collect_list(name).alias(name) for name in rows.columns if name not in key
    )
    return (
        rows.repartition(get_shuffle_partitions(rows), *key)
        .groupBy(*key)
        .agg(*agg_exprs)
    )


def _hash_windows(words: list[bytes], min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and hash. The hash combines its first and last shingles, which together cover it."""
    shingles = shingle_hashes(words, (min_words + 1) // 2)
    shifted = [
        shingles[i : i + max(len(words) - min_words + 1, 0)]
        for i in range(_max_segment_length(min_words))
    ]
    return (
        reduce(np.minimum, shifted),
        shifted[0] * _HALF_WINDOW_HASH_FACTOR + shifted[-1],
    )


def _max_segment_length(min_words: int) -> int:
    return min_words // 2 + 1


def _extract_segments(min_words: int, doc_id: int, text: bytes) -> Iterator[tuple]:
    """Yield anchors and bit-packed segments: start position in the high 32 bits, hash of the windows in the low 32."""
    anchors, hashes = _hash_windows(text.split(), min_words)
    if len(anchors):
        positions = np.arange(len(anchors))
        anchor_starts = np.maximum.accumulate(
            positions * np.append(True, anchors[1:] != anchors[:-1])
        )
        starts = np.flatnonzero(
            (positions - anchor_starts) % _max_segment_length(min_words) == 0
        )
        yield doc_id, anchors[starts], starts << 32 | np.add.reduceat(
            hashes, starts
        ) >> 32 & 0xFFFFFFFF


def _extract_excerpts(
    min_words: int,
    doc_id: int,
    text_version: int,
    text: bytes,
    excerpts: list[int],
    strays: list[int],
) -> Iterator[tuple]:
    """Yield the requested excerpts, each extending to the end of the last segment that can start in it."""
    words = text.split()
    segment_length = _max_segment_length(min_words)
    hashes = _hash_windows(words if strays else [], min_words)[1]
    unmatched_windows = defaultdict(set)
    for start in strays:
        unmatched_windows[start // _WINDOWS_PER_EXCERPT].update(
            hashes[start : start + segment_length].tolist()
        )
    for excerpt in excerpts:
        start = excerpt * _WINDOWS_PER_EXCERPT
        excerpt_words = words[
            start : start
            + _WINDOWS_PER_EXCERPT
            + (segment_length - 1)
            + (min_words - 1)
        ]
        yield doc_id, text_version, excerpt, b" ".join(excerpt_words), list(
            unmatched_windows[excerpt]
        )


def _build_automaton(sources: list[dict]) -> SuffixAutomaton:
    sorted_sources = sorted(sources, key=itemgetter("doc_id"))
    return SuffixAutomaton.of(
        (source["doc_id"], source["text"].split()) for source in sorted_sources
    )


def _find_matching_spans(
    automaton: SuffixAutomaton, probes: list[dict], min_words: int
) -> Iterator[tuple]:
    for probe in probes:
        lengths = automaton.matching_statistics(
            probe["text"].split(), before=probe["doc_id"]
        )
        matches = enumerate(
            pairwise([*lengths, 0]), start=probe["excerpt"] * _WINDOWS_PER_EXCERPT + 1
        )
        maximal_spans = (
            (end - length, end)
            for end, (length, next_length) in matches
            if next_length <= length >= min_words
        )
        for span in _merge_spans(maximal_spans):
            yield probe["doc_id"], probe["version"], span


def _remove_spans(
    doc_id: int | None, text: bytes, spans: list[list[int]] | None
) -> Iterator[tuple]:
    words = text.split()
    removed_spans = _merge_spans(sorted(spans or []))
    kept_words, offset = [], 0
    for start, end in removed_spans:
        kept_words += words[offset:start]
        offset = end
    kept_words += words[offset:]
    yield doc_id, len(words), len(words) - len(kept_words), list(
        map(tuple, removed_spans)
    ), b" ".join(kept_words)


def _merge_spans(spans: Iterable) -> list[list[int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start position."""
    merged = []
    for start, end in spans:
        if not merged or start > merged[-1][1]:
            merged.append([start, end])
        elif end > merged[-1][1]:
            merged[-1][1] = end
    return merged
