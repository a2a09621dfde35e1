"""Artist entity resolution: link ids of the same act while keeping different acts with the same name separate.

Ids are candidates if any of their current or past names share a blocking key (`functions.names`). A match
also requires shared evidence with a total weight of at least 1. Evidence is down-weighted when many ids share
it or when the candidates have many items of that kind. A single playlist, common title, major label or frequent
collaborator is therefore insufficient, and prolific acts are not merged with their namesakes.

Each id has dozens of blocking keys and evidence items, and random strings compress poorly, so matching uses
numeric surrogate keys. `artist` preserves the sort order of the ids, and evidence is numbered when counted.
The number of name groups per id grows with the catalog, so evidence is stored separately from group membership.
"""

from dataclasses import astuple, dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.names import name_blocking_keys, normalize_title
from tracklake.operators.combine import union_all
from tracklake.operators.graph import connected_components, build_undirected_graph
from tracklake.operators.set_overlap import find_weighted_overlap_pairs
from tracklake.operators.skew import with_sparse_group_aggregates
from tracklake.operators.survivors import deduplicate_by_max
from tracklake.schema import DIM_ARTISTS, STRING, TableSpec, build_struct
from tracklake.session import temporary_defaults
from tracklake.sources.scratch import materialize

ARTIST_ACTS = TableSpec(
    "artist_acts",
    build_struct(
        artist_id=STRING,
        artist_name=STRING,
        act_id=STRING,
        act_name=STRING,
        verdict=STRING,
        evidence=STRING,
    ),
)

_NAME_PRIORITY_COLUMNS = ["has_name", "in_catalog", "seen_at"]
# Without this, AQE does not split the skewed join key of a prolific artist when the next step reuses the shuffle.
_SKEW_JOIN_CONF = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}


@dataclass(frozen=True)
class _EvidenceWeight:
    """Evidence shared by up to `holders` ids gets the full `weight`. `total` caps the summed weight per id and kind."""

    weight: float
    holders: float
    total: float = inf


_EVIDENCE_WEIGHTS = {
    "link": _EvidenceWeight(1, holders=4),
    "recording": _EvidenceWeight(1, holders=8),
    "song": _EvidenceWeight(1, holders=8),
    "album": _EvidenceWeight(1, holders=12),
    "title": _EvidenceWeight(1, holders=5),
    "collaborator": _EvidenceWeight(1, holders=2, total=4),
    "label": _EvidenceWeight(0.5, holders=30, total=0.5),
    "playlist": _EvidenceWeight(0.5, holders=100, total=2),
}
# The `kind` column is an index into this list.
_EVIDENCE_KINDS = list(_EVIDENCE_WEIGHTS)


def artist_acts(
    artists: DataFrame,
    staged_artists: DataFrame,
    snapshots: DataFrame,
    releases: DataFrame,
) -> DataFrame:
    """Return one row per artist id with its latest name, canonical `act_id` and `act_name`, and match result.

    `verdict` is 'alias' for ids that share an act, with the supporting kinds listed in `evidence`;
    'namesake' for an id that only has a similar name to another; and 'unique' otherwise.
    """
    credits = materialize(_extract_credits(snapshots))
    name_variants = materialize(
        _get_name_variants(artists, staged_artists, credits, releases)
    )
    indexed_artists = materialize(_index_artists(name_variants))
    artist_keys = indexed_artists.select("artist_id", "artist")
    candidates = materialize(_assign_name_groups(name_variants, artist_keys))
    with temporary_defaults(artist_keys.sparkSession, _SKEW_JOIN_CONF):
        evidence = materialize(
            _extract_evidence(name_variants, credits, releases, artist_keys)
        )
    matches = materialize(_match_artists(candidates, evidence))
    components = connected_components(
        build_undirected_graph(matches.select("artist", "partner"))
    )

    matched_kinds = matches.select(
        F.explode(F.array("artist", "partner")).alias("artist"), F.explode("kinds")
    )
    aliases = (
        components.select(F.col("node").alias("artist"), "component")
        .join(indexed_artists.toDF("act_id", "act_name", "component"), "component")
        .join(
            matched_kinds.groupBy("artist").agg(F.collect_set("col").alias("kinds")),
            "artist",
        )
    )
    namesakes = candidates.select("artist", F.lit("namesake").alias("doubt")).distinct()
    return (
        indexed_artists.join(aliases, "artist", "left")
        .join(namesakes, "artist", "left")
        .select(
            "artist_id",
            "artist_name",
            F.coalesce("act_id", "artist_id").alias("act_id"),
            F.coalesce("act_name", "artist_name").alias("act_name"),
            F.when(F.isnotnull("act_id"), "alias")
            .otherwise(F.coalesce("doubt", F.lit("unique")))
            .alias("verdict"),
            F.array_join(F.sort_array("kinds"), ",").alias("evidence"),
        )
    )


def _extract_credits(snapshots: DataFrame) -> DataFrame:
    """Extract the track and album artists of each playlist track, with the playlist, song and album they appear on."""
    tracks = F.arrays_zip(
        F.col("items.track.id").alias("song_id"),
        F.col("items.track.album.id").alias("album_id"),
        F.col("items.track.artists").alias("on_track"),
        F.col("items.track.album.artists").alias("on_album"),
    )
    credited_artists = F.concat(
        *(F.coalesce(name, F.array()) for name in ("on_track", "on_album"))
    )
    return (
        snapshots.select("playlist_id", "fetched_at", F.inline(tracks))
        .select("*", F.inline(credited_artists).alias(*DIM_ARTISTS.columns))
        .groupBy(
            *DIM_ARTISTS.columns,
            "playlist_id",
            "song_id",
            "album_id",
            F.get("on_track.id", 0).alias("lead_id")
        )
        .agg(F.max("fetched_at").alias("seen_at"))
    )


def _get_name_variants(
    artists: DataFrame,
    staged_artists: DataFrame,
    credits: DataFrame,
    releases: DataFrame,
) -> DataFrame:
    """Return every name and URL per artist id, with its last-seen time and source (catalog or distributor)."""
    catalog = union_all(
        [artists, staged_artists.withColumnRenamed("src_ts", "seen_at"), credits]
    )
    distributor_records = releases.withColumnRenamed("delivered_at", "seen_at")
    return (
        union_all([catalog.withColumn("in_catalog", F.lit(True)), distributor_records])
        .filter(F.isnotnull("artist_id"))
        .groupBy(
            *DIM_ARTISTS.columns,
            "in_catalog",
            (F.trim("artist_name") != "").alias("has_name")
        )
        .agg(F.max("seen_at").alias("seen_at"))
    )


def _index_artists(name_variants: DataFrame) -> DataFrame:
    """Return each `artist_id` with its preferred `artist_name` and the numeric surrogate key `artist`."""
    names = deduplicate_by_max(
        name_variants.drop("external_url"), ["artist_id"], _NAME_PRIORITY_COLUMNS
    ).select("artist_id", "artist_name")
    return names.orderBy("artist_id").withColumn(
        "artist", F.monotonically_increasing_id()
    )


def _assign_name_groups(name_variants: DataFrame, artist_keys: DataFrame) -> DataFrame:
    """Return (`artist`, `name_group`) pairs, where `name_group` is the minimum `artist` of a shared blocking key."""
    blocking_keys = materialize(
        name_variants.join(artist_keys, "artist_id")
        .dropDuplicates(["artist_id", "artist", "artist_name"])
        .select(
            "artist", F.explode(name_blocking_keys(F.col("artist_name"))).alias("key")
        )
    )
    grouped = with_sparse_group_aggregates(
        blocking_keys, ["key"], name_group=F.min("artist"), last=F.max("artist")
    )
    return (
        grouped.filter(F.col("name_group") != F.col("last"))
        .select("artist", "name_group")
        .distinct()
    )


def _extract_evidence(
    name_variants: DataFrame,
    credits: DataFrame,
    releases: DataFrame,
    artist_keys: DataFrame,
) -> DataFrame:
    """Return each artist's evidence as distinct (`artist`, `kind`, `trace`) rows, each with a unique `row` id."""

    def select_evidence(
        df: DataFrame, id_column: str = "artist_id", **columns_by_kind: Column | str
    ) -> DataFrame:
        values = (
            F.concat_ws("", column).alias(kind)
            for kind, column in columns_by_kind.items()
        )
        return df.select(F.col(id_column).alias("artist_id"), *values)

    guest_credits = credits.filter(F.col("artist_id") != F.col("lead_id"))
    evidence_dfs = [
        select_evidence(name_variants, link="external_url"),
        select_evidence(
            credits, song="song_id", album="album_id", playlist="playlist_id"
        ),
        select_evidence(guest_credits, collaborator="lead_id"),
        select_evidence(guest_credits, "lead_id", collaborator="artist_id"),
        select_evidence(
            releases,
            recording="recording_id",
            title=normalize_title(F.col("song_name")),
            label="label",
        ),
    ]
    # Keep `artist_id` until after `distinct` so that deduplication reuses the join's shuffle.
    return (
        union_all(evidence_dfs)
        .join(artist_keys, "artist_id")
        .select(
            "artist_id",
            "artist",
            F.posexplode(F.array(*_EVIDENCE_KINDS)).alias("kind", "trace"),
        )
        .filter(F.col("trace") != "")
        .distinct()
        .select("artist", "kind", "trace", F.monotonically_increasing_id().alias("row"))
    )


def _match_artists(candidates: DataFrame, evidence: DataFrame) -> DataFrame:
    """Return `artist`, `partner` and `kinds` for pairs in a name group with a shared evidence weight of at least 1."""
    counted = with_sparse_group_aggregates(
        evidence, ["kind", "trace"], holders=F.count("*"), number=F.min("row")
    )
    shared_evidence = counted.filter(F.col("holders") > 1).join(
        _count_evidence(evidence).join(candidates, "artist", "left_semi"), "artist"
    )

    weight_configs = F.array(
        *(
            F.lit([*map(float, astuple(config))])
            for config in _EVIDENCE_WEIGHTS.values()
        )
    )
    base_weight, holder_threshold, weight_cap = (
        weight_configs[F.col("kind")][index] for index in range(3)
    )
    rarity = F.least(F.lit(1.0), holder_threshold / F.col("holders"))
    # Decimal sums are order-independent. Uncapped kinds have no `breadths` entry, and `least` ignores that null.
    weight = (
        F.least(base_weight, weight_cap / F.col("breadths")[F.col("kind")]) * rarity
    ).cast("decimal(9,6)")
    weighted_elements = shared_evidence.select(
        F.col("artist").alias("owner"),
        (F.col("number") * len(_EVIDENCE_KINDS) + F.col("kind")).alias("element"),
        weight.alias("weight"),
        "holders",
        "size",
    )
    kinds = F.array_sort(
        F.collect_set(F.lit(_EVIDENCE_KINDS)[F.col("element") % len(_EVIDENCE_KINDS)])
    )
    pairs = find_weighted_overlap_pairs(
        weighted_elements, candidates.toDF("owner", "group"), 1, kinds.alias("kinds")
    )
    return pairs.select(
        F.col("owner_b").alias("artist"), F.col("owner_a").alias("partner"), "kinds"
    )


def _count_evidence(evidence: DataFrame) -> DataFrame:
    """Count evidence per `artist`, both overall (`size`) and for each kind with a weight cap (the `breadths` map)."""
    capped_kinds = [
        kind
        for kind, config in enumerate(_EVIDENCE_WEIGHTS.values())
        if config.total < inf
    ]
    map_args = (
        expr
        for kind in capped_kinds
        for expr in (F.lit(kind), F.count_if(F.col("kind") == kind))
    )
    return evidence.groupBy("artist").agg(
        F.count("*").alias("size"), F.create_map(*map_args).alias("breadths")
    )
