"""Warehouse maintenance: refresh previews, stale fact checks, artist backfills, duplicate detection and compaction."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.functions.columns import all_not_null, is_distinct_from
from tracklake.operators.merge import anti_join, get_latest_versions, diff_rows
from tracklake.operators.ordered import with_island_start
from tracklake.operators.skew import salt
from tracklake.operators.survivors import deduplicate_by_max
from tracklake.schema import (
    DIM_ARTISTS,
    FACT_SONGS,
    SONG_FIELDS,
    STAGING_ARTISTS,
    Entity,
)
from tracklake.sources.scratch import materialize
from tracklake.sources.warehouse import Warehouse

# Number of salt values used to spread songs with the same artist, title and duration bucket across tasks.
_PARTS_PER_CELL = 256


def get_pending_changes(
    staged: DataFrame, dimension: DataFrame, entity: Entity
) -> DataFrame:
    """Return the inserts and updates that the next refresh would apply to an entity's dimension."""
    changes = diff_rows(
        dimension,
        get_latest_versions(staged, entity.dimension),
        entity.dimension,
        with_deletes=False,
    )
    return changes.select(
        F.col(entity.id_column).alias("record_id"),
        "action",
        "changed_columns",
        F.col(f"old.{entity.name_column}").alias("old_name"),
        F.col(f"new.{entity.name_column}").alias("new_name"),
    )


def find_stale_facts(facts: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Return the facts whose popularity or duration differs from their latest staging row."""
    key_columns = list(FACT_SONGS.key)
    measures = ["popularity", "duration_ms"]
    staged = staged_songs.filter(all_not_null(key_columns)).select(
        *key_columns, *measures, "src_ts"
    )
    latest = deduplicate_by_max(staged, key_columns, ["src_ts", *measures])
    return (
        facts.select(*key_columns, *measures)
        .toDF(*key_columns, "fact_popularity", "fact_duration_ms")
        .join(
            latest.toDF(
                *key_columns, "staged_popularity", "staged_duration_ms", "staged_ts"
            ),
            key_columns,
        )
        .filter(
            is_distinct_from("fact_popularity", "staged_popularity")
            | is_distinct_from("fact_duration_ms", "staged_duration_ms")
        )
        .withColumn(
            "popularity_change", F.col("staged_popularity") - F.col("fact_popularity")
        )
    )


def build_missing_artists(
    facts: DataFrame,
    artists: DataFrame,
    staged_artists: DataFrame,
    snapshots: DataFrame,
) -> DataFrame:
    """Build a dimension row for each orphaned artist id in the facts, from staging, album credits or a placeholder."""
    missing_ids = anti_join(
        facts.groupBy("artist_id").agg(F.count("*").alias("fact_rows")),
        artists,
        ["artist_id"],
    )
    columns = [*DIM_ARTISTS.columns, "seen_at", "in_staging"]
    staged = staged_artists.select(*DIM_ARTISTS.columns, "src_ts", F.lit(True)).toDF(
        *columns
    )
    album_credits = F.flatten(F.array_compact("items.track.album.artists"))
    credited = snapshots.select(
        F.inline(album_credits), "fetched_at", F.lit(False)
    ).toDF(*columns)
    preferred_records = deduplicate_by_max(
        staged.union(credited),
        ["artist_id"],
        ["in_staging", "seen_at", *DIM_ARTISTS.attributes],
    )
    in_staging = F.col("in_staging")
    found_in = (
        F.when(in_staging, "staging")
        .when(~in_staging, "album_credit")
        .otherwise("placeholder")
    )
    return missing_ids.join(preferred_records, "artist_id", "left").select(
        *DIM_ARTISTS.columns, found_in.alias("found_in"), "fact_rows"
    )


def backfill_artists(warehouse: Warehouse, snapshots: DataFrame) -> DataFrame:
    """Append the `build_missing_artists` rows to the dimension and return them as published in `backfilled_artists`."""
    tables = (
        warehouse.read(spec) for spec in (FACT_SONGS, DIM_ARTISTS, STAGING_ARTISTS)
    )
    backfilled = warehouse.publish(
        "backfilled_artists", build_missing_artists(*tables, snapshots)
    )
    warehouse.table(DIM_ARTISTS).append(backfilled)
    return backfilled


def compacted_songs(staged_songs: DataFrame) -> DataFrame:
    """Deduplicate staged song rows, adding first and last source timestamps and file and row counts."""
    return staged_songs.groupBy(SONG_FIELDS.names).agg(
        F.min("src_ts").alias("first_src_ts"),
        F.max("src_ts").alias("last_src_ts"),
        F.count_distinct("src_file").alias("file_count"),
        F.count("*").alias("row_count"),
    )


def find_duplicate_recordings(
    facts: DataFrame, songs: DataFrame, tolerance_ms: int = 2000
) -> DataFrame:
    """Group songs with the same artist and title whose consecutive durations differ by at most `tolerance_ms`.

    To avoid pairwise comparisons, durations are binned into buckets narrow enough that each belongs to one group.
    Only the buckets of each title are then sorted and merged (gaps and islands).
    """
    title_key = ["artist_id", "title"]
    bucket_key = ["artist_id", "title", "cell", "salt"]
    normalized_songs = songs.select(
        "song_id", "duration_ms", F.trim(F.lower("song_name")).alias("title")
    ).filter(F.isnotnull("duration_ms") & (F.col("title") != ""))
    bucketed_songs = materialize(
        facts.select("artist_id", "song_id")
        .distinct()
        .join(normalized_songs, "song_id")
        .withColumn(
            "cell",
            F.col("duration_ms") - F.pmod("duration_ms", F.lit(tolerance_ms + 1)),
        )
        .withColumn("salt", salt("song_id", _PARTS_PER_CELL))
    )
    bucket_stats = bucketed_songs.groupBy(bucket_key).agg(
        F.min("duration_ms").alias("shortest"),
        F.max("duration_ms").alias("longest"),
        F.min("song_id").alias("least_id"),
        F.count("*").alias("songs"),
    )
    group_window = Window.partitionBy(*title_key, "chain_start")
    groups = with_island_start(
        bucket_stats, title_key, "shortest", "longest", F.lit(tolerance_ms)
    ).select(
        *bucket_key,
        F.min("least_id").over(group_window).alias("canonical_song_id"),
        F.sum("songs").over(group_window).alias("group_size"),
    )
    return bucketed_songs.join(
        groups.filter(F.col("group_size") > 1), bucket_key
    ).select("artist_id", "song_id", "canonical_song_id", "group_size")
