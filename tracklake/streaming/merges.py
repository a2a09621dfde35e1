"""Streaming jobs that incrementally update the star schema and derived tables from new staging rows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracklake.concurrency import run_concurrently
from tracklake.operators.combine import union_all
from tracklake.operators.merge import (
    anti_join,
    get_first_versions,
    get_latest_versions,
    get_newer_versions,
    semi_join,
)
from tracklake.operators.survivors import deduplicate_by_min
from tracklake.plans.reports import artist_report, artist_totals, sum_totals
from tracklake.schema import (
    DIM_ARTISTS,
    DIM_SONGS,
    ENTITIES,
    FACT_SONGS,
    LINEAGE_FIELDS,
    LONG,
    STAGING_ARTISTS,
    STAGING_SONGS,
    STRING,
    TIMESTAMP_NTZ,
    Entity,
    TableSpec,
    build_struct,
)
from tracklake.sources.scratch import materialize
from tracklake.sources.warehouse import Warehouse
from tracklake.streaming.first_seen import get_rows_with_new_keys, with_key_markers
from tracklake.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    get_checkpoint_folder,
    read_table_stream,
    make_idempotent_handler,
    start_foreach_batch,
    build_stream_writer,
)

_ARRIVAL_ORDER = ["loaded_at", "src_ts"]
_TOTALS_SCHEMA = build_struct(total_songs=LONG, total_popularity=LONG)

CHANGE_FEED = TableSpec(
    "staging_changes",
    build_struct(
        build_struct(
            table_name=STRING, action=STRING, record_id=STRING, record_name=STRING
        ),
        LINEAGE_FIELDS,
    ),
)
ARTIST_TOTALS = TableSpec(
    "artist_totals",
    build_struct(build_struct(artist_id=STRING), _TOTALS_SCHEMA),
    key=("artist_id",),
)
ARTIST_REPORT = TableSpec(
    "artist_report",
    build_struct(build_struct(artist_name=STRING), _TOTALS_SCHEMA),
    key=("artist_name",),
)
NEW_SONGS = TableSpec(
    "new_songs",
    build_struct(
        song_id=STRING,
        song_name=STRING,
        artist_id=STRING,
        src_ts=TIMESTAMP_NTZ,
        announced_at=TIMESTAMP_NTZ,
        artist_name=STRING,
    ),
)


def start_change_feed(
    warehouse: Warehouse, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Publish every row appended to a staging table as an INSERT event. Offsets are tracked per table."""
    changes = union_all(
        read_table_stream(warehouse, entity.staging, CHANGE_FEED.name, pace.max_files)
        .select(
            F.lit(entity.staging.name),
            F.lit("INSERT"),
            entity.id_column,
            entity.name_column,
            *LINEAGE_FIELDS.names
        )
        .toDF(*CHANGE_FEED.columns)
        for entity in ENTITIES
    )
    writer = build_stream_writer(changes, warehouse, CHANGE_FEED.name, pace)
    return writer.start(warehouse.folder.path(CHANGE_FEED.name), format="parquet")


def read_change_feed(warehouse: Warehouse) -> DataFrame:
    """Read the change feed. The Spark file sink's metadata log excludes files from uncommitted batches."""
    return warehouse.spark.read.schema(CHANGE_FEED.schema).parquet(
        warehouse.folder.path(CHANGE_FEED.name)
    )


def start_dimension_merge(
    warehouse: Warehouse, entity: Entity, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert the latest staged row for each ID into a dimension, regardless of file arrival order.

    The state store holds the latest row per ID, so a batch reads neither earlier rows nor the dimension.
    """
    dimension = warehouse.table(entity.dimension)
    latest_rows = get_latest_versions(
        read_table_stream(
            warehouse, entity.staging, dimension.spec.name, pace.max_files
        ),
        dimension.spec,
    )
    return start_foreach_batch(
        latest_rows,
        warehouse,
        entity.dimension.name,
        pace,
        make_idempotent_handler(dimension, dimension.upsert),
    )


def start_fact_merge(
    warehouse: Warehouse, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Insert the first row to arrive for each new (song, album, artist) key. Existing facts are never updated.

    The state store tracks existing keys, so a batch does not read the fact table.
    """

    def merge_batch(batch_df: DataFrame, batch_tag: str) -> None:
        warehouse.table(FACT_SONGS).append(
            _get_new_facts(materialize(batch_df, warehouse.spark)), batch_tag
        )

    return start_foreach_batch(
        _stream_fact_candidates(warehouse, FACT_SONGS.name),
        warehouse,
        FACT_SONGS.name,
        pace,
        merge_batch,
    )


def start_artist_report(
    warehouse: Warehouse, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Incrementally update `artist_report`. This job also merges facts and artists, replacing their own streams.

    Totals are stored per artist ID and incremented with new facts only. Each batch rewrites the affected
    artists and the report rows for their previous and current names.
    """
    facts, artists, totals, report = map(
        warehouse.table, (FACT_SONGS, DIM_ARTISTS, ARTIST_TOTALS, ARTIST_REPORT)
    )
    job_name = ARTIST_REPORT.name
    key_columns = list(DIM_ARTISTS.key)

    def update_report(batch_df: DataFrame, batch_tag: str) -> None:
        staged_rows = materialize(batch_df, warehouse.spark)
        facts.append(
            _get_new_facts(staged_rows.filter(F.isnull("is_artist"))), batch_tag
        )
        batch_totals = artist_totals(facts.written_by(batch_tag))
        old_totals = totals.read()
        old_artists = artists.read()
        updated_totals = materialize(
            sum_totals(
                semi_join(old_totals, batch_totals, key_columns).unionByName(
                    batch_totals
                ),
                *key_columns
            )
        )
        updated_artists = materialize(
            get_newer_versions(
                staged_rows.filter("is_artist"), old_artists, DIM_ARTISTS
            )
        )

        affected_artists = semi_join(
            old_artists,
            updated_totals.select(key_columns).union(
                updated_artists.select(key_columns)
            ),
            key_columns,
        ).unionByName(updated_artists)
        affected_names = affected_artists.select(
            F.col("artist_name").alias("name")
        ).distinct()
        matching_artists = _upsert_artists(old_artists, updated_artists).join(
            affected_names, F.equal_null("artist_name", "name"), "left_semi"
        )
        tombstones = affected_names.select(
            F.col("name").alias("artist_name"),
            *(F.lit(None).alias(column) for column in _TOTALS_SCHEMA.names)
        )
        # Write the report first: it needs the previous artist names, which a replay would not find after the other writes.
        report.upsert(
            artist_report(
                _upsert_artists(old_totals, updated_totals), matching_artists
            ),
            batch_tag,
            withdrawn=tombstones,
        )
        run_concurrently(
            warehouse.spark,
            partial(totals.upsert, updated_totals, batch_tag),
            partial(artists.upsert, updated_artists, batch_tag),
        )

    if not report.version():
        totals.replace(artist_totals(facts.read()))
        report.replace(artist_report(totals.read(), artists.read()))
    staged_artists = (
        read_table_stream(warehouse, STAGING_ARTISTS, job_name)
        .drop("src_file")
        .withColumn("is_artist", F.lit(True))
    )
    return start_foreach_batch(
        union_all([_stream_fact_candidates(warehouse, job_name), staged_artists]),
        warehouse,
        job_name,
        pace,
        update_report,
    )


def start_new_songs(warehouse: Warehouse, pace: Pace = AVAILABLE_NOW) -> StreamingQuery:
    """Append each staged song to `new_songs` once, unless it was in the song dimension when the job first started."""

    def append_new_songs(batch_df: DataFrame, batch_tag: str) -> None:
        unseen_songs = get_rows_with_new_keys(
            materialize(batch_df, warehouse.spark), ["song_id"]
        )
        deduplicated_songs = deduplicate_by_min(
            unseen_songs, ["song_id"], [*_ARRIVAL_ORDER, "artist_id", "song_name"]
        )
        enriched_songs = deduplicated_songs.join(
            warehouse.read(DIM_ARTISTS), "artist_id", "left"
        )
        warehouse.table(NEW_SONGS).append(
            enriched_songs.withColumnRenamed("loaded_at", "announced_at"), batch_tag
        )

    songs = read_table_stream(warehouse, STAGING_SONGS, NEW_SONGS.name).filter(
        F.isnotnull("song_id")
    )
    songs_with_markers = with_key_markers(
        songs.select("song_id", "song_name", "artist_id", *_ARRIVAL_ORDER),
        warehouse.read(DIM_SONGS).select("song_id"),
        get_checkpoint_folder(warehouse, NEW_SONGS.name),
    )
    return start_foreach_batch(
        songs_with_markers, warehouse, NEW_SONGS.name, pace, append_new_songs
    )


def _stream_fact_candidates(warehouse: Warehouse, job_name: str) -> DataFrame:
    songs = read_table_stream(warehouse, STAGING_SONGS, job_name).select(
        *FACT_SONGS.columns, *_ARRIVAL_ORDER
    )
    return with_key_markers(
        songs,
        warehouse.read(FACT_SONGS).select(*FACT_SONGS.key),
        get_checkpoint_folder(warehouse, job_name),
    )


def _get_new_facts(batch_df: DataFrame) -> DataFrame:
    return get_first_versions(
        get_rows_with_new_keys(batch_df, FACT_SONGS.key), FACT_SONGS, _ARRIVAL_ORDER
    )


def _upsert_artists(existing: DataFrame, updates: DataFrame) -> DataFrame:
    return anti_join(existing, updates, DIM_ARTISTS.key).unionByName(updates)
