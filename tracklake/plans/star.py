"""Merge staging into the star schema: three upserted (SCD Type 1) dimensions and an append-only fact table."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.concurrency import run_concurrently
from tracklake.functions.clock import timestamp_literal
from tracklake.operators.merge import (
    anti_join,
    get_first_versions,
    get_latest_versions,
    get_newer_versions,
    semi_join,
    get_null_key_rows,
    upsert,
)
from tracklake.schema import (
    DIM_ALBUMS,
    DIM_ARTISTS,
    DIM_SONGS,
    ENTITIES,
    FACT_SONGS,
    STAGING_SONGS,
    Entity,
    TableSpec,
)
from tracklake.sources.table import Increment, Table
from tracklake.sources.warehouse import Warehouse


def get_null_key_table_spec(staging: TableSpec, target: TableSpec) -> TableSpec:
    """Return the spec of the table that stores null-key staging rows excluded from merges into `target`."""
    return TableSpec(f"set_aside_{target.name}", staging.schema)


def refresh_star(warehouse: Warehouse) -> None:
    """Merge staging into albums, artists, songs and facts, in that order. A failure stops the later steps.

    Each step is one atomic write whose tag records the staging high-water mark. The next refresh reads
    only later loads and writes only the rows they change. If there are no new rows, it writes nothing.
    """
    for entity in ENTITIES:
        merge_dimension(warehouse, entity)
    merge_facts(warehouse)


def merge_dimension(warehouse: Warehouse, entity: Entity) -> None:
    """Upsert the latest staged row for each id. The first merge writes a full new version of the table."""
    spec = entity.dimension
    dimension = warehouse.table(entity.dimension)

    def merge(increment: Increment) -> None:
        if increment.is_everything:
            dimension.replace(
                upsert(
                    dimension.read(),
                    get_latest_versions(increment.rows, spec),
                    spec.key,
                ),
                increment.tag,
            )
        else:
            dimension.upsert(
                get_newer_versions(increment.rows, dimension.read(), spec),
                increment.tag,
            )

    _merge_increment(warehouse, entity.staging, dimension, merge)


def merge_facts(warehouse: Warehouse) -> None:
    """Append the earliest staged row for each new (song, album, artist) key. Existing facts are not rewritten."""
    facts = warehouse.table(FACT_SONGS)
    key_columns = FACT_SONGS.key

    def merge(increment: Increment) -> None:
        existing = (
            facts.read()
            if increment.is_everything
            else semi_join(facts.read(), increment.rows, key_columns)
        )
        facts.append(
            anti_join(
                get_first_versions(increment.rows, FACT_SONGS, ["src_ts"]),
                existing,
                key_columns,
            ),
            increment.tag,
        )

    _merge_increment(warehouse, STAGING_SONGS, facts, merge)


def rebuild_star(source: Warehouse, target: Warehouse, as_of: datetime) -> None:
    """Rebuild the star schema in `target` using only the staging rows loaded before `as_of` (UTC)."""

    def read_as_of(staging: TableSpec) -> DataFrame:
        return source.read(staging).filter(
            F.col("loaded_at") < timestamp_literal(as_of)
        )

    tables = [
        *(
            (
                entity.dimension,
                get_latest_versions(read_as_of(entity.staging), entity.dimension),
            )
            for entity in ENTITIES
        ),
        (
            FACT_SONGS,
            get_first_versions(read_as_of(STAGING_SONGS), FACT_SONGS, ["src_ts"]),
        ),
    ]
    run_concurrently(
        target.spark, *(partial(target.table(spec).replace, df) for spec, df in tables)
    )


def denormalize_star(warehouse: Warehouse) -> DataFrame:
    """Join every fact to its song, album and artist attributes, which are null if the dimension row is missing.

    The dimensions are stored tables, so adaptive query execution can split join partitions skewed by a hot artist key.
    """
    songs = warehouse.read(DIM_SONGS).select(
        "song_id", "song_name", F.col("duration_ms").alias("song_duration_ms")
    )
    albums = warehouse.read(DIM_ALBUMS).select(
        "album_id", F.col("name").alias("album_name"), "release_date", "total_tracks"
    )
    artists = warehouse.read(DIM_ARTISTS).select("artist_id", "artist_name")
    return (
        warehouse.read(FACT_SONGS)
        .join(songs, "song_id", "left")
        .join(albums, "album_id", "left")
        .join(artists, "artist_id", "left")
        .select(
            *FACT_SONGS.columns, *songs.columns[1:], *albums.columns[1:], "artist_name"
        )
    )


def _merge_increment(
    warehouse: Warehouse,
    staging: TableSpec,
    target: Table,
    merge: Callable[[Increment], None],
) -> None:
    """Merge unprocessed staging rows into `target`, concurrently writing null-key rows to a separate table."""
    null_key_table = warehouse.table(get_null_key_table_spec(staging, target.spec))

    def write_null_key_rows(increment: Increment) -> None:
        write = (
            null_key_table.replace if increment.is_everything else null_key_table.append
        )
        write(get_null_key_rows(increment.rows, target.spec), increment.tag)

    def process_increment(consumer: Table, write: Callable[[Increment], None]) -> None:
        increment = warehouse.table(staging).increment_for(consumer)
        if increment.is_everything or not increment.rows.isEmpty():
            write(increment)

    run_concurrently(
        warehouse.spark,
        partial(process_increment, null_key_table, write_null_key_rows),
        partial(process_increment, target, merge),
    )
