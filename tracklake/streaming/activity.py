"""Streaming tables derived from staged songs. Late and out-of-order rows are always processed.

This state cannot be bounded by a watermark. State that grows only with the song catalog is kept in Spark's state store.
State that grows over time is kept in tables (see `memory`), where each batch rewrites only the rows it changes.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracklake.functions.clock import (
    truncate_to_day,
    time_bucket_index,
    truncate_to_week,
)
from tracklake.functions.columns import fingerprint
from tracklake.operators.combine import union_all
from tracklake.operators.merge import anti_join, semi_join
from tracklake.operators.ordered import (
    RunningAggregate,
    with_island_start,
    with_running_aggregates,
)
from tracklake.operators.survivors import deduplicate_by_max
from tracklake.plans.history import rated
from tracklake.schema import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    STAGING_ALBUMS,
    STAGING_SONGS,
    STRING,
    TIMESTAMP_NTZ,
    TableSpec,
    build_struct,
)
from tracklake.sources.scratch import materialize_with_metrics
from tracklake.sources.table import Table
from tracklake.sources.warehouse import Warehouse
from tracklake.streaming.memory import append_new_rows, read_matching_rows
from tracklake.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_table_stream,
    make_idempotent_handler,
    start_foreach_batch,
)

_TRANSITION_SCHEMA = build_struct(
    song_id=STRING,
    src_ts=TIMESTAMP_NTZ,
    popularity=LONG,
    previous_ts=TIMESTAMP_NTZ,
    previous_popularity=LONG,
)
_SONG_RUN_KEY = ("src_day", "src_ts", "song_id")
_OBSERVATION_SCHEMA = build_struct(
    song_id=STRING, song_name=STRING, popularity=LONG, src_ts=TIMESTAMP_NTZ
)

# Number of top candidates kept per chart position, to replace leading songs whose popularity drops.
CONTENDERS_PER_PLACE = 100

DAILY_ARTIST_POPULARITY = TableSpec(
    "daily_artist_popularity",
    build_struct(
        artist_id=STRING,
        src_day=DATE,
        observations=LONG,
        average_popularity=DOUBLE,
        max_popularity=LONG,
    ),
    key=("src_day", "artist_id"),
    tracking=build_struct(rated=LONG, total_popularity=LONG),
)
CURRENT_TOP_SONGS = TableSpec(
    "current_top_songs", build_struct(build_struct(place=INT), _OBSERVATION_SCHEMA)
)
SONG_SESSIONS = TableSpec(
    "song_sessions",
    build_struct(
        song_id=STRING,
        first_seen=TIMESTAMP_NTZ,
        last_seen=TIMESTAMP_NTZ,
        runs=LONG,
        peak_popularity=LONG,
    ),
    key=("last_day", "song_id", "first_seen"),
    tracking=build_struct(last_day=DATE),
)
POPULARITY_JUMPS = TableSpec(
    "popularity_jumps",
    build_struct(_TRANSITION_SCHEMA, popularity_change=LONG),
    key=_SONG_RUN_KEY,
    tracking=build_struct(src_day=DATE),
)
ALBUM_ARRIVALS = TableSpec(
    "album_arrivals",
    build_struct(
        src_ts=TIMESTAMP_NTZ,
        album_id=STRING,
        songs_loaded_at=TIMESTAMP_NTZ,
        album_loaded_at=TIMESTAMP_NTZ,
        status=STRING,
    ),
    key=("src_day", "src_ts", "album_id"),
    tracking=build_struct(src_day=DATE),
)

# State tables that persist across micro-batches.
COUNTED_ROWS = TableSpec(
    "counted_song_rows",
    build_struct(
        src_day=DATE, artist_id=STRING, popularity=LONG, hash_1=LONG, hash_2=LONG
    ),
    key=("src_day", "artist_id", "hash_1", "hash_2"),
)
COUNTED_RUNS = TableSpec(
    "counted_song_runs",
    build_struct(src_day=DATE, src_ts=TIMESTAMP_NTZ, song_id=STRING),
    key=_SONG_RUN_KEY,
)
POPULARITY_TRANSITIONS = TableSpec(
    "popularity_steps",
    build_struct(_TRANSITION_SCHEMA, src_day=DATE),
    key=_SONG_RUN_KEY,
)
LATEST_OBSERVATIONS = TableSpec(
    "current_readings", _OBSERVATION_SCHEMA, key=("song_id",)
)
TOP_SONG_CANDIDATES = TableSpec("chart_contenders", _OBSERVATION_SCHEMA)


def start_daily_artist_popularity(
    warehouse: Warehouse, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain popularity metrics per artist and day, deduplicating reloaded rows.

    The deduplication state stores each row's day, artist and popularity, plus a 128-bit hash in place of the rest.
    """
    metrics_table = warehouse.table(DAILY_ARTIST_POPULARITY)
    dedup_table = warehouse.table(COUNTED_ROWS)

    def upsert_metrics(batch_df: DataFrame, tag: str) -> None:
        popularity = F.col("popularity")
        increments_df = append_new_rows(dedup_table, batch_df, tag).withColumns(
            {
                "observations": F.lit(1),
                "rated": popularity.isNotNull().cast(INT),
                "total_popularity": popularity,
                "max_popularity": popularity,
            }
        )
        totals_df = (
            union_all([increments_df, read_matching_rows(metrics_table, increments_df)])
            .groupBy(*DAILY_ARTIST_POPULARITY.key)
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("observations", "rated", "total_popularity")
                ),
                F.max("max_popularity").alias("max_popularity"),
            )
        )
        metrics_table.upsert(
            totals_df.withColumn(
                "average_popularity", F.try_divide("total_popularity", "rated")
            ),
            tag,
        )

    dedup_columns = [
        column for column in STAGING_SONGS.columns if column != "loaded_at"
    ]
    observations_df = (
        _read_staging_stream(warehouse, DAILY_ARTIST_POPULARITY, pace)
        .filter(F.isnotnull("artist_id"))
        .withColumns(
            {
                "hash_1": fingerprint(dedup_columns, seed=1),
                "hash_2": fingerprint(dedup_columns, seed=2),
            }
        )
        .select(COUNTED_ROWS.columns)
    )
    return start_foreach_batch(
        observations_df, warehouse, DAILY_ARTIST_POPULARITY.name, pace, upsert_metrics
    )


def start_top_songs(
    warehouse: Warehouse, pace: Pace = AVAILABLE_NOW, limit: int = 10
) -> StreamingQuery:
    """Publish the most popular songs, ranked by each song's latest observation.

    Each batch is compared only with the candidates: all songs down to a cutoff rank. Popularity can drop, so every
    song's latest observation is also stored, and is read in the rare case that too few candidates remain (Yi et al., 2003).
    """
    chart_table, latest_table, candidates_table = map(
        warehouse.table, (CURRENT_TOP_SONGS, LATEST_OBSERVATIONS, TOP_SONG_CANDIDATES)
    )
    sort_key = F.struct(F.bitwise_not("popularity").alias("inverse"), "song_id")
    max_candidates = limit * CONTENDERS_PER_PLACE

    def publish_top_songs(batch_df: DataFrame, tag: str) -> None:
        make_idempotent_handler(latest_table, latest_table.upsert)(batch_df, tag)
        changed_df = latest_table.written_by(tag)
        candidates_df = candidates_table.read()
        merged_df = anti_join(candidates_df, changed_df, ["song_id"]).unionByName(
            changed_df
        )
        eligible_df = (
            merged_df.filter(sort_key <= candidates_df.agg(F.max(sort_key)).scalar())
            .orderBy(sort_key)
            .limit(max_candidates)
        )
        top_df, metrics = materialize_with_metrics(eligible_df, songs=F.count("*"))
        candidates_table.replace(
            (
                top_df
                if metrics["songs"] >= limit
                else latest_table.read().orderBy(sort_key).limit(max_candidates)
            ),
            tag,
        )

        sorted_songs = F.sort_array(
            F.collect_list(F.struct(sort_key, *_OBSERVATION_SCHEMA.names))
        )
        ranked_df = (
            candidates_table.read()
            .agg(sorted_songs.alias("songs"))
            .select(F.posexplode(F.slice("songs", 1, limit)))
        )
        chart_table.replace(
            ranked_df.select((F.col("pos") + 1).alias("place"), "col.*"), tag
        )

    observations_df = rated(
        _read_staging_stream(warehouse, CURRENT_TOP_SONGS, pace)
    ).select(_OBSERVATION_SCHEMA.names)
    latest_df = deduplicate_by_max(
        observations_df, ["song_id"], ["src_ts", "popularity", "song_name"]
    )
    return start_foreach_batch(
        latest_df, warehouse, CURRENT_TOP_SONGS.name, pace, publish_top_songs
    )


def start_song_sessions(
    warehouse: Warehouse,
    pace: Pace = AVAILABLE_NOW,
    gap: timedelta = timedelta(hours=26),
) -> StreamingQuery:
    """Sessionize the runs in which each song is staged, allowing at most `gap` between consecutive runs.

    Each batch is pre-aggregated into intervals no longer than the gap, so even a hot key has few rows.
    These are merged with stored sessions within the gap, which may extend a session or combine several.
    """
    sessions_table = warehouse.table(SONG_SESSIONS)
    dedup_table = warehouse.table(COUNTED_RUNS)

    def merge_intervals(intervals_df: DataFrame, group_column: str) -> DataFrame:
        return intervals_df.groupBy("song_id", group_column).agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            truncate_to_day(F.max("last_seen")).alias("last_day"),
            F.sum("runs").alias("runs"),
            F.max("peak_popularity").alias("peak_popularity"),
        )

    def upsert_sessions(batch_df: DataFrame, tag: str) -> None:
        event_time = F.col("src_ts")
        new_runs_df = append_new_rows(dedup_table, batch_df, tag).withColumn(
            "runs", F.lit(1)
        )
        observations_df = union_all([batch_df, new_runs_df]).withColumns(
            {
                "first_seen": event_time,
                "last_seen": event_time,
                "slot": time_bucket_index(event_time, gap),
            }
        )
        existing_df = semi_join(
            sessions_table.read_recent(
                batch_df, truncate_to_day(event_time - F.lit(gap))
            ),
            batch_df,
            ["song_id"],
        )
        intervals_df = union_all(
            [merge_intervals(observations_df, "slot"), existing_df]
        )
        sessionized_df = with_island_start(
            intervals_df, ["song_id"], "first_seen", "last_seen", F.lit(gap)
        )
        sessions_table.upsert(
            merge_intervals(sessionized_df, "chain_start"), tag, withdrawn=existing_df
        )

    songs_df = _read_staging_stream(warehouse, SONG_SESSIONS, pace).select(
        *_SONG_RUN_KEY, F.col("popularity").alias("peak_popularity")
    )
    return start_foreach_batch(
        songs_df.filter(F.isnotnull("song_id")),
        warehouse,
        SONG_SESSIONS.name,
        pace,
        upsert_sessions,
    )


def start_popularity_jumps(
    warehouse: Warehouse, pace: Pace = AVAILABLE_NOW, threshold: int = 10
) -> StreamingQuery:
    """Flag each observation whose popularity differs from the song's previous one by at least `threshold`.

    Late observations are inserted in event-time order, so they may add, update or remove a flag.
    """
    transitions_table = warehouse.table(POPULARITY_TRANSITIONS)
    jumps_table = warehouse.table(POPULARITY_JUMPS)

    def upsert_jumps(batch_df: DataFrame, tag: str) -> None:
        transitions_table.upsert(
            _compute_changed_transitions(batch_df, transitions_table), tag
        )
        change = F.col("popularity") - F.col("previous_popularity")
        changed_df = transitions_table.written_by(tag).withColumn(
            "popularity_change", change
        )
        jumps_table.upsert(
            changed_df.filter(F.abs(change) >= threshold),
            tag,
            withdrawn=read_matching_rows(jumps_table, changed_df),
        )

    observations_df = rated(
        _read_staging_stream(warehouse, POPULARITY_JUMPS, pace)
    ).select(*_SONG_RUN_KEY, "popularity")
    return start_foreach_batch(
        observations_df, warehouse, POPULARITY_JUMPS.name, pace, upsert_jumps
    )


def start_album_arrivals(
    warehouse: Warehouse,
    pace: Pace = AVAILABLE_NOW,
    grace_period: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Track, per run, whether each album referenced by a staged song is on time, late or missing.

    The streams are matched with a single aggregation over their union. A stream-stream join would keep every row
    in state, and could report a missing album only once it stopped waiting for a match.
    """
    arrivals_table = warehouse.table(ALBUM_ARRIVALS)
    songs_loaded_at = F.min("songs_loaded_at")
    album_loaded_at = F.min("album_loaded_at")
    status = (
        F.when(songs_loaded_at.isNull(), "no_songs")
        .when(album_loaded_at.isNull(), "missing")
        .when(album_loaded_at > songs_loaded_at + F.lit(grace_period), "late")
        .otherwise("on_time")
    )

    def upsert_arrivals(batch_df: DataFrame, tag: str) -> None:
        by_album = union_all(
            [batch_df, read_matching_rows(arrivals_table, batch_df)]
        ).groupBy(*ALBUM_ARRIVALS.key)
        aggregations = (
            songs_loaded_at.alias("songs_loaded_at"),
            album_loaded_at.alias("album_loaded_at"),
            status.alias("status"),
        )
        arrivals_table.upsert(by_album.agg(*aggregations), tag)

    def read_load_times(staging_spec: TableSpec, alias: str) -> DataFrame:
        df = _read_staging_stream(warehouse, ALBUM_ARRIVALS, pace, staging_spec).filter(
            F.isnotnull("album_id")
        )
        return df.select(*ALBUM_ARRIVALS.key, F.col("loaded_at").alias(alias))

    load_times_df = union_all(
        [
            read_load_times(STAGING_SONGS, "songs_loaded_at"),
            read_load_times(STAGING_ALBUMS, "album_loaded_at"),
        ]
    )
    return start_foreach_batch(
        load_times_df, warehouse, ALBUM_ARRIVALS.name, pace, upsert_arrivals
    )


def read_album_arrivals(warehouse: Warehouse) -> DataFrame:
    """Read the current arrival statuses, excluding stored albums whose songs have not arrived yet."""
    return warehouse.read(ALBUM_ARRIVALS).filter(F.isnotnull("songs_loaded_at"))


def _read_staging_stream(
    warehouse: Warehouse,
    target_spec: TableSpec,
    pace: Pace,
    staging_spec: TableSpec = STAGING_SONGS,
) -> DataFrame:
    return read_table_stream(
        warehouse, staging_spec, target_spec.name, pace.max_files
    ).withColumn("src_day", truncate_to_day(F.col("src_ts")))


def _compute_changed_transitions(
    batch_df: DataFrame, transitions_table: Table
) -> DataFrame:
    """Compute the transitions between consecutive observations that a batch adds or updates.

    Each song's last transition is open-ended: its `src_ts` is null. Only open transitions and those ending at or after
    the song's earliest timestamp in the batch can change, and their start points cover all the stored observations needed.
    """
    min_ts_df = batch_df.groupBy("song_id").agg(F.min("src_ts").alias("since"))
    starts_df = (
        transitions_table.read_recent(batch_df, "src_day")
        .join(min_ts_df, "song_id")
        .filter(F.isnull("src_ts") | (F.col("src_ts") >= F.col("since")))
        .select("song_id", "previous_ts", "previous_popularity")
        .union(batch_df.select("song_id", "src_ts", "popularity"))
        .groupBy("song_id", "previous_ts")
        .agg(F.max("previous_popularity").alias("previous_popularity"))
        .withColumn("week", truncate_to_week(F.col("previous_ts")))
    )
    next_observation = RunningAggregate(
        F.min, F.struct("previous_ts", "previous_popularity"), after=True
    )
    end_ts = F.col("end.previous_ts")
    return with_running_aggregates(
        starts_df, ["song_id"], "week", ["previous_ts"], end=next_observation
    ).withColumns(
        {
            "src_day": truncate_to_day(end_ts),
            "src_ts": end_ts,
            "popularity": F.col("end.previous_popularity"),
        }
    )
