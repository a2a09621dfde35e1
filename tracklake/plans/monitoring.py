"""Pipeline health metrics: extraction gaps, run completeness, load delays and null rates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.functions.clock import (
    truncate_to_day,
    to_epoch_hours,
    from_epoch_hours,
    seconds_between,
)
from tracklake.functions.columns import all_of
from tracklake.operators.ordered import RunningAggregate, with_running_aggregates
from tracklake.schema import ALBUM, ARTIST, SONG, Entity
from tracklake.sources.scratch import materialize


def find_extraction_gaps(snapshots: DataFrame) -> DataFrame:
    """Report each playlist's failed calls, hours without a successful call, and responses truncated to one page.

    Calls are pre-aggregated by hour, so a playlist's window partition has at most one row per hour.
    """
    item_count = F.array_size("items.added_at")
    calls = snapshots.select(
        "playlist_id",
        "fetched_at",
        item_count.isNull().alias("failed"),
        (F.col("total") > item_count).alias("cut_off"),
    ).distinct()
    hourly_counts = calls.groupBy(
        "playlist_id", to_epoch_hours(F.col("fetched_at")).alias("hour")
    ).agg(
        F.count("*").alias("calls"),
        F.count_if("failed").alias("failed"),
        F.count_if("cut_off").alias("cut_off"),
    )

    hour = F.col("hour")
    has_success = F.col("calls") > F.col("failed")
    playlist_window = Window.partitionBy("playlist_id").orderBy("hour")
    gap_start = F.coalesce(
        F.max(F.when(has_success, hour + 1)).over(
            playlist_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.min(hour).over(playlist_window),
    )
    gap_end = F.when(has_success, hour).otherwise(hour + 1)
    return (
        hourly_counts.withColumn("gap", gap_end - gap_start)
        .groupBy("playlist_id")
        .agg(
            F.sum("calls").alias("calls"),
            F.sum("failed").alias("failed_calls"),
            from_epoch_hours(F.min(hour)).alias("first_hour"),
            from_epoch_hours(F.max(hour)).alias("last_hour"),
            (F.max(hour) - F.min(hour) + 1 - F.count_if(has_success)).alias(
                "missed_hours"
            ),
            F.max("gap").alias("longest_gap_hours"),
            F.sum("cut_off").alias("cut_off_calls"),
        )
    )


def check_run_completeness(validated: DataFrame) -> DataFrame:
    """Report the status of the song, album and artist files for each run timestamp in the validated files."""

    def get_entity_state(entity: Entity) -> Column:
        # If a run has several files for one entity, 'rejected' takes precedence over 'loaded'.
        return F.coalesce(
            F.max(F.when(F.col("entity") == entity.name, F.col("status"))),
            F.lit("missing"),
        )

    states = {
        f"{entity.name}_state": get_entity_state(entity)
        for entity in (SONG, ALBUM, ARTIST)
    }
    return (
        validated.filter(F.isnotnull("entity"))
        .groupBy(F.col("src_ts").alias("run_ts"))
        .agg(
            *(state.alias(name) for name, state in states.items()),
            all_of(state == "loaded" for state in states.values()).alias("complete"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )


def compute_load_delays(lineage: DataFrame) -> DataFrame:
    """Compute load delays, out-of-order loads and reloads per table and day from `table_name` and staging lineage.

    The exact median is derived from a histogram of file counts per distinct delay, which avoids sorting the files.
    """
    delay = F.col("delay")
    histogram = (
        _summarize_loaded_files(lineage)
        .withColumn("delay", seconds_between(F.col("src_ts"), F.col("loaded_at")))
        .groupBy("table_name", truncate_to_day(F.col("src_ts")).alias("src_day"), delay)
        .agg(
            F.count("*").alias("files"),
            *(F.count_if(name).alias(name) for name in ("overtaken", "reloaded")),
        )
    )
    cumulative_counts = with_running_aggregates(
        histogram.withColumn("second", F.floor(delay)),
        ["table_name", "src_day"],
        "second",
        ["delay"],
        faster=RunningAggregate(F.sum, F.col("files")),
        slower=RunningAggregate(F.sum, F.col("files"), after=True),
    ).fillna(0, ["faster", "slower"])
    is_median_bin = F.abs(F.col("faster") - F.col("slower")) <= F.col("files")
    return cumulative_counts.groupBy("table_name", "src_day").agg(
        F.sum("files").alias("files"),
        F.avg(F.when(is_median_bin, delay)).alias("median_delay_s"),
        F.max(delay).alias("max_delay_s"),
        F.sum("overtaken").alias("overtaken_files"),
        F.sum("reloaded").alias("reloaded_files"),
    )


def compute_null_trend(staged: DataFrame, entity: Entity) -> DataFrame:
    """Compute the daily null rate of each entity field and its baseline (`usual_share`) over the previous 7 days.

    Nulls overwrite dimension values, so a field that the API stops sending causes immediate data loss there.
    A surge is a null count over four standard deviations above the expected count, assuming nulls are independent.
    """
    fields = entity.fields.names
    row_count = F.col("row_count")
    null_count = F.col("null_rows")
    prior_week_window = (
        Window.partitionBy("column_name")
        .orderBy(F.unix_date("src_day"))
        .rangeBetween(-7, -1)
    )
    expected_nulls = row_count * F.col("usual_share")
    return (
        staged.groupBy(truncate_to_day(F.col("src_ts")).alias("src_day"))
        .agg(
            F.count("*").alias("row_count"),
            *(F.count_if(F.isnull(name)).alias(name) for name in fields),
        )
        .unpivot(["src_day", "row_count"], fields, "column_name", "null_rows")
        .select(
            "column_name",
            "src_day",
            row_count,
            null_count,
            (null_count / row_count).alias("null_share"),
        )
        .withColumn(
            "usual_share",
            F.sum(null_count).over(prior_week_window)
            / F.sum(row_count).over(prior_week_window),
        )
        .withColumn(
            "is_surge",
            (null_count > expected_nulls + 4 * F.sqrt(expected_nulls + 1)).eqNullSafe(
                True
            ),
        )
    )


def _summarize_loaded_files(lineage: DataFrame) -> DataFrame:
    """Return each file's first `loaded_at` and whether it was `reloaded` or loaded after a newer file (`overtaken`)."""
    loaded_at = F.col("loaded_at")
    run_key = ["table_name", "src_ts"]
    files = materialize(
        lineage.groupBy(*run_key, "src_file").agg(
            F.min(loaded_at).alias("loaded_at"),
            (F.min(loaded_at) < F.max(loaded_at)).alias("reloaded"),
        )
    )
    runs = (
        files.groupBy(run_key)
        .agg(F.min(loaded_at).alias("first_load"))
        .withColumn("day", truncate_to_day(F.col("src_ts")))
    )
    later_load = RunningAggregate(F.min, F.col("first_load"), after=True)
    runs_with_later_load = with_running_aggregates(
        runs, ["table_name"], "day", ["src_ts"], later_load=later_load
    )
    return files.join(runs_with_later_load, run_key).withColumn(
        "overtaken", F.col("later_load") < loaded_at
    )
