"""Data quality checks for declared constraints that Parquet does not enforce. Each check returns its violations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.columns import any_of
from tracklake.schema import (
    DIM_ALBUMS,
    DIM_ARTISTS,
    DIM_SONGS,
    FACT_SONGS,
    STAGING_ALBUMS,
    STAGING_ARTISTS,
    STAGING_SONGS,
    STRING,
    get_declared_length,
)

# (child table, foreign key column, parent table). The column has the same name in both tables.
FOREIGN_KEYS = (
    (STAGING_SONGS, "album_id", STAGING_ALBUMS),
    (STAGING_SONGS, "artist_id", STAGING_ARTISTS),
    (FACT_SONGS, "album_id", DIM_ALBUMS),
    (FACT_SONGS, "artist_id", DIM_ARTISTS),
    (FACT_SONGS, "song_id", DIM_SONGS),
)

# Staging columns that populate NOT NULL columns in the star schema.
REQUIRED_COLUMNS = (
    (STAGING_ALBUMS, DIM_ALBUMS.key),
    (STAGING_ARTISTS, DIM_ARTISTS.key),
    (STAGING_SONGS, FACT_SONGS.key),
)


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return `key_value` and `row_count` for each non-null key that appears more than once."""
    return _count_by_value(df, key, "key_value").filter(F.col("row_count") > 1)


def find_orphan_keys(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Return `missing_id` and `row_count` for each non-null foreign key with no matching parent row."""
    parent_keys = parent.select(F.col(column).alias("missing_id")).distinct()
    return _count_by_value(child, column, "missing_id").join(
        parent_keys, "missing_id", "left_anti"
    )


def count_nulls_by_file(
    staged: DataFrame, required_columns: tuple[str, ...]
) -> DataFrame:
    """Return `column_name`, `src_file`, `null_rows` and `file_rows` for each file and required column with nulls."""
    return (
        staged.groupBy("src_file")
        .agg(
            F.count("*").alias("file_rows"),
            *(F.count_if(F.isnull(column)).alias(column) for column in required_columns)
        )
        .unpivot(
            ["src_file", "file_rows"],
            list(required_columns),
            "column_name",
            "null_rows",
        )
        .filter(F.col("null_rows") > 0)
        .select("column_name", "src_file", "null_rows", "file_rows")
    )


def find_length_violations(df: DataFrame) -> DataFrame:
    """Summarize values that exceed their declared length, by string column and `record_id` (the first column)."""
    string_columns = [column.name for column in df.schema if column.dataType == STRING]
    lengths = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(get_declared_length(name)).alias("allowed_length"),
            F.length(name).alias("length"),
        )
        for name in string_columns
    )
    return (
        df.filter(
            any_of(
                F.octet_length(name) > get_declared_length(name)
                for name in string_columns
            )
        )
        .select(F.col(df.columns[0]).alias("record_id"), F.inline(F.array(*lengths)))
        .filter(F.col("length") > F.col("allowed_length"))
        .groupBy("column_name", "record_id", "allowed_length")
        .agg(F.max("length").alias("longest"), F.count("*").alias("row_count"))
    )


def _count_by_value(df: DataFrame, column: str, alias: str) -> DataFrame:
    return (
        df.filter(F.isnotnull(column))
        .groupBy(F.col(column).alias(alias))
        .agg(F.count("*").alias("row_count"))
    )
