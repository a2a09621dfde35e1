"""Helpers for converting small datasets between Python, Parquet, Spark and DuckDB, and for comparing their rows."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tracklake.queries import get_sql_statements
from tracklake.schema import (
    CSV_FILES,
    PLAYLIST_SNAPSHOTS,
    RAW_FILES,
    RELEASE_CREDITS,
    WAREHOUSE_TABLES,
)

INPUT_TABLES = (
    PLAYLIST_SNAPSHOTS,
    RAW_FILES,
    CSV_FILES,
    RELEASE_CREDITS,
    *WAREHOUSE_TABLES,
)

Rows = Iterable[Mapping | Sequence]


def create_arrow_table(schema: StructType, rows: Rows) -> pa.Table:
    """Create an Arrow table from dicts (missing columns become null) or tuples in schema order."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark: SparkSession, schema: StructType, rows: Rows) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, **tables: Rows) -> str:
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written with no rows."""
    data_dir.mkdir(exist_ok=True)
    for spec in INPUT_TABLES:
        pq.write_table(
            create_arrow_table(spec.schema, tables.get(spec.name, [])),
            data_dir / f"{spec.name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(statement: str, data_dir: str, **table_overrides: Rows) -> pa.Table:
    """Run a statement in DuckDB against the tables in `data_dir`, substituting any given in `table_overrides`."""
    with duckdb.connect() as connection:
        for spec in INPUT_TABLES:
            if spec.name in table_overrides:
                connection.register(
                    spec.name,
                    create_arrow_table(spec.schema, table_overrides[spec.name]),
                )
            else:
                connection.read_parquet(f"{data_dir}/{spec.name}.parquet").create_view(
                    spec.name
                )
        return connection.sql(statement).to_arrow_table()


def assert_rows(actual_df: DataFrame, expected: Rows) -> None:
    """Assert that rows and their duplicate counts match, ignoring order. Compare floats to nine significant digits."""
    actual_counts = Counter(map(_normalize_row, actual_df.collect()))
    expected_counts = Counter(map(_normalize_row, expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def assert_matches_sql(actual_df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the columns, types and rows match the reference SQL for `query_name` run against `data_dir`."""
    expected = run_sql(get_sql_statements()[query_name], data_dir)
    assert (
        actual_df.schema.simpleString()
        == from_arrow_schema(expected.schema, True).simpleString()
    )
    assert_rows(actual_df, expected.to_pylist())


def _normalize_row(row: Mapping | Sequence) -> tuple:
    values = row.values() if isinstance(row, Mapping) else row
    return tuple(
        float(f"{value:.9g}") if isinstance(value, float) else value for value in values
    )
