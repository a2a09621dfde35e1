"""Spark SQL catalog registration for staging and star schema tables. Registration never rewrites table data."""

from pyspark.sql import SparkSession

from tracklake.schema import STAGING_TABLES, WAREHOUSE_TABLES, TableSpec
from tracklake.sources.table import Table, new_tag


def get_qualified_name(spec: TableSpec) -> str:
    return (
        spec.name.replace("_", ".", 1)
        if spec in STAGING_TABLES
        else f"analytics.{spec.name}"
    )


def publish(table: Table) -> None:
    """Register the table in the catalog: as an external table if one directory holds all its rows, else as a view."""
    spark = table.spark
    name = get_qualified_name(table.spec)
    location = table.plain_location()
    _release_table_name(spark, name, keep_view=not location)
    if location:
        spark.catalog.createTable(
            name,
            location,
            "parquet",
            table.spec.schema,
            table.uri,
            recursiveFileLookup="true",
        )
    else:
        comment = table.uri.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE OR REPLACE VIEW {name} COMMENT '{comment}' AS {table.as_sql()}"
        )


def keep_current(table: Table) -> None:
    """Refresh the table's catalog entry after a write, provided the entry exists and points to this table."""
    catalog = table.spark.catalog
    name = get_qualified_name(table.spec)
    if (
        table.spec in WAREHOUSE_TABLES
        and catalog.tableExists(name)
        and catalog.getTable(name).description == table.uri
    ):
        publish(table)


def _release_table_name(spark: SparkSession, name: str, keep_view: bool) -> None:
    """Free up `name` in the catalog. Managed tables are renamed, since dropping them would delete their files."""
    table_type = (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )
    if table_type == "EXTERNAL":
        spark.sql(f"DROP TABLE {name}")
    elif table_type == "MANAGED":
        spark.sql(f"ALTER TABLE {name} RENAME TO {name}_replaced_{new_tag()}")
    elif table_type == "VIEW" and not keep_view:
        spark.sql(f"DROP VIEW {name}")
