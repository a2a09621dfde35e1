"""Initialize a warehouse and register it in the Spark SQL catalog as `staging.*`, `analytics.*` and `reports.*`."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.concurrency import run_concurrently
from tracklake.operators.combine import union_all
from tracklake.plans.report_views import REPORT_VIEWS
from tracklake.schema import WAREHOUSE_TABLES, TableSpec
from tracklake.sources.sql_names import publish, get_qualified_name
from tracklake.sources.warehouse import Warehouse

NAMESPACES = ("staging", "analytics", "reports")


def initialize_warehouse(warehouse: Warehouse, source: Warehouse | None = None) -> None:
    """Create or replace the seven tables and register them. Tables are copied from `source` if given, else empty."""

    def initialize_table(spec: TableSpec) -> None:
        warehouse.table(spec).replace(
            source.table(spec).read() if source else warehouse.read(spec).limit(0)
        )

    run_concurrently(
        warehouse.spark, *(partial(initialize_table, spec) for spec in WAREHOUSE_TABLES)
    )
    register_tables(warehouse)


def register_tables(warehouse: Warehouse) -> None:
    """Register the seven tables and nine report views. Only needed once, as later writes keep the catalog current."""
    spark = warehouse.spark
    for namespace in NAMESPACES:
        location = warehouse.folder.path(f"_namespaces/{namespace}")
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {namespace} LOCATION {{location}}",
            location=location,
        )
    run_concurrently(
        spark, *(partial(publish, warehouse.table(spec)) for spec in WAREHOUSE_TABLES)
    )
    view_statements = (
        f"CREATE OR REPLACE VIEW reports.{name} AS {query}"
        for name, query in REPORT_VIEWS.items()
    )
    run_concurrently(
        spark, *(partial(spark.sql, statement) for statement in view_statements)
    )


def profile_tables(spark: SparkSession) -> DataFrame:
    """Return row and null counts for every column of the registered tables, scanning each table once."""

    def profile_table(table_name: str) -> DataFrame:
        table = spark.table(table_name)
        column_stats = (
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(index).alias("column_index"),
                F.count("*").alias("row_count"),
                (F.count("*") - F.count(column)).alias("null_count"),
            )
            for index, column in enumerate(table.columns, start=1)
        )
        return table.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    return union_all(
        profile_table(get_qualified_name(spec)) for spec in WAREHOUSE_TABLES
    )
