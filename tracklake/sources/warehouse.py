"""Access to the tables in a warehouse directory."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tracklake.schema import CSV_FILES, RAW_FILES, TableSpec
from tracklake.sources.file_store import PackedStore
from tracklake.sources.folder import Folder
from tracklake.sources.runs import RunLog
from tracklake.sources.scratch import new_scratch_path
from tracklake.sources.sql_names import keep_current
from tracklake.sources.table import Table


class Warehouse:
    """The tables under one location. A directory of plain `<table>.parquet` datasets is also a valid warehouse."""

    def __init__(
        self, spark: SparkSession, location: str, parents: Collection[Table] = ()
    ):
        self.spark = spark
        self.folder = Folder(spark, location)
        self._parents = {parent.spec.name: parent for parent in parents}

    def table(self, spec: TableSpec) -> Table:
        return Table(
            self.spark, self.folder, spec, self._parents.get(spec.name), keep_current
        )

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table's current rows, returning only its public columns."""
        df = self.table(spec).read()
        return df.select(spec.columns) if spec.tracking else df

    def raw_store(self) -> PackedStore:
        return PackedStore(self.table(RAW_FILES))

    def csv_store(self) -> PackedStore:
        return PackedStore(self.table(CSV_FILES))

    def run_log(self, job: str) -> RunLog:
        return RunLog(self.folder, job)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the derived table `name` with `df` and return the stored rows."""
        table = self.table(TableSpec(name, df.schema.toNullable()))
        table.replace(df)
        return table.read()

    def branch(
        self, *inherited_specs: TableSpec, location: str | None = None
    ) -> "Warehouse":
        """Create a zero-copy branch that inherits the given tables and isolates its writes from this warehouse.

        If no location is given, the branch is stored in the session's shared scratch directory.
        """
        parents = [self.table(spec) for spec in inherited_specs]
        return Warehouse(
            self.spark, location or new_scratch_path(self.spark, "warehouse"), parents
        )


def read_tables(
    spark: SparkSession, location: str, *specs: TableSpec
) -> list[DataFrame]:
    """Read the current rows of each given table under `location`."""
    warehouse = Warehouse(spark, location)
    return [warehouse.read(spec) for spec in specs]
