"""Parquet tables with atomic, idempotent writes.

Plain Parquet has no MERGE and cannot be overwritten while it is being read, so each write goes to a new
directory that is committed with a single rename::

    dim_songs.parquet                    optional seed data in plain Parquet
    dim_songs/v000002/000001-<tag>/      `replace` creates a version; the highest one is current
    dim_songs/v000002/000002-<tag>/      `append` adds rows to that version
    dim_songs/v000002/_changes/...       `upsert` adds rows that supersede those with the same key

A write is skipped if its tag already exists, so replaying a batch is safe. Files are never
deleted, so a DataFrame remains a snapshot of the table at read time. Several jobs may append
to a table concurrently; `replace` and `upsert` require exclusive write access.
"""

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracklake.functions.columns import all_of
from tracklake.operators.survivors import deduplicate_by_max
from tracklake.schema import BOOLEAN, INT, TableSpec, build_struct
from tracklake.sources.folder import Folder

# Change sets are merged on read until an upsert compacts them into a new version. Compaction rewrites the table,
# so it is deferred until they make up a sizable fraction of it, which limits write amplification.
MIN_CHANGE_SETS = 24
MAX_CHANGE_SETS = 1000
_COMPACTION_RATIO = 0.2

# Tag prefixes for a version that only deletes rows from the previous one, and for a load from another table.
_RETAINED, _TAKEN = "retained_", "taken_"


def new_tag() -> str:
    return uuid4().hex


def build_stream_options(max_files: int | None) -> dict[str, str | int]:
    """Build file stream options, overriding Spark's default of ignoring files a week older than the newest one."""
    return {
        "maxFileAge": "36500d",
        **({"maxFilesPerTrigger": max_files} if max_files else {}),
    }


@dataclass(frozen=True)
class _Version:
    """The directories of one table version, keyed by tag and in write order."""

    number: int
    batches: dict[str, str]
    change_sets: dict[str, str]

    @property
    def tags(self) -> list[str]:
        return [*self.batches, *self.change_sets]

    @property
    def next_sequence(self) -> int:
        return len(self.tags) + 1


@dataclass(frozen=True)
class Increment:
    """The source rows for an incremental or full load into another table, and the tag to write them with."""

    rows: DataFrame
    tag: str
    is_everything: bool


class Table:
    """A table in a warehouse directory. It inherits the rows of `parent` until it is first replaced."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Folder,
        spec: TableSpec,
        parent: "Table | None" = None,
        after_write: Callable[["Table"], None] | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self._folder = folder
        self._parent = parent
        self._after_write = after_write

    @property
    def uri(self) -> str:
        return f"{self._folder.uri}/{self.spec.name}"

    def read(self, version: int | None = None, keys: Column | None = None) -> DataFrame:
        """Read the current rows, or the final state of an earlier version, including tracking columns.

        `keys` is a predicate on the key columns. It is applied to every file, including change sets, before the join.
        """
        snapshot = self._version(version)
        df = self._scan(
            [*self._plain_data(snapshot), *snapshot.batches.values()],
            self.spec.stored_schema,
            keys,
        )
        if self._inherits(snapshot):
            df = self._parent.read(keys=keys).unionByName(df)
        if not snapshot.change_sets:
            return df
        changes_df = self._changes(list(snapshot.change_sets.values()), keys)
        join_condition = all_of(
            df[column].eqNullSafe(changes_df[column]) for column in self.spec.key
        )
        return df.join(changes_df, join_condition, "left_anti").unionByName(
            changes_df.filter("_present").select(df.columns)
        )

    def read_recent(self, batch_df: DataFrame, batch_day: Column | str) -> DataFrame:
        """Read rows dated on or after the batch's earliest day, or with a null day. The key must start with the day.

        Older files are skipped. This requires a date column: Spark does not skip files for a TIMESTAMP_NTZ predicate.
        """
        day = F.col(self.spec.key[0])
        return self.read(
            keys=day.isNull() | (day >= batch_df.agg(F.min(batch_day)).scalar())
        )

    def written_by(self, tag: str) -> DataFrame:
        """Return the rows stored by the write with the given tag."""
        snapshot = self._version()
        if tag in snapshot.batches:
            return self._scan([snapshot.batches[tag]], self.spec.stored_schema)
        return (
            self._changes([snapshot.change_sets[tag]])
            .filter("_present")
            .select(self.spec.stored_schema.names)
        )

    def increment_for(self, target: "Table") -> Increment:
        """Return the rows appended since `target` last loaded an increment, or all rows if either was replaced since."""
        snapshot = self._version()
        tag_prefix = f"{_TAKEN}{snapshot.number}_{self._parent.write_count() if self._inherits(snapshot) else 0}_"
        offsets = [
            int(tag.removeprefix(tag_prefix))
            for tag in target._version().tags
            if tag.startswith(tag_prefix)
        ]
        tag = f"{tag_prefix}{len(snapshot.batches)}"
        new_batches = list(snapshot.batches.values())[max(offsets, default=0) :]
        df = self._scan(
            new_batches if offsets else [*self._plain_data(snapshot), *new_batches],
            self.spec.stored_schema,
        )
        if self._inherits(snapshot) and not offsets:
            df = self._parent.read().unionByName(df)
        return Increment(df, tag, is_everything=not offsets)

    def stream(
        self, max_files: int | None = None, version: int | None = None
    ) -> DataFrame:
        """Stream the rows of a version (the current one by default) and all later appends.

        To resume a stream, pass the version it started from. Resuming after a `replace` raises ValueError.
        """
        start = self._version(version)
        for snapshot in map(self._version, range(start.number + 1, self.version() + 1)):
            if snapshot.tags and not snapshot.tags[0].startswith(_RETAINED):
                raise ValueError(
                    f"{self.spec.name} was replaced after this stream began; give it a new checkpoint"
                )
        globs = [f"{self.spec.name}/v[0-9]*/[0-9]*", *self._plain_data(start)]
        reader = self.spark.readStream.schema(self.spec.stored_schema).options(
            **build_stream_options(max_files)
        )
        write_id = F.regexp_extract(
            "_metadata.file_path", r"/v([0-9]{6}/[0-9]{6})-[^/]*/[^/]*$", 1
        )
        is_start_version = (write_id == "") | write_id.startswith(f"{start.number:06d}")
        is_later_append = (write_id > f"{start.number + 1:06d}") & ~write_id.endswith(
            f"{1:06d}"
        )
        path_pattern = self._folder.pattern("{" + ",".join(globs) + "}")
        df = reader.parquet(path_pattern).filter(is_start_version | is_later_append)
        return (
            self._parent.stream(max_files).unionByName(df)
            if self._inherits(start)
            else df
        )

    def version(self) -> int:
        """Return the current version number, which is the number of times the table has been replaced."""
        return max(
            (int(name[1:]) for name in self._folder.names(f"{self.spec.name}/v[0-9]*")),
            default=0,
        )

    def write_count(self) -> int:
        """Return the number of writes that make up the current snapshot. Seed data counts as one."""
        snapshot = self._version()
        inherited_count = self._parent.write_count() if self._inherits(snapshot) else 0
        return inherited_count + len(self._plain_data(snapshot)) + len(snapshot.tags)

    def has(self, tag: str) -> bool:
        return tag in self._version().tags

    def replace(self, rows: DataFrame, tag: str | None = None) -> None:
        snapshot, tag = self._version(), tag or new_tag()
        if tag not in snapshot.tags:
            writer = self._conform(rows).write
            name = self._version_name(snapshot.number + 1)
            self._publish(name, lambda path: writer.parquet(f"{path}/{1:06d}-{tag}"))

    def retain(self, rows: DataFrame) -> None:
        """Replace the table with a subset of its current rows. Existing streams continue without reprocessing them."""
        self.replace(rows, _RETAINED + new_tag())

    def append(self, rows: DataFrame, tag: str | None = None) -> None:
        snapshot, tag = self._version(), tag or new_tag()
        if tag not in snapshot.tags:
            name = f"{self._version_name(snapshot.number)}/{snapshot.next_sequence:06d}-{tag}"
            self._publish(name, self._conform(rows).write.parquet)

    def upsert(
        self,
        rows: DataFrame,
        tag: str | None = None,
        withdrawn: DataFrame | None = None,
    ) -> None:
        """Upsert `rows`, which must be unique by key, and delete the keys in `withdrawn` that are not in `rows`.

        Only the changes are written, so the cost scales with batch size rather than table size.
        Compaction range-partitions the rows by key, enabling file skipping for filters on the first key column.
        """
        snapshot, tag = self._version(), tag or new_tag()
        if tag in snapshot.tags:
            return
        if self._is_due_for_folding(snapshot):
            self.replace(self.read().repartitionByRange(*self.spec.key))
            snapshot = self._version()
        changes_df = self._conform(rows).withColumn("_present", F.lit(True))
        if withdrawn is not None:
            changes_df = changes_df.unionByName(
                self._conform(withdrawn).withColumn("_present", F.lit(False))
            )
        name = f"{self._version_name(snapshot.number)}/_changes/{snapshot.next_sequence:06d}-{tag}"
        self._publish(
            name,
            changes_df.withColumn(
                "_sequence", F.lit(snapshot.next_sequence)
            ).write.parquet,
        )

    def plain_location(self) -> str | None:
        """Return the directory from which the whole table can be read as plain Parquet, if there is one."""
        snapshot = self._version()
        name = self._version_name(snapshot.number)
        is_plain = (
            snapshot.number
            and not snapshot.change_sets
            and self._folder.path(name) == self._folder.pattern(name)
        )
        return self._folder.path(name) if is_plain else None

    def as_sql(self) -> str:
        """Return a Spark SQL query equivalent to `read`, limited to the public columns, for use in a view."""
        snapshot = self._version()
        key_columns = ", ".join(self.spec.key)
        version_dir = self._version_name(snapshot.number)
        columns = ", ".join(self.spec.columns)

        def format_parquet_source(glob: str) -> str:
            return f"parquet.`{self._folder.pattern(glob).replace('`', '``')}`"

        globs = [
            *self._plain_data(snapshot),
            *([f"{version_dir}/[0-9]*"] if snapshot.batches else []),
        ]
        sources = [
            *map(format_parquet_source, globs),
            *([f"({self._parent.as_sql()})"] if self._inherits(snapshot) else []),
        ]
        empty_source = f"(SELECT inline(CAST(array() AS array<{self.spec.schema.simpleString()}>)))"
        base_query = " UNION ALL ".join(
            f"SELECT {columns} FROM {source}" for source in sources or [empty_source]
        )
        if not snapshot.change_sets:
            return base_query
        changes = format_parquet_source(f"{version_dir}/_changes/[0-9]*")
        join_condition = " AND ".join(
            f"stored.{column} <=> changed.{column}" for column in self.spec.key
        )
        recency_rank = f"row_number() OVER (PARTITION BY {key_columns} ORDER BY _sequence DESC, _present DESC)"
        return f"""
            SELECT * FROM ({base_query}) stored ANTI JOIN {changes} changed ON {join_condition}
            UNION ALL
            SELECT {columns} FROM (SELECT *, {recency_rank} AS _recency FROM {changes}) WHERE _recency = 1 AND _present
        """

    def _publish(self, name: str, write: Callable[[str], None]) -> None:
        self._folder.publish(name, write)
        if self._after_write:
            self._after_write(self)

    def _version(self, number: int | None = None) -> _Version:
        number = self.version() if number is None else number

        def list_paths_by_tag(parent: str) -> dict[str, str]:
            return {
                name.partition("-")[2]: f"{parent}/{name}"
                for name in self._folder.names(f"{parent}/[0-9]*")
            }

        name = self._version_name(number)
        return _Version(
            number,
            list_paths_by_tag(name),
            list_paths_by_tag(f"{name}/_changes") if self.spec.key else {},
        )

    def _version_name(self, number: int) -> str:
        return f"{self.spec.name}/v{number:06d}"

    def _inherits(self, snapshot: _Version) -> bool:
        return snapshot.number == 0 and self._parent is not None

    def _is_due_for_folding(self, snapshot: _Version) -> bool:
        count = len(snapshot.change_sets)
        name = self._version_name(snapshot.number)
        if MIN_CHANGE_SETS <= count < MAX_CHANGE_SETS:
            return self._folder.size(
                f"{name}/_changes"
            ) >= _COMPACTION_RATIO * self._folder.size(name)
        return count >= MAX_CHANGE_SETS

    def _plain_data(self, snapshot: _Version) -> list[str]:
        name = f"{self.spec.name}.parquet"
        return [name] if snapshot.number == 0 and self._folder.exists(name) else []

    def _scan(
        self, paths: list[str], schema: StructType, keys: Column | None = None
    ) -> DataFrame:
        if not paths:
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins with the table.
            return (
                self.spark.range(0)
                .select(F.lit(None).cast(schema).alias("row"))
                .select("row.*")
                .limit(0)
            )
        df = self.spark.read.schema(schema).parquet(*map(self._folder.pattern, paths))
        return df if keys is None else df.filter(keys)

    def _changes(self, paths: list[str], keys: Column | None = None) -> DataFrame:
        """Return the latest change per key in the given change sets: an upsert if `_present`, else a tombstone."""
        changes_df = self._scan(
            paths,
            build_struct(self.spec.stored_schema, _sequence=INT, _present=BOOLEAN),
            keys,
        )
        return (
            deduplicate_by_max(changes_df, self.spec.key, ["_sequence", "_present"])
            if len(paths) > 1
            else changes_df
        )

    def _conform(self, rows: DataFrame) -> DataFrame:
        """Select, reorder and cast columns to match the stored schema. Only tracking columns may be missing."""
        if missing := set(self.spec.columns) - set(rows.columns):
            raise ValueError(
                f"the rows for {self.spec.name} lack the columns {sorted(missing)}"
            )
        tracking_defaults = {
            column: F.lit(None)
            for column in self.spec.tracking.names
            if column not in rows.columns
        }
        return rows.withColumns(tracking_defaults).to(self.spec.stored_schema)
