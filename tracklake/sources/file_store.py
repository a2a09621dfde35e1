"""Stores that expose whole text files as rows of `file_path`, `arrived_at`, `content` and `revision`.

A `PackedStore` keeps files as table rows, which lets it scale to billions of small documents.
A `FolderStore` reads and writes physical files. Jobs work with either implementation.

The revision distinguishes successive versions of a path. Retiring (soft-deleting) targets a specific
revision, so a file that was overwritten after a job listed it stays in the store.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.clock import to_utc_timestamp_ntz
from tracklake.operators.merge import anti_join, semi_join
from tracklake.operators.skew import repartition_small_scan
from tracklake.operators.survivors import deduplicate_by_max
from tracklake.schema import FILE_SCHEMA, LONG, STRING, TableSpec, build_struct
from tracklake.sources import real_files
from tracklake.sources.folder import Folder
from tracklake.sources.scratch import materialize
from tracklake.sources.table import Table

FILE_VERSION_SCHEMA = build_struct(file_path=STRING, revision=LONG)

# A listing of more files than this is unlikely to be broadcast.
LONG_LISTING = 100_000
_BYTES_PER_TASK = 64 << 20


class FileStore(ABC):
    """A file store with idempotent writes: a write is skipped if its tag is already committed."""

    @abstractmethod
    def arrivals(self, since: int = 0) -> DataFrame:
        """Return files from revision `since` onward whose content is still stored, even if replaced or retired."""

    @abstractmethod
    def stream(self, path_filter: Column, max_files: int | None) -> DataFrame:
        """Return a stream that emits a batch when files matching `path_filter` may have arrived; see `deliveries`."""

    @abstractmethod
    def deliveries(
        self, batch_df: DataFrame, tag: str, path_filter: Column, max_files: int | None
    ) -> Iterator[tuple[DataFrame, str]]:
        """Yield the `arrivals` for a micro-batch of `stream` as tagged chunks. Replays yield the same chunks."""

    @abstractmethod
    def files(self) -> DataFrame:
        """Return the store's current files, one row per path."""

    @abstractmethod
    def listing(self) -> DataFrame:
        """Return the path and revision of each current file without reading its content."""

    @abstractmethod
    def put(self, files_df: DataFrame, tag: str) -> None:
        """Write files, overwriting any at the same path. Input paths must be unique."""

    @abstractmethod
    def retire(self, files_df: DataFrame, tag: str) -> None:
        """Soft-delete the given file revisions."""

    @abstractmethod
    def fetch(self, listing_df: DataFrame) -> DataFrame:
        """Read the file revisions in a materialized listing. Files older than its oldest revision are not scanned."""

    def move(self, originals: DataFrame, copies: DataFrame, tag: str) -> None:
        """Write the copies, then retire the originals once all copies are written."""
        self.put(copies, f"{tag}-copies")
        self.retire(originals, f"{tag}-originals")


class PackedStore(FileStore):
    """A store backed by an append-only table, with one revision per write. A null `arrived_at` marks a tombstone."""

    def __init__(self, table: Table):
        self._table = table

    def arrivals(self, since: int = 0) -> DataFrame:
        rows = self._table.read()
        return self._arrived(rows.filter(F.col("revision") >= since) if since else rows)

    def stream(self, path_filter: Column, max_files: int | None) -> DataFrame:
        return self._arrived(self._table.stream(max_files)).filter(path_filter)

    def deliveries(
        self, batch_df: DataFrame, tag: str, path_filter: Column, max_files: int | None
    ) -> Iterator[tuple[DataFrame, str]]:
        yield batch_df, tag

    def files(self) -> DataFrame:
        if not self._may_repeat_paths():
            return repartition_small_scan(self.arrivals())
        current_df = self.fetch(materialize(self.listing()))
        if self._table.spec.key:
            return current_df
        # Only base data can repeat a path within a revision, so all other content bypasses the aggregation.
        is_base = F.col("revision") == 0
        return current_df.filter(~is_base).union(
            deduplicate_by_max(
                current_df.filter(is_base), ["file_path"], ["arrived_at"]
            )
        )

    def fetch(self, listing_df: DataFrame) -> DataFrame:
        """Read the listed files. If a large listing covers most of its path and revision range, anti-join the rest."""
        bounds = (
            agg_func(column)
            for column in FILE_VERSION_SCHEMA.names
            for agg_func in (F.min, F.max)
        )
        file_count, min_path, max_path, min_revision, max_revision = listing_df.agg(
            F.count("*"), *bounds
        ).first()
        if not file_count:
            return self.arrivals().limit(0)
        in_range_df = self.arrivals(min_revision).filter(
            F.col("file_path").between(min_path, max_path)
            & (F.col("revision") <= max_revision)
        )
        if file_count > LONG_LISTING:
            unlisted_df = materialize(
                anti_join(
                    in_range_df.select(FILE_VERSION_SCHEMA.names),
                    listing_df,
                    FILE_VERSION_SCHEMA.names,
                )
            )
            if unlisted_df.count() < file_count:
                return anti_join(
                    repartition_small_scan(in_range_df),
                    unlisted_df,
                    FILE_VERSION_SCHEMA.names,
                )
        return repartition_small_scan(in_range_df).join(
            listing_df, FILE_VERSION_SCHEMA.names, "left_semi"
        )

    def listing(self) -> DataFrame:
        files_df = (
            self._current(self._table.read().drop("content"))
            if self._may_repeat_paths()
            else self.arrivals()
        )
        return files_df.select(FILE_VERSION_SCHEMA.names)

    def put(self, files_df: DataFrame, tag: str) -> None:
        self._table.append(
            files_df.withColumn("revision", F.lit(self._table.write_count() + 1)), tag
        )

    def retire(self, files_df: DataFrame, tag: str) -> None:
        self._table.append(
            files_df.withColumns({"arrived_at": F.lit(None), "content": F.lit(None)}),
            tag,
        )

    def _may_repeat_paths(self) -> bool:
        return not self._table.spec.key or self._table.write_count() > 1

    def _arrived(self, rows: DataFrame) -> DataFrame:
        return self._numbered(rows).filter(F.isnotnull("arrived_at"))

    def _current(self, rows: DataFrame) -> DataFrame:
        flagged_df = self._numbered(rows).withColumn("retired", F.isnull("arrived_at"))
        latest_df = deduplicate_by_max(
            flagged_df, ["file_path"], ["revision", "retired", "arrived_at"]
        )
        return latest_df.filter(~F.col("retired")).drop("retired")

    @staticmethod
    def _numbered(rows: DataFrame) -> DataFrame:
        """Assign revision 0 to the unversioned base data that the store was initialized with."""
        return rows.withColumn("revision", F.coalesce("revision", F.lit(0)))


class FolderStore(FileStore):
    """A store backed by UTF-8 files in a folder, using modification time as both arrival time and revision.

    Retired files are recorded in a ledger and excluded from listings, but stay on disk until the storage
    system's retention policy expires them. Every file is included, regardless of name or size.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = Folder(spark, location)
        self._retired = self._ledger("retired")

    def arrivals(self, since: int = 0) -> DataFrame:
        return self._with_content(self._list().filter(F.col("revision") >= since))

    def stream(self, path_filter: Column, max_files: int | None) -> DataFrame:
        """Return a stream with one placeholder row per trigger, so that `deliveries` polls the folder."""
        return self._spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )

    def deliveries(
        self, batch_df: DataFrame, tag: str, path_filter: Column, max_files: int | None
    ) -> Iterator[tuple[DataFrame, str]]:
        """Yield new files in chunks, recording each in the streaming query's own ledger before it is processed."""
        query_id, _, _ = tag.rpartition("-")
        ledger = self._ledger(f"delivered-{query_id}")
        listing_df = self._list().filter(path_filter)
        for chunk_tag in (f"{tag}-{index}" for index in count()):
            if not ledger.has(chunk_tag):
                new_df = anti_join(listing_df, ledger.read(), FILE_VERSION_SCHEMA.names)
                if new_df.isEmpty():
                    return
                ledger.append(
                    (
                        new_df.orderBy("revision", "file_path").limit(max_files)
                        if max_files
                        else new_df
                    ),
                    chunk_tag,
                )
            yield self._with_content(
                semi_join(
                    listing_df, ledger.written_by(chunk_tag), FILE_VERSION_SCHEMA.names
                )
            ), chunk_tag

    def files(self) -> DataFrame:
        return self._with_content(self._current())

    def listing(self) -> DataFrame:
        return self._current().select(FILE_VERSION_SCHEMA.names)

    def fetch(self, listing_df: DataFrame) -> DataFrame:
        return self._with_content(
            semi_join(self._list(), listing_df, FILE_VERSION_SCHEMA.names)
        )

    def put(self, files_df: DataFrame, tag: str) -> None:
        # The tasks write the files and return no rows; the empty ledger entry records that all tasks succeeded.
        contents_df = files_df.select("file_path", F.col("content").cast("binary"))
        self._retired.append(
            contents_df.mapInArrow(
                partial(real_files.write_files, self._folder.uri), FILE_VERSION_SCHEMA
            ),
            tag,
        )

    def retire(self, files_df: DataFrame, tag: str) -> None:
        self._retired.append(files_df, tag)

    def _ledger(self, name: str) -> Table:
        return Table(
            self._spark,
            Folder(self._spark, self._folder.path("_ledger")),
            TableSpec(name, FILE_VERSION_SCHEMA),
        )

    def _list(self) -> DataFrame:
        return materialize(real_files.list_files(self._spark, self._folder.uri))

    def _current(self) -> DataFrame:
        return anti_join(self._list(), self._retired.read(), FILE_VERSION_SCHEMA.names)

    def _with_content(self, listing_df: DataFrame) -> DataFrame:
        """Add file content to a listing. Paths are repartitioned before reading to avoid shuffling content."""
        file_count, total_bytes = listing_df.agg(F.count("*"), F.sum("size")).first()
        num_partitions = max(
            (total_bytes or 0) // _BYTES_PER_TASK + 1,
            min(file_count, self._spark.sparkContext.defaultParallelism),
        )
        path = F.col("file_path")
        revision = F.col("revision")
        content = real_files.read_file_content(self._folder.uri, path).cast(STRING)
        arrived_at = to_utc_timestamp_ntz(F.timestamp_micros(revision))
        return (
            listing_df.repartition(num_partitions, path)
            .select(path, arrived_at, content, revision)
            .toDF(*FILE_SCHEMA.names, "revision")
        )
