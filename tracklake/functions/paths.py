"""File store path conventions for pending and archived snapshots and timestamped CSV files."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracklake.functions.clock import microsecond_interval
from tracklake.functions.columns import case_when
from tracklake.functions.values import parse_time
from tracklake.schema import (
    ENTITIES,
    LONG,
    STANDARD_FORMAT,
    STRING,
    Entity,
    SnapshotFormat,
)

# Folders in the raw store.
PENDING_FOLDER = "raw_data/to_processed/"
ARCHIVE_FOLDER = "raw_data/processed/"
QUARANTINE_FOLDER = "raw_data/quarantined/"

# Timestamp format used in file names, e.g. 2024-03-11_14-01-40.
_TIMESTAMP_FORMAT = "%Y-%m-%d_%H-%M-%S"
_TIMESTAMP_PATTERN = r"([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{2})-([0-9]{2})-([0-9]{2})"

# A timestamped name refers to either a single file or a folder of part files that Spark wrote for one run.
_PART_FILE_PATTERN = r"/part-[0-9]+-[0-9a-f-]{36}-c[0-9]+\.csv"
_TIMESTAMP_SUFFIX_PATTERN = rf"({_TIMESTAMP_PATTERN})\.csv(?:{_PART_FILE_PATTERN})?\z"
# Per-document file names also include microseconds, to order runs within the same second.
_MICROSECONDS_PATTERN = (
    rf"\.json_[0-9_-]{{19}}_([0-9]{{6}})_{_TIMESTAMP_PATTERN}\.csv\z"
)


def current_path_timestamp(after: str | None = None) -> str:
    """Return the current UTC time as a path timestamp, or one second past `after` if that is later."""
    timestamp = datetime.now(UTC).replace(tzinfo=None)
    if after:
        timestamp = max(timestamp, parse_timestamp(after) + timedelta(seconds=1))
    return timestamp.strftime(_TIMESTAMP_FORMAT)


def parse_timestamp(timestamp_str: str) -> datetime:
    return datetime.strptime(timestamp_str, _TIMESTAMP_FORMAT)


def format_timestamp(timestamp: Column) -> Column:
    return F.translate(F.substring(timestamp.cast(STRING), 1, 19), " :", "_-")


def snapshot_path(playlist_id: Column, fetched_at: Column) -> Column:
    prefix = f"{PENDING_FOLDER}{STANDARD_FORMAT.prefix}_"
    return F.concat(
        F.lit(prefix),
        format_timestamp(fetched_at),
        F.lit("_"),
        playlist_id,
        F.lit(".json"),
    )


def is_pending(path: Column, form: SnapshotFormat = STANDARD_FORMAT) -> Column:
    """Check whether the path is a snapshot document waiting to be transformed."""
    return path.startswith(PENDING_FOLDER + form.prefix) & path.endswith(".json")


def extract_document_timestamp(file_name: Column, form: SnapshotFormat) -> Column:
    """Return the dash- or colon-separated timestamp after the file name's prefix, or null if missing or invalid."""
    timestamp_str = F.substr(file_name, F.lit(len(form.prefix) + 2), F.lit(19))
    has_timestamp = file_name.startswith(f"{form.prefix}_") & timestamp_str.rlike(
        r"\A.{10}_..([-:])..\1..\z"
    )
    return F.when(
        has_timestamp,
        parse_time(F.regexp_replace(timestamp_str, r"_(..).(..).(..)", " $1:$2:$3")),
    )


def replace_path_prefix(path: Column, old_prefix: str, new_prefix: str) -> Column:
    """Replace only the leading `old_prefix` with `new_prefix`. Assumes the path starts with `old_prefix`."""
    return F.concat(F.lit(new_prefix), F.substr(path, F.lit(len(old_prefix) + 1)))


def archive_path(path: Column) -> Column:
    return replace_path_prefix(path, PENDING_FOLDER, ARCHIVE_FOLDER)


def quarantine_path(path: Column) -> Column:
    return replace_path_prefix(path, PENDING_FOLDER, QUARANTINE_FOLDER)


def extract_csv_timestamp(path: Column) -> Column:
    """Parse the timestamp suffix of a CSV path. Return null unless the name ends with a valid timestamp and '.csv'."""
    timestamp = parse_time(
        F.regexp_replace(
            F.regexp_extract(path, _TIMESTAMP_SUFFIX_PATTERN, 1),
            _TIMESTAMP_PATTERN,
            "$1 $2:$3:$4",
        )
    )
    return timestamp + microsecond_interval(
        F.coalesce(
            F.regexp_extract(path, _MICROSECONDS_PATTERN, 1).try_cast(LONG), F.lit(0)
        )
    )


def whole_file(path: Column) -> Column:
    """Return the logical CSV file path: the parent folder for a part file, otherwise the path itself."""
    return F.regexp_replace(path, rf"(?<=\.csv){_PART_FILE_PATTERN}\z", "")


def extract_csv_entity(path: Column, entities: Sequence[Entity] = ENTITIES) -> Column:
    """Return the name of the entity whose prefix matches a timestamped CSV path, or null for any other path."""
    entity_name = case_when(
        (path.startswith(entity.csv_prefix), entity.name) for entity in entities
    )
    return F.when(extract_csv_timestamp(path).isNotNull(), entity_name)


def run_csv_path(entity: Entity, timestamp_str: str) -> str:
    """Return an entity's CSV output path for a multi-snapshot run."""
    return f"{entity.csv_prefix}{timestamp_str}.csv"


def document_csv_path(
    entity: Entity, document_path: Column, written_at: Column, run_at: Column
) -> Column:
    """Return a document's CSV path, timestamped with `run_at`. The document name and write time make it unique."""
    micros = F.rpad(F.substring(run_at.cast(STRING), 21, 6), 6, "0")
    prefix = replace_path_prefix(document_path, PENDING_FOLDER, entity.csv_prefix)
    return F.concat(
        F.concat_ws(
            "_", prefix, format_timestamp(written_at), micros, format_timestamp(run_at)
        ),
        F.lit(".csv"),
    )
