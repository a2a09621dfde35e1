"""Pure Python reference implementation of the loader: a character-by-character CSV parser and record validation."""

from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import datetime

from tests.support.plain_values import (
    to_date,
    to_integer,
    parse_path_timestamp,
    to_time,
)
from tracklake.schema import DATE, ENTITIES, LONG, STRING, TIMESTAMP_NTZ, Entity

_PARSERS = {LONG: to_integer, DATE: to_date, TIMESTAMP_NTZ: to_time}


@dataclass
class ValidatedFile:
    path: str
    arrived_at: datetime
    entity: Entity | None = None
    stamp: datetime | None = None
    sound: list[tuple] = field(default_factory=list)
    bad: list[tuple[int, str, str | None]] = field(default_factory=list)

    @property
    def status(self) -> str:
        return "ignored" if not self.entity else "rejected" if self.bad else "loaded"


class BadRecordError(Exception):
    """Raised when a record fails validation, with the reason and the column name as arguments."""


def validate_arrivals(arrivals: Iterable[dict]) -> list[ValidatedFile]:
    """Deduplicate arrivals by path, keeping the earliest, and validate each file."""
    earliest_by_path = {}
    for arrival in sorted(arrivals, key=lambda arrival: arrival["arrived_at"]):
        earliest_by_path.setdefault(arrival["file_path"], arrival)
    return [
        _validate_file(path, arrival["arrived_at"], arrival["content"])
        for path, arrival in earliest_by_path.items()
    ]


def staged_rows(
    files: Iterable[ValidatedFile], entity: Entity, status: str = "loaded"
) -> list[tuple]:
    return [
        (*record, file.path, file.stamp, file.arrived_at)
        for file in files
        if file.entity == entity and file.status == status
        for record in file.sound
    ]


def history_rows(files: Iterable[ValidatedFile]) -> list[tuple]:
    return [
        (
            file.path,
            file.entity and file.entity.name,
            file.arrived_at,
            file.status,
            0 if file.bad else len(file.sound),
        )
        for file in files
    ]


def read_records(content: str) -> list[list[str] | None]:
    """Return the fields of each record, including the header. A record with an unterminated quote is None."""
    records, fields, text, pos = [], [], "", 0
    at_field_start, in_quotes = True, False
    while pos < len(content):
        step = 1
        if in_quotes:
            if content.startswith('""', pos):
                text, step = text + '"', 2
            elif content[pos] == '"':
                in_quotes = False
            else:
                text += content[pos]
        elif content[pos] == '"' and at_field_start:
            at_field_start, in_quotes = False, True
        elif content[pos] == ",":
            fields = [*fields, text]
            text = ""
            at_field_start = True
        elif content.startswith(("\n", "\r\n"), pos):
            records.append([*fields, text])
            fields = []
            text = ""
            at_field_start = True
            step = 1 + (content[pos] == "\r")
        else:
            text, at_field_start = text + content[pos], False
        pos += step
    if fields or not at_field_start:
        records.append(None if in_quotes else [*fields, text])
    return records


def _validate_file(path: str, arrived_at: datetime, content: str) -> ValidatedFile:
    try:
        entity = next(
            entity for entity in ENTITIES if path.startswith(entity.csv_prefix)
        )
        file = ValidatedFile(path, arrived_at, entity, parse_path_timestamp(path))
    except (StopIteration, ValueError):
        return ValidatedFile(path, arrived_at)
    for record_number, fields in enumerate(read_records(content)[1:], start=1):
        try:
            file.sound.append(_parse_fields(fields, entity))
        except BadRecordError as error:
            file.bad.append((record_number, *error.args))
    return file


def _parse_fields(fields: list[str] | None, entity: Entity) -> tuple:
    if fields is None or len(fields) != len(entity.fields):
        raise BadRecordError("field_count", None)
    if not fields[0]:
        raise BadRecordError("null_key", entity.id_column)
    values = []
    for text, column in zip(fields, entity.fields, strict=True):
        if column.dataType == STRING and len(text) > (
            22 if column.name.endswith("_id") else 100
        ):
            raise BadRecordError("too_long", column.name)
        try:
            values.append(_PARSERS.get(column.dataType, str)(text) if text else None)
        except ValueError:
            raise BadRecordError("bad_value", column.name) from None
    return tuple(values)
