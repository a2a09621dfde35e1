"""Pure Python reference implementation of the transform: parse documents, reject invalid items and extract records."""

import json
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql.types import ArrayType, DataType, StructType

from tests.support.plain_values import to_date, to_time
from tracklake.schema import INT, SNAPSHOT_DOCUMENT_SCHEMA, STRING


@dataclass
class Document:
    """A parsed pending file. Holds every album and artist referenced by its valid items, including duplicates."""

    path: str
    readable: bool = True
    rejects: list[tuple] = field(default_factory=list)
    records: dict[str, list[tuple]] = field(
        default_factory=lambda: {"song": [], "album": [], "artist": []}
    )


def pending_files(files: Iterable[dict]) -> list[dict]:
    def is_pending(path: str) -> bool:
        return path.startswith("raw_data/to_processed/playlist_data") and path.endswith(
            ".json"
        )

    return sorted(
        (file for file in files if is_pending(file["file_path"])),
        key=lambda file: file["file_path"],
    )


def pending_documents(files: Iterable[dict]) -> list[Document]:
    return [
        read_document(file["file_path"], file["content"])
        for file in pending_files(files)
    ]


def deduplicate_by_id(records: Iterable[tuple]) -> list[tuple]:
    first_by_id = {}
    for record in records:
        first_by_id.setdefault(record[0], record)
    return list(first_by_id.values())


def empty_strings_to_null(records: Iterable[tuple]) -> list[tuple]:
    return [
        tuple(None if value == "" else value for value in record) for record in records
    ]


def parse_json_object(content: str) -> dict | None:
    def reject_non_finite(constant: str) -> None:
        raise ValueError(constant)

    try:
        root = json.loads(content, parse_constant=reject_non_finite)
    except ValueError:
        return None
    return root if isinstance(root, dict) else None


def read_document(path: str, content: str) -> Document:
    root = parse_json_object(content)
    if (
        root is None
        or root.get("items") is None
        or not _matches_type(root, SNAPSHOT_DOCUMENT_SCHEMA)
    ):
        return Document(path, readable=False, rejects=[(None, None, "unreadable")])
    document = Document(path)
    for index, item in enumerate(root["items"]):
        if reason := _get_rejection_reason(item):
            document.rejects.append((index, _get_nested(item, "track", "id"), reason))
        else:
            _add_records(document.records, item)
    return document


def _add_records(records: dict[str, list[tuple]], item: dict) -> None:
    track = item["track"]
    album = item["track"]["album"]
    records["song"].append(
        (
            *(track.get(name) for name in ("id", "name", "duration_ms")),
            _get_nested(track, "external_urls", "web"),
            track.get("popularity"),
            to_time(item.get("added_at")),
            album.get("id"),
            _get_nested(album["artists"][0], "id"),
        )
    )
    release_date = to_date(album.get("release_date"))
    url = _get_nested(album, "external_urls", "web")
    records["album"].append(
        (
            album.get("id"),
            album.get("name"),
            release_date,
            album.get("total_tracks"),
            url,
        )
    )
    for credit in track.get("artists") or []:
        records["artist"].append(
            tuple(_get_nested(credit, name) for name in ("id", "name", "href"))
        )


def _get_rejection_reason(item: dict | None) -> str | None:
    if _get_nested(item, "track") is None:
        return "no_track"
    if _get_nested(item, "track", "album") is None:
        return "no_album"
    if not _get_nested(item, "track", "album", "artists"):
        return "no_album_artist"
    for parse, text, reason in [
        (
            to_date,
            _get_nested(item, "track", "album", "release_date"),
            "bad_release_date",
        ),
        (to_time, _get_nested(item, "added_at"), "bad_added_at"),
    ]:
        try:
            parse(text)
        except ValueError:
            return reason
    return None


def _matches_type(value: object, data_type: DataType) -> bool:
    if value is None:
        return True
    if isinstance(data_type, StructType):
        return isinstance(value, dict) and all(
            _matches_type(value.get(subfield.name), subfield.dataType)
            for subfield in data_type
        )
    if isinstance(data_type, ArrayType):
        return isinstance(value, list) and all(
            _matches_type(element, data_type.elementType) for element in value
        )
    if data_type == STRING:
        return isinstance(value, str)
    bound = 2**31 if data_type == INT else 2**63
    return type(value) is int and -bound <= value < bound


def _get_nested(value: dict | None, *keys: str):
    for key in keys:
        value = None if value is None else value.get(key)
    return value
