"""Pure Python reference implementations of the CSV and JSON parsing queries, which cannot be expressed in SQL."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import suppress
from functools import partial

from tests.support.builders import hour
from tests.support.plain_csv import (
    ValidatedFile,
    history_rows,
    validate_arrivals,
    staged_rows,
)
from tests.support.plain_snapshots import (
    Document,
    empty_strings_to_null,
    deduplicate_by_id,
    parse_json_object,
    pending_documents,
    pending_files,
    read_document,
)
from tests.support.plain_values import to_time
from tests.support.rows import Rows, read_rows, run_sql
from tracklake.queries import get_sql_statements
from tracklake.schema import ALBUM, ARTIST, ENTITIES, SONG, Entity, get_declared_length

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
}


def loaded_rows(data_dir: str, entity: Entity) -> Rows:
    return staged_rows(_read_csv_files(data_dir), entity)


def load_history(data_dir: str) -> Rows:
    return history_rows(_read_csv_files(data_dir))


def recovered_songs(data_dir: str) -> Rows:
    return [
        row[:-1] for row in staged_rows(_read_csv_files(data_dir), SONG, "rejected")
    ]


def load_errors(data_dir: str) -> Rows:
    return [
        (file.path, *error) for file in _read_csv_files(data_dir) for error in file.bad
    ]


def run_states(data_dir: str) -> Rows:
    files_by_run = defaultdict(list)
    for file in _read_csv_files(data_dir):
        if file.entity:
            files_by_run[file.stamp].append(file)
    for run_ts, files in files_by_run.items():
        status_sets = [
            {file.status for file in files if file.entity == entity}
            for entity in (SONG, ALBUM, ARTIST)
        ]
        states = [
            (
                "rejected"
                if "rejected" in statuses
                else "loaded" if statuses else "missing"
            )
            for statuses in status_sets
        ]
        yield run_ts, *states, states == ["loaded"] * 3, max(
            file.arrived_at for file in files
        )


def exported_songs(data_dir: str) -> Rows:
    songs = read_rows(data_dir, "staging_songs")
    for song in songs:
        song["song_added"] = song["song_added"] and song["song_added"].replace(
            microsecond=0
        )
    return empty_strings_to_null(
        tuple(song[name] for name in SONG.fields.names) for song in songs
    )


def report_after_load(data_dir: str) -> Rows:
    staging_tables = {
        entity.staging.name: [
            *read_rows(data_dir, entity.staging.name),
            *loaded_rows(data_dir, entity),
        ]
        for entity in ENTITIES
    }
    facts_sql, artists_sql = (
        get_sql_statements()[name] for name in ("merge_fact_songs", "merge_dim_artists")
    )
    report_sql = f"""
        SELECT artist_name, count(*), sum(popularity)::BIGINT
        FROM ({facts_sql}) JOIN ({artists_sql}) USING (artist_id)
        GROUP BY ALL
    """
    return run_sql(report_sql, data_dir, **staging_tables).to_pylist()


def rejects(data_dir: str) -> Rows:
    return [
        (document.path, *reject)
        for document in _read_pending_documents(data_dir)
        for reject in document.rejects
    ]


def records_of_one_run(data_dir: str) -> Rows:
    return _extract_records(_read_pending_documents(data_dir))


def replayed_records(data_dir: str) -> Rows:
    path_pattern = r"raw_data/(?:to_)?processed/(?:.*/)?(playlist_data_(.{10})_(..)([-:])(..)\4(..)[^/]*\.json)"
    runs = {}
    for file in sorted(
        read_rows(data_dir, "raw_files"), key=lambda file: file["file_path"]
    ):
        document = read_document(file["file_path"], file["content"])
        if (match := re.fullmatch(path_pattern, document.path)) and document.readable:
            with suppress(ValueError):
                runs.setdefault(
                    (match[1], to_time(match.expand(r"\2 \3:\5:\6"))), document
                )
    return [
        (entity, *run, *rest)
        for run, document in runs.items()
        for entity, *rest in _extract_records([document])
    ]


def _extract_records(documents: list[Document]) -> Rows:
    albums, artists, songs = (
        [record for document in documents for record in document.records[entity.name]]
        for entity in ENTITIES
    )
    records = [
        *(
            ("song", key, name, url, None, None, duration, *rest)
            for key, name, duration, url, *rest in songs
        ),
        *(
            ("album", key, name, url, release_date, total_tracks, *[None] * 5)
            for key, name, release_date, total_tracks, url in deduplicate_by_id(albums)
        ),
        *(("artist", *artist, *[None] * 7) for artist in deduplicate_by_id(artists)),
    ]
    return empty_strings_to_null(records)


def transform_log(data_dir: str) -> Rows:
    for document in _read_pending_documents(data_dir):
        albums, artists, songs = (document.records[entity.name] for entity in ENTITIES)
        counts = (
            len(songs),
            len(deduplicate_by_id(albums)),
            len(deduplicate_by_id(artists)),
        )
        if document.readable:
            archive_path = document.path.replace(
                "raw_data/to_processed", "raw_data/processed", 1
            )
            yield document.path, "transformed", *counts, len(
                document.rejects
            ), archive_path
        else:
            yield document.path, "unreadable", *counts, 0, None


def star_after_whole_flow(data_dir: str) -> Rows:
    staging_tables = {
        entity.staging.name: [
            (*record, document.path, hour(run_index), hour(run_index))
            for run_index, document in enumerate(_read_pending_documents(data_dir))
            for record in _get_accepted_records(document, entity)
        ]
        for entity in ENTITIES
    }
    star_sql = get_sql_statements()["refresh_star_schema"]
    facts_sql = f"SELECT * EXCLUDE (song_duration_ms, release_date, total_tracks) FROM ({star_sql})"
    return run_sql(facts_sql, data_dir, **staging_tables).to_pylist()


def field_inventory(data_dir: str) -> Rows:
    stats_by_field = defaultdict(list)
    for file in pending_files(read_rows(data_dir, "raw_files")):
        members = (parse_json_object(file["content"]) or {}).items()
        for field, count in Counter(
            field for member in members for field in _walk_json_fields(*member)
        ).items():
            stats_by_field[field].append((count, file["arrived_at"]))
    for field, file_stats in stats_by_field.items():
        counts, arrival_times = zip(*file_stats, strict=True)
        yield *field, sum(counts), len(file_stats), min(arrival_times)


REFERENCE_QUERIES = {
    "load_staging_albums": partial(loaded_rows, entity=ALBUM),
    "load_staging_artists": partial(loaded_rows, entity=ARTIST),
    "load_staging_songs": partial(loaded_rows, entity=SONG),
    "auto_ingest_csv_files": load_history,
    "recover_rejected_songs": recovered_songs,
    "csv_load_errors": load_errors,
    "csv_run_completeness": run_states,
    "export_songs_csv": exported_songs,
    "csv_to_artist_report": report_after_load,
    "quarantine_raw_items": rejects,
    "transform_pending_snapshots": records_of_one_run,
    "replay_raw_archive": replayed_records,
    "transform_on_arrival": transform_log,
    "snapshots_to_star": star_after_whole_flow,
    "raw_field_inventory": field_inventory,
}


def _read_csv_files(data_dir: str) -> list[ValidatedFile]:
    return validate_arrivals(read_rows(data_dir, "csv_files"))


def _read_pending_documents(data_dir: str) -> list[Document]:
    return pending_documents(read_rows(data_dir, "raw_files"))


def _get_accepted_records(document: Document, entity: Entity) -> list[tuple]:
    records = document.records[entity.name]
    records = empty_strings_to_null(
        records if entity == SONG else deduplicate_by_id(records)
    )
    column_values = [
        pair
        for record in records
        for pair in zip(entity.fields.names, record, strict=True)
    ]
    too_long = any(
        isinstance(value, str) and len(value) > get_declared_length(name)
        for name, value in column_values
    )
    return [] if too_long or any(record[0] is None for record in records) else records


def _walk_json_fields(path: str, value: object) -> Iterator[tuple[str, str]]:
    yield path, _JSON_TYPES.get(type(value), "null")
    if isinstance(value, dict):
        for name, member in value.items():
            yield from _walk_json_fields(f"{path}.{name}", member)
    if isinstance(value, list):
        for element in value:
            yield from _walk_json_fields(f"{path}[]", element)
