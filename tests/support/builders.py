"""Builders for synthetic playlist items, files and staging rows."""

import json
from datetime import datetime, timedelta

from tracklake.schema import Entity

START = datetime(2024, 3, 1)


def hour(offset: float) -> datetime:
    return START + timedelta(hours=offset)


def artist(artist_id: str | None, name: str | None = None) -> dict:
    return {
        "id": artist_id,
        "name": name or f"Artist {artist_id}",
        "href": f"https://example.org/{artist_id}",
    }


def item(
    song_id: str | None,
    album_id: str | None = "al",
    artists: tuple = ("ar",),
    **track_overrides,
) -> dict:
    """Build a valid playlist item. `artists` holds IDs or `artist()` dicts; the first is also the album artist."""
    credits = [
        credit if isinstance(credit, dict) else artist(credit) for credit in artists
    ]
    album = {
        "id": album_id,
        "name": f"Album {album_id}",
        "release_date": "1999",
        "artists": credits[:1],
    }
    defaults = {
        "id": song_id,
        "name": f"Song {song_id}",
        "popularity": 50,
        "album": album,
        "artists": credits,
    }
    return {"added_at": "2024-01-02T03:04:05Z", "track": defaults | track_overrides}


def snapshot(playlist_id: str, at: float, items: list | None) -> dict:
    return {
        "playlist_id": playlist_id,
        "fetched_at": hour(at),
        "total": len(items or []),
        "items": items,
    }


def raw_file(name: str, items: list | str, at: float = 0) -> dict:
    """Build a pending raw file from a list of items or from literal text content."""
    content = items if isinstance(items, str) else json.dumps({"items": items})
    return {
        "file_path": f"raw_data/to_processed/playlist_data_{name}.json",
        "arrived_at": hour(at),
        "content": content,
    }


def csv_file(
    entity: Entity, run_hour: float, *lines: str, at: float | None = None
) -> dict:
    return {
        "file_path": f"{entity.csv_prefix}{hour(run_hour):%Y-%m-%d_%H-%M-%S}.csv",
        "arrived_at": hour(run_hour if at is None else at),
        "content": "\n".join(["header", *lines, ""]),
    }


def staging_row(run_hour: float, loaded: float | None = None, **columns) -> dict:
    """Build a staging row for the run `run_hour` hours after `START`."""
    loaded_at = hour(run_hour if loaded is None else loaded)
    return {
        "src_file": f"run-{run_hour}.csv",
        "src_ts": hour(run_hour),
        "loaded_at": loaded_at,
        **columns,
    }
