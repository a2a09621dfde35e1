"""Validate playlist items and extract their song, album and artist records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracklake.functions.columns import case_when
from tracklake.functions.values import is_malformed, parse_date, parse_time
from tracklake.schema import (
    ALBUM_FIELDS,
    ARTIST_FIELDS,
    DATE,
    SONG_FIELDS,
    TIMESTAMP_NTZ,
)


def item_rejection_reason(item: Column) -> Column:
    """Return the reason code for the first failed validation check, or null if the item is valid."""
    album = item["track"]["album"]
    return case_when(
        [
            (item["track"].isNull(), "no_track"),
            (album.isNull(), "no_album"),
            (
                F.coalesce(F.array_size(album["artists"]), F.lit(0)) == 0,
                "no_album_artist",
            ),
            (is_malformed(album["release_date"], DATE), "bad_release_date"),
            (is_malformed(item["added_at"], TIMESTAMP_NTZ), "bad_added_at"),
        ]
    )


def album_artist_id(track: Column) -> Column:
    """Return the ID of the album's first artist, to whom the song's fact row is attributed."""
    return F.get(track["album"]["artists"]["id"], 0)


def song_record(item: Column) -> Column:
    track = item["track"]
    return F.struct(
        track["id"],
        track["name"],
        track["duration_ms"],
        track["external_urls"]["web"],
        track["popularity"],
        parse_time(item["added_at"]),
        track["album"]["id"],
        album_artist_id(track),
    ).cast(SONG_FIELDS)


def album_record(item: Column) -> Column:
    album = item["track"]["album"]
    return F.struct(
        album["id"],
        album["name"],
        parse_date(album["release_date"]),
        album["total_tracks"],
        album["external_urls"]["web"],
    ).cast(ALBUM_FIELDS)


def artist_records(item: Column) -> Column:
    """Return one record per track artist. A null list yields an empty array, and a null entry yields null fields."""
    records = F.transform(
        item["track"]["artists"],
        lambda artist: F.struct(artist["id"], artist["name"], artist["href"]).cast(
            ARTIST_FIELDS
        ),
    )
    return F.coalesce(records, F.array())
