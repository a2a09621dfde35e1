"""Tests for reports, audits and monitors on small synthetic tables with hand-calculated expected results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from tests.support.builders import hour, item, snapshot, staging_row
from tests.support.rows import assert_rows, write_tables
from tracklake.queries import discover_queries

JANUARY = datetime(2024, 1, 1)
FEBRUARY = datetime(2024, 2, 1)
FIRST_DAY = date(2024, 3, 1)
LONG_ID, LONG_NAME = "i" * 23, "é" * 101

# Two artists share a name, as do two albums. Song s1 is on two albums, and the last fact has no matching dimension rows.
STAR_SCHEMA_DATA = {
    "dim_artists": [
        ("n1", "Nova", None),
        ("n2", "Nova", None),
        ("idle", "Idle", None),
        ("anon", None, None),
    ],
    "dim_albums": [
        ("a1", "Hits", date(1999, 5, 1), 4, None),
        ("a2", "Hits", date(1999, 1, 1), 0, None),
        ("a3", "Epic", None, 1, None),
    ],
    "dim_songs": [
        ("s1", "One", 100, None),
        ("s2", "Two", 200, None),
        ("s3", None, 400, None),
    ],
    "fact_songs": [
        ("s1", "a1", "n1", 10, 1, datetime(2024, 1, 31, 23, 59, 59)),
        ("s2", "a1", "n1", 40, 2, JANUARY),
        ("s1", "a2", "n2", 40, 6, FEBRUARY),
        ("s3", "a3", "anon", None, None, None),
        ("lost", "lost", "lost", 99, 3, FEBRUARY),
    ],
}
STAGING_DATA = {
    "staging_albums": [
        staging_row(1, album_id="a1"),
        staging_row(2, album_id="a1", name=LONG_NAME),
        staging_row(2),
        staging_row(2),
    ],
    "staging_artists": [
        staging_row(1, artist_id="n1", artist_name="Nova"),
        staging_row(2, artist_id="n1", artist_name="Nova"),
        staging_row(30, artist_id="n1"),
        staging_row(30, loaded=31, artist_id="n1", artist_name="Super"),
    ],
    "staging_songs": [
        staging_row(
            1, song_id=LONG_ID, album_id="a1", artist_id="N1", song_name="é" * 100
        ),
        staging_row(1, album_id="a9"),
    ],
}
SNAPSHOT_DATA = {
    "playlist_snapshots": [
        snapshot("p", 0, [item("a"), item("b")]),
        snapshot("p", 1, [item("a"), item("b")]),
        *[
            snapshot(
                "p",
                2,
                [
                    item("c", artists=("x", "ar"), popularity=10, duration_ms=5),
                    item("a"),
                    None,
                ],
            )
        ]
        * 2,
        snapshot("p", 3, None),
        snapshot("empty", 0, []),
    ],
    "staging_songs": [
        staging_row(
            24 * day + hour_offset,
            song_id="s",
            popularity=popularity,
            song_added=hour(24 * 8),
        )
        for day, hour_offset, popularity in [
            (0, 0, 99),
            (1, 0, 5),
            (1, 1, 10),
            (7, 0, 30),
            (8, 0, 77),
            (15, 0, 50),
            (16, 0, 1),
        ]
    ],
}
SURGE_DATA = {
    "staging_artists": [
        staging_row(
            24 * day,
            artist_id="a",
            artist_name="A" if day == 0 else None,
            external_url="link",
        )
        for day in (0, 1)
        for _ in range(5)
    ]
}
RENAME = {
    "dim_artists": STAR_SCHEMA_DATA["dim_artists"],
    "staging_artists": STAGING_DATA["staging_artists"],
}

CASES = {
    "top_songs_by_popularity": (
        STAR_SCHEMA_DATA,
        [(None, None), ("One", 40), ("Two", 40), ("One", 10)],
    ),
    "average_song_duration": (STAR_SCHEMA_DATA, [(3.0,)]),
    "songs_per_artist": (STAR_SCHEMA_DATA, [("Nova", 3), (None, 1), ("Idle", 0)]),
    "album_popularity_distribution": (
        STAR_SCHEMA_DATA,
        [("Epic", None), ("Hits", 40), ("Hits", 40), ("Hits", 10)],
    ),
    "most_popular_artists": (STAR_SCHEMA_DATA, [(None, None), ("Nova", 90)]),
    "popularity_by_release_year": (STAR_SCHEMA_DATA, [(1999, 30.0), (None, None)]),
    "artists_by_total_duration": (STAR_SCHEMA_DATA, [(None, 400), ("Nova", 400)]),
    "songs_added_by_month": (
        STAR_SCHEMA_DATA,
        [(JANUARY, 2), (FEBRUARY, 2), (None, 1)],
    ),
    "longest_album": (STAR_SCHEMA_DATA, [("Epic", 400)]),
    "artist_scorecard": (
        STAR_SCHEMA_DATA,
        [
            ("n1", "Nova", 2, 1, 50, 300, 1, 5 / 9),
            ("n2", "Nova", 1, 1, 40, 100, 2, 4 / 9),
            ("anon", None, 1, 1, 0, 400, 3, 0.0),
            ("idle", "Idle", 0, 0, 0, 0, 3, 0.0),
        ],
    ),
    "album_scorecard": (
        STAR_SCHEMA_DATA,
        [
            ("a1", "Hits", 4, 2, 0.5, 10, 25.0, 40),
            ("a2", "Hits", 0, 1, None, 40, 40.0, 40),
            ("a3", "Epic", 1, 1, 1.0, None, None, None),
        ],
    ),
    "audit_primary_keys": (
        STAR_SCHEMA_DATA | STAGING_DATA,
        [
            ("staging_albums", "a1", 2),
            ("staging_artists", "n1", 4),
            ("fact_songs", "s1", 2),
        ],
    ),
    "audit_foreign_keys": (
        STAR_SCHEMA_DATA | STAGING_DATA,
        [
            ("staging_songs", "album_id", "a9", "staging_albums", 1),
            ("staging_songs", "artist_id", "N1", "staging_artists", 1),
            *(
                ("fact_songs", f"{entity}_id", "lost", f"dim_{entity}s", 1)
                for entity in ("album", "artist", "song")
            ),
        ],
    ),
    "audit_not_null": (
        STAGING_DATA,
        [
            ("staging_albums", "album_id", "run-2.csv", 2, 3),
            ("staging_songs", "song_id", "run-1.csv", 1, 2),
            ("staging_songs", "artist_id", "run-1.csv", 1, 2),
        ],
    ),
    "audit_text_lengths": (
        STAGING_DATA,
        [
            ("staging_albums", "name", "a1", 100, 101, 1),
            ("staging_songs", "song_id", LONG_ID, 22, 23, 1),
        ],
    ),
    "backlog_by_stage": (RENAME, [("merge_dim_artists", 1, 1, hour(30), hour(30))]),
    "artist_version_history": (
        STAGING_DATA,
        [
            ("n1", 1, "Nova", None, hour(1), hour(30), False),
            ("n1", 2, "Super", None, hour(30), None, True),
        ],
    ),
    "staging_null_trend": (
        SURGE_DATA,
        [
            *(
                ("staging_artists", column, FIRST_DAY, 5, 0, 0.0, None, False)
                for column in ("artist_id", "artist_name", "external_url")
            ),
            ("staging_artists", "artist_id", date(2024, 3, 2), 5, 0, 0.0, 0.0, False),
            (
                "staging_artists",
                "external_url",
                date(2024, 3, 2),
                5,
                0,
                0.0,
                0.0,
                False,
            ),
            ("staging_artists", "artist_name", date(2024, 3, 2), 5, 5, 1.0, 0.0, True),
        ],
    ),
    "playlist_turnover": (SNAPSHOT_DATA, [("p", FIRST_DAY, 2, 1, 1, 1)]),
    "artist_playlist_reach": (SNAPSHOT_DATA, [("ar", 1, 2, 1, 1), ("x", 1, 1, 0, 1)]),
    "playlist_profile": (
        SNAPSHOT_DATA,
        [
            ("p", hour(2), 2, 5, 30.0, 1999.0, 2, "ar", 0.5),
            ("empty", hour(0), 0, None, None, None, 0, None, None),
        ],
    ),
    "playlist_addition_lift": (
        SNAPSHOT_DATA,
        [("s", date(2024, 3, 9), 2, 1, 20.0, 50.0, 2.5)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_query(name: str, data_dir):
        return discover_queries()[name](
            spark, write_tables(data_dir, **CASES[name][0])
        ).checkpoint()

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert_rows(results[name].result(), CASES[name][1])
