"""Tests for artist alias matching, using handcrafted cases and sample playlists with injected aliases and namesakes."""

from collections import defaultdict
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import DataFrameWriter

from tests.support.builders import artist, item, snapshot, staging_row
from tests.support.rows import assert_rows, read_rows, write_tables
from tracklake.queries import learning


@pytest.fixture
def spellings_dir(tmp_path) -> str:
    def make_track(
        number: int, artist_id: str, name: str, *guests: dict, album: str | None = None
    ) -> dict:
        return item(
            f"song {number}",
            album or f"album {number}",
            (artist(artist_id, name), *guests),
        )

    guest = artist("guest", "Guest")
    playlists = {
        "p": [
            make_track(1, "z1", "Zoë & Co", album="debut"),
            make_track(2, "n1", "Nova"),
            make_track(3, "n2", "Nova"),
        ],
        "q": [
            make_track(4, "z2", "ZOE & CO.", guest, album="debut"),
            make_track(5, "other", "Other", album="debut"),
        ],
        "r": [make_track(6, "z3", "zoë co ", guest)],
        "s": [make_track(7, "z4", "Zoe Co")],
    }
    return write_tables(
        tmp_path,
        playlist_snapshots=[
            snapshot(playlist, 0, items) for playlist, items in playlists.items()
        ],
        dim_artists=[("m1", "Mint", "link"), ("blank", None, "link")],
        staging_artists=[
            staging_row(0, artist_id="m2", artist_name="mint", external_url="link"),
            staging_row(0),
        ],
        fact_songs=[
            ("song", "album", artist_id, 10, None, None)
            for artist_id in ("z1", "z3", "n1", "n2")
        ],
    )


@pytest.fixture
def prolific_dir(tmp_path) -> str:
    """Write tables for one act with two artist IDs, each credited with the same 200 recordings."""
    ids = ["first-id", "second-id"]
    releases = [
        {"artist_id": key, "artist_name": "Mo Quist", "recording_id": n}
        for key in ids
        for n in range(200)
    ]
    facts = [("song", "album", key, 10, None, None) for key in ids]
    return write_tables(tmp_path, release_credits=releases, fact_songs=facts)


@pytest.fixture
def stored_rows(spark, monkeypatch) -> list[str]:
    """Capture every row written to Parquet as a string."""
    rows, original_write = [], DataFrameWriter.parquet

    def write_and_capture(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        rows.extend(map(str, spark.read.parquet(path).collect()))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_capture)
    return rows


def test_artist_id_is_not_materialized_per_blocking_key_or_evidence_row(
    spark, prolific_dir, stored_rows
):
    assert_rows(
        learning.match_artist_aliases(spark, prolific_dir).select(
            "artist_id", "act_id", "evidence"
        ),
        [("first-id", "first-id", "recording"), ("second-id", "first-id", "recording")],
    )
    assert sum("second-id" in row for row in stored_rows) == 2


def test_act_report_materializes_artist_id_only_with_name_and_surrogate_key(
    spark, prolific_dir, stored_rows
):
    assert learning.most_popular_acts(spark, prolific_dir).collect() == [
        ("first-id", "Mo Quist", 2, 20)
    ]
    assert sum("second-id" in row for row in stored_rows) == 2


def test_evidence_is_not_materialized_per_name_group(spark, tmp_path, stored_rows):
    # Synthetic names: the act has used all ten, and shares each one with a different artist.
    ids = ["first-id", "second-id"]
    names = [f"Mo{number}" for number in range(10)]
    act_credits = [
        {"artist_id": key, "artist_name": names[n % 10], "recording_id": n}
        for key in ids
        for n in range(200)
    ]
    namesake_credits = [
        {"artist_id": f"another {name}", "artist_name": name} for name in names
    ]
    facts = [("song", "album", key, 10, None, None) for key in [*ids, "another Mo0"]]
    data_dir = write_tables(
        tmp_path, release_credits=act_credits + namesake_credits, fact_songs=facts
    )
    report = learning.most_popular_acts(spark, data_dir)
    assert report.collect() == [
        ("first-id", "Mo9", 2, 20),
        ("another Mo0", "Mo0", 1, 10),
    ]
    assert len(stored_rows) < len(act_credits) * len(names) / 2


def test_alias_match_requires_similar_name_and_shared_evidence(spark, spellings_dir):
    assert_rows(
        learning.match_artist_aliases(spark, spellings_dir).drop("artist_name"),
        [
            ("z1", "z1", "Zoë & Co", "alias", "album"),
            ("z2", "z1", "Zoë & Co", "alias", "album,collaborator"),
            ("z3", "z1", "Zoë & Co", "alias", "collaborator"),
            ("z4", "z4", "Zoe Co", "namesake", None),
            ("n1", "n1", "Nova", "namesake", None),
            ("n2", "n2", "Nova", "namesake", None),
            ("m1", "m1", "Mint", "alias", "link"),
            ("m2", "m1", "Mint", "alias", "link"),
            ("guest", "guest", "Guest", "unique", None),
            ("other", "other", "Other", "unique", None),
            ("blank", "blank", None, "unique", None),
        ],
    )


def test_act_report_aggregates_aliases_but_not_namesakes(spark, spellings_dir):
    expected = [("z1", "Zoë & Co", 2, 20), ("n1", "Nova", 1, 10), ("n2", "Nova", 1, 10)]
    assert learning.most_popular_acts(spark, spellings_dir).collect() == expected


def test_namesake_with_lower_id_does_not_split_pair_evidence(spark, tmp_path):
    def make_snapshot(playlist: str, ids: str):
        return snapshot(
            playlist,
            0,
            [
                item(playlist + key, playlist + key, (artist(key, "Nova"),))
                for key in ids
            ],
        )

    data_dir = write_tables(
        tmp_path,
        playlist_snapshots=[make_snapshot("p", "abc"), make_snapshot("q", "bc")],
    )
    assert_rows(
        learning.match_artist_aliases(spark, data_dir).select(
            "artist_id", "act_id", "verdict", "evidence"
        ),
        [
            ("a", "a", "namesake", None),
            ("b", "b", "alias", "playlist"),
            ("c", "b", "alias", "playlist"),
        ],
    )


def test_every_artist_maps_to_exactly_one_act(spark, awkward_dir):
    rows = learning.match_artist_aliases(spark, awkward_dir).collect()
    act_by_artist = {row.artist_id: row.act_id for row in rows}
    known_ids = {
        row["artist_id"]
        for table in ("dim_artists", "staging_artists")
        for row in read_rows(awkward_dir, table)
    }
    assert len(act_by_artist) == len(rows) and set(act_by_artist) >= known_ids - {None}
    assert all(act_by_artist[act_id] == act_id for act_id in act_by_artist.values())


def test_matches_injected_aliases_but_not_injected_namesakes(
    spark, large_dir, tmp_path
):
    snapshots = read_rows(large_dir, "playlist_snapshots")
    credits = defaultdict(lambda: defaultdict(list))
    for track in (
        entry["track"]
        for row in snapshots
        for entry in row["items"] or []
        if entry and entry["track"]
    ):
        for credit in filter(
            None,
            (track["artists"] or []) + ((track["album"] or {}).get("artists") or []),
        ):
            credits[credit["id"]][track["id"]].append(credit)
    eligible_ids = sorted(
        artist_id
        for artist_id, songs in credits.items()
        if artist_id and len(songs) >= 4
    )
    Random(1).shuffle(eligible_ids)
    aliased_ids = eligible_ids[:100]
    namesake_pairs = list(
        zip(eligible_ids[100:150], eligible_ids[150:200], strict=True)
    )

    def update_credits(songs, artist_id: str, name: str) -> None:
        for credit in (credit for song in songs for credit in song):
            credit.update(artist(artist_id, name))

    # The names are synthetic. Each alias is credited with half of an artist's songs; namesakes only share a name.
    for number, artist_id in enumerate(aliased_ids):
        songs = list(credits[artist_id].values())
        update_credits(songs[::2], artist_id, f"Café No. {number}")
        update_credits(songs[1::2], f"{artist_id}-alias", f"CAFE NO {number}")
    for number, pair in enumerate(namesake_pairs):
        for artist_id in pair:
            update_credits(credits[artist_id].values(), artist_id, f"Twin {number}")

    result = learning.match_artist_aliases(
        spark, write_tables(tmp_path, playlist_snapshots=snapshots)
    )
    act_by_artist = dict(result.select("artist_id", "act_id").collect())
    true_positives = sum(
        act_by_artist[artist_id] == act_by_artist[f"{artist_id}-alias"]
        for artist_id in aliased_ids
    )
    false_positives = sum(
        act_by_artist[left_id] == act_by_artist[right_id]
        for left_id, right_id in namesake_pairs
    )
    assert true_positives >= 0.8 * len(aliased_ids)
    assert false_positives <= 0.05 * len(namesake_pairs)


def test_matching_weights_evidence_by_rarity_and_uses_all_name_variants(
    spark, tmp_path
):
    def make_track(artist_id: str, name: str, *guests: dict) -> dict:
        return item(
            f"song {artist_id}",
            f"album {artist_id}",
            (artist(artist_id, name), *guests),
        )

    alias_pairs = [
        ("The Owls", "Owls"),
        ("Ann & Bo", "Ann and Bo"),
        ("Mo Quist", "Quist, M."),
        ("Bjørnstad", "Bjornsad"),
    ]
    frequent_guest = artist("hot", "Hot")
    playlists = [
        [
            make_track(f"nova{number}", name)
            for number, name in enumerate(["Nova", "Nova", "NOVA"])
        ],
        *(
            [make_track(name, name, frequent_guest)]
            for name in ["Echo", "ECHO", "Third", "Fourth"]
        ),
        *(
            [item(pair[0], pair[0], (artist(name, name),)) for name in pair]
            for pair in alias_pairs
        ),
    ]
    name_history = [("old", "First", 1), ("old", "Second", 2), ("new", "First", 3)]
    data_dir = write_tables(
        tmp_path,
        playlist_snapshots=[
            snapshot(f"p{number}", 0, items) for number, items in enumerate(playlists)
        ],
        staging_artists=[
            staging_row(ts, artist_id=key, artist_name=name, external_url="link")
            for key, name, ts in name_history
        ],
    )
    ids_by_act = defaultdict(set)
    for row in learning.match_artist_aliases(spark, data_dir).collect():
        ids_by_act[row.act_id].add(row.artist_id)
    assert {frozenset(ids) for ids in ids_by_act.values() if len(ids) > 1} == {
        *map(frozenset, [*alias_pairs, ("old", "new")])
    }


def test_matches_artists_sharing_recordings_when_recording_ids_are_withheld(
    spark, large_dir, tmp_path
):
    def get_id_pairs(groups: dict) -> set:
        return {
            pair
            for key in groups.keys() - {None}
            for pair in combinations(sorted(groups[key] - {None}), 2)
        }

    releases = read_rows(large_dir, "release_credits")
    ids_by_recording = defaultdict(set)
    ids_by_act = defaultdict(set)
    for release in releases:
        ids_by_recording[release.pop("recording_id")].add(release["artist_id"])
    for row in learning.match_artist_aliases(
        spark, write_tables(tmp_path, release_credits=releases)
    ).collect():
        ids_by_act[row.act_id].add(row.artist_id)

    expected_pairs = get_id_pairs(ids_by_recording)
    matched_pairs = get_id_pairs(ids_by_act)
    assert len(expected_pairs & matched_pairs) >= 0.9 * len(expected_pairs)
    assert len(expected_pairs & matched_pairs) >= 0.9 * len(matched_pairs)
