"""Tests for the value parsing, timestamp, path and CSV column expressions. Malformed inputs are synthetic."""

from datetime import UTC, date, datetime
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support.odd_tables import MALFORMED_TEXT, NAMES, TIMES
from tests.support.plain_csv import read_records
from tests.support.rows import assert_rows, create_df
from tracklake.functions import clock, paths
from tracklake.functions.columns import fingerprint
from tracklake.functions.csv_text import to_csv_document, split_fields, split_records
from tracklake.functions.values import is_malformed, parse_value
from tracklake.schema import ARTIST, DATE, LONG, STRING, TIMESTAMP_NTZ, build_struct
from tracklake.sources.csv_folder import write_csv

TEXT_SCHEMA = build_struct(text=STRING)

VALUES = {
    LONG: {
        "57.0": 57,
        "-3": -3,
        "007": 7,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808.0": -(2**63),
    },
    DATE: {
        "1999": date(1999, 1, 1),
        "1999-05": date(1999, 5, 1),
        "2024-02-29": date(2024, 2, 29),
        "0000": None,
    },
    TIMESTAMP_NTZ: dict.fromkeys(
        ["2024-03-10T02:30:00Z", "2024-03-10 02:30:00+00:00"],
        datetime(2024, 3, 10, 2, 30),
    ),
}


@pytest.mark.parametrize("kind", VALUES, ids=str)
def test_values_are_parsed_strictly(spark, kind):
    expected = [
        (None, None, False),
        *((text, value, False) for text, value in VALUES[kind].items()),
        *((text, None, True) for text in ["", *MALFORMED_TEXT[kind]]),
    ]
    df = create_df(spark, TEXT_SCHEMA, [row[:1] for row in expected])
    text_col = F.col("text")
    assert_rows(
        df.select(text_col, parse_value(text_col, kind), is_malformed(text_col, kind)),
        expected,
    )


def test_datetime_functions_ignore_session_time_zone(spark):
    time_col = F.col("time")
    result = create_df(spark, build_struct(time=TIMESTAMP_NTZ), zip(TIMES)).select(
        clock.from_epoch_hours(clock.to_epoch_hours(time_col)),
        clock.truncate_to_month(time_col),
        paths.format_timestamp(time_col),
    )
    expected = [
        (
            datetime(*ts.timetuple()[:4]),
            datetime(ts.year, ts.month, 1),
            f"{ts:%F_%H-%M-%S}",
        )
        for ts in TIMES
    ]
    assert_rows(result, expected)

    utc_cols = (
        clock.to_utc_timestamp_ntz(F.lit(ts.replace(tzinfo=UTC))) for ts in TIMES
    )
    assert_rows(spark.range(1).select(*utc_cols), [TIMES])


def test_extract_csv_entity_requires_prefix_and_valid_timestamp(spark):
    part_file = "part-00003-0a1b2c3d-0000-4000-8000-0123456789ab-c000.csv"
    valid_names = [
        "2024-02-29_23-59-59.csv",
        "late/2024-02-29_23-59-59.csv",
        f"2024-02-29_23-59-59.csv/{part_file}",
    ]
    invalid_names = [
        "2023-02-29_00-00-00.csv",
        "2024-02-29_24-00-00.csv",
        "2024-02-29_23-59-59.csv/notes.csv",
        "x.csv",
    ]
    expected = [
        (ARTIST.csv_prefix + name, "artist" if name in valid_names else None)
        for name in valid_names + invalid_names
    ]
    files = create_df(spark, TEXT_SCHEMA, [row[:1] for row in expected])
    assert_rows(files.select("text", paths.extract_csv_entity(F.col("text"))), expected)


def test_csv_splitting_matches_reference_parser(spark):
    fields = ["", "a", '""', '"a""\n,"', "\\"]
    separators = [",", "\n", "\r\n"]
    contents = [
        "".join(parts)
        for parts in product(
            ["h\n", "\n"], fields, separators, fields, separators, [*fields, '"a\n']
        )
    ]
    records = F.transform(
        split_records(F.col("text")), lambda record: split_fields(record)
    )
    for content, actual in (
        create_df(spark, TEXT_SCHEMA, zip(contents)).select("text", records).collect()
    ):
        assert actual == [
            record and [field or None for field in record]
            for record in read_records(content)[1:]
        ], content


def test_very_long_field_is_split_without_recursion(spark):
    content = 'h\na,"' + 'x""' * 200_000 + '"\n'
    lengths = F.transform(
        split_fields(split_records(F.col("text"))[0]), lambda field: F.length(field)
    )
    assert create_df(spark, TEXT_SCHEMA, [(content,)]).select(lengths).first()[0] == [
        1,
        400_000,
    ]


@pytest.mark.parametrize("as_folder", [True, False], ids=["part files", "one value"])
def test_written_csv_round_trips_through_reference_parser(spark, tmp_path, as_folder):
    artists = create_df(
        spark, ARTIST.fields, [(name, name, name) for name in [None, *NAMES]]
    )
    if as_folder:
        write_csv(artists, ARTIST, str(tmp_path), "2024-01-01_00-00-00")
        contents = [
            path.read_bytes().decode() for path in Path(tmp_path).rglob("part-*.csv")
        ]
    else:
        contents = artists.agg(
            to_csv_document(F.collect_list(F.struct(*artists.columns)), ARTIST.fields)
        ).first()

    parsed_files = [read_records(content) for content in contents]
    assert all(records[0] == ARTIST.fields.names for records in parsed_files)
    assert sorted(
        fields for records in parsed_files for fields in records[1:]
    ) == sorted([name] * 3 for name in ["", *NAMES])
    assert any('"lone\rreturn"' in content for content in contents)


def test_fingerprint_distinguishes_null_positions(spark):
    df = create_df(
        spark,
        build_struct(a=STRING, b=STRING),
        [("x", None), (None, "x"), ("", "x"), ("x", "")],
    )
    assert df.select(fingerprint(["a", "b"], seed=1)).distinct().count() == 4
