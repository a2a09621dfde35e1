"""Generate small input tables with frequent edge cases: nulls, ties, duplicates, hot keys and corrupt files.

All data is synthetic, and the corruption is intentional. Values are sampled from short lists
so that rows often collide on keys, timestamps and thresholds.
"""

import json
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from random import Random

from tracklake.schema import (
    DATE,
    ENTITIES,
    LONG,
    STAR_TABLES,
    TIMESTAMP_NTZ,
    Entity,
    TableSpec,
)

NAMES = [
    *(
        "Intro",
        "intro",
        " Intro ",
        "INTRO",
        "Intro\t",
        "",
        " ",
        "NA",
        "null",
        "0042",
        "#1",
        "a,b",
        '"',
        '""',
    ),
    *(
        'say "hi"',
        "back\\slash",
        "end\\",
        '\\"',
        "two\nlines",
        "cr\r\nlf",
        "lone\rreturn",
        "return\r",
        "\x00",
    ),
    *(
        "\u00e9",
        "e\u0301",
        "Ёлка",
        "\uffee",
        "😀",
        "😀" * 100,
        "\ufeffmark",
        "line\u2028break",
    ),
]
LONG_NAMES = ["x" * 101, "é" * 2000]
DURATIONS = [0, 1000, 3000, 3001, 5001, 7002, 180_000, 2**40]
POPULARITIES = [0, 1, 9, 10, 19, 20, 50, 100]
DATES = [
    date(1, 1, 1),
    date(1969, 12, 31),
    date(1999, 5, 4),
    date(2000, 1, 1),
    date(2024, 2, 29),
]

# US daylight saving transitions make the third timestamp nonexistent and the fourth ambiguous.
TIMES = [
    datetime(1970, 1, 1),
    datetime(2023, 9, 30, 23, 59, 59, 999_999),
    datetime(2024, 3, 10, 2, 30),
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 10, 1),
]

VALID_TEXT = {
    LONG: ["0", "57", "57.0", "-3", "007", "9007199254740993.0"],
    DATE: ["1999", "1999-05", "2024-02-29", "0000", "0001"],
    TIMESTAMP_NTZ: [
        "2024-03-10T02:30:00Z",
        "2023-11-05 01:30:00+00:00",
        "1970-01-01 00:00:00",
    ],
}
MALFORMED_TEXT = {
    LONG: ["57.5", "57.00", "1e3", " 5", "5\n", "x", "9223372036854775808", "٥", "NaN"],
    DATE: [
        "2023-02-29",
        "1999-5",
        "99",
        "1999-13",
        "0000-01",
        "1999-05-04T",
        " 1999",
        "1999\n",
        "unknown",
    ],
    TIMESTAMP_NTZ: [
        "2024-01-01",
        "2024-01-01T24:00:00Z",
        "2024-01-01 00:00:60",
        "2024-01-01T00:00:00+01:00",
        "now",
    ],
}

# Mutations applied to a document's JSON text. Some still produce a readable document.
TEXT_MUTATIONS: list[Callable[[str], str]] = [
    lambda text: "",
    lambda text: text[:-1],
    lambda text: text[: len(text) // 2],
    lambda text: text + " x",
    lambda text: text + text,
    lambda text: text + "," + text,
    lambda text: f"[{text}]",
    lambda text: f" \n{text}\r\n",
    lambda text: "﻿" + text,
    lambda text: text.replace('"', "'"),
    lambda text: "null",
    lambda text: '{"error": {"status": 429}}',
    lambda text: '{"items": null}',
    lambda text: '{"items": {}}',
    lambda text: '{"items": ""}',
    lambda text: '{"items": [3]}',
    lambda text: '{"items": [[]]}',
    lambda text: '{"items": [{}, {"track": {}}, {"track": {"album": {"artists": [null]}}}]}',
    lambda text: '{"items": [{"track": ""}]}',
    lambda text: '{"items": [{"track": {"id": 7}}]}',
    lambda text: '{"items": [{"track": {"name": {"en": "x"}}}]}',
    lambda text: '{"items": [{"track": {"popularity": "5"}}]}',
    lambda text: '{"items": [{"track": {"popularity": true}}]}',
    lambda text: '{"items": [{"track": {"duration_ms": 1.5}}]}',
    lambda text: '{"items": [{"track": {"album": {"release_date": 1999, "artists": [{}]}}}]}',
    lambda text: '{"items": [{"track": {"artists": {"id": "a"}}}]}',
    lambda text: '{"items": [{"track": {"\\u0069d": 7}}]}',
    lambda text: text.replace('"name"', '"n\\u0061me"'),
    lambda text: '{"Items": []}',
    lambda text: '{"items": [],}',
    lambda text: '{"items": [], "extra": NaN}',
    lambda text: '{"items": [], "next_page": false}',
    lambda text: '{"items": [], "a": 1, "a": [[{"b.c": 1e999, "": null}], true]}',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all ten input tables, keyed by table name."""
    generator = _RandomDataGenerator(seed)
    run_timestamps = generator.stamps(40)
    return {
        "playlist_snapshots": generator.snapshots(),
        "raw_files": generator.raw_files(),
        "csv_files": generator.csv_files(run_timestamps),
        **{
            entity.staging.name: generator.staging(entity, run_timestamps)
            for entity in ENTITIES
        },
        **{spec.name: generator.star_table(spec) for spec in STAR_TABLES},
    }


class _RandomDataGenerator(Random):
    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def or_null(self, value, null_rate: float = 0.12):
        return None if self.chance(null_rate) else value

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows

    def an_id(self, prefix: str, error_rate: float = 0.1) -> str | None:
        """Return a random ID, skewed so that one hot key accounts for about a third of the values."""
        if self.chance(error_rate):
            return self.choice([None, None, "", prefix * 23])
        return (
            f"{prefix}0"
            if self.chance(1 / 3)
            else self.choice([prefix, prefix.upper()]) + str(self.randrange(14))
        )

    def a_name(self, error_rate: float = 0.05) -> str | None:
        return self.or_null(
            self.choice(
                LONG_NAMES
                if self.chance(error_rate)
                else self.choice([NAMES, NAMES[:4]])
            )
        )

    def a_value(self, column: str):
        if column.endswith("_id"):
            return self.an_id(column[1])
        choices = {
            "duration_ms": DURATIONS,
            "popularity": POPULARITIES,
            "total_tracks": [-1, 0, 1, 12],
            "release_date": DATES,
            "song_added": TIMES,
        }
        return (
            self.or_null(self.choice(choices[column]))
            if column in choices
            else self.a_name()
        )

    def a_text(self, data_type, error_rate: float) -> str | None:
        return self.or_null(
            self.choice(
                (MALFORMED_TEXT if self.chance(error_rate) else VALID_TEXT)[data_type]
            )
        )

    def stamps(self, count: int) -> list[datetime]:
        gap_seconds = [1, 3600, 3600, 26 * 3600, 26 * 3600 + 1, 86_400, 3 * 86_400]
        timestamps = [datetime(2024, 2, 1, 23)]
        while len(timestamps) < count:
            timestamps.append(
                timestamps[-1] + timedelta(seconds=self.choice(gap_seconds))
            )
        return sorted(
            {*timestamps, datetime(2024, 2, 19), datetime(2024, 3, 10, 2, 30)}
        )

    def a_delay(self) -> timedelta:
        return timedelta(
            seconds=self.choice(
                [-5, 0, 0, 0, 0.5, 3600, 3600.000001, 86_400, 9 * 86_400]
            )
        )

    def staging(self, entity: Entity, run_timestamps: Sequence[datetime]) -> list[dict]:
        rows = []
        for run_ts in [*run_timestamps, *self.sample(run_timestamps, 4)]:
            records = [
                {name: self.a_value(name) for name in entity.fields.names}
                for _ in range(self.randrange(12))
            ]
            lineage = {
                "src_file": f"{entity.name}-{self.randrange(1000)}.csv",
                "src_ts": run_ts,
            }
            for _ in range(self.choice([1, 1, 1, 2])):
                loaded_at = run_ts + self.a_delay()
                rows += [
                    {**record, **lineage, "loaded_at": loaded_at} for record in records
                ]
        return self.with_copies(rows)

    def star_table(self, spec: TableSpec) -> list[dict]:
        rows = [
            {name: self.a_value(name) for name in spec.columns}
            for _ in range(40 * len(spec.key) ** 2)
        ]
        rows_by_key = {tuple(row[name] for name in spec.key): row for row in rows}
        return [row for key, row in rows_by_key.items() if None not in key]

    def credits(self, error_rate: float) -> list | None:
        def generate_credit() -> dict:
            artist_id = self.an_id(self.choice("rrrq"), error_rate)
            return {
                "id": artist_id,
                "name": self.a_name(error_rate),
                "href": self.a_name(0),
            }

        count = self.choice([0, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 2, 3])
        return self.or_null(
            [self.or_null(generate_credit(), error_rate) for _ in range(count)], 0.04
        )

    def an_item(self, error_rate: float) -> dict | None:
        album = {
            "id": self.an_id("l", error_rate),
            "name": self.a_name(error_rate),
            "release_date": self.a_text(DATE, 0.08),
            "total_tracks": self.a_value("total_tracks"),
            "external_urls": self.or_null({"web": self.a_name(0)}),
            "artists": self.credits(error_rate),
        }
        track = {
            "id": self.an_id("o", error_rate),
            "name": self.a_name(error_rate),
            "duration_ms": self.a_value("duration_ms"),
            "popularity": self.a_value("popularity"),
            "external_urls": self.or_null({"web": self.a_name(0)}),
            "album": self.or_null(album, 0.04),
            "artists": self.credits(error_rate),
        }
        return self.or_null(
            {
                "added_at": self.a_text(TIMESTAMP_NTZ, 0.08),
                "track": self.or_null(track, 0.04),
            },
            0.04,
        )

    def snapshots(self) -> list[dict]:
        rows, items = [], []
        for playlist_index in range(14):
            fetched_at = self.choice(
                [
                    datetime(2024, 3, 10, 1, 30),
                    datetime(2024, 4, 3, 22),
                    datetime(2024, 4, 4),
                ]
            )
            items = (
                items
                if self.chance(0.5)
                else [self.an_item(0.1) for _ in range(self.randrange(1, 9))]
            )
            for _ in range(40 if playlist_index == 0 else self.randrange(1, 9)):
                if self.chance(0.6):
                    items = self.sample([*items, self.an_item(0.1)], max(len(items), 1))
                response_items = self.choices([items, None, []], [8, 2, 1])[0]
                total = self.choice([len(items), len(items) + 1, None])
                rows.append(
                    {
                        "playlist_id": f"p{playlist_index}",
                        "fetched_at": fetched_at,
                        "total": total,
                        "items": response_items,
                    }
                )
                fetched_at += timedelta(
                    seconds=self.choice([0.25, 1800, 3600, 3600, 5 * 3600, 86_400])
                )
        return self.with_copies(rows)

    def a_document(self) -> str:
        items = [self.an_item(0.03) for _ in range(self.randrange(8))]
        document = {
            "playlist_id": "p",
            "total": len(items),
            "unknown": self.or_null({"id": 1}, 0.5),
            "items": items,
        }
        return json.dumps(
            document, ensure_ascii=self.chance(0.5), indent=self.choice([None, 1])
        )

    def raw_files(self) -> list[dict]:
        contents = [self.a_document() for _ in range(40)] + [
            mutate(self.a_document()) for mutate in TEXT_MUTATIONS
        ]
        self.shuffle(contents)
        files = {
            f"raw_data/to_processed/playlist_data_{index}.json": text
            for index, text in enumerate(contents)
        }
        for path in [
            "raw_data/to_processed/playlist_data.json",
            "raw_data/to_processed/playlist_data_1.json.json",
            "raw_data/to_processed/playlist_data/deep/😀.json",
            "raw_data/to_processed/playlist_data_1.JSON",
            "raw_data/to_processed/copy/raw_data/to_processed/playlist_data_1.json",
            "raw_data/to_processed_old/playlist_data_1.json",
            "raw_data/processed/playlist_data_1.json",
            "raw_data/processed/playlist_data_earlier.json",
            "Raw_data/to_processed/playlist_data_1.json",
        ]:
            files[path] = self.a_document()
        for suffix in [
            "2024-03-10_02-30-00",
            "2024-03-10_02:30:00_p",
            "2024-03-10_02:30-00",
            "2023-02-29_00-00-00_p",
        ]:
            name = f"playlist_data_{suffix}.json"
            files[f"raw_data/processed/half/{name}"] = '{"items": ['
            for index, folder in enumerate(["processed", "to_processed", "elsewhere"]):
                files[f"raw_data/{folder}/{name}"] = contents[index + len(suffix)]
        return [
            {"file_path": path, "arrived_at": self.choice(TIMES), "content": text}
            for path, text in files.items()
        ]

    def a_csv_record(self, entity: Entity, error_rate: float) -> str:
        def generate_field(column) -> str:
            if column.name.endswith("_id"):
                text = self.an_id(column.name[1], error_rate) or ""
            elif column.dataType in VALID_TEXT:
                text = self.a_text(column.dataType, error_rate) or ""
            else:
                text = self.a_name(error_rate) or ""
            needs_quotes = any(char in text for char in ',"\r\n')
            return (
                '"' + text.replace('"', '""') + '"'
                if needs_quotes or self.chance(0.1)
                else text
            )

        fields = [generate_field(column) for column in entity.fields]
        return ",".join(
            self.choice([fields[1:], [*fields, ""], []])
            if self.chance(error_rate)
            else fields
        )

    def a_csv_text(self, entity: Entity) -> str:
        error_rate = self.choice([0, 0, 0.2])
        line_sep = self.choice(["\n", "\r\n"])
        header = self.choice([",".join(entity.fields.names), "x", '"two\nlines",y', ""])
        records = [
            self.a_csv_record(entity, error_rate) for _ in range(self.randrange(9))
        ]
        suffix = (
            line_sep + 'o1,"cut\noff'
            if self.chance(error_rate)
            else self.choice([line_sep, ""])
        )
        return line_sep.join([header, *records]) + suffix

    def csv_files(self, run_timestamps: Sequence[datetime]) -> list[dict]:
        names = [f"{run_ts:%Y-%m-%d_%H-%M-%S}.csv" for run_ts in run_timestamps]
        names += [
            f"again/{names[0]}",
            f"{names[0]}.bak",
            f"{names[0]}\n",
            names[0].upper(),
            "2023-02-29_00-00-00.csv",
        ]
        rows = []
        for entity in ENTITIES:
            paths = [entity.csv_prefix + name for name in names if self.chance(0.9)]
            for path in [*paths, f"old/{paths[0]}"]:
                for arrived_at in self.sample(run_timestamps, self.choice([1, 1, 2])):
                    rows.append(
                        {
                            "file_path": path,
                            "arrived_at": arrived_at,
                            "content": self.a_csv_text(entity),
                        }
                    )
        return self.with_copies(rows)
