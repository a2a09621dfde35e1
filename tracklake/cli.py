"""Run the jobs and queries of a playlist warehouse."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tracklake.logs import logger
from tracklake.models.aliases import ARTIST_ACTS
from tracklake.plans import (
    catalog,
    expiry,
    flows,
    landing,
    load,
    replay,
    star,
    transform,
    upkeep,
)
from tracklake.queries import discover_queries, learning
from tracklake.schema import (
    ALBUM,
    ARTIST,
    ENTITIES,
    PLAYLIST_SNAPSHOTS,
    SONG,
    STANDARD_FORMAT,
    SnapshotFormat,
)
from tracklake.session import build_session
from tracklake.sources.file_store import FileStore, FolderStore
from tracklake.sources.warehouse import Warehouse
from tracklake.streaming import activity, ingest, merges
from tracklake.streaming.runner import Pace, await_all

_ENTITIES = {entity.name: entity for entity in ENTITIES}

# Streaming jobs that depend only on the warehouse, keyed by target table.
_TABLE_STREAMS = {
    "staging_changes": merges.start_change_feed,
    "dim_albums": partial(merges.start_dimension_merge, entity=ALBUM),
    "dim_artists": partial(merges.start_dimension_merge, entity=ARTIST),
    "dim_songs": partial(merges.start_dimension_merge, entity=SONG),
    "fact_songs": merges.start_fact_merge,
    "artist_report": merges.start_artist_report,
    "new_songs": merges.start_new_songs,
    "daily_artist_popularity": activity.start_daily_artist_popularity,
    "current_top_songs": activity.start_top_songs,
    "song_sessions": activity.start_song_sessions,
    "popularity_jumps": activity.start_popularity_jumps,
    "album_arrivals": activity.start_album_arrivals,
}


@dataclass(frozen=True)
class _Commands:
    """CLI command handlers. Each public method is a subcommand, and its docstring is the help text."""

    options: Namespace
    warehouse: Warehouse
    raw: FileStore
    csv: FileStore

    def setup(self) -> None:
        """Create or replace the staging and star schema tables, and register them with Spark SQL."""
        restore_path = self.options.restore_from
        catalog.initialize_warehouse(
            self.warehouse,
            Warehouse(self.warehouse.spark, restore_path) if restore_path else None,
        )

    def register(self) -> None:
        """Register staging.*, analytics.* and reports.* with Spark SQL; later writes keep them up to date."""
        catalog.register_tables(self.warehouse)

    def land(self) -> None:
        """Write playlist API responses as pending JSON documents."""
        landing.land_snapshots(self._snapshots(), self.raw, self.warehouse)

    def transform(self) -> None:
        """Transform pending documents into CSV files, then archive the documents."""
        if self.options.as_one_run:
            transform.transform_pending(
                self.raw,
                self.options.csv,
                self.warehouse,
                self.options.strict,
                self._format(),
            )
        else:
            transform.transform_pending_per_snapshot(
                self.raw, self.csv, self.warehouse, self.options.strict, self._format()
            )

    def archive(self) -> None:
        """Move everything in the pending folder to the archive, transformed or not."""
        landing.archive_pending_folder(self.raw)

    def requeue(self) -> None:
        """Move the quarantined documents back to the pending folder."""
        landing.requeue_quarantined(self.raw)

    def load(self) -> None:
        """Load new CSV files into staging."""
        load.load_new_files(
            self.csv, self.warehouse, [_ENTITIES[name] for name in self.options.only]
        )

    def recover(self) -> None:
        """Load the valid records from rejected files into staging."""
        for name in self.options.only:
            load.recover_rejected(self.csv, self.warehouse, _ENTITIES[name])

    def refresh(self) -> None:
        """Merge new staging rows into the album, artist and song dimensions and the fact table."""
        star.refresh_star(self.warehouse)

    def run(self) -> None:
        """Run the hourly pipeline: transform, load and refresh."""
        flows.run_pipeline(
            self.raw, self.csv, self.warehouse, self.options.strict, self._format()
        )

    def rebuild(self) -> None:
        """Rebuild the star schema as of an earlier point in time."""
        star.rebuild_star(
            self.warehouse,
            Warehouse(self.warehouse.spark, self.options.into),
            self.options.as_of,
        )

    def replay(self) -> None:
        """Rebuild staging in a separate location from all archived and pending documents."""
        replay.replay_archive(
            self.raw, Warehouse(self.warehouse.spark, self.options.into), self._format()
        )

    def expire(self) -> None:
        """Move old staging rows to history tables once no merge depends on them."""
        expiry.expire_staging(self.warehouse, self.options.before)

    def acts(self) -> None:
        """Resolve artist IDs to acts and save the mapping for the act-level reports."""
        artist_acts_df = learning.match_artist_aliases(
            self.warehouse.spark, self.options.warehouse
        )
        self.warehouse.table(ARTIST_ACTS).replace(artist_acts_df)

    def backfill(self) -> None:
        """Backfill artists that are referenced by facts but missing from the dimension."""
        upkeep.backfill_artists(self.warehouse, self._snapshots())

    def stream(self) -> None:
        """Run streaming jobs until all available data is processed, or indefinitely with --every."""
        await_all(*map(self._start, self.options.jobs))

    def query(self) -> None:
        """Run a named query without modifying the warehouse."""
        self._deliver(
            discover_queries()[self.options.name](
                self.warehouse.spark, self.options.warehouse
            )
        )

    def sql(self) -> None:
        """Refresh the star schema, then run a SQL statement against staging.*, analytics.* and reports.*."""
        catalog.register_tables(self.warehouse)
        self._deliver(flows.refresh_and_query(self.warehouse, self.options.statement))

    def _format(self) -> SnapshotFormat:
        return SnapshotFormat(self.options.prefix, self.options.link_key)

    def _deliver(self, result_df: DataFrame) -> None:
        if self.options.output:
            result_df.write.parquet(self.options.output)
        else:
            result_df.show(self.options.rows, truncate=60)

    def _snapshots(self) -> DataFrame:
        if not self.options.snapshots:
            return self.warehouse.read(PLAYLIST_SNAPSHOTS)
        return self.warehouse.spark.read.schema(PLAYLIST_SNAPSHOTS.schema).parquet(
            self.options.snapshots
        )

    def _start(self, job: str) -> StreamingQuery:
        stream_factories = {
            "transform": partial(
                ingest.start_transform, self.raw, self.csv, form=self._format()
            ),
            "load": partial(ingest.start_load, self.csv),
            **_TABLE_STREAMS,
        }
        return stream_factories[job](
            self.warehouse, pace=Pace(self.options.every, self.options.max_files)
        )


_FORMAT_OPTIONS = ["--prefix", "--link-key"]
_COMMANDS = {
    _Commands.setup: ["--restore-from"],
    _Commands.register: [],
    _Commands.land: ["--snapshots", "--raw"],
    _Commands.transform: [
        "--raw",
        "--csv",
        "--as-one-run",
        "--strict",
        *_FORMAT_OPTIONS,
    ],
    _Commands.archive: ["--raw"],
    _Commands.requeue: ["--raw"],
    _Commands.load: ["--csv", "--only"],
    _Commands.recover: ["--csv", "--only"],
    _Commands.refresh: [],
    _Commands.run: ["--raw", "--csv", "--strict", *_FORMAT_OPTIONS],
    _Commands.rebuild: ["--as-of", "--into"],
    _Commands.replay: ["--raw", "--into", *_FORMAT_OPTIONS],
    _Commands.expire: ["--before"],
    _Commands.acts: [],
    _Commands.backfill: ["--snapshots"],
    _Commands.stream: [
        "jobs",
        "--every",
        "--max-files",
        "--raw",
        "--csv",
        *_FORMAT_OPTIONS,
    ],
    _Commands.query: ["name", "--output", "--rows"],
    _Commands.sql: ["statement", "--output", "--rows"],
}

_ARGUMENTS = {
    "warehouse": {"help": "the folder of the tables"},
    "jobs": {"nargs": "+", "choices": ["transform", "load", *_TABLE_STREAMS]},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "see 'tracklake queries'",
    },
    "statement": {"help": "a query in Spark SQL"},
    "--prefix": {
        "default": STANDARD_FORMAT.prefix,
        "help": "how the names of snapshot documents begin",
    },
    "--link-key": {
        "default": STANDARD_FORMAT.link_key,
        "help": "the key of the link under external_urls",
    },
    "--before": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "rows loaded before this (UTC) are old",
    },
    "--master": {"help": "the Spark master, unless spark-submit names it"},
    "--raw": {
        "metavar": "FOLDER",
        "help": "real JSON files, in place of the table raw_files",
    },
    "--csv": {
        "metavar": "FOLDER",
        "help": "real CSV files, in place of the table csv_files",
    },
    "--snapshots": {
        "metavar": "PARQUET",
        "help": "playlist answers, in place of the table playlist_snapshots",
    },
    "--restore-from": {"metavar": "FOLDER", "help": "tables to take the rows from"},
    "--as-one-run": {
        "action": "store_true",
        "help": "write one set of files for all documents",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on any unreadable document or broken item",
    },
    "--only": {
        "nargs": "+",
        "choices": list(_ENTITIES),
        "default": list(_ENTITIES),
        "help": "the kinds of files",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "the moment, in UTC",
    },
    "--into": {
        "metavar": "FOLDER",
        "required": True,
        "help": "where the rebuilt tables go",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "the time between batches, such as '1 hour'",
    },
    "--max-files": {"type": int, "help": "the most input files in one batch"},
    "--output": {"metavar": "FOLDER", "help": "write the whole result here as Parquet"},
    "--rows": {"type": int, "default": 20, "help": "how many rows to show otherwise"},
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.as_one_run and not options.csv:
        parser.error("--as-one-run writes real files and needs --csv")
    if options.command == "queries":
        for name, query in sorted(discover_queries().items()):
            print(f"{name}: {query.__doc__}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = build_session(options.master)
    warehouse = Warehouse(spark, options.warehouse)
    raw_store = (
        FolderStore(spark, options.raw) if options.raw else warehouse.raw_store()
    )
    csv_store = (
        FolderStore(spark, options.csv) if options.csv else warehouse.csv_store()
    )
    options.method(_Commands(options, warehouse, raw_store, csv_store))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tracklake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for method, command_args in _COMMANDS.items():
        subparser = subparsers.add_parser(
            method.__name__, help=method.__doc__, description=method.__doc__
        )
        subparser.set_defaults(method=method)
        for name in ["warehouse", *command_args, "--master"]:
            subparser.add_argument(name, **_ARGUMENTS[name])
    subparsers.add_parser("queries", help="List the named queries.")
    parser.set_defaults(raw=None, csv=None, as_one_run=False)
    return parser
