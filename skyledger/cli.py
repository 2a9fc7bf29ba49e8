"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.errors import CatalogIntegrityError
from skyledger.functions import clock
from skyledger.operators.listings import pending_files
from skyledger.operators.rows import union_all
from skyledger.plans import (
    catalog,
    documents,
    holding,
    hourly,
    installation,
    landing,
    lines,
    monthly,
    renumbering,
)
from skyledger.plans.audit import request_repair, find_stale_days
from skyledger.plans.bucketing import bucket_archive
from skyledger.queries import get_all_queries
from skyledger.schemas import KIND_FOLDERS
from skyledger.scratch import default_scratch_root, scratch_scope
from skyledger.session import build_session
from skyledger.sinks.database import CatalogDatabase
from skyledger.sinks.line_protocol import export_lines
from skyledger.sinks.warehouse import Warehouse
from skyledger.sources.installed import WarehouseTables
from skyledger.sources.tables import DOWNLOAD_TABLES, Tables
from skyledger.streaming import conditions, derived, dew_point, ingest, rain, silence

# Exit code when a job's input is not published yet; retry later (EX_TEMPFAIL).
EXIT_NOT_READY = 75
# Exit code when an audit finds a derived table out of sync with the store (EX_DATAERR).
EXIT_STALE = 65
_POLL_SECONDS = 10

_FEED_LIVE_TABLES = {
    "latest-readings": conditions.start_latest_readings,
    "hourly-statistics": conditions.start_hourly_statistics,
    "silence-alerts": silence.start_silence_alerts,
    "dew-points": dew_point.start_dew_points,
}

_OPTIONS = {
    "--warehouse": {"required": True, "help": "folder that the job writes to"},
    "--inputs": {"default": ".", "help": "folder of the input tables"},
    "--landing": {
        "help": "read downloads from this folder of JSON files instead of the input tables"
    },
    "--journal": {"help": "write and read points through the journal of this name"},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the time of the run, in UTC unless it says otherwise",
    },
    "--every": {
        "help": "keep running at this interval, such as '1 hour', instead of stopping when caught up"
    },
    "--published-stations": {
        "action": "store_true",
        "help": "look stations up in the published database",
    },
    "--kind": {"choices": list(KIND_FOLDERS), "default": "10m"},
    "--period": {"help": "load only the files of this month, yyyyMM"},
    "--control-escapes": {
        "action": "store_true",
        "help": r"read \t, \n and \r in names as control characters",
    },
    "--element": {"help": "load this element only"},
    "--strict": {
        "action": "store_true",
        "help": "fail before writing if anything is quarantined",
    },
    "--accept-integers": {
        "action": "store_true",
        "help": "also load values written without a fraction",
    },
    "--accept-late": {
        "action": "store_true",
        "help": "load every reading, not only the previous hour's",
    },
    "--ledger": {
        "action": "store_true",
        "help": "enter what each run read, rejected and wrote in ledger/runs",
    },
    "--batch-bytes": {
        "type": int,
        "help": "admit at most this many bytes of Parquet to one batch of a backlog",
    },
    "--split-files": {
        "action": "store_true",
        "help": "stream a copy in small files, where one input file is too much",
    },
    "--repair": {
        "action": "store_true",
        "help": "have the days that differ derived again",
    },
    "--daily": {
        "action": "store_true",
        "help": "write daily_lines instead, which then follows every change",
    },
    "--recheck": {"action": "store_true", "help": "look into finished fetches too"},
    "--no-follow": {
        "action": "store_true",
        "help": "leave the derived tables to a follow-changes run",
    },
}
_STREAM_OPTIONS = ("--every", "--batch-bytes", "--split-files")


@dataclass(frozen=True)
class RunContext:
    """Parsed arguments for one invocation, with access to its inputs and warehouse."""

    spark: SparkSession
    args: argparse.Namespace

    @property
    def warehouse(self) -> Warehouse:
        """The warehouse the job writes to."""
        return Warehouse(self.spark, self.args.warehouse, self.args.journal)

    @property
    def as_of(self) -> datetime:
        """The run timestamp, defaulting to the current time."""
        return self.args.as_of or datetime.now(UTC)

    def stations(self) -> DataFrame:
        """Read stations from the warehouse catalog or the published database.

        Raises CatalogIntegrityError if there are none, since a restatement would clear its month and load nothing.
        """
        if self.args.published_stations:
            stations = CatalogDatabase.from_settings(self.spark).read_table(
                "weather_stations"
            )
        else:
            stations = self.warehouse.catalog.read().stations
        if stations.isEmpty():
            raise CatalogIntegrityError(
                "the catalog has no stations; run build-catalog first"
            )
        return stations

    @property
    def tables(self) -> WarehouseTables:
        """The job's source tables."""
        return WarehouseTables(
            self.spark, self.args.inputs, self.warehouse, self.args.landing
        )

    def read(self, table: str) -> DataFrame:
        """Read a source table by name."""
        return self.tables.read(table)

    def stream(self, table: str) -> DataFrame:
        """Read an input table as a stream. A landing folder is packed up front, then at each trigger interval."""
        args = self.args
        if args.landing and table in DOWNLOAD_TABLES:
            return ingest.stream_landing(
                self.warehouse,
                f"{args.landing}/{table}",
                table,
                args.every,
                args.batch_bytes,
            )
        if args.split_files and table in DOWNLOAD_TABLES:
            inputs = Tables(self.spark, args.inputs)
            return ingest.stream_split(
                self.warehouse, inputs, table, args.every, args.batch_bytes
            )
        return self.tables.stream(table, args.batch_bytes)

    def backlog(self, table: str) -> DataFrame:
        """Read the current contents of a stream's source table as a batch DataFrame."""
        return (
            landing.read_packed_table(self.warehouse, table)
            if self.args.landing
            else self.read(table)
        )

    def wait_for(self, query: StreamingQuery) -> None:
        """Wait for a streaming query to terminate. Raise if another active query, such as upstream packing, fails."""
        other_queries = [
            other for other in self.spark.streams.active if other.id != query.id
        ]
        while not query.awaitTermination(_POLL_SECONDS):
            for error in filter(None, (other.exception() for other in other_queries)):
                raise error


Job = Callable[[RunContext], int | None]
_COMMANDS: dict[str, tuple[Job, Sequence[str], dict[str, dict]]] = {}


def _command(name: str, *options: str, **positionals: dict) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _COMMANDS[name] = job, options, positionals
        return job

    return register


def _mutating_command(
    name: str, *options: str, **positionals: dict
) -> Callable[[Job], Job]:
    """Register a command that modifies the store, then refreshes derived tables unless `--no-follow` is set."""

    def register(job: Job) -> Job:
        @wraps(job)
        def run_and_refresh(run: RunContext) -> int | None:
            exit_code = job(run)
            if not run.args.no_follow:
                derived.follow_changes(run.warehouse)
            return exit_code

        return _command(name, *options, "--no-follow", **positionals)(run_and_refresh)

    return register


@_mutating_command("cold-start")
def _cold_start(run: RunContext) -> None:
    """Build the catalog, load all quality-controlled months and catch up with the feed."""
    installation.cold_start(
        run.warehouse, *map(run.read, ("metadata_files", "archive_files", "feed_files"))
    )


@_mutating_command("take-over")
def _import_existing_store(run: RunContext) -> None:
    """Initialize the warehouse from the stored points and catalog in the input tables."""
    installation.migrate_installation(
        run.warehouse,
        run.read("stored_points"),
        Tables(run.spark, run.args.inputs).catalog(),
    )


@_command(
    "ingest", *_STREAM_OPTIONS, "--accept-late", "--ledger", "--journal", "--no-follow"
)
def _ingest(run: RunContext) -> None:
    """Stream the hourly feed into the store, refreshing the catalog monthly if its snapshot is published."""
    query = ingest.start_hourly_ingest(
        run.warehouse,
        run.stream("feed_files"),
        run.stations,
        read_metadata=partial(run.read, "metadata_files"),
        read_listings=partial(run.read, "folder_listings"),
        read_backlog=partial(run.backlog, "feed_files"),
        accept_late=run.args.accept_late,
        keep_ledger=run.args.ledger,
        follow=not run.args.no_follow,
        every=run.args.every,
    )
    run.wait_for(query)


@_mutating_command("ingest-hour", "--as-of", "--journal", "--published-stations")
def _ingest_hour(run: RunContext) -> int | None:
    """Load or reload one fetch (the latest by default), refreshing the catalog first if due."""
    feed = run.read("feed_files")
    listings = run.read("folder_listings")
    if not (
        as_of := (
            clock.as_utc(run.args.as_of)
            if run.args.as_of
            else hourly.latest_fetch(feed)
        )
    ):
        return EXIT_NOT_READY
    fetched_files = feed.filter(feed.fetched_at == as_of)
    read_metadata = partial(run.read, "metadata_files")
    if not run.args.published_stations:
        hourly.refresh_when_due(run.warehouse, fetched_files, read_metadata, listings)
    elif not fetched_files.filter(clock.refresh_due("fetched_at")).isEmpty():
        database = CatalogDatabase.from_settings(run.spark)
        as_of_listings = listings.filter(listings.fetched_at <= as_of)
        catalog.refresh_database(
            run.warehouse, database, read_metadata(), as_of_listings, as_of
        )
    hourly.run_hourly_load(run.warehouse, feed, listings, run.stations(), as_of)
    return None


@_command("ingest-archive", *_STREAM_OPTIONS, "--published-stations", "--no-follow")
def _ingest_archive(run: RunContext) -> None:
    """Stream quality-controlled monthly files into the store as they arrive."""
    archive = run.stream("archive_files")
    follow = not run.args.no_follow
    run.wait_for(
        ingest.start_archive_ingest(
            run.warehouse, archive, run.stations, follow=follow, every=run.args.every
        )
    )


@_mutating_command(
    "restate", "--as-of", "--strict", "--journal", "--published-stations"
)
def _restate(run: RunContext) -> int | None:
    """Replace last month's provisional points with quality-controlled ones, and add its daily rainfall."""
    archive = run.read("archive_files")
    listings = run.read("folder_listings")
    result = monthly.restate_month(
        run.warehouse,
        archive,
        listings,
        run.stations(),
        run.as_of,
        strict=run.args.strict,
    )
    return EXIT_NOT_READY if result.unready else None


@_mutating_command("fold-journal", folded={"metavar": "JOURNAL"})
def _compact_journal(run: RunContext) -> None:
    """Compact a journal's committed entries into the store. Concurrent reads are safe."""
    run.warehouse.journaled(run.args.folded).points.fold()


@_mutating_command(
    "backfill",
    "--kind",
    "--period",
    "--element",
    "--accept-integers",
    "--strict",
    "--published-stations",
)
def _backfill(run: RunContext) -> None:
    """Upsert quality-controlled readings from monthly files of one kind, optionally for a single month."""
    monthly.backfill(
        run.warehouse,
        run.read("archive_files"),
        run.stations(),
        run.args.kind,
        run.args.element,
        period=run.args.period,
        accept_integers=run.args.accept_integers,
        strict=run.args.strict,
    )


@_mutating_command("backfill-from-snapshots", "--strict")
def _backfill_from_snapshots(run: RunContext) -> None:
    """Upsert past months without a catalog, resolving stations from each month's snapshot."""
    archive = run.read("archive_files")
    metadata = run.read("metadata_files")
    monthly.backfill_from_snapshots(
        run.warehouse, archive, metadata, strict=run.args.strict
    )


@_mutating_command(
    "load-month",
    "--strict",
    period={"help": "yyyyMM"},
    document={"help": "its JSON station document"},
)
def _load_month(run: RunContext) -> None:
    """Upsert one month without a catalog, resolving stations from its saved station document."""
    args = run.args
    archive = run.read("archive_files")
    monthly.load_month_from_document(
        run.warehouse, archive, args.period, args.document, strict=args.strict
    )


@_command("hold-unknown")
def _quarantine_unknown_stations(run: RunContext) -> None:
    """Quarantine monthly files for stations missing from the catalog until release-held can load them."""
    holding.hold_unknown_files(run.warehouse, run.read("archive_files"), run.stations())


@_mutating_command("release-held")
def _release_quarantined(run: RunContext) -> None:
    """Load quarantined files whose station is now in the catalog, and list the rest in held_stations."""
    holding.release_held_files(run.warehouse)


@_mutating_command("renumber-fields")
def _renumber_fields(run: RunContext) -> None:
    """Migrate the store and the catalog to the gh_ids of the latest snapshot."""
    renumbering.renumber_fields(run.warehouse, run.read("metadata_files"))


@_command(
    "pack-landing",
    "--recheck",
    folder={"help": "one subfolder per fetch"},
    table={"choices": DOWNLOAD_TABLES},
)
def _pack_landing(run: RunContext) -> None:
    """Pack new files from a landing folder into the warehouse table downloads/TABLE.parquet."""
    landing.pack_landing(
        run.warehouse, run.args.folder, run.args.table, recheck=run.args.recheck
    )


@_command("bucket-archive")
def _bucket_archive(run: RunContext) -> None:
    """Write a bucketed copy of the archive_files input table so later loads avoid shuffling file contents."""
    bucket_archive(
        run.warehouse, Tables(run.spark, run.args.inputs).read("archive_files")
    )


@_mutating_command("delete-month", year={"type": int}, month={"type": int})
def _delete_month(run: RunContext) -> None:
    """Delete all points in one calendar month."""
    run.warehouse.points.delete_month(run.args.year, run.args.month)


@_command("roll-up")
def _roll_up(run: RunContext) -> None:
    """Build the hourly and daily rollups, which are then refreshed as the store changes."""
    derived.derive_tables(run.warehouse, "hourly_rollup", "daily_rollup")


@_command("follow-changes", "--every")
def _refresh_derived_tables(run: RunContext) -> None:
    """Refresh the warehouse's existing rollups, rain events and daily lines from the change feed."""
    table_names = derived.kept_tables(run.warehouse)
    for query in [
        derived.start_following(run.warehouse, name, run.args.every)
        for name in table_names
    ]:
        run.wait_for(query)


@_command("audit-derived", "--repair", "--no-follow")
def _audit_derived(run: RunContext) -> int | None:
    """Write results/stale_days: the days for which a derived table is out of sync with the store."""
    stale_days = run.warehouse.save(
        "results/stale_days", find_stale_days(run.warehouse)
    )
    if not run.args.repair:
        return None if stale_days.isEmpty() else EXIT_STALE
    if request_repair(run.warehouse, stale_days) and not run.args.no_follow:
        derived.follow_changes(run.warehouse)
    return None


@_command("list-changes")
def _list_changes(run: RunContext) -> None:
    """Write results/changes: each recorded change to the store, and whether the write completed."""
    run.warehouse.save("results/changes", run.warehouse.changes.history())


@_command(
    "keep-live",
    *_STREAM_OPTIONS,
    table={"choices": [*_FEED_LIVE_TABLES, "rain-events"]},
)
def _stream_live_table(run: RunContext) -> None:
    """Run the streaming query that maintains a live table."""
    if start_query := _FEED_LIVE_TABLES.get(run.args.table):
        run.wait_for(
            start_query(run.warehouse, run.stream("feed_files"), run.args.every)
        )
    elif run.tables.keeps("points"):
        run.wait_for(
            derived.start_following(run.warehouse, "rain_events", run.args.every)
        )
    else:
        run.wait_for(
            rain.start_rain_events(
                run.warehouse, run.stream("stored_points"), run.args.every
            )
        )


@_command("export-lines", "--daily")
def _export_lines(run: RunContext) -> None:
    """Export the store as line protocol to the warehouse's lines folder."""
    if run.args.daily:
        derived.derive_tables(run.warehouse, "daily_lines")
    else:
        export_lines(run.warehouse.points.read(), run.warehouse.path("lines"))


@_mutating_command(
    "import-lines",
    "--strict",
    "--control-escapes",
    path={"help": "file or folder of line protocol"},
)
def _import_lines(run: RunContext) -> None:
    """Upsert points from line protocol, writing unsupported records to rejected_lines."""
    args = run.args
    lines.import_lines(
        run.warehouse,
        args.path,
        control_escapes=args.control_escapes,
        strict=args.strict,
    )


@_command("build-catalog")
def _build_catalog(run: RunContext) -> None:
    """Rebuild the catalog from all snapshots."""
    catalog.build_catalog(run.warehouse, run.read("metadata_files"))


@_command("refresh-catalog", "--as-of")
def _refresh_catalog(run: RunContext) -> int | None:
    """Add last month's new measurements, stations and links to the catalog."""
    result = catalog.refresh_catalog(
        run.warehouse,
        run.read("metadata_files"),
        run.as_of,
        run.read("folder_listings"),
    )
    return None if result else EXIT_NOT_READY


@_command("replay-catalog")
def _replay_catalog(run: RunContext) -> None:
    """Recover the catalog by replaying the monthly refreshes."""
    catalog.replay_refreshes(run.warehouse, run.read("metadata_files"))


@_command("export-documents")
def _export_documents(run: RunContext) -> None:
    """Export the monthly and merged station documents and dictionaries as JSON."""
    documents.export_monthly_documents(run.warehouse, run.read("metadata_files"))
    documents.export_merged_documents(run.warehouse, run.read("metadata_files"))


@_command(
    "import-catalog",
    stations={"help": "JSON station documents"},
    dictionaries={"help": "JSON dictionaries"},
)
def _import_catalog(run: RunContext) -> None:
    """Rebuild the catalog from JSON station documents and dictionaries."""
    catalog.import_catalog(run.warehouse, run.args.stations, run.args.dictionaries)


@_command("publish-catalog")
def _publish_catalog(run: RunContext) -> None:
    """Publish the catalog to the database named by spark.skyledger.database.url."""
    CatalogDatabase.from_settings(run.spark).publish(run.warehouse.catalog.read())


@_command("refresh-database", "--as-of")
def _refresh_database(run: RunContext) -> int | None:
    """Insert last month's new measurements, stations and links into the published catalog."""
    database = CatalogDatabase.from_settings(run.spark)
    metadata = run.read("metadata_files")
    result = catalog.refresh_database(
        run.warehouse, database, metadata, run.read("folder_listings"), run.as_of
    )
    return None if result else EXIT_NOT_READY


@_command("status")
def _status(run: RunContext) -> None:
    """Write results/status: the stations, series, points and latest timestamp for each field."""
    run.warehouse.save("results/status", installation.status(run.warehouse))


@_command("list-pending")
def _list_pending_downloads(run: RunContext) -> None:
    """Write the pending_downloads table: listed files that have not been fetched yet."""
    downloads = union_all(*map(run.read, DOWNLOAD_TABLES))
    run.warehouse.save(
        "pending_downloads", pending_files(run.read("folder_listings"), downloads)
    )


@_command(
    "query",
    "--journal",
    query={
        "choices": sorted(get_all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
)
def _query(run: RunContext) -> None:
    """Run a named query against the store, catalog and input tables, and save it to results/NAME."""
    result = get_all_queries()[run.args.query](run.spark, run.tables)
    run.warehouse.save(f"results/{run.args.query}", result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Load and report on weather-station data."
    )
    parser.set_defaults(journal=None, published_stations=False)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (job, options, positionals) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for positional, settings in positionals.items():
            subparser.add_argument(positional, **settings)
        for option in ("--warehouse", "--inputs", "--landing", *options):
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    run = RunContext(spark or build_session(), args)
    with default_scratch_root(run.spark, run.warehouse.path("scratch")), scratch_scope(
        run.spark
    ):
        return args.job(run) or 0
