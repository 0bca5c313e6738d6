"""The command line: one subcommand per job, for a person or a scheduler to call.

A table is a folder, `catalog:<namespace>.<table>`, `jdbc:<url>#<table>` or `cassandra:<catalog>.<keyspace>.<table>`.
A topic is a folder or `kafka://<servers>/<topic>`. Credentials are read from the environment.
"""

from __future__ import annotations

import argparse
import os
import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.expenses import CURATED, EXPORT, RAW, SOURCE_FIELDS
from ledgerflow.plans import (
    backfill,
    cleanup,
    curated,
    delivery,
    fetching,
    mart,
    migration,
    monthly,
    publishing,
    raw,
    recovery,
    refresh,
    replication,
)
from ledgerflow.plans.runs import Run
from ledgerflow.queries import all_queries
from ledgerflow.session import build_session
from ledgerflow.sinks import (
    AppendSink,
    JdbcTable,
    Table,
    open_keyed_table,
    open_table,
    open_topic,
)
from ledgerflow.sinks.destinations import (
    MAX_ROW_BYTES,
    DatabaseDestination,
    FolderDestination,
)
from ledgerflow.sinks.exports import CsvExport
from ledgerflow.sources.api import (
    RETRY_WAIT_SECONDS,
    ApiClient,
    count_pages,
    fetch_responses,
)
from ledgerflow.sources.downloads import BulkSource, mirror_latest, requested
from ledgerflow.sources.http import USER_AGENT
from ledgerflow.sources.pages import traverse_scans
from ledgerflow.sources.snapshots import Snapshots
from ledgerflow.streaming import archive, consumers, documents, monitors, spending

API_TOKEN_VARIABLE = "LEDGERFLOW_API_TOKEN"
JDBC_VARIABLES = {
    "user": "LEDGERFLOW_JDBC_USER",
    "password": "LEDGERFLOW_JDBC_PASSWORD",
}
DATABASE_VARIABLE = "LEDGERFLOW_DATABASE"
EXIT_INPUT_REJECTED = 3

CONSUMERS = {
    "json": (RAW, consumers.json_records),
    "any": (RAW, consumers.json_or_pair_records),
    "typed": (consumers.CURATED_BY_MESSAGE, consumers.typed_claims),
}
ARCHIVES = {
    "archive": archive.archive_messages,
    "dead-letters": archive.keep_dead_letters,
}
STREAM_JOBS = {
    "windows": monitors.IngestWindows,
    "runs": monitors.PublishRuns,
    "frequent-suppliers": monitors.FrequentSuppliers,
    "documents": documents.FirstDocuments,
    "corrections": documents.Corrections,
    "totals": spending.SpendTotals,
    "limit-alerts": spending.LimitAlerts,
}

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. The exit status is 3 if it finished but refused whole files or scans."""
    arguments = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"ledgerflow {arguments.command}"
    )
    return arguments.job(spark, arguments) or 0


def monthly_run(spark: SparkSession, arguments: Arguments) -> int:
    """Feed the typed table, the topic and the raw table from one set of snapshots."""
    destinations = monthly.Destinations(
        _open_curated_table(spark, arguments.curated),
        open_topic(spark, arguments.topic),
        open_keyed_table(spark, arguments.raw, RAW),
    )
    ledger = monthly.run_month(
        _create_run(spark, arguments), partial(_land, spark, arguments), destinations
    )
    return _report_rejected_inputs(
        ledger.filter(ledger.curated_status != curated.LOADED)
    )


def load_curated(spark: SparkSession, arguments: Arguments) -> int:
    """Append snapshots to the typed table, each file all or nothing."""
    run = _create_run(spark, arguments)
    table = _open_curated_table(spark, arguments.table)
    run.step(
        "load",
        lambda: curated.load_snapshots(
            _get_snapshots(run, arguments), table, run.table("loads"), run.label
        ),
    )
    loads = run.table("loads").read()
    return _report_rejected_inputs(loads.filter(loads.status != curated.LOADED))


def load_new(spark: SparkSession, arguments: Arguments) -> int:
    """Append the snapshots whose content the typed table doesn't have yet."""
    table = _open_curated_table(spark, arguments.table)
    if isinstance(table, JdbcTable):
        raise ValueError(
            "load-new keeps a ledger with the table, and so needs a folder or a catalog table"
        )
    snapshots = _get_snapshots(_create_run(spark, arguments), arguments)
    curated.load_new_snapshots(snapshots, table)
    loads = table.read(curated.LOADS).join(
        snapshots.files, ["file_id", "uri"], "left_semi"
    )
    return _report_rejected_inputs(
        loads.filter(~loads.status.isin(curated.LOADED, curated.REPEAT))
    )


def load_raw(spark: SparkSession, arguments: Arguments) -> int:
    """Store the records of snapshots as text in the raw table, each under a new id."""
    run = _create_run(spark, arguments)
    table = open_keyed_table(spark, arguments.table, RAW)
    rejects = run.table("rejects")
    run.step(
        "load",
        lambda: raw.load_snapshots(
            _get_snapshots(run, arguments), table, rejects, run.label, run.secret
        ),
    )
    return _report_rejected_inputs(
        rejects.read().filter("record_no IS NULL").select("file_id", "uri", "reason")
    )


def publish(spark: SparkSession, arguments: Arguments) -> int:
    """Publish the records of snapshots to a topic."""
    run = _create_run(spark, arguments)
    topic = open_topic(spark, arguments.topic)
    send = (
        publishing.publish_snapshots_as_json
        if arguments.format == "json"
        else publishing.publish_snapshots
    )
    run.step(
        "send",
        lambda: send(
            _get_snapshots(run, arguments),
            topic,
            run.table("rejects"),
            run.label,
            run.secret,
        ),
    )
    return _report_rejected_inputs(run.table("rejects").read())


def mirror(spark: SparkSession, arguments: Arguments) -> int:
    """Keep the newest download of each remote table as a file."""
    downloads, source = _resolve_downloads(spark, arguments)
    return _report_rejected_inputs(
        mirror_latest(downloads, arguments.target, source).filter("error IS NOT NULL")
    )


def load_api(spark: SparkSession, arguments: Arguments) -> int:
    """Load the typed table from scans of the paged API."""
    client = _build_api_client(arguments)
    run = _create_run(spark, arguments)
    scans = spark.read.parquet(arguments.scans)
    table = _open_curated_table(spark, arguments.table)
    responses = run.table("responses")
    failed = run.table("failed_scans")

    def fetch() -> None:
        sized = (
            count_pages(scans, client, arguments.connections)
            if arguments.count_pages
            else scans
        )
        responses.append(
            fetch_responses(sized, client, arguments.connections), run.label
        )

    def load() -> None:
        walk = traverse_scans(scans, responses.read(), client.base_url)
        refresh.load_api(walk, table, run.table("rejects"), failed, run.label)

    run.step("fetch", fetch)
    run.step("load", load)
    return _report_rejected_inputs(failed.read())


def replay(spark: SparkSession, arguments: Arguments) -> None:
    """Publish an export again, a number of times or until a time budget ends."""
    job = (
        spark.read.parquet(arguments.export),
        open_topic(spark, arguments.topic),
        SOURCE_FIELDS,
        ["row_no"],
    )
    if arguments.passes:
        publishing.replay(*job, passes=arguments.passes)
    else:
        print(f"{publishing.replay_for(*job, seconds=arguments.seconds)} passes")


def merge(spark: SparkSession, arguments: Arguments) -> None:
    """Make a typed table of documents match a full export."""
    table = Table(spark, arguments.table, refresh.CURATED_DOCUMENTS)
    refresh.merge_export(
        spark.read.parquet(arguments.export), table, Table(spark, arguments.rejects)
    )


def replace_years(spark: SparkSession, arguments: Arguments) -> None:
    """Reload some accounting years of the typed table from an export."""
    table = Table(spark, arguments.table, CURATED)
    rejects = Table(spark, arguments.rejects)
    refresh.replace_years(
        spark.read.parquet(arguments.export), table, rejects, arguments.years
    )


def promote(spark: SparkSession, arguments: Arguments) -> None:
    """Append the raw table's new expenses to the typed table."""
    rows = open_keyed_table(spark, arguments.raw, RAW).read()
    refresh.promote_raw(
        rows,
        _open_curated_table(spark, arguments.table),
        Table(spark, arguments.rejects),
    )


def export_csv(spark: SparkSession, arguments: Arguments) -> None:
    """Write the typed table as gzip CSV, one folder per year."""
    print(
        CsvExport(spark, arguments.target, CURATED.fields, "numano").write(
            _open_curated_table(spark, arguments.table).read()
        )
    )


def fetch_api(spark: SparkSession, arguments: Arguments) -> int:
    """Request scans of the paged API and store a log of every request and response."""
    run = _create_run(spark, arguments)
    log = Table(spark, arguments.log)
    scans = spark.read.parquet(arguments.scans)
    failed = run.table("failed_scans")
    fetching.fetch_and_log_scans(
        scans,
        _build_api_client(arguments),
        log,
        failed,
        arguments.connections,
        run.label,
    )
    return _report_rejected_inputs(failed.read())


def backfill_columns(spark: SparkSession, arguments: Arguments) -> None:
    """Add source fields to a typed table folder and fill them from this month's export or last month's."""
    exports = {
        "current": spark.read.parquet(arguments.export),
        "prior": spark.read.parquet(arguments.prior_export),
    }
    backfill.backfill_columns(
        Table(spark, arguments.table, CURATED), exports, arguments.columns
    )


def load_mart(spark: SparkSession, arguments: Arguments) -> None:
    """Replace the facts of the star schema by an export, and extend its dimensions."""
    mart.load_export(spark.read.parquet(arguments.export), Table(spark, arguments.mart))


def migrate(spark: SparkSession, arguments: Arguments) -> int:
    """Move the typed and the raw table into a catalog namespace with a view of both, and load them there."""
    catalog = migration.ClaimsCatalog(spark, arguments.namespace).create()
    run = _create_run(spark, arguments)
    old_raw = open_keyed_table(spark, arguments.raw, RAW)
    catalog.copy_in(
        _open_curated_table(spark, arguments.curated).read(),
        old_raw.read(with_version=True),
    )
    loads = run.table("loads")
    topic = open_topic(spark, arguments.topic)
    run.step(
        "load",
        lambda: curated.load_snapshots(
            _get_snapshots(run, arguments), catalog.typed, loads, run.label
        ),
    )
    consumers.consume(topic, catalog.raw, run.table("rejects"), arguments.checkpoint)
    return _report_rejected_inputs(loads.read().filter(f"status != '{curated.LOADED}'"))


def deliver(spark: SparkSession, arguments: Arguments) -> None:
    """Write an export to an outside table, and keep the rows that it refuses with its reasons."""
    if arguments.module:
        address = os.environ[DATABASE_VARIABLE]
        destination = DatabaseDestination(
            arguments.module, address, arguments.destination, EXPORT
        )
    else:
        destination = FolderDestination(
            spark, arguments.destination, EXPORT, arguments.max_row_bytes
        )
    rejects = Table(spark, arguments.rejects)
    delivery.deliver(
        spark.read.parquet(arguments.export),
        destination,
        rejects,
        arguments.connections,
    )


def publish_changes(spark: SparkSession, arguments: Arguments) -> None:
    """Send the documents that an export adds, changes or withdraws to a topic, as keyed messages."""
    topic = open_topic(spark, arguments.topic)
    replication.publish_changes(
        spark.read.parquet(arguments.export), topic, Table(spark, arguments.rejects)
    )


def replicate(spark: SparkSession, arguments: Arguments) -> None:
    """Apply a topic of changed documents to a replica, resuming from the checkpoint."""
    topic = open_topic(spark, arguments.topic)
    replica = open_keyed_table(spark, arguments.replica, replication.REPLICA)
    replication.apply_changes(
        topic,
        replica,
        Table(spark, arguments.rejects),
        arguments.checkpoint,
        arguments.every,
    )


def maintain(spark: SparkSession, arguments: Arguments) -> None:
    """List the data folders that a table no longer needs."""
    table = (
        open_keyed_table(spark, arguments.raw, RAW)
        if arguments.raw
        else Table(spark, arguments.table)
    )
    if arguments.drop_copies:
        (cleanup.delete_copies if arguments.raw else cleanup.rewrite_without_copies)(
            table
        )
    elif arguments.rewrite and arguments.table:
        table.overwrite(table.read().hint("rebalance"))
    print(*table.unlisted_folders(), sep="\n")


def consume(spark: SparkSession, arguments: Arguments) -> None:
    """Upsert a topic's messages into a keyed table, resuming from the checkpoint."""
    spec, decode = CONSUMERS[arguments.format]
    table = open_keyed_table(spark, arguments.table, spec)
    rejects = Table(spark, arguments.rejects)
    consumers.consume(
        open_topic(spark, arguments.topic),
        table,
        rejects,
        arguments.checkpoint,
        decode,
        arguments.every,
    )


def readmit(spark: SparkSession, arguments: Arguments) -> None:
    """Upsert a consumer's rejected messages that are claims in Latin-1 or in name:value text."""
    recovery.reprocess_rejected_messages(
        Table(spark, arguments.rejects).read(),
        open_keyed_table(spark, arguments.table, RAW),
    )


def watch(spark: SparkSession, arguments: Arguments) -> None:
    """Run a monitor or an archive on a topic, resuming from its folder."""
    messages = open_topic(spark, arguments.topic).stream()
    if arguments.name in ARCHIVES:
        result = ARCHIVES[arguments.name](messages, arguments.folder, arguments.every)
    else:
        result = STREAM_JOBS[arguments.name](spark, arguments.folder).run(
            messages, arguments.every
        )
    result.show()


def query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a named query on a folder of Parquet tables."""
    result = all_queries()[arguments.name](spark, arguments.data)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("ledgerflow", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(job: Callable, *locations: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        options.set_defaults(job=job)
        for location in locations:
            options.add_argument(f"--{location}", required=True)
        if "work" in locations:
            options.add_argument(
                "--run-id",
                default=uuid.uuid4().hex,
                required=job is monthly_run,
                help="names the run's folder under --work; repeating a run only finishes what is left",
            )
        return options

    def reads_downloads(
        options: argparse.ArgumentParser, or_files: bool = True
    ) -> argparse.ArgumentParser:
        source = options.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--downloads", help="a Parquet table of downloads with their content"
        )
        source.add_argument(
            "--fetch",
            nargs="+",
            metavar=("URL", "DATASET/TABLE"),
            help="tables to fetch from a site",
        )
        if or_files:
            source.add_argument("--files", help="a folder of .csv.gz files")
        return options

    reads_downloads(command(monthly_run, "curated", "topic", "raw", "work"))
    reads_downloads(
        command(migrate, "namespace", "curated", "raw", "topic", "checkpoint", "work")
    )
    reads_downloads(command(load_curated, "table", "work"))
    reads_downloads(command(load_new, "table", "work"))
    reads_downloads(command(load_raw, "table", "work"))
    reads_downloads(command(publish, "topic", "work")).add_argument(
        "--format", choices=["json", "pairs"], default="json"
    )
    reads_downloads(command(mirror, "target"), or_files=False)

    loading = command(load_api, "scans", "api-url", "table", "work")
    loading.add_argument(
        "--count-pages",
        action="store_true",
        help="probe each scan's length, to split long ones",
    )
    for options in (loading, command(fetch_api, "scans", "api-url", "log", "work")):
        options.add_argument("--user-agent", default=USER_AGENT)
        options.add_argument(
            "--retry-wait",
            type=float,
            default=RETRY_WAIT_SECONDS,
            help="seconds after a 429",
        )
        options.add_argument(
            "--max-retries",
            type=int,
            help="give up after so many 429s in a row; by default never",
        )
        options.add_argument("--connections", type=int, default=8)
        options.add_argument(
            "--resolve-links",
            action="store_true",
            help="follow relative links under --api-url",
        )

    budget = command(replay, "export", "topic").add_mutually_exclusive_group()
    budget.add_argument("--passes", type=int)
    budget.add_argument("--seconds", type=float, default=publishing.REPLAY_SECONDS)

    command(merge, "export", "table", "rejects")
    command(replace_years, "export", "table", "rejects").add_argument(
        "--years", type=int, nargs="+", required=True
    )
    command(promote, "raw", "table", "rejects")
    command(export_csv, "table", "target")
    command(load_mart, "export", "mart")
    options = command(backfill_columns, "table", "export", "prior-export")
    options.add_argument(
        "--columns", nargs="+", choices=SOURCE_FIELDS, default=backfill.DROPPED_FIELDS
    )

    options = command(deliver, "export", "destination", "rejects")
    options.add_argument(
        "--module",
        help=f"the DB-API module that reaches the database at ${DATABASE_VARIABLE}",
    )
    options.add_argument(
        "--max-row-bytes",
        type=int,
        default=MAX_ROW_BYTES,
        help="for a folder as the destination",
    )
    options.add_argument("--connections", type=int)

    options = command(maintain)
    target = options.add_mutually_exclusive_group(required=True)
    target.add_argument("--table")
    target.add_argument("--raw")
    options.add_argument(
        "--drop-copies",
        action="store_true",
        help="first keep only the least id of equal rows",
    )
    options.add_argument(
        "--rewrite",
        action="store_true",
        help="first copy a --table into files of even size",
    )

    every = {"help": "keep running, with a batch at this interval, such as '1 minute'"}
    options = command(consume, "topic", "table", "rejects", "checkpoint")
    options.add_argument("--format", choices=list(CONSUMERS), default="json")
    options.add_argument("--every", **every)

    command(publish_changes, "export", "topic", "rejects")
    command(replicate, "topic", "replica", "rejects", "checkpoint").add_argument(
        "--every", **every
    )
    command(readmit, "rejects", "table")

    options = command(watch, "topic", "folder")
    options.add_argument("name", choices=[*ARCHIVES, *STREAM_JOBS])
    options.add_argument("--every", **every)

    options = command(query, "data")
    options.add_argument("name", choices=sorted(all_queries()), metavar="name")
    options.add_argument("--output", help="a new folder for the result as Parquet")
    return parser


def _resolve_downloads(
    spark: SparkSession, arguments: Arguments
) -> tuple[DataFrame, BulkSource | None]:
    if arguments.downloads:
        return spark.read.parquet(arguments.downloads), None
    url, *names = arguments.fetch
    return requested(spark, [name.partition("/")[::2] for name in names]), BulkSource(
        url
    )


def _land(spark: SparkSession, arguments: Arguments, folder: str) -> Snapshots:
    if arguments.files:
        return Snapshots.at(spark, arguments.files)
    downloads, source = _resolve_downloads(spark, arguments)
    return Snapshots.land(downloads, folder, source)


def _get_snapshots(run: Run, arguments: Arguments) -> Snapshots:
    return _land(run.spark, arguments, f"{run.folder}/landing")


def _build_api_client(arguments: Arguments) -> ApiClient:
    token = os.environ.get(API_TOKEN_VARIABLE)
    manners = arguments.user_agent, arguments.retry_wait, arguments.max_retries
    return ApiClient(
        arguments.api_url, token, *manners, resolve_links=arguments.resolve_links
    )


def _open_curated_table(spark: SparkSession, location: str) -> AppendSink:
    credentials = {
        option: os.environ[name]
        for option, name in JDBC_VARIABLES.items()
        if name in os.environ
    }
    return open_table(spark, location, CURATED, **credentials)


def _create_run(spark: SparkSession, arguments: Arguments) -> Run:
    return Run(spark, arguments.work, arguments.command, arguments.run_id)


def _report_rejected_inputs(refused: DataFrame) -> int:
    if refused.isEmpty():
        return 0
    refused.show(truncate=80)
    return EXIT_INPUT_REJECTED
