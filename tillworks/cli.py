"""Load, merge, stream and report on retail exports."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tillworks import queries
from tillworks.operators.running import number_rows
from tillworks.plans import (
    drift,
    erasure,
    handover,
    history,
    loading,
    merging,
    orphans,
    quality,
    revenue,
    sales,
    synthetic,
    upload_job,
)
from tillworks.schema import EXPORTS, Datasets
from tillworks.session import build_session
from tillworks.sources.catalog import run_query
from tillworks.sources.csv_files import UnreadableExport, land_exports, read_export
from tillworks.sources.files import Folder
from tillworks.sources.scratch import create_scratch_folder
from tillworks.sources.snapshot import get_raw_schema, take_snapshot
from tillworks.sources.store import LoadRefused, MissingTable, Store
from tillworks.sources.uploads import UPLOADS_SCHEMA
from tillworks.sources.versions import ConcurrentChange
from tillworks.streaming import cleaning, ingest, totals
from tillworks.streaming.runner import BACKLOG_BATCH_BYTES, read_parquet_stream

# Each streaming job with the schema of the Parquet files that it expects in its inbox.
STREAMS = {
    "uploads": (ingest.land_uploads, UPLOADS_SCHEMA),
    "customers": (cleaning.admit_customers, get_raw_schema(EXPORTS.customers)),
    "transactions": (
        cleaning.accept_transactions,
        get_raw_schema(EXPORTS.transactions),
    ),
    "customer-revenue": (
        totals.track_customer_revenue,
        get_raw_schema(EXPORTS.transactions),
    ),
    "daily-revenue": (totals.track_daily_revenue, get_raw_schema(EXPORTS.transactions)),
    "defects": (totals.monitor_defects, get_raw_schema(EXPORTS.transactions)),
}

DEFAULT_SIZES = Datasets(customers=100, products=20, transactions=200)
MAX_DISPLAY_ROWS = 50

_HANDLED_ERRORS = (
    ConcurrentChange,
    drift.DriftedExport,
    LoadRefused,
    MissingTable,
    UnreadableExport,
)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status: 1 if a job failed or a load did not pass."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillworks").setLevel(logging.INFO)
    try:
        return options.run(build_session(f"tillworks {options.command}"), options) or 0
    except _HANDLED_ERRORS as error:
        print(f"error: {error}", file=sys.stderr)
        return 1


def get_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of ``tillworks.queries``, by name."""
    found = {}
    for listed in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if not listed.name.endswith("_sql"):
            functions = inspect.getmembers(
                importlib.import_module(listed.name), inspect.isfunction
            )
            found |= {
                name: run for name, run in functions if run.__module__ == listed.name
            }
    return {name: found[name] for name in sorted(found) if not name.startswith("_")}


def _generate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write three dirty CSV exports for testing, and summarise their defects."""
    exports = synthetic.write_test_exports(
        spark,
        options.folder,
        _get_dataset_options(options),
        options.today,
        options.seed,
    )
    with create_scratch_folder(spark, "landing") as landing:
        summary = quality.build_quality_summary(
            land_exports(spark, exports, landing.path)
        )
        _write_or_show(summary.sort("dataset", "metric"))


def _load(spark: SparkSession, options: argparse.Namespace) -> int:
    """Clean three CSV exports, replace the stored tables and reconcile the row counts."""
    store = Store(spark, options.store)
    report = loading.run_load(
        store,
        _get_dataset_options(options),
        options.time,
        options.keep_rejects,
        lenient_dates=options.lenient_dates,
        drift_limit=options.drift_limit,
    )
    if options.keep_history:
        history.record_customer_history(store, options.time)
    _write_or_show(report.sort(report.dataset == "overall", "dataset"))
    return 0 if report.filter("status != 'PASS'").isEmpty() else 1


def _drift(spark: SparkSession, options: argparse.Namespace) -> int:
    """Compare the amounts, dates and categories of three CSV exports with the store."""
    report = drift.check_export_drift(
        Store(spark, options.store), _get_dataset_options(options), options.limit
    )
    _write_or_show(report.sort("column_name"))
    return 0 if report.filter("drifted").isEmpty() else 1


def _apply(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge uploaded CSV files, quarantine what is not merged, and refresh all revenue."""
    report = upload_job.run_upload_job(
        Store(spark, options.store), options.uploads, options.time
    )
    _write_or_show(report.sort("dataset"))


def _readmit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store the quarantined transactions whose customer and product have arrived since."""
    store = Store(spark, options.store)
    quarantine = Store(spark, options.quarantine or options.store)
    if options.hold:
        raw = read_export(spark, options.hold, EXPORTS.transactions)
        numbered = number_rows(
            raw.withColumnRenamed("row_no", "place"), ["place"], "row_no"
        )
        orphans.quarantine_orphans(store, quarantine, numbered)
    _write_or_show(
        orphans.readmit_orphans(store, quarantine, options.time)
        .groupBy("outcome")
        .count()
    )


def _erase(spark: SparkSession, options: argparse.Namespace) -> None:
    """Remove the requested customers from every stored table that names customers."""
    requests = spark.read.parquet(options.requests)
    print(
        "Erased from",
        ", ".join(erasure.erase_customers(Store(spark, options.store), requests)),
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the stored customers, products and transactions as CSV, replacing earlier exports."""
    print(*handover.export_store(Store(spark, options.store), options.folder), sep="\n")


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a table of uploaded CSV files into the store, revenue included."""
    uploads = spark.read.schema(UPLOADS_SCHEMA).parquet(options.uploads)
    changed = merging.merge_uploads(Store(spark, options.store), uploads, options.time)
    print(f"Refreshed the revenue of {changed.count()} customers")


def _revenue(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh the revenue table, and print its size and top customers."""
    store = Store(spark, options.store)
    if options.sql:
        _write_or_show(revenue.refresh_revenue_in_sql(store, options.time))
        return
    summary = revenue.refresh_revenue(store, options.time)
    print(f"{summary.stored_rows} customers; the best are:")
    for customer in summary.top_customers:
        print(f"{customer.place}. {customer.customer_name} {customer.total_text}")


def _details(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild transaction_details, the wide table of transactions with customer and product."""
    sales.publish_transaction_details(Store(spark, options.store))


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in an inbox."""
    job, schema = STREAMS[options.job]
    stream = job(
        Store(spark, options.store), read_parquet_stream(spark, options.inbox, schema)
    )
    if options.backlog:
        backlog = Folder(spark, options.backlog)
        inbox = Folder(spark, options.inbox)
        stream.work_off(backlog, inbox, options.batch_bytes)
    stream.start(options.every).awaitTermination()


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fold in deltas, pack small files, and list the folders that no current version uses."""
    store = Store(spark, options.store)
    for name in store.contents():
        store.compact(name)
        for location in store.versions(name).unused_locations():
            print(location)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL query against the stored tables by name."""
    _write_or_show(run_query(Store(spark, options.store), options.text), options.output)


def _snapshot(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fix three CSV exports and the current store in a snapshot, for reports to run on."""
    store = Store(spark, options.store)
    take_snapshot(
        options.folder,
        store,
        _get_dataset_options(options),
        options.time,
        options.uploads,
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a report, or rehearse a job, on a snapshot."""
    _write_or_show(get_reports()[options.name](spark, options.snapshot), options.output)


def _get_dataset_options(options: argparse.Namespace) -> Datasets:
    return Datasets(options.customers, options.products, options.transactions)


def _write_or_show(result: DataFrame, output: str | None = None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=60)


def _utc_time(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=timezone.utc)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillworks", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    now = datetime.now(timezone.utc)

    store, time, exports, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    store.add_argument("--store", required=True, help="folder of the stored tables")
    time.add_argument(
        "--time", type=_utc_time, default=now, help="ISO time to take as now"
    )
    for dataset in Datasets._fields:
        exports.add_argument(dataset, help="CSV file or folder")
    output.add_argument("--output", help="new Parquet folder for the whole result")

    def command(
        run: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        purpose = run.__doc__
        added = commands.add_parser(
            name, help=purpose, description=purpose, parents=shared
        )
        added.set_defaults(run=run)
        return added

    generate = command(_generate)
    generate.add_argument("folder", help="where the three export folders go")
    for dataset, size in DEFAULT_SIZES._asdict().items():
        generate.add_argument(
            f"--{dataset}", type=int, default=size, help="rows (%(default)s)"
        )
    generate.add_argument("--seed", type=int, default=synthetic.DEFAULT_SEED)
    generate.add_argument("--today", type=date.fromisoformat, default=now.date())

    load = command(_load, store, time, exports)
    load.add_argument(
        "--keep-rejects", action="store_true", help="quarantine the dropped rows"
    )
    load.add_argument(
        "--keep-history", action="store_true", help="record changes of customers"
    )
    load.add_argument(
        "--lenient-dates", action="store_true", help="accept further layouts"
    )
    load.add_argument(
        "--drift-limit", type=float, help="stop if this far from the store"
    )

    command(_drift, store, exports).add_argument(
        "--limit", type=float, default=drift.DRIFT_THRESHOLD
    )
    command(_apply, store, time).add_argument(
        "uploads", help="Parquet table of uploaded files"
    )
    command(_erase, store).add_argument(
        "requests", help="Parquet table with a customer_id column"
    )
    command(_export, store).add_argument("folder", help="where the three exports go")

    readmit = command(_readmit, store, time)
    readmit.add_argument(
        "--quarantine", help="folder of the orphans; by default the store"
    )
    readmit.add_argument(
        "--hold", help="transaction export whose orphans replace the quarantine"
    )

    command(_revenue, store, time).add_argument(
        "--sql", action="store_true", help="use the script"
    )
    command(_merge, store, time).add_argument(
        "uploads", help="Parquet table of uploaded files"
    )
    command(_details, store)

    stream = command(_stream, store)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("inbox", help="folder in which deliveries appear")
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream.add_argument(
        "--backlog", help="folder of deliveries to move into the inbox, by name"
    )
    stream.add_argument("--batch-bytes", type=int, default=BACKLOG_BATCH_BYTES)

    command(_compact, store)
    command(_sql, store, output).add_argument("text", help="the query")

    snapshot = command(_snapshot, store, time, exports)
    snapshot.add_argument("folder", help="new folder for the snapshot")
    snapshot.add_argument("--uploads", help="Parquet table of uploaded files")

    report = command(_report, output)
    by_name = get_reports()
    report.add_argument(
        "name", choices=by_name, metavar="name", help="one of those below"
    )
    report.add_argument("snapshot", help="folder of a snapshot")
    report.formatter_class = argparse.RawDescriptionHelpFormatter
    report.epilog = "\n".join(f"{name}: {run.__doc__}" for name, run in by_name.items())
    return parser
