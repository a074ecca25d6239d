"""Command-line interface with one subcommand per job, callable from any scheduler."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lootlens.models.drift import compute_feature_drift
from lootlens.models.registry import Registry, run_history
from lootlens.models.tasks import CHURN, LTV
from lootlens.period import DEFAULT_PERIOD, Period
from lootlens.plans import (
    audit,
    dashboard,
    erasure,
    log_days,
    model_refresh,
    publish,
    quarantine,
    recovery,
    refresh,
)
from lootlens.queries import (
    battles,
    experiments,
    gacha,
    jobs,
    kpis,
    models,
    players,
    risk,
    sessions,
)
from lootlens.runtime import build_session
from lootlens.sources import sync
from lootlens.sources.adhoc import MAX_RESULT_ROWS, run_sql
from lootlens.sources.exports import Exports
from lootlens.sources.location import Location
from lootlens.sources.player_buckets import BUCKETS, PlayerBuckets
from lootlens.sources.store import Store
from lootlens.sources.tables import (
    CHURN_FEATURES,
    LEDGER,
    LOGS,
    LTV_FEATURES,
    SERVING_TABLES,
)
from lootlens.sources.warehouse import DEFAULT_DATABASE, Warehouse
from lootlens.streaming.draws import ingest_draws
from lootlens.streaming.experiment import monitor_experiment
from lootlens.streaming.kpis import PLAYER_DAYS, track_daily_kpis
from lootlens.streaming.landing import Landing
from lootlens.streaming.payments import ingest_payments
from lootlens.streaming.players import track_players
from lootlens.streaming.sessions import upsert_sessions

STREAMS = {
    "draws": ingest_draws,
    "sessions": upsert_sessions,
    "payments": ingest_payments,
    "daily-kpis": track_daily_kpis,
    "experiment": monitor_experiment,
    "players": track_players,
}

# The payments log is stored as the ledger table.
STORED_LOGS = {log.name: log for log in (*LOGS, LEDGER, PLAYER_DAYS)}

QUERIES = {
    name: function
    for module in (
        battles,
        experiments,
        gacha,
        jobs,
        kpis,
        models,
        players,
        risk,
        sessions,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_FOLDERS = {
    "exports": "folder of the exported <table>.parquet tables",
    "store": "root of the Parquet store",
    "warehouse": "root of the served tables",
    "archive": "root of the store that keeps a copy of the raw zone",
    "destination": "root of the store to copy to",
    "landing": "folder in which files arrive under <table>/",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job, print its report, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(
        level=logging.WARNING, format="%(levelname)s %(name)s: %(message)s"
    )
    try:
        report = args.job(spark or build_session(args.master), args)
    except (OSError, ValueError) as error:
        print(f"lootlens: {error}", file=sys.stderr)
        return 1
    if report is not None:
        report.show(args.show, truncate=False)
    return 0


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate the exported logs and quarantine invalid rows."""
    return quarantine.validate_logs(
        Exports(spark, args.exports), Store(spark, args.store)
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backfill the store, or incrementally load the deliveries that are due."""
    source = Exports(spark, args.exports)
    store = Store(spark, args.store)
    archive = Store(spark, args.archive) if args.archive else None
    if args.mode == "incremental":
        return refresh.run_nightly(source, store, _build_period(args), archive)
    refresh.refresh_store(source, store, args.mode, _build_period(args), archive)
    return (
        refresh.count_stored_rows(store)
        .groupBy("table_name")
        .sum("row_count")
        .toDF("table_name", "row_count")
    )


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load due deliveries and report all store and archive partitions updated by nightly loads."""
    source = Exports(spark, args.exports)
    store = Store(spark, args.store)
    archive = Store(spark, args.archive)
    report = refresh.catch_up(source, store, archive, _build_period(args)).dropna(
        subset="last_added_on"
    )
    return report.orderBy(report.last_added_on.desc(), "table_name", "day")


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Reconcile the stored logs against the exports and list mismatches by day and delivery."""
    report = audit.reconcile_store(
        Exports(spark, args.exports), Store(spark, args.store)
    )
    return report.filter(report.status != "ok").orderBy(
        "table_name", "day", "load_date"
    )


def _repair(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rewrite the daily partitions that differ from the exports and rebuild downstream data."""
    report = audit.repair_store(
        Exports(spark, args.exports), Store(spark, args.store), _build_period(args)
    )
    return report.orderBy("table_name", "day")


def _scrub(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compare the raw logs with the archive and repair stale or corrupt partitions from the other copy."""
    report = recovery.scrub_archive(
        Store(spark, args.store), Store(spark, args.archive)
    )
    return report.filter(report.finding != "ok").orderBy(
        "is_sound", "table_name", "day"
    )


def _restore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild a lost store from its archive and the remaining exports."""
    source = Exports(spark, args.exports)
    store = Store(spark, args.store)
    archive = Store(spark, args.archive)
    report = recovery.restore_store(source, store, archive, _build_period(args))
    return report.groupBy("table_name").sum("row_count").toDF("table_name", "row_count")


def _erase(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Delete all rows for the listed accounts from the store and its archive."""
    store = Store(spark, args.store)
    archive = Store(spark, args.archive)
    report = erasure.erase_players(
        store,
        archive,
        spark.read.text(args.accounts).toDF("user_id"),
        _build_period(args),
    )
    return report.filter(report.erased_users > 0).orderBy("table_name", "day")


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fill in missing days, rebuild the marts and replace the served tables."""
    source = Exports(spark, args.exports)
    store = Store(spark, args.store)
    return publish.publish_week(
        source, store, _build_warehouse(spark, args), _build_period(args)
    )


def _buckets(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write player-bucketed copies of the activity, payment and snapshot serving tables; build features from them."""
    bucketed_tables = PlayerBuckets(_build_warehouse(spark, args), args.buckets)
    players = publish.publish_player_buckets(
        bucketed_tables, Store(spark, args.store), _build_period(args)
    )
    bucket_sizes = (
        players.groupBy("table_name", "bucket")
        .sum("row_count")
        .toDF("table_name", "bucket", "row_count")
    )
    return bucket_sizes.orderBy("table_name", "bucket")


def _models(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Train the models from the served tables and write the churn scores back."""
    warehouse = _build_warehouse(spark, args)
    store = Store(spark, args.store)
    tasks = (replace(task, partitions=args.fit_partitions) for task in (CHURN, LTV))
    settings = _build_period(args), args.stages, *tasks, args.guarded
    snapshot = model_refresh.refresh_models(warehouse, store, warehouse, *settings)
    return None if snapshot is None else snapshot.groupBy("scored").count()


def _challenge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train a churn challenger on the stored logs, promote it only if it beats the champion, and list all trials."""
    store = Store(spark, args.store)
    model_refresh.run_champion_challenger(store, store, _build_period(args))
    return Registry(store, CHURN.name).trials().orderBy("run_date", "version")


def _roll_back(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Roll back a churn model, serve the previous model's scores, and count players by old and new risk level."""
    warehouse = _build_warehouse(spark, args)
    store = Store(spark, args.store)
    players = model_refresh.roll_back(
        store, store, warehouse, _build_period(args), args.version
    )
    return (
        players.groupBy("version", "withdrawn_level", "risk_level")
        .count()
        .orderBy("withdrawn_level", "risk_level")
    )


def _outcomes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Evaluate the saved churn scores against player activity in the 14 days after scoring."""
    store = Store(spark, args.store)
    return model_refresh.evaluate_saved_scores(
        store, store, _build_period(args)
    ).orderBy("scored_on", "version")


def _reports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute and store the dashboard's reports."""
    return dashboard.store_reports(
        _build_warehouse(spark, args), Store(spark, args.store), _build_period(args)
    )


def _panels(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the dashboard's causal, SHAP and spend-versus-risk panels, using the saved champion model."""
    return dashboard.store_model_panels(
        _build_warehouse(spark, args), Store(spark, args.store), _build_period(args)
    )


def _rescore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Restore the latest saved churn scores to the snapshot."""
    store = Store(spark, args.store)
    return model_refresh.rescore_snapshot(store, store).groupBy("scored_on").count()


def _history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the dated model runs and the current champions."""
    return run_history(Store(spark, args.store), [CHURN, LTV]).orderBy(
        "run_date", "run_name"
    )


def _drift(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Measure drift between the stored features and the champion models' training data."""
    store = Store(spark, args.store)
    return compute_feature_drift(
        {CHURN: store.read(CHURN_FEATURES), LTV: store.read(LTV_FEATURES)}, store
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact the small files of a stored log."""
    return log_days.compact_log_partitions(
        Store(spark, args.store)[STORED_LOGS[args.log]], args.rows_per_file
    )


def _sync(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy the raw zone, or one day of it, to another location."""
    source = Store(spark, args.store)
    destination = Store(spark, args.destination)
    if args.day is None:
        return sync.sync_tables(source, destination)
    return sync.archived_rows(
        destination, args.day, sync.sync_day(source, destination, args.day)
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job to ingest the files that have landed since its last run."""
    landing = Landing(spark, args.landing, args.files_per_batch, args.poll_seconds)
    STREAMS[args.name](landing, Store(spark, args.store))


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL query over the served tables."""
    warehouse = _build_warehouse(spark, args)
    result = run_sql(
        spark,
        {table.name: warehouse.read(table) for table in SERVING_TABLES},
        args.text,
    )
    if result.error:
        raise ValueError(result.error)
    return result.rows


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a predefined query directly against the exports."""
    if args.output and Location(spark, args.output).exists():
        raise FileExistsError(f"{args.output} already exists")
    query = QUERIES[args.name]
    kwargs = {"period": _build_period(args), "store_dir": args.store}
    params = inspect.signature(query).parameters
    result = query(
        spark,
        args.exports,
        **{name: value for name, value in kwargs.items() if name in params},
    )
    if args.output is None:
        return result
    result.write.parquet(args.output)
    return None


def _build_period(args: argparse.Namespace) -> Period:
    return Period(args.launch, args.as_of, args.range_days)


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.database)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lootlens", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit sets"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, job: Callable, *path_args: str, with_period: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--show",
            type=int,
            default=MAX_RESULT_ROWS,
            help="rows of the result to print",
        )
        for path_arg in path_args:
            subparser.add_argument(
                f"--{path_arg}", required=True, help=_FOLDERS[path_arg]
            )
        if "warehouse" in path_args:
            subparser.add_argument(
                "--database",
                default=DEFAULT_DATABASE,
                help="the served tables' database",
            )
        if with_period:
            subparser.add_argument(
                "--as-of", type=date.fromisoformat, required=True, help="today's date"
            )
            subparser.add_argument(
                "--launch",
                type=date.fromisoformat,
                default=DEFAULT_PERIOD.launch,
                help="launch day",
            )
            subparser.add_argument(
                "--range-days",
                type=int,
                default=DEFAULT_PERIOD.range_days,
                help="7 to 270",
            )
        return subparser

    add_command("validate", _validate, "exports", "store", with_period=False)
    subparser = add_command("refresh", _refresh, "exports", "store")
    subparser.add_argument("mode", choices=refresh.MODES)
    subparser.add_argument("--archive", help=_FOLDERS["archive"])
    add_command("catch-up", _catch_up, "exports", "store", "archive")
    add_command("reconcile", _reconcile, "exports", "store", with_period=False)
    add_command("repair", _repair, "exports", "store")
    add_command("scrub", _scrub, "store", "archive", with_period=False)
    add_command("restore", _restore, "exports", "store", "archive")
    subparser = add_command("erase", _erase, "store", "archive")
    subparser.add_argument(
        "--accounts", required=True, help="a text file with one user id on each line"
    )
    add_command("publish", _publish, "exports", "store", "warehouse")
    subparser = add_command("buckets", _buckets, "store", "warehouse")
    subparser.add_argument(
        "--buckets",
        type=int,
        default=BUCKETS,
        help="about one per GB of the largest table",
    )
    subparser = add_command("models", _models, "store", "warehouse")
    subparser.add_argument(
        "--stages",
        nargs="+",
        choices=model_refresh.STAGES,
        default=model_refresh.STAGES,
    )
    subparser.add_argument(
        "--fit-partitions",
        type=int,
        help="the tasks that fit a model; a setting of the model",
    )
    subparser.add_argument(
        "--guarded",
        action="store_true",
        help="keep the churn champion unless it is beaten",
    )
    add_command("challenge", _challenge, "store")
    add_command("outcomes", _outcomes, "store")
    add_command("roll-back", _roll_back, "store", "warehouse").add_argument(
        "version", help="such as v000007"
    )
    add_command("reports", _reports, "store", "warehouse")
    add_command("panels", _panels, "store", "warehouse")
    add_command("rescore", _rescore, "store", with_period=False)
    add_command("history", _history, "store", with_period=False)
    add_command("drift", _drift, "store", with_period=False)
    subparser = add_command("compact", _compact, "store", with_period=False)
    subparser.add_argument("log", choices=STORED_LOGS)
    subparser.add_argument("--rows-per-file", type=int, default=log_days.ROWS_PER_FILE)
    subparser = add_command("sync", _sync, "store", "destination", with_period=False)
    subparser.add_argument(
        "--day", type=date.fromisoformat, help="copy only this day of the logs"
    )
    subparser = add_command("stream", _stream, "landing", "store", with_period=False)
    subparser.add_argument("name", choices=STREAMS)
    subparser.add_argument(
        "--files-per-batch", type=int, help="the most files to take into one batch"
    )
    subparser.add_argument(
        "--poll-seconds", type=int, help="keep running, and look for files this often"
    )
    add_command("sql", _sql, "warehouse", with_period=False).add_argument("text")
    subparser = add_command("query", _query, "exports")
    subparser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    subparser.add_argument(
        "--store",
        help="a store whose saved models the query uses, and that it writes its tables to",
    )
    subparser.add_argument(
        "--output", help="a new folder to write the result to, instead of printing it"
    )
    return parser
