"""Run a replication job. It prints its result as one line of JSON and exits with 1 on failure.

A source or target is a Parquet folder or a JDBC URL. JDBC connection options are read from
the environment: TIDELOG_SOURCE_USER, TIDELOG_SOURCE_PASSWORD, TIDELOG_TARGET_USER and so on.
"""

import json
import logging
import time
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidelog.folders import Folder, create_scratch_folder
from tidelog.functions.times import HOUR_MS
from tidelog.jobs import maintenance, reload
from tidelog.jobs.catalog import describe, infer_spec
from tidelog.jobs.merge import merge_sync
from tidelog.jobs.sync import (
    Source,
    TableSettings,
    evolve_schema,
    set_scope,
    sync,
    sync_with_ledger,
    sync_tables,
)
from tidelog.jobs.verify import verify
from tidelog.operators.delta import as_stored
from tidelog.operators.reconcile import census, compare_months
from tidelog.schemas import SOURCE_VISITS
from tidelog.sources.database import Database
from tidelog.sources.database_tables import DatabaseLog, DatabaseSource
from tidelog.sources.dataset import discover_table
from tidelog.sources.monthly import MonthlyTable, read_table_metadata
from tidelog.sources.state import MATCH_ALL_PREDICATE, JsonStateStore, Ledger
from tidelog.sources.version_log import (
    SyncTarget,
    VersionLog,
    with_batch_id,
    create_views,
)
from tidelog.spec import MONTH, TableSpec
from tidelog.streaming.feed import ChangeFeed
from tidelog.streaming.handover import HybridVersionLog
from tidelog.streaming.landing import FeedVersionLog, MirrorTable
from tidelog.streaming.widening import SchemaEvolvingLog

logger = logging.getLogger(__name__)

_TABLE_CLASSES = (
    MonthlyTable,
    VersionLog,
    FeedVersionLog,
    MirrorTable,
    HybridVersionLog,
)


def main(argv: Sequence[str] | None = None) -> int:
    settings = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tidelog").setLevel(logging.INFO)
    is_shared_session = SparkSession.getActiveSession() is not None
    spark = SparkSession.builder.appName(f"tidelog {settings.command}").getOrCreate()
    try:
        print(json.dumps(settings.job(spark, settings)))
    except Exception:
        logger.exception("%s failed", settings.command)
        return 1
    finally:
        if not is_shared_session:
            spark.stop()
    return 0


def _sync(spark: SparkSession, settings: Namespace) -> dict:
    """Append the rows that changed since the last run."""
    source, spec = _open_source(spark, settings)
    if not _is_jdbc_url(settings.target):
        target = VersionLog.open(Folder(spark, settings.target), spec)
    elif settings.state:
        spec = replace(spec, name=settings.target_table or spec.name)
        state_folder = Folder(spark, settings.state)
        target = DatabaseLog.open(_target_database(spark, settings), spec, state_folder)
    else:
        raise ValueError(
            "a database target needs --state, a folder for notes on unfinished runs"
        )
    needs_reload = _apply_scope(target, settings)
    added_columns = evolve_schema(spec.schema, target) if settings.add_columns else []

    options = {
        name: getattr(settings, name)
        for name in ("strict", "lookback_ms", "chunk_rows")
    }
    if settings.cap_mark:
        options["now_ms"] = time.time_ns() // 1_000_000
    if settings.ledger:
        watermark_store = Ledger(Folder(spark, settings.ledger))
        if needs_reload:
            watermark_store.override(target.spec.name, 0)
        result = sync_with_ledger(source, target, watermark_store, **options)
    else:
        result = sync(source, target, **options)
    return {**asdict(result), "added_columns": added_columns}


def _sync_tables(spark: SparkSession, settings: Namespace) -> dict:
    """Sync multiple tables from a database or folder; fail at the end if any table failed."""
    table_configs = json.loads(settings.tables)
    tables = [
        TableSettings(**{**config, "key": tuple(config["key"])})
        for config in table_configs
    ]
    read_source = partial(discover_table, spark, settings.source)
    if _is_jdbc_url(settings.source):
        read_source = partial(DatabaseSource, _source_database(spark, settings))
    watermark_store = Ledger(Folder(spark, settings.ledger))
    results = sync_tables(
        tables, read_source, Folder(spark, settings.target), watermark_store
    )
    report = {result.table_name: asdict(result) for result in results}
    if any(result.error_text for result in results):
        raise RuntimeError(f"some tables were not synced: {json.dumps(report)}")
    return report


def _merge(spark: SparkSession, settings: Namespace) -> dict:
    """Upsert changed rows into a folder with one row per key."""
    source, spec = _open_source(spark, settings)
    table = MonthlyTable.open(Folder(spark, settings.target), spec)
    watermark_store = Ledger(Folder(spark, settings.ledger))
    if settings.where not in (None, table.scope.condition):
        if table.scope.condition != MATCH_ALL_PREDICATE:
            watermark_store.override(spec.name, 0)
        table.scope.record(settings.where, None)
    return {"rewritten_months": merge_sync(source, table, watermark_store)}


def _set_mark(spark: SparkSession, settings: Namespace) -> dict:
    """Manually override a table's watermark in the watermark store."""
    Ledger(Folder(spark, settings.ledger)).override(settings.table, settings.mark)
    return {"mark": settings.mark}


def _resync(spark: SparkSession, settings: Namespace) -> dict:
    """Reload the whole source."""
    return asdict(reload.resync(*_open_source_and_log(spark, settings), settings.mode))


def _backfill(spark: SparkSession, settings: Namespace) -> dict:
    """Load the whole source month by month; run it again to resume."""
    source, spec = _open_source(spark, settings)
    log = VersionLog.open(Folder(spark, settings.target), spec)
    _apply_scope(log, settings)
    state_store = JsonStateStore(Folder(spark, settings.progress))
    return asdict(reload.backfill(source, log, state_store, settings.max_months))


def _catch_up(spark: SparkSession, settings: Namespace) -> dict:
    """Process a backlog in bounded steps; run it again to resume."""
    state_store = JsonStateStore(Folder(spark, settings.progress))
    steps = reload.catch_up(
        *_open_source_and_log(spark, settings), state_store, settings.hours * HOUR_MS
    )
    return {"steps": [asdict(step) for step in steps]}


def _rebuild(spark: SparkSession, settings: Namespace) -> dict:
    """Overwrite month partitions with rows from the source."""
    return asdict(
        reload.rebuild_months(*_open_source_and_log(spark, settings), settings.months)
    )


def _purge(spark: SparkSession, settings: Namespace) -> dict:
    """Delete keys that no longer exist in the source."""
    return {
        "purged_keys": maintenance.purge(*_open_source_and_log(spark, settings)).count()
    }


def _repair(spark: SparkSession, settings: Namespace) -> dict:
    """Rewrite the keys that differ from the source."""
    repairs = maintenance.repair(*_open_source_and_log(spark, settings))
    return dict(repairs.groupBy("repair").count().collect())


def _nightly(spark: SparkSession, settings: Namespace) -> dict:
    """Sync, purge and compact with a single rewrite, and check the result against the source."""
    source, log = _open_source_and_log(spark, settings)
    sync_result, rewritten_months = maintenance.nightly(source, log)
    predicate = log.scope.condition
    reconciliation = census(
        source.where(predicate), log.read().where(predicate), log.spec
    )
    return {
        "sync": asdict(sync_result),
        "rewritten_months": rewritten_months,
        "census": reconciliation.first().asDict(),
        "set_aside": log.set_aside(),
    }


def _compact(spark: SparkSession, settings: Namespace) -> dict:
    """Remove superseded versions and duplicate rows."""
    folder = Folder(spark, settings.target)
    table = _detect_table_class(folder).open(folder)
    return {
        "rewritten_months": maintenance.compact(table),
        "set_aside": table.set_aside(),
    }


def _retain(spark: SparkSession, settings: Namespace) -> dict:
    """Drop month partitions older than the retention cutoff."""
    folder = Folder(spark, settings.target)
    table = _detect_table_class(folder).open(folder)
    dropped_months = maintenance.retain(table, settings.from_month)
    return {"dropped_months": dropped_months, "set_aside": table.set_aside()}


def _reconcile(spark: SparkSession, settings: Namespace) -> dict:
    """List the months in which source and target differ."""
    target = _open_readable_target(spark, settings)
    source = _read_full_source(spark, settings, target.spec)
    predicate = target.scope.condition
    current = with_batch_id(
        as_stored(target.current().where(predicate), target.spec), 0
    )
    comparison = compare_months(source.where(predicate), current, target.spec)
    return {
        "differing_months": sorted(
            row[MONTH] for row in comparison.where("NOT matches").collect()
        )
    }


def _verify(spark: SparkSession, settings: Namespace) -> dict:
    """Run the standard checks on a replica of the visits table."""
    if _is_jdbc_url(settings.target):
        log = with_batch_id(_open_readable_target(spark, settings).read(), 0)
    else:
        log = VersionLog(Folder(spark, settings.target)).read()
    return asdict(verify(log, Folder(spark, settings.reports)))


def _sql(spark: SparkSession, settings: Namespace) -> dict:
    """Query a target table: use NAME for its current state and NAME_versions for all stored rows."""
    create_views(_open_readable_target(spark, settings))
    return _output_result(spark.sql(settings.query), settings)


def _plan(spark: SparkSession, settings: Namespace) -> dict:
    """Run a built-in plan on a folder of loyalty tables."""
    module_name, _, function_name = settings.name.rpartition(".")
    plan = getattr(import_module(f"tidelog.plans.{module_name}"), function_name)
    return _output_result(plan(spark, settings.data), settings)


def _follow(spark: SparkSession, settings: Namespace) -> dict:
    """Keep a target up to date from a table's change feed."""
    schema = (
        StructType.fromDDL(settings.columns)
        if settings.columns
        else SOURCE_VISITS.schema
    )
    spec = infer_spec(settings.table, schema, **_get_column_roles(settings))
    options = dict(option.split("=", 1) for option in settings.option)
    feed = ChangeFeed(spec, settings.format, options, settings.interval)
    folder = Folder(spark, settings.target)
    checkpoint_folder = Folder(spark, settings.progress)
    if settings.mode == "widen":
        evolving_log = SchemaEvolvingLog(VersionLog.open(folder, spec))
        evolving_log.follow(feed, checkpoint_folder).awaitTermination()
        return {"new_fields": list(map(asdict, evolving_log.new_fields()))}
    is_mirror = settings.mode == "mirror"
    table = (
        MirrorTable.open(folder, spec)
        if is_mirror
        else HybridVersionLog.take_over(folder)
    )
    table.follow(feed, checkpoint_folder).awaitTermination()
    return {"months": table.months()}


def _output_result(result: DataFrame, settings: Namespace) -> dict:
    if settings.output:
        result.write.parquet(settings.output)
        return {"columns": result.columns, "output": settings.output}
    rows = result.selectExpr("to_json(struct(*))").take(settings.preview + 1)
    preview = [json.loads(row) for (row,) in rows[: settings.preview]]
    return {
        "columns": result.columns,
        "rows": preview,
        "rows_left_out": len(rows) > len(preview),
    }


def _detect_table_class(folder: Folder) -> type[MonthlyTable]:
    classes_by_kind = {table_class.kind: table_class for table_class in _TABLE_CLASSES}
    return classes_by_kind[read_table_metadata(folder)["kind"]]


def _is_jdbc_url(location: str) -> bool:
    return location.startswith("jdbc:")


def _source_database(spark: SparkSession, settings: Namespace) -> Database:
    return Database.from_environment(spark, settings.source, "TIDELOG_SOURCE")


def _target_database(spark: SparkSession, settings: Namespace) -> Database:
    return Database.from_environment(spark, settings.target, "TIDELOG_TARGET")


def _open_source(spark: SparkSession, settings: Namespace) -> tuple[Source, TableSpec]:
    """Return the source and a table spec inferred from its schema and the CLI settings."""
    column_roles = _get_column_roles(settings)
    if _is_jdbc_url(settings.source):
        database = _source_database(spark, settings)
        spec = describe(database, settings.table, **column_roles)
        return DatabaseSource(database, settings.table), spec
    df = spark.read.parquet(settings.source)
    return df, infer_spec(settings.table, df.schema, **column_roles)


def _get_column_roles(settings: Namespace) -> dict:
    return {
        "key": tuple(settings.key),
        "version": settings.version,
        "created": settings.created,
    }


def _apply_scope(target: SyncTarget, settings: Namespace) -> bool:
    """Apply the CLI scope options, using the target's stored values for any that are omitted."""
    scope = target.scope
    return set_scope(
        target, settings.where or scope.condition, settings.marks_by or scope.marks_by
    )


def _open_readable_target(
    spark: SparkSession, settings: Namespace
) -> MonthlyTable | DatabaseLog:
    if not _is_jdbc_url(settings.target):
        folder = Folder(spark, settings.target)
        return _detect_table_class(folder)(folder)
    database = _target_database(spark, settings)
    state_folder = (
        Folder(spark, settings.state)
        if settings.state
        else create_scratch_folder(spark, "state")
    )
    return DatabaseLog(database, describe(database, settings.table), state_folder)


def _read_full_source(
    spark: SparkSession, settings: Namespace, spec: TableSpec
) -> DataFrame:
    if _is_jdbc_url(settings.source):
        return DatabaseSource(_source_database(spark, settings), spec.name).read(spec)
    return spark.read.parquet(settings.source)


def _open_source_and_log(
    spark: SparkSession, settings: Namespace
) -> tuple[DataFrame, VersionLog]:
    log = VersionLog.open(Folder(spark, settings.target))
    return _read_full_source(spark, settings, log.spec), log


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "tidelog", description=__doc__, formatter_class=RawDescriptionHelpFormatter
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, job: Callable, *required_options: str) -> ArgumentParser:
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for option in required_options:
            command.add_argument(f"--{option}", required=True)
        return command

    def add_table_args(command: ArgumentParser) -> ArgumentParser:
        command.add_argument(
            "--table", default="visits", help="its name in the source and ledger"
        )
        command.add_argument(
            "--key", nargs="+", default=[], help="default: the primary key"
        )
        command.add_argument(
            "--version", help="the column with the time of the last change"
        )
        command.add_argument("--created", help="the column with the time of creation")
        return command

    def add_filter_args(command: ArgumentParser) -> ArgumentParser:
        command.add_argument(
            "--where", help="from now on, copy only rows that meet this SQL"
        )
        command.set_defaults(marks_by=None)
        return add_table_args(command)

    def add_target_args(command: ArgumentParser) -> ArgumentParser:
        command.add_argument(
            "--table", default="visits", help="its name in a target database"
        )
        command.add_argument(
            "--state", help="the folder with a database target's job state"
        )
        return command

    def add_output_args(command: ArgumentParser) -> ArgumentParser:
        group = command.add_mutually_exclusive_group(required=True)
        group.add_argument("--output", help="a new folder for the whole result")
        group.add_argument(
            "--preview", type=int, metavar="ROWS", help="print only this many rows"
        )
        return command

    command = add_filter_args(add_command("sync", _sync, "source", "target"))
    command.add_argument(
        "--target-table", help="its name in a target database, if different"
    )
    command.add_argument(
        "--state", help="a folder for job state; needed for a database target"
    )
    command.add_argument(
        "--ledger", help="take the mark from this folder, not from the target"
    )
    command.add_argument(
        "--marks-by", help="from now on, keep a mark per value of this column"
    )
    command.add_argument(
        "--strict", action="store_true", help="skip the rows exactly on the mark"
    )
    command.add_argument(
        "--lookback-ms", type=int, default=0, help="start this far below the mark"
    )
    command.add_argument(
        "--chunk-rows", type=int, help="the most rows per file or insert"
    )
    command.add_argument(
        "--cap-mark", action="store_true", help="keep the mark out of the future"
    )
    command.add_argument(
        "--add-columns", action="store_true", help="carry new source columns over"
    )

    command = add_command("sync-tables", _sync_tables, "source", "target", "ledger")
    command.add_argument(
        "--tables",
        required=True,
        help='JSON: [{"name", "key": [...], "version", "created"}, ...]',
    )
    add_filter_args(add_command("merge", _merge, "source", "target", "ledger"))
    command = add_filter_args(
        add_command("backfill", _backfill, "source", "target", "progress")
    )
    command.add_argument("--max-months", type=int, help="stop after this many months")
    command = add_command("catch-up", _catch_up, "source", "target", "progress")
    command.add_argument(
        "--hours", type=int, default=168, help="the change time that a step covers"
    )
    command = add_command("set-mark", _set_mark, "ledger", "table")
    command.add_argument(
        "--mark", type=int, required=True, help="in epoch milliseconds"
    )
    command = add_command("resync", _resync, "source", "target")
    command.add_argument("--mode", choices=reload.RESET_MODES, required=True)
    command = add_command("rebuild", _rebuild, "source", "target")
    command.add_argument(
        "--months", type=int, nargs="+", required=True, metavar="YYYYMM"
    )
    command = add_command("retain", _retain, "target")
    command.add_argument("--from-month", type=int, required=True, metavar="YYYYMM")
    add_command("compact", _compact, "target")
    add_command("purge", _purge, "source", "target")
    add_command("repair", _repair, "source", "target")
    add_command("nightly", _nightly, "source", "target")
    add_target_args(add_command("reconcile", _reconcile, "source", "target"))
    add_target_args(add_command("verify", _verify, "target", "reports"))
    add_output_args(add_target_args(add_command("sql", _sql, "target"))).add_argument(
        "query"
    )
    command = add_output_args(add_command("plan", _plan, "data"))
    command.add_argument(
        "name", help="its module and function, such as reports.top_phones"
    )
    command = add_table_args(add_command("follow", _follow, "target", "progress"))
    command.add_argument(
        "--columns", help="such as 'id string, ...'; default: those of the visits"
    )
    command.add_argument(
        "--mode",
        choices=("mirror", "take-over", "widen"),
        default="mirror",
        help="keep a mirror, retire the sync of a polled log, or add new fields to a log",
    )
    command.add_argument("--format", default="kafka", help="kafka or a file format")
    command.add_argument("--option", action="append", default=[], metavar="NAME=VALUE")
    command.add_argument(
        "--interval", help="such as '30 seconds'; without it, stop when caught up"
    )
    return parser
