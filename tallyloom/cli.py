"""Command-line interface. Jobs exit with status 1 when a check or quality gate fails, so a scheduler can alert."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime
from typing import Any, get_args

from pyspark.sql import DataFrame

from tallyloom.catalog import all_queries
from tallyloom.drills.injection import Rates
from tallyloom.models.books import ModelBuilder
from tallyloom.models.reconciliation import SETTLEMENT_LAG_DAYS
from tallyloom.models.scorecard import BREAK_RATE_LIMIT
from tallyloom.plans.attempts import DailyRunJob
from tallyloom.plans.daily_run import RunFailed, run_daily
from tallyloom.plans.environments import Settings, publish_environment, register_models
from tallyloom.plans.load_audit import LoadAudit
from tallyloom.plans.warehouse import ChecksFailed, Warehouse
from tallyloom.schemas import CHANGE_MESSAGES
from tallyloom.session import build_session
from tallyloom.sources.broker import subscribe
from tallyloom.sources.replay import stream_table
from tallyloom.sources.tables import table_path
from tallyloom.streaming.ingest import CHANGE_FILES, SETTLEMENT_FILES, Loader
from tallyloom.streaming.job import StreamJob
from tallyloom.streaming.landing import land_changes
from tallyloom.streaming.live import LiveTables

log = logging.getLogger(__name__)

_FILE_TYPES = {
    file_type.name: file_type for file_type in (CHANGE_FILES, SETTLEMENT_FILES)
}


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_ARGUMENT_PARSERS: dict[type, Callable[[str], Any]] = {
    date: date.fromisoformat,
    datetime: _parse_timestamp,
    int: int,
    float: float,
    str: str,
    Rates: lambda text: Rates(**json.loads(text)),
}


def parse_query_arguments(
    query: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict[str, Any]:
    """Parse `name=value` strings using the type annotations of the query's optional parameters."""
    parsers = {
        name: _ARGUMENT_PARSERS[param_type]
        for name, parameter in inspect.signature(query).parameters.items()
        if parameter.default is not parameter.empty
        and not isinstance(parameter.default, tuple)
        for param_type in get_args(parameter.annotation) or [parameter.annotation]
        if param_type in _ARGUMENT_PARSERS
    }
    raw_values = dict(assignment.partition("=")[::2] for assignment in assignments)
    if unknown := raw_values.keys() - parsers.keys():
        raise SystemExit(
            f"Unknown parameter {', '.join(sorted(unknown))}. Known: {', '.join(parsers) or 'none'}."
        )
    return {name: parsers[name](text) for name, text in raw_values.items()}


def _cmd_list(_options: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name:36}{inspect.getdoc(query).splitlines()[0]}")


def _cmd_query(options: argparse.Namespace) -> None:
    """Run a built-in query and show its first rows or write the full result."""
    query = all_queries()[options.name]
    query_kwargs = parse_query_arguments(query, options.parameters)
    _write_or_show(query(build_session(), options.data, **query_kwargs), options)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def _load_warehouse_and_raw_tables(
    options: argparse.Namespace,
) -> tuple[Warehouse, DataFrame, DataFrame]:
    builder = ModelBuilder(build_session(), options.data)
    warehouse = Warehouse(builder.spark, options.target)
    Settings(options.data, options.date, options.lag_days).store_in(warehouse)
    return warehouse, builder.raw_events(), builder.raw_settlements()


def _cmd_build(options: argparse.Namespace) -> None:
    """Build and validate all models."""
    warehouse, *raw_tables = _load_warehouse_and_raw_tables(options)
    print(
        json.dumps(
            warehouse.build(*raw_tables, options.date, options.lag_days).row_counts
        )
    )


def _cmd_daily(options: argparse.Namespace) -> None:
    """Run the daily job: check data arrival and freshness, build the models, and gate on the due batch's break rate."""
    current_time = datetime.now(UTC)
    now = options.now or (current_time if options.date == current_time.date() else None)
    result = run_daily(
        *_load_warehouse_and_raw_tables(options),
        options.date,
        options.threshold,
        options.lag_days,
        now,
    )
    print(json.dumps(asdict(result), default=str))


def _cmd_attempt(options: argparse.Namespace) -> None:
    """Run and log one attempt to validate yesterday's batch. The day's alert stays open until an attempt passes."""
    job = DailyRunJob(
        build_session(),
        options.data,
        options.target,
        options.threshold,
        options.lag_days,
    )
    log_entry = job.attempt(options.date, options.now)
    print(json.dumps(log_entry, default=str))
    if log_entry["outcome"] != "pass":
        raise SystemExit(1)


def _publish(options: argparse.Namespace) -> None:
    """Build one environment's warehouse from the raw tables shared by all environments at a location."""
    spark = build_session()
    print(
        publish_environment(
            spark, options.location, options.environment, options.date, options.lag_days
        ).root
    )


def _cmd_sql(options: argparse.Namespace) -> None:
    """Run a SQL statement against the views and tables of an existing warehouse."""
    warehouse = Warehouse(build_session(), options.target)
    register_models(warehouse)
    _write_or_show(warehouse.spark.sql(options.statement), options)


def _cmd_land(options: argparse.Namespace) -> None:
    """Land CDC messages as hourly JSON files."""
    spark = build_session()
    if options.kafka:
        messages = subscribe(spark, options.kafka)
    else:
        messages = stream_table(spark, options.messages, "change_messages")
    _run_stream(
        land_changes(messages, f"{options.target}/cdc", f"{options.target}/checkpoint"),
        options.follow,
    )


def _cmd_load(options: argparse.Namespace) -> None:
    """Load new CDC or settlement files into a raw table in the data directory."""
    loader = Loader(build_session(), _FILE_TYPES[options.kind], options.data)
    _run_stream(loader.watching(options.inbox, options.checkpoint), options.follow)


def _cmd_audit(options: argparse.Namespace) -> None:
    """Compare the broker's messages with the raw table, backfill missed files, and print counts by outcome."""
    loader = Loader(build_session(), CHANGE_FILES, options.data)
    audit = LoadAudit(
        loader.spark.read.schema(CHANGE_MESSAGES).parquet(options.messages),
        options.inbox,
        loader,
    )
    audit.recover()
    print(json.dumps(dict(audit.outcomes().groupBy("outcome").count().collect())))


def _cmd_maintain(options: argparse.Namespace) -> None:
    """Keep one live table up to date from the raw tables."""
    spark = build_session()
    tables = LiveTables(
        spark,
        lambda name: stream_table(spark, table_path(options.data, name), name),
        options.target,
    )
    table_args = (
        (options.date, options.lag_days) if options.table == "open_breaks" else ()
    )
    _run_stream(getattr(tables, options.table)(*table_args).job, options.follow)


def _run_stream(job: StreamJob, follow: bool) -> None:
    if follow:
        job.keep_running().awaitTermination()
    else:
        job.catch_up()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyloom", description="Change-data-capture and ledger reconciliation."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(action=handler)
        return command_parser

    add_command("list", _cmd_list)
    query = add_command("query", _cmd_query)
    build = add_command("build", _cmd_build)
    daily = add_command("daily", _cmd_daily)
    land = add_command("land", _cmd_land)
    load = add_command("load", _cmd_load)
    maintain = add_command("maintain", _cmd_maintain)
    attempt = add_command("attempt", _cmd_attempt)
    audit = add_command("audit", _cmd_audit)
    publish = add_command("publish", _publish)
    sql = add_command("sql", _cmd_sql)

    query.add_argument(
        "name",
        choices=all_queries(),
        metavar="name",
        help="one of the names that 'list' shows",
    )
    query.add_argument(
        "parameters",
        nargs="*",
        metavar="name=value",
        help="for example as_of=2026-03-28",
    )
    sql.add_argument("statement")
    publish.add_argument("environment", help="for example prod or dev")
    publish.add_argument(
        "--location",
        required=True,
        help="the folder that holds the raw tables in 'raw'",
    )
    audit.add_argument(
        "--messages",
        required=True,
        metavar="FOLDER",
        help="the broker's messages as Parquet files",
    )
    source_group = land.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    source_group.add_argument(
        "--messages",
        metavar="FOLDER",
        help="a folder that receives messages as Parquet files",
    )
    load.add_argument("kind", choices=_FILE_TYPES)
    load.add_argument(
        "--checkpoint",
        required=True,
        help="where to remember which of its files have been loaded",
    )
    maintain.add_argument(
        "table", choices=[name for name in vars(LiveTables) if not name.startswith("_")]
    )

    for subparser in (query, build, daily, attempt, load, audit, maintain):
        subparser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
    for subparser in (build, daily, attempt, sql, land, maintain):
        subparser.add_argument(
            "--target",
            required=True,
            help="the folder that the job keeps its output in",
        )
    for subparser in (build, daily, attempt, publish, maintain):
        subparser.add_argument(
            "--date",
            type=date.fromisoformat,
            default=datetime.now(UTC).date(),
            help="default: today",
        )
        subparser.add_argument(
            "--lag-days",
            type=int,
            default=SETTLEMENT_LAG_DAYS,
            help="days from payment to settlement",
        )
    for subparser in (daily, attempt):
        subparser.add_argument(
            "--threshold",
            type=float,
            default=BREAK_RATE_LIMIT,
            help="the highest break rate that passes",
        )
        subparser.add_argument(
            "--now",
            type=_parse_timestamp,
            help="the time at which to grade freshness; for today, the real clock",
        )
    for subparser in (query, sql):
        subparser.add_argument(
            "--output", help="a new folder to write the whole result to, as Parquet"
        )
        subparser.add_argument(
            "--rows",
            type=int,
            default=40,
            help="how many rows to show without --output",
        )
    for subparser in (load, audit):
        subparser.add_argument(
            "--inbox", required=True, help="the folder that the files land in"
        )
    for subparser in (land, load, maintain):
        subparser.add_argument(
            "--follow",
            action="store_true",
            help="keep running, with a batch every minute",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    options = _build_parser().parse_args(argv)
    try:
        options.action(options)
    except (ChecksFailed, RunFailed) as exc:
        log.error("%s", exc)
        return 1
    return 0
