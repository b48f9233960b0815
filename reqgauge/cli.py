"""Command-line interface. Each subcommand maps to a library function and takes that function's arguments."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reqgauge.functions.clock import to_naive_utc
from reqgauge.plans import (
    health,
    ingest,
    lineage,
    maintenance,
    recovery,
    reports,
    retention,
    rollback,
    setup,
)
from reqgauge.queries import (
    alerts,
    diagnostics,
    endpoints,
    headline,
    jobs,
    latency,
    models,
    quality,
    traffic,
)
from reqgauge.session import build_session
from reqgauge.sources.store import create_tables, count_table_rows
from reqgauge.sources.tableset import TableSet
from reqgauge.streaming.alerts import (
    finish_health_alerts,
    start_health_alerts,
    start_silences,
    start_slow_alerts,
)
from reqgauge.streaming.arrivals import start_distinct_requests, start_late_arrivals
from reqgauge.streaming.ingest import start_ingest
from reqgauge.streaming.metrics import (
    start_endpoint_risk,
    start_minute_metrics,
    start_trailing_health,
)
from reqgauge.streaming.runner import read_request_stream


def discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in `modules` that take a SparkSession and return a DataFrame."""
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
        if "spark" in func.__annotations__
        and func.__annotations__["return"] == "DataFrame"
    }


QUERIES = discover_queries(
    alerts, diagnostics, endpoints, headline, jobs, latency, models, quality, traffic
)

STREAMS = {
    "minute-metrics": start_minute_metrics,
    "trailing-health": start_trailing_health,
    "endpoint-risk": start_endpoint_risk,
    "slow-alerts": start_slow_alerts,
    "health-alerts": start_health_alerts,
    "silences": start_silences,
    "distinct-requests": start_distinct_requests,
    "late-arrivals": start_late_arrivals,
}


def run_query(
    spark: SparkSession, query: str, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Run a built-in, read-only query against a store or a directory of exported tables."""
    query_func = QUERIES[query]
    kwargs = (
        {"as_of": to_naive_utc(as_of)}
        if "as_of" in inspect.signature(query_func).parameters
        else {}
    )
    return query_func(spark, data_dir, **kwargs)


def run_sql(spark: SparkSession, store_path: str, statement: str) -> DataFrame:
    """Run Spark SQL over the store's tables and the view vw_system_logs_clean."""
    setup.register_views(spark, store_path)
    return spark.sql(statement)


def run_stream(
    spark: SparkSession,
    stream: str,
    input_path: str,
    location: str,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a streaming query that updates a table from incoming Parquet files of requests."""
    return STREAMS[stream](
        read_request_stream(spark, input_path, files_per_batch), location, every
    )


COMMANDS = {
    "create-tables": create_tables,
    "import-tables": setup.import_tables,
    "attach-tables": setup.attach_tables,
    "load": ingest.run_etl,
    "file-status": lineage.file_status,
    "run-status": lineage.run_status,
    "rejects": lineage.rejects_by_line,
    "bulk-load": ingest.bulk_load_logs,
    "reset-and-reload": ingest.reset_and_reload,
    "recover-rejects": recovery.reject_replay,
    "undo-runs": rollback.undo_runs,
    "rollback-loads": rollback.rollback_loads,
    "audit": quality.constraint_violations,
    "archive": retention.archive_old_logs,
    "health-check": health.health_check,
    "endpoint-check": health.endpoint_check,
    "basic-report": reports.basic_analytics_report,
    "kpi-report": reports.kpi_report,
    "advanced-report": reports.advanced_analytics_report,
    "diagnostics-report": reports.diagnostics_report,
    "dashboard-feeds": reports.dashboard_feeds,
    "export-dashboard": reports.export_dashboard,
    "files-to-dashboard": reports.files_to_dashboard,
    "read-report": reports.read_report,
    "compact": maintenance.compact,
    "unused-folders": maintenance.unused_folders,
    "query": run_query,
    "sql": run_sql,
    "stream-ingest": start_ingest,
    "stream": run_stream,
    "finish-health-alerts": finish_health_alerts,
}


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def json_file(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text(encoding="utf-8"))


_CHOICES = {"query": QUERIES, "stream": STREAMS}
_OPTIONS = {
    "int": {"type": int, "metavar": "N", "help": "default: %(default)s"},
    "Iterable[str]": {
        "nargs": "+",
        "metavar": "NAME",
        "help": "names of the store's tables",
    },
    "Mapping[str, str]": {
        "type": json_file,
        "metavar": "FILE",
        "help": "a local file with one JSON object",
    },
    "datetime": {
        "type": datetime.fromisoformat,
        "metavar": "TIME",
        "help": "ISO time, UTC unless given; default: now",
    },
    "timedelta": {
        "type": seconds,
        "metavar": "SECONDS",
        "help": "default: work off what has arrived, then end",
    },
}


def _add_arguments(parser: argparse.ArgumentParser, func: Callable) -> None:
    _, *parameters = inspect.signature(func).parameters.values()
    for parameter in parameters:
        if (
            parameter.default is parameter.empty
            and parameter.annotation == "Iterable[str]"
        ):
            parser.add_argument(parameter.name, nargs="+")
        elif parameter.default is parameter.empty:
            choices = _CHOICES.get(parameter.name)
            parser.add_argument(
                parameter.name,
                choices=choices,
                metavar=parameter.name,
                help=choices and "%(choices)s",
            )
        else:
            option_kwargs = _OPTIONS[parameter.annotation.removesuffix(" | None")]
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                **option_kwargs,
            )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reqgauge", description="Analytics for HTTP request logs on Apache Spark."
    )
    parser.add_argument(
        "--rows", type=int, default=50, metavar="N", help="rows of the result to print"
    )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result to a new Parquet folder instead",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, func in COMMANDS.items():
        docstring = inspect.getdoc(func)
        _add_arguments(
            subparsers.add_parser(
                name, help=docstring.splitlines()[0], description=docstring
            ),
            func,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    command, max_rows, save_path = (
        args.pop(name) for name in ("command", "rows", "save")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reqgauge").setLevel(logging.INFO)

    match COMMANDS[command](SparkSession.getActiveSession() or build_session(), **args):
        case DataFrame() as df if save_path:
            df.write.parquet(save_path)
        case DataFrame() as df:
            df.show(max_rows, truncate=False)
        case TableSet() as store:
            count_table_rows(store.snapshot()).show(truncate=False)
        case StreamingQuery() as stream:
            stream.awaitTermination()
        case list() as lines:
            print(*lines, sep="\n")
        case result if result is not None:
            print(result)
