"""Command-line interface with one subcommand per job, for use from a scheduler or a shell."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from poolstay.jobs import (
    analysis,
    campaigns,
    daily,
    decode,
    history,
    ingest,
    maintenance,
    marts,
    publish,
    routing,
)
from poolstay.operators.cursors import Pool
from poolstay.operators.logs import add_block_height
from poolstay.plans.catalog import all_queries
from poolstay.session import build_session
from poolstay.sources.exports import Exports
from poolstay.sources.warehouse import LAYERS, Warehouse
from poolstay.streaming import campaigns as campaign_streams
from poolstay.streaming import events as event_streams
from poolstay.streaming import logs as log_streams

_STREAMS = {
    "ingest-decode": log_streams.stream_ingest_decode,
    "block-time-join": log_streams.stream_block_time_join,
    "position-balances": log_streams.stream_position_balances,
    "campaign-inserts": campaign_streams.stream_campaign_inserts,
    "lp-positions": event_streams.stream_lp_positions,
    "hourly-swaps": event_streams.stream_hourly_swaps,
    "wallet-sessions": event_streams.stream_wallet_sessions,
}


@dataclass(frozen=True)
class _RunContext:
    """The Spark session and parsed options of a CLI invocation, with accessors for the configured resources."""

    spark: SparkSession
    options: argparse.Namespace

    @property
    def exports(self) -> Exports:
        return Exports(self.spark, self.options.exports, self.options.files_per_batch)

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse, dict(self.options.layer))

    @property
    def pool(self) -> Pool | None:
        return Pool(*self.options.pool) if self.options.pool else None


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand, print the first rows of its report, and return the exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32}{inspect.getdoc(query)}")
        return 0
    result = options.action(
        _RunContext(SparkSession.getActiveSession() or build_session(), options)
    )
    is_check = isinstance(result, marts.CheckOutcome)
    report_df = result.report.orderBy("passed") if is_check else result
    if report_df is not None and options.show:
        report_df.show(options.show, truncate=False)
    return int(is_check and not result.passed)


def _read_output(run: _RunContext) -> DataFrame:
    result_df = all_queries()[run.options.name](run.spark, run.options.exports)
    if run.options.output is None:
        return result_df
    result_df.write.parquet(run.options.output)
    return run.spark.read.parquet(run.options.output)


def _run_sql(run: _RunContext) -> DataFrame:
    marts.publish_views(run.warehouse)
    return run.spark.sql(run.options.statement)


def _retry_quarantined(run: _RunContext) -> DataFrame:
    return routing.retry_quarantined_logs(
        run.warehouse, add_block_height(run.exports.read("raw_blocks"))
    )


def _publish(run: _RunContext) -> DataFrame:
    return publish.publish_warehouse(
        run.spark, marts.publish_views(run.warehouse), run.options.to, run.options.jdbc
    )


def _parse_layer_name(text: str) -> tuple[str, str]:
    layer, separator, name = text.partition("=")
    if layer not in LAYERS or not separator:
        raise argparse.ArgumentTypeError(
            f"expected LAYER=NAME with a layer among {', '.join(LAYERS)}"
        )
    return layer, name


def _build_parser() -> argparse.ArgumentParser:
    exports_parser, warehouse_parser, pool_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    exports_parser.add_argument(
        "--exports", required=True, help="folder of exported tables"
    )
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    warehouse_parser.add_argument(
        "--layer",
        action="append",
        default=[],
        type=_parse_layer_name,
        metavar="LAYER=NAME",
        help="rename a layer",
    )
    pool_parser.add_argument(
        "--pool", nargs=2, metavar=("CHAIN", "ADDRESS"), help="only this pool"
    )

    parser = argparse.ArgumentParser(
        prog="poolstay", description="Retention analytics for liquidity pools."
    )
    parser.set_defaults(files_per_batch=None)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        summary: str,
        action: Callable[[_RunContext], object],
        *parents: argparse.ArgumentParser,
    ):
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=30,
            metavar="ROWS",
            help="rows of the report to print",
        )
        subparser.set_defaults(action=action)
        return subparser

    def add_load_command(
        name: str, summary: str, job: Callable[[Exports, Warehouse], object]
    ) -> None:
        add_command(
            name,
            summary,
            lambda run: job(run.exports, run.warehouse),
            exports_parser,
            warehouse_parser,
        )

    def add_pool_load_command(
        name: str,
        summary: str,
        job: Callable[[Exports, Warehouse, Pool | None], object],
    ) -> None:
        add_command(
            name,
            summary,
            lambda run: job(run.exports, run.warehouse, run.pool),
            exports_parser,
            warehouse_parser,
            pool_parser,
        )

    add_load_command(
        "take-over",
        "import the cursors, campaigns and events of an earlier deployment",
        history.take_over,
    )
    add_pool_load_command("ingest", "land new logs and blocks", ingest.ingest_increment)
    add_command(
        "decode",
        "decode landed logs",
        lambda run: decode.decode_increment(run.warehouse, run.pool),
        warehouse_parser,
        pool_parser,
    )
    add_pool_load_command(
        "daily", "ingest, then decode, with retries", daily.ingest_then_decode
    )
    add_command(
        "campaigns",
        "insert new reward campaigns",
        lambda run: campaigns.campaign_increment(
            run.exports, run.warehouse, run.options.url
        ),
        exports_parser,
        warehouse_parser,
    ).add_argument("--url", help="only the opportunity behind this URL")
    add_command(
        "build",
        "rebuild both marts",
        lambda run: marts.build_warehouse(run.warehouse),
        warehouse_parser,
    )
    add_command(
        "check",
        "run the data checks; exit with 1 on failure",
        lambda run: marts.run_checks(run.warehouse),
        warehouse_parser,
    )
    add_command(
        "report",
        "write the survival analysis of the LP mart",
        lambda run: analysis.survival_report(run.warehouse, run.options.address),
        warehouse_parser,
    ).add_argument("--address", help="only this pool address, on every chain")
    add_command(
        "refresh",
        "run everything from ingest to report",
        lambda run: daily.full_refresh(
            run.exports, run.warehouse, run.pool, run.options.url
        ),
        exports_parser,
        warehouse_parser,
        pool_parser,
    ).add_argument("--url", help="load only the campaigns behind this URL")
    add_command(
        "failures",
        "store the rows behind failed checks",
        lambda run: marts.store_failures(run.warehouse),
        warehouse_parser,
    )
    publish_parser = add_command(
        "publish",
        "publish the marts and staging models as plain Parquet",
        _publish,
        warehouse_parser,
    )
    publish_parser.add_argument(
        "--to", required=True, metavar="FOLDER", help="where other tools read them"
    )
    publish_parser.add_argument(
        "--jdbc", metavar="URL", help="also copy both marts to this database"
    )
    add_command(
        "retry",
        "decode quarantined logs whose blocks have arrived",
        _retry_quarantined,
        exports_parser,
        warehouse_parser,
    )
    add_load_command(
        "recover",
        "backfill events whose logs arrived late",
        maintenance.recover_late_logs,
    )
    add_command(
        "compact",
        "remove repeated events",
        lambda run: maintenance.compact_decoded_events(run.warehouse),
        warehouse_parser,
    )
    add_command(
        "sql", "query the staging views and marts", _run_sql, warehouse_parser
    ).add_argument("statement")

    stream_parser = add_command(
        "stream",
        "process the files that have arrived since the stream last ran",
        lambda run: _STREAMS[run.options.name](run.exports, run.warehouse),
        exports_parser,
        warehouse_parser,
    )
    stream_parser.add_argument("name", choices=_STREAMS)
    stream_parser.add_argument(
        "--files-per-batch",
        type=int,
        help="at most this many files of a table in one batch",
    )

    query_parser = add_command(
        "query",
        "run a ready-made query on exported tables",
        _read_output,
        exports_parser,
    )
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="see the list command"
    )
    query_parser.add_argument(
        "--output", help="also write the result to this new Parquet folder"
    )
    subparsers.add_parser("list", help="list the ready-made queries")
    return parser
