"""Command-line interface: ``python -m strikelens <command>``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from strikelens.jobs.capacity import run_capacity_test
from strikelens.jobs.screen import (
    run_market_state,
    run_option_screen,
    run_volume_spikes,
)
from strikelens.jobs.workbook_loader import WorkbookLoader
from strikelens.operators.sheets import SheetOptions
from strikelens.plans import (
    chain,
    ingest,
    loads,
    models,
    prices,
    runs,
    screen,
    streams,
    volume,
)
from strikelens.plans.inputs import MarketData
from strikelens.session import build_session
from strikelens.settings import RISK_FREE_RATE, RiskRules
from strikelens.sources.publishing import restore_run
from strikelens.sources.sinks import OutputSnapshot, write_csv, write_table
from strikelens.sources.workbooks import scan_workbooks
from strikelens.workspace import scratch_space


def get_named_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in queries and jobs, keyed by name."""
    return {
        name: plan
        for module in (
            ingest,
            prices,
            screen,
            volume,
            chain,
            models,
            runs,
            loads,
            streams,
        )
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }


def _screen(spark: SparkSession, args: argparse.Namespace) -> None:
    rules = RiskRules(
        **{field.name: getattr(args, field.name) for field in fields(RiskRules)}
    )
    options = SheetOptions(keep_sign=args.keep_sign, keep_extras=args.keep_extras)
    run_option_screen(
        spark, args.workbooks, args.volume, args.output, rules, args.rate, options
    )
    OutputSnapshot(spark, args.output).table("top_risk").orderBy("pos").show(
        truncate=False
    )


def _market_state(spark: SparkSession, args: argparse.Namespace) -> None:
    run_market_state(spark, args.workbooks, args.output)


def _volume_spikes(spark: SparkSession, args: argparse.Namespace) -> None:
    run_volume_spikes(spark, args.volume, args.output)


def _load_workbooks(spark: SparkSession, args: argparse.Namespace) -> None:
    loader = WorkbookLoader(spark, args.output)
    loader.load(scan_workbooks(spark, args.workbooks))
    loader.ledger.read().groupBy("kind", "status").count().orderBy(
        "kind", "status"
    ).show()


def _capacity(spark: SparkSession, args: argparse.Namespace) -> None:
    run_capacity_test(
        MarketData(spark, args.data).attached_quotes(), args.output
    ).show()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    plan = get_named_plans()[args.name]
    writes_tables = "output" in inspect.signature(plan).parameters
    result = plan(
        spark, args.data, **({"output": args.output} if writes_tables else {})
    )
    if args.output:
        (write_csv if args.csv else write_table)(result, args.output, "result")
    else:
        result.show(truncate=False)


def _locate(spark: SparkSession, args: argparse.Namespace) -> None:
    print(OutputSnapshot(spark, args.output).locate(args.table))


def _history(spark: SparkSession, args: argparse.Namespace) -> None:
    for run_id, state, run_dir in OutputSnapshot(spark, args.output).history():
        print(f"{run_id}  {state:11}  {run_dir}")


def _restore(spark: SparkSession, args: argparse.Namespace) -> None:
    restore_run(spark, args.output, args.earlier)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="strikelens", description="Risk screening of options."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    path_help = {
        "workbooks": "folder of price/<ticker>/*.xlsx and chain/<ticker>/*.xlsx",
        "volume": "folder of volume report CSV files",
        "output": "folder of the results",
        "data": "folder of the Parquet input tables",
    }

    def add_command(
        name: str, handler: Callable, summary: str, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(
                f"--{path_arg}", required=True, help=path_help[path_arg]
            )
        return subparser

    screen_parser = add_command(
        "screen", _screen, "run the whole screen", "workbooks", "volume", "output"
    )
    screen_parser.add_argument(
        "--rate", type=float, default=RISK_FREE_RATE, help="default: %(default)s"
    )
    screen_parser.add_argument(
        "--keep-sign", action="store_true", help="keep minus signs in chain sheets"
    )
    screen_parser.add_argument(
        "--keep-extras", action="store_true", help="export further sheet columns"
    )
    for field in fields(RiskRules):
        option = f"--{field.name.replace('_', '-')}"
        screen_parser.add_argument(
            option, type=float, default=field.default, help="default: %(default)s"
        )
    add_command(
        "market-state",
        _market_state,
        "work out spot and volatility",
        "workbooks",
        "output",
    )
    add_command(
        "volume-spikes",
        _volume_spikes,
        "find spikes in option volume",
        "volume",
        "output",
    )
    add_command(
        "load-workbooks",
        _load_workbooks,
        "load new workbooks once",
        "workbooks",
        "output",
    )
    add_command(
        "capacity",
        _capacity,
        "time the scoring of ever larger chains",
        "data",
        "output",
    )

    query_parser = add_command("query", _query, "run a ready-made query or job", "data")
    query_parser.add_argument(
        "name", choices=get_named_plans(), metavar="name", help="see the list command"
    )
    query_parser.add_argument(
        "--output", help="folder to write to; without it the first rows are shown"
    )
    query_parser.add_argument(
        "--csv", action="store_true", help="write the result as CSV, not Parquet"
    )
    subparsers.add_parser("list", help="list the ready-made queries and jobs")

    locate_parser = add_command(
        "locate", _locate, "print the folder with a table's current files", "output"
    )
    locate_parser.add_argument(
        "table", nargs="?", default="", help="none for a folder's only table"
    )
    add_command("history", _history, "list the runs in an output folder", "output")
    restore_parser = add_command(
        "restore", _restore, "publish an earlier run again", "output"
    )
    restore_parser.add_argument(
        "earlier", metavar="run", help="see the history command"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, plan in get_named_plans().items():
            print(f"{name:27} {inspect.getdoc(plan).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("strikelens").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_space(spark):
        args.run(spark, args)
