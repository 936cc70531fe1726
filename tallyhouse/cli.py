"""The command line: one command per job, for a scheduler or a person to call."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.billing.exports import EXPORTS
from tallyhouse.billing.outcomes import summarise_outcomes
from tallyhouse.catalog import discover_queries
from tallyhouse.functions.dates import DateSpan
from tallyhouse.payroll.extracts import read_sources
from tallyhouse.plans.billing_month import run_billing_month, get_run_folder
from tallyhouse.plans.ledger_week import run_ledger_week
from tallyhouse.plans.payroll_warehouse import run_payroll_warehouse
from tallyhouse.plans.practice_refresh import run_practice_refresh
from tallyhouse.plans.replication import run_replication
from tallyhouse.plans.streams import STREAMS, create_stream_job
from tallyhouse.session import build_session
from tallyhouse.settings import Settings
from tallyhouse.sources.warehouse import TableSpec

_MAX_DISPLAY_ROWS = 100

log = logging.getLogger(__name__)


def ledger(settings: Settings, args: Namespace) -> None:
    """Fetch the recent daily reports and reload the ledger's dimensions and fact."""
    run_ledger_week(
        settings.warehouse(),
        settings.property_list(),
        settings.report_api(),
        args.run_date,
        settings.get("ledger", "lookback_months"),
        args.tolerate_failures,
        **settings.optional("ledger", "batches", "stamp_all"),
    )


def practice(settings: Settings, args: Namespace) -> DataFrame:
    """Copy the client register's views and reload the tables built on them."""
    read = settings.database("practice").read_table
    return run_practice_refresh(settings.warehouse(), read, settings.tables("practice"))


def payroll(settings: Settings, args: Namespace) -> DataFrame:
    """Copy the payroll tables and load their dimensions."""
    sources = read_sources(settings.database("payroll"), settings.tables("payroll"))
    secrets = settings.optional("payroll", "keep_user_secrets")
    return run_payroll_warehouse(
        settings.warehouse(), sources, args.run_date, **secrets
    )


def billing(settings: Settings, args: Namespace) -> DataFrame:
    """Load payroll, bill the month before the run date and update the contracts."""
    warehouse = settings.warehouse()
    audit = run_billing_month(
        warehouse,
        read_sources(settings.database("payroll"), settings.tables("payroll")),
        settings.billing_api(),
        settings.tenants(),
        args.run_date,
        processing_date=date.today(),
        **settings.optional("billing", "batches"),
        **settings.optional("payroll", "keep_user_secrets"),
    )
    log.info(
        "The reports are in %s/%s",
        get_run_folder(warehouse, args.run_date).root,
        EXPORTS,
    )
    return summarise_outcomes(audit)


def replicate(settings: Settings, args: Namespace) -> DataFrame:
    """Copy the configured tables of a database to staging."""
    read = settings.database(args.database).read_table
    return run_replication(settings.warehouse(), read, settings.tables(args.database))


def publish(settings: Settings, args: Namespace) -> None:
    """Send a warehouse table, or a window of its days, to a database table."""
    rows = settings.warehouse().table(TableSpec(f"warehouse/{args.table}")).read()
    database = settings.database(args.database)
    if args.window:
        column, *days = args.window
        window = DateSpan(*map(date.fromisoformat, days))
        tenant = {"empresa": args.tenant} if args.tenant else {}
        database.replace_window(args.target, rows, column, window, **tenant)
    elif args.tenant:
        raise ValueError("One tenant's rows can only be replaced within a --window")
    elif args.recreate:
        database.replace_table(args.target, rows)
    else:
        database.reload_table(args.target, rows)


def superseded(settings: Settings, args: Namespace) -> None:
    """Print the paths that tables no longer need, for a retention job to remove."""
    for name in args.tables:
        for path in settings.warehouse().table(TableSpec(name)).superseded_paths():
            print(path)


def stream(settings: Settings, args: Namespace) -> None:
    """Apply the files that have arrived for a streaming job, once or continuously."""
    job = create_stream_job(settings.warehouse(), args.name, settings.get("inboxes"))
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        job.catch_up()


def build_parser() -> ArgumentParser:
    """The parser of all commands."""
    parser = ArgumentParser(prog="tallyhouse")
    commands = parser.add_subparsers(dest="command", required=True)

    def job(run: Callable, dated: bool = False) -> ArgumentParser:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        command.add_argument(
            "--settings", required=True, help="path of the TOML settings file"
        )
        if dated:
            command.add_argument("--run-date", required=True, type=date.fromisoformat)
        return command

    job(ledger, dated=True).add_argument(
        "--tolerate-failures",
        action="store_true",
        help="load the fact although requests failed",
    )
    job(practice)
    job(payroll, dated=True)
    job(billing, dated=True)
    job(replicate).add_argument("database")
    publishing = job(publish)
    for name in ("table", "database", "target"):
        publishing.add_argument(name)
    mode = publishing.add_mutually_exclusive_group()
    mode.add_argument(
        "--recreate", action="store_true", help="create or redefine the target"
    )
    mode.add_argument(
        "--window",
        nargs=3,
        metavar=("COLUMN", "FIRST", "LAST"),
        help="replace only these days",
    )
    publishing.add_argument(
        "--tenant", help="within the window, replace only this tenant's rows"
    )
    job(superseded).add_argument(
        "tables", nargs="+", help="such as warehouse/contract_state"
    )
    streaming = job(stream)
    streaming.add_argument("name", choices=STREAMS)
    streaming.add_argument(
        "--every", help="keep running, at an interval such as '5 minutes'"
    )

    commands.add_parser("queries", help="List the ready-made queries.")
    query = commands.add_parser(
        "query", help="Run a ready-made query on a folder of raw tables."
    )
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    if args.command == "queries":
        for name, query in discover_queries().items():
            print(f"{name}: {query.__doc__}")
    elif (
        result := _run(build_session(f"tallyhouse {args.command}"), args)
    ) is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)


def _run(spark: SparkSession, args: Namespace) -> DataFrame | None:
    if args.command != "query":
        return args.run(Settings(spark, args.settings), args)
    result = discover_queries()[args.name](spark, args.data_dir)
    if not args.output:
        return result
    result.write.parquet(args.output)
    return None
