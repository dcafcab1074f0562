"""Load, audit and report on a retail star schema."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from starload.jobs import JOBS
from starload.model.retail import AUDIT_RULES, FEEDS, SALES
from starload.operators.rules import RuleCatalog, RuleError
from starload.plans.dimensions.dates import resolve_calendar_range, write_calendar
from starload.plans.landing.files import land_folder
from starload.plans.quality.catalog import build_default_catalog
from starload.plans.warehouse.backlog import BacklogLoad
from starload.plans.warehouse.incremental import DeliveryLoader, delivery_report
from starload.plans.warehouse.layers import create_missing_tables, reset
from starload.plans.warehouse.top_up import warehouse_top_up
from starload.plans.warehouse.validation import validate_mart
from starload.session import build_session
from starload.sources.catalog import register_views
from starload.sources.rule_store import RuleStore
from starload.sources.warehouse import ConcurrentCommitError, Warehouse
from starload.streaming.files import build_landing_pipeline
from starload.streaming.views import LIVE_VIEWS

SHOWN_ROWS = 50
FEEDS_BY_SUBJECT = {feed.subject: feed for feed in FEEDS}

# How to read a job's argument from text, by the annotation that it is declared with.
OPTION_TYPES: dict[str, Callable[[str], object]] = {
    "str": str,
    "int": int,
    "float": float,
    "date": date.fromisoformat,
    "datetime": datetime.fromisoformat,
    "Sequence[str]": lambda text: text.split(","),
    "Sequence[int]": lambda text: [int(item) for item in text.split(",")],
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starload").setLevel(logging.INFO)
    try:
        args.command(args)
    except (RuleError, ConcurrentCommitError) as error:
        raise SystemExit(f"starload: {error}") from error


def init(args: argparse.Namespace) -> None:
    """Create the missing layers and tables, and the starter rules if there are none."""
    warehouse = _open_warehouse(args)
    if args.reset:
        reset(warehouse)
    with warehouse.commit() as commit:
        create_missing_tables(commit)
        if not commit.locations(AUDIT_RULES):
            commit.replace(AUDIT_RULES, build_default_catalog().to_rows(commit.spark))
    _print_version(warehouse)


def land(args: argparse.Namespace) -> None:
    """Land the new CSV files of a feed, and list them with the refused ones first."""
    warehouse = _open_warehouse(args)
    with warehouse.commit() as commit:
        landed = land_folder(
            commit,
            FEEDS_BY_SUBJECT[args.feed],
            args.files,
            args.load_date,
            args.line_end,
        )
    _show(landed.verdicts.orderBy("bad_records", ascending=False))
    _print_version(warehouse)


def watch(args: argparse.Namespace) -> None:
    """Keep landing the CSV files that appear in a folder, each under the day it is seen, until stopped."""
    flow = build_landing_pipeline(
        _open_warehouse(args),
        FEEDS_BY_SUBJECT[args.feed],
        args.files,
        line_end=args.line_end,
    )
    flow.start(processingTime=args.every).awaitTermination()


def load(args: argparse.Namespace) -> None:
    """Load the landed feeds into the mart."""
    warehouse = _open_warehouse(args)
    feeds = {feed: warehouse.read(feed.delivered) for feed in FEEDS}
    catalog = _load_rule_catalog(args, warehouse)
    span = resolve_calendar_range(feeds[SALES], args.first, args.last)
    if args.by_delivery:
        DeliveryLoader(warehouse, feeds, catalog, quarantine=True).run()
        with warehouse.commit() as commit:
            write_calendar(commit, *span)
        _show(delivery_report(warehouse).orderBy("load_date", ascending=False))
    else:
        _show(
            BacklogLoad.checked(warehouse.spark, catalog).run(
                warehouse, feeds, datetime.now(), span
            )
        )
    _print_version(warehouse)


def top_up(args: argparse.Namespace) -> None:
    """Land the new CSV files of all feeds and load only their rows, in one commit."""
    warehouse = _open_warehouse(args)
    _show(
        warehouse_top_up(
            warehouse,
            args.inbox,
            _load_rule_catalog(args, warehouse),
            args.load_date,
            args.line_end,
        )
    )
    _print_version(warehouse)


def validate(args: argparse.Namespace) -> None:
    """Report over-long text in the mart, and facts and days that break their declarations, the worst first."""
    _write_or_show(
        validate_mart(_open_warehouse(args)).orderBy("violations", ascending=False),
        args.output,
    )


def sql(args: argparse.Namespace) -> None:
    """Query the warehouse in Spark SQL, naming tables as layer.table."""
    warehouse = _open_warehouse(args)
    register_views(warehouse)
    for name, resolve in LIVE_VIEWS.items():
        if name in args.query.lower():
            resolve(warehouse).createOrReplaceTempView(name)
    _write_or_show(warehouse.spark.sql(args.query), args.output)


def rollback(args: argparse.Namespace) -> None:
    """Make an earlier version of the warehouse current again."""
    warehouse = _open_warehouse(args)
    warehouse.roll_back(args.version)
    _print_version(warehouse)


def expired(args: argparse.Namespace) -> None:
    """List the folders that no version from the given one on needs. Nothing is deleted."""
    for folder in _open_warehouse(args).expired_folders(args.version):
        print(folder)


def jobs(_: argparse.Namespace) -> None:
    """List the jobs that `run` knows."""
    for name, job in JOBS.items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def run(args: argparse.Namespace) -> None:
    """Run one job over a folder of input tables."""
    job = JOBS[args.job]
    options = dict(_parse_job_option(args.job, setting) for setting in args.set)
    if args.warehouse:
        if "warehouse_dir" not in inspect.signature(job).parameters:
            raise SystemExit(f"starload: {args.job} writes to no warehouse")
        options["warehouse_dir"] = args.warehouse
    _write_or_show(job(build_session(args.master), args.input, **options), args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starload", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default, the one that spark-submit was given"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[[argparse.Namespace], None], needs_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        options = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        if needs_warehouse:
            options.add_argument(
                "--warehouse", required=True, help="root folder of the warehouse"
            )
        return options

    add(init).add_argument(
        "--reset",
        action="store_true",
        help="also empty all layers but the mart and the rules",
    )

    once = add(land)
    ongoing = add(watch)
    late = add(top_up)
    whole = add(load)
    for options in (once, ongoing):
        options.add_argument("feed", choices=FEEDS_BY_SUBJECT)
        options.add_argument("files", help="a folder of CSV files, or a pattern")
    late.add_argument(
        "inbox", help="a folder with subfolders customer, product and sales"
    )
    for options in (once, ongoing, late):
        options.add_argument(
            "--crlf",
            dest="line_end",
            action="store_const",
            const="\r\n",
            default="\n",
            help="records end in CR LF",
        )
    for options in (once, late):
        options.add_argument(
            "--load-date",
            type=date.fromisoformat,
            default=date.today(),
            help="default: today",
        )
    ongoing.add_argument(
        "--every", default="5 minutes", help="how often to look; default: %(default)s"
    )

    for options in (late, whole):
        options.add_argument(
            "--rules",
            help="root folder of a rule store; by default, the warehouse's own rules",
        )
    whole.add_argument(
        "--by-delivery",
        action="store_true",
        help="audit and load each new delivery on its own",
    )
    for end in ("first", "last"):
        whole.add_argument(
            f"--{end}",
            type=date.fromisoformat,
            help=f"the calendar's {end} day; default: by the sales",
        )

    querying = add(sql)
    checking = add(validate)
    running = add(run, needs_warehouse=False)
    for options in (querying, checking, running):
        options.add_argument(
            "--output",
            help="a new folder for the whole result, instead of showing its first rows",
        )
    querying.add_argument("query")
    running.add_argument("job", choices=JOBS, metavar="JOB")
    running.add_argument(
        "--input", required=True, help="folder with one <table>.parquet per input table"
    )
    running.add_argument(
        "--warehouse",
        help="where a job that writes keeps its tables; by default, scratch space",
    )
    running.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an argument of the job",
    )

    add(rollback).add_argument("version", type=int)
    add(expired).add_argument("version", type=int)
    add(jobs, needs_warehouse=False)
    return parser


def _parse_job_option(job: str, setting: str) -> tuple[str, object]:
    """NAME=VALUE as an argument of the job, typed by its annotation. Commas separate the items of a list."""
    name, _, text = setting.partition("=")
    parameters = dict(list(inspect.signature(JOBS[job]).parameters.items())[2:])
    if name not in parameters:
        raise SystemExit(
            f"starload: {job} takes {', '.join(parameters) or 'no arguments'}, not {name}"
        )
    try:
        return name, OPTION_TYPES[parameters[name].annotation.removesuffix(" | None")](
            text
        )
    except ValueError as error:
        raise SystemExit(f"starload: {setting}: {error}") from error


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(args.master), args.warehouse)


def _load_rule_catalog(args: argparse.Namespace, warehouse: Warehouse) -> RuleCatalog:
    return RuleStore(warehouse.spark, args.rules or warehouse.root).catalog()


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        _show(rows)


def _show(rows: DataFrame) -> None:
    rows.show(SHOWN_ROWS, truncate=False)


def _print_version(warehouse: Warehouse) -> None:
    print(f"{warehouse.root} is at version {warehouse.version}")
