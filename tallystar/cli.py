"""The command line: ``python -m tallystar <command>``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallystar.functions.codes import STANDARD_CODES, ListedCodes
from tallystar.jobs import discover_jobs, get_job_settings, parse_settings
from tallystar.model import FEEDS, feeds_with_headers
from tallystar.plans.loading.database import stage_in_database
from tallystar.plans.loading.intake import stage_files
from tallystar.plans.loading.serving import export_star, publish_star
from tallystar.plans.loading.star import LoadOptions, OnViolation, Star, ViolationError
from tallystar.plans.loading.warehouse import (
    LoadReport,
    build_star,
    load_warehouse,
    take_over_database,
)
from tallystar.plans.upkeep.withdrawals import withdraw_files
from tallystar.session import build_session
from tallystar.sources.archive import archive_landing
from tallystar.sources.catalog import register_views
from tallystar.sources.database import Database
from tallystar.sources.dataset import Dataset
from tallystar.sources.landing import Landing
from tallystar.sources.store import Snapshot, Store
from tallystar.streaming.live import LIVE_JOBS, watch_landing

_FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}


def _options(spark: SparkSession, args: argparse.Namespace) -> LoadOptions:
    codes = (
        ListedCodes.from_table(spark.read.parquet(args.codes))
        if args.codes
        else STANDARD_CODES
    )
    return LoadOptions(args.on_violation, codes, args.look_up_codes)


def _parse_key_values(texts: Iterable[str]) -> dict[str, str]:
    """Texts of the form ``name=value``, by name."""
    return {
        name.strip(): value
        for name, _, value in (text.partition("=") for text in texts)
        if name.strip()
    }


def _create_database(spark: SparkSession, args: argparse.Namespace) -> Database:
    lines = args.properties.read_text().splitlines() if args.properties else []
    return Database(spark, args.url, _parse_key_values(lines), args.connections)


def _create_landing(spark: SparkSession, args: argparse.Namespace) -> Landing:
    return Landing(spark, args.landing, args.pieces)


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Snapshot:
    stored = Store(spark, args.warehouse).snapshot()
    if not stored.tables:
        raise FileNotFoundError(f"there is no warehouse in {args.warehouse}")
    return stored


def _print_report(report: LoadReport) -> int:
    for (feed, file_name), (rows, malformed) in report.files.items():
        print(f"{feed}/{file_name}: {rows} rows staged, {malformed} lines malformed")
    for feed, file_name in report.refused:
        print(f"{feed}/{file_name}: refused")
    for table, rows in (report.added | report.rejected).items():
        print(f"{table}: {rows} rows added")
    print(f"done in {report.seconds:.1f} seconds")
    return 1 if report.refused else 0


def _deliver(result: DataFrame, args: argparse.Namespace) -> int:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)
    return 0


def _load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Stage the new files of a landing folder and add them to a warehouse's star."""
    files = {"processed": args.processed, "skip_headers": args.skip_headers}
    return _print_report(
        load_warehouse(
            spark,
            _create_landing(spark, args),
            args.warehouse,
            _options(spark, args),
            **files,
        )
    )


def _stage(spark: SparkSession, args: argparse.Namespace) -> int:
    """Stage the new files of a landing folder, and leave the star to a later load or build."""
    feeds = feeds_with_headers(args.skip_headers)
    stage_files(
        spark,
        _create_landing(spark, args),
        args.warehouse,
        feeds=feeds,
        processed=args.processed,
    )
    return 0


def _forward(spark: SparkSession, args: argparse.Namespace) -> int:
    """Append the new files of a landing folder to the staging tables of a relational database."""
    feeds = feeds_with_headers(args.skip_headers)
    stage_in_database(
        _create_database(spark, args),
        _create_landing(spark, args),
        args.out,
        feeds=feeds,
        processed=args.processed,
    )
    return 0


def _build(spark: SparkSession, args: argparse.Namespace) -> int:
    """Bring a warehouse's star up to date with the staging tables of a dataset, which may be the warehouse itself."""
    is_own = str(Store(spark, args.data).root) == str(Store(spark, args.warehouse).root)
    staging = {} if is_own else Dataset(spark, args.data).staging
    return _print_report(
        build_star(spark, staging, args.warehouse, _options(spark, args))
    )


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> int:
    """Remove the rows and facts of files that were loaded by mistake."""
    files = [file.partition("/")[::2] for file in args.files]
    return _deliver(
        withdraw_files(spark, _warehouse(spark, args).root, files, args.loaded_on), args
    )


def _take_over(spark: SparkSession, args: argparse.Namespace) -> int:
    """Start a new warehouse from the staging tables of a relational database."""
    return _print_report(
        take_over_database(
            _create_database(spark, args),
            args.warehouse,
            _options(spark, args),
            args.schema,
        )
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> int:
    """Bring a copy of the star in a relational database up to date."""
    export_star(_warehouse(spark, args), _create_database(spark, args))
    return 0


def _publish(spark: SparkSession, args: argparse.Namespace) -> int:
    """Bring a copy of the star in a database of Spark's catalog up to date."""
    publish_star(_warehouse(spark, args), args.database)
    return 0


def _watch(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run streaming jobs on the files of a landing folder: until they have caught up, or for good."""
    store = Store(spark, args.out)
    queries = [
        watch_landing(
            job, _create_landing(spark, args), store, args.every, args.skip_headers
        )
        for job in args.jobs
    ]
    # Waiting for each in turn lets the failure of any one end the command.
    while queries:
        queries = [query for query in queries if not query.awaitTermination(timeout=1)]
    return 0


def _archive(spark: SparkSession, args: argparse.Namespace) -> int:
    """Keep the files of a landing folder as tables, which the file audits read."""
    print(archive_landing(spark, _create_landing(spark, args), args.archive).root)
    return 0


def _compact(spark: SparkSession, args: argparse.Namespace) -> int:
    """Merge the small files that many loads left in some tables, and list the folders that are no longer needed."""
    store = Store(spark, _warehouse(spark, args).root)
    for table in args.tables:
        store.compact(table)
    print(*store.unused_folders(), sep="\n")
    return 0


def _check(spark: SparkSession, args: argparse.Namespace) -> int:
    """List what breaks a primary or foreign key of a warehouse's star, and fail if anything does."""
    violations = Star(_warehouse(spark, args)).key_violations()
    if violations.isEmpty():
        print("all keys hold")
        return 0
    _deliver(violations, args)
    return 1


def _summarize(spark: SparkSession, args: argparse.Namespace) -> int:
    """Count and sum a fact by its own columns and by attributes of its dimensions."""
    star = Star(_warehouse(spark, args))
    star = star.in_months(*args.months) if args.months else star
    return _deliver(
        star.summarize(_FEEDS_BY_NAME[args.fact], args.by, args.totals), args
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run Spark SQL over the tables of a warehouse."""
    register_views(_warehouse(spark, args))
    return _deliver(spark.sql(args.query), args)


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run one job on a dataset or a warehouse."""
    return _deliver(
        discover_jobs()[args.job](spark, args.data, **args.job_arguments), args
    )


def _build_job_kwargs(args: argparse.Namespace) -> dict[str, object]:
    job = discover_jobs().get(args.job)
    if job is None:
        raise ValueError(f"no job {args.job!r}; see the jobs command")
    if args.out and "out" not in inspect.signature(job).parameters:
        raise ValueError(f"{args.job} writes no tables; use --save for its result")
    return parse_settings(job, _parse_key_values(args.set)) | (
        {"out": args.out} if args.out else {}
    )


def _print_jobs() -> int:
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        for setting, default in get_job_settings(job).items():
            print(
                f"{'':32}--set {setting}={','.join(map(str, default)) if isinstance(default, tuple) else default}"
            )
    return 0


def _build_parser() -> argparse.ArgumentParser:
    loading, landed, reading, moving, connecting, showing = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    loading.add_argument(
        "--on-violation",
        type=OnViolation,
        choices=list(OnViolation),
        default=OnViolation.FAIL,
    )
    loading.add_argument(
        "--codes",
        help="a Parquet table of kind, code and code_id, for another code list",
    )
    loading.add_argument(
        "--look-up-codes", action="store_true", help="give unlisted codes a key too"
    )
    landed.add_argument(
        "--pieces",
        action="store_true",
        help="take piece-<number>--<name> as a part of <name>",
    )
    moving.add_argument("--processed", help="move consumed files to this folder")
    reading.add_argument(
        "--skip-headers",
        action="store_true",
        help="pass over lines that spell the column names",
    )
    connecting.add_argument(
        "--properties",
        type=Path,
        help="a file of name=value lines for JDBC, such as the login",
    )
    connecting.add_argument(
        "--connections", type=int, default=8, help="how many to open per table"
    )
    showing.add_argument(
        "--save", help="write the whole result to this new Parquet folder"
    )
    showing.add_argument(
        "--rows", type=int, default=20, help="how many rows to print otherwise"
    )

    parser = argparse.ArgumentParser(
        prog="tallystar", description="A payments warehouse on Apache Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser(
        "jobs", help="List the jobs that run knows, with their settings."
    )

    def command(
        action: Callable, positionals: list[str], *shared: argparse.ArgumentParser
    ):
        name = action.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(name, help=action.__doc__, parents=shared)
        added.set_defaults(action=action)
        for positional in positionals:
            added.add_argument(positional)
        return added

    command(_load, ["landing", "warehouse"], loading, landed, reading, moving)
    command(_stage, ["landing", "warehouse"], landed, reading, moving)
    command(_forward, ["landing", "url", "out"], landed, reading, moving, connecting)
    command(_build, ["data", "warehouse"], loading)
    withdraw = command(_withdraw, ["warehouse"], showing)
    withdraw.add_argument("files", nargs="+", metavar="FEED/FILE")
    withdraw.add_argument(
        "--loaded-on", type=date.fromisoformat, help="only the deliveries of this day"
    )
    take_over = command(_take_over, ["url", "warehouse"], loading, connecting)
    take_over.add_argument(
        "--schema", help="the database schema that holds the staging tables"
    )
    command(_export, ["warehouse", "url"], connecting)
    command(_publish, ["warehouse", "database"])
    watch = command(_watch, ["landing", "out"], landed, reading)
    watch.add_argument("jobs", nargs="+", choices=LIVE_JOBS)
    watch.add_argument(
        "--every",
        help="keep running, and look for files this often, such as '1 minute'",
    )
    command(_archive, ["landing", "archive"], landed)
    command(_compact, ["warehouse"]).add_argument("tables", nargs="*")
    command(_check, ["warehouse"], showing)
    summarize = command(_summarize, ["warehouse"], showing)
    summarize.add_argument("fact", choices=_FEEDS_BY_NAME)
    summarize.add_argument(
        "--by", nargs="+", required=True, help="such as is_fraud or payment_date.anio"
    )
    summarize.add_argument("--totals", choices=["rollup", "cube"])
    summarize.add_argument(
        "--months",
        nargs=2,
        type=int,
        metavar="YYYYMM",
        help="the first and last payment month",
    )
    command(_sql, ["warehouse", "query"], showing)
    run = command(_run, ["job", "data"], showing)
    run.add_argument("--out", help="where a job that writes tables keeps them")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change a setting of the job",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns 0, or 1 if input was refused, a folder is not as expected or a check failed."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        return _print_jobs()
    if args.command == "run":
        try:
            args.job_arguments = _build_job_kwargs(args)
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallystar").setLevel(logging.INFO)
    try:
        return args.action(SparkSession.getActiveSession() or build_session(), args)
    except ViolationError as error:
        print(f"nothing was loaded: {error}", file=sys.stderr)
    except (FileExistsError, FileNotFoundError) as error:
        print(error, file=sys.stderr)
    return 1
