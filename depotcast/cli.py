"""Command-line interface: ``python -m depotcast run | query | report | sql | list``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from depotcast import queries
from depotcast.errors import PlanningError
from depotcast.jobs.export import exported_kpis, report_orders
from depotcast.jobs.reports import saved_reports
from depotcast.jobs.run import STAGES, open_run
from depotcast.jobs.star_schema import answer_query_file, open_star_schema, save_answer
from depotcast.jobs.weekly_run import run_stages
from depotcast.session import build_session
from depotcast.settings import WITH_FOREST, ForestSettings, PlanningSettings

_USER_ERRORS = (
    PlanningError,
    AnalysisException,
    FileNotFoundError,
    FileExistsError,
    ValueError,
)
_MAX_DISPLAY_CHARS = 60


def _output_result(name: str, df: DataFrame, args: argparse.Namespace) -> None:
    """Write the full result to CSV or show its first rows, in the report's sort order if any."""
    if sort_order := report_orders().get(name):
        df = df.orderBy(sort_order)
    if args.csv:
        save_answer(df, f"{args.csv}/{name}")
    else:
        print(name)
        df.show(args.rows, truncate=_MAX_DISPLAY_CHARS)


def _run(args: argparse.Namespace) -> None:
    forest = ForestSettings(
        **{name: getattr(args, name) for name in asdict(WITH_FOREST.forest)}
    )
    settings = PlanningSettings(
        test_weeks=args.test_weeks,
        service_level=args.service_level,
        min_stock=args.min_stock,
        strict=args.strict,
        forest=None if args.moving_average else forest,
        export_rows_per_file=args.export_rows_per_file,
    )
    with open_run(
        build_session(args.master), args.input_dir, args.output_dir, settings
    ) as run:
        run_stages(run, args.stages, args.resume)
        if run.has_finished("export"):
            exported_kpis(run).show(truncate=_MAX_DISPLAY_CHARS)


def _run_query(args: argparse.Namespace) -> None:
    query = queries.discover_queries()[args.name]
    options = {"output_dir": args.output_dir} if args.output_dir else {}
    if options and "output_dir" not in inspect.signature(query).parameters:
        raise ValueError(f"{args.name} writes no tables; use --csv to save its result")
    _output_result(
        args.name, query(build_session(args.master), args.input_dir, **options), args
    )


def _run_reports(args: argparse.Namespace) -> None:
    reports = saved_reports(build_session(args.master), args.output_dir)
    if unknown := set(args.names) - set(reports):
        raise ValueError(
            f"Unknown reports {sorted(unknown)}; choose from {', '.join(reports)}"
        )
    for name in args.names or reports:
        _output_result(name, reports[name], args)


def _run_sql(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    if args.file:
        results = answer_query_file(spark, args.output_dir, args.file)
    else:
        open_star_schema(spark, args.output_dir)
        results = [spark.sql(args.statement)]
    for index, result_df in enumerate(results, start=1):
        _output_result(f"answer_{index}", result_df, args)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in queries.discover_queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "depotcast", description="Forecast demand and plan stock."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True)
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--rows", type=int, default=50, help="how many rows to show"
    )
    output_parser.add_argument(
        "--csv", metavar="FOLDER", help="save whole results there instead"
    )

    run = subparsers.add_parser("run", help="plan from raw tables to dashboard files")
    run.set_defaults(command=_run)
    run.add_argument("input_dir")
    run.add_argument("output_dir")
    run.add_argument(
        "--stages", nargs="+", choices=STAGES, default=STAGES, help="run only these"
    )
    run.add_argument(
        "--resume", action="store_true", help="reuse stages that have finished"
    )
    run.add_argument(
        "--strict", action="store_true", help="stop on rows that break a rule"
    )
    run.add_argument(
        "--moving-average", action="store_true", help="plan without a forest"
    )
    run.add_argument("--service-level", type=float, default=WITH_FOREST.service_level)
    run.add_argument("--test-weeks", type=int, default=WITH_FOREST.test_weeks)
    run.add_argument("--min-stock", type=int, default=WITH_FOREST.min_stock)
    run.add_argument(
        "--export-rows-per-file", type=int, default=WITH_FOREST.export_rows_per_file
    )
    for name, default in asdict(WITH_FOREST.forest).items():
        run.add_argument(f"--{name.replace('_', '-')}", type=int, default=default)

    query = subparsers.add_parser(
        "query", parents=[output_parser], help="run one query or job"
    )
    query.set_defaults(command=_run_query)
    query.add_argument("name", choices=queries.discover_queries(), metavar="name")
    query.add_argument("input_dir")
    query.add_argument("--output-dir", help="where a job keeps its tables")

    report = subparsers.add_parser(
        "report", parents=[output_parser], help="show a finished run's plan"
    )
    report.set_defaults(command=_run_reports)
    report.add_argument("output_dir")
    report.add_argument("names", nargs="*", help="the reports wanted; by default all")

    sql = subparsers.add_parser(
        "sql", parents=[output_parser], help="query a run's star schema"
    )
    sql.set_defaults(command=_run_sql)
    sql.add_argument("output_dir")
    source = sql.add_mutually_exclusive_group(required=True)
    source.add_argument("--statement")
    source.add_argument("--file", help="statements separated by semicolons")

    subparsers.add_parser("list", help="name all queries and jobs").set_defaults(
        command=_list_queries
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("depotcast").setLevel(logging.INFO)
    try:
        args.command(args)
    except _USER_ERRORS as exc:
        print(f"depotcast: {exc}", file=sys.stderr)
        return 1
    return 0
