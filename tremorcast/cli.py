"""Command-line interface. See `python -m tremorcast --help`."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tremorcast import queries
from tremorcast.operators.requests import SearchRules
from tremorcast.operators.serving import fetch
from tremorcast.plans.service import Refresh
from tremorcast.queries import inputs
from tremorcast.schema import HORIZON
from tremorcast.session import build_session
from tremorcast.sources.catalog import Workspace, list_superseded_versions
from tremorcast.sources.dataset import read_table
from tremorcast.sources.landing import Landing, StreamingJob
from tremorcast.streaming.quakes import QuakeCatalogIngest, LivePanel, ThresholdAlerts
from tremorcast.streaming.releases import ContinuousRelease
from tremorcast.streaming.replica import CellReplica
from tremorcast.streaming.searches import SearchAnswers, SearchDemand

_STREAMING_JOBS = (
    "downloads",
    "panel",
    "alerts",
    "answers",
    "demand",
    "replica",
    "releases",
)


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all built-in queries, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__):
        if module_info.name in ("inputs", "shared_sql"):
            continue
        module = import_module(f"{queries.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries_by_name[name] = function
    return dict(sorted(queries_by_name.items()))


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tremorcast").setLevel(logging.INFO)
    options.run(options)


def _list(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in available_queries().items():
        print(f"{name:28}{query.__doc__.splitlines()[0]}")


def _query(options: argparse.Namespace) -> None:
    """Run a built-in query and show or write its result."""
    result = available_queries()[options.name](
        build_session(options.master), options.data
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _refresh(options: argparse.Namespace) -> None:
    """Train, score and publish in a workspace; reuse a run ID to resume that run."""
    workspace = _open_workspace(options)
    spark = workspace.spark
    refresh = Refresh(workspace, options.run_id, options.horizon)
    states_df = read_table(spark, options.data, "us_states")
    if options.source == "downloads":
        refresh.from_downloads(read_table(spark, options.data, "feed_lines"), states_df)
    else:
        read_table(spark, options.data, "area_months").createOrReplaceTempView(
            "area_months"
        )
        refresh.from_history("area_months")
    if options.answer:
        rules = SearchRules.contiguous(states_df, last_year=options.horizon)
        refresh.answer(read_table(spark, options.data, "search_requests"), rules)
    print(refresh.report())


def _lookup(options: argparse.Namespace) -> None:
    """Fetch one area-month from a workspace's serving table."""
    workspace = _open_workspace(options)
    serving_df = workspace.spark.table(workspace.table("serving"))
    fetch(serving_df, options.area, options.year, options.month).show()


def _superseded(options: argparse.Namespace) -> None:
    """List the directories of superseded table versions, for a retention policy to expire."""
    workspace = _open_workspace(options)
    for table_name in options.tables:
        for path in list_superseded_versions(
            workspace.spark, workspace.table(table_name)
        ):
            print(path)


def _follow(options: argparse.Namespace) -> None:
    """Run a streaming job on files arriving in a landing directory; rerun the command to resume."""
    workspace = _open_workspace(options)
    job_dir = workspace.path(f"streams/{options.job}")
    job = _build_streaming_job(
        options.job, workspace, f"{job_dir}/output", options.data
    )
    landing = Landing(
        workspace.spark, options.landing, f"{job_dir}/progress", options.interval
    )
    job.follow(landing).awaitTermination()
    job.read().show(truncate=60)


def _build_streaming_job(
    name: str, workspace: Workspace, output_dir: str, data_dir: str
) -> StreamingJob:
    spark = workspace.spark
    serving_table = workspace.table("serving")
    match name:
        case "downloads":
            return QuakeCatalogIngest(spark, output_dir)
        case "panel":
            return LivePanel(spark, output_dir)
        case "alerts":
            return ThresholdAlerts(spark, output_dir, serving_table)
        case "answers":
            return SearchAnswers(
                spark, output_dir, serving_table, inputs.search_rules(spark, data_dir)
            )
        case "demand":
            return SearchDemand(spark, output_dir, inputs.search_rules(spark, data_dir))
        case "replica":
            return CellReplica(spark, output_dir)
        case "releases":
            return ContinuousRelease(workspace, inputs.panel(spark, data_dir))
    raise ValueError(f"unknown streaming job {name!r}")


def _open_workspace(options: argparse.Namespace) -> Workspace:
    return Workspace.open(
        build_session(options.master), options.workspace, options.database
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tremorcast")
    parser.add_argument(
        "--master", help="the Spark master, if the environment does not name one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_workspace_args(
        subparser: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        subparser.add_argument(
            "workspace", help="the folder for the service's tables and model"
        )
        subparser.add_argument(
            "--database", default="tremorcast", help="the tables' database"
        )
        return subparser

    add_command("list", _list)

    query = add_command("query", _query)
    query.add_argument("name", choices=available_queries(), metavar="name")
    query.add_argument("data", help="the folder of input tables")
    query.add_argument("--output", help="a new folder for the result as Parquet")

    refresh = add_workspace_args(add_command("refresh", _refresh))
    refresh.add_argument("data", help="the folder of input tables")
    refresh.add_argument("--run-id", required=True)
    refresh.add_argument(
        "--source", choices=["history", "downloads"], default="history"
    )
    refresh.add_argument(
        "--horizon", type=int, default=HORIZON, help="the last year to forecast"
    )
    refresh.add_argument(
        "--answer", action="store_true", help="also answer the logged searches"
    )

    follow = add_workspace_args(add_command("follow", _follow))
    follow.add_argument("data", help="the folder of input tables")
    follow.add_argument("job", choices=_STREAMING_JOBS)
    follow.add_argument("landing", help="the folder in which Parquet files arrive")
    follow.add_argument(
        "--interval", help='keep running and look this often, such as "1 minute"'
    )

    lookup = add_workspace_args(add_command("lookup", _lookup))
    lookup.add_argument("area")
    lookup.add_argument("year", type=int)
    lookup.add_argument("month", type=int)

    superseded = add_workspace_args(add_command("superseded", _superseded))
    superseded.add_argument("tables", nargs="+", help="such as serving and scored")
    return parser
