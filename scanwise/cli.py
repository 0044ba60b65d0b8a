"""Command-line interface for running the full advisor, individual stages and reports."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from datetime import datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession

from scanwise.plans import (
    advice,
    analysis,
    catalog,
    flows,
    forecasts,
    ingest,
    reports,
    runs,
    scripts,
    stages,
    streams,
)
from scanwise.plans.advisor import Advisor, StepFailedError
from scanwise.session import build_session
from scanwise.settings import Settings
from scanwise.sources.database import Database
from scanwise.sources.extract import Source, extract_catalog, extract_query_log
from scanwise.sources.landing import AVRO, PARQUET, Landing
from scanwise.sources.publish import load_database, publish
from scanwise.sources.tables import Progress, UnfinishedRunError

_LOGGER = logging.getLogger("scanwise")
_FORMATS = {"parquet": PARQUET, "avro": AVRO}
_JOB_MODULES = (
    ingest,
    analysis,
    reports,
    advice,
    catalog,
    flows,
    forecasts,
    runs,
    scripts,
    streams,
)

# Maps each command to its help text and space-separated option groups.
_COMMANDS = {
    "run": (
        "run every step, from archiving to advice",
        "source work datasets window sql settings",
    ),
    "archive": ("move the landing folder's contents to the archive", "work"),
    "extract-catalog": ("land the newest catalog snapshot", "source work datasets"),
    "extract-log": (
        "land the query history of a time window",
        "source work window batch",
    ),
    "load": ("store the landed files as one typed table each", "work exports"),
    "load-database": ("load a source into a JDBC database", "source database"),
    "unify": (
        "build the unified log and catalog from the landed files",
        "work exports",
    ),
    "analyse": ("analyse the text of every statement", "work"),
    "recommend": ("build the recommendation tables", "work settings"),
    "publish": ("copy a finished run's results to a JDBC database", "work database"),
    "sql": ("run your own SQL scripts over the stored tables", "scripts work settings"),
    "job": ("run one job by name and show or write its result", "job source settings"),
    "jobs": ("list the jobs", ""),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in jobs().items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _LOGGER.setLevel(logging.INFO)
    try:
        return _execute_command(
            SparkSession.getActiveSession() or build_session(), args
        )
    except (StepFailedError, UnfinishedRunError):
        _LOGGER.exception("The command stopped")
        return 1


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all ``job(spark, source, ...)`` functions in the ``plans`` package, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and inspect.getmodule(job) is module
        and list(inspect.signature(job).parameters)[:2] == ["spark", "source"]
    }


def _execute_command(spark: SparkSession, args: argparse.Namespace) -> int:
    source = _create_source(spark, args) if "source" in args else None
    advisor = Advisor(spark, args.work_dir) if getattr(args, "work_dir", None) else None
    settings = Settings(
        **{f.name: getattr(args, f.name) for f in fields(Settings) if f.name in args}
    )
    match args.command:
        case "run":
            advisor.run(
                source,
                settings,
                args.datasets,
                args.start,
                args.end,
                args.input_sql,
                args.output_sql,
            )
        case "archive":
            advisor.archive.take_from(advisor.landing)
        case "extract-catalog":
            extract_catalog(source, advisor.landing, args.datasets)
        case "extract-log":
            extract_query_log(
                source, advisor.landing, args.start, args.end, args.batch_id
            )
        case "load":
            advisor.tables.write_all(_load_staged_tables(advisor, args))
        case "load-database":
            load_database(source, _create_database(spark, args)).show(truncate=False)
        case "publish":
            publish(advisor.tables, _create_database(spark, args)).show(truncate=False)
        case "unify":
            stages.unify_tables(_load_staged_tables(advisor, args), advisor.tables)
        case "analyse":
            stages.analyse(advisor.tables)
        case "recommend":
            advisor.recommend(settings, _LOGGER.warning)
            advisor.tables.mark(Progress.COMPLETE)
        case "sql":
            return _run_sql(spark, args, settings)
        case "job":
            _run_job(source, args, settings)
    return 0


def _create_source(spark: SparkSession, args: argparse.Namespace) -> Source:
    analysed_tables = (
        Advisor(spark, args.reuse).tables if getattr(args, "reuse", None) else None
    )
    return Source(spark, args.source, _jdbc_options(args, "source_"), analysed_tables)


def _create_database(spark: SparkSession, args: argparse.Namespace) -> Database:
    return Database(spark, args.url, **_jdbc_options(args, ""))


def _jdbc_options(args: argparse.Namespace, prefix: str) -> dict[str, str]:
    user, password_env, connections, extra_options = (
        getattr(args, prefix + name)
        for name in ("user", "password_env", "connections", "jdbc_option")
    )
    base_options = {
        "user": user,
        "password": password_env and os.environ[password_env],
        "numPartitions": connections,
    }
    provided_options = {
        key: str(value) for key, value in base_options.items() if value is not None
    }
    return provided_options | dict(option.split("=", 1) for option in extra_options)


def _load_staged_tables(
    advisor: Advisor, args: argparse.Namespace
) -> dict[str, DataFrame]:
    if not args.landing and args.format == "parquet":
        return advisor.load()
    landing_dir = args.landing or advisor.landing.root.uri
    return stages.load(Landing(advisor.spark, landing_dir, _FORMATS[args.format]))


def _run_sql(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> int:
    def load_tables(session: SparkSession) -> dict[str, DataFrame]:
        return Advisor(session, args.work_dir).all_tables()

    sql_scripts = scripts.scripts_in_folder(
        spark, f"{args.scripts}/{args.mode}", args.mode
    )
    report_df = scripts.run_scripts(
        spark, args.mode, sql_scripts, load_tables, args.work_dir, settings
    )
    report_df.show(len(sql_scripts) or 1, truncate=False)
    return 0 if report_df.filter("status != 'OK'").isEmpty() else 1


def _run_job(source: Source, args: argparse.Namespace, settings: Settings) -> None:
    job = jobs()[args.name]
    available_kwargs = {"work_dir": args.work_dir, "settings": settings}
    job_kwargs = {
        name: available_kwargs[name]
        for name in inspect.signature(job).parameters
        if name in available_kwargs
    }
    result_df = job(source.spark, source, **job_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="scanwise", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (help_text, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for option in options.split():
            _add_option(subparser.add_argument, option)
    return parser


def _add_option(add: Callable[..., object], option: str) -> None:
    match option:
        case "source":
            add(
                "--source", required=True, help="folder of Parquet exports, or JDBC URL"
            )
            _add_connection_options(add, "--source-")
        case "work":
            add(
                "--work-dir",
                required=True,
                help="shared folder for extracts, tables and logs",
            )
        case "datasets":
            add("--datasets", nargs="+", help="extract only these datasets")
        case "window":
            add(
                "--start",
                type=datetime.fromisoformat,
                help="earliest job start, included",
            )
            add("--end", type=datetime.fromisoformat, help="latest job start, excluded")
        case "batch":
            add(
                "--batch-id",
                type=int,
                help="extract this batch again and leave the others",
            )
        case "exports":
            add("--landing", help="load this folder instead of the work folder's own")
            add(
                "--format",
                choices=_FORMATS,
                default="parquet",
                help="default: %(default)s",
            )
        case "database":
            add("--url", required=True, help="JDBC URL of the target database")
            _add_connection_options(add, "--")
        case "sql":
            add(
                "--input-sql",
                metavar="FOLDER",
                help="scripts to run before the analysis",
            )
            add(
                "--output-sql",
                metavar="FOLDER",
                help="scripts to run after the recommendations",
            )
        case "scripts":
            add("mode", choices=scripts.MODES)
            add("--scripts", required=True, help="folder that holds input/ and output/")
        case "job":
            add("name", choices=jobs(), metavar="name", help="see the command 'jobs'")
            add("--work-dir", help="where a job that stores tables keeps them")
            add(
                "--reuse",
                metavar="WORK_DIR",
                help="start from the tables of this finished advisor run",
            )
            add("--output", help="write the result to this new Parquet folder")
        case "settings":
            today = datetime.combine(datetime.now(timezone.utc).date(), time())
            for name, default in asdict(Settings(as_of=today)).items():
                parse = datetime.fromisoformat if name == "as_of" else int
                add(
                    "--" + name.replace("_", "-"),
                    type=parse,
                    default=default,
                    help="default: %(default)s",
                )


def _add_connection_options(add: Callable[..., object], prefix: str) -> None:
    add(f"{prefix}user", help="database user")
    add(
        f"{prefix}password-env",
        metavar="VARIABLE",
        help="environment variable that holds the password",
    )
    add(f"{prefix}connections", type=int, help="most connections at a time; default: 8")
    add(
        f"{prefix}jdbc-option",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="any Spark JDBC option",
    )
