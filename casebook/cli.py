"""Command-line interface for listing jobs, running a job and loading a folder of archives."""

import argparse
import inspect
import re
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casebook.plans import loading, quality, reports, storage, streams, surveillance
from casebook.register.incremental import LOAD_LOG, load_new_archives
from casebook.register.run import run_register
from casebook.register.schema import ARCHIVE_MEMBER, REJECT_TERMS, REPORT_YEARS
from casebook.sources.catalog import Database, ensure_database


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public job functions of the plan modules, keyed by name."""
    return {
        name: job
        for module in (loading, storage, quality, reports, surveillance, streams)
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Cluster settings come from `spark-submit` or `spark-defaults.conf`."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="casebook", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)

    describe = subparsers.add_parser("describe", help="say what a job returns and why")
    describe.add_argument("job", choices=get_jobs(), metavar="job")
    describe.set_defaults(command=_describe)

    run = subparsers.add_parser("run", help="run a job on a folder of Parquet tables")
    run.add_argument("job", choices=get_jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--output", help="a new folder for the result; without it, show some rows"
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter that `describe` lists; repeat it for a list; give years as FIRST-LAST",
    )
    _add_database_options(run, required=False)
    run.set_defaults(command=_run)

    load = subparsers.add_parser(
        "load", help="load a folder of ZIP archives and print the reports"
    )
    load.add_argument("folder")
    load.add_argument(
        "--member", default=ARCHIVE_MEMBER, help="the file to read in each archive"
    )
    load.add_argument(
        "--plain",
        dest="member",
        action="store_const",
        const=None,
        help="the files are not zipped",
    )
    load.add_argument(
        "--reject", nargs="*", default=REJECT_TERMS, help="patterns of corrupt keys"
    )
    load.add_argument(
        "--years", nargs=2, type=int, default=REPORT_YEARS, metavar=("FIRST", "LAST")
    )
    load.add_argument(
        "--incremental", action="store_true", help="add only the new archives"
    )
    _add_database_options(load, required=True)
    load.set_defaults(command=_load)

    superseded = subparsers.add_parser(
        "superseded", help="list a database's folders to be expired"
    )
    _add_database_options(superseded, required=True)
    superseded.set_defaults(command=_superseded)
    return parser


def _add_database_options(parser: argparse.ArgumentParser, required: bool) -> None:
    parser.add_argument(
        "--database", required=required, help="the database to store tables in"
    )
    parser.add_argument(
        "--location", help="its folder, if it is new; by default the warehouse"
    )
    parser.add_argument(
        "--format", default="parquet", help="the file format of its tables"
    )


def _list(_: argparse.Namespace) -> None:
    for name, job in get_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _describe(options: argparse.Namespace) -> None:
    job = get_jobs()[options.job]
    print(inspect.getdoc(job))
    for name, default in _get_default_params(job).items():
        print(f"\nParameter {name}, by default {default}")


def _run(options: argparse.Namespace) -> None:
    job = get_jobs()[options.job]
    if options.database and "database" not in inspect.signature(job).parameters:
        raise SystemExit(f"{options.job} stores no tables; use --output for its result")
    job_params = _parse_job_params(job, options.set)
    if options.database:
        job_params["database"] = _open_database(options)
    result_df = job(_get_spark_session(), options.data_dir, **job_params)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(50, truncate=40)


def _load(options: argparse.Namespace) -> None:
    database = _open_database(options)
    if options.incremental:
        load_new_archives(options.folder, database, options.reject, options.member)
        database.read_table(LOAD_LOG).groupBy("status").count().show()
        return
    result = run_register(
        options.folder, database, options.reject, tuple(options.years), options.member
    )
    for report in (result.volume, result.severe_share, result.conduct):
        print(report.to_string(index=False), end="\n\n")


def _superseded(options: argparse.Namespace) -> None:
    for folder in _open_database(options).superseded_folders():
        print(folder)


def _get_default_params(job: Callable) -> dict[str, object]:
    """Return a job's configurable parameters and their default values."""
    parameters = inspect.signature(job).parameters.values()
    optional = [
        parameter
        for parameter in parameters
        if parameter.default is not parameter.empty
    ]
    return {
        parameter.name: parameter.default
        for parameter in optional
        if parameter.name != "database"
    }


def _parse_job_params(job: Callable, overrides: Sequence[str]) -> dict[str, object]:
    """Parse `NAME=VALUE` overrides, casting each value to the type of the parameter's default."""
    defaults = _get_default_params(job)
    job_params = {}
    for override in overrides:
        name, _, raw_value = override.partition("=")
        if name not in defaults:
            raise SystemExit(f"{job.__name__} has no parameter {name}")
        match default := defaults[name]:
            case (int(), int()):
                bounds = (
                    *job_params.get(name, ()),
                    *map(int, re.findall("[0-9]+", raw_value)),
                )
                job_params[name] = min(bounds), max(bounds)
            case tuple():
                job_params[name] = (*job_params.get(name, ()), raw_value)
            case date():
                job_params[name] = type(default).fromisoformat(raw_value)
            case int() | float():
                job_params[name] = type(default)(raw_value)
            case _:
                job_params[name] = raw_value
    return job_params


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("casebook").getOrCreate()


def _open_database(options: argparse.Namespace) -> Database:
    return ensure_database(
        _get_spark_session(), options.database, options.location, options.format
    )
