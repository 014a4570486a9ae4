"""Command-line interface."""

from __future__ import annotations

import argparse
import logging
import time
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException

from careatlas import catalog
from careatlas.operators.geography import CountyRule
from careatlas.operators.schema import InvalidInput
from careatlas.plans.census_export import run_census_export
from careatlas.plans.full_run import RegistrySources, run_registry
from careatlas.plans.landing import (
    land_deactivations,
    land_extracts,
    ingest_weekly_file,
)
from careatlas.plans.loading import load_crosswalk, load_sources
from careatlas.plans.views import register_views
from careatlas.session import build_session
from careatlas.sources.dataset import DataFolder
from careatlas.sources.files import Source
from careatlas.storage.paths import join_path
from careatlas.storage.results import export_csv, store

log = logging.getLogger(__name__)

RESULT_WRITERS = {"parquet": store, "csv": export_csv}
SOURCE_HELP = "a path, or NAME=PATH for a file that goes by another name or is the saved answer of a URL"


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a subcommand. On invalid input, exit with an error message and a non-zero status."""
    parser = _build_parser()
    command = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("careatlas").setLevel(logging.INFO)
    start_time = time.perf_counter()
    try:
        command.handle(command)
    except (InvalidInput, FileExistsError, AnalysisException) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    log.info("Finished in %.1f s", time.perf_counter() - start_time)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "careatlas", description="County-level directories from a provider registry."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handle=handler)
        return subparser

    full_run = add_command("full-run", _full_run)
    census_export = add_command("census-export", _census_export)
    for pipeline_parser in (full_run, census_export):
        for source in RegistrySources._fields:
            pipeline_parser.add_argument(
                f"--{source.replace('_', '-')}",
                required=True,
                metavar="SOURCE",
                help=SOURCE_HELP,
            )
        pipeline_parser.add_argument(
            "--out", required=True, help="folder for the tables and the exports"
        )
    full_run.add_argument(
        "--county-rule",
        choices=[rule.value for rule in CountyRule],
        default="population",
    )
    full_run.add_argument(
        "--repair-zips",
        action="store_true",
        help="standardise ZIPs and restore their lost zeros",
    )
    full_run.add_argument(
        "--crlf", action="store_true", help="end the lines of the exports with CRLF"
    )
    census_export.add_argument(
        "--answers",
        required=True,
        metavar="SOURCE",
        help="Parquet table of saved answers",
    )

    load = add_command("load", _load)
    load.add_argument("sources", nargs="+", metavar="SOURCE", help=SOURCE_HELP)
    load.add_argument("--out", required=True, help="folder of the tables")
    load.add_argument(
        "--name", help="replace the earlier load of this name instead of appending"
    )
    load.add_argument(
        "--bucketed",
        action="store_true",
        help="store the registry so that joins do not shuffle it",
    )

    crosswalk = add_command("load-crosswalk", _load_crosswalk)
    crosswalk.add_argument("sheet", metavar="SOURCE", help=SOURCE_HELP)
    crosswalk.add_argument("--out", required=True, help="folder for the table")

    sql = add_command("sql", _sql)
    sql.add_argument("statement", help='Spark SQL; "SHOW VIEWS" lists what there is')
    sql.add_argument("--tables", required=True, help="folder of the loaded tables")
    sql.add_argument(
        "--out", help="folder for the result as CSV; without it, a preview is shown"
    )

    extracts = add_command("land-extracts", _land_extracts)
    extracts.add_argument("folder", help="folder of delivered registry CSV files")
    weekly_update = add_command("land-week", _land_week)
    weekly_update.add_argument("file", help="the weekly CSV file")
    weekly_update.add_argument(
        "--date", required=True, type=date.fromisoformat, help="its date as YYYY-MM-DD"
    )
    deactivations = add_command("land-deactivations", _land_deactivations)
    deactivations.add_argument(
        "source",
        metavar="SOURCE",
        help="a list with the columns NPI and Deactivation Date",
    )
    for ingest_parser in (extracts, weekly_update, deactivations):
        ingest_parser.add_argument("--data", required=True, help="the data folder")

    add_command("list", _list)

    run = add_command("run", _run)
    run.add_argument(
        "job",
        choices=catalog.discover_jobs(),
        metavar="JOB",
        help="a name that the list command shows",
    )
    run.add_argument("--data", required=True, help="the data folder")
    run.add_argument(
        "--out",
        help="folder for the result and all the job stores; without it, a preview is shown",
    )
    run.add_argument(
        "--format",
        choices=RESULT_WRITERS,
        default="parquet",
        help="format of the result",
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="OPTION=VALUE",
        help="a setting of the job",
    )
    return parser


def _parse_registry_sources(command: argparse.Namespace) -> RegistrySources:
    return RegistrySources(
        *(Source.parse(getattr(command, name)) for name in RegistrySources._fields)
    )


def _full_run(command: argparse.Namespace) -> None:
    """Load the five sources and export the provider summary and the county summary."""
    rule = CountyRule(command.county_rule)
    run_registry(
        build_session(),
        _parse_registry_sources(command),
        command.out,
        rule,
        command.repair_zips,
        command.crlf,
    )


def _census_export(command: argparse.Namespace) -> None:
    """Export the county summary with every variable from the saved census API responses."""
    run_census_export(
        build_session(),
        _parse_registry_sources(command),
        Source.parse(command.answers),
        command.out,
    )


def _load(command: argparse.Namespace) -> None:
    """Load each source into a table named after it."""
    sources = [Source.parse(spec) for spec in command.sources]
    audit_df = load_sources(
        build_session(), sources, command.out, command.name, command.bucketed
    )
    audit_df.show(len(sources), truncate=False)


def _load_crosswalk(command: argparse.Namespace) -> None:
    """Load the ZIP-to-county crosswalk with zero-padded codes and numeric ratios."""
    load_crosswalk(build_session(), Source.parse(command.sheet), command.out)


def _sql(command: argparse.Namespace) -> None:
    """Query the loaded tables and their summaries."""
    spark = build_session()
    register_views(spark, command.tables)
    result_df = spark.sql(command.statement)
    if command.out:
        export_csv(result_df, command.out)
    else:
        result_df.show(truncate=40)


def _land_extracts(command: argparse.Namespace) -> None:
    """Ingest a folder of registry CSV files into the data folder's extract_lines table."""
    land_extracts(DataFolder(build_session(), command.data), command.folder)


def _land_week(command: argparse.Namespace) -> None:
    """Ingest a weekly update file into the data folder."""
    rejected_df = ingest_weekly_file(
        DataFolder(build_session(), command.data), command.file, command.date
    )
    for reason, line_count in rejected_df.groupBy("reason").count().collect():
        log.warning("Set aside %d lines of %s: %s", line_count, command.file, reason)


def _land_deactivations(command: argparse.Namespace) -> None:
    """Ingest new records from a deactivation list into the data folder."""
    land_deactivations(
        DataFolder(build_session(), command.data), Source.parse(command.source)
    )


def _list(_: argparse.Namespace) -> None:
    """List the jobs that run on a data folder."""
    for name, job in catalog.discover_jobs().items():
        options_text = "".join(
            f" [{option}={default}]" for option, default in catalog.options(job).items()
        )
        print(f"{name}{options_text}\n    {catalog.get_job_description(job)}")


def _run(command: argparse.Namespace) -> None:
    """Run one job on a data folder."""
    job = catalog.discover_jobs()[command.job]
    job_kwargs = dict(_parse_job_option(job, assignment) for assignment in command.set)
    if catalog.writes_output(job):
        job_kwargs["out_dir"] = command.out
    result_df = job(build_session(), command.data, **job_kwargs)
    if command.out:
        RESULT_WRITERS[command.format](
            result_df, join_path(command.out, "results", command.job)
        )
    else:
        result_df.show(truncate=40)


def _parse_job_option(job: catalog.Job, assignment: str) -> tuple[str, object]:
    option, _, value = assignment.partition("=")
    defaults = catalog.options(job)
    try:
        option_type = type(defaults[option])
        return option, (
            {"true": True, "false": False}[value.lower()]
            if option_type is bool
            else option_type(value)
        )
    except (KeyError, ValueError):
        raise InvalidInput(
            f"Cannot set {assignment!r}: the settings of {job.__name__} are {defaults}"
        ) from None
