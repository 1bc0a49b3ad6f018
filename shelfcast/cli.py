"""Command-line interface for the three pipeline stages, the weekly Monday cycle, and batch and streaming jobs."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable
from dataclasses import fields, replace
from datetime import date
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from shelfcast import schemas
from shelfcast.operators.budget import BUDGET_PCT
from shelfcast.operators.rationing import SUPPLY_PCT
from shelfcast.operators.weekly import WEEK_LABELS
from shelfcast.plans import (
    backtests,
    cycle,
    forecasting,
    learning,
    loading,
    maintenance,
    planning,
    profiling,
    quality,
    stages,
    supply,
)
from shelfcast.plans.derived import Chain, load_stored_settings
from shelfcast.reporting import log, log_summaries
from shelfcast.scratch import scratch_scope
from shelfcast.session import build_session
from shelfcast.settings import DEFAULT_SETTINGS, Settings
from shelfcast.sources.delimited import read_sheet
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.tables import Outputs
from shelfcast.streaming.counts import CountOrders, CountSellThrough
from shelfcast.streaming.feed import CapAlerts, FeedHealth, FeedUpsert
from shelfcast.streaming.ledger import LiveLedger
from shelfcast.streaming.sales import SalesFiles, WeeklySales
from shelfcast.streaming.silence import SilentStoreAlarms

JOB_MODULES = (
    stages,
    cycle,
    loading,
    profiling,
    quality,
    supply,
    forecasting,
    backtests,
    planning,
    learning,
    maintenance,
)
STREAM_JOBS = {
    "weekly_sales": WeeklySales,
    "sales_files": SalesFiles,
    "feed_upsert": FeedUpsert,
    "feed_health": FeedHealth,
    "cap_alerts": CapAlerts,
    "fifo_ledger": LiveLedger,
    "count_orders": CountOrders,
    "count_sell_through": CountSellThrough,
    "silent_store_alarms": SilentStoreAlarms,
}


def get_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _resolve_settings(spark: SparkSession, options: argparse.Namespace) -> Settings:
    """Return the default or tuned settings with command-line overrides applied."""
    if options.tuned and not options.output:
        raise ValueError(
            "--tuned needs the --output folder in which tuned_order_plan ran."
        )
    overrides = {
        field.name: getattr(options, field.name, None) for field in fields(Settings)
    }
    base = (
        load_stored_settings(Outputs(spark, options.output))
        if options.tuned
        else DEFAULT_SETTINGS
    )
    return replace(
        base, **{name: value for name, value in overrides.items() if value is not None}
    )


def _resolve_source_format(
    spark: SparkSession, options: argparse.Namespace
) -> schemas.SourceFormat:
    """Return the input directory's source format with command-line overrides applied."""
    headers = options.header_map and json.loads(
        Path(options.header_map).read_text(encoding="utf-8")
    )
    format_options = {
        name: getattr(options, name)
        for name in ("id_type", "sheet_separator", "priced_sales")
    }
    overrides = {"headers": headers, **format_options}
    return replace(
        Inputs(spark, options.input).source,
        **{name: value for name, value in overrides.items() if value},
    )


def _run_stages(spark: SparkSession, options: argparse.Namespace) -> None:
    inputs = Inputs(
        spark, options.input, options.sales_file, _resolve_source_format(spark, options)
    )
    pipeline_cls = cycle.MondayCycle if options.command == "cycle" else stages.StagedRun
    pipeline = pipeline_cls(
        inputs,
        Outputs(spark, options.output),
        _resolve_settings(spark, options),
        options.force,
    )
    if options.command == "cycle":
        pipeline.run_all()
    elif options.command == "run":
        pipeline.run_all()
        log_summaries(totals=pipeline.totals())
    else:
        getattr(pipeline, options.command)()


def _show_history(spark: SparkSession, options: argparse.Namespace) -> None:
    runs = stages.StagedRun(
        Inputs(spark, options.input), Outputs(spark, options.output)
    ).history()
    runs.orderBy("run_no", ascending=False).show(options.show, truncate=False)


def _run_jobs(spark: SparkSession, options: argparse.Namespace) -> None:
    limits = {
        name: getattr(options, name)
        for name in ("budget_pct", "chain_budget", "supply_pct")
    }
    available_kwargs = {
        "output_dir": options.output,
        "settings": _resolve_settings(spark, options),
        **limits,
    }
    for sheet_name, schema in {
        "budgets": schemas.STORE_BUDGETS,
        "supplies": schemas.PRODUCT_SUPPLIES,
    }.items():
        if path := getattr(options, sheet_name):
            source = Inputs(spark, options.input).source
            available_kwargs[sheet_name] = read_sheet(
                spark, path, source.adapt(schema), source.sheet_separator
            )
    for name in options.names:
        job = get_batch_jobs()[name]
        job_kwargs = {
            key: value
            for key, value in available_kwargs.items()
            if key in inspect.signature(job).parameters
        }
        if (
            "settings" not in job_kwargs
            and available_kwargs["settings"] != DEFAULT_SETTINGS
        ):
            log.warning("%s takes no settings.", name)
        result = job(spark, options.input, **job_kwargs)
        if options.results:
            result = Outputs(spark, options.results).store(name, result)
        result.show(options.show, truncate=False)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    chain = Chain(spark, options.input, _resolve_settings(spark, options))
    job = STREAM_JOBS[options.name](
        chain, Outputs(spark, f"{options.output}/streams/{options.name}")
    )
    job.start(
        job.source(options.landing, options.files_per_batch), options.every
    ).awaitTermination()
    if options.feed_ended and isinstance(job, LiveLedger):
        job.close_remaining_weeks()
    job.result().show(options.show, truncate=False)


def _add_settings_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--tuned",
        action="store_true",
        help="start from the settings that tuned_order_plan stored",
    )
    parser.add_argument(
        "--cap-quantile",
        type=float,
        help=f"where outliers are capped ({DEFAULT_SETTINGS.cap_quantile})",
    )
    parser.add_argument(
        "--window",
        type=int,
        help=f"weeks that the forecast averages ({DEFAULT_SETTINGS.window})",
    )
    parser.add_argument(
        "--safety-units",
        type=float,
        help=f"units added to the forecast ({DEFAULT_SETTINGS.safety_units})",
    )
    parser.add_argument(
        "--horizon",
        type=int,
        help=f"weeks replayed or planned ({DEFAULT_SETTINGS.horizon})",
    )
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="last day of the history (that of the latest sale)",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Restocking analytics for perishable goods."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the batch and streaming jobs.")

    def add_command(
        name: str, summary: str, handler: Callable, needs_output: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=handler)
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output",
            required=needs_output,
            help="folder for the tables that the command keeps",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark property",
        )
        return subparser

    stage_methods = {
        stage: getattr(stages.StagedRun, stage) for stage in stages.STAGE_TABLES
    }
    for name, method in {
        **stage_methods,
        "run": stages.StagedRun.run_all,
        "cycle": cycle.MondayCycle.run_all,
    }.items():
        stage = add_command(name, _docstring_summary(method), _run_stages)
        stage.add_argument(
            "--sales-file",
            help="pipe-delimited sales text to read instead of the input folder's sales",
        )
        stage.add_argument(
            "--header-map",
            help='JSON file such as {"daily_sales": {"Shop": "store_id", ...}, ...}',
        )
        stage.add_argument(
            "--id-type", choices=schemas.ID_TYPES, help="type of the ids (bigint)"
        )
        stage.add_argument(
            "--sheet-separator",
            help="what separates the fields of the sheet files (a comma)",
        )
        stage.add_argument(
            "--priced-sales",
            action="store_true",
            help="the sales carry price, cost and pack size",
        )
        stage.add_argument(
            "--force", action="store_true", help="rebuild finished stages"
        )
        stage.add_argument(
            "--week-label", choices=WEEK_LABELS, help="the date that names a week"
        )
        _add_settings_arguments(stage)

    history = add_command(
        "history",
        "Show the settings and figures of earlier runs, newest first.",
        _show_history,
    )
    job = add_command(
        "job",
        "Run batch jobs in order, sharing their passes over the sales.",
        _run_jobs,
        needs_output=False,
    )
    job.add_argument("names", nargs="+", choices=get_batch_jobs(), metavar="NAME")
    job.add_argument(
        "--results",
        help="folder in which to store each result, as a table named after its job",
    )
    job.add_argument(
        "--budget-pct",
        type=int,
        default=BUDGET_PCT,
        help="a budget, in percent of the plan",
    )
    job.add_argument(
        "--chain-budget",
        type=float,
        help="the amount that pooled_budget_plan shares among all stores",
    )
    job.add_argument(
        "--budgets",
        help="CSV sheet of store_id and store_budget, for stores with a budget of their own",
    )
    job.add_argument(
        "--supply-pct",
        type=int,
        default=SUPPLY_PCT,
        help="a short delivery, in percent of the plan",
    )
    job.add_argument(
        "--supplies",
        help="CSV sheet of sku_id and supply_units, for products whose supply is known",
    )
    stream = add_command("stream", "Run one streaming job.", _run_stream)
    stream.add_argument("name", choices=STREAM_JOBS, metavar="NAME")
    stream.add_argument(
        "--landing",
        required=True,
        help="folder with a subfolder of arriving files per table",
    )
    stream.add_argument(
        "--every",
        help="batch interval, such as '5 minutes'; without it the job stops once it has caught up",
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="the most files that one batch takes"
    )
    stream.add_argument(
        "--feed-ended",
        action="store_true",
        help="have the ledger close its open weeks at the end",
    )
    for subparser in (job, stream):
        _add_settings_arguments(subparser)
    for subparser in (job, stream, history):
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
    return parser


def main(argv: list[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on failure."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for job_type, jobs in [("job", get_batch_jobs()), ("stream", STREAM_JOBS)]:
            for name, job in jobs.items():
                print(f"{job_type} {name}: {_docstring_summary(job)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        dict(setting.split("=", 1) for setting in options.conf)
    )
    try:
        inputs = Inputs(
            spark,
            options.input,
            source=(
                _resolve_source_format(spark, options) if "id_type" in options else None
            ),
        )
        inputs.check_columns(*inputs.source.layouts)
        with scratch_scope(spark):
            options.action(spark, options)
    except (FileNotFoundError, ValueError, PySparkException, Py4JJavaError) as error:
        log.error("%s failed: %s", options.command, error)
        return 1
    return 0
