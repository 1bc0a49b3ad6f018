"""Weekly batch pipeline: prepare, clean and backtest.

Each stage reads the upstream stage's table and writes one table of its own. A stage is skipped if its table
is complete and was built from the current upstream table with the current settings, so an interrupted run
can be resumed by rerunning it. Every build also appends a row with its settings, input file versions and
metrics to the stage's report table, which retains the rows from earlier builds.
"""

import json
import logging
import zlib
from collections.abc import Callable
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.numeric import count_distinct_with_null, total
from shelfcast.operators.catalogs import (
    enrich_inventory,
    enrich_sku,
    enrich_store,
    with_pair_parameters,
    rename_conflicting_columns,
)
from shelfcast.operators.coverage import coverage_report, pair_coverage
from shelfcast.operators.frames import (
    lookup,
    empty_dataframe,
    cross_join_summaries,
    union_by_name,
)
from shelfcast.operators.grids import demand_grid
from shelfcast.operators.ledger import LEDGER_COLUMNS, fifo_ledger, kpi_aggregates
from shelfcast.operators.outliers import outlier_report_from_histogram, winsorize
from shelfcast.operators.profiling import table_shape
from shelfcast.operators.quantiles import (
    describe_histogram,
    histogram,
    quantile,
    summarize_histogram,
)
from shelfcast.operators.series import build_pair_histories
from shelfcast.operators.terms import attach_terms, priced_weekly_sales
from shelfcast.operators.weekly import (
    explode_week_blocks,
    is_after_cutoff,
    label_weeks,
    last_rows,
    last_weeks,
    sort_series,
    split_sales,
    week_blocks,
)
from shelfcast.reporting import log, log_summaries
from shelfcast.schemas import (
    DAILY_SALES,
    OPENING_INVENTORY,
    PAIR_WEEK_KEY,
    SKU_CATALOG,
    STORE_CATALOG,
    PRICING_COLUMNS,
    SourceFormat,
)
from shelfcast.scratch import checkpoint
from shelfcast.settings import DEFAULT_SETTINGS, Settings
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.tables import MissingTableError, Outputs, Table

STAGE_TABLES = {"prepare": "weekly_sales", "clean": "clean_sales", "backtest": "ledger"}

# The settings and input tables that each stage directly depends on. The orders stage belongs to ``cycle``.
STAGE_SETTINGS = {
    "prepare": ("week_label", "as_of"),
    "clean": ("cap_quantile",),
    "backtest": ("window", "safety_units", "horizon"),
    "orders": ("window", "safety_units"),
}
STAGE_INPUTS = {
    "prepare": (DAILY_SALES, SKU_CATALOG, STORE_CATALOG),
    "clean": (),
    "backtest": (SKU_CATALOG, OPENING_INVENTORY),
    "orders": (SKU_CATALOG, OPENING_INVENTORY),
}

Summaries = dict[str, DataFrame]


def _digest(values: dict) -> str:
    return f"{zlib.crc32(repr({name: value for name, value in values.items() if value is not None}).encode()):08x}"


def _count_rows(rows: DataFrame, name: str) -> DataFrame:
    return rows.agg(F.count("*").alias(name))


def _summarize_weekly(weekly_df: DataFrame) -> DataFrame:
    return weekly_df.agg(
        F.count("*").alias("rows"),
        count_distinct_with_null("week").alias("weeks"),
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
    )


def _load_full_catalogs(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """Load the SKU and store catalogs with all their columns. A missing store catalog is treated as empty."""
    skus_df = inputs.read(inputs.source.products, further_columns=True)
    if inputs.source.priced_sales:
        skus_df = skus_df.drop(*PRICING_COLUMNS)
    return rename_conflicting_columns(
        skus_df, inputs.read_if_present(STORE_CATALOG, further_columns=True)
    )


def _join_catalogs(
    rows: DataFrame, skus_df: DataFrame, stores_df: DataFrame
) -> DataFrame:
    return enrich_store(enrich_sku(rows, skus_df), stores_df)


class StagedRun:
    """Runs the three stages against one input directory and one output directory.

    Each stage returns its status, 'built' or 'skipped'. A completed stage whose input files have changed
    is skipped with a warning. ``force`` rebuilds all completed stages; ``cycle.MondayCycle`` only stale ones.
    Sales dated after ``settings.as_of`` are quarantined in ``future_sales`` until a run's cutoff includes them.
    """

    follows_inputs = False

    def __init__(
        self,
        inputs: Inputs,
        outputs: Outputs,
        settings: Settings = DEFAULT_SETTINGS,
        force: bool = False,
    ):
        self.inputs = inputs
        self.settings = settings
        self.force = force
        self.tables: dict[str, Table] = {
            stage: outputs.table(name) for stage, name in STAGE_TABLES.items()
        }
        self.reports: dict[str, Table] = {
            stage: outputs.table(f"{stage}_reports") for stage in STAGE_TABLES
        }
        self.future_sales = outputs.table(
            "future_sales", inputs.source.adapt(inputs.source.sales).schema
        )

    def read(self, stage: str) -> DataFrame:
        """Read a stage's output table. Incomplete output is never read."""
        return self._finished(stage).read()

    def quarantined(self) -> DataFrame:
        """Return the sales excluded from the weekly table because they are dated after the cutoff."""
        return self.future_sales.read()

    def _finished(self, stage: str) -> Table:
        table = self.tables[stage]
        if not table.exists():
            raise MissingTableError(
                f"{table.path} is missing or unfinished. Run the {stage} stage first."
            )
        return table

    def _build_number(self, stage: str) -> int:
        return int(self._finished(stage).writes()[-1].split(".")[0])

    def _input_versions(self, stage: str) -> dict[str, str]:
        return {spec.name: self.inputs.version(spec) for spec in STAGE_INPUTS[stage]}

    def _materialize(
        self,
        stage: str,
        build: Callable[[], DataFrame],
        summarize: Callable[[], Summaries],
        upstream: str | None = None,
    ) -> str:
        """Write a stage's table unless it is up to date, then write its report if it is missing."""
        table = self.tables[stage]
        upstream_build = self._build_number(upstream) if upstream else 0
        stage_settings = {
            name: getattr(self.settings, name) for name in STAGE_SETTINGS[stage]
        }
        versions = self._input_versions(stage)
        input_tag = f"on-{_digest(versions)}"
        config_tag = f"from-{upstream_build}-with-{_digest(stage_settings)}"
        writes = table.writes()
        is_complete = (
            bool(writes) and writes[-1].endswith(config_tag) and not self.force
        )
        is_stale = is_complete and not writes[-1].endswith(f"{input_tag}-{config_tag}")
        should_skip = is_complete and not (is_stale and self.follows_inputs)
        if not should_skip:
            write = table.overwrite if table.period is None else table.replace_periods
            write(build(), label=f"build-{len(writes) + 1}-{input_tag}-{config_tag}")
            log.info("%s: stored %s/%s", stage, table.path, table.writes()[-1])
        elif is_stale:
            log.warning(
                "%s: skipped, though its input files have changed since %s was built",
                stage,
                table.path,
            )
        else:
            log.info("%s: skipped, %s is finished", stage, table.path)

        build_number = self._build_number(stage)
        if not self.reports[stage].has(label := f"build-{build_number}"):
            summaries = summarize()
            metrics_df = cross_join_summaries(
                *[
                    df.select(F.struct("*").alias(title))
                    for title, df in summaries.items()
                ]
            )
            lineage = {
                f"{stage}_build": build_number,
                **({f"{upstream}_build": upstream_build} if upstream else {}),
                **stage_settings,
            }
            lineage[f"{stage}_inputs"] = json.dumps(versions)
            # Only ``as_of`` can be None, so nulls are cast to date.
            lineage_columns = {
                key: F.lit(value).cast("date") if value is None else F.lit(value)
                for key, value in lineage.items()
            }
            self.reports[stage].append(metrics_df.withColumns(lineage_columns), label)
            if log.isEnabledFor(logging.INFO):
                report_df = self._latest_report(stage)
                log_summaries(
                    **{title: report_df.select(f"{title}.*") for title in summaries}
                )
        return "skipped" if should_skip else "built"

    def _latest_report(self, stage: str) -> DataFrame:
        return (
            self.reports[stage]
            .read()
            .filter(F.col(f"{stage}_build") == self._build_number(stage))
        )

    def _only_as_of_advanced(self) -> bool:
        """Return whether the weekly and quarantine tables hold the current sales, split at an earlier cutoff."""
        if self.force or not self.tables["prepare"].exists():
            return False
        label = f"build-{self._build_number('prepare')}"
        versions = self._input_versions("prepare")
        inputs_match = (
            f"-on-{_digest(versions)}-" in self.tables["prepare"].writes()[-1]
        )
        if not (
            inputs_match
            and self.future_sales.has(label)
            and self.reports["prepare"].has(label)
        ):
            return False
        last_report = self._latest_report("prepare").first()
        is_unchanged = (
            json.loads(last_report.prepare_inputs) == versions
            and last_report.week_label == self.settings.week_label
        )
        return is_unchanged and (last_report.as_of or date.max) < (
            self.settings.as_of or date.max
        )

    def prepare(self) -> str:
        """Aggregate daily sales by week and join all columns of the SKU and store catalogs.

        If the only change is a later ``as_of``, the sales released from quarantine are merged
        into the existing weekly table without reading the sales files.
        """
        as_of = self.settings.as_of
        week_label = self.settings.week_label
        load_catalogs = cache(lambda: _load_full_catalogs(self.inputs))
        has_pricing = self.inputs.source.priced_sales

        @cache
        def split_at_cutoff() -> tuple[DataFrame, DataFrame]:
            if self._only_as_of_advanced():
                return split_sales(
                    self.quarantined(), as_of, week_label, earlier=self.read("prepare")
                )
            return split_sales(self.inputs.sales, as_of, week_label)

        def build() -> DataFrame:
            if has_pricing:
                sales_df = self.inputs.sales.filter(~is_after_cutoff(as_of))
                return _join_catalogs(
                    priced_weekly_sales(sales_df, week_label), *load_catalogs()
                )
            # Packing weeks into blocks leaves far fewer rows to join and sort.
            # The blocks are materialized because a sort scans its input twice, first to sample range boundaries.
            return explode_week_blocks(
                sort_series(_join_catalogs(split_at_cutoff()[0], *load_catalogs()))
            )

        def summarize() -> Summaries:
            if as_of or self.future_sales.exists():
                future_sales_df = (
                    self.inputs.sales.filter(is_after_cutoff(as_of))
                    if has_pricing
                    else split_at_cutoff()[1]
                )
                self.future_sales.overwrite(
                    future_sales_df, f"build-{self._build_number('prepare')}"
                )
            sku_shape_df, store_shape_df = map(table_shape, load_catalogs())
            return {
                "sku_catalog": sku_shape_df,
                "store_catalog": store_shape_df,
                "weekly_sales": _summarize_weekly(self.read("prepare")),
            }

        return self._materialize("prepare", build, summarize)

    def clean(self) -> str:
        """Cap outliers per product and report data quality metrics for the weekly table."""
        cap_quantile = self.settings.cap_quantile

        @cache
        def get_histogram() -> DataFrame:
            return checkpoint(
                histogram(self.read("prepare"), "weekly_units", ["sku_id"]),
                "units-histogram",
            )

        def build() -> DataFrame:
            return winsorize(
                self.read("prepare"),
                summarize_histogram(
                    get_histogram(), ["sku_id"], cap=quantile(cap_quantile)
                ),
            )

        def summarize() -> Summaries:
            total_weeks = None
            if self.reports["prepare"].has(f"build-{self._build_number('prepare')}"):
                total_weeks = (
                    self._latest_report("prepare")
                    .agg(F.max("weekly_sales.weeks"))
                    .scalar()
                )
            coverage_df = checkpoint(
                pair_coverage(self.read("clean"), total_weeks), "pair-coverage"
            )
            count_before = total("frequency").alias("before")
            count_after = total("weeks_present").alias("after")
            return {
                "units_before_capping": describe_histogram(
                    get_histogram()
                    .groupBy("value")
                    .agg(F.sum("frequency").alias("frequency"))
                ),
                "outliers": outlier_report_from_histogram(
                    get_histogram(), cap_quantile
                ),
                "weekly_coverage": coverage_report(coverage_df),
                "rows": cross_join_summaries(
                    get_histogram().agg(count_before), coverage_df.agg(count_after)
                ),
            }

        return self._materialize("clean", build, summarize, upstream="prepare")

    def _with_parameters(self, pairs: DataFrame) -> DataFrame:
        """Apply ``with_pair_parameters`` using only the sheets, with defaults for pricing columns the SKU catalog lacks."""
        source = self.inputs.source
        skus_df = union_by_name(
            [
                self.inputs.read(source.products),
                empty_dataframe(self.inputs.spark, source.adapt(SKU_CATALOG).schema),
            ]
        )
        return with_pair_parameters(pairs, skus_df, self.inputs.inventory)

    def backtest(self) -> str:
        """Backtest the baseline ordering policy over the most recent weeks of the clean table."""

        def build() -> DataFrame:
            clean_df = self.read("clean")
            settings = self.settings
            weeks_df = last_weeks(clean_df, settings.horizon)
            # Forecasts look back at most ``window`` rows before the backtest period.
            recent_df = last_rows(
                clean_df.select(*PAIR_WEEK_KEY, "weekly_units"),
                settings.horizon + settings.window,
            )
            grid_df = demand_grid(
                build_pair_histories(recent_df),
                weeks_df,
                settings.window,
                settings.safety_units,
            )
            if not self.inputs.source.priced_sales:
                return fifo_ledger(self._with_parameters(grid_df))
            grid_df = attach_terms(
                self._with_parameters(grid_df),
                clean_df,
                weeks_df.agg(F.min("week")).scalar(),
            )
            return fifo_ledger(grid_df, *PRICING_COLUMNS).select(
                *PAIR_WEEK_KEY, *PRICING_COLUMNS, *LEDGER_COLUMNS[len(PAIR_WEEK_KEY) :]
            )

        return self._materialize(
            "backtest",
            build,
            lambda: {"backtest": self._ledger_totals()},
            upstream="clean",
        )

    def run_all(self) -> dict[str, str]:
        """Run the stages in order, stopping at the first failure, and return the status of each."""
        return {
            "prepare": self.prepare(),
            "clean": self.clean(),
            "backtest": self.backtest(),
        }

    def _ledger_totals(self) -> DataFrame:
        return self.read("backtest").agg(
            F.count("*").alias("ledger_rows"), *kpi_aggregates()
        )

    def totals(self) -> DataFrame:
        """Return a single row with the row counts of the three stage tables and the ledger KPIs."""
        weekly_count_df = _count_rows(self.read("prepare"), "weekly_rows")
        clean_count_df = _count_rows(self.read("clean"), "clean_rows")
        return cross_join_summaries(
            weekly_count_df, clean_count_df, self._ledger_totals()
        )

    def history(self) -> DataFrame:
        """Return one row per ledger build, with the reported settings and metrics of it and its upstream builds."""
        runs_df = (
            self.reports["backtest"]
            .read()
            .withColumn("run_no", F.rank().over(Window.orderBy("backtest_build")))
        )
        for stage in ("clean", "prepare"):
            runs_df = lookup(runs_df, self.reports[stage].read(), f"{stage}_build")
        return runs_df.select(
            "run_no",
            "cap_quantile",
            F.col("window").alias("window_weeks"),
            F.col("horizon").alias("horizon_weeks"),
            "outliers.weekly_rows",
            "weekly_sales.first_week",
            "weekly_sales.last_week",
            F.col("units_before_capping.mean").alias("mean_units"),
            "outliers.outlier_rows",
            "outliers.outlier_pct",
            "weekly_coverage.pairs",
            "weekly_coverage.low_pairs",
            "backtest.*",
        )


def prepare_weekly_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sales_file: str | None = None,
) -> DataFrame:
    """Run stage 1: write units sold per store, product and week, enriched with product and store attributes."""
    pipeline = StagedRun(
        Inputs(spark, data_dir, sales_file), Outputs(spark, output_dir)
    )
    pipeline.prepare()
    return pipeline.read("prepare")


def clean_weekly_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run stages 1 and 2: write the weekly table with outliers capped per product."""
    pipeline = StagedRun(Inputs(spark, data_dir), Outputs(spark, output_dir), settings)
    pipeline.prepare()
    pipeline.clean()
    return pipeline.read("clean")


def _run_pipeline(
    inputs: Inputs, output_dir: str | None, settings: Settings
) -> StagedRun:
    pipeline = StagedRun(inputs, Outputs(inputs.spark, output_dir), settings)
    pipeline.run_all()
    return pipeline


def baseline_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    source: SourceFormat | None = None,
) -> DataFrame:
    """Run stages 1 to 3: write orders, sales, waste and profit per store-SKU pair for the last 12 weeks.

    For another retailer's files, pass their headers and ID type as ``source``, unless the input directory declares them.
    If the sales include price, cost and pack size, the ledger uses and outputs those values per pair and week.
    """
    return _run_pipeline(
        Inputs(spark, data_dir, source=source), output_dir, settings
    ).read("backtest")


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sales_file: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run stages 1 to 3 and return one summary row: row counts, demand, sales, waste, profit and fill rate."""
    return _run_pipeline(
        Inputs(spark, data_dir, sales_file), output_dir, settings
    ).totals()


def run_history_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: tuple[Settings, ...] = (
        DEFAULT_SETTINGS,
        Settings(cap_quantile=0.99, window=8, horizon=6),
    ),
) -> DataFrame:
    """Run the pipeline once per entry in ``runs``, then compare all runs recorded in the output directory."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    for settings in runs:
        StagedRun(inputs, outputs, settings).run_all()
    return StagedRun(inputs, outputs).history()


def prepare_weekly_with_stock(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the stage 1 weekly table plus each pair's opening inventory, for analysts. Always rebuilt."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    blocks_df = _join_catalogs(
        week_blocks(label_weeks(inputs.daily)), *_load_full_catalogs(inputs)
    )
    weekly_df = outputs.store(
        "weekly_with_stock",
        explode_week_blocks(enrich_inventory(blocks_df, inputs.inventory)),
    )
    log_summaries(outputs, weekly_sales_with_stock=_summarize_weekly(weekly_df))
    return weekly_df
