"""The recurring Monday pipeline: the three stages followed by the week's order plan.

Unlike a plain staged run, this pipeline detects changes to its input files. A stage is rebuilt when
its input files, its settings or its upstream stage have changed, and is skipped otherwise.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numeric import total
from shelfcast.operators.frames import union_by_name
from shelfcast.operators.grids import future_grid
from shelfcast.operators.planning import monday_orders
from shelfcast.operators.series import series_ends
from shelfcast.operators.terms import attach_terms
from shelfcast.operators.weekly import with_monday_labels
from shelfcast.plans.stages import StagedRun
from shelfcast.schemas import PAIR_SCHEMA
from shelfcast.settings import DEFAULT_SETTINGS, Settings
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.tables import Outputs, Table

ORDERS_SCHEMA = f"{PAIR_SCHEMA}, week date, forecast double, on_hand int, pack_size int, net_units double, order_units bigint"
RUNS_SCHEMA = (
    "run_no int, stage string, as_of date, action string, row_count bigint, last_week date, total_units double,"
    " quarantined_rows bigint, build int"
)

# The column summed into ``total_units`` for each stage.
_UNITS = {
    "prepare": "weekly_units",
    "clean": "weekly_units",
    "backtest": "sold_units",
    "orders": "order_units",
}


class MondayCycle(StagedRun):
    """Staged pipeline with a fourth stage, ``orders``, and a ``cycle_runs`` table that logs each run."""

    follows_inputs = True

    def __init__(
        self,
        inputs: Inputs,
        outputs: Outputs,
        settings: Settings = DEFAULT_SETTINGS,
        force: bool = False,
    ):
        super().__init__(inputs, outputs, settings, force)
        schema = inputs.source.with_ids(ORDERS_SCHEMA)
        self.tables["orders"] = Table(
            outputs.spark,
            outputs.path("monday_orders"),
            schema,
            F.col("week"),
            gather=False,
        )
        self.reports["orders"] = outputs.table("orders_reports")
        self.runs = outputs.table("cycle_runs", RUNS_SCHEMA)

    def read(self, stage: str) -> DataFrame:
        """Read a stage's output. For ``orders``, return only the current plan, though earlier weeks stay stored."""
        table = self._finished(stage)
        return table.read(table.last_written_periods())

    def orders(self) -> str:
        """Work out the next Monday's orders from the clean table, and store them under their week."""

        def build_orders() -> DataFrame:
            clean_df = with_monday_labels(self.read("clean"))
            pairs_df = self._with_parameters(
                series_ends(clean_df, self.settings.window)
            )
            if self.inputs.source.priced_sales:
                pairs_df = attach_terms(
                    future_grid(pairs_df, 1),
                    clean_df,
                    clean_df.agg(F.max("week")).scalar(),
                )
                pairs_df = pairs_df.withColumn("pack_size", F.col("terms")[0].pack_size)
            return monday_orders(pairs_df, self.settings)

        return self._materialize(
            "orders",
            build_orders,
            lambda: {"orders": self._describe("orders")},
            upstream="clean",
        )

    def _describe(self, stage: str) -> DataFrame:
        return self.read(stage).agg(
            F.count("*").alias("row_count"),
            F.max("week").alias("last_week"),
            total(_UNITS[stage]).cast("double").alias("total_units"),
        )

    def run_all(self) -> dict[str, str]:
        """Bring all stages, including ``orders``, up to date with the input files and append to the run log."""
        actions = {**super().run_all(), "orders": self.orders()}
        run_log_df = self.runs.read()
        last_run_rows = (
            run_log_df.orderBy(F.desc("run_no")).limit(len(actions)).collect()
        )
        last_run_no = last_run_rows[0].run_no if last_run_rows else 0

        def build_log_entry(stage: str) -> DataFrame:
            build_no = self._build_number(stage)
            # Reuse the last run's metrics if the build is unchanged, to avoid rescanning the stage's output.
            is_unchanged = any(
                (row.stage, row.build) == (stage, build_no) for row in last_run_rows
            )
            last_metrics_df = run_log_df.filter(
                (F.col("run_no") == last_run_no) & (F.col("stage") == stage)
            )
            metadata = {
                "run_no": last_run_no + 1,
                "stage": stage,
                "action": actions[stage],
                "build": build_no,
            }
            metrics_df = last_metrics_df if is_unchanged else self._describe(stage)
            return metrics_df.withColumns(
                {name: F.lit(value) for name, value in metadata.items()}
            )

        as_of = F.lit(self.settings.as_of).cast("date")
        common_cols = {
            "as_of": as_of,
            "quarantined_rows": F.lit(self.quarantined().count()),
        }
        self.runs.append(
            union_by_name(map(build_log_entry, actions)).withColumns(common_cols)
        )
        return actions


def monday_cycle_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    sales_file: str | None = None,
) -> DataFrame:
    """Run the weekly pipeline up to ``settings.as_of``, rebuilding only what changed, and return the full run log.

    The log has one row per run and stage, with the action taken and the size of the stage's output afterwards.
    """
    cycle = MondayCycle(
        Inputs(spark, data_dir, sales_file), Outputs(spark, output_dir), settings
    )
    cycle.run_all()
    return cycle.runs.read().drop("build")
