"""Run reports: summary metrics written to the ``shelfcast`` logger and persisted to a table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.frames import literal_dataframe, union_by_name
from shelfcast.sources.tables import Outputs

log = logging.getLogger("shelfcast")


def log_summaries(outputs: Outputs | None = None, /, **summaries: DataFrame) -> None:
    """Log the rows of the named summaries, which must be aggregates with a fixed number of rows.

    The summaries are collected in a single query so their Spark stages run concurrently. If ``outputs`` is given,
    they are also appended to its ``reports`` table as ``title``, ``figures`` (JSON) and ``reported_at``.
    """
    metrics_col = F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias(
        "figures"
    )
    rows = union_by_name(
        df.select(F.lit(name).alias("title"), metrics_col)
        for name, df in summaries.items()
    ).collect()
    for title, metrics_json in rows:
        log.info("%s: %s", title.replace("_", " "), metrics_json)
    if outputs and rows:
        report_df = literal_dataframe(outputs.spark, [row.asDict() for row in rows])
        outputs.table("reports").append(report_df.withColumn("reported_at", F.now()))
