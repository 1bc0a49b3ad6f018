"""SparkSession setup for the CLI. The library itself works with any session."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Sales compress to about two bytes per row, so even files of a few megabytes are worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs and micro-batches share much of their generated code; these two settings avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(conf_overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Spark properties in ``conf_overrides`` take precedence over the defaults."""
    conf = SparkConf().setAll(
        list({**_DEFAULT_SPARK_CONF, **(conf_overrides or {})}.items())
    )
    return SparkSession.builder.appName("shelfcast").config(conf=conf).getOrCreate()
