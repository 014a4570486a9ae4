"""Spark session setup, tuned for the jobs. These settings do not affect results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings that cannot be changed after Spark starts.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Iterative and streaming jobs repeat more stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that apply unless overridden by the cluster or the caller.
DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Registry text compresses so well that even a file of a few megabytes is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": str(512 * 1024),
    # Lets a task keep one sketch per county in a hash table without falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # AQE regenerates the plan description after every stage, and the default mode is expensive for wide schemas.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` under ``spark-submit``, which supplies it."""
    builder = SparkSession.builder.appName("careatlas").config(
        map={**STARTUP_CONFIG, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in DEFAULT_CONFIG.items():
        if not spark_conf.contains(name) and name not in (settings or {}):
            spark.conf.set(name, value)
    return spark
