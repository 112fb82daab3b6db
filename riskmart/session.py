"""Spark session setup and tuning for these jobs. None of the settings affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RUNTIME_SETTINGS = {
    # Split join partitions skewed by a hot customer or loan key, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, and codegen for a fifty-column stage easily exceeds this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Keep one sketch per feature and model in memory instead of falling back to sort-based aggregation at 128 keys.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "256",
    # Several copies of each Arrow batch sent to Python are held off-heap. Small batches are just as fast.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Write many month partitions concurrently to avoid sorting and spilling each task's rows by month.
    "spark.sql.maxConcurrentOutputFileWriters": "40",
}
STARTUP_SETTINGS = {
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One training run generates more classes than the default cache size of 100, and the next run reuses them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def apply_runtime_settings(spark: SparkSession) -> SparkSession:
    """Apply each runtime setting that is not already set on the session."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("riskmart").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_runtime_settings(builder.getOrCreate())
