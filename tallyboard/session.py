"""Spark session setup, recommended configuration, and concurrent job execution."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Joins on high-cardinality keys rely on AQE to choose broadcasts from runtime statistics and to handle skew.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A report or micro-batch generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Library config keys: size thresholds at which operators switch to their plans for large inputs.
ROWS_PER_SLICE = "spark.tallyboard.rowsPerSlice"
ROWS_PER_TASK = "spark.tallyboard.rowsPerTask"
SAMPLED_CUTOFF_MIN_BYTES = "spark.tallyboard.sampledCutMinBytes"
BROADCAST_MAX_BYTES = "spark.tallyboard.broadcastMaxBytes"
_DEFAULTS = {
    ROWS_PER_SLICE: 100_000,
    ROWS_PER_TASK: 250_000,
    SAMPLED_CUTOFF_MIN_BYTES: 32 << 20,
    BROADCAST_MAX_BYTES: 32 << 20,
}


def get_setting(spark: SparkSession, key: str) -> int:
    """Return a library setting from the session config, or its default, clamped to a minimum of 1."""
    return max(1, int(spark.conf.get(key, str(_DEFAULTS[key]))))


def build_session(
    name: str = "tallyboard", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master, the resources and ``spark.checkpoint.dir`` come from the deployment."""
    return (
        SparkSession.builder.appName(name)
        .config(map=RECOMMENDED_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run steps as concurrent Spark jobs and return their results; if one fails, raise after all have finished.

    Writing a year's workbook uses a single task, so running it alone would leave most of the cluster idle.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
