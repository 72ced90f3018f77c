"""Spark session setup for the CLI, and temporary configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Defaults; values set by the deployment take precedence.
SETTINGS = {
    # AQE sizes shuffle partitions, picks broadcasts from runtime statistics and handles skew.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Joins make order rows several times wider, so split skewed partitions at a lower threshold.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Avoid sorting orders: hash join a table too large to broadcast if its partitions fit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
}
_STARTUP_SETTINGS = {
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and concurrent jobs generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Large shuffles report average block sizes, which hides skew. Track outliers above this factor.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
}


def build_session(
    app_name: str = "mealmart", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions are left to the deployment."""
    settings = {**_STARTUP_SETTINGS, **(overrides or {})}
    spark = SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
    for name, default in SETTINGS.items():
        spark.conf.set(name, spark.conf.get(name, default))
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` within the block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
