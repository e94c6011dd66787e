"""Build a Spark session tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # With thousands of partitions Spark averages block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5.0",
    # Use the existing sort order of bucketed tables to avoid a redundant sort.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Clean up checkpoints of intermediate results once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # An export generates more classes than the default codegen cache holds; streaming reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column doubles the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session configured with ``SETTINGS`` and any ``overrides``."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("orderloom").config(map=settings).getOrCreate()
