"""Spark session configuration for the CLI."""

from pyspark.sql import SparkSession

# These settings only affect performance and display. Job results do not depend on the session configuration.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this encoding has min/max statistics, so timestamp filters can skip whole files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A build generates several hundred classes, many of which are reused across models.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column operation makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "wagenpark") -> SparkSession.Builder:
    """Return a builder with the recommended settings; master and sizing are left to the caller."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)
