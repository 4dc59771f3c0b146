"""Spark session setup with settings tuned for this library's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Decoding and pairing are CPU-intensive, so even small inputs should use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.openCostInBytes": "512k",
    # Streaming and iterative jobs repeat the same stages, so cache their generated code for reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. These settings affect only performance, not results."""
    builder = SparkSession.builder.appName("nearwake")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
