"""Replay a stored table through a streaming job to backfill its output or test restarts.

Each function takes one of this package's jobs and returns its scratch output directory.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from nearwake.operators.archive import split_into_deliveries
from nearwake.sources.logs import read_logs
from nearwake.sources.tables import read_reports
from nearwake.workspace import scratch_path

StreamingJob = Callable[..., StreamingQuery]


def replay(deliveries: Sequence[DataFrame], job: StreamingJob, **options) -> str:
    """Append deliveries to the input one by one, resuming the job from its checkpoint for each."""
    spark = deliveries[0].sparkSession
    scratch_dir = scratch_path(spark, "replay")
    input_dir, output, checkpoint = (
        f"{scratch_dir}/{name}" for name in ("inbox", "output", "checkpoint")
    )
    for delivery in deliveries:
        delivery.write.mode("append").parquet(input_dir)
        job(
            spark, input_dir, output, checkpoint, files_per_step=None, **options
        ).awaitTermination()
    return output


def replay_reports(
    spark: SparkSession, table_path: str, job: StreamingJob, n_deliveries: int = 2
) -> str:
    """Replay a table of reports, split into deliveries in arrival order."""
    return replay(
        split_into_deliveries(read_reports(spark, table_path), n_deliveries), job
    )


def replay_logs(
    spark: SparkSession,
    table_path: str,
    job: StreamingJob,
    n_deliveries: int = 2,
    **options,
) -> str:
    """Replay a table of log lines, regrouped into deliveries because a log may span data files."""
    deliveries = split_into_deliveries(read_logs(spark, table_path), n_deliveries)
    return replay(deliveries, job, format="parquet", **options)
