"""Streaming jobs that decode reports, deduplicate them and track each sender's latest position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from nearwake import schemas
from nearwake.operators import reports
from nearwake.operators.decoding import decode_reports
from nearwake.operators.frames import aggregate
from nearwake.sources.store import KeyedTable, PartitionedTable, partition_values
from nearwake.streaming.feeds import (
    FILES_PER_TRIGGER,
    read_report_stream,
    start_log_micro_batches,
    start_micro_batches,
)

BROADCAST_KEYS = ["mmsi", "minute_s", "msg_type", "utc_second", "lat", "lon"]
BROADCAST_SCHEMA = (
    "mmsi bigint, minute_s bigint, msg_type int, utc_second int, lat double, lon double, "
    "region int, batch_start_s bigint, step bigint"
)
LATEST_POSITION_SCHEMA = "mmsi bigint, rx_s bigint, lat double, lon double, sog double, region int, first_rx_s bigint"


def ingested_reports(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the output table of :func:`stream_ingest`."""
    return PartitionedTable(
        spark, output, f"{schemas.REPORT_SCHEMA}, step bigint", ["step"], "as_is"
    )


def stream_ingest(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    files_per_step: int | None = FILES_PER_TRIGGER,
    format: str = "text",
    follow: bool = False,
) -> StreamingQuery:
    """Decode incoming log files into a table of position reports.

    Each micro-batch writes its own partition, which is overwritten on retry.
    """
    table = ingested_reports(spark, output)

    def ingest_batch(lines: DataFrame, batch_id: int) -> None:
        table.replace(decode_reports(lines).selectExpr("*", f"{batch_id}L AS step"))

    return start_log_micro_batches(
        spark, source, ingest_batch, checkpoint, files_per_step, format, follow
    )


def distinct_broadcasts(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the output table of :func:`stream_distinct_broadcasts`."""
    return PartitionedTable(spark, output, BROADCAST_SCHEMA, ["batch_start_s", "step"])


def stream_distinct_broadcasts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    files_per_step: int | None = FILES_PER_TRIGGER,
    follow: bool = False,
) -> StreamingQuery:
    """Append each valid, timestamped broadcast to a table once, however late duplicates arrive.

    The output table serves as the deduplication state: each micro-batch is anti-joined against
    earlier output in the affected ``batch_start_s`` partitions. It writes new rows to its own
    subpartitions, which are overwritten on retry.
    """
    table = distinct_broadcasts(spark, output)

    def write_new_broadcasts(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = table.read(partition_values(batch_df, "batch_start_s")).filter(
            f"step < {batch_id}"
        )
        new_df = batch_df.distinct().join(existing_df, BROADCAST_KEYS, "left_anti")
        table.replace(
            reports.assign_region(new_df).selectExpr("*", f"{batch_id}L AS step")
        )

    valid_df = reports.filter_valid_positions(
        read_report_stream(spark, source, files_per_step)
    )
    timestamped_df = reports.assign_batches(
        reports.bucket_minute(reports.filter_timed(valid_df))
    )
    return start_micro_batches(
        timestamped_df.selectExpr(*BROADCAST_KEYS, "batch_start_s"),
        write_new_broadcasts,
        checkpoint,
        follow,
    )


def latest_positions(spark: SparkSession, output: str) -> KeyedTable:
    """Return the output table of :func:`stream_latest_positions`."""
    return KeyedTable(spark, output, LATEST_POSITION_SCHEMA, ["mmsi"])


def stream_latest_positions(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    files_per_step: int | None = FILES_PER_TRIGGER,
    follow: bool = False,
) -> StreamingQuery:
    """Maintain a table of each sender's latest position by receive time.

    State is a streaming aggregation with one row per sender. Updated rows are upserted.
    """
    table = latest_positions(spark, output)
    valid_df = reports.filter_valid_positions(
        read_report_stream(spark, source, files_per_step)
    )
    latest_df = aggregate(
        valid_df.filter("rx_s IS NOT NULL"),
        ["mmsi"],
        "min_by(struct(rx_s, lat, lon, sog), struct(~rx_s, file, line_no)) AS latest",
        "min(rx_s) AS first_rx_s",
    ).selectExpr("mmsi", "latest.*", "first_rx_s")

    def upsert_positions(updates_df: DataFrame, _: int) -> None:
        table.upsert(reports.assign_region(updates_df))

    return start_micro_batches(
        latest_df, upsert_positions, checkpoint, follow, output_mode="update"
    )
