"""Live traffic per region in sliding windows."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from nearwake.functions import clock
from nearwake.operators import reports
from nearwake.operators.frames import aggregate
from nearwake.sources.store import PartitionedTable, partition_values
from nearwake.streaming.feeds import (
    FILES_PER_TRIGGER,
    read_report_stream,
    start_micro_batches,
)
from nearwake.workspace import cached

WINDOW_S = clock.BATCH_S
SLIDE_S = 300

_COUNT_FIELDS = "region int, n_reports bigint, n_moving bigint"
_SLOT_SCHEMA = (
    f"slot_s bigint, mmsi bigint, {_COUNT_FIELDS}, batch_start_s bigint, step bigint"
)
REGION_TRAFFIC_SCHEMA = (
    f"window_start_s bigint, {_COUNT_FIELDS}, n_vessels bigint, batch_start_s bigint"
)


def region_traffic(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the traffic table maintained by :func:`stream_region_traffic`."""
    return PartitionedTable(
        spark, f"{output}/windows", REGION_TRAFFIC_SCHEMA, ["batch_start_s"]
    )


def stream_region_traffic(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    files_per_step: int | None = FILES_PER_TRIGGER,
    follow: bool = False,
) -> StreamingQuery:
    """Maintain exact report and vessel counts per region in 30-minute sliding windows.

    Windows slide every five minutes. The state is each micro-batch's counts per five-minute slot,
    region and vessel.
    """
    slots = PartitionedTable(
        spark, f"{output}/slots", _SLOT_SCHEMA, ["batch_start_s", "step"]
    )
    windows = region_traffic(spark, output)

    def process_micro_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_aggregate_by_slot(batch_df)) as new_slots:
            slots.replace(new_slots.selectExpr("*", f"{batch_id}L AS step"))
            updated_partitions = partition_values(new_slots, "batch_start_s")
        if updated_partitions:
            batch_starts = _with_adjacent_batches(updated_partitions, -clock.BATCH_S)
            counts = _aggregate_by_window(
                slots.read(_with_adjacent_batches(batch_starts, clock.BATCH_S))
            )
            windows.replace(
                counts.filter(f"batch_start_s IN ({', '.join(map(str, batch_starts))})")
            )

    valid = reports.filter_valid_positions(
        read_report_stream(spark, source, files_per_step)
    )
    timed = reports.assign_region(reports.filter_timed(valid))
    return start_micro_batches(
        timed.select("rx_s", "region", "mmsi", "sog"),
        process_micro_batch,
        checkpoint,
        follow,
    )


def _with_adjacent_batches(batch_starts: Collection[int], offset_s: int) -> set[int]:
    return {*batch_starts, *(start + offset_s for start in batch_starts)}


def _aggregate_by_slot(batch_df: DataFrame) -> DataFrame:
    return aggregate(
        batch_df.withColumn("slot_s", clock.floor_to_period("rx_s", SLIDE_S)),
        ["slot_s", "region", "mmsi"],
        "count(*) AS n_reports",
        "count_if(sog > 0) AS n_moving",
    ).transform(reports.assign_batches, time="slot_s")


def _aggregate_by_window(slots: DataFrame) -> DataFrame:
    window_starts = f"sequence(slot_s - {WINDOW_S - SLIDE_S}, slot_s, {SLIDE_S})"
    return aggregate(
        slots.selectExpr("*", f"explode({window_starts}) AS window_start_s"),
        ["window_start_s", "region"],
        "sum(n_reports) AS n_reports",
        "sum(n_moving) AS n_moving",
        "count(DISTINCT mmsi) AS n_vessels",
    ).transform(reports.assign_batches, time="window_start_s")
