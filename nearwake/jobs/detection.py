"""Batch jobs that detect encounters in archived data."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from nearwake import schemas
from nearwake.functions import clock
from nearwake.operators import archive, blind_spots, encounters, reports
from nearwake.operators.arrival import with_arrival_key
from nearwake.operators.encounters import CLOSE_RADIUS_M
from nearwake.outcome import Outcome
from nearwake.sources.encounters import (
    encounter_table,
    scan_encounters,
    write_encounters,
)
from nearwake.sources.logs import read_logs
from nearwake.sources.records import scan_records, write_records
from nearwake.sources.snapshots import (
    bucketed_join_settings,
    read_bucketed,
    write_bucketed,
)
from nearwake.sources.store import PartitionedTable, partition_values
from nearwake.sources.tables import Source, read_reports, write_table
from nearwake.workspace import materialize


def detect_encounters(
    spark: SparkSession,
    source: Source,
    output: str,
    radius_m: float = CLOSE_RADIUS_M,
    batch_minutes: int = clock.BATCH_MINUTES,
    same_region: bool = True,
    format: str = "parquet",
    origin_s: int | None = None,
    split_crowds: bool = False,
) -> Outcome:
    """Detect encounters in raw logs and write one directory and file per batch.

    A rerun overwrites only the batches it writes. For ``row_text``, ``output`` is the directory
    prefix. Directory labels are minute offsets from ``origin_s``, which defaults to the start of
    the first batch with a moving vessel, so labels run 30, 60, ... as the map jobs expect.

    Enable ``split_crowds`` to handle skew when tens of thousands of senders may report from the
    same location in one minute.
    """
    snapshots = encounters.snapshots_from_logs(read_logs(spark, source))
    metrics = {}
    if format == "row_text" and origin_s is None:
        snapshots = materialize(snapshots)
        metrics["origin_s"] = origin_s = first_batch_start(snapshots, batch_minutes)
    encounters_df = encounters.find_encounters(
        snapshots, radius_m, batch_minutes, same_region, split_crowds
    )
    label_options = {"origin_s": origin_s or 0, "batch_minutes": batch_minutes}
    write_encounters(encounters_df, output, format, **label_options)
    return Outcome(scan_encounters(spark, output, format, **label_options), metrics)


def first_batch_start(
    snapshots: DataFrame, batch_minutes: int = clock.BATCH_MINUTES
) -> int:
    """Return the start time of the first batch with a snapshot, or 0 if there are none."""
    first_minute_s = snapshots.selectExpr("coalesce(min(minute_s), 0)").first()[0]
    return first_minute_s - first_minute_s % (batch_minutes * clock.MINUTE_S)


def detect_encounters_by_file_batch(
    spark: SparkSession,
    source: Source,
    prefix: str,
    files_per_batch: int = archive.FILES_PER_BATCH,
    radius_m: float = CLOSE_RADIUS_M,
    split_crowds: bool = False,
) -> Outcome:
    """Detect encounters in each batch of log files and write them to labelled text directories.

    All batches are processed together. A batch with no encounters produces an empty file.
    """
    lines = read_logs(spark, source)
    files = materialize(archive.label_file_batches(lines, files_per_batch))
    labels = range(files_per_batch, files.count() + files_per_batch, files_per_batch)
    encounters_df = encounters.detect_encounters_by_file_batch(
        lines, files, radius_m, split_crowds
    )
    write_records(encounters_df, prefix, labels)
    return Outcome(scan_records(spark, prefix, labels), {"n_batches": len(labels)})


def minute_snapshots(
    spark: SparkSession,
    source: Source,
    output: str,
    buckets: int | None = None,
    raw_logs: bool = False,
) -> Outcome:
    """Write one position per moving vessel and minute, clustered by minute and sorted by region.

    The source contains decoded reports, or raw logs if ``raw_logs`` is set. The table is
    partitioned by batch unless ``buckets`` is given, in which case it is hash-bucketed by minute
    so that joins on minute avoid a shuffle.
    """
    if raw_logs:
        snapshots = encounters.snapshots_from_logs(read_logs(spark, source))
    else:
        snapshots = reports.snapshot_per_minute(
            with_arrival_key(read_reports(spark, source))
        )
    if buckets is not None:
        write_bucketed(snapshots, output, buckets)
        return Outcome(read_bucketed(spark, output))
    schema = f"{schemas.SNAPSHOT_SCHEMA}, batch_start_s bigint"
    table = PartitionedTable(spark, output, schema, ["batch_start_s"], "as_is")
    batched = reports.assign_batches(snapshots)
    table.replace(reports.cluster_by_time_region(batched, table.partition_by))
    return Outcome(table.read().drop("batch_start_s"))


def feed_disagreements(
    spark: SparkSession,
    first: str,
    second: str,
    output: str,
    mode: str = "errorifexists",
) -> Outcome:
    """Write the minutes in which two bucketed snapshot tables disagree on a vessel's position.

    Positions disagree when they are far enough apart to count as a position jump.
    """
    tables = (read_bucketed(spark, path) for path in (first, second))
    with bucketed_join_settings(spark):
        return Outcome(
            write_table(blind_spots.feed_disagreements(*tables), output, mode)
        )


def screen_reports(
    spark: SparkSession, source: Source, output: str, mode: str = "errorifexists"
) -> Outcome:
    """Validate decoded reports, write usable ones partitioned by batch, and quarantine the rest.

    Both tables are written in one pass, as ``part=kept`` and ``part=quarantine`` under ``output``.
    """
    reports_df = spark.read.parquet(source) if isinstance(source, str) else source
    schemas.require_schema(reports_df, schemas.REPORT_SCHEMA)
    partition_expr = "IF(verdict = 'kept', 'kept', 'quarantine') AS part"
    screened = reports.screen_reports(reports_df).selectExpr("*", partition_expr)
    output_df = write_table(screened, output, mode, ["part", "batch_start_s"])
    columns = [
        "file",
        "line_no",
        "mmsi",
        "n_copies",
        "verdict",
        "minute_s",
        "batch_start_s",
    ]
    return Outcome(output_df.selectExpr(*columns, "region"))


class Backfill:
    """An encounter table backfilled over multiple runs, with a checkpoint of finished batches.

    A batch is checkpointed only after its rows are written, so a partially written batch is never
    read and is reprocessed by the next run.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._encounters = encounter_table(spark, f"{path}/encounters")
        self._record = PartitionedTable(
            spark,
            f"{path}/finished_batches",
            "batch_start_s bigint, run_no int, first_batch_s bigint",
            ["run_no", "first_batch_s"],
            "as_is",
        )

    def finished_batches(self) -> DataFrame:
        return self._record.read().drop("first_batch_s")

    def encounters(self) -> DataFrame:
        """Return the encounters in finished batches, with the ``run_no`` that wrote each."""
        finished = self.finished_batches()
        encounters_df = self._encounters.read(
            partition_values(finished, "batch_start_s")
        )
        return encounters_df.join(finished, "batch_start_s")

    def begin_run(self) -> int:
        """Allocate the next run number, which is consumed even if the run finishes no batches."""
        run_no = max(self._record.partitions(), default=0) + 1
        self._record.add_partition(run_no)
        return run_no

    def finish(
        self, encounters_df: DataFrame, batches: Collection[int], run_no: int
    ) -> None:
        """Write the encounters for ``batches``, then checkpoint those batches as finished."""
        self._encounters.replace(encounters_df, batches)
        commit_df = self._spark.sql(
            f"SELECT {run_no} AS run_no, {min(batches)}L AS first_batch_s"
        )
        batch_start_expr = (
            f"explode(array({', '.join(f'{start}L' for start in batches)}))"
        )
        self._record.replace(
            commit_df.selectExpr("*", f"{batch_start_expr} AS batch_start_s")
        )


def backfill_encounters(
    spark: SparkSession,
    source: Source,
    store: str,
    max_batches: int | None = None,
    batches_per_commit: int = 336,
    split_crowds: bool = False,
) -> Outcome:
    """Detect encounters in decoded reports in chronological order, skipping finished batches.

    The run stops after ``max_batches``. An interruption loses at most one commit's work, which is
    a week of batches by default.
    """
    backfill = Backfill(spark, store)
    usable = reports.assign_batches(
        reports.filter_usable(read_reports(spark, source)), time="rx_s"
    )
    finished = set(partition_values(backfill.finished_batches(), "batch_start_s"))
    pending = sorted(set(partition_values(usable, "batch_start_s")) - finished)
    to_process = pending[:max_batches]
    run_no = backfill.begin_run()
    for offset in range(0, len(to_process), batches_per_commit):
        batches = to_process[offset : offset + batches_per_commit]
        batch_reports = usable.filter(
            f"rx_s >= {batches[0]} AND rx_s < {batches[-1] + clock.BATCH_S} "
            f"AND batch_start_s IN ({', '.join(map(str, batches))})"
        )
        snapshots = reports.snapshot_per_minute(with_arrival_key(batch_reports))
        encounters_df = encounters.find_encounters(snapshots, split_crowds=split_crowds)
        backfill.finish(encounters_df, batches, run_no)
    metrics = {
        "n_finished": len(to_process),
        "n_remaining": len(pending) - len(to_process),
    }
    return Outcome(backfill.encounters(), metrics)
