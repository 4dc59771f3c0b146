"""Jobs that convert, repair and incrementally update historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearwake.functions import clock
from nearwake.operators import history, traffic
from nearwake.operators.bounds import CoveringRanges
from nearwake.operators.frames import aggregate
from nearwake.outcome import Outcome
from nearwake.sources import records
from nearwake.sources.encounters import read_encounters, with_batch_label
from nearwake.sources.store import PartitionedTable
from nearwake.sources.tables import Source, read_reports, write_table
from nearwake.sources.versions import VersionedTable
from nearwake.workspace import ScratchSpace, cached


def import_flag_files(
    spark: SparkSession,
    source: Source,
    output: str,
    folder_prefix: str = records.FOLDER_PREFIX,
    mode: str = "errorifexists",
) -> Outcome:
    """Load encounter text files into a typed table and quarantine malformed lines.

    Writes the ``encounters`` (partitioned by label) and ``quarantine`` tables under ``output``.
    """
    lines = records.read_record_lines(
        spark, source, None, folder_prefix, records.STRICT_LABEL_PATTERN
    )
    lineage_columns = ["file", "line_no", "batch_label"]
    with cached(records.parse_records(lines)) as parsed:
        valid_df = parsed.filter("parsed").selectExpr(
            *lineage_columns, *records.RECORD_FIELD_TYPES
        )
        malformed_df = parsed.filter("NOT parsed").selectExpr(*lineage_columns, "line")
        imported = write_table(valid_df, f"{output}/encounters", mode, ["batch_label"])
        quarantined = write_table(malformed_df, f"{output}/quarantine", mode)
    return Outcome(imported, {"n_quarantined": quarantined.count()})


def export_encounter_text(
    spark: SparkSession, source: Source, prefix: str, origin_s: int | None = None
) -> Outcome:
    """Write typed encounters as one labelled text file per batch, and read them back.

    Labels are minute offsets from ``origin_s``, which defaults to the start of the first batch.
    Rows containing nulls are skipped and counted in ``n_left_out``.
    """
    encounters_df = read_encounters(spark, source)
    first_batch_s, n_skipped = encounters_df.agg(
        F.expr("coalesce(min(batch_start_s), 0)"), F.count_if(~records.is_writable())
    ).first()
    origin_s = first_batch_s if origin_s is None else origin_s
    records.write_records(with_batch_label(encounters_df, origin_s), prefix)
    metrics = {"origin_s": origin_s, "n_left_out": n_skipped}
    return Outcome(records.scan_records(spark, prefix), metrics)


def repair_saved_encounters(
    spark: SparkSession, source: Source, output: str, mode: str = "errorifexists"
) -> Outcome:
    """Deduplicate saved encounters by batch and ordered pair, and quarantine invalid rows.

    Writes the ``encounters`` and ``quarantine`` tables under ``output``.
    """
    with cached(
        history.compact_saved_encounters(read_encounters(spark, source))
    ) as compacted:
        valid_df = (
            compacted.filter("verdict = 'ok'").drop("verdict").orderBy("batch_start_s")
        )
        invalid_df = compacted.filter("verdict != 'ok'")
        repaired = write_table(valid_df, f"{output}/encounters", mode)
        quarantined = write_table(invalid_df, f"{output}/quarantine", mode, ["verdict"])
    return Outcome(repaired.withColumn("verdict", F.lit("ok")).unionByName(quarantined))


class PairHistory:
    """Encounter counts per pair, stored with the underlying meetings to prevent double counting.

    Each numbered load commits its new meetings first and then their counts, which are summed with
    earlier counts on read. A load therefore writes in proportion to its new data and reads only
    the day partitions it covers.
    """

    def __init__(self, spark: SparkSession, path: str):
        meetings_schema = f"{history.MEETINGS_SCHEMA}, load_no int, day_s bigint"
        counts_schema = f"{history.PAIR_HISTORY_SCHEMA}, first_load int, last_load int"
        self._meetings = VersionedTable(
            spark, f"{path}/meetings", meetings_schema, "day_s"
        )
        self._counts = VersionedTable(
            spark, f"{path}/pairs", counts_schema, fold=self._summed
        )

    def merge(self, encounters: DataFrame) -> DataFrame:
        """Merge encounters into the history and return every pair with its ``outcome``."""
        started = self._meetings.manifest().load_no
        finished = self._counts.manifest().load_no
        if started > finished:
            self._count(
                self._meetings.newest_version().filter(f"load_no = {started}"), started
            )
        load_no = started + 1
        with ScratchSpace() as scratch:
            incoming = scratch.keep(history.distinct_meetings(encounters))
            ranges = CoveringRanges.covering(
                incoming, "batch_start_s", "batch_start_s", clock.DAY_S
            )
            existing = self._meetings.read(ranges.whole(clock.DAY_S)).filter(
                ranges.hold("batch_start_s")
            )
            day = clock.floor_to_period("batch_start_s", clock.DAY_S)
            new_meetings = incoming.join(
                existing, incoming.columns, "left_anti"
            ).withColumns({"load_no": F.lit(load_no), "day_s": day})
            self._count(self._meetings.commit(new_meetings, load_no=load_no), load_no)
        outcome_expr = f"""
            CASE WHEN first_load > {finished} THEN 'inserted'
                 WHEN last_load > {finished} THEN 'updated'
                 ELSE 'unchanged' END AS outcome"""
        return self._counts.read().selectExpr(
            "* EXCEPT (first_load, last_load)", outcome_expr
        )

    def _count(self, meetings: DataFrame, load_no: int) -> None:
        load_columns = dict.fromkeys(["first_load", "last_load"], F.lit(load_no))
        self._counts.commit(
            history.pair_history(meetings).withColumns(load_columns), load_no=load_no
        )

    @staticmethod
    def _summed(counts: DataFrame) -> DataFrame:
        return aggregate(
            counts,
            history.PAIR_KEYS,
            "sum(n_batches) AS n_batches",
            *(f"min(first_{name}) AS first_{name}" for name in ("batch_s", "load")),
            *(f"max(last_{name}) AS last_{name}" for name in ("batch_s", "load")),
        )


def upsert_pair_history(spark: SparkSession, source: Source, store: str) -> Outcome:
    """Upsert encounters into the pair history, marking each pair inserted, updated or unchanged."""
    return Outcome(PairHistory(spark, store).merge(read_encounters(spark, source)))


def count_vessels(
    spark: SparkSession, source: Source, store: str, load_no: int = 1
) -> Outcome:
    """Store sketches for a load of reports and estimate distinct vessel counts across all loads.

    Reusing a ``load_no`` overwrites that load.
    """
    schema = f"{traffic.VESSEL_SKETCHES_SCHEMA}, load_no int"
    table = PartitionedTable(spark, store, schema, ["load_no"])
    sketches = traffic.sketch_vessels(read_reports(spark, source)).withColumn(
        "load_no", F.lit(load_no)
    )
    table.replace(sketches, [load_no])
    return Outcome(traffic.approx_vessel_counts(table.read()))
