"""Queries for encounter detection and variants of the detection rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearwake.functions.clock import BATCH_S, floor_to_period
from nearwake.jobs import detection as jobs
from nearwake.jobs.live import LiveEncounters
from nearwake.operators import (
    blind_spots,
    decoding,
    encounters,
    quality,
    reports,
    shared_ids,
)
from nearwake.plans import inputs
from nearwake.workspace import scratch_path


def detect_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect moving vessels under 100 m apart in raw logs, once per ordered pair and half hour."""
    lines = inputs.log_lines(spark, data_dir)
    return jobs.detect_encounters(spark, lines, scratch_path(spark, "encounters")).rows


def detect_encounters_by_file_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect encounters per batch of 30 log files and read them back from labelled text folders."""
    lines = inputs.log_lines(spark, data_dir)
    return jobs.detect_encounters_by_file_batch(
        spark, lines, scratch_path(spark, "flags")
    ).rows


def resume_encounter_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill half of the batches, then resume the backfill and run it to completion."""
    feed = inputs.position_reports(spark, data_dir)
    store_path = scratch_path(spark, "backfill")
    n_batches = (
        reports.filter_usable(feed)
        .select(floor_to_period("rx_s", BATCH_S))
        .distinct()
        .count()
    )
    jobs.backfill_encounters(spark, feed, store_path, max_batches=n_batches // 2)
    return jobs.backfill_encounters(spark, feed, store_path).rows


def merge_late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving reports into on-time reports and return the effect on each encounter."""
    on_time_reports, late_reports = quality.split_late_reports(
        inputs.position_reports(spark, data_dir)
    )
    store = LiveEncounters(spark, scratch_path(spark, "encounters"))
    store.add(on_time_reports)
    return store.merge(late_reports)


def minute_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one position per moving vessel and minute, saved by time and region."""
    feed = inputs.position_reports(spark, data_dir)
    return jobs.minute_snapshots(spark, feed, scratch_path(spark, "snapshots")).rows


def screen_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each decoded report as used for detection or with the reason it is excluded."""
    feed_path = inputs.table_path(data_dir, "position_reports")
    return jobs.screen_reports(spark, feed_path, scratch_path(spark, "screened")).rows


def proximity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of moving vessels under 100 m apart in each minute, in both pair orders."""
    return encounters.proximity_pairs(
        inputs.snapshots(spark, data_dir), split_crowds=True
    )


def cross_region_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect encounters without the same-region rule and flag those that the rule misses."""
    return encounters.cross_region_encounters(inputs.snapshots(spark, data_dir))


def radius_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounters at different distance thresholds."""
    return encounters.radius_sensitivity(inputs.snapshots(spark, data_dir))


def two_feed_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect encounters in the combined raw and decoded feeds, noting which finds each alone."""
    lines = inputs.log_lines(spark, data_dir)
    return encounters.two_feed_encounters(
        lines, inputs.position_reports(spark, data_dir)
    )


def time_tolerant_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect encounters between fixes at most 30 seconds apart, even across minute boundaries."""
    return encounters.time_tolerant_encounters(inputs.fixes(spark, data_dir))


def interpolated_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect encounters between tracks resampled to common timestamps."""
    return encounters.interpolated_encounters(inputs.fixes(spark, data_dir))


def shared_mmsi_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disambiguate vessels that share an MMSI and detect their encounters."""
    return shared_ids.shared_mmsi_encounters(inputs.position_reports(spark, data_dir))


def doubtful_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encounters that depend on a shared MMSI or a position outlier."""
    detected_encounters = encounters.find_encounters(inputs.snapshots(spark, data_dir))
    return blind_spots.doubtful_encounters(
        detected_encounters, inputs.fixes(spark, data_dir)
    )


def visits_to_stopped_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find moving vessels close to a stationary vessel, which standard detection misses."""
    return blind_spots.visits_to_stopped_vessels(inputs.fixes(spark, data_dir))


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feed's coverage and estimate the traffic both miss, per region and half hour."""
    log_reports = decoding.decode_reports(inputs.log_lines(spark, data_dir))
    return blind_spots.feed_overlap(
        log_reports, inputs.position_reports(spark, data_dir)
    )


def feed_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes where a vessel's raw and decoded positions differ enough to count as a jump."""
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    raw_path, decoded_path, output_path = (
        scratch_path(spark, name) for name in ("logs", "feed", "found")
    )
    jobs.minute_snapshots(
        spark, inputs.log_lines(spark, data_dir), raw_path, n_buckets, raw_logs=True
    )
    jobs.minute_snapshots(
        spark, inputs.position_reports(spark, data_dir), decoded_path, n_buckets
    )
    return jobs.feed_disagreements(spark, raw_path, decoded_path, output_path).rows
