"""Queries that maintain saved encounters and analyse their contact graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearwake.jobs import history as jobs
from nearwake.operators import contacts, history, inspection, reports
from nearwake.plans import inputs
from nearwake.workspace import scratch_path


def import_flag_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the records of all encounter text files into a typed table."""
    input_path = inputs.table_path(data_dir, "flag_lines")
    return jobs.import_flag_files(
        spark, input_path, scratch_path(spark, "imported")
    ).rows


def export_encounter_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export saved encounters to one text file per batch and read them back."""
    saved_encounters = inputs.saved_encounters(spark, data_dir)
    return jobs.export_encounter_text(
        spark, saved_encounters, scratch_path(spark, "flags")
    ).rows


def repair_saved_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate saved encounters by batch and ordered pair, adding a validation result."""
    saved_encounters = inputs.saved_encounters(spark, data_dir)
    return jobs.repair_saved_encounters(
        spark, saved_encounters, scratch_path(spark, "repaired")
    ).rows


def upsert_pair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-pair history from saved encounters, then upsert the feed's encounters."""
    store_path = scratch_path(spark, "history")
    jobs.upsert_pair_history(
        spark, inputs.saved_encounters(spark, data_dir), store_path
    )
    updates = reports.assign_batches(inputs.close_pairs(spark, data_dir))
    return jobs.upsert_pair_history(spark, updates, store_path).rows


def top_vessels_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten vessels with the most encounter partners in each region."""
    return history.top_vessels_per_region(inputs.saved_encounters(spark, data_dir))


def recurring_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs with encounters on three or more days, and their longest daily streak."""
    return history.recurring_pairs(inputs.saved_encounters(spark, data_dir))


def encounter_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find arbitrarily shaped areas of high encounter density."""
    return history.encounter_hotspots(inputs.saved_encounters(spark, data_dir))


def contact_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the contact graph."""
    return contacts.contact_components(inputs.saved_encounters(spark, data_dir))


def contact_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vessel's centrality in the contact graph."""
    return contacts.contact_rank(inputs.saved_encounters(spark, data_dir))


def contact_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of vessels that mostly encounter each other."""
    return contacts.contact_communities(inputs.saved_encounters(spark, data_dir))


def contact_tracing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each vessel is first reachable from a watched one via time-ordered encounters."""
    watched_vessels = inspection.watched_vessels(inputs.track_requests(spark, data_dir))
    return contacts.contact_tracing(
        inputs.saved_encounters(spark, data_dir), watched_vessels
    )
