"""Jobs that fit and save a model, or score new data with a saved model."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from nearwake.learning import anomalies, centres, fishing, forecast, lanes, repeats
from nearwake.operators.reports import fix_per_second, snapshot_per_minute
from nearwake.outcome import Outcome
from nearwake.sources.encounters import read_encounters
from nearwake.sources.tables import Source, read_reports, write_table


class Model(NamedTuple):
    read: Callable[[SparkSession, Source], DataFrame]
    learn: Callable[[DataFrame, str], Outcome]
    score: Callable[[DataFrame, str], DataFrame]


def _read_snapshots(spark: SparkSession, source: Source) -> DataFrame:
    return snapshot_per_minute(read_reports(spark, source), ["sog", "cog"])


def _read_fixes(spark: SparkSession, source: Source) -> DataFrame:
    return fix_per_second(read_reports(spark, source), ["cog", "nav_status"])


MODELS = {
    "anomalies": Model(
        _read_snapshots, anomalies.learn_track_anomalies, anomalies.score_anomalies
    ),
    "centres": Model(
        read_encounters, centres.learn_encounter_centres, centres.assign_centres
    ),
    "fishing": Model(
        _read_fixes, fishing.learn_fishing_activity, fishing.score_fishing_activity
    ),
    "forecast": Model(
        _read_snapshots, forecast.learn_position_forecast, forecast.forecast_positions
    ),
    "lanes": Model(
        _read_snapshots, lanes.learn_shipping_lanes, lanes.encounters_by_lane
    ),
    "repeats": Model(
        read_encounters, repeats.learn_repeat_encounters, repeats.score_repeats
    ),
}


def learn(
    spark: SparkSession,
    model: str,
    source: Source,
    model_path: str,
    output: str,
    mode: str = "errorifexists",
) -> Outcome:
    """Fit a model, save it to a new directory, and write its results on the same input.

    The centres and repeats models read saved encounters; the others read decoded reports.
    """
    fit_result = MODELS[model].learn(MODELS[model].read(spark, source), model_path)
    return Outcome(write_table(fit_result.rows, output, mode), fit_result.figures)


def score(
    spark: SparkSession,
    model: str,
    source: Source,
    model_path: str,
    output: str,
    mode: str = "errorifexists",
) -> Outcome:
    """Score new reports or encounters with a saved model and write the results."""
    scored = MODELS[model].score(MODELS[model].read(spark, source), model_path)
    return Outcome(write_table(scored, output, mode))
