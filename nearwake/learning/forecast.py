"""Forecast a moving vessel's position five minutes ahead.

Displacement is estimated in three ways: from the currently reported speed and course, from a
moving average of the reported velocity, and from the recent change in position (velocity made
good). The model is a linear blend of these estimates, with the same weights for north and east.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearwake.functions import geo, motion
from nearwake.outcome import Outcome
from nearwake.workspace import materialize

HORIZON_S = 300
LOOK_BACK_S = 180
HELD_OUT_S = 7200

ESTIMATORS = ("reported", "smoothed", "made_good")
DEAD_RECKONING_WEIGHTS = {"reported": 1.0, "smoothed": 0.0, "made_good": 0.0}

_AXES = ("north", "east")
_NOISE_M = 25


def estimate_displacements(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's displacement estimates in metres and its true position at the horizon.

    Requires ``sog`` and ``cog``. A missing estimate falls back to one of the others. The true
    position is null if unknown.
    """
    window_spec = "PARTITION BY mmsi ORDER BY minute_s"
    lookback_window = (
        f"OVER ({window_spec} RANGE BETWEEN {LOOK_BACK_S} PRECEDING AND CURRENT ROW)"
    )
    horizon_window = f"OVER ({window_spec} RANGE BETWEEN {HORIZON_S} FOLLOWING AND {HORIZON_S} FOLLOWING)"
    has_velocity = motion.has_velocity()
    velocity_cols = {
        name: F.when(has_velocity, value) for name, value in motion.velocity().items()
    }
    windowed = snapshots.withColumns(velocity_cols).selectExpr(
        "*",
        *(f"avg({name}) {lookback_window} AS mean_{name}" for name in velocity_cols),
        *(f"first({axis}) {lookback_window} AS past_{axis}" for axis in ("lat", "lon")),
        f"minute_s - first(minute_s) {lookback_window} AS past_s",
        *(f"first({axis}) {horizon_window} AS true_{axis}" for axis in ("lat", "lon")),
    )
    with_offsets = windowed.withColumns(
        geo.plane_offset("past_lat", "past_lon", "lat", "lon")
    ).withColumn("jumped", motion.is_position_jump("hypot(north_m, east_m)", "past_s"))
    estimate_exprs = []
    for axis in _AXES:
        made_good_expr = f"IF(jumped, NULL, try_divide({axis}_m, past_s))"
        speed_exprs = (f"v_{axis}", f"IF(jumped, NULL, mean_v_{axis})", made_good_expr)
        estimate_exprs += [
            f"{HORIZON_S} * coalesce({speed_expr}, {', '.join(speed_exprs)}, 0) AS {name}_{axis}"
            for name, speed_expr in zip(ESTIMATORS, speed_exprs, strict=True)
        ]
    return with_offsets.selectExpr(
        "mmsi", "minute_s", "lat", "lon", "true_lat", "true_lon", *estimate_exprs
    )


def fit_blend_weights(estimates: DataFrame) -> dict[str, float]:
    """Fit the blend weights by weighted least squares, down-weighting turns and bad fixes.

    The fit is a ridge-regularised correction to dead reckoning, so the correction shrinks towards
    zero when there are few examples.
    """
    error_expr = "hypot(north_m - reported_north, east_m - reported_east)"
    stack_args = ", ".join(
        column
        for axis in _AXES
        for column in (f"{axis}_m", *(f"{name}_{axis}" for name in ESTIMATORS))
    )
    examples = (
        estimates.withColumns(geo.plane_offset("lat", "lon", "true_lat", "true_lon"))
        .filter(~motion.is_position_jump("hypot(north_m, east_m)", str(HORIZON_S)))
        .selectExpr(
            f"stack(2, {stack_args}) AS (label, {', '.join(ESTIMATORS)})",
            f"pow({_NOISE_M} / ({_NOISE_M} + {error_expr}), 2) AS weight",
        )
    )
    terms = [*ESTIMATORS, "(label - reported)"]
    moment_exprs = (
        f"coalesce(sum(weight * {name} * {term}), 0)"
        for name in ESTIMATORS
        for term in terms
    )
    moments = np.reshape(
        examples.selectExpr(*moment_exprs).first(), (len(ESTIMATORS), len(terms))
    )
    ridge_penalty = _NOISE_M**2 * np.eye(len(ESTIMATORS))
    correction = np.linalg.solve(
        moments[:, :-1] + ridge_penalty, moments[:, -1]
    ).tolist()
    return {
        name: DEAD_RECKONING_WEIGHTS[name] + delta
        for name, delta in zip(ESTIMATORS, correction)
    }


def learn_position_forecast(
    snapshots: DataFrame, model_path: str, held_out_s: int = HELD_OUT_S
) -> Outcome:
    """Fit and save the blend weights, holding out the last ``held_out_s`` for evaluation."""
    estimates = materialize(estimate_displacements(snapshots))
    cutoff_s = (
        estimates.selectExpr("coalesce(max(minute_s), 0)").first()[0] - held_out_s
    )
    weights = fit_blend_weights(estimates.filter(f"minute_s < {cutoff_s - HORIZON_S}"))
    select_list = ", ".join(f"{weight}D AS {name}" for name, weight in weights.items())
    snapshots.sparkSession.sql(f"SELECT {select_list}").write.parquet(model_path)
    evaluated = (
        _forecast(
            estimates.filter(f"minute_s >= {cutoff_s} AND true_lat IS NOT NULL"),
            weights,
        )
        .withColumn(
            "error_m", geo.distance_m("pred_lat", "pred_lon", "true_lat", "true_lon")
        )
        .selectExpr(
            "mmsi",
            "minute_s",
            "true_lat",
            "true_lon",
            "pred_lat",
            "pred_lon",
            "error_m",
        )
    )
    median_error_m = evaluated.selectExpr("percentile_approx(error_m, 0.5)").first()[0]
    return Outcome(evaluated, {"median_error_m": median_error_m, **weights})


def forecast_positions(snapshots: DataFrame, model_path: str) -> DataFrame:
    """Use a saved model to add each snapshot's ``pred_lat`` and ``pred_lon`` five minutes ahead."""
    weights = snapshots.sparkSession.read.parquet(model_path).first().asDict()
    forecast = _forecast(estimate_displacements(snapshots), weights)
    return forecast.selectExpr("mmsi", "minute_s", "pred_lat", "pred_lon")


def _forecast(estimates: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    def offset_deg_expr(axis: str) -> str:
        offset_m_expr = " + ".join(
            f"{weight}D * {name}_{axis}" for name, weight in weights.items()
        )
        return f"({offset_m_expr}) / {geo.METRES_PER_DEGREE}D"

    with_pred_lat = estimates.selectExpr(
        "*", f"greatest(-90, least(90, lat + {offset_deg_expr('north')})) pred_lat"
    )
    lon_offset_expr = f"{offset_deg_expr('east')} / cos(radians((lat + pred_lat) / 2))"
    return with_pred_lat.withColumn(
        "pred_lon", geo.wrap_degrees(f"lon + {lon_offset_expr}")
    )
