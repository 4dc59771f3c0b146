"""Cluster encounter positions into a small number of geographic centres."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearwake.functions import geo
from nearwake.operators.frames import aggregate, empty_frame, evaluate_once
from nearwake.operators.reports import assign_region
from nearwake.outcome import Outcome
from nearwake.sources.tables import write_table
from nearwake.workspace import materialize

CENTRES_SCHEMA = "centre_no int, lat double, lon double, n_points bigint, rms_m double"

Position = tuple[float, float]


def learn_encounter_centres(
    encounters: DataFrame, model_path: str, n_centres: int = 20
) -> Outcome:
    """Fit and save at most ``n_centres`` cluster centres for the distinct encounter positions.

    K-means runs on unit vectors to handle the antimeridian. It can converge to a poor local
    optimum, so the centroids of the densest regions are used instead if their RMS error is lower.
    """
    spark = encounters.sparkSession
    points = materialize(
        encounters.filter(geo.is_valid_position()).select("lat", "lon").distinct()
    )
    region_centroids = _densest_region_centroids(points, n_centres)
    if not region_centroids:
        return Outcome(write_table(empty_frame(spark, CENTRES_SCHEMA), model_path))
    candidates = {"regions": region_centroids}
    if n_centres > 1:
        candidates["k-means"] = _fit_k_means(points, n_centres)
    rms_errors = {
        name: _with_nearest_centre(points, centres)
        .selectExpr("sqrt(avg(pow(centre_m, 2)))")
        .first()[0]
        for name, centres in candidates.items()
    }
    best_method = min(rms_errors, key=rms_errors.get)
    clusters = aggregate(
        _with_nearest_centre(points, candidates[best_method]),
        ["centre.lat", "centre.lon"],
        "count(*) AS n_points",
        "sqrt(avg(pow(centre_m, 2))) AS rms_m",
    )
    centre_no_expr = "row_number() OVER (ORDER BY n_points DESC, lat, lon) AS centre_no"
    saved_centres = write_table(clusters.selectExpr(centre_no_expr, "*"), model_path)
    return Outcome(
        saved_centres, {"method": best_method, "rms_m": rms_errors[best_method]}
    )


def assign_centres(encounters: DataFrame, model_path: str) -> DataFrame:
    """Add the nearest saved ``centre_no`` and its distance ``centre_m`` to each encounter.

    Encounters without a valid position are dropped.
    """
    centres = sorted(
        encounters.sparkSession.read.schema(CENTRES_SCHEMA)
        .parquet(model_path)
        .collect()
    )
    if not centres:
        raise ValueError(f"{model_path} holds no centres")
    valid_encounters = encounters.filter(geo.is_valid_position())
    assigned = _with_nearest_centre(
        valid_encounters, [(centre.lat, centre.lon) for centre in centres]
    )
    return assigned.selectExpr(*encounters.columns, "centre_no", "centre_m")


def _densest_region_centroids(points: DataFrame, n_centres: int) -> list[Position]:
    regions = aggregate(
        assign_region(points), ["region"], "count(*) n", "avg(lat)", "avg(lon)"
    )
    return [
        tuple(row[2:]) for row in regions.orderBy(F.desc("n"), "region").take(n_centres)
    ]


def _fit_k_means(points: DataFrame, n_centres: int) -> list[Position]:
    vector_cols = geo.unit_vector()
    assembler = VectorAssembler(inputCols=list(vector_cols), outputCol="features")
    model = KMeans(k=n_centres, tol=1e-3, seed=1).fit(
        assembler.transform(points.withColumns(vector_cols))
    )
    return [
        (math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(math.atan2(y, x)))
        for x, y, z in model.clusterCenters()
    ]


def _with_nearest_centre(points: DataFrame, centres: Sequence[Position]) -> DataFrame:
    """Add the nearest ``centre``, its 1-based index ``centre_no`` and its distance ``centre_m``."""
    centres_expr = f"array({', '.join(f'struct({lat}D AS lat, {lon}D AS lon)' for lat, lon in centres)})"
    chords_expr = (
        f"array({', '.join(_squared_chord(*centre) for centre in centres)}) AS chords"
    )
    nearest_expr = "CAST(array_position(chords, array_min(chords)) AS INT) AS centre_no"
    with_chords = points.withColumns(geo.unit_vector()).selectExpr("*", chords_expr)
    assigned = with_chords.selectExpr(*points.columns, nearest_expr)
    return (
        evaluate_once(assigned, "centre_no")
        .withColumn("centre", F.expr(f"element_at({centres_expr}, centre_no)"))
        .withColumn(
            "centre_m", geo.distance_m("lat", "lon", "centre.lat", "centre.lon")
        )
    )


def _squared_chord(lat: float, lon: float) -> str:
    """Return SQL for the squared chord distance from a row's unit vector to a position.

    The value increases monotonically with the great-circle distance.
    """
    lat_rad = math.radians(lat)
    lon_rad = math.radians(lon)
    x = math.cos(lat_rad) * math.cos(lon_rad)
    y = math.cos(lat_rad) * math.sin(lon_rad)
    z = math.sin(lat_rad)
    return f"pow(x - {x}D, 2) + pow(y - {y}D, 2) + pow(z - {z}D, 2)"
