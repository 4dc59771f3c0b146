"""Anomaly detection for tracks and encounters, based on typical traffic in each sea area.

An area's *profile* is a smoothed histogram of speed bands and course sectors. Each vessel has a
total weight (``votes``) of 1 per area, so a high-volume sender cannot make its own behaviour look
normal. A snapshot's surprisal (``surprise``) measures, in bits, how much less likely its speed and
course are than the area's mode. Areas with little traffic rely on the global profile as a prior.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearwake.functions import geo, motion
from nearwake.operators.encounters import BATCH_PAIR_KEYS, close_pairs
from nearwake.operators.frames import aggregate
from nearwake.operators.joins import join_lookup
from nearwake.operators.ordered import window_over_ranges, running_sum
from nearwake.operators.reports import assign_batches
from nearwake.outcome import Outcome
from nearwake.sources.tables import write_table
from nearwake.workspace import materialize

AREAS_PER_DEGREE = 2
N_SECTORS = 12
# Lower bounds of all speed bands except the first, in knots.
SPEED_BAND_EDGES = (1, 2, 4, 6, 9, 12, 16, 21, 28, 40)
# Weight of the global prior in each area, as an equivalent number of vessels.
PRIOR_WEIGHT = 2

_AREA_COLUMNS = ["cell_y", "cell_x"]
_STATE_COLUMNS = ["band", "sector"]
_N_STATES = N_SECTORS * (len(SPEED_BAND_EDGES) + 1)


def learn_track_anomalies(snapshots: DataFrame, model_path: str) -> Outcome:
    """Fit and save area profiles, then rank tracks and encounters by leave-one-vessel-out score.

    Returns one row per vessel and batch (``kind`` is track) and one per pair and batch (``kind``
    is encounter). ``score`` is the mean surprisal, shrunk towards zero when there are few
    snapshots. Encounters use the higher of the two vessels' surprisals while they were close.
    Time, position, speed and course come from the snapshot with the highest surprisal.

    Snapshots must include ``sog`` and ``cog``. A track or encounter for which these are never
    known has a null score and ranks last.
    """
    states = materialize(_with_state(snapshots))
    weights = materialize(_compute_state_weights(states.filter("band IS NOT NULL")))
    profiles = write_table(_build_area_profiles(weights), model_path)
    own_weights = weights.withColumnRenamed("votes", "own_votes").selectExpr(
        "*", "1 AS own_vessels"
    )
    return Outcome(
        _rank_anomalies(
            states.join(own_weights, [*_AREA_COLUMNS, "mmsi", *_STATE_COLUMNS], "left"),
            profiles,
        )
    )


def score_anomalies(snapshots: DataFrame, model_path: str) -> DataFrame:
    """Score and rank new tracks and encounters against saved profiles."""
    states = _with_state(snapshots).selectExpr(
        "*", "0D AS own_votes", "0 AS own_vessels"
    )
    return _rank_anomalies(states, snapshots.sparkSession.read.parquet(model_path))


def _with_state(snapshots: DataFrame) -> DataFrame:
    bins = {
        "band": F.expr(
            " + ".join(f"CAST(sog >= {edge} AS INT)" for edge in SPEED_BAND_EDGES)
        ),
        "sector": F.expr(f"CAST(floor(cog * {N_SECTORS} / 360) AS INT)"),
    }
    state_columns = {
        name: F.when(motion.has_velocity(), value) for name, value in bins.items()
    }
    return snapshots.withColumns(
        {**geo.grid_cell(per_degree=AREAS_PER_DEGREE), **state_columns}
    )


def _compute_state_weights(states: DataFrame) -> DataFrame:
    """Compute each vessel's normalized state weights per area, smoothed over adjacent states."""
    frequencies = aggregate(
        states, [*_AREA_COLUMNS, "mmsi", *_STATE_COLUMNS], "count(*) AS n"
    ).selectExpr("*", "n / sum(n) OVER (PARTITION BY cell_y, cell_x, mmsi) AS share")
    smoothed = (
        frequencies.selectExpr("*", "explode(array(-1, 0, 1)) AS faster")
        .selectExpr("*", "explode(array(-1, 0, 1)) AS turned")
        .selectExpr(
            *_AREA_COLUMNS,
            "mmsi",
            f"greatest(0, least(band + faster, {len(SPEED_BAND_EDGES)})) AS band",
            f"pmod(sector + turned, {N_SECTORS}) AS sector",
            "share * (2 - abs(faster)) * (2 - abs(turned)) / 16 AS votes",
        )
    )
    return aggregate(
        smoothed, [*_AREA_COLUMNS, "mmsi", *_STATE_COLUMNS], "sum(votes) AS votes"
    )


def _build_area_profiles(weights: DataFrame) -> DataFrame:
    return aggregate(weights, [*_AREA_COLUMNS, *_STATE_COLUMNS], "sum(votes) AS votes")


def _with_surprisal(states: DataFrame, profiles: DataFrame) -> DataFrame:
    state_index = f"band * {N_SECTORS} + sector"
    totals = dict(profiles.groupBy(F.expr(state_index)).sum("votes").collect())
    smoothed = [totals.get(state, 0) + 1 / _N_STATES for state in range(_N_STATES)]
    prior = [PRIOR_WEIGHT * weight / sum(smoothed) for weight in smoothed]
    prior_expr = f"array({', '.join(f'{weight}D' for weight in prior)})[{state_index}]"

    area_stats = aggregate(
        profiles, _AREA_COLUMNS, "sum(votes) AS vessels", "max(votes) AS top_votes"
    )
    enriched = join_lookup(states, area_stats, _AREA_COLUMNS, ["mmsi"], "left")
    enriched = join_lookup(
        enriched, profiles, [*_AREA_COLUMNS, *_STATE_COLUMNS], ["mmsi"], "left"
    )
    state_weight = f"greatest(votes - own_votes, 0) + {prior_expr}"
    mode_weight = (
        f"greatest(least(top_votes, vessels - own_vessels), 0) + {max(prior)}D"
    )
    surprisal = (
        f"IF(band IS NULL, NULL, greatest(log2(({mode_weight}) / ({state_weight})), 0))"
    )
    return enriched.withColumn("surprise", F.expr(surprisal))


def _rank_anomalies(states: DataFrame, profiles: DataFrame) -> DataFrame:
    snapshot_struct = "struct(surprise, minute_s, mmsi, lat, lon, sog, cog) AS moment"
    scored = materialize(
        _with_surprisal(states, profiles).selectExpr(
            "minute_s", "mmsi", "lat", "lon", "region", snapshot_struct
        )
    )
    agg_exprs = (
        "count(*) AS n_snapshots",
        "sum(moment.surprise) / (count(moment.surprise) + 1) AS score",
        "max(moment) AS worst",
    )
    track_scores = aggregate(
        assign_batches(scored), ["batch_start_s", "mmsi"], *agg_exprs
    )
    pairs = assign_batches(close_pairs(scored))
    scored_pairs = pairs.withColumn("moment", F.greatest("moment1", "moment2"))
    encounter_scores = aggregate(scored_pairs, BATCH_PAIR_KEYS, *agg_exprs)

    def select_output_columns(
        df: DataFrame, kind: str, other_mmsi_expr: str
    ) -> DataFrame:
        worst_fields = (
            f"worst.{name}" for name in ("minute_s", "lat", "lon", "sog", "cog")
        )
        return df.selectExpr(
            f"'{kind}' AS kind",
            "batch_start_s",
            "worst.mmsi",
            f"CAST({other_mmsi_expr} AS BIGINT) AS other_mmsi",
            "n_snapshots",
            "score",
            *worst_fields,
            "coalesce(-round(score, 9), 1) AS _calm",
        )

    all_scores = select_output_columns(track_scores, "track", "NULL").unionByName(
        select_output_columns(
            encounter_scores, "encounter", "IF(worst.mmsi = mmsi1, mmsi2, mmsi1)"
        )
    )
    sort_keys = ["_calm", "batch_start_s", "mmsi", "other_mmsi"]
    ranked = window_over_ranges(
        all_scores, ["kind"], sort_keys, rank_no=running_sum("1")
    )
    return ranked.selectExpr("kind", "rank_no", "* EXCEPT (kind, rank_no, _calm)")
