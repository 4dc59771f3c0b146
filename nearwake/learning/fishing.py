"""Classify fishing activity from 30-minute batches of vessel movement.

Labels come from the crew-reported navigation status. Vessels are hashed into cross-validation
folds, and each fold is scored by a model trained on the other folds, both during evaluation and
when the saved models are applied to new data.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearwake.functions import motion
from nearwake.learning import classifier
from nearwake.operators.frames import aggregate
from nearwake.operators.reports import assign_batches
from nearwake.outcome import Outcome
from nearwake.workspace import materialize

FISHING_STATUS = 7
MIN_FIXES = 5
N_FOLDS = 3

FEATURES = {
    "mean_sog": "avg(speed)",
    "sog_spread": "stddev_pop(speed)",
    "min_sog": "min(speed)",
    "max_sog": "max(speed)",
    "mean_sog_change": "avg(speed_change)",
    "mean_turn": "avg(turn)",
    "max_turn": "max(turn)",
    "steadiness": "hypot(avg(cos(radians(course))), avg(sin(radians(course))))",
}
_MISSING_VALUE = -1
_FOLD_EXPR = f"pmod(xxhash64(mmsi), {N_FOLDS})"


def movement_features(fixes: DataFrame) -> DataFrame:
    """Compute features and ``label`` per vessel and batch. Requires ``cog`` and ``nav_status``."""
    batch_window = "OVER (PARTITION BY mmsi, batch_start_s ORDER BY rx_s)"
    motion_cols = {
        "speed": F.expr(f"IF(sog < {motion.UNKNOWN_SOG}D, sog, NULL)"),
        "course": F.when(motion.has_course(), F.col("cog")),
    }
    with_deltas = (
        assign_batches(fixes, time="rx_s")
        .withColumns(motion_cols)
        .selectExpr(
            "*",
            f"abs(speed - lag(speed) {batch_window}) AS speed_change",
            f"lag(cog) {batch_window} AS was",
        )
        .withColumn("turn", motion.course_difference("was", "cog"))
    )
    is_fishing = (
        f"2 * count_if(nav_status = {FISHING_STATUS}) > nullif(count(nav_status), 0)"
    )
    return aggregate(
        with_deltas,
        ["mmsi", "batch_start_s"],
        "count(*) AS n_fixes",
        f"CAST({is_fishing} AS INT) AS label",
        *(
            f"coalesce({agg_expr}, {_MISSING_VALUE}) AS {name}"
            for name, agg_expr in FEATURES.items()
        ),
    ).filter(f"n_fixes >= {MIN_FIXES}")


def learn_fishing_activity(fixes: DataFrame, model_path: str) -> Outcome:
    """Fit and save one model per fold, and return out-of-fold scores per vessel and batch."""
    examples = materialize(movement_features(fixes))

    @inheritable_thread_target(fixes.sparkSession)
    def fit_fold_model(held_out_fold: int) -> PipelineModel:
        training_set = examples.filter(
            f"label IS NOT NULL AND {_FOLD_EXPR} != {held_out_fold}"
        )
        forest = RandomForestClassifier(
            numTrees=30, maxDepth=5, minInstancesPerNode=2, seed=1
        )
        model = classifier.fit(training_set, FEATURES, forest)
        model.save(_fold_path(model_path, held_out_fold))
        return model

    with ThreadPoolExecutor(N_FOLDS) as pool:
        models = list(pool.map(fit_fold_model, range(N_FOLDS)))
    scored = _score(examples, models)
    return Outcome(scored, {"area_under_roc": classifier.area_under_roc(scored)})


def score_fishing_activity(fixes: DataFrame, model_path: str) -> DataFrame:
    """Score new fixes with saved models."""
    models = [
        PipelineModel.load(_fold_path(model_path, fold)) for fold in range(N_FOLDS)
    ]
    return _score(movement_features(fixes), models)


def _score(examples: DataFrame, models: Sequence[PipelineModel]) -> DataFrame:
    scored_folds = (
        classifier.with_score(examples.filter(f"{_FOLD_EXPR} = {fold}"), model)
        for fold, model in enumerate(models)
    )
    scored = reduce(DataFrame.unionByName, scored_folds)
    return scored.selectExpr("mmsi", "batch_start_s", "n_fixes", "label", "score")


def _fold_path(model_path: str, fold: int) -> str:
    return f"{model_path}/fold{fold}"
