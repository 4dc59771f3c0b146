"""Predict which pairs of vessels will meet again."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from nearwake.functions.clock import BATCH_S, DAY_S
from nearwake.learning import classifier
from nearwake.operators.frames import aggregate
from nearwake.operators.history import PAIR_KEYS, distinct_meetings
from nearwake.outcome import Outcome
from nearwake.workspace import materialize

HORIZON_S = 3 * DAY_S

# Aggregates over the ages, in days, of a pair's earlier meetings.
FEATURES = {
    "log_meetings": "ln(count(age))",
    "log_recent_meetings": "log1p(sum(exp(-age / 3)))",
    "log_days_since_last": "log1p(min(age))",
    "log_days_acquainted": "log1p(max(age) - min(age))",
}
_BASELINE_SCORE_EXPR = "1 - 1 / n_before"


def pair_features(
    meetings: DataFrame, cutoff_s: int, horizon_s: int = HORIZON_S
) -> DataFrame:
    """Compute each pair's features from its meetings before ``cutoff_s``.

    ``label`` is 1 if the pair meets again within the following ``horizon_s``.
    """
    age_expr = f"IF(batch_start_s < {cutoff_s}, ({cutoff_s} - batch_start_s) / {DAY_S}, NULL) AS age"
    return aggregate(
        meetings.filter(f"batch_start_s < {cutoff_s + horizon_s}").selectExpr(
            *PAIR_KEYS, age_expr
        ),
        PAIR_KEYS,
        "count(age) AS n_before",
        "CAST(count(age) < count(*) AS INT) AS label",
        *(f"{agg_expr} AS {name}" for name, agg_expr in FEATURES.items()),
    ).filter("n_before > 0")


def learn_repeat_encounters(
    encounters: DataFrame, model_path: str, horizon_s: int = HORIZON_S
) -> Outcome:
    """Fit and save the model, holding out the last ``horizon_s`` of the history for evaluation.

    Only pairs seen before the holdout period are scored. Training labels come from the preceding
    horizon to avoid data leakage. The baseline ranks pairs by their number of meetings.
    """
    meetings = materialize(distinct_meetings(encounters))
    cutoff_s = _last_batch_end(meetings) - horizon_s
    training_set = materialize(pair_features(meetings, cutoff_s - horizon_s, horizon_s))
    model = classifier.fit(
        training_set, FEATURES, LogisticRegression(regParam=0.02, tol=1e-4)
    )
    model.save(model_path)
    scored = classifier.with_score(pair_features(meetings, cutoff_s, horizon_s), model)
    result = materialize(
        scored.selectExpr(*PAIR_KEYS, "n_before", "label AS met_again", "score")
    )
    metrics = {
        name: classifier.area_under_roc(result, score_expr, "met_again")
        for name, score_expr in (
            ("area_under_roc", "score"),
            ("baseline_area_under_roc", _BASELINE_SCORE_EXPR),
        )
    }
    return Outcome(result, metrics)


def score_repeats(encounters: DataFrame, model_path: str) -> DataFrame:
    """Use a saved model to predict each pair's probability of meeting after the history ends."""
    features = pair_features(distinct_meetings(encounters), _last_batch_end(encounters))
    scored = classifier.with_score(features, PipelineModel.load(model_path))
    return scored.selectExpr(*PAIR_KEYS, "n_before", "score")


def _last_batch_end(encounters: DataFrame) -> int:
    return encounters.selectExpr("coalesce(max(batch_start_s), 0)").first()[0] + BATCH_S
