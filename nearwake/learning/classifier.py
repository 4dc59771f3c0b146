"""Training, scoring and evaluation helpers for MLlib binary classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from nearwake.operators.frames import aggregate

_N_SCORE_BINS = 10_000


def fit(
    examples: DataFrame, feature_cols: Sequence[str], estimator: Estimator
) -> PipelineModel:
    """Fit a binary classifier to a ``label`` of 0 or 1.

    If either class is missing, return a constant model that predicts the Laplace-smoothed
    positive rate.
    """
    n_examples, n_positive = examples.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if n_positive in (0, n_examples):
        smoothed_rate = (n_positive + 1) / (n_examples + 2)
        constant_model = SQLTransformer(
            statement=f"SELECT *, {smoothed_rate}D AS score FROM __THIS__"
        )
        return PipelineModel([constant_model])
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    return PipelineModel([assembler, estimator.fit(assembler.transform(examples))])


def with_score(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``score``, the predicted probability of label 1."""
    scored = model.transform(df)
    if "probability" in scored.columns:
        scored = scored.withColumn("score", vector_to_array("probability")[1])
    return scored.selectExpr(*df.columns, "score")


def area_under_roc(
    df: DataFrame, score_expr: str = "score", label_expr: str = "label"
) -> float | None:
    """Compute the area under the ROC curve, or return None if either class is missing.

    Scores must lie in [0, 1]. They are grouped into 10,000 bins, and scores in the same bin tie.
    """
    bin_counts = aggregate(
        df.selectExpr(
            f"floor(({score_expr}) * {_N_SCORE_BINS}) AS step", f"{label_expr} AS label"
        ),
        ["step"],
        "count_if(label = 1) AS positives",
        "count_if(label = 0) AS negatives",
    )
    u_statistic = total_positives = cumulative_negatives = 0
    for _, positives, negatives in sorted(bin_counts.collect()):
        u_statistic += positives * (cumulative_negatives + negatives / 2)
        total_positives += positives
        cumulative_negatives += negatives
    n_pairs = total_positives * cumulative_negatives
    return u_statistic / n_pairs if n_pairs else None
