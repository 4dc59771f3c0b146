"""A compression-based document quality classifier.

One zstandard dictionary is trained on good examples and one on bad examples. A text's *compression
gain* is the number of bytes that the good dictionary saves over the bad one, per byte of text.
Platt scaling (Platt, 1999) converts the gain to a probability. It is fitted on out-of-fold gains,
so no example is measured with a dictionary that was trained on it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from nearwake.llm.batches import map_chunks, to_utf8_bytes
from nearwake.operators.frames import aggregate
from nearwake.workspace import ScratchSpace

DICTIONARY_BYTES = 400_000
# Compress in blocks; otherwise a long text would mostly match itself instead of the dictionary.
BLOCK_BYTES = 2048
# Smooth each gain with this many bytes of average text, since short texts give noisy estimates.
PRIOR_BYTES = 64
FOLDS = 4
# Maximum fraction of a class's byte budget per example, unless all of its examples exceed it.
MAX_EXAMPLE_SHARE = 1 / 20
# The zstandard trainer rejects fewer blocks, which would be too few to train on anyway.
_MIN_TRAINING_BLOCKS = 8
_COMPRESSION_LEVEL = 3


@dataclass(frozen=True)
class CompressionModel:
    """The two class dictionaries, the mean compression gain, and the Platt scaling parameters."""

    good: bytes
    bad: bytes
    typical: float
    slope: float
    intercept: float

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        lengths = np.array([len(text) for text in texts])
        gains = _compression_gain(
            _bytes_saved(self.good, self.bad, texts), lengths, self.typical
        )
        return np.where(
            lengths > 0, _logistic(self.slope * gains + self.intercept), 0.0
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 3000,
    max_example_bytes: int = 4_000_000,
) -> CompressionModel:
    """Fit a model on the documents that ``labels`` marks as good (1) or bad (0) by ``doc_id``.

    Whole texts are sampled by a hash of the id, up to ``max_examples`` ids and a total of
    ``max_example_bytes`` per class. Texts that exceed the remaining budget or would dominate the
    sample are skipped. Class priors are computed from all labels. A class with fewer than eight
    blocks or 2 KB of text uses the raw text as its dictionary.

    Null or conflicting labels and empty texts are ignored, and duplicate rows count once. With
    fewer than two classes, all texts get the same score.
    """
    int_labels = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    consistent_labels = aggregate(
        int_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)"),
        ["doc_id"],
        "IF(min(label) = max(label), min(label), NULL) AS label",
    )
    with ScratchSpace() as scratch:
        consistent_labels = scratch.keep(consistent_labels.dropna())
        class_counts = dict(consistent_labels.groupBy("label").count().collect())
        examples = _sample_examples(
            docs, consistent_labels, max_examples, max_example_bytes
        )

    texts = np.array([bytes(row.text) for row in examples], dtype=object)
    is_good = np.array([row.label == 1 for row in examples], dtype=bool)
    lengths = np.array([len(text) for text in texts])
    n_good = class_counts.get(1, 0)
    n_bad = class_counts.get(0, 0)
    if is_good.all() or not is_good.any():
        return CompressionModel(
            b"", b"", 0.0, 0.0, float(np.log((n_good + 1) / (n_bad + 1)))
        )

    def train_dictionaries(train_mask: np.ndarray) -> tuple[bytes, bytes]:
        return _train_class_dictionaries(
            texts[train_mask & is_good], texts[train_mask & ~is_good]
        )

    fold_ids = np.array([zlib.crc32(text) % FOLDS for text in texts])
    saved_bytes = np.zeros(len(texts))
    for fold_id in np.unique(fold_ids):
        holdout_mask = fold_ids == fold_id
        saved_bytes[holdout_mask] = _bytes_saved(
            *train_dictionaries(~holdout_mask), texts[holdout_mask]
        )

    weights = np.where(is_good, n_good / is_good.sum(), n_bad / (~is_good).sum())
    mean_gain = float(np.average(saved_bytes / lengths, weights=weights))
    platt_params = _fit_platt_scaling(
        _compression_gain(saved_bytes, lengths, mean_gain),
        is_good,
        weights / weights.mean(),
    )
    return CompressionModel(
        *train_dictionaries(np.ones_like(is_good)), mean_gain, *platt_params
    )


def score_quality(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """Add ``score``, the probability that the text is good, and ``predicted`` (1 if score >= 0.5).

    The score depends only on the full text, so identical texts get the same score. Null and empty
    texts score 0, and empty input gives empty output. Rows are scored independently, without a
    shuffle.
    """
    score = map_chunks(
        lambda texts: pa.array(model.scores(texts.to_pylist())),
        "double",
        to_utf8_bytes(),
    )
    return docs.withColumn("score", score).withColumn(
        "predicted", F.expr("int(score >= 0.5)")
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> list:
    """Sample distinct labelled texts, applying the byte budget before collecting any text.

    Only the bounded lists of sampled ids and selected text keys are broadcast.
    """

    def limit_per_class(df: DataFrame, *order_by: str) -> DataFrame:
        bad, good = (
            df.filter(f"label = {label}").orderBy(*order_by).limit(max_examples)
            for label in (0, 1)
        )
        return bad.union(good)

    sampled_ids = limit_per_class(
        labels.withColumn("draw", F.xxhash64("doc_id")), "draw"
    )
    texts = docs.select("doc_id", to_utf8_bytes().alias("text")).join(
        F.broadcast(sampled_ids), "doc_id"
    )
    distinct_texts = aggregate(
        texts.filter(f"length(text) BETWEEN 1 AND {max_bytes}"),
        ["label", "text"],
        "min(draw) AS draw",
    )
    metadata_exprs = "length(text) AS size", "xxhash64(label, text) AS key"
    with ScratchSpace() as scratch:
        candidates = scratch.keep(distinct_texts.selectExpr("*", *metadata_exprs))
        sizes = limit_per_class(candidates.drop("text"), "draw", "key").collect()
        rows_by_class = (
            [row for row in sizes if row.label == label] for label in (0, 1)
        )
        keys = pa.array(
            [
                key
                for rows in rows_by_class
                for key in _select_within_budget(rows, max_bytes)
            ],
            pa.int64(),
        )
        selected_keys = F.broadcast(
            docs.sparkSession.createDataFrame(pa.table({"key": keys}))
        )
        return sorted(
            candidates.join(selected_keys, "key")
            .select("label", "draw", "text")
            .collect()
        )


def _select_within_budget(candidates: Sequence[Row], max_bytes: int) -> Iterator[int]:
    """Greedily yield, in hash order, the keys of texts that fit the remaining byte budget."""
    under_size_limit = [
        row for row in candidates if row.size <= MAX_EXAMPLE_SHARE * max_bytes
    ]
    for row in sorted(
        under_size_limit or candidates, key=lambda row: (row.draw, row.key)
    ):
        if row.size <= max_bytes:
            max_bytes -= row.size
            yield row.key


def _split_into_blocks(text: bytes) -> list[bytes]:
    n_blocks = -(-len(text) // BLOCK_BYTES)
    return [
        text[len(text) * i // n_blocks : len(text) * (i + 1) // n_blocks]
        for i in range(n_blocks)
    ]


def _train_class_dictionaries(
    good: Sequence[bytes], bad: Sequence[bytes]
) -> tuple[bytes, bytes]:
    """Train one dictionary per class, excluding lines that occur in both classes.

    Shared lines would otherwise bias scores towards whichever dictionary happened to include them.
    """
    shared_lines = set(b"\n".join(good).split(b"\n")) & set(
        b"\n".join(bad).split(b"\n")
    )

    def drop_shared_lines(text: bytes) -> bytes:
        return b"\n".join(
            line for line in text.split(b"\n") if line not in shared_lines
        )

    return _train_dictionary(list(map(drop_shared_lines, good))), _train_dictionary(
        list(map(drop_shared_lines, bad))
    )


def _train_dictionary(texts: Sequence[bytes]) -> bytes:
    blocks = [block for text in texts for block in _split_into_blocks(text)]
    # zstandard trains on the first 75% of the blocks and crashes if they are nearly empty.
    n_training_bytes = sum(map(len, blocks[: 3 * len(blocks) // 4]))
    if len(blocks) < _MIN_TRAINING_BLOCKS or n_training_bytes < BLOCK_BYTES:
        return b"".join(blocks)
    dictionary = zstandard.train_dictionary(
        DICTIONARY_BYTES, blocks, k=1024, d=6, level=_COMPRESSION_LEVEL
    )
    return dictionary.as_bytes()


def _bytes_saved(
    good_dict: bytes, bad_dict: bytes, texts: Sequence[bytes]
) -> np.ndarray:
    def compressed_sizes(dictionary: bytes) -> np.ndarray:
        compressor = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        )
        return np.array(
            [
                sum(len(compressor.compress(b)) for b in _split_into_blocks(text))
                for text in texts
            ]
        )

    return compressed_sizes(bad_dict) - compressed_sizes(good_dict)


def _compression_gain(
    saved_bytes: np.ndarray, lengths: np.ndarray, mean_gain: float
) -> np.ndarray:
    return (saved_bytes + mean_gain * PRIOR_BYTES) / (lengths + PRIOR_BYTES)


def _logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_platt_scaling(
    values: np.ndarray, is_good: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept by Newton's method.

    Label smoothing keeps them finite when the classes are perfectly separable.
    """
    targets = np.where(is_good, 1 - 1 / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2))
    scale = values.std() or 1.0
    design = np.column_stack([values / scale, np.ones(len(values))])
    ridge = 1e-3 * np.eye(2)
    coefficients = np.zeros(2)
    for _ in range(100):
        predicted = _logistic(design @ coefficients)
        gradient = design.T @ (weights * (predicted - targets)) + ridge @ coefficients
        hessian = (design.T * weights * predicted * (1 - predicted)) @ design + ridge
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.linalg.norm(step))
    return float(coefficients[0] / scale), float(coefficients[1])
