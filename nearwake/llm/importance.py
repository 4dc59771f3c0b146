"""Importance resampling of documents to match a target corpus (Xie, Santurkar, Ma and Liang, 2023).

Word n-grams are hashed into buckets. A bucket's *gain* is the log ratio of its frequency in the
target to its frequency in the corpus, and a document's *weight* is the mean gain of its n-grams.
Adding Gumbel noise and taking the highest weights samples without replacement. Gains, weights and
noise are fixed-point natural logarithms scaled by 1,000, so that sums are exact.

Gains are summed with bit-sliced arithmetic (O'Neil and Quass, 1997). Bit plane ``i`` of a document
holds bit ``i`` of each bucket's count, and the gains are sliced the same way in two's complement.
The total is the sum of ``popcount(count plane i & gain plane j)`` times ``2 ** (i + j)``, where the
most significant gain plane has negative weight.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearwake.llm.batches import map_chunks, map_texts, to_utf8_bytes
from nearwake.operators.frames import aggregate
from nearwake.operators.ordered import window_over_ranges, running_sum
from nearwake.workspace import materialize

_SCALE = 1000
# Words consist of ASCII alphanumerics and any non-ASCII characters. This translation table
# lowercases ASCII letters and maps non-alphanumeric ASCII to spaces.
_WORD_BYTES = bytes(
    c if c > 127 or chr(c).isalnum() else ord(" ") for c in range(256)
).lower()


@dataclass(frozen=True)
class HashedFeatures:
    """N-grams of 1 to ``max_words`` words, hashed into ``n_buckets`` buckets with CRC-32."""

    max_words: int = 2
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.max_words < 1 or self.n_buckets < 1:
            raise ValueError("features need at least one word and one bucket")

    def buckets(self, text: bytes) -> tuple[int, np.ndarray]:
        """Return the word count and the bucket of each n-gram."""
        words = text.translate(_WORD_BYTES).split()
        ngrams = list(words)
        for size in range(2, self.max_words + 1):
            ngrams += map(b" ".join, zip(*(words[start:] for start in range(size))))
        return (
            len(words),
            np.fromiter(map(zlib.crc32, ngrams), np.int64, len(ngrams))
            % self.n_buckets,
        )


class ImportanceModel:
    """Computes document weights from an integer gain for each bucket of ``features``."""

    def __init__(self, features: HashedFeatures, gains: np.ndarray):
        self.features, self.gains = features, gains
        n_planes = int(np.abs(gains).max()).bit_length() + 1
        self._planes = _bit_planes(gains, n_planes)
        self._plane_values = np.append(
            2 ** np.arange(n_planes - 1), -(2 ** (n_planes - 1))
        )

    def weigh(self, text: bytes) -> tuple[int, int, int]:
        """Return a text's word count, n-gram count and mean n-gram gain, rounded down."""
        n_words, buckets = self.features.buckets(text)
        if not n_words:
            return 0, 0, 0
        counts = np.bincount(buckets, minlength=self.features.n_buckets)
        max_count = int(counts.max())
        planes = _bit_planes(
            counts.astype(np.min_scalar_type(max_count)), max_count.bit_length()
        )
        popcounts = np.bitwise_count(planes[:, None] & self._planes).sum(
            axis=2, dtype=np.int64
        )
        total = sum(
            int(gain) << i for i, gain in enumerate(popcounts @ self._plane_values)
        )
        return n_words, len(buckets), total // len(buckets)


def fit_importance_model(
    docs: DataFrame, target: DataFrame, max_words: int = 2, n_buckets: int = 10_000
) -> ImportanceModel:
    """Fit bucket gains by comparing n-gram frequencies in ``target`` with those in ``docs``.

    Add-one smoothing is applied to the bucket counts on both sides, so either input may be empty.
    Null texts have no n-grams, and duplicate rows are each counted.
    """
    features = HashedFeatures(max_words, n_buckets)
    corpus_counts, target_counts = (
        _count_features_per_bucket(df, features) + 1 for df in (docs, target)
    )
    ratios = (
        target_counts
        * float(corpus_counts.sum())
        / (corpus_counts * float(target_counts.sum()))
    )
    return ImportanceModel(features, np.floor(_SCALE * np.log(ratios)).astype(np.int64))


def importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight`` columns for each full text, without a shuffle.

    All three are 0 if the text is null or has no words. Empty input returns no rows.
    """
    names = ("n_words", "n_features", "weight")
    stats = map_texts(model.weigh, ", ".join(f"{name} bigint" for name in names))
    return docs.withColumns({name: stats[name] for name in names})


def sample_by_importance(
    docs: DataFrame,
    model: ImportanceModel,
    share: float,
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_features``, ``weight``, ``score`` and sample ``rank`` for each row.

    ``score`` is the weight plus noise that depends only on ``seed`` and the ID. Among rows with at
    least ``min_words`` words, the top-scoring fraction ``share`` is sampled, rounding the count
    down. Sampled rows are ranked from 1, with ties broken by ascending ID; others have a null rank.

    A null ID gets the same noise as an empty one and sorts last in ties. Duplicate rows get the
    same score but count separately. Empty input returns no rows, and other columns are ignored.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"the share must lie between 0 and 1, not {share}")
    columns = ["doc_id", "n_features", "weight", "score"]
    weighted = importance_weights(docs.select("doc_id", "text"), model)
    scored = materialize(
        weighted.withColumn("score", F.col("weight") + _gumbel_noise(seed)).selectExpr(
            *columns,
            f"n_words >= {min_words} AS eligible",
            "doc_id IS NULL AS unnamed",
            "monotonically_increasing_id() AS row_no",
        )
    )
    sample_size, min_score = _find_score_cutoff(
        scored.filter("eligible"), Fraction(str(share))
    )
    is_candidate = F.expr(
        f"eligible AND score >= {min_score}" if sample_size else "false"
    )
    ranked = window_over_ranges(
        scored.filter(is_candidate).selectExpr("*", "-score AS descending"),
        [],
        ["descending", "unnamed", "doc_id", "row_no"],
        rank=running_sum("1"),
    )
    candidates = ranked.selectExpr(
        *columns, f"IF(rank <= {sample_size}, rank, NULL) AS rank"
    )
    return candidates.union(
        scored.filter(~is_candidate).selectExpr(*columns, "bigint(NULL)")
    )


def _count_features_per_bucket(docs: DataFrame, features: HashedFeatures) -> np.ndarray:
    """Count n-grams per bucket across all texts, pre-aggregating in each task before the shuffle."""

    def count_chunk(texts: pa.Array) -> pa.Array:
        """Return the bucket counts for a whole chunk of texts in its first row."""
        buckets = np.concatenate(
            [features.buckets(text)[1] for text in texts.to_pylist()]
        )
        counts = np.bincount(buckets, minlength=features.n_buckets)
        return pa.ListArray.from_arrays([0, *[len(counts)] * len(texts)], counts)

    partial_counts = F.posexplode_outer(
        map_chunks(count_chunk, "array<bigint>", to_utf8_bytes())
    ).alias("bucket", "n")
    histogram = np.zeros(features.n_buckets, np.int64)
    for bucket, n in aggregate(
        docs.select(partial_counts).filter("n > 0"), ["bucket"], "sum(n)"
    ).collect():
        histogram[bucket] = n
    return histogram


def _bit_planes(values: np.ndarray, n_planes: int) -> np.ndarray:
    """Return bit planes where row ``i`` holds bit ``i`` of every value, packed into 64-bit words."""
    bits = np.zeros((n_planes, len(values) + -len(values) % 64), np.uint8)
    for i in range(n_planes):
        bits[i, : len(values)] = values & 1 << i != 0
    return np.packbits(bits, axis=1).view(np.uint64)


def _gumbel_noise(seed: int) -> Column:
    digest = f"sha2('{seed:d}:' || coalesce(string(doc_id), ''), 256)"
    uniform = f"(bigint(conv(left({digest}, 8), 16, 10)) + 0.5D) / {2**32}"
    return F.expr(f"floor(-{_SCALE} * ln(-ln({uniform})))")


def _find_score_cutoff(eligible: DataFrame, share: Fraction) -> tuple[int, int | None]:
    """Return the sample size and cutoff score, so that rows below the cutoff need no sorting.

    Scores are logarithms scaled by 1,000, so the histogram has under 200,000 rows at any input size.
    """
    histogram = sorted(eligible.groupBy("score").count().collect(), reverse=True)
    cum_counts = np.cumsum([0, *(n for _, n in histogram)])
    sample_size = int(share * int(cum_counts[-1]))
    return sample_size, (
        histogram[np.searchsorted(cum_counts, sample_size) - 1].score
        if sample_size
        else None
    )
