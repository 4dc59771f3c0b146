"""Exact top-k search using a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

An extra coordinate projects all vectors onto a unit sphere, which reduces maximum inner product
search to nearest neighbour search (Neyshabur and Srebro, 2015). Queries and vectors are then
assigned to the Voronoi *cell* of their nearest pivot. Per-cell statistics give an upper bound on
the kNN distance of the cell's queries. Cells are packed into *groups* with balanced query counts,
and a vector is replicated only to the groups whose bounds it satisfies. Each group is then searched
in blocks of bounded size.

Pivots come from a bounded sample, but they affect only performance, never the result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from nearwake.llm.batches import map_chunks
from nearwake.operators.frames import aggregate, empty_frame
from nearwake.operators.joins import join_lookup
from nearwake.workspace import materialize

SAMPLES_PER_PIVOT = 16
_CLASSES_PER_RESULT = 4
_DIAMETER = 2.0
_SCORE_BATCH_SIZE = 2_000_000
_ROUNDING_MARGIN = 1e-6
# Scores that overflow a bigint are clamped to this magnitude, so they still rank correctly against
# in-range scores.
_OVERFLOW = 2**63 - 1


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    exclude_own: bool = True,
    max_pivots: int = 1024,
    rows_per_block: int = 50_000,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. The score is
    the inner product: an exact bigint if both embeddings are integral, otherwise a double. Ties are
    broken by the smaller id. With ``exclude_own``, vectors with the query's own id are excluded.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Queries are deduplicated, but duplicate vectors remain separate
    candidates. Vectors may have any magnitude; an error is raised only if a returned score
    overflows a bigint. If either input is empty, the result is empty.
    """
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    ]
    number = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, vectors = _filter_valid_vectors(queries, number), _filter_valid_vectors(
        vectors, number
    )
    query_stats = _compute_vector_stats(queries)
    vector_stats = _compute_vector_stats(vectors)
    if not (query_stats.n and vector_stats.n and k > 0):
        schema = f"query_id bigint, rank int, vec_id bigint, score {number}"
        return empty_frame(queries.sparkSession, schema)
    width = max(query_stats.width, vector_stats.width)
    searcher = _ExactBlockSearcher(k, exclude_own, width, number)

    # Fewer groups mean less vector replication, so split the parallelism between groups and blocks.
    min_splits = math.isqrt(queries.sparkSession.sparkContext.defaultParallelism) + 1
    group_size, block_size = (
        min(-(-x.n // min_splits), rows_per_block) for x in (query_stats, vector_stats)
    )
    sphere = _SphereProjection(width, vector_stats.norm or 1.0)
    pivots = _choose_pivots(
        queries, sphere, query_stats.n, min(max_pivots, 4 * math.isqrt(query_stats.n))
    )
    grouped_queries, routed_vectors = _route_to_groups(
        queries, vectors, _VoronoiCells(sphere, pivots), k, group_size
    )
    query_blocks, vector_blocks = _split_into_blocks(
        grouped_queries, routed_vectors, block_size
    )
    block_top_k = (
        query_blocks.groupBy("group", "block")
        .cogroup(vector_blocks.drop("row_no").groupBy("group", "block"))
        .applyInArrow(
            lambda left, right: searcher.solve(left, right),
            f"row_no bigint, query_id bigint, vec_id bigint, score {number}",
        )
    )
    rank = "row_number() OVER (PARTITION BY row_no ORDER BY score DESC, vec_id) AS rank"
    top_k = block_top_k.selectExpr("query_id", rank, "vec_id", "score").filter(
        f"rank <= {k}"
    )
    if number == "double":
        return top_k
    overflow_error = "raise_error('the score of an answer does not fit a bigint')"
    return top_k.withColumn(
        "score", F.expr(f"IF(abs(score) = {_OVERFLOW}, {overflow_error}, score)")
    )


def _filter_valid_vectors(df: DataFrame, number: str) -> DataFrame:
    is_finite = (
        "forall(vector, x -> coalesce(abs(double(x)) < double('Infinity'), false))"
    )
    typed = df.selectExpr(
        "bigint(vec_id) AS id", f"CAST(embedding AS ARRAY<{number}>) AS vector"
    )
    return typed.filter(f"id IS NOT NULL AND {is_finite}")


def _compute_vector_stats(df: DataFrame) -> Row:
    max_norm = (
        "sqrt(max(aggregate(vector, 0D, (total, x) -> total + double(x) * x))) AS norm"
    )
    return df.selectExpr(
        "count(*) AS n", "max(size(vector)) AS width", max_norm
    ).first()


def _to_matrix(
    vectors: pa.ListArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix


def _pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    squared = (
        (points**2).sum(axis=1)[:, None]
        + (others**2).sum(axis=1)
        - 2 * points @ others.T
    )
    return np.sqrt(np.maximum(squared, 0))


@dataclass(frozen=True)
class _SphereProjection:
    """Unit-sphere projection in which a larger inner product means a smaller distance."""

    width: int
    longest: float

    def queries(self, vectors: pa.ListArray) -> np.ndarray:
        points = _to_matrix(vectors, self.width + 1)
        norms = np.linalg.norm(points, axis=1, keepdims=True)
        return points / np.where(norms > 0, norms, 1)

    def vectors(self, vectors: pa.ListArray) -> np.ndarray:
        points = _to_matrix(vectors, self.width + 1) / self.longest
        points[:, -1] = np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))
        return points


@dataclass(frozen=True)
class _VoronoiCells:
    sphere: _SphereProjection
    pivots: np.ndarray

    def assign(self, df: DataFrame, as_queries: bool) -> DataFrame:
        """Add each row's ``cell`` and its ``distance`` to that cell's pivot."""
        project = self.sphere.queries if as_queries else self.sphere.vectors

        def find_nearest_pivot(vectors: pa.ListArray) -> pa.Array:
            distances = _pairwise_distances(project(vectors), self.pivots)
            fields = [distances.argmin(axis=1), distances.min(axis=1)]
            return pa.StructArray.from_arrays(fields, ["cell", "distance"])

        assignment = map_chunks(
            find_nearest_pivot, "cell bigint, distance double", F.col("vector")
        )
        return df.withColumn("home", assignment).select(*df.columns, "home.*")


def _choose_pivots(
    queries: DataFrame, sphere: _SphereProjection, n_queries: int, max_pivots: int
) -> np.ndarray:
    """Return centroids of a query sample, ordered so that consecutive pivots are close."""
    sample_size = max_pivots * SAMPLES_PER_PIVOT
    sample = (
        queries.select("vector")
        .sample(min(1.0, 2 * sample_size / n_queries), 0)
        .limit(sample_size)
    )
    points = sphere.queries(sample.toArrow()["vector"].combine_chunks())

    # Farthest-first seeding gives every distinct cluster a pivot.
    seeds = []
    min_distances = np.full(len(points), np.inf)
    while len(seeds) < max_pivots and min_distances.max() > _ROUNDING_MARGIN:
        seeds.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, _pairwise_distances(points, points[seeds[-1:]])[:, 0]
        )
    cell = _pairwise_distances(points, points[seeds]).argmin(axis=1)
    pivots = np.array([points[cell == c].mean(axis=0) for c in np.unique(cell)])

    pivot_distances = _pairwise_distances(pivots, pivots)
    tour = [0]
    while len(tour) < len(pivots):
        pivot_distances[:, tour[-1]] = np.inf
        tour.append(pivot_distances[tour[-1]].argmin())
    return pivots[tour]


def _route_to_groups(
    queries: DataFrame,
    vectors: DataFrame,
    cells: _VoronoiCells,
    k: int,
    group_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Assign each query a ``group`` and replicate each vector to every group that may need it.

    Tasks receive only a few statistics per pivot, regardless of the number of groups.
    """
    row_no = F.monotonically_increasing_id()
    assigned_queries = materialize(
        cells.assign(queries.distinct(), True).withColumn("row_no", row_no)
    )
    counts = np.zeros(len(cells.pivots), int)
    radius = np.zeros(len(cells.pivots))
    for cell, n, max_distance in aggregate(
        assigned_queries, ["cell"], "count(*)", "max(distance)"
    ).collect():
        counts[cell], radius[cell] = n, max_distance

    # Queries are assigned to groups in cell order, so a large cell spans several groups.
    ends = np.cumsum(counts)
    starts = ends - counts
    first_group = starts // group_size
    last_group = (ends - 1) // group_size
    start, count = (
        F.lit(values.tolist())[F.col("cell")] for values in (starts, counts)
    )
    group = F.floor((start + F.pmod(F.xxhash64("row_no"), count)) / group_size)

    pivot_distances = _pairwise_distances(cells.pivots, cells.pivots)
    knn_bound = radius + _knn_distance_upper_bound(
        cells.assign(vectors, False), pivot_distances, k + 1
    )
    knn_bound += _ROUNDING_MARGIN

    def find_target_groups(chunk: pa.ListArray) -> pa.Array:
        distances = _pairwise_distances(cells.sphere.vectors(chunk), cells.pivots)
        nearest_cell = distances.argmin(axis=1)
        min_distance = distances.min(axis=1, keepdims=True)
        near_ball = distances - radius <= knn_bound
        near_hyperplane = (
            distances**2 - min_distance**2
            <= 2 * pivot_distances[nearest_cell] * knn_bound + _ROUNDING_MARGIN
        )
        return _to_group_ranges(
            near_ball & near_hyperplane & (counts > 0), first_group, last_group
        )

    group_ranges = map_chunks(
        find_target_groups, "array<struct<low: bigint, high: bigint>>", F.col("vector")
    )
    with_ranges = materialize(
        vectors.withColumn("runs", group_ranges).withColumn("row_no", row_no)
    )
    columns = ["id", "vector", "row_no"]
    routed_vectors = with_ranges.selectExpr(*columns, "inline(runs)").selectExpr(
        *columns, "explode(sequence(low, high)) AS group"
    )
    return assigned_queries.select(*columns, group.alias("group")), routed_vectors


def _to_group_ranges(
    cell_mask: np.ndarray, first_group: np.ndarray, last_group: np.ndarray
) -> pa.ListArray:
    """Convert each row of ``cell_mask`` to inclusive group ranges from ``low`` to ``high``."""
    row, cell = np.nonzero(cell_mask)
    is_start = np.ones(len(row), bool)
    is_start[1:] = (row[1:] != row[:-1]) | (
        first_group[cell[1:]] > last_group[cell[:-1]] + 1
    )
    bounds = [first_group[cell[is_start]], last_group[cell[np.roll(is_start, -1)]]]
    offsets = np.r_[0, np.cumsum(np.bincount(row[is_start], minlength=len(cell_mask)))]
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(bounds, ["low", "high"])
    )


def _split_into_blocks(
    grouped_queries: DataFrame, routed_vectors: DataFrame, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Replicate each query to every ``block`` of its group and hash each vector to one block."""
    block_counts = materialize(
        aggregate(
            routed_vectors, ["group"], f"ceil(count(*) / {block_size}) AS n_blocks"
        )
    )

    def assign_blocks(df: DataFrame, block_expr: str) -> DataFrame:
        with_counts = join_lookup(df, block_counts, ["group"], ["row_no"])
        return with_counts.selectExpr(*df.columns, f"{block_expr} AS block")

    all_blocks = "explode(sequence(0L, n_blocks - 1))"
    hashed_block = "pmod(xxhash64(row_no), n_blocks)"
    return assign_blocks(grouped_queries, all_blocks), assign_blocks(
        routed_vectors, hashed_block
    )


def _knn_distance_upper_bound(
    assigned_vectors: DataFrame, pivot_distances: np.ndarray, n: int
) -> np.ndarray:
    """Return a radius per pivot that covers ``n`` distinct vector ids, or all vectors if fewer.

    Ids are hashed into a few classes, and each cell is summarised by its minimum distance to the
    pivot in each class.
    """
    min_distances = np.full((_CLASSES_PER_RESULT * n, len(pivot_distances)), np.inf)
    with_id_class = assigned_vectors.selectExpr(
        "*", f"pmod(xxhash64(id), {len(min_distances)}) AS id_class"
    )
    summary = aggregate(with_id_class, ["id_class", "cell"], "min(distance)").toArrow()
    id_class, cell, distance = (column.to_numpy() for column in summary.columns)
    min_distances[id_class, cell] = distance
    upper_bounds = np.array(
        [(pivot_distances + distances).min(axis=1) for distances in min_distances]
    )
    return np.minimum(np.sort(upper_bounds, axis=0)[n - 1], _DIAMETER)


class _ExactBlockSearcher:
    """Exact top-k search over one block of vectors for one group of queries."""

    def __init__(self, k: int, exclude_own: bool, width: int, number: str):
        self._k = k
        self._exclude_own = exclude_own
        self._width = width
        self._result = np.int64 if number == "bigint" else np.float64
        self._excluded = np.iinfo(np.int64).min if number == "bigint" else -np.inf

    def solve(self, queries: pa.Table, block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        query_matrix, vector_matrix = (
            _to_matrix(table["vector"].combine_chunks(), self._width, self._result)
            for table in (queries, block)
        )
        query_ids = queries["id"].to_numpy()
        vector_ids = block["id"].to_numpy()
        matches = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0, self._result))]
        float_vectors = vector_matrix.astype(np.float64)
        max_norm = np.linalg.norm(float_vectors, axis=1).max(initial=0)
        batch_size = _SCORE_BATCH_SIZE // (len(block) + 1) + 1
        for start in range(0, len(queries) if len(block) else 0, batch_size):
            scores = self._scores(
                query_matrix[start : start + batch_size],
                vector_matrix,
                float_vectors,
                max_norm,
            )
            if self._exclude_own:
                scores[query_ids[start : start + batch_size, None] == vector_ids] = (
                    self._excluded
                )
            rows, columns = np.nonzero(self._is_best(scores))
            matches.append((rows + start, columns, scores[rows, columns]))
        rows, columns, scores = map(np.concatenate, zip(*matches))
        return pa.table(
            {
                "row_no": queries["row_no"].take(rows),
                "query_id": query_ids[rows],
                "vec_id": vector_ids[columns],
                "score": scores,
            }
        )

    def _scores(
        self,
        query_matrix: np.ndarray,
        vector_matrix: np.ndarray,
        float_vectors: np.ndarray,
        max_norm: float,
    ) -> np.ndarray:
        # Doubles multiply much faster than integers and represent them exactly up to 2**53.
        float_scores = query_matrix @ float_vectors.T
        if (
            self._result is np.float64
            or max_norm * np.linalg.norm(query_matrix, axis=1).max() < 2**52
        ):
            return float_scores.astype(self._result, copy=False)
        # Integer overflow wraps around, so a score is exact unless it is far from the float estimate.
        int_scores = query_matrix @ vector_matrix.T
        overflowed = np.abs(float_scores - int_scores) > 2**63
        return np.where(
            overflowed, np.where(float_scores > 0, _OVERFLOW, -_OVERFLOW), int_scores
        )

    def _is_best(self, scores: np.ndarray) -> np.ndarray:
        """Return a mask of the top ``k`` scores per row, breaking ties by lowest column index."""
        k = min(self._k, scores.shape[1])
        kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
        above = scores > kth_score
        tied = scores == kth_score
        tied &= tied.cumsum(axis=1, dtype=np.int32) <= k - above.sum(
            axis=1, keepdims=True
        )
        return above | (tied & (kth_score != self._excluded))
