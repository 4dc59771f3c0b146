"""Near-duplicate document detection using min-max hashing (Ji, Li, Yan, Tian and Zhang, 2013).

Each permutation gives two signature values: the minimum and maximum permuted shingle hash. Each
matches between two sets with probability equal to their Jaccard similarity, so an unbiased
signature of the usual length needs only half the permutations. Signature bands define LSH buckets.

To avoid all-pairs comparisons within a bucket:

1. Documents with identical shingle sets are collapsed into one *node*.
2. Each node is compared with the highest-degree node in each of its buckets. This resolves groups
   of near duplicates with one or two comparisons per member.
3. For nodes whose buckets still span several components, the remaining edges are found exactly by
   prefix filtering (Xiao, Wang, Lin and Yu, 2008). With shingles sorted by ascending frequency, the
   overlap of two nodes is bounded by the number of shingles either has from their first shared one
   onward. This prunes documents that only share a passage, and outlier copies that have no edit in
   common with a group.

Every edge is verified against the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearwake.functions.kernels import min_component_labels
from nearwake.llm.batches import map_texts, to_utf8_bytes
from nearwake.llm.buckets import (
    prevent_broadcast,
    drop_singleton_buckets,
    join_buckets,
    join_in_tiles,
)
from nearwake.llm.columns import document_key, unique_column_name
from nearwake.llm.screen import build_bloom_filter_condition
from nearwake.operators.components import EDGES_PER_CHUNK, connected_components
from nearwake.operators.frames import aggregate
from nearwake.operators.joins import SaltedTable
from nearwake.workspace import ScratchSpace, materialize

VALUES_PER_BAND = 6
_SHINGLE_BATCH_SIZE = 512
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


class MinMaxHasher:
    """Compute shingle sets and LSH signatures with false negative rate ``miss_rate`` at ``threshold``."""

    def __init__(
        self, shingle_words: int, threshold: float, miss_rate: float, seed: int = 0
    ):
        if not (shingle_words > 0 and 0 < threshold <= 1 and 0 < miss_rate < 1):
            raise ValueError(
                "shingles need a word; threshold and miss rate lie between 0 and 1"
            )
        self.shingle_words = shingle_words
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        band_miss_rate = max(1 - threshold**VALUES_PER_BAND, miss_rate)
        self.n_bands = 2 * math.ceil(math.log(miss_rate) / math.log(band_miss_rate) / 2)
        rng = np.random.default_rng(seed)
        permutation_shape = (self.n_bands * VALUES_PER_BAND // 2, 1)
        self._factors = rng.integers(2**32, size=permutation_shape, dtype=np.uint32) | 1
        self._offsets = rng.integers(2**32, size=permutation_shape, dtype=np.uint32)
        self._mixers = rng.integers(2**63, size=(self.n_bands, VALUES_PER_BAND)) | 1

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[i:] for i in range(min(self.shingle_words, len(words)))))
        )

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of :meth:`shingles`."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = max(min(self.shingle_words, len(word_hashes)), 1)
        hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
        for i in range(width):
            hashes = (hashes + word_hashes[i : i + len(hashes)]) * np.uint64(
                _GOLDEN_RATIO
            )
            hashes ^= hashes >> np.uint64(32)
        hashes.sort()
        return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]).view(
            np.int64
        )

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return the per-permutation minima of the 32-bit hashes, followed by the maxima."""
        values = hashes.astype(np.uint32)
        min_hashes = np.full(len(self._factors), 2**32 - 1, np.uint32)
        max_hashes = np.zeros_like(min_hashes)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = self._factors * values[start : start + _SHINGLE_BATCH_SIZE]
            permuted += self._offsets
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
            np.maximum(max_hashes, permuted.max(axis=1), out=max_hashes)
        return np.concatenate([min_hashes, max_hashes])

    def sketch(self, text: bytes) -> tuple[bytes | None, int, np.ndarray | None]:
        """Return the shingle set's digest, its size, and its LSH bucket for each band."""
        hashes = self.shingle_hashes(text)
        if not len(hashes):
            return None, 0, None
        bands = self.signature(hashes).reshape(self._mixers.shape)
        return (
            xxhash.xxh3_128_digest(hashes),
            len(hashes),
            (bands * self._mixers).sum(axis=1),
        )

    def reaches_threshold(self, intersection_size, size1, size2):
        """Check whether Jaccard similarity meets the threshold. Sizes may be numbers or Columns."""
        union_size = size1 + size2 - intersection_size
        return (
            intersection_size * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Text is split on ASCII whitespace, and ASCII letters are lowercased. A document's shingles are
    its distinct n-grams of ``shingle_words`` words; a shorter document forms a single shingle. Two
    documents match if their Jaccard similarity is at least ``threshold``. There are no false
    positives, and a true match is missed with probability at most ``miss_rate``.

    ``component_id`` is the lowest id in the connected component, and ``kept`` marks the document
    with that id. Null and blank texts never match. Null ids sort last, and duplicate rows get
    identical results. Other columns are ignored, and empty input gives empty output.
    """
    hasher = MinMaxHasher(shingle_words, threshold, miss_rate)
    return _find_representatives(docs, hasher).selectExpr(
        "doc.doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "doc.doc_id <=> leader.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return the full row with the lowest id in each group from :func:`near_duplicate_groups`.

    Among rows with the same id and text, an arbitrary one is kept. Unaffected rows bypass the join.
    """
    join_key = unique_column_name(docs, "doc")
    representatives = _find_representatives(
        docs, MinMaxHasher(shingle_words, threshold, miss_rate)
    )
    dedup_status = aggregate(
        representatives, ["doc"], "every(doc = leader) AS stays", "count(*) AS n_rows"
    )
    affected = materialize(dedup_status.where("NOT stays OR n_rows > 1"))
    maybe_affected = build_bloom_filter_condition(affected)
    drop_keys = affected.where("NOT stays").selectExpr(f"doc AS {join_key}")
    deduped = (
        docs.where(maybe_affected)
        .withColumn(join_key, document_key())
        .dropDuplicates([join_key])
    )
    return docs.where(~maybe_affected).union(
        deduped.join(prevent_broadcast(drop_keys), join_key, "anti").drop(join_key)
    )


def _find_representatives(docs: DataFrame, hasher: MinMaxHasher) -> DataFrame:
    """Return each row's ``doc`` key, ``n_shingles``, and group representative's key (``leader``)."""
    texts = docs.select("doc_id", document_key().alias("doc"), "text")
    sketch = map_texts(
        hasher.sketch, "digest binary, n_shingles bigint, buckets array<bigint>"
    )
    with ScratchSpace() as scratch:
        sketches = scratch.keep(
            texts.select("doc", sketch.alias("s")).select("doc", "s.*")
        )
        distinct_sketches = aggregate(
            sketches.where("n_shingles > 0"),
            ["digest", "n_shingles"],
            "min(doc) AS doc",
            "any_value(buckets) AS buckets",
        )
        nodes = scratch.keep(
            distinct_sketches.withColumn("node", F.monotonically_increasing_id())
        )
        components = _EdgeFinder(hasher, scratch, nodes, texts).groups()
        labelled_nodes = scratch.keep(
            _with_component(nodes.select("node", "digest", "doc"), components)
        )
        representatives = scratch.keep(
            aggregate(labelled_nodes, ["component"], "min(doc) AS leader")
        )
        assignments = SaltedTable(labelled_nodes, ["component"], ["node"]).join(
            prevent_broadcast(representatives)
        )
        salted_sketches = SaltedTable(sketches, ["digest"], ["doc"])
        joined = salted_sketches.join(
            prevent_broadcast(assignments.select("digest", "leader")), "left"
        )
        return materialize(
            joined.selectExpr("doc", "n_shingles", "coalesce(leader, doc) leader")
        )


def _find_components(edges: DataFrame) -> DataFrame:
    """Find connected components after reducing each edge chunk to stars centred on minimum node ids.

    A scalar UDF reuses the Python workers that hash texts; ``mapInPandas`` would start a second pool.
    """
    chunk_size = EDGES_PER_CHUNK

    def label_chunk(endpoints: np.ndarray) -> pa.Array:
        nodes, index = np.unique(endpoints.ravel(), return_inverse=True)
        left, right = np.split(index, 2)
        return pa.array(nodes[min_component_labels(len(nodes), left, right)[left]])

    @F.arrow_udf("bigint")
    def find_centres(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        buffer = np.empty((2, 0), np.int64)
        for batch in batches:
            buffer = np.hstack([buffer, [column.to_numpy() for column in batch]])
            while buffer.shape[1] > chunk_size:
                yield label_chunk(buffer[:, :chunk_size])
                buffer = buffer[:, chunk_size:]
        if buffer.size:
            yield label_chunk(buffer)

    repartitioned = edges.repartition(edges.count() // chunk_size + 1)
    labelled_edges = repartitioned.withColumn("centre", find_centres("node1", "node2"))
    star_edges = labelled_edges.selectExpr(
        "centre", "explode(array(node1, node2)) AS node"
    ).distinct()
    return connected_components(star_edges, "node", "centre", in_chunks=False)


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(prevent_broadcast(components), "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


class _EdgeFinder:
    """Find similarity edges between nodes that share an LSH bucket, fetching their texts once."""

    def __init__(
        self,
        hasher: MinMaxHasher,
        scratch: ScratchSpace,
        nodes: DataFrame,
        texts: DataFrame,
    ):
        self._hasher, self._keep = hasher, scratch.keep
        node_buckets = nodes.selectExpr(
            "node", "n_shingles", "explode(buckets) AS bucket"
        )
        self._members = self._keep(drop_singleton_buckets(node_buckets, scratch))
        degrees = aggregate(self._members, ["node"], "sum(n_members) AS degree")
        candidates = self._keep(
            nodes.select("node", "doc", "n_shingles").join(degrees, "node")
        )
        filtered_texts = texts.where(
            build_bloom_filter_condition(candidates, scratch)
        ).drop("doc_id")
        self._texts = self._keep(
            filtered_texts.join(prevent_broadcast(candidates), "doc")
            .drop("doc")
            .distinct()
        )

    def groups(self) -> DataFrame:
        """Return the ``component`` of each ``node`` that has at least one edge."""
        edges = self._confirm(self._keep(self._pairs_with_centres()))
        components = _find_components(edges)
        candidates = self._keep(self._pairs_across(components))
        if candidates.isEmpty():
            return components
        return _find_components(edges.union(self._confirm(candidates)))

    def _pairs_with_centres(self) -> DataFrame:
        with_degree = self._members.join(self._texts.select("node", "degree"), "node")
        centre_expr = "max(struct(degree, node, n_shingles)) AS centre"
        centres = aggregate(
            with_degree, ["bucket"], "count(*) AS n_members", centre_expr
        )
        sizes = F.col("n_shingles"), F.col("centre.n_shingles")
        return (
            join_buckets(self._members.drop("n_members"), self._keep(centres))
            .where("node != centre.node")
            .where(self._hasher.reaches_threshold(F.least(*sizes), *sizes))
            .selectExpr("node AS node1", "centre.node AS node2")
            .distinct()
        )

    def _pairs_across(self, components: DataFrame) -> DataFrame:
        """Return cross-component candidate pairs whose maximum overlap could meet the threshold."""
        members = self._keep(
            _with_component(self._members.select("node", "bucket"), components)
        )
        unresolved_nodes = (
            self._in_several_groups(members).select("node", "component").distinct()
        )
        prefixes = self._keep(self._prefixes(self._keep(unresolved_nodes)))
        buckets = aggregate(
            aggregate(prefixes, ["bucket", "component"], "count(*) AS n"),
            ["bucket"],
            "max_by(component, n) AS largest",
            "sum(n) - max(n) AS n_left",
            "sum(n) AS n_right",
        )
        item_expr = "struct(node, component, n_shingles, n_onward, component = largest AS inside) item"
        mixed_buckets = self._keep(buckets.where("n_left > 0"))
        bucket_items = join_buckets(prefixes, mixed_buckets, "n_right").selectExpr(
            "*", item_expr
        )
        max_overlap = F.least("left.n_onward", "right.n_onward")
        sizes = F.col("left.n_shingles"), F.col("right.n_shingles")
        return (
            join_in_tiles(bucket_items.where("NOT item.inside"), bucket_items)
            .where("right.inside OR left.component < right.component")
            .where(self._hasher.reaches_threshold(max_overlap, *sizes))
            .selectExpr("sort_array(array(left.node, right.node)) AS pair")
            .selectExpr("pair[0] AS node1", "pair[1] AS node2")
            .distinct()
        )

    def _prefixes(self, unresolved_nodes: DataFrame) -> DataFrame:
        """Return each node's prefix-filter shingles as ``bucket`` values.

        A shingle qualifies if it could be the rarest one shared by a cross-component match.
        ``n_onward`` counts the node's shingles from this one onward that other components also have.
        """
        hashes = map_texts(self._hasher.shingle_hashes, "array<bigint>")
        shingles = self._texts.join(prevent_broadcast(unresolved_nodes), "node").select(
            "node", "component", "n_shingles", F.explode_outer(hashes).alias("bucket")
        )
        rank = F.expr(
            "row_number() OVER (PARTITION BY node ORDER BY n_holders DESC, bucket)"
        )
        n_remaining = F.col("n_onward")
        size = F.col("n_shingles")
        prefixes = self._keep(
            self._in_several_groups(shingles)
            .withColumn("n_onward", rank.cast("bigint"))
            .where(self._hasher.reaches_threshold(n_remaining, size, n_remaining))
        )
        agg_exprs = "count(*) AS n_members", "min(n_shingles) AS smallest"
        return join_buckets(
            prefixes, self._keep(aggregate(prefixes, ["bucket"], *agg_exprs))
        ).where(self._hasher.reaches_threshold(n_remaining, size, F.col("smallest")))

    def _in_several_groups(self, rows: DataFrame) -> DataFrame:
        """Keep rows whose ``bucket`` spans multiple components, adding its size as ``n_holders``."""
        mixed_expr = "min(component) != max(component) AS mixed"
        buckets = aggregate(
            rows, ["bucket"], "count(*) AS n_holders", mixed_expr
        ).where("mixed")
        return join_buckets(rows, self._keep(buckets.drop("mixed")), "n_holders")

    def _confirm(self, pairs: DataFrame) -> DataFrame:
        hasher = self._hasher

        @F.arrow_udf("boolean")
        def is_near_duplicate(texts1: pa.Array, texts2: pa.Array) -> pa.Array:
            # Pairs arrive sorted by their second node, so a centre's shingle set is built only once.
            shingles = lru_cache(maxsize=2)(hasher.shingles)
            shingle_sets = (
                (shingles(a.as_py()), shingles(b.as_py()))
                for a, b in zip(texts1, texts2)
            )
            match_flags = [
                hasher.reaches_threshold(len(a & b), len(a), len(b))
                for a, b in shingle_sets
            ]
            return pa.array(match_flags, pa.bool_())

        left_texts, right_texts = (
            prevent_broadcast(
                self._texts.select(
                    F.col("node").alias(f"node{n}"), to_utf8_bytes().alias(f"text{n}")
                )
            )
            for n in (1, 2)
        )
        text_pairs = SaltedTable(
            pairs.join(left_texts, "node1"), ["node2"], ["node1"]
        ).join(right_texts)
        return self._keep(
            text_pairs.where(is_near_duplicate("text1", "text2")).select(
                "node1", "node2"
            )
        )
