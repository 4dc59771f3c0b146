"""Near-duplicate detection using SimHash and a Gray-order index (Tang et al., 2015).

In Gray order, adjacent fingerprints share most of their leading bits, even across the carry
boundaries of binary order. The index therefore groups consecutive fingerprints into nodes, and
consecutive nodes into parents. A node's *pattern* is the ``mask`` of the bits on which all
fingerprints in its subtree agree, together with the values of those ``bits``.

The search traverses pairs of nodes from the root. Each step adds the Hamming distance over the bits
newly fixed in both patterns, and a pair is pruned with its subtrees once it exceeds the radius.
Spark joins traverse the tree down to fixed-size *cells*, and a task finishes the search for each
remaining cell pair. With radius ``r``, a cell is paired with about ``log2(cells) ** r`` others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearwake.functions.kernels import min_component_labels
from nearwake.llm.batches import map_texts
from nearwake.llm.buckets import prevent_broadcast
from nearwake.llm.groups import (
    distinct_fingerprints,
    merge_groups,
    assign_component_ids,
)
from nearwake.operators.components import connected_components
from nearwake.operators.frames import aggregate
from nearwake.operators.ordered import window_over_ranges, running_sum
from nearwake.workspace import ScratchSpace

FINGERPRINTS_PER_CELL = 4**8
# Children per node above the cells, where each level requires joins, and within a cell.
UPPER_FAN_OUT = 16
_LOWER_LEVEL_FAN_OUT = 4
_PAIRS_AT_ONCE = 8192
_SHINGLE_BATCH_SIZE = 2**16 - 1
_HASH_SEED = 42


def shingle_fingerprints(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """Add the SimHash of each full text as a bigint ``fingerprint`` column, without a shuffle.

    Text is split on ASCII whitespace, and A to Z are lowercased. Every window of ``shingle_words``
    words is a shingle, including duplicates; a shorter text is a single shingle. A bit is set if it
    is set in the XXH64 of more than half of the shingles. Texts that are null or have no words get 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_simhash(text: bytes) -> int:
        words = text.lower().split()
        shingles = zip(
            *(words[start:] for start in range(min(shingle_words, len(words))))
        )
        digest = xxhash.xxh64_intdigest
        hashes = np.array(
            [digest(shingle, _HASH_SEED) for shingle in map(b" ".join, shingles)],
            np.uint64,
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()

    return docs.withColumn("fingerprint", map_texts(compute_simhash, "bigint"))


def simhash_groups(
    docs: DataFrame, shingle_words: int = 5, radius: int = 3
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` per row.

    Applies :func:`hamming_groups` to the output of :func:`shingle_fingerprints`, so all texts that
    are null or have no words end up in the same group.
    """
    with ScratchSpace() as scratch:
        fingerprints = shingle_fingerprints(docs, shingle_words).select(
            "doc_id", "fingerprint"
        )
        return hamming_groups(scratch.keep(fingerprints), radius)


def hamming_groups(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Group by Hamming distance, returning ``doc_id``, ``fingerprint`` and ``component_id`` per row.

    Two fingerprints share an edge if at most ``radius`` bits differ; the search is exact.
    ``component_id`` is the minimum ID in the connected component, including the row's own. Null IDs
    never label a group, null fingerprints match nothing, and duplicate rows get identical results.
    Empty input returns no rows, and other columns are ignored. ``fingerprints`` is read three times.
    """
    if not 0 <= radius <= 64:
        raise ValueError(f"the radius must be 0 to 64 bits, not {radius}")
    with ScratchSpace() as scratch:
        nodes = scratch.keep(distinct_fingerprints(fingerprints))
        edges = scratch.keep(
            _find_edges(scratch.keep(_build_cells(nodes)), radius, scratch)
        )
        components = connected_components(
            edges, "node1", "node2", n_edges=edges.count()
        )
        return assign_component_ids(
            fingerprints, scratch.keep(merge_groups(nodes, components)), scratch
        )


class GrayIndex:
    """A tree of bit patterns over Gray-ordered fingerprints, with ``depth`` levels below the root."""

    def __init__(self, fingerprints: np.ndarray, depth: int):
        self._levels = []
        and_bits = or_bits = fingerprints.view(np.uint64)
        for _ in range(depth):
            n_nodes = len(and_bits)
            and_bits, or_bits = (
                np.pad(bits, (0, -n_nodes % _LOWER_LEVEL_FAN_OUT), "edge").reshape(
                    -1, _LOWER_LEVEL_FAN_OUT
                )
                for bits in (and_bits, or_bits)
            )
            self._levels.insert(0, (and_bits | ~or_bits, and_bits, n_nodes))
            and_bits, or_bits = np.bitwise_and.reduce(
                and_bits, 1
            ), np.bitwise_or.reduce(or_bits, 1)

    def near_places(
        self, other: GrayIndex, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of positions in ``self`` and ``other`` of pairs within ``radius`` bits.

        If ``other`` is this index, each pair of distinct positions is yielded once. Traversal is
        depth-first and batched, so memory use does not depend on the number of matching pairs.
        """
        root = np.zeros(1, np.int64)
        stack = [(0, root, root, np.zeros(1, np.uint64), np.zeros(1, np.uint8))]
        while stack:
            level, *pairs = stack.pop()
            if level == len(self._levels):
                left, right = pairs[:2]
                is_distinct = (left != right) | (other is not self)
                yield left[is_distinct], right[is_distinct]
                continue
            pairs = self._children(other, level, radius, *pairs)
            for start in range(0, len(pairs[0]), _PAIRS_AT_ONCE):
                batch = slice(start, start + _PAIRS_AT_ONCE)
                stack.append((level + 1, *(values[batch] for values in pairs)))

    def _children(
        self,
        other: GrayIndex,
        level: int,
        radius: int,
        left: np.ndarray,
        right: np.ndarray,
        compared_mask: np.ndarray,
        distances: np.ndarray,
    ) -> list[np.ndarray]:
        """Return child pairs within ``radius``, given parent ``distances`` over ``compared_mask``."""
        masks1, bits1, n_left = self._levels[level]
        masks2, bits2, n_right = other._levels[level]
        new_mask = (masks1[left] & ~compared_mask[:, None])[:, :, None] & masks2[right][
            :, None
        ]
        diff_bits = bits1[left][:, :, None] ^ bits2[right][:, None]
        child_distances = (
            np.bitwise_count(diff_bits & new_mask) + distances[:, None, None]
        )
        matches = np.flatnonzero(child_distances <= radius)
        pair, child1, child2 = np.unravel_index(matches, child_distances.shape)
        left = left[pair] * _LOWER_LEVEL_FAN_OUT + child1
        right = right[pair] * _LOWER_LEVEL_FAN_OUT + child2
        is_valid = (
            (left < n_left)
            & (right < n_right)
            & ((left <= right) | (other is not self))
        )
        child_pairs = (
            left,
            right,
            compared_mask[pair] | new_mask.ravel()[matches],
            child_distances.ravel()[matches],
        )
        return [values[is_valid] for values in child_pairs]


def _build_cells(nodes: DataFrame) -> DataFrame:
    """Split Gray-ordered ``fingerprints`` into cells with bitwise AND ``always`` and OR ``ever``."""
    ranked = nodes.selectExpr("node", "node AS gray_rank")
    for shift in (1, 2, 4, 8, 16, 32):
        prefix_xor = F.expr(f"gray_rank ^ shiftrightunsigned(gray_rank, {shift})")
        ranked = ranked.withColumn("gray_rank", prefix_xor)
    # Gray code is cyclic, so ranks can be compared as signed integers.
    numbered = window_over_ranges(ranked, [], ["gray_rank"], place=running_sum("1"))
    return aggregate(
        numbered.selectExpr("*", f"(place - 1) DIV {FINGERPRINTS_PER_CELL} AS cell"),
        ["cell"],
        "bit_and(node) AS always",
        "bit_or(node) AS ever",
        "sort_array(collect_list(struct(gray_rank, node))).node AS fingerprints",
    )


def _find_candidate_cell_pairs(
    cells: DataFrame, radius: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the pairs ``cell1 <= cell2`` whose patterns allow a match within ``radius``."""
    depth, n_cells = 1, cells.count()
    while UPPER_FAN_OUT**depth < n_cells:
        depth += 1
    pairs = cells.sparkSession.sql("SELECT 0L AS cell1, 0L AS cell2")
    for height in reversed(range(depth)):
        ancestors = cells.withColumn(
            "cell", F.expr(f"cell DIV {UPPER_FAN_OUT**height}")
        )
        patterns = aggregate(ancestors, ["cell"], "bit_and(always)", "bit_or(ever)")
        children = pairs
        for side in ("1", "2"):
            first_child = f"cell{side} * {UPPER_FAN_OUT}"
            child_ids = F.expr(
                f"explode(sequence({first_child}, {first_child} + {UPPER_FAN_OUT - 1}))"
            )
            side_patterns = patterns.toDF(f"cell{side}", f"always{side}", f"ever{side}")
            children = children.withColumn(f"cell{side}", child_ids).join(
                side_patterns, f"cell{side}"
            )
        min_distance_expr = "bit_count(always1 & ~ever2 | always2 & ~ever1)"
        candidates = children.filter(
            f"cell1 <= cell2 AND {min_distance_expr} <= {radius}"
        )
        pairs = scratch.supersede(pairs, candidates.select("cell1", "cell2"))
    return pairs


def _find_edges(cells: DataFrame, radius: int, scratch: ScratchSpace) -> DataFrame:
    """Return edges that preserve connectivity, at most one per fingerprint in each cell pair."""

    def compute_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, second in zip(*batch.columns):
                yield _find_spanning_edges(
                    first.values.to_numpy(), second.values.to_numpy(), radius
                )

    pairs = _find_candidate_cell_pairs(cells, radius, scratch)
    for side in ("1", "2"):
        side_cells = cells.selectExpr(
            f"cell AS cell{side}", f"fingerprints AS fingerprints{side}"
        )
        pairs = pairs.join(prevent_broadcast(side_cells), f"cell{side}")
    paired_fingerprints = pairs.select("fingerprints1", "fingerprints2")
    return paired_fingerprints.mapInArrow(compute_edges, "node1 bigint, node2 bigint")


def _find_spanning_edges(
    first: np.ndarray, second: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Return edges linking each fingerprint to its component's root within a pair of cells."""
    depth = 1
    while _LOWER_LEVEL_FAN_OUT**depth < max(len(first), len(second)):
        depth += 1
    index = GrayIndex(first, depth)
    is_same_cell = first[0] == second[0]
    other, offset = (
        (index, 0) if is_same_cell else (GrayIndex(second, depth), len(first))
    )
    nodes = np.concatenate([first[:offset], second])
    roots = np.arange(len(nodes))
    for left, right in index.near_places(other, radius):
        if len(left):
            roots = min_component_labels(
                len(nodes), roots[left], roots[offset + right]
            )[roots]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        {"node1": nodes[roots[non_roots]], "node2": nodes[non_roots]}
    )
