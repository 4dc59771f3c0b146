"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020).

Each iteration assigns new pseudo-random priorities and merges every node into its neighbour with
the lowest priority value. On average this removes a constant fraction of the nodes regardless of
graph topology, so even long chains converge in O(log n) iterations. Before merging, each task
converts every chunk of its edges into star graphs. This immediately resolves components contained
in one chunk and reduces a high-degree node to one edge per chunk. Only the first iteration uses
node IDs as priorities, so a graph that converges there is already labelled by minimum node ID.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from nearwake.functions.kernels import min_component_labels
from nearwake.operators.frames import aggregate
from nearwake.operators.joins import join_lookup
from nearwake.workspace import ScratchSpace

EDGES_PER_CHUNK = 500_000


def connected_components(
    edges: DataFrame,
    src_col: str,
    dst_col: str,
    scope: Sequence[str] = (),
    n_edges: int | None = None,
    in_chunks: bool = True,
) -> DataFrame:
    """Return one row per node with ``scope``, ``node`` and ``component`` (its minimum node ID).

    Node IDs are bigints. Edges that differ in a ``scope`` column belong to separate graphs. If
    ``n_edges`` is given, each partition holds about one full chunk, which saves iterations. With
    ``in_chunks=False``, each edge is its own star, which needs more iterations but no Python workers.
    """
    node_keys = [*scope, "node"]
    edges = edges.selectExpr(*scope, f"{src_col} AS a", f"{dst_col} AS b")
    scratch = ScratchSpace()
    stars = edges
    mappings = []
    for seed in itertools.count():
        if in_chunks:
            next_stars = _build_local_stars(
                _with_node_priorities(_repartition_edges(edges, scope, n_edges), seed),
                scope,
            )
        else:
            next_stars = _single_edge_stars(_with_node_priorities(edges, seed), scope)
        stars = scratch.supersede(stars, next_stars)
        target_aggs = (
            "min_by(centre, priority) AS target",
            "min(centre) != max(centre) AS torn",
        )
        mapping = scratch.keep(aggregate(stars, node_keys, *target_aggs))
        mappings.append(mapping)
        if mapping.where("torn").isEmpty():
            break
        edges = _contract_edges(stars, mapping, scope)
    scratch.release(stars)

    labels = mappings.pop()
    if not mappings:
        return labels.selectExpr(*node_keys, "target AS component")
    for prev_mapping in reversed(mappings):
        final_targets = labels.selectExpr(*scope, "node AS target", "target AS final")
        with ScratchSpace() as step_scratch:
            joined = join_lookup(
                prev_mapping,
                final_targets,
                [*scope, "target"],
                ["node"],
                "left",
                step_scratch,
            )
            relabelled = joined.selectExpr(
                *node_keys, "coalesce(final, target) AS target"
            )
            labels = scratch.supersede(labels, relabelled)
        scratch.release(prev_mapping)
    component_ids = aggregate(labels, [*scope, "target"], "min(node) AS component")
    return join_lookup(labels, component_ids, [*scope, "target"], ["node"]).selectExpr(
        *node_keys, "component"
    )


def _repartition_edges(
    edges: DataFrame, scope: Sequence[str], n_edges: int | None
) -> DataFrame:
    if n_edges is None:
        return edges.hint("rebalance", *(scope or ["a"]))
    return edges.repartition(n_edges // EDGES_PER_CHUNK + 1)


def _with_node_priorities(edges: DataFrame, seed: int) -> DataFrame:
    priority_template = f"xxhash64({seed}, {{}})" if seed else "{}"
    return edges.selectExpr(
        "*", *(f"{priority_template.format(side)} AS priority_{side}" for side in "ab")
    )


def _single_edge_stars(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    return edges.selectExpr(
        *scope,
        "least(priority_a, priority_b) AS priority",
        "explode(array(a, b)) AS node",
        "IF(priority_a < priority_b, a, b) AS centre",
    )


def _build_local_stars(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Within each chunk of edges, map every node to the ``centre`` of its local component."""
    scope = list(scope)
    chunk_size = EDGES_PER_CHUNK

    def build_chunk_stars(chunk: pd.DataFrame) -> pd.DataFrame:
        columns = [*scope, "priority", "node"]
        endpoints = pd.concat(
            [
                chunk[[*scope, f"priority_{side}", side]].set_axis(columns, axis=1)
                for side in "ab"
            ]
        )
        node_indices = endpoints.groupby(columns).ngroup().to_numpy()
        nodes = endpoints.iloc[np.unique(node_indices, return_index=True)[1]]
        centres = nodes.iloc[
            min_component_labels(len(nodes), *np.split(node_indices, 2))
        ]
        return nodes.assign(
            priority=centres.priority.to_numpy(), centre=centres.node.to_numpy()
        )

    def build_partition_stars(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        buffer = None
        for batch in batches:
            buffer = pd.concat([buffer, batch])
            while len(buffer) > chunk_size:
                yield build_chunk_stars(buffer[:chunk_size])
                buffer = buffer[chunk_size:]
        if buffer is not None:
            yield build_chunk_stars(buffer)

    output_template = edges.selectExpr(
        *scope, *(f"0L AS {name}" for name in ("priority", "node", "centre"))
    )
    return edges.mapInPandas(build_partition_stars, output_template.schema)


def _contract_edges(
    stars: DataFrame, mapping: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Replace edge endpoints with their merge targets, dropping self-loops and duplicates."""
    node_targets = stars.join(mapping, [*scope, "node"]).selectExpr(
        *scope, "centre", "target AS a"
    )
    centre_targets = mapping.selectExpr(*scope, "node AS centre", "target AS b")
    # Both sides are plain shuffles, so Spark can split the skewed partition of a high-degree centre.
    edges = node_targets.join(centre_targets, [*scope, "centre"]).where("a != b")
    return edges.selectExpr(
        *scope, "least(a, b) AS a", "greatest(a, b) AS b"
    ).distinct()
