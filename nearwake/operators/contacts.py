"""Graph algorithms on the contact network, with vessels as nodes and meetings as edges.

The iterative algorithms propagate vessel state along edges. When all vessels send messages, each
also has a self-loop, so an iteration reads the state only once and several iterations chain into
one query plan. Edges of high-degree nodes are salted, and only the latest state is checkpointed in
the shared directory between plans.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

from pyspark.sql import DataFrame

from nearwake.operators import joins
from nearwake.operators.components import connected_components
from nearwake.operators.frames import aggregate
from nearwake.operators.history import PAIR_KEYS, distinct_meetings
from nearwake.operators.joins import SaltedTable, join_lookup
from nearwake.workspace import ScratchSpace, materialize

CHECKPOINT_INTERVAL = 5
RANK_TOLERANCE = 0.005
_MIN_TIME_LITERAL = f"{-(2**63)}L"
_NEXT_HOP_FIELDS = f"batch_start_s AS reached_s, mmsi AS via_mmsi, reached_s = {_MIN_TIME_LITERAL} AS from_source"


def build_contact_edges(encounters: DataFrame) -> DataFrame:
    """Return edges in both directions as ``mmsi``, ``partner`` and ``weight`` (meeting count)."""
    return _symmetrize_edges(
        aggregate(distinct_meetings(encounters), PAIR_KEYS, "count(*) AS weight")
    )


def contact_components(encounters: DataFrame) -> DataFrame:
    """Return each vessel's connected component ID (minimum MMSI), component size and degree."""
    edges = materialize(build_contact_edges(encounters).drop("weight"))
    components = connected_components(edges.filter("mmsi < partner"), "mmsi", "partner")
    members = components.selectExpr("node AS mmsi", "component AS network_id")
    degrees = aggregate(edges, ["mmsi"], "count(*) AS n_partners")
    return _with_group_size(members, "network_id", "network_size").join(degrees, "mmsi")


def contact_rank(
    encounters: DataFrame, damping: float = 0.85, tolerance: float = RANK_TOLERANCE
) -> DataFrame:
    """Compute weighted PageRank with a mean score of 1, each accurate to within ``tolerance``.

    Edges are symmetric, so the iteration matrix has real eigenvalues and Chebyshev acceleration
    cuts the iteration count to about a third. Iteration stops when no vessel's residual exceeds
    ``tolerance * (1 - damping)``, which bounds each relative error by ``tolerance``.
    """
    edges = materialize(
        _with_self_loops(build_contact_edges(encounters), "sum(weight)")
    )
    salted_edges = SaltedTable(edges, ["mmsi"], ["partner"])
    state = edges.filter("mmsi = partner").selectExpr(
        "mmsi", "weight AS n_meetings", "1D AS score", "1D AS last_score"
    )
    residual_threshold = tolerance * (1 - damping)
    convergence_rate = damping / (1 + math.sqrt(1 - damping**2))
    acceleration_weights = _chebyshev_weights(damping)
    n_steps = CHECKPOINT_INTERVAL
    scratch = ScratchSpace()
    while True:
        checkpoint = state
        for acceleration_weight in itertools.islice(acceleration_weights, n_steps):
            contributions = aggregate(
                salted_edges.join(state),
                ["partner"],
                f"{1 - damping}D + {damping}D * sum(score * weight / n_meetings) "
                "FILTER (WHERE mmsi != partner) AS due",
                *_self_loop_aggs("n_meetings", "score", "last_score"),
            )
            state = contributions.selectExpr(
                "partner AS mmsi",
                "n_meetings",
                f"last_score + {acceleration_weight}D * (due - last_score) AS score",
                "score AS last_score",
                "abs(due - score) AS last_misfit",
            )
        state = scratch.supersede(checkpoint, state)
        residual = state.selectExpr("coalesce(max(last_misfit), 0)").first()[0]
        if residual <= residual_threshold:
            return state.selectExpr("mmsi", "n_meetings", "last_score AS score")
        n_steps = min(
            CHECKPOINT_INTERVAL,
            1 + math.ceil(math.log(residual_threshold / residual, convergence_rate)),
        )


def contact_communities(encounters: DataFrame, iterations: int = 10) -> DataFrame:
    """Detect communities using synchronous label propagation.

    Each neighbour votes for its label with its edge weight, and each vessel votes for its own label
    with its maximum edge weight. The highest total wins, with ties broken by the smallest label.
    """
    edges = materialize(
        _with_self_loops(build_contact_edges(encounters), "max(weight)")
    )
    salted_edges = SaltedTable(edges, ["mmsi"], ["partner"])
    state = edges.filter("mmsi = partner").selectExpr("mmsi", "mmsi AS community_id")
    checkpoint, scratch = state, ScratchSpace()
    for step in range(1, iterations + 1):
        votes = aggregate(
            salted_edges.join(state),
            ["partner", "community_id"],
            "sum(weight) AS votes",
        )
        top_label_expr = (
            "min_by(community_id, struct(-votes, community_id)) AS community_id"
        )
        state = aggregate(votes, ["partner"], top_label_expr).withColumnRenamed(
            "partner", "mmsi"
        )
        if step % CHECKPOINT_INTERVAL == 0 or step == iterations:
            state = checkpoint = scratch.supersede(checkpoint, state)
    return _with_group_size(state, "community_id", "community_size")


def contact_tracing(encounters: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the earliest batch in which each vessel is reachable from a source through meetings.

    Each hop must be in a later batch than the previous one. ``sources`` has an ``mmsi`` column. Each
    iteration joins only the *frontier* (vessels whose ``reached_s`` just improved), and only with
    meetings after the frontier's earliest ``reached_s``.
    """
    scratch = ScratchSpace()
    edges = scratch.keep(_symmetrize_edges(distinct_meetings(encounters)))
    initial_route_expr = f"struct({_MIN_TIME_LITERAL} AS reached_s, mmsi AS via_mmsi, false AS from_source) AS route"
    salted_edges = SaltedTable(edges, ["mmsi"], ["partner", "batch_start_s"])
    state = scratch.keep(
        sources.selectExpr("mmsi", initial_route_expr, "true AS improved")
    )
    while True:
        frontier = state.filter("improved").select("mmsi", "route.reached_s")
        frontier_size, earliest_s = frontier.selectExpr(
            "count(*)", "min(reached_s)"
        ).first()
        if not frontier_size:
            break
        if frontier_size <= joins.MAX_BROADCAST_ROWS:
            frontier_edges = edges.join(frontier.hint("broadcast"), "mmsi")
        else:
            frontier_edges = salted_edges.join(frontier)
        next_hops = frontier_edges.filter(
            f"batch_start_s > {earliest_s}L AND batch_start_s > reached_s"
        )
        known_routes = state.selectExpr("mmsi", "route", "route.reached_s AS known_s")
        next_state = aggregate(
            known_routes.union(
                next_hops.selectExpr("partner", f"struct({_NEXT_HOP_FIELDS})", "NULL")
            ),
            ["mmsi"],
            "min(route) AS route",
            "NOT min(route.reached_s) <=> min(known_s) AS improved",
        )
        state = scratch.supersede(state, next_state)
    scratch.release(edges)
    return state.selectExpr("mmsi", "route.*").filter(
        f"reached_s > {_MIN_TIME_LITERAL}"
    )


def _symmetrize_edges(pairs: DataFrame) -> DataFrame:
    endpoints_expr = "inline(array(struct(mmsi1 mmsi, mmsi2 partner), struct(mmsi2 mmsi, mmsi1 partner)))"
    return pairs.selectExpr(endpoints_expr, "* EXCEPT (mmsi1, mmsi2)")


def _with_self_loops(edges: DataFrame, weight_expr: str) -> DataFrame:
    self_loops = aggregate(edges, ["mmsi"], f"{weight_expr} AS weight").selectExpr(
        "*", "mmsi AS partner"
    )
    return edges.unionByName(self_loops)


def _self_loop_aggs(*columns: str) -> list[str]:
    return [f"max({name}) FILTER (WHERE mmsi = partner) AS {name}" for name in columns]


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight


def _with_group_size(members: DataFrame, group_col: str, size_col: str) -> DataFrame:
    sizes = aggregate(members, [group_col], f"count(*) AS {size_col}")
    return join_lookup(members, sizes, [group_col], ["mmsi"]).selectExpr(
        *members.columns, size_col
    )
