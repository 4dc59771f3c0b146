"""Deduplicate document fingerprints and map their connected components back to documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearwake.llm.buckets import prevent_broadcast
from nearwake.operators.frames import aggregate
from nearwake.operators.joins import SaltedTable
from nearwake.workspace import ScratchSpace, materialize


def distinct_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Return each distinct fingerprint as ``node``, with its minimum document ID as ``first_id``."""
    non_null = fingerprints.selectExpr("doc_id", "fingerprint AS node").filter(
        "node IS NOT NULL"
    )
    return aggregate(non_null, ["node"], "min(doc_id) AS first_id")


def merge_groups(nodes: DataFrame, merges: DataFrame) -> DataFrame:
    """Relabel each ``component`` according to ``merges``. Each node starts as its own component."""
    label_mapping = prevent_broadcast(
        merges.selectExpr("node AS component", "component AS merged")
    )
    if "component" in nodes.columns:
        joined = SaltedTable(nodes, ["component"], ["node"]).join(label_mapping, "left")
    else:
        joined = nodes.withColumn("component", F.col("node")).join(
            label_mapping, "component", "left"
        )
    return joined.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )


def assign_component_ids(
    fingerprints: DataFrame, nodes: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the group's minimum ID) per row."""
    component_ids = scratch.keep(
        aggregate(nodes, ["component"], "min(first_id) AS component_id")
    )
    labeled_nodes = SaltedTable(nodes, ["component"], ["node"]).join(
        prevent_broadcast(component_ids)
    )
    lookup = labeled_nodes.selectExpr("node AS fingerprint", "component_id")
    salted_docs = SaltedTable(
        fingerprints.select("doc_id", "fingerprint"), ["fingerprint"], ["doc_id"]
    )
    joined = salted_docs.join(prevent_broadcast(lookup), "left")
    component_id_expr = "coalesce(component_id, doc_id) AS component_id"
    return materialize(joined.selectExpr("doc_id", "fingerprint", component_id_expr))
