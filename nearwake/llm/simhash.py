"""SimHash fingerprints (Charikar, 2002) and the search among them, in built-in functions.

The search uses permuted block tables (Manku, Jain and Das Sarma, 2007). The 64 bits are cut into
blocks, of which at most ``radius`` differ between near fingerprints. Each table moves one choice of
the remaining number of blocks to the front, so every near pair has equal leading bits in a table.
Those bits name a *bucket*, and a larger corpus gets more of them.

A crowd of near copies is never compared with itself pair by pair:

1. Equal fingerprints become one *node*.
2. Each node is compared with one member of each of its buckets, which gathers crowds into groups.
3. The members of a bucket that are still in different groups are compared, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearwake.llm.buckets import prevent_broadcast, join_buckets, join_in_tiles
from nearwake.llm.columns import document_key, to_hex
from nearwake.llm.groups import (
    distinct_fingerprints,
    merge_groups,
    assign_component_ids,
)
from nearwake.operators.components import connected_components
from nearwake.operators.frames import aggregate, evaluate_once
from nearwake.operators.joins import SaltedTable, join_lookup
from nearwake.workspace import ScratchSpace, materialize

BITS = 64
# Texts with 80% of their five-word shingles in common mostly lie within this many bits.
NEAR_DUPLICATE_RADIUS = 8
MAX_WEIGHT = 8
# Leading blocks are added until chance puts no more than this many fingerprints in a bucket.
TARGET_BUCKET_SIZE = 64
# In a bucket with more members than this, the largest group is kept from meeting itself.
CROWDED_BUCKET_SIZE = 256

# One sum counts the votes for two bits, in its lower and upper half. A text has under 2**31 bytes
# and so under 2**31 votes, which a half can hold.
_HALF_BITS = 32
_PACKED_LOW_BITS_MASK = 1 << _HALF_BITS | 1
# Tables are searched in batches, so that the shuffle files on disk do not grow with their number.
_TABLES_PER_BATCH = 48


def simhash(docs: DataFrame, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """One row per row of ``docs``: the ``carry`` columns and the text's bigint ``fingerprint``.

    The terms are the distinct lower-cased words between ASCII white space. Each weighs its length
    in bytes, up to ``MAX_WEIGHT``, so the short words that all texts share count least. The bits
    of a term's hash vote for or against with that weight, and a bit is set if the balance is
    positive.

    The fingerprint depends on the whole text and nothing else. Null and wordless texts have 0, an
    empty table gives no rows, and a carried ``fingerprint`` is replaced. Votes are summed in the
    task that reads the text, so only one row per document is shuffled.
    """
    carry = [name for name in carry if name.lower() != "fingerprint"]
    keys = [f"key{n}" for n in range(len(carry))]
    worded = docs.select(
        *(F.col(name).alias(key) for name, key in zip(carry, keys)),
        F.xxhash64("text").alias("text_hash"),
        F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\S+"), 0)).alias(
            "words"
        ),
    )
    terms = evaluate_once(worded, *worded.columns).selectExpr(
        *keys, "text_hash", "posexplode_outer(words) AS (position, word)"
    )
    weight = f"IF(word IS NULL, 0, least(octet_length(word), {MAX_WEIGHT})) AS weight"
    votes = aggregate(
        terms.selectExpr("*", "xxhash64(word) AS code", weight),
        [*keys, "text_hash"],
        "count_if(coalesce(position, 0) = 0) AS n_rows",
        "sum(weight) AS total",
        *(
            f"sum(((code >> {n}) & {_PACKED_LOW_BITS_MASK}L) * weight) AS votes{n}"
            for n in range(_HALF_BITS)
        ),
    )
    ayes = [f"votes{n} & {2**_HALF_BITS - 1}L" for n in range(_HALF_BITS)]
    ayes += [f"shiftright(votes{n}, {_HALF_BITS})" for n in range(_HALF_BITS)]
    bit = "(aye, n) -> IF(aye > total - aye, shiftleft(1L, n), 0L)"
    bits = f"aggregate(transform(array({', '.join(ayes)}), {bit}), 0L, (a, b) -> a | b) AS bits"
    prints = votes.selectExpr(*keys, "n_rows", bits)
    repeated = prints.selectExpr("*", "explode(sequence(1L, n_rows))")
    return repeated.select(*keys, "bits").toDF(*carry, "fingerprint")


def hamming_similarity(a: Column, b: Column) -> Column:
    """The share of equal bits: 1 for equal texts, and little over 0.5 for unrelated ones."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def cluster_fingerprints(
    prints: DataFrame,
    radius: int = NEAR_DUPLICATE_RADIUS,
    leading_blocks: int | None = None,
) -> DataFrame:
    """One row per row of ``prints``: ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints are linked if at most ``radius`` bits differ. ``component_id`` is the least id that
    links lead to, the row's own included, so all null and wordless texts share one. The number of
    ``leading_blocks`` affects only the cost, and by default suits the number of fingerprints.

    Null ids name no group, a null fingerprint is linked with nothing, and repeated rows get equal
    results. An empty table gives no rows, and other columns are ignored. ``prints`` is read three
    times, so it should be stored.
    """
    with ScratchSpace() as scratch:
        nodes = scratch.keep(distinct_fingerprints(prints))
        masks = block_table_masks(
            radius, leading_blocks or choose_leading_blocks(nodes.count(), radius)
        )
        batches = [
            _BlockTableBatch(
                masks[start : start + _TABLES_PER_BATCH], radius, nodes, scratch
            )
            for start in range(0, len(masks), _TABLES_PER_BATCH)
        ]
        for search in (
            _BlockTableBatch.links_to_centres,
            _BlockTableBatch.links_across_groups,
        ):
            links = reduce(
                DataFrame.union, (scratch.keep(search(one, nodes)) for one in batches)
            )
            merges = connected_components(links, "node1", "node2", in_chunks=False)
            nodes = scratch.supersede(nodes, merge_groups(nodes, merges))
        return assign_component_ids(prints, nodes, scratch)


def measure_edit_sensitivity(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """How far edits move the fingerprints of documents, beside how far another document lies.

    ``edits`` has the :func:`~nearwake.llm.columns.document_key` of each ``doc``, its edited
    ``text``, and the key of the ``next`` document to compare it with. Each row of ``docs`` gives
    its ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint`` and ``edited_fingerprint`` in
    hex, the likenesses ``near_edited`` and ``near_next``, and the ``component_id`` of its near
    copies. Null texts are empty, and what needs a missing edit is null.
    """
    measured = docs.select(
        document_key().alias("doc"),
        "text",
        F.expr("coalesce(length(text), 0L) AS n_chars"),
    )
    digested = edits.selectExpr(
        "doc", "next", "text", "unhex(sha2(nvl(text, ''), 256)) AS digest"
    )
    with ScratchSpace() as scratch:
        prints = scratch.keep(simhash(measured, ["doc", "n_chars"]))
        changed = scratch.keep(simhash(digested, ["doc", "next", "digest"]).distinct())
        groups = cluster_fingerprints(prints.select("doc.doc_id", "fingerprint")).drop(
            "doc_id"
        )
        others = prints.selectExpr("doc AS next", "fingerprint AS other").distinct()
        rivals = changed.withColumnRenamed("fingerprint", "edited").join(
            prevent_broadcast(others), "next", "left"
        )
        grouped = SaltedTable(prints, ["fingerprint"], ["doc"]).join(
            prevent_broadcast(groups.distinct())
        )
        return materialize(
            grouped.join(prevent_broadcast(rivals), "doc", "left").select(
                "doc.doc_id",
                "n_chars",
                F.lower(F.hex("digest")).alias("edited_sha256"),
                to_hex("fingerprint").alias("fingerprint"),
                to_hex("edited").alias("edited_fingerprint"),
                hamming_similarity(F.col("fingerprint"), F.col("edited")).alias(
                    "near_edited"
                ),
                hamming_similarity(F.col("fingerprint"), F.col("other")).alias(
                    "near_next"
                ),
                "component_id",
            )
        )


def choose_leading_blocks(n_fingerprints: int, radius: int) -> int:
    """The fewest leading blocks whose bits keep buckets small among so many fingerprints."""
    leading = 1
    while n_fingerprints > TARGET_BUCKET_SIZE * 2 ** (
        BITS * leading / (radius + leading)
    ):
        leading += 1
    return leading


def block_table_masks(radius: int, leading_blocks: int) -> list[int]:
    """The leading bits of each table, as signed masks."""
    n_blocks = radius + leading_blocks
    if radius < 0 or leading_blocks < 1 or n_blocks > BITS:
        raise ValueError(
            f"cannot cut {BITS} bits into {radius} + {leading_blocks} blocks"
        )
    borders = [BITS * n // n_blocks for n in range(n_blocks + 1)]
    blocks = [2**high - 2**low for low, high in pairwise(borders)]
    masks = map(sum, combinations(blocks, leading_blocks))
    return [mask - 2**BITS if mask >= 2 ** (BITS - 1) else mask for mask in masks]


class _BlockTableBatch:
    """A batch of block tables, with the size of each bucket and one member as its ``centre``."""

    def __init__(
        self, masks: Sequence[int], radius: int, nodes: DataFrame, scratch: ScratchSpace
    ):
        self._masks = masks
        self._radius = radius
        self._scratch = scratch
        centre = "min_by(node, xxhash64(node, bucket)) AS centre"
        buckets = aggregate(
            self._members(nodes), ["bucket"], "count(*) AS n_members", centre
        )
        self._buckets = scratch.keep(buckets.filter("n_members > 1"))

    def links_to_centres(self, nodes: DataFrame) -> DataFrame:
        return (
            join_buckets(self._members(nodes), self._buckets)
            .filter(f"bit_count(node ^ centre) BETWEEN 1 AND {self._radius}")
            .selectExpr(
                "least(node, centre) AS node1", "greatest(node, centre) AS node2"
            )
            .distinct()
        )

    def links_across_groups(self, nodes: DataFrame) -> DataFrame:
        """The pairs of components that have near members in a bucket."""
        members = self._members(nodes)

        def beside(buckets: DataFrame, how: str) -> DataFrame:
            return join_lookup(
                members, buckets, ["bucket"], ["node"], how, self._scratch
            )

        crowded = self._buckets.filter(f"n_members > {CROWDED_BUCKET_SIZE}").select(
            "bucket"
        )
        crowds = aggregate(
            aggregate(
                beside(crowded, "left_semi"), ["bucket", "component"], "count(*) AS n"
            ),
            ["bucket"],
            "max_by(component, n) AS largest",
            "sum(n) - max(n) AS n_left",
            "sum(n) AS n_right",
        )
        item = "struct(node, component, component <=> largest AS inside) AS item"
        sized = (
            beside(crowds, "left")
            .fillna(0, ["n_left", "n_right"])
            .selectExpr("*", item)
        )
        return (
            join_in_tiles(sized.filter("NOT item.inside"), prevent_broadcast(sized))
            .filter(f"bit_count(left.node ^ right.node) <= {self._radius}")
            .filter("right.inside OR left.component < right.component")
            .selectExpr("left.component AS node1", "right.component AS node2")
            .distinct()
        )

    def _members(self, nodes: DataFrame) -> DataFrame:
        buckets = ", ".join(
            f"xxhash64({mask}L, node & {mask}L)" for mask in self._masks
        )
        return nodes.selectExpr("*", f"explode(array({buckets})) AS bucket")
