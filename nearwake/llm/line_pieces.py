"""Finding the lines that are several edits from an earlier line, in built-in functions.

Deletion variants would number a power of the line's length, so pieces take their place (Li, Deng,
Wang and Feng, 2011): k edits leave one of k + 1 pieces whole, and move it k words at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearwake.llm.buckets import prevent_broadcast, join_in_tiles
from nearwake.operators.frames import aggregate
from nearwake.workspace import ScratchSpace


def find_fuzzy_duplicate_lines(
    lines: DataFrame, max_edits: int, min_words: int, scratch: ScratchSpace
) -> DataFrame:
    """The ``place`` of each line whose ``words`` are within the edit bound of an earlier one's."""

    def bound(size: str) -> str:
        return f"int(least({max_edits}, {size} DIV {min_words}))"

    def pieces(sizes: str, shifts: str) -> DataFrame:
        """Hashes of the words that lie where a line of each size has its pieces, once shifted."""
        k = bound("m")
        start, end = (f"int(bigint(m) * {n} DIV ({k} + 1))" for n in ("i", "(i + 1)"))
        fits = f"{start} + s >= 0 AND {end} + s <= n AND abs(n - m - s) <= {k} - i"
        piece = f"xxhash64(m, i, slice(words, {start} + s + 1, {end} - {start}))"
        shifted = f"transform(filter({shifts}, s -> {fits}), s -> {piece})"
        of_size = f"flatten(transform(sequence(0, {k}), i -> {shifted}))"
        buckets = (
            f"explode_outer(flatten(transform({sizes}, m -> {of_size}))) AS bucket"
        )
        return lines.withColumn("n", F.size("words")).selectExpr(
            "place AS item", buckets
        )

    def confirm(pairs: DataFrame) -> DataFrame:
        earlier = lines.selectExpr("place AS earlier", "words AS other")
        worded = (
            pairs.distinct()
            .join(prevent_broadcast(lines), "place")
            .join(prevent_broadcast(earlier), "earlier")
        )
        near = _within_edit_distance(
            "words", "other", bound("least(size(words), size(other))")
        )
        return scratch.keep(worded.filter(near).select("place").distinct())

    offered = scratch.keep(pieces("array(n)", "array(0)"))
    buckets = scratch.keep(
        aggregate(offered, ["bucket"], "min(item) earlier", "count(*) n_right")
    )
    sought = pieces(f"sequence(n - {bound('n')}, n + {bound('n')})", "sequence(-i, i)")
    sought = scratch.keep(
        sought.join(prevent_broadcast(buckets), "bucket").filter("earlier < item")
    )
    # The earliest line of a bucket settles most repeats. Only the others meet all its lines.
    settled = confirm(sought.selectExpr("item AS place", "earlier"))
    rest = sought.filter("n_right > 1").join(
        prevent_broadcast(settled.toDF("item")), "item", "anti"
    )
    rest = scratch.keep(rest)
    counts = prevent_broadcast(
        scratch.keep(aggregate(rest, ["bucket", "n_right"], "count(*) AS n_left"))
    )
    sides = (
        side.select("bucket", "item").join(counts, "bucket") for side in (rest, offered)
    )
    pairs = join_in_tiles(*sides).filter("right < left")
    return settled.union(confirm(pairs.selectExpr("left AS place", "right AS earlier")))


def _within_edit_distance(a: str, b: str, k: str) -> str:
    """Whether two arrays are at most ``k`` edits apart, by the table's 2k + 1 middle diagonals."""
    first = f"transform(sequence(-{k}, {k}), d -> IF(d < 0, {k} + 1, d))"
    replaced = f"cost + IF({a}[i] <=> get({b}, i + d - {k}), 0, 1)"
    from_above = (
        f"transform(above, (cost, d) -> least({replaced}, get(above, d + 1) + 1))"
    )
    from_left = (
        "(done, cost) -> array_append(done, least(cost, try_element_at(done, -1) + 1))"
    )
    row = f"aggregate({from_above}, CAST(array() AS ARRAY<INT>), {from_left})"
    last = f"aggregate(sequence(0, size({a}) - 1), {first}, (above, i) -> {row})"
    # Each word that the other line lacks costs an edit, which rules out most pairs cheaply.
    possible = f"size(array_except({a}, {b})) <= {k}"
    return f"IF({possible}, get({last}, size({b}) - size({a}) + {k}) <= {k}, false)"
