"""Removing lines that repeat an earlier line exactly or but for a few words, in built-in functions.

Near repeats are found by a deletion-neighbourhood join (Bocek, Hunt and Stiller, 2007). A line's
*variants* are itself and itself without each one of its words. Two lines are one edit apart just
if they have an equal variant with the gap in the same place, or one is a variant of the other. So
each line need only meet the earliest line of each of its hashed variants, never all of them.

One edit leaves the first or the second half of a line untouched. A line that shares neither half
with another has no neighbour, so its variants need not be shuffled and no match is lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearwake.llm.buckets import prevent_broadcast, drop_singleton_buckets
from nearwake.llm.columns import document_key, let, prefix_scan, unique_column_name
from nearwake.llm.line_pieces import find_fuzzy_duplicate_lines
from nearwake.llm.screen import build_bloom_filter_condition
from nearwake.operators.frames import aggregate, evaluate_once
from nearwake.operators.joins import SaltedTable
from nearwake.workspace import ScratchSpace, materialize

# Three hashes name a line's words, so that a corpus of any size has no chance match.
_HASH_COLUMNS = ["whole", "head", "tail"]
_NO_GAP, _ANY_GAP = -1, -2


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_words: int = 5
) -> DataFrame:
    """Cut repeated lines out of ``text``, and add ``n_lines``, ``n_exact`` and ``n_near``.

    Lines end at line feeds, and their words are parted by spaces, tabs and carriage returns. A line
    goes if an earlier one, by ``doc_id`` and then position, has the same words (``n_exact``). It
    also goes if ``max_edits`` is 1, an earlier one differs by an inserted, deleted or replaced
    word, and both have at least ``min_words`` (``n_near``). That earlier line need not stay itself.
    ``n_lines`` counts the lines with words before the cut; blank lines always stay.

    Every row is returned. A null text stays null, and a null id counts as the greatest. Rows that
    repeat both id and text are one document and get equal results; other rows of one id are
    ordered by a hash of their text. Lines may be of any length, and an empty table stays empty.
    """
    if max_edits not in (0, 1):
        raise ValueError("max_edits must be 0 or 1; remove_edited_lines allows more")

    def by_variants(firsts: DataFrame, scratch: ScratchSpace) -> DataFrame:
        return _find_near_duplicates(
            _find_candidate_lines(docs, firsts, scratch), scratch
        )

    return _remove_duplicate_lines(docs, min_words, by_variants if max_edits else None)


def remove_edited_lines(
    docs: DataFrame, max_edits: int, min_words: int = 5
) -> DataFrame:
    """Like :func:`remove_repeated_lines`, on odd rows too, but for any number of edits.

    Both lines need ``min_words`` for each edit. This joins on pieces of lines, not on variants, and
    costs more: all long lines are shuffled, and those that only share a piece are compared in full.
    """
    if max_edits < 1:
        raise ValueError("max_edits must be at least 1")

    def by_pieces(firsts: DataFrame, scratch: ScratchSpace) -> DataFrame:
        return find_fuzzy_duplicate_lines(
            _with_words(docs, firsts, scratch), max_edits, min_words, scratch
        )

    return _remove_duplicate_lines(docs, min_words, by_pieces)


def _remove_duplicate_lines(
    docs: DataFrame,
    min_words: int,
    find_near: Callable[[DataFrame, ScratchSpace], DataFrame] | None,
) -> DataFrame:
    """Cut exact repeats, and the places that ``find_near`` picks among the distinct long lines."""
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    with ScratchSpace() as scratch:
        lines = scratch.keep(_hash_lines(_keyed_texts(docs)))
        keys = [name for name in lines.columns if name != "place"]
        firsts = scratch.keep(
            aggregate(lines, keys, "min(place) AS place", "count(*) AS n")
        )
        repeated = firsts.filter("n > 1").selectExpr(
            *_HASH_COLUMNS, "place AS earliest"
        )
        copies = SaltedTable(lines, _HASH_COLUMNS, ["place"]).join(
            prevent_broadcast(repeated)
        )
        repeats = copies.filter("place != earliest").selectExpr(
            "place", "false AS near"
        )
        if find_near:
            near = find_near(firsts.filter(f"n_words >= {min_words}"), scratch)
            repeats = repeats.union(near.selectExpr("place", "true"))
        cuts = materialize(
            aggregate(
                repeats.select("place.*", "near"),
                ["doc"],
                "collect_set(line_no) AS line_nos",
                "size(collect_set(IF(near, line_no, NULL))) AS n_near",
            )
        )
    return _apply_line_removals(docs, cuts)


def _keyed_texts(docs: DataFrame) -> DataFrame:
    return evaluate_once(docs.select(document_key().alias("doc"), "text"), "doc")


def _split_words(line: Column) -> Column:
    for blank in "\t\r":
        line = F.replace(line, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(line, " "), "")


def _hash_lines(texts: DataFrame) -> DataFrame:
    """The ``place`` of each line with words, and hashes of it and its halves.

    An odd line is halved both ways, to match the halves of the next shorter and longer lines.
    """
    lines = texts.select(
        "doc", F.posexplode_outer(F.split("text", "\n")).alias("line_no", "line")
    )
    worded = lines.select("doc", "line_no", _split_words(F.col("line")).alias("words"))

    def halves(size: str) -> tuple[str, str]:
        first = f"slice(words, 1, {size})"
        last = f"slice(words, n - {size} + 1, {size})"
        return f"xxhash64('head', {first})", f"xxhash64('tail', {last})"

    head, tail = halves("(n DIV 2)")
    long_head, long_tail = halves("(n DIV 2 + 1)")
    return (
        evaluate_once(worded, "words")
        .selectExpr("*", "size(words) AS n")
        .filter("n > 0")
        .selectExpr(
            "struct(doc, line_no) AS place",
            "xxhash64(words) AS whole",
            f"{head} AS head",
            f"{tail} AS tail",
            f"IF(n % 2 = 1, {long_head}, NULL) AS long_head",
            f"IF(n % 2 = 1, {long_tail}, NULL) AS long_tail",
            "n AS n_words",
        )
    )


def _find_candidate_lines(
    docs: DataFrame, firsts: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """The ``place`` and ``words`` of the distinct lines that share a half with another."""
    halves = firsts.selectExpr(
        "place", "explode(array(head, tail, long_head, long_tail)) bucket"
    )
    places = drop_singleton_buckets(halves.filter("bucket IS NOT NULL"), scratch)
    return _with_words(docs, places, scratch)


def _with_words(docs: DataFrame, places: DataFrame, scratch: ScratchSpace) -> DataFrame:
    by_doc = aggregate(
        places.select("place.*"), ["doc"], "collect_set(line_no) AS line_nos"
    )
    wanted = scratch.keep(by_doc)
    texts = _keyed_texts(docs.filter(build_bloom_filter_condition(wanted, scratch)))

    def pick(lines: Column) -> Column:
        return F.transform(
            "line_nos",
            lambda n: F.struct(
                n.alias("line_no"), _split_words(lines[n]).alias("words")
            ),
        )

    fetched = texts.join(prevent_broadcast(wanted), "doc").select(
        "doc", F.inline_outer(let(F.split("text", "\n"), pick))
    )
    return scratch.keep(
        fetched.selectExpr("struct(doc, line_no) AS place", "words").distinct()
    )


def _deletion_variant_hashes(words: Column) -> Column:
    """The hashes of a line without its first, second, ... word, and lastly of the whole line.

    A variant's hash is the XOR of hashes of each word with its position. Moving the gap on changes
    one position only, so all variants together cost little more than the line's length.
    """

    def placed(some: Column) -> Column:
        return F.transform(some, lambda word, i: F.xxhash64(word, i))

    def changes(shifted: Column) -> Column:
        zero = F.lit(0).cast("bigint")
        first = F.aggregate(shifted, zero, _xor)
        moves = F.zip_with(
            placed(words), shifted, lambda new, old: _xor(new, F.nvl(old, zero))
        )
        return F.concat(F.array(first), moves)

    return prefix_scan(let(placed(F.slice(words, 2, F.size(words))), changes), _xor)


def _xor(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b)


def _find_near_duplicates(suspects: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """The ``place`` of each line that is one edit away from an earlier one."""
    # Words are counted before the explosion, or every variant would carry a copy of all of them.
    variants = (
        suspects.withColumn("n_words", F.size("words"))
        .withColumn("hashes", _deletion_variant_hashes(F.col("words")))
        .selectExpr("place", "n_words", "posexplode_outer(hashes) AS (gap, bucket)")
        .selectExpr("place", "bucket", f"IF(gap = n_words, {_NO_GAP}, gap) AS gap")
    )
    shared = scratch.keep(drop_singleton_buckets(variants, scratch))

    def under_gaps(if_whole: int, besides_own: int) -> DataFrame:
        gaps = f"IF(gap = {_NO_GAP}, array({if_whole}), array(gap, {besides_own}))"
        return shared.selectExpr("place", "bucket", f"explode({gaps}) AS gap")

    offered = under_gaps(_NO_GAP, _ANY_GAP)
    sought = under_gaps(_ANY_GAP, _NO_GAP)
    earliest = scratch.keep(
        aggregate(offered, ["bucket", "gap"], "min(place) AS earlier")
    )
    met = SaltedTable(sought, ["bucket", "gap"], ["place"]).join(
        prevent_broadcast(earliest)
    )
    pairs = scratch.keep(
        met.filter("earlier < place").select("place", "earlier").distinct()
    )
    return (
        SaltedTable(pairs, ["earlier"], ["place"])
        .join(
            prevent_broadcast(
                suspects.selectExpr("place AS earlier", "words AS earlier_words")
            )
        )
        .join(prevent_broadcast(suspects), "place")
        .filter(_is_one_edit_apart(F.col("words"), F.col("earlier_words")))
    )


def _is_one_edit_apart(a: Column, b: Column) -> Column:
    """Whether the common start and end of two different lines leave at most one word of each."""

    def common_start(x: Column, y: Column) -> Column:
        return (
            F.array_position(F.zip_with(x, y, lambda v, w: v.eqNullSafe(w)), False) - 1
        )

    common = common_start(a, b) + common_start(F.reverse(a), F.reverse(b))
    return F.greatest(F.size(a), F.size(b)) - F.least(common, F.size(a), F.size(b)) <= 1


def _apply_line_removals(docs: DataFrame, cuts: DataFrame) -> DataFrame:
    key = unique_column_name(docs, "doc")
    name = unique_column_name(docs, "cut")
    cut = F.col(name)

    def without_cut(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), cut.line_nos)
        return F.array_join(F.transform(kept, lambda n: lines[n]), "\n")

    lines = F.split("text", "\n")
    counts = {
        "n_lines": F.array_size(F.filter(lines, lambda line: line.rlike("[^ \t\r]"))),
        "n_exact": F.array_size(cut.line_nos) - cut.n_near,
        "n_near": cut.n_near,
    }
    results = {
        name: F.coalesce(count, F.lit(0)).cast("bigint")
        for name, count in counts.items()
    }
    results["text"] = F.when(cut.isNull(), F.col("text")).otherwise(
        let(lines, without_cut)
    )
    packed = cuts.selectExpr(f"doc AS {key}", f"struct(line_nos, n_near) AS {name}")
    may_be_cut = build_bloom_filter_condition(cuts)
    keyed = docs.filter(may_be_cut).withColumn(key, document_key())
    joined = keyed.join(prevent_broadcast(packed), key, "left").drop(key)
    untouched = docs.filter(~may_be_cut).withColumn(name, F.lit(None))
    return joined.union(untouched).withColumns(results).drop(name)
