"""Filter out documents that cannot match a join before the shuffle, using only built-in functions.

The ids on the other side of the join go into a blocked Bloom filter (Putze, Sanders and Singler,
2007), where each id sets a few bits of one 64-bit word. The words form a single array of at most
8 MB, which is passed to tasks as a scalar subquery. There are no false negatives, so the filter
does not affect results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearwake.operators.frames import aggregate
from nearwake.workspace import ScratchSpace

MAX_WORDS = 2**20
# This load factor gives a false positive rate of about 1%.
_IDS_PER_WORD = 4
# At this load factor most non-matching ids pass, so the filter is no longer worth building.
_MAX_IDS_PER_WORD = 40
_BITS_PER_ID = 3


def build_bloom_filter_condition(
    join_keys: DataFrame, scratch: ScratchSpace | None = None
) -> Column:
    """Build a Bloom filter predicate on ``doc_id`` from the ``doc`` column of ``join_keys``.

    The predicate is true for every key and for a few false positives. It is never null, and null
    ids are treated like any other id. If there are too many ids, it is always true. ``join_keys``
    is read twice, and the predicate is valid for the lifetime of ``scratch``.
    """
    n_ids = join_keys.count()
    if not 0 < n_ids <= MAX_WORDS * _MAX_IDS_PER_WORD:
        return F.lit(n_ids > 0)
    n_words = min(n_ids // _IDS_PER_WORD + 1, MAX_WORDS)
    id_hash = F.xxhash64("doc_id")
    word_index = (F.shiftrightunsigned(id_hash, 6 * _BITS_PER_ID) % n_words).cast("int")
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (_bit_mask(id_hash, n) for n in range(_BITS_PER_ID)),
    )

    key_masks = join_keys.select("doc.doc_id").select(
        word_index.alias("word"), mask.alias("bits")
    )
    zero_words = join_keys.sparkSession.range(n_words, numPartitions=1).selectExpr(
        "int(id)", "0L"
    )
    words = aggregate(key_masks.union(zero_words), ["word"], "bit_or(bits) AS bits")
    bloom_filter = aggregate(
        words, [], "sort_array(collect_list(struct(word, bits))).bits AS words"
    )
    return (
        F.get(
            (scratch or ScratchSpace()).keep(bloom_filter).scalar(), word_index
        ).bitwiseAND(mask)
        == mask
    )


def _bit_mask(id_hash: Column, n: int) -> Column:
    """Return a single-bit mask whose position is given by the hash's ``n``-th 6-bit group."""
    position = F.shiftrightunsigned(id_hash, 6 * n).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
