"""Byte-level BPE using greedy tokenization, verification and an exact fallback.

A token sequence is a word's BPE encoding if and only if every adjacent pair, encoded on its own,
yields the same two tokens (Berglund and van der Merwe, 2023). Words are therefore tokenized by
longest match, all adjacent pairs are verified at once, and only words that fail fall back to
pairwise merging. Each step works on arrays holding the distinct words of a few megabytes of text.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearwake.llm.batches import map_chunks, to_utf8_bytes
from nearwake.llm.columns import unique_column_name
from nearwake.llm.vocabulary import NO_MERGE_RANK, Vocabulary, load_vocabulary

# Vectorized merging takes one pass per byte of the longest word, so longer words use a heap.
_MAX_VECTORIZED_WORD_LENGTH = 48


def encode_texts(
    docs: DataFrame, tokenizer_file: str, match_special: bool = True
) -> DataFrame:
    """Add ``token_ids`` by encoding the full text with a byte-level BPE ``tokenizer.json``.

    The ids match those of the tokenizers library without added special tokens, truncation or
    padding. Special token strings in the text are encoded as special tokens if ``match_special`` is
    true, and as ordinary text otherwise. Null and empty texts have no tokens. Encoding requires no
    shuffle, and the file is read only where the job is submitted.
    """
    vocabulary = load_vocabulary(tokenizer_file)
    ids = map_chunks(
        lambda texts: _encode(texts, vocabulary, match_special),
        "array<int>",
        to_utf8_bytes(),
    )
    return docs.withColumn("token_ids", ids)


def decode_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``decoded`` by decoding ``token_ids`` to text, including special tokens.

    Null and unknown ids are skipped, and a null list decodes to an empty string. Invalid UTF-8
    bytes become replacement characters.
    """
    token_bytes = load_vocabulary(tokenizer_file).spellings
    text = map_chunks(
        lambda id_lists: _decode(id_lists, token_bytes), "string", F.col("token_ids")
    )
    return docs.withColumn("decoded", text)


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_tokens` in one Python process per task."""
    vocabulary = load_vocabulary(tokenizer_file)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = _encode(texts, vocabulary, match_special=True)
        return pa.StructArray.from_arrays(
            [ids, _decode(ids, vocabulary.spellings)], output_cols
        )

    temp_col = unique_column_name(docs, "coded")
    output_cols = ["token_ids", "decoded"]
    result = docs.withColumn(
        temp_col,
        map_chunks(round_trip, "token_ids array<int>, decoded string", to_utf8_bytes()),
    )
    return result.withColumns(
        {name: F.col(temp_col)[name] for name in output_cols}
    ).drop(temp_col)


def _encode(
    texts: pa.Array, vocabulary: Vocabulary, match_special: bool
) -> pa.ListArray:
    words, word_offsets = vocabulary.split_words(texts.to_pylist(), match_special)
    dict_encoded = words.dictionary_encode()
    tokens = encode_words(dict_encoded.dictionary, vocabulary, match_special).take(
        dict_encoded.indices
    )
    return pa.ListArray.from_arrays(tokens.offsets.take(word_offsets), tokens.values)


def _decode(id_lists: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    pieces = token_bytes.take(pa.array(ids, mask=(ids < 0) | (ids >= len(token_bytes))))
    offsets = _offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    joined = pc.binary_join(
        pa.ListArray.from_arrays(offsets, pieces.fill_null(b"")), b""
    )
    return pa.array(
        [raw.decode(errors="replace") for raw in joined.to_pylist()], pa.string()
    )


def encode_words(
    words: pa.Array, vocabulary: Vocabulary, match_special: bool
) -> pa.ListArray:
    """Encode each word as a list of token ids.

    Internally, tokens are stored in a flat array, and ``owner`` holds each token's word index.
    """
    lengths = pc.binary_length(words).to_numpy()
    word_bytes = np.frombuffer(b"".join(words.to_pylist()), np.uint8)
    byte_to_word = np.repeat(np.arange(len(words)), lengths)

    tokens, owner = _tokenize_greedily(word_bytes, lengths, vocabulary)
    pair_starts = np.flatnonzero(owner[:-1] == owner[1:])
    needs_fallback = np.zeros(len(words), bool)
    needs_fallback[
        owner[
            pair_starts[
                ~vocabulary.compatible(tokens[pair_starts], tokens[pair_starts + 1])
            ]
        ]
    ] = True

    special_ids = (
        vocabulary.special_ids(words) if match_special else np.full(len(words), -1)
    )
    is_ordinary = special_ids < 0
    is_verified = (is_ordinary & ~needs_fallback)[owner]
    parts = [
        (tokens[is_verified], owner[is_verified]),
        (special_ids[~is_ordinary], np.flatnonzero(~is_ordinary)),
    ]

    byte_tokens = vocabulary.byte_ids[word_bytes]
    offsets = _offsets(lengths)
    is_long = lengths > _MAX_VECTORIZED_WORD_LENGTH
    vectorized_mask = (is_ordinary & needs_fallback & ~is_long)[byte_to_word]
    parts += _merge_in_step(
        byte_tokens[vectorized_mask], byte_to_word[vectorized_mask], vocabulary
    )
    for word_idx in np.flatnonzero(is_ordinary & needs_fallback & is_long):
        merged = _merge_with_heap(
            byte_tokens[offsets[word_idx] : offsets[word_idx + 1]].tolist(), vocabulary
        )
        parts.append((merged, np.full(len(merged), word_idx)))

    tokens, owner = map(np.concatenate, zip(*parts))
    sorted_tokens = tokens[np.argsort(owner, kind="stable")].astype(np.int32)
    return pa.ListArray.from_arrays(
        _offsets(np.bincount(owner, minlength=len(words))), sorted_tokens
    )


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.r_[0, np.cumsum(lengths)].astype(np.int32)


def _tokenize_greedily(
    word_bytes: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize each word from left to right by greedy longest match."""
    offsets = _offsets(lengths)
    match_ids, match_lengths = vocabulary.longest_matches(
        word_bytes, np.repeat(offsets[1:], lengths)
    )
    is_start = np.zeros(len(word_bytes), bool)
    positions, ends = offsets[:-1], offsets[1:]
    while len(positions):
        is_start[positions] = True
        positions = positions + match_lengths[positions]
        positions, ends = positions[positions < ends], ends[positions < ends]
    return match_ids[is_start], np.repeat(np.arange(len(lengths)), lengths)[is_start]


def _merge_in_step(
    tokens: np.ndarray, owner: np.ndarray, vocabulary: Vocabulary
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Run exact, vectorized BPE. Each pass merges the leftmost lowest-rank pair of every word."""
    finished = []
    ranks = np.full(len(tokens), NO_MERGE_RANK)
    stale_idx = np.arange(len(tokens))
    while len(tokens):
        ranks[stale_idx] = NO_MERGE_RANK
        stale_idx = stale_idx[(stale_idx >= 0) & (stale_idx + 1 < len(tokens))]
        stale_idx = stale_idx[owner[stale_idx] == owner[stale_idx + 1]]
        ranks[stale_idx] = vocabulary.ranks(tokens[stale_idx], tokens[stale_idx + 1])

        word_starts = np.flatnonzero(np.diff(owner, prepend=-1))
        best_packed = np.minimum.reduceat(
            ranks << 32 | np.arange(len(tokens)), word_starts
        )
        can_merge = best_packed >> 32 != NO_MERGE_RANK
        merge_idx = best_packed[can_merge] & (2**32 - 1)
        is_active = np.repeat(can_merge, np.diff(word_starts, append=len(tokens)))
        finished.append((tokens[~is_active], owner[~is_active]))

        tokens[merge_idx] = vocabulary.merged[ranks[merge_idx]]
        ranks[merge_idx] = -1
        is_active[merge_idx + 1] = False
        tokens = tokens[is_active]
        owner = owner[is_active]
        ranks = ranks[is_active]
        merge_idx = np.flatnonzero(ranks < 0)
        stale_idx = np.r_[merge_idx - 1, merge_idx]
    return finished


def _merge_with_heap(tokens: list[int | None], vocabulary: Vocabulary) -> list[int]:
    """Run exact BPE on a word of any length, using a heap and a sentinel-terminated linked list."""
    pair_ranks = vocabulary.rank_of_pair
    tokens = [*tokens, None]
    prev_idx = list(range(-1, len(tokens)))
    next_idx = list(range(1, len(tokens)))
    heap = [
        (pair_ranks[pair], i)
        for i, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in pair_ranks
    ]
    heapq.heapify(heap)
    while heap:
        rank, i = heapq.heappop(heap)
        if pair_ranks.get((tokens[i], tokens[next_idx[i]])) != rank:
            continue
        tokens[i], tokens[next_idx[i]] = int(vocabulary.merged[rank]), None
        next_idx[i] = next_idx[next_idx[i]]
        prev_idx[next_idx[i]] = i
        for left, right in ((prev_idx[i], i), (i, next_idx[i])):
            if (pair := (tokens[left], tokens[right])) in pair_ranks:
                heapq.heappush(heap, (pair_ranks[pair], left))
    return [token for token in tokens if token is not None]
