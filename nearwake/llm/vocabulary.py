"""Byte-level BPE vocabulary with vectorized lookups."""

from __future__ import annotations

import functools
import json
import re
import sys
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, pre_tokenizers

NO_MERGE_RANK = 2**31 - 1
_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
# Contraction suffixes, which form a separate word together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Higher Unicode planes contain only tags, variation selectors and private-use characters.
_CODE_POINT_LIMIT = 0x40000


class Vocabulary:
    """Lookup tables for token ids, merge ranks and special tokens."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[bytes, int],
        character_classes: tuple[np.ndarray, np.ndarray],
    ):
        id_to_bytes = {
            token: raw for raw, token in (*ids.items(), *special_tokens.items())
        }
        self.spellings = pa.array(
            [id_to_bytes.get(n, b"") for n in range(max(id_to_bytes) + 1)]
        )
        self.byte_ids = np.array([ids[bytes([byte])] for byte in range(256)])
        merge_table = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in merges], np.int32
        )
        self._left, self._right, self.merged = merge_table.reshape(-1, 3).T
        self._born = np.full(len(self.spellings), -1, np.int32)
        self._born[self.merged] = merge_ranks = np.arange(len(merges))
        max_input_ranks = np.maximum(self._born[self._left], self._born[self._right])
        if (self._born[self.merged] != merge_ranks).any() or (
            max_input_ranks >= merge_ranks
        ).any():
            raise ValueError("each token must come from one merge of earlier tokens")
        self._pairs = pd.Index(self._left.astype(np.int64) << 32 | self._right)
        self._special = dict(special_tokens)
        self._character_classes = character_classes
        self._edges, self._token_at = self._trie(id_to_bytes)

    @functools.cached_property
    def rank_of_pair(self) -> dict[tuple[int, int], int]:
        return {
            pair: n
            for n, pair in enumerate(zip(self._left.tolist(), self._right.tolist()))
        }

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``NO_MERGE_RANK`` if it has no merge."""
        indices = self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return np.where(indices < 0, NO_MERGE_RANK, indices)

    def compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit=NO_MERGE_RANK
    ) -> np.ndarray:
        """Return a mask of token pairs whose boundary no merge below ``rank_limit`` would cross.

        The merges that produced the tokens are undone in descending rank order. At each step, the
        two tokens at the boundary must not have a merge that precedes the one just undone. Merges
        of equal rank apply left to right.
        """
        result = np.ones(len(left), bool)
        indices = np.arange(len(left))
        while len(indices):
            crosses_boundary = self.ranks(left, right) < rank_limit
            result[indices[crosses_boundary]] = False
            last_rank = np.maximum(self._born[left], self._born[right])
            active = ~crosses_boundary & (last_rank >= 0)
            indices = indices[active]
            left = left[active]
            right = right[active]
            last_rank = last_rank[active]
            split_right = self._born[right] == last_rank
            left = np.where(split_right, left, self._right[last_rank])
            right = np.where(split_right, self._left[last_rank], right)
            rank_limit = last_rank + split_right
        return result

    def longest_matches(
        self, data: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest token at each byte offset, bounded by ``ends``, and its length."""
        tokens = self.byte_ids[data]
        lengths = np.ones(len(data), np.int32)
        start = np.arange(len(data))
        node = data.astype(np.int64)
        depth = 1
        while len(start):
            in_bounds = start + depth < ends[start]
            start, node = start[in_bounds], node[in_bounds]
            node = self._edges.get_indexer(node << 8 | data[start + depth])
            start = start[node >= 0]
            node = node[node >= 0]
            depth = depth + 1
            matched = np.flatnonzero(self._token_at[node] >= 0)
            tokens[start[matched]], lengths[start[matched]] = (
                self._token_at[node[matched]],
                depth,
            )
        return tokens, lengths

    def special_ids(self, words: pa.Array) -> np.ndarray:
        """Return each word's special token id, or -1 if it is not a special token."""
        indices = pc.index_in(words, pa.array(self._special.keys(), words.type))
        return np.array([*self._special.values(), -1])[indices.fill_null(-1).to_numpy()]

    def split_words(
        self, texts: list[bytes], match_special: bool
    ) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize texts, returning a flat array of words and each text's offset into it."""
        texts = [raw.decode(errors="replace").encode() for raw in texts]
        text_offsets = np.cumsum([0, *map(len, texts)])
        special_spans = []
        if match_special and self._special:
            longest_first = sorted(self._special, key=len, reverse=True)
            pattern = re.compile(b"|".join(map(re.escape, longest_first)))
            for offset, raw in zip(text_offsets, texts):
                special_spans += [
                    offset + np.array(match.span()) for match in pattern.finditer(raw)
                ]

        data = b"".join(texts)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[np.concatenate([text_offsets, *special_spans])] = True
        is_lead_byte = np.append(np.frombuffer(data, np.uint8) & 0xC0 != 0x80, False)
        code_points = np.frombuffer(data.decode().encode("utf-32-le"), "<u4")
        classes = np.repeat(*self._character_classes).take(code_points)
        is_start[is_lead_byte] = _mark_word_starts(
            code_points, classes, is_start[is_lead_byte]
        )
        for start, end in special_spans:
            is_start[start + 1 : end] = False

        offsets = np.flatnonzero(is_start).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
        return words, np.searchsorted(offsets, text_offsets)

    def _trie(self, id_to_bytes: Mapping[int, bytes]) -> tuple[pd.Index, np.ndarray]:
        """Build a trie of tokens that encode to themselves. An edge's index is its target node."""
        reachable = set(self.byte_ids.tolist())
        is_valid = self.compatible(self._left, self._right, np.arange(len(self.merged)))
        merges = np.column_stack([self._left, self._right, self.merged])
        for left, right, token in merges[is_valid].tolist():
            if left in reachable and right in reachable:
                reachable.add(token)
        edges = {-1 << 8 | byte: byte for byte in range(256)}
        node_to_token = {}
        for token in reachable:
            node = -1
            for byte in id_to_bytes[token]:
                node = edges.setdefault(node << 8 | byte, len(edges))
            node_to_token[node] = token
        token_at = np.array(
            [node_to_token.get(node, -1) for node in range(len(edges))], np.int32
        )
        return pd.Index(list(edges)), token_at


def load_vocabulary(tokenizer_file: str) -> Vocabulary:
    """Load a ``tokenizer.json``, raising ``ValueError`` if it is not plain byte-level BPE."""
    config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        != ("BPE", "ByteLevel", None)
        or (pre_tokenizer["add_prefix_space"], pre_tokenizer.get("use_regex", True))
        != (False, True)
        or any(map(model.get, unsupported_options))
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")

    # The file stores printable Latin-1 bytes as is and maps the rest to code points from U+0100.
    non_printable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    byte_decoder = {0x100 + n: byte for n, byte in enumerate(non_printable)}
    token_bytes = {
        token: token.translate(byte_decoder).encode("latin-1")
        for token in model["vocab"]
    }
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    return Vocabulary(
        {token_bytes[token]: n for token, n in model["vocab"].items()},
        [(token_bytes[left], token_bytes[right]) for left, right in pairs],
        {token["content"].encode(): token["id"] for token in added_tokens},
        _character_classes(),
    )


@functools.cache
def _character_classes() -> tuple[np.ndarray, np.ndarray]:
    """Return the character class of every code point, run-length encoded as values and lengths.

    Uses the tokenizers library because its Unicode version may differ from Python's.
    """
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, _CODE_POINT_LIMIT)]))
    classes = np.full(sys.maxunicode + 1, _OTHER, np.int8)
    for value, pattern in ((_LETTER, r"\p{L}"), (_NUMBER, r"\p{N}"), (_BLANK, r"\s")):
        splitter = pre_tokenizers.Split(Regex(f"[^{pattern}]+"), "removed")
        classes[
            [ord(c) for run, _ in splitter.pre_tokenize_str(characters) for c in run]
        ] = value
    starts = np.flatnonzero(np.diff(classes, prepend=-1))
    return classes[starts], np.diff(starts, append=len(classes))


def _mark_word_starts(
    code_points: np.ndarray, classes: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    """Return a mask of word starts in concatenated texts delimited by ``is_text_start``.

    A word is a contraction or a run of one character class. The last whitespace character before a
    run of another class is split from its own run and, if it is a space, prefixed to the next.
    """
    starts = is_text_start.copy()
    starts[1:] |= classes[1:] != classes[:-1]
    is_last_whitespace = (
        (classes[:-1] == _BLANK) & (classes[1:] != _BLANK) & ~is_text_start[1:]
    )
    starts[:-1] |= is_last_whitespace
    starts[1:] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(starts & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes[apostrophes + len(suffix) < len(code_points)]
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_text_start[matches + offset]
            ]
        starts[matches + 1] = False
        next_starts = matches + len(suffix) + 1
        starts[next_starts[next_starts < len(code_points)]] = True
    return starts
