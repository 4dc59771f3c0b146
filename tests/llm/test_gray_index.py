"""Tests for the Gray-order index and SimHash fingerprints against brute-force references."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from nearwake.llm import gray_index
from nearwake.operators import joins
from nearwake.workspace import ScratchSpace
from tests.builders import values
from tests.llm.corpus import (
    make_clustered_fingerprints,
    hamming_groups,
    prose,
    signed,
    table,
    with_extra_columns,
)

FINGERPRINT_SCHEMA = "doc_id bigint, fingerprint bigint"


def brute_force_simhash(text: str | None, shingle_size: int = 3) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    shingles = (" ".join(words[start : start + shingle_size]) for start in starts)
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return signed(
        sum(2**n for n in range(64) if 2 * (hashes >> n & 1).sum() > len(hashes))
    )


def sort_in_gray_order(fingerprints) -> np.ndarray:
    def gray_rank(code: int) -> int:
        return code and code ^ gray_rank(code >> 1)

    return np.array(
        sorted(set(fingerprints), key=lambda bits: signed(gray_rank(bits % 2**64)))
    )


def random_fingerprints(n: int) -> list[int]:
    return np.random.default_rng(n).integers(-(2**63), 2**63, n).tolist()


@pytest.mark.parametrize("radius", [0, 2, 5, 64])
def test_index_search_finds_each_pair_once(radius, monkeypatch):
    monkeypatch.setattr(gray_index, "_PAIRS_AT_ONCE", 50)
    fingerprints = sort_in_gray_order(
        make_clustered_fingerprints(300, 4) + random_fingerprints(50)
    )
    left = fingerprints[:131]
    right = fingerprints[131:]
    index = gray_index.GrayIndex(left, 4)
    for candidates, other_index in (
        (left, index),
        (right, gray_index.GrayIndex(right, 4)),
    ):
        within_radius = (
            np.bitwise_count((left[:, None] ^ candidates).view(np.uint64)) <= radius
        )
        expected = np.argwhere(
            np.triu(within_radius, 1) if other_index is index else within_radius
        )
        actual = [
            pair
            for batch in index.near_places(other_index, radius)
            for pair in zip(*batch)
        ]
        assert sorted(actual) == list(map(tuple, expected))


def test_index_search_prunes_most_pairs(monkeypatch):
    original_children = gray_index.GrayIndex._children
    expanded_counts = []

    def spy_children(index, other, level, radius, left_nodes, *args):
        expanded_counts[-1] += len(left_nodes)
        return original_children(index, other, level, radius, left_nodes, *args)

    monkeypatch.setattr(gray_index.GrayIndex, "_children", spy_children)
    for n in (4000, 64_000):
        expanded_counts.append(0)
        index = gray_index.GrayIndex(sort_in_gray_order(random_fingerprints(n)), 8)
        assert not any(len(positions) for positions, _ in index.near_places(index, 2))
    assert expanded_counts[1] < 2.5 * 16 * expanded_counts[0]


@pytest.mark.parametrize(("cell_size", "radius"), [(4**8, 2), (7, 2), (40, 3)])
def test_hamming_groups_match_brute_force(spark, monkeypatch, cell_size, radius):
    monkeypatch.setattr(gray_index, "FINGERPRINTS_PER_CELL", cell_size)
    monkeypatch.setattr(gray_index, "UPPER_FAN_OUT", 5)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 50)
    chain = [signed(0x5A5A5A5A5A5A5A5A ^ 4**n - 1) for n in range(33)]
    rows = list(
        enumerate(
            make_clustered_fingerprints(400, 5)
            + chain
            + random_fingerprints(100)
            + [2**40] * 200,
            -50,
        )
    )
    rows += [
        (None, 2**40),
        (None, 0x7777777),
        (900, None),
        (None, None),
        rows[0],
        (-50, chain[9]),
    ]
    fingerprints_df = with_extra_columns(
        table(spark, rows, FINGERPRINT_SCHEMA), "node", "component", "component_id"
    )
    assert values(gray_index.hamming_groups(fingerprints_df, radius)) == hamming_groups(
        rows, radius
    )


def test_cells_are_gray_ordered_and_most_cell_pairs_are_pruned(spark, monkeypatch):
    monkeypatch.setattr(gray_index, "FINGERPRINTS_PER_CELL", 16)
    fingerprints = random_fingerprints(32_000)
    with ScratchSpace() as scratch:
        cells = scratch.keep(
            gray_index._build_cells(table(spark, zip(fingerprints), "node bigint"))
        )
        stored = [
            bits for _, cell in values(cells, "cell", "fingerprints") for bits in cell
        ]
        assert stored == sort_in_gray_order(fingerprints).tolist()
        assert (
            gray_index._find_candidate_cell_pairs(cells, 2, scratch).count()
            < 0.1 * 2000**2 / 2
        )


def test_handles_edge_case_documents(spark):
    texts = [prose(n, n) for n in range(12)] + [
        None,
        " \n\x0b",
        "AB\tCD ef",
        "ab cd\r\nEF",
    ]
    texts += ["É x\u00a0y\x1c🙂", "é x\u00a0y\x1c🙂", "x" * 300_000, "spam " * 70_000]
    texts += [prose(1, 70_000), f"{prose(1, 70_000)} and more"]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[4])]
    docs = with_extra_columns(table(spark, rows), "fingerprint", "component_id")
    expected = hamming_groups(
        [(doc_id, brute_force_simhash(text)) for doc_id, text in rows], 2
    )
    assert values(gray_index.simhash_groups(docs, 3, 2)) == expected
    assert expected[-1][2] == len(texts) - 2


def test_empty_input_returns_no_groups(spark):
    assert gray_index.simhash_groups(table(spark, [])).collect() == []
