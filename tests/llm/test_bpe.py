"""Test BPE encoding and decoding against the tokenizers library."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from nearwake.llm import bpe
from nearwake.llm.queries import default_tokenizer
from nearwake.llm.vocabulary import load_vocabulary
from tests.llm.corpus import (
    collect_column,
    make_docs_df,
    prose,
    table,
    with_extra_columns,
)


@pytest.fixture(scope="module")
def file() -> str:
    return default_tokenizer()


@pytest.fixture(scope="module")
def vocabulary(file):
    return load_vocabulary(file)


@pytest.fixture
def library(file) -> Tokenizer:
    return Tokenizer.from_file(file)


def make_edge_case_texts() -> list[str]:
    rng = random.Random(4)
    fragments = [*"   \n\t\r\x00\x1c\x85\xa0 　''stmdSé1²٣.-=🙂中́՘"]
    fragments += [
        "'re",
        "'ve",
        "'ll",
        "the",
        "ing",
        "aa",
        "00",
        "<|endoftext|>",
        "<|end",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(5000)]
    code_points = [
        *range(0, 0xD800, 5),
        *range(0xE000, 0x33000, 7),
        *range(0x33000, 0x110000, 999),
    ]
    texts += [
        "".join(f"a{chr(code_point)}'s" for code_point in code_points),
        prose(1, 20_000),
    ]
    return texts + [
        "a" * 20_001,
        "-" * 999,
        " " * 3000,
        "0" * 777,
        prose(2, 3000).replace(" ", ""),
    ]


@pytest.mark.parametrize("match_special", [True, False])
def test_token_ids_match_reference_and_round_trip(spark, file, library, match_special):
    texts = make_edge_case_texts()
    library.encode_special_tokens = not match_special
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    encoded = bpe.encode_texts(
        make_docs_df(spark, texts).coalesce(2), file, match_special
    )
    result = bpe.decode_tokens(encoded, file).toArrow().sort_by("doc_id")
    assert result["token_ids"].to_pylist() == expected
    assert result["decoded"].to_pylist() == texts


def test_pairs_are_compatible_iff_they_encode_to_themselves(vocabulary, library):
    left, right = np.random.default_rng(0).integers(3000, size=(2, 20_000))
    expected = [
        [t.id for t in library.model.tokenize("".join(map(library.id_to_token, pair)))]
        == [*pair]
        for pair in zip(left.tolist(), right.tolist())
    ]
    assert vocabulary.compatible(left, right).tolist() == expected


def test_merges_only_words_that_fail_fast_path(vocabulary, monkeypatch):
    merged_word_indices = set()
    original_merge = bpe._merge_in_step

    def spy_merge(tokens, word_indices, vocabulary):
        merged_word_indices.update(word_indices.tolist())
        return original_merge(tokens, word_indices, vocabulary)

    monkeypatch.setattr(bpe, "_merge_in_step", spy_merge)
    bpe.encode_words(
        pa.array([b" the", b" thesatesing", b" tokenization"]), vocabulary, True
    )
    assert merged_word_indices == {1}


def test_decoding_invalid_and_unknown_ids_matches_reference(spark, file, library):
    id_lists = np.random.default_rng(1).integers(300, size=(500, 6)).tolist() + [
        [50256, 60_000, 11]
    ]
    rows = [*enumerate(id_lists), (900, None), (901, []), (902, [None, -1, 64])]
    decoded = bpe.decode_tokens(
        table(spark, rows, "doc_id bigint, token_ids array<int>"), file
    )
    expected = library.decode_batch(id_lists, skip_special_tokens=False)
    assert collect_column(decoded, "decoded") == [*expected, "", "", "a"]


def test_handles_edge_case_rows_and_column_name_collisions(spark, file):
    docs = with_extra_columns(
        table(spark, [(1, None), (2, ""), (3, "a"), (3, "a")]), "token_ids"
    )
    assert collect_column(bpe.encode_texts(docs, file), "token_ids") == [
        [],
        [],
        [64],
        [64],
    ]
    result = bpe.encode_and_decode(with_extra_columns(docs, "coded", "decoded"), file)
    assert (
        collect_column(result, "decoded") == ["", "", "a", "a"]
        and collect_column(result, "coded") == ["mine"] * 4
    )
    assert bpe.encode_texts(table(spark, []), file).collect() == []


def test_rejects_non_byte_level_tokenizer(file):
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(str(Path(file).with_name("word_bpe_49k.json")))
