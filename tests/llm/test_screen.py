"""Tests for the Bloom filter that prunes documents before joins."""

from __future__ import annotations

import pytest

from nearwake.llm import lines, minhash, screen
from nearwake.llm.columns import document_key
from tests.builders import values
from tests.llm.corpus import make_docs_df, prose


@pytest.fixture
def docs(spark):
    return spark.range(20_000).selectExpr(
        "nullif(id, 0) * 7 - 900 AS doc_id", "'' AS text"
    )


def keys(df):
    return df.select(document_key().alias("doc"))


def test_no_false_negatives_and_few_false_positives(docs):
    members_df = docs.filter("doc_id IS NULL OR doc_id % 10 = 0")
    might_contain = screen.build_bloom_filter_condition(keys(members_df))
    assert members_df.filter(might_contain).count() == members_df.count() == 2000
    assert (
        2000 <= (n_matched := docs.filter(might_contain).count()) < 2000 + 0.02 * 18_000
    )
    assert docs.filter(~might_contain).count() == 20_000 - n_matched


def test_empty_filter_matches_no_rows(docs):
    assert docs.filter(
        screen.build_bloom_filter_condition(keys(docs.limit(0)))
    ).isEmpty()


@pytest.mark.parametrize("every", [100, 2])
def test_saturated_filter_has_no_false_negatives(docs, monkeypatch, every):
    monkeypatch.setattr(screen, "MAX_WORDS", 8)
    members_df = docs.filter(f"doc_id % {every} = 0")
    assert members_df.filter(
        ~screen.build_bloom_filter_condition(keys(members_df))
    ).isEmpty()


@pytest.mark.parametrize(
    "dedup", [lines.remove_repeated_lines, minhash.drop_near_duplicates]
)
def test_bloom_filter_does_not_change_dedup_results(spark, monkeypatch, dedup):
    texts = [prose(n % 40, 60) for n in range(50)] + [f"{prose(3, 60)} more", None]
    rows_with_filter = values(dedup(make_docs_df(spark, texts)))
    monkeypatch.setattr(screen, "MAX_WORDS", 0)
    assert values(dedup(make_docs_df(spark, texts))) == rows_with_filter
