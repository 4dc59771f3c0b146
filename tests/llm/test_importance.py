"""Tests for importance resampling against a brute-force reference."""

from __future__ import annotations

import hashlib
import math
import re
import subprocess
import sys
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark import cloudpickle

from nearwake.llm import importance
from tests.builders import values
from tests.llm.corpus import make_docs_df, prose, table, with_extra_columns


def brute_force_importance(
    rows,
    target_texts,
    sample_percent,
    max_ngram=1,
    n_buckets=10_000,
    min_words=20,
    seed=0,
):
    def tokenize(text):
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    def hash_ngrams(text):
        tokens = tokenize(text)
        sizes = range(1, max_ngram + 1)
        ngrams = (tokens[i : i + n] for n in sizes for i in range(len(tokens) - n + 1))
        return [zlib.crc32(" ".join(ngram).encode()) % n_buckets for ngram in ngrams]

    src_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    tgt_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    src_total = src_counts.total() + n_buckets
    tgt_total = tgt_counts.total() + n_buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (tgt_counts[b] + 1) * src_total / ((src_counts[b] + 1) * tgt_total)
            )
        )
        for b in src_counts
    }
    scored, eligible = [], []
    for doc_id, text in rows:
        buckets = hash_ngrams(text)
        weight = sum(map(log_ratios.get, buckets)) // max(len(buckets), 1)
        digest = hashlib.sha256(
            f"{seed}:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        scored.append([doc_id, len(buckets), weight, weight + gumbel_noise, None])
        eligible += scored[-1:] * (len(tokenize(text)) >= min_words)
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    for rank, row in enumerate(eligible[: sample_percent * len(eligible) // 100], 1):
        row[-1] = rank
    return sorted(map(tuple, scored), key=lambda row: [(v is not None, v) for v in row])


@pytest.mark.parametrize("n_buckets", [1, 64, 10_000])
def test_weigh_sums_signed_log_ratios_exactly(n_buckets):
    log_ratios = np.random.default_rng(n_buckets).integers(-16_384, 16_385, n_buckets)
    log_ratios[:2] = [-16_384, 16_384][:n_buckets]
    model = importance.ImportanceModel(
        importance.HashedFeatures(1, n_buckets), log_ratios
    )
    for text in [prose(n, n * n + 1) for n in range(30)] + [
        "a " * n for n in (255, 256, 70_000)
    ]:
        buckets = [zlib.crc32(word.encode()) % n_buckets for word in text.split()]
        assert model.weigh(text.encode()) == (
            len(buckets),
            len(buckets),
            log_ratios[buckets].sum() // len(buckets),
        )


@pytest.mark.parametrize(("max_words", "percent"), [(1, 10), (3, 29), (2, 100), (1, 0)])
def test_sample_matches_brute_force_on_edge_cases(spark, max_words, percent):
    rows = [(n - 20, prose(n, 10 + n)) for n in range(90)]
    rows += [
        (200, None),
        (201, ""),
        (202, "?!\x00 _"),
        (203, "ÉA İK\u212a x\u00a0y🙂 A-b_9 " * 9),
    ]
    rows += [(None, prose(1, 30))] * 2 + [(204, prose(2, 40_000)), (205, "x" * 99_999)]
    rows += [(206, "wanted words " * 12)] * 13
    target_texts = ["Wanted WORDS, wanted.", None, "", prose(5, 300)]
    docs = with_extra_columns(
        table(spark, rows).repartition(3), "weight", "rank", "score", "row_no"
    )
    model = importance.fit_importance_model(
        docs, make_docs_df(spark, target_texts), max_words, 500
    )
    sampled = importance.sample_by_importance(docs, model, percent / 100, seed=7)
    assert values(sampled) == brute_force_importance(
        rows, target_texts, percent, max_words, 500, seed=7
    )


def test_breaks_score_ties_by_lowest_id(spark):
    rows = [(n, "the same") for n in range(3000)]
    docs = table(spark, rows)
    model = importance.fit_importance_model(docs, docs, 1)
    expected = brute_force_importance(rows, ["the same"] * 3000, 50, min_words=0)
    assert len({row[3] for row in expected if row[4]}) < 1400
    assert (
        values(importance.sample_by_importance(docs, model, 0.5, min_words=0))
        == expected
    )


def test_weights_favour_target_like_documents_and_preserve_columns(spark):
    docs = make_docs_df(spark, [prose(n) for n in range(30)] + ["ships and harbours"])
    model = importance.fit_importance_model(
        docs, make_docs_df(spark, ["harbours and ships"] * 50)
    )
    weighted = importance.importance_weights(
        with_extra_columns(docs, "weight", "bucket"), model
    )
    assert max(values(weighted, "weight", "doc_id", "bucket"))[1:] == (30, "mine")


def test_handles_empty_source_and_target(spark):
    empty_df, rows = table(spark, []), [(1, prose(1))]
    model = importance.fit_importance_model(empty_df, empty_df)
    assert importance.sample_by_importance(empty_df, model, 0.5).collect() == []
    model = importance.fit_importance_model(table(spark, rows), empty_df, 1)
    assert values(
        importance.sample_by_importance(table(spark, rows), model, 1)
    ) == brute_force_importance(rows, [], 100)


def test_pickled_model_runs_without_package_installed(tmp_path):
    model = importance.ImportanceModel(importance.HashedFeatures(1, 1), np.array([-7]))
    script = "import pickle, sys; print(pickle.load(sys.stdin.buffer)(b'two words'))"
    pickled = cloudpickle.dumps(model.weigh)
    stdout = subprocess.check_output(
        [sys.executable, "-Ic", script], input=pickled, cwd=tmp_path
    )
    assert stdout.strip() == b"(2, 2, -7)"
