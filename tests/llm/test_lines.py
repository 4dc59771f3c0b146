"""Tests for line deduplication against brute-force pairwise edit distances."""

from __future__ import annotations

import random
import re

import pytest

from nearwake.llm.lines import remove_edited_lines, remove_repeated_lines
from nearwake.operators import joins
from tests.builders import values
from tests.llm.corpus import (
    make_docs_df,
    prose,
    uses_python_udf,
    table,
    with_extra_columns,
    words,
)

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_exact", "n_near")
PARAMETRIZE_LINE_DEDUP = pytest.mark.parametrize(
    ("remove", "max_edits"), [(remove_repeated_lines, 1), (remove_edited_lines, 2)]
)


def edit_distance(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def brute_force_line_dedup(
    texts: list[str], max_edits: int, min_words: int
) -> list[tuple]:
    seen, results = [], []
    for doc_id, text in enumerate(texts):
        retained_lines = []
        n_lines = 0
        n_exact = 0
        n_near = 0
        for line in text.split("\n"):
            tokens = re.findall("[^ \t\r]+", line)
            candidates = [
                other for other in seen if min(len(tokens), len(other)) >= min_words
            ]
            if tokens and tokens in seen:
                n_exact += 1
            elif any(
                edit_distance(tokens, other)
                <= min(max_edits, min(len(tokens), len(other)) // min_words)
                for other in candidates
            ):
                n_near += 1
            else:
                retained_lines.append(line)
            n_lines += bool(tokens)
            seen.append(tokens)
        results.append((doc_id, "\n".join(retained_lines), n_lines, n_exact, n_near))
    return results


@pytest.mark.parametrize(("max_edits", "min_words"), [(1, 5), (1, 2), (0, 5)])
def test_remove_repeated_lines_matches_brute_force(spark, max_edits, min_words):
    rng = random.Random(min_words)

    def make_random_line() -> str:
        separator = rng.choice([" ", " ", "  ", "\t"])
        return separator.join(rng.choices("aé🙂", k=rng.randint(0, 10))) + rng.choice(
            ["", "\r"]
        )

    texts = [
        "\n".join(make_random_line() for _ in range(rng.randint(1, 8)))
        for _ in range(110)
    ]
    expected = brute_force_line_dedup(texts, max_edits, min_words)
    assert sum(row[4] for row in expected) >= 30 * max_edits
    deduped = remove_repeated_lines(make_docs_df(spark, texts), max_edits, min_words)
    assert values(deduped, *RESULT_COLUMNS) == expected


@pytest.mark.parametrize(("max_edits", "min_words"), [(2, 5), (5, 2)])
def test_remove_edited_lines_matches_brute_force(spark, max_edits, min_words):
    rng = random.Random(max_edits)
    originals = [rng.choices("abcé🙂", k=rng.randint(1, 24)) for _ in range(40)]

    def make_edited_line() -> str:
        edited = list(rng.choice(originals))
        for _ in range(rng.randint(0, max_edits + 2)):
            pos = rng.randint(0, len(edited))
            edited[pos : pos + rng.randint(0, 1)] = rng.choices(
                "axy", k=rng.randint(0, 1)
            )
        return " ".join(edited)

    texts = ["\n".join(make_edited_line() for _ in range(4)) for _ in range(60)]
    expected = brute_force_line_dedup(texts, max_edits, min_words)
    assert expected != brute_force_line_dedup(texts, max_edits - 1, min_words)
    deduped = remove_edited_lines(make_docs_df(spark, texts), max_edits, min_words)
    assert values(deduped, *RESULT_COLUMNS) == expected


def test_skewed_exact_and_near_duplicates_use_salted_joins(
    spark, monkeypatch, written_plans
):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 10)
    texts = [
        f"{prose('hot', 8)}\n{prose('form', 7)} {n}\n{prose(n, 6)}" for n in range(50)
    ]
    deduped = remove_repeated_lines(make_docs_df(spark, texts))
    assert values(deduped, *RESULT_COLUMNS) == brute_force_line_dedup(texts, 1, 5)
    for key in ("whole", "bucket", "earlier"):
        assert re.search(rf"hashpartitioning\({key}#.*_salt", "".join(written_plans))


def test_remove_repeated_lines_rejects_multiple_edits(spark):
    with pytest.raises(ValueError, match="remove_edited_lines"):
        remove_repeated_lines(table(spark, []), 2)


def test_compares_long_lines_without_truncation(spark):
    line = words(1, 200_000)
    texts = [
        line,
        [*line[:-1], "x"],
        [*line[:777], "x", *line[777:]],
        [*line[:-2], "y", "z"],
    ]
    deduped = remove_repeated_lines(make_docs_df(spark, map(" ".join, texts)))
    assert values(deduped, "doc_id", "n_near", "text = ''") == [
        (0, 0, False),
        (1, 1, True),
        (2, 1, True),
        (3, 0, False),
    ]


@PARAMETRIZE_LINE_DEDUP
def test_handles_edge_cases_and_column_collisions(spark, capsys, remove, max_edits):
    line = prose(1, 8)
    rows = [
        (None, f"{line}\nend"),
        (5, f"{line}\n\n{line} x"),
        (5, f"{line}\n\n{line} x"),
    ]
    docs = with_extra_columns(
        table(spark, [*rows, (1, None), (2, "")]), "doc", "cut", "line", "n_near"
    )
    deduped = remove(docs, max_edits)
    assert values(deduped, *RESULT_COLUMNS, "doc || cut") == [
        (None, "end", 2, 1, 0, "minemine"),
        (1, None, 0, 0, 0, "minemine"),
        (2, "", 0, 0, 0, "minemine"),
        *[(5, f"{line}\n", 2, 0, 1, "minemine")] * 2,
    ]
    assert not uses_python_udf(deduped, capsys)


@PARAMETRIZE_LINE_DEDUP
def test_empty_input_returns_no_rows(spark, remove, max_edits):
    assert remove(table(spark, []), max_edits).collect() == []
