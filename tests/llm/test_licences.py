"""Tests for licence detection against brute-force Dice similarity over all passages."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import pytest

from nearwake.llm.licence_texts import TEMPLATES
from nearwake.llm.licences import scan_licences
from tests.llm.corpus import (
    collect_column,
    make_docs_df,
    prose,
    table,
    with_extra_columns,
)


def max_dice_similarity(text: str, template: str) -> float:
    template_bigrams = set(pairwise(template.split()))
    bigrams = list(pairwise(text.split()))
    passages = (
        set(bigrams[start:end])
        for start, end in combinations(range(len(bigrams) + 1), 2)
    )
    return max(
        (
            2 * len(p & template_bigrams) / (len(p) + len(template_bigrams))
            for p in passages
        ),
        default=0,
    )


def names(df) -> list[list[str]]:
    return [
        [match["licence"] for match in matches]
        for matches in collect_column(df, "licences")
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.7])
def test_size_filter_has_no_false_negatives(spark, threshold):
    rng = random.Random(2)
    template = "a b c d a c e b"
    texts = [" ".join(rng.choices("abcde", k=rng.randint(0, 60))) for _ in range(400)]
    expected = [
        [score] if (score := max_dice_similarity(text, template)) >= threshold else []
        for text in texts
    ]
    assert 3 < sum(map(len, expected)) < 390
    actual = collect_column(
        scan_licences(make_docs_df(spark, texts), [("X", template)], threshold),
        "licences",
    )
    assert [[match["dice"] for match in matches] for matches in actual] == expected


def test_each_template_matches_only_its_own_licence(spark):
    texts = [
        f"{prose(1)}\n# {template.upper()}\n{prose(2)}" for _, template in TEMPLATES
    ]
    assert names(scan_licences(make_docs_df(spark, texts))) == [
        [name] for name, _ in TEMPLATES
    ]


def test_detects_exact_and_reworded_notices_with_offsets(spark):
    reworded = max(
        (template for name, template in TEMPLATES if name == "MIT"), key=len
    ).replace("merge, ", "")
    notice = "Licenced under CC BY-SA 4.0"
    text = f"🙂 {prose(1, 150_000)} {reworded} {prose(2)} ({notice})"
    exact, fuzzy = collect_column(
        scan_licences(make_docs_df(spark, [text])), "licences"
    )[0]
    assert (exact["licence"], text[exact["start"] : exact["end"]]) == (
        "CC-BY-SA-4.0",
        notice,
    )
    assert fuzzy["licence"] == "MIT" and 0.95 < fuzzy["dice"] < 1


def test_handles_edge_cases_and_column_collisions(spark):
    rows = [(1, None), (2, ""), (3, "MIT"), (4, "a licence under the table")]
    docs = table(spark, rows + [(5, "All rights reserved. " * 3)] * 2)
    scanned = scan_licences(with_extra_columns(docs, "licences", "dice"))
    assert names(scanned) == [[]] * 4 + [["LicenseRef-All-Rights-Reserved"]] * 2
    assert names(scan_licences(docs, [("B", "all rights"), ("A", "all rights")]))[
        -1
    ] == ["A"]
    assert scan_licences(table(spark, [])).collect() == []


def test_distinguishes_variants_and_versions_in_non_template_text(spark):
    two_clauses = next(
        template for _, template in TEMPLATES if template.startswith("Redistribution")
    )
    third_clause = """3. Neither the name of the University nor the names of its contributors may be
        used to endorse or promote products derived from this software without specific prior
        written permission."""
    header = """This library is free software; you can redistribute it and/or modify it under the
        terms of the GNU {} Public License as published by the Free Software Foundation; either
        version {} of the License, or (at your option) any later version."""
    cases = {
        f"{two_clauses} {third_clause}": ["BSD-3-Clause"],
        f"{two_clauses} THIS SOFTWARE IS PROVIDED AS IS": ["BSD-2-Clause"],
        header.format("Library General", "2"): ["LGPL-2.0"],
        header.format("Lesser General", "2"): ["LGPL-unknown"],
        header.format("General", "3.0"): ["GPL-3.0"],
        header.format("Imaginary General", "3"): [],
        "Released under the GNU General Public License.": ["GPL-unknown"],
        "Licensed under CC BY-SA 3.0": ["CC-BY-SA-unknown"],
        "Licensed under the Apache License, Version 1.1": ["Apache-unknown"],
        "SPDX-License-Identifier: LGPL-2.0-or-later": ["LGPL-2.0"],
        "é SPDX-License-Identifier: (MIT OR Apache-2.0) for all": ["MIT", "Apache-2.0"],
        "They studied at Harvard or MIT.": [],
    }
    assert names(scan_licences(make_docs_df(spark, cases))) == list(cases.values())
