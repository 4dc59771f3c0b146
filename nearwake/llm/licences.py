"""Licence detection using the Dice coefficient over word bigrams.

A notice is usually a small part of its document, so each template is scored against its
best-matching passage. For bigram sets P and T, Dice is 2|P & T| / (|P| + |T|). It can reach a
threshold t only if both |P| and |P & T| are at least |T| t / (2 - t), and |P| is at most
|T| (2 - t) / t. The lower bound prunes nearly all templates before any passage is scored, and the
upper bound limits the size of candidate passages.

Related licences differ by only a word or two, which barely affects the coefficient. A passage must
therefore also contain the exact words that its template marks as the name and version.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame

from nearwake.llm.batches import map_texts
from nearwake.llm.licence_texts import TEMPLATES

Bigram = tuple[str, str]

UNKNOWN_VERSION = "unknown"

_VERSION_POINT = re.compile(rb"\.(?<=[0-9]\.)(?:(0\b)|(?=[0-9]))")
_TAG = re.compile(
    r"spdx-license-identifier:[ (]*+([\w.+-]++(?:[ )]++(?:or|and)[ (]++[\w.+-]++)*+)"
)
_IDENTIFIER = re.compile(
    r"(?i)\b(?!or\b|and\b)(\w[\w.-]*?)(?:-only|-or-later|\+)?\.?(?![\w.+-])"
)
_WORD = re.compile(r"[^\W_]+")
_PADDED_WORD = re.compile(rf"{_WORD.pattern}\0*")
_ROUNDING_MARGIN = 1e-9


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.85,
) -> DataFrame:
    """Add a ``licences`` array of matches: ``licence``, ``dice``, ``start`` and exclusive ``end``.

    ``templates`` holds (licence name, template text) pairs. Texts and templates are split into
    alphanumeric tokens, with ASCII letters lowercased and "licence" normalised to "license". A
    template is a candidate if a passage scores at least ``threshold`` and contains the name marked
    in square brackets. If the version marked in angle brackets is missing, only the licence family
    is reported, as in ``GPL-unknown``. SPDX tags need no template: their identifiers are reported
    directly.

    Overlapping passages are ranked by the number of matched template bigrams, with ties broken by
    known version, Dice score, then name. Each licence is listed once, in descending ``dice`` order.
    Offsets are in code points.

    Null, empty and single-word texts have no matches, and empty input gives empty output. Each row
    is scanned independently and in full, without a shuffle.
    """
    result_schema = (
        "array<struct<licence: string, dice: double, start: bigint, end: bigint>>"
    )
    return docs.withColumn(
        "licences", map_texts(_Catalogue(templates, threshold).match, result_schema)
    )


def normalise(raw: bytes) -> str:
    """Normalise case and spelling while preserving character offsets.

    A version such as 2.1 becomes a single token, and 2.0 becomes the token 2 padded with NULs.
    """
    normalised = raw.lower().replace(b"licenc", b"licens")
    versions_joined = _VERSION_POINT.sub(
        lambda match: b"\0\0" if match[1] else b"p", normalised
    )
    return versions_joined.decode(errors="replace")


def _tokenize(text: str) -> list[str]:
    return _WORD.findall(normalise(text.encode()))


class _Match(NamedTuple):
    licence: str
    dice: float
    start: int
    end: int


class _Template:
    """A licence template's bigrams and its required name and version phrases."""

    def __init__(self, licence: str, text: str):
        self._licence = licence
        self.bigrams = frozenset(pairwise(_tokenize(text)))
        # A version matches only when preceded by the same word as in the template.
        self._names, self._versions = (
            [f" {' '.join(_tokenize(phrase))} " for phrase in re.findall(pattern, text)]
            for pattern in (r"\[.*?\]", r"\S+\s+<.*?>")
        )

    def licence_of(self, passage: Sequence[str]) -> str | None:
        passage_text = f" {' '.join(passage)} "
        if not all(name in passage_text for name in self._names):
            return None
        if all(version in passage_text for version in self._versions):
            return self._licence
        return _with_unknown_version(self._licence)


def _with_unknown_version(licence: str) -> str:
    return f"{licence.rpartition('-')[0] or licence}-{UNKNOWN_VERSION}"


def _find_spdx_matches(raw: bytes) -> Iterator[_Match]:
    """Yield a match for each licence identifier in the text's SPDX tags."""
    if b"spdx-" in (lowered := raw.lower()):
        text = raw.decode(errors="replace")
        for tag in _TAG.finditer(lowered.decode(errors="replace")):
            for identifier in _IDENTIFIER.finditer(text, *tag.span(1)):
                yield _Match(identifier[1], 1.0, *identifier.span())


class _Catalogue:
    def __init__(self, templates: Sequence[tuple[str, str]], threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, not {threshold}"
            )
        self._threshold = threshold
        self._least_ratio = threshold / (2 - threshold) * (1 - _ROUNDING_MARGIN)
        self._templates = [_Template(licence, text) for licence, text in templates]
        self._holders: dict[Bigram, list[int]] = defaultdict(list)
        for i, template in enumerate(self._templates):
            for bigram in template.bigrams:
                self._holders[bigram].append(i)
        self._known = frozenset(self._holders)

    def match(self, raw: bytes) -> list[_Match]:
        non_overlapping: list[_Match] = []
        for match in self._candidates(normalise(raw)):
            if all(
                match.end <= other.start or other.end <= match.start
                for other in non_overlapping
            ):
                non_overlapping.append(match)
        best_matches: dict[str, _Match] = {}
        for match in sorted(
            [*_find_spdx_matches(raw), *non_overlapping], key=lambda match: -match.dice
        ):
            best_matches.setdefault(match.licence, match)
        superseded = {
            _with_unknown_version(name)
            for name in best_matches
            if not name.endswith(UNKNOWN_VERSION)
        }
        return [match for name, match in best_matches.items() if name not in superseded]

    def _candidates(self, text: str) -> list[_Match]:
        """Return the best match per qualifying template, in priority order for resolving overlaps."""
        words = _WORD.findall(text)
        shared_bigrams = self._known.intersection(pairwise(words))
        candidates = []
        for i, n_shared in Counter(
            i for bigram in shared_bigrams for i in self._holders[bigram]
        ).items():
            template = self._templates[i]
            if n_shared >= len(template.bigrams) * self._least_ratio:
                dice, first, last = self._best_passage(
                    list(pairwise(words)), template.bigrams
                )
                passage = words[first : last + 2]
                if dice >= self._threshold and (
                    licence := template.licence_of(passage)
                ):
                    n_matched = len(template.bigrams.intersection(pairwise(passage)))
                    is_unknown_version = licence.endswith(UNKNOWN_VERSION)
                    candidates.append(
                        (-n_matched, is_unknown_version, -dice, licence, first, last)
                    )
        word_spans = (
            [word.span() for word in _PADDED_WORD.finditer(text)] if candidates else []
        )
        return [
            _Match(licence, -neg_dice, word_spans[first][0], word_spans[last + 1][1])
            for _, _, neg_dice, licence, first, last in sorted(candidates)
        ]

    def _best_passage(
        self, bigrams: list[Bigram], template_bigrams: frozenset
    ) -> tuple[float, int, int]:
        """Return the highest Dice coefficient of any bigram window, with its first and last index.

        Adding a template bigram never lowers the coefficient, so windows need only end where a run
        of template bigrams ends. ``last_seen`` orders the distinct bigrams by last occurrence, so
        iterating over it in reverse gives the bigram sets of all windows with that end.
        """
        max_size = int(len(template_bigrams) / self._least_ratio)
        in_template = [*(bigram in template_bigrams for bigram in bigrams), False]
        last_seen: dict[Bigram, int] = {}
        best = (0.0, 0, 0)
        for last, bigram in enumerate(bigrams):
            last_seen.pop(bigram, None)
            last_seen[bigram] = last
            if in_template[last] and not in_template[last + 1]:
                n_shared = 0
                for size, first in enumerate(
                    islice(reversed(last_seen.values()), max_size), 1
                ):
                    n_shared += in_template[first]
                    if (dice := 2 * n_shared / (size + len(template_bigrams))) > best[
                        0
                    ]:
                        best = (dice, first, last)
        return best
