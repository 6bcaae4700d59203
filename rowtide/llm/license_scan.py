"""Detect license notices in documents using word-level alignment against templates.

Case, punctuation and line breaks are ignored, so notices inside code comments are still detected.
*Coverage* is the fraction of a template's words that patience alignment matches, in order, within a
window of at most 1.5 times the template's length. Windows missing too many words to reach the
threshold are skipped without alignment. The scan runs within each partition and needs no shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from rowtide.llm.batches import map_texts
from rowtide.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate
from rowtide.llm.patience import Pair, align

_WORD_PATTERN = re.compile(r"[^\W_]+")
_NOTICES_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "coverage": pa.float64(),
        }
    )
)


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return ``doc_id`` and an array of license ``notices`` for each input row.

    Each notice has ``license``, ``start``, ``end`` and ``coverage``. Offsets are end-exclusive code
    points, and notices are sorted by ``start``. Overlaps are resolved by the highest score (matched
    words minus missing words), with ties going to the earlier template.

    Null and empty texts have no notices, and long texts are scanned in full. Duplicate rows are
    reported separately, other columns are ignored, and empty input produces no rows.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("the least coverage must be above 0 and at most 1")
    matchers = [_TemplateMatcher(template, min_coverage) for template in templates]

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_find_notices(text, matchers) for text in texts.to_pylist()],
            _NOTICES_ARROW_TYPE,
        )

    return_type = (
        "array<struct<license: string, start: long, end: long, coverage: double>>"
    )
    return docs.select(
        "doc_id", map_texts("text", scan_batch, return_type).alias("notices")
    )


class _TemplateMatcher:
    def __init__(self, template: LicenseTemplate, min_coverage: float) -> None:
        self.license = template.license
        self.words = _words(template.text)
        self._counts = Counter(self.words)
        self._required = set(_words(template.required))
        if not self.words or not self._required <= self._counts.keys():
            raise ValueError(
                f"a template of {self.license} lacks its required words, or has none"
            )
        self._needed = math.ceil(round(min_coverage * len(self.words), 9))
        self._slack = len(self.words) // 2

    def may_match(self, vocabulary: set[str]) -> bool:
        if not self._required <= vocabulary:
            return False
        return (
            sum(n for word, n in self._counts.items() if word in vocabulary)
            >= self._needed
        )

    def matches(self, words: list[str]) -> Iterator[list[Pair]]:
        """Yield the alignment of each notice in ``words``, from left to right."""
        min_start = 0
        for start in self._promising_starts(words):
            if start >= min_start and (pairs := self._aligned(words, start)):
                # The first matching window may truncate the notice, so retry with a centred one.
                text_pos, template_pos = pairs[len(pairs) // 2]
                centred_start = max(
                    min_start, text_pos - template_pos - self._slack // 2
                )
                pairs = max(pairs, self._aligned(words, centred_start), key=len)
                min_start = pairs[-1][0] + 1
                yield pairs

    def _promising_starts(self, words: list[str]) -> Iterator[int]:
        """Yield the start of each sliding window with enough template words, ignoring order."""
        window_size = len(self.words) + self._slack
        missing_counts = dict(self._counts)
        n_matched = 0
        for start in range(1 - window_size, len(words)):
            last = start + window_size - 1
            if last < len(words) and words[last] in missing_counts:
                n_matched += missing_counts[words[last]] > 0
                missing_counts[words[last]] -= 1
            if start >= 0 and words[start] in missing_counts:
                if n_matched >= self._needed:
                    yield start
                missing_counts[words[start]] += 1
                n_matched -= missing_counts[words[start]] > 0

    def _aligned(self, words: list[str], start: int) -> list[Pair]:
        window = words[start : start + len(self.words) + self._slack]
        pairs = align(window, self.words) if self._required.issubset(window) else []
        if len(pairs) < self._needed or self._required - {
            self.words[j] for _, j in pairs
        }:
            return []
        return [(start + i, j) for i, j in pairs]


def _words(text: str) -> list[str]:
    return [word.lower() for word in _WORD_PATTERN.findall(text)]


def _find_notices(
    text: str, matchers: Sequence[_TemplateMatcher]
) -> list[tuple[str, int, int, float]]:
    words = _words(text)
    vocabulary = set(words)
    candidates = [
        (m, pairs)
        for m in matchers
        if m.may_match(vocabulary)
        for pairs in m.matches(words)
    ]
    if not candidates:
        return []

    spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
    used_positions = set()
    notices = []
    for matcher, pairs in sorted(
        candidates, key=lambda hit: len(hit[0].words) - 2 * len(hit[1])
    ):
        first, last = pairs[0][0], pairs[-1][0]
        if used_positions.isdisjoint(i for i, _ in pairs):
            used_positions.update(i for i, _ in pairs)
            coverage = len(pairs) / len(matcher.words)
            notices.append((matcher.license, spans[first][0], spans[last][1], coverage))
    return sorted(notices, key=lambda notice: notice[1])
