"""Patience diff alignment of two word sequences."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

type Pair = tuple[int, int]


def align(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return ``(text index, template index)`` pairs of matching words, increasing in both indices.

    Words that occur once in each sequence and in the same relative order become anchors. Each gap
    between anchors is then aligned the same way, since more words are unique within a gap.
    """
    start, end = (-1, -1), (len(text), len(template))
    matches, gaps = [], [(start, end)]
    while gaps:
        (i, j), (m, n) = low, high = gaps.pop()
        # Extend each anchor over adjacent matching words, whether or not they are unique.
        while (
            low != start and i + 1 < m and j + 1 < n and text[i + 1] == template[j + 1]
        ):
            i, j = i + 1, j + 1
            matches.append((i, j))
        while (
            high != end and i + 1 < m and j + 1 < n and text[m - 1] == template[n - 1]
        ):
            m, n = m - 1, n - 1
            matches.append((m, n))
        gap_anchors = _find_anchors(text[i + 1 : m], template[j + 1 : n])
        if anchors := [(i + 1 + a, j + 1 + b) for a, b in gap_anchors]:
            matches += anchors
            gaps += pairwise([(i, j), *anchors, (m, n)])
    return sorted(matches)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence of ``pairs`` with increasing second elements (patience sorting)."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    longest = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        longest.append(pair)
    return longest[::-1]


def _find_anchors(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    text_freq = Counter(text)
    template_freq = Counter(template)
    unique = {
        word: j
        for j, word in enumerate(template)
        if text_freq[word] == template_freq[word] == 1
    }
    if unique:
        return longest_increasing_subsequence(
            [(i, unique[w]) for i, w in enumerate(text) if w in unique]
        )
    # No word is unique (e.g. a repeated license notice), so anchor on the rarest shared word.
    shared = [word for word in template_freq if word in text_freq]
    rarest = min(
        shared, key=lambda word: text_freq[word] * template_freq[word], default=None
    )
    return [] if rarest is None else [(text.index(rarest), template.index(rarest))]
