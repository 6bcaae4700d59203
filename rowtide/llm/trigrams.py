"""Prefilter a regular-expression search to the texts that contain its required trigrams.

See Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are three bytes of
UTF-8 with A to Z lowercased, so one index serves patterns with and without ``(?i)``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

import numpy as np

from rowtide.llm.batches import lengths_to_offsets

# A subpattern that can match more strings than this is not expanded into an exact set.
_MAX_EXACT_SET_SIZE = 16


@dataclass(frozen=True)
class AndQuery:
    parts: frozenset[Query]


@dataclass(frozen=True)
class OrQuery:
    parts: frozenset[Query]


type Query = bytes | AndQuery | OrQuery

MATCH_ALL = AndQuery(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Return a query that every matching text satisfies, or ``MATCH_ALL`` if no trigram is required."""
    return _to_query(_analyze_sequence(syntax.parse(pattern, re.ASCII)))


def trigrams_in(query: Query) -> set[bytes]:
    return (
        {query}
        if isinstance(query, bytes)
        else set().union(*map(trigrams_in, query.parts))
    )


class TrigramIndex:
    """Inverted index from each given trigram to the sorted indices of the texts that contain it."""

    def __init__(self, texts: Sequence[bytes], trigrams: Iterable[bytes]) -> None:
        self._all_texts = np.arange(len(texts))
        offsets = lengths_to_offsets([len(text) for text in texts])
        data = np.frombuffer(b"".join(texts).lower(), np.uint8).astype(np.int32)
        codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        is_indexed = np.zeros(1 << 24, bool)
        is_indexed[[int.from_bytes(trigram) for trigram in trigrams]] = True

        positions = np.flatnonzero(is_indexed[codes])
        text_indices = np.searchsorted(offsets, positions, "right") - 1
        entries = codes[positions].astype(np.int64) << 32 | text_indices
        self._entries = np.unique(entries[positions + 3 <= offsets[text_indices + 1]])

    def candidates(self, query: Query) -> np.ndarray:
        """Return the indices of the texts that satisfy ``query``."""
        match query:
            case AndQuery(parts):
                return reduce(
                    np.intersect1d, map(self.candidates, parts), self._all_texts
                )
            case OrQuery(parts):
                return reduce(np.union1d, map(self.candidates, parts))
        base_key = int.from_bytes(query) << 32
        start, end = np.searchsorted(self._entries, [base_key, base_key + (1 << 32)])
        return self._entries[start:end] - base_key


def _analyze_sequence(nodes: Iterable[tuple]) -> set[bytes] | Query:
    """Return the exact set of strings that ``nodes`` match in sequence, or a query if it is too large."""
    required, exact_set = [], {b""}
    for part in _parts(nodes):
        if not isinstance(part, set):
            required += [_to_query(exact_set), part]
            exact_set = {b""}
        elif len(exact_set) * len(part) > _MAX_EXACT_SET_SIZE:
            required.append(_to_query(exact_set))
            exact_set = part
        else:
            exact_set = {prefix + suffix for prefix in exact_set for suffix in part}
    return _and_query([*required, _to_query(exact_set)]) if required else exact_set


def _parts(nodes: Iterable[tuple]) -> Iterator[set[bytes] | Query]:
    for node in nodes:
        match node:
            case syntax.LITERAL, code:
                yield {_fold_case(code)}
            case syntax.IN, members if all(
                kind is syntax.LITERAL for kind, _ in members
            ):
                yield {_fold_case(code) for _, code in members}
            case syntax.SUBPATTERN, (_, flags, _, body) if not flags & re.UNICODE:
                yield from _parts(body)
            case syntax.BRANCH, (_, branches):
                options = [_analyze_sequence(branch) for branch in branches]
                all_exact = all(isinstance(option, set) for option in options)
                yield (
                    set().union(*options)
                    if all_exact
                    else _or_query(map(_to_query, options))
                )
            case ((syntax.MAX_REPEAT | syntax.MIN_REPEAT), (0, 1, body)):
                option = _analyze_sequence(body)
                yield option | {b""} if isinstance(option, set) else MATCH_ALL
            case (
                (syntax.MAX_REPEAT | syntax.MIN_REPEAT),
                (min_count, max_count, body),
            ):
                n_unrolled = min(min_count, 3)
                yield from _parts(list(body) * n_unrolled)
                if max_count > n_unrolled:
                    yield MATCH_ALL
            case ((syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT), _):
                yield {b""}
            case _:
                yield MATCH_ALL


def _fold_case(code: int) -> bytes:
    return chr(code).encode(errors="surrogatepass").lower()


def _to_query(part: set[bytes] | Query) -> Query:
    if not isinstance(part, set):
        return part
    return _or_query(
        _and_query(text[i : i + 3] for i in range(len(text) - 2)) for text in part
    )


def _and_query(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries) - {MATCH_ALL}
    return next(iter(parts)) if len(parts) == 1 else AndQuery(parts)


def _or_query(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else OrQuery(parts)
