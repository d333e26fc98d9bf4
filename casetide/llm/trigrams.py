"""Prefiltering for regular-expression search with an inverted trigram index (Cox, 2012).

A trigram is three ASCII-lowercased UTF-8 bytes packed into an integer. Patterns are assumed to be
compiled with ``re.ASCII``, so case-insensitive matching applies only to ASCII letters.
"""

import re
from collections.abc import Iterable
from functools import reduce
from re import _parser as syntax
from typing import NamedTuple

import numpy as np

# Expand a subpattern into its exact matches only if there are at most this many.
MAX_EXACT_STRINGS = 16


class TrigramQuery(NamedTuple):
    """A boolean AND or OR query whose terms are trigrams or nested queries."""

    needs_all: bool
    terms: frozenset

    def trigrams(self) -> set[int]:
        """Return all trigrams referenced by the query."""
        trigram_sets = [
            term.trigrams() if isinstance(term, TrigramQuery) else {term}
            for term in self.terms
        ]
        return set().union(*trigram_sets)


MATCH_ALL = TrigramQuery(True, frozenset())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every matching text satisfies, or ``MATCH_ALL`` if no trigram is required."""
    return _as_query(_analyze_concatenation(syntax.parse(pattern, re.ASCII)))


class TrigramIndex:
    """An inverted index mapping the given trigrams to sorted posting lists of text indices."""

    def __init__(self, texts: list[bytes], trigrams: set[int]):
        self._everything = np.arange(len(texts))
        joined = b"\xff".join([*texts, b"\xff\xff"]).lower()
        codes = (
            np.ndarray(max(len(joined) - 3, 0), "<u4", joined, strides=(1,)) & 0xFFFFFF
        )
        is_indexed = np.zeros(2**24, bool)
        is_indexed[list(trigrams)] = True
        offsets = np.flatnonzero(is_indexed[codes])
        text_indices = np.searchsorted(
            np.cumsum([len(text) + 1 for text in texts]), offsets, "right"
        )
        postings = np.unique(codes[offsets].astype(np.int64) << 32 | text_indices)
        self._trigrams, self._texts = np.divmod(postings, 2**32)

    def candidates(self, query: TrigramQuery | int) -> np.ndarray:
        """Return the indices of texts that satisfy a query, via posting list intersection and union."""
        if not isinstance(query, TrigramQuery):
            return self._texts[
                slice(*np.searchsorted(self._trigrams, [query, query + 1]))
            ]
        if query == MATCH_ALL:
            return self._everything
        postings = sorted(map(self.candidates, query.terms), key=len)
        return reduce(np.intersect1d if query.needs_all else np.union1d, postings)


# The result of analyzing a subpattern: the exact set of strings it can match, or else a query.
_MatchInfo = set[bytes] | TrigramQuery


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(True, frozenset(queries) - {MATCH_ALL})


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = frozenset(queries)
    return MATCH_ALL if MATCH_ALL in terms else TrigramQuery(False, terms)


def _as_query(known: _MatchInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known

    def extract_trigrams(text: bytes) -> frozenset[int]:
        return frozenset(
            int.from_bytes(text[i : i + 3], "little") for i in range(len(text) - 2)
        )

    return _any_of(TrigramQuery(True, extract_trigrams(literal)) for literal in known)


def _analyze_concatenation(nodes: Iterable[tuple]) -> _MatchInfo:
    """Expand runs of nodes into exact strings where possible, and AND the queries of all runs."""
    required, exact_strings = [], {b""}
    for info in map(_node, nodes):
        if isinstance(info, TrigramQuery):
            required += [exact_strings, info]
            exact_strings = {b""}
        elif len(exact_strings) * len(info) > MAX_EXACT_STRINGS:
            required.append(exact_strings)
            exact_strings = info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in info
            }
    return (
        _all_of(map(_as_query, [*required, exact_strings]))
        if required
        else exact_strings
    )


def _analyze_alternation(alternatives: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(info, set) for info in alternatives):
        exact_strings = set().union(*alternatives)
        if len(exact_strings) <= MAX_EXACT_STRINGS:
            return exact_strings
    return _any_of(map(_as_query, alternatives))


def _node(node: tuple) -> _MatchInfo:
    match node:
        case (syntax.LITERAL, code_point):
            return {chr(code_point).encode(errors="replace").lower()}
        case (syntax.RANGE, (low, high)) if high - low < MAX_EXACT_STRINGS:
            return _analyze_alternation(
                [_node((syntax.LITERAL, code)) for code in range(low, high + 1)]
            )
        case (syntax.IN, members):
            return _analyze_alternation(list(map(_node, members)))
        case (syntax.BRANCH, (_, branches)):
            return _analyze_alternation(list(map(_analyze_concatenation, branches)))
        case (syntax.SUBPATTERN, (_, flags, _, body)) if not flags & re.UNICODE:
            return _analyze_concatenation(body)
        case (
            syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT,
            (low, high, body),
        ):
            if low > 0:
                return _as_query(_analyze_concatenation([*body] * min(low, 3)))
            return (
                _analyze_alternation([{b""}, _analyze_concatenation(body)])
                if high == 1
                else MATCH_ALL
            )
        case (syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _):
            return {b""}
    return MATCH_ALL
