"""Derive the trigrams a text must contain to match a regular expression.

A trigram is three bytes of UTF-8 with ASCII letters lowercased. The analysis follows Cox, "Regular
Expression Matching with a Trigram Index" (2012), using the syntax tree from Python's regex parser.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as codes
from re import _parser as parser
from typing import Any

_MAX_STRINGS = 16
_MAX_CLASS = 6
_ZERO_WIDTH = (codes.AT, codes.ASSERT, codes.ASSERT_NOT)
_REPEATS = (codes.MAX_REPEAT, codes.MIN_REPEAT, codes.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class AllOf:
    parts: tuple["Query", ...]


@dataclass(frozen=True)
class AnyOf:
    parts: tuple["Query", ...]


Query = bytes | AllOf | AnyOf

ANY_TEXT = AllOf(())

# The exact set of strings a subpattern can match (None if too large or unknown), and its query.
_Analysis = tuple[set[bytes] | None, Query]


def trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text in which the pattern matches under ``re.ASCII``.

    Returns ``ANY_TEXT`` if the pattern has no required trigrams.
    """
    return _analyze_sequence(parser.parse(pattern, re.ASCII))[1]


def trigrams_in(query: Query) -> set[bytes]:
    if isinstance(query, bytes):
        return {query}
    return set().union(*map(trigrams_in, query.parts))


def _analyze_sequence(items: Iterable[tuple[Any, Any]]) -> _Analysis:
    """Expand consecutive items into size-limited sets of exact strings and AND their queries."""
    required: list[Query] = []
    exact_set = {b""}
    for opcode, argument in items:
        strings, query = _analyze_item(opcode, argument)
        if strings and len(exact_set) * len(strings) <= _MAX_STRINGS:
            exact_set = {prefix + suffix for prefix in exact_set for suffix in strings}
        else:
            required += [_query_for_strings(exact_set), ANY_TEXT if strings else query]
            exact_set = strings or {b""}
    return None if required else exact_set, _all_of(
        [*required, _query_for_strings(exact_set)]
    )


def _analyze_item(opcode: Any, argument: Any) -> _Analysis:
    if opcode in _ZERO_WIDTH:
        return {b""}, ANY_TEXT
    if opcode is codes.LITERAL or opcode is codes.IN:
        return (
            _expand_char_class(
                argument if opcode is codes.IN else [(opcode, argument)]
            ),
            ANY_TEXT,
        )
    if opcode is codes.ATOMIC_GROUP:
        return _analyze_sequence(argument)
    if opcode is codes.SUBPATTERN and not argument[1] & re.UNICODE:
        return _analyze_sequence(argument[3])
    if opcode is codes.BRANCH:
        strings, queries = zip(*map(_analyze_sequence, argument[1]))
        return set().union(*strings) if all(strings) else None, _any_of(queries)
    if opcode in _REPEATS:
        min_repeats, max_repeats, subpattern = argument
        strings, query = _analyze_sequence(subpattern)
        if min_repeats:
            return None, query
        return strings | {b""} if strings and max_repeats == 1 else None, ANY_TEXT
    return None, ANY_TEXT


def _expand_char_class(members: Iterable[tuple[Any, Any]]) -> set[bytes] | None:
    code_points: list[int] = []
    for opcode, argument in members:
        if opcode is codes.LITERAL:
            code_points.append(argument)
        elif opcode is codes.RANGE and argument[1] - argument[0] < _MAX_CLASS:
            code_points += range(argument[0], argument[1] + 1)
        else:
            return None
    chars = {
        chr(code_point).encode(errors="surrogatepass").lower()
        for code_point in code_points
    }
    return chars if len(chars) <= _MAX_CLASS else None


def _query_for_strings(strings: set[bytes]) -> Query:
    """Build a query matching any of the strings, factoring out common trigrams and dropping
    redundant alternatives whose trigrams are a superset of another's."""
    gram_sets = {
        frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in strings
    }
    minimal_sets = [
        grams for grams in gram_sets if not any(other < grams for other in gram_sets)
    ]
    common = frozenset.intersection(*minimal_sets)
    alternatives = sorted(sorted(grams - common) for grams in minimal_sets)
    return _all_of([*sorted(common), _any_of(map(_all_of, alternatives))])


def _all_of(queries: Iterable[Query]) -> Query:
    parts = _flatten_queries(queries, AllOf)
    return parts[0] if len(parts) == 1 else AllOf(parts)


def _any_of(queries: Iterable[Query]) -> Query:
    parts = _flatten_queries(queries, AnyOf)
    if ANY_TEXT in parts:
        return ANY_TEXT
    return parts[0] if len(parts) == 1 else AnyOf(parts)


def _flatten_queries(queries: Iterable[Query], query_type: type) -> tuple[Query, ...]:
    nested = (
        query.parts if isinstance(query, query_type) else [query] for query in queries
    )
    return tuple(dict.fromkeys(part for parts in nested for part in parts))
