"""Trigrams that any match of a regular expression must contain.

``mandatory_trigrams`` turns a pattern into alternatives, each a set of
lower-case trigrams that occur together in every text that the pattern can
match.  No alternatives means that the pattern demands none, so all texts
have to be searched.
"""

from __future__ import annotations

from re import _constants as op
from re import _parser

#: Alternatives beyond this number are cut short: their trigrams are demanded no further.
MOST_STRINGS = 64

Query = list[frozenset[str]]


def _both(a: Query, b: Query) -> Query:
    if not a or not b:
        return a or b
    return _simple([x | y for x in a for y in b]) if len(a) * len(b) <= MOST_STRINGS else a


def _simple(query: Query) -> Query:
    """Drop alternatives that demand more than another one does."""
    unique = set(query)
    return sorted((x for x in unique if not any(y < x for y in unique)), key=sorted)


def _of_strings(strings: set[str]) -> Query:
    found = [frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings]
    return _simple(found) if all(found) else []


def _strings(items) -> set[str] | None:
    """All strings that a short sequence can match, or None if they are too many."""
    found = {""}
    for kind, value in items:
        if kind is op.LITERAL:
            options = {chr(value).lower()}
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
            options = {chr(v).lower() for _, v in value}
        elif kind is op.SUBPATTERN:
            options = _strings(value[-1])
        elif kind is op.BRANCH:
            parts = [_strings(branch) for branch in value[1]]
            options = None if any(p is None for p in parts) else set().union(*parts)
        elif kind is op.AT:
            options = {""}
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT) and value[1] != op.MAXREPEAT and value[1] <= 4:
            one = _strings(value[2])
            options = None if one is None else set()
            if one is not None:
                for n in range(value[0], value[1] + 1):
                    power = {""}
                    for _ in range(n):
                        power = {a + b for a in power for b in one}
                    options |= power
        else:
            options = None
        if options is None or len(found) * len(options) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in options}
    return found


def _sequence(items) -> Query:
    query: Query = []
    run: list = []
    for item in [*items, None]:
        if item is not None and _strings([*run, item]) is not None:
            run.append(item)
            continue
        query = _both(query, _of_strings(_strings(run) or {""}))
        run = []
        if item is None:
            break
        kind, value = item
        if _strings([item]) is not None:
            run = [item]
        elif kind is op.SUBPATTERN:
            query = _both(query, _sequence(value[-1]))
        elif kind is op.BRANCH:
            parts = [_sequence(branch) for branch in value[1]]
            query = _both(query, _simple(sum(parts, [])) if all(parts) else [])
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT) and value[0] > 0:
            query = _both(query, _sequence(value[2]))
    return query


def mandatory_trigrams(pattern: str) -> Query:
    """Alternatives of lower-case trigrams, one of which every match contains whole."""
    return _sequence(_parser.parse(pattern))
