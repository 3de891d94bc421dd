"""Which trigrams a text must hold for a regular expression to match it.

A query is a list of clauses that must all hold. A clause is a list of
alternatives, of which one must hold: a set of lower-case trigrams that all
occur in the text. A pattern without mandatory trigrams has an empty query.
"""

from __future__ import annotations

import re
from itertools import product

Query = list[list[frozenset[str]]]

_parser = re._parser
MOST_STRINGS = 64


def trigram_query(pattern: str) -> Query:
    """The query of a pattern; lower-cased, so it also holds where case is ignored."""
    clauses: Query = []
    rest = _walk(_parser.parse(pattern), clauses)
    if rest is not None:
        _close(rest, clauses)
    return clauses


def _close(strings: set[str], clauses: Query) -> None:
    """One of these strings must occur: worth a clause if all have trigrams."""
    if all(len(s) >= 3 for s in strings):
        found = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
        # what holds for a smaller set holds for every set around it
        clauses.append(sorted((one for one in found if not any(other < one for other in found)), key=sorted))


def _walk(items, clauses: Query) -> set[str] | None:
    """All strings that a sequence can match, or None if they are too many; then
    the parts that were still exact have become clauses."""
    strings, exact = {""}, True
    for op, value in items:
        found = _strings(op, value, clauses)
        if found is not None and len(strings) * len(found) <= MOST_STRINGS:
            strings = {a + b for a, b in product(strings, found)}
            continue
        _close(strings, clauses)
        exact = False
        strings = found or {""}
    if exact:
        return strings
    _close(strings, clauses)
    return None


def _strings(op, value, clauses: Query) -> set[str] | None:
    name = str(op)
    if name == "LITERAL":
        return {chr(value).lower()}
    if name == "AT":
        return {""}
    if name == "IN" and all(str(kind) == "LITERAL" for kind, _ in value):
        return {chr(code).lower() for _, code in value}
    if name == "SUBPATTERN":
        return _walk(value[-1], clauses)
    if name == "BRANCH":
        # clauses of one branch do not bind the others, so only exact branches count
        branches = [_walk(branch, []) for branch in value[1]]
        return None if None in branches else set().union(*branches)
    if name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
        least, most, body = value
        if least == 0:
            once = _walk(body, [])
            return once | {""} if most == 1 and once is not None else None
        once = _walk(body, clauses)
        if once is not None and least == most == 1:
            return once
        if once is not None:
            _close(once, clauses)
    return None
