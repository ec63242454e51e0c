"""Derive the trigrams a text must contain to match a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Patterns are parsed with Python's ``re``
parser. Unsupported constructs are assumed to match anything, so a query has no false negatives. The parser is
a private API: if it changes incompatibly, rules fall back to a full scan and a warning is logged.
"""

import logging
import re
from collections.abc import Iterable

from reelmine.llm.kernels.trigrams import TrigramQuery

log = logging.getLogger(__name__)

MATCH_ALL = TrigramQuery()

# Maximum number of literal strings to enumerate for a subpattern.
_MAX_STRINGS = 8

# Analysis result for a subpattern: every string it can match (lowercased), or a query that all matches satisfy.
_LiteralsOrQuery = set[bytes] | TrigramQuery


def build_trigram_query(pattern: re.Pattern) -> TrigramQuery:
    """Build a query satisfied by every text containing a match for ``pattern``, which must use ``re.ASCII``."""
    if not pattern.flags & re.ASCII:
        raise ValueError(
            "the index folds only ASCII letters, so the pattern must be compiled with re.ASCII"
        )
    try:
        return _as_query(
            _analyze_sequence(re._parser.parse(pattern.pattern, pattern.flags))
        )
    except (AttributeError, LookupError, TypeError, ValueError) as error:
        log.warning(
            "%r could not be analysed and will scan all texts: %r",
            pattern.pattern,
            error,
        )
        return MATCH_ALL


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True,
        frozenset().union(
            *(query.terms if query.needs_all else {query} for query in queries)
        ),
    )


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = frozenset(queries)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return (
        next(iter(alternatives))
        if len(alternatives) == 1
        else TrigramQuery(False, alternatives)
    )


def _as_query(known: _LiteralsOrQuery) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        TrigramQuery(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in known
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> _LiteralsOrQuery:
    required, literals = [], {b""}
    for node_result in (_analyze_node(*node) for node in nodes):
        if isinstance(node_result, TrigramQuery):
            required += [_as_query(literals), node_result]
            literals = {b""}
        elif len(literals) * len(node_result) > _MAX_STRINGS:
            required.append(_as_query(literals))
            literals = node_result
        else:
            literals = {left + right for left in literals for right in node_result}
    return _all_of([*required, _as_query(literals)]) if required else literals


def _merge_alternatives(branches: list[_LiteralsOrQuery]) -> _LiteralsOrQuery:
    if (
        all(isinstance(branch, set) for branch in branches)
        and len(literals := set().union(*branches)) <= _MAX_STRINGS
    ):
        return literals
    return _any_of(map(_as_query, branches))


def _analyze_node(opcode, argument) -> _LiteralsOrQuery:
    match opcode.name:
        case "LITERAL" if argument != ord("\N{REPLACEMENT CHARACTER}"):
            return {chr(argument).encode(errors="surrogatepass").lower()}
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return {b""}
        case "IN":
            return _merge_alternatives([_analyze_node(*member) for member in argument])
        case "BRANCH":
            return _merge_alternatives(
                [_analyze_sequence(branch) for branch in argument[1]]
            )
        case "SUBPATTERN" if not argument[1] & re.UNICODE:
            return _analyze_sequence(argument[-1])
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            min_repeats, max_repeats, body = argument
            if min_repeats:
                return _as_query(_analyze_sequence(body))
            return (
                _merge_alternatives([{b""}, _analyze_sequence(body)])
                if max_repeats == 1
                else MATCH_ALL
            )
    return MATCH_ALL
