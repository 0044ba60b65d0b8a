"""Reuse restriction scores for licenses and for SPDX expressions with AND, OR and WITH."""

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

# Restriction score per license family, from 0 to 1. Identifiers are resolved by longest prefix match.
RESTRICTION_SCORES = {
    "public-domain": 0.1,
    "cc0": 0.1,
    "unlicense": 0.1,
    "0bsd": 0.1,
    "mit": 0.2,
    "bsd": 0.2,
    "isc": 0.2,
    "zlib": 0.2,
    "apache": 0.25,
    "cc-by": 0.3,
    "mpl": 0.5,
    "epl": 0.5,
    "lgpl": 0.55,
    "cc-by-sa": 0.6,
    "gfdl": 0.6,
    "gpl": 0.7,
    "agpl": 0.8,
    "cc-by-nd": 0.85,
    "cc-by-nc": 0.9,
    "proprietary": 1.0,
}
UNKNOWN_RESTRICTION = 0.75

# A license exception only adds permissions, so WITH scales the restriction score down.
EXCEPTION_FACTOR = 0.8

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")


class LicenseTerms(NamedTuple):
    """An evaluated SPDX expression: its normalized form, license identifiers and restriction score."""

    expression: str
    licenses: frozenset[str]
    restriction: float


def get_license_family(identifier: str, policy: Mapping[str, float]) -> str:
    """Return the longest family name in ``policy`` that prefixes the identifier, e.g. ``gpl`` for ``gpl-2.0+``."""
    matches = (
        family
        for family in policy
        if f"{identifier.rstrip('+')}-".startswith(f"{family}-")
    )
    return max(matches, key=len, default="other")


def restriction(identifier: str, policy: Mapping[str, float]) -> float:
    """Return the restriction score of a single license under ``policy``."""
    return policy.get(get_license_family(identifier, policy), UNKNOWN_RESTRICTION)


def evaluate_expression(
    text: str, policy: Mapping[str, float] = RESTRICTION_SCORES
) -> LicenseTerms | None:
    """Evaluate the lowercase SPDX expression at the start of ``text``, returning ``None`` if it is malformed.

    WITH binds tighter than AND, and AND tighter than OR. OR lets the user choose, so it takes the minimum
    restriction score; AND takes the maximum. Any text after a complete expression is ignored.
    """
    tokens = list(_tokenize_expression(text))
    postfix = _to_postfix(tokens)
    if not postfix:
        return None
    licenses: list[str] = []
    # Each operand is a pair of (restriction score, whether it is a bare identifier).
    stack: list[tuple[float, bool]] = []
    for token in postfix:
        if token not in _PRECEDENCE:
            licenses.append(token)
            stack.append((restriction(token, policy), True))
            continue
        (right, right_is_identifier), (left, left_is_identifier) = (
            stack.pop(),
            stack.pop(),
        )
        if token != "with":
            stack.append(
                (min(left, right) if token == "or" else max(left, right), False)
            )
        elif left_is_identifier and right_is_identifier:
            licenses.pop()
            stack.append((left * EXCEPTION_FACTOR, False))
        else:
            return None
    normalized = " ".join(
        token.upper() if token in _PRECEDENCE else token for token in tokens
    )
    return LicenseTerms(
        normalized.replace("( ", "(").replace(" )", ")"),
        frozenset(licenses),
        stack[0][0],
    )


def _tokenize_expression(text: str) -> Iterator[str]:
    """Yield tokens while operands and operators alternate, stopping at an unmatched closing parenthesis."""
    position, depth, expects_operand = 0, 0, True
    while match := _TOKEN.match(text, position):
        token, position = match[1], match.end()
        depth += (token == "(") - (token == ")")
        if depth < 0 or expects_operand == (token in _PRECEDENCE or token == ")"):
            return
        expects_operand = token in _PRECEDENCE or token == "("
        yield token


def _to_postfix(tokens: list[str]) -> list[str] | None:
    """Convert tokens to postfix (shunting-yard). Return ``None`` if an operand or closing parenthesis is missing."""
    if not tokens or tokens[-1] in _PRECEDENCE:
        return None
    output, operator_stack = [], []
    for token in tokens:
        if token == "(":
            operator_stack.append(token)
        elif token == ")":
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
        else:
            output.append(token)
    return None if "(" in operator_stack else output + operator_stack[::-1]
