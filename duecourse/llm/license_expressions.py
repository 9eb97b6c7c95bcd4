"""Parse and evaluate SPDX licence expressions.

Example: ``MIT OR (GPL-2.0+ WITH Classpath-exception-2.0 AND Zlib)``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from duecourse.llm.license_terms import (
    LICENSE_FAMILIES_BY_BURDEN,
    EXCEPTION_BURDEN_FACTOR,
    UNKNOWN_BURDEN,
)

_OPERATOR_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_REGEX = re.compile(
    rb"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?)"
)
_BURDEN_BY_FAMILY = {
    family: burden
    for burden, families in LICENSE_FAMILIES_BY_BURDEN.items()
    for family in families
}


class LicenseTerms(NamedTuple):
    """The burden score and required licences of an expression's least restrictive option."""

    burden: float
    licenses: frozenset[str]


class MalformedExpressionError(ValueError):
    """Raised when an operand or parenthesis is missing or misplaced."""


def get_license_terms(identifier: str) -> LicenseTerms:
    """Look up the terms of a licence by longest prefix match against the known families."""
    parts = identifier.rstrip("+").split("-", 3)
    prefixes = ("-".join(parts[:length]) for length in range(len(parts), 0, -1))
    burden = next(
        (
            _BURDEN_BY_FAMILY[prefix]
            for prefix in prefixes
            if prefix in _BURDEN_BY_FAMILY
        ),
        UNKNOWN_BURDEN,
    )
    return LicenseTerms(burden, frozenset([identifier]))


def to_postfix(text: bytes, start: int = 0) -> list[str]:
    """Convert the expression at ``start`` to lower-case postfix tokens (shunting-yard algorithm).

    Parsing stops at the end of the line, or when a complete expression is followed by other text.
    """
    output = []
    operator_stack = []
    depth = 0
    expect_operand = True
    for token in _tokenize(text, start):
        if expect_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif expect_operand and token != ")" and token not in _OPERATOR_PRECEDENCE:
            output.append(token)
            expect_operand = False
        elif not expect_operand and token in _OPERATOR_PRECEDENCE:
            while (
                operator_stack
                and _OPERATOR_PRECEDENCE.get(operator_stack[-1], 0)
                >= _OPERATOR_PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expect_operand = True
        elif not expect_operand and token == ")" and depth:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth -= 1
        else:
            break
    if expect_operand or depth:
        raise MalformedExpressionError("the expression ends too early")
    return output + operator_stack[::-1]


def evaluate_postfix(postfix: Sequence[str]) -> LicenseTerms:
    """Evaluate a postfix expression to its least restrictive terms.

    OR picks the operand with the lower burden, AND requires both operands, and WITH reduces the
    burden of a single licence.
    """
    stack: list[LicenseTerms] = []
    for index, token in enumerate(postfix):
        if token not in _OPERATOR_PRECEDENCE:
            stack.append(get_license_terms(token))
            continue
        right, left = stack.pop(), stack.pop()
        if token == "or":
            stack.append(right if right.burden < left.burden else left)
        elif token == "and":
            stack.append(
                LicenseTerms(
                    max(left.burden, right.burden), left.licenses | right.licenses
                )
            )
        elif _OPERATOR_PRECEDENCE.keys().isdisjoint(
            operands := postfix[index - 2 : index]
        ):
            stack.append(
                LicenseTerms(
                    left.burden * EXCEPTION_BURDEN_FACTOR,
                    frozenset([" with ".join(operands)]),
                )
            )
        else:
            raise MalformedExpressionError("WITH joins one licence and one exception")
    return stack.pop()


def extract_license_ids(postfix: Sequence[str]) -> set[str]:
    """Return all licence IDs in an expression, including every OR alternative but no exceptions."""
    token_pairs = zip(postfix, [*postfix[1:], None])
    return {
        token
        for token, next_token in token_pairs
        if token not in _OPERATOR_PRECEDENCE and next_token != "with"
    }


def _tokenize(text: bytes, start: int) -> Iterator[str]:
    while match := _TOKEN_REGEX.match(text, start):
        yield match[1].decode().lower()
        start = match.end()
