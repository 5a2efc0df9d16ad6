"""SPDX licence expressions, such as ``MIT OR (GPL-2.0+ WITH Classpath-exception-2.0)``, and what they restrict."""

import re
from typing import NamedTuple

# Restriction score for each license family, from 0 (unrestricted reuse) to 1 (no permission granted).
RESTRICTION_SCORES = {
    "public-domain": 0.0,
    "apache": 0.1,
    "bsd": 0.1,
    "isc": 0.1,
    "mit": 0.1,
    "zlib": 0.1,
    "cc-by": 0.2,
    "epl": 0.4,
    "lgpl": 0.4,
    "mpl": 0.4,
    "cc-by-sa": 0.5,
    "gfdl": 0.5,
    "gpl": 0.6,
    "agpl": 0.7,
    "cc-by-nc": 0.8,
    "cc-by-nd": 0.8,
    "unknown": 0.9,
    "reserved": 1.0,
}
# Identifiers that do not start with their family name.
FAMILY_ALIASES = {"0bsd": "bsd", "cc0": "public-domain", "unlicense": "public-domain"}
# Linking exceptions downgrade a strong copyleft license to weak copyleft.
LINKING_EXCEPTIONS = (
    "autoconf-exception",
    "bison-exception",
    "classpath-exception",
    "gcc-exception",
    "linux-syscall",
)
STRONG_COPYLEFT = {"gpl", "agpl"}

_PRECEDENCE = {"(": 0, "or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[()]|[^\s()]+")
_NAMES = sorted([*RESTRICTION_SCORES, *FAMILY_ALIASES], key=len, reverse=True)
_FAMILY = re.compile(f"({'|'.join(_NAMES)})(?![a-z])")


class LicenseTerms(NamedTuple):
    """An expression's license families and its restriction score under the most permissive alternatives."""

    labels: frozenset[str]
    restriction: float


def evaluate(expression: str) -> LicenseTerms:
    """Evaluate a case-insensitive SPDX expression with precedence WITH > AND > OR. Raise ValueError if malformed."""
    stack: list[str | LicenseTerms] = []
    for token in to_postfix(expression):
        if token not in _PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            stack.append(_apply_exception(left, right))
        else:
            left = _resolve_terms(left)
            right = _resolve_terms(right)
            combine = max if token == "and" else min
            stack.append(
                LicenseTerms(
                    left.labels | right.labels,
                    combine(left.restriction, right.restriction),
                )
            )
    return _resolve_terms(stack.pop())


def to_postfix(expression: str) -> list[str]:
    """Convert to postfix with the shunting-yard algorithm, stopping at trailing text where an operator is expected."""
    output = []
    operator_stack = []
    expects_operand = True
    for token in _TOKEN.findall(expression.lower()):
        if expects_operand and token == "(":
            operator_stack.append(token)
        elif expects_operand:
            if token == ")" or token in _PRECEDENCE:
                raise ValueError(f"a licence is missing before {token!r}")
            output.append(token)
            expects_operand = False
        elif token == ")":
            while operator_stack and operator_stack[-1] != "(":
                output.append(operator_stack.pop())
            if not operator_stack:
                break
            operator_stack.pop()
        elif _PRECEDENCE.get(token):
            while (
                operator_stack and _PRECEDENCE[operator_stack[-1]] >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        else:
            break
    if expects_operand or "(" in operator_stack:
        raise ValueError("the expression is incomplete")
    return output + operator_stack[::-1]


def _resolve_terms(operand: str | LicenseTerms) -> LicenseTerms:
    if not isinstance(operand, str):
        return operand
    family_match = _FAMILY.match(operand)
    label = (
        FAMILY_ALIASES.get(family_match[1], family_match[1])
        if family_match
        else "unknown"
    )
    return LicenseTerms(frozenset([label]), RESTRICTION_SCORES[label])


def _apply_exception(
    license_id: str | LicenseTerms, exception_id: str | LicenseTerms
) -> LicenseTerms:
    if not (isinstance(license_id, str) and isinstance(exception_id, str)):
        raise ValueError("WITH joins one licence and one exception")
    terms = _resolve_terms(license_id)
    if terms.labels <= STRONG_COPYLEFT and exception_id.startswith(LINKING_EXCEPTIONS):
        return LicenseTerms(terms.labels, RESTRICTION_SCORES["lgpl"])
    return terms
