"""Dot products of doubles that avoid catastrophic cancellation, as SQL strings (see ``sql_text``)."""

from collections.abc import Sequence

# 2 ** 27 + 1. Multiplying by it splits a double into two halves whose products are exact.
_SPLITTER = "134217729D"


def dot_product(left: Sequence[str], right: Sequence[str]) -> str:
    """Return the dot product, accurate to the last two bits unless a product overflows or underflows.

    The sign is exact. Each product is split into two doubles that sum to it exactly (Dekker, 1971). These are
    added in order of decreasing magnitude using doubly compensated summation (Priest, 1992).
    """
    product_and_error = (
        f"array(factor * cofactor, {_product_error('factor', 'cofactor')})"
    )
    terms = f"flatten(zip_with(array({', '.join(left)}), array({', '.join(right)}), (factor, cofactor) -> {product_and_error}))"
    sorted_terms = f"sort_array(transform({terms}, part -> named_struct('size', abs(part), 'value', part)), false).value"
    initial_sum = "named_struct('high', 0D, 'low', 0D)"
    return f"aggregate({sorted_terms}, {initial_sum}, (so_far, term) -> {_add_double_double('so_far.high', 'so_far.low', 'term')}).high"


def _product_error(a: str, b: str) -> str:
    a_high, b_high = (
        f"({value} * {_SPLITTER} - ({value} * {_SPLITTER} - {value}))"
        for value in (a, b)
    )
    a_low = f"({a} - {a_high})"
    b_low = f"({b} - {b_high})"
    return f"{a_high} * {b_high} - {a} * {b} + {a_high} * {b_low} + {a_low} * {b_high} + {a_low} * {b_low}"


def _add_double_double(high: str, low: str, term: str) -> str:
    compensated_term = f"({low} + {term})"
    total = f"({compensated_term} + {high})"
    error = f"(({term} - ({compensated_term} - {low})) + ({compensated_term} - ({total} - {high})))"
    return f"named_struct('high', {total} + {error}, 'low', {error} - (({total} + {error}) - {total}))"
