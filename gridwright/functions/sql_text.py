"""Helpers for building expressions as SQL strings.

The polygon predicates use deeply nested lambdas, and the joins repeat long conditions. In those cases,
SQL strings are easier to read than a tree of Column calls and much faster to pass to Spark.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from gridwright.geometry import infer_shape_kind


class SqlBox(NamedTuple):
    """A box whose bounds are SQL expressions."""

    min_x: str
    min_y: str
    max_x: str
    max_y: str

    @classmethod
    def columns(cls, prefix: str = "") -> "SqlBox":
        return cls(*(prefix + name for name in cls._fields))

    @classmethod
    def of(cls, layer: DataFrame) -> "SqlBox":
        """Return each row's bounding box, which is degenerate for points."""
        return (
            cls("x", "y", "x", "y")
            if infer_shape_kind(layer) == "points"
            else cls.columns()
        )

    @property
    def longer_side(self) -> str:
        return f"greatest({self.max_x} - {self.min_x}, {self.max_y} - {self.min_y})"

    def holds(self, x: str, y: str) -> str:
        return f"({x} >= {self.min_x} AND {x} <= {self.max_x} AND {y} >= {self.min_y} AND {y} <= {self.max_y})"

    def contains(self, other: "SqlBox") -> str:
        return (
            f"({other.min_x} >= {self.min_x} AND {other.max_x} <= {self.max_x}"
            f" AND {other.min_y} >= {self.min_y} AND {other.max_y} <= {self.max_y})"
        )

    def meets(self, other: "SqlBox") -> str:
        return (
            f"({self.min_y} <= {other.max_y} AND {self.max_y} >= {other.min_y}"
            f" AND {self.max_x} >= {other.min_x} AND {self.min_x} <= {other.max_x})"
        )

    def shared_with(self, other: "SqlBox") -> "SqlBox":
        funcs = ("greatest", "greatest", "least", "least")
        return SqlBox(
            *(
                f"{func}({left}, {right})"
                for func, left, right in zip(funcs, self, other)
            )
        )

    def open_to_the_right(self) -> "SqlBox":
        """Extend the box to infinity along +x, covering any ray cast in that direction from inside it."""
        return self._replace(max_x="double('Infinity')")


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def sql_double(value: float) -> str:
    """Format a float as a full-precision SQL double. Supports infinite values."""
    return f"double('{value}')"


def nested_if(*cases: tuple[str, str], otherwise: str) -> str:
    """Express ``CASE`` as nested ``IF`` calls, about twice as fast inside a lambda, where Spark skips codegen."""
    return (
        "".join(f"IF({condition}, {value}, " for condition, value in cases)
        + otherwise
        + ")" * len(cases)
    )
