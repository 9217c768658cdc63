"""Spark SQL expression builders for literals and numeric checks."""

from collections.abc import Iterable


def text(value: str) -> str:
    """Build an escaped string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float) -> str:
    """Build a double literal with full precision."""
    return f"double('{float(value)!r}')"


def array(elements: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(elements)})"


def is_finite(*values: str) -> str:
    """Build a predicate that is true if no value is null, NaN or infinite, and false or null otherwise."""
    # x * 0 equals 0 only for finite x. A single sum generates far less code than a separate check per value.
    return "(" + " + ".join(f"{value} * 0" for value in values) + " = 0)"


def all_finite(array_expr: str) -> str:
    """Build the equivalent of ``is_finite`` for the elements of an array, which must not be empty."""
    # A null element makes array_contains return null, and NaN sorts above infinity.
    return f"(NOT array_contains({array_expr}, float('-inf')) AND array_max({array_expr}) < float('inf'))"


def is_finite_vector(vector: str, width: int | str) -> str:
    """Check that an array has exactly ``width`` elements, all finite. Never evaluates to null."""
    return f"((size({vector}) = {width} AND {all_finite(vector)}) IS TRUE)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Compute ``numerator / denominator``, or 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide(double({numerator}), {denominator}), 0D)"


def to_epoch_micros(timestamp: str) -> str:
    """Convert a timestamp without time zone to microseconds since the Unix epoch."""
    return f"timestampdiff(MICROSECOND, timestamp_ntz '1970-01-01', {timestamp})"


def argmax(values: str) -> str:
    """Return the zero-based index of the first maximum in an array."""
    return f"int(array_position({values}, array_max({values})) - 1)"


def pushdown_barrier(**columns: str) -> str:
    """Build a select expression that adds expensive columns without downstream filters recomputing them.

    Spark pushes a filter through a plain projection by inlining the projected expressions, but does
    not push a filter on generated columns through a generator.
    """
    fields = ", ".join(f"{expr} AS {name}" for name, expr in columns.items())
    return f"inline(array(struct({fields})))"
