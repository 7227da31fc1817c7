"""Predicates and parsers for doubles, guarding against Spark ordering NaN above every number."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INFINITY = float("inf")

# Stricter than Spark's cast, which also accepts whitespace, '1d', hexadecimal and 'infinity'.
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_finite(value: Column) -> Column:
    """Check whether ``value`` is neither NaN nor infinite."""
    return F.abs(value) < _INFINITY


def is_above(value: Column, threshold: float = 0.0) -> Column:
    """Check whether ``value`` is greater than ``threshold``. Always false for NaN."""
    return (value > threshold) & ~F.isnan(value)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def non_negative_or_null(value: Column) -> Column:
    """Replace negative values with null."""
    return F.when(value >= 0, value)


def parse_decimal(text: Column) -> Column:
    """Parse decimal or scientific notation as a double, returning null for any other text."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_sample_value(text: Column) -> Column:
    """Parse a value in the telemetry store's format: a decimal, ``NaN``, ``+Inf`` or ``-Inf``."""
    is_valid = text.rlike(_DECIMAL_PATTERN) | text.isin("NaN", "+Inf", "-Inf")
    return F.when(is_valid, text.try_cast("double"))
