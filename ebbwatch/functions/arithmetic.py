"""Arithmetic expressions that behave the same with ANSI mode on or off."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_two_decimals(value: Column) -> Column:
    """Round to two decimals in double precision, applying half-even rounding to `value * 100`."""
    return F.rint(value * 100) / 100


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sqrt_or_null(value: Column) -> Column:
    """Return the square root, or null instead of NaN for negative values."""
    return F.when(value >= 0, F.sqrt(value))


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def double_literal(value: float | None) -> str:
    """Format a value as a SQL double literal without losing precision."""
    return "cast(null as double)" if value is None else f"({float(value)!r}D)"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def linear_combination(weights: Mapping[str, float], intercept: float = 0.0) -> Column:
    """Return the weighted sum of the named columns plus the intercept."""
    terms = [
        f"{quoted(name)} * {double_literal(weight)}" for name, weight in weights.items()
    ]
    return F.expr(" + ".join([*terms, double_literal(intercept)]))
