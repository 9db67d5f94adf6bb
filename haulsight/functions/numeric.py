"""Null-safe arithmetic that gives the same results with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulsight.schemas import VALID_RANGES


def rounded_sql(value: str, decimals: int) -> str:
    """Return SQL that scales a double by a power of ten, rounds half to even, and scales back.

    Spark's `round` and `bround` use a double's decimal representation, so they round 0.575 to
    0.58. Like NumPy, this uses the binary value, which is just below 0.575, and gives 0.57.
    """
    return f"rint(({value}) * {10**decimals}) / {10**decimals}"


def percent_sql(numerator: str, denominator: str, decimals: int) -> str:
    """Return SQL for a ratio as a rounded percentage; null when `denominator` is zero."""
    return rounded_sql(f"try_divide({numerator}, {denominator}) * 100", decimals)


def finite_sql(column: str) -> str:
    """Return SQL that casts the column to double, replacing NaN and infinities with null."""
    return f"if(abs(double({column})) < double('inf'), double({column}), null)"


def all_finite(*columns: str) -> Column:
    """Return a predicate that is true when none of the columns is null, NaN or infinite."""
    return F.expr(
        " and ".join(f"{finite_sql(column)} is not null" for column in columns)
    )


def valid_sql(table: str, column: str) -> str:
    """Return SQL that replaces values outside the column's valid range with null."""
    low, high = VALID_RANGES[table][column]
    return f"if({column} between {low} and {high}, {column}, null)"


def wilson_lower_bound(successes: Column, trials: Column, z: float = 1.96) -> Column:
    """Return the Wilson score lower bound for a proportion, without continuity correction."""
    margin = z * F.sqrt(successes * (1 - successes / trials) + z * z / 4)
    return (successes + z * z / 2 - margin) / (trials + z * z)
