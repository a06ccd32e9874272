"""Numeric column expressions for ratings, scores and error metrics."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    signum,
    sqrt,
    when,
    xxhash64,
)

# Bounds of the rating scale.
MIN_STARS = 1.0
MAX_STARS = 5.0


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return (_to_column(value) > -math.inf) & (_to_column(value) < math.inf)


def finite_or_null(value: Column | str) -> Column:
    return when(is_finite(value), _to_column(value))


def is_out_of_range(stars: Column | str) -> Column:
    return ~_to_column(stars).between(MIN_STARS, MAX_STARS)


def clamp(
    score: Column | str, low: float = MIN_STARS, high: float = MAX_STARS
) -> Column:
    """Clamp a score to ``[low, high]``. Null and NaN return null rather than a bound."""
    score = _to_column(score)
    return when(score <= math.inf, greatest(lit(low), least(lit(high), score)))


def quantize(value: Column, decimals: int) -> Column:
    """Round a small number to ``decimals`` places, with ties rounded away from zero.

    The built-in ``round`` converts every value through a decimal string, which dominates the
    cost of computing a table with one row per business pair.
    """
    scale = 10.0**decimals
    return (value * scale + signum(value) * 0.5).try_cast("bigint") / scale


def squared_error(
    prediction: Column | str = "prediction", label: str = "stars"
) -> Column:
    error = _to_column(prediction) - col(label)
    return error * error


def rmse(prediction: Column | str = "prediction", label: str = "stars") -> Column:
    """Return an aggregate expression for the root mean squared error (null for empty input)."""
    return sqrt(avg(squared_error(prediction, label)))


def uniform_hash(*columns: Column | str) -> Column:
    """Hash columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)
