"""Numeric expressions that return null instead of raising on invalid prices."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Threshold comparisons ignore differences up to this size as floating-point error.
TOLERANCE = 1e-9


def as_column(value: Column | str) -> Column:
    """Return a Column given either a Column or a column name."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), and null for null input."""
    return F.abs(value) < math.inf


def is_positive_price(value: Column | str) -> Column:
    """Check that a price is finite and positive. Both predicates can be pushed down to a Parquet scan."""
    price = as_column(value)
    return (price > 0) & (price < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), as_column(value))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(value), as_column(value))


def percent_change(old: Column | str, new: Column | str) -> Column:
    """Return the percent change from `old` to `new`, or null if either is null or `old` is zero."""
    return F.try_divide(as_column(new) - as_column(old), old) * 100


def round_half_up(value: Column | str, decimals: int) -> Column:
    """Round like `F.round`, but skip its decimal string conversion unless the value is close to a tie."""
    scale = 10.0**decimals
    scaled = as_column(value) * scale
    nearest = F.rint(scaled)
    # The second term allows for scaling error and makes huge values, infinities and NaN fall back to `F.round`.
    use_fast_path = F.abs(scaled - nearest) + F.abs(scaled) * 1e-12 < 0.499
    # Adding zero normalizes -0.0 to 0.0.
    return F.when(use_fast_path, nearest / scale + 0.0).otherwise(
        F.round(value, decimals)
    )
