"""Predicates, sort keys and aggregates for measured values."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scales the median absolute deviation (MAD) to the standard deviation for normally distributed data.
MAD_TO_SIGMA = 1.4826

# Absolute tolerance: levels that differ by no more than this are treated as equal up to rounding error.
CHANGE_TOLERANCE = 1e-9

# Relative tolerance: means of equal values can differ in their last bits, so a range below this
# fraction of their magnitude is treated as floating-point error.
_ROUNDING_TOLERANCE = 1e-12


def all_not_null(*columns: str) -> Column:
    """Return whether all ``columns`` are non-null."""
    return reduce(and_, (F.col(column).isNotNull() for column in columns))


def is_finite(column: str) -> Column:
    """Return whether ``column`` is finite. Spark orders NaN above infinity, so NaN is excluded too."""
    return (F.col(column) > float("-inf")) & (F.col(column) < float("inf"))


def is_valid_concentration(column: str) -> Column:
    """Return whether ``column`` is finite and non-negative, which excludes error codes and sensor noise."""
    return (F.col(column) >= 0) & (F.col(column) < float("inf"))


def nan_to_null(column: str) -> Column:
    """Replace NaN in ``column`` with null, so that aggregates ignore it."""
    return F.nanvl(column, F.lit(None).cast("double"))


def nulls_last_sort_keys(*columns: str) -> list[Column | str]:
    """Return struct fields that sort by ``columns`` ascending, with NaN after numbers and nulls last."""
    return [key for column in columns for key in (F.isnull(column), column)]


def has_variation(column: str) -> Column:
    """Aggregate: return whether the group's values differ by more than rounding error."""
    min_value = F.min(column)
    max_value = F.max(column)
    return max_value - min_value > _ROUNDING_TOLERANCE * F.greatest(
        F.abs(min_value), F.abs(max_value)
    )


def safe_correlation(left: str, right: str) -> Column:
    """Aggregate: return the Pearson correlation, or null if either column is constant."""
    pearson = F.try_divide(
        F.covar_pop(left, right), F.stddev_pop(left) * F.stddev_pop(right)
    )
    return F.when(has_variation(left) & has_variation(right), pearson)


def format_mean(column: str) -> Column:
    """Format a mean as a dashboard label, such as ``12.50 µg/m³``; null if it is not finite."""
    return F.when(is_finite(column), F.format_string("%.2f µg/m³", column))
