"""Missing-value checks, binning and deterministic random numbers."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Computed bounds have floating-point error, so values this close to a bound count as equal to it.
TOLERANCE = 1e-9


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def is_missing(column: Column | str) -> Column:
    """Return true for null and NaN. Infinity is not treated as missing."""
    value = as_column(column)
    return value.isNull() | F.isnan(value)


def is_finite(column: Column | str) -> Column:
    """Return false (never null) for null, NaN and infinity. Spark sorts NaN above infinity."""
    value = as_column(column)
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def finite_or_null(column: Column | str) -> Column:
    """Cast finite values to double and replace the rest with null so aggregates skip them."""
    return F.when(is_finite(column), as_column(column).cast("double"))


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero or null."""
    return F.try_divide(as_column(part) * 100.0, total)


def bin_number(value: Column, low: Column, high: Column, num_bins: int) -> Column:
    """Return the 1-based index of the value's equal-width bin. The last bin includes ``high``."""
    offset = F.floor(F.try_divide((value - low) * num_bins, high - low))
    return (F.least(F.coalesce(offset, F.lit(0)), F.lit(num_bins - 1)) + 1).cast("int")


def seeded_hash(seed: int, *columns: Column | str) -> Column:
    """Return a 64-bit hash of the seed and column values, independent of row order."""
    return F.xxhash64(F.lit(seed).cast("long"), *columns)


def hash_to_uniform(bits: Column) -> Column:
    """Convert a 64-bit hash to a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(bits, 11) / float(1 << 53)
