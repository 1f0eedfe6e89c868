"""Parsing of monetary amounts and exchange rates, plus shared numeric helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    greatest,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    stddev_pop,
    stddev_samp,
    when,
)

from payloom.functions.text import remove_substring

RATE_SCALE = 5

_AMOUNT_PATTERN = r"(?U)\A\s*+([+-]?[0-9]{1,15})(?:\.0++)?\s*+\z"
_RATE_PATTERN = r"\A[0-9]++(?:\.[0-9]++)?\z"


def amount(cell: Column) -> Column:
    """Parse an integer amount such as ``72,500`` or ``4500.0``; return null for e.g. ``64k``."""
    digits = regexp_extract(remove_substring(cell, ","), _AMOUNT_PATTERN, 1)
    return nullif(digits, lit("")).cast("bigint")


def rate(cell: Column) -> Column:
    """Parse a plain decimal and round it half-even to five places; return null if invalid."""
    # Digits past the sixth place only distinguish an exact tie from a value just above it.
    # Collapsing them to one sticky digit lets a fraction of any length fit the decimal type.
    truncated = regexp_replace(
        cell, rf"(?<=\.[0-9]{{{RATE_SCALE + 1}}})0*+[1-9][0-9]*+", "1"
    )
    rounded = bround(truncated.try_cast(f"decimal(38, {RATE_SCALE + 2})"), RATE_SCALE)
    return when(
        cell.rlike(_RATE_PATTERN),
        coalesce(rounded.cast("double"), finite_or_null(cell.cast("double"))),
    )


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < float("inf"), value)


def stable_stddev(value: Column, sample: bool) -> Column:
    """Aggregate the standard deviation, exactly 0 for constant values despite merge rounding."""
    stddev = stddev_samp(value) if sample else stddev_pop(value)
    return when(F.min(value) == F.max(value), stddev * 0).otherwise(stddev)


def ntile_from_position(position: Column, total: Column, num_buckets: int) -> Column:
    """Return the bucket index for a 0-based position; the first buckets take the remainder.

    Equivalent to ``ntile(num_buckets) - 1``, without a window that moves all rows to one partition.
    """
    bucket_size = _safe_int_divide(total, lit(num_buckets))
    remainder = total % num_buckets
    return (
        when(
            position < remainder * (bucket_size + 1),
            _safe_int_divide(position, bucket_size + 1),
        )
        .otherwise(_safe_int_divide(position - remainder, bucket_size))
        .cast("int")
    )


def _safe_int_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, greatest(divisor, lit(1)))
