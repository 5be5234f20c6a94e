"""Time expressions: epoch conversions, UTC days and interval flooring.

Timestamps are handled as integer microseconds or seconds wherever arithmetic
is needed, so results never depend on floating point or the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seconds since the epoch of 0001-01-01 and 9999-12-31 23:59:59: the range a
# Spark timestamp can hold. Values outside it are treated as unusable.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division rounding towards negative infinity."""
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("bigint")


def epoch_seconds_in_range(seconds: Column) -> Column:
    return seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def seconds_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds (bigint) to a timestamp; out-of-range values become null."""
    return F.when(epoch_seconds_in_range(seconds), F.timestamp_seconds(seconds))


def integer_epoch_string(text: Column) -> Column:
    """Seconds from a string holding an integer (no sign other than '-', no fraction)."""
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint"))


def decimal_epoch_string(text: Column) -> Column:
    """Seconds from a numeric string; a fractional part is cut off (towards zero)."""
    exact = text.try_cast("decimal(38,9)")
    return exact.try_cast("bigint")


def utc_date(ts: Column) -> Column:
    """Calendar day of a timestamp; the session zone is UTC."""
    return F.to_date(ts)


def floor_to_second(ts: Column) -> Column:
    """Cut a timestamp down to a whole second."""
    return F.timestamp_seconds(floor_div(F.unix_micros(ts), 1_000_000))


def time_floor(ts: Column, interval_seconds: int) -> Column:
    """Start of the interval-aligned bucket (multiples of the interval since the epoch)."""
    seconds = floor_div(F.unix_micros(ts), 1_000_000)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(interval_seconds)))


def whole_seconds_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in whole seconds, rounded down."""
    return floor_div(F.unix_micros(later) - F.unix_micros(earlier), 1_000_000)


def month_number(month_id: Column) -> Column:
    """'yyyy.MM' to a running month count (year * 12 + month - 1); null if malformed."""
    ok = month_id.rlike(r"^[0-9]{4}\.(0[1-9]|1[0-2])$")
    return F.when(
        ok,
        F.substring(month_id, 1, 4).cast("int") * 12 + F.substring(month_id, 6, 2).cast("int") - 1,
    )


def month_id_of(number: Column) -> Column:
    """Inverse of month_number."""
    return F.format_string("%04d.%02d", F.floor(number / 12).cast("int"), (F.pmod(number, F.lit(12)) + 1).cast("int"))
