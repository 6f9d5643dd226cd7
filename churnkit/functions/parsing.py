"""Column expressions that turn event text into typed values.

All of them are built from native Spark expressions, so they run inside
whole-stage codegen and never call Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted epoch milliseconds, from the year 1677 to 2262-04-11 23:47:16.854, the last that 64 bits of
# nanoseconds hold. Times before 1970 are only reachable by numeric input, since text input carries no sign.
MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS = -9246096000000, 9223372036854

_PLAIN_DECIMAL = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"
_WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0*)?$"


def _strip(col: Column) -> Column:
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def parse_epoch_millis(col: Column | str) -> Column:
    """Epoch-millisecond text to a zone-less timestamp.

    Accepts a plain decimal number, digits with an optional fraction, and
    surrounding white space. Digits below one millisecond are dropped. Returns
    NULL for NULL, for anything else (signs, units, exponents, dates, NaN) and
    for instants after 2262-04-11 23:47:16.854.
    """
    text = _strip(F.col(col) if isinstance(col, str) else col)
    whole = F.regexp_extract(text, r"^0*([0-9]*)", 1)
    # At most 13 significant integer digits can be in range; longer ones are out.
    millis = F.when(
        text.rlike(_PLAIN_DECIMAL) & (F.length(whole) <= 13),
        F.when(whole == "", F.lit(0)).otherwise(whole.try_cast("bigint")),
    )
    in_range = millis <= F.lit(MAX_EPOCH_MILLIS)
    return F.when(in_range, _millis_to_ntz(millis))


def _millis_to_ntz(millis: Column) -> Column:
    # Add to the zone-less epoch, so the session time zone plays no part.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MILLISECOND", millis, epoch)


def parse_whole_number(col: Column | str) -> Column:
    """Decimal-digit text to a bigint; `123.0` is accepted, anything else is NULL."""
    text = _strip(F.col(col) if isinstance(col, str) else col)
    whole = F.regexp_extract(text, r"^([+-]?[0-9]+)", 1)
    return F.when(text.rlike(_WHOLE_NUMBER), whole.try_cast("bigint"))


def coerce_timestamp(col: Column | str, dtype: T.DataType, unit: str = "ms") -> Column:
    """Bring a time column of any stored type to a zone-less timestamp.

    Zone-less timestamps are kept; zoned ones become their wall clock in the
    session zone; integers and doubles are epoch counts in `unit` (`s`, `ms`,
    `us` or `ns`), kept to the microsecond; text is read as epoch milliseconds,
    else as an ISO date-time. Anything unreadable becomes NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, T.TimestampNTZType):
        return c
    if isinstance(dtype, T.TimestampType):
        return c.cast("timestamp_ntz")
    if isinstance(dtype, T.DateType):
        return c.cast("timestamp_ntz")
    if isinstance(dtype, (T.IntegralType, T.FloatType, T.DoubleType, T.DecimalType)):
        # Exact decimal arithmetic: such counts exceed a double's precision. NaN and infinities become NULL.
        count = c.try_cast("decimal(28,6)")
        micros = F.floor(count / 1000) if unit == "ns" else F.floor(count * {"s": 1_000_000, "ms": 1000, "us": 1}[unit])
        ok = micros.between(MIN_EPOCH_MILLIS * 1000, MAX_EPOCH_MILLIS * 1000 + 999)
        return F.when(ok, F.timestamp_add("MICROSECOND", micros.cast("bigint"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")))
    if isinstance(dtype, T.StringType):
        return F.coalesce(parse_epoch_millis(c), _strip(c).try_cast("timestamp_ntz"))
    raise TypeError(f"cannot read a time from a column of type {dtype.simpleString()}")


def nan_to_null(col: Column | str) -> Column:
    """Floating-point NaN becomes NULL, so aggregates and comparisons skip it."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def time_literal(time: dt.datetime | None) -> Column:
    """A wall-clock time as a literal. Its text is cast, as a datetime would pass through the session's time zone."""
    return F.lit(None if time is None else time.isoformat(sep=" ")).cast("timestamp_ntz")
