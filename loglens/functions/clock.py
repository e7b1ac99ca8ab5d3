"""Clock text to time of day, buckets and interval labels.

The clock is read leniently: it must begin with ``H:M:S.F`` where each field is
one to nine ASCII digits, and anything after that is ignored. ``F`` counts whole
milliseconds, so ``9:1:2.5`` is 09:01:02.005 and ``.123456`` adds 123.456 s.
Hours of 24 or more are kept as they are. There is no date and no time zone:
the same clock on different days gives the same value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.config import MS_PER_DAY, check_interval

# Lenient clock prefix: hours, minutes, seconds and fraction, 1-9 ASCII digits each.
CLOCK_PREFIX = r"^([0-9]{1,9}):([0-9]{1,9}):([0-9]{1,9})\.([0-9]{1,9})"

# Strict clock form: exactly HH:mm:ss.SSS and nothing more.
STRICT_CLOCK = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock_ms(clock: str | Column, fail: bool = True) -> Column:
    """Milliseconds since midnight as BIGINT.

    Strict ``HH:mm:ss.SSS`` clocks (nearly all of them) are read by position;
    only other clocks go through the lenient regular expression. With ``fail``
    (the default) a clock that does not begin with the lenient form raises an
    error naming the token; otherwise it yields NULL. Apply it only to rows
    that passed the record filters, and never filter on its result.
    """
    c = _col(clock)

    def field(start: int, length: int) -> Column:
        return c.substr(start, length).cast("long")

    strict = field(1, 2) * 3_600_000 + field(4, 2) * 60_000 + field(7, 2) * 1_000 + field(10, 3)
    lenient = _lenient_ms(c)
    if fail:
        message = F.concat(F.lit("unparsable clock token: '"), F.coalesce(c, F.lit("<none>")), F.lit("'"))
        lenient = F.coalesce(lenient, F.raise_error(message).cast("long"))
    return F.when(is_strict_clock(c), strict).otherwise(lenient)


def _lenient_ms(c: Column) -> Column:
    parts = [F.regexp_extract(c, CLOCK_PREFIX, i).try_cast("long") for i in range(1, 5)]
    value = parts[0] * 3_600_000 + parts[1] * 60_000 + parts[2] * 1_000 + parts[3]
    return F.when(c.rlike(CLOCK_PREFIX), value)


def is_strict_clock(clock: str | Column) -> Column:
    """True when the clock is exactly two-digit HH:mm:ss and three-digit millis."""
    return F.coalesce(_col(clock).rlike(STRICT_CLOCK), F.lit(False))


def bucket_of(ms: str | Column, interval_seconds: int) -> Column:
    """Tumbling bucket number: whole intervals since midnight, the date ignored."""
    width = check_interval(interval_seconds) * 1000
    return floor_div(_col(ms), width)


def floor_div(value: Column, divisor: int) -> Column:
    """Floor division of a BIGINT by a positive constant.

    The numerator is first made an exact multiple of the divisor, so the
    floating-point quotient is an exact integer for every value below 2**53
    (a lenient clock stays below 3.6e15 ms).
    """
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("long")


def trunc_div(value: Column, divisor: int) -> Column:
    """Division of a BIGINT by a positive constant, truncated toward zero."""
    magnitude = floor_div(F.abs(value), divisor)
    return F.when(value < 0, -magnitude).otherwise(magnitude)


def duration_of(ms: str | Column) -> Column:
    """Milliseconds as a time interval, for clocks of any number of hours."""
    ms = _col(ms)
    return F.make_dt_interval(days=floor_div(ms, MS_PER_DAY).cast("int"), secs=(F.pmod(ms, F.lit(MS_PER_DAY)) / 1000).cast("decimal(18,6)"))


def micros_since_midnight_of(day: str | Column, moment: str | Column) -> Column:
    """Microseconds from the start of a DATE to a TIMESTAMP_NTZ, as BIGINT.

    Both are wall-clock values, so no time zone and no change of clocks counts.
    """
    apart = _col(moment) - _col(day).cast("timestamp_ntz")
    part = lambda unit: F.extract(F.lit(unit), apart).cast("decimal(20,6)")
    seconds = part("DAY") * 86_400 + part("HOUR") * 3_600 + part("MINUTE") * 60 + part("SECOND")
    return (seconds * 1_000_000).cast("long")


def label_of_ms(ms: str | Column) -> Column:
    """Zero-padded HH:mm:ss of a millisecond value, taken modulo 24 hours."""
    secs = F.floor(F.pmod(_col(ms), F.lit(MS_PER_DAY)) / F.lit(1000)).cast("long")
    return F.format_string(
        "%02d:%02d:%02d",
        F.floor(secs / 3600).cast("long"),
        F.pmod(F.floor(secs / 60).cast("long"), F.lit(60)),
        F.pmod(secs, F.lit(60)),
    )


def interval_label(bucket: str | Column, interval_seconds: int) -> Column:
    """Label of a bucket: its start as HH:mm:ss, modulo 24 hours."""
    width = check_interval(interval_seconds) * 1000
    start_ms = F.pmod(_col(bucket), F.lit(MS_PER_DAY)) * F.lit(width % MS_PER_DAY)
    return label_of_ms(start_ms)
