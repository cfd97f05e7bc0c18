"""Epoch-millisecond time arithmetic and text, independent of the session
time zone (text is always UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def millis_to_ts(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp instant with millisecond precision."""
    return F.timestamp_millis(ms)


def seconds_floor_ts(ms: Column) -> Column:
    """Epoch milliseconds cut down to whole seconds, as a timestamp."""
    return F.timestamp_seconds(F.floor(ms / F.lit(1000)))


def ts_to_millis(ts: Column) -> Column:
    """A timestamp as epoch milliseconds, truncated."""
    return F.unix_millis(ts)


def floor_to(ms: Column, size: int) -> Column:
    """Start of the epoch-aligned bucket of ``size`` ms holding ``ms``."""
    return ms - F.pmod(ms, F.lit(size))


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor division for integral or decimal operands."""
    return F.call_function("div", a - F.pmod(a, b), b)


def minimal_fraction_text(ms: Column) -> Column:
    """UTC 'yyyy-MM-dd HH:mm:ss.f' where the fraction is the milliseconds with
    trailing zeros removed but at least one digit (.0, .5, .25, .001)."""
    day = F.floor(ms / F.lit(MS_PER_DAY))
    in_day = F.pmod(ms, F.lit(MS_PER_DAY))
    date_text = F.date_from_unix_date(day.cast("int")).cast("string")
    hh = F.lpad((in_day / 3_600_000).cast("bigint").cast("string"), 2, "0")
    mi = F.lpad(F.pmod((in_day / 60_000).cast("bigint"), F.lit(60)).cast("string"), 2, "0")
    ss = F.lpad(F.pmod((in_day / 1000).cast("bigint"), F.lit(60)).cast("string"), 2, "0")
    millis = F.pmod(in_day, F.lit(1000))
    fraction = F.when(millis == 0, F.lit("0")).otherwise(
        F.regexp_replace(F.lpad(millis.cast("string"), 3, "0"), "0+$", ""))
    return F.concat(date_text, F.lit(" "), hh, F.lit(":"), mi, F.lit(":"), ss,
                    F.lit("."), fraction)
