"""Instants, windows, days and their text forms.

Every function here is a Column expression and assumes the session time zone is UTC
(``sluice.session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

# ISO-8601 UTC text with a fixed six-digit fraction, as the warehouse string columns hold it.
ISO_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
# Day partitions are addressed as <table>$yyyyMMdd.
PARTITION_DAY_PATTERN = "yyyyMMdd"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of a timestamp."""
    return F.unix_micros(_col(ts))


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division rounding toward minus infinity (``div`` rounds toward zero).

    The numerator is first made an exact multiple of the divisor, so the quotient is exact
    for any value below 2**53 (instants in microseconds are far below that)."""
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("long")


def floor_to_micros(micros: Column, step_micros: int) -> Column:
    """The largest multiple of ``step_micros`` not above ``micros``."""
    return micros - F.pmod(micros, F.lit(step_micros))


def window_start(ts: str | Column, seconds: int) -> Column:
    """Start of the epoch-aligned, half-open tumbling window of ``seconds`` holding ``ts``."""
    return F.timestamp_micros(floor_to_micros(epoch_micros(ts), seconds * MICROS_PER_SECOND))


def window_start_seconds(ts: str | Column, seconds: int) -> Column:
    """Window start as whole epoch seconds (bigint)."""
    step = seconds * MICROS_PER_SECOND
    return floor_div(floor_to_micros(epoch_micros(ts), step), MICROS_PER_SECOND)


def aligned_snapshot(ts: str | Column, window_seconds: int, snapshot_seconds: int) -> Column:
    """Snapshot instant a row sees when windows of ``window_seconds`` read snapshots taken
    every ``snapshot_seconds``: the snapshot interval holding the last instant of the row's
    window, ``floor((window_end - 1us) / S) * S``."""
    m = window_seconds * MICROS_PER_SECOND
    s = snapshot_seconds * MICROS_PER_SECOND
    last_instant = floor_to_micros(epoch_micros(ts), m) + F.lit(m - 1)
    return F.timestamp_micros(floor_to_micros(last_instant, s))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(_col(ts))


def iso_instant_text(ts: str | Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.ffffffZ`` in UTC, always six fraction digits."""
    return F.date_format(_col(ts), ISO_INSTANT_PATTERN)


def partition_id(table: str, day: str | Column) -> Column:
    """``table$yyyyMMdd`` for a date column; null day gives null."""
    return F.concat(F.lit(f"{table}$"), F.date_format(_col(day), PARTITION_DAY_PATTERN))


def partition_day(partition: str | Column) -> Column:
    """Inverse of ``partition_id``: the date encoded after the ``$``."""
    return F.to_date(F.substring_index(_col(partition), "$", -1), PARTITION_DAY_PATTERN)


def epoch_millis_floor(micros: Column) -> Column:
    """Milliseconds from microseconds, rounding down also before 1970 (-1 us gives -1 ms)."""
    return floor_div(micros, 1000).cast("long")


# Instant text accepted by ``parse_iso_instant``: yyyy-MM-ddTHH:mm:ss, an optional fraction of
# 1 to 9 digits, then Z.
ISO_INSTANT_REGEX = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?Z\z"


def parse_iso_instant(text: str | Column) -> Column:
    """Parse ISO-8601 UTC text with 0 to 9 fraction digits; digits past the sixth are
    truncated. Any other form gives null."""
    t = _col(text)
    ok = t.rlike(ISO_INSTANT_REGEX)
    whole = F.concat_ws(
        " ", F.regexp_extract(t, ISO_INSTANT_REGEX, 1), F.regexp_extract(t, ISO_INSTANT_REGEX, 2)
    )
    frac = F.rpad(F.substring(F.regexp_extract(t, ISO_INSTANT_REGEX, 3), 1, 6), 6, "0")
    parsed = F.try_to_timestamp(F.concat(whole, F.lit("."), frac), F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS"))
    return F.when(ok, parsed)


def millis_text(ts: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.f``: the instant floored to whole milliseconds, the fraction
    written without trailing zeros but with at least one digit (``...00.0``, ``...02.12``)."""
    c = _col(ts)
    floored = F.timestamp_millis(epoch_millis_floor(epoch_micros(c)))
    base = F.date_format(floored, "yyyy-MM-dd HH:mm:ss")
    frac = F.regexp_replace(F.date_format(floored, "SSS"), "0+$", "")
    return F.concat(base, F.lit("."), F.when(frac == "", F.lit("0")).otherwise(frac))
