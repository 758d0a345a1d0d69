"""Expressions for TIMESTAMP_NTZ values that represent UTC.

`date_format`, `unix_micros` and `timestampdiff` convert these values using the session time zone, which shifts
timestamps that fall in a daylight saving gap. These functions are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The `active_to` sentinel for the current version of a record.
OPEN_END = "TIMESTAMP_NTZ '5999-01-01 00:00:00'"

# The year range supported by the time dimension and the marts.
FIRST_YEAR = 2022
LAST_YEAR = 2499

MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def in_supported_range(ts: str) -> str:
    """Return SQL that checks whether a timestamp or date is within the supported year range."""
    return f"year({ts}) BETWEEN {FIRST_YEAR} AND {LAST_YEAR}"


def seconds_between(start: str, end: str) -> Column:
    """Return the exact number of seconds from `start` to `end`, with microsecond precision."""
    return F.expr(f"CAST({end} - {start} AS decimal(20,6))")


def epoch_micros(ts: str) -> Column:
    """Return microseconds since the Unix epoch."""
    return (seconds_between(_EPOCH, ts) * MICROS_PER_SECOND).cast("bigint")


def epoch_seconds(ts: str) -> Column:
    """Return seconds since the Unix epoch, rounded down."""
    return F.floor(seconds_between(_EPOCH, ts)).cast("bigint")


def from_epoch_micros(micros: int | str) -> Column:
    """Convert epoch microseconds (int or SQL) to a timestamp. An int yields a constant, allowing predicate pushdown."""
    return F.expr(
        f"{_EPOCH} + make_dt_interval(0, 0, 0, CAST({micros} AS decimal(19,0)) / {MICROS_PER_SECOND})"
    )


def month_start(ts: str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.expr(f"trunc(CAST({ts} AS date), 'month')")


def time_of_day(ts: str) -> Column:
    """Format the time of day as HH:mm:ss.SSSSSS."""
    return F.expr(
        f"overlay('00:00:00.000000' PLACING substring_index(CAST({ts} AS string), ' ', -1) FROM 1)"
    )


def timestamp_text(ts: str) -> Column:
    """Format `ts` as yyyy-MM-dd HH:mm:ss.SSSSSS. Reports use this for `active_to`, as year 5999 overflows in pandas."""
    return F.concat(
        F.expr(f"CAST(CAST({ts} AS date) AS string) || ' '"), time_of_day(ts)
    )


def calendar_parts(ts: str) -> dict[str, Column]:
    """Return the time dimension attributes, keyed by column name."""
    return {
        "year": F.expr(f"CAST(year({ts}) AS smallint)"),
        "month": F.expr(f"CAST(month({ts}) AS smallint)"),
        "day": F.expr(f"CAST(day({ts}) AS smallint)"),
        "date": F.expr(f"CAST({ts} AS date)"),
        "time": time_of_day(ts),
    }
