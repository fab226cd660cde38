"""UTC date and time arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        F.round(_truncate_to_period(timestamp, MICROS_PER_DAY) / MICROS_PER_DAY).cast(
            "int"
        )
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(_truncate_to_period(timestamp, MICROS_PER_HOUR))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def _truncate_to_period(timestamp: Column | str, period_micros: int) -> Column:
    micros = unix_micros(timestamp)
    return micros - pmod(micros, lit(period_micros))
