"""Date and timestamp arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def floor_timestamp(timestamp: Column | str, seconds: Column | int) -> Column:
    """Round a timestamp down to a multiple of `seconds` since the epoch."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds).cast("long") * MICROS_PER_SECOND)
    )


def periods_since_epoch(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of length `seconds` between the epoch and the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        periods_since_epoch(timestamp, SECONDS_PER_DAY).cast("int")
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC as yyyy-MM-ddTHH:mm:ss[.SSSSSS], omitting the fraction when it is zero."""
    # date_format would apply the session time zone; casting a timestamp_ntz to string does not.
    utc_ntz = F.timestamp_add(
        "SECOND", F.unix_seconds(timestamp), F.lit("1970-01-01").cast("timestamp_ntz")
    )
    micros = F.pmod(F.unix_micros(timestamp), F.lit(MICROS_PER_SECOND))
    fraction = F.when(
        micros > 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    ).otherwise("")
    return F.concat(F.replace(utc_ntz.cast("string"), F.lit(" "), F.lit("T")), fraction)
