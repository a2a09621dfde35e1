"""Date and time arithmetic on TIMESTAMP_NTZ values in UTC.

`date_trunc`, `date_format` and `unix_timestamp` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These helpers are independent of the session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracklake.schema import DATE, DOUBLE, INT, LONG, TIMESTAMP_NTZ

_EPOCH = datetime(1970, 1, 1)


def timestamp_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat(sep=" ")).cast(TIMESTAMP_NTZ)


def truncate_to_day(timestamp: Column) -> Column:
    return timestamp.cast(DATE)


def truncate_to_week(timestamp: Column) -> Column:
    """Return the Monday of the timestamp's week as a date."""
    return F.trunc(truncate_to_day(timestamp), "week")


def truncate_to_month(timestamp: Column) -> Column:
    """Return midnight on the first day of the timestamp's month."""
    return F.trunc(truncate_to_day(timestamp), "month").cast(TIMESTAMP_NTZ)


def to_epoch_hours(timestamp: Column) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return F.unix_date(truncate_to_day(timestamp)).cast(LONG) * 24 + F.hour(timestamp)


def from_epoch_hours(epoch_hours: Column) -> Column:
    """Convert hours since the Unix epoch to a timestamp. Inverse of `to_epoch_hours`."""
    return timestamp_literal(_EPOCH) + F.make_dt_interval(hours=epoch_hours.cast(INT))


def microsecond_interval(micros: Column) -> Column:
    return F.lit(timedelta(microseconds=1)) * micros


def interval_since_epoch(timestamp: Column) -> Column:
    return timestamp - timestamp_literal(_EPOCH)


def time_bucket_index(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket containing the timestamp. `width` must be in whole seconds."""
    return F.floor(interval_since_epoch(timestamp).cast(LONG) / width.total_seconds())


def seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(24,6)").cast(DOUBLE)


def to_utc_timestamp_ntz(instant: Column) -> Column:
    """Convert an instant, such as a file's modification time, to a TIMESTAMP_NTZ in UTC."""
    epoch_seconds = F.unix_seconds(instant)
    seconds_of_day = (
        F.pmod(F.unix_micros(instant), 86_400_000_000).cast("decimal(12,0)") / 1_000_000
    )
    return timestamp_literal(_EPOCH) + F.make_dt_interval(
        days=F.floor(epoch_seconds / 86_400).cast(INT), secs=seconds_of_day
    )
