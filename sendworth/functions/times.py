"""Date and time arithmetic on timezone-naive timestamps.

`date_trunc`, `unix_timestamp` and `to_timestamp` all use the session time zone and shift timestamps
that fall in a daylight-saving gap. These helpers are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sendworth.functions import ColumnOrName, column

_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_YEAR_FIRST_PATTERN = (
    rf"\A{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-5][0-9]:[0-5][0-9]\z"
)
_MONTH_FIRST_PATTERN = (
    rf"\A([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR_PATTERN}) ([0-9]{{1,2}}:[0-5][0-9])\z"
)


def parse_invoice_timestamp(text: ColumnOrName) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` or `M/d/yyyy H:mm`. Return null for other formats and invalid timestamps."""
    text = column(text)
    year_first = F.when(text.rlike(_YEAR_FIRST_PATTERN), text).when(
        text.rlike(_MONTH_FIRST_PATTERN),
        F.regexp_replace(text, _MONTH_FIRST_PATTERN, "$3-$1-$2 $4"),
    )
    return year_first.try_cast("timestamp_ntz")


def month_start(day: ColumnOrName) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return F.trunc(column(day).cast("date"), "month")


def month_index(day: ColumnOrName) -> Column:
    """Return a sequential month index for calculating differences in calendar months."""
    return (F.year(day) * 12 + F.month(day)).cast("bigint")


def truncate_to_hour(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return column(ts).cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(ts)
    )


def minute_index(ts: ColumnOrName) -> Column:
    """Return wall-clock minutes since the epoch, a monotonically non-decreasing function of the timestamp."""
    return (
        F.unix_date(column(ts).cast("date")).cast("bigint") * 1440
        + F.hour(ts) * 60
        + F.minute(ts)
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (column(end) - column(start)).cast("bigint")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of days from `start` to `end`."""
    return F.datediff(end, start).cast("bigint")


def iso_weekday(day: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return (F.weekday(day) + 1).cast("bigint")


def day_of_month(day: ColumnOrName) -> Column:
    """Return the day of the month, from 1 to 31."""
    return F.dayofmonth(day).cast("bigint")
