"""Date and ``TIMESTAMP_NTZ`` helpers that are independent of the session and system time zones."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    datediff,
    expr,
    regexp_extract,
    translate,
    trunc,
    unix_date,
)

from careloop.functions import ColumnOrName, as_column

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?:T\d\d:\d\d:\d\d(?:\.\d{1,6})?)?\z"
_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def moment(time: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal. ``lit`` would interpret the value in the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{time.isoformat(' ')}'")


def day_of(time: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(time).cast("date")


def month_of(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(day_of(time), "month")


def quarter_of(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its calendar quarter."""
    return trunc(day_of(time), "quarter")


def to_epoch_days(time: ColumnOrName) -> Column:
    """Return the number of calendar days since the Unix epoch."""
    return unix_date(day_of(time)).cast("long")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, ignoring the time of day."""
    return datediff(day_of(end), day_of(start))


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional number of hours from ``start`` to ``end``."""
    return (to_micros(end) - to_micros(start)) / 3_600_000_000


def to_micros(time: ColumnOrName) -> Column:
    """Convert a timestamp to epoch microseconds. ``timestampdiff`` would shift times in a daylight-saving gap."""
    return call_function("div", as_column(time) - moment(_EPOCH), expr(_MICROSECOND))


def from_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of :func:`to_micros`."""
    return moment(_EPOCH) + expr(_MICROSECOND) * as_column(micros)


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd[THH:mm:ss[.ffffff]]``, returning null for other formats and invalid dates."""
    return regexp_extract(text, _DATE_PATTERN, 0).try_cast("timestamp_ntz")


def format_iso_timestamp(time: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss``, plus any fractional seconds without trailing zeros."""
    return translate(as_column(time).cast("string"), " ", "T")
