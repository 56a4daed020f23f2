"""Timezone-naive date and timestamp expressions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.numeric import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

TIME_COLUMN = "trans_date_trans_time"

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_FRACTION_PATTERN = r"\.[0-9]{1,6}"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(text).cast("string")
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_transaction_time(text: ColumnOrName = TIME_COLUMN) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` as a timestamp, returning null for invalid input."""
    return _cast_if_matches(text, f"{_DATE_PATTERN} {_TIME_PATTERN}", "timestamp_ntz")


def parse_creation_time(text: ColumnOrName = "account_creation_date") -> Column:
    """Parse `yyyy-MM-dd[THH:mm:ss[.ffffff]]` as a timestamp, returning null for invalid input."""
    return _cast_if_matches(
        text,
        f"{_DATE_PATTERN}(T{_TIME_PATTERN}({_FRACTION_PATTERN})?)?",
        "timestamp_ntz",
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse `yyyy-MM-dd` as a date, returning null for invalid input."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def is_unparseable(text: ColumnOrName, parsed: ColumnOrName) -> Column:
    """Return whether a non-empty date or timestamp string failed to parse."""
    is_present = F.coalesce(as_column(text).cast("string") != "", F.lit(False))
    return is_present & as_column(parsed).isNull()


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (as_column(end) - as_column(start)).cast("bigint")


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed 24-hour days, rounded down: minus one microsecond gives -1."""
    seconds = F.floor((as_column(end) - as_column(start)).cast("decimal(18,6)"))
    return F.floor(seconds.cast("bigint") / DAY).cast("int")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to seconds since 1970-01-01 00:00:00."""
    return seconds_between(F.expr(_EPOCH), timestamp)


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert seconds since 1970-01-01 00:00:00 to a timestamp."""
    return F.expr(_EPOCH) + as_column(seconds) * F.expr("INTERVAL 1 SECOND")
