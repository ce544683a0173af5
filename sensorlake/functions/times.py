"""Column expressions for timestamps, UTC dates and UTC hours.

These use Unix epoch arithmetic, because Spark's built-in date functions depend on the session
time zone and would assign the same reading to different dates on different clusters.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND
HOURS_PER_WEEK = 7 * 24

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# A date with optional time, fractional seconds and UTC offset. Spark's cast alone is too lenient:
# it parses "2024" as 1 January and "06:30:00" as a time on the current date.
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?\z"
)


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal. A naive ``dt`` is treated as UTC."""
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=UTC)
    return F.timestamp_micros(F.lit((dt - _EPOCH) // timedelta(microseconds=1)))


def parse_instant(text: Column | str) -> Column:
    """Parse ``text`` as an ISO 8601 timestamp, or return null if invalid. The offset defaults to UTC."""
    text = F.col(text) if isinstance(text, str) else text
    text_with_offset = (
        F.when(text.endswith("Z"), text)
        .when(F.length(text) == len("yyyy-MM-dd"), F.concat(text, F.lit("T00:00:00Z")))
        .when(F.substring(text, -len("+HH:mm"), 1).isin("+", "-"), text)
        .otherwise(F.concat(text, F.lit("Z")))
    )
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), text_with_offset.try_cast("timestamp")
    )


def to_epoch_period(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods of ``period_seconds`` from the epoch to ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def to_epoch_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of ``timestamp`` as hours since the epoch."""
    return to_epoch_period(timestamp, SECONDS_PER_HOUR)


def hour_start(epoch_hour: Column | str) -> Column:
    """Return the start timestamp of an epoch hour (see :func:`to_epoch_hour`)."""
    epoch_hour = F.col(epoch_hour) if isinstance(epoch_hour, str) else epoch_hour
    return F.timestamp_seconds(epoch_hour * SECONDS_PER_HOUR)


def to_epoch_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp`` as days since the epoch."""
    return to_epoch_period(timestamp, SECONDS_PER_DAY).cast("int")


def epoch_hour_to_day(epoch_hour: str) -> Column:
    """Convert an epoch hour (:func:`to_epoch_hour`) to an epoch day (:func:`to_epoch_day`)."""
    return F.floor(F.col(epoch_hour) / 24).cast("int")


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of ``timestamp``."""
    return F.date_from_unix_date(to_epoch_day(timestamp))


def to_local_epoch_hour(timestamp: str, offset_minutes: str) -> Column:
    """Like :func:`to_epoch_hour`, but in a local time that is ``offset_minutes`` ahead of UTC."""
    local_seconds = F.unix_seconds(timestamp) + F.col(offset_minutes).cast("long") * 60
    return F.floor(local_seconds / SECONDS_PER_HOUR)


def format_compact_utc(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ``yyyyMMdd_HHmmss`` in UTC."""
    second_of_day = F.pmod(F.unix_seconds(timestamp), F.lit(SECONDS_PER_DAY))
    hhmmss = (
        F.floor(second_of_day / 3_600) * 10_000
        + F.floor(second_of_day / 60) % 60 * 100
        + second_of_day % 60
    )
    yyyymmdd = F.replace(to_utc_date(timestamp).cast("string"), F.lit("-"))
    return F.concat(yyyymmdd, F.lit("_"), F.lpad(hhmmss.cast("string"), 6, "0"))
