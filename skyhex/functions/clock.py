"""UTC date and time helpers, independent of the Spark session time zone."""

from collections.abc import Collection
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    collect_set,
    date_from_unix_date,
    expr,
    lit,
    lpad,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    when,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
# 9999-12-31 23:59:59, the last second in the supported timestamp range.
LAST_EPOCH_SECOND = 253_402_300_799

# Hours since the Unix epoch. ``None`` represents rows with a null timestamp.
Hours = Collection[int | None]


def micros(span: timedelta) -> int:
    return span // timedelta(microseconds=1)


def interval(span: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{micros(span)} microseconds"


def utc_now() -> datetime:
    return datetime.now(UTC).replace(microsecond=0)


def as_utc(ts: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return ts.astimezone(UTC) if ts.tzinfo else ts.replace(tzinfo=UTC)


def floor_time(ts: datetime, unit: timedelta) -> datetime:
    """Truncate a datetime to the start of its UTC ``unit``, such as an hour or a day."""
    return EPOCH + (as_utc(ts) - EPOCH) // unit * unit


def hour_number(ts: datetime) -> int:
    return (as_utc(ts) - EPOCH) // HOUR


def start_of_hour(epoch_hour: int) -> datetime:
    return EPOCH + epoch_hour * HOUR


def timestamp_literal(ts: datetime) -> Column:
    """Convert a datetime to a Spark timestamp literal."""
    return timestamp_micros(lit(micros(as_utc(ts) - EPOCH)))


def since(time: str, start: datetime) -> Column:
    """Check if ``time`` is at or after ``start``, with no upper bound to allow for clock skew."""
    return col(time) >= timestamp_literal(start)


def before(time: str, end: datetime) -> Column:
    """Check if ``time`` is strictly before ``end``."""
    return col(time) < timestamp_literal(end)


def micros_between(start_col: str, end_col: str) -> Column:
    return expr(f"unix_micros({end_col}) - unix_micros({start_col})")


def is_epoch_second(seconds: str) -> Column:
    return col(seconds).between(0, LAST_EPOCH_SECOND)


def from_epoch_seconds(seconds: str) -> Column:
    """Convert Unix seconds to a timestamp, or null if before 1970 or after 9999."""
    return timestamp_seconds(when(is_epoch_second(seconds), col(seconds)))


def time_bucket(
    time: str, width: timedelta, offset: timedelta = timedelta(0)
) -> Column:
    """Return the index, from the epoch, of the fixed-width bucket containing ``time + offset``."""
    return expr(_time_bucket_sql(time, width, offset))


def hours(time: str) -> Column:
    """Collect the distinct epoch hours of ``time`` into an array."""
    return collect_set(time_bucket(time, HOUR))


def hour_start(time: str) -> Column:
    return timestamp_micros(time_bucket(time, HOUR) * micros(HOUR))


def utc_date(time: str) -> Column:
    return date_from_unix_date(time_bucket(time, DAY).cast("int"))


def utc_hour(time: str) -> Column:
    return pmod(time_bucket(time, HOUR), lit(24)).cast("int")


def partition_columns(time: str) -> dict[str, Column]:
    """Return the partition columns: ``dt`` as yyyy-MM-dd and ``hour`` as two digits."""
    return {
        "dt": utc_date(time).cast("string"),
        "hour": lpad(utc_hour(time).cast("string"), 2, "0"),
    }


def in_hours(time: str, epoch_hours: Hours) -> Column:
    """Check if ``time`` falls in one of ``epoch_hours``. The result is never null.

    The redundant range predicate lets Parquet skip row groups through predicate pushdown.
    """
    column = col(time)
    predicate = column.isNull() if None in epoch_hours else lit(False)
    if buckets := sorted(hour for hour in epoch_hours if hour is not None):
        start, end = (
            timestamp_seconds(lit(3600 * n)) for n in (buckets[0], buckets[-1] + 1)
        )
        in_buckets = expr(
            f"{_time_bucket_sql(time, HOUR)} IN ({', '.join(map(str, buckets))})"
        )
        predicate |= (
            column.isNotNull() & (column >= start) & (column < end) & in_buckets
        )
    return predicate


def _time_bucket_sql(
    time: str, width: timedelta, offset: timedelta = timedelta(0)
) -> str:
    elapsed = f"unix_micros({time}) + {micros(offset)}"
    step = max(1, micros(width))
    return f"(({elapsed} - pmod({elapsed}, {step})) div {step})"
