"""Column helpers for cleaning scalar values and aggregating non-null values."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    lit,
    max_by,
    min_by,
    nanvl,
    nullif,
    regexp_replace,
    when,
)

ColumnOrName = Column | str

# The lookbehind keeps matching linear-time on long runs of interior whitespace.
_OUTER_WHITE_SPACE = r"(?U)\A\s++|(?<!\s)\s++\z"
_DECIMAL_NUMBER = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def nested_literal(value: list, sql_type: str) -> Column:
    """Build a nested literal from a single JSON string to avoid several JVM calls per element."""
    return from_json(lit(json.dumps(value)), sql_type)


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap a top-level column expression so downstream filters and joins do not recompute it.

    Predicate pushdown inlines column expressions into the filter, but it stops at a generator,
    even one that produces a single row.
    """
    return explode(array(value))


def clean_callsign(callsign: ColumnOrName) -> Column:
    """Trim Unicode whitespace from a callsign, returning null if the result is empty."""
    return nullif(regexp_replace(callsign, _OUTER_WHITE_SPACE, ""), lit(""))


def is_finite(number: ColumnOrName) -> Column:
    """Check that a number is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def finite(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    # Modulo infinity turns infinite values into NaN and leaves others unchanged. Unlike a
    # conditional, it evaluates an expensive expression only once.
    return nanvl(as_column(number) % float("inf"), lit(None))


def clamp(number: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a number to ``[low, high]``, preserving nulls."""
    number = as_column(number)
    return when(number < low, low).when(number > high, high).otherwise(number)


def decimal_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a finite double, or null if it is invalid.

    A plain cast is too lenient: it also accepts ``NaN``, ``1f`` and hexadecimal notation.
    """
    text = as_column(text)
    return finite(when(text.rlike(_DECIMAL_NUMBER), text).try_cast("double"))


def strict_boolean(text: ColumnOrName) -> Column:
    """Parse exactly ``true`` or ``false`` as a boolean; anything else becomes null."""
    text = as_column(text)
    return when(text == "true", True).when(text == "false", False)


def first_non_null(value: ColumnOrName, order_by: ColumnOrName) -> Column:
    """Return the first non-null value in a group, ordered by ``order_by``."""
    return min_by(value, when(as_column(value).isNotNull(), as_column(order_by)))


def last_non_null(value: ColumnOrName, order_by: ColumnOrName) -> Column:
    """Return the last non-null value in a group, ordered by ``order_by``."""
    return max_by(value, when(as_column(value).isNotNull(), as_column(order_by)))
