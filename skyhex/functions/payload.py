"""Extract fields from the weather provider's JSON payloads."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, nullif, when

from skyhex.functions.json_text import (
    json_number,
    json_scalar_text,
    json_string,
    get_json_path,
    parse_json_strict,
)
from skyhex.functions.values import ColumnOrName, as_column, with_pushdown_barrier

UNKNOWN = "Unknown"
# Provider conditions that indicate precipitation.
PRECIPITATION_CONDITIONS = ("Drizzle", "Rain", "Snow", "Thunderstorm")


class _Field(NamedTuple):
    section: str
    path: str
    read: Callable[[Column], Column]


def _condition(value: Column) -> Column:
    return nullif(json_string(value), lit(""))


def _label(value: Column) -> Column:
    return coalesce(_condition(value), lit(UNKNOWN))


_FIELDS = {
    "condition": _Field("weather", "$[0].main", _condition),
    "label": _Field("weather", "$[0].main", _label),
    "summary": _Field("weather", "$[0].main", json_scalar_text),
    "temp_k": _Field("main", "$.temp", json_number),
    "pressure": _Field("main", "$.pressure", json_number),
    "humidity": _Field("main", "$.humidity", json_number),
    "visibility": _Field("visibility", "$", json_number),
    "wind_ms": _Field("wind", "$.speed", json_number),
    "wind_deg": _Field("wind", "$.deg", json_number),
    "clouds": _Field("clouds", "$.all", json_number),
}
MEASUREMENTS = tuple(
    name for name, field in _FIELDS.items() if field.read is json_number
)


def with_payload_fields(
    df: DataFrame, *field_names: str, payload: str = "weather"
) -> DataFrame:
    """Add payload fields as columns, parsing each payload once and only the required sections.

    ``parsed``
        Whether the payload is a single well-formed JSON object. If not, all fields are missing.
    ``condition``
        The provider's first condition if it is a non-empty string, otherwise null.
    ``label``
        The condition, defaulting to ``Unknown``.
    ``summary``
        The first condition as a string, even if it is empty or numeric.
    any of ``MEASUREMENTS``
        The value if it is a finite JSON number, otherwise null.
    """
    fields = {name: _FIELDS[name] for name in field_names if name != "parsed"}
    # A struct needs at least one field; the status code is the cheapest to parse.
    sections = sorted({field.section for field in fields.values()}) or ["cod"]
    schema = "struct<" + ", ".join(f"{section}: variant" for section in sections) + ">"

    document = col("_document")
    columns = {
        name: field.read(get_json_path(document[field.section], field.path))
        for name, field in fields.items()
    }
    if "parsed" in field_names:
        columns["parsed"] = document.isNotNull()
    df = df.withColumn(
        "_document", with_pushdown_barrier(parse_json_strict(payload, schema))
    )
    return df.withColumns(columns).drop("_document")


def is_precipitation(condition: ColumnOrName) -> Column:
    """Check if the condition indicates precipitation. Null if the condition is null."""
    return as_column(condition).isin(*PRECIPITATION_CONDITIONS)


def may_contain_precipitation(payload: ColumnOrName) -> Column:
    """Check for a precipitation keyword or Unicode escape, as a cheap prefilter before parsing."""
    return greatest(
        *map(as_column(payload).contains, (*PRECIPITATION_CONDITIONS, "\\u"))
    )


def is_standard_units(units: ColumnOrName) -> Column:
    """Check if a payload uses kelvin and m/s, the provider's default units."""
    return coalesce(units, lit("standard")) == "standard"


def to_kelvin(temperature: ColumnOrName, units: ColumnOrName) -> Column:
    """Convert a temperature from the provider's ``units`` to kelvin; null for unknown units."""
    temperature = as_column(temperature)
    units = as_column(units)
    return (
        when(is_standard_units(units), temperature)
        .when(units == "metric", temperature + 273.15)
        .when(units == "imperial", (temperature + 459.67) / 1.8)
    )


def to_metres_per_second(speed: ColumnOrName, units: ColumnOrName) -> Column:
    """Convert a speed from the provider's ``units`` to m/s; null for unknown units."""
    speed, units = as_column(speed), as_column(units)
    is_metres_per_second = is_standard_units(units) | (units == "metric")
    return when(is_metres_per_second, speed).when(units == "imperial", speed * 0.44704)
