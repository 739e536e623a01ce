"""State vectors: the traffic provider's positional string arrays, one per aircraft."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, get, lit

from skyhex.functions.values import ColumnOrName, decimal_number, finite, strict_boolean
from skyhex.tables import STATES

# The array index of each field in a vector. Longitude comes before latitude.
FIELD_INDEXES = {
    "icao24": 0,
    "callsign": 1,
    "lon": 5,
    "lat": 6,
    "baro_altitude": 7,
    "on_ground": 8,
    "velocity": 9,
    "heading": 10,
    "vert_rate": 11,
    "geo_altitude": 13,
}


def get_raw_field(vector: ColumnOrName, field: str) -> Column:
    """Return a field's raw string, or null if its index is out of bounds."""
    return get(vector, FIELD_INDEXES[field])


def read_vector(vector: ColumnOrName) -> dict[str, Column]:
    """Parse a vector into typed columns. Missing and unparseable fields are null."""
    parsers = {
        "string": lambda text: text,
        "double": decimal_number,
        "boolean": strict_boolean,
    }
    return {
        field: parsers[STATES.columns[field]](get_raw_field(vector, field))
        for field in FIELD_INDEXES
    }


def state_as_vector() -> Column:
    """Serialize the row's state to a vector; the inverse of :func:`read_vector`."""
    elements = [lit(None).cast("string")] * (max(FIELD_INDEXES.values()) + 1)
    for field, index in FIELD_INDEXES.items():
        value = finite(field) if STATES.columns[field] == "double" else col(field)
        elements[index] = value.cast("string")
    return array(*elements)
