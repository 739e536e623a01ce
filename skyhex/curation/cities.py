"""Transform downloaded city lists into a curated table indexed by grid cell."""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, struct, when

from skyhex.functions.json_text import (
    json_integer,
    json_number,
    json_string,
    get_json_path,
)
from skyhex.functions.values import decimal_number
from skyhex.operators.documents import Document
from skyhex.operators.grids import EQUAL_AREA, Grid
from skyhex.operators.keyed import first_per_key, lookup_join
from skyhex.sources.json_arrays import explode_json_objects

# The characters with the Unicode property White_Space.
_WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def parse_city_files(files: DataFrame) -> DataFrame:
    """Parse each JSON object into a city document with its ``file_id``, ``file_name`` and ``pos``.

    ``doc_id`` is the object's ``_id``, falling back to its ``id``. Missing and wrongly typed fields
    are null; coordinates may also be decimal strings. A file that is not a JSON array yields one
    row with ``readable`` set to false.
    """
    objects = explode_json_objects(
        files, ["_id", "id", "name", "state", "country", "coord"]
    )
    document = col("document")

    def parse_coordinate(axis: str) -> Column:
        value = get_json_path(document["coord"], f"$.{axis}")
        return coalesce(json_number(value), decimal_number(json_string(value))).alias(
            axis
        )

    return objects.select(
        "file_id",
        "file_name",
        "pos",
        *{"first_pos"}.intersection(files.columns),
        "readable",
        coalesce(json_integer(document["_id"]), json_integer(document["id"])).alias(
            "doc_id"
        ),
        json_integer(document["id"]).alias("id"),
        *(
            json_string(document[name]).alias(name)
            for name in ("name", "state", "country")
        ),
        struct(parse_coordinate("lon"), parse_coordinate("lat")).alias("coord"),
    )


def with_rejection_reason(
    parsed: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Add a ``rejection`` reason to the output of :func:`parse_city_files`, null for valid rows.

    For a duplicate document id, the ``existing`` document takes precedence, then the first object
    by file and position. Objects without an id are never treated as duplicates.
    """
    source_pos = struct("file_id", "file_name", "pos")
    doc_ids = parsed.select(
        "doc_id", source_pos.alias("place"), lit(False).alias("is_stored")
    )
    if existing is not None:
        existing_ids = existing.select("doc_id", lit(True).alias("is_stored"))
        doc_ids = doc_ids.unionByName(existing_ids, allowMissingColumns=True)
    duplicate_ids = (
        doc_ids.filter(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(
            F.min("place").alias("first"),
            F.max("is_stored").alias("taken"),
            count("*").alias("n"),
        )
        .filter(col("n") > 1)
    )
    rejection = (
        when(~col("readable"), "not_a_json_array")
        .when(col("taken") | (source_pos != col("first")), "repeated_doc_id")
        .alias("rejection")
    )
    return lookup_join(parsed, duplicate_ids, "doc_id").select(
        *parsed.columns, rejection
    )


def tidy_name(document: Document) -> Document | None:
    """Return the document with its name trimmed and NFC-normalised, or None if the name is blank."""
    name = unicodedata.normalize("NFC", (document["name"] or "").strip(_WHITE_SPACE))
    return document | {"name": name} if name else None


def cities_of_country(
    documents: DataFrame, country: str, *, require_coords: bool
) -> DataFrame:
    """Flatten one country's city documents. Coordinates are null-checked but not validated."""
    has_coords = col("coord.lat").isNotNull() & col("coord.lon").isNotNull()
    cities = documents.filter(col("country") == country).select(
        "doc_id",
        col("id").alias("city_id"),
        "name",
        "state",
        "country",
        "coord.lat",
        "coord.lon",
        has_coords.alias("has_coords"),
    )
    return cities.filter("has_coords") if require_coords else cities


def city_changes(documents: DataFrame, country: str) -> DataFrame:
    """Return the latest document with coordinates for each city in a country."""
    cities = cities_of_country(documents, country, require_coords=True)
    return first_per_key(
        cities.filter(col("city_id").isNotNull()), "city_id", desc("doc_id")
    )


def with_recomputed_cells(cities: DataFrame, grid: Grid = EQUAL_AREA) -> DataFrame:
    """Recompute each city's cell from its position, adding ``valid`` and ``changed`` flags.

    A city without a valid position keeps its existing cell.
    """
    cell = coalesce("computed", "cell")
    flags = {
        "valid": col("computed").isNotNull(),
        "changed": ~cell.eqNullSafe(col("cell")),
    }
    return (
        grid.with_cell(cities, "computed")
        .withColumns(flags | {"cell": cell})
        .drop("computed")
    )


def city_cells(indexed_cities: DataFrame) -> DataFrame:
    """Count the valid cities from :func:`with_recomputed_cells` per cell, as ``n_cities``."""
    return (
        indexed_cities.filter("valid").groupBy("cell").agg(count("*").alias("n_cities"))
    )


def seed_cells(current_weather: DataFrame, cells: DataFrame) -> DataFrame:
    """Add placeholder rows, flagged ``added``, for :func:`city_cells` not in current weather."""
    existing = current_weather.withColumn("added", lit(False))
    return existing.join(cells, "cell", "full").fillna({"added": True, "n_cities": 0})
