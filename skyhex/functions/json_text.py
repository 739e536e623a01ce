"""Strict, type-aware JSON parsing and serialization.

Spark's JSON functions are permissive: they accept single quotes, ignore trailing content, and
coerce between numbers and strings. Provider data needs strict validation, so values are parsed as
variants, which preserve their JSON type, and then extracted with the functions below.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    lit,
    map_keys,
    schema_of_variant,
    struct,
    substring,
    to_json,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    StringType,
    StructType,
)

from skyhex.functions.values import ColumnOrName, as_column, finite

# The sentinel key is random so that input text cannot forge it.
_SENTINEL = f"seal{secrets.token_hex(8)}"
_STRICT_PARSE_OPTIONS = {
    "timeZone": "UTC",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_LOSSLESS_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def parse_json_strict(text: ColumnOrName, sql_type: str) -> Column:
    """Parse ``text`` as ``sql_type``; return null unless it is exactly one such JSON value."""
    # Wrap the text in an envelope that must parse to exactly its two keys. Trailing content causes
    # a syntax error, adds a key, or closes the envelope before the sentinel.
    prefix = f'{{"{_SENTINEL}":{{"value":'
    suffix = f',"{_SENTINEL}":null}}}}'
    envelope = concat(lit(prefix), as_column(text), lit(suffix))
    parsed = from_json(
        envelope,
        f"{_SENTINEL} map<string, {sql_type}>, corrupt string",
        _STRICT_PARSE_OPTIONS,
    )

    def unwrap_envelope(result: Column) -> Column:
        has_expected_keys = map_keys(result[_SENTINEL]) == lit(["value", _SENTINEL])
        return when(
            result["corrupt"].isNull() & has_expected_keys, result[_SENTINEL]["value"]
        )

    # Bind the result to a lambda variable to avoid reparsing the text on every reference.
    return transform(array(parsed), unwrap_envelope)[0]


def get_json_path(value: Column, path: str) -> Column:
    """Extract the nested variant at a JSON path, or null if there is none."""
    return try_variant_get(value, path, "variant")


def json_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return when(to_json(value).startswith('"'), value.try_cast("string"))


def json_number(value: Column) -> Column:
    """Return a variant's value if it is a finite JSON number, otherwise null."""
    return finite(to_json(value).try_cast("double"))


def json_integer(value: Column) -> Column:
    """Return a variant's value if it is a JSON integer that fits in 64 bits, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_scalar_text(value: Column) -> Column:
    """Cast a string, number or boolean variant to string; null for nulls, arrays and objects."""
    return when(
        ~substring(to_json(value), 1, 1).isin("[", "{"), value.try_cast("string")
    )


def to_json_text(value: ColumnOrName, data_type: DataType) -> Column:
    """Serialize a nested value to JSON, including null fields. Strings pass through unchanged."""
    if isinstance(data_type, StringType):
        return as_column(value)
    return to_json(
        _nullify_non_finite(as_column(value), data_type), _LOSSLESS_WRITE_OPTIONS
    )


def key_as_json(columns: Sequence[str]) -> Column:
    """Serialize the columns losslessly to one JSON object, independent of session settings."""
    return to_json(struct(*columns), _LOSSLESS_WRITE_OPTIONS)


def value_as_text(column: str) -> Column:
    """Convert any value to a session-independent string. Strings and nulls are unchanged."""
    return from_json(key_as_json([column]), "map<string, string>")[column]


def _nullify_non_finite(value: Column, data_type: DataType) -> Column:
    """Recursively replace NaN and infinite values with null, since JSON cannot represent them."""
    if isinstance(data_type, DoubleType | FloatType):
        return finite(value)
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: _nullify_non_finite(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = [
            _nullify_non_finite(value[f.name], f.dataType).alias(f.name)
            for f in data_type
        ]
        return when(value.isNotNull(), struct(*fields))
    return value
