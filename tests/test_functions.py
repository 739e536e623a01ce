"""Tests for column expressions, using hand-picked inputs."""

import json
import math
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from skyhex.functions import clock
from skyhex.functions.geo import EARTH_RADIUS_KM, distance_km
from skyhex.functions.grid import with_adjacent_cells, with_cell, with_center
from skyhex.functions.json_text import parse_json_strict, to_json_text
from skyhex.functions.payload import with_payload_fields
from skyhex.functions.values import clean_callsign, decimal_number, finite
from skyhex.plans import traffic
from skyhex.plans.folder import read_table
from skyhex.session import create_small_df
from skyhex.tables import REGION_SNAPSHOTS
from tests.compare import to_records, values
from tests.rows import at, payload


def apply_column_function(spark, column_fn, sql_type, inputs) -> dict:
    df = create_small_df(spark, [(value,) for value in inputs], f"x {sql_type}")
    return dict(values(df.select("x", column_fn("x").alias("y"))))


def test_clean_callsign_trims_only_surrounding_whitespace(spark):
    expected = {
        "FL1     ": "FL1",
        "\t a b\xa0\n": "a b",
        "\N{IDEOGRAPHIC SPACE}\x85": None,
        "\N{ZERO WIDTH SPACE}x": "\N{ZERO WIDTH SPACE}x",
        "": None,
        None: None,
    }
    assert apply_column_function(spark, clean_callsign, "string", expected) == expected


def test_decimal_number_parses_only_finite_decimal_strings(spark):
    valid = {" -1.5 ": -1.5, "+.5": 0.5, "5.": 5.0, "1E-2": 0.01}
    invalid = [
        "",
        "NaN",
        "Infinity",
        "1e999",
        "1f",
        "0x1p3",
        "1\n",
        "\t1",
        "1 2",
        "٣",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert apply_column_function(spark, decimal_number, "string", expected) == expected


def test_finite_preserves_finite_values_exactly(spark):
    finite_values = [0.1, -1.7976931348623157e308, 5e-324]
    result = apply_column_function(
        spark, finite, "double", [*finite_values, math.inf, -math.inf, math.nan, None]
    )
    assert {x: y for x, y in result.items() if y is not None} == dict(
        zip(finite_values, finite_values)
    )


def test_hour_start_floors_in_utc_including_before_epoch(spark):
    pre_epoch = clock.EPOCH - timedelta(microseconds=1)
    assert apply_column_function(
        spark, clock.hour_start, "timestamp", [at(), at(-10, micros=-1), pre_epoch]
    ) == {
        at(): at(-10),
        at(-10, micros=-1): at(-70),
        pre_epoch: clock.EPOCH - clock.HOUR,
    }


def test_naive_datetime_is_treated_as_utc():
    eastern = timezone(timedelta(hours=-5))
    assert clock.as_utc(datetime(2025, 3, 12, 0, 10)) == at()
    assert (
        clock.as_utc(datetime(2025, 3, 11, 19, 10, tzinfo=eastern)).date()
        == at().date()
    )


def test_distance_between_antipodes_is_half_the_circumference(spark):
    pairs_df = spark.range(1, 900).selectExpr(
        "named_struct('lat', id / 10, 'lon', 10) AS here",
        "named_struct('lat', -id / 10, 'lon', -170) AS there",
    )
    for (km,) in values(pairs_df.select(distance_km("here", "there"))):
        assert km == pytest.approx(math.pi * EARTH_RADIUS_KM)


def test_cell_centre_maps_to_same_cell_and_is_near_source_point(spark):
    points_df = spark.range(5000).selectExpr(
        "rand(1) * 40 + 15 AS lat", "rand(2) * 358 - 179 AS lon"
    )
    cells_df = with_cell(points_df).select("cell", struct("lat", "lon").alias("point"))
    centres_df = with_cell(with_center(cells_df), "cell_of_centre")
    assert centres_df.filter("cell != cell_of_centre").isEmpty()
    centres_df = centres_df.withColumn("centre", struct("lat", "lon"))
    assert centres_df.agg(F.max(distance_km("point", "centre"))).first()[0] < 5.5


def test_neighbours_exist_for_well_formed_ids_only(spark):
    ids = [
        "hx6:1:-1",
        "hx6:99999:0",
        "hx6:01:1",
        "hx6:-0:0",
        "hx6:+1:1",
        "hx6:1:1\n",
        "x",
    ]
    cells_df = create_small_df(spark, [(cell,) for cell in ids], "cell string")
    actual = values(with_adjacent_cells(cells_df, "other", include_own=False))
    assert {neighbour for cell, neighbour in actual if cell == "hx6:1:-1"} == {
        *("hx6:-1:-1", "hx6:3:-1", "hx6:0:0", "hx6:2:0", "hx6:0:-2", "hx6:2:-2")
    }
    assert [cell for cell, _ in actual if cell != "hx6:1:-1"] == ["hx6:99999:0"] * 3


def test_payload_fields_respect_json_types(spark):
    # The malformed payloads are synthetic.
    expected = {
        payload("Rain", temp=1e2): (True, "Rain", "Rain", 100.0),
        payload("5", temp="280"): (True, "5", "5", None),
        payload(5, temp=True): (True, "Unknown", "5", None),
        payload(""): (True, "Unknown", "", 280.5),
        payload(["Rain"]): (True, "Unknown", None, 280.5),
        '{"main": {"temp": 1e999}}': (True, "Unknown", None, None),
        '{"main": {"temp": 1, "temp": 2}}': (True, "Unknown", None, 2.0),
        '{"main": {"temp": NaN}}': (False, "Unknown", None, None),
        payload("Rain") + "}": (False, "Unknown", None, None),
        payload("Rain")[:-1]: (False, "Unknown", None, None),
        payload("Rain").replace('"', "'"): (False, "Unknown", None, None),
        "null": (False, "Unknown", None, None),
    }
    df = create_small_df(spark, [(text,) for text in expected], "weather string")
    fields = ("parsed", "label", "summary", "temp_k")
    actual = values(with_payload_fields(df, *fields), "weather", *fields)
    assert {row[0]: row[1:] for row in actual} == expected


def test_serialized_states_round_trip(spark, awkward_dir):
    def nullify_non_finite(state: dict | None) -> dict | None:
        return state and {
            name: (
                None if isinstance(value, float) and not math.isfinite(value) else value
            )
            for name, value in state.items()
        }

    snapshots = to_records(read_table(spark, awkward_dir, REGION_SNAPSHOTS))
    serialized_df = traffic.serialize_payloads(spark, awkward_dir)
    serialized_by_id = {row["snapshot_id"]: row for row in to_records(serialized_df)}
    assert len(serialized_by_id) == len(snapshots)
    for snapshot in snapshots:
        row, states = serialized_by_id[snapshot["snapshot_id"]], snapshot["states"]
        if states is None:
            assert (row["n_states"], row["payload"]) == (None, None)
        else:
            assert row["n_states"] == len(states)
            assert json.loads(row["payload"]) == list(map(nullify_non_finite, states))


def test_text_is_not_serialized_twice(spark):
    df = create_small_df(spark, [("{}",)], "x string")
    assert values(df.select(to_json_text("x", df.schema["x"].dataType))) == [("{}",)]


@pytest.mark.parametrize(
    ("kind", "sql_type"), [(dict, "struct<a: variant>"), (list, "array<variant>")]
)
def test_strict_json_validation_matches_python_parser(spark, kind, sql_type):
    # Deliberately malformed: these suffixes could parse as part of a JSON wrapper around the text.
    suffixes = [
        "",
        " \n",
        ',"cod":200',
        ',"value":{}',
        ',"value":[]',
        ',"closed":true} junk',
        "}",
    ]
    suffixes += [
        "]",
        "}}",
        ",",
        ",1",
        '},"x":{"value":{}',
        '],"x":[1',
        ',"x":{"y":1',
        ',"x":"',
        "//",
    ]
    prefixes = [
        '{"a":[1]}',
        '[{"a":1}]',
        "{}",
        "[]",
        "",
        "null",
        '{"a":1',
        '[{"a":',
        '{"a":"',
    ]
    texts = [
        prefix + first + second
        for prefix in prefixes
        for first in suffixes
        for second in suffixes
    ]

    def is_well_formed(text: str) -> bool:
        try:
            return isinstance(json.loads(text), kind)
        except ValueError:
            return False

    df = create_small_df(spark, [(text,) for text in texts], "text string")
    valid_df = df.filter(parse_json_strict("text", sql_type).isNotNull())
    assert {text for (text,) in valid_df.collect()} == set(
        filter(is_well_formed, texts)
    )
