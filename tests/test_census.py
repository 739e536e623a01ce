"""Tests for JSON payload schema profiling. The edge-case payloads are synthetic."""

import json
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import pairwise

import pytest

from skyhex.analytics.census import profile_payload_schema
from skyhex.plans.folder import read_table
from skyhex.tables import WEATHER_RAW
from tests.compare import assert_same_rows, values
from tests.rows import at, payload

MINUTES_PER_DAY = 24 * 60
JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}
EDGE_CASE_PAYLOADS = [
    '{"a.b": 1, "a": {"b": 2}, "": {"": []}, "\\u00e9 \\"x": "1", "É": true}',
    '{"a": 1, "a": {"b": [], "b": [[null, 1e400, 123456789012345678901234567890123456789012]]}}',
    '\t{"list": [{"x": 1}, {"x": "one"}, {"x": 2.5}, [{}]], "text": "{[{["}\n',
    '{"deep":' * 60 + "false" + "}" * 60,
    '{"a": NaN}',
]


def count_path_types(text: str | None) -> Counter:
    def walk(value: object, path: str) -> Iterator[tuple[str, str]]:
        yield path, JSON_TYPE_NAMES.get(type(value), "number")
        if isinstance(value, dict):
            yield from (
                pair
                for key, child in value.items()
                for pair in walk(child, f"{path}.{key}")
            )
        if isinstance(value, list):
            yield from (pair for child in value for pair in walk(child, f"{path}[*]"))

    try:
        document = json.loads(text or "", parse_constant=int)
    except ValueError:
        document = None
    return Counter(
        walk(document, "$") if isinstance(document, dict) else [("$", "unreadable")]
    )


def reference_census(rows: list[tuple]) -> Iterator[tuple]:
    counts_by_day = defaultdict(list)
    for fetched_at, text in (row for row in rows if row[0]):
        counts_by_day[fetched_at.date()].append(count_path_types(text))
    for prev_day, day in pairwise([None, *sorted(counts_by_day)]):
        prev_path_types = set().union(*counts_by_day.get(prev_day, ()))
        for path_type in prev_path_types.union(*counts_by_day[day]):
            n_docs, n_values = (
                sum(f(counts[path_type]) for counts in counts_by_day[day])
                for f in (bool, int)
            )
            is_new = prev_day and path_type not in prev_path_types
            change = "vanished" if not n_docs else "appeared" if is_new else None
            yield day, *path_type, n_docs, n_values, n_docs / len(
                counts_by_day[day]
            ), change


@pytest.mark.side_by_side
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_schema_profile_matches_reference(
    spark, frame, sample_dir, awkward_dir, tables
):
    raw_df = read_table(
        spark, {"sample": sample_dir, "awkward": awkward_dir}[tables], WEATHER_RAW
    )
    edge_cases = (
        {"fetched_at": at(n % 2 * MINUTES_PER_DAY), "payload": text}
        for n, text in enumerate(EDGE_CASE_PAYLOADS * 3)
    )
    raw_df = raw_df.union(frame(WEATHER_RAW, *edge_cases))
    assert_same_rows(
        values(profile_payload_schema(raw_df)),
        reference_census(values(raw_df, "fetched_at", "payload")),
    )


def test_detects_schema_drift_from_field_rename_and_type_change(frame):
    drifted_payload = payload(humidity="50").replace('"temp"', '"temperature"')
    payloads_by_day = {-9: payload(), -3: payload(), 0: drifted_payload}
    rows = (
        {"fetched_at": at(day * MINUTES_PER_DAY), "payload": text}
        for day, text in payloads_by_day.items()
    )
    changes_df = profile_payload_schema(frame(WEATHER_RAW, *rows)).dropna()
    assert values(changes_df, "path", "json_type", "change", "dt") == [
        ("$.main.humidity", "number", "vanished", at().date()),
        ("$.main.humidity", "string", "appeared", at().date()),
        ("$.main.temp", "number", "vanished", at().date()),
        ("$.main.temperature", "number", "appeared", at().date()),
    ]
