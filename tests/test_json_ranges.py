"""Tests for reading JSON arrays by byte range, using synthetic documents and corruptions."""

import gzip
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyhex.jobs.cities import REJECTED_CITY_INPUT, load_city_list
from skyhex.sources import json_ranges
from skyhex.sources.json_ranges import read_json_slices
from skyhex.sources.warehouse import Warehouse
from tests.compare import values

_TEXTS = st.text('"\\[]{},: aé😀\n')
_VALUES = st.recursive(
    st.none() | st.integers() | _TEXTS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(_TEXTS, children, max_size=3),
)
_CORRUPTIONS = st.tuples(
    st.integers(0, 300), st.integers(0, 2), st.text('"\\[]{},0 ', max_size=2)
)


def reference_parse_objects(content: bytes, first_pos: int = 0) -> list[tuple] | None:
    try:
        array = json.loads(content.decode())
    except ValueError:
        return None
    if not isinstance(array, list):
        return None
    return [
        entry for entry in enumerate(array, first_pos) if isinstance(entry[1], dict)
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(_VALUES),
    st.booleans(),
    st.integers(1, 40),
    st.lists(_CORRUPTIONS, max_size=2),
)
def test_split_parsing_matches_whole_file_parsing_for_any_range_size(
    array, indented, range_bytes, corruptions
):
    content = json.dumps(
        array, indent=1 if indented else None, ensure_ascii=indented
    ).encode()
    for offset, length, replacement in corruptions:
        content = content[:offset] + replacement.encode() + content[offset + length :]

    def summarise_range(start: int) -> dict:
        data = content[start : start + range_bytes]
        by_state = [
            json_ranges._summarise_range(data, state)._asdict() for state in range(3)
        ]
        return {"start": start, "size": len(data), "by_state": by_state}

    parsed = []
    for split in json_ranges._compute_file_splits(
        map(summarise_range, range(0, len(content) or 1, range_bytes))
    ):
        body = json_ranges._wrap_as_json_array(
            content[split["start"] :][: split["size"]], split
        )
        parsed.append(reference_parse_objects(body, split["first_pos"]))
    assert (None if None in parsed else sum(parsed, [])) == reference_parse_objects(
        content
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("range_bytes", [7, 300, 1 << 20])
def test_each_file_is_fully_loaded_or_rejected(spark, tmp_path, range_bytes):
    names = ['a "quoted", [name]', "back\\", "},{", "町" * 200]
    array = [
        n if n % 7 == 3 else {"name": names[n % 4], "more": [[n, {}]]}
        for n in range(120)
    ]
    valid_json = json.dumps(array, indent=1, ensure_ascii=False).encode()
    valid_files = {
        "1-plain list+%.json": valid_json,
        "2-packed.json.gz": gzip.compress(valid_json),
        "3-a": b" []",
    }
    invalid_files = {
        "4-cut off.json": valid_json[:-1],
        "5-broken in the middle.json": valid_json.replace(b"59,", b"59,,"),
        "6-object.json": b'{"list": ' + valid_json + b"}",
        "7-two arrays.json": valid_json + b"," + valid_json,
        "8-empty.json": b"",
        "9-damaged.json.gz": gzip.compress(valid_json)[:-40],
        "10-no text.json": valid_json.replace(b"back", b"\xff", 1),
        "11-no archive.json.gz": valid_json,
    }
    (input_dir := tmp_path / str(range_bytes) / "lists").mkdir(parents=True)
    for name, content in (valid_files | invalid_files).items():
        (input_dir / name).write_bytes(content)

    slices_df = read_json_slices(spark, str(input_dir), range_bytes=range_bytes)
    warehouse = Warehouse(spark, str(input_dir.parent / "warehouse"))
    loaded_df = load_city_list(warehouse, slices_df).rows
    expected = [
        (n, pos, record["name"])
        for n in (1, 2)
        for pos, record in reference_parse_objects(valid_json)
    ]
    assert sorted(values(loaded_df, "file_id", "pos", "name")) == expected
    rejected = values(warehouse[REJECTED_CITY_INPUT].read(), "file_name")
    assert rejected == sorted((f"file:{input_dir}/{name}",) for name in invalid_files)
    max_slice_bytes = max(
        len(body.encode())
        for (body,) in values(slices_df.filter("file_id < 3"), "body")
    )
    assert max_slice_bytes < range_bytes + 1000


def test_empty_directory_returns_no_slices(spark, tmp_path):
    assert read_json_slices(spark, str(tmp_path)).collect() == []
