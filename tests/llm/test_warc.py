import gzip
import hashlib
import io
import shutil
import uuid
from random import Random

import pytest

from skyhex.llm.warc import (
    index_archive,
    plan_reads,
    read_index,
    read_pages,
    read_records,
    write_archive,
)
from skyhex.llm.warc_records import (
    decode_record,
    encode_record,
    build_record,
    scan_records,
)
from skyhex.session import create_small_df
from tests.compare import assert_same_rows, to_records, values
from tests.llm.texts import EDGE_CASE_TEXTS, index_by_id, generate_prose

SCHEMA = "page_id long, url string, html string"
BODIES = [
    *["é" * 500, "a" * 999] * 3,
    *EDGE_CASE_TEXTS,
    "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
    *(generate_prose(Random(n), 300) for n in range(30)),
]
URLS = [None, "", "https://example.org/ü x\r\nPage-ID: 1"]
URLS += [f"https://example.org/{n}" for n in range(len(BODIES))]
PAGES = list(zip(range(len(BODIES)), URLS, BODIES))


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("crawl") / "an archive"
    write_archive(
        create_small_df(spark, PAGES, SCHEMA).repartition(2),
        str(archive_dir),
        file_bytes=12_000,
    )
    # Simulate the partial file a task leaves behind when its executor is lost.
    (archive_dir / "records" / "unfinished.part").write_bytes(b"\x1f\x8b\x08")
    return archive_dir


def test_pages_round_trip(spark, archive):
    pages = index_by_id(
        read_pages(str(archive), read_index(spark, str(archive))), "page_id"
    )
    assert [tuple(pages[n].values()) for n in sorted(pages)] == [
        (page_id, url, html or "") for page_id, url, html in PAGES
    ]


def test_only_large_payloads_are_deduplicated_as_revisits(spark, archive):
    records = index_by_id(
        read_records(str(archive), read_index(spark, str(archive))), "page_id"
    )
    revisits = {
        n: row["refers_to"]
        for n, row in records.items()
        if row["record_type"] == "revisit"
    }
    assert revisits == {0: 4, 2: 4}
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        assert records[page_id]["payload_bytes"] == len(payload)
        assert records[page_id]["payload_digest"] == hashlib.sha1(payload).hexdigest()


def test_revisit_resolves_response_outside_selection(spark, archive):
    revisit_df = read_index(spark, str(archive)).filter("page_id = 0")
    assert [
        row["html"] for row in to_records(read_pages(str(archive), revisit_df))
    ] == [BODIES[0]]


def test_index_covers_files_with_contiguous_gzip_members(spark, archive):
    index = to_records(read_index(spark, str(archive)).orderBy("offset"))
    files = list(archive.glob("records/*.warc.gz"))
    assert len(files) > 2
    for file in files:
        data, position = file.read_bytes(), 0
        for row in (row for row in index if row["file"] == file.name):
            assert row["offset"] == position
            position += row["length"]
            header, _, body = gzip.decompress(data[row["offset"] : position]).partition(
                b"\r\n\r\n"
            )
            assert header.startswith(b"WARC/1.1\r\n") and body.endswith(b"\r\n\r\n")
            assert f"Content-Length: {len(body) - 4}".encode() in header.split(b"\r\n")
        assert position == len(data)


def test_plan_reads_coalesces_nearby_ranges(spark):
    locations = [
        ("a", 500, 10),
        ("a", 0, 100),
        ("a", 150, 50),
        ("a", 251, 9),
        ("b", 200, 5),
    ]
    index_df = create_small_df(
        spark, locations * 2, "file string, offset long, length long"
    )

    def plan_ranges(**options):
        planned = to_records(plan_reads(index_df, **options).orderBy("file", "start"))
        return [
            (row["file"], row["start"], row["end"], len(row["records"]))
            for row in planned
        ]

    unmerged_ranges = [("a", 500, 510, 1), ("b", 200, 205, 1)]
    assert plan_ranges(max_gap=50) == [
        ("a", 0, 200, 2),
        ("a", 251, 260, 1),
        *unmerged_ranges,
    ]
    assert plan_ranges(span_bytes=400) == [("a", 0, 260, 3), *unmerged_ranges]


def test_decode_rejects_digest_mismatch():
    record = build_record(1, None, b"original", None)
    member = encode_record(record, uuid.uuid4(), "2025-01-01T00:00:00Z")
    # Deliberately corrupt the payload so that it no longer matches its digest.
    corrupted = gzip.compress(gzip.decompress(member).replace(b"original", b"tampered"))
    with pytest.raises(ValueError, match="digest"):
        decode_record(corrupted)


def make_third_party_record(record_type, record_id, block, *extra_headers):
    """Build a synthetic WARC record in the format written by third-party crawlers."""
    headers = [
        "WARC/1.0",
        f"warc-type:{record_type}",
        f"WARC-Record-ID: <urn:test:{record_id}>",
        *extra_headers,
    ]
    headers += [
        f"WARC-Target-URI: <https://example.org/{record_id}>",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_rebuilds_index_from_warc_files(spark, archive, tmp_path):
    shutil.copytree(archive / "records", tmp_path / "records")
    rebuilt_df = index_archive(spark, str(tmp_path))
    encoded_url = "https://example.org/%C3%BC%20x%0D%0APage-ID:%201"
    expected_df = read_index(spark, str(archive)).replace(URLS[2], encoded_url, "url")
    assert_same_rows(values(rebuilt_df), values(expected_df))


def test_indexes_and_reads_third_party_archives(spark, tmp_path):
    http_type = "Content-Type: application/http"
    long_page = Random(1).randbytes(200_000).hex()
    records = [
        make_third_party_record("warcinfo", 0, b"software: none"),
        make_third_party_record("request", 1, b"GET / HTTP/1.1\r\n\r\n", http_type),
        make_third_party_record(
            "response", 2, b"HTTP/1.0 200 OK\nServer: caf\xe9\n\n\nna\xefve", http_type
        ),
        make_third_party_record(
            "response", 3, b"HTTP/1.1 200 OK\r\n\r\n" + long_page.encode(), http_type
        ),
        make_third_party_record("revisit", 4, b"", "WARC-Refers-To: <urn:test:3>"),
        make_third_party_record(
            "revisit", 5, b"", "WARC-Refers-To: <urn:test:elsewhere>"
        ),
    ]
    (tmp_path / "records").mkdir()
    (tmp_path / "records" / "a b%20.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records))
    )
    (tmp_path / "records" / "empty.warc.gz").touch()
    pages = to_records(read_pages(str(tmp_path), index_archive(spark, str(tmp_path))))
    actual = {
        page["url"].removeprefix("https://example.org/"): page["html"] for page in pages
    }
    assert actual == {"2": "\nna\ufffdve", "3": long_page, "4": long_page, "5": None}


def test_empty_archive_yields_empty_index(spark, tmp_path):
    (tmp_path / "records").mkdir()
    assert index_archive(spark, str(tmp_path)).isEmpty()


def test_scan_rejects_truncated_and_multi_record_gzip_members():
    record = make_third_party_record("response", 1, b"text")
    with pytest.raises(ValueError, match="cut off"):
        list(scan_records(io.BytesIO((gzip.compress(record) * 2)[:-3])))
    with pytest.raises(ValueError, match="member of its own"):
        list(scan_records(io.BytesIO(gzip.compress(record * 2))))
