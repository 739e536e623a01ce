"""Indexed WARC archives that support random access to records without a full scan.

An archive is a folder containing ``records/*.warc.gz`` and a Parquet table ``index``. Tasks access
the files through PyArrow, so the folder may be on a shared disk, HDFS, S3, GCS or Azure storage.
"""

import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby, islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    lag,
    lit,
    make_valid_utf8,
    sha2,
    sort_array,
    struct,
    substring_index,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyhex.llm.arrays import split_batches
from skyhex.llm.corpus import deduplicate_by_id
from skyhex.llm.staging import StagingArea, stage
from skyhex.llm.warc_records import (
    Record,
    decode_record,
    encode_record,
    build_record,
    scan_records,
)
from skyhex.sources.files import HadoopFileSystem

_METADATA_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string"
)
INDEX_SCHEMA = f"{_METADATA_SCHEMA}, file string, offset long, length long"
RECORD_SCHEMA = f"{_METADATA_SCHEMA}, payload binary"

_RECORDS_PER_FILE = 100_000
_ENTRIES_PER_BATCH = 10_000


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per page ``(page_id, url, html)`` to a new archive and return its index.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the largest ``page_id`` is written as a response
    and the others as revisits that refer to it. Null URLs are preserved. Rows with a null ID are
    dropped, and rows sharing an ID are deduplicated by keeping the one whose HTML sorts last.
    Other columns are ignored. Empty input produces an empty index.

    Each task attempt writes uniquely named files, and readers use only those listed in the index,
    so orphaned files from a lost executor are never read.
    """
    spark = pages.sparkSession
    records_uri = f"{HadoopFileSystem(spark).absolute(folder)}/records"
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    crawl_id = uuid.uuid4()
    schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_file_system(records_uri)
        rows = (
            row
            for batch in split_batches(batches, "payload")
            for row in batch.to_pylist()
        )
        for first_row in rows:
            filename = f"{uuid.uuid4().hex}.warc.gz"
            entries = []
            fs.create_dir(path)
            with fs.open_output_stream(
                f"{path}/{filename}", None, buffer_size=1 << 20
            ) as file:
                for row in chain([first_row], rows):
                    record, offset = build_record(**row), file.tell()
                    length = file.write(encode_record(record, crawl_id, date))
                    entries.append(_build_index_entry(filename, record, offset, length))
                    if (
                        offset + length >= file_bytes
                        or len(entries) == _RECORDS_PER_FILE
                    ):
                        break
            yield pa.RecordBatch.from_pylist(entries, schema)

    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    pages = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload
    )
    pages = deduplicate_by_id(pages, "page_id", "payload", "url")
    with StagingArea(spark) as staging:
        revisits = staging.stage(_find_revisits(pages, min_revisit_bytes, staging))
        index = pages.join(revisits, "page_id", "left").mapInArrow(
            write_partition, INDEX_SCHEMA
        )
        return stage(index, f"{folder}/index")


def index_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Index the ``records/*.warc.gz`` of a folder that has no index, whichever crawler wrote them.

    Responses and revisits are indexed, with URLs and payloads as recorded. One without a page id
    gets a 64-bit hash of its record id, and what a revisit leaves unsaid is null. Every file is
    streamed by one task; a damaged one is an error that names it. No files give an empty index.
    """
    records_uri = f"{HadoopFileSystem(spark).absolute(folder)}/records"
    schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def index_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_file_system(records_uri)
        for filename in chain.from_iterable(
            batch["file"].to_pylist() for batch in batches
        ):
            with fs.open_input_stream(
                f"{path}/{filename}", None, buffer_size=4 << 20
            ) as file:
                entries = (
                    _build_index_entry(filename, *scanned)
                    for scanned in scan_records(file)
                )
                try:
                    while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
                        yield pa.RecordBatch.from_pylist(chunk, schema)
                except (KeyError, ValueError, zlib.error) as error:
                    raise ValueError(
                        f"{filename} is no sound web archive: {error!r}"
                    ) from error

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(records_uri)
    )
    filenames = files.select(substring_index("path", "/", -1).alias("file"))
    return stage(filenames.mapInArrow(index_files, INDEX_SCHEMA), f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per record, with its URL, digest, ``file``, ``offset`` and ``length``."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def plan_reads(
    index_rows: DataFrame, *, max_gap: int = 64 << 10, span_bytes: int = 4 << 20
) -> DataFrame:
    """Coalesce index rows into byte ranges ``(file, start, end, records)``.

    Records at most ``max_gap`` bytes apart are fetched together. Files are split into independently
    sorted spans, which bounds the range size and lets multiple tasks read one file in parallel.
    """
    # Index rows are small but trigger large reads, so Spark must not coalesce these partitions.
    n_partitions = int(index_rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    span_window = Window.partitionBy("file", "span").orderBy("offset")
    end = col("offset") + col("length")
    exceeds_gap = col("offset") - lag(end).over(span_window) > max_gap
    return (
        index_rows.select("file", "offset", "length")
        .withColumn("span", floor(col("offset") / span_bytes))
        .repartition(n_partitions, "file", "span")
        .distinct()
        .withColumn("range", count_if(exceeds_gap).over(span_window))
        .groupBy("file", "span", "range")
        .agg(
            F.min("offset").alias("start"),
            F.max(end).alias("end"),
            sort_array(collect_list(struct("offset", "length"))).alias("records"),
        )
        .drop("span", "range")
        .sortWithinPartitions("file", "start")
    )


def read_records(
    folder: str, index_rows: DataFrame, **coalesce_options: int
) -> DataFrame:
    """Read each record referenced by ``index_rows`` once and verify its digest."""
    records_uri = (
        f"{HadoopFileSystem(index_rows.sparkSession).absolute(folder)}/records"
    )
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_file_system(records_uri)
        ranges = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for filename, file_ranges in groupby(
            ranges, lambda byte_range: byte_range["file"]
        ):
            with fs.open_input_file(f"{path}/{filename}") as file:
                for byte_range in file_ranges:
                    data = file.read_at(
                        byte_range["end"] - byte_range["start"], byte_range["start"]
                    )
                    slices = (
                        (r["offset"] - byte_range["start"], r["length"])
                        for r in byte_range["records"]
                    )
                    records = [
                        decode_record(data[pos : pos + size])._asdict()
                        for pos, size in slices
                    ]
                    yield pa.RecordBatch.from_pylist(records, schema)

    return plan_reads(index_rows, **coalesce_options).mapInArrow(
        read_ranges, RECORD_SCHEMA
    )


def read_pages(
    folder: str, index_rows: DataFrame, **coalesce_options: int
) -> DataFrame:
    """Return ``(page_id, url, html)`` for ``index_rows``, resolving revisits to their responses.

    ``html`` is null for a revisit whose response is in another archive. Invalid UTF-8 is replaced
    with U+FFFD; use :func:`read_records` to get the raw bytes.
    """
    pages = index_rows.select(
        "page_id", "url", coalesce("refers_to", "page_id").alias("holder")
    )
    response_ids = pages.select(col("holder").alias("page_id")).distinct()
    responses = read_index(index_rows.sparkSession, folder).join(
        response_ids, "page_id", "left_semi"
    )
    html = make_valid_utf8(col("payload").cast("string"))
    bodies = read_records(folder, responses, **coalesce_options).select(
        col("page_id").alias("holder"), html.alias("html")
    )
    return pages.join(bodies, "holder", "left").drop("holder")


def _build_index_entry(filename: str, record: Record, offset: int, length: int) -> dict:
    location = {"file": filename, "offset": offset, "length": length}
    return record._replace(payload=None)._asdict() | location


def _find_revisits(pages: DataFrame, min_bytes: int, staging: StagingArea) -> DataFrame:
    """Return ``(page_id, refers_to)`` for pages that duplicate a higher-ID page's payload."""
    large_pages = pages.where(F.length("payload") >= min_bytes)
    digests = staging.stage(
        large_pages.select("page_id", unhex(sha2("payload", 256)).alias("key"))
    )
    max_page_id = F.max("page_id").alias("refers_to")
    groups = digests.groupBy("key").agg(max_page_id, count("*").alias("n"))
    duplicates = digests.join(staging.stage(groups.where("n > 1")), "key")
    return duplicates.where("page_id != refers_to").select("page_id", "refers_to")


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe="/:@").replace("s3a://", "s3://", 1))
