"""Web archives: WARC 1.1 records in seekable Zstandard bundles, with a record index.

An archive is a directory with ``bundles/*.warc.zst`` and the Parquet table ``index``, which maps
each record id to its bundle, frame and offset within the frame. Spark expressions serialize and
parse the records; Python only handles framing. Executors access the bundles through ``pyarrow.fs``.

The index is the source of truth for an archive's contents. Each task attempt writes uniquely named
bundles and Spark commits the index rows of only one attempt, so a lost executor leaves orphaned
files at worst.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    first,
    floor,
    format_string,
    get,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sha1,
    sha2,
    split,
    struct,
    substring,
    substring_index,
    to_json,
    transform,
    when,
)

from drawledger.llm.runtime import prepare_workers
from drawledger.llm.seekable import SeekableReader, SeekableWriter
from drawledger.operators.dimensions import join_dimension
from drawledger.storage import Folder
from drawledger.workspace import stage_to_parquet

MIN_REVISIT_BYTES = 1000
BYTES_PER_READ_TASK = 128 * 1024 * 1024
FRAMES_PER_READ = 8

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:invalid"
LINE_END = "\r\n"
BLANK_LINE = b"\r\n\r\n"

# Maps Hadoop URI schemes to their PyArrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_INDEX_SCHEMA = "record_id string, page_id long, bundle string, frame long, offset long, length long"
_INDEX_ROWS_PER_BATCH = 4096


@dataclass(frozen=True)
class BundleLayout:
    """Bundle size and compression settings. Smaller frames speed up point reads but compress worse."""

    frame_bytes: int = 256 * 1024
    bundle_bytes: int = 1024**3
    level: int = 3


def write_archive(
    pages: DataFrame,
    archive_path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    layout: BundleLayout = BundleLayout(),
) -> None:
    """Write one record for each row of ``page_id``, ``url`` and ``html`` into a new archive.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the highest page id becomes the response
    record and the others become revisit records. Null ids sort lowest, and rows tied for the highest
    id are all responses. Duplicate rows produce identical records with the same record id.
    Whitespace and control characters in URLs are percent-encoded.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    warc_date = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    records = _with_originals(pages, min_revisit_bytes).select(
        "record_id",
        "page_id",
        _serialize_record(f"{warc_date:%Y-%m-%dT%H:%M:%SZ}").alias("record"),
    )
    bundle_dir = _bundle_folder(spark, archive_path)
    index = records.mapInArrow(
        lambda batches: _write_bundles(batches, bundle_dir, layout), _INDEX_SCHEMA
    )
    index.write.parquet(f"{archive_path}/index")


def read_archive_index(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the archive's index of record locations."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{archive_path}/index")


def read_archive(
    spark: SparkSession, archive_path: str, entries: DataFrame | None = None
) -> DataFrame:
    """Read all records, or those in the given index ``entries``, loading only the required frames.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``captured_at``,
    ``refers_to_record`` and ``payload``, which is empty for revisit records.
    """
    prepare_workers(spark)
    entries = read_archive_index(spark, archive_path) if entries is None else entries
    total_bytes = entries.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_bytes / BYTES_PER_READ_TASK),
    )
    bundle_dir = _bundle_folder(spark, archive_path)
    records = (
        entries.select("bundle", "frame", "offset", "length")
        .repartition(num_partitions, "bundle", floor(col("frame") / FRAMES_PER_READ))
        .sortWithinPartitions("bundle", "frame")
        .mapInArrow(lambda batches: _read_bundles(batches, bundle_dir), "record binary")
    )
    return _parse_records(records)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Copy ``columns`` to each revisit from its response, adding that page id as ``refers_to``.

    The values are null if the response is missing from ``records``. The input is read only once.
    """
    records = stage_to_parquet(records, "records")
    referenced_ids = (
        records.select(col("refers_to_record").alias("record_id")).dropna().distinct()
    )
    responses = (
        join_dimension(
            records, stage_to_parquet(referenced_ids, "revisited"), "record_id", "semi"
        )
        .groupBy(col("record_id").alias("refers_to_record"))
        .agg(first(struct("page_id", *columns)).alias("response"))
    )
    is_revisit = col("record_type") == "revisit"
    revisits = join_dimension(
        records.filter(is_revisit),
        stage_to_parquet(responses, "responses"),
        "refers_to_record",
        "left",
    )
    response_columns = {name: col("response")[name] for name in columns}
    revisits = revisits.withColumns(
        {**response_columns, "refers_to": col("response.page_id")}
    )
    return records.filter(~is_revisit).unionByName(revisits.drop("response"), True)


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add a record id to each page and, for revisits, the ``original`` record they refer to."""
    payload = coalesce(col("html").cast("binary"), lit(b""))
    pages = pages.select(
        col("page_id").cast("long"), _safe_url().alias("url"), payload.alias("payload")
    ).withColumn("content", sha2("payload", 256))
    record_hash = md5(to_json(struct("page_id", "url", "content")))
    record_uuid = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-8$3-8$4-$5"
    )
    pages = pages.withColumn("record_id", format_string("<urn:uuid:%s>", record_uuid))
    duplicates = (
        pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url", "record_id")).alias("last"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
        .select("content", "last")
    )
    joined = join_dimension(
        pages, stage_to_parquet(duplicates, "repeated-payloads"), "content", "left"
    )
    is_original = col("page_id").eqNullSafe(col("last.page_id"))
    return joined.withColumn("original", when(~is_original, col("last")))


def _safe_url() -> Column:
    unsafe_pattern = r"[\x00-\x20\x7f]"
    escaped = transform(
        split("url", ""),
        lambda c: when(
            c.rlike(unsafe_pattern), format_string("%%%02X", F.ascii(c))
        ).otherwise(c),
    )
    url = when(col("url").rlike(unsafe_pattern), array_join(escaped, "")).otherwise(
        col("url")
    )
    return coalesce(url, lit(PLACEHOLDER_URL))


def _serialize_record(warc_date: str) -> Column:
    """Serialize a page as a WARC record. Revisits keep the HTTP header and omit the payload."""
    is_revisit = col("original").isNotNull()
    http_lines = [
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        "Content-Length: %d",
    ]
    http_header = format_string(
        LINE_END.join([*http_lines, "", ""]), F.length("payload")
    ).cast("binary")
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(warc_date),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1("payload")),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Target-URI": col("original.url"),
        "WARC-Refers-To-Date": when(is_revisit, warc_date),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(body),
    }
    warc_lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    warc_header = concat_ws(LINE_END, lit("WARC/1.1"), *warc_lines).cast("binary")
    return concat(warc_header, lit(BLANK_LINE), http_header, body, lit(BLANK_LINE))


def _parse_records(records: DataFrame) -> DataFrame:
    def extract_header_blocks(count: int) -> Column:
        return substring_index(col("record").cast("string"), BLANK_LINE.decode(), count)

    def extract_field(name: str) -> Column:
        return get(regexp_extract_all("header", lit(rf"\n{name}: ([^\r]*)")), 0)

    payload_offset = col("headers_size") + len(BLANK_LINE)
    payload_size = F.length("record") - payload_offset - len(BLANK_LINE)
    return records.select(
        "record",
        extract_header_blocks(1).alias("header"),
        octet_length(extract_header_blocks(2)).alias("headers_size"),
    ).select(
        extract_field("WARC-Record-ID").alias("record_id"),
        extract_field("WARC-Type").alias("record_type"),
        extract_field("Page-ID").cast("long").alias("page_id"),
        nullif(extract_field("WARC-Target-URI"), lit(PLACEHOLDER_URL)).alias("url"),
        extract_field("WARC-Date").cast("timestamp").alias("captured_at"),
        extract_field("WARC-Refers-To").alias("refers_to_record"),
        substring("record", payload_offset + 1, payload_size).alias("payload"),
    )


def to_arrow_uri(uri: str) -> str:
    """Convert a Spark (Hadoop) URI to its PyArrow equivalent."""
    scheme, rest = uri.split(":", 1)
    return f"{ARROW_SCHEMES.get(scheme, scheme)}:{rest}"


def _bundle_folder(spark: SparkSession, archive_path: str) -> str:
    return to_arrow_uri(Folder(spark, f"{archive_path}/bundles").encoded_uri())


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _write_bundles(
    batches: Iterator[pa.RecordBatch], bundle_dir: str, layout: BundleLayout
) -> Iterator[pa.RecordBatch]:
    fields = [field.split() for field in _INDEX_SCHEMA.split(", ")]
    schema = pa.schema(
        (name, "int64" if dtype == "long" else dtype) for name, dtype in fields
    )
    entries = _write_records(_iter_rows(batches), bundle_dir, layout)
    while chunk := list(islice(entries, _INDEX_ROWS_PER_BATCH)):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)


def _write_records(
    records: Iterator[tuple], bundle_dir: str, layout: BundleLayout
) -> Iterator[tuple]:
    """Stream a task's records into bundles, yielding an index entry for each record."""
    fs, path = FileSystem.from_uri(bundle_dir)
    for first_record in records:
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{bundle}", compression=None) as sink:
            writer = SeekableWriter(sink, layout.frame_bytes, layout.level)
            for record_id, page_id, record in chain([first_record], records):
                yield record_id, page_id, bundle, *writer.append(record), len(record)
                if sink.tell() >= layout.bundle_bytes:
                    break
            writer.finish()


def _read_bundles(
    batches: Iterator[pa.RecordBatch], bundle_dir: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch of records per frame. Expects index entries sorted by bundle and frame."""
    fs, path = FileSystem.from_uri(bundle_dir)
    for bundle, bundle_entries in groupby(_iter_rows(batches), itemgetter(0)):
        with fs.open_input_file(f"{path}/{bundle}") as source:
            reader = SeekableReader(source)
            for frame, frame_entries in groupby(bundle_entries, itemgetter(1)):
                content = reader.frame(frame)
                records = [
                    content[offset : offset + length]
                    for _, _, offset, length in frame_entries
                ]
                yield pa.record_batch({"record": pa.array(records, pa.binary())})
