"""Indexed WARC archives that support reading selected records by byte range.

An archive is a folder containing ``warc/*.warc.gz`` and the Parquet table ``index``. Each task attempt
writes uniquely named files, and Spark commits the index rows of only one attempt per task. The index
therefore acts as the archive's manifest: orphan files from a lost executor are never read.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    isnull,
    make_valid_utf8,
    nullif,
    octet_length,
    sha1,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tierscope.llm.corpus import sanitize_text
from tierscope.llm.warc_records import (
    build_warcinfo_record,
    build_page_record,
    parse_page_record,
)
from tierscope.operators.skew import balanced_join
from tierscope.session import get_shuffle_partitions
from tierscope.storage import files
from tierscope.storage.columnar import is_write_complete, write_table
from tierscope.storage.workspace import materialize

_PAGE_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "refers_to": pa.int64(),
}
_INDEX_SCHEMA = pa.schema(
    _PAGE_FIELDS
    | {"file_name": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_RECORDS_SCHEMA = pa.schema(_PAGE_FIELDS | {"payload": pa.binary()})

_BATCH_ROWS = 4096
_BATCH_BYTES = 8 * 2**20


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 2**30,
    captured_at: dt.datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``pages``, with its UTF-8 ``html`` as the payload, and return the index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` is
    written as a response record and the others as revisit records referring to it. Rows tied for the
    largest id are all responses, and duplicate rows are each written. Null html becomes an empty payload,
    and a null URL or id is omitted from the record. Empty input produces an archive with no WARC files.
    A completed archive is never overwritten.

    Args:
        folder: A location accessible to all executors and supported by Arrow: a shared mount, HDFS, S3 or GCS.
        file_bytes: Size at which to roll over to a new file. Records are never split across files.
        captured_at: Capture timestamp for the records. Defaults to the current time.
    """
    spark = pages.sparkSession
    if is_write_complete(spark, f"{folder}/index"):
        raise FileExistsError(f"{folder} already holds an archive")
    payload = sanitize_text("html").cast("binary")
    payloads_df = pages.select(
        col("page_id").cast("bigint").alias("page_id"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        octet_length(payload).cast("bigint").alias("payload_bytes"),
        sha1(payload).alias("payload_digest"),
        payload.alias("payload"),
    )
    originals_df = (
        payloads_df.where(col("payload_bytes") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
        .drop("copies")
    )
    records_df = (
        balanced_join(
            payloads_df, materialize(originals_df, "originals"), "payload_digest"
        )
        .withColumn("refers_to", nullif("original", "page_id"))
        .withColumn(
            "record_type", when(isnull("refers_to"), "response").otherwise("revisit")
        )
        .withColumn("payload", when(isnull("refers_to"), col("payload")))
    )
    date = (
        (captured_at or dt.datetime.now(dt.UTC))
        .astimezone(dt.UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_files, files.to_qualified_uri(spark, f"{folder}/warc"), date, file_bytes
    )
    return write_table(
        _map_rows(
            records_df.select(*_RECORDS_SCHEMA.names), write_partition, _INDEX_SCHEMA
        ),
        f"{folder}/index",
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: ``file_name``, ``offset``, ``length`` and all ``read_records`` columns except ``payload``."""
    if not is_write_complete(spark, f"{folder}/index"):
        raise FileNotFoundError(f"no finished archive at {folder}")
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_records(
    index_df: DataFrame,
    folder: str,
    gap_bytes: int = 2**16,
    read_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Read the record referenced by each row of ``index_df``, preserving duplicates.

    Byte ranges are partitioned by file segment, so a large file is read in parallel, and then sorted.
    Adjacent ranges at most ``gap_bytes`` apart are coalesced into reads of up to ``read_bytes``.

    Returns:
        ``page_id``, ``url``, ``record_type``, ``payload_bytes``, ``payload_digest`` as hexadecimal SHA-1,
        ``refers_to`` and ``payload``, all parsed from the files. The payload is null for revisit records.
    """
    spark = index_df.sparkSession
    # Set the partition count explicitly, or Spark would derive it from the small size of the index rows.
    ranges_df = (
        index_df.select("file_name", "offset", "length")
        .repartition(
            get_shuffle_partitions(spark),
            "file_name",
            floor(col("offset") / read_bytes),
        )
        .sortWithinPartitions("file_name", "offset")
    )
    read_partition = partial(
        _read_ranges,
        files.to_qualified_uri(spark, f"{folder}/warc"),
        gap_bytes,
        read_bytes,
    )
    return _map_rows(ranges_df, read_partition, _RECORDS_SCHEMA)


def read_pages(index_df: DataFrame, folder: str) -> DataFrame:
    """Read ``page_id``, ``url`` and ``html`` for each row of ``index_df``, resolving revisits to their response."""
    responses_df = read_index(index_df.sparkSession, folder).where(
        col("record_type") == "response"
    )
    ranges_df = (
        responses_df.groupBy("payload_digest")
        .agg(F.min(struct("file_name", "offset", "length")).alias("range"))
        .join(
            index_df.select("payload_digest").distinct(), "payload_digest", "left_semi"
        )
        .select("range.*")
    )
    payloads_df = read_records(ranges_df, folder).select(
        "payload_digest", col("payload").cast("string").alias("html")
    )
    pages_df = index_df.select("page_id", "url", "payload_digest")
    return balanced_join(
        pages_df, materialize(payloads_df, "payloads"), "payload_digest"
    ).drop("payload_digest")


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], gap_bytes: int, read_bytes: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (start, end) byte ranges so that each group can be fetched in a single read."""
    group = []
    for start, end in ranges:
        if group and (
            start - group[-1][1] > gap_bytes or end - group[0][0] > read_bytes
        ):
            yield group
            group = []
        group.append((start, end))
    if group:
        yield group


def _write_files(
    uri: str, date: str, file_bytes: int, pages: Iterator[dict]
) -> Iterator[dict]:
    file_system, folder = fs.FileSystem.from_uri(uri)
    for first_page in pages:
        file_system.create_dir(folder)
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        with file_system.open_output_stream(
            f"{folder}/{file_name}", compression=None, buffer_size=2**20
        ) as file:
            offset = file.write(build_warcinfo_record(file_name, date))
            for page in chain([first_page], pages):
                length = file.write(build_page_record(page, date))
                yield page | {
                    "file_name": file_name,
                    "offset": offset,
                    "length": length,
                }
                offset += length
                if offset >= file_bytes:
                    break


def _read_ranges(
    uri: str, gap_bytes: int, read_bytes: int, rows: Iterator[dict]
) -> Iterator[dict]:
    file_system, folder = fs.FileSystem.from_uri(uri)
    for file_name, file_rows in groupby(rows, itemgetter("file_name")):
        ranges = ((row["offset"], row["offset"] + row["length"]) for row in file_rows)
        with file_system.open_input_file(f"{folder}/{file_name}") as file:
            for group in coalesce_ranges(ranges, gap_bytes, read_bytes):
                base_offset = group[0][0]
                data = file.read_at(group[-1][1] - base_offset, base_offset)
                yield from (
                    parse_page_record(data[start - base_offset : end - base_offset])
                    for start, end in group
                )


def _map_rows(
    rows: DataFrame,
    partition_fn: Callable[[Iterator[dict]], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream each partition through ``partition_fn``, batching the output by row count and payload size."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in partition_fn(
            chain.from_iterable(batch.to_pylist() for batch in batches)
        ):
            buffer.append(row)
            buffered_bytes += row["payload_bytes"]
            if len(buffer) >= _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return rows.mapInArrow(map_batches, from_arrow_schema(schema))
