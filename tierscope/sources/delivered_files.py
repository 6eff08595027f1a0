"""Ingestion of delivered files into the table of numbered lines that the delivery jobs read.

Senders can use any file name, and Spark's readers silently skip names that start with a dot or an
underscore. Tasks therefore list and read the files through Arrow, in byte-range splits.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, explode, lit, posexplode, sequence

from tierscope.session import get_shuffle_partitions
from tierscope.sources.deliveries import FILE_KEY
from tierscope.sources.literals import create_local_dataframe
from tierscope.sources.schemas import LINE_TYPES, to_ddl
from tierscope.sources.tables import DELIVERED_LINES
from tierscope.sources.text_lines import add_line_numbers
from tierscope.storage import files
from tierscope.storage.batches import BatchLog
from tierscope.storage.workspace import materialize, scratch_scope

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_BYTES = 16 * 2**20

_LINE_END = re.compile(rb"\r\n?|\n")
_FILES_SCHEMA = "folder string, file_name string, file_path string, size bigint"
_SPLITS_SCHEMA = "file_path string, file_block_start bigint, lines array<string>"


def ingest_deliveries(
    spark: SparkSession,
    deliveries_dir: str,
    data_dir: str,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Append the files ``<deliveries_dir>/<folder>/<file_name>`` to the delivered lines table in ``data_dir``.

    Returns the full table. Previously ingested files are skipped, and an interrupted run commits nothing.
    Lines are split on LF, CRLF or CR, even inside quotes, and stored unmodified.
    """
    batch_log = BatchLog(
        spark, f"{data_dir}/{DELIVERED_LINES}.parquet", to_ddl(LINE_TYPES)
    )
    root = files.to_qualified_uri(spark, deliveries_dir)
    with scratch_scope():
        ingested_files = batch_log.read().filter(col("line_no") == 1)
        new_files = materialize(
            _list_files(spark, root).join(ingested_files, FILE_KEY, "left_anti"),
            "new-files",
        )
        if not batch_log.next_id() or not new_files.isEmpty():
            batch_log.write(
                batch_log.next_id(), _read_lines(new_files, root, split_bytes)
            )
    return batch_log.read()


def _list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the non-empty files. The driver lists the folders and the executors list their contents."""
    file_system, path = fs.FileSystem.from_uri(root)
    folders = [
        (entry.path,)
        for entry in file_system.get_file_info(fs.FileSelector(path))
        if not entry.is_file
    ]
    return create_local_dataframe(spark, folders, "path string").mapInArrow(
        partial(_list_folders, root), _FILES_SCHEMA
    )


def _list_folders(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, _ = fs.FileSystem.from_uri(root)
    for batch in batches:
        for path in batch["path"].to_pylist():
            file_rows = [
                {
                    "folder": path.rpartition("/")[2],
                    "file_name": e.base_name,
                    "file_path": e.path,
                    "size": e.size,
                }
                for e in file_system.get_file_info(fs.FileSelector(path))
                if e.is_file and e.size
            ]
            if file_rows:
                yield pa.RecordBatch.from_pylist(file_rows)


def _read_lines(file_listing: DataFrame, root: str, split_bytes: int) -> DataFrame:
    split_offsets = explode(sequence(lit(0), col("size") - 1, lit(split_bytes)))
    lines = (
        file_listing.select("file_path", split_offsets.alias("file_block_start"))
        .repartition(get_shuffle_partitions(file_listing.sparkSession))
        .mapInArrow(partial(_read_splits, root, split_bytes), _SPLITS_SCHEMA)
        .select(
            "file_path",
            "file_block_start",
            posexplode("lines").alias("position", "line_text"),
        )
    )
    path_parts = F.split("file_path", "/")
    file_key_cols = [
        element_at(path_parts, -2).alias("folder"),
        element_at(path_parts, -1).alias("file_name"),
    ]
    return add_line_numbers(lines).select(*file_key_cols, "line_no", "line_text")


def _read_splits(
    root: str, split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, _ = fs.FileSystem.from_uri(root)
    for batch in batches:
        for split in batch.to_pylist():
            with file_system.open_input_file(split["file_path"]) as file:
                start, end = (
                    _find_next_line_start(file, split["file_block_start"] + offset)
                    for offset in (0, split_bytes)
                )
                lines = [
                    line.decode(errors="replace")
                    for line in file.read_at(end - start, start).splitlines()
                ]
            if lines:
                yield pa.RecordBatch.from_pylist([split | {"lines": lines}])


def _find_next_line_start(
    file: pa.NativeFile, position: int, chunk_size: int = 2**16
) -> int:
    """Return the offset of the first line starting at or after ``position``, or the file size if there is none."""
    if position == 0:
        return 0
    for offset in range(position - 1, file.size(), chunk_size):
        # Read one extra byte to detect a CRLF that crosses the chunk boundary.
        line_ending = _LINE_END.search(file.read_at(chunk_size + 1, offset))
        if line_ending and line_ending.start() < chunk_size:
            return offset + line_ending.end()
    return file.size()
