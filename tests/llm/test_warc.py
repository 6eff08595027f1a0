"""Pages round-trip through a WARC archive, and readers fetch only the selected records."""

from __future__ import annotations

import gzip
import hashlib
import re

import pytest
from pyspark.errors import PythonException

from tests.llm.support import column_by_id, generate_text, with_clashing_columns
from tests.support import assert_rows_equal
from tierscope.llm.jobs import archive_pages
from tierscope.llm.warc import (
    coalesce_ranges,
    read_index,
    read_pages,
    read_records,
    write_archive,
)
from tierscope.sources.literals import create_local_dataframe

LARGE, SMALL = "é" * 500, "x" * 999
METADATA_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]

# Synthetic pages, including a URL and a payload that mimic WARC headers.
PAGES = [
    (1, "http://a.example/1", LARGE),
    (3, "http://a.example/3", LARGE),
    (3, "http://a.example/3", LARGE),
    (2, None, LARGE),
    (4, "", SMALL),
    (5, "http://a.example/ü", SMALL),
    (6, "http://a.example/\r\nWARC-Type: revisit", None),
    (0, "http://a.example/0", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0"),
    (None, "http://a.example/long", generate_text(0, 300_000)),
]


def pages(spark, rows):
    return with_clashing_columns(
        create_local_dataframe(spark, rows, "page_id bigint, url string, html string")
    )


def expected_metadata(page_id, html, refers_to=None):
    payload = (html or "").encode()
    return (
        page_id,
        len(payload),
        hashlib.sha1(payload).hexdigest(),
        "revisit" if refers_to else "response",
        refers_to,
    )


@pytest.mark.usefixtures("as_if_large")
def test_round_trip_with_revisits(spark, tmp_path):
    archive_dir = f"{tmp_path}/crawl 1+ü"
    index_df = write_archive(pages(spark, PAGES), archive_dir, file_bytes=700)
    records_df = read_records(index_df, archive_dir).select(*METADATA_COLUMNS)
    assert_rows_equal(
        records_df,
        [
            expected_metadata(page_id, html, 3 if page_id in (1, 2) else None)
            for page_id, _, html in PAGES
        ],
    )
    assert_rows_equal(
        read_pages(index_df, archive_dir),
        [(page_id, url, html or "") for page_id, url, html in PAGES],
    )
    assert_rows_equal(
        read_pages(read_index(spark, archive_dir).filter("page_id = 1"), archive_dir),
        PAGES[:1],
    )
    with pytest.raises(FileExistsError):
        write_archive(pages(spark, PAGES), archive_dir)


def test_files_can_be_read_sequentially_without_index(spark, tmp_path):
    write_archive(pages(spark, PAGES).coalesce(1), str(tmp_path))
    (file,) = tmp_path.glob("warc/*.warc.gz")
    remaining = gzip.decompress(file.read_bytes())
    record_types = []
    while remaining:
        header, remaining = remaining.split(b"\r\n\r\n", 1)
        length = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and remaining[length : length + 4] == b"\r\n\r\n"
        )
        record_types += re.findall(rb"\r\nWARC-Type: (\w+)", header)
        remaining = remaining[length + 4 :]
    assert sorted(record_types) == [b"response"] * 7 + [b"revisit"] * 2 + [b"warcinfo"]


def test_corrupt_records_and_orphan_files_are_ignored_unless_selected(spark, tmp_path):
    index_df = write_archive(
        pages(spark, [(n, None, generate_text(n, 50)) for n in range(20)]),
        str(tmp_path),
    )
    corrupt_record = index_df.filter("page_id = 7").first()
    with open(tmp_path / "warc" / corrupt_record.file_name, "r+b") as file:
        file.seek(corrupt_record.offset + corrupt_record.length // 2)
        file.write(b"made-up damage")
    (tmp_path / "warc/left-by-a-lost-task.warc.gz").write_bytes(b"made-up junk")
    assert read_records(index_df.filter("page_id != 7"), str(tmp_path)).count() == 19
    with pytest.raises(PythonException):
        read_records(index_df, str(tmp_path)).collect()


def test_ranges_are_coalesced_across_small_gaps_up_to_read_size():
    ranges = [(0, 10), (10, 20), (25, 30), (36, 40), (40, 300), (300, 310)]
    assert list(coalesce_ranges(ranges, gap_bytes=5, read_bytes=100)) == [
        ranges[:3],
        *([byte_range] for byte_range in ranges[3:]),
    ]


def test_empty_input_writes_empty_archive(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_index(spark, str(tmp_path))
    write_archive(pages(spark, []), str(tmp_path))
    assert read_records(read_index(spark, str(tmp_path)), str(tmp_path)).isEmpty()


def test_archive_metadata_matches_sample_pages(spark, sample_dir):
    expected = [
        expected_metadata(*page)
        for page in column_by_id(sample_dir, "pages", "html").items()
    ]
    assert_rows_equal(archive_pages(spark, sample_dir), expected)
