"""Helpers for building inputs, comparing results, and querying a data directory with DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tierscope.operators.skew import HOT_KEY_ROWS
from tierscope.sources.literals import create_local_dataframe
from tierscope.sources.schemas import (
    CHANGE_TYPES,
    LINE_TYPES,
    LOCATION_TYPES,
    PRODUCT_TYPES,
    STATE_TYPES,
    to_ddl,
)

PRODUCT_HEADER = ",".join(PRODUCT_TYPES)
FEED_START = dt.datetime(2024, 1, 1, tzinfo=dt.UTC)

# Simulate large inputs: disable auto-broadcast joins and partition coalescing, and salt hot keys.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "8k",
    HOT_KEY_ROWS: "20",
}

_SIZE_COLUMNS = ("population", "housing_units", "land_area_m2")
_ECONOMIC_COLUMNS = ("median_income", "poverty_rate")
_NAMED_BASE_TYPES = dict.fromkeys(
    ("geoid", "geo_name", *_SIZE_COLUMNS, *_ECONOMIC_COLUMNS, "remarks"), "string"
)

TABLE_TYPES = {
    "customer_locations": LOCATION_TYPES,
    "products": PRODUCT_TYPES,
    "products_previous": PRODUCT_TYPES,
    "base_blocks": dict.fromkeys(
        ("geoid", *_SIZE_COLUMNS, "urban_flag", "point_latitude", "point_longitude"),
        "string",
    ),
    "base_block_groups": dict.fromkeys(
        ("geoid", *_SIZE_COLUMNS, *_ECONOMIC_COLUMNS), "string"
    ),
    "base_tracts": _NAMED_BASE_TYPES,
    "base_counties": _NAMED_BASE_TYPES,
    "base_states": _NAMED_BASE_TYPES,
    "state_codes": STATE_TYPES,
    "csv_lines": LINE_TYPES,
    "location_updates": CHANGE_TYPES | LOCATION_TYPES,
    "product_updates": CHANGE_TYPES | PRODUCT_TYPES,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_parquet(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write a table's rows to one Parquet file, using small row groups so that multiple tasks read it."""
    column_types = TABLE_TYPES[table_name]
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in column_types.items()}
    )
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path, row_group_size=100)


def write_tables(folder: Path, **rows: Iterable[Sequence]) -> str:
    """Create a data directory with the given rows per table. Omitted tables are written empty."""
    for table_name in TABLE_TYPES:
        write_parquet(
            folder / f"{table_name}.parquet", table_name, rows.get(table_name, [])
        )
    return str(folder)


def make_table_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from the rows using the given table's schema."""
    return create_local_dataframe(spark, rows, to_ddl(TABLE_TYPES[table_name]))


def make_delivery_rows(folder: str, file_name: str, *lines: str) -> list[tuple]:
    """Build the ``csv_lines`` rows for one delivered file."""
    return [(folder, file_name, line_no, line) for line_no, line in enumerate(lines, 1)]


def feed_timestamp(hours: float) -> dt.datetime:
    """Return the timestamp the given number of hours after the change feeds start."""
    return FEED_START + dt.timedelta(hours=hours)


def get_file_mtimes(folder: str | Path) -> dict[Path, int]:
    """Map every file under a directory to its modification time, for detecting writes."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def write_lines(path: str | Path, *lines: str) -> None:
    """Write a text file, creating parent directories as needed."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def physical_plan(rows: DataFrame) -> str:
    """Return the formatted ``explain`` output. Capturing stdout instead would interleave plans from parallel tests."""
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


def count_scanned_rows(rows: DataFrame) -> int:
    """Execute the plan and count the rows output by its file scans. The plan must not contain a shuffle."""
    plan = rows._jdf.queryExecution().executedPlan()
    plan.execute().count()
    leaves = plan.collectLeaves()
    return sum(
        leaves.apply(i).metrics().apply("numOutputRows").value()
        for i in range(leaves.size())
    )


def open_duckdb(data_dir: str | Path):
    """Open an in-process DuckDB connection with a view for each table in the directory."""
    connection = duckdb.connect()
    for table_name in TABLE_TYPES:
        path = Path(data_dir, f"{table_name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def sql_rows(data_dir: str | Path, sql: str) -> list[tuple]:
    """Run a DuckDB query against the directory's tables and return its rows."""
    with open_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match, including duplicates and ignoring order. Floats are compared to nine digits."""
    actual_rows = _sort_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    with open_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        assert actual.columns == list(relation.columns)
        assert_rows_equal(actual, relation.fetchall())


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    normalized = [
        tuple(v.astimezone(dt.UTC) if isinstance(v, dt.datetime) else v for v in row)
        for row in rows
    ]
    float_indices = {
        i
        for row in normalized
        for i, value in enumerate(row)
        if isinstance(value, float)
    }

    def floats_last_key(row: tuple) -> list:
        return [
            (row[i] is not None, row[i])
            for i in sorted(range(len(row)), key=float_indices.__contains__)
        ]

    return sorted(normalized, key=floats_last_key)


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-8)
    return one == other
