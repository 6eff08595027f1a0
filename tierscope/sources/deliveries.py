"""Parsing of raw deliveries: tables of ``folder``, ``file_name``, ``line_no`` and ``line_text``.

Line 1 of each file is the header, and all later non-empty lines are data. Headers are joined to
the data lines and each line is parsed independently, so a file of any size can be processed in
parallel across the cluster.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    count_if,
    explode,
    get,
    least,
    left,
    length,
    lit,
    lower,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tierscope.functions.csv_text import (
    field_value,
    header_names,
    is_integer,
    is_well_quoted,
    split_fields,
)
from tierscope.operators.skew import balanced_join
from tierscope.sources.csv_files import select_flagged_customers
from tierscope.sources.schemas import LOCATION_TYPES, PRODUCT_TYPES
from tierscope.storage.workspace import materialize

FILE_KEY = ["folder", "file_name"]

_BASE_FILE_SUFFIX = "BaseData.csv"


def product_files(lines: DataFrame) -> DataFrame:
    """Return one row per ``product_*.csv`` file with its header, header status and data line count.

    ``header_status`` is the first that applies: 'unreadable' (missing, empty or invalid quoting),
    'unknown_column', 'incomplete' (a column is missing or duplicated) or 'ok'. ``columns`` holds
    the column names if the status is 'ok', and is null otherwise.
    """
    header_text = col("header_text")
    names = col("names")
    expected_names = lit(sorted(PRODUCT_TYPES))
    header_error = (
        when(
            header_text.isNull() | (header_text == "") | ~is_well_quoted(header_text),
            "unreadable",
        )
        .when(size(array_except(names, expected_names)) > 0, "unknown_column")
        .when(sort_array(names) != expected_names, "incomplete")
    )
    # Group by header first so that the single full scan of the lines uses a plain hash aggregate.
    return (
        lines.filter(_is_product_file())
        .groupBy(
            *FILE_KEY, when(col("line_no") == 1, col("line_text")).alias("header_text")
        )
        .agg(count_if(_is_data_line()).alias("data_lines"))
        .groupBy(*FILE_KEY)
        .agg(
            F.max(header_text).alias("header_text"),
            F.sum("data_lines").alias("data_lines"),
        )
        .withColumn("names", header_names(header_text))
        .select(
            *FILE_KEY,
            "header_text",
            coalesce(header_error, lit("ok")).alias("header_status"),
            "data_lines",
            when(header_error.isNull(), names).alias("columns"),
        )
    )


def check_column_order(
    files: DataFrame, loaded_files: DataFrame | None = None
) -> DataFrame:
    """Set the status to 'other_order' for valid headers whose column order differs from their folder's.

    ``files`` is the materialized output of ``product_files``. A folder's expected order comes from its
    first file, by name, with a valid header. Files in ``loaded_files`` take precedence over all others.
    """
    valid_files = files.filter(col("columns").isNotNull()).select(
        *FILE_KEY, "columns", lit(True).alias("is_new")
    )
    if loaded_files is not None:
        valid_files = valid_files.union(
            loaded_files.select(*FILE_KEY, "columns", lit(False))
        )
    column_orders = valid_files.groupBy("folder").agg(
        min_by("columns", struct("is_new", "file_name")).alias("folder_order")
    )
    status = when(col("columns") != col("folder_order"), "other_order").otherwise(
        col("header_status")
    )
    return (
        balanced_join(files, column_orders, "folder")
        .withColumn("header_status", status)
        .drop("folder_order")
    )


def parse_product_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Parse, validate and cast the data lines of the ``product_files`` entries that have a valid header.

    ``reason`` is null for a valid line. It is 'shape' for invalid quoting or a wrong field count,
    and otherwise 'not_integer', with the first offending column in ``bad_column``. The product
    columns of an invalid line should not be used.
    """
    layouts = files.filter(col("columns").isNotNull()).select(
        *FILE_KEY, _find_column_positions(col("columns"), PRODUCT_TYPES)
    )
    parsed_lines = _extract_named_fields(
        _split_data_lines(lines.filter(_is_product_file()), layouts), PRODUCT_TYPES
    )
    type_errors = [
        when(
            col(name).isNotNull() & ~is_integer(col(name)),
            struct(col(f"positions.{name}").alias("position"), lit(name).alias("name")),
        )
        for name, data_type in PRODUCT_TYPES.items()
        if data_type == "int"
    ]
    is_well_formed = (size("fields") == len(PRODUCT_TYPES)) & is_well_quoted(
        col("line_text")
    )
    validated = parsed_lines.withColumns(
        {"shaped": is_well_formed, "first_failure": least(*type_errors)["name"]}
    )
    bad_column = when(col("shaped"), col("first_failure"))
    return validated.select(
        *FILE_KEY,
        "line_no",
        when(~col("shaped"), "shape")
        .when(bad_column.isNotNull(), "not_integer")
        .alias("reason"),
        bad_column.alias("bad_column"),
        "line_text",
        *(
            col(name).try_cast(data_type).alias(name)
            for name, data_type in PRODUCT_TYPES.items()
        ),
    )


def parse_customer_lines(lines: DataFrame, version: str) -> DataFrame:
    """Parse the flagged customers, with their folder, from every ``<version>.csv`` file.

    Columns are matched by name, ignoring case, using the first occurrence of a duplicate name. Malformed
    lines never raise an error: missing columns and fields are null, and extra fields are dropped.
    """
    lines = lines.filter(col("file_name") == f"{version}.csv")
    layouts = _extract_headers(lines).select(
        *FILE_KEY, _find_column_positions(transform("names", lower), LOCATION_TYPES)
    )
    data_lines = _split_data_lines(lines, materialize(layouts, "customer-headers"))
    return select_flagged_customers(
        _extract_named_fields(data_lines, LOCATION_TYPES), "folder"
    )


def parse_base_lines(lines: DataFrame) -> DataFrame:
    """One fact per data line and column of every ``<level>BaseData.csv`` file. No line can fail.

    The geography is under the first column called GEOID, in any case; a file without one gives
    nothing. Values stay text.
    """
    lines = lines.filter(col("file_name").endswith(_BASE_FILE_SUFFIX))
    layouts = (
        _extract_headers(lines)
        .select(
            *FILE_KEY,
            "names",
            _find_column_positions(transform("names", lower), ["geoid"]),
        )
        .filter(col("positions.geoid") >= 0)
    )
    data_lines = _split_data_lines(lines, materialize(layouts, "base-headers"))
    return (
        _extract_named_fields(data_lines, ["geoid"])
        .select("*", posexplode("names").alias("position", "column_name"))
        .filter(col("position") != col("positions.geoid"))
        .select(
            "folder",
            left("file_name", length("file_name") - len(_BASE_FILE_SUFFIX)).alias(
                "geo_level"
            ),
            "geoid",
            "column_name",
            field_value(get("fields", "position")).alias("column_value"),
        )
    )


def _is_product_file() -> Column:
    return col("file_name").startswith("product_") & col("file_name").endswith(".csv")


def _is_data_line() -> Column:
    return (col("line_no") > 1) & (col("line_text") != "")


def _extract_headers(lines: DataFrame) -> DataFrame:
    return lines.filter(col("line_no") == 1).select(
        *FILE_KEY, header_names(col("line_text")).alias("names")
    )


def _find_column_positions(header: Column, column_names: Iterable[str]) -> Column:
    """Return a struct of each column's first zero-based index in the header, or -1 if it is missing."""
    positions = [
        (array_position(header, name) - 1).cast("int").alias(name)
        for name in column_names
    ]
    return struct(*positions).alias("positions")


def _split_data_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Inner join the data lines to their file's row in ``layouts`` and split each line into ``fields``."""
    data_lines = balanced_join(
        lines.filter(_is_data_line()), layouts, FILE_KEY, "inner"
    )
    # The optimizer inlines a projected expression into every downstream filter that uses it, which would
    # split each line repeatedly. Exploding a single-element array acts as an optimization barrier.
    return data_lines.withColumn(
        "fields", explode(array(split_fields(col("line_text"))))
    )


def _extract_named_fields(
    data_lines: DataFrame, column_names: Iterable[str]
) -> DataFrame:
    return data_lines.withColumns(
        {name: field_value(get("fields", f"positions.{name}")) for name in column_names}
    )
