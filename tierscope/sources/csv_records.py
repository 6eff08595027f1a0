"""Parallel CSV reader that supports multiline quoted values.

Spark either splits files on line boundaries, which breaks multiline values, or reads each file in one task,
where an unmatched quote consumes the rest of the file. This reader first scans for lines with unbalanced
quotes. If there are none, it uses Spark's reader. Otherwise it merges continuation lines before parsing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    from_csv,
    left,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StructType

from tierscope.functions.csv_text import (
    closes_quotes,
    header_names,
    is_well_quoted,
    opens_quotes,
    split_fields,
)
from tierscope.operators.skew import balanced_join
from tierscope.operators.timelines import backward_fill, with_row_numbers
from tierscope.sources.text_lines import number_scanned_lines
from tierscope.storage.workspace import materialize

# Options for all CSV reads and writes: header row, quotes escaped by doubling, whitespace preserved.
CSV_FORMAT = {
    "header": True,
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_LINE_KEY = ["file_path", "line_no"]

# Limits record size: quotes that would span more lines than this are treated as unmatched.
_MAX_LINES_PER_RECORD = 100_000


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the first file's column names, followed by any Hive-style partition columns."""
    return spark.read.options(**CSV_FORMAT).csv(path).columns


def read_records(
    spark: SparkSession, path: str, schema: StructType, **options: str | bool
) -> DataFrame:
    """Read CSV files with headers, passing any extra ``options`` to Spark's CSV parser.

    Lines are merged into one record only if the result has valid quoting and matches the schema's field
    count. Any other line is parsed on its own and is repaired or rejected according to ``mode``. When
    values span lines, records must end in LF or CRLF.
    """
    # count() scans all splits in parallel, whereas isEmpty() would scan them in progressively larger batches.
    if not spark.read.text(path).filter(_has_odd_quotes()).count():
        return spark.read.options(**CSV_FORMAT, **options).schema(schema).csv(path)

    raw_lines = spark.read.text(path, lineSep="\n")
    partition_cols = raw_lines.columns[1:]
    data_schema = StructType(
        [field for field in schema if field.name not in partition_cols]
    )
    lines = number_scanned_lines(raw_lines)
    records = _merge_multiline_records(lines, len(data_schema)).withColumn(
        "value", _strip_carriage_return(col("value"))
    )
    headers = _extract_headers(lines)
    if not options.get("enforceSchema", True):
        if mismatched_header := headers.filter(
            ~col("names").eqNullSafe(lit(data_schema.names))
        ).first():
            raise ValueError(
                f"the header of {mismatched_header.file_path} is not {data_schema.names}"
            )
    parse_options = {
        name: str(value)
        for name, value in (CSV_FORMAT | options).items()
        if name != "header"
    }
    return (
        records.filter(trim("value") != "")
        .join(headers, _LINE_KEY, "left_anti")
        .select(
            from_csv("value", data_schema.toDDL(), parse_options).alias("record"),
            *partition_cols,
        )
        .select(
            "record.*",
            *(col(name).cast(schema[name].dataType) for name in partition_cols),
        )
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return the path, line number and parsed column ``names`` of each file's first non-blank line."""
    non_blank_lines = lines.filter(trim(_strip_carriage_return(col("value"))) != "")
    header_keys = materialize(
        non_blank_lines.groupBy("file_path").agg(F.min("line_no").alias("line_no")),
        "first-lines",
    )
    names = header_names(_strip_carriage_return(col("value"))).alias("names")
    return materialize(
        lines.join(header_keys, _LINE_KEY).select(*_LINE_KEY, names), "headers"
    )


def _merge_multiline_records(lines: DataFrame, n_fields: int) -> DataFrame:
    """Merge each multiline record into one row with its first line number. Other lines are unchanged."""
    span_lines = _find_quoted_spans(lines).select(
        "file_path", "first", explode(sequence("first", "last")).alias("line_no")
    )
    ordered_values = sort_array(collect_list(struct("line_no", "value")))["value"]
    record = _strip_carriage_return(col("value"))
    multiline_records = materialize(
        balanced_join(
            lines, materialize(span_lines, "spanned-lines"), _LINE_KEY, "inner"
        )
        .groupBy(
            "first",
            *(name for name in lines.columns if name not in ("line_no", "value")),
        )
        .agg(
            F.max("line_no").alias("last"),
            array_join(ordered_values, "\n").alias("value"),
        )
        .filter(is_well_quoted(record) & (size(split_fields(record)) == n_fields)),
        "joined-lines",
    )
    merged_line_keys = multiline_records.select(
        "file_path", explode(sequence("first", "last")).alias("line_no")
    )
    single_line_records = balanced_join(lines, merged_line_keys, _LINE_KEY, "left_anti")
    return single_line_records.unionByName(
        multiline_records.withColumnRenamed("first", "line_no").drop("last")
    )


def _find_quoted_spans(lines: DataFrame) -> DataFrame:
    """Find the ``first`` and ``last`` line of each span from an opening quote to the next unbalanced line.

    A line is unbalanced if it has an odd number of quotes. Its syntax usually shows whether it opens a
    value. An ambiguous line such as ``a,"`` could also close one, so it opens a value if and only if the
    previous unbalanced line does not. Ambiguous lines therefore alternate from the last unambiguous line.
    """
    line = _strip_carriage_return(col("value"))
    unbalanced = lines.filter(_has_odd_quotes()).select(
        *_LINE_KEY,
        opens_quotes(line).alias("may_open"),
        closes_quotes(line).alias("may_close"),
    )
    unbalanced = with_row_numbers(
        materialize(unbalanced, "odd-lines"), "file_path", ["line_no"], "number"
    )
    row_number = col("number")
    may_open = col("may_open")
    opening_parity = when(~may_open, (row_number + 1) % 2).when(
        ~col("may_close"), row_number % 2
    )
    unbalanced = unbalanced.withColumns(
        {"backwards": -row_number, "opening_parity": opening_parity}
    )
    unbalanced = backward_fill(unbalanced, "file_path", ["backwards"], "opening_parity")
    is_span_start = row_number % 2 == coalesce("opening_parity", lit(1))
    return (
        unbalanced.filter(is_span_start | col("may_close"))
        .groupBy("file_path", when(is_span_start, row_number).otherwise(row_number - 1))
        .agg(F.min("line_no").alias("first"), F.max("line_no").alias("last"))
        .filter((col("last") - col("first")).between(1, _MAX_LINES_PER_RECORD - 1))
    )


def _has_odd_quotes() -> Column:
    return col("value").contains('"') & (regexp_count("value", lit('"')) % 2 == 1)


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
