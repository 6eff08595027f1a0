"""Writers and readers for reports published as CSV, CSV partitioned by state, or columnar tables.

Count columns use snake_case internally (``gold_customers_a``) and PascalCase in published files
(``GoldCustomersA``). Base columns have the same names in both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tierscope.config import RunConfig
from tierscope.domain import MODEL_SCOPES, STATES, Level
from tierscope.functions.geoids import geoid_at
from tierscope.operators.counts import count_columns
from tierscope.operators.skew import balanced_join
from tierscope.sources.csv_records import CSV_FORMAT, read_header, read_records
from tierscope.sources.states import us_state_codes
from tierscope.storage.columnar import (
    PARQUET,
    is_write_complete,
    create_overwrite_writer,
    write_table,
)
from tierscope.storage.workspace import materialize

STATE_NAME = "StateName"

_PUBLISHED_NAMES = {
    name: name.title().replace("_", "") for name in count_columns(MODEL_SCOPES)
}
_INTERNAL_NAMES = {published: name for name, published in _PUBLISHED_NAMES.items()}


def publish(
    report_df: DataFrame,
    level: Level,
    config: RunConfig,
    state_codes_df: DataFrame | None = None,
) -> str:
    """Write a report in every configured output format and return the primary output path.

    The primary output is the columnar table if one was written, else the CSV, else the CSV partitioned
    by state. CSV outputs are always overwritten. A committed columnar table is overwritten only if
    ``replace_columnar`` is set; otherwise ``FileExistsError`` is raised before anything is written.
    """
    check_overwrite_allowed(report_df.sparkSession, level, config)
    outputs = config.outputs
    report_df = report_df.withColumnsRenamed(_PUBLISHED_NAMES)
    targets = {
        config.report_table(level): outputs.columnar,
        config.report_csv(level): outputs.csv,
        config.report_by_state(level): outputs.by_state,
    }
    output_paths = [path for path, is_enabled in targets.items() if is_enabled]
    # Compute the new report in full before overwriting an existing one.
    if len(output_paths) > 1 or is_write_complete(
        report_df.sparkSession, output_paths[0]
    ):
        report_df = materialize(report_df, "report")
    if outputs.columnar:
        write_table(report_df, config.report_table(level), config.staging.table_format)
    if outputs.csv:
        # repartition(1) keeps the upstream joins parallel; coalesce(1) would run them in a single task.
        _write_csv(
            report_df.repartition(1) if outputs.single_file else report_df,
            config.report_csv(level),
        )
    if outputs.by_state:
        # Rebalancing writes one file for a small state and splits a large state across several.
        by_state_df = _with_state_name(report_df, state_codes_df).hint(
            "rebalance", STATE_NAME
        )
        _write_csv(by_state_df, config.report_by_state(level), STATE_NAME)
    return output_paths[0]


def check_overwrite_allowed(
    spark: SparkSession, level: Level, config: RunConfig
) -> None:
    """Raise ``FileExistsError`` if the run would overwrite a columnar report without ``replace_columnar`` set."""
    table_path = config.report_table(level)
    outputs = config.outputs
    if (
        outputs.columnar
        and not outputs.replace_columnar
        and is_write_complete(spark, table_path, config.staging.table_format)
    ):
        raise FileExistsError(
            f"{table_path} exists; set replace_columnar to overwrite it"
        )


def read_csv_report(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a published CSV report, partitioned by state or not, with typed counts under their internal names.

    Passing ``columns`` avoids the Spark job that would read them from the header.
    """
    if not is_write_complete(spark, path):
        raise FileNotFoundError(f"no finished report at {path}")
    published_names = [
        _PUBLISHED_NAMES.get(name, name) for name in columns or read_header(spark, path)
    ]
    fields = [
        StructField(name, LongType() if name in _INTERNAL_NAMES else StringType())
        for name in published_names
    ]
    # Use a null sentinel that no file contains, so only unquoted empty fields are null and "" stays an empty string.
    return read_records(
        spark, path, StructType(fields), nullValue="\0null\0"
    ).withColumnsRenamed(_INTERNAL_NAMES)


def read_columnar_report(
    spark: SparkSession, path: str, table_format: str = PARQUET
) -> DataFrame:
    """Read a published columnar report, restoring the internal names of the count columns."""
    if not is_write_complete(spark, path, table_format):
        raise FileNotFoundError(f"no finished report at {path}")
    return (
        spark.read.format(table_format).load(path).withColumnsRenamed(_INTERNAL_NAMES)
    )


def _write_csv(df: DataFrame, path: str, *partition_by: str) -> None:
    create_overwrite_writer(df).options(**CSV_FORMAT, lineSep="\n").partitionBy(
        *partition_by
    ).csv(path)


def _with_state_name(
    report_df: DataFrame, state_codes_df: DataFrame | None
) -> DataFrame:
    """Add the state name column unless the base data already has one. Unknown states get null."""
    if STATE_NAME.lower() in map(str.lower, report_df.columns):
        return report_df
    if state_codes_df is None:
        state_codes_df = us_state_codes(report_df.sparkSession)
    names_df = state_codes_df.select(
        col("statefp20").alias("_state"), col("state_name").alias(STATE_NAME)
    )
    return balanced_join(
        report_df.withColumn("_state", geoid_at(STATES)), names_df, "_state"
    ).drop("_state")
