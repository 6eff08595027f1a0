"""Reports on cleaned inputs: ids and block codes corrupted by spreadsheets are normalized, and customers deduplicated.

Extra whitespace and dropped leading zeros break the joins from customers to products and blocks, so the
standard reports undercount customers and classify too many of them as Bronze.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    lpad,
    substring_index,
    trim,
    when,
)

from tierscope.config import Folders, RunConfig
from tierscope.domain import BLOCKS, LEVELS, MODEL_SCOPES, Level
from tierscope.functions.numbers import matches_whole
from tierscope.operators.counts import (
    attach_counts,
    count_columns,
    roll_up,
    union_levels,
)
from tierscope.operators.tiers import is_flagged
from tierscope.parallel import run_concurrently
from tierscope.plans.run import count_coverage
from tierscope.sources.tables import Tables
from tierscope.storage.columnar import write_split, write_table
from tierscope.storage.reports import publish, read_csv_report
from tierscope.storage.workspace import materialize, resolve_output_path

_ID_DIGITS = 10


@dataclass(frozen=True)
class CleanedInputs:
    """Tables written by ``clean_inputs``. ``repairs`` holds the number of ``rows`` for each ``repair`` type."""

    customers: DataFrame
    products: DataFrame
    dropped_locations: DataFrame
    dropped_products: DataFrame
    repairs: DataFrame


def clean_inputs(
    locations: DataFrame, products: DataFrame, staging_dir: str
) -> CleanedInputs:
    """Normalize ids, then stage the products and one row per flagged customer with their lowest normalized block code.

    Rows whose id cannot be normalized are quarantined unchanged.
    """
    has_invalid_id = _normalize_id().isNull()
    locations = _with_normalized_id(locations).withColumn("block", _normalize_geoid())
    write_tasks = [
        partial(write_split, locations, f"{staging_dir}/locations", has_invalid_id),
        partial(
            write_split,
            _with_normalized_id(products),
            f"{staging_dir}/products",
            has_invalid_id,
        ),
    ]
    (locations, dropped_locations), (products, dropped_products) = run_concurrently(
        products.sparkSession, write_tasks
    )
    flagged = locations.filter(is_flagged())
    # A numeric min uses a hash aggregate, whereas a string min would sort the table.
    min_block = lpad(
        F.min(col("block").cast("bigint")).cast("string"), BLOCKS.digits, "0"
    )
    customers = write_table(
        flagged.groupBy("customer_id").agg(min_block.alias("geoid")),
        f"{staging_dir}/customers",
    )

    location_repairs = locations.agg(
        count_if("id_mended").alias("customer_ids_mended"),
        count_if(col("block") != col("geoid")).alias("geoids_mended"),
        (count_if(is_flagged()) - customers.count()).alias("customer_rows_merged"),
    )
    product_repairs = products.agg(lit("product_ids_mended"), count_if("id_mended"))
    repairs = write_table(
        location_repairs.unpivot([], None, "repair", "rows").union(product_repairs),
        f"{staging_dir}/repairs",
    )
    output_dfs = (
        df.drop("id_mended", "block")
        for df in (products, dropped_locations, dropped_products)
    )
    return CleanedInputs(customers, *output_dfs, repairs)


def cleaned_coverage_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build all five reports from cleaned inputs, publish them separately under ``cleaned`` and return their counts."""
    tables = Tables(spark, data_dir)
    config = RunConfig(Folders.under(resolve_output_path(spark, output_dir, "cleaned")))
    cleaned = clean_inputs(
        tables.locations(), tables.products(), config.folders.staging
    )
    counts = materialize(
        count_coverage(cleaned.customers, cleaned.products, BLOCKS, config),
        "coverage-counts",
    )

    def publish_level(level: Level) -> DataFrame:
        report = attach_counts(
            tables.base(level), counts if level == BLOCKS else roll_up(counts, level)
        )
        published = read_csv_report(
            spark, publish(report, level, config), report.columns
        )
        return published.select("geoid", *count_columns(MODEL_SCOPES))

    return union_levels(
        dict(
            zip(
                LEVELS,
                run_concurrently(
                    spark, [partial(publish_level, level) for level in LEVELS]
                ),
            )
        )
    )


def _with_normalized_id(df: DataFrame) -> DataFrame:
    normalized_id = coalesce(_normalize_id(), "customer_id")
    return df.withColumns(
        {"customer_id": normalized_id, "id_mended": normalized_id != col("customer_id")}
    )


def _normalize_id() -> Column:
    """Trim and zero-pad a customer id of one to ten digits. Return null for any other value."""
    trimmed = trim("customer_id")
    return when(
        matches_whole(trimmed, f"[0-9]{{1,{_ID_DIGITS}}}"),
        lpad(trimmed, _ID_DIGITS, "0"),
    )


def _normalize_geoid() -> Column:
    """Trim a block code, strip a trailing '.0' and restore a dropped leading zero. Return null if it is invalid."""
    trimmed = trim("geoid")
    block_code = lpad(substring_index(trimmed, ".", 1), BLOCKS.digits, "0")
    return when(matches_whole(trimmed, r"[0-9]{14,15}(?:\.0)?"), block_code)
