"""Jobs for raw deliveries: audits, strict and permissive loads, and a report built directly from the raw lines.

Jobs that write output use ``output_dir``, which defaults to a new shared folder.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tierscope.config import Folders, RunConfig
from tierscope.domain import COUNTIES
from tierscope.operators.counts import attach_counts, count_tiers
from tierscope.operators.tiers import rank_customers
from tierscope.parallel import run_concurrently
from tierscope.plans.strict_loads import StrictProductLoader
from tierscope.sources.deliveries import (
    FILE_KEY,
    check_column_order,
    parse_base_lines,
    parse_customer_lines,
    parse_product_lines,
    product_files,
)
from tierscope.sources.schemas import PRODUCT_TYPES
from tierscope.sources.tables import Tables
from tierscope.storage.columnar import write_split, write_table
from tierscope.storage.reports import publish, read_csv_report
from tierscope.storage.workspace import (
    materialize,
    make_unique_folder_path,
    resolve_output_path,
)

DELIVERED_CUSTOMER_VERSION = "c6"
DELIVERED_PRODUCT_VERSION = "p4"


@dataclass(frozen=True)
class ValidatedProductLines:
    """Tables written by ``sort_product_lines``."""

    products: DataFrame
    bad_lines: DataFrame
    skipped_files: DataFrame


def sort_product_lines(lines: DataFrame, folder: str) -> ValidatedProductLines:
    """Write valid product lines as typed rows, invalid lines with their rejection reason, and the skipped files.

    A file is skipped if its header does not list exactly the product columns. The output tables are
    ``product_files`` and ``product_lines``, each split into clean and quarantined rows.
    """
    valid_files, skipped_files = write_split(
        product_files(lines),
        f"{folder}/product_files",
        quarantine=col("columns").isNull(),
    )
    is_invalid = col("reason").isNotNull()
    parsed = parse_product_lines(lines, valid_files).withColumn(
        "line_text", when(is_invalid, col("line_text"))
    )
    valid_lines, invalid_lines = write_split(
        parsed, f"{folder}/product_lines", quarantine=is_invalid
    )
    return ValidatedProductLines(
        products=valid_lines.select("folder", *PRODUCT_TYPES),
        bad_lines=invalid_lines.select(
            *FILE_KEY, "line_no", "reason", "bad_column", "line_text"
        ),
        skipped_files=skipped_files.drop("columns"),
    )


def stage_customer_lines(lines: DataFrame, version: str, folder: str) -> DataFrame:
    """Stage the flagged customers from all delivered ``<version>.csv`` files."""
    return write_table(
        parse_customer_lines(lines, version), f"{folder}/customers_{version}"
    )


def publish_delivery_report(
    lines: DataFrame, counties: DataFrame, config: RunConfig
) -> DataFrame:
    """Stage delivered customers and products, quarantine invalid lines, and publish county counts."""
    spark = lines.sparkSession
    staging_dir = f"{config.folders.staging}/deliveries"
    load_tasks = [
        partial(stage_customer_lines, lines, config.customer_version, staging_dir),
        partial(sort_product_lines, lines, staging_dir),
    ]
    customers, product_lines = run_concurrently(spark, load_tasks)
    ranked = rank_customers(
        customers.filter(col("customer_id").isNotNull()), product_lines.products
    )
    report = attach_counts(counties, count_tiers(ranked, COUNTIES))
    return read_csv_report(spark, publish(report, COUNTIES, config), report.columns)


def audit_product_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product file's header status, to prevent columns from being read under the wrong name."""
    files = materialize(
        product_files(Tables(spark, data_dir).delivered_lines()), "product-files"
    )
    return check_column_order(files).drop("columns")


def load_product_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage and return the products from every fully valid delivery. Reruns add only new deliveries."""
    loader = StrictProductLoader(
        spark,
        output_dir or make_unique_folder_path(spark, "deliveries"),
        whole_folders=True,
    )
    loader.load(Tables(spark, data_dir).delivered_lines())
    return loader.products()


def quarantine_product_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return every product line that would fail a strict load, so the sender can fix them all at once."""
    lines = Tables(spark, data_dir).delivered_lines()
    return sort_product_lines(
        lines, output_dir or make_unique_folder_path(spark, "deliveries")
    ).bad_lines


def load_customer_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    version: str = DELIVERED_CUSTOMER_VERSION,
) -> DataFrame:
    """Stage and return the flagged customers from all delivered customer files."""
    lines = Tables(spark, data_dir).delivered_lines()
    return stage_customer_lines(
        lines, version, output_dir or make_unique_folder_path(spark, "deliveries")
    )


def load_base_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage and return all delivered base data in long format, with one row per geography and column."""
    base_data = parse_base_lines(Tables(spark, data_dir).delivered_lines())
    return write_table(base_data, resolve_output_path(spark, output_dir, "base_facts"))


def delivery_coverage_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the county report for the delivered files. Invalid product lines do not fail the job."""
    tables = Tables(spark, data_dir)
    config = RunConfig(
        Folders.under(output_dir or make_unique_folder_path(spark, "deliveries")),
        product_version=DELIVERED_PRODUCT_VERSION,
        customer_version=DELIVERED_CUSTOMER_VERSION,
    )
    return publish_delivery_report(
        tables.delivered_lines(), tables.base(COUNTIES, "geoid"), config
    )
