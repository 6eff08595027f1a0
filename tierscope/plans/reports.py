"""Individual coverage reports, built directly from the tables in a data folder.

A report has one row per base row: its base columns, then total and per-tier customer counts, overall
and per product model. Each job publishes under ``output_dir``, which defaults to a new shared folder,
and returns the report read back from storage. ``publish_report`` also returns its location.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif

from tierscope.config import Folders, Outputs, RunConfig
from tierscope.domain import (
    ALL_STATES,
    BLOCK_GROUPS,
    BLOCKS,
    COUNTIES,
    MODEL_SCOPES,
    STATES,
    TRACTS,
    Level,
    level_named,
    state_scope,
)
from tierscope.functions.quality import is_of_model
from tierscope.operators.counts import (
    attach_counts,
    count_columns,
    count_tiers,
    with_cumulative_bronze,
)
from tierscope.operators.tiers import rank_customers
from tierscope.parallel import run_concurrently
from tierscope.plans.run import count_coverage
from tierscope.sources.tables import CURRENT, Tables
from tierscope.storage.reports import (
    STATE_NAME,
    publish,
    read_columnar_report,
    read_csv_report,
)
from tierscope.storage.workspace import make_unique_folder_path

log = logging.getLogger(__name__)

OUTPUT_FORMATS = ("csv", "by_state", "columnar")

_DEFAULT_REQUESTS = (
    "Tracts,p2,06,csv;Block Groups,p3,11,columnar;Blocks,p2,All,by_state"
)


@dataclass(frozen=True)
class ReportRequest:
    """A request for a report in one of the ``OUTPUT_FORMATS``.

    If a state is given, customers and products are filtered to block codes that start with its code.
    """

    level: Level
    product_version: str = CURRENT
    state: str | int = ALL_STATES
    form: str = "csv"

    def __post_init__(self) -> None:
        object.__setattr__(self, "state", state_scope(self.state))
        if self.form not in OUTPUT_FORMATS:
            raise ValueError(
                f"unknown output form {self.form!r}: use one of {OUTPUT_FORMATS}"
            )

    @classmethod
    def parse(cls, text: str) -> ReportRequest:
        """Parse a request from a 'level,product version,state,format' string."""
        level, product_version, state, output_format = text.split(",")
        return cls(level_named(level), product_version, state, output_format)


@dataclass(frozen=True)
class StoredReport:
    """A published report's location and the rows read back from it."""

    location: str
    rows: DataFrame


def publish_report(
    tables: Tables,
    request: ReportRequest,
    output_dir: str | None = None,
    replace: bool = False,
) -> StoredReport:
    """Write only the requested report. Existing CSV output is always overwritten, a table only if ``replace`` is set."""
    spark = tables.spark
    config = RunConfig(
        Folders.under(output_dir or make_unique_folder_path(spark, "report")),
        request.product_version,
        state=request.state,
        outputs=Outputs(
            **{fmt: fmt == request.form for fmt in OUTPUT_FORMATS},
            replace_columnar=replace,
        ),
    )
    customers = tables.customers()
    products = tables.products_of(request.product_version)
    if request.state != ALL_STATES:
        customers = customers.filter(col("geoid").startswith(request.state))
        products = products.filter(col("block_geoid").startswith(request.state))
    report = attach_counts(
        tables.base(request.level),
        count_coverage(customers, products, request.level, config),
    )
    location = publish(
        report,
        request.level,
        config,
        tables.state_codes() if config.outputs.by_state else None,
    )
    log.info("%s written to %s", request.level.name, location)
    if config.outputs.columnar:
        return StoredReport(location, read_columnar_report(spark, location))
    columns = (
        [*report.columns, STATE_NAME] if config.outputs.by_state else report.columns
    )
    return StoredReport(location, read_csv_report(spark, location, columns))


def publish_requested_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    requests: str = _DEFAULT_REQUESTS,
    replace: bool = False,
) -> DataFrame:
    """Publish each requested report and return its counts and its location relative to the output folder.

    ``requests`` is a semicolon-separated list of 'level,product version,state,format' entries.
    """
    tables = Tables(spark, data_dir)
    output_root = output_dir or make_unique_folder_path(spark, "reports")

    def process_request(request: ReportRequest) -> DataFrame:
        report = publish_report(tables, request, output_root, replace)
        return report.rows.select(
            lit(request.form).alias("output_form"),
            lit(request.product_version).alias("product_version"),
            lit(request.level.name).alias("geo_level"),
            lit(request.state).alias("state_scope"),
            lit(report.location.removeprefix(f"{output_root}/")).alias("location"),
            "geoid",
            *count_columns(MODEL_SCOPES),
        )

    unique_requests = dict.fromkeys(map(ReportRequest.parse, requests.split(";")))
    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, [partial(process_request, request) for request in unique_requests]
        ),
    )


def coverage_blocks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state: str = ALL_STATES,
    version: str = CURRENT,
) -> DataFrame:
    """Publish the block report as a single CSV file."""
    return publish_report(
        Tables(spark, data_dir), ReportRequest(BLOCKS, version, state), output_dir
    ).rows


def coverage_block_groups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state: str = ALL_STATES,
    version: str = CURRENT,
) -> DataFrame:
    """Publish the block group report as a single CSV file."""
    return publish_report(
        Tables(spark, data_dir), ReportRequest(BLOCK_GROUPS, version, state), output_dir
    ).rows


def coverage_tracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state: str = ALL_STATES,
    version: str = CURRENT,
) -> DataFrame:
    """Publish the tract report as a single CSV file."""
    return publish_report(
        Tables(spark, data_dir), ReportRequest(TRACTS, version, state), output_dir
    ).rows


def coverage_counties(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state: str = ALL_STATES,
    version: str = CURRENT,
) -> DataFrame:
    """Publish the county report as a single CSV file."""
    return publish_report(
        Tables(spark, data_dir), ReportRequest(COUNTIES, version, state), output_dir
    ).rows


def coverage_states(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state: str = ALL_STATES,
    version: str = CURRENT,
) -> DataFrame:
    """Publish the state report as a single CSV file."""
    return publish_report(
        Tables(spark, data_dir), ReportRequest(STATES, version, state), output_dir
    ).rows


def export_report_by_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state: str = ALL_STATES,
    version: str = CURRENT,
) -> DataFrame:
    """Publish the block report as CSV partitioned by state name, and return each block's partition value and counts.

    Empty strings are returned as null, matching what other readers of the files see.
    """
    report = publish_report(
        Tables(spark, data_dir),
        ReportRequest(BLOCKS, version, state, "by_state"),
        output_dir,
    )
    geoid = nullif("geoid", lit("")).alias("geoid")
    return report.rows.select(
        col(STATE_NAME).alias("state_name"), geoid, *count_columns(MODEL_SCOPES)
    )


def export_report_columnar(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    replace: bool = False,
    state: str = ALL_STATES,
    version: str = CURRENT,
) -> DataFrame:
    """Publish the block group report as a typed table. An existing table is overwritten only if ``replace`` is set."""
    request = ReportRequest(BLOCK_GROUPS, version, state, "columnar")
    return publish_report(Tables(spark, data_dir), request, output_dir, replace).rows


def coverage_bronze_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return county counts with cumulative Bronze: all customers with an adequate product, i.e. Silver plus Gold."""
    tables = Tables(spark, data_dir)
    ranked = rank_customers(tables.customers(), tables.products(), MODEL_SCOPES)
    counts = with_cumulative_bronze(
        count_tiers(ranked, COUNTIES, MODEL_SCOPES), MODEL_SCOPES
    )
    return attach_counts(tables.base(COUNTIES, "geoid"), counts)


def model_coverage(
    spark: SparkSession, data_dir: str, model: str | int = "A", level: str = TRACTS.name
) -> DataFrame:
    """Return one model's Bronze, Silver and Gold counts at one level, scanning only that model's products."""
    tables = Tables(spark, data_dir)
    geo_level = level_named(level)
    ranked = rank_customers(
        tables.customers(), tables.products().filter(is_of_model(model))
    )
    return attach_counts(
        tables.base(geo_level, "geoid"), count_tiers(ranked, geo_level)
    )
