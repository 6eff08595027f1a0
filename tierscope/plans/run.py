"""End-to-end coverage job: reads CSV files or staged tables and publishes one report per level."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierscope.config import RunConfig
from tierscope.domain import MODEL_SCOPES, Level
from tierscope.functions.geoids import in_state
from tierscope.operators.counts import (
    attach_counts,
    count_tiers,
    roll_up,
    with_cumulative_bronze,
)
from tierscope.operators.tiers import rank_customers
from tierscope.parallel import run_concurrently
from tierscope.sources.inputs import load_base, load_customers, load_products
from tierscope.storage.reports import publish, check_overwrite_allowed
from tierscope.storage.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishedReport:
    """Output location, columns and elapsed time for one level's report."""

    level: Level
    location: str
    columns: list[str]
    minutes: float


@dataclass(frozen=True)
class RunResult:
    """The reports from a completed run, in configured level order, and the total elapsed time."""

    reports: list[PublishedReport]
    minutes: float


def count_coverage(
    customers: DataFrame, products: DataFrame, level: Level, config: RunConfig
) -> DataFrame:
    """Compute the thirteen coverage counts per geography at ``level``, using the run's scope and standards.

    Single-state runs only include products filed in that state.
    """
    customers = customers.filter(
        col("customer_id").isNotNull() & in_state(config.state)
    )
    products = products.filter(in_state(config.state, "block_geoid"))
    ranked = rank_customers(
        customers.select("customer_id", "geoid"),
        products,
        MODEL_SCOPES,
        config.standards,
    )
    counts = count_tiers(ranked, level, MODEL_SCOPES)
    return (
        with_cumulative_bronze(counts, MODEL_SCOPES)
        if config.bronze_as_reach
        else counts
    )


def run_coverage(
    spark: SparkSession,
    config: RunConfig,
    state_codes: DataFrame | None = None,
    on_report: Callable[[PublishedReport], None] | None = None,
) -> RunResult:
    """Stage the inputs, aggregate customer counts once, and publish a report for each level.

    An interrupted run is safe to retry: completed staged tables are reused, partial output is
    rebuilt, and CSV reports are overwritten. The run fails fast if an existing columnar report
    may not be overwritten. Progress is logged to this module's logger.

    Args:
        state_codes: State name lookup for splitting reports by state. Defaults to the built-in table.
        on_report: Called with each report as soon as it is published.
    """
    for level in config.levels:
        check_overwrite_allowed(spark, level, config)
    start_time = time.monotonic()
    log.info(
        "run started: products %s, customers %s, state %s",
        config.product_version,
        config.customer_version,
        config.state,
    )
    loaders = [
        partial(load_customers, spark, config),
        partial(load_products, spark, config),
    ]
    loaders += [partial(load_base, spark, config, level) for level in config.levels]
    customers, products, *base_tables = run_concurrently(spark, loaders)
    log.info("inputs ready after %.1f minutes", _minutes_since(start_time))

    finest_level = max(config.levels, key=lambda level: level.digits)
    counts = materialize(
        count_coverage(customers, products, finest_level, config), "coverage-counts"
    )
    log.info("customers counted after %.1f minutes", _minutes_since(start_time))

    def publish_level(level: Level, base: DataFrame) -> PublishedReport:
        level_start_time = time.monotonic()
        report = attach_counts(
            base, counts if level == finest_level else roll_up(counts, level)
        )
        location = publish(report, level, config, state_codes)
        published = PublishedReport(
            level, location, report.columns, _minutes_since(level_start_time)
        )
        log.info(
            "%s written in %.1f minutes to %s", level.name, published.minutes, location
        )
        if on_report:
            on_report(published)
        return published

    publish_steps = [
        partial(publish_level, level, base)
        for level, base in zip(config.levels, base_tables)
    ]
    result = RunResult(
        run_concurrently(spark, publish_steps, config.parallel_reports),
        _minutes_since(start_time),
    )
    log.info("run finished in %.1f minutes", result.minutes)
    return result


def _minutes_since(start_time: float) -> float:
    return (time.monotonic() - start_time) / 60
