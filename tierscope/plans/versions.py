"""Product version comparisons: report backfills, customer tier transitions and offer diffs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tierscope.config import Folders, RunConfig
from tierscope.domain import COUNTIES, MODEL_SCOPES, TRACTS, Level
from tierscope.functions.geoids import geoid_at
from tierscope.functions.quality import tier_name
from tierscope.operators.counts import attach_counts, count_columns, sum_columns
from tierscope.operators.tiers import attach_ranks, ranks_above_bronze
from tierscope.parallel import run_concurrently
from tierscope.plans.run import count_coverage
from tierscope.sources.schemas import OFFER_KEY, PRODUCT_TYPES
from tierscope.sources.tables import Tables
from tierscope.storage.reports import publish, read_csv_report
from tierscope.storage.workspace import make_unique_folder_path


def backfill_reports(
    customers: DataFrame,
    versions: Mapping[str, DataFrame],
    base: DataFrame,
    level: Level,
    config: RunConfig,
) -> DataFrame:
    """Stage each product version, publish its CSV report, and return the union of the reports.

    Every path includes the version, so rerunning one version does not affect the others.
    """
    spark = customers.sparkSession

    def backfill_version(version: str, products: DataFrame) -> DataFrame:
        version_config = replace(config, product_version=version)
        staged = version_config.staging.read_through(
            spark, version_config.staged_products(), lambda: products
        )
        report = attach_counts(
            base, count_coverage(customers, staged, level, version_config)
        )
        published = read_csv_report(
            spark, publish(report, level, version_config), report.columns
        )
        return published.select(lit(version).alias("product_version"), "*")

    backfill_steps = [
        partial(backfill_version, version, products)
        for version, products in versions.items()
    ]
    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, backfill_steps, config.parallel_reports),
    )


def count_transitions(
    customers: DataFrame, previous: DataFrame, current: DataFrame
) -> DataFrame:
    """Count customers by county, model scope, previous tier and current tier, including unchanged tiers."""
    rank_cols = [scope.column("rank") for scope in MODEL_SCOPES]
    previous_rank_cols = {rank_col: f"previous_{rank_col}" for rank_col in rank_cols}
    joined_ranks = (
        ranks_above_bronze(previous, MODEL_SCOPES)
        .withColumnsRenamed(previous_rank_cols)
        .join(ranks_above_bronze(current, MODEL_SCOPES), "customer_id", "full")
    )
    transitions = [
        struct(
            lit(scope.name).alias("model_scope"),
            tier_name(previous_rank_cols[rank_col]).alias("previous_tier"),
            tier_name(rank_col).alias("current_tier"),
        )
        for scope, rank_col in zip(MODEL_SCOPES, rank_cols)
    ]
    # Pre-aggregate customers by their eight rank columns before exploding to one row per scope.
    return (
        attach_ranks(customers.filter(col("geoid").isNotNull()), joined_ranks)
        .groupBy(
            geoid_at(COUNTIES).alias("geoid"), *rank_cols, *previous_rank_cols.values()
        )
        .agg(count("*").alias("customers"))
        .select("geoid", inline(array(*transitions)), "customers")
        .groupBy("geoid", "model_scope", "previous_tier", "current_tier")
        .agg(*sum_columns(["customers"]))
    )


def diff_offers(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return the offers that were 'added', 'withdrawn' or 'changed', with row counts for each version.

    An offer is keyed by business, customer and model. It has changed if its distinct rows differ
    between versions; duplicates are ignored. Rows are compared by aggregation, which avoids
    collecting all rows of a large offer into an array.
    """
    old_count = col("previous_rows")
    new_count = col("current_rows")
    combined = previous.withColumn("is_current", lit(False)).unionByName(
        current.withColumn("is_current", lit(True))
    )
    return (
        combined.groupBy(*PRODUCT_TYPES)
        .agg(
            count_if(~col("is_current")).alias("previous_rows"),
            count_if("is_current").alias("current_rows"),
        )
        .groupBy(*OFFER_KEY)
        .agg(
            *sum_columns(["previous_rows", "current_rows"]),
            bool_or((old_count == 0) | (new_count == 0)).alias("differs"),
        )
        .filter("differs")
        .select(
            *OFFER_KEY,
            when(old_count == 0, "added")
            .when(new_count == 0, "withdrawn")
            .otherwise("changed")
            .alias("change_kind"),
            old_count,
            new_count,
        )
    )


def coverage_version_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill tract-level counts for product versions p2 and p3 against the same customers."""
    tables = Tables(spark, data_dir)
    versions = {"p2": tables.previous_products(), "p3": tables.products()}
    config = RunConfig(
        Folders.under(output_dir or make_unique_folder_path(spark, "backfill"))
    )
    reports = backfill_reports(
        tables.customers(), versions, tables.base(TRACTS), TRACTS, config
    )
    return reports.select("product_version", "geoid", *count_columns(MODEL_SCOPES))


def version_tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per county whose tier rose, fell or stayed the same since the previous product version."""
    tables = Tables(spark, data_dir)
    return count_transitions(
        tables.customers(), tables.previous_products(), tables.products()
    )


def product_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offers added, withdrawn or changed since the previous product version."""
    tables = Tables(spark, data_dir)
    return diff_offers(tables.previous_products(), tables.products())
