"""Loaders for coverage run inputs. They read staged tables when available and fall back to CSV.

Staged tables always hold national data. Single-state runs filter after staging, so the tables
they write can be reused by any other run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierscope.config import RunConfig
from tierscope.domain import STATES, Level
from tierscope.functions.geoids import geoid_at
from tierscope.sources.csv_files import (
    read_customer_csv,
    read_product_csv,
    read_csv_as_strings,
)
from tierscope.storage.columnar import Staging


def load_customers(spark: SparkSession, config: RunConfig) -> DataFrame:
    """Load the flagged customers for the run's customer version, with coordinates cast to float."""

    def read_source() -> DataFrame:
        return _laid_out(
            read_customer_csv(spark, config.customer_csv()), "geoid", config.staging
        )

    return config.staging.read_through(spark, config.staged_customers(), read_source)


def load_products(spark: SparkSession, config: RunConfig) -> DataFrame:
    """Load typed products for the run's product version. Nothing is staged if any line or header is invalid."""

    def read_source() -> DataFrame:
        return _laid_out(
            read_product_csv(spark, config.product_csv_pattern()),
            "block_geoid",
            config.staging,
        )

    return config.staging.read_through(spark, config.staged_products(), read_source)


def load_base(spark: SparkSession, config: RunConfig, level: Level) -> DataFrame:
    """Load the static base data for a level, reading every column in the header as a string."""
    return config.staging.read_through(
        spark,
        config.staged_base(level),
        lambda: read_csv_as_strings(spark, config.base_csv(level)),
    )


def _laid_out(df: DataFrame, geoid_col: str, staging: Staging) -> DataFrame:
    """Cluster by state and sort by geoid if clustered staging is on. Rebalancing splits large states across files."""
    if not (staging.enabled and staging.clustered):
        return df
    rebalanced = df.withColumn("_state", geoid_at(STATES, geoid_col)).hint(
        "rebalance", "_state"
    )
    return rebalanced.drop("_state").sortWithinPartitions(geoid_col)
