"""Audit the base tables, which define the reported geographies, for dropped customers and hierarchy errors."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tierscope.domain import BLOCK_GROUPS, BLOCKS, LEVELS, STATES, TRACTS, Level
from tierscope.functions.geoids import geoid_at
from tierscope.functions.numbers import sum_if, whole_number
from tierscope.operators.counts import roll_up_all_levels, union_levels
from tierscope.operators.skew import balanced_join
from tierscope.operators.tiers import is_flagged
from tierscope.sources.tables import Tables

_GEOGRAPHY_KEY = ["geo_level", "geoid"]

# County and state populations are separate estimates; only these levels equal the sum of their children.
_SUMMED_LEVELS = (BLOCK_GROUPS.name, TRACTS.name)


def find_missing_geographies(
    customers: DataFrame, bases: Mapping[Level, DataFrame]
) -> DataFrame:
    """Return each geography that has customers but no base row, with the number of customers dropped."""
    block_counts = customers.groupBy(geoid_at(BLOCKS).alias("geoid")).agg(
        count("*").alias("lost_customers")
    )
    return roll_up_all_levels(block_counts).join(
        union_levels(bases), _GEOGRAPHY_KEY, "left_anti"
    )


def reconcile_customers(
    locations: DataFrame, bases: Mapping[Level, DataFrame]
) -> DataFrame:
    """Count input rows per level, attributing each to its first exclusion reason or to ``counted``."""
    has_flag = is_flagged()
    has_id = col("customer_id").isNotNull()
    block_counts = locations.groupBy(geoid_at(BLOCKS).alias("geoid")).agg(
        count("*").alias("rows"),
        count_if(has_flag).alias("flagged"),
        count_if(has_flag & has_id).alias("customers"),
    )
    # One row of zeros makes every level appear even when the customer file is empty.
    zero_row = locations.sparkSession.sql(
        "SELECT CAST(NULL AS STRING) geoid, 0L rows, 0L flagged, 0L customers"
    )
    has_geoid = col("geoid").isNotNull()
    is_in_base = col("listed").isNotNull()
    return (
        roll_up_all_levels(block_counts.unionByName(zero_row))
        .join(
            union_levels(bases).select(*_GEOGRAPHY_KEY, lit(True).alias("listed")),
            _GEOGRAPHY_KEY,
            "left",
        )
        .groupBy("geo_level")
        .agg(
            F.sum("rows").alias("input_rows"),
            F.sum(col("rows") - col("flagged")).alias("not_flagged"),
            F.sum(col("flagged") - col("customers")).alias("no_id"),
            sum_if(~has_geoid, "customers").alias("no_geoid"),
            sum_if(has_geoid & ~is_in_base, "customers").alias("not_in_base"),
            sum_if(is_in_base, "customers").alias("counted"),
        )
    )


def audit_hierarchy(bases: Mapping[Level, DataFrame]) -> DataFrame:
    """Return one row per base row and fault: 'no_parent', 'no_children' or 'population_differs'.

    Populations are compared only if the parent and all of its children have valid values.
    ``difference`` is the parent's population minus the sum of its children's.
    """
    parent_levels = dict(pairwise(LEVELS))
    geographies = union_levels(
        {
            level: base.select(
                "geoid",
                whole_number("population").alias("population"),
                lit(parent_levels.get(level, level).name).alias("parent_level"),
                geoid_at(parent_levels.get(level, level)).alias("parent"),
            )
            for level, base in bases.items()
        }
    )
    children = geographies.filter(col("geo_level") != STATES.name)
    parent_keys = geographies.select(
        col("geo_level").alias("parent_level"), col("geoid").alias("parent")
    )
    orphans = balanced_join(
        children, parent_keys, ["parent_level", "parent"], "left_anti"
    )

    child_totals = children.groupBy(
        col("parent_level").alias("geo_level"), col("parent").alias("geoid")
    ).agg(
        count("*").alias("children"),
        when(count("population") == count("*"), F.sum("population")).alias(
            "children_population"
        ),
    )
    difference = col("population") - col("children_population")
    fault = when(col("children").isNull(), "no_children").when(
        col("geo_level").isin(*_SUMMED_LEVELS) & (difference != 0), "population_differs"
    )
    return (
        geographies.filter(col("geo_level") != BLOCKS.name)
        .join(child_totals, _GEOGRAPHY_KEY, "left")
        .select(*_GEOGRAPHY_KEY, fault.alias("fault"), difference.alias("difference"))
        .filter(col("fault").isNotNull())
        .unionByName(
            orphans.select(*_GEOGRAPHY_KEY, lit("no_parent").alias("fault")),
            allowMissingColumns=True,
        )
    )


def geographies_missing_from_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return geographies with no base row, whose customers are dropped from the reports."""
    tables = Tables(spark, data_dir)
    return find_missing_geographies(tables.customers(), tables.bases("geoid"))


def customer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the customer file's row count with the reported count at each level."""
    tables = Tables(spark, data_dir)
    return reconcile_customers(tables.locations(), tables.bases("geoid"))


def base_hierarchy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistencies among the five base tables that make reports disagree across levels."""
    return audit_hierarchy(Tables(spark, data_dir).bases("geoid", "population"))
