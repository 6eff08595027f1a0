"""Greedy maximum coverage: select a few businesses per state that together cover the most customers.

Customers in the same state who are served by the same businesses are interchangeable, so they are
first aggregated into bundles weighted by customer count. Each iteration then makes a single pass
over the uncovered bundles and picks the next business for all states at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_overlap,
    ceil,
    col,
    collect_list,
    count,
    explode,
    pmod,
    size,
    sort_array,
    when,
)

from tierscope.analytics.market import (
    get_customer_geographies,
    leading_business,
    get_business_reach,
)
from tierscope.domain import STATES
from tierscope.operators.counts import sum_columns
from tierscope.operators.skew import balanced_join
from tierscope.sources.tables import Tables
from tierscope.storage.workspace import materialize


def plan_greedy_cover(
    customers: DataFrame,
    products: DataFrame,
    max_picks: int = 10,
    bundle_size: int = 4_096,
) -> DataFrame:
    """Select up to ``max_picks`` businesses per state, each adding the most customers not yet covered.

    Ties are broken by the smallest business id. Selection stops for a state once no customers can be added.
    ``bundle_size`` is the approximate maximum number of businesses per row; it does not affect the result.
    """
    bundles = materialize(_build_bundles(customers, products, bundle_size), "bundles")
    has_split_bundles = not bundles.filter(col("cut_from").isNotNull()).isEmpty()
    steps = [
        materialize(
            _best_additions(bundles).withColumn("picked", array("business_id")), "picks"
        )
    ]
    while len(steps) < max_picks:
        picked = steps[-1].select("geoid", "picked")
        uncovered = _filter_unreached_bundles(
            balanced_join(bundles, picked, "geoid", "inner"), has_split_bundles
        )
        bundles = materialize(uncovered.drop("picked"), "bundles")
        if bundles.isEmpty():
            break
        step = _best_additions(bundles).join(picked, "geoid")
        steps.append(
            materialize(
                step.withColumn("picked", array_append("picked", col("business_id"))),
                "picks",
            )
        )
    cumulative_window = Window.partitionBy("geoid").orderBy(size("picked"))
    return reduce(DataFrame.unionByName, steps).select(
        col("geoid").alias("state_fips"),
        size("picked").alias("pick_no"),
        "business_id",
        col("customers").alias("added_customers"),
        F.sum("customers").over(cumulative_window).alias("covered_customers"),
    )


def _build_bundles(
    customers: DataFrame, products: DataFrame, bundle_size: int
) -> DataFrame:
    """Count customers by state and by the list of businesses that serve them.

    If a customer has more than ``bundle_size`` businesses, the list is hash-split across several
    rows, each with the customer id in ``cut_from``.
    """
    offers = materialize(get_business_reach(products).drop("rank"), "offers")
    split_counts = (
        offers.groupBy("customer_id")
        .agg(ceil(count("*") / bundle_size).alias("cuts"))
        .filter(col("cuts") > 1)
    )
    return (
        balanced_join(offers, split_counts, "customer_id")
        .groupBy("customer_id", pmod(F.hash("business_id"), "cuts").alias("cut"))
        .agg(sort_array(collect_list("business_id")).alias("businesses"))
        .join(get_customer_geographies(customers, STATES), "customer_id")
        .groupBy(
            "geoid",
            "businesses",
            when(col("cut").isNotNull(), col("customer_id")).alias("cut_from"),
        )
        .agg(*sum_columns(["customers"]))
    )


def _filter_unreached_bundles(bundles: DataFrame, has_split_bundles: bool) -> DataFrame:
    """Return the bundles whose customers are not covered by any ``picked`` business."""
    is_covered = arrays_overlap("businesses", "picked")
    if not has_split_bundles:
        return bundles.filter(~is_covered)
    split_bundles = bundles.filter(col("cut_from").isNotNull())
    uncovered_splits = split_bundles.join(
        split_bundles.filter(is_covered), ["geoid", "cut_from"], "left_anti"
    )
    return bundles.filter(col("cut_from").isNull() & ~is_covered).unionByName(
        uncovered_splits
    )


def _best_additions(bundles: DataFrame) -> DataFrame:
    """Return the business that covers the most customers in ``bundles`` for each state."""
    return (
        bundles.select("geoid", explode("businesses").alias("business_id"), "customers")
        .groupBy("geoid", "business_id")
        .agg(*sum_columns(["customers"]))
        .groupBy("geoid")
        .agg(leading_business().alias("leader"))
        .select("geoid", "leader.business_id", "leader.customers")
    )


def business_cover_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to ten businesses per state by marginal coverage gain."""
    tables = Tables(spark, data_dir)
    return plan_greedy_cover(tables.customers(), tables.products())
