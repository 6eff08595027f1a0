"""Compute count deltas from the change feeds incrementally, using only the affected customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, lit, stack, when

from tierscope.changes.feeds import (
    LOCATION_FEED,
    filed_offers,
    is_upsert,
    get_offer_changes,
    compute_old_and_new_ranks,
)
from tierscope.domain import ANY_MODEL, BRONZE, COUNTIES, TIER_NAMES, Level
from tierscope.functions.geoids import geoid_at
from tierscope.operators.counts import count_column, count_columns
from tierscope.operators.skew import balanced_join
from tierscope.operators.tiers import is_flagged
from tierscope.sources.tables import Tables
from tierscope.storage.workspace import materialize


def get_affected_customers(
    products: DataFrame, location_updates: DataFrame, product_updates: DataFrame
) -> DataFrame:
    """Return a materialized table of updated customer IDs with their ``old_rank`` and ``new_rank``.

    ``replaced`` is true if a location update supersedes the ID's existing rows. ``placed`` is true
    if that update makes it an active customer, located in ``new_geoid``.
    """
    locations = LOCATION_FEED.latest_changes(
        location_updates.drop("latitude", "longitude")
    ).select(
        "customer_id",
        lit(True).alias("replaced"),
        (is_upsert() & is_flagged()).alias("placed"),
        col("geoid").alias("new_geoid"),
    )
    changes = get_offer_changes(product_updates)
    affected = materialize(
        locations.join(changes.select("customer_id").distinct(), "customer_id", "full"),
        "touched",
    )
    ranks = compute_old_and_new_ranks(
        balanced_join(filed_offers(products), affected, "customer_id", "left_semi"),
        changes,
    )
    return materialize(
        affected.join(ranks, "customer_id", "left").fillna(BRONZE).fillna(False),
        "touched-ranks",
    )


def compute_count_deltas(
    customers: DataFrame, affected: DataFrame, level: Level
) -> DataFrame:
    """Compute the net change in each count per geography."""
    existing_rows = balanced_join(customers, affected, "customer_id", "inner").select(
        "geoid", "old_rank", when(~col("replaced"), col("new_rank")).alias("new_rank")
    )
    new_rows = affected.filter("placed").select(
        col("new_geoid").alias("geoid"), "new_rank"
    )
    transitions = existing_rows.unionByName(new_rows, allowMissingColumns=True)
    return transitions.groupBy(geoid_at(level).alias("geoid")).agg(*_shifts())


def compute_deltas_by_cause(
    customers: DataFrame, affected: DataFrame, level: Level
) -> DataFrame:
    """Break down ``compute_count_deltas`` by ``cause``, omitting rows whose deltas are all zero.

    Offer changes ('upgraded', 'downgraded') are applied first, at the customer's original location.
    Location changes ('closed', 'moved', 'new') are then applied at the customer's new tier.
    """
    old_rank = col("old_rank")
    new_rank = col("new_rank")
    has_active_upsert = col("placed")
    offer_cause = when(new_rank > old_rank, "upgraded").when(
        new_rank < old_rank, "downgraded"
    )
    location_cause = when(has_active_upsert, "moved").when(col("replaced"), "closed")
    transitions = stack(
        lit(2), offer_cause, old_rank, new_rank, location_cause, new_rank, lit(None)
    )
    existing_rows = balanced_join(customers, affected, "customer_id", "inner")
    moved_ids = (
        existing_rows.filter(has_active_upsert)
        .select("customer_id", lit("moved").alias("cause"))
        .distinct()
    )
    new_rows = (
        affected.filter(has_active_upsert)
        .join(moved_ids, "customer_id", "left")
        .select(
            col("new_geoid").alias("geoid"),
            coalesce("cause", lit("new")).alias("cause"),
            new_rank,
        )
    )
    return (
        existing_rows.select(
            "geoid", transitions.alias("cause", "old_rank", "new_rank")
        )
        .filter(col("cause").isNotNull())
        .unionByName(new_rows, allowMissingColumns=True)
        .groupBy(geoid_at(level).alias("geoid"), "cause")
        .agg(*_shifts())
        .filter(greatest(*map(F.abs, count_columns())) > 0)
    )


def _shifts() -> list[Column]:
    """Build aggregate expressions for the count deltas. A null rank means the row does not exist at that time."""
    tier_deltas = [
        expr(f"count_if(new_rank = {rank}) - count_if(old_rank = {rank})").alias(
            count_column(rank, ANY_MODEL)
        )
        for rank in TIER_NAMES
    ]
    return [
        (count("new_rank") - count("old_rank")).alias("total_customers"),
        *tier_deltas,
    ]


def coverage_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each county's count deltas from both feeds to offer changes, moves, closures or new customers."""
    tables = Tables(spark, data_dir)
    affected = get_affected_customers(
        tables.products(), tables.location_updates(), tables.product_updates()
    )
    return compute_deltas_by_cause(tables.customers(), affected, COUNTIES)
