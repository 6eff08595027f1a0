"""Build customer location history and weekly report snapshots from the change feeds."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct, when

from tierscope.changes.feeds import (
    CHANGE_ORDER,
    is_applicable_update,
    filed_offers,
    is_upsert,
    get_offer_changes,
    compute_ranks_as_of,
)
from tierscope.domain import ANY_MODEL, STATES, TIER_NAMES, Level
from tierscope.functions.geoids import geoid_at
from tierscope.operators.counts import attach_counts, count_column
from tierscope.operators.tiers import attach_ranks, is_flagged
from tierscope.operators.timelines import collapse_runs
from tierscope.sources.tables import Tables
from tierscope.storage.columnar import write_table
from tierscope.storage.workspace import resolve_output_path

FIRST_MONDAY = dt.date(2024, 1, 1)


def residence_periods(updates: DataFrame) -> DataFrame:
    """Return one row per continuous period a customer spent in a block (SCD Type 2).

    A flagged upsert with a geoid opens a period. An upsert with a different geoid, or any other kind
    of applicable update, closes it. ``valid_to`` is null while the period is open.
    """
    active_geoid = when(is_upsert() & is_flagged(), col("geoid"))
    events = (
        updates.filter(is_applicable_update())
        .select("customer_id", *CHANGE_ORDER, active_geoid.alias("geoid"))
        .distinct()
    )
    return collapse_runs(events, "customer_id", CHANGE_ORDER, "geoid").select(
        col("update_id").alias("first_update_id"),
        "customer_id",
        "geoid",
        col("changed_at").alias("valid_from"),
        col("ended").alias("valid_to"),
    )


def report_as_of(
    customers: DataFrame,
    products: DataFrame,
    updates: DataFrame,
    base: DataFrame,
    level: Level,
    days: Sequence[dt.date],
) -> DataFrame:
    """Return tier counts per base row and day, applying product updates made before 00:00 UTC that day.

    Each day is computed as a separate column and unpivoted only after aggregation, so the
    products are scanned once regardless of the number of days.
    """
    rank_columns = {day: f"rank_{day:%Y%m%d}" for day in days}
    cutoffs = {
        name: col("changed_at") < dt.datetime.combine(day, dt.time(), dt.UTC)
        for day, name in rank_columns.items()
    }
    ranks = compute_ranks_as_of(
        filed_offers(products), get_offer_changes(updates), cutoffs
    )
    count_exprs = [
        expr(f"count_if({name} = {rank}) AS {name}_{rank}")
        for name in cutoffs
        for rank in TIER_NAMES
    ]
    counts = (
        attach_ranks(customers, ranks)
        .groupBy(geoid_at(level).alias("geoid"))
        .agg(count("*").alias("total_customers"), *count_exprs)
    )
    snapshots = [
        struct(
            lit(day).alias("as_of"),
            "geoid",
            "total_customers",
            *(
                col(f"{name}_{rank}").alias(count_column(rank, ANY_MODEL))
                for rank in TIER_NAMES
            ),
        )
        for day, name in rank_columns.items()
    ]
    return attach_counts(base, counts).select(inline(array(*snapshots)))


def customer_location_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the residence history table under ``output_dir`` (default: a new shared directory) and return it."""
    periods = residence_periods(Tables(spark, data_dir).location_updates())
    return write_table(
        periods, resolve_output_path(spark, output_dir, "residence_periods")
    )


def weekly_coverage_snapshots(
    spark: SparkSession,
    data_dir: str,
    first_day: dt.date = FIRST_MONDAY,
    weeks: int = 9,
) -> DataFrame:
    """Return the state report as of the start of each week, applying the product changes in effect by then."""
    tables = Tables(spark, data_dir)
    days = [first_day + dt.timedelta(weeks=week) for week in range(weeks)]
    states = tables.base(STATES, "geoid")
    return report_as_of(
        tables.customers(),
        tables.products(),
        tables.product_updates(),
        states,
        STATES,
        days,
    )
