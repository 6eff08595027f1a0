"""Customer counts per tier and geography.

These are row counts, so they are additive: customers are counted once at the finest level
needed and rolled up to each coarser level.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    try_divide,
)

from tierscope.domain import BRONZE, LEVELS, OVERALL, TIER_NAMES, Level, ModelScope
from tierscope.functions.geoids import geoid_at


def count_column(rank: int, scope: ModelScope) -> str:
    """Return the name of a tier's count column, such as ``gold_customers_a``."""
    return scope.column(f"{TIER_NAMES[rank].lower()}_customers")


def count_columns(scopes: Sequence[ModelScope] = OVERALL) -> list[str]:
    """Return the count column names in report order: the total, then Bronze, Silver and Gold per scope."""
    return [
        "total_customers",
        *(count_column(rank, scope) for scope in scopes for rank in TIER_NAMES),
    ]


def tier_counts(scopes: Sequence[ModelScope] = OVERALL) -> list[Column]:
    """Build the aggregate expressions that compute ``count_columns`` from ranked customer rows."""
    tier_exprs = [
        expr(
            f"count_if({scope.column('rank')} = {rank}) AS {count_column(rank, scope)}"
        )
        for scope in scopes
        for rank in TIER_NAMES
    ]
    return [count("*").alias("total_customers"), *tier_exprs]


def sum_columns(names: Sequence[str]) -> list[Column]:
    """Build a sum expression for each column, aliased to the original name."""
    return [expr(f"sum(`{name}`) AS `{name}`") for name in names]


def share(tier: str) -> Column:
    """Return the fraction of customers who are 'bronze', 'silver' or 'gold', or null if the total is 0."""
    return try_divide(f"{tier}_customers", "total_customers")


def count_tiers(
    ranked_df: DataFrame, level: Level, scopes: Sequence[ModelScope] = OVERALL
) -> DataFrame:
    """Count customers by tier for each geography at ``level`` that has customers."""
    return ranked_df.groupBy(geoid_at(level).alias("geoid")).agg(*tier_counts(scopes))


def with_cumulative_bronze(
    counts: DataFrame, scopes: Sequence[ModelScope]
) -> DataFrame:
    """Redefine the Bronze counts as customers who meet the Bronze standard instead of those below it."""
    bronze_columns = [count_column(BRONZE, scope) for scope in scopes]
    return counts.withColumns(
        {name: col("total_customers") - col(name) for name in bronze_columns}
    )


def roll_up(counts: DataFrame, level: Level) -> DataFrame:
    """Aggregate counts keyed by ``geoid`` to a coarser level."""
    return counts.groupBy(geoid_at(level).alias("geoid")).agg(
        *sum_columns(_measure_columns(counts))
    )


def explode_levels(df: DataFrame, levels: Sequence[Level] = LEVELS) -> DataFrame:
    """Explode each row into one per level, adding ``geo_level`` and truncating ``geoid`` to that level."""
    level_structs = [
        struct(lit(level.name).alias("geo_level"), geoid_at(level).alias("geoid"))
        for level in levels
    ]
    return df.select(inline(array(*level_structs)), *_measure_columns(df))


def roll_up_all_levels(block_counts: DataFrame) -> DataFrame:
    """Roll up block counts to all five levels in long format. Null geoids produce one row per level."""
    return (
        explode_levels(block_counts)
        .groupBy("geo_level", "geoid")
        .agg(*sum_columns(_measure_columns(block_counts)))
    )


def union_levels(dfs_by_level: Mapping[Level, DataFrame]) -> DataFrame:
    """Union the per-level DataFrames with ``geo_level`` as the first column. Missing columns are null."""
    labelled_dfs = [
        df.select(lit(level.name).alias("geo_level"), "*")
        for level, df in dfs_by_level.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def attach_counts(base_df: DataFrame, counts: DataFrame) -> DataFrame:
    """Left join the counts onto the base table, filling missing counts with 0.

    Only geographies in the base table are reported; unmatched counts are dropped.
    """
    joined_df = base_df.join(
        counts.withColumnRenamed("geoid", "_counted"), expr("geoid = _counted"), "left"
    )
    return joined_df.drop("_counted").fillna(0, _measure_columns(counts))


def apply_count_deltas(report: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add each geography's ``deltas`` to the report's count columns of the same name."""
    delta_columns = {name: f"_shift_{name}" for name in _measure_columns(deltas)}
    return (
        attach_counts(report, deltas.withColumnsRenamed(delta_columns))
        .withColumns(
            {name: col(name) + col(delta) for name, delta in delta_columns.items()}
        )
        .drop(*delta_columns.values())
    )


def _measure_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name != "geoid"]
