"""Column expressions for classifying products into quality tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

from tierscope.domain import (
    BRONZE,
    GOLD,
    SILVER,
    STANDARDS,
    TIER_NAMES,
    Standard,
    Standards,
    model_scope,
)


def has_warranty() -> Column:
    """Check for a warranty. ``product_tier`` is the warranty flag (1 = yes, 0 = no), not the quality tier."""
    return col("product_tier") == 1


def meets_power_standard(standard: Standard) -> Column:
    """Check whether both maximum and minimum power meet the standard, regardless of warranty."""
    meets_max_power = col("product_max_power") >= standard.max_power
    return meets_max_power & (col("product_min_power") >= standard.min_power)


def meets_standard(standard: Standard) -> Column:
    """Check whether a product has a warranty and meets the power standard. Supports predicate pushdown."""
    return has_warranty() & meets_power_standard(standard)


def is_of_model(model: str | int) -> Column:
    """Check whether a product matches the model letter or code. 'All' also matches null models."""
    code = model_scope(model).code
    return lit(True) if code is None else col("product_model") == code


def power_rank(standards: Standards = STANDARDS) -> Column:
    """Return a product's tier rank based on power alone."""
    return (
        when(meets_power_standard(standards.gold), GOLD)
        .when(meets_power_standard(standards.bronze), SILVER)
        .otherwise(BRONZE)
    )


def product_rank(standards: Standards = STANDARDS) -> Column:
    """Return a product's tier rank based on power and warranty. Never null: unknown values rank as Bronze."""
    return when(has_warranty(), power_rank(standards)).otherwise(BRONZE)


def tier_name(rank_col: str) -> Column:
    """Map ``rank_col`` to 'Bronze', 'Silver' or 'Gold'. Null ranks map to 'Bronze'."""
    column = col(rank_col)
    return (
        when(column == GOLD, TIER_NAMES[GOLD])
        .when(column == SILVER, TIER_NAMES[SILVER])
        .otherwise(TIER_NAMES[BRONZE])
    )
