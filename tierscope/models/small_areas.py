"""Empirical Bayes estimates of the Gold share for blocks with few or no customers.

A regression first predicts each block's expected share from its base attributes and the Gold shares
of its county, tract, block group and neighbouring grid cells. These shares exclude the block's own
customers to avoid target leakage. The expected share is then used as the mean of a beta prior and
updated with the block's own counts. The prior strength is estimated from the overdispersion of the
blocks around their expected shares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, sqrt, try_divide, when

from tierscope.domain import BLOCK_GROUPS, BLOCKS, COUNTIES, TRACTS
from tierscope.functions.geoids import geoid_at
from tierscope.functions.numbers import clamp, percentage
from tierscope.functions.positions import to_grid_index, is_valid_position
from tierscope.models.blocks import (
    BLOCK_ATTRIBUTES,
    BLOCK_FEATURES,
    BLOCK_GROUP_ATTRIBUTES,
    log_income,
    with_block_features,
)
from tierscope.models.least_squares import fit_least_squares
from tierscope.operators.counts import attach_counts, count_tiers, share
from tierscope.operators.tiers import rank_customers
from tierscope.sources.tables import Tables
from tierscope.storage.workspace import materialize

_POINT_COLUMNS = ("point_latitude", "point_longitude")
_ENCLOSING_LEVELS = {
    "county_share": COUNTIES,
    "tract_share": TRACTS,
    "group_share": BLOCK_GROUPS,
}
_SURROUNDING_SHARE_COLUMNS = (*_ENCLOSING_LEVELS, "nearby_share")
_FEATURES = (
    *BLOCK_FEATURES,
    "tract_log_income",
    "tract_poverty",
    *_SURROUNDING_SHARE_COLUMNS,
)

# Upper bound on a block's effective sample size when it is used to estimate other blocks.
_MAX_EVIDENCE_WEIGHT = 20

# Pseudo-count, in customers, that shrinks an area's share toward that of its parent area.
_PRIOR_WEIGHT = 10

# Bounds on the within-block correlation, which keep the prior strength finite.
_CORRELATION_LIMITS = (0.001, 0.5)

# The normal quantile of a two-sided 95% interval.
_Z_SCORE_95 = 1.96


def estimate_gold_shares(
    counts: DataFrame, blocks: DataFrame, block_groups: DataFrame, tracts: DataFrame
) -> DataFrame:
    """Estimate each block's Gold share from block-level ``counts`` and the base tables.

    ``direct_share`` is the observed fraction, or null without customers. ``expected_share`` is the prior
    mean, and ``gold_share`` is the estimate, with its ``standard_error`` and a 95% interval.
    ``own_weight`` is the weight of the block's own customers in the estimate.
    """
    total = col("total_customers")
    tract_features = tracts.select(
        col("geoid").alias("tract"),
        log_income().alias("tract_log_income"),
        percentage("poverty_rate").alias("tract_poverty"),
    )
    observed_df = (
        with_block_features(attach_counts(blocks, counts), block_groups)
        .join(tract_features, geoid_at(TRACTS) == col("tract"), "left")
        .select(
            "geoid",
            total,
            "gold_customers",
            share("gold").alias("direct_share"),
            (total / (1 + total / _MAX_EVIDENCE_WEIGHT)).alias("evidence"),
            (col("gold_customers") / (1 + total / _MAX_EVIDENCE_WEIGHT)).alias(
                "gold_evidence"
            ),
            *(
                when(
                    is_valid_position(*_POINT_COLUMNS), to_grid_index(coordinate)
                ).alias(axis)
                for axis, coordinate in zip(("cell_y", "cell_x"), _POINT_COLUMNS)
            ),
            *BLOCK_FEATURES,
            "tract_log_income",
            "tract_poverty",
        )
    )
    features_df = materialize(
        _with_surrounding_shares(materialize(observed_df, "block-shares")),
        "block-surroundings",
    )
    # A negative coefficient would let the fit recover a block's own share from the leave-one-out shares.
    model = fit_least_squares(
        features_df.filter(total > 0),
        _FEATURES,
        "direct_share",
        "evidence",
        rising=_SURROUNDING_SHARE_COLUMNS,
    )
    return _apply_shrinkage(
        features_df.withColumn("expected_share", clamp(model.predict(), 0.01, 0.99))
    )


def _with_surrounding_shares(blocks: DataFrame) -> DataFrame:
    """Add leave-one-out Gold shares for each enclosing area and the block's 3x3 grid neighbourhood."""
    sum_exprs = [
        F.sum("evidence").alias("area_evidence"),
        F.sum("gold_evidence").alias("area_gold"),
    ]
    (national_share,) = blocks.agg(
        try_divide(F.sum("gold_evidence"), F.sum("evidence"))
    ).first()
    features_df = blocks
    parent_share = lit(national_share or 0.0)
    for name, level in _ENCLOSING_LEVELS.items():
        # Materialize for accurate size statistics, so Spark can broadcast the totals or split a skewed join.
        area_totals = materialize(
            blocks.groupBy(geoid_at(level).alias("area")).agg(*sum_exprs), "area-totals"
        )
        features_df = (
            features_df.withColumn("area", geoid_at(level))
            .join(area_totals, "area", "left")
            .withColumn(name, _leave_one_out_share(parent_share))
            .drop("area", "area_evidence", "area_gold")
        )
        parent_share = col(name)

    offsets = explode(lit([-1, 0, 1]))
    neighbourhood_totals = (
        blocks.groupBy("cell_y", "cell_x")
        .agg(
            F.sum("evidence").alias("evidence"),
            F.sum("gold_evidence").alias("gold_evidence"),
        )
        .withColumn("up", offsets)
        .withColumn("across", offsets)
        .groupBy(
            (col("cell_y") + col("up")).alias("cell_y"),
            (col("cell_x") + col("across")).alias("cell_x"),
        )
        .agg(*sum_exprs)
    )
    joined_df = features_df.join(
        materialize(neighbourhood_totals, "cell-totals"), ["cell_y", "cell_x"], "left"
    )
    return joined_df.withColumn(
        "nearby_share",
        coalesce(_leave_one_out_share(col("county_share")), "tract_share"),
    )


def _leave_one_out_share(parent_share: Column) -> Column:
    smoothed_gold = (
        col("area_gold") - col("gold_evidence") + _PRIOR_WEIGHT * parent_share
    )
    return smoothed_gold / (col("area_evidence") - col("evidence") + _PRIOR_WEIGHT)


def _apply_shrinkage(blocks: DataFrame) -> DataFrame:
    """Shrink each block's observed share toward its ``expected_share`` using a beta-binomial model."""
    total = col("total_customers")
    gold = col("gold_customers")
    expected = col("expected_share")
    # Estimate the covariance as the mean product of residuals over pairs of customers in the same block.
    pair_products = (
        F.pow(gold - total * expected, 2)
        - gold * (1 - 2 * expected)
        - total * F.pow(expected, 2)
    )
    weight = when(total > 1, col("evidence") - 1)
    covariance = F.sum(weight * try_divide(pair_products, total * (total - 1.0)))
    correlation = clamp(
        try_divide(covariance, F.sum(weight * expected * (1 - expected))),
        *_CORRELATION_LIMITS,
    )
    (prior_strength,) = blocks.agg(1 / correlation - 1).first()

    posterior_strength = total + prior_strength
    estimate = col("gold_share")
    # Use a Wilson interval, which stays within [0, 1] even for shares near either bound.
    adjustment = _Z_SCORE_95**2 / (posterior_strength + 1)
    centre = (estimate + adjustment / 2) / (1 + adjustment)
    margin = sqrt(adjustment * estimate * (1 - estimate) + F.pow(adjustment, 2) / 4) / (
        1 + adjustment
    )
    return blocks.withColumn(
        "gold_share", (gold + prior_strength * expected) / posterior_strength
    ).select(
        "geoid",
        total,
        gold,
        "direct_share",
        expected,
        estimate,
        sqrt(estimate * (1 - estimate) / (posterior_strength + 1)).alias(
            "standard_error"
        ),
        (centre - margin).alias("lower_95"),
        (centre + margin).alias("upper_95"),
        (total / posterior_strength).alias("own_weight"),
    )


def small_area_gold_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every block's Gold share and its uncertainty, pooling data from surrounding areas."""
    tables = Tables(spark, data_dir)
    return estimate_gold_shares(
        count_tiers(rank_customers(tables.customers(), tables.products()), BLOCKS),
        tables.base(BLOCKS, *BLOCK_ATTRIBUTES, *_POINT_COLUMNS),
        tables.base(BLOCK_GROUPS, *BLOCK_GROUP_ATTRIBUTES),
        tables.base(TRACTS, "geoid", "median_income", "poverty_rate"),
    )
