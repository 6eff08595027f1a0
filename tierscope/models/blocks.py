"""Predict which blocks tend to fall below the Bronze standard, using only base table attributes.

The features require no customer data, so the model can also score blocks without customers.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, log1p, translate, var_pop, when

from tierscope.domain import BLOCK_GROUPS, BLOCKS
from tierscope.functions.geoids import geoid_at
from tierscope.functions.numbers import clamp, percentage, whole_number
from tierscope.models.least_squares import LinearModel, fit_least_squares
from tierscope.operators.counts import attach_counts, count_tiers, share
from tierscope.operators.tiers import rank_customers
from tierscope.sources.tables import Tables
from tierscope.storage.columnar import write_table
from tierscope.storage.workspace import materialize, make_unique_folder_path

log = logging.getLogger(__name__)

BLOCK_ATTRIBUTES = (
    "geoid",
    "population",
    "housing_units",
    "land_area_m2",
    "urban_flag",
)
BLOCK_GROUP_ATTRIBUTES = (
    "geoid",
    "housing_units",
    "land_area_m2",
    "median_income",
    "poverty_rate",
)

BLOCK_FEATURES = (
    "urban",
    "log_population",
    "log_density",
    "group_log_density",
    "group_log_income",
    "group_poverty",
)


def log_income() -> Column:
    """Return the natural log of ``median_income``, treating the top-coded value '250,000+' as 250,000."""
    return F.log(translate("median_income", ",+", "").try_cast("int"))


def with_block_features(blocks_df: DataFrame, block_groups_df: DataFrame) -> DataFrame:
    """Add ``BLOCK_FEATURES``, derived from block and block group attributes. Missing features are null."""
    log_density = log1p(whole_number("housing_units")) - log1p(
        whole_number("land_area_m2")
    )
    group_features_df = block_groups_df.select(
        col("geoid").alias("block_group"),
        log_density.alias("group_log_density"),
        log_income().alias("group_log_income"),
        percentage("poverty_rate").alias("group_poverty"),
    )
    block_columns = {
        "block_group": geoid_at(BLOCK_GROUPS),
        "urban": when(col("urban_flag") == "U", 1.0).when(
            col("urban_flag") == "R", 0.0
        ),
        "log_population": log1p(whole_number("population")),
        "log_density": log_density,
    }
    return (
        blocks_df.withColumns(block_columns)
        .join(group_features_df, "block_group", "left")
        .drop("block_group")
    )


def training_blocks(
    customers_df: DataFrame,
    products_df: DataFrame,
    blocks_df: DataFrame,
    block_groups_df: DataFrame,
) -> DataFrame:
    """Return every block with its features and ``bronze_share``. Geoids ending in 1 are flagged ``held_out``."""
    block_counts_df = attach_counts(
        blocks_df, count_tiers(rank_customers(customers_df, products_df), BLOCKS)
    )
    total = col("total_customers")
    return with_block_features(block_counts_df, block_groups_df).select(
        "geoid",
        col("geoid").endswith("1").alias("held_out"),
        share("bronze").alias("bronze_share"),
        # More customers make a share more reliable, but the weight saturates so a default block cannot dominate.
        (total / (total + 2)).alias("weight"),
        *BLOCK_FEATURES,
    )


def predicted_share(model: LinearModel) -> Column:
    """Predict the Bronze share for rows from ``with_block_features``, using a fitted or loaded model."""
    return clamp(model.predict(), 0.0, 1.0).alias("predicted_share")


def held_out_errors(predictions_df: DataFrame) -> DataFrame:
    """Return one row with the held-out mean squared error of the model and of a training-mean baseline."""
    label = col("bronze_share")
    training_label = when(~col("held_out"), label)
    held_out_label = when(col("held_out"), label)
    return predictions_df.agg(
        count(training_label).alias("training_blocks"),
        count(held_out_label).alias("held_out_blocks"),
        avg(F.pow(held_out_label - col("predicted_share"), 2)).alias("model_error"),
        (
            var_pop(held_out_label)
            + F.pow(avg(held_out_label) - avg(training_label), 2)
        ).alias("training_mean_error"),
    )


def predict_block_bronze_share(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the model and return the actual and predicted Bronze share of every block.

    The model and its held-out errors are saved under ``output_dir``, which defaults to a new shared folder.
    """
    tables = Tables(spark, data_dir)
    model_dir = output_dir or make_unique_folder_path(spark, "model")
    base_dfs = tables.base(BLOCKS, *BLOCK_ATTRIBUTES), tables.base(
        BLOCK_GROUPS, *BLOCK_GROUP_ATTRIBUTES
    )
    blocks_df = materialize(
        training_blocks(tables.customers(), tables.products(), *base_dfs),
        "training-blocks",
    )
    training_df = blocks_df.filter(~col("held_out") & col("bronze_share").isNotNull())
    model = fit_least_squares(training_df, BLOCK_FEATURES, "bronze_share", "weight")
    model.save(spark, f"{model_dir}/bronze_share_model")
    predictions_df = blocks_df.select(
        "geoid", "held_out", "bronze_share", predicted_share(model)
    )
    errors_df = write_table(
        held_out_errors(predictions_df), f"{model_dir}/bronze_share_errors"
    )
    log.info("Bronze share model: %s", errors_df.first().asDict())
    return predictions_df
