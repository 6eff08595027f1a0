"""Predict missing product models from each product's business and power values.

The classifier is a lookup table of categorical features, such as a business or a power band, keyed by
the ``clue`` column. Each row holds the log-probability of every product model among the training rows
with that feature. The prediction is the model with the highest total over a product's features. Training
and scoring both run as joins and aggregations over the distinct combinations of business and power values.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    floor,
    format_string,
    greatest,
    lit,
    log2,
    struct,
    try_divide,
    when,
)

from tierscope.domain import MODEL_CODES
from tierscope.operators.skew import balanced_join
from tierscope.sources.tables import Tables
from tierscope.storage.columnar import write_table
from tierscope.storage.workspace import materialize, make_unique_folder_path

log = logging.getLogger(__name__)

COMBINATION_KEYS = ("business_id", "product_max_power", "product_min_power")

# Power values are binned on a log scale, with this many bands per doubling.
_BANDS_PER_DOUBLING = 2

# Laplace smoothing: a pseudocount per feature and model that limits the influence of rare features.
_PRIOR_ROWS = 1.0


def count_combinations(products_df: DataFrame) -> DataFrame:
    """Count each combination's unlabelled rows (``missing_rows``) and its training and held-out rows per model.

    Rows whose customer id ends in 7 are held out.
    """
    model = col("product_model")
    is_held_out = col("customer_id").endswith("7").eqNullSafe(True)
    return products_df.groupBy(*COMBINATION_KEYS).agg(
        count_if(model.isNull()).alias("missing_rows"),
        *(
            count_if((model == code) & ~is_held_out).alias(f"training_{code}")
            for code in MODEL_CODES
        ),
        *(
            count_if((model == code) & is_held_out).alias(f"held_out_{code}")
            for code in MODEL_CODES
        ),
    )


def train_classifier(combinations_df: DataFrame) -> DataFrame:
    """Build the classifier table: one row per feature seen in training, with a ``score_<code>`` for each model."""
    smoothed_counts = {
        code: F.sum(f"training_{code}") + _PRIOR_ROWS for code in MODEL_CODES
    }
    scores = [
        F.log(smoothed_counts[code] / sum(smoothed_counts.values())).alias(
            f"score_{code}"
        )
        for code in MODEL_CODES
    ]
    training_df = combinations_df.filter(
        greatest(*(f"training_{code}" for code in MODEL_CODES)) > 0
    )
    return (
        training_df.withColumn("clue", _explode_features()).groupBy("clue").agg(*scores)
    )


def predict_models(
    combinations_df: DataFrame, feature_scores_df: DataFrame
) -> DataFrame:
    """Add ``predicted_model`` to distinct combinations, defaulting to the lowest model if all features are unseen."""
    candidates = [
        struct(F.sum(f"score_{code}").alias("score"), lit(code).alias("code"))
        for code in MODEL_CODES
    ]
    return (
        balanced_join(
            combinations_df.withColumn("clue", _explode_features()),
            feature_scores_df,
            "clue",
        )
        .groupBy(*combinations_df.columns)
        .agg(greatest(*candidates)["code"].alias("predicted_model"))
    )


def held_out_accuracy(predictions_df: DataFrame) -> DataFrame:
    """Return one row with the training and held-out row counts and the accuracy on the held-out rows."""
    n_training, n_held_out = (
        sum(col(f"{split}_{code}") for code in MODEL_CODES)
        for split in ("training", "held_out")
    )
    n_correct = coalesce(
        *(
            when(col("predicted_model") == code, col(f"held_out_{code}"))
            for code in MODEL_CODES
        )
    )
    return predictions_df.agg(
        F.sum(n_training).alias("training_rows"),
        F.sum(n_held_out).alias("held_out_rows"),
        try_divide(F.sum(n_correct), F.sum(n_held_out)).alias("accuracy"),
    )


def _explode_features() -> Column:
    """Explode each row into its categorical features, encoded as strings."""
    max_power = col("product_max_power")
    min_power = col("product_min_power")
    business = format_string("business %s", "business_id")
    band = format_string(
        "band %s/%s",
        *(floor(log2(power) * _BANDS_PER_DOUBLING) for power in (max_power, min_power)),
    )
    powers = format_string("powers %s/%s", max_power, min_power)
    return explode(array(business, band, powers, concat_ws(" of ", band, business)))


def predict_missing_product_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the unlabelled row count and predicted model for each combination of business and power values.

    The classifier and its held-out accuracy are saved under ``output_dir``, which defaults to a new shared folder.
    """
    model_dir = output_dir or make_unique_folder_path(spark, "model")
    combinations_df = materialize(
        count_combinations(Tables(spark, data_dir).products()), "combinations"
    )
    feature_scores_df = write_table(
        train_classifier(combinations_df), f"{model_dir}/product_model_clues"
    )
    predictions_df = materialize(
        predict_models(combinations_df, feature_scores_df), "predicted-models"
    )
    accuracy_df = write_table(
        held_out_accuracy(predictions_df), f"{model_dir}/product_model_accuracy"
    )
    log.info("product model classifier: %s", accuracy_df.first().asDict())
    return predictions_df.select(*COMBINATION_KEYS, "missing_rows", "predicted_model")
