"""Tract-level models: Gold share regression on income and poverty, and segmentation by model mix.

The jobs save their fitted parameters under ``output_dir``, which defaults to a new shared directory.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, lit, log

from tierscope.domain import BRONZE, MODELS, TRACTS
from tierscope.functions.geoids import geoid_at
from tierscope.functions.numbers import percentage, whole_number
from tierscope.models.least_squares import LinearModel, fit_least_squares
from tierscope.operators.counts import count_tiers, share
from tierscope.operators.tiers import rank_customers
from tierscope.parallel import run_concurrently
from tierscope.sources.literals import create_local_dataframe
from tierscope.sources.schemas import to_ddl
from tierscope.sources.tables import Tables
from tierscope.storage.columnar import write_table
from tierscope.storage.workspace import materialize, resolve_output_path

_SHARE_COLUMNS = [model.column("share") for model in MODELS]


def fit_gold_share(
    customers: DataFrame, products: DataFrame, tracts: DataFrame
) -> tuple[LinearModel, DataFrame]:
    """Regress tract Gold share on log income and poverty rate, weighted by customer count.

    Returns the model and the ``expected_share`` of each tract that has customers and both features.
    """
    training_df = materialize(
        tracts.join(count_tiers(rank_customers(customers, products), TRACTS), "geoid")
        .select(
            "geoid",
            "total_customers",
            share("gold").alias("gold_share"),
            log(whole_number("median_income")).alias("log_income"),
            percentage("poverty_rate").alias("poverty_rate"),
        )
        .dropna(),
        "tract-shares",
    )
    model = fit_least_squares(
        training_df,
        ["log_income", "poverty_rate"],
        "gold_share",
        weight="total_customers",
    )
    return model, training_df.select(
        "geoid",
        "total_customers",
        "gold_share",
        model.predict().alias("expected_share"),
    )


def model_mix(
    customers: DataFrame, products: DataFrame, tracts: DataFrame
) -> DataFrame:
    """Compute the share of customers above Bronze per product model, for each tract with customers."""
    shares = [
        avg((col(model.column("rank")) > BRONZE).cast("int")).alias(
            model.column("share")
        )
        for model in MODELS
    ]
    ranked_df = rank_customers(customers, products, MODELS)
    return (
        ranked_df.groupBy(geoid_at(TRACTS).alias("geoid"))
        .agg(*shares)
        .join(tracts, "geoid")
    )


def segment_by_mix(
    mix_df: DataFrame, num_segments: int = 5, num_inits: int = 4
) -> tuple[DataFrame, DataFrame]:
    """Cluster the output of ``model_mix`` with k-means. Return the centroids and the rows with a ``segment``.

    A single initialization can split a large segment and miss a small one, so the best of several is kept.
    """
    mix_df = materialize(mix_df, "model-mix")
    features_df = mix_df.withColumn("features", array_to_vector(array(*_SHARE_COLUMNS)))
    if mix_df.isEmpty():
        centroids, segmented_df = [], mix_df.withColumn("segment", lit(0))
    else:
        # The default solver fails when there are fewer distinct points than segments.
        kmeans = partial(
            KMeans,
            k=num_segments,
            maxIter=100,
            tol=5e-4,
            solver="row",
            predictionCol="segment",
        )
        fits = run_concurrently(
            mix_df.sparkSession,
            [partial(kmeans(seed=seed).fit, features_df) for seed in range(num_inits)],
        )
        model = min(fits, key=lambda fit: fit.summary.trainingCost)
        centroids, segmented_df = model.clusterCenters(), model.transform(
            features_df
        ).drop("features")
    rows = [(segment, *centroid.tolist()) for segment, centroid in enumerate(centroids)]
    schema = to_ddl({"segment": "int", **dict.fromkeys(_SHARE_COLUMNS, "double")})
    return create_local_dataframe(mix_df.sparkSession, rows, schema), segmented_df


def expected_tract_gold_share(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each tract's observed and expected Gold share, to identify underserved tracts."""
    tables = Tables(spark, data_dir)
    tracts = tables.base(TRACTS, "geoid", "median_income", "poverty_rate")
    model, predictions = fit_gold_share(tables.customers(), tables.products(), tracts)
    model.save(spark, resolve_output_path(spark, output_dir, "gold_share_coefficients"))
    return predictions


def segment_tracts_by_model_mix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster tracts into five segments by their quality mix across product models."""
    tables = Tables(spark, data_dir)
    centroids, segmented_df = segment_by_mix(
        model_mix(tables.customers(), tables.products(), tables.base(TRACTS, "geoid"))
    )
    write_table(
        centroids.coalesce(1), resolve_output_path(spark, output_dir, "segment_centres")
    )
    return segmented_df
