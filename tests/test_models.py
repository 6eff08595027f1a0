"""Tests for model accuracy on held-out data and for handling of edge-case and empty tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, sql_rows
from tierscope import Tables
from tierscope.domain import BLOCK_GROUPS, BLOCKS, TRACTS
from tierscope.models import blocks, product_models, small_areas, tracts
from tierscope.models.least_squares import LinearModel, fit_least_squares
from tierscope.operators.counts import count_tiers
from tierscope.operators.tiers import rank_customers
from tierscope.sources.literals import create_local_dataframe
from tierscope.sql_parts import TIERED_CUSTOMERS, report

BRONZE_SHARES_SQL = f"""
SELECT geoid, geoid LIKE '%1', bronze_customers / nullif(total_customers, 0) FROM ({report("base_blocks", 15)})
"""

COMBINATIONS_SQL = """
SELECT business_id, product_max_power, product_min_power, count(*) - count(product_model) FROM products GROUP BY ALL
"""

MODEL_MIX_SQL = f"""
SELECT b.geoid, avg((tier_c <> 'Bronze')::INT), avg((tier_b <> 'Bronze')::INT), avg((tier_a <> 'Bronze')::INT)
FROM base_tracts b JOIN {TIERED_CUSTOMERS} c ON left(c.geoid, 11) = b.geoid GROUP BY ALL
"""


@pytest.fixture(params=["odd_dir", "empty_dir"])
def awkward_dir(request):
    return request.getfixturevalue(request.param)


def test_least_squares_matches_numpy_with_constant_and_duplicate_features(spark):
    rng = np.random.default_rng(4)
    x_centered = rng.normal(size=50)
    x_offset = 1e6 + rng.normal(size=50)
    weight = rng.uniform(1, 9, 50)
    target = 2 * x_centered - x_offset + rng.normal(size=50)
    data = np.column_stack(
        [x_centered, x_offset, x_centered, np.full(50, 0.1), target, weight]
    )
    features = ["near", "far", "again", "fixed"]
    df = create_local_dataframe(
        spark,
        data.tolist(),
        ", ".join(f"{name} double" for name in [*features, "y", "w"]),
    )
    model = fit_least_squares(df, features, "y", "w")

    design_matrix = np.column_stack([np.ones(50), x_centered, x_offset - 1e6])
    coefficients, *_ = np.linalg.lstsq(
        design_matrix * np.sqrt(weight)[:, None], target * np.sqrt(weight), rcond=None
    )
    predictions = [value for (value,) in df.select(model.predict()).collect()]
    assert predictions == pytest.approx(design_matrix @ coefficients, abs=1e-6)


def test_block_model_beats_mean_baseline_and_reproduces_predictions_after_reload(
    spark, large_sample_dir, tmp_path
):
    result_df = blocks.predict_block_bronze_share(
        spark, large_sample_dir, str(tmp_path)
    )
    scored_pdf = result_df.toPandas().dropna()
    train_pdf = scored_pdf[~scored_pdf.held_out]
    test_pdf = scored_pdf[scored_pdf.held_out]
    model_mse = ((test_pdf.bronze_share - test_pdf.predicted_share) ** 2).mean()
    baseline_mse = ((test_pdf.bronze_share - train_pdf.bronze_share.mean()) ** 2).mean()
    assert model_mse <= 0.85 * baseline_mse
    metrics_df = spark.read.parquet(f"{tmp_path}/bronze_share_errors")
    assert_rows_equal(
        metrics_df,
        [(len(train_pdf), len(test_pdf), float(model_mse), float(baseline_mse))],
    )

    tables = Tables(spark, large_sample_dir)
    loaded_model = LinearModel.load(spark, f"{tmp_path}/bronze_share_model")
    features_df = blocks.with_block_features(
        tables.base(BLOCKS), tables.base(BLOCK_GROUPS)
    )
    rescored_df = features_df.select("geoid", blocks.predicted_share(loaded_model))
    assert_rows_equal(
        rescored_df, result_df.select("geoid", "predicted_share").collect()
    )


def test_block_model_scores_every_block(spark, awkward_dir):
    predictions = blocks.predict_block_bronze_share(spark, awkward_dir).collect()
    assert_rows_equal(
        [row[:3] for row in predictions], sql_rows(awkward_dir, BRONZE_SHARES_SQL)
    )
    assert all(0 <= row.predicted_share <= 1 for row in predictions)


def test_product_model_meets_accuracy_threshold_on_held_out_rows(
    spark, large_sample_dir, tmp_path
):
    result_df = product_models.predict_missing_product_models(
        spark, large_sample_dir, str(tmp_path)
    )
    predictions = {row[:3]: row.predicted_model for row in result_df.collect()}
    held_out = sql_rows(
        large_sample_dir,
        """SELECT business_id, product_max_power, product_min_power, product_model FROM products
           WHERE product_model IN (1, 2, 4) AND customer_id LIKE '%7'""",
    )
    accuracy = sum(predictions[row[:3]] == row[3] for row in held_out) / len(held_out)
    assert accuracy >= 0.85
    assert spark.read.parquet(
        f"{tmp_path}/product_model_accuracy"
    ).first().accuracy == pytest.approx(accuracy)


def test_product_model_is_predicted_for_every_feature_combination(spark, awkward_dir):
    predictions = product_models.predict_missing_product_models(
        spark, awkward_dir
    ).collect()
    assert_rows_equal(
        [row[:4] for row in predictions], sql_rows(awkward_dir, COMBINATIONS_SQL)
    )
    assert {row.predicted_model for row in predictions} <= {1, 2, 4}


def test_segments_have_low_variance_and_tracts_map_to_nearest_centroid(
    spark, large_sample_dir, tmp_path
):
    result_pdf = tracts.segment_tracts_by_model_mix(
        spark, large_sample_dir, str(tmp_path)
    ).toPandas()
    shares = result_pdf[["share_c", "share_b", "share_a"]]
    centroids = shares.groupby(result_pdf.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    sq_dists = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (sq_dists.argmin(axis=1) == result_pdf.segment).mean() >= 0.95
    assert (
        sq_dists[result_pdf.index, result_pdf.segment].sum()
        <= 0.4 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    )
    saved_centroids = (
        spark.read.parquet(f"{tmp_path}/segment_centres")
        .orderBy("segment")
        .drop("segment")
        .collect()
    )
    assert np.array(saved_centroids) == pytest.approx(centroids.to_numpy(), abs=0.01)


def test_every_tract_with_customers_is_assigned_a_segment(spark, awkward_dir):
    assignments = tracts.segment_tracts_by_model_mix(spark, awkward_dir).collect()
    assert_rows_equal(
        [row[:4] for row in assignments], sql_rows(awkward_dir, MODEL_MIX_SQL)
    )
    assert {row.segment for row in assignments} <= set(range(5))


def test_segment_count_is_capped_at_number_of_distinct_mixes(spark):
    mixes = [(0.0, 0.5, 1.0), (0.0, 0.5, 1.0), (1.0, 1.0, 1.0)]
    mix_df = create_local_dataframe(
        spark, mixes, "share_c double, share_b double, share_a double"
    )
    centroids_df, segmented_df = tracts.segment_by_mix(mix_df)
    assert_rows_equal(
        segmented_df.select(*centroids_df.columns).distinct(), centroids_df.collect()
    )
    assert centroids_df.count() == 2


def test_small_area_estimates_outperform_direct_shares_on_held_out_customers(
    spark, large_sample_dir
):
    tables = Tables(spark, large_sample_dir)
    ranked_df = rank_customers(tables.customers(), tables.products())
    is_train = F.hash("customer_id") < 0
    train_df, test_df = (
        count_tiers(ranked_df.where(predicate), BLOCKS)
        for predicate in (is_train, ~is_train)
    )
    estimates_df = small_areas.estimate_gold_shares(
        train_df, *map(tables.base, (BLOCKS, BLOCK_GROUPS, TRACTS))
    )
    truth_df = test_df.selectExpr(
        "geoid",
        "gold_customers / total_customers AS truth",
        "total_customers AS tested",
    )
    eval_pdf = estimates_df.join(truth_df, "geoid").toPandas()

    def compute_mse(pdf, predictions):
        return ((pdf.truth - predictions) ** 2).mean()

    sparse_pdf = eval_pdf[eval_pdf.total_customers.between(1, 5)]
    unsampled_pdf = eval_pdf[eval_pdf.total_customers == 0]
    assert compute_mse(sparse_pdf, sparse_pdf.gold_share) < 0.8 * compute_mse(
        sparse_pdf, sparse_pdf.direct_share
    )
    assert compute_mse(sparse_pdf, sparse_pdf.gold_share) < compute_mse(
        sparse_pdf, sparse_pdf.expected_share
    )
    assert compute_mse(unsampled_pdf, unsampled_pdf.gold_share) < 0.9 * compute_mse(
        unsampled_pdf, eval_pdf.truth.mean()
    )

    # The reported variance plus the sampling variance of the held-out customers should account for the MSE.
    estimate_var = eval_pdf.standard_error**2
    sampling_var = (
        eval_pdf.gold_share * (1 - eval_pdf.gold_share) - estimate_var
    ) / eval_pdf.tested
    assert compute_mse(eval_pdf, eval_pdf.gold_share) == pytest.approx(
        (estimate_var + sampling_var).mean(), rel=0.15
    )


def test_every_block_gets_an_estimate_within_its_interval(spark, awkward_dir):
    estimates = small_areas.small_area_gold_estimates(spark, awkward_dir).collect()
    counts_sql = f"SELECT geoid, total_customers, gold_customers FROM ({report('base_blocks', 15)})"
    assert_rows_equal([row[:3] for row in estimates], sql_rows(awkward_dir, counts_sql))
    for row in estimates:
        assert (
            0 <= row.lower_95 <= row.gold_share <= row.upper_95 <= 1
            and row.standard_error > 0
        )
        assert (row.own_weight == 0) == (row.total_customers == 0)
