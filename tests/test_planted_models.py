"""Tests that models recover a known ground truth from synthetic data without leakage from held-out rows."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from tests.support import make_table_df, write_tables
from tierscope.models.blocks import predict_block_bronze_share
from tierscope.models.product_models import predict_missing_product_models
from tierscope.models.small_areas import estimate_gold_shares
from tierscope.models.tracts import segment_by_mix
from tierscope.sources.literals import create_local_dataframe


def test_block_model_is_fitted_on_training_blocks_only(spark, tmp_path):
    """Only rural customers are Bronze in training blocks; held-out blocks invert the labels to detect leakage."""
    flags = {
        f"060010001001{number:03d}": "UR"[number // 10 % 2] for number in range(60)
    }
    served_geoids = [
        geoid for geoid, flag in flags.items() if (flag == "U") != geoid.endswith("1")
    ]
    data_dir = write_tables(
        tmp_path,
        customer_locations=[(geoid, None, None, geoid, "True") for geoid in flags],
        products=[("001", geoid, None, 1, 100, 50, 1) for geoid in served_geoids],
        base_blocks=[
            (geoid, "N/A", "5", None, flag, None, None)
            for geoid, flag in {**flags, "odd": None}.items()
        ],
    )
    predictions = dict(
        predict_block_bronze_share(spark, data_dir)
        .select("geoid", "predicted_share")
        .collect()
    )
    assert predictions == pytest.approx(
        {"odd": 0.5} | {geoid: float(flag == "R") for geoid, flag in flags.items()}
    )


def test_product_model_uses_power_and_business_features_and_ignores_held_out_rows(
    spark, tmp_path
):
    train_labels = {
        ("001", 1000, 200): 1,
        ("001", 25, 3): 4,
        ("002", 25, 3): 4,
        ("003", 300, 20): 2,
        (None, -1, None): 2,
    }
    unseen_labels = {("001", 990, 190): 1, ("009", 25, 3): 4, ("003", None, None): 2}
    rows = [(key, None, model) for key, model in train_labels.items()] * 10
    rows += [(key, "ann", None) for key in unseen_labels]
    rows += [(("001", 1000, 200), "held out 7", 4)] * 500
    data_dir = write_tables(
        tmp_path,
        products=[
            (key[0], customer_id, None, model, *key[1:], 1)
            for key, customer_id, model in rows
        ],
    )
    predictions = predict_missing_product_models(spark, data_dir).collect()
    assert {
        row[:3]: row.predicted_model for row in predictions
    } == train_labels | unseen_labels


def test_segmentation_recovers_five_synthetic_clusters(spark):
    rng = random.Random(5)
    true_centroids = [
        (0.1, 0.1, 0.1),
        (0.9, 0.1, 0.1),
        (0.1, 0.9, 0.1),
        (0.1, 0.1, 0.9),
        (0.9, 0.9, 0.9),
    ]
    rows = [
        (cluster_id, *(share + rng.uniform(-0.1, 0.1) for share in shares))
        for cluster_id, shares in enumerate(true_centroids)
        for _ in range(5 + 20 * cluster_id)
    ]
    mix_df = create_local_dataframe(
        spark, rows, "kind int, share_c double, share_b double, share_a double"
    )
    _, segmented_df = segment_by_mix(mix_df)
    assert sorted(
        row.segment
        for row in segmented_df.select("kind", "segment").distinct().collect()
    ) == [0, 1, 2, 3, 4]


def test_small_area_intervals_cover_the_true_shares(spark):
    """Block shares are sampled around a per-tract mean. A single block contains most of the customers."""
    rng = np.random.default_rng(6)
    tract_means = rng.uniform(0.1, 0.9, 40)
    ground_truth = {
        f"06001{tract:06d}{group}{block:03d}": rng.beta(
            12 * tract_means[tract], 12 * (1 - tract_means[tract])
        )
        for tract, group, block in product(range(40), range(2), range(15))
    }
    sizes = [100_000, *rng.integers(0, 9, len(ground_truth) - 1).tolist()]
    counts = [
        (geoid, size, rng.binomial(size, ground_truth[geoid]))
        for geoid, size in zip(ground_truth, sizes)
        if size
    ]

    estimates = estimate_gold_shares(
        create_local_dataframe(
            spark, counts, "geoid string, total_customers bigint, gold_customers bigint"
        ),
        make_table_df(
            spark, "base_blocks", [(geoid, *[None] * 6) for geoid in ground_truth]
        ),
        make_table_df(spark, "base_block_groups", []),
        make_table_df(spark, "base_tracts", []),
    ).toPandas()
    true_share = estimates.geoid.map(ground_truth)
    assert ((estimates.gold_share - true_share) ** 2).mean() < 0.3 * (
        (estimates.direct_share - true_share) ** 2
    ).mean()
    assert (
        0.9 <= true_share.between(estimates.lower_95, estimates.upper_95).mean() <= 0.98
    )
