import random

import numpy as np
import pytest

from helpers import feed_rows
from nutriframe import jobs
from nutriframe.operators.regression import least_squares
from nutriframe.plans import models


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 3)) * [10, 5, 20] + [50, 8, 30]
    y = 3 + x @ [4.0, 4.0, 9.0] + rng.normal(scale=2.0, size=300)
    rows = [tuple(float(v) for v in (*xi, yi)) for xi, yi in zip(x, y)] + [(None, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    fit = least_squares(df, "y", ["a", "b", "c"])
    design = np.column_stack([np.ones(300), x])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert fit["row_count"] == 300
    assert fit["intercept"] == pytest.approx(beta[0], rel=1e-6)
    assert fit["coef"] == pytest.approx(list(beta[1:]), rel=1e-6)
    residual = y - design @ beta
    assert fit["r2"] == pytest.approx(1 - residual @ residual / ((y - y.mean()) @ (y - y.mean())), rel=1e-9)


def test_least_squares_not_unique(spark):
    rows = [(float(i), 2.0 * i, 1.0, float(i)) for i in range(10)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    fit = least_squares(df, "y", ["a", "b", "c"])
    assert fit["intercept"] is None and fit["r2"] is None and fit["row_count"] == 10


def test_energy_fit_on_feed(spark, small_dir):
    row = jobs.energy_from_macros_fit(spark, small_dir).first()
    assert row["row_count"] > 0
    assert row["r2"] is None or 0.0 <= row["r2"] <= 1.0


def _synthetic_feed(spark, n=600, seed=11):
    # Made-up products whose NOVA group follows from sugars and fat, so a model can learn it.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        sugars, fat = rng.uniform(0, 60), rng.uniform(0, 40)
        nova = 4 if sugars + fat > 60 else (3 if sugars > 20 else 1)
        nutrients = {
            "energy_kcal_value": str(round(200 + 4 * sugars + 9 * fat, 1)),
            "sugars_value": str(round(sugars, 2)),
            "fat_value": str(round(fat, 2)),
            "carbohydrates_value": str(round(sugars + rng.uniform(0, 20), 2)),
            "nova_group": None if i % 5 == 0 else str(nova),
        }
        rows.append((i, f"{i:06d}", f"p{i}", "brand", nutrients))
    return feed_rows(spark, rows)


def test_classifier_held_out_accuracy(spark):
    feed = _synthetic_feed(spark)
    products = models.products_with_delivered_nova(feed)
    delivered = products.where("nova_delivered")
    train, test = delivered.randomSplit([0.7, 0.3], seed=3)
    # Score held-out delivered products by pretending their group is missing.
    from pyspark.sql import functions as F

    hidden = test.withColumn("nova_delivered", F.lit(False))
    scored = models.ultra_processed_classifier(train.unionByName(hidden)).join(
        test.select("product_code", "is_ultra_processed"), "product_code"
    )
    rows = scored.collect()
    accuracy = sum(r["predicted_ultra_processed"] == r["is_ultra_processed"] for r in rows) / len(rows)
    assert accuracy >= 0.85


def test_nova_imputer(spark):
    feed = _synthetic_feed(spark)
    products = models.products_with_delivered_nova(feed)
    out = models.nova_group_imputer(products).collect()
    assert len(out) == products.count()
    assert {r["nova_source"] for r in out} == {"delivered", "predicted"}
    assert all(r["nova_group"] in (1.0, 2.0, 3.0, 4.0) for r in out if r["nova_source"] == "predicted")
