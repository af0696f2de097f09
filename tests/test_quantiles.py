import random

import numpy as np
import pytest

from nutriframe.operators.quantiles import exact_medians, exact_quantiles


def _frame(spark, columns):
    n = len(next(iter(columns.values())))
    rows = [tuple(columns[c][i] for c in columns) for i in range(n)]
    return spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns))


@pytest.mark.parametrize("seed", [1024, 4, 2])
def test_exact_median_matches_numpy(spark, seed):
    rng = random.Random(seed)
    cols = {
        "wide": [rng.uniform(-1e6, 1e6) for _ in range(501)],
        "ties": [float(rng.randint(0, 3)) for _ in range(501)],
        "skewed": [0.0] * 400 + [rng.expovariate(0.01) for _ in range(101)],
        "with_nulls": [None if i % 3 == 0 else float(i % 17) for i in range(501)],
        "all_null": [None] * 501,
        "even": [float(i) for i in range(500)] + [None],
        "huge": [1e308, -1e308] + [rng.uniform(-1, 1) for _ in range(499)],
    }
    df = _frame(spark, cols)
    got = exact_medians(df, list(cols)).first()
    for c, values in cols.items():
        present = [v for v in values if v is not None]
        expected = float(np.median(present)) if present else None
        assert got[c] == pytest.approx(expected, rel=0, abs=0) if expected is not None else got[c] is None, c


def test_middle_pair_is_averaged(spark):
    df = spark.createDataFrame([(3.0,), (4.0,)], "x double")
    assert exact_medians(df, ["x"]).first()["x"] == 3.5


def test_grouped_medians(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", 10.0), ("b", 5.0), ("b", None), ("c", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r["x"] for r in exact_medians(df, ["x"], ["g"]).collect()}
    assert got == {"a": 2.0, "b": 5.0, "c": None}


def test_quantiles_interpolate_linearly(spark):
    values = [float(v) for v in (7, 1, 3, 9, 4, 4, 12, 8)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = exact_quantiles(df, "x", {"q1": 0.25, "q2": 0.5, "q3": 0.75}).first()
    for name, p in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75)):
        assert got[name] == pytest.approx(float(np.quantile(values, p)))
