import pytest
from pyspark.sql import functions as F

from nutriframe.functions import (
    calorie_category,
    is_blank_name,
    normalize_brand,
    parse_number,
    round_half_even,
    sugar_category,
    sugar_to_carb_ratio,
    ultra_processed_flag,
)

NUMBER_CASES = [
    ("338", 338.0),
    (" 3.2 ", 3.2),
    ("\t7\n", 7.0),
    ("-4.5", -4.5),
    ("+2", 2.0),
    ("1.", 1.0),
    (".5", 0.5),
    ("1.234e+02", 123.4),
    ("1E3", 1000.0),
    ("1,5", None),
    ("12 g", None),
    ("n/a", None),
    ("NaN", None),
    ("inf", None),
    ("Infinity", None),
    ("1e999", None),
    ("0x10", None),
    ("1_000", None),
    ("<0.5", None),
    ("traces", None),
    ("-", None),
    ("?", None),
    ("null", None),
    ("", None),
    ("1d", None),
    ("2f", None),
    ("0x1p3", None),
    ("e5", None),
    (".", None),
    (None, None),
]


def test_number_rule(spark):
    df = spark.createDataFrame([(t,) for t, _ in NUMBER_CASES], "t string")
    got = [r[0] for r in df.select(parse_number(F.col("t"))).collect()]
    assert got == [v for _, v in NUMBER_CASES]


BRAND_CASES = [
    (" Alpha , Parent", "alpha"),
    ("Beta\t", "beta"),
    (" Gamma ", "gamma"),
    ("　Delta\n, X", "delta"),
    (",Gamma", ""),
    ("ALPHA", "alpha"),
    ("   ", ""),
    ("Šokolāde Ltd, Group", "šokolāde ltd"),
]


def test_brand_normalisation(spark):
    df = spark.createDataFrame([(b,) for b, _ in BRAND_CASES], "b string")
    got = [r[0] for r in df.select(normalize_brand(F.col("b"))).collect()]
    assert got == [v for _, v in BRAND_CASES]


def test_bands_are_closed_on_the_right(spark):
    df = spark.createDataFrame([(x,) for x in (300.0, 300.5, 500.0, 500.25, None, -1.0)], "x double")
    got = [r[0] for r in df.select(calorie_category(F.col("x"))).collect()]
    assert got == ["Low", "Moderate", "Moderate", "High", None, "Low"]
    df = spark.createDataFrame([(x,) for x in (20.0, 20.01, 40.0, 40.5, None)], "x double")
    got = [r[0] for r in df.select(sugar_category(F.col("x"))).collect()]
    assert got == ["Low Sugar", "Moderate Sugar", "Moderate Sugar", "High Sugar", None]


def test_ratio_and_flag(spark):
    rows = [(20.0, 50.0), (40.0, 0.0), (10.0, -5.0), (10.0, None), (None, 10.0), (50.0, 40.0)]
    df = spark.createDataFrame(rows, "s double, c double")
    got = [r[0] for r in df.select(sugar_to_carb_ratio(F.col("s"), F.col("c"))).collect()]
    assert got == [0.4, 0.0, 0.0, 0.0, None, 1.25]
    df = spark.createDataFrame([(4.0,), (3.5,), (None,), (4.5,)], "n double")
    got = [r[0] for r in df.select(ultra_processed_flag(F.col("n"))).collect()]
    assert got == ["Yes", "No", "No", "No"]


@pytest.mark.parametrize("value,expected", [(0.375, 0.38), (1.625, 1.62), (480.15, 480.15), (0.125, 0.12), (2.0 / 3.0, 0.67), (None, None)])
def test_round_half_even(spark, value, expected):
    got = spark.createDataFrame([(value,)], "x double").select(round_half_even(F.col("x"), 2)).first()[0]
    assert got == expected


def test_blank_names_are_ascii_spaces_only(spark):
    names = [("",), ("  ",), ("\t",), (" ",), (None,), ("Milk",)]
    df = spark.createDataFrame(names, "n string")
    got = [r[0] for r in df.select(is_blank_name(F.col("n"))).collect()]
    assert got == [True, True, False, False, True, False]
