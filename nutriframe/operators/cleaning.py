"""Cleaning steps of the product feed: coercion, incomplete rows, median imputation, brand text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriframe import schema
from nutriframe.functions import normalize_brand, parse_number
from nutriframe.operators.quantiles import exact_medians


def coerce_nutrients(df: DataFrame, columns: Sequence[str] = schema.NUTRIENTS) -> DataFrame:
    """Turn nutrient text into doubles by the number rule; anything else becomes null."""
    return df.withColumns({c: parse_number(F.col(c).cast("string")) for c in columns})


def drop_incomplete(df: DataFrame, required: Sequence[str] = schema.IDENTITY) -> DataFrame:
    """Drop rows with a null in any required column. Empty text is kept."""
    return df.dropna(subset=list(required))


def fill_with(df: DataFrame, values: Mapping[str, float | None]) -> DataFrame:
    """Replace nulls of each column by a constant (a None constant leaves the column as it is)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast("double")) for c, v in values.items() if v is not None})


def impute_medians(df: DataFrame, columns: Sequence[str] = schema.NUTRIENTS) -> DataFrame:
    """Fill each column's nulls with its exact median over ``df``.

    The median ignores nulls and averages the middle pair; a column without
    values stays null. The medians are injected as constants, so the fill itself
    is a narrow projection. ``df`` is read twice: materialize it first.
    """
    return fill_with(df, exact_medians(df, columns).first().asDict())


def impute_group_medians(df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]) -> DataFrame:
    """Fill nulls with the exact median of the row's group (for example per category).

    The medians form one row per group and are sent to every task, so the rows of a
    large group stay spread over many tasks.
    """
    medians = exact_medians(df, columns, group_cols).select(
        *group_cols, *[F.col(c).alias(f"_median_{c}") for c in columns]
    )
    joined = df.join(F.broadcast(medians), list(group_cols), "left")
    filled = joined.withColumns({c: F.coalesce(F.col(c), F.col(f"_median_{c}")) for c in columns})
    return filled.select(*df.columns)


def normalize_brands(df: DataFrame, column: str = "brand") -> DataFrame:
    """Keep the first listed brand, strip Unicode white space at both ends, lower-case it."""
    return df.withColumn(column, normalize_brand(F.col(column)))
