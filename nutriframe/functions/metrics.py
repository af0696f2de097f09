"""Health metrics and display rounding as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from nutriframe import schema


def sugar_to_carb_ratio(sugars: Column, carbohydrates: Column) -> Column:
    """Sugars over carbohydrates when carbohydrates are positive, else 0 (null carbohydrates give 0)."""
    return F.when(carbohydrates > 0, sugars / carbohydrates).otherwise(F.lit(0.0))


def band(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the right-closed band holding ``value``; null stays null.

    With edges (e1, e2) and labels (a, b, c): value <= e1 is a, value <= e2 is b, larger is c.
    """
    expr = None
    for edge, label in zip(edges, labels):
        expr = F.when(value <= edge, label) if expr is None else expr.when(value <= edge, label)
    return expr.when(value > edges[-1], labels[-1])


def calorie_category(kcal: Column, edges: Sequence[float] = schema.CALORIE_EDGES) -> Column:
    return band(kcal, edges, schema.CALORIE_LABELS)


def sugar_category(sugars: Column, edges: Sequence[float] = schema.SUGAR_EDGES) -> Column:
    return band(sugars, edges, schema.SUGAR_LABELS)


def ultra_processed_flag(nova_group: Column) -> Column:
    """'Yes' when the NOVA group is exactly 4, otherwise 'No' (a null group is 'No')."""
    return F.when(nova_group == schema.ULTRA_PROCESSED_NOVA_GROUP, schema.FLAG_YES).otherwise(schema.FLAG_NO)


def round_half_even(value: Column, digits: int = 2) -> Column:
    """Round half to even on the double itself, as NumPy does: rint(x * 10^d) / 10^d."""
    scale = float(10**digits)
    return F.rint(value * scale) / scale


def percent(part: Column, whole: Column) -> Column:
    """100 * part / whole, null when whole is 0 (ANSI division by zero would raise)."""
    return F.try_divide(part.cast("double") * 100.0, whole.cast("double"))


def rounded_mean(value: Column, copies: Column | None = None) -> Column:
    """Aggregate: mean of a double column, rounded half to even to two decimals.

    The mean is exact before it is rounded, so neither the order of the rows nor
    their partitioning moves a tie: each value counts as the shortest decimal
    number that gives its double. If a value does not fit into 16 digits before
    and 8 behind the point, the plain double mean is rounded instead. With
    ``copies``, a row stands for that many equal values.
    """
    exact = value.try_cast("decimal(24,8)")
    if copies is None:
        n, total, plain = F.count(value), F.sum(exact), F.avg(value)
    else:
        n = F.coalesce(F.sum(F.when(value.isNotNull(), copies)), F.lit(0))
        total = F.sum(exact * copies.cast("decimal(13,0)")).cast("decimal(34,8)")
        plain = F.try_divide(F.sum(value * copies), n)
    some = F.nullif(n, F.lit(0))
    hundredfold = total * F.lit(100).cast("decimal(3,0)")
    whole, rest = F.call_function("div", hundredfold, some), F.abs(hundredfold % some) * 2
    up = (rest > some) | ((rest == some) & (whole % 2 != 0))
    rounded = (whole + F.when(up, F.signum(hundredfold)).otherwise(0)) / 100.0
    all_exact = F.count_if(exact.cast("double") == value) == F.count(value)
    return F.when(all_exact, rounded).otherwise(round_half_even(plain, 2))


def rounded_mean_sql(column: str, condition: str = "true") -> str:
    """The same figure as reference SQL (DuckDB), in whole hundred-millionths."""
    total = f"(sum(CAST(round({column} * 1e8) AS HUGEINT)) FILTER (WHERE {condition}))::HUGEINT"
    parts = f"(nullif(count({column}) FILTER (WHERE {condition}), 0) * 1000000)::HUGEINT"
    whole, rest = f"(abs({total}) // {parts})", f"(2 * (abs({total}) % {parts}))"
    up = f"(CASE WHEN {rest} > {parts} OR ({rest} = {parts} AND {whole} % 2 = 1) THEN 1 ELSE 0 END)"
    return f"(sign({total}) * ({whole} + {up}) / 100.0)::DOUBLE"
