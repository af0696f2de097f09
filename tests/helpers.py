"""Shared helpers of the tests: building feed rows and comparing row sets."""

from __future__ import annotations

import datetime
import math

from nutriframe import schema


def feed_rows(spark, rows):
    """A product_rows frame from tuples (ingest_seq, code, name, brands, {nutrient: text})."""
    base = datetime.datetime(2026, 1, 1)
    data = []
    for seq, code, name, brands, nutrients in rows:
        data.append(
            (seq, base + datetime.timedelta(minutes=seq), "chocolates", code, name, brands)
            + tuple(nutrients.get(c) for c in schema.NUTRIENTS)
        )
    return spark.createDataFrame(data, schema.FEED_SCHEMA)


def normalize(value):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float) and math.isnan(value):
        return None
    if hasattr(value, "item"):
        return normalize(value.item())
    return value


def _key(row):
    return repr(tuple(round(x, 4) if isinstance(x, float) else x for x in row))


def sorted_rows(rows):
    return sorted((tuple(normalize(x) for x in r) for r in rows), key=_key)


def same_rows(got, expected, rel=1e-9) -> bool:
    a, b = sorted_rows(got), sorted_rows(expected)
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            return False
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=rel):
                    return False
            elif x != y:
                return False
    return True
