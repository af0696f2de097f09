"""Column expressions used by the operators: number parsing, brand text, bands and rounding."""

from nutriframe.functions.metrics import (
    band,
    calorie_category,
    percent,
    round_half_even,
    rounded_mean,
    rounded_mean_sql,
    sugar_category,
    sugar_to_carb_ratio,
    ultra_processed_flag,
)
from nutriframe.functions.numbers import NUMBER_PATTERN, finite, is_number_text, parse_number
from nutriframe.functions.text import (
    EDGE_SPACE,
    is_blank_name,
    normalize_brand,
    primary_brand,
    strip_unicode_space,
)

__all__ = [
    "EDGE_SPACE",
    "NUMBER_PATTERN",
    "band",
    "calorie_category",
    "finite",
    "is_blank_name",
    "is_number_text",
    "normalize_brand",
    "parse_number",
    "percent",
    "primary_brand",
    "round_half_even",
    "rounded_mean",
    "rounded_mean_sql",
    "strip_unicode_space",
    "sugar_category",
    "sugar_to_carb_ratio",
    "ultra_processed_flag",
]
