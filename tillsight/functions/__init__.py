"""Column expressions shared by the operators (all JVM-side built-ins)."""

from tillsight.functions.columns import (
    day_type,
    iso_week_year,
    parse_timestamp_text,
    round_half_even_ratio,
    strip_whitespace,
    year_month,
    zero_if_null_sum,
)
