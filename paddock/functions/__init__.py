"""Column-level functions (all native Spark expressions)."""

from paddock.functions.columns import (
    SENTINEL,
    binary_label,
    is_decimal_text,
    round_half_even,
    second_place_label,
    sentinel_to_null,
    text_to_double,
    text_to_long,
    truncate_to_long,
    year_minus_birth_year,
)

__all__ = [
    "SENTINEL", "binary_label", "is_decimal_text", "round_half_even", "second_place_label",
    "sentinel_to_null", "text_to_double", "text_to_long", "truncate_to_long", "year_minus_birth_year",
]
