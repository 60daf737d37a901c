"""Column functions: calendar parts, floored elapsed days, lookups, report formatting."""

from .columns import (
    elapsed_days,
    format_metric,
    lexicographic_compare,
    lexicographic_less,
    map_values,
    total_order_value,
    year_month,
)

__all__ = [
    "elapsed_days", "format_metric", "lexicographic_compare", "lexicographic_less",
    "map_values", "total_order_value", "year_month",
]
