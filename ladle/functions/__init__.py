"""Column expressions shared by the operators; all are Spark built-ins."""

from ladle.functions.columns import (
    cooking_bin,
    day_key,
    fill_null,
    round_half_up,
    mean_from_sum,
    order_instant_micros,
)

__all__ = ["cooking_bin", "day_key", "fill_null", "round_half_up", "mean_from_sum", "order_instant_micros"]
