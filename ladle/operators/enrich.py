"""Enrichment: cooking-time bins for restaurants, NULL-free discounts for orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ladle.functions import cooking_bin, fill_null
from ladle.functions.columns import COOKING_BIN_DEFAULT, COOKING_BINS


def enrich_restaurants(
    landed: DataFrame,
    bins: Sequence[tuple[int, float, float]] = COOKING_BINS,
    default: int = COOKING_BIN_DEFAULT,
) -> DataFrame:
    """Add ``cooking_bin``: the first inclusive range holding the cooking time.

    With the default ranges 40.1 to 40.9 and 80.1 to 80.9 fall in none of
    them and get the default bin, as do NULL and values outside 10 to 120.
    """
    return landed.withColumn("cooking_bin", cooking_bin("estimated_cooking_time", bins, default))


def enrich_orders(landed: DataFrame) -> DataFrame:
    """Add ``discount_no_null`` (0.00 for NULL) and keep ``discount`` as it is."""
    return landed.withColumn("discount_no_null", fill_null("discount", 0).cast(landed.schema["discount"].dataType))
