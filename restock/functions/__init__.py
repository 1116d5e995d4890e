"""Column-level functions: parsing, casing, rounding and deterministic noise."""

from restock.functions.scalar import (
    collection_form,
    event_day,
    fill_count,
    fill_popularity,
    fill_revenue,
    horizon_day,
    jitter_factor,
    lenient_amount,
    mixed_date,
    sentence_case,
    strict_cast,
    strict_decimal,
    strict_timestamp,
    target_stock,
    whole_units,
)

__all__ = [
    "collection_form",
    "event_day",
    "fill_count",
    "fill_popularity",
    "fill_revenue",
    "horizon_day",
    "jitter_factor",
    "lenient_amount",
    "mixed_date",
    "sentence_case",
    "strict_cast",
    "strict_decimal",
    "strict_timestamp",
    "target_stock",
    "whole_units",
]
