"""Column expressions shared by the pipelines (all built-in, JVM-side)."""

from coverwise.functions.columns import (
    composite_key,
    format_cell,
    full_name,
    integer_text,
    last_filled,
    mask_card,
    row_hash,
    shift_days,
    shift_months,
    signed_amount,
    slot_total,
    ts_lit,
)

__all__ = [
    "composite_key",
    "format_cell",
    "full_name",
    "integer_text",
    "last_filled",
    "mask_card",
    "row_hash",
    "shift_days",
    "shift_months",
    "signed_amount",
    "slot_total",
    "ts_lit",
]
