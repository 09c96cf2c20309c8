"""Scalar column helpers shared by the operators (all JVM-side expressions)."""

from churnscope.functions.columns import (
    clean_text,
    days_between,
    hours_between,
    round_half_up,
    seconds_between,
    stable_key,
    tier_by_probability,
    ts,
)
