"""Shared column expressions. All of them stay inside Spark's code generation."""

from resalekit.functions.exprs import (
    apply_scope,
    collapse_spaces,
    given,
    haversine_km,
    interp_median,
    parse_number,
    round_half_even,
    round_half_up,
    title_case,
)

__all__ = [
    "apply_scope",
    "collapse_spaces",
    "given",
    "haversine_km",
    "interp_median",
    "parse_number",
    "round_half_even",
    "round_half_up",
    "title_case",
]
