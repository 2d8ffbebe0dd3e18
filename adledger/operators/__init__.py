"""Reusable DataFrame operators, parameterised by column names."""

from adledger.operators.grouping import Order, first_per_group
from adledger.operators.joins import (
    asof_daily_rate,
    fan_out_regions,
    find_orphans,
    lookup_rate,
)
from adledger.operators.relational import (
    classify,
    enrich_left,
    fill_measures,
    flatten_struct,
    join_on_grain,
    normalize_code,
    ratio_of_sums,
    restrict_to_periods,
    sum_to_grain,
    union_sources,
)

__all__ = [
    "Order",
    "classify",
    "enrich_left",
    "fill_measures",
    "flatten_struct",
    "join_on_grain",
    "normalize_code",
    "ratio_of_sums",
    "restrict_to_periods",
    "sum_to_grain",
    "union_sources",
    "asof_daily_rate",
    "fan_out_regions",
    "find_orphans",
    "first_per_group",
    "lookup_rate",
]
