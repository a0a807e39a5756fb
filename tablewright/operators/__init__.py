"""Reusable lazy ``DataFrame -> DataFrame`` operators."""

from tablewright.operators.peers import fill_from_peers, peer_donors, peer_pairs
from tablewright.operators.relational import (
    add_columns,
    cast_numeric,
    category_of,
    distinct_rows,
    drop_columns,
    filter_contains,
    filter_null,
    filter_rows,
    group_max,
    group_sum,
    join_on_keys,
    map_categories,
    named_step,
    project,
    recode_values,
    sort_rows,
    sort_spread,
    top_k,
    update_columns,
    value_counts,
)
from tablewright.operators.sketches import approx_distinct, approx_quantiles, top_totals
from tablewright.operators.windows import (
    dedupe_keep_first,
    median_from_counts,
    number_in_order,
    number_rows,
    partition_totals,
    prior_total,
    running_total,
    running_sum_in_order,
    running_total_over_pairs,
)

__all__ = [
    "add_columns",
    "approx_distinct",
    "approx_quantiles",
    "cast_numeric",
    "category_of",
    "dedupe_keep_first",
    "distinct_rows",
    "drop_columns",
    "fill_from_peers",
    "filter_contains",
    "filter_null",
    "filter_rows",
    "group_max",
    "group_sum",
    "join_on_keys",
    "map_categories",
    "median_from_counts",
    "named_step",
    "number_in_order",
    "number_rows",
    "partition_totals",
    "peer_donors",
    "peer_pairs",
    "prior_total",
    "project",
    "recode_values",
    "running_sum_in_order",
    "running_total",
    "running_total_over_pairs",
    "sort_rows",
    "sort_spread",
    "top_k",
    "top_totals",
    "update_columns",
    "value_counts",
]
