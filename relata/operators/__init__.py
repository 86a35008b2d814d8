"""Operators on DataFrames that know nothing about the marketplace."""

from relata.operators.aggregates import (
    distinct_folded,
    distinct_rows,
    group_count,
    list_values,
    mode_per_key,
    top_k,
)
from relata.operators.checks import check_foreign_key, check_lengths, check_not_null, check_primary_key, row_flags
from relata.operators.graph import connected_components
from relata.operators.joins import (
    append_missing,
    attach_scalar,
    join_parent,
    lookup_composite_key,
    lookup_derived_key,
    lookup_key,
    resolve_unique,
)
from relata.operators.keys import assign_keys, continue_keys, max_key
from relata.operators.rows import (
    apply_defaults,
    conform_types,
    filter_rows,
    insert_columns,
    project_role,
    recode,
    union_roles,
)

__all__ = [
    "append_missing",
    "apply_defaults",
    "assign_keys",
    "attach_scalar",
    "check_foreign_key",
    "check_lengths",
    "check_not_null",
    "check_primary_key",
    "conform_types",
    "connected_components",
    "continue_keys",
    "distinct_folded",
    "distinct_rows",
    "filter_rows",
    "group_count",
    "insert_columns",
    "join_parent",
    "list_values",
    "lookup_composite_key",
    "lookup_derived_key",
    "lookup_key",
    "max_key",
    "mode_per_key",
    "project_role",
    "recode",
    "resolve_unique",
    "row_flags",
    "top_k",
    "union_roles",
]
