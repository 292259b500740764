"""Reusable relational operators. They take column names and know nothing of the delivery
schema; the reports in :mod:`dostavka.plans` compose them."""

from dostavka.operators.baskets import co_occurring, pair_counts
from dostavka.operators.changes import (
    delete_cascade,
    delete_where,
    deleted_keys,
    drop_column,
    insert_select,
    rename_column,
    update_from_lookup,
    update_where,
    updated_rows,
)
from dostavka.operators.constraints import (
    ConstraintViolation,
    ForeignKey,
    PrimaryKey,
    RowRule,
    check,
    max_length,
    not_empty,
    not_null,
    require_valid,
    violation_report,
)
from dostavka.operators.hierarchy import chain_top, totals_below
from dostavka.operators.keys import assign_keys
from dostavka.operators.lookup import single_value, top_with_ties
from dostavka.operators.normalize import extract_bridge, extract_child, extract_dimension

__all__ = [
    "co_occurring",
    "pair_counts",
    "delete_cascade",
    "delete_where",
    "deleted_keys",
    "drop_column",
    "insert_select",
    "rename_column",
    "update_from_lookup",
    "update_where",
    "updated_rows",
    "ConstraintViolation",
    "ForeignKey",
    "PrimaryKey",
    "RowRule",
    "check",
    "max_length",
    "not_empty",
    "not_null",
    "require_valid",
    "violation_report",
    "chain_top",
    "totals_below",
    "assign_keys",
    "single_value",
    "top_with_ties",
    "extract_bridge",
    "extract_child",
    "extract_dimension",
]
