"""Integrity rules as queries that count violating rows.

Parquet tables cannot enforce constraints, so each declared rule becomes a count of the
rows that break it. Row-level rules on one table (not NULL, not empty, CHECK, maximum
length) are evaluated together in a single aggregate per table, so each table is scanned
once whatever the number of rules. Key rules need a grouping (primary key) or an anti join
(foreign key). The report has one row per rule, zero counts included, and only these
counts ever reach the driver.

A CHECK passes when its predicate is NULL, as in SQL databases: ``count_if(NOT p)`` does
exactly that.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

REPORT_COLUMNS = ("table_name", "rule_name", "violations")


@dataclass(frozen=True)
class RowRule:
    """A rule decided on each row alone: the row violates when ``violates`` is true."""

    table: str
    name: str
    violates: Column


@dataclass(frozen=True)
class PrimaryKey:
    """Key present and unique. Every row with a NULL or repeated key counts."""

    table: str
    name: str
    key: str


@dataclass(frozen=True)
class ForeignKey:
    """A non-NULL ``column`` of ``table`` must equal some ``parent_key`` of ``parent``."""

    table: str
    name: str
    column: str
    parent: str
    parent_key: str


Rule = RowRule | PrimaryKey | ForeignKey


def not_null(table: str, name: str, column: str) -> RowRule:
    return RowRule(table, name, F.col(column).isNull())


def not_empty(table: str, name: str, column: str) -> RowRule:
    """Text of zero characters violates; NULL and white space pass."""
    return RowRule(table, name, F.char_length(F.col(column)) == 0)


def check(table: str, name: str, predicate: Column) -> RowRule:
    """A CHECK constraint: the row violates when ``predicate`` is false (NULL passes)."""
    return RowRule(table, name, ~predicate)


def max_length(table: str, name: str, column: str, limit: int) -> RowRule:
    """At most ``limit`` Unicode characters; NULL passes."""
    return RowRule(table, name, F.char_length(F.col(column)) > limit)


def _report_row(table: str, name: str, count: Column) -> list[Column]:
    return [
        F.lit(table).alias("table_name"),
        F.lit(name).alias("rule_name"),
        F.coalesce(count, F.lit(0)).cast("long").alias("violations"),
    ]


def _row_rules(df: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """All row rules of one table in one aggregate, unpivoted to one row per rule."""
    counts = df.agg(
        *[F.count_if(F.coalesce(r.violates, F.lit(False))).alias(f"r{i}") for i, r in enumerate(rules)]
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(r.table).alias("table_name"),
                    F.lit(r.name).alias("rule_name"),
                    F.col(f"r{i}").cast("long").alias("violations"),
                )
                for i, r in enumerate(rules)
            ]
        )
    )
    return counts.select(stacked.alias("rule")).select("rule.*")


def _primary_key(df: DataFrame, rule: PrimaryKey) -> DataFrame:
    per_key = df.groupBy(rule.key).agg(F.count("*").alias("n"))
    bad = F.when(F.col(rule.key).isNull() | (F.col("n") > 1), F.col("n"))
    return per_key.agg(*_report_row(rule.table, rule.name, F.sum(bad)))


def _foreign_key(child: DataFrame, parent: DataFrame, rule: ForeignKey) -> DataFrame:
    keys = parent.select(F.col(rule.parent_key).alias(rule.column)).filter(
        F.col(rule.column).isNotNull()
    )
    # Counted per key first, so a key that many rows share moves once.
    used = child.filter(F.col(rule.column).isNotNull()).groupBy(rule.column).agg(F.count("*").alias("_n"))
    orphans = used.join(keys, rule.column, "left_anti")
    return orphans.agg(*_report_row(rule.table, rule.name, F.sum("_n")))


def violation_report(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """One row per rule, in rule order of first appearance per kind:
    ``table_name, rule_name, violations``."""
    parts: list[DataFrame] = []
    row_rules: dict[str, list[RowRule]] = {}
    for rule in rules:
        if isinstance(rule, RowRule):
            row_rules.setdefault(rule.table, []).append(rule)
    for table, group in row_rules.items():
        parts.append(_row_rules(tables[table], group))
    for rule in rules:
        if isinstance(rule, PrimaryKey):
            parts.append(_primary_key(tables[rule.table], rule))
        elif isinstance(rule, ForeignKey):
            parts.append(_foreign_key(tables[rule.table], tables[rule.parent], rule))
    return reduce(DataFrame.unionByName, parts).select(*REPORT_COLUMNS)


class ConstraintViolation(RuntimeError):
    """Raised by :func:`require_valid` when a rule has violations."""


def require_valid(report: DataFrame) -> None:
    """Fail when any rule of a violation report has a count above zero."""
    failed = report.filter(F.col("violations") > 0).collect()
    if failed:
        listed = ", ".join(f"{r.table_name}.{r.rule_name}={r.violations}" for r in failed)
        raise ConstraintViolation(f"rules violated: {listed}")
