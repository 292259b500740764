"""Repairing stored data: rows that break integrity rules, and addresses stored twice."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession, functions as F

from dostavka.functions import folded_text
from dostavka.operators import (
    ForeignKey,
    PrimaryKey,
    chain_top,
    require_valid,
    update_from_lookup,
    violation_report,
)
from dostavka.operators.constraints import RowRule, Rule
from dostavka.plans.audits import all_rules
from dostavka.plans.migration import Source, open_v2
from dostavka.sources import open_v1, publish_tables, read_published
from dostavka.sources.publish import default_target, new_attempt, publish, write_tables

BROKEN = "broken_rules"
REMOVED_ROWS = "removed_rows"


def valid_rows(marked: DataFrame) -> DataFrame:
    """The rows of a marked table that break no rule."""
    return marked.where(F.size(BROKEN) == 0).drop(BROKEN)


def _own_faults(df: DataFrame, rules: Sequence[Rule], valid: Mapping[str, DataFrame]) -> DataFrame:
    """``df`` with the names of the rules that a row breaks by its own values, its key, or a
    reference to another table, of which ``valid`` holds the rows left."""
    columns, broken = df.columns, []
    for i, rule in enumerate(rules):
        found = f"_found{i}"
        if isinstance(rule, RowRule):
            fault = F.coalesce(rule.violates, F.lit(False))
        elif isinstance(rule, PrimaryKey):
            repeated = df.groupBy(F.col(rule.key).alias(found)).count().where("count > 1").drop("count")
            df = df.join(repeated, F.col(rule.key) == F.col(found), "left")
            fault = F.col(rule.key).isNull() | F.col(found).isNotNull()
        elif rule.parent != rule.table:
            parents = valid[rule.parent].select(F.col(rule.parent_key).alias(found)).distinct()
            df = df.join(parents, F.col(rule.column) == F.col(found), "left")
            fault = F.col(rule.column).isNotNull() & F.col(found).isNull()
        else:
            continue
        broken.append(F.when(fault, F.lit(rule.name)))
    names = F.array_compact(F.array(*broken)) if broken else F.array()
    return df.select(*columns, names.cast("array<string>").alias(BROKEN))


def _below_removed(df: DataFrame, rule: ForeignKey) -> DataFrame:
    """Marks rows that refer, at any distance, to a row of the same table that is missing or
    broken. Rows on or below a cycle stay."""
    key, up = rule.parent_key, rule.column
    known = df.select(F.col(key).alias("_known")).distinct()
    df = df.join(known, F.col(up) == F.col("_known"), "left")
    dangling = F.col(up).isNotNull() & F.col("_known").isNull()
    ends = df.where((F.size(BROKEN) > 0) | dangling).select(key).distinct()
    reached = chain_top(df, key, up, stop_at=ends).join(
        ends.withColumnRenamed(key, "top"), "top", "left_semi"
    )
    below = reached.select(F.col(key).alias("_below"), (F.col("levels") > 0).alias("_far"))
    fault = dangling | F.coalesce("_far", F.lit(False))
    more = F.when(fault, F.array(F.lit(rule.name))).otherwise(F.array().cast("array<string>"))
    return (
        df.join(below, F.col(key) == F.col("_below"), "left")
        .withColumn(BROKEN, F.concat(BROKEN, more))
        .drop("_known", "_below", "_far")
    )


def mark_faults(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame], rules: Sequence[Rule]
) -> dict[str, DataFrame]:
    """Every table with the names of the rules that each row breaks, written below ``folder``.

    A reference to a row that breaks a rule counts as broken. Tables are marked after those
    they refer to, so each is read once; the order of ``rules`` makes no difference.
    """
    links = [r for r in rules if isinstance(r, ForeignKey)]
    order = TopologicalSorter(
        {name: {r.parent for r in links if r.table == name != r.parent} for name in tables}
    )
    order.prepare()
    marked: dict[str, DataFrame] = {}
    while order.is_active():
        ready = order.get_ready()
        valid = {name: valid_rows(df) for name, df in marked.items()}
        found = {}
        for name in ready:
            found[name] = _own_faults(tables[name], [r for r in rules if r.table == name], valid)
            for rule in links:
                if rule.table == name == rule.parent:
                    found[name] = _below_removed(found[name], rule)
        marked.update(write_tables(spark, folder, found))
        order.done(*ready)
    return marked


def enforce_v2_constraints(spark: SparkSession, source: Source, target: str | None = None) -> DataFrame:
    """Publish a V2 that satisfies every declared rule; rows kept and removed per table.

    Removed are rows that break a rule and all rows that depend on them. They stay in the table
    ``removed_rows`` as JSON, with the names of the rules they broke. The job fails if any rule
    still has violations.
    """
    v2, rules = open_v2(spark, source), all_rules()
    target = target or default_target(spark, "dostavka-v2-valid", source)
    attempt, folder = new_attempt(target)
    marked = mark_faults(spark, f"{folder}/marked", {name: v2[name] for name in v2}, rules)
    removed = [
        df.where(F.size(BROKEN) > 0).select(
            F.lit(name).alias("table_name"), BROKEN, F.to_json(F.struct(*v2[name].columns)).alias("removed_row")
        )
        for name, df in marked.items()
    ]
    kept = {name: valid_rows(df) for name, df in marked.items()}
    written = write_tables(spark, folder, {**kept, REMOVED_ROWS: reduce(DataFrame.union, removed)})
    require_valid(violation_report(written, rules))
    entry = publish(spark, target, attempt, written).where(F.col("table_name") != REMOVED_ROWS)
    gone = written[REMOVED_ROWS].groupBy("table_name").agg(F.count("*").alias("rows_removed"))
    return (
        entry.join(gone, "table_name", "left")
        .fillna(0, "rows_removed")
        .select("table_name", F.col("row_count").alias("rows_kept"), "rows_removed")
    )


def kept_locations(locations: DataFrame) -> DataFrame:
    """location_id and kept_location_id: the smallest id with the same address.

    Street, house and apartment are compared without regard to case, white space and a leading
    'ул.'. Locations without a street or a house number are never merged.
    """
    address = {
        "_street": F.regexp_replace(folded_text("street"), "^ул\\. ?", ""),
        "_house": folded_text("house_number"),
        "_flat": F.coalesce(folded_text("apartment"), F.lit("")),
    }
    folded = locations.select("location_id", *[c.alias(name) for name, c in address.items()])
    complete = "_street <> '' AND _house <> ''"
    first = folded.where(complete).groupBy(*address).agg(F.min("location_id").alias("_first"))
    return folded.join(first, list(address), "left").select(
        "location_id", F.coalesce("_first", "location_id").alias("kept_location_id")
    )


def merge_duplicate_addresses(spark: SparkSession, source: Source, target: str | None = None) -> DataFrame:
    """Store each address once, point its orders to the location kept, and return for each
    location the one kept for its address and the number of orders it has afterwards.

    The remaining locations and the orders are published in ``target`` together. Orders of no or
    an unknown location stay as they are.
    """
    t = open_v1(spark, source)
    kept = kept_locations(t["pd_locations"])
    merged = kept.where("location_id <> kept_location_id")
    target = target or default_target(spark, "dostavka-addresses", source)
    publish_tables(
        spark,
        {
            "pd_locations": t["pd_locations"].join(merged, "location_id", "left_anti"),
            "pd_orders": update_from_lookup(
                t["pd_orders"], merged, "location_id", {"location_id": "kept_location_id"}, keep_unmatched=True
            ),
        },
        target,
    )
    orders = read_published(spark, target)["pd_orders"].groupBy("location_id").agg(F.count("*").alias("orders"))
    return kept.join(orders, "location_id", "left").fillna(0, "orders")
