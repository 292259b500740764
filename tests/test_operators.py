"""Operators on small inputs the tests build, checked against brute force in Python."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from dostavka.operators import (
    ForeignKey,
    PrimaryKey,
    assign_keys,
    chain_top,
    check,
    delete_cascade,
    delete_where,
    insert_select,
    not_empty,
    not_null,
    pair_counts,
    rename_column,
    drop_column,
    single_value,
    top_with_ties,
    update_where,
    violation_report,
)


def test_update_and_delete_treat_null_predicate_as_false(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "k long, s string")
    updated = update_where(df, F.col("s") == "a", {"s": F.lit("z")})
    got = sorted(map(tuple, updated.collect()), key=repr)
    assert got == sorted([(1, "z"), (2, None), (3, "b")], key=repr)
    kept = delete_where(df, F.col("s") == "a")
    assert sorted(r.k for r in kept.collect()) == [2, 3]


def test_cascade_leaves_no_orphans(spark):
    parent = spark.createDataFrame([(1, "x"), (2, "y"), (3, None)], "id long, st string")
    child = spark.createDataFrame([(1, 10), (2, 20), (2, 21), (None, 30), (9, 40)], "pid long, v int")
    kept_parent, kids = delete_cascade(parent, F.col("st") == "y", "id", {"c": (child, "pid")})
    assert sorted(r.id for r in kept_parent.collect()) == [1, 3]
    assert sorted(r.v for r in kids["c"].collect()) == [10, 30, 40]


def test_column_ddl_rejects_unknown_columns(spark):
    df = spark.createDataFrame([(1, "a")], "k long, s string")
    with pytest.raises(KeyError):
        drop_column(df, "missing")
    with pytest.raises(KeyError):
        rename_column(df, "missing", "x")
    assert rename_column(df, "s", "t").columns == ["k", "t"]
    appended = insert_select(df, spark.createDataFrame([(5,)], "k long"))
    assert sorted(map(tuple, appended.collect()), key=repr) == sorted([(1, "a"), (5, None)], key=repr)


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_assign_keys_dense_and_independent_of_layout(spark, parts):
    random.seed(parts)
    names = ["Ж", "а", "A", None, "б", "Б", "z", ""]
    data = [(i, random.choice(names)) for i in range(200)]
    df = spark.createDataFrame(data, "id long, name string").repartition(parts)
    keyed = assign_keys(df, "key", ["name", "id"], num_partitions=parts + 1)
    got = {r.id: r.key for r in keyed.collect()}
    expected_order = sorted(data, key=lambda r: (r[1] is None, (r[1] or "").encode("utf-8"), r[0]))
    assert got == {row[0]: i + 1 for i, row in enumerate(expected_order)}


def _walk(managers: dict[int, int | None], stops=frozenset()):
    out = {}
    for start in managers:
        seen, cur, links = {start}, start, 0
        while True:
            nxt = managers.get(cur)
            if cur in stops or nxt is None or nxt not in managers:
                out[start] = (cur, links)
                break
            if nxt in seen:
                out[start] = (None, None)
                break
            seen.add(nxt)
            cur, links = nxt, links + 1
    return out


def test_chain_top_matches_walk_with_cycles_and_dangling(spark):
    managers = {1: None, 2: 1, 3: 2, 4: 3, 5: 5, 6: 7, 7: 6, 8: 6, 9: 99, 10: 9, 11: 4}
    df = spark.createDataFrame(list(managers.items()), "emp_id long, manager_id long")
    got = {r.emp_id: (r.top, r.levels) for r in chain_top(df, "emp_id", "manager_id").collect()}
    assert got == _walk(managers)
    stops = spark.createDataFrame([(3,)], "emp_id long")
    stopped = {r.emp_id: (r.top, r.levels)
               for r in chain_top(df, "emp_id", "manager_id", stop_at=stops).collect()}
    assert stopped == _walk(managers, stops={3})


def test_chain_top_long_chain(spark):
    managers = {i: (i - 1 if i > 0 else None) for i in range(300)}
    df = spark.createDataFrame(list(managers.items()), "emp_id long, manager_id long")
    got = {r.emp_id: (r.top, r.levels) for r in chain_top(df, "emp_id", "manager_id").collect()}
    assert got == {i: (0, i) for i in range(300)}


def test_pair_counts_match_brute_force(spark):
    random.seed(7)
    lines = [(random.randrange(40), random.choice([None, *range(12)]), 1) for _ in range(400)]
    lines += lines[:30]  # repeated lines count once per order
    df = spark.createDataFrame(lines, "order_id long, product_id long, quantity int")
    baskets: dict[int, set[int]] = {}
    for o, p, _ in lines:
        if p is not None:
            baskets.setdefault(o, set()).add(p)
    want = Counter()
    for items in baskets.values():
        for a, b in itertools.combinations(sorted(items), 2):
            want[(a, b)] += 1
    got = {(r.a, r.b): r.orders_together
           for r in pair_counts(df, "order_id", "product_id", "a", "b").collect()}
    assert got == dict(want)


@pytest.mark.parametrize("slice_size", [1, 3, 256])
def test_pair_counts_salted_hot_order(spark, slice_size):
    # one order holds most lines and every product; the others hold a few products each
    lines = [(0, p % 30) for p in range(600)] + [(0, None)]
    lines += [(o, (o * 7 + j) % 30) for o in range(1, 50) for j in range(o % 4)]
    df = spark.createDataFrame(lines, "order_id long, product_id long")
    baskets: dict[int, set[int]] = {}
    for o, p in lines:
        if p is not None:
            baskets.setdefault(o, set()).add(p)
    want = Counter()
    for items in baskets.values():
        for a, b in itertools.combinations(sorted(items), 2):
            want[(a, b)] += 1
    result = pair_counts(df, "order_id", "product_id", "a", "b", slice_size=slice_size)
    got = {(r.a, r.b): r.orders_together for r in result.collect()}
    assert got == dict(want)


def test_pair_counts_tasks_grow_with_the_lines(spark):
    for n in (20_000, 60_000):
        lines = spark.range(n).selectExpr("id div 4 AS order_id", "id % 50 AS product_id")
        counts = pair_counts(lines, "order_id", "product_id", "a", "b", lines_per_task=500)
        plan = counts._jdf.queryExecution().executedPlan().toString()
        dealt = re.findall(r"hashpartitioning\(.*, (\d+)\), (\w+)", plan)
        # only the counts of pairs, combined before they move, are left to adaptive execution
        assert [by for _, by in dealt] == ["ENSURE_REQUIREMENTS"] + ["REPARTITION_BY_NUM"] * 3
        assert all(int(tasks) == n // 500 for tasks, _ in dealt[1:])
        first = plan[plan.rindex("REPARTITION_BY_NUM"):]
        assert "Aggregate" not in first  # no hash table over a whole split of the table


def test_pair_counts_lines_without_order_are_not_together(spark):
    lines = spark.createDataFrame(
        [(None, 1), (None, 2), (7, 2), (7, 1), (7, None)], "order_id long, product_id long"
    )
    got = pair_counts(lines, "order_id", "product_id").collect()
    assert [tuple(r) for r in got] == [(1, 2, 1)]


def test_single_value_and_top_with_ties(spark):
    df = spark.createDataFrame([(1, "x"), (2, "y"), (3, "y")], "k long, s string")
    one = spark.range(1).select(single_value(df.filter(F.col("s") == "x"), "k").alias("v"))
    assert one.collect()[0].v == 1
    none = spark.range(1).select(single_value(df.filter(F.col("s") == "q"), "k").alias("v"))
    assert none.collect()[0].v is None
    with pytest.raises((Py4JJavaError, PySparkException)):
        spark.range(1).select(single_value(df.filter(F.col("s") == "y"), "k")).collect()
    scores = spark.createDataFrame([("a", 3), ("b", 3), ("c", 1), ("d", None)], "n string, m long")
    assert sorted(r.n for r in top_with_ties(scores, "m").collect()) == ["a", "b"]


def test_violation_report_counts(spark):
    t = spark.createDataFrame([(1, "a", 5), (1, "", None), (None, None, -1), (2, " ", 0)],
                              "k long, s string, q int")
    p = spark.createDataFrame([(1,)], "k long")
    rules = [
        PrimaryKey("t", "pk", "k"),
        not_null("t", "nn", "s"),
        not_empty("t", "ne", "s"),
        check("t", "pos", F.col("q") > 0),
        ForeignKey("t", "fk", "k", "p", "k"),
    ]
    got = {r.rule_name: r.violations for r in violation_report({"t": t, "p": p}, rules).collect()}
    assert got == {"pk": 3, "nn": 1, "ne": 1, "pos": 2, "fk": 1}


def test_create_table_then_insert_select_round_trip(spark, scratch_dir):
    import os

    from dostavka.sources import create_table
    from dostavka.sources.schemas import POSTS

    path = os.path.join(scratch_dir, "posts_round_trip")
    empty = create_table(spark, POSTS, path)
    assert empty.count() == 0 and empty.schema == POSTS
    rows = spark.createDataFrame([("Курьер",), (None,)], "post string")
    insert_select(empty, rows).write.mode("append").parquet(path)
    back = sorted(map(tuple, spark.read.schema(POSTS).parquet(path).collect()), key=repr)
    assert back == sorted([(None, "Курьер"), (None, None)], key=repr)


def test_pair_counts_sliced_equal_unsliced_on_tables(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "pd_order_details.parquet"))
    whole = pair_counts(lines, "order_id", "product_id", "a", "b")
    sliced = pair_counts(lines, "order_id", "product_id", "a", "b", slice_size=2)
    assert whole.exceptAll(sliced).isEmpty() and sliced.exceptAll(whole).isEmpty()
