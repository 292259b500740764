"""Sequences, deliveries and returning customers against brute force on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import product as all_lists

from pyspark.sql import functions as F

from dostavka.operators.sequences import in_sequence, medians
from dostavka.plans.deliveries import fewest_couriers_by_day
from dostavka.plans.history import differences, orders_at, periods
from dostavka.plans.returning import (
    customers_lost_between_months,
    mistyped_customer_names,
    product_sequences,
    repeated_product_sequences,
)
from tests.builders import database, order, ts


def test_sequence_of_a_hot_key_over_many_ranges(spark):
    rng = random.Random(1)
    rows = [(rng.choice([7, 7, 7, 8, None]), i, rng.choice([None, 1, 2, 5])) for i in range(4000)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "k int, at int, v int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = in_sequence(df, ["k"], ["at"], ["at", "v"], add="v").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    expected = {}
    state = defaultdict(lambda: (0, None, 0))
    for k, at, v in sorted(rows, key=lambda r: r[1]):
        place, before, total = state[k]
        expected[at] = (place + 1, before, total + (v or 0))
        state[k] = (place + 1, (at, v), total + (v or 0))
    assert {r.at: (r.place, r.previous and tuple(r.previous), r.total) for r in found} == expected


def test_medians_are_exact(spark):
    rows = [("a", 3.0), ("a", 1.0), ("a", 2.0), ("b", 1.0), ("b", 4.0), ("c", 5.0), ("d", 2.0), ("d", 2.0), (None, 9.0)]
    found = medians(spark.createDataFrame(rows, "k string, v double"), ["k"], "v").where("k is not null").collect()
    assert {r.k: (r.rows, r.median) for r in found} == {"a": (3, 2.0), "b": (2, 2.5), "c": (1, 5.0), "d": (2, 2.0)}


def test_no_day_needs_more_couriers_than_its_busiest_moment(spark):
    rng = random.Random(2)
    start, rows = dt.datetime(2024, 3, 1, 20), []
    for i in range(600):
        begin = start + dt.timedelta(minutes=rng.randrange(0, 3000, 10))
        done = None if i % 50 == 0 else begin + dt.timedelta(minutes=rng.choice([-10, 0, 10, 20, 60, 400]))
        rows.append((i, 1, 1, 1, begin, None, done, None))
    found = fewest_couriers_by_day(spark, database(spark, orders=rows)).collect()
    trips = {
        r[0]: (max(r[4], r[6] - dt.timedelta(minutes=60)), r[6]) for r in rows if r[6] is not None and r[6] > r[4]
    }
    assert {r.order_id for r in found} == set(trips)
    days = defaultdict(lambda: defaultdict(list))
    for r in found:
        assert r.day == trips[r.order_id][1].date()
        days[r.day][r.courier_number].append(trips[r.order_id])
    for couriers in days.values():
        everything = [t for own in couriers.values() for t in own]
        busiest = max(sum(a <= moment < b for a, b in everything) for moment, _ in everything)
        assert sorted(couriers) == list(range(1, busiest + 1))
        for own in couriers.values():
            own.sort()
            assert all(before[1] <= after[0] for before, after in zip(own, own[1:]))


def test_history_splits_only_where_something_changes(spark):
    def change(n, at, action, oid, state="NEW"):
        row = order(oid, state=state)
        return (n, ts(f"2024-12-01 {at}"), action, *(row if action != "D" else (oid, *[None] * 7)))

    feed = [
        change(1, "10:00:00", "U", 1, "END"),  # alters nothing
        change(2, "11:00:00", "U", 1, "PENDING"),
        change(3, "11:00:00", "U", 1, "CANCEL"),
        change(4, "09:00:00", "U", 1, "NEW"),
        change(5, "12:00:00", "D", 1),
        change(6, "13:00:00", "D", 1),
        change(7, "14:00:00", "I", 1, "CANCEL"),
        change(8, "08:00:00", "D", 3),
        change(9, "08:30:00", "I", 4, None),
    ]
    t = database(spark, orders=[order(1), order(2)], order_changes=feed)
    history = periods(t["pd_orders"], t["pd_order_changes"]).checkpoint()
    found = {(r.order_id, r.order_state, r.valid_from and r.valid_from.hour, r.valid_to and r.valid_to.hour) for r in history.collect()}
    assert found == {
        (2, "END", None, None), (1, "END", None, 9), (1, "NEW", 9, 10), (1, "END", 10, 11), (1, "CANCEL", 11, 12),
        (1, "CANCEL", 14, None), (4, None, 8, None),
    }
    noon = orders_at(history, F.lit("2024-12-01 12:30:00").cast("timestamp_ntz"))
    assert sorted(r.order_id for r in noon.collect()) == [2, 4]


def test_differences_change_places_when_tables_do(spark):
    old = spark.createDataFrame([(1, "a", None), (2, "", ts("2024-01-01 10:00:00")), (3, None, None)], "id int, s string, t timestamp_ntz")
    new = spark.createDataFrame([(1, "a", None), (2, None, ts("2024-01-01 10:00:00.5")), (4, None, None)], "id int, s string, t timestamp_ntz")
    there = {tuple(r) for r in differences(old, new, "id").collect()}
    assert there == {
        (2, "changed", "s", "", None),
        (2, "changed", "t", "2024-01-01 10:00:00.000000", "2024-01-01 10:00:00.500000"),
        (3, "removed", None, None, None),
        (4, "added", None, None, None),
    }
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    back = {tuple(r) for r in differences(new, old, "id").collect()}
    assert back == {(i, swapped[d], c, n, o) for i, d, c, o, n in there}


def test_lost_customers_stay_within_the_error(spark):
    rng = random.Random(3)
    rows, active = [], defaultdict(set)
    for i in range(60000):
        month, customer = rng.choice([1, 1, 2, 3]), rng.randrange(40000)
        rows.append((i, customer, 1, 1, dt.datetime(2024, month, rng.randint(1, 28)), None, None, "END"))
        active[month].add(customer)
    rows.append((99999, None, 1, 1, dt.datetime(2024, 5, 1), None, None, "END"))
    found = customers_lost_between_months(spark, database(spark, orders=rows)).collect()
    assert len(found) == 6
    for r in found:
        a, b = active[r.active_month.month], active[r.absent_month.month]
        allowed = 0.05 * len(a | b)
        assert abs(r.active_customers - len(a)) <= allowed and abs(r.lost_customers - len(a - b)) <= allowed


def one_error(a: str, b: str) -> bool:
    if len(a) == len(b):
        unequal = [i for i in range(len(a)) if a[i] != b[i]]
        swapped = len(unequal) == 2 and unequal[1] == unequal[0] + 1 and a[unequal[0]] == b[unequal[1]] and a[unequal[1]] == b[unequal[0]]
        return len(unequal) == 1 or swapped
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_mistyped_names_equal_brute_force(spark):
    rng = random.Random(4)
    given = ["".join(rng.choice("абв") for _ in range(rng.randint(1, 4))) for _ in range(150)]
    rows = [(i, f" {g.upper()} ", "Ли", rng.choice([None, " ", "Ян"])) for i, g in enumerate(given)]
    rows += [(900, None, "Ли", "x"), (901, "аб", " ", "x"), (902, "аб", " Ил", None), (903, "аб  в", "Ли", None)]
    names = defaultdict(int)
    for _, first, last, patronymic in rows:
        if first and first.strip() and last.strip():
            names[" ".join(" ".join([first, last, patronymic or ""]).lower().split())] += 1
    expected = {(a, b, names[a], names[b]) for a in names for b in names if a < b and one_error(a, b)}
    assert {tuple(r) for r in mistyped_customer_names(spark, database(spark, customers=rows)).collect()} == expected


def test_product_sequences_equal_brute_force(spark):
    rng = random.Random(5)
    baskets = {c: [rng.sample([1, 2, 3, 4], rng.randint(1, 3)) for _ in range(rng.randint(1, 4))] for c in range(25)}

    def follows(orders, sequence):
        at = 0
        for item in sequence:
            at = next((i + 1 for i in range(at, len(orders)) if item in orders[i]), None)
            if at is None:
                return False
        return True

    expected = {}
    for size in (2, 3, 4):
        for sequence in all_lists([1, 2, 3, 4], repeat=size):
            n = sum(follows(orders, sequence) for orders in baskets.values())
            if n >= 5:
                expected[sequence] = n
    rows = [(c, i, p) for c, orders in baskets.items() for i, own in enumerate(orders) for p in own * 2]
    found = product_sequences(spark.createDataFrame(rows, "cust_id long, place long, product_id long"), 5)
    assert {tuple(r.products): r.customers for r in found.collect()} == expected


def test_sequences_follow_the_order_of_time(spark):
    days = {1: "2024-01-03", 2: "2024-01-01", 3: "2024-01-02", 4: "2024-01-01"}
    orders = [order(i, placed=f"{d} 10:00:00", cust=None if i == 4 else 1) for i, d in days.items()]
    lines = [(1, 30, 1), (2, 10, 0), (3, 20, None), (3, None, 1), (4, 99, 1), (7, 99, 1)]
    found = repeated_product_sequences(spark, database(spark, orders=orders, order_details=lines))
    assert {tuple(r.products): r.customers for r in found.collect()} == {(10, 20): 1, (10, 30): 1, (20, 30): 1, (10, 20, 30): 1}
