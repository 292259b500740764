"""Teams, ingredients and the synchronized V2 on made-up rows."""

from __future__ import annotations

import random

import pytest

from dostavka.operators import totals_below
from dostavka.plans.ingredients import ingredient_usage_by_month, product_ingredients
from dostavka.plans.orders_feed import sync_v2_with_changes
from dostavka.sources import read_published
from tests.builders import CATEGORIES, database, order, product, ts


@pytest.mark.parametrize("shape", ["random", "chain", "cycle", "forest"])
def test_totals_below_count_everyone_once(spark, shape):
    rng, n = random.Random(4), 40
    parent = {
        "random": lambda i: rng.choice([None, 99, *range(n)]),
        "chain": lambda i: i - 1 if i else None,
        "cycle": lambda i: (i + 1) % 7 if i < 7 else i - 7,
        "forest": lambda i: rng.choice([None, *range(i)]),
    }[shape]
    rows = [(i, parent(i), i * i) for i in range(n)]
    up = {i: p for i, p, _ in rows}
    wanted = {i: [0, 0] for i in range(n)}
    for i in range(n):
        above, at = set(), i
        while at in up and at not in above:
            above.add(at)
            at = up[at]
        for a in above:
            wanted[a][0] += 1
            wanted[a][1] += i * i
    table = spark.createDataFrame([(*r, 1) for r in rows], "id long, above long, v long, members int")
    found = totals_below(table, "id", "above", ["members", "v"]).collect()
    assert len(found) == n and {r.id: [r.members, r.v] for r in found} == wanted


def test_ingredients_are_stored_once(spark, scratch_dir):
    texts = ["Томаты,  Моцарелла , базилик, томаты. Острая, пицца", " моцарелла\t,,", None, "", ". соль"]
    products = [product(i, 100, description=d) for i, d in enumerate(texts)]
    lines = [(1, 0, 2), (1, 1, 3), (1, 1, 3), (2, 0, 100), (1, 0, 101), (1, 0, None), (9, 0, 5)]
    orders = [order(1), order(2, placed="2000-06-01 00:00:00")]
    made = database(spark, products=products, orders=orders, order_details=lines)
    named = {(r.product_id, r.ingredient) for r in product_ingredients(made["pd_products"]).collect()}
    assert named == {(0, "томаты"), (0, "моцарелла"), (0, "базилик"), (1, "моцарелла")}
    target = f"{scratch_dir}/ingredients"
    found = {(r.ingredient, r.month.month): (r.units, r.products) for r in ingredient_usage_by_month(spark, made, target).collect()}
    assert found.pop(("моцарелла", 5)) == (8, 2)
    assert found == {
        (name, month): (units, 1)
        for name in ("томаты", "базилик", "моцарелла")
        for month, units in ((5, 2), (6, 100))
        if (name, month) != ("моцарелла", 5)
    }
    stored = read_published(spark, target)
    assert [stored[t].count() for t in ("pd_ingredients", "pd_product_ingredients")] == [3, 4]


def test_a_revived_order_returns_with_its_lines(spark, scratch_dir):
    def change(n, action, row):
        return (n, ts(f"2024-12-01 10:00:{n:02}"), action, *row)

    feed = [
        change(1, "U", order(1, state="NEW")),  # was cancelled
        change(2, "U", order(2, state="CANCEL")),
        change(3, "D", (3, *[None] * 7)),
        change(4, "I", order(5)),
        change(5, "U", order(4)),  # alters nothing
        change(6, "X", order(4, cust=8)),  # unknown action
    ]
    made = database(
        spark,
        categories=CATEGORIES,
        orders=[order(1, state="CANCEL"), order(2), order(3), order(4)],
        order_details=[(1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 1, 1), (4, 1, 1)],
        order_changes=feed,
    )
    target = f"{scratch_dir}/synced"
    for _ in range(2):  # applying the feed again changes nothing
        found = {r.table_name: tuple(r)[1:] for r in sync_v2_with_changes(spark, made, target).collect()}
        assert len(found) == 11 and found["pd_categories"] == (4, 4, 0, 0)
        assert found["pd_orders"] == (3, 3, 2, 2)
        assert found["pd_order_details"] == (3, 3, 2, 2)
        new = read_published(spark, target)
        assert {r.order_id for r in new["pd_orders"].collect()} == {1, 4, 5}
        assert new["_rule_report"].count() == 31
