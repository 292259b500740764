"""Hand-made inputs with literal expected values for the reports' tricky cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from dostavka.plans import analytics, audits, migration, quality, reports, selections
from tests.builders import CATEGORIES, database, order, product


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_address_with_null_apartment_is_null(spark):
    db = database(spark, locations=[(1, "ул. Кирова", "5", None, "Ленинский"),
                                    (2, "Красноармейская", "7/1", "12", None),
                                    (3, "Ленина", "1", "2", None)])
    got = sorted(rows(selections.addresses_on_streets(spark, db)), key=repr)
    assert got == sorted([(None,), ("Красноармейская, дом 7/1 кв 12",)], key=repr)


def test_courier_letter_counts_and_head_mark(spark):
    db = database(spark, employees=[
        (1, "Анна", "Карамазова", "Юрьевна", "Курьер", None, None, None),
        (2, "Варвара", "Карамазова", "Ильинич", "Курьер", 1, None, None),
        (3, "Анна", "Белова", "Юрьевна", "Курьер ", 1, None, None),
        (4, "Анна", "Белова", None, "Курьер", 1, None, None),
    ])
    got = sorted(rows(selections.couriers_by_name_pattern(spark, db)), key=repr)
    assert got == sorted([("Анна Карамазова Юрьевна (начальник)",), (None,)], key=repr)


def test_price_band_as_written_and_corrected(spark):
    db = database(spark, products=[product(1, 550, category=3, vegan="1")])
    assert len(rows(selections.products_in_price_band(spark, db))) == 1
    assert rows(selections.products_in_price_band_corrected(spark, db)) == []


def test_price_headroom_examples(spark):
    db = database(spark, products=[product(1, "460.00"), product(2, "45.00"),
                                   product(3, "1000.00"), product(4, "0"), product(5, None)])
    got = {r.product_name: (r.rise_pct, r.rise_exact, r.rise_whole)
           for r in selections.price_headroom(spark, db).collect()}
    assert got["Товар 1"] == (D("8.693"), D("39.99"), 39)
    assert got["Товар 2"] == (D("1.109"), D("4.99"), 4)
    assert got["Товар 3"] == (D("999.990"), D("999.99"), 999)
    assert got["Товар 4"] == (None, None, None)
    assert got["Товар 5"] == (None, None, None)
    fixed = {r.product_name: r.rise_pct
             for r in selections.price_headroom_corrected(spark, db).collect()}
    assert fixed["Товар 2"] == D("11.089")
    assert fixed["Товар 3"] == D("99.999")
    assert fixed["Товар 1"] == D("8.693")


def test_prices_without_markup_limits(spark):
    db = database(spark, products=[product(1, "510.00", hot="1", vegan="1"),
                                   product(2, "510.00", hot="1")])
    got = rows(selections.prices_without_markup(spark, db).select("product_name", "cost_price"))
    assert got == [("Товар 1", D("499.80"))]


def test_pizza_category_lookup_none_and_several(spark):
    base = dict(customers=[(1, "Анна", "Иванова", "Петровна")],
                orders=[order(1, placed="2001-09-03 10:00:00")],
                locations=[(1, "Ленина", "1", "1", "Октябрьский")],
                order_details=[(1, 1, 1)], products=[product(1, 500)])
    none = database(spark, categories=[(1, "Салаты")], **base)
    assert rows(selections.customers_by_area_and_month(spark, none)) == []
    one = database(spark, categories=[(1, "Пицца")], **base)
    assert rows(selections.customers_by_area_and_month(spark, one)) == [("Анна Иванова Петровна",)]
    two = database(spark, categories=[(1, "Пицца"), (2, "Пиццы мини")], **base)
    with pytest.raises((Py4JJavaError, PySparkException)):
        selections.customers_by_area_and_month(spark, two).collect()


def test_manager_names(spark):
    db = database(spark, employees=[(1, "Олег", "Орлов", "Ильич", "Менеджер", None, None, None),
                                    (2, "Иван", "Петров", "Ильич", "Курьер", 99, None, None),
                                    (3, "Юлия", "Белова", "Ильинична", "Курьер", 1, None, None)])
    got = sorted(rows(selections.employees_with_manager(spark, db)), key=repr)
    assert got == sorted([("Олег", "шеф"), ("Иван", None), ("Юлия", "Олег")], key=repr)


def test_dessert_reprice_round_and_floor(spark):
    db = database(spark, categories=CATEGORIES,
                  products=[product(1, "110.00", category=2), product(2, "110.00", category=1),
                            product(3, None, category=2)])
    as_written = {r.product_id: r.price for r in migration.reprice_category(spark, db).collect()}
    assert as_written == {1: D("116.00"), 2: D("110.00"), 3: None}
    floored = {r.product_id: r.price
               for r in migration.reprice_category_corrected(spark, db).collect()}
    assert floored == {1: D("115.00"), 2: D("110.00"), 3: None}
    returned = sorted(rows(migration.reprice_category_returning(spark, db)), key=repr)
    assert returned == sorted([(D("116.00"),), (None,)], key=repr)


def test_close_then_purge(spark):
    db = database(spark, orders=[
        order(1, done="2000-05-10 12:30:00", state="CANCEL"),
        order(2, done=None, state="CANCEL"),
        order(3, done=None, state=None),
        order(4, done="2000-05-10 12:30:00", state="end"),
    ], order_details=[(1, 1, 1), (2, 1, 1), (2, 2, 1), (3, 1, 1), (77, 1, 1)])
    closed = {r.order_id: r.order_state for r in migration.close_executed_orders(spark, db).collect()}
    assert closed == {1: "END", 2: "CANCEL", 3: None, 4: "END"}
    assert sorted(rows(migration.close_executed_orders_returning(spark, db))) == [("END",), ("END",)]
    left = sorted(rows(migration.purge_cancelled_orders(spark, db)))
    assert left == [(1, 1, 1), (3, 1, 1), (77, 1, 1)]


def test_posts_and_areas_normalization(spark):
    db = database(spark,
                  employees=[(1, "А", "Б", "В", "A", None, None, "1"),
                             (2, "А", "Б", "В", "A", None, None, "2"),
                             (3, "А", "Б", "В", None, None, None, None)],
                  locations=[(1, "s", "1", None, "A"), (2, "s", "1", None, "A"),
                             (3, "s", "1", None, None)])
    links = sorted(rows(migration.normalize_posts(spark, db)))
    assert links == [(1, 1, 1, "A"), (2, 1, 2, "A")]
    v2 = migration.V2Tables(db)
    assert sorted(rows(v2["pd_posts"]), key=repr) == sorted([(1, "A"), (2, None)], key=repr)
    areas = {r.location_id: r.area_id for r in migration.normalize_areas(spark, db).collect()}
    assert areas == {1: "1", 2: "1", 3: None}
    assert rows(v2["pd_areas"]) == [(1, "A")]
    numeric = {r.location_id: r.area_id
               for r in migration.normalize_areas_corrected(spark, db).collect()}
    assert numeric == {1: 1, 2: 1, 3: None}
    phones = sorted(rows(migration.normalize_phones(spark, db)), key=repr)
    assert phones == sorted([(1, "1", None, 1), (2, "2", None, 2), (3, None, None, 3)], key=repr)


def test_quantity_range_rule(spark):
    db = database(spark, orders=[order(1)],
                  order_details=[(1, 1, 0), (1, 1, 1), (1, 1, 100), (1, 1, 101), (1, 1, None)])
    report = {r.rule_name: r.violations for r in audits.audit_value_rules(spark, db).collect()}
    assert report["quantity_range"] == 2


def test_age_as_written_and_completed(spark):
    db = database(spark, employees=[(1, "А", "Б", "В", "Курьер", None, dt.date(1980, 12, 31), None)])
    assert rows(reports.age_by_post(spark, db, as_of="2000-06-15")) == [("Курьер", 20, 20, 20)]
    assert rows(reports.age_by_post_corrected(spark, db, as_of="2000-06-15")) == [("Курьер", 19, 19, 19)]


def test_delivery_status_on_deadline_and_without_deadline(spark):
    db = database(spark, customers=[(1, "А", "Б", "В")], products=[product(1, 100)],
                  orders=[order(1, done="2000-05-10 13:00:00"), order(2, due=None, done="2000-05-10 13:00:00"),
                          order(3, done="2000-05-10 13:00:01"), order(4, done=None, state="NEW", emp=5)],
                  employees=[(1, "И", "П", "С", "Курьер", None, None, None)],
                  order_details=[(1, 1, 1), (2, 1, 1), (3, 1, 1), (4, 1, 1)])
    got = {r.order_id: (r.employee, r.delivery_status) for r in reports.delivery_report(spark, db).collect()}
    assert got == {1: ("И П С", "вовремя"), 2: ("И П С", "вовремя"),
                   3: ("И П С", "с опозданием"), 4: ("не назначен", "не доставлен")}
    assigned = {r.order_id for r in reports.delivery_report_assigned(spark, db).collect()}
    assert assigned == {1, 2, 3}


def _summary_db(spark, with_late: bool):
    orders = [order(1, done="2000-05-10 12:30:00"), order(3, state="NEW")]
    lines = [(1, 1, 1), (1, 2, 1), (3, 1, 1)]
    if with_late:
        orders.append(order(2, done="2000-05-10 14:00:00"))
        lines.append((2, 1, 1))
    return database(spark, orders=orders, order_details=lines,
                    products=[product(1, 100), product(2, 200)])


def test_monthly_summary_example(spark):
    got = rows(reports.monthly_summary(spark, _summary_db(spark, True)))
    assert got == [("2000", "May      ", 4, "75%", "0%", D("385.00"))]
    fixed = rows(reports.monthly_summary_corrected(spark, _summary_db(spark, True)))
    assert fixed == [("2000", "May      ", 3, "66%", "0%", D("385.00"))]
    assert rows(reports.monthly_summary(spark, _summary_db(spark, False)))[0][5] is None
    assert rows(reports.monthly_summary_corrected(spark, _summary_db(spark, False)))[0][5] == D("300.00")


def test_big_ticket_keeps_only_big_lines(spark):
    db = database(spark, customers=[(1, "А", "Б", "В")], orders=[order(1)],
                  products=[product(1, "3000.00"), product(2, "2999.00")],
                  order_details=[(1, 1, 1), (1, 2, 1)])
    assert rows(reports.big_ticket_orders(spark, db)) == [("А Б В", "1", D("3000.00"))]


@pytest.mark.parametrize("drink_id, as_written", [(9, D("200.00")), (10, D("0.00"))])
def test_drinks_cost_text_maximum(spark, drink_id, as_written):
    db = database(spark, categories=CATEGORIES, orders=[order(1)],
                  products=[product(1, 500, hot="1"), product(2, 500, hot="1"),
                            product(drink_id, 100, category=3)],
                  order_details=[(1, 1, 1), (1, 2, 1), (1, drink_id, 1)])
    assert rows(reports.drinks_cost_with_hot_pizza(spark, db)) == [(as_written,)]
    assert rows(reports.drinks_cost_with_hot_pizza_corrected(spark, db)) == [(1, D("100.00"))]


def test_best_courier_ties_kept(spark):
    db = database(spark, employees=[(1, "А", "Б", "В", "Курьер", None, None, None),
                                    (2, "Г", "Д", "Е", "Повар", None, None, None),
                                    (3, "Ж", "З", "И", "Курьер", None, None, None)],
                  orders=[order(1, emp=1, done="2000-05-10 12:10:00"),
                          order(2, emp=2, done="2000-05-10 12:10:00"),
                          order(3, emp=3, done="2000-05-10 14:10:00")])
    assert sorted(rows(reports.best_courier(spark, db))) == [("А Б В",), ("Г Д Е",)]


def test_best_courier_all_zero(spark):
    db = database(spark, employees=[(1, "А", "Б", "В", "Курьер", None, None, None)],
                  orders=[order(1, emp=1, done=None, state="NEW")])
    assert rows(reports.best_courier(spark, db)) == [("А Б В",)]


def test_monthly_max_order_merges_years(spark):
    db = database(spark, products=[product(1, 900), product(2, 100)],
                  orders=[order(1, placed="1999-05-01 10:00:00", due="1999-05-01 11:00:00"),
                          order(2, placed="2000-05-01 10:00:00", due="2000-05-01 11:00:00")],
                  order_details=[(1, 1, 1), (2, 2, 1)])
    assert rows(reports.monthly_max_order(spark, db)) == [("2000", "May      ", D("900.00"))]
    fixed = sorted(rows(reports.monthly_max_order_corrected(spark, db)))
    assert fixed == [("1999", "May      ", D("900.00")), ("2000", "May      ", D("100.00"))]


def test_area_variants_fold_lookalikes_and_suffixes(spark):
    from dostavka.plans import quality

    # 'Cоветский' starts with a Latin C, made up for the test
    db = database(spark, locations=[(1, "s", "1", None, "Советский"), (2, "s", "1", None, "Cоветский"),
                                    (3, "s", "1", None, "Ленинский р-н"), (4, "s", "1", None, None),
                                    (5, "s", "1", None, " Советский ")])
    got = sorted(rows(quality.area_name_variants(spark, db)))
    assert got == sorted([("советский", "Советский", 1, 3), ("советский", "Cоветский", 1, 3),
                          ("советский", " Советский ", 1, 3), ("ленинский", "Ленинский р-н", 1, 1)])


def test_order_state_anomalies_per_rule(spark):
    from dostavka.plans import quality

    db = database(spark, orders=[
        order(1, done="2000-05-10 12:30:00", state="CANCEL"),
        order(2, done="2000-05-10 12:30:00", state="end"),
        order(3, state=None, due=None),
        order(4, due="2000-05-10 11:00:00", done="2000-05-10 11:30:00", state="END"),
    ])
    got = {r.rule_name: r.orders for r in quality.order_state_anomalies(spark, db).collect()}
    assert got == {"executed_not_closed": 2, "executed_but_cancelled": 1, "state_spelling": 1,
                   "state_unknown": 1, "executed_before_placed": 1, "deadline_before_placed": 1,
                   "no_deadline": 1}


def test_customer_duplicates_fold_spelling(spark):
    # made-up customers: the same people written in Latin and Cyrillic, with spaces and case
    db = database(spark, customers=[
        (1, "Дарья", "Быкова", "Олеговна"),
        (2, "Daria ", " БЫКОВА", "олеговна"),
        (3, "Darya", "Быкова", "Олеговна"),
        (4, "Мария", "Зайцева", None),
        (5, "Maria", "Зайцева", ""),
        (6, "Мария", "Зайцева", "Ильинична"),
        (7, None, "Зайцева", None),
        (8, "", "Зайцева", None),
        (9, "Юлия", "Щукина", None),
        (10, "Yulia", "Shchukina", None),
    ])
    got = {r.cust_id: (r.duplicate_of, r.group_size)
           for r in quality.customer_duplicates(spark, db).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 2), 5: (4, 2), 9: (9, 2), 10: (9, 2)}


def test_courier_hourly_load_late_share(spark):
    db = database(
        spark,
        employees=[(1, "Анна", "Белова", None, "Курьер", None, None, None)],
        orders=[
            order(1, placed="2000-05-10 12:05:00", due="2000-05-10 13:00:00",
                  done="2000-05-10 13:30:00"),
            order(2, placed="2000-05-11 12:55:00", due="2000-05-11 13:00:00",
                  done="2000-05-11 12:59:00"),
            order(3, placed="2000-05-11 12:10:00", due="2000-05-11 13:00:00", state="NEW"),
            order(4, placed="2000-05-11 18:00:00", due="2000-05-11 19:00:00", state="NEW"),
            order(5, placed="2000-05-11 18:00:00", emp=2),
            order(6, placed="2000-05-11 18:00:00", emp=None),
        ],
    )
    got = sorted(rows(analytics.courier_hourly_load(spark, db)))
    assert got == [(1, 12, 3, 2, 1, 0.5), (1, 18, 1, 0, 0, None)]


def test_customer_retention_windows_and_ties(spark):
    db = database(spark, orders=[
        order(1, placed="2000-01-05 10:00:00", cust=1),
        order(2, placed="2000-02-04 10:00:00", cust=1),   # exactly 30 days later
        order(3, placed="2000-01-20 09:00:00", cust=2),
        order(4, placed="2000-01-20 09:00:00", cust=2),   # a second order at the same moment
        order(5, placed="2000-01-31 23:00:00", cust=3),
        order(6, placed="2000-04-15 00:00:00", cust=3),   # 74 days later
        order(7, placed="2000-02-01 00:00:00", cust=4),
        order(8, placed="2000-02-01 00:00:00", cust=None),
        order(9, placed="2000-05-02 00:00:00", cust=5),   # no window has passed since
    ])
    got = sorted(rows(analytics.customer_retention_by_cohort(spark, db)))
    assert got == [
        (dt.date(2000, 1, 1), 3, 2, 2, 3, 2 / 3, 2 / 3, 1.0),
        (dt.date(2000, 2, 1), 1, 0, 0, 0, 0.0, 0.0, 0.0),
        (dt.date(2000, 5, 1), 1, *[None] * 6),
    ]
