"""Planning reports: expected demand, suggestions, customer scores and the busiest moments."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from dostavka.operators import assign_keys
from dostavka.plans.analytics import order_values
from dostavka.plans.prices import dated_lines
from dostavka.sources import open_v1

Source = str | Mapping[str, DataFrame]

AS_OF = dt.date(2024, 11, 15)

#: Days forecast at once, and how many periods of that length are looked back on.
PERIOD_DAYS = 14
PERIODS = 20
#: Forecasts tried: the mean of this many periods, times this factor.
LOOK_BACK = (2, 4, 8, 16)
FACTORS = (0.7, 0.8, 0.9, 1.0)
#: Periods that the forecasts are tried on.
TRIALS = 4

SUGGESTIONS = 5
#: So many products, the first places of a popularity list, fit into every task.
HEAD = 1000

SCORES = 5


def before(as_of: dt.date) -> Column:
    """Whether an order was placed before the day ``as_of``."""
    return F.col("order_date") < F.lit(f"{as_of} 00:00:00").cast("timestamp_ntz")


def product_demand_forecast(spark: SparkSession, source: Source, as_of: dt.date = AS_OF) -> DataFrame:
    """Units of each product expected in the two weeks from ``as_of`` on.

    The forecast is a mean of past periods of two weeks, times a factor. How many periods and
    which factor is learned: those that would have missed the last periods by the least.
    Quantities outside 1 to 100 are typing errors and don't count.
    """
    t = open_v1(spark, source)
    age = F.floor((F.date_diff(F.lit(as_of), "order_date") - 1) / PERIOD_DAYS)
    sold = (
        dated_lines(t)
        .where(before(as_of) & F.col("quantity").between(1, 100))
        .groupBy("product_id", age.alias("age"))
        .agg(F.sum("quantity").alias("units"))
        .where(F.col("age") < PERIODS)
        .groupBy("product_id")
        .agg(*[F.coalesce(F.sum(F.when(F.col("age") == i, F.col("units"))), F.lit(0)).alias(f"u{i}") for i in range(PERIODS)])
    )

    def forecast(at: int, periods: int, factor: float) -> Column:
        """What would have been expected for the period that ended ``at`` periods ago."""
        return sum(F.col(f"u{i}") for i in range(at, at + periods)) * F.lit(factor / periods)

    tried = [(periods, factor) for periods in LOOK_BACK for factor in FACTORS]
    missed = sold.agg(
        *[
            F.sum(sum(F.abs(forecast(i + 1, *choice) - F.col(f"u{i}")) for i in range(TRIALS)))
            for choice in tried
        ]
    ).first()
    best = min(range(len(tried)), key=lambda i: missed[i] or 0.0)
    expected = sold.select("product_id", forecast(0, *tried[best]).alias("expected_units"))
    return t["pd_products"].select("product_id").join(expected, "product_id", "left").fillna(0.0, "expected_units")


def at_places(places: DataFrame, ranked: DataFrame, keys: list[str], most: int) -> DataFrame:
    """``places`` with the products of ``ranked`` there. The first ``most`` places (the last key),
    which all customers ask for, are broadcast."""
    head, tail = F.col(keys[-1]) <= most, F.col(keys[-1]) > most
    return (
        places.where(head)
        .join(F.broadcast(ranked.where(head)), keys)
        .unionByName(places.where(tail).join(ranked.where(tail), keys))
    )


def product_recommendations(spark: SparkSession, source: Source, as_of: dt.date = AS_OF) -> DataFrame:
    """Five products for each customer to try next, best first.

    Candidates are the products that most customers ordered and this one didn't. Those of
    categories that the customer orders often move up. Within a category the order stays that of
    popularity, so a customer with ``n`` products of it finds the best in its first ``n + 5``
    places, and those of all other categories in the first places of the whole list. No customer
    meets the whole catalogue.
    """
    t = open_v1(spark, source)
    products = t["pd_products"].select("product_id", F.coalesce("category_id", F.lit(-1)).alias("category_id"))
    orders = t["pd_orders"].where(before(as_of)).select("order_id", "cust_id")
    owned = (
        t["pd_order_details"]
        .select("order_id", "product_id")
        .join(orders, "order_id")
        .select("cust_id", "product_id")
        .distinct()
        .join(t["pd_customers"], "cust_id", "left_semi")
        .join(products, "product_id")
        .checkpoint()
    )
    buyers = owned.groupBy("product_id").agg(F.count("*").alias("buyers"))
    ranked = assign_keys(
        products.join(buyers, "product_id", "left").fillna(0, "buyers"),
        "place",
        [F.col("buyers").desc(), "product_id"],
    )
    tastes = owned.groupBy("cust_id", "category_id").agg(F.count("*").alias("liked"))
    shelved = assign_keys(ranked, "shelf", ["category_id", "place"])
    shelves = shelved.groupBy("category_id").agg(F.min("shelf").alias("first"))
    shelved = shelved.join(shelves, "category_id").withColumn("shelf", F.col("shelf") - F.col("first") + 1).drop("first")
    sizes = owned.groupBy("cust_id").agg(F.count("*").alias("owned"))

    def first_places(n: str, name: str) -> Column:
        return F.explode(F.sequence(F.lit(1).cast("long"), F.col(n) + SUGGESTIONS)).alias(name)

    liked = at_places(
        tastes.join(sizes, "cust_id").select("cust_id", "category_id", "owned", "liked", first_places("liked", "shelf")),
        shelved,
        ["category_id", "shelf"],
        HEAD // max(1, shelves.count()),
    ).drop("shelf")
    others = at_places(sizes.select("cust_id", "owned", first_places("owned", "place")), ranked, ["place"], HEAD)
    candidates = (
        others.join(tastes, ["cust_id", "category_id"], "left_anti")
        .withColumn("liked", F.lit(0).cast("long"))
        .unionByName(liked)
        .join(owned.select("cust_id", "product_id"), ["cust_id", "product_id"], "left_anti")
    )
    appeal = F.col("buyers") * (1 + F.col("liked") / F.col("owned"))
    best_first = Window.partitionBy("cust_id").orderBy(F.desc("appeal"), "place")
    return (
        candidates.withColumn("appeal", appeal)
        .withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= SUGGESTIONS)
        .select("cust_id", "rank", "product_id")
    )


def score_of(df: DataFrame, key: str, measure: str, n: int) -> Column:
    """Score of ``measure`` from 1 to SCORES by the share of the ``n`` rows that are lower.

    A row scores above ``j`` if its measure exceeds the one in place ``j * n / SCORES`` of all
    rows in order. Places are numbered without gathering the rows; only those few measures are
    fetched.
    """
    cuts = [-(-n * j // SCORES) for j in range(1, SCORES)]
    placed = assign_keys(df.select(key, measure), "place", [measure, key])
    limits = {r.place: r[measure] for r in placed.where(F.col("place").isin(cuts)).collect()}
    kind = df.schema[measure].dataType
    above = [(F.col(measure) > F.lit(str(limits[c])).cast(kind)).cast("int") for c in cuts if c in limits]
    return sum(above, F.lit(1)).alias(measure)


def customer_segments(spark: SparkSession, source: Source, as_of: dt.date = AS_OF) -> DataFrame:
    """Scores from 1 to 5 of how recently, how often and for how much each customer ordered
    before ``as_of``; equal customers score the same."""
    t = open_v1(spark, source)
    orders = t["pd_orders"].where(before(as_of)).select("order_id", "cust_id", "order_date")
    customers = (
        orders.join(order_values(t), "order_id", "left")
        .groupBy("cust_id")
        .agg(
            F.max("order_date").alias("recency_score"),
            F.count("*").alias("frequency_score"),
            F.coalesce(F.sum("order_value"), F.lit(0)).alias("value_score"),
        )
        .join(t["pd_customers"], "cust_id", "left_semi")
        .checkpoint()
    )
    n = customers.count()
    scores = ("recency_score", "frequency_score", "value_score")
    return customers.select("cust_id", *[score_of(customers, "cust_id", s, n) for s in scores])


def peak_open_orders_by_day(spark: SparkSession, source: Source) -> DataFrame:
    """Per day, the most orders that were in progress at one moment, and the first such moment.

    Orders in progress are a running sum of starts and ends. It is taken over the days, over the
    minutes of each day, and over the moments of each minute, so a task never holds more than a
    minute's moments or a day's minutes.
    """
    orders = open_v1(spark, source)["pd_orders"].where("exec_date > order_date")
    days = orders.agg(F.to_date(F.min("order_date")).alias("a"), F.to_date(F.max("exec_date")).alias("b"))
    midnights = days.select(F.explode(F.sequence("a", "b")).alias("day")).select(
        F.col("day").cast("timestamp_ntz").alias("at"), F.lit(0).alias("step")
    )
    moments = (
        orders.select(F.inline(F.array(
            F.struct(F.col("order_date").alias("at"), F.lit(1).alias("step")),
            F.struct(F.col("exec_date").alias("at"), F.lit(-1).alias("step")),
        )))
        .union(midnights)
        .groupBy("at")
        .agg(F.sum("step").alias("step"))
        .withColumns({"day": F.to_date("at"), "minute": F.hour("at") * 60 + F.minute("at")})
    )

    def earlier(order: str, *within: str) -> Column:
        """Sum of the steps before a row."""
        rows = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("step").over(rows), F.lit(0))

    minutes = moments.groupBy("day", "minute").agg(F.sum("step").alias("step"))
    by_day = minutes.groupBy("day").agg(F.sum("step").alias("step")).select("day", earlier("day").alias("at_start"))
    starts = minutes.withColumn("in_day", earlier("minute", "day")).join(by_day, "day")
    up_to_now = Window.partitionBy("day", "minute").orderBy("at")
    running = moments.withColumn("in_minute", F.sum("step").over(up_to_now)).join(
        starts.select("day", "minute", (F.col("at_start") + F.col("in_day")).alias("before")), ["day", "minute"]
    )
    return (
        running.groupBy("day")
        .agg(F.min(F.struct((-F.col("before") - F.col("in_minute")).alias("fewer"), "at")).alias("peak"))
        .where("peak.fewer < 0")
        .select("day", (-F.col("peak.fewer")).alias("peak_orders"), F.col("peak.at").alias("peak_at"))
    )
