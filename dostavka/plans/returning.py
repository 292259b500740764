"""Whether, when and for what customers come back, and customers entered twice."""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from dostavka.functions import month_start
from dostavka.functions.expressions import microseconds
from dostavka.operators.sequences import in_sequence
from dostavka.sources import open_v1, publish_tables, read_published
from dostavka.sources.publish import default_target

Source = str | Mapping[str, DataFrame]

DAY = 24 * 3600 * 1_000_000
#: A sketch keeps 2 to this power customers at most: 128 KiB, and an error below 1%.
SKETCH_SIZE = 14
#: Share of customers that must follow a sequence of products.
FOLLOWERS = 0.03


def time_to_next_order(spark: SparkSession, source: Source) -> DataFrame:
    """After how many days customers order again, and the share still waiting then.

    Customers who haven't returned count as waiting for as long as the orders tell. Waits are
    counted per length before the shares are multiplied up, so only one row per day is put in
    order.
    """
    orders = open_v1(spark, source)["pd_orders"].where("cust_id is not null").select(
        "cust_id", "order_id", microseconds("order_date").alias("at")
    )
    again = in_sequence(orders, ["cust_id"], ["at", "order_id"], ["at"]).where("previous is not null")
    ended = again.select(((F.col("at") - F.col("previous.at")) / DAY).alias("days"), F.lit(1).alias("ended"))
    newest = orders.agg(F.max("at")).scalar()
    still = orders.groupBy("cust_id").agg(F.max("at").alias("at")).select(
        ((newest - F.col("at")) / DAY).alias("days"), F.lit(0).alias("ended")
    )
    lengths = ended.union(still).groupBy(F.floor("days").cast("int").alias("days")).agg(
        F.count("*").alias("waits"), F.sum("ended").alias("returned")
    )
    longer = Window.orderBy(F.desc("days"))
    shorter = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        lengths.withColumn("waiting", F.sum("waits").over(longer))
        .where("returned > 0")
        .withColumn("share_still_waiting", F.product(1 - F.col("returned") / F.col("waiting")).over(shorter))
        .select("days", "waiting", "returned", "share_still_waiting")
    )


def customer_days(orders: DataFrame) -> DataFrame:
    """day and a sketch of the customers who ordered on it, of a fixed size at most."""
    return orders.where("cust_id is not null").groupBy(F.to_date("order_date").alias("day")).agg(
        F.theta_sketch_agg("cust_id", SKETCH_SIZE).alias("customers")
    )


def lost_customers(days: DataFrame, period: Column) -> DataFrame:
    """For every two different periods, about how many customers were active in one and not in
    the other. ``period`` gives the period of a ``day``; days without one are left out.

    Only sketches are read, and their number depends on the calendar alone."""
    periods = days.groupBy(period.alias("period")).agg(F.theta_union_agg("customers", SKETCH_SIZE).alias("customers"))
    periods = periods.where("period is not null")
    names = periods.agg(F.collect_set("period")).scalar()
    active = periods.select(F.col("period").alias("active"), F.col("customers").alias("them"), F.explode(names).alias("period"))
    return active.join(periods, "period").where("active <> period").select(
        "active",
        F.col("period").alias("absent"),
        F.theta_sketch_estimate("them").alias("active_customers"),
        F.theta_sketch_estimate(F.theta_difference("them", "customers")).alias("lost_customers"),
    )


def customers_lost_between_months(spark: SparkSession, source: Source, target: str | None = None) -> DataFrame:
    """How many customers of each month didn't order in each other month, to within a few percent.

    One summary a day is published in ``target``; the answer comes from them, as would that for
    any other two sets of days."""
    target = target or default_target(spark, "dostavka-customer-days", source)
    publish_tables(spark, {"customer_days": customer_days(open_v1(spark, source)["pd_orders"])}, target)
    lost = lost_customers(read_published(spark, target)["customer_days"], month_start("day"))
    return lost.withColumnsRenamed({"active": "active_month", "absent": "absent_month"})


def full_name() -> Column:
    """Name, last name and patronymic in lower case, white space made single spaces."""
    space = "[\\s\\p{Z}\\x{85}]+"
    parts = F.concat_ws(" ", "name", "last_name", "patronymic")
    return F.lower(F.btrim(F.regexp_replace(parts, space, " ")))


def one_typing_error(a: Column, b: Column) -> Column:
    """Whether one added, missing or other character, or two swapped neighbours, tell ``a``
    from ``b``."""
    swapped = F.exists(
        F.sequence(F.lit(1), F.length(a) - 1),
        lambda i: F.concat(
            F.substr(a, F.lit(1), i - 1), F.substr(a, i + 1, F.lit(1)), F.substr(a, i, F.lit(1)), F.substr(a, i + 2)
        )
        == b,
    )
    steps = F.levenshtein(a, b, 2)
    return (steps == 1) | ((steps == 2) & (F.length(a) == F.length(b)) & (F.length(a) > 1) & swapped)


def mistyped_customer_names(spark: SparkSession, source: Source) -> DataFrame:
    """Pairs of customer names that a single typing error tells apart, and who has them.

    Names with such an error are equal once each lacks one character at most. An index of all
    names without one character, kept as 64-bit hashes, brings them together; each pair is then
    compared letter by letter, so the result is exact.
    """
    customers = open_v1(spark, source)["pd_customers"]
    given = F.regexp_replace(F.col("name"), "[\\s\\p{Z}\\x{85}]+", "") != ""
    family = F.regexp_replace(F.col("last_name"), "[\\s\\p{Z}\\x{85}]+", "") != ""
    names = customers.where(given & family).groupBy(full_name().alias("name")).agg(F.count("*").alias("customers")).checkpoint()
    name = F.col("name")
    without = F.transform(
        F.sequence(F.lit(1), F.length(name)),
        lambda i: F.xxhash64(F.concat(F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1))),
    )
    index = names.select("name", F.explode(F.array_distinct(F.concat(F.array(F.xxhash64(name)), without))).alias("hash"))
    a, b = index.withColumnRenamed("name", "name_a"), index.withColumnRenamed("name", "name_b")
    near = a.join(b, "hash").where(F.col("name_a") < F.col("name_b")).select("name_a", "name_b")
    found = near.where(one_typing_error(F.col("name_a"), F.col("name_b"))).distinct()
    for side in ("a", "b"):
        found = found.join(names.toDF(f"name_{side}", f"customers_{side}"), f"name_{side}")
    return found.select("name_a", "name_b", "customers_a", "customers_b")


def product_sequences(baskets: DataFrame, least: int) -> DataFrame:
    """products and customers: the sequences of two or more products that ``least`` customers or
    more buy in that order, from ``baskets`` (cust_id, place of the order, product_id).

    Sequences grow by one product at a time. For each customer and sequence only the earliest
    place where it can end is kept; what the customer buys after it are the ways to go on. Only
    sequences that enough customers follow grow further, so no candidates are formed in vain.
    """
    def frequent(grown: DataFrame) -> DataFrame:
        """Numbered sequences, each as the number of a shorter one and a product."""
        followed = grown.groupBy("sequence", "product_id").agg(F.count("*").alias("customers"))
        return followed.where(F.col("customers") >= least).checkpoint().withColumn("longer", F.monotonically_increasing_id())

    def ends_of(grown: DataFrame, kept: DataFrame) -> DataFrame:
        return grown.join(kept, ["sequence", "product_id"]).select("cust_id", F.col("longer").alias("sequence"), "place")

    grown = baskets.groupBy("cust_id", F.lit(0).cast("long").alias("sequence"), "product_id").agg(F.min("place").alias("place"))
    kept = frequent(grown)
    names = kept.select(F.col("longer").alias("sequence"), F.array("product_id").alias("products"))
    items = baskets.join(kept, "product_id", "left_semi").select("cust_id", "product_id", F.col("place").alias("later"))
    items, ends, found = items.distinct().checkpoint(), ends_of(grown, kept), None
    while True:
        later = ends.join(items, "cust_id").where("later > place")
        grown = later.groupBy("cust_id", "sequence", "product_id").agg(F.min("later").alias("place")).checkpoint()
        kept = frequent(grown)
        longer = kept.join(names, "sequence").select(
            "longer", F.concat("products", F.array("product_id")).alias("products"), "customers"
        ).checkpoint()
        found = longer.drop("longer") if found is None else found.union(longer.drop("longer"))
        if longer.isEmpty():
            return found
        names, ends = longer.select(F.col("longer").alias("sequence"), "products"), ends_of(grown, kept)


def repeated_product_sequences(spark: SparkSession, source: Source, share: float = FOLLOWERS) -> DataFrame:
    """Products that at least a ``share`` of the customers order one after another, in different
    orders, and how many do."""
    t = open_v1(spark, source)
    orders = t["pd_orders"].where("cust_id is not null").select("order_id", "cust_id", "order_date")
    placed = in_sequence(orders, ["cust_id"], ["order_date", "order_id"]).select("order_id", "cust_id", "place")
    lines = t["pd_order_details"].where("product_id is not null").select("order_id", "product_id").distinct()
    baskets = placed.join(lines, "order_id").drop("order_id").checkpoint()
    customers = baskets.select("cust_id").distinct().count()
    least = math.ceil(customers * Fraction(str(share)))
    return product_sequences(baskets, max(1, least))
