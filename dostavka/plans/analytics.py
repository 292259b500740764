"""Courier, customer, district, basket and staff-hierarchy analytics over the raw tables.

Order values are always summed per order first (one shuffle on the order id), so later
groupings by courier, customer, district or month move one row per order rather than one
per line. Hot keys (a busy courier, a frequent customer, a big district) are handled by
Spark's partial aggregation, which combines rows inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from dostavka.functions import full_name, line_value, month_start
from dostavka.operators import assign_keys, chain_top, pair_counts, single_value
from dostavka.sources import open_v1

Source = str | Mapping[str, DataFrame]

TEAM_HEAD_SURNAME_PREFIX = "баранов"
# Relative standard deviation asked of the distinct-count sketch (HyperLogLog++).
DISTINCT_SKETCH_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/accuracy of the row count.
QUANTILE_ACCURACY = 10000
MICROSECONDS_PER_MINUTE = 60_000_000.0
# Days after a customer's first order within which a further order counts as a return.
RETURN_WINDOWS = (30, 60, 90)


def order_values(t: Mapping[str, DataFrame]) -> DataFrame:
    """``order_id, order_value``: exact sum of ``price * quantity`` over the lines of each
    order whose product exists; NULL when no line adds a value."""
    products = t["pd_products"].select("product_id", "price")
    return (
        t["pd_order_details"]
        .join(products, "product_id")
        .groupBy("order_id")
        .agg(F.sum(line_value()).alias("order_value"))
    )


def courier_delivery_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Per courier with orders: orders handled, delivered, on time, late, undelivered and
    the on-time share of delivered orders."""
    t = open_v1(spark, source)
    exec_date, deadline = F.col("exec_date"), F.col("delivery_date")
    per_courier = (
        t["pd_orders"]
        .filter(F.col("emp_id").isNotNull())
        .groupBy("emp_id")
        .agg(
            F.count("*").alias("orders"),
            F.count(exec_date).alias("delivered"),
            F.count_if(exec_date <= deadline).alias("on_time"),
            F.count_if(exec_date > deadline).alias("late"),
            F.count_if(exec_date.isNull()).alias("undelivered"),
        )
    )
    couriers = t["pd_employees"].select(
        "emp_id", full_name("name", "last_name", "patronymic").alias("courier_name")
    )
    share = F.when(
        F.col("delivered") > 0, F.col("on_time").cast("double") / F.col("delivered")
    )
    return per_courier.join(couriers, "emp_id").select(
        "emp_id",
        "courier_name",
        "orders",
        "delivered",
        "on_time",
        "late",
        "undelivered",
        share.alias("on_time_share"),
    )


def courier_hourly_load(spark: SparkSession, source: Source) -> DataFrame:
    """Per courier and hour of day the orders were placed: orders handled, delivered, late
    and the late share of delivered orders, to plan shifts. Couriers must be employees."""
    t = open_v1(spark, source)
    exec_date, deadline = F.col("exec_date"), F.col("delivery_date")
    per_hour = (
        t["pd_orders"]
        .filter(F.col("emp_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("emp_id", F.hour("order_date").alias("hour_of_day"))
        .agg(
            F.count("*").alias("orders"),
            F.count(exec_date).alias("delivered"),
            F.count_if(exec_date > deadline).alias("late"),
        )
    )
    share = F.when(F.col("delivered") > 0, F.col("late").cast("double") / F.col("delivered"))
    return per_hour.join(t["pd_employees"].select("emp_id"), "emp_id", "left_semi").select(
        "emp_id", "hour_of_day", "orders", "delivered", "late", share.alias("late_share")
    )


def customer_retention_by_cohort(
    spark: SparkSession, source: Source, windows: tuple[int, ...] = RETURN_WINDOWS
) -> DataFrame:
    """Per month of customers' first order (the cohort): the number of new customers and,
    for each window of ``windows`` days, how many and what share ordered again within that
    many days of their first order (a second order at the same moment counts). A window that
    has not passed for the whole cohort by the latest order gives NULL.

    Orders are combined per customer and day first. A customer, however frequent, is then no
    more than one row a day, and the two earliest days tell when the second order came. So
    windows have to be a day or longer.
    """
    orders = (
        open_v1(spark, source)["pd_orders"]
        .filter(F.col("cust_id").isNotNull())
        .select("cust_id", "order_date")
    )
    by_day = orders.groupBy("cust_id", F.to_date("order_date").alias("_day")).agg(
        F.min("order_date").alias("earliest"), F.count("order_date").alias("orders")
    )
    day = F.when(F.col("earliest").isNotNull(), F.struct("earliest", "orders"))
    days_of = by_day.groupBy("cust_id").agg(F.array_sort(F.collect_list(day)).alias("_days"))
    first, second = F.get("_days", F.lit(0)), F.get("_days", F.lit(1))
    per_customer = days_of.select(
        first["earliest"].alias("first_order"),
        F.when(first["orders"] > 1, first["earliest"]).otherwise(second["earliest"]).alias("second_order"),
    )
    ends = {days: F.col("first_order") + F.make_dt_interval(F.lit(days)) for days in windows}
    last = orders.agg(F.max("order_date")).scalar()
    cohorts = per_customer.groupBy(month_start("first_order").alias("cohort_month")).agg(
        F.count("*").alias("customers"),
        *[F.count_if(F.col("second_order") <= end).alias(f"_n{days}") for days, end in ends.items()],
        *[F.max(end).alias(f"_end{days}") for days, end in ends.items()],
    )
    returned = {days: F.when(F.col(f"_end{days}") <= last, F.col(f"_n{days}")) for days in windows}
    return cohorts.select(
        "cohort_month",
        "customers",
        *[n.alias(f"returned_{days}d") for days, n in returned.items()],
        *[(n / F.col("customers")).alias(f"return_share_{days}d") for days, n in returned.items()],
    )


def area_delivery_time_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Per district and month of placing, over delivered orders: their number and the
    approximate median and 90th percentile of minutes from placing to delivery, to set
    promised deadlines per district.

    The percentiles come from a quantile sketch that each task builds for its rows and
    merges across tasks (rank error at most 1/``QUANTILE_ACCURACY`` of the group), so a
    busy district is never sorted or gathered in one task.
    """
    t = open_v1(spark, source)
    minutes = F.timestamp_diff("MICROSECOND", F.col("order_date"), F.col("exec_date")) / 6.0e7
    delivered = (
        t["pd_orders"]
        .filter(F.col("exec_date").isNotNull())
        .select("location_id", month_start("order_date").alias("month"), minutes.alias("m"))
        .join(t["pd_locations"].filter(F.col("area").isNotNull()).select("location_id", "area"),
              "location_id")
    )
    return delivered.groupBy("area", "month").agg(
        F.count("*").alias("delivered"),
        F.percentile_approx("m", 0.5, QUANTILE_ACCURACY).alias("median_minutes"),
        F.percentile_approx("m", 0.9, QUANTILE_ACCURACY).alias("p90_minutes"),
    )


def product_repeat_purchase(spark: SparkSession, source: Source) -> DataFrame:
    """Per existing product: how many customers bought it, how many of them bought it in
    two or more different orders, and that share, to pick products for reminders.

    Lines are reduced to distinct (product, customer, order) before counting, so repeated
    lines and several lines of one order count once; a busy product is combined inside each
    task before any shuffle.
    """
    t = open_v1(spark, source)
    bought = (
        t["pd_order_details"]
        .select("order_id", "product_id")
        .join(t["pd_products"].select("product_id"), "product_id", "left_semi")
        .join(
            t["pd_orders"].filter(F.col("cust_id").isNotNull()).select("order_id", "cust_id"),
            "order_id",
        )
        .distinct()
    )
    per_buyer = bought.groupBy("product_id", "cust_id").agg(F.count("*").alias("_orders"))
    per_product = per_buyer.groupBy("product_id").agg(
        F.count("*").alias("buyers"), F.count_if(F.col("_orders") > 1).alias("repeat_buyers")
    )
    return per_product.select(
        "product_id",
        "buyers",
        "repeat_buyers",
        (F.col("repeat_buyers") / F.col("buyers")).alias("repeat_share"),
    )


def order_lead_time_by_weekday(spark: SparkSession, source: Source) -> DataFrame:
    """Per ISO weekday (1 Monday .. 7 Sunday) and hour of placing: orders, delivered and
    late orders, and the mean promised and actual minutes from placing to the deadline and
    to delivery, to staff the kitchen and couriers by time of week.

    Means are exact sums of microseconds divided once, so they do not depend on how the
    rows are split across tasks.
    """
    orders = open_v1(spark, source)["pd_orders"]
    placed, deadline, done = F.col("order_date"), F.col("delivery_date"), F.col("exec_date")
    timed = orders.select(
        (F.weekday(placed) + 1).alias("weekday"),
        F.hour(placed).alias("hour_of_day"),
        done.isNotNull().alias("_delivered"),
        (done > deadline).alias("_late"),
        F.timestamp_diff("MICROSECOND", placed, deadline).alias("_promised"),
        F.timestamp_diff("MICROSECOND", placed, done).alias("_actual"),
    )
    counted = timed.groupBy("weekday", "hour_of_day").agg(
        F.count("*").alias("orders"),
        F.count_if("_delivered").alias("delivered"),
        F.count_if("_late").alias("late"),
        F.sum("_promised").alias("_promised_sum"),
        F.count("_promised").alias("_promised_n"),
        F.sum("_actual").alias("_actual_sum"),
        F.count("_actual").alias("_actual_n"),
    )

    def mean_minutes(total: str, n: str) -> Column:
        return F.when(
            F.col(n) > 0, F.col(total).cast("double") / (F.col(n) * MICROSECONDS_PER_MINUTE)
        )

    return counted.select(
        "weekday",
        "hour_of_day",
        "orders",
        "delivered",
        "late",
        mean_minutes("_promised_sum", "_promised_n").alias("mean_promised_minutes"),
        mean_minutes("_actual_sum", "_actual_n").alias("mean_actual_minutes"),
    )


def late_delivery_by_order_size(spark: SparkSession, source: Source) -> DataFrame:
    """Per number of distinct products in an order (0 for orders without a product line):
    delivered orders, late ones and the late share, to see whether big orders miss their
    deadlines. Sizes are counted per order first, so the final grouping moves one row per
    order."""
    t = open_v1(spark, source)
    sizes = (
        t["pd_order_details"]
        .filter(F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .distinct()
        .groupBy("order_id")
        .agg(F.count("*").alias("distinct_products"))
    )
    delivered = t["pd_orders"].filter(F.col("exec_date").isNotNull())
    sized = delivered.join(sizes, "order_id", "left").withColumn(
        "distinct_products", F.coalesce("distinct_products", F.lit(0))
    )
    counted = sized.groupBy("distinct_products").agg(
        F.count("*").alias("delivered"),
        F.count_if(F.col("exec_date") > F.col("delivery_date")).alias("late"),
    )
    return counted.withColumn("late_share", F.col("late") / F.col("delivered"))


def customer_order_history(spark: SparkSession, source: Source) -> DataFrame:
    """Per customer with orders: number of orders, first and last order time, total value."""
    t = open_v1(spark, source)
    orders = t["pd_orders"].select("order_id", "cust_id", "order_date").join(
        t["pd_customers"].select("cust_id"), "cust_id", "left_semi"
    )
    valued = orders.join(order_values(t), "order_id", "left")
    return valued.groupBy("cust_id").agg(
        F.count("*").alias("orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum("order_value").cast("decimal(38,2)").alias("total_spent"),
    )


def area_monthly_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Orders, delivered orders and order value per district (as stored) and month."""
    t = open_v1(spark, source)
    orders = t["pd_orders"].select("order_id", "location_id", "order_date", "exec_date")
    placed = orders.join(t["pd_locations"].select("location_id", "area"), "location_id")
    valued = placed.join(order_values(t), "order_id", "left")
    return valued.groupBy("area", month_start("order_date").alias("month")).agg(
        F.count("*").alias("orders"),
        F.count("exec_date").alias("delivered"),
        F.sum("order_value").cast("decimal(38,2)").alias("order_value"),
    )


# Names of the cube levels, by Spark's grouping id over (month, category_name).
ROLLUP_LEVELS = {0: "month_category", 1: "month", 2: "category", 3: "all"}


def category_sales_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Order lines and revenue by category name and month of placing, with per-month,
    per-category and grand totals; ``level`` says which of the four a row is.

    Lines of existing products in existing orders count; a product without a known category
    falls under a NULL category name. Lines are first summed per (month, category), so the
    cube expands only those sums, not every line.
    """
    t = open_v1(spark, source)
    lines = (
        t["pd_order_details"]
        .join(t["pd_products"].select("product_id", "category_id", "price"), "product_id")
        .join(t["pd_orders"].select("order_id", "order_date"), "order_id")
        .join(t["pd_categories"].select("category_id", "category_name"), "category_id", "left")
    )
    monthly = lines.groupBy(month_start("order_date").alias("month"), "category_name").agg(
        F.count("*").alias("lines"), F.sum(line_value()).alias("revenue")
    )
    return (
        monthly.cube("month", "category_name")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
            F.grouping_id().alias("_level"),
        )
        .select(
            "month",
            "category_name",
            F.element_at(
                F.create_map(*[F.lit(x) for kv in ROLLUP_LEVELS.items() for x in kv]),
                F.col("_level").cast("int"),
            ).alias("level"),
            "lines",
            "revenue",
        )
    )


def product_pair_counts(spark: SparkSession, source: Source) -> DataFrame:
    """For every pair of products bought together, the number of orders holding both."""
    lines = open_v1(spark, source)["pd_order_details"]
    return pair_counts(lines, "order_id", "product_id", "product_a", "product_b")


def customer_surrogate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """A dense key per customer in order of (last name, name, patronymic, id), NULLs last;
    the same on every run and partitioning."""
    customers = open_v1(spark, source)["pd_customers"]
    keyed = assign_keys(
        customers, "customer_key", ["last_name", "name", "patronymic", "cust_id"]
    )
    return keyed.select("cust_id", "customer_key")


def approx_distinct_customers_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Estimated number of distinct ordering customers per month (HyperLogLog++ sketch
    merged across tasks, about 1% relative error)."""
    orders = open_v1(spark, source)["pd_orders"]
    return orders.groupBy(month_start("order_date").alias("month")).agg(
        F.approx_count_distinct("cust_id", DISTINCT_SKETCH_RSD).cast("double").alias(
            "approx_customers"
        )
    )


def approx_median_order_total_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Approximate median order value per month (quantile sketch merged across tasks; the
    result is one of the month's order values, its rank within 0.01% of the middle)."""
    t = open_v1(spark, source)
    valued = (
        order_values(t)
        .filter(F.col("order_value").isNotNull())
        .join(t["pd_orders"].select("order_id", "order_date"), "order_id")
    )
    return valued.groupBy(month_start("order_date").alias("month")).agg(
        F.percentile_approx("order_value", 0.5, QUANTILE_ACCURACY)
        .cast("decimal(38,2)")
        .alias("approx_median")
    )


def _team_head(employees: DataFrame) -> DataFrame:
    """A one-row table with the id of the one employee whose lower-cased surname starts
    with the team head's; the job fails if several match, the row is NULL if none does."""
    matching = employees.filter(F.lower("last_name").startswith(TEAM_HEAD_SURNAME_PREFIX))
    return employees.sparkSession.range(1).select(
        single_value(matching, "emp_id").alias("emp_id")
    )


def team_all_levels(spark: SparkSession, source: Source) -> DataFrame:
    """Everyone in the 'Баранов' team at any depth, with the fewest management links from
    the head (head 0, direct reports 1, ...)."""
    employees = open_v1(spark, source)["pd_employees"].select("emp_id", "manager_id", "last_name")
    head = _team_head(employees).filter(F.col("emp_id").isNotNull())
    tops = chain_top(employees.select("emp_id", "manager_id"), "emp_id", "manager_id", stop_at=head)
    return tops.join(head.select(F.col("emp_id").alias("top")), "top").select(
        "emp_id", F.col("levels").alias("depth")
    )


def management_chain_top(spark: SparkSession, source: Source) -> DataFrame:
    """For each employee, the top of the management chain and the number of links to it;
    NULL for both when the chain runs into a cycle."""
    employees = open_v1(spark, source)["pd_employees"].select("emp_id", "manager_id")
    tops = chain_top(employees, "emp_id", "manager_id")
    return tops.select("emp_id", F.col("top").alias("top_emp_id"), "levels")
