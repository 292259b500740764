"""Reports published as named views, so SQL users and BI tools can query them by name.

A view over DataFrames is a stored plan, not a copy: querying it reads the tables it was
registered on. Because tables are immutable, a view registered on one V2 state keeps
showing that state; each migration ends by registering the views again on the new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dostavka.plans import reports
from dostavka.plans.migration import Source, open_v2

# View names and the reports they publish.
MONTHLY_SUMMARY_VIEW = "query_6"
LARGE_ORDERS_VIEW = "query_7"
BIG_TICKET_ORDERS_VIEW = "query_8"


def register_report_views(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    """Register ``query_6``, ``query_7`` and ``query_8`` over the V2 state of ``source`` and
    return them by name."""
    v2 = open_v2(spark, source)
    published = {
        MONTHLY_SUMMARY_VIEW: reports.monthly_summary(spark, v2),
        LARGE_ORDERS_VIEW: reports.large_orders(spark, v2),
        BIG_TICKET_ORDERS_VIEW: reports.big_ticket_orders(spark, v2),
    }
    for name, df in published.items():
        df.createOrReplaceTempView(name)
    return {name: spark.table(name) for name in published}


def view_monthly_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Register ``query_6`` (the monthly summary) over V2 and return its rows."""
    reports.monthly_summary(spark, open_v2(spark, source)).createOrReplaceTempView(
        MONTHLY_SUMMARY_VIEW
    )
    return spark.table(MONTHLY_SUMMARY_VIEW)


def view_large_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Register ``query_7`` (large orders) over V2 and return its rows."""
    reports.large_orders(spark, open_v2(spark, source)).createOrReplaceTempView(LARGE_ORDERS_VIEW)
    return spark.table(LARGE_ORDERS_VIEW)


def view_big_ticket_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Register ``query_8`` (big-ticket orders) over V2 and return its rows."""
    reports.big_ticket_orders(spark, open_v2(spark, source)).createOrReplaceTempView(
        BIG_TICKET_ORDERS_VIEW
    )
    return spark.table(BIG_TICKET_ORDERS_VIEW)
