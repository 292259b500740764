"""Results of whole teams: a manager with everyone below, at any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from dostavka.operators import totals_below
from dostavka.plans.migration import Source
from dostavka.sources import open_v1

COUNTS = ("orders", "delivered", "on_time", "late")


def manager_team_results(spark: SparkSession, source: Source) -> DataFrame:
    """Per manager: members of the team, their orders, how many were delivered, on time and late,
    and the share on time of those delivered.

    Someone is a manager if another employee reports to them. Employees who manage each other in a
    circle share one team. Delivered orders without a deadline are neither on time nor late.
    """
    t = open_v1(spark, source)
    own = t["pd_orders"].groupBy("emp_id").agg(
        F.count("*").alias("orders"),
        F.count("exec_date").alias("delivered"),
        F.count_if(F.col("exec_date") <= F.col("delivery_date")).alias("on_time"),
        F.count_if(F.col("exec_date") > F.col("delivery_date")).alias("late"),
    )
    employees = t["pd_employees"].select("emp_id", "manager_id")
    people = employees.join(own, "emp_id", "left").fillna(0, list(COUNTS)).withColumn("team_size", F.lit(1))
    managers = employees.where("manager_id <> emp_id").select(F.col("manager_id").alias("emp_id"))
    teams = totals_below(people, "emp_id", "manager_id", ["team_size", *COUNTS])
    share = F.col("on_time") / F.nullif(F.col("delivered"), F.lit(0))
    return teams.join(managers, "emp_id", "left_semi").select(
        "emp_id", "team_size", *COUNTS, share.alias("on_time_share")
    )
