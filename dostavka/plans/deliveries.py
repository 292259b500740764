"""Planning couriers, and finding hours in which deliveries ran late."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F

from dostavka.functions.expressions import hour_start, microseconds
from dostavka.operators.hierarchy import chain_top
from dostavka.operators.sequences import in_sequence, medians
from dostavka.sources import open_v1

Source = str | Mapping[str, DataFrame]

#: A courier is busy for so many minutes before a delivery at most.
TRIP_MINUTES = 60
#: An hour is unusual if it exceeds the usual delay by more than so many times the spread.
UNUSUAL = 4


def fewest_couriers_by_day(spark: SparkSession, source: Source) -> DataFrame:
    """Which courier could have taken each delivered order, with the fewest couriers each day.

    If k couriers are busy at a day's busiest moment, k are enough: when the order that starts as
    number i + k begins, i orders at least have ended. So the courier who ends the i-th order
    takes the one that starts as number i + k, and the first k orders start the couriers' tours.
    Numbers of starts and ends come from running sums over a day's sorted moments.
    """
    busy_from = F.greatest("order_date", F.col("exec_date") - F.make_dt_interval(mins=F.lit(TRIP_MINUTES)))
    trips = open_v1(spark, source)["pd_orders"].where("exec_date > order_date").select(
        "order_id", F.to_date("exec_date").alias("day"), busy_from.alias("begin"), F.col("exec_date").alias("end")
    )
    # At the same moment, ends come first: they free a courier for what begins.
    moments = trips.select(
        "order_id",
        "day",
        F.inline(F.array(
            F.struct(F.col("end").alias("at"), F.lit(0).alias("begins")),
            F.struct(F.col("begin").alias("at"), F.lit(1).alias("begins")),
        )),
    )
    placed = in_sequence(moments, ["day"], ["at", "begins", "order_id"], add="begins").select(
        "order_id", "day", "begins", F.col("total").alias("begun"), (F.col("place") - F.col("total")).alias("ended")
    ).checkpoint()
    begins, ends = placed.where("begins = 1"), placed.where("begins = 0")
    couriers = begins.groupBy("day").agg(F.max(F.col("begun") - F.col("ended")).alias("couriers"))
    later = begins.join(couriers, "day").select(
        "order_id", "day", "begun", (F.col("begun") - F.col("couriers")).alias("number")
    )
    earlier = ends.select("day", F.col("ended").alias("number"), F.col("order_id").alias("before"))
    tours = later.join(earlier, ["day", "number"], "left").select("order_id", "day", "begun", "before").checkpoint()
    first = chain_top(tours, "order_id", "before").select("order_id", F.col("top").alias("first"))
    numbers = tours.where("before is null").select(F.col("order_id").alias("first"), F.col("begun").cast("int").alias("courier_number"))
    return tours.join(first, "order_id").join(numbers, "first").select("order_id", "day", "courier_number")


def unusual_delivery_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Districts and hours in which the median delivery ran much later than usual for the district,
    weekday and hour of day.

    Usual is the median over all such hours, and their spread the median distance from it, so a
    few bad days don't shift what counts as usual.
    """
    t = open_v1(spark, source)
    areas = t["pd_locations"].where("area is not null").select("location_id", "area")
    late = (microseconds("exec_date") - microseconds("delivery_date")) / 60_000_000
    delays = t["pd_orders"].join(areas, "location_id").select(
        "area", hour_start("order_date").alias("hour"), late.alias("delay")
    ).where("delay is not null")
    hours = medians(delays, ["area", "hour"], "delay").select(
        "area",
        "hour",
        F.weekday("hour").alias("weekday"),
        F.hour("hour").alias("hour_of_day"),
        F.col("rows").alias("deliveries"),
        F.col("median").alias("median_delay"),
    ).checkpoint()
    slot = ["area", "weekday", "hour_of_day"]
    usual = medians(hours, slot, "median_delay").select(*slot, F.col("median").alias("usual_delay"))
    compared = hours.join(usual, slot).withColumn("distance", F.abs(F.col("median_delay") - F.col("usual_delay"))).checkpoint()
    spread = medians(compared, slot, "distance").select(*slot, F.col("median").alias("spread"))
    return compared.join(spread, slot).where(F.col("median_delay") > F.col("usual_delay") + UNUSUAL * F.col("spread")).select(
        "area", "hour", "deliveries", "median_delay", "usual_delay"
    )
