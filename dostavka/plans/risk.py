"""A model of late deliveries: which orders are likely to miss their deadline.

Past delivered orders are labelled late when ``exec_date > delivery_date``. Features are
built with DataFrame expressions and one grouping per order:

- the promised delivery window (minutes from placing to the deadline), in buckets, which
  carries most of the signal: tight windows are late far more often;
- hour of day and day of week of placing;
- order size: lines, items and value;
- the courier's late rate in the training period (smoothed towards the overall rate, so a
  courier with few deliveries is not judged on them alone);
- the district as stored.

The split is by time, as the model would be used: it is trained on deliveries placed before
a cutoff (the 80% quantile of order time) and judged on the later ones. Open orders (no
``exec_date`` yet) are scored too. Training is Spark ML logistic regression, which runs as
distributed aggregations over the training rows.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from dostavka.functions import line_value
from dostavka.plans.quality import normalized_area
from dostavka.sources import open_v1, shared_work_dir

Source = str | Mapping[str, DataFrame]

# Bucket edges of the promised delivery window, in minutes.
WINDOW_EDGES = [
    -float("inf"), 0.0, 30.0, 50.0, 65.0, 80.0, 100.0, 130.0, 300.0, 1440.0, float("inf")
]
TRAIN_SHARE = 0.8
# The moment for which open orders are scored, and the states an open order can be in.
DEFAULT_AS_OF = _dt.datetime(2024, 11, 15)
LIVE_STATES = ("NEW", "PENDING", "DELIVERING")
# Weight, in deliveries, of the overall late rate in a courier's smoothed rate.
COURIER_PRIOR_WEIGHT = 20.0


def order_features(
    t: Mapping[str, DataFrame], as_of: _dt.datetime | str = DEFAULT_AS_OF
) -> DataFrame:
    """One row with raw features per delivered order, labelled late or not, and per open order
    (label NULL): one in a live state that is due after ``as_of``. Orders without a deadline
    can't be late and are left out."""
    products = t["pd_products"].select("product_id", "price")
    size = (
        t["pd_order_details"]
        .join(products, "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("lines"),
            F.coalesce(F.sum("quantity"), F.lit(0)).alias("items"),
            F.coalesce(F.sum(line_value()), F.lit(0)).cast("double").alias("value"),
        )
    )
    live = F.upper(F.trim("order_state")).isin(*LIVE_STATES) & (
        F.col("delivery_date") > F.lit(str(as_of)).cast("timestamp_ntz")
    )
    orders = t["pd_orders"].filter(
        F.col("delivery_date").isNotNull() & (F.col("exec_date").isNotNull() | live)
    )
    window = F.timestamp_diff("SECOND", F.col("order_date"), F.col("delivery_date")) / 60.0
    late = F.when(F.col("exec_date").isNotNull(), F.col("exec_date") > F.col("delivery_date"))
    return (
        orders.join(t["pd_locations"].select("location_id", "area"), "location_id", "left")
        .join(size, "order_id", "left")
        .select(
            "order_id",
            "order_date",
            "emp_id",
            F.when(F.length("area") > 0, normalized_area(F.col("area"))).otherwise("(none)").alias("area"),
            window.alias("window_minutes"),
            F.hour("order_date").cast("double").alias("hour"),
            F.dayofweek("order_date").cast("double").alias("weekday"),
            F.log1p(F.coalesce("lines", F.lit(0))).alias("log_lines"),
            F.log1p(F.greatest(F.coalesce("items", F.lit(0)), F.lit(0))).alias("log_items"),
            F.log1p(F.greatest(F.coalesce("value", F.lit(0.0)), F.lit(0.0))).alias("log_value"),
            late.alias("late"),
        )
    )


def _with_courier_rate(rows: DataFrame, train: DataFrame, cutoff: Column) -> DataFrame:
    overall = train.agg(F.avg(F.col("late").cast("double")).alias("p"))
    rates = train.filter(F.col("emp_id").isNotNull()).groupBy("emp_id").agg(
        F.count("*").alias("n"), F.sum(F.col("late").cast("double")).alias("k")
    )
    prior = overall.scalar()
    # A training row doesn't count towards its own rate, which would give its label away.
    own = F.coalesce((F.col("late").isNotNull() & (F.col("order_date") < cutoff)).cast("int"), F.lit(0))
    k = F.col("k") - own * F.coalesce(F.col("late").cast("int"), F.lit(0))
    smoothed = (k + F.lit(COURIER_PRIOR_WEIGHT) * prior) / (
        F.col("n") - own + F.lit(COURIER_PRIOR_WEIGHT)
    )
    rated = rows.join(rates, "emp_id", "left")
    return rated.withColumn("courier_rate", F.coalesce(smoothed, prior)).drop("n", "k")


def _pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            Bucketizer(
                splits=WINDOW_EDGES, inputCol="window_minutes", outputCol="window_bucket",
                handleInvalid="keep",
            ),
            StringIndexer(inputCol="area", outputCol="area_index", handleInvalid="keep"),
            OneHotEncoder(
                inputCols=["window_bucket", "hour", "weekday", "area_index"],
                outputCols=["window_vec", "hour_vec", "weekday_vec", "area_vec"],
                handleInvalid="keep",
            ),
            VectorAssembler(
                inputCols=[
                    "window_vec", "hour_vec", "weekday_vec", "area_vec",
                    "log_lines", "log_items", "log_value", "courier_rate",
                ],
                outputCol="features",
            ),
            LogisticRegression(labelCol="label", featuresCol="features", maxIter=30, regParam=0.001),
        ]
    )


def train_and_score(
    spark: SparkSession, source: Source, as_of: _dt.datetime | str = DEFAULT_AS_OF
) -> DataFrame:
    """Train on earlier deliveries; score later deliveries (held out) and open orders.

    Returns ``order_id, order_date, window_minutes, late_probability, predicted_late,
    actually_late, split`` with ``split`` 'holdout' or 'open'.
    """
    t = open_v1(spark, source)
    rows = order_features(t, as_of)
    delivered = rows.filter(F.col("late").isNotNull())
    cutoff = delivered.agg(F.percentile_approx("order_date", TRAIN_SHARE, 10000)).scalar()
    train = delivered.filter(F.col("order_date") < cutoff)
    rows = _with_courier_rate(rows, train, cutoff).withColumn("label", F.col("late").cast("double"))
    rows = rows.withColumn("_holdout", F.col("order_date") >= cutoff)
    # The features feed several passes (indexing, every optimizer iteration, scoring);
    # materialize them once in the shared checkpoint folder.
    shared_work_dir(spark)
    rows = rows.checkpoint(eager=True)
    train = rows.filter(F.col("late").isNotNull() & ~F.col("_holdout"))
    scored_rows = rows.filter(F.col("late").isNull() | F.col("_holdout"))
    model = _pipeline().fit(train)
    return model.transform(scored_rows).select(
        "order_id",
        "order_date",
        "window_minutes",
        vector_to_array("probability")[1].alias("late_probability"),
        (F.col("prediction") == 1.0).alias("predicted_late"),
        F.col("late").alias("actually_late"),
        F.when(F.col("late").isNull(), F.lit("open")).otherwise(F.lit("holdout")).alias("split"),
    )


def holdout_metrics(scored: DataFrame) -> dict[str, float]:
    """Held-out quality of :func:`train_and_score`'s result: ``auc``, ``accuracy`` and
    ``base_accuracy`` (always predicting the majority class)."""
    holdout = scored.filter(F.col("split") == "holdout").select(
        F.col("late_probability").alias("score"),
        F.col("actually_late").cast("double").alias("label"),
        (F.col("predicted_late") == F.col("actually_late")).cast("double").alias("hit"),
    )
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="score").evaluate(
        holdout
    )
    summary = holdout.agg(F.avg("hit").alias("acc"), F.avg("label").alias("rate")).first()
    return {
        "auc": float(auc),
        "accuracy": float(summary["acc"]),
        "base_accuracy": float(max(summary["rate"], 1 - summary["rate"])),
    }


def late_delivery_risk_model(spark: SparkSession, source: Source) -> DataFrame:
    """Late-delivery risk of later deliveries (held out from training) and of open orders:
    ``order_id, order_date, window_minutes, late_probability, predicted_late,
    actually_late, split``."""
    return train_and_score(spark, source)
