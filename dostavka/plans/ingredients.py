"""Ingredients named in product descriptions, as tables of their own and as units sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from dostavka.functions import month_start
from dostavka.operators import extract_dimension
from dostavka.plans.migration import Source
from dostavka.plans.prices import dated_lines
from dostavka.sources import open_v1, publish_tables, read_published
from dostavka.sources.publish import default_target

#: White space of any script, no-break spaces included.
SPACES = r"(?U)\s+"


def product_ingredients(products: DataFrame) -> DataFrame:
    """``product_id, ingredient``: the parts between commas of each description up to its first
    full stop, in lower case and with single spaces. Empty and repeated parts drop out."""
    listed = F.lower(F.substring_index("description", ".", 1))
    parts = products.select("product_id", F.explode(F.split(listed, ",")).alias("part"))
    named = parts.select("product_id", F.trim(F.regexp_replace("part", SPACES, " ")).alias("ingredient"))
    return named.where("ingredient <> ''").distinct()


def ingredient_usage_by_month(spark: SparkSession, source: Source, target: str | None = None) -> DataFrame:
    """Per ingredient and month: units sold of products that contain it, and how many products.

    The ingredients (each once, with a key) and their links to products are published together in
    ``target``. Lines count if their order exists and their quantity is from 1 to 100.
    """
    t = open_v1(spark, source)
    links, ingredients = extract_dimension(
        product_ingredients(t["pd_products"]), "ingredient", "ingredient_id", "ingredient"
    )
    target = target or default_target(spark, "dostavka-ingredients", source)
    publish_tables(spark, {"pd_ingredients": ingredients, "pd_product_ingredients": links}, target)
    new = read_published(spark, target)
    # Summed per product first: a line has several ingredients, but moves once.
    sold = (
        dated_lines(t)
        .where("quantity BETWEEN 1 AND 100")
        .groupBy("product_id", month_start("order_date").alias("month"))
        .agg(F.sum("quantity").alias("units"))
    )
    return (
        sold.join(new["pd_product_ingredients"], "product_id")
        .groupBy("ingredient_id", "month")
        .agg(F.sum("units").alias("units"), F.count("*").alias("products"))
        .join(new["pd_ingredients"], "ingredient_id")
        .select("ingredient", "month", "units", "products")
    )
