"""Data-quality reports on the raw tables, to review before the migration.

The migration keeps spelling variants of a district as separate areas and turns every
executed order into a finished one; these reports show how much of the raw data such rules
touch, so the variants and anomalies can be fixed at the source first.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from dostavka.functions import month_start
from dostavka.sources import open_v1

Source = str | Mapping[str, DataFrame]

# Latin letters that look like Cyrillic ones, and the Cyrillic letters they stand for,
# position by position.
LATIN_LOOKALIKES = "aceopxyABCEHKMOPTX"
CYRILLIC_LETTERS = "асеорхуАВСЕНКМОРТХ"
# A trailing district word: 'р-н' or 'район', with an optional dot.
DISTRICT_SUFFIX = r"\s*(р-н|район)\.?$"
# Cyrillic letters written with several Latin ones when a name is romanized (the other
# letters map one to one below; hard and soft signs are dropped).
ROMANIZED_DIGRAPHS = (
    ("ж", "zh"), ("х", "kh"), ("ц", "ts"), ("ч", "ch"), ("щ", "shch"), ("ш", "sh"),
    ("ю", "iu"), ("я", "ia"),
)
# Cyrillic letters with a one-letter romanization, and that letter, position by position.
ROMANIZED_FROM = "абвгдеёзийклмнопрстуфыэъь"
ROMANIZED_TO = "abvgdeeziiklmnoprstufye"
# The order states the service uses.
ORDER_STATES = ("END", "CANCEL", "NEW", "PENDING", "DELIVERING")


def normalized_area(area: Column) -> Column:
    """A district name with Latin look-alike letters replaced by Cyrillic ones, lower-cased,
    without outer spaces or a trailing 'р-н' / 'район'."""
    folded = F.lower(F.trim(F.translate(area, LATIN_LOOKALIKES, CYRILLIC_LETTERS)))
    return F.trim(F.regexp_replace(folded, DISTRICT_SUFFIX, ""))


def romanized_name(part: Column) -> Column:
    """A name part reduced to a Latin spelling key, so 'Дарья', 'Daria' and 'Darya' agree:
    lower-cased, inner spaces collapsed, Cyrillic romanized, 'y' read as 'i' and repeated
    'i' merged. NULL and blank parts give ''."""
    text = F.lower(F.trim(F.regexp_replace(F.coalesce(part, F.lit("")), r"\s+", " ")))
    for cyrillic, latin in ROMANIZED_DIGRAPHS:
        text = F.replace(text, F.lit(cyrillic), F.lit(latin))
    text = F.translate(text, ROMANIZED_FROM, ROMANIZED_TO)
    return F.regexp_replace(F.translate(text, "y", "i"), "i+", "i")


def customer_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Customers that share a full name with another customer id once the spelling is
    folded (case, spaces, Latin or Cyrillic writing), to review for merging.

    One row per such customer: ``cust_id``, the ``name_key`` (last name, first name and
    patronymic, each romanized), the smallest id sharing it (``duplicate_of``) and the number
    of ids sharing it (``group_size``, at least 2). Customers without a first or last name
    are left out. Groups are found by a grouping on the key and joined back; no group is
    gathered into one row.
    """
    customers = open_v1(spark, source)["pd_customers"]
    keyed = customers.select(
        "cust_id",
        romanized_name(F.col("last_name")).alias("_last"),
        romanized_name(F.col("name")).alias("_first"),
        romanized_name(F.col("patronymic")).alias("_middle"),
    ).filter((F.col("_last") != "") & (F.col("_first") != ""))
    keyed = keyed.select(
        "cust_id", F.trim(F.concat_ws(" ", "_last", "_first", "_middle")).alias("name_key")
    )
    groups = (
        keyed.groupBy("name_key")
        .agg(F.min("cust_id").alias("duplicate_of"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > 1)
    )
    return keyed.join(groups, "name_key").select(
        "cust_id", "name_key", "duplicate_of", "group_size"
    )


def area_name_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Per stored district spelling: its normalized name, the number of locations using it
    and the number of stored spellings sharing the normalized name (more than 1 means the
    areas table would split one district)."""
    locations = open_v1(spark, source)["pd_locations"].filter(F.col("area").isNotNull())
    spellings = locations.groupBy("area").agg(F.count("*").alias("locations")).withColumn(
        "normalized_area", normalized_area(F.col("area"))
    )
    variants = spellings.groupBy("normalized_area").agg(F.count("*").alias("variants"))
    return spellings.join(variants, "normalized_area").select(
        "normalized_area", "area", "locations", "variants"
    )


def _state_rules() -> list[tuple[str, Column]]:
    state = F.col("order_state")
    canonical = F.upper(F.trim(state))
    exec_date, deadline, placed = F.col("exec_date"), F.col("delivery_date"), F.col("order_date")
    return [
        ("executed_not_closed", exec_date.isNotNull() & ~state.eqNullSafe("END")),
        ("executed_but_cancelled", exec_date.isNotNull() & (canonical == "CANCEL")),
        (
            "state_spelling",
            state.isNotNull() & ~state.isin(*ORDER_STATES) & canonical.isin(*ORDER_STATES),
        ),
        ("state_unknown", state.isNull() | ~canonical.isin(*ORDER_STATES)),
        ("executed_before_placed", exec_date < placed),
        ("deadline_before_placed", deadline < placed),
        ("no_deadline", deadline.isNull()),
    ]


def order_state_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """Per month of placing and rule, the number of orders whose state or times break the
    rule; every rule is reported for every month with orders, zero counts included."""
    orders = open_v1(spark, source)["pd_orders"]
    rules = _state_rules()
    counts = orders.groupBy(month_start("order_date").alias("month")).agg(
        *[F.count_if(F.coalesce(rule, F.lit(False))).alias(name) for name, rule in rules]
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("rule_name"), F.col(name).alias("orders"))
                for name, _ in rules
            ]
        )
    )
    return counts.select("month", stacked.alias("r")).select("month", "r.rule_name", "r.orders")
