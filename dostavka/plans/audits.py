"""The 31 declared integrity rules of the V2 state, and the migration job that checks and
publishes V2.

Each rule keeps its own name, so a report identifies exactly which rule failed. Rules are
grouped as the audits below; :func:`validate_v2_constraints` reports all of them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F

from dostavka.operators import (
    ForeignKey,
    PrimaryKey,
    check,
    max_length,
    not_empty,
    not_null,
    violation_report,
)
from dostavka.operators.constraints import Rule
from dostavka.plans.migration import Source, V2Tables, open_v2
from dostavka.plans.views import register_report_views
from dostavka.sources import open_v1
from dostavka.sources.publish import default_target, new_attempt, publish, write_tables


def primary_key_rules() -> list[Rule]:
    return [
        PrimaryKey("pd_employee_phone_number", "pk_phone_id", "phone_id"),
        PrimaryKey("pd_posts", "pk_post_id", "post_id"),
        PrimaryKey("pd_employee_post", "pk_employee_post_id", "id"),
        PrimaryKey("pd_areas", "pk_area_id", "area_id"),
    ]


def foreign_key_rules() -> list[Rule]:
    return [
        ForeignKey("pd_employee_phone_number", "fk_phone_emp_id", "emp_id", "pd_employees", "emp_id"),
        ForeignKey("pd_employee_post", "fk_link_post_id", "post_id", "pd_posts", "post_id"),
        ForeignKey("pd_employee_post", "fk_link_employee_id", "employee_id", "pd_employees", "emp_id"),
        ForeignKey("pd_order_details", "fk_order_id", "order_id", "pd_orders", "order_id"),
    ]


def line_product_rules() -> list[Rule]:
    return [
        ForeignKey("pd_order_details", "fk_product_id", "product_id", "pd_products", "product_id"),
    ]


def manager_rules() -> list[Rule]:
    return [
        ForeignKey("pd_employees", "manager_is_an_employee", "manager_id", "pd_employees", "emp_id"),
    ]


def required_field_rules() -> list[Rule]:
    return [
        not_null("pd_categories", "not_null_category_name", "category_name"),
        not_null("pd_products", "not_null_product_name", "product_name"),
        not_null("pd_customers", "not_null_customer_name", "name"),
        not_null("pd_areas", "not_null_area_name", "area_name"),
        not_null("pd_locations", "not_null_street", "street"),
        not_null("pd_locations", "not_null_house_number", "house_number"),
        not_empty("pd_categories", "category_name_is_not_empty", "category_name"),
        not_empty("pd_products", "product_name_is_not_empty", "product_name"),
        not_empty("pd_customers", "name_is_not_empty", "name"),
        not_empty("pd_areas", "area_name_is_not_empty", "area_name"),
        not_empty("pd_locations", "street_name_is_not_empty", "street"),
    ]


def value_rules() -> list[Rule]:
    return [
        check("pd_products", "vegan_bool", (F.col("vegan") == "0") | (F.col("vegan") == "1")),
        check("pd_products", "hot_bool", (F.col("hot") == "0") | (F.col("hot") == "1")),
        check("pd_order_details", "quantity_range", F.col("quantity").between(1, 100)),
        check("pd_products", "price_range", F.col("price") > 0),
        check("pd_orders", "exec_after_ordered", F.col("exec_date") >= F.col("order_date")),
        check("pd_orders", "delivery_after_ordered", F.col("delivery_date") >= F.col("order_date")),
    ]


def max_length_rules() -> list[Rule]:
    return [
        max_length("pd_employee_phone_number", "len_phone", "phone", 100),
        max_length("pd_employee_phone_number", "len_details", "details", 256),
        max_length("pd_posts", "len_post", "post", 100),
        max_length("pd_areas", "len_area_name", "area_name", 100),
    ]


def all_rules() -> list[Rule]:
    """The 31 rules of V2."""
    return (
        primary_key_rules()
        + foreign_key_rules()
        + line_product_rules()
        + manager_rules()
        + required_field_rules()
        + value_rules()
        + max_length_rules()
    )


def _report(tables: Mapping[str, DataFrame], rules: list[Rule]) -> DataFrame:
    return violation_report(tables, rules)


def audit_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Violations of the four surrogate-key rules of the new V2 tables."""
    return _report(open_v2(spark, source), primary_key_rules())


def audit_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Child rows of phones, links and order lines whose parent row does not exist."""
    return _report(open_v2(spark, source), foreign_key_rules())


def audit_line_products(spark: SparkSession, source: Source) -> DataFrame:
    """Order lines naming a product that does not exist (rule fk_product_id)."""
    return _report(open_v2(spark, source), line_product_rules())


def audit_managers(spark: SparkSession, source: Source) -> DataFrame:
    """Employees whose manager is not an employee (rule manager_is_an_employee)."""
    return _report(open_v2(spark, source), manager_rules())


def audit_required_fields(spark: SparkSession, source: Source) -> DataFrame:
    """NULL and empty names, streets and house numbers, one count per rule."""
    return _report(open_v2(spark, source), required_field_rules())


def audit_value_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Flag, range and date-order violations on products, lines and orders."""
    return _report(open_v2(spark, source), value_rules())


def audit_max_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Text longer than its declared limit in the phone, post and area tables."""
    return _report(open_v2(spark, source), max_length_rules())


def validate_v2_constraints(spark: SparkSession, source: Source) -> DataFrame:
    """All 31 declared rules of V2 with their violation counts."""
    return _report(open_v2(spark, source), all_rules())


RULE_REPORT = "_rule_report"


def publish_v2(spark: SparkSession, v2: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Write the V2 tables and the report of all rules over them, then publish them together in
    ``target``. Returns one row per V2 table with the rows written."""
    attempt, folder = new_attempt(target)
    written = write_tables(spark, folder, {name: v2[name] for name in v2})
    report = violation_report(written, all_rules())
    written.update(write_tables(spark, folder, {RULE_REPORT: report.coalesce(1)}))
    return publish(spark, target, attempt, written).filter(F.col("table_name") != RULE_REPORT)


def migrate_v1_to_v2(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Migrate V1 to V2 and publish it: one row per V2 table with the rows written.

    Reads the seven V1 tables (rejecting changed schemas), applies the price and state
    changes, normalizes phones, posts and areas, purges cancelled orders, writes the eleven
    V2 tables into a new attempt folder of ``target``, computes the 31-rule report over the
    written tables and stores it beside them, and only then publishes the attempt. Rule
    violations are reported, not repaired, and do not stop the publication. A stopped run
    publishes nothing; running again yields the same V2. At the end the report views are
    registered on the new state.
    """
    v1 = open_v1(spark, source)
    if target is None:
        if not isinstance(source, str):
            raise ValueError("a target folder is needed when the source is not a folder")
        target = default_target(spark, "dostavka-v2", source)
    entry = publish_v2(spark, V2Tables(v1), target)
    register_report_views(spark, target)
    return entry
