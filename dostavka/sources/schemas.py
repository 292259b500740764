"""Declared schemas of the delivery database in its two states.

V1 is the raw extract: seven tables. V2 is the state after the migration: employee phones
and posts, and location districts, move into their own tables.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CATEGORIES = _schema(("category_id", LongType()), ("category_name", StringType()))

PRODUCTS = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("description", StringType()),
    ("category_id", LongType()),
    ("price", MONEY),
    ("hot", StringType()),
    ("vegan", StringType()),
)

CUSTOMERS = _schema(
    ("cust_id", LongType()),
    ("name", StringType()),
    ("last_name", StringType()),
    ("patronymic", StringType()),
)

EMPLOYEES_V1 = _schema(
    ("emp_id", LongType()),
    ("name", StringType()),
    ("last_name", StringType()),
    ("patronymic", StringType()),
    ("post", StringType()),
    ("manager_id", LongType()),
    ("birthday", DateType()),
    ("phone", StringType()),
)

LOCATIONS_V1 = _schema(
    ("location_id", LongType()),
    ("street", StringType()),
    ("house_number", StringType()),
    ("apartment", StringType()),
    ("area", StringType()),
)

ORDERS = _schema(
    ("order_id", LongType()),
    ("cust_id", LongType()),
    ("emp_id", LongType()),
    ("location_id", LongType()),
    ("order_date", TimestampNTZType()),
    ("delivery_date", TimestampNTZType()),
    ("exec_date", TimestampNTZType()),
    ("order_state", StringType()),
)

ORDER_DETAILS = _schema(
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
)

PRODUCT_PRICES = _schema(
    ("price_id", LongType()),
    ("product_id", LongType()),
    ("price", MONEY),
    ("valid_from", TimestampNTZType()),
)

ORDER_CHANGES = _schema(
    ("change_id", LongType()),
    ("changed_at", TimestampNTZType()),
    ("action", StringType()),
    *[(field.name, field.dataType) for field in ORDERS],
)

EMPLOYEES_V2 = _schema(
    ("emp_id", LongType()),
    ("name", StringType()),
    ("last_name", StringType()),
    ("patronymic", StringType()),
    ("manager_id", LongType()),
    ("birthday", DateType()),
)

LOCATIONS_V2 = _schema(
    ("location_id", LongType()),
    ("street", StringType()),
    ("house_number", StringType()),
    ("apartment", StringType()),
    ("area_id", StringType()),
)

PHONES = _schema(
    ("phone_id", LongType()),
    ("phone", StringType()),
    ("details", StringType()),
    ("emp_id", LongType()),
)

POSTS = _schema(("post_id", LongType()), ("post", StringType()))

EMPLOYEE_POST = _schema(
    ("id", LongType()),
    ("post_id", LongType()),
    ("employee_id", LongType()),
)

AREAS = _schema(("area_id", LongType()), ("area_name", StringType()))

V1_SCHEMAS: dict[str, StructType] = {
    "pd_categories": CATEGORIES,
    "pd_products": PRODUCTS,
    "pd_customers": CUSTOMERS,
    "pd_employees": EMPLOYEES_V1,
    "pd_locations": LOCATIONS_V1,
    "pd_orders": ORDERS,
    "pd_order_details": ORDER_DETAILS,
}

#: V1 with what comes beside it: the price history and the feed of later order changes.
RAW_SCHEMAS: dict[str, StructType] = {
    **V1_SCHEMAS,
    "pd_product_prices": PRODUCT_PRICES,
    "pd_order_changes": ORDER_CHANGES,
}

V2_SCHEMAS: dict[str, StructType] = {
    "pd_categories": CATEGORIES,
    "pd_products": PRODUCTS,
    "pd_customers": CUSTOMERS,
    "pd_employees": EMPLOYEES_V2,
    "pd_locations": LOCATIONS_V2,
    "pd_orders": ORDERS,
    "pd_order_details": ORDER_DETAILS,
    "pd_employee_phone_number": PHONES,
    "pd_posts": POSTS,
    "pd_employee_post": EMPLOYEE_POST,
    "pd_areas": AREAS,
}

V1_TABLES = tuple(V1_SCHEMAS)
V2_TABLES = tuple(V2_SCHEMAS)
