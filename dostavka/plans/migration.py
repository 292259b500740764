"""The V1 -> V2 migration: price and state changes, normalization and purge of cancelled
orders, as DataFrame transformations.

Step functions take and return DataFrames. :class:`V2Tables` composes them lazily into the
V2 state, so a report that needs only V2 orders never builds the normalized employee
tables. Job functions of ``(spark, source)`` return one table each and accept a folder of
V1 tables or a mapping of DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from dostavka.functions import round_to_whole
from dostavka.operators import (
    ForeignKey,
    delete_cascade,
    drop_column,
    extract_bridge,
    extract_child,
    extract_dimension,
    insert_select,
    require_valid,
    single_value,
    update_where,
    updated_rows,
    violation_report,
)
from dostavka.sources import create_table, open_v1, publish_tables, read_published
from dostavka.sources.publish import default_target, new_attempt, publication_paths, publish, write_tables
from dostavka.sources.schemas import PHONES, V2_SCHEMAS
from dostavka.sources.tables import LazyTables

Source = str | Mapping[str, DataFrame]

# Name prefix (lower case) of the category whose prices are raised.
DESSERT_PREFIX = "десерт"
PRICE_RISE = Decimal("1.05")
CLOSED_STATE = "END"
CANCELLED_STATE = "CANCEL"


# --- steps on DataFrames ---------------------------------------------------------------


def dessert_category(categories: DataFrame, prefix: str = DESSERT_PREFIX) -> Column:
    """The id of the one category whose lower-cased name starts with ``prefix``."""
    return single_value(
        categories.filter(F.lower("category_name").startswith(prefix)), "category_id"
    )


def _repriced(price: Column, drop_kopecks: bool) -> Column:
    raised = price * F.lit(PRICE_RISE)
    return F.floor(raised) if drop_kopecks else round_to_whole(raised)


def _reprice_condition(categories: DataFrame) -> Column:
    return F.col("category_id") == dessert_category(categories)


def reprice_products(
    products: DataFrame, categories: DataFrame, drop_kopecks: bool = False
) -> DataFrame:
    """Raise dessert prices by 5 percent, rounded to whole roubles (half away from zero),
    or with the kopecks dropped when ``drop_kopecks``."""
    return update_where(
        products,
        _reprice_condition(categories),
        {"price": _repriced(F.col("price"), drop_kopecks)},
    )


def repriced_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """The new prices of the rows :func:`reprice_products` changes."""
    return updated_rows(
        products, _reprice_condition(categories), {"price": _repriced(F.col("price"), False)}
    ).select("price")


def _unclosed_executed() -> Column:
    return F.col("exec_date").isNotNull() & ~F.col("order_state").eqNullSafe(CLOSED_STATE)


def close_orders(orders: DataFrame) -> DataFrame:
    """Set state 'END' on orders with a delivery time and another or no state."""
    return update_where(orders, _unclosed_executed(), {"order_state": F.lit(CLOSED_STATE)})


def closed_rows(orders: DataFrame) -> DataFrame:
    """The new state of each order :func:`close_orders` changes."""
    return updated_rows(
        orders, _unclosed_executed(), {"order_state": F.lit(CLOSED_STATE)}
    ).select("order_state")


def purge_cancelled(orders: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete orders in state exactly 'CANCEL' and, by cascade, their lines.

    Returns the remaining orders and lines. Lines of unknown orders stay.
    """
    kept, children = delete_cascade(
        orders,
        F.col("order_state") == CANCELLED_STATE,
        "order_id",
        {"lines": (lines, "order_id")},
    )
    return kept, children["lines"]


def split_phones(employees: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Employees without ``phone`` and the phone table ``phone_id, phone, details, emp_id``."""
    return extract_child(employees, "emp_id", "phone", "phone_id", {"details": "string"})


def split_posts(employees: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Employees without ``post``, the post table and the employee-post link table."""
    return extract_bridge(employees, "emp_id", "post", "post_id", "id", "employee_id")


def split_areas(locations: DataFrame, key_type: str = "string") -> tuple[DataFrame, DataFrame]:
    """Locations with ``area_id`` (of ``key_type``) in place of ``area``, and the area table."""
    return extract_dimension(locations, "area", "area_id", "area_name", key_type)


# --- the V2 state ------------------------------------------------------------------------


class V2Tables(Mapping[str, DataFrame]):
    """The eleven V2 tables derived lazily from V1 DataFrames.

    Each table is built on first access and kept; tables that need surrogate keys
    (phones, posts, links, areas, locations) are only built when asked for.
    """

    def __init__(self, v1: Mapping[str, DataFrame]):
        self._v1 = v1
        self._built: dict[str, DataFrame] = {}
        self._builders: dict[str, Callable[[], None]] = {
            "pd_categories": lambda: self._put("pd_categories", v1["pd_categories"]),
            "pd_customers": lambda: self._put("pd_customers", v1["pd_customers"]),
            "pd_products": lambda: self._put(
                "pd_products", reprice_products(v1["pd_products"], v1["pd_categories"])
            ),
            "pd_orders": self._build_orders,
            "pd_order_details": self._build_orders,
            "pd_employees": lambda: self._put(
                "pd_employees", drop_column(drop_column(v1["pd_employees"], "phone"), "post")
            ),
            "pd_employee_phone_number": lambda: self._put(
                "pd_employee_phone_number", split_phones(v1["pd_employees"])[1]
            ),
            "pd_posts": self._build_posts,
            "pd_employee_post": self._build_posts,
            "pd_locations": self._build_areas,
            "pd_areas": self._build_areas,
        }

    def _put(self, name: str, df: DataFrame) -> None:
        self._built[name] = df

    def _build_orders(self) -> None:
        orders, lines = purge_cancelled(
            close_orders(self._v1["pd_orders"]), self._v1["pd_order_details"]
        )
        self._put("pd_orders", orders)
        self._put("pd_order_details", lines)

    def _build_posts(self) -> None:
        _, posts, link = split_posts(self._v1["pd_employees"])
        self._put("pd_posts", posts)
        self._put("pd_employee_post", link)

    def _build_areas(self) -> None:
        locations, areas = split_areas(self._v1["pd_locations"])
        self._put("pd_locations", locations)
        self._put("pd_areas", areas)

    @property
    def v1(self) -> Mapping[str, DataFrame]:
        return self._v1

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._builders[name]()
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(V2_SCHEMAS)

    def __len__(self) -> int:
        return len(V2_SCHEMAS)


def lines_to_join(t: Mapping[str, DataFrame]) -> DataFrame:
    """Order lines for reports that join them to ``pd_orders`` of the V2 state ``t``.

    The join itself drops the lines of cancelled orders, so where V2 is derived on the fly
    these are the lines before the purge: they move through one join less."""
    return t.v1["pd_order_details"] if isinstance(t, V2Tables) else t["pd_order_details"]


def open_v2(spark: SparkSession, source: Source) -> Mapping[str, DataFrame]:
    """The V2 tables from ``source``.

    ``source`` may be a folder where V2 was published (see ``migrate_v1_to_v2``), a folder
    of V1 tables (migrated lazily), a mapping of V2 DataFrames, or a mapping of V1
    DataFrames (migrated lazily).
    """
    if isinstance(source, str):
        paths = publication_paths(spark, source)
        if paths:
            return LazyTables(V2_SCHEMAS, lambda name: spark.read.parquet(paths[name]))
        return V2Tables(open_v1(spark, source))
    if isinstance(source, V2Tables) or "pd_areas" in source:
        return source
    return V2Tables(open_v1(spark, source))


# --- jobs ----------------------------------------------------------------------------------


def reprice_category(spark: SparkSession, source: Source) -> DataFrame:
    """Products with dessert prices raised 5 percent, rounded to whole roubles half away
    from zero (110.00 becomes 116.00), as a cast of a decimal to an integer does in PostgreSQL."""
    t = open_v1(spark, source)
    return reprice_products(t["pd_products"], t["pd_categories"])


def reprice_category_corrected(spark: SparkSession, source: Source) -> DataFrame:
    """Products with dessert prices raised 5 percent and the kopecks dropped (110.00
    becomes 115.00), as the task states."""
    t = open_v1(spark, source)
    return reprice_products(t["pd_products"], t["pd_categories"], drop_kopecks=True)


def reprice_category_returning(spark: SparkSession, source: Source) -> DataFrame:
    """The new price of every dessert row the repricing touches (``RETURNING price``)."""
    t = open_v1(spark, source)
    return repriced_rows(t["pd_products"], t["pd_categories"])


def close_executed_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Orders with state 'END' set wherever a delivery time exists but the state differs."""
    return close_orders(open_v1(spark, source)["pd_orders"])


def close_executed_orders_returning(spark: SparkSession, source: Source) -> DataFrame:
    """The new state of each order the closing changes (``RETURNING order_state``)."""
    return closed_rows(open_v1(spark, source)["pd_orders"])


def _published(
    spark: SparkSession, source: Source, job: str, tables: Mapping[str, DataFrame], target: str | None
) -> dict[str, DataFrame]:
    """Publish ``tables`` together, in ``target`` or the job's own folder, and open them there."""
    target = target or default_target(spark, f"dostavka-{job}", source)
    publish_tables(spark, tables, target)
    return read_published(spark, target)


def normalize_phones(spark: SparkSession, source: Source, target: str | None = None) -> DataFrame:
    """The employee phone table: one numbered row per employee, comment empty.

    The table is created, then filled from the employees; it is published in ``target`` together
    with the employees, who lose their phone column."""
    employees, phones = split_phones(open_v1(spark, source)["pd_employees"])
    target = target or default_target(spark, "dostavka-phones", source)
    attempt, folder = new_attempt(target)
    path = f"{folder}/pd_employee_phone_number"
    empty = create_table(spark, PHONES, path)
    insert_select(empty, phones.select("phone_id", "phone", "emp_id")).write.mode("append").parquet(path)
    written = write_tables(spark, folder, {"pd_employees": employees})
    written["pd_employee_phone_number"] = spark.read.schema(PHONES).parquet(path)
    publish(spark, target, attempt, written)
    return written["pd_employee_phone_number"]


def normalize_posts(spark: SparkSession, source: Source, target: str | None = None) -> DataFrame:
    """The employee-post link table joined to its post: ``id, post_id, employee_id, post``.

    Posts, links and the employees without their post column are published in ``target``."""
    employees, posts, link = split_posts(open_v1(spark, source)["pd_employees"])
    tables = {"pd_employees": employees, "pd_posts": posts, "pd_employee_post": link}
    new = _published(spark, source, "posts", tables, target)
    return new["pd_employee_post"].join(new["pd_posts"], "post_id").select("id", "post_id", "employee_id", "post")


def normalize_areas(spark: SparkSession, source: Source, target: str | None = None) -> DataFrame:
    """Locations with the district replaced by its area id, kept as text as written. Published in
    ``target`` together with the areas."""
    locations, areas = split_areas(open_v1(spark, source)["pd_locations"])
    tables = {"pd_locations": locations, "pd_areas": areas}
    return _published(spark, source, "areas", tables, target)["pd_locations"]


def normalize_areas_corrected(spark: SparkSession, source: Source, target: str | None = None) -> DataFrame:
    """Locations with the district replaced by a 64-bit area id, published in ``target`` together
    with the areas. Fails if an id has no area."""
    locations, areas = split_areas(open_v1(spark, source)["pd_locations"], "bigint")
    key = ForeignKey("pd_locations", "fk_area_id", "area_id", "pd_areas", "area_id")
    tables = {"pd_locations": locations, "pd_areas": areas}
    require_valid(violation_report(tables, [key]))
    return _published(spark, source, "numbered-areas", tables, target)["pd_locations"]


def purge_cancelled_orders(spark: SparkSession, source: Source, target: str | None = None) -> DataFrame:
    """Order lines left after cancelled orders (state exactly 'CANCEL', after closing
    executed orders) are deleted together with their lines.

    The remaining orders and lines are published in ``target``, with the table
    ``constraint_violations``: how many lines name an order that doesn't exist."""
    t = open_v1(spark, source)
    orders, lines = purge_cancelled(close_orders(t["pd_orders"]), t["pd_order_details"])
    tables = {"pd_orders": orders, "pd_order_details": lines}
    key = ForeignKey("pd_order_details", "fk_order_id", "order_id", "pd_orders", "order_id")
    report = {"constraint_violations": violation_report(tables, [key])}
    return _published(spark, source, "purged-orders", tables | report, target)["pd_order_details"]
