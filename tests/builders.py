"""Small V1 databases built in the test from literal rows (all values made up for tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from dostavka.sources.schemas import RAW_SCHEMAS

D = Decimal


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def database(spark: SparkSession, **rows: list[tuple]) -> dict[str, DataFrame]:
    """The raw tables; tables not given are empty. Keys are table names without the
    ``pd_`` prefix (``products=[...]``)."""
    out = {}
    for name, schema in RAW_SCHEMAS.items():
        data = rows.get(name.removeprefix("pd_"), [])
        out[name] = spark.createDataFrame(data, schema)
    return out


CATEGORIES = [(1, "Пицца"), (2, "Десерты"), (3, "Напитки"), (4, "Сэндвич-роллы")]


def product(pid, price, category=1, hot="0", vegan="0", name=None, description="тесто"):
    return (pid, name or f"Товар {pid}", description, category, D(str(price)) if price is not None else None, hot, vegan)


def order(oid, placed="2000-05-10 12:00:00", due="2000-05-10 13:00:00", done=None, state="END",
          cust=1, emp=1, loc=1):
    return (oid, cust, emp, loc, ts(placed), ts(due) if due else None, ts(done) if done else None, state)
