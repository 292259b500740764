"""dostavka: order and delivery analytics for a pizza delivery service on Apache Spark.

The library reads the service's seven raw tables (the V1 state), migrates them to the
normalized V2 state, checks the declared integrity rules, and builds catalog, pricing,
order, revenue and courier reports. Every report is a lazy DataFrame plan; Spark's
optimizer chooses join strategies, pushes filters into the Parquet scan and prunes columns.

Packages:

- ``sources``: table schemas, reading with schema checks, publishing written table sets.
- ``functions``: column expressions (names, money rounding, month names, percents).
- ``operators``: reusable relational building blocks (updates, deletes, surrogate keys,
  normalization, integrity checks, hierarchy walks, bought-together baskets).
- ``plans``: the reports and the migration, one function per report.
- ``streaming``: incremental versions of two reports over appended files.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
