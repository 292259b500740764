"""The reports and the migration of the delivery database.

- :mod:`dostavka.plans.selections`: catalog, staff and order selections on the raw tables.
- :mod:`dostavka.plans.migration`: price and state changes, normalization, purge; the V2
  state.
- :mod:`dostavka.plans.audits`: the 31 integrity rules of V2 and the publishing migration.
- :mod:`dostavka.plans.reports`: grouped order, revenue and courier reports on V2.
- :mod:`dostavka.plans.views`: the reports published as named views.
- :mod:`dostavka.plans.analytics`: courier, customer, district and basket analytics.
- :mod:`dostavka.plans.quality`: district spellings and order-state anomalies in the raw data.
- :mod:`dostavka.plans.risk`: a model of late deliveries.
"""
