"""orderlake: raw order feeds to customer analytics, as Spark DataFrame jobs.

Layers follow the medallion layout: raw feeds are landed unchanged as bronze
tables with lineage, typed, validated and deduplicated into a silver star
schema (order-line fact, customer, product and calendar dimensions), and
summarised into gold per-customer behaviour features.

Every operator takes and returns DataFrames (or Columns) and triggers no
action; only the job modules in ``orderlake.plans`` and ``orderlake.streaming``
read or write storage.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
