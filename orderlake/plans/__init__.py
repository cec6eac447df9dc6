"""Composed jobs: the medallion refresh, incremental merges and named queries."""
