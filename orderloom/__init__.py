"""Orderloom: a shop's order data on Spark, from the staging queue to the dashboard.

Staged orders are loaded into a Data Vault, flattened into an order mart, archived as JSON Lines
and compacted into Parquet. Reports, models and streams are built on those stores.
"""

__version__ = "0.1.0"
