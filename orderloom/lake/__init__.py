"""Data lake: JSON Lines extracts of recent orders, their validation and compaction to Parquet."""
