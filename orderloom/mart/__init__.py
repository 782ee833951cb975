"""The order mart: one denormalized row per order, incremental sync, maintenance and revenue."""
