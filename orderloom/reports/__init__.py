"""Dashboard metrics for cities, customers and products."""
