"""The Data Vault model (two hubs, the order link and two satellites) and its queries."""
