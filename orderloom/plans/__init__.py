"""Jobs that span multiple data stores: the ingestion cycle and the city statistics refresh."""
