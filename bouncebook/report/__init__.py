"""Build the report from the raw tables: one enriched row per daily payment and per bounce."""
