"""Structured Streaming forms of the load: Bronze ingestion through the exactly-once Parquet
file sink, and delivery-ordered Silver and Gold maintenance through ``foreachBatch``."""
