"""Named jobs built from the operators: Silver, Gold, analytics, table changes, curation,
profiling, the per-delivery load and reconciliation."""
