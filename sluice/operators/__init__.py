"""DataFrame -> DataFrame operators: deduplication, validation, folds, joins, aggregates,
windows, table changes, profiling and reconciliation."""
