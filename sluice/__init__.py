"""sluice: turn raw, dirty retail deliveries into trustworthy analytics tables on Spark.

Deliveries land as raw rows (customers, products, orders, order lines). sluice keeps them
append-only with lineage (Bronze), cleans and validates them against declarative rules,
quarantines rejects with one reason, enforces foreign keys, upserts the newest valid row per
business key (Silver), derives exact-decimal sales tables (Gold) and reconciles every layer.

Every operator is a DataFrame -> DataFrame function on stock Spark; I/O stays at the edges.
"""

__version__ = "0.1.0"
