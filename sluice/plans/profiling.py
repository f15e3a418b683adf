"""Profiling jobs over the raw deliveries and the layers built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.operators import profile
from sluice.operators.aggregates import key_profile, row_counts
from sluice.operators.quality import REASON, tag
from sluice.plans.gold import joined_lines, monthly_category, sales_detail
from sluice.plans.silver import SilverBuild
from sluice.retail import CUSTOMER_UPDATES_TABLE, CUSTOMERS, ENTITIES, LISTED_VALUES, ORDER_ITEMS, ORDERS, PRODUCTS
from sluice.session import fresh_dir
from sluice.sources.files import write_parquet_and_read
from sluice.sources.raw import bronze_rows, deliveries, read_table


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def distinct_key_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per entity: raw rows, distinct non-null keys and rows with a null key."""
    parts = [key_profile(read_table(spark, base_dir, e.raw_table).select(e.key), e.key)
             .select(F.lit(e.name).alias("entity"), "rows", "distinct_keys", "null_keys") for e in ENTITIES]
    return _union(parts)


def duplicate_rows_by_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per entity and delivery: rows, exact repeats, null keys and repeated keys (uncleaned)."""
    parts = []
    for e in ENTITIES:
        raw = read_table(spark, base_dir, e.raw_table)
        prof = profile.repeat_profile(raw, e.key, ["batch_seq"])
        parts.append(prof.select(F.lit(e.name).alias("entity"), "batch_seq", "rows", "exact_repeats",
                                 "null_keys", "repeated_keys"))
    return _union(parts)


def repeated_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliveries that repeat an earlier delivery's batch_id, and whether all five raw tables
    hold the same bag of rows for both (lineage columns aside, nulls equal)."""
    manifest = deliveries(spark, base_dir).select("batch_seq", "batch_id")
    w = Window.partitionBy("batch_id").orderBy("batch_seq")
    pairs = (manifest.withColumn("earlier_batch_seq", F.lag("batch_seq").over(w))
             .filter(F.col("earlier_batch_seq").isNotNull()))
    this = F.broadcast(pairs.select(F.col("batch_seq").alias("pair_seq"), F.col("batch_seq").alias("__seq")))
    prev = F.broadcast(pairs.select(F.col("batch_seq").alias("pair_seq"), F.col("earlier_batch_seq").alias("__seq")))
    differing = []
    for table in [*[e.raw_table for e in ENTITIES], CUSTOMER_UPDATES_TABLE]:
        raw = read_table(spark, base_dir, table)
        values = [c for c in raw.columns if c not in ("batch_seq", "source_file", "landed_at")]
        a = raw.join(this, raw["batch_seq"] == this["__seq"]).select("pair_seq", *values)
        b = raw.join(prev, raw["batch_seq"] == prev["__seq"]).select("pair_seq", *values)
        diff = a.exceptAll(b).unionByName(b.exceptAll(a)).select("pair_seq").distinct()
        differing.append(diff)
    bad = _union(differing).distinct().withColumn("__differs", F.lit(True))
    out = pairs.join(bad, pairs["batch_seq"] == bad["pair_seq"], "left")
    return out.select("batch_seq", "batch_id", "earlier_batch_seq",
                      F.col("__differs").isNull().alias("identical"))


def key_skew_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and share of rows per product id in the raw order lines, largest first."""
    raw = read_table(spark, base_dir, ORDER_ITEMS.raw_table).select("product_id")
    return profile.key_skew(raw, "product_id").orderBy(F.col("row_count").desc(), F.col("product_id").asc_nulls_first())


def hottest_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product id with the most raw order-line rows (ties: smallest id, null first)."""
    raw = read_table(spark, base_dir, ORDER_ITEMS.raw_table).select("product_id")
    skew = profile.key_skew(raw, "product_id")
    return skew.orderBy(F.col("row_count").desc(), F.col("product_id").asc_nulls_first()).limit(1)


def approx_key_skew_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product ids holding at least 1% of raw order lines, with estimated counts (error at most
    0.1% of rows), from a sketch of bounded size."""
    raw = read_table(spark, base_dir, ORDER_ITEMS.raw_table).select("product_id")
    return profile.heavy_hitters(raw, "product_id", min_share=0.01, error=0.001)


def reject_rate_by_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per entity and delivery: raw rows, rows failing a rule, and the failing share."""
    parts = []
    for e in ENTITIES:
        tagged = tag(bronze_rows(spark, base_dir, e), e)
        parts.append(tagged.groupBy("batch_seq").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col(REASON).isNotNull()).alias("rule_rejects"))
            .select(F.lit(e.name).alias("entity"), "batch_seq", "rows", "rule_rejects",
                    (F.col("rule_rejects") / F.col("rows")).cast("double").alias("reject_share")))
    return _union(parts)


def reject_cascade(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each customer id behind order rejects of the last load: the orders and order lines
    it takes with it, and whether any raw row had that id (so it was only invalid)."""
    s = SilverBuild(spark, base_dir)
    orders = s.unmatched_orders.select("order_id", "customer_id")
    items = s.unmatched_items.filter(F.col(REASON) == F.lit("unknown_order_id")).select("order_id")
    per_order = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_items"))
    joined = orders.join(per_order, "order_id", "left")
    per_customer = joined.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders_rejected"),
        F.coalesce(F.sum("n_items"), F.lit(0)).cast("bigint").alias("items_rejected"))
    seen = (read_table(spark, base_dir, CUSTOMERS.raw_table).select("customer_id")
            .filter(F.col("customer_id").isNotNull()).distinct().withColumn("customer_seen", F.lit(True)))
    out = per_customer.join(seen, "customer_id", "left")
    return out.select("customer_id", "orders_rejected", "items_rejected",
                      F.coalesce(F.col("customer_seen"), F.lit(False)).alias("customer_seen"))


def recovered_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver orders and lines written at a later delivery than the one they arrived in,
    because their parent arrived later."""
    s = SilverBuild(spark, base_dir)
    parts = []
    for e, frame in ((ORDERS, s.orders_with_acceptance()), (ORDER_ITEMS, s.order_items_with_acceptance())):
        parts.append(frame.filter(F.col("accepted_seq") > F.col("batch_seq")).select(
            F.lit(e.name).alias("entity"), F.col(e.key).alias("record_key"),
            F.col("batch_seq").alias("arrived_batch_seq"), F.col("accepted_seq").cast("int").alias("accepted_batch_seq")))
    return _union(parts)


def categorical_value_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct cleaned values of the categorical Silver columns, with counts and whether each
    is a listed value."""
    s = SilverBuild(spark, base_dir)
    columns = {
        "segment": s.customers.select("segment"),
        "order_status": s.orders.select("order_status"),
        "sales_channel": s.orders.select("sales_channel"),
        "category": s.products.select("category"),
    }
    return profile.value_profile(columns, LISTED_VALUES)


def stage_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of every layer after all deliveries, and the line count before and after the
    Gold joins."""
    s = SilverBuild(spark, base_dir).settle_items().store(CUSTOMERS, PRODUCTS, ORDERS)
    rejects = write_parquet_and_read(s.rejects(), fresh_dir(spark, "rejects"))
    detail = write_parquet_and_read(sales_detail(s.customers, s.products, s.orders, s.order_items),
                                    fresh_dir(spark, "gold_sales_detail"))
    tables: dict[str, DataFrame] = {}
    for e in ENTITIES:
        tables[f"bronze_{e.name}"] = read_table(spark, base_dir, e.raw_table)
    for e in ENTITIES:
        tables[f"silver_{e.name}"] = s.table(e.name)
    for e in ENTITIES:
        tables[f"rejects_{e.name}"] = rejects.filter(F.col("entity") == F.lit(e.name))
    tables["gold_joined"] = joined_lines(s.customers, s.products, s.orders, s.order_items, exclude_cancelled=False)
    tables["gold_sales_detail"] = detail
    tables["gold_monthly_category"] = monthly_category(detail)
    return row_counts(tables)
