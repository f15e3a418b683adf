"""Table maintenance on Silver: merging the customer change feed, checked appends, schema
evolution, load history, time travel and the comparisons that audit them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.operators import changes, fold
from sluice.operators.dedupe import first_by, newest_per_key
from sluice.operators.quality import valid_rows
from sluice.plans.silver import SilverBuild
from sluice.retail import CUSTOMER_UPDATE_COLUMNS, CUSTOMER_UPDATES, CUSTOMERS, LINEAGE, ORDERS, PRODUCTS
from sluice.session import fresh_dir
from sluice.sources.files import write_parquet_and_read
from sluice.sources.named_table import NamedTable
from sluice.sources.raw import bronze_rows, customer_update_rows, read_table

UPDATED_CUSTOMER_COLUMNS = [*CUSTOMER_UPDATE_COLUMNS, *LINEAGE]
CUSTOMER_BUSINESS = ["customer_name", "email", "city", "state", "signup_date", "segment"]
ORDER_BUSINESS = ["order_id", "customer_id", "order_date", "order_status", "sales_channel"]


def valid_customer_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change-feed rows cleaned and validated by the customer rules, with source_system."""
    return valid_rows(customer_update_rows(spark, base_dir), CUSTOMER_UPDATES)


def customer_update_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest valid change per customer (the merge source: one row per key)."""
    return newest_per_key(valid_customer_updates(spark, base_dir), ["customer_id"], UPDATED_CUSTOMER_COLUMNS)


def upsert_customer_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the change feed into Silver customers by customer id; source_system is added to
    the table schema. The source is checked for null and repeated keys first."""
    target = SilverBuild(spark, base_dir).customers
    source = customer_update_source(spark, base_dir)
    merged = changes.upsert(target, source, "customer_id", UPDATED_CUSTOMER_COLUMNS)
    return write_parquet_and_read(merged, fresh_dir(spark, "silver_customers_merged"))


def append_customer_updates_checked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Try to append the cleaned change feed to Silver customers. The feed carries
    source_system, which the table lacks, so the append is refused and nothing is written;
    the table is returned as it stands."""
    target = SilverBuild(spark, base_dir).customers
    source = CUSTOMERS.clean(customer_update_rows(spark, base_dir)).select(*UPDATED_CUSTOMER_COLUMNS)
    try:
        appended = changes.append_checked(target, source)
    except changes.SchemaMismatchError:
        return target
    return appended


def evolve_customer_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add the change feed's new column to Silver customers, as a new table version, with no
    rows added or changed."""
    target = SilverBuild(spark, base_dir).customers
    source = customer_update_rows(spark, base_dir)
    evolved = changes.evolve_schema(target, source.select(*UPDATED_CUSTOMER_COLUMNS))
    return write_parquet_and_read(evolved, fresh_dir(spark, "silver_customers_v1"))


def customer_load_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Version history under the change-feed merges: version 0 is the initial write of Silver
    customers; each update delivery with a valid row is one MERGE version with its counts."""
    target_keys = SilverBuild(spark, base_dir).customers.select("customer_id")
    updates = valid_customer_updates(spark, base_dir).select("customer_id", "batch_seq").distinct()
    first_merge = updates.groupBy("customer_id").agg(F.min("batch_seq").alias("first_merge"))
    # A key enters the table at version 0 when Silver has it, else at its first merge.
    entered = first_merge.join(target_keys.withColumn("in_target", F.lit(True)), "customer_id", "left")
    per_key = updates.join(entered, "customer_id").withColumn(
        "is_insert", F.col("in_target").isNull() & (F.col("batch_seq") == F.col("first_merge")))
    merges = per_key.groupBy("batch_seq").agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.count_if("is_insert").alias("inserted"),
    ).withColumn("updated", F.col("source_rows") - F.col("inserted"))
    initial = target_keys.agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy("batch_seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merges = merges.crossJoin(initial).withColumn("output_rows", F.col("n") + F.sum("inserted").over(w))
    merges = merges.select(
        F.col("batch_seq").alias("version"), F.lit("MERGE").alias("operation"), "source_rows", "inserted",
        "updated", (F.col("output_rows") - F.col("inserted") - F.col("updated")).alias("copied"), "output_rows")
    version0 = initial.select(F.lit(0).alias("version"), F.lit("WRITE").alias("operation"),
                              F.col("n").alias("source_rows"), F.col("n").alias("inserted"),
                              F.lit(0).cast("bigint").alias("updated"), F.lit(0).cast("bigint").alias("copied"),
                              F.col("n").alias("output_rows"))
    return version0.unionByName(merges).select(F.col("version").cast("int"), "operation", "source_rows",
                                               "inserted", "updated", "copied", "output_rows")


def customer_version_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose email, city or segment differ (non-null values) before and after the
    change-feed merge."""
    old = SilverBuild(spark, base_dir).customers
    new = upsert_customer_updates(spark, base_dir)
    return changes.version_diff(old, new, "customer_id", ["email", "city", "segment"])


def customer_change_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inserts, deletes and updates between Silver customers before and after the merge."""
    old = SilverBuild(spark, base_dir).customers
    new = upsert_customer_updates(spark, base_dir)
    return changes.change_set(old, new, "customer_id", CUSTOMER_BUSINESS)


def table_diff_between_loads(spark: SparkSession, base_dir: str, before: int = 26, after: int = 27) -> DataFrame:
    """Business-value differences of Silver orders between two loads, both directions."""
    b = SilverBuild(spark, base_dir, before).orders.select(*ORDER_BUSINESS)
    a = SilverBuild(spark, base_dir, after).orders.select(*ORDER_BUSINESS)
    return changes.table_diff(b, a)


def order_status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often Silver order statuses changed between consecutive loads.

    The Silver row of an order changes exactly when one of its versions is written, so the
    transitions are the status changes between consecutive written versions of each order."""
    folded = SilverBuild(spark, base_dir).order_fold.filter(F.col(fold.ACCEPTED).isNotNull())
    w = Window.partitionBy("order_id").orderBy("batch_seq")
    steps = folded.select("order_id", F.lag("order_status").over(w).alias("from_status"),
                          F.col("order_status").alias("to_status"),
                          F.lag("batch_seq").over(w).alias("prev_seq"))
    changed = steps.filter(F.col("prev_seq").isNotNull() & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return changed.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


def product_price_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """List-price changes of each product across deliveries, from its valid catalogue rows."""
    valid = valid_rows(bronze_rows(spark, base_dir, PRODUCTS), PRODUCTS)
    per_delivery = first_by(valid, ["product_id", "batch_seq"],
                            [F.col("ingested_at").desc(),
                             *[F.col(c).asc_nulls_first() for c in PRODUCTS.silver_columns
                               if c not in ("batch_seq", "ingested_at")]])
    w = Window.partitionBy("product_id").orderBy("batch_seq")
    with_prev = per_delivery.select("product_id", "batch_seq", F.lag("list_price").over(w).alias("old_list_price"),
                                    F.col("list_price").alias("new_list_price"))
    return with_prev.filter(F.col("old_list_price").isNotNull()
                            & (F.col("old_list_price") != F.col("new_list_price")))


def silver_customers_dedupe_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Single-batch order of work: newest row per key first (valid or not, null keys as one
    key), then validate - a bad newest row hides an older good one."""
    from sluice.operators.quality import REASON, tag
    tagged = tag(bronze_rows(spark, base_dir, CUSTOMERS), CUSTOMERS)
    order_cols = [*CUSTOMERS.silver_columns, "signup_date_raw"]
    newest = newest_per_key(tagged, ["customer_id"], order_cols)
    return newest.filter(F.col(REASON).isNull() & F.col("customer_id").isNotNull()).select(*CUSTOMERS.silver_columns)


def late_orders(spark: SparkSession, base_dir: str, min_days: int = 21) -> DataFrame:
    """Silver orders first delivered more than ``min_days`` after their order date."""
    silver = SilverBuild(spark, base_dir).orders.select("order_id", "order_date")
    first = (read_table(spark, base_dir, ORDERS.raw_table).filter(F.col("order_id").isNotNull())
             .groupBy("order_id").agg(F.min("batch_seq").alias("first_batch_seq")))
    manifest = F.broadcast(read_table(spark, base_dir, "deliveries")
                           .select(F.col("batch_seq").alias("first_batch_seq"),
                                   F.to_date(F.col("delivered_at")).alias("delivered_on")))
    out = silver.join(first, "order_id").join(manifest, "first_batch_seq")
    out = out.withColumn("days_late", F.datediff("delivered_on", "order_date"))
    return out.filter(F.col("days_late") > min_days).select("order_id", "order_date", "first_batch_seq", "days_late")


def customer_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer dimension history (type 2): every distinct version of each customer's business
    values with the deliveries it was current for. ``valid_from_seq`` is the delivery whose row
    started the version, ``valid_to_seq`` the last delivery it was current (null while current).
    Filtering to valid_from_seq <= k and (valid_to_seq is null or >= k) gives Silver customers as
    of delivery k, on business columns."""
    build = SilverBuild(spark, base_dir)
    versions = fold.versions(build.valid(CUSTOMERS), "customer_id", CUSTOMERS.silver_columns)
    w = Window.partitionBy("customer_id").orderBy("batch_seq")
    values = F.struct(*CUSTOMER_BUSINESS)
    starts = versions.withColumn("__starts", ~F.coalesce(F.lag(values).over(w).eqNullSafe(values), F.lit(False)))
    changes_only = starts.filter(F.col("__starts"))
    out = changes_only.withColumn("valid_to_seq", F.lead("batch_seq").over(w) - 1)
    return out.select("customer_id", *CUSTOMER_BUSINESS, F.col("batch_seq").alias("valid_from_seq"),
                      F.col("valid_to_seq").cast("int"), F.col("valid_to_seq").isNull().alias("is_current"),
                      "ingested_at", "source_file", "batch_id")


def orders_without_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completeness check: Silver orders after the last delivery that have no Silver order line,
    with the delivery that wrote them (lines refused or never sent)."""
    s = SilverBuild(spark, base_dir)
    return s.orders.join(s.order_items.select("order_id"), "order_id", "left_anti").select(*s.orders.columns)


def _version_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: keys that are new in ``after``, and keys of both versions with another value in any column."""
    columns = [c for c in after.columns if c != "customer_id"]
    row = lambda df: F.struct(*(F.col(c) if c in df.columns else F.lit(None).cast(after.schema[c].dataType).alias(c) for c in columns))
    both = after.select("customer_id", row(after).alias("new")).join(before.select("customer_id", row(before).alias("old")), "customer_id", "left")
    return both.agg(F.count_if(F.col("old").isNull()).alias("inserted"),
                    F.count_if(F.col("old").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))).alias("changed_rows"))


def customer_table_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep Silver customers as a named table through a new column and two merges of the same change feed, and
    report what each version holds and changed."""
    table = NamedTable(spark, "silver_customers", fresh_dir(spark, "customer-versions"))
    table.overwrite(SilverBuild(spark, base_dir).customers)
    source = write_parquet_and_read(customer_update_source(spark, base_dir).select(*UPDATED_CUSTOMER_COLUMNS),
                                    fresh_dir(spark, "customer-changes"))
    table.add_columns(source)
    table.merge(source, "customer_id")
    table.merge(source, "customer_id")

    reports, none = [], F.lit(0).cast("long")
    for v in table.versions():
        rows, operation = table.read(v), table.operation(v)
        report = rows.agg(F.count(F.lit(1)).alias("output_rows"))
        if v == 0:
            report = report.withColumns({"inserted": none, "updated": none, "changed_rows": none})
        else:
            before = table.read(v - 1)
            merged = source.join(before, "customer_id", "left_semi") if operation == "MERGE" else source.limit(0)
            report = report.crossJoin(_version_changes(before, rows)).crossJoin(merged.agg(F.count(F.lit(1)).alias("updated")))
        reports.append(report.select(F.lit(v).alias("version"), F.lit(operation).alias("operation"),
                                     F.array(*map(F.lit, rows.columns)).alias("column_names"), "output_rows", "inserted", "updated", "changed_rows"))
    return reduce(DataFrame.union, reports)
