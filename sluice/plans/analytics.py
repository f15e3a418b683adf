"""Sales analytics over Gold and Silver, as jobs of (spark, base_dir).

``base_dir`` is a folder holding the raw delivery tables. Each job builds Silver and Gold as
they stand after the last delivery, writes the Gold detail once (cutting the lineage), and
computes its result from the written detail. Results that are meant to be kept are written as
Parquet to a fresh folder and returned as read back.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sluice.functions.dates import month_key
from sluice.functions.measures import exact_sum
from sluice.operators import aggregates as agg
from sluice.operators.joins import broadcast_join, salted_sort_merge_join
from sluice.operators.windows import growth_over_previous, rank_all, top_n_per_group
from sluice.plans.gold import monthly_category, sales_detail
from sluice.plans.silver import SilverBuild
from sluice.retail import ENTITIES, ORDER_ITEMS, PRODUCTS
from sluice.session import fresh_dir
from sluice.sources.files import sql_over_views, write_parquet_and_read
from sluice.sources.named_table import NamedTable

ITEM_PRODUCT_COLUMNS = ["order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount_pct",
                        "product_name", "category", "brand", "cost_price", "list_price"]


class GoldBuild:
    """Silver after the last delivery plus the written Gold tables, built once per job."""

    def __init__(self, spark: SparkSession, base_dir: str, upto: int | None = None):
        self.spark = spark
        self.silver = SilverBuild(spark, base_dir, upto)
        self.out = fresh_dir(spark, "gold")

    @cached_property
    def lines(self) -> DataFrame:
        """The Gold detail as a plan, for a job that aggregates it once."""
        s = self.silver
        return sales_detail(s.customers, s.products, s.orders, s.order_items, s.max_broadcast_rows, s.product_bound)

    @cached_property
    def detail(self) -> DataFrame:
        """The Gold detail written as a table (for reuse and as the monthly aggregate's input)."""
        return write_parquet_and_read(self.lines, f"{self.out}/gold_sales_detail")

    @cached_property
    def monthly(self) -> DataFrame:
        return write_parquet_and_read(monthly_category(self.detail), f"{self.out}/gold_monthly_category")


def _kept(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    return write_parquet_and_read(df, fresh_dir(spark, name))


def gold_sales_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line-level sales fact of all non-cancelled Silver lines with exact decimal measures."""
    gold = GoldBuild(spark, base_dir)
    return _published(gold, "gold_sales_detail", gold.detail)


def _published(gold: GoldBuild, name: str, table: DataFrame) -> DataFrame:
    """Make a table that was written by the build the newest version of the shared table ``name``."""
    NamedTable(gold.spark, name).publish(f"{gold.out}/{name}", table.schema)
    return table


def gold_monthly_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct orders, units, gross and net sales and profit per month and category,
    aggregated from the written detail (no second join)."""
    gold = GoldBuild(spark, base_dir)
    return _published(gold, "gold_monthly_category", gold.monthly)


def monthly_category_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return _kept(agg.monthly_category_sales(GoldBuild(spark, base_dir).lines), spark, "monthly_category_sales")


# The monthly category sales query in Spark SQL over the four Silver tables as named views.
MONTHLY_CATEGORY_SALES_SPARK_SQL = """
WITH lines AS (
  SELECT i.order_id,
         date_format(o.order_date, 'yyyy-MM') AS order_month,
         p.category,
         CAST(i.quantity * i.unit_price AS DECIMAL(18,4)) AS gross_sales,
         i.discount_pct,
         i.quantity,
         p.cost_price
  FROM silver_order_items i
  JOIN silver_orders o ON i.order_id = o.order_id
  JOIN silver_customers c ON o.customer_id = c.customer_id
  JOIN silver_products p ON i.product_id = p.product_id
  WHERE o.order_status != 'Cancelled'
), measured AS (
  SELECT order_id, order_month, category, quantity, cost_price, gross_sales,
         CAST(gross_sales - CAST(gross_sales * discount_pct / 100 AS DECIMAL(18,4)) AS DECIMAL(18,4)) AS net_sales
  FROM lines
)
SELECT order_month, category,
       COUNT(DISTINCT order_id) AS num_orders,
       CAST(SUM(net_sales) AS DECIMAL(28,4)) AS net_sales,
       CAST(SUM(CAST(net_sales - quantity * cost_price AS DECIMAL(18,4))) AS DECIMAL(28,4)) AS profit
FROM measured
GROUP BY order_month, category
"""


def monthly_category_sales_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly category sales query posed in SQL over the Silver tables registered as named
    views; it is compared with the DataFrame result. Differing rows are written to a table, which the
    error names."""
    gold = GoldBuild(spark, base_dir)
    s = gold.silver.store(*ENTITIES)
    views = {f"silver_{name}": s.table(name) for name in ("customers", "products", "orders", "order_items")}
    via_sql = _kept(sql_over_views(spark, views, MONTHLY_CATEGORY_SALES_SPARK_SQL), spark, "monthly_category_sales_sql")
    via_frames = agg.monthly_category_sales(gold.lines)
    differing = via_sql.exceptAll(via_frames).unionByName(via_frames.exceptAll(via_sql))
    path = fresh_dir(spark, "monthly_category_sales_differences")
    n = write_parquet_and_read(differing, path).count()
    if n:
        raise AssertionError(f"SQL and DataFrame results differ in {n} rows, written to {path}")
    return via_sql


def customer_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return _kept(agg.customer_summary(GoldBuild(spark, base_dir).lines), spark, "customer_summary")


def product_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return agg.product_revenue(GoldBuild(spark, base_dir).lines)


def top_products_per_category(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The n products with the highest net revenue per category (ties by product id)."""
    revenue = agg.product_revenue(GoldBuild(spark, base_dir).lines)
    top = top_n_per_group(revenue, ["category"], [F.col("revenue").desc(), F.col("product_id").asc()], n,
                          "product_rank")
    return _kept(top, spark, "top_products_per_category")


def monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return agg.monthly_sales(GoldBuild(spark, base_dir).lines)


def monthly_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-over-month growth of net sales against the previous month present."""
    monthly = agg.monthly_sales(GoldBuild(spark, base_dir).lines)
    out = growth_over_previous(monthly, "monthly_revenue", "order_month")
    return _kept(out.select("order_month", "monthly_revenue", "previous_month_sales", "monthly_growth"),
                 spark, "monthly_growth")


def monthly_growth_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    monthly = GoldBuild(spark, base_dir).lines.groupBy("category", "order_month").agg(exact_sum("net_sales"))
    return growth_over_previous(monthly, "net_sales", "order_month", group=["category"])


def monthly_segment_channel_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return agg.segment_channel_sales(GoldBuild(spark, base_dir).lines)


def sales_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return agg.sales_totals(GoldBuild(spark, base_dir).lines)


def approx_monthly_category_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    out = agg.approx_monthly_category_orders(GoldBuild(spark, base_dir).lines)
    return out.select("order_month", "category", "approx_num_orders", "net_sales")


# -- order selections ------------------------------------------------------------------------

def status_group() -> F.Column:
    return F.when(F.col("order_status").isin("Completed", "Shipped"), F.lit("FULFILLED")).otherwise(F.lit("OTHER"))


def select_recent_orders(orders: DataFrame, channels: tuple[str, ...] = ("Web", "Mobile"),
                         since: str = "2026-01-10") -> DataFrame:
    """Non-cancelled orders in the given channels dated on or after ``since`` (inclusive),
    with order_month and status_group."""
    kept = orders.filter((F.col("order_status") != F.lit("Cancelled"))
                         & F.col("sales_channel").isin(*channels)
                         & (F.col("order_date") >= F.lit(since).cast("date")))
    return kept.select("order_id", "customer_id", "order_date", "order_status", "sales_channel",
                       month_key("order_date").alias("order_month"), status_group().alias("status_group"))


def recent_web_mobile_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Select recent Web and Mobile orders, write them, read them back and check the count."""
    selection = select_recent_orders(SilverBuild(spark, base_dir).orders)
    path = fresh_dir(spark, "recent_web_mobile_orders")
    selected = Observation("selection")
    written = write_parquet_and_read(selection.observe(selected, F.count(F.lit(1)).alias("rows")), path)
    if written.count() != selected.get["rows"]:
        raise AssertionError("read-back row count differs from the selection's")
    return written


def order_status_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    orders = SilverBuild(spark, base_dir).orders
    return (orders.select(month_key("order_date").alias("order_month"), status_group().alias("status_group"))
            .groupBy("order_month", "status_group").agg(F.count(F.lit(1)).alias("orders")))


DEFAULT_LOOKUP_IDS = (20000001, 20000100, 20001000, 99999999999)


def order_lookup(spark: SparkSession, base_dir: str, ids: tuple[int, ...] = DEFAULT_LOOKUP_IDS) -> DataFrame:
    """Silver orders with these ids. Only their raw rows are read: the ids are pushed into the scan."""
    return SilverBuild(spark, base_dir, order_ids=ids).orders


# -- category volume and join strategies ------------------------------------------------------

def _lines_with_products_broadcast(s: SilverBuild) -> DataFrame:
    items = s.order_items.select("order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount_pct")
    products = s.products.select("product_id", "product_name", "category", "brand", "cost_price", "list_price")
    return broadcast_join(items, products, "product_id").select(*ITEM_PRODUCT_COLUMNS)


def item_product_join_broadcast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver lines joined to Silver products with the product table shipped to every task."""
    return _lines_with_products_broadcast(SilverBuild(spark, base_dir))


def item_product_join_sort_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same join with both sides shuffled and sorted by product id; hot products are
    split over several tasks by salting."""
    s = SilverBuild(spark, base_dir).store(ORDER_ITEMS, PRODUCTS)  # the lines are read again to find hot products
    items = s.order_items.select("order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount_pct")
    products = s.products.select("product_id", "product_name", "category", "brand", "cost_price", "list_price")
    return salted_sort_merge_join(items, products, "product_id", "order_item_id").select(*ITEM_PRODUCT_COLUMNS)


class CategoryVolume:
    """One computed category aggregate, kept (memory and disk) for several views, then released."""

    def __init__(self, spark: SparkSession, base_dir: str):
        lines = _lines_with_products_broadcast(SilverBuild(spark, base_dir))
        self.frame = agg.category_volume(lines)

    def __enter__(self) -> DataFrame:
        self.frame = self.frame.persist(StorageLevel.MEMORY_AND_DISK)
        return self.frame

    def __exit__(self, *exc) -> None:
        self.frame.unpersist()


def category_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return CategoryVolume(spark, base_dir).frame


def category_views(spark: SparkSession, base_dir: str, min_units: int = 10000) -> tuple[DataFrame, DataFrame]:
    """Categories ranked by revenue, and categories reaching ``min_units``, from one kept
    aggregate. Both views are materialised before the aggregate is released."""
    with CategoryVolume(spark, base_dir) as volume:
        ranked = rank_all(volume, [F.col("revenue").desc(), F.col("category").asc()], "revenue_rank")
        high = volume.filter(F.col("units") >= F.lit(min_units))
        ranked = _kept(ranked, spark, "category_volume_by_revenue")
        high = _kept(high, spark, "high_volume_categories")
    return ranked, high


def category_volume_by_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_views(spark, base_dir)[0]


def high_volume_categories(spark: SparkSession, base_dir: str, min_units: int = 10000) -> DataFrame:
    return category_views(spark, base_dir, min_units)[1]
