"""Jobs about buying behaviour and how reported sales came about: cohorts, product pairs, sales by
the segment of the time, what each delivery changed, and control totals by month."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.dates import month_key
from sluice.functions.measures import SUMMED_MEASURE, exact_sum, with_sales_measures
from sluice.operators import fold
from sluice.operators.windows import top_n_per_group
from sluice.plans.analytics import GoldBuild
from sluice.plans.silver import SilverBuild
from sluice.retail import CUSTOMERS, ENTITIES
from sluice.session import fresh_dir
from sluice.sources.files import write_parquet_and_read
from sluice.sources.raw import deliveries


def _month_number(month: str) -> Column:
    """Months since year 0 of a yyyy-MM text."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")


def _or_zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast(SUMMED_MEASURE)


# -- cohorts -----------------------------------------------------------------------------------

def cohort_activity(detail: DataFrame) -> DataFrame:
    """Per month of first purchase and month of purchase: customers with a line, and net sales."""
    monthly = detail.groupBy("customer_id", "order_month").agg(exact_sum("net_sales"))
    first = F.min("order_month").over(Window.partitionBy("customer_id"))
    return monthly.withColumn("cohort_month", first).groupBy("cohort_month", "order_month").agg(
        F.count(F.lit(1)).alias("active_customers"), exact_sum("net_sales"))


def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many customers of each first-purchase month buy again in later months, and what they
    spend. Months in which nobody of a cohort bought are listed with zeros."""
    activity = write_parquet_and_read(cohort_activity(GoldBuild(spark, base_dir).lines), fresh_dir(spark, "cohort_activity"))
    activity = activity.withColumn("months_since", _month_number("order_month") - _month_number("cohort_month"))
    cohorts = activity.filter("months_since = 0").select("cohort_month", F.col("active_customers").alias("cohort_customers"))
    latest = activity.agg(F.max(_month_number("order_month")).alias("latest"))
    months = cohorts.crossJoin(latest).withColumn(  # one row of totals
        "months_since", F.explode(F.sequence(F.lit(0), F.col("latest") - _month_number("cohort_month"))))
    active = F.coalesce("active_customers", F.lit(0))
    return months.join(activity, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_customers", active.alias("active_customers"),
        (active / F.col("cohort_customers") * 100).alias("retention_pct"), _or_zero(F.col("net_sales")).alias("net_sales"))


# -- products bought together --------------------------------------------------------------------

def products_bought_together(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """For each product, the ``n`` other products most often bought in the same order, with the share
    of its orders that have both and the lift over chance. A pair is counted once per order and in
    one direction; counts are combined before they are shuffled, so a very common product is no
    hot spot."""
    baskets = GoldBuild(spark, base_dir).lines.select("order_id", "product_id").distinct()
    baskets = write_parquet_and_read(baskets, fresh_dir(spark, "baskets"))
    other = baskets.select("order_id", F.col("product_id").alias("other_product_id"))
    pairs = baskets.join(other, "order_id").filter("product_id < other_product_id").groupBy(
        "product_id", "other_product_id").agg(F.count(F.lit(1)).alias("orders_together"))
    both = F.array(F.struct("product_id", "other_product_id"),
                   F.struct(F.col("other_product_id").alias("product_id"), F.col("product_id").alias("other_product_id")))
    directed = pairs.select(F.explode(both).alias("pair"), "orders_together").select("pair.*", "orders_together")
    top = top_n_per_group(directed, ["product_id"], [F.col("orders_together").desc(), F.col("other_product_id").asc()],
                          n, "companion_rank")
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("orders"))
    total = baskets.agg(F.countDistinct("order_id").alias("all_orders"))
    rows = top.join(orders, "product_id").join(
        orders.select(F.col("product_id").alias("other_product_id"), F.col("orders").alias("other_orders")), "other_product_id").crossJoin(total)
    return rows.select("product_id", F.col("companion_rank").cast("int"), "other_product_id", "orders_together",
                       (F.col("orders_together") / F.col("orders")).alias("share_of_orders"),
                       (F.col("orders_together") * F.col("all_orders").cast("double") / (F.col("orders") * F.col("other_orders"))).alias("lift"))


# -- segment at the time of the order ---------------------------------------------------------------

def sales_by_segment_at_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly orders and net sales by the segment a customer had in the last delivery up to the order's
    date, so a later change of segment doesn't move earlier sales. Customers who arrived after
    their order count by their first segment."""
    gold = GoldBuild(spark, base_dir)
    orders = gold.lines.groupBy("order_id", "customer_id", "order_date", "order_month").agg(exact_sum("net_sales"))
    orders = write_parquet_and_read(orders, fresh_dir(spark, "order_sales"))

    delivered = deliveries(spark, base_dir).select("batch_seq", F.to_date("delivered_at").alias("delivered_on"))
    days = orders.select("order_date").distinct()  # days meet deliveries, both few, instead of orders
    known = days.join(F.broadcast(delivered), F.col("delivered_on") <= F.col("order_date")).groupBy("order_date").agg(
        F.max("batch_seq").alias("known_seq"))
    dated = orders.join(F.broadcast(known), "order_date", "left")

    versions = fold.versions(gold.silver.valid(CUSTOMERS), CUSTOMERS.key, CUSTOMERS.silver_columns)
    first = F.min("batch_seq").over(Window.partitionBy("customer_id"))
    versions = versions.select("customer_id", F.col("segment").alias("segment_at_order"), "batch_seq", fold.UNTIL,
                               (F.col("batch_seq") == first).alias("is_first"))
    at = F.coalesce("known_seq", F.lit(-1))
    current = (F.col("is_first") | (F.col("batch_seq") <= at)) & (F.col(fold.UNTIL).isNull() | (F.col(fold.UNTIL) >= at))
    placed = dated.join(versions.withColumnRenamed("customer_id", "version_of"), (F.col("customer_id") == F.col("version_of")) & current)
    return placed.groupBy("order_month", "segment_at_order").agg(F.count(F.lit(1)).alias("num_orders"), exact_sum("net_sales"))


# -- what each delivery changed -----------------------------------------------------------------------

def _spans(folded: DataFrame, key: str, columns: list[str], start: str, end: str) -> DataFrame:
    """Each Silver row a key ever had, with the first and last delivery after which it stood."""
    written = folded.filter(F.col(fold.ACCEPTED).isNotNull()).groupBy(key, "batch_seq", *[c for c in columns if c != key]).agg(
        F.min(fold.ACCEPTED).alias(start))
    following = F.lead(start).over(Window.partitionBy(key).orderBy("batch_seq"))
    return written.withColumn(end, following - 1).drop("batch_seq")


def line_sales_spans(s: SilverBuild) -> DataFrame:
    """(``order_item_id``, ``order_month``, ``net_sales``, ``since``, ``until``): what the sales detail said
    of each line, from which delivery to which (null: still)."""
    orders = _spans(s.order_fold, "order_id", ["order_date", "order_status"], "order_since", "order_until")
    items = _spans(s.item_fold, "order_item_id", ["order_id", "quantity", "unit_price", "discount_pct"], "item_since", "item_until")
    rows = items.join(orders.filter("order_status != 'Cancelled'"), "order_id").withColumns({
        "since": F.greatest("item_since", "order_since"), "until": F.least("item_until", "order_until")})
    rows = with_sales_measures(rows.filter("until is null or since <= until").withColumn("cost_price", F.lit(0)))
    return rows.select("order_item_id", month_key("order_date").alias("order_month"), "net_sales", "since", "until")


def monthly_sales_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each delivery changed every month's net sales: opening + added - removed + changed = closing.

    The history of each line follows from the versions of lines and orders, in one pass over all
    deliveries. A line that moves to another month is removed from one and added to the other."""
    line = Window.partitionBy("order_item_id", "order_month").orderBy("since")
    spans = line_sales_spans(SilverBuild(spark, base_dir)).withColumns({
        "before": F.when(F.lag("until").over(line) + 1 == F.col("since"), F.lag("net_sales").over(line)),
        "stays": F.coalesce(F.lead("since").over(line) == F.col("until") + 1, F.lit(False))})
    none = F.lit(0).cast("decimal(18,4)")
    added = F.struct(F.col("since").alias("batch_seq"), F.when(F.col("before").isNull(), F.col("net_sales")).otherwise(none).alias("added"),
                     none.alias("removed"), F.coalesce(F.col("net_sales") - F.col("before"), none).cast("decimal(18,4)").alias("changed"),
                     F.when(F.col("before").isNull(), 1).otherwise(0).alias("lines"))
    removed = F.struct((F.col("until") + 1).alias("batch_seq"), none.alias("added"), F.col("net_sales").alias("removed"), none.alias("changed"),
                       F.lit(-1).alias("lines"))
    events = spans.select("order_month", F.explode(F.array(added, F.when(F.col("until").isNotNull() & ~F.col("stays"), removed))).alias("e"))
    moves = events.filter("e is not null").select("order_month", "e.*").groupBy("batch_seq", "order_month").agg(
        exact_sum("added"), exact_sum("removed"), exact_sum("changed"), F.sum("lines").alias("lines"))
    moves = write_parquet_and_read(moves, fresh_dir(spark, "monthly_sales_moves"))

    grid = moves.select("order_month").distinct().crossJoin(F.broadcast(deliveries(spark, base_dir).select("batch_seq")))  # months by deliveries
    rows = grid.join(moves, ["batch_seq", "order_month"], "left").withColumns(
        {c: _or_zero(F.col(c)) for c in ("added", "removed", "changed")} | {"lines": F.coalesce("lines", F.lit(0))})
    so_far = Window.partitionBy("order_month").orderBy("batch_seq")
    rows = rows.withColumns({"moved": F.col("added") - F.col("removed") + F.col("changed"), "lines_after": F.sum("lines").over(so_far)})
    rows = rows.withColumn("closing_net_sales", F.sum("moved").over(so_far).cast(SUMMED_MEASURE))
    rows = rows.filter((F.col("lines_after") > 0) | (F.col("lines_after") - F.col("lines") > 0))
    return rows.select("batch_seq", "order_month", (F.col("closing_net_sales") - F.col("moved")).cast(SUMMED_MEASURE).alias("opening_net_sales"),
                       "added", "removed", "changed", "closing_net_sales")


# -- control totals ------------------------------------------------------------------------------------

LINE_TOLERANCE = Decimal("0.00005")  # the most that rounding to four decimals shifts a line


def control_totals(orders: DataFrame, items: DataFrame, products: DataFrame, detail: DataFrame, monthly: DataFrame,
                   tolerance: Decimal = LINE_TOLERANCE) -> DataFrame:
    """Gross sales, net sales and profit of each month in Silver, unrounded, beside both Gold tables. PASS
    when the Gold tables agree and differ from Silver by no more than ``tolerance`` a line (gross: not at all)."""
    exact = "decimal(38,6)"
    gross = (F.col("quantity") * F.col("unit_price")).cast("decimal(20,2)")
    net = gross * (F.lit(100) - F.col("discount_pct")).cast("decimal(5,2)") * F.lit(Decimal("0.01"))
    lines = items.select("order_id", "product_id", "quantity", "unit_price", "discount_pct").join(
        orders.filter("order_status != 'Cancelled'").select("order_id", month_key("order_date").alias("order_month")), "order_id").join(
        products.select("product_id", "cost_price"), "product_id")
    silver = lines.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(gross).cast(exact).alias("gross"), F.sum(net).cast(exact).alias("net"),
        F.sum(net - F.col("quantity") * F.col("cost_price")).cast(exact).alias("profit"))

    def by_measure(totals: DataFrame, columns: dict[str, str], name: str, *keep: str) -> DataFrame:
        """One row per month and measure instead of a column for each."""
        each = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(c).alias(name)) for m, c in columns.items()]))
        return totals.select("order_month", *keep, each.alias("m")).select("order_month", *keep, "m.*")

    gold = {"gross": "gross_sales", "net": "net_sales", "profit": "profit"}
    sums = [df.groupBy("order_month").agg(*[exact_sum(c) for c in gold.values()]) for df in (detail, monthly)]
    keys = ["order_month", "measure"]
    rows = by_measure(silver, {m: m for m in gold}, "silver_total", "lines").join(
        by_measure(sums[0], gold, "detail_total"), keys, "full").join(by_measure(sums[1], gold, "monthly_total"), keys, "full")
    rows = rows.select(*keys, F.coalesce("lines", F.lit(0)).alias("lines"), F.coalesce("silver_total", F.lit(0)).cast(exact).alias("silver_total"),
                       _or_zero(F.col("detail_total")).alias("detail_total"), _or_zero(F.col("monthly_total")).alias("monthly_total"))
    allowed = F.when(F.col("measure") == "gross", F.lit(0)).otherwise(F.col("lines") * F.lit(tolerance))
    right = (F.col("monthly_total") == F.col("detail_total")) & (F.abs(F.col("detail_total") - F.col("silver_total")) <= allowed)
    return rows.withColumn("status", F.when(right, "PASS").otherwise("FAIL"))


def control_totals_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reconcile Gold with Silver month by month, to locate a real difference behind the rounding."""
    gold = GoldBuild(spark, base_dir)
    s = gold.silver.store(*ENTITIES)
    return control_totals(s.orders, s.order_items, s.products, gold.detail, gold.monthly)
