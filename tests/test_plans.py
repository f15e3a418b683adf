"""Physical plan shapes: join strategies, pushdown, pruning and map-side top-1."""

from sluice.operators import fold
from sluice.operators.changes import upsert
from sluice.operators.dedupe import newest_per_key
from sluice.plans import analytics, profiling
from sluice.plans.gold import monthly_category, sales_detail
from sluice.plans.silver import SilverBuild
from sluice.retail import ORDER_ITEMS, ORDERS
from sluice.sources.raw import bronze_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_join_keeps_lines_in_place(spark, small_dir):
    plan = _plan(analytics.item_product_join_broadcast(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    top = plan.split("BroadcastHashJoin", 1)[0]
    assert "SortMergeJoin" not in top


def test_sort_merge_join_is_salted(spark, small_dir):
    plan = _plan(analytics.item_product_join_sort_merge(spark, small_dir))
    assert "SortMergeJoin [product_id" in plan and "__salt" in plan


def test_delivery_filter_reaches_scan(spark, small_dir):
    plan = _plan(bronze_rows(spark, small_dir, ORDERS, only=3))
    assert "PushedFilters: [IsNotNull(batch_seq), EqualTo(batch_seq,3)]" in plan


def test_projection_is_pruned(spark, small_dir):
    plan = _plan(profiling.key_skew_profile(spark, small_dir))
    assert "ReadSchema: struct<product_id:bigint>" in plan


def test_newest_row_is_cut_before_the_shuffle(spark, small_dir):
    df = newest_per_key(bronze_rows(spark, small_dir, ORDERS), ["order_id"], ORDERS.silver_columns)
    plan = _plan(df)
    assert "WindowGroupLimit" in plan and "Partial" in plan
    partial = plan.index("Partial")
    assert plan.rfind("Exchange", 0, partial) != -1


def test_gold_broadcasts_products_only(spark, tiny_dir):
    """With size-based broadcasting off (as for large tables), only the bounded product table is
    broadcast; orders-customers and lines-orders stay sort-merge joins."""
    from sluice.plans.gold import sales_detail
    s = analytics.GoldBuild(spark, tiny_dir).silver
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(sales_detail(s.customers, s.products, s.orders, s.order_items, s.max_broadcast_rows,
                                  s.product_bound))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    top = plan.split("\n")
    joins = [line for line in top if "Join" in line and ("SortMergeJoin" in line or "BroadcastHashJoin" in line)]
    assert any("BroadcastHashJoin [product_id" in j for j in joins)
    assert any("SortMergeJoin [order_id" in j for j in joins)
    assert any("SortMergeJoin [customer_id" in j for j in joins)


def test_silver_lines_take_three_shuffles(spark, tiny_dir):
    """Without broadcasts by size: the lines' two ids by line, to find those that moved to another order, then the
    lines and the orders' spans by order. Joins of the lines with orders need no further one."""
    build = SilverBuild(spark, tiny_dir)
    build.order_fold, build.product_bound, build._item_parts  # stored or counted apart from the lines' plan
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(build.order_items)
        joined = _plan(build.order_items.join(build.order_fold.select("order_id"), "order_id"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    moved = _plan(fold.moved_keys(build.valid(ORDER_ITEMS), "order_item_id", "order_id"))
    assert moved.count("Exchange hashpartitioning(order_item_id") == 1 and "discount_pct" not in moved.split("Exchange")[0]
    assert plan.count("Exchange hashpartitioning(order_item_id") == 0
    assert plan.count("Exchange hashpartitioning(order_id") == 2
    assert joined.count("Exchange hashpartitioning(order_id") == 3  # and the joined orders


def test_order_lookup_reads_only_its_orders(spark, tiny_dir):
    rows = SilverBuild(spark, tiny_dir, order_ids=(100, 102, 102)).bronze(ORDERS)
    assert "PushedFilters: [In(order_id, [100,102])]" in _plan(rows)
    found = analytics.order_lookup(spark, tiny_dir, (100, 102, 102, 7)).collect()
    assert sorted((r.order_id, r.order_status, r.batch_seq) for r in found) == [(100, "Completed", 1), (102, "Completed", 2)]


def test_growing_tables_are_never_broadcast(spark, tiny_dir):
    """However few bytes they seem to take, orders and customers are not shipped whole to the driver and every task."""
    s = analytics.GoldBuild(spark, tiny_dir).silver
    plan = _plan(sales_detail(s.customers, s.products, s.orders, s.order_items, s.max_broadcast_rows, s.product_bound))
    assert "SortMergeJoin [order_id" in plan and "SortMergeJoin [customer_id" in plan and "BroadcastHashJoin [product_id" in plan
    assert "BroadcastHashJoin [order_id" not in plan and "BroadcastHashJoin [customer_id" not in plan
    changed = upsert(s.customers, s.customers, "customer_id", check=False, large_source=True)
    assert "BroadcastHashJoin [customer_id" not in _plan(changed)


def test_distinct_orders_are_shuffled_without_sums(spark, tiny_dir):
    """Each order of each month and category is shuffled to be counted, but only as its id."""
    plan = _plan(monthly_category(analytics.GoldBuild(spark, tiny_dir).detail)).split("\n")
    at = [i for i, line in enumerate(plan) if "Exchange hashpartitioning(order_month" in line and "order_id" in line]
    assert at and all("functions=[]" in plan[i + 1] for i in at)


def test_settled_lines_are_shuffled_once(spark, tiny_dir):
    """Silver lines and refused candidates come from one shuffle of the lines, and are the same as when built apart."""
    build, apart = SilverBuild(spark, tiny_dir), SilverBuild(spark, tiny_dir)
    build.order_fold, build.product_bound, build._item_parts
    keep, written = build._keep, []
    build._keep = lambda name, df: (written.append(df), keep(name, df))[1]
    build.settle_items()
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # a plan shows what it reuses only so
    try:
        plan = _plan(written[0].select("*"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    lines = [line for line in plan.split("\n") if "Exchange hashpartitioning(order_id" in line and "REPARTITION_BY_COL" in line]
    assert len([line for line in lines if "Reused" not in line]) == len(build._item_parts)
    for name in ("order_items", "unmatched_items"):
        columns = getattr(build, name).columns
        assert sorted(map(str, getattr(build, name).collect())) == sorted(map(str, getattr(apart, name).select(*columns).collect()))
    assert build.unmatched_items.count() > 0


def test_many_products_are_never_broadcast(spark, tiny_dir):
    """Beyond the given number of products Gold shuffles them, however few bytes their file takes."""
    s = analytics.GoldBuild(spark, tiny_dir).silver
    plan = _plan(sales_detail(s.customers, s.products, s.orders, s.order_items, max_broadcast_rows=1, product_bound=2))
    assert "SortMergeJoin [product_id" in plan
