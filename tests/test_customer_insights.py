"""Buying behaviour and sales history against plain loops over the collected sales detail."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sluice.plans import customer_insights as insights
from sluice.plans.analytics import GoldBuild
from sluice.plans.silver import SilverBuild


@pytest.fixture(scope="module")
def states(spark, tiny_dir):
    """The sales detail and each customer's segment after every delivery."""
    out = {}
    for k in range(1, 6):
        gold = GoldBuild(spark, tiny_dir, k)
        out[k] = gold.lines.collect(), {r.customer_id: r.segment for r in gold.silver.customers.collect()}
    return out


def test_cohorts(spark, tiny_dir, states):
    detail = states[5][0]
    number = lambda month: int(month[:4]) * 12 + int(month[5:])
    first = {c: min(r.order_month for r in detail if r.customer_id == c) for c in {r.customer_id for r in detail}}
    latest = max(number(r.order_month) for r in detail)
    want = {}
    for cohort in set(first.values()):
        for since in range(latest - number(cohort) + 1):
            rows = [r for r in detail if first[r.customer_id] == cohort and number(r.order_month) == number(cohort) + since]
            size, active = sum(m == cohort for m in first.values()), len({r.customer_id for r in rows})
            want[cohort, since] = (size, active, active / size * 100, sum(r.net_sales for r in rows))
    got = {(r[0], r[1]): tuple(r[2:]) for r in insights.customer_cohort_retention(spark, tiny_dir).collect()}
    assert len(got) > 12 and got == want


def test_products_bought_together(spark, small_dir):
    baskets = defaultdict(set)
    for r in GoldBuild(spark, small_dir).lines.select("order_id", "product_id").collect():
        baskets[r.order_id].add(r.product_id)
    orders = Counter(p for b in baskets.values() for p in b)
    together = defaultdict(Counter)
    for b in baskets.values():
        for p in b:
            together[p].update(b - {p})
    want = {(p, rank): (q, n, n / orders[p], pytest.approx(n * len(baskets) / (orders[p] * orders[q])))
            for p, others in together.items() for rank, (q, n) in enumerate(sorted(others.items(), key=lambda x: (-x[1], x[0]))[:5], 1)}
    got = {(r[0], r[1]): tuple(r[2:]) for r in insights.products_bought_together(spark, small_dir).collect()}
    assert got and got == want


def test_segment_when_ordered(spark, tiny_dir, states):
    days = {r.batch_seq: r.delivered_at.date() for r in spark.read.parquet(f"{tiny_dir}/deliveries.parquet").collect()}
    want = defaultdict(lambda: [set(), 0])
    for r in states[5][0]:
        k = max((k for k, day in days.items() if day <= r.order_date), default=0)
        k = k if k and r.customer_id in states[k][1] else min(k for k in states if r.customer_id in states[k][1])
        group = want[r.order_month, states[k][1][r.customer_id]]
        group[0].add(r.order_id)
        group[1] += r.net_sales
    got = {(r[0], r[1]): tuple(r[2:]) for r in insights.sales_by_segment_at_order(spark, tiny_dir).collect()}
    assert got and got == {key: (len(orders), net) for key, (orders, net) in want.items()}


def test_bridge_equals_comparing_the_detail_after_each_delivery(spark, tiny_dir, states):
    want, before = {}, {}
    for k, (detail, _) in states.items():
        after = {(r.order_item_id, r.order_month): r.net_sales for r in detail}
        for month in {m for _, m in before | after}:
            old, new = ({i: v for (i, m), v in side.items() if m == month} for side in (before, after))
            want[k, month] = (sum(old.values()), sum(v for i, v in new.items() if i not in old), sum(v for i, v in old.items() if i not in new),
                              sum(v - old[i] for i, v in new.items() if i in old), sum(new.values()))
        before = after
    got = {(r[0], r[1]): tuple(r[2:]) for r in insights.monthly_sales_bridge(spark, tiny_dir).collect()}
    assert got == want and any(row[3] for row in got.values())


def test_control_totals_find_a_missing_line(spark, tiny_dir):
    assert {r.status for r in insights.control_totals_by_month(spark, tiny_dir).collect()} == {"PASS"}
    gold, s = GoldBuild(spark, tiny_dir), SilverBuild(spark, tiny_dir)
    short = gold.detail.filter(F.col("order_item_id") != 10901)
    failed = insights.control_totals(s.orders, s.order_items, s.products, short, gold.monthly).filter("status = 'FAIL'").collect()
    assert {(r.order_month, r.measure) for r in failed} == {("2026-01", m) for m in ("gross", "net", "profit")}
