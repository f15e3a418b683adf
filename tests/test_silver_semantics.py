"""Silver fold semantics on the tiny deliveries, checked value by value."""

import datetime as dt
from decimal import Decimal as D


from sluice.plans import maintenance, profiling
from sluice.plans.silver import SilverBuild


def _by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_customers_newest_valid(spark, tiny_dir):
    c = _by_key(SilverBuild(spark, tiny_dir).customers, "customer_id")
    assert c[1].email == "ana.ruiz@mail.test" and c[1].batch_seq == 3
    assert c[1].city == "Lyon" and c[1].segment == "Premium"
    assert c[2].batch_seq == 2                                     # first valid row came later
    assert c[4].batch_seq == 1 and c[4].segment == "Corporate"     # bad newest row is ignored
    assert c[5].email == "di@mail.test\n"                          # '$' matches before a final line feed
    assert c[3].signup_date == dt.date(2025, 1, 1)
    assert c[12].email == min("ken@mail.test", "ken2@mail.test")  # tie broken by column order
    assert 7 not in c and None not in c


def test_dedupe_first_hides_older_good_row(spark, tiny_dir):
    ids = {r.customer_id for r in maintenance.silver_customers_dedupe_first(spark, tiny_dir).collect()}
    assert 4 not in ids and 1 in ids


def test_orders_fold(spark, tiny_dir):
    build = SilverBuild(spark, tiny_dir)
    o = _by_key(build.orders, "order_id")
    assert o[101].batch_seq == 1                                   # accepted at 3 when its customer came
    assert o[102].order_status == "Completed" and o[102].batch_seq == 2
    assert o[104].customer_id == 1 and o[104].batch_seq == 1       # refused update leaves the older row
    assert o[108].order_status == "Canceled" and o[108].sales_channel == "In-store"
    assert o[107].batch_seq == 1                                   # customer 2 valid from delivery 2
    assert 103 not in o and 105 not in o
    at1 = _by_key(SilverBuild(spark, tiny_dir, 1).orders, "order_id")
    assert 101 not in at1 and 107 not in at1


def test_items_fold(spark, tiny_dir):
    i = _by_key(SilverBuild(spark, tiny_dir).order_items, "order_item_id")
    assert i[10201].quantity == 2
    assert i[10002].batch_seq == 1                                 # product arrived at 2
    assert i[10101].discount_pct == D("12.50")
    assert 10401 in i                                              # older Silver row stays
    assert 10003 not in i and 10301 not in i and 10012 in i


def test_recovered_orphans(spark, tiny_dir):
    got = {(r.entity, r.record_key, r.arrived_batch_seq, r.accepted_batch_seq)
           for r in profiling.recovered_orphans(spark, tiny_dir).collect()}
    assert ("orders", 101, 1, 3) in got
    assert ("order_items", 10101, 1, 3) in got
    assert ("order_items", 10002, 1, 2) in got
    assert ("orders", 107, 1, 2) in got


def test_status_transitions(spark, tiny_dir):
    got = {(r.from_status, r.to_status): r.transitions for r in maintenance.order_status_transitions(spark, tiny_dir).collect()}
    assert got == {("Shipped", "Completed"): 1}


def test_price_changes(spark, tiny_dir):
    got = [(r.product_id, r.batch_seq, r.old_list_price, r.new_list_price)
           for r in maintenance.product_price_changes(spark, tiny_dir).collect()]
    assert got == [(10, 3, D("10.00"), D("12.50"))]


def test_repeated_deliveries(spark, tiny_dir):
    got = [(r.batch_seq, r.earlier_batch_seq, r.identical) for r in profiling.repeated_deliveries(spark, tiny_dir).collect()]
    assert got == [(5, 4, True)]


def test_change_feed_merge(spark, tiny_dir):
    merged = _by_key(maintenance.upsert_customer_updates(spark, tiny_dir), "customer_id")
    assert merged[1].email == "ana@new.test" and merged[1].source_system == "CRM"
    assert merged[20].source_system is None and merged[20].batch_seq == 5   # new customer inserted
    assert 21 not in merged                                                  # invalid change ignored
    assert merged[2].source_system is None                                   # untouched row kept
    history = [tuple(r) for r in maintenance.customer_load_history(spark, tiny_dir).orderBy("version").collect()]
    silver_rows = SilverBuild(spark, tiny_dir).customers.count()
    assert history[0] == (0, "WRITE", silver_rows, silver_rows, 0, 0, silver_rows)
    for prev, cur in zip(history, history[1:]):
        assert cur[6] == prev[6] + cur[3] and cur[4] + cur[5] == prev[6]
    change = {r.customer_id: (r.change, list(r.changed_columns))
              for r in maintenance.customer_change_set(spark, tiny_dir).collect()}
    assert change[20] == ("insert", [])
    assert change[1] == ("update", ["email"])
    assert change[5] == ("update", ["email", "segment"])   # both dates read as 2025-01-08
    diff = _by_key(maintenance.customer_version_diff(spark, tiny_dir), "customer_id")
    assert set(diff) == {1, 5}


def test_append_checked_refuses(spark, tiny_dir):
    out = maintenance.append_customer_updates_checked(spark, tiny_dir)
    assert "source_system" not in out.columns
    assert out.count() == SilverBuild(spark, tiny_dir).customers.count()


def test_late_orders(spark, tiny_dir):
    got = {r.order_id: r.days_late for r in maintenance.late_orders(spark, tiny_dir).collect()}
    # Orders dated 2025-01-10..19 first came with delivery 1 (2025-01-22): at most 12 days.
    # Order 108 (2025-02-02) came with delivery 2 (2025-02-12): 10 days. None is late.
    assert got == {}


def test_reject_cascade(spark, tiny_dir):
    got = {r.customer_id: (r.orders_rejected, r.items_rejected, r.customer_seen)
           for r in profiling.reject_cascade(spark, tiny_dir).collect()}
    assert got == {999: (2, 2, False)}


def test_customer_history_equals_as_of(spark, tiny_dir):
    history = maintenance.customer_history(spark, tiny_dir)
    cols = ["customer_id", "customer_name", "email", "city", "state", "signup_date", "segment"]
    for k in range(1, 6):
        current = history.filter(f"valid_from_seq <= {k} and (valid_to_seq is null or valid_to_seq >= {k})")
        want = SilverBuild(spark, tiny_dir, k).customers.select(*cols)
        assert sorted(map(tuple, current.select(*cols).collect()), key=repr) == \
            sorted(map(tuple, want.collect()), key=repr), k
    one = [(r.valid_from_seq, r.valid_to_seq, r.is_current) for r in history.filter("customer_id = 1").orderBy("valid_from_seq").collect()]
    assert one == [(1, 2, False), (3, None, True)]


def test_orders_without_lines(spark, tiny_dir):
    # Every Silver order of the hand-built deliveries has at least one accepted line.
    assert maintenance.orders_without_lines(spark, tiny_dir).count() == 0
    silver_ids = {r.order_id for r in SilverBuild(spark, tiny_dir, 1).orders.collect()}
    at_one = SilverBuild(spark, tiny_dir, 1)
    lines = {r.order_id for r in at_one.order_items.collect()}
    assert silver_ids - lines == set()
