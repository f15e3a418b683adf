"""A tiny set of raw delivery tables, written by the tests, with the dirt the loads must handle.

All names, e-mail addresses and values are made up for the test. Five deliveries; delivery 5
resends delivery 4 (same batch_id and rows)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

SCHEMAS = {
    "deliveries": "batch_seq int, batch_id string, delivered_at timestamp, landing_dir string",
    "raw_customers": ("customer_id bigint, customer_name string, email string, city string, state string, "
                      "signup_date string, segment string, batch_seq int, source_file string, landed_at timestamp"),
    "customer_updates": ("customer_id bigint, customer_name string, email string, city string, state string, "
                         "signup_date string, segment string, source_system string, batch_seq int, "
                         "source_file string, landed_at timestamp"),
    "raw_products": ("product_id bigint, product_name string, category string, brand string, "
                     "cost_price decimal(10,2), list_price decimal(10,2), batch_seq int, source_file string, "
                     "landed_at timestamp"),
    "raw_orders": ("order_id bigint, customer_id bigint, order_date string, order_status string, "
                   "sales_channel string, batch_seq int, source_file string, landed_at timestamp"),
    "raw_order_items": ("order_item_id bigint, order_id bigint, product_id bigint, quantity int, "
                        "unit_price decimal(10,2), discount_pct decimal(5,2), batch_seq int, source_file string, "
                        "landed_at timestamp"),
}

DAYS = {1: dt.datetime(2025, 1, 22, 6), 2: dt.datetime(2025, 2, 12, 6), 3: dt.datetime(2025, 3, 5, 6),
        4: dt.datetime(2025, 3, 26, 6), 5: dt.datetime(2025, 3, 27, 9)}


def _at(k: int, minutes: int = 0) -> dt.datetime:
    return DAYS[k] + dt.timedelta(minutes=minutes)


def _lineage(k: int, file: str, minutes: int = 0):
    return (k, file, _at(k, minutes))


def rows() -> dict[str, list[tuple]]:
    c = lambda *v, k, m=0: (*v, *_lineage(k, f"customers_{k:03d}.csv", m))
    customers = [
        c(1, "Ana Ruiz", "ana@mail.test", "Lyon ", "RA", "2025-01-05", "premium", k=1),
        c(2, "Bo Lind", "bo.mail.test", "Oslo", "OS", "2025-01-06", "Standard", k=1),       # invalid_email
        c(4, "Cy Moe", "cy@mail.test", "Rome", None, "2025-1-7", " CORPORATE", k=1),
        c(None, "No Key", "nokey@mail.test", "X", "Y", "2025-01-01", "Standard", k=1),    # missing id
        c(5, "Di Poe", "DI@MAIL.TEST\n", "Nice", "PA", "2025-01-08 10:00", "standard", k=1),
        c(5, "Di Poe", "DI@MAIL.TEST\n", "Nice", "PA", "2025-01-08 10:00", "standard", k=1),  # exact repeat
        c(6, "Ed Sol", "ed@@mail.test", "Bern", "BE", "2025-01-09", "Premium", k=1),       # invalid_email
        c(7, "   ", "fy@mail.test", "Graz", "ST", "2025/01/10", "Premium", k=1),           # invalid date
        c(8, None, "gu@mail.test", "Wien", "W", "2025-01-11", "Premium", k=1),             # missing name
        c(9, "Hal Ek", None, "Linz", "O", "2025-01-12", "Premium", k=1),                   # missing email
        c(10, "Ida Vu", "ida@mail.test", "Faro", "F", None, "Premium", k=1),               # missing date
        c(11, "Jo Ng", "jo@mail.test", "Porto", "P", "2025-02-30", "Premium", k=1),        # invalid date
        c(2, "Bo Lind", "bo@mail.test", "Oslo", "OS", "2025-01-06", "Standard", k=2),      # now valid
        c(12, "Ken Ito", "ken@mail.test", "Kyoto", "KY", "2025-02-01", "Premium", k=2),
        c(12, "Ken Ito", "ken2@mail.test", "Kyoto", "KY", "2025-02-01", "Premium", k=2),   # same key, same time
        c(1, "Ana Ruiz", "ana.ruiz@mail.test", "Lyon", "RA", "2025-01-05", "Premium", k=3, m=5),
        c(3, "Late Lou", "lou@mail.test", "Gent", "VL", "2025", "Standard", k=3),          # late customer
        c(4, None, "cy@mail.test", "Rome", None, "2025-01-07", "Corporate", k=3),          # bad newest row
        c(13, "Mo Ali", "mo@mail.test", "Cork", "C", "2025-03-01", "Premium", k=4),
        c(13, "Mo Ali", "mo@mail.test", "Cork", "C", "2025-03-01", "Premium", k=5),        # resend
    ]
    u = lambda *v, k: (*v, *_lineage(k, f"updates_{k:03d}.csv"))
    updates = [
        u(1, "Ana Ruiz", "ANA@NEW.TEST", "Lyon", "RA", "2025-01-05", "Premium", "CRM", k=2),
        u(5, "Di Poe", "di@mail.test", "Nice", "PA", "2025-01-08", "Corporate", "WEB", k=3),
        u(5, "Di Poe", "di@mail.test", "Nice", "PA", "2025-01-08", "Corporate", "WEB", k=3),
        u(20, "New Nia", "nia@mail.test", None, None, "2025-03-01", "Standard", None, k=4),
        u(21, "Bad Bea", "bea@", None, None, "n/a", "Standard", "POS", k=4),
        u(4, "Cy Moe", "cy@mail.test", "Rome", None, "2025-01-07", "Corporate", "POS", k=4),
        u(20, "New Nia", "nia@mail.test", None, None, "2025-03-01", "Standard", None, k=5),
        u(21, "Bad Bea", "bea@", None, None, "n/a", "Standard", "POS", k=5),
        u(4, "Cy Moe", "cy@mail.test", "Rome", None, "2025-01-07", "Corporate", "POS", k=5),
    ]
    p = lambda *v, k: (*v, *_lineage(k, f"products_{k:03d}.csv"))
    products = [
        p(10, "Lamp ", "Home", "Lux", D("5.00"), D("10.00"), k=1),
        p(12, "Mug", "Home", None, D("0.00"), D("4.00"), k=1),                              # non_positive_cost
        p(None, "Ghost", "Toys", None, D("1.00"), D("2.00"), k=1),
        p(14, "Ball", " sports", None, D("2.00"), D("-1.00"), k=1),                         # non_positive_list
        p(15, None, "Toys", None, D("1.00"), D("2.00"), k=1),
        p(16, "Kite", None, None, D("1.00"), D("2.00"), k=1),
        p(17, "Yo", "Toys", None, None, D("2.00"), k=1),
        p(18, "Top", "Toys", None, D("1.00"), None, k=1),
        p(11, "Book", "Books", "Pen", D("3.00"), D("8.00"), k=2),                          # late product
        p(10, "Lamp", "Home", "Lux", D("5.00"), D("12.50"), k=3),                          # repriced
        p(10, "Lamp", "Home", "Lux", D("5.00"), D("12.50"), k=4),
        p(10, "Lamp", "Home", "Lux", D("5.00"), D("12.50"), k=5),
    ]
    o = lambda *v, k: (*v, *_lineage(k, f"orders_{k:03d}.csv"))
    orders = [
        o(100, 1, "2025-01-10", "Completed", "Web", k=1),
        o(101, 3, "2025-01-11", "Shipped", "Mobile", k=1),          # customer arrives at 3
        o(102, 1, "2025-01-12", "Shipped", "Store", k=1),
        o(104, 1, "2025-01-14", "Shipped", "Web", k=1),
        o(105, 1, "2025-13-01", "Shipped", "Web", k=1),             # invalid date
        o(106, 1, "2025-01-15", None, "Web", k=1),                  # missing status
        o(107, 2, "2025-01-16", "Cancelled", "Web", k=1),           # customer 2 valid only from 2
        o(None, 1, "2025-01-17", "Shipped", "Web", k=1),
        o(110, None, "2025-01-18", "Shipped", "Web", k=1),
        o(111, 1, None, "Shipped", "Web", k=1),
        o(112, 1, "2025-01-19", "Shipped", None, k=1),
        o(102, 1, "2025-01-12", "complete ", "Store", k=2),          # status change
        o(103, 999, "2025-02-01", "Shipped", "Web", k=2),            # unknown customer
        o(108, 12, "2025-02-02", "Canceled", " in-STORE", k=2),      # synonym kept as a sale
        o(108, 12, "2025-02-02", "Canceled", " in-STORE", k=2),      # exact repeat
        o(104, 999, "2025-01-14", "Completed", "Web", k=3),          # refused update: older row stays
        o(109, 13, "2026-01-10", "Completed", "Mobile", k=4),
        o(109, 13, "2026-01-10", "Completed", "Mobile", k=5),
    ]
    i = lambda *v, k: (*v, *_lineage(k, f"items_{k:03d}.csv"))
    items = [
        i(10001, 100, 10, 2, D("10.00"), D("0.00"), k=1),
        i(10101, 101, 10, 1, D("10.00"), D("12.50"), k=1),           # waits for its order
        i(10002, 100, 11, 3, D("8.00"), D("5.00"), k=1),             # waits for its product
        i(10003, 100, 99, 1, D("8.00"), D("0.00"), k=1),             # unknown product
        i(10201, 102, 10, 1, D("10.00"), D("7.25"), k=1),
        i(10401, 104, 10, 4, D("10.00"), D("33.33"), k=1),
        i(10701, 107, 10, 1, D("10.00"), D("0.00"), k=1),
        i(10004, 100, 10, 0, D("10.00"), D("0.00"), k=1),            # non_positive_quantity
        i(10005, 100, 10, 1, D("10.00"), D("125.00"), k=1),          # discount_out_of_range
        i(10006, 100, 10, 1, D("0.00"), D("0.00"), k=1),             # non_positive_unit_price
        i(10007, 100, 10, 1, None, D("0.00"), k=1),
        i(None, 100, 10, 1, D("1.00"), D("0.00"), k=1),
        i(10008, None, 10, 1, D("1.00"), D("0.00"), k=1),
        i(10009, 100, None, 1, D("1.00"), D("0.00"), k=1),
        i(10010, 100, 10, None, D("1.00"), D("0.00"), k=1),
        i(10011, 100, 10, 1, D("1.00"), None, k=1),
        i(10012, 100, 10, 1, D("1.00"), D("100.00"), k=1),           # 100 passes
        i(10201, 102, 10, 2, D("10.00"), D("7.25"), k=2),            # re-sent with a new quantity
        i(10301, 103, 10, 1, D("10.00"), D("0.00"), k=2),            # order never accepted
        i(10801, 108, 11, 1, D("8.00"), D("0.00"), k=2),
        i(10801, 108, 11, 1, D("8.00"), D("0.00"), k=2),             # exact repeat
        i(10901, 109, 10, 5, D("12.50"), D("15.00"), k=4),
        i(10901, 109, 10, 5, D("12.50"), D("15.00"), k=5),
    ]
    manifest = [(k, f"batch_{DAYS[k]:%Y%m%d}" if k < 5 else f"batch_{DAYS[4]:%Y%m%d}", DAYS[k] + dt.timedelta(minutes=30),
                 f"landing/{k}/") for k in DAYS]
    return {"deliveries": manifest, "raw_customers": customers, "customer_updates": updates,
            "raw_products": products, "raw_orders": orders, "raw_order_items": items}


def write_tiny(spark, folder: str) -> str:
    """Write the tables as Parquet under ``folder`` (one file each) and return the folder."""
    for name, data in rows().items():
        spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
