"""Cleaning expressions and the first-failing-rule tagging, on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.functions.dates import read_date
from sluice.functions.text import normalize_status, title_words, trim_spaces
from sluice.operators.quality import REASON, tag
from sluice.plans.silver import SilverBuild
from sluice.retail import BY_NAME, EMAIL_PATTERN


def test_trim_spaces_keeps_tabs(spark):
    df = spark.createDataFrame([("  a b  ",), ("\ta\t",)], "s string")
    assert [r[0] for r in df.select(trim_spaces("s")).collect()] == ["a b", "\ta\t"]


def test_title_words_and_status(spark):
    df = spark.createDataFrame([(" in-STORE ",), ("complete ",), ("COMPLETE",), ("Canceled",), ("   ",), (None,)], "s string")
    out = df.select(title_words("s").alias("t"), normalize_status("s").alias("n")).collect()
    assert [r.t for r in out] == ["In-store", "Complete", "Complete", "Canceled", "", None]
    assert [r.n for r in out] == ["In-store", "Completed", "Completed", "Canceled", "", None]


@pytest.mark.parametrize("text,expected", [
    ("2025-03-05", dt.date(2025, 3, 5)), (" 2025-3-5 ", dt.date(2025, 3, 5)), ("2025", dt.date(2025, 1, 1)),
    ("2025-03", dt.date(2025, 3, 1)), ("2025-03-05 10:00", dt.date(2025, 3, 5)),
    ("2025-03-05T10:00:00", dt.date(2025, 3, 5)), ("\t2025-03-05\n", dt.date(2025, 3, 5)),
    ("2025-02-30", None), ("2025/03/05", None), ("n/a", None), ("   ", None), ("2025-03-05junk", None), (None, None),
])
def test_read_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(read_date("s")).first()[0] == expected


@pytest.mark.parametrize("email,ok", [
    ("a.b+c@mail.test", True), ("a@b.co", True), ("a@b.c", False), ("ab.mail.test", False),
    ("a@@b.test", False), ("a@b.test\n", True), ("a@b.test\n\n", False), ("á@b.test", False),
])
def test_email_pattern(spark, email, ok):
    df = spark.createDataFrame([(email,)], "e string")
    assert df.select(F.col("e").rlike(EMAIL_PATTERN)).first()[0] is ok


EXPECTED_REASONS = {
    "customers": {
        "missing_customer_id", "missing_customer_name", "missing_email", "invalid_email",
        "missing_signup_date", "invalid_signup_date"},
    "products": {
        "missing_product_id", "missing_product_name", "missing_category", "missing_cost_price",
        "missing_list_price", "non_positive_cost_price", "non_positive_list_price"},
    "orders": {
        "missing_order_id", "missing_customer_id", "missing_order_status", "missing_sales_channel",
        "missing_order_date", "invalid_order_date"},
    "order_items": {
        "missing_order_item_id", "missing_order_id", "missing_product_id", "missing_quantity",
        "missing_unit_price", "missing_discount_pct", "non_positive_quantity", "discount_out_of_range",
        "non_positive_unit_price"},
}


@pytest.mark.parametrize("entity", sorted(EXPECTED_REASONS))
def test_every_rule_fires(spark, tiny_dir, entity):
    e = BY_NAME[entity]
    build = SilverBuild(spark, tiny_dir)
    reasons = {r[0] for r in tag(build.bronze(e), e).select(REASON).distinct().collect() if r[0]}
    assert reasons == EXPECTED_REASONS[entity]


def test_first_failing_rule_wins(spark):
    e = BY_NAME["order_items"]
    # quantity 0 and discount 125 both fail; the earlier rule is reported.
    df = spark.createDataFrame([(1, 2, 3, 0, 1.0, 125.0)],
                               "order_item_id bigint, order_id bigint, product_id bigint, quantity int, "
                               "unit_price double, discount_pct double")
    assert tag(df, e).select(REASON).first()[0] == "non_positive_quantity"


def test_spaces_only_name_passes(spark, tiny_dir):
    build = SilverBuild(spark, tiny_dir)
    tagged = tag(build.bronze(BY_NAME["customers"]), BY_NAME["customers"]).filter("customer_id = 7")
    row = tagged.first()
    assert row.customer_name == "" and row[REASON] == "invalid_signup_date"


def test_foreign_key_reasons(spark, tiny_dir):
    rejects = SilverBuild(spark, tiny_dir).rejects().filter(F.col(REASON).startswith("unknown"))
    got = {(r.entity, r.record_key, r.reject_reason) for r in rejects.collect()}
    assert ("orders", 103, "unknown_customer_id") in got
    assert ("orders", 104, "unknown_customer_id") in got          # refused newer version
    assert ("order_items", 10301, "unknown_order_id") in got
    assert ("order_items", 10003, "unknown_product_id") in got
    assert ("order_items", 10401, "unknown_order_id") in got      # its order's candidate is refused


def test_dates_need_a_plain_year_of_four_digits(spark):
    texts = ["2026-01-02", " 2026-1-2T9", "2026", "2026-03", "+2026-01-01", "02026-01-01", "-2026-01-01", "12026-01-01", "2026 "]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.d and r.d.isoformat() for r in df.select("i", read_date("t").alias("d")).orderBy("i").collect()]
    assert got == ["2026-01-02", "2026-01-02", "2026-01-01", "2026-03-01", None, None, None, None, "2026-01-01"]


def test_only_one_final_line_feed_passes_in_an_email(spark):
    df = spark.createDataFrame([("a@b.co",), ("a@b.co\n",), ("a@b.co\r",), ("a@b.co\r\n",), ("a@b.co\n\n",)], "e string")
    assert [r[0] for r in df.select(F.col("e").rlike(EMAIL_PATTERN)).collect()] == [True, True, False, False, False]
