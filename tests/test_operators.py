"""Generic operators on rows built here: upsert, schema checks, diffs, measures, growth,
ranking, heavy hitters and repeat profiles."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from sluice.functions.measures import with_sales_measures
from sluice.operators import changes, profile
from sluice.operators.aggregates import sales_totals
from sluice.operators.windows import growth_over_previous, top_n_per_group


def test_upsert_replaces_inserts_keeps(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    source = spark.createDataFrame([(2, "B", "x"), (3, "C", "y")], "k bigint, v string, extra string")
    out = {r.k: (r.v, r.extra) for r in changes.upsert(target, source, "k").collect()}
    assert out == {1: ("a", None), 2: ("B", "x"), 3: ("C", "y")}
    again = changes.upsert(changes.upsert(target, source, "k"), source, "k")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, changes.upsert(target, source, "k").collect()))


@pytest.mark.parametrize("rows", [[(None, "a")], [(1, "a"), (1, "b")]])
def test_upsert_refuses_bad_keys(spark, rows):
    target = spark.createDataFrame([(1, "a")], "k bigint, v string")
    with pytest.raises(changes.KeyViolationError):
        changes.upsert(target, spark.createDataFrame(rows, "k bigint, v string"), "k")


def test_append_checked_and_evolve(spark):
    target = spark.createDataFrame([(1, "a")], "k bigint, v string")
    source = spark.createDataFrame([(2, "b", "s")], "k bigint, v string, src string")
    with pytest.raises(changes.SchemaMismatchError, match="src"):
        changes.append_checked(target, source)
    evolved = changes.evolve_schema(target, source)
    assert evolved.columns == ["k", "v", "src"] and evolved.collect()[0].src is None and evolved.count() == 1


def test_version_diff_ignores_nulls_and_change_set_does_not(spark):
    old = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (4, "d")], "k bigint, v string")
    new = spark.createDataFrame([(1, "a"), (2, "b"), (3, "x"), (5, "e")], "k bigint, v string")
    assert [r.k for r in changes.version_diff(old, new, "k", ["v"]).collect()] == [3]
    cs = {r.k: (r.change, list(r.changed_columns)) for r in changes.change_set(old, new, "k", ["v"]).collect()}
    assert cs == {2: ("update", ["v"]), 3: ("update", ["v"]), 4: ("delete", []), 5: ("insert", [])}


def test_table_diff_is_a_bag_difference(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k bigint, v string")
    b = spark.createDataFrame([(1, None), (2, "x")], "k bigint, v string")
    assert [(r.side, r.k) for r in changes.table_diff(a, b).collect()] == [("only_before", 1)]


def test_measures_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(3, D("10.99"), D("12.50"), D("5.00"))],
                               "quantity int, unit_price decimal(10,2), discount_pct decimal(5,2), cost_price decimal(10,2)")
    r = with_sales_measures(df).first()
    assert r.gross_sales == D("32.9700")
    assert r.discount_amount == D("4.1213")        # 4.12125 rounds up
    assert r.net_sales == D("28.8487") and r.profit == D("13.8487")


def test_sales_totals_of_nothing_are_zero(spark):
    empty = spark.createDataFrame([], "gross_sales decimal(18,4), discount_amount decimal(18,4), "
                                      "net_sales decimal(18,4), profit decimal(18,4)")
    r = sales_totals(empty).first()
    assert r.detail_rows == 0 and r.net_sales == D("0.0000")


def test_growth_skips_gaps_and_zero(spark):
    df = spark.createDataFrame([("2025-01", D("100.0000")), ("2025-03", D("0.0000")), ("2025-04", D("50.0000")),
                                ("2025-05", D("75.0000"))], "order_month string, monthly_revenue decimal(28,4)")
    out = {r.order_month: (r.previous_month_sales, r.monthly_growth)
           for r in growth_over_previous(df, "monthly_revenue", "order_month").collect()}
    assert out["2025-01"] == (None, None)
    assert out["2025-03"] == (D("100.0000"), D("-100.0000"))    # gap month skipped
    assert out["2025-04"] == (D("0.0000"), None)                # zero previous month
    assert out["2025-05"] == (D("50.0000"), D("50.0000"))


def test_top_n_breaks_ties_by_id(spark):
    df = spark.createDataFrame([("A", 3, 10), ("A", 1, 10), ("A", 2, 5), ("B", 9, 1)], "c string, id int, r int")
    got = [(r.c, r.id, r.rank) for r in top_n_per_group(df, ["c"], [F.col("r").desc(), F.col("id")], 2).orderBy("c", "rank").collect()]
    assert got == [("A", 1, 1), ("A", 3, 2), ("B", 9, 1)]


def test_heavy_hitters_bounds(spark):
    import random
    rnd = random.Random(7)
    values = [1] * 3000 + [2] * 450 + [3] * 95 + [None] * 20 + [rnd.randrange(10, 5000) for _ in range(6435)]
    rnd.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "product_id bigint").repartition(7)
    n = len(values)
    exact = {}
    for v in values:
        if v is not None:
            exact[v] = exact.get(v, 0) + 1
    got = {r.product_id: r.approx_count for r in profile.heavy_hitters(df, "product_id", 0.01, 0.001).collect()}
    for key, c in exact.items():
        if c >= 0.01 * n:
            assert key in got
        if c < 0.009 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.001 * n


def test_repeat_profile(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 1, "a"), (1, 2, "b"), (1, None, "c"), (1, None, "c"), (1, 2, "x")],
                               "batch_seq int, k bigint, v string")
    r = profile.repeat_profile(df, "k", ["batch_seq"]).first()
    assert (r.rows, r.exact_repeats, r.null_keys, r.repeated_keys) == (6, 2, 2, 2)


def test_heavy_hitters_keep_large_ids_exact(spark):
    df = spark.createDataFrame([(9007199254740993,), (9007199254740993,), (None,), (9007199254740992,)], "product_id bigint")
    hits = profile.heavy_hitters(df, "product_id")
    assert sorted(map(tuple, hits.collect())) == [(9007199254740992, 1, 25.0), (9007199254740993, 2, 50.0)]
    assert "Python" not in hits._jdf.queryExecution().executedPlan().toString()
    assert profile.heavy_hitters(df.limit(0), "product_id").count() == 0


def test_csv_scans_and_report_round_trip(spark, tmp_path):
    from sluice.sources.files import scan_csv_inferred, scan_csv_report, scan_csv_typed, write_csv_report
    path = tmp_path / "orders.csv"
    # Rows made up for the test; the second has a malformed number and an empty cell.
    path.write_text("order_id,customer_id,order_date\n1,10,2025-01-02\nx,,2025-01-03\n")
    typed = scan_csv_typed(spark, str(path), "order_id int, customer_id int, order_date string")
    assert [tuple(r) for r in typed.collect()] == [(1, 10, "2025-01-02"), (None, None, "2025-01-03")]
    inferred = scan_csv_inferred(spark, str(path))
    assert dict(inferred.dtypes)["customer_id"] == "int"
    out = str(tmp_path / "report")
    report = typed.fillna(0, ["order_id"]).orderBy(F.col("order_id").desc())
    write_csv_report(report, out)
    assert len([p for p in (tmp_path / "report").iterdir() if p.name.endswith(".csv")]) == 1
    back = scan_csv_report(spark, out, report.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, report.collect()))
