"""Lines that later deliveries move to another order."""

from decimal import Decimal as D

from sluice.plans.silver import SilverBuild
from tests import tiny


def test_moved_lines_follow_their_newest_accepted_order(spark, tmp_path):
    """Made-up corrections of the tiny tables' lines: 10001 goes to order 102, then to one that is never accepted;
    10201 goes to order 100 and back."""
    tables = tiny.rows()
    tables["raw_order_items"] += [(line, order, 10, quantity, D("10.00"), D("0.00"), *tiny._lineage(k, f"moves_{k}.csv"))
                                  for line, order, quantity, k in ((10001, 102, 3, 2), (10001, 103, 4, 3), (10201, 100, 5, 3), (10201, 102, 6, 4))]
    for name, rows in tables.items():
        spark.createDataFrame(rows, tiny.SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    few, many = SilverBuild(spark, str(tmp_path)), SilverBuild(spark, str(tmp_path), max_broadcast_rows=1)
    assert [len(b._item_parts) for b in (few, many)] == [2, 1]
    lines = sorted(few.order_items.collect())
    assert lines == sorted(many.order_items.collect()) and len(lines) == len({r.order_item_id for r in lines})
    assert [(r.order_id, r.quantity) for r in lines if r.order_item_id in (10001, 10201)] == [(102, 3), (102, 6)]
    assert sorted(few.unmatched_items.collect(), key=str) == sorted(many.unmatched_items.collect(), key=str)
