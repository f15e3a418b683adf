"""Properties that hold whatever the data: the curation balance, and results that do not depend
on how rows are partitioned."""

import pytest

from sluice.operators.changes import bag_difference_count
from sluice.plans.curation import Curation, curate_delivery
from sluice.plans.silver import SilverBuild
from sluice.retail import ENTITIES


@pytest.mark.parametrize("batch_seq", [1, 14, 27])
def test_curation_balances(spark, small_dir, batch_seq):
    row = curate_delivery(spark, small_dir, batch_seq).first()
    for e in ENTITIES:
        n = e.name
        assert row[f"{n}_raw"] == row[f"{n}_duplicates"] + row[f"{n}_valid"] + row[f"{n}_rejected"], n
    rejects = Curation(spark, small_dir, batch_seq).rejects()
    per_entity = {r.entity: r["count"] for r in rejects.groupBy("entity").count().collect()}
    assert all(per_entity.get(e.name, 0) == row[f"{e.name}_rejected"] for e in ENTITIES)


def test_silver_does_not_depend_on_partitioning(spark, small_dir):
    first = {e.name: SilverBuild(spark, small_dir).table(e.name) for e in ENTITIES}
    first = {k: v.collect() for k, v in first.items()}
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        for e in ENTITIES:
            again = SilverBuild(spark, small_dir).table(e.name)
            before = spark.createDataFrame(first[e.name], again.schema)
            assert bag_difference_count(before, again).first()[0] == 0, e.name
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
