"""The set-based Silver fold equals a literal delivery-by-delivery replay."""

import pandas as pd
import pytest

from sluice.operators.quality import valid_rows
from sluice.plans.silver import SilverBuild
from sluice.retail import ENTITIES
from tests.brute_fold import fold


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(None if (v is None or v != v) else v for v in row) for row in df[cols].itertuples(index=False)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_fold_matches_replay(spark, small_dir, odd_dir, scale):
    base = small_dir if scale == "small" else odd_dir
    build = SilverBuild(spark, base)
    valid = {e.name: valid_rows(build.bronze(e), e).toPandas() for e in ENTITIES}
    columns = {e.name: e.silver_columns for e in ENTITIES}
    seqs = sorted(spark.read.parquet(f"{base}/deliveries.parquet").toPandas()["batch_seq"])
    expected, expected_rejects = fold(valid, columns, seqs)
    for e in ENTITIES:
        got = build.table(e.name).toPandas()
        assert _rows(got, e.silver_columns) == _rows(expected[e.name], e.silver_columns), e.name
    rejects = build.rejects().filter("reject_reason like 'unknown%'").toPandas()
    for name in ("orders", "order_items"):
        got = sorted((int(r.record_key), r.reject_reason) for r in rejects[rejects.entity == name].itertuples())
        assert got == sorted((int(k), r) for k, r in expected_rejects[name]), name
