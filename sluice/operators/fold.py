"""Silver as a fold over deliveries, computed in one set-based pass.

Loading delivery k does, per key: take the newest valid row sent so far (the candidate); if its
parent exists by then, upsert it; otherwise keep the previous Silver row. Keys never leave.

Rather than replaying the loads one by one, this module derives the state after any delivery
directly. Every valid row that is the newest of its key within its delivery is a *version*; it
stays the key's candidate from its own batch_seq until the next version arrives
(``until_seq``, null while it is still the newest). A version is written by the first delivery
in that span at which its parent exists (``accepted_seq``); the Silver row is the newest version
that was ever written. The result equals the delivery-by-delivery fold, with a few shuffles
instead of one pass per delivery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.dedupe import first_by, newest_order
from sluice.operators.joins import never_broadcast

UNTIL = "until_seq"
ACCEPTED = "accepted_seq"


def versions(valid: DataFrame, key: str | Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Newest valid row per key and delivery, with the last delivery it stays the candidate. With a
    key's rows newest first, the row before a delivery's newest belongs to the next delivery, so one
    window gives both."""
    keys = [key] if isinstance(key, str) else key
    following = F.lag("batch_seq").over(Window.partitionBy(*keys).orderBy(*newest_order(columns)))
    rows = valid.withColumn(UNTIL, following - 1)
    return rows.filter(F.col(UNTIL).isNull() | (F.col(UNTIL) >= F.col("batch_seq")))


def available_from(valid: DataFrame, key: str, alias: str) -> DataFrame:
    """First delivery at which each key has a valid row (parents never leave Silver)."""
    return valid.groupBy(key).agg(F.min("batch_seq").alias(alias))


def _later_of(*cols: Column) -> Column:
    """Greatest of the values, but null when any is null (greatest() alone skips nulls)."""
    any_null = None
    for c in cols:
        any_null = c.isNull() if any_null is None else (any_null | c.isNull())
    return F.when(any_null, F.lit(None)).otherwise(F.greatest(*cols))


def _within(start: Column, until: Column) -> Column:
    return start.isNotNull() & (until.isNull() | (start <= until))


def fold_orders(order_versions: DataFrame, customer_from: DataFrame) -> DataFrame:
    """Order versions with ``accepted_seq`` (null when never written) and ``accepted_now``
    (the version is the current candidate and its customer exists)."""
    v = order_versions.join(never_broadcast(customer_from), "customer_id", "left")
    v = v.withColumn(ACCEPTED, _later_of(F.col("batch_seq"), F.col("customer_from")))
    v = v.withColumn(ACCEPTED, F.when(_within(F.col(ACCEPTED), F.col(UNTIL)), F.col(ACCEPTED)))
    return v.withColumn("accepted_now", F.col(UNTIL).isNull() & F.col("customer_from").isNotNull())


def silver_from_versions(folded: DataFrame, key: str | Sequence[str], columns: Sequence[str],
                         keep_accepted: bool = False) -> DataFrame:
    """The newest version that was ever written, per key."""
    written = folded.filter(F.col(ACCEPTED).isNotNull())
    newest = first_by(written, [key] if isinstance(key, str) else key, [F.col("batch_seq").desc(), F.col(ACCEPTED).asc()])
    return newest.select(*columns, *([ACCEPTED] if keep_accepted else []))


def moved_keys(valid: DataFrame, key: str, parent: str) -> DataFrame:
    """Keys whose rows name more than one parent. Only the two ids are shuffled."""
    return valid.groupBy(key).agg(F.min(parent).alias("_least"), F.max(parent).alias("_most")).filter("_least < _most").select(key)


def order_acceptance_windows(folded_orders: DataFrame) -> DataFrame:
    """Spans of deliveries during which each order's candidate is accepted."""
    return (folded_orders.filter(F.col(ACCEPTED).isNotNull())
            .select("order_id", F.col(ACCEPTED).alias("order_from"), F.col(UNTIL).alias("order_until")))


def fold_items(item_versions: DataFrame, order_windows: DataFrame, product_from: DataFrame) -> DataFrame:
    """Item versions with ``accepted_seq``: the first delivery inside the version's span at
    which its order's candidate is accepted and its product exists. A version has one row for each
    span of its order; :func:`silver_from_versions` takes the earliest acceptance. ``product_from``
    may be marked for broadcast by the caller."""
    v = item_versions.join(product_from, "product_id", "left")
    joined = v.join(never_broadcast(order_windows), "order_id", "left")
    start = _later_of(F.col("batch_seq"), F.col("product_from"), F.col("order_from"))
    stop = F.least(F.col(UNTIL), F.col("order_until"))
    return joined.withColumn(ACCEPTED, F.when(_within(start, stop), start))


def current_item_candidates(item_versions: DataFrame, accepted_orders: DataFrame,
                            product_from: DataFrame) -> DataFrame:
    """The newest item version per key with ``order_ok`` and ``product_ok`` for the last delivery."""
    now = item_versions.filter(F.col(UNTIL).isNull())
    now = now.join(product_from, "product_id", "left")
    now = now.join(never_broadcast(accepted_orders.select("order_id", F.lit(True).alias("order_ok"))), "order_id", "left")
    return now.withColumns({
        "order_ok": F.coalesce(F.col("order_ok"), F.lit(False)),
        "product_ok": F.col("product_from").isNotNull(),
    })
