"""A literal, delivery-by-delivery fold in pandas, used to check the set-based fold.

Valid rows come from Spark's cleaning and rules (tested on their own); the fold itself - which
candidate is current, whether its parent exists, what is kept - is replayed here one delivery
at a time exactly as the load describes it."""

from __future__ import annotations

import pandas as pd


def _newest(df: pd.DataFrame, key: str, columns: list[str]) -> pd.DataFrame:
    """Newest row per key: greatest batch_seq, then ingested_at, then smallest other columns."""
    rest = [c for c in columns if c not in ("batch_seq", "ingested_at")]
    if df.empty:
        return df
    ordered = df.copy()
    # Sort by the tie-break columns first (stable), then by lineage descending.
    for c in reversed(rest):
        ordered = ordered.sort_values(c, ascending=True, na_position="first", kind="mergesort",
                                      key=lambda s: s.map(lambda v: (0, "") if v is None or v != v else (1, v)))
    ordered = ordered.sort_values(["batch_seq", "ingested_at"], ascending=False, kind="mergesort")
    return ordered.drop_duplicates(subset=[key], keep="first")


def fold(valid: dict[str, pd.DataFrame], columns: dict[str, list[str]], deliveries: list[int]):
    """Returns Silver tables after the last delivery, plus the rejected candidates of it."""
    silver = {name: {} for name in valid}
    last_rejects = {}
    for k in deliveries:
        upto = {name: df[df["batch_seq"] <= k] for name, df in valid.items()}
        customers = _newest(upto["customers"], "customer_id", columns["customers"])
        products = _newest(upto["products"], "product_id", columns["products"])
        for _, r in customers.iterrows():
            silver["customers"][r["customer_id"]] = r
        for _, r in products.iterrows():
            silver["products"][r["product_id"]] = r
        customer_ids = set(upto["customers"]["customer_id"])
        product_ids = set(upto["products"]["product_id"])
        orders = _newest(upto["orders"], "order_id", columns["orders"])
        accepted_orders = set()
        rejected_orders = []
        for _, r in orders.iterrows():
            if r["customer_id"] in customer_ids:
                silver["orders"][r["order_id"]] = r
                accepted_orders.add(r["order_id"])
            else:
                rejected_orders.append((r["order_id"], "unknown_customer_id"))
        items = _newest(upto["order_items"], "order_item_id", columns["order_items"])
        rejected_items = []
        for _, r in items.iterrows():
            if r["order_id"] not in accepted_orders:
                rejected_items.append((r["order_item_id"], "unknown_order_id"))
            elif r["product_id"] not in product_ids:
                rejected_items.append((r["order_item_id"], "unknown_product_id"))
            else:
                silver["order_items"][r["order_item_id"]] = r
        last_rejects = {"orders": rejected_orders, "order_items": rejected_items}
    tables = {name: pd.DataFrame(list(rows.values())) for name, rows in silver.items()}
    return tables, last_rejects
