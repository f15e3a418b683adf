"""Silver tables: cleaned, validated, newest valid row per key, foreign keys enforced.

:class:`SilverBuild` derives Silver as it stands after delivery ``upto`` (all deliveries when
None) straight from the raw delivery tables, using the set-based fold in
:mod:`sluice.operators.fold`. The per-delivery load in :mod:`sluice.plans.pipeline` reaches the
same state one delivery at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import fold
from sluice.operators.dedupe import newest_per_key
from sluice.operators.joins import DEFAULT_BROADCAST_ROWS, never_broadcast
from sluice.operators.quality import REASON, reason_counts, reject_columns, reject_view, tag, valid_rows
from sluice.retail import CUSTOMERS, ENTITIES, ORDER_ITEMS, ORDERS, PRODUCTS, Entity
from sluice.session import fresh_dir
from sluice.sources.files import write_parquet_and_read
from sluice.sources.raw import bronze_rows, distinct_keys, read_table

REJECT_COLUMNS = ["entity", "record_key", "reject_reason", "batch_seq", "source_file", "ingested_at"]


class SilverBuild:
    """Lazily built Silver tables and rejects for one set of raw tables and one delivery."""

    def __init__(self, spark: SparkSession, base_dir: str, upto: int | None = None,
                 max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, work_dir: str | None = None,
                 order_ids: Sequence[int] | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.upto = upto
        self.max_broadcast_rows = max_broadcast_rows
        self._work_dir = work_dir
        self.order_ids = order_ids  # when given, only these orders are read
        self._bronze: dict[str, DataFrame] = {}
        self._valid: dict[str, DataFrame] = {}

    @cached_property
    def work_dir(self) -> str:
        return self._work_dir or fresh_dir(self.spark, "silver-build")

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        """Write an intermediate result once and continue from the stored table: later plans
        stay small and the result is not recomputed by every consumer."""
        return write_parquet_and_read(df, f"{self.work_dir}/{name}")

    @cached_property
    def product_bound(self) -> int:
        """Upper bound on Silver products: the ids of the raw catalogue, however often they are sent."""
        return distinct_keys(read_table(self.spark, self.base_dir, PRODUCTS.raw_table), PRODUCTS.key)

    def small_products(self, df: DataFrame) -> DataFrame:
        """Mark a product-keyed table for broadcast when the catalogue bound allows it."""
        return F.broadcast(df) if self.product_bound <= self.max_broadcast_rows else never_broadcast(df)

    # -- inputs ---------------------------------------------------------------------------
    def bronze(self, entity: Entity) -> DataFrame:
        if entity.name not in self._bronze:
            rows = bronze_rows(self.spark, self.base_dir, entity, upto=self.upto)
            if entity is ORDERS and self.order_ids is not None:
                rows = rows.filter(F.col(ORDERS.key).isin(*sorted(set(self.order_ids))))
            self._bronze[entity.name] = rows
        return self._bronze[entity.name]

    def valid(self, entity: Entity) -> DataFrame:
        if entity.name not in self._valid:
            self._valid[entity.name] = valid_rows(self.bronze(entity), entity)
        return self._valid[entity.name]

    # -- entities without parents ----------------------------------------------------------
    @cached_property
    def customers(self) -> DataFrame:
        newest = newest_per_key(self.valid(CUSTOMERS), [CUSTOMERS.key], CUSTOMERS.silver_columns)
        return newest.select(*CUSTOMERS.silver_columns)

    @cached_property
    def products(self) -> DataFrame:
        newest = newest_per_key(self.valid(PRODUCTS), [PRODUCTS.key], PRODUCTS.silver_columns)
        return newest.select(*PRODUCTS.silver_columns)

    @cached_property
    def customer_from(self) -> DataFrame:
        return fold.available_from(self.valid(CUSTOMERS), "customer_id", "customer_from")

    @cached_property
    def product_from(self) -> DataFrame:
        return fold.available_from(self.valid(PRODUCTS), "product_id", "product_from")

    # -- orders ---------------------------------------------------------------------------
    @cached_property
    def order_fold(self) -> DataFrame:
        """Order versions with acceptance. Silver orders, the lines' acceptance spans, the
        current candidates and the rejects all read it, so it is stored once."""
        versions = fold.versions(self.valid(ORDERS), ORDERS.key, ORDERS.silver_columns)
        return self._keep("order_fold", fold.fold_orders(versions, self.customer_from))

    def orders_with_acceptance(self) -> DataFrame:
        return fold.silver_from_versions(self.order_fold, ORDERS.key, ORDERS.silver_columns, keep_accepted=True)

    @cached_property
    def orders(self) -> DataFrame:
        return fold.silver_from_versions(self.order_fold, ORDERS.key, ORDERS.silver_columns)

    @cached_property
    def accepted_orders_now(self) -> DataFrame:
        """Orders whose current candidate is accepted at the last delivery."""
        return self.order_fold.filter(F.col("accepted_now")).select("order_id")

    # -- order lines ----------------------------------------------------------------------
    @cached_property
    def _item_parts(self) -> list[tuple[DataFrame, list[str]]]:
        """The valid lines in up to two parts with the columns that tell a part's lines apart.

        A line that always names the same order is told apart within its order. So these lines are dealt
        out by order once, for their versions, their order's acceptance, the newest row and later joins with
        orders. Only lines that moved to another order are dealt out by line. They are rare corrections,
        and where they are not, all lines take that way."""
        lines, by_line = self.valid(ORDER_ITEMS), [ORDER_ITEMS.key]
        moved = self._keep("moved_lines", fold.moved_keys(lines, ORDER_ITEMS.key, "order_id"))
        n = moved.count()
        if n > self.max_broadcast_rows:
            return [(lines, by_line)]
        if n:
            stay = lines.join(F.broadcast(moved), ORDER_ITEMS.key, "left_anti")
            return [(stay.repartition("order_id"), ["order_id", *by_line]),
                    (lines.join(F.broadcast(moved), ORDER_ITEMS.key, "left_semi"), by_line)]
        return [(lines.repartition("order_id"), ["order_id", *by_line])]

    def _item_version_parts(self) -> list[tuple[DataFrame, list[str]]]:
        return [(fold.versions(lines, keys, ORDER_ITEMS.silver_columns), keys) for lines, keys in self._item_parts]

    def _item_fold_parts(self) -> list[tuple[DataFrame, list[str]]]:
        return [(fold.fold_items(versions, fold.order_acceptance_windows(self.order_fold), self.small_products(self.product_from)), keys)
                for versions, keys in self._item_version_parts()]

    @cached_property
    def item_fold(self) -> DataFrame:
        """Line versions with their first accepted delivery (consumed once per job, so not stored)."""
        return reduce(DataFrame.unionByName, (folded for folded, _ in self._item_fold_parts()))

    def _newest_items(self, keep_accepted: bool = False) -> DataFrame:
        parts = [fold.silver_from_versions(folded, keys, ORDER_ITEMS.silver_columns, keep_accepted) for folded, keys in self._item_fold_parts()]
        if len(parts) > 1:  # dealt out alike, the union stays so for joins with orders
            parts[1] = parts[1].repartition("order_id")
        return reduce(DataFrame.unionByName, parts)

    def order_items_with_acceptance(self) -> DataFrame:
        return self._newest_items(keep_accepted=True)

    @cached_property
    def order_items(self) -> DataFrame:
        return self._newest_items()

    def table(self, name: str) -> DataFrame:
        return {"customers": self.customers, "products": self.products,
                "orders": self.orders, "order_items": self.order_items}[name]

    def store(self, *entities: Entity) -> "SilverBuild":
        """Write these Silver tables once; whatever reads them later starts from the stored rows."""
        for e in entities:
            setattr(self, e.name, self._keep(f"silver_{e.name}", self.table(e.name)))
        return self

    def settle_items(self) -> "SilverBuild":
        """Write the Silver lines and the refused candidates in one go, for jobs that need both: the lines are
        then shuffled once."""
        silver = self.order_items.withColumn(REASON, F.lit(None).cast("string"))
        both = self._keep("settled_items", silver.unionByName(self.unmatched_items.select(*silver.columns)))
        self.order_items = both.filter(F.col(REASON).isNull()).drop(REASON)
        self.unmatched_items = both.filter(F.col(REASON).isNotNull())
        return self

    # -- rejects --------------------------------------------------------------------------
    def rule_rejects(self, entity: Entity) -> DataFrame:
        """Every Bronze row failing a rule, repeats included, with its first failing rule."""
        return tag(self.bronze(entity), entity).filter(F.col(REASON).isNotNull())

    @cached_property
    def unmatched_orders(self) -> DataFrame:
        """Current order candidates whose customer does not exist (yet)."""
        now = self.order_fold.filter(F.col(fold.UNTIL).isNull() & ~F.col("accepted_now"))
        return now.withColumn(REASON, F.lit("unknown_customer_id"))

    @cached_property
    def unmatched_items(self) -> DataFrame:
        """Current line candidates not accepted: their order is not accepted now, else their
        product does not exist."""
        now = reduce(DataFrame.unionByName, (
            fold.current_item_candidates(versions, self.accepted_orders_now, self.small_products(self.product_from))
            for versions, _ in self._item_version_parts()))
        now = now.filter(~(F.col("order_ok") & F.col("product_ok")))
        return now.withColumn(
            REASON, F.when(~F.col("order_ok"), F.lit("unknown_order_id")).otherwise(F.lit("unknown_product_id")))

    def entity_rejects(self, entity: Entity) -> DataFrame:
        """Stored reject rows of one entity (Silver columns, raw date text, reason): rule rejects
        plus, for orders and lines, the candidates the foreign-key checks did not accept."""
        cols = reject_columns(entity)
        out = self.rule_rejects(entity).select(*cols)
        if entity is ORDERS:
            out = out.unionByName(self.unmatched_orders.select(*cols))
        elif entity is ORDER_ITEMS:
            out = out.unionByName(self.unmatched_items.select(*cols))
        return out

    def rejects(self) -> DataFrame:
        """The reject listing of the last delivery: rule rejects of every Bronze row plus the
        candidates the foreign-key checks did not accept."""
        parts = [reject_view(self.entity_rejects(e), e) for e in ENTITIES]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select(*REJECT_COLUMNS)

    def materialize(self) -> "Layers":
        """The four Silver tables and their reject tables, written."""
        self.settle_items().store(CUSTOMERS, PRODUCTS, ORDERS)
        silver = {e.name: self.table(e.name) for e in ENTITIES}
        rejects = {e.name: self._keep(f"rejects_{e.name}", self.entity_rejects(e)) for e in ENTITIES}
        bronze = {e.name: self.bronze(e) for e in ENTITIES}
        return Layers(bronze, silver, rejects)


class Layers:
    """Bronze, Silver and reject tables of one state, by entity name."""

    def __init__(self, bronze: dict[str, DataFrame], silver: dict[str, DataFrame], rejects: dict[str, DataFrame]):
        self.bronze, self.silver, self.rejects = bronze, silver, rejects

    def reject_listing(self) -> DataFrame:
        parts = [reject_view(self.rejects[e.name], e) for e in ENTITIES]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select(*REJECT_COLUMNS)


def _written(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    return write_parquet_and_read(df, fresh_dir(spark, name))


def silver_customers(spark: SparkSession, base_dir: str, upto: int | None = None) -> DataFrame:
    """Newest valid row of every customer over the deliveries, written as a table."""
    return _written(SilverBuild(spark, base_dir, upto).customers, spark, "silver_customers")


def silver_products(spark: SparkSession, base_dir: str, upto: int | None = None) -> DataFrame:
    """Newest valid row of every product over the deliveries, written as a table."""
    return _written(SilverBuild(spark, base_dir, upto).products, spark, "silver_products")


def silver_orders(spark: SparkSession, base_dir: str, upto: int | None = None) -> DataFrame:
    """Orders after the deliveries are folded in order: a candidate is upserted only once its
    customer exists, so an older good version survives a rejected update."""
    return _written(SilverBuild(spark, base_dir, upto).orders, spark, "silver_orders")


def silver_order_items(spark: SparkSession, base_dir: str, upto: int | None = None) -> DataFrame:
    """Order lines after the fold: upserted only while their order's candidate is accepted and
    their product exists."""
    return _written(SilverBuild(spark, base_dir, upto).order_items, spark, "silver_order_items")


def silver_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reject listing of the last load: rule rejects of every Bronze row plus the foreign-key
    rejects of the last delivery."""
    return _written(SilverBuild(spark, base_dir).rejects(), spark, "silver_rejects")


def reject_reason_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per entity and reject reason in the last load's rejects."""
    return reason_counts(SilverBuild(spark, base_dir).rejects())


def customers_as_of(spark: SparkSession, base_dir: str, version: int = 13) -> DataFrame:
    """Silver customers as they stood after delivery ``version``."""
    return SilverBuild(spark, base_dir, version).customers


def silver_orders_as_of(spark: SparkSession, base_dir: str, version: int = 14) -> DataFrame:
    """Silver orders as they stood after delivery ``version``."""
    return SilverBuild(spark, base_dir, version).orders
