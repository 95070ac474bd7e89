"""Access to the published tables of a feed's model."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starbuild.operators.facts import for_lookup
from starbuild.operators.staging import stage_sales
from starbuild.plans import sales_model as sm
from starbuild.plans.fact_table import RESOLVED, RESOLVED_SCHEMA
from starbuild.plans.store import Snapshot, SnapshotStore, read_folders
from starbuild.plans.warehouse import model_store


#: The landed feeds of a folder: the quarterly batches, and with them the correction batches loaded in between.
QUARTERLY = ("sales_feed",)
CORRECTIONS = ("correction_feed",)
WITH_CORRECTIONS = QUARTERLY + CORRECTIONS


def feed_paths(data_dir: str, feeds: tuple[str, ...] = QUARTERLY) -> list[str]:
    return [f"{data_dir.rstrip('/')}/{name}.parquet" for name in feeds]


def read_feed(spark: SparkSession, data_dir: str, feeds: tuple[str, ...] = QUARTERLY) -> DataFrame:
    return spark.read.parquet(*feed_paths(data_dir, feeds))


class Model:
    """The latest published snapshot of the model built from a folder's feeds."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        feeds: tuple[str, ...] = QUARTERLY,
        store: SnapshotStore | None = None,
    ):
        store = store or model_store(spark, *feed_paths(data_dir, feeds))
        self._open(spark, lambda: read_feed(spark, data_dir, feeds), store.latest())
        self.store = store

    @classmethod
    def of(cls, feed: DataFrame, snapshot: Snapshot) -> Model:
        """The tables of a snapshot, published or not, and the feed they were built from."""
        model = cls.__new__(cls)
        model._open(feed.sparkSession, lambda: feed, snapshot)
        return model

    def _open(self, spark: SparkSession, read: Callable[[], DataFrame], snapshot: Snapshot) -> None:
        self.spark, self._read, self.snapshot = spark, read, snapshot

    @property
    def feed(self) -> DataFrame:
        """The landed rows of every batch."""
        return self._read()

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.snapshot.tables[name])

    def dim(self, name: str) -> DataFrame:
        return self.table(name)

    def lookup(self, name: str, versions: DataFrame | None = None) -> DataFrame:
        """A dimension, or ``versions`` with other columns of it, to be joined with sales lines."""
        return for_lookup(self.dim(name) if versions is None else versions, self.snapshot.max_keys[name])

    @property
    def fact(self) -> DataFrame:
        return self.table(sm.FACT_TABLE)

    def load_dates(self) -> DataFrame:
        """The load date of every batch."""
        return self.feed.select("load_date").distinct()

    def staged_lines(self) -> DataFrame:
        """Typed sales lines of every batch of the feed (``load_date`` kept)."""
        return stage_sales(self.feed, keep=["load_date"])

    def resolved_lines(self) -> DataFrame:
        """Collapsed resolved lines of every batch (``load_date`` + fact columns)."""
        return read_folders(self.spark, self.snapshot.parts[RESOLVED].values(), RESOLVED_SCHEMA)


def named(dim: DataFrame, key: str, cols: dict[str, str]) -> DataFrame:
    """A dimension reduced to its key and renamed columns, for following stored keys."""
    return dim.select(F.col(key), *[F.col(src).alias(dst) for src, dst in cols.items()])


def with_parents(m: Model, name: str) -> DataFrame:
    """Every version of a dimension with the columns of the parent rows its keys name, up to the top.

    Validity columns are those of the dimension itself.
    """
    spec = sm.DIMENSION_BY_NAME[name]
    out = m.dim(name)
    while spec.parent is not None:
        parent = sm.DIMENSION_BY_NAME[spec.parent.dimension]
        out = out.join(m.dim(parent.name).select(parent.key, *parent.value_columns), parent.key)
        spec = parent
    return out


def fact_totals(fact: DataFrame, *keys: str | Column) -> DataFrame:
    """Rows and summed measures of the fact table for each value of ``keys``.

    Grouping by surrogate keys first leaves few rows to join to a dimension, and a
    customer with very many lines is summed before anything is shuffled.
    """
    measures = ("quantity", "sales", "discount_amount", "revenue", "profit")
    return fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("fact_rows"), *[F.sum(c).alias(c) for c in measures])


def summed(totals: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Totals added up to coarser groups."""
    return totals.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in measures])
