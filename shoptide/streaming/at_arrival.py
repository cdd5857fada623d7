"""Point-in-time joins that enrich rows with changing dimensions as of each row's arrival time."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, struct, when

from shoptide.frames import union_all
from shoptide.functions.people import gender_name
from shoptide.functions.times import timestamp_literal
from shoptide.operators.as_of import as_of_join
from shoptide.operators.joins import lookup_join
from shoptide.operators.versions import latest_per_key
from shoptide.schemas import get_primary_key
from shoptide.session import together
from shoptide.sources.keyed import KeyedTable
from shoptide.streaming.job import Batch, StreamJob
from shoptide.streaming.upserts import Upsert, keep_first, keep_latest


class Dimension(NamedTuple):
    """A dimension lookup: the source ``table``, the join key ``on`` and the string ``columns`` to add."""

    table: str
    on: str
    columns: tuple[str, ...]

    @property
    def version(self) -> str:
        """The DDL schema of the fields copied from a dimension version."""
        return ", ".join(["seq bigint", *(f"{name} string" for name in self.columns)])


class PointInTimeLookupJob(StreamJob):
    """Store one row per ``id`` of the first input, enriched with a struct from each of ``dimensions``.

    The full dimension history is retained, so the streams need not be read in sync. A version that is
    processed late is backfilled into rows that arrived after it, but never applies to earlier rows.
    """

    dimensions: tuple[Dimension, ...]
    keep = staticmethod(keep_first)

    def __init__(self, spark: SparkSession, warehouse: str | None = None):
        super().__init__(spark, warehouse)
        dim_fields = (
            f"{dim.on} bigint, {dim.table} struct<{dim.version}>"
            for dim in self.dimensions
        )
        schema = ", ".join(
            ["id bigint, seq bigint, received_at timestamp", *dim_fields]
        )
        self.table = KeyedTable(
            spark, f"{self.warehouse}/dwd/{self.inputs[0]}_at_arrival", schema, ["id"]
        )
        self.versions = {
            dim: KeyedTable(
                spark,
                f"{self.warehouse}/state/{self.name}/{dim.table}",
                f"{dim.on} bigint, known_at timestamp, {dim.version}",
                [dim.on, "seq"],
            )
            for dim in self.dimensions
        }

    def process(self, batch: Batch) -> None:
        messages, *dim_changes = batch.inputs
        columns = ["id", "seq", "received_at", *(dim.on for dim in self.dimensions)]
        row_upsert = self.keep(
            self.table, messages.select(*columns), ["id"], batch=batch
        )
        dim_upserts = {
            dim: self._new_versions(dim, changes, batch)
            for dim, changes in zip(self.dimensions, dim_changes)
        }
        old_rows = row_upsert.old
        new_rows = row_upsert.new
        if not self.table.is_new():
            backfill_rows = batch.cache(
                self._overtaken(dim_upserts).join(
                    new_rows.select("id"), "id", "left_anti"
                )
            )
            old_rows = old_rows.unionByName(backfill_rows)
            new_rows = new_rows.unionByName(backfill_rows.select(*columns))
        enriched = new_rows
        for dim, upsert in dim_upserts.items():
            history = upsert.preview(upsert.table.covering(new_rows.select(dim.on)))
            history = history.select(
                dim.on, "known_at", struct("seq", *dim.columns).alias(dim.table)
            )
            enriched = as_of_join(enriched, history, dim.on, "received_at", "id")
        self.table.replace(old_rows, enriched)
        together(self.spark, *(upsert.apply for upsert in dim_upserts.values()))

    def _new_versions(self, dim: Dimension, changes: DataFrame, batch: Batch) -> Upsert:
        versions = changes.selectExpr(
            f"{get_primary_key(dim.table)} AS {dim.on}",
            "received_at AS known_at",
            "seq",
            *dim.columns,
        )
        return keep_first(
            self.versions[dim], versions, [dim.on, "seq"], ["known_at"], batch
        )

    def _overtaken(self, dim_upserts: dict[Dimension, Upsert]) -> DataFrame:
        """Return the stored rows that arrived at or after the earliest new version; usually there are none."""
        timestamps = union_all(
            upsert.new.select("known_at") for upsert in dim_upserts.values()
        )
        (min_known_at,) = timestamps.selectExpr("unix_micros(min(known_at))").first()
        return self.table.where(col("received_at") >= timestamp_literal(min_known_at))


class OrderAtArrivalJob(PointInTimeLookupJob):
    """Enrich each order with its user and province as of the order's arrival time."""

    name = "orders-at-arrival"
    dimensions = (
        Dimension("user_info", "user_id", ("user_level", "gender")),
        Dimension("base_province", "province_id", ("name",)),
    )
    inputs = ("order_info", *(dim.table for dim in dimensions))
    used_columns = {
        "order_info": ("id", "seq", "received_at", *(dim.on for dim in dimensions))
    }

    def read(self) -> DataFrame:
        has_user = isnotnull("user_info")
        return self.table.read().select(
            "id",
            has_user.alias("user_known"),
            "user_info.user_level",
            when(has_user, gender_name("user_info.gender")).alias("user_gender"),
            col("base_province.name").alias("province_name"),
        )


class ArticleAtArrivalJob(PointInTimeLookupJob):
    """Enrich each SKU with its brand, category and product names as of its latest version's arrival time.

    ``is_stale`` is computed at read time, so renaming a brand does not rewrite all its SKUs.
    """

    name = "articles-at-arrival"
    dimensions = (
        Dimension("base_trademark", "tm_id", ("tm_name",)),
        Dimension("base_category3", "category3_id", ("name",)),
        Dimension("spu_info", "spu_id", ("spu_name",)),
    )
    inputs = ("sku_info", *(dim.table for dim in dimensions))
    used_columns = {
        "sku_info": ("id", "seq", "received_at", *(dim.on for dim in dimensions))
    }
    keep = staticmethod(keep_latest)

    def read(self) -> DataFrame:
        skus, stale_conditions = self.table.read(), []
        for dim, versions in self.versions.items():
            (name_column,) = dim.columns
            current = latest_per_key(versions.read(), [dim.on]).selectExpr(
                dim.on, f"{name_column} AS {dim.table}_now"
            )
            skus = lookup_join(skus, current, dim.on)
            stale_conditions.append(
                f"NOT {dim.table}.{name_column} <=> {dim.table}_now"
            )
        name_exprs = (
            "base_trademark.tm_name",
            "base_category3.name AS category3_name",
            "spu_info.spu_name",
        )
        return skus.selectExpr(
            "id", *name_exprs, f"{' OR '.join(stale_conditions)} AS is_stale"
        )
