"""Maintain the six dimension tables. The latest row per key fully replaces earlier ones (SCD Type 1)."""

from datetime import date
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shoptide.functions.people import age_group, gender_name
from shoptide.functions.times import as_date, utc_date
from shoptide.operators.joins import lookup_join
from shoptide.schemas import (
    ENVELOPE_SCHEMA,
    POSITION_COLUMNS,
    SOURCE_TABLES,
    get_primary_key,
    get_column_names,
    with_position,
)
from shoptide.session import together
from shoptide.sources.inputs import read_table
from shoptide.sources.keyed import KeyedTable
from shoptide.streaming.job import Batch, StreamJob
from shoptide.streaming.upserts import keep_latest


class DimensionJob(StreamJob):
    """Upsert a source table's stream into a dimension table, adding the ``derived`` columns via ``complete``.

    Each row is stored with its stream position, so late stale versions and replayed batches have no
    effect. For the same reason, deleted keys are retained as tombstones.
    """

    derived: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, warehouse: str | None = None):
        super().__init__(spark, warehouse)
        (self.source_table,) = self.inputs
        self.key = get_primary_key(self.source_table)
        schema = ", ".join(
            [
                SOURCE_TABLES[self.source_table],
                *self.derived,
                ENVELOPE_SCHEMA,
                "deleted boolean",
            ]
        )
        self.table = KeyedTable(
            spark, f"{self.warehouse}/dim/{self.source_table}", schema, [self.key]
        )

    def complete(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        """Add the derived columns to ``df`` before it is written. See ``enrich`` for ``keys``."""
        return df

    def process(self, batch: Batch) -> None:
        self.merge(batch.rows)

    def merge(self, df: DataFrame, deleted: str = "false") -> Self:
        """Merge row versions into the table. Rows matching the SQL predicate ``deleted`` soft-delete their key."""
        columns = get_column_names(
            f"{SOURCE_TABLES[self.source_table]}, {ENVELOPE_SCHEMA}"
        )
        versions = with_position(df).selectExpr(*columns, f"{deleted} AS deleted")
        keep_latest(self.table, versions, [self.key], POSITION_COLUMNS).apply(
            partial(self.complete, keys=versions)
        )
        return self

    def load(self, source: str) -> Self:
        """Merge all of this table's data from the ``source`` directory as a single batch."""
        return self.merge(read_table(self.spark, source, self.source_table))

    def stored(self) -> DataFrame:
        """Return the current rows, each with the position of the message that wrote it."""
        return self.table.read().where("NOT deleted").drop("deleted")

    def read(self) -> DataFrame:
        return self.stored().drop(*get_column_names(ENVELOPE_SCHEMA))

    def enrich(
        self, df: DataFrame, join_key: str, *columns: str, keys: DataFrame | None = None
    ) -> DataFrame:
        """Add ``columns`` (SQL expressions) from the current table; they are null where ``join_key`` has no match.

        For a large table, only the required keys are read. If ``keys`` is given, they are taken from it
        instead of ``df``; it should have the same join key and be cheaper to compute.
        """
        lookup_keys = (df if keys is None else keys).selectExpr(
            f"{join_key} AS {self.key}"
        )
        dim_df = self.table.covering(lookup_keys).where("NOT deleted")
        return lookup_join(
            df, dim_df.selectExpr(f"{self.key} AS {join_key}", *columns), join_key
        )


class ProvinceJob(DimensionJob):
    """Maintain the province dimension."""

    name = "dim-province"
    inputs = ("base_province",)


class BrandJob(DimensionJob):
    """Maintain the brand dimension."""

    name = "dim-brand"
    inputs = ("base_trademark",)

    def read(self) -> DataFrame:
        return super().read().withColumnRenamed("tm_id", "id")


class CategoryJob(DimensionJob):
    """Maintain the category dimension."""

    name = "dim-category"
    inputs = ("base_category3",)


class ProductJob(DimensionJob):
    """Maintain the product (SPU) dimension. Each product groups related SKUs."""

    name = "dim-product"
    inputs = ("spu_info",)


class UserJob(DimensionJob):
    """Maintain the user dimension, adding an age group and a gender label.

    The age group is computed on the ``as_of`` date, which defaults to each row's arrival date.
    """

    name = "dim-user"
    inputs = ("user_info",)
    derived = ("age_group string", "gender_name string")

    def __init__(
        self,
        spark: SparkSession,
        warehouse: str | None = None,
        as_of: date | str | None = None,
    ):
        super().__init__(spark, warehouse)
        self._on = utc_date("received_at") if as_of is None else lit(as_date(as_of))

    def complete(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                "age_group": age_group("birthday", self._on),
                "gender_name": gender_name("gender"),
            }
        )

    def refresh_age_groups(self, as_of: date | str) -> DataFrame:
        """Update the users whose age group has changed by ``as_of``, and return their old and new groups."""
        new_group = age_group("birthday", lit(as_date(as_of)))
        changed_users = self.table.read().where(
            ~col("deleted") & (col("age_group") != new_group)
        )
        self.table.upsert(changed_users.withColumn("age_group", new_group))
        return changed_users.select(
            "id", col("age_group").alias("old_group"), new_group.alias("new_group")
        )


class ArticleJob(DimensionJob):
    """Maintain the SKU dimension, looking up brand, category and product names at processing time."""

    name = "dim-article"
    inputs = ("sku_info",)
    derived = ("category3_name string", "spu_name string", "tm_name string")

    def __init__(self, spark: SparkSession, warehouse: str | None = None):
        super().__init__(spark, warehouse)
        self.products = ProductJob(spark, self.warehouse)
        self.brands = BrandJob(spark, self.warehouse)
        self.categories = CategoryJob(spark, self.warehouse)

    def complete(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        df = self.products.enrich(df, "spu_id", "spu_name", keys=keys)
        df = self.brands.enrich(df, "tm_id", "tm_name", keys=keys)
        return self.categories.enrich(
            df, "category3_id", "name AS category3_name", keys=keys
        )

    def load_names(self, source: str) -> Self:
        """Load the product, brand and category dimensions used to enrich SKUs."""
        load_dimensions(source, self.products, self.brands, self.categories)
        return self


def load_dimensions(source: str, *jobs: DimensionJob) -> None:
    """Load independent dimensions concurrently."""
    together(jobs[0].spark, *(partial(job.load, source) for job in jobs))
