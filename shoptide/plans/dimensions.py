"""Dimension table queries: upserts, CDC merges and change history.

In each table the latest record for a key overwrites the entire row, including nulls, and strings are
stored unmodified. The ``dim_*`` queries return the stored table.

Queries that merge, delete or refresh rows use an isolated copy under ``own/``, because their rows
lack the names or the reference date that the order jobs expect in the shared tables.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, when

from shoptide.operators.changes import (
    filter_table_changes,
    get_routed_images,
    explode_row_images,
    with_fields,
)
from shoptide.operators.history import build_validity_periods
from shoptide.plans.records import AS_OF
from shoptide.schemas import HISTORY
from shoptide.session import cached, get_isolated_warehouse, together, resolve_warehouse
from shoptide.sources.inputs import read_feed, read_table
from shoptide.sources.keyed import store
from shoptide.sources.topics import Quarantine
from shoptide.streaming.at_arrival import ArticleAtArrivalJob
from shoptide.streaming.dimensions import (
    ArticleJob,
    BrandJob,
    CategoryJob,
    ProductJob,
    ProvinceJob,
    UserJob,
)


def dim_province(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert the province dimension, used to enrich orders with province names and codes."""
    return ProvinceJob(spark, warehouse).run(data_dir).read()


def dim_trademark(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert the brand dimension, used to enrich SKUs with brand names."""
    return BrandJob(spark, warehouse).run(data_dir).read()


def dim_category3(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert the leaf category dimension, which holds each category's name and parent."""
    return CategoryJob(spark, warehouse).run(data_dir).read()


def dim_spu(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert the product (SPU) dimension. Each product groups related SKUs."""
    return ProductJob(spark, warehouse).run(data_dir).read()


def dim_user(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    as_of: date | str = AS_OF,
) -> DataFrame:
    """Upsert the user dimension, deriving each user's gender label and age group on ``as_of``.

    Users whose birthday is not a valid yyyy-MM-dd date are kept with a null age group.
    """
    return UserJob(spark, warehouse, as_of).run(data_dir).read()


def dim_sku(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert the SKU dimension, enriched with brand, category and product names.

    Those three dimensions are loaded first. A failed lookup leaves only the corresponding name null.
    """
    return ArticleJob(spark, warehouse).load_names(data_dir).run(data_dir).read()


def stream_dim_sku_at_arrival(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Enrich each SKU with dimension names as of its arrival time, and flag stale rows.

    Renames do not propagate to SKUs that arrived earlier. ``is_stale`` marks the rows that need a refresh.
    """
    return ArticleAtArrivalJob(spark, warehouse).run(data_dir).read()


def dim_user_merge_feed(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Merge user changes from the object feed into the user dimension and report the action per user.

    ``action`` is 'kept' for users with no change record, otherwise 'inserted', 'updated' or 'unchanged'.
    Deletes are ignored, and changes without a valid id are quarantined.
    """
    user_job = UserJob(
        spark, get_isolated_warehouse(spark, warehouse, "merged_users")
    ).load(data_dir)
    fields = ("user_level", "birthday", "gender")
    before_merge = user_job.stored().select("id", struct(*fields).alias("before"))
    row_images = get_routed_images(
        filter_table_changes(
            "user_info", read_feed(spark, data_dir, "change_feed_object")
        )
    )
    with cached(with_fields(row_images, "user_info").drop("doc")) as changes:
        together(
            spark,
            lambda: user_job.merge(changes.where("id IS NOT NULL")),
            lambda: Quarantine(spark, user_job.warehouse, user_job.name).reject(
                changes.where("id IS NULL"), "'no_key'"
            ),
        )
    action = (
        when(col("origin") == HISTORY, "kept")
        .when(isnull("before"), "inserted")
        .when(col("before") == struct(*fields), "unchanged")
        .otherwise("updated")
    )
    return (
        user_job.stored()
        .join(before_merge, "id", "left")
        .select("id", *fields, action.alias("action"))
    )


def sku_snapshot_with_deletes(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Apply the array feed to the SKU dimension: inserts, plus the updates and deletes that routing drops.

    The latest change per SKU takes precedence. Returns the remaining SKUs, with ``origin`` 'stored' or 'feed'.
    """
    records = filter_table_changes(
        "sku_info", read_feed(spark, data_dir, "change_feed_array")
    )
    row_images = explode_row_images(
        records.where("op IN ('INSERT', 'UPDATE', 'DELETE')")
    )
    sku_job = ArticleJob(
        spark, get_isolated_warehouse(spark, warehouse, "article_snapshot")
    ).load(data_dir)
    with cached(
        with_fields(row_images, "sku_info").where("id IS NOT NULL").drop("doc", "body")
    ) as changes:
        sku_job.merge(changes, deleted="op = 'DELETE'")
    origin_expr = f"if(origin = {HISTORY}, 'stored', 'feed') AS origin"
    return sku_job.stored().selectExpr("id", "price", "sku_name", "tm_id", origin_expr)


def user_age_group_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    as_of: date | str = "2025-01-01",
) -> DataFrame:
    """Refresh the stored age groups, which are otherwise computed only when a user's row is written.

    Only users whose age group differs on ``as_of`` are rewritten and returned.
    """
    return (
        UserJob(spark, get_isolated_warehouse(spark, warehouse, "refreshed_users"))
        .load(data_dir)
        .refresh_age_groups(as_of)
    )


def sku_price_history(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Build and store an SCD Type 2 price history from the SKU change stream.

    One row per SKU and price period, valid from the arrival of the message that set the price until
    the arrival of the next price change. Changes to other columns do not create a new version.
    """
    versions = read_table(spark, data_dir, "sku_info").withColumnRenamed("id", "sku_id")
    path = f"{resolve_warehouse(spark, warehouse)}/dim/sku_price_history"
    return store(
        build_validity_periods(versions, "sku_id", "price"), path, ["sku_id", "version"]
    )
