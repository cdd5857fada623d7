"""Streaming jobs for order lines: enrichment and real-time brand sales aggregation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, window

from shoptide.functions.money import line_value, total, total_units
from shoptide.operators.versions import first_per_key
from shoptide.schemas import SOURCE_TABLES, TOTAL_TYPE, get_column_names
from shoptide.sources.keyed import KeyedTable
from shoptide.sources.topics import Arrivals, Topic
from shoptide.streaming.dimensions import ArticleJob
from shoptide.streaming.job import MAX_PRINTED_ROWS, Batch, StreamJob
from shoptide.streaming.upserts import keep_first, update_totals

_SKU_ATTRIBUTES_SCHEMA = "spu_id bigint, tm_id bigint, category3_id bigint, spu_name string, tm_name string, category3_name string"
ENRICHED_LINE_SCHEMA = f"{SOURCE_TABLES['order_detail']}, {_SKU_ATTRIBUTES_SCHEMA}"


def enriched_lines(spark: SparkSession, warehouse: str) -> Topic:
    """Return the output topic of ``LineEnricher``."""
    return Topic(spark, f"{warehouse}/dwd/order_detail", ENRICHED_LINE_SCHEMA)


class LineEnricher(StreamJob):
    """Enrich each order-line message with its SKU's product, brand and category, and publish it.

    Each batch joins against the latest SKU dimension. With ``echo``, each batch's first rows are printed.
    """

    name = "enrich-lines"
    inputs = ("order_detail",)

    def __init__(
        self, spark: SparkSession, warehouse: str | None = None, echo: bool = False
    ):
        super().__init__(spark, warehouse)
        self.articles = ArticleJob(spark, self.warehouse)
        self.published = enriched_lines(spark, self.warehouse)
        self._echo = echo

    def process(self, batch: Batch) -> None:
        # Cache the batch to avoid re-parsing the routed lines' JSON on every action.
        messages = batch.cache(batch.rows.distinct())
        arrivals = Arrivals.of(messages)
        new_lines = self.published.unseen(messages, arrivals)
        enriched = self.articles.enrich(
            new_lines,
            "sku_id",
            *get_column_names(_SKU_ATTRIBUTES_SCHEMA),
            keys=messages,
        )
        if self._echo:
            enriched.show(MAX_PRINTED_ROWS, truncate=False)
        self.published.append(enriched, arrivals)

    def read(self) -> DataFrame:
        return self.published.read().select(
            "seq", *get_column_names(ENRICHED_LINE_SCHEMA)
        )


class BrandSalesJob(StreamJob):
    """Aggregate sales per brand over sliding windows on ``create_time``.

    Each line is counted once, however late, using its first version and the brand stored when it arrives.
    Brands are looked up in the SKU dimension of ``article_warehouse``, which defaults to the job's warehouse.
    """

    name = "brand-sales"
    inputs = ("order_detail",)
    used_columns = {
        "order_detail": ("id", "seq", "create_time", "sku_id", "order_price", "sku_num")
    }

    def __init__(
        self,
        spark: SparkSession,
        warehouse: str | None = None,
        length: str = "60 minutes",
        slide: str = "15 minutes",
        article_warehouse: str | None = None,
    ):
        super().__init__(spark, warehouse)
        line_schema = f"id bigint, seq bigint, create_time timestamp, tm_id bigint, sku_num bigint, line_value {TOTAL_TYPE}"
        window_schema = f"window_start timestamp, tm_id bigint, lines bigint, units bigint, amount {TOTAL_TYPE}"
        self.articles = ArticleJob(spark, article_warehouse or self.warehouse)
        self.counted = KeyedTable(
            spark, f"{self.warehouse}/state/{self.name}", line_schema, ["id"]
        )
        self.windows = KeyedTable(
            spark,
            f"{self.warehouse}/ads/brand_sales",
            window_schema,
            ["window_start", "tm_id"],
        )
        self._window = window("create_time", length, slide)

    def process(self, batch: Batch) -> None:
        lines = first_per_key(batch.rows).withColumn("line_value", line_value())
        lines_with_brand = self.articles.enrich(
            lines, "sku_id", "tm_id", keys=batch.rows
        )
        line_upsert = keep_first(
            self.counted,
            lines_with_brand.select(*self.counted.columns),
            ["id"],
            batch=batch,
        )
        update_totals(self.windows, line_upsert, self._measure, batch.token)
        line_upsert.apply()

    def read(self) -> DataFrame:
        return self.windows.read()

    def _measure(self, lines: DataFrame) -> DataFrame:
        return lines.groupBy(self._window["start"].alias("window_start"), "tm_id").agg(
            count("*").alias("lines"),
            total_units().alias("units"),
            total("line_value").alias("amount"),
        )
