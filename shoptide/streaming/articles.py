"""Activity metrics per SKU: views, cart additions, order lines and comments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, try_multiply, when

from shoptide.frames import union_all, with_columns_no_pushdown
from shoptide.functions.json_fields import (
    BODY_PATH,
    string_at,
    whole_number_at,
    with_parsed_body,
)
from shoptide.functions.times import MS_PER_SECOND, date_of, is_plausible
from shoptide.operators.logs import parse_logs
from shoptide.sources.keyed import KeyedTable
from shoptide.streaming.job import Batch, StreamJob
from shoptide.streaming.upserts import keep_first, update_totals

# Maps each source table to the counter that its inserts increment.
INSERT_COUNTERS = {
    "cart_info": "cart_adds",
    "order_detail": "order_lines",
    "comment_info": "comments",
}
COUNTERS = ("views", "viewers", *INSERT_COUNTERS.values())


class ArticleActivityJob(StreamJob):
    """Maintain daily counts per SKU from the app logs and the object change feed.

    Events are deduplicated against a state table: views by position, viewers by date, SKU and device,
    and inserted rows by ID. Each batch adds only new events, so duplicates are counted once.
    """

    name = "article-activity"
    inputs = ("app_log", "change_feed_object")

    def __init__(self, spark: SparkSession, warehouse: str | None = None):
        super().__init__(spark, warehouse)
        fact_schema = "counter string, id bigint, viewer string, seq bigint, dt date, sku_id bigint"
        daily_schema = f"dt date, sku_id bigint, facts bigint, {', '.join(f'{name} bigint' for name in COUNTERS)}"
        self.counted = KeyedTable(
            spark,
            f"{self.warehouse}/state/{self.name}",
            fact_schema,
            ["counter", "id", "viewer"],
        )
        self.days = KeyedTable(
            spark,
            f"{self.warehouse}/dws/article_activity",
            daily_schema,
            ["dt", "sku_id"],
            ["dt"],
        )

    def process(self, batch: Batch) -> None:
        logs, changes = batch.inputs
        facts = batch.cache(
            union_all(
                [_extract_view_events(logs), _extract_insert_events(changes)]
            ).select(*self.counted.columns)
        )
        upsert = keep_first(self.counted, facts, self.counted.key, batch=batch)
        update_totals(self.days, upsert, _measure, batch.token)
        upsert.apply()

    def read(self) -> DataFrame:
        return self.days.read().drop("facts")


def _extract_view_events(logs: DataFrame) -> DataFrame:
    page_fields = {
        "page_id": string_at("doc", f"{BODY_PATH}.page.page_id"),
        "sku_id": whole_number_at("doc", f"{BODY_PATH}.page.item"),
    }
    views = (
        parse_logs(logs, **page_fields)
        .where("kind = 'event' AND page_id = 'detail'")
        .dropna(subset=["ts", "sku_id"])
    )
    stack_expr = "stack(2, 'views', seq, '', 'viewers', bigint(unix_date(dt)), sku_id || '/' || mid) AS (counter, id, viewer)"
    return (
        views.withColumn("dt", date_of("ts"))
        .selectExpr("seq", "dt", "sku_id", stack_expr)
        .where("viewer IS NOT NULL")
    )


def _extract_insert_events(changes: DataFrame) -> DataFrame:
    table = string_at("doc", f"{BODY_PATH}.table")
    fields = {
        "op": string_at("doc", f"{BODY_PATH}.type"),
        "counter": coalesce(
            *(when(table == name, counter) for name, counter in INSERT_COUNTERS.items())
        ),
        "id": whole_number_at("doc", f"{BODY_PATH}.data.id"),
        "sku_id": whole_number_at("doc", f"{BODY_PATH}.data.sku_id"),
        "ts": try_multiply(
            whole_number_at("doc", f"{BODY_PATH}.ts"), lit(MS_PER_SECOND)
        ),
    }
    inserts = with_columns_no_pushdown(with_parsed_body(changes), fields).dropna(
        subset=list(fields)
    )
    inserts = inserts.where((col("op") == "insert") & is_plausible("ts"))
    return inserts.select(
        "counter",
        "id",
        lit("").alias("viewer"),
        "seq",
        date_of("ts").alias("dt"),
        "sku_id",
    )


def _measure(facts: DataFrame) -> DataFrame:
    return facts.selectExpr(
        "dt",
        "sku_id",
        "1 AS facts",
        *(f"int(counter = '{name}') AS {name}" for name in COUNTERS),
    )
