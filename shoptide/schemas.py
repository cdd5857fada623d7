"""Input stream schemas and message ordering."""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

MONEY_TYPE = "decimal(16,2)"
TOTAL_TYPE = "decimal(38,2)"

# Row schemas of the source database tables, shared by typed streams and CDC records.
SOURCE_TABLES = {
    "order_info": (
        f"id bigint, province_id bigint, order_status string, user_id bigint, final_total_amount {MONEY_TYPE}, "
        f"benefit_reduce_amount {MONEY_TYPE}, original_total_amount {MONEY_TYPE}, feight_fee {MONEY_TYPE}, "
        "expire_time timestamp, create_time timestamp, operate_time timestamp"
    ),
    "order_detail": (
        f"id bigint, order_id bigint, sku_id bigint, order_price {MONEY_TYPE}, sku_num bigint, "
        "sku_name string, create_time timestamp"
    ),
    "user_info": "id bigint, user_level string, birthday string, gender string",
    "sku_info": (
        f"id bigint, spu_id bigint, price {MONEY_TYPE}, sku_name string, tm_id bigint, "
        "category3_id bigint, create_time timestamp"
    ),
    "spu_info": "id bigint, spu_name string",
    "base_province": "id bigint, name string, area_code string, iso_code string",
    "base_trademark": "tm_id bigint, tm_name string",
    "base_category3": "id bigint, name string, category2_id bigint",
}

RAW_TABLES = ("app_log", "change_feed_object", "change_feed_array")

_PAYLOAD_SCHEMAS = SOURCE_TABLES | {
    "start_log": (
        "mid string, uid string, ar string, ch string, vc string, "
        "start_info struct<entry string, loading_ms int>, ts bigint"
    ),
    **{name: "body string" for name in RAW_TABLES},
    **{f"{name}_repair": "source_seq bigint, body string" for name in RAW_TABLES},
}

INPUT_SCHEMAS = {
    name: f"seq bigint, received_at timestamp, {payload}"
    for name, payload in _PAYLOAD_SCHEMAS.items()
}
INPUT_SCHEMAS["documents"] = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# `seq` only orders messages within a stream. Across streams, `origin` sets the order: typed history,
# the array feed (only its inserts are routed), the object feed (which also carries updates), then
# raw logs. `pos` is a row's index within a multi-row record.
HISTORY, ARRAY_FEED, OBJECT_FEED, RAW_LOG = range(4)
FEED_ORIGINS = {"change_feed_array": ARRAY_FEED, "change_feed_object": OBJECT_FEED}
POSITION_COLUMNS = ("origin", "seq", "pos")
ENVELOPE_SCHEMA = "origin int, seq bigint, pos int, received_at timestamp"


@cache
def struct_of(ddl: str) -> StructType:
    """Parse a DDL schema string into a ``StructType``."""
    return StructType.fromDDL(ddl)


def get_column_names(ddl: str) -> list[str]:
    """Return the column names in a DDL schema string."""
    return struct_of(ddl).fieldNames()


def get_primary_key(table: str) -> str:
    """Return the primary key of a source table, which is always its first column."""
    return SOURCE_TABLES[table].split()[0]


def with_position(messages: DataFrame, origin: int = HISTORY) -> DataFrame:
    """Add the ``origin`` and ``pos`` columns with default values if they are missing."""
    defaults = {"origin": origin, "pos": 0}
    default_exprs = [
        f"{value} AS {name}"
        for name, value in defaults.items()
        if name not in messages.columns
    ]
    return messages.selectExpr("*", *default_exprs) if default_exprs else messages
