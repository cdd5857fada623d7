"""Report tests on a small synthetic shop dataset, with expected rows calculated by hand rather than by SQL."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest

from shoptide.catalog import QUERIES
from tests.support import NOON, NOON_MS, at, append_input_rows, collect_sorted_rows

DAY, DAY_MS = 86_400, 86_400_000
FEB_29 = date(2024, 2, 29)
MAR_1 = date(2024, 3, 1)
MAR_8 = date(2024, 3, 8)
FEED_TIME = datetime(2024, 3, 14, 8, tzinfo=UTC)
MONEY_COLUMNS = {
    "original_total_amount",
    "benefit_reduce_amount",
    "feight_fee",
    "final_total_amount",
}


def table(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dicts keyed by column name. Omitted trailing columns use their defaults."""
    named_rows = (zip(columns.split(), row) for row in rows)
    return [
        {
            name: Decimal(value) if name in MONEY_COLUMNS else value
            for name, value in row
        }
        for row in named_rows
    ]


def make_cdc_event(op: str, source_table: str, data: object) -> dict:
    return {"body": json.dumps({"type": op, "table": source_table, "data": data})}


CREATE_TIME_FIELD = {"create_time": "2024-03-14 08:00:00"}
NEW_ORDER = {
    "id": 50,
    "user_id": "1",
    "province_id": 1,
    "final_total_amount": 15,
    "original_total_amount": "20",
}
SAMPLE_TABLES = {
    "start_log": table(
        "seq mid uid ch vc ts start_info",
        (1, "a", "1", "web", "v1", NOON_MS - DAY_MS),
        (2, "a", "1", "app", "v2", NOON_MS - 1000, {"loading_ms": 4000}),
        (3, "a", "1", "app", "v2", NOON_MS - 1000, {"loading_ms": 4000}),
        (4, "a", "1", "app", "v2", NOON_MS + 1000, {"loading_ms": 1000}),
        *[(5, "b", "2", "web", "v1", NOON_MS)] * 2,
        (6, "b", None, "web", "v1", NOON_MS + 7 * DAY_MS),
        (7, None, "1", "web", "v1", NOON_MS),
    ),
    "order_info": table(
        "id user_id province_id order_status create_time original_total_amount final_total_amount"
        " benefit_reduce_amount feight_fee operate_time",
        (1, 1, 1, "unpaid", NOON, 30, 25.5, 5, 0.5),
        (1, 1, 1, "paid", NOON, 30, 25.5, 5, 0.5, at(60)),
        (2, 1, 9, "unpaid", at(7 * DAY), 10, 12),
        (3, 2, 1, "cancelled", at(-DAY - 3600), 4, 4),
        (4, 3),
    ),
    "order_detail": table(
        "id order_id sku_id order_price sku_num create_time",
        (10, 1, 100, 10, 1, at(20)),
        (11, 1, 101, 10, 2, at(21)),
        (12, 2, 100, 9, 1),
        (13, 99, 999, 1, 3, NOON),
    ),
    "sku_info": table(
        "id spu_id tm_id category3_id price sku_name received_at",
        (100, 5, 7, 30, 11, "Green tea"),
        (100, 5, 7, 30, 11, "Fine green tea"),
        (100, 5, 7, 30, 12, "Fine green tea", at(30)),
        (101, 6, 8, 30, 10, "Blue cup"),
    ),
    "spu_info": table("id spu_name received_at", (5, "Tea", NOON), (6, "Cup", NOON)),
    "base_trademark": table("tm_id tm_name", (7, "Leaf")),
    "base_category3": table("id name category2_id", (30, "Drinks", 3)),
    "base_province": table("id name iso_code", (1, "North", "N")),
    "user_info": table(
        "id received_at gender birthday",
        (1, NOON, "M", "1990-01-01"),
        (2, at(10)),
        (5,),
    ),
    "change_feed_object": [
        make_cdc_event("insert", "order_info", NEW_ORDER | CREATE_TIME_FIELD),
        make_cdc_event(
            "insert",
            "order_detail",
            dict(id=60, order_id=50, sku_id=100, order_price=20, sku_num=1)
            | CREATE_TIME_FIELD,
        ),
        make_cdc_event(
            "update", "order_info", {"id": 51, "user_id": "n/a"} | CREATE_TIME_FIELD
        ),
        make_cdc_event("delete", "order_info", {"id": 1}),
        {"body": "{oops"},
        make_cdc_event("insert", "order_info", {}),
    ],
    "change_feed_array": [
        make_cdc_event(
            "INSERT",
            "order_detail",
            [None, {"id": "60", "sku_num": "x"}, {"id": "61", "order_price": "2.50"}],
        ),
        make_cdc_event("UPDATE", "order_info", [{}]),
    ],
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("shop")
    for table_name, rows in SAMPLE_TABLES.items():
        append_input_rows(input_dir, table_name, rows)
    return str(input_dir)


def test_launches_from_phones_sharing_device_id_are_not_counted_as_restarts(
    spark, tmp_path
):
    append_input_rows(
        tmp_path,
        "start_log",
        [{"mid": "placeholder", "ar": str(n), "ts": NOON_MS + n} for n in range(6)],
    )
    assert collect_sorted_rows(QUERIES["app_version_health"](spark, str(tmp_path))) == [
        (MAR_1, None, 6, 0, 6, 0, None)
    ]


def test_search_supports_deep_pagination(spark, tmp_path):
    ids = range(50_003)
    columns = {
        "doc_id": ids,
        "text": ["with"] * len(ids),
        "lang": ["en"] * len(ids),
        "n_chars": [None, *ids[:0:-1]],
    }
    append_input_rows(tmp_path, "documents", pa.table(columns))
    page_df = QUERIES["doc_search_page"](spark, str(tmp_path), offset=50_000).select(
        "hit_rank", "doc_id", "total_hits"
    )
    assert collect_sorted_rows(page_df) == [
        (50_001, 2, 50_003),
        (50_002, 1, 50_003),
        (50_003, 0, 50_003),
    ]
