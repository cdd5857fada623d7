"""Shared DuckDB SQL fragments for base datasets and business rules."""


def first_versions(table: str, key: str = "id") -> str:
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY seq) = 1)"


def latest_versions(table: str, key: str = "id") -> str:
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY seq DESC) = 1)"


def utc_timestamp(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def utc_date(timestamp: str) -> str:
    return f"{utc_timestamp(timestamp)}::DATE"


def total(amount: str) -> str:
    return f"coalesce(sum({amount}), 0)::DECIMAL(38, 2)"


def age_group(as_of: str) -> str:
    birth_date = "try_cast(nullif(regexp_extract(birthday, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$'), '') AS DATE)"
    age = f"floor(date_diff('day', {birth_date}, {as_of}) / 365)"
    return f"""CASE WHEN birthday LIKE '0000%' OR {birth_date} IS NULL THEN NULL
        WHEN {age} < 20 THEN '20岁以下' WHEN {age} > 30 THEN '30岁以上' ELSE '20岁-30岁' END"""


def documents(table: str) -> str:
    """Build a subquery that deduplicates a raw table and adds ``doc``: the body if it is a JSON object, else null."""
    return f"(SELECT DISTINCT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS doc FROM {table})"


def string_at(doc: str, path: str) -> str:
    return f"CASE WHEN json_type({doc}, '$.{path}') = 'VARCHAR' THEN json_extract_string({doc}, '$.{path}') END"


def whole_number_at(doc: str, path: str) -> str:
    return _try_cast_json_field(doc, path, "-?[0-9]+", "BIGINT")


def money_at(doc: str, path: str) -> str:
    return _try_cast_json_field(
        doc, path, "-?[0-9]+([.][0-9][0-9]?0*)?", "DECIMAL(16, 2)"
    )


def time_at(doc: str, path: str) -> str:
    return _try_cast_json_field(
        doc,
        path,
        "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2}",
        "TIMESTAMP",
    )


def allocate_paid_amount(
    lines: str, share_expr: str, order_by: str = "order_detail_id", reset: str = "false"
) -> str:
    """Build a recursive CTE that allocates each order's paid amount across its ``lines`` using running totals in cents."""
    running_value = f"if({reset}, 0, walk.running_value)"
    running_amount = f"if({reset}, 0, walk.running_amount)"
    is_closing = f"{running_value} + value = original"
    allocated_amount = f"if({is_closing}, paid - {running_amount}, {share_expr})"
    return f"""(
        WITH RECURSIVE numbered AS (
            SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {order_by}) AS n,
                (line_value * 100)::HUGEINT AS value,
                (coalesce(original_total_amount, 0)::DECIMAL(38, 2) * 100)::HUGEINT AS original,
                (coalesce(final_total_amount, 0)::DECIMAL(38, 2) * 100)::HUGEINT AS paid
            FROM {lines}
        ), walk(walked_order, step, running_value, running_amount, is_closing, cents) AS (
            SELECT DISTINCT order_id, 0::BIGINT, 0::HUGEINT, 0::HUGEINT, false, 0::HUGEINT FROM numbered
            UNION ALL
            SELECT order_id, n, {running_value} + value, {running_amount} + {allocated_amount}, {is_closing}, {allocated_amount}
            FROM walk JOIN numbered ON order_id = walked_order AND n = step + 1
        )
        SELECT numbered.*, is_closing, (cents::DECIMAL(30, 0) * 0.01)::DECIMAL(16, 2) AS final_detail_amount
        FROM numbered JOIN walk ON order_id = walked_order AND n = step
    )"""


def _try_cast_json_field(doc: str, path: str, pattern: str, sql_type: str) -> str:
    return f"try_cast(nullif(regexp_extract(json_extract_string({doc}, '$.{path}'), '^{pattern}$'), '') AS {sql_type})"


_SIGN = "sign(paid) * sign(value) * sign(original)"
WHOLE_UNIT_SHARE = f"""if(original = 0, 0,
    {_SIGN} * ((20 * abs(paid * value) + abs(original) - ({_SIGN} < 0)::INT) // (2 * abs(original)) // 1000) * 100)"""
CENT_SHARE = f"if(original = 0, 0, {_SIGN} * ((2 * abs(paid * value) + abs(original)) // (2 * abs(original))))"

AS_OF = "DATE '2024-03-14'"
REPORT_DAY = "DATE '2024-03-01'"
GENDER_NAME = "if(gender = 'M', '男', '女')"
VALID_TS_RANGE = (
    "BETWEEN epoch_ms(TIMESTAMP '2000-01-01') AND epoch_ms(TIMESTAMP '2100-01-01') - 1"
)

LAUNCHES = f"""(
    SELECT *, epoch_ms(ts)::DATE AS dt, strftime(epoch_ms(ts), '%H') AS hr
    FROM (SELECT * REPLACE (if(ts {VALID_TS_RANGE}, ts, NULL) AS ts) FROM start_log)
    WHERE mid IS NOT NULL AND ts IS NOT NULL
)"""
FIRST_LAUNCHES = first_versions(LAUNCHES, "dt, mid")

ORDERS = first_versions("order_info")
DATED_ORDERS = f"(SELECT *, {utc_date('create_time')} AS dt FROM {ORDERS} WHERE create_time IS NOT NULL)"
LINES = f"""(
    SELECT *, id AS order_detail_id, coalesce(order_price * sku_num, 0)::DECIMAL(38, 2) AS line_value
    FROM {first_versions("order_detail")}
)"""
LINES_WITH_ORDER = f"""(
    SELECT l.*, o.user_id, o.original_total_amount, o.final_total_amount,
        o.create_time AS order_time, o.received_at AS ordered_at
    FROM {LINES} l JOIN {ORDERS} o ON o.id = l.order_id
)"""

USERS = latest_versions("user_info")
SKUS = latest_versions("sku_info")
PRODUCTS = latest_versions("spu_info")
PROVINCES = latest_versions("base_province")
BRANDS = latest_versions("base_trademark", "tm_id")
CATEGORIES = latest_versions("base_category3")
