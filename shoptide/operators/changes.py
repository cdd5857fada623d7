"""Parse raw change data capture (CDC) records and extract their row images.

The object feed carries one row under ``data``; the array feed carries a statement's rows in an
array, with every value as a string. ``origin`` identifies the feed a record came from.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    try_variant_get,
    variant_get,
    when,
)

from shoptide.frames import with_columns_no_pushdown
from shoptide.functions.json_fields import (
    BODY_PATH,
    as_json,
    get_identifier,
    is_non_empty_object,
    is_object,
    is_present,
    may_contain_string,
    parse_json,
    string_at,
    get_typed_value,
    whole_number_at,
    with_parsed_body,
)
from shoptide.schemas import (
    ENVELOPE_SCHEMA,
    OBJECT_FEED,
    SOURCE_TABLES,
    get_primary_key,
    get_column_names,
    struct_of,
)

# Operation types that are routed downstream, as named in each feed.
ROUTED_OBJECT_TYPES = ("insert", "update", "bootstrap-insert")
ROUTED_ARRAY_TYPES = ("INSERT",)


def classify_changes(records: DataFrame) -> DataFrame:
    """Add each record's ``source_table``, ``op``, row ``images`` and routing ``outcome``."""
    is_object_feed = col("origin") == OBJECT_FEED
    data_path = f"{BODY_PATH}.data"
    object_images = when(
        is_non_empty_object("doc", data_path),
        array(variant_get("doc", data_path, "variant")),
    )
    change_columns = {
        "source_table": string_at("doc", f"{BODY_PATH}.table"),
        "op": string_at("doc", f"{BODY_PATH}.type"),
        "images": when(is_object_feed, object_images).otherwise(
            try_variant_get("doc", data_path, "array<variant>")
        ),
    }
    op = col("op")
    has_object = expr("array_max(try_cast(images AS array<struct<>>)) IS NOT NULL")
    is_routed_op = when(is_object_feed, op.isin(*ROUTED_OBJECT_TYPES)).otherwise(
        op.isin(*ROUTED_ARRAY_TYPES)
    )
    outcome = (
        when(isnull("doc"), "bad_json")
        .when(expr("coalesce(source_table, '') = ''"), "no_table")
        .when(op.isNull() | ~is_routed_op, "type_dropped")
        .when(has_object, "routed")
        .otherwise("no_data")
    )
    return (
        with_columns_no_pushdown(with_parsed_body(records), change_columns)
        .withColumn("outcome", outcome)
        .drop("doc")
    )


def filter_table_changes(table: str, records: DataFrame) -> DataFrame:
    """Return one source table's deduplicated, classified records. Most others are filtered out before parsing."""
    candidates = records.where(may_contain_string("body", table)).distinct()
    return classify_changes(candidates).where(col("source_table") == table)


def explode_row_images(classified_df: DataFrame) -> DataFrame:
    """Return one row per object in ``images``, with the object as ``doc`` and its index as ``pos``."""
    return _explode_images_outer(classified_df).where(is_object("doc"))


def get_routed_images(classified_df: DataFrame) -> DataFrame:
    """Return the row images that are routed downstream."""
    return explode_row_images(classified_df).where("outcome = 'routed'")


def build_router_output(classified_df: DataFrame) -> DataFrame:
    """Build the router output: one row per routed row image and one per malformed record.

    An image has its ``topic``, ``op``, ``row_id`` and JSON ``payload``. ``reason`` is set on rows to
    quarantine: images missing their table's primary key, and malformed records, which have their raw
    body as ``payload`` and no topic.
    """
    is_malformed = col("outcome") == "bad_json"
    is_routed = (col("outcome") == "routed") & is_object("doc")
    message_columns = {
        "topic": expr("concat('ods_', source_table)"),
        "row_id": get_identifier("doc", "$.id"),
        "payload": when(is_malformed, col("body")).otherwise(as_json("doc")),
        "reason": when(is_malformed, "bad_json").when(_is_key_missing(), "no_key"),
    }
    messages = (
        _explode_images_outer(classified_df)
        .where(is_malformed | is_routed)
        .withColumns(message_columns)
    )
    return messages.select(*get_column_names(ENVELOPE_SCHEMA), "op", *message_columns)


def parse_typed_rows(messages: DataFrame, table: str) -> DataFrame:
    """Parse a source table's routed messages into typed rows, dropping those with a null primary key."""
    images = with_columns_no_pushdown(messages, {"doc": parse_json(col("payload"))})
    typed_df = with_fields(images, table).where(isnotnull(get_primary_key(table)))
    return typed_df.select(
        *get_column_names(ENVELOPE_SCHEMA), *get_column_names(SOURCE_TABLES[table])
    )


def with_fields(
    images: DataFrame, table: str, fields: Sequence[str] | None = None
) -> DataFrame:
    """Add a source table's columns, or only ``fields``, from ``doc``. Values that don't fit the schema become null."""
    schema = struct_of(SOURCE_TABLES[table])
    fields = fields or schema.fieldNames()
    return with_columns_no_pushdown(
        images,
        {
            name: get_typed_value("doc", f"$.{name}", schema[name].dataType)
            for name in fields
        },
    )


def validation_status(fields: Sequence[str], required_fields: Sequence[str]) -> Column:
    """Return 'no_<field>' for a missing required field, else 'bad_field' or 'ok'. Use after ``with_fields``."""
    null_checks = (when(isnull(name), f"no_{name}") for name in required_fields)
    type_checks = (
        when(isnull(name) & is_present("doc", f"$.{name}"), "bad_field")
        for name in fields
    )
    return coalesce(*null_checks, *type_checks, lit("ok"))


def _explode_images_outer(classified_df: DataFrame) -> DataFrame:
    passthrough_columns = (
        "origin",
        "seq",
        "received_at",
        "source_table",
        "op",
        "outcome",
        "body",
    )
    # A statement may contain any number of rows, so avoid copying its raw body onto each of them.
    pruned_df = classified_df.withColumn(
        "body", expr("if(size(images) > 1, NULL, body)")
    )
    return pruned_df.selectExpr(
        *passthrough_columns, "posexplode_outer(images) AS (pos, doc)"
    ).fillna(0, ["pos"])


def _is_key_missing() -> Column:
    tables_by_key: dict[str, list[str]] = {}
    for table in SOURCE_TABLES:
        tables_by_key.setdefault(get_primary_key(table), []).append(table)
    checks = (
        when(
            col("source_table").isin(tables),
            whole_number_at("doc", f"$.{key}").isNull(),
        )
        for key, tables in tables_by_key.items()
    )
    return coalesce(*checks)
