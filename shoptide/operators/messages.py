"""Convert typed rows to and from keyed JSON messages, the warehouse's output format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, lit, struct, to_json

from shoptide.functions.times import format_utc_timestamp


def to_messages(
    df: DataFrame, key_col: str | None = None, fields: Sequence[str] | None = None
) -> DataFrame:
    """Add a string ``key`` and a JSON ``value`` containing ``fields``, or all columns by default.

    Timestamps are serialized as UTC strings with second precision.
    """
    dtypes = dict(df.dtypes)
    columns = (
        format_utc_timestamp(name).alias(name) if dtypes[name] == "timestamp" else name
        for name in fields or df.columns
    )
    payload = to_json(struct(*columns), {"ignoreNullFields": "false"})
    return df.withColumns(
        {
            "key": (col(key_col) if key_col else lit(None)).cast("string"),
            "value": payload,
        }
    )


def from_messages(messages: DataFrame, schema: str) -> DataFrame:
    """Deserialize the output of ``to_messages``, replacing ``value`` with the columns of ``schema``."""
    parsed_value = from_json(
        "value", schema, {"timestampFormat": "yyyy-MM-dd HH:mm:ss", "timeZone": "UTC"}
    )
    return (
        messages.withColumn("value", parsed_value).select("*", "value.*").drop("value")
    )
