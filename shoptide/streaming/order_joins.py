"""Stream-stream joins between orders and order lines.

Both sides are buffered in state tables instead of watermarked join state, so no match is lost
to late data or to a restart between the arrival of an order and its lines.
"""

from abc import abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest, window

from shoptide.frames import union_all
from shoptide.functions.money import line_value
from shoptide.operators.hot_keys import HotKeys
from shoptide.operators.joins import lookup_join
from shoptide.operators.key_sets import KeySet
from shoptide.operators.split import EXPIRY_SECONDS, split_as_handled
from shoptide.operators.versions import first_per_key
from shoptide.operators.wide import (
    LINE_HALF,
    LINE_RENAMES,
    ORDER_HALF,
    WIDE_ROW,
    wide_rows,
)
from shoptide.schemas import ENVELOPE_SCHEMA, MONEY_TYPE, POSITION_COLUMNS, TOTAL_TYPE
from shoptide.session import together
from shoptide.sources.jdbc import DatabaseTable
from shoptide.sources.keyed import KeyedTable
from shoptide.sources.topics import Arrivals, Topic
from shoptide.streaming.job import Batch, StreamJob
from shoptide.streaming.lines import enriched_lines
from shoptide.streaming.orders import enriched_orders
from shoptide.streaming.upserts import Upsert, keep_first


class OrderLineJob(StreamJob):
    """Keep the first version of each order and line, and recompute an order's output when either changes."""

    inputs = ("order_info", "order_detail")
    orders: KeyedTable
    lines: KeyedTable
    output: KeyedTable

    @abstractmethod
    def derive(
        self, orders: DataFrame, lines: DataFrame, hot_order_keys: HotKeys
    ) -> DataFrame:
        """Compute the output rows for ``orders``, given all of their lines."""

    def refresh(self, batch: Batch, order_upsert: Upsert, line_upsert: Upsert) -> None:
        """Write the batch's inserts, updates and deletes to the output, then upsert the state tables."""
        changed_dfs = (order_upsert.new, line_upsert.new, line_upsert.old)
        affected_keys = KeySet(
            union_all(df.select("order_id") for df in changed_dfs).dropna()
        )
        stored_orders, stored_lines = (
            batch.stored(table, affected_keys) for table in (self.orders, self.lines)
        )
        all_lines = line_upsert.preview(stored_lines).where("order_id IS NOT NULL")
        output_rows = self.derive(
            order_upsert.preview(stored_orders),
            all_lines,
            HotKeys(all_lines, "order_id"),
        )
        # Only stored orders can have existing output rows. They also supply the date partition to scan, if any.
        lookup_keys = stored_orders.select(
            *(name for name in self.output.key if name in self.orders.columns)
        )
        self.write(batch, self.output.matching(lookup_keys), output_rows)
        together(self.spark, order_upsert.apply, line_upsert.apply)

    def write(self, batch: Batch, old_rows: DataFrame, new_rows: DataFrame) -> None:
        """Replace the affected orders' ``old_rows`` with ``new_rows``."""
        self.output.replace(old_rows, new_rows)

    def read(self) -> DataFrame:
        return self.output.read()


class WideOrderJob(OrderLineJob):
    """Join enriched orders and lines, allocate paid amounts and maintain the date-partitioned wide table.

    The input is the warehouse that the two enrichment jobs publish to. A late line may change the
    allocations of its order's other lines, in which case their rows are updated in the same batch.

    If a JDBC ``url`` and connection ``properties`` are given, all rows and corrections are also written
    to ``table`` in that database, in one transaction per batch.
    """

    name = "wide-orders"

    def __init__(
        self,
        spark: SparkSession,
        warehouse: str | None = None,
        url: str | None = None,
        table: str = "order_wide",
        properties: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, warehouse)
        self.database = (
            DatabaseTable(spark, url, table, properties or {}) if url else None
        )
        state_dir = f"{self.warehouse}/state/{self.name}"
        key_columns = ["order_id", "order_detail_id"]
        self.orders = KeyedTable(
            spark,
            f"{state_dir}/orders",
            f"{ORDER_HALF}, revision int, {ENVELOPE_SCHEMA}",
            ["order_id"],
        )
        self.lines = KeyedTable(
            spark, f"{state_dir}/lines", f"{LINE_HALF}, {ENVELOPE_SCHEMA}", key_columns
        )
        self.output = KeyedTable(
            spark,
            f"{self.warehouse}/dws/order_wide",
            WIDE_ROW,
            ["dt", *key_columns],
            ["dt"],
        )

    def open(
        self, source_dir: str, files_per_batch: int | None = None
    ) -> list[DataFrame]:
        """Open the enriched order and line streams from the warehouse at ``source_dir``."""
        return [
            topic(self.spark, source_dir).stream(files_per_batch)
            for topic in (enriched_orders, enriched_lines)
        ]

    def process(self, batch: Batch) -> None:
        orders, lines = batch.inputs
        orders = orders.withColumnsRenamed({"id": "order_id", "create_date": "dt"})
        lines = lines.withColumnsRenamed(LINE_RENAMES)
        self.refresh(
            batch,
            _upsert_first_version(
                self.orders,
                orders,
                ["order_id"],
                batch,
                [*POSITION_COLUMNS, "-revision"],
            ),
            _upsert_first_version(
                self.lines, lines, ["order_detail_id"], batch, POSITION_COLUMNS
            ),
        )

    def derive(
        self, orders: DataFrame, lines: DataFrame, hot_order_keys: HotKeys
    ) -> DataFrame:
        return wide_rows(orders, lines, hot_order_keys)

    def write(self, batch: Batch, old_rows: DataFrame, new_rows: DataFrame) -> None:
        if self.database:
            self.database.replace(
                batch.cache(old_rows), batch.cache(new_rows), "order_detail_id"
            )
        super().write(batch, old_rows, new_rows)


class ArrivalSplitJob(OrderLineJob):
    """Allocate paid amounts to lines in arrival order, using running totals that expire after an idle timeout.

    A line is processed once both it and its order have arrived. The timeout is based on those arrival
    times rather than wall-clock time, so processing a backlog gives the same amounts as a live run.
    """

    name = "arrival-split"
    used_columns = {
        "order_info": (
            "id",
            "seq",
            "received_at",
            "original_total_amount",
            "final_total_amount",
        ),
        "order_detail": (
            "id",
            "seq",
            "received_at",
            "order_id",
            "order_price",
            "sku_num",
        ),
    }

    def __init__(
        self,
        spark: SparkSession,
        warehouse: str | None = None,
        expiry_seconds: int = EXPIRY_SECONDS,
    ):
        super().__init__(spark, warehouse)
        state_dir = f"{self.warehouse}/state/{self.name}"
        key_columns = ["order_id", "order_detail_id"]
        base_schema = "order_id bigint, seq bigint, received_at timestamp"
        order_schema = f"{base_schema}, original_total_amount {MONEY_TYPE}, final_total_amount {MONEY_TYPE}"
        output_schema = f"order_detail_id bigint, order_id bigint, expired boolean, final_detail_amount {MONEY_TYPE}"
        self.orders = KeyedTable(
            spark, f"{state_dir}/orders", order_schema, ["order_id"]
        )
        self.lines = KeyedTable(
            spark,
            f"{state_dir}/lines",
            f"{base_schema}, order_detail_id bigint, line_value {TOTAL_TYPE}",
            key_columns,
        )
        self.output = KeyedTable(
            spark, f"{self.warehouse}/dws/arrival_split", output_schema, key_columns
        )
        self._expiry_seconds = expiry_seconds

    def process(self, batch: Batch) -> None:
        orders, lines = batch.inputs
        lines = lines.withColumnRenamed("id", "order_detail_id").withColumn(
            "line_value", line_value()
        )
        self.refresh(
            batch,
            _upsert_first_version(
                self.orders,
                orders.withColumnRenamed("id", "order_id"),
                ["order_id"],
                batch,
            ),
            _upsert_first_version(self.lines, lines, ["order_detail_id"], batch),
        )

    def derive(
        self, orders: DataFrame, lines: DataFrame, hot_order_keys: HotKeys
    ) -> DataFrame:
        joined = hot_order_keys.join(
            lines, orders.drop("seq").withColumnRenamed("received_at", "ordered_at")
        )
        timestamped = joined.map(
            lambda df: df.withColumn(
                "handled_at", greatest("received_at", "ordered_at")
            )
        )
        return split_as_handled(timestamped, self._expiry_seconds)


class WindowJoinJob(StreamJob):
    """Join orders and lines that arrive in the same sliding window, keeping the earliest match for each pair.

    Each batch reads only the stored messages that arrived within one window length of its own. Orders
    are deduplicated to one version per window before the join, so the cost per order grows with
    versions + lines rather than versions * lines.
    """

    name = "window-join"
    inputs = ("order_info", "order_detail")
    used_columns = {
        "order_info": ("seq", "received_at", "id", "order_status"),
        "order_detail": ("seq", "received_at", "id", "order_id", "sku_num"),
    }

    def __init__(
        self,
        spark: SparkSession,
        warehouse: str | None = None,
        length_seconds: int = 20,
        slide_seconds: int = 8,
    ):
        super().__init__(spark, warehouse)
        state_dir = f"{self.warehouse}/state/{self.name}"
        output_schema = (
            "order_id bigint, order_detail_id bigint, window_end timestamp, order_status string, sku_num bigint, "
            "order_seq bigint, line_seq bigint"
        )
        self.orders = Topic(
            spark, f"{state_dir}/orders", "id bigint, order_status string"
        )
        self.lines = Topic(
            spark, f"{state_dir}/lines", "id bigint, order_id bigint, sku_num bigint"
        )
        self.pairs = KeyedTable(
            spark,
            f"{self.warehouse}/dws/window_pair",
            output_schema,
            ["order_id", "order_detail_id"],
        )
        self._length_seconds = length_seconds
        self._window = window(
            "received_at", f"{length_seconds} seconds", f"{slide_seconds} seconds"
        )

    def process(self, batch: Batch) -> None:
        orders, lines = batch.inputs
        arrivals = Arrivals.of(union_all(batch.inputs))
        if arrivals is None:
            return
        lookup_range = arrivals.widened(self._length_seconds)
        matches = self._meetings(
            union_all([orders, self.orders.during(lookup_range)]),
            union_all([lines, self.lines.during(lookup_range)]),
        )
        # Duplicates cannot change the earliest match, so a replayed batch can safely append its messages again.
        together(
            self.spark,
            keep_first(
                self.pairs,
                matches,
                self.pairs.key,
                ["window_end", "order_seq", "line_seq"],
            ).apply,
            lambda: self.orders.append(orders, arrivals),
            lambda: self.lines.append(lines, arrivals),
        )

    def read(self) -> DataFrame:
        return self.pairs.read().drop("order_seq", "line_seq")

    def _meetings(self, orders: DataFrame, lines: DataFrame) -> DataFrame:
        orders = self._in_slots(orders, "id").selectExpr(
            "slot", "order_status", "seq AS order_seq"
        )
        lines = self._in_slots(
            lines.where("order_id IS NOT NULL").distinct(), "order_id"
        )
        return lookup_join(
            lines, first_per_key(orders, ["slot"], ["order_seq"]), "slot", "inner"
        ).selectExpr(
            "slot.*",
            "id AS order_detail_id",
            "order_status",
            "sku_num",
            "order_seq",
            "seq AS line_seq",
        )

    def _in_slots(self, messages: DataFrame, order_id_column: str) -> DataFrame:
        """Expand each message to one row per window containing it, with join key ``slot`` (order ID, window end)."""
        join_key_expr = (
            f"struct({order_id_column} AS order_id, window.end AS window_end) AS slot"
        )
        return messages.withColumn("window", self._window).selectExpr(
            "*", join_key_expr
        )


def _upsert_first_version(
    table: KeyedTable,
    df: DataFrame,
    keys: Sequence[str],
    batch: Batch | None,
    order_by: Sequence[str] = ("seq",),
) -> Upsert:
    return keep_first(table, df.select(*table.columns), keys, order_by, batch)
