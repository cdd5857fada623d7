"""Upsert the first or latest version per key into keyed tables, and maintain incremental aggregates over them."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoptide.operators.versions import first_per_key, latest_per_key
from shoptide.sources.keyed import KeyedTable
from shoptide.streaming.job import Batch


class Upsert:
    """A batch's pending changes to a table that stores one version per ``by`` key.

    ``new`` holds the rows to insert or update, and ``old`` the stored rows they replace. Both are
    empty once the batch has been applied, so anything derived from them is safe to replay.
    """

    def __init__(
        self, table: KeyedTable, by: Sequence[str], new: DataFrame, old: DataFrame
    ):
        self.table, self._by = table, list(by)
        self.new, self.old = new, old

    def preview(self, stored_rows: DataFrame) -> DataFrame:
        """Return all ``new`` rows plus the ``stored_rows`` they do not replace."""
        if self.table.is_new():
            return self.new
        return stored_rows.join(
            self.old.select(*self._by), self._by, "left_anti"
        ).unionByName(self.new)

    def mirror(self, replica: KeyedTable) -> None:
        """Apply the changes to a ``replica`` that is keyed differently (e.g. by date), then to the table itself."""
        replica.replace(self.old, self.new)
        self.apply()

    def apply(self, transform: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Write the ``new`` rows to the table, optionally calling ``transform`` first to add derived columns."""
        rows = transform(self.new) if transform else self.new
        if set(self._by) == set(self.table.key):
            self.table.upsert(rows)
        else:
            self.table.replace(self.old, rows)


def keep_first(
    table: KeyedTable,
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str] = ("seq",),
    batch: Batch | None = None,
) -> Upsert:
    """Build an upsert that keeps the first row per key by ``order``. The result is cached for ``batch``, if given."""
    return _build_upsert(
        table, rows, first_per_key(rows, by, order), by, order, "<", batch
    )


def keep_latest(
    table: KeyedTable,
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str] = ("seq",),
    batch: Batch | None = None,
) -> Upsert:
    """Build an upsert that keeps the latest row per key by ``order``, replacing the entire stored row."""
    return _build_upsert(
        table, rows, latest_per_key(rows, by, order), by, order, ">", batch
    )


def update_totals(
    totals: KeyedTable,
    upsert: Upsert,
    aggregate: Callable[[DataFrame], DataFrame],
    token: str,
) -> None:
    """Update ``totals`` incrementally by adding the upsert's new rows and subtracting its old rows.

    ``aggregate`` must return the columns of ``totals``. The first non-key column is a row count, and keys
    whose count drops to 0 are deleted. Each ``token`` is applied only once to prevent double counting.
    """
    if totals.has_applied(token):
        return
    metrics = [name for name in totals.columns if name not in totals.key]
    retractions = aggregate(upsert.old).selectExpr(
        *totals.key, *(f"-{name} AS {name}" for name in metrics)
    )
    deltas = aggregate(upsert.new).unionByName(retractions)
    old_totals = totals.matching(deltas.select(*totals.key))
    new_totals = (
        old_totals.unionByName(deltas)
        .groupBy(*totals.key)
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
    totals.replace(old_totals, new_totals.where(col(metrics[0]) > 0), token)


def _build_upsert(
    table: KeyedTable,
    rows: DataFrame,
    candidates: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    comparison_op: str,
    batch: Batch | None,
) -> Upsert:
    """Build an upsert by comparing ``candidates`` (``rows`` deduplicated by key) with the stored versions."""
    if table.is_new():
        return Upsert(
            table,
            by,
            new=batch.cache(candidates) if batch else candidates,
            old=table.read(),
        )
    sort_key = f"struct({', '.join(order)})"
    stored_rows = table.covering(rows.select(*by)).selectExpr(
        *by, "struct(*) AS _stored", f"{sort_key} AS _stored_rank"
    )
    upsert_condition = f"_stored IS NULL OR {sort_key} {comparison_op} _stored_rank"
    changed_rows = (
        candidates.join(stored_rows, list(by), "left")
        .where(upsert_condition)
        .drop("_stored_rank")
    )
    if batch:
        batch.cache(changed_rows)
    replaced_rows = changed_rows.where("_stored IS NOT NULL").select("_stored.*")
    return Upsert(table, by, new=changed_rows.drop("_stored"), old=replaced_rows)
