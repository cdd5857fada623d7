"""Storage for trained models and their evaluation metrics."""

import json
import logging
from dataclasses import asdict

from pyspark.sql import SparkSession

from shoptide.session import resolve_warehouse
from shoptide.sources.keyed import KeyedTable

_log = logging.getLogger(__name__)


class ModelRegistry:
    """Stores small dataclass models as JSON by name. Each save atomically replaces the previous version."""

    def __init__(self, spark: SparkSession, warehouse: str | None = None):
        self.spark = spark
        self.warehouse = resolve_warehouse(spark, warehouse)

    def save(
        self, name: str, model: object | None = None, quality: dict | None = None
    ) -> None:
        """Save a model with its metrics on held-out data, and log the metrics."""
        serialized = {
            "model": json.dumps(asdict(model) if model else {}),
            "quality": json.dumps(quality or {}),
        }
        self._table(name).overwrite(
            self.spark.sql("SELECT :model AS model, :quality AS quality", serialized)
        )
        if quality:
            _log.info("%s on held-out data: %s", name, serialized["quality"])

    def load[Model](self, name: str, model_class: type[Model]) -> Model:
        """Load the stored model as an instance of ``model_class``."""
        return model_class(**self._field(name, "model"))

    def quality(self, name: str) -> dict:
        """Return the stored model's metrics on held-out data."""
        return self._field(name, "quality")

    def _field(self, name: str, column: str) -> dict:
        row = self._table(name).read().first()
        if row is None:
            raise KeyError(f"no model {name!r} in {self.warehouse}")
        return json.loads(row[column])

    def _table(self, name: str) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.warehouse}/models/{name}",
            "model string, quality string",
            ["model"],
        )
