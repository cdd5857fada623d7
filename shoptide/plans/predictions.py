"""Customer segmentation, predictions and recommendations. Models and their holdout metrics are persisted."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from shoptide.functions.times import as_date, midnight
from shoptide.models import forecast, recommendations
from shoptide.models.registry import ModelRegistry
from shoptide.models.repeat_purchase import (
    RepeatPurchaseModel,
    build_buyer_histories,
    evaluate_predictions,
)
from shoptide.models.segments import SegmentModel
from shoptide.operators.logs import first_launches
from shoptide.plans import records
from shoptide.plans.records import AS_OF, REPORT_DAY
from shoptide.session import materialize
from shoptide.sources.keyed import store


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    as_of: date | str = AS_OF,
    count: int = 5,
) -> DataFrame:
    """Cluster buyers into ``count`` segments by recency, frequency and monetary value (RFM).

    Returns one row per buyer. Segments are numbered from 0 in ascending order of spend. The saved model
    can assign new buyers to segments without retraining.
    """
    buyers = materialize(records.buyers(spark, data_dir, as_of))
    model = SegmentModel.fit(buyers, count)
    ModelRegistry(spark, warehouse).save("customer_segments", model)
    return model.assign(buyers)


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    cut: date | str = REPORT_DAY,
    horizon_days: int = 13,
) -> DataFrame:
    """Predict each buyer's probability of reordering within ``horizon_days`` of the cutoff date ``cut``.

    Returns one row per buyer, with the predicted ``probability`` and the true label ``ordered_again``.
    Training and features use only orders before the cutoff, to avoid data leakage.
    """
    cut = as_date(cut)
    orders = materialize(
        records.dated_orders(spark, data_dir).select("user_id", "create_time")
    )
    # Shift the training cutoff back one horizon so that all training labels are known by `cut`.
    model = RepeatPurchaseModel.fit(
        build_buyer_histories(orders, cut - timedelta(horizon_days), horizon_days)
    )
    predictions = materialize(
        model.predict(build_buyer_histories(orders, cut, horizon_days))
    )
    ModelRegistry(spark, warehouse).save(
        "repeat_purchase", model, evaluate_predictions(predictions)
    )
    return predictions.select("user_id", "past_orders", "ordered_again", "probability")


def sku_recommendations(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    cut: date | str = REPORT_DAY,
    count: int = 10,
) -> DataFrame:
    """Recommend the top ``count`` SKUs for each buyer, based on orders before the cutoff date ``cut``.

    SKUs the buyer has already purchased are excluded. Saves the recommendations and their hit rate
    on purchases after the cutoff.
    """
    registry = ModelRegistry(spark, warehouse)
    purchases = materialize(
        records.lines_with_order(
            spark, data_dir, "user_id", "create_time AS order_time"
        )
        .dropna(subset=["user_id", "sku_id", "order_time"])
        .groupBy("user_id", "sku_id")
        .agg(count_if(col("order_time") < midnight(cut)).alias("times"))
    )
    recs = recommendations.recommend(purchases.where("times > 0"), count)
    stored_recs = store(
        recs, f"{registry.warehouse}/ads/recommendation", ["user_id", "place"]
    )
    registry.save(
        "recommendations",
        quality=recommendations.hit_rate(stored_recs, purchases.where("times = 0")),
    )
    return stored_recs


def dau_hourly_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    first_day: date | str = "2024-03-07",
    days: int = 7,
) -> DataFrame:
    """Forecast newly active devices per hour from ``first_day`` onward, for the dashboard's expected DAU curve.

    Returns one row per hour, with the ``actual`` count and a ``forecast`` trained only on earlier days.
    """
    daily_first_launches = first_launches(records.launches(spark, data_dir))
    hourly_counts = materialize(
        daily_first_launches.groupBy("dt", "hr").agg(F.count("*").alias("actual"))
    )
    model = forecast.HourlyForecast.fit(hourly_counts, as_date(first_day))
    predictions = (
        model.predict(spark, days).join(hourly_counts, ["dt", "hr"], "left").fillna(0)
    )
    ModelRegistry(spark, warehouse).save(
        "hourly_forecast", model, forecast.evaluate_forecast(predictions, hourly_counts)
    )
    return predictions.select("dt", "hr", "actual", "forecast")
