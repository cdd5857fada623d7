"""Predict repeat purchase probability with logistic regression on order frequency and recency."""

from dataclasses import dataclass
from datetime import date
from math import log
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, datediff, exp, expr, lit

from shoptide.functions.times import utc_date
from shoptide.session import materialize_with_metrics

# Order weights decay exponentially with this half-life, which keeps histories of different lengths comparable.
HALF_LIFE_DAYS = 21
_FEATURE_EXPR = "round(log1p(activity), 2)"


def build_buyer_histories(
    orders_df: DataFrame, cutoff_date: date, horizon_days: int
) -> DataFrame:
    """Build features and a label for each buyer with an order before ``cutoff_date``.

    ``past_orders`` counts the orders before the cutoff and ``activity`` sums their time-decayed weights.
    ``ordered_again`` is true if the buyer ordered in the ``horizon_days`` days starting on the cutoff date.
    """
    order_ages_df = orders_df.where("user_id IS NOT NULL").withColumn(
        "age", datediff(lit(cutoff_date), utc_date("create_time"))
    )
    # Sum weights as decimals so that predictions do not depend on row order.
    weight_expr = f"cast(pow(0.5, age / {HALF_LIFE_DAYS}) AS decimal(7,6))"
    histories_df = order_ages_df.groupBy("user_id").agg(
        expr("count_if(age > 0) AS past_orders"),
        expr(f"double(sum(if(age > 0, {weight_expr}, 0))) AS activity"),
        expr(f"any(age <= 0 AND age > -{horizon_days}) AS ordered_again"),
    )
    return histories_df.where("past_orders > 0")


@dataclass(frozen=True)
class RepeatPurchaseModel:
    """Logistic regression model in which the log odds of a repeat purchase are linear in ``log1p(activity)``."""

    intercept: float
    slope: float

    @classmethod
    def fit(cls, histories_df: DataFrame) -> Self:
        """Fit the model on labeled buyer histories.

        Buyers with the same feature value and label are aggregated into one weighted row to keep the training set small.
        """
        counts_df = histories_df.groupBy(
            expr(f"{_FEATURE_EXPR} AS x"), expr("double(ordered_again) AS label")
        ).count()
        counts_df, (repeat_count, buyer_count) = materialize_with_metrics(
            counts_df, "nvl(sum(label * count), 0)", "nvl(sum(count), 0)"
        )
        if repeat_count in (0, buyer_count):
            return cls(log((repeat_count + 1) / (buyer_count - repeat_count + 1)), 0.0)
        training_df = counts_df.withColumn("features", array_to_vector(array("x")))
        lr_model = LogisticRegression(weightCol="count", regParam=0.001).fit(
            training_df
        )
        return cls(
            round(lr_model.intercept, 4), round(float(lr_model.coefficients[0]), 4)
        )

    def predict(self, histories_df: DataFrame) -> DataFrame:
        """Add a ``probability`` column with each buyer's predicted repeat purchase probability."""
        return histories_df.withColumn(
            "probability",
            1 / (1 + exp(-self.intercept - self.slope * expr(_FEATURE_EXPR))),
        )


def evaluate_predictions(predictions_df: DataFrame) -> dict:
    """Return the buyer count, predicted and observed repeat purchase rates, and ROC AUC if both classes are present."""
    scores_df = predictions_df.selectExpr(
        "probability", "double(ordered_again) AS label"
    )
    summary_df = scores_df.selectExpr(
        "count(*) AS buyers", "avg(probability) AS predicted", "avg(label) AS observed"
    )
    metrics = summary_df.first().asDict()
    if metrics["observed"] not in (None, 0, 1):
        metrics["auc"] = BinaryClassificationEvaluator(
            rawPredictionCol="probability", numBins=0
        ).evaluate(scores_df)
    return metrics
