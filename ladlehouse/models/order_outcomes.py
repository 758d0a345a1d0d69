"""Predict order outcomes from the features available when the order is placed.

Both models are generalized linear models of the order's time and size, plus one regularized offset per restaurant. The
offsets are joined from a table, so they scale to any number of restaurants. An unseen restaurant has offset 0.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlehouse.functions.times import seconds_between
from ladlehouse.models import TRAINING_CUTOFF
from ladlehouse.operators.increments import union_all
from ladlehouse.operators.lookups import lookup_join
from ladlehouse.plans.documents import (
    CANCELLED,
    CLOSED,
    VERSION_ORDER,
    get_latest_parsed_rows,
)
from ladlehouse.scratch import materialize, new_scratch_path
from ladlehouse.session import in_background
from ladlehouse.sources.staged import read_staged_deliveries, read_staged_orders

# Longer delivery durations are treated as data errors.
MAX_DELIVERY_MINUTES = 240

_FEATURES = (
    *(f"hour(placed_ts) = {hour}" for hour in range(24)),
    *(f"weekday(placed_ts) = {day}" for day in range(7)),
    "least(item_count, 10)",
    "log1p(item_count)",
    "log1p(greatest(order_value, 0))",
)
_ORDER_VALUE = "aggregate(items, 0D, (total, item) -> total + coalesce(CAST(item.quantity * item.price AS double), 0))"
_OFFSET_SCHEMA = "restaurant_id string, restaurant_offset double"


@dataclass(frozen=True)
class OutcomeSpec:
    """GLM settings for a label: its family, and SQL for the mean given `link` and for the variance given `mean`.

    `damping` is the regularization strength that shrinks restaurant offsets towards 0. The `prior` labels are added to
    the training data as pseudo-observations with no features, so a model can be fitted even without any history.
    """

    family: str
    mean: str
    variance: str
    damping: float
    prior: tuple[float, ...]


CANCELLATION = OutcomeSpec(
    "binomial",
    "1 / (1 + exp(-link))",
    "mean * (1 - mean)",
    damping=3.0,
    prior=(0.0, 1.0),
)
DELIVERY_MINUTES = OutcomeSpec(
    "gaussian",
    f"least(greatest(link, 0D), {MAX_DELIVERY_MINUTES})",
    "1",
    damping=1.5,
    prior=(30.0, 60.0),
)


def get_placed_orders(orders: DataFrame) -> DataFrame:
    """Return the earliest readable version of each order, with the `final_status` from its latest."""
    size_fields = (
        f"coalesce(array_size(items), 0) AS item_count, {_ORDER_VALUE} AS order_value"
    )
    versions = orders.filter("readable").selectExpr(
        "order_key",
        "order_status",
        f"struct(update_ts AS placed_ts, restaurant_id, {size_fields}) AS placed",
        f"struct({', '.join(VERSION_ORDER)}) AS version",
    )
    return (
        versions.groupBy("order_key")
        .agg(
            F.min_by("placed", "version").alias("placed"),
            F.max_by("order_status", "version").alias("final_status"),
        )
        .select("order_key", "placed.*", "final_status")
    )


def train(df: DataFrame, outcome: OutcomeSpec, model_path: str) -> None:
    """Fit a model to `get_placed_orders` rows with a `label` and save it to the new directory `model_path`."""
    prior_df = df.sparkSession.sql(f"SELECT explode(array{outcome.prior}) AS label")
    regression = GeneralizedLinearRegression(
        family=outcome.family,
        regParam=1e-3,
        tol=1e-3,
        predictionCol="mean",
        linkPredictionCol="link",
    )
    training_df = materialize(
        _with_features(union_all([df, prior_df])).select(
            "restaurant_id", "features", "label"
        )
    )
    model = regression.fit(training_df)
    # Estimate each restaurant's offset with one Newton step from the global model.
    offset = F.expr(
        f"sum(label - mean) / (sum({outcome.variance}) + {outcome.damping}D) AS restaurant_offset"
    )
    with in_background(
        df.sparkSession, partial(model.save, f"{model_path}/regression")
    ):
        fitted_df = model.transform(training_df.filter("restaurant_id IS NOT NULL"))
        fitted_df.groupBy("restaurant_id").agg(offset).write.parquet(
            f"{model_path}/restaurants"
        )


def score(df: DataFrame, outcome: OutcomeSpec, model_path: str) -> DataFrame:
    """Add a `prediction` column using the model saved at `model_path`."""
    model = GeneralizedLinearRegressionModel.load(f"{model_path}/regression")
    offsets = df.sparkSession.read.schema(_OFFSET_SCHEMA).parquet(
        f"{model_path}/restaurants"
    )
    baseline_df = model.transform(_with_features(df)).join(
        offsets, "restaurant_id", "left"
    )
    adjusted_df = baseline_df.withColumn(
        "link", F.expr("link + coalesce(restaurant_offset, 0)")
    )
    return adjusted_df.selectExpr(*df.columns, f"{outcome.mean} AS prediction")


def score_cancellation_risk(
    orders: DataFrame, model_path: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on closed or cancelled orders placed before `cutoff` and score those placed on or after it."""
    finished_df = get_placed_orders(orders).filter(
        f"final_status IN ('{CLOSED}', '{CANCELLED}')"
    )
    labelled_df = finished_df.selectExpr(
        "* EXCEPT (final_status)", f"CAST(final_status = '{CANCELLED}' AS int) AS label"
    )
    scored_df = _train_and_score(labelled_df, CANCELLATION, cutoff, model_path)
    return scored_df.selectExpr(
        "order_key", "label", "prediction AS cancel_probability"
    )


def estimate_delivery_times(
    deliveries: DataFrame,
    orders: DataFrame,
    model_path: str,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on deliveries of orders placed before `cutoff` and predict the duration of the rest."""
    latest_deliveries = get_latest_parsed_rows(deliveries, "delivery_id", "order_key")
    joined_df = lookup_join(
        latest_deliveries, get_placed_orders(orders).drop("final_status"), "order_key"
    )
    labelled_df = joined_df.withColumn(
        "label", seconds_between("placed_ts", "update_ts").cast("double") / 60
    )
    valid_df = labelled_df.filter(f"label BETWEEN 0 AND {MAX_DELIVERY_MINUTES}")
    scored_df = _train_and_score(valid_df, DELIVERY_MINUTES, cutoff, model_path)
    return scored_df.selectExpr(
        "delivery_id", "label AS actual_minutes", "prediction AS predicted_minutes"
    )


def _train_and_score(
    labelled_df: DataFrame, outcome: OutcomeSpec, cutoff: date, model_path: str
) -> DataFrame:
    df = materialize(labelled_df)
    train(df.filter(f"placed_ts < TIMESTAMP_NTZ '{cutoff}'"), outcome, model_path)
    return score(
        df.filter(f"placed_ts >= TIMESTAMP_NTZ '{cutoff}'"), outcome, model_path
    )


def _with_features(df: DataFrame) -> DataFrame:
    features_sql = ", ".join(
        f"coalesce(CAST({feature} AS double), 0)" for feature in _FEATURES
    )
    return df.withColumn("features", array_to_vector(F.expr(f"array({features_sql})")))


def predict_order_cancellation(
    spark: SparkSession, folder: str, *, save_to: str | None = None
) -> DataFrame:
    """Train and save the cancellation model, then score orders from the training cutoff onwards."""
    return score_cancellation_risk(
        read_staged_orders(spark, folder),
        save_to or new_scratch_path(spark, "cancellation-model"),
    )


def predict_delivery_minutes(
    spark: SparkSession, folder: str, *, save_to: str | None = None
) -> DataFrame:
    """Train and save the delivery time model, then predict durations for orders from the training cutoff onwards."""
    model_path = save_to or new_scratch_path(spark, "delivery-time-model")
    return estimate_delivery_times(
        read_staged_deliveries(spark, folder),
        read_staged_orders(spark, folder),
        model_path,
    )
