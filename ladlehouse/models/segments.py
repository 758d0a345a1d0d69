"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlehouse.functions.money import sum_array_amounts, sum_amounts
from ladlehouse.plans import documents
from ladlehouse.scratch import materialize_with_metrics, new_scratch_path
from ladlehouse.sources.staged import read_staged_orders

_FEATURE_COLUMNS = ("orders_count", "spend", "recency_days")


def fit_customer_segments(
    orders: DataFrame, model_path: str, num_segments: int = 5
) -> DataFrame:
    """Cluster users with closed orders using k-means, and save the fitted scaler and centroids to `model_path`.

    The features are heavy-tailed, so they are log-transformed and standardized before clustering.
    """
    orders_with_value = orders.withColumn(
        "order_value", sum_array_amounts("items", "entry.quantity * entry.price")
    )
    users, metrics = materialize_with_metrics(
        documents.get_closed_orders(orders_with_value, "user_id", "order_value")
        .filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("orders_count"),
            sum_amounts("order_value").alias("spend"),
            F.expr("unix_date(CAST(max(update_ts) AS date)) AS last_day"),
        ),
        last_day="max(last_day)",
    )
    rfm_df = users.withColumn(
        "recency_days", F.lit(metrics["last_day"] or 0) - F.col("last_day")
    ).drop("last_day")
    if metrics["last_day"] is None:
        return rfm_df.withColumn("segment", F.lit(0))
    log_features = {
        f"log_{name}": F.expr(f"log1p(greatest({name}, 0))")
        for name in _FEATURE_COLUMNS
    }
    stages = [
        VectorAssembler(inputCols=list(log_features), outputCol="logs"),
        StandardScaler(inputCol="logs", outputCol="features", withMean=True),
        KMeans(k=num_segments, predictionCol="segment", seed=1, tol=0.01),
    ]
    features_df = rfm_df.withColumns(log_features)
    model = Pipeline(stages=stages).fit(features_df)
    model.save(model_path)
    return model.transform(features_df).select("user_id", *_FEATURE_COLUMNS, "segment")


def segment_customers(
    spark: SparkSession, folder: str, *, save_to: str | None = None
) -> DataFrame:
    """Cluster customers into five segments for loyalty offers."""
    return fit_customer_segments(
        read_staged_orders(spark, folder),
        save_to or new_scratch_path(spark, "segment-model"),
    )
