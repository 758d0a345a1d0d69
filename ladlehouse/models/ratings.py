"""Courier ratings adjusted for restaurant effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlehouse.operators.lookups import broadcast_if_small, lookup_join
from ladlehouse.plans import documents
from ladlehouse.scratch import materialize_with_size, materialize_with_metrics
from ladlehouse.sources.staged import read_staged_deliveries, read_staged_orders


def fit_adjusted_ratings(
    deliveries: DataFrame, orders: DataFrame, num_iterations: int = 10, damping: int = 5
) -> DataFrame:
    """Fit rating = overall mean + courier effect + restaurant effect by alternating least squares.

    `damping` acts as a prior of that many average ratings, shrinking effects estimated from few deliveries. Ratings are
    aggregated once per (courier, restaurant) pair, and the iterations read only those aggregates.
    """
    latest_deliveries = documents.get_latest_parsed_rows(
        deliveries, "delivery_id", "courier_id", "order_key", "rate"
    )
    latest_orders = documents.get_latest_parsed_rows(
        orders, "order_key", "restaurant_id"
    ).select("order_key", "restaurant_id")
    ratings = lookup_join(
        latest_deliveries.filter("rate BETWEEN 1 AND 5").dropna(),
        latest_orders.dropna(),
        "order_key",
    )
    pair_totals, metrics = materialize_with_metrics(
        ratings.groupBy("courier_id", "restaurant_id").agg(
            F.count("*").alias("ratings"), F.sum("rate").cast("double").alias("points")
        ),
        mean="coalesce(sum(points) / sum(ratings), 0)",
    )
    mean_sql = f"{metrics['mean']!r}D"
    effect = F.expr(
        f"sum(points - ratings * ({mean_sql} + effect)) / (sum(ratings) + {damping}) AS effect"
    )

    # Alternate between courier and restaurant effects, passing each step's result to the next in the `effect` column.
    pairs_with_effect = pair_totals.withColumn("effect", F.lit(0.0))
    for group_key in ("courier_id", "restaurant_id") * (num_iterations - 1):
        effects, size = materialize_with_size(
            pairs_with_effect.groupBy(group_key).agg(effect)
        )
        pairs_with_effect = pair_totals.join(
            broadcast_if_small(effects, size), group_key
        )

    couriers = pairs_with_effect.groupBy("courier_id").agg(
        F.expr("sum(ratings) AS deliveries"),
        F.expr("sum(points) / sum(ratings) AS raw_rating"),
        effect,
    )
    return couriers.selectExpr(
        "* EXCEPT (effect)", f"{mean_sql} + effect AS adjusted_rating"
    )


def adjusted_courier_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Adjust each courier's rating for restaurant effects, since ratings determine pay."""
    return fit_adjusted_ratings(
        read_staged_deliveries(spark, folder), read_staged_orders(spark, folder)
    )
