"""Recommend restaurants based on users with similar order histories.

Label propagation over the visits groups users into clusters (the `circle` column). A restaurant's score for a user is
the number of users in their cluster who have visited it, plus its share of all visits as a tiebreaker. The model needs
no pairwise comparison of restaurants or users, and finds the exact top unvisited restaurants in time linear in the
number of visits.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladlehouse.jobs.setup import empty_warehouse
from ladlehouse.models import TRAINING_CUTOFF
from ladlehouse.operators.lookups import lookup_join
from ladlehouse.operators.salting import salted_lookup_join
from ladlehouse.operators.sequences import count_before, with_window_measures
from ladlehouse.plans import documents
from ladlehouse.scratch import materialize, materialize_with_metrics
from ladlehouse.sources.staged import read_staged_orders
from ladlehouse.warehouse.store import Warehouse

# Regular cluster ids are non-negative. The global cluster covers all users and ranks restaurants by visit share only.
_GLOBAL_CLUSTER_ID = -1


def count_visits(orders: DataFrame, cutoff: date) -> DataFrame:
    """Count the closed orders before `cutoff` per user and restaurant."""
    closed_orders = documents.get_closed_orders(
        orders, "user_id", "restaurant_id"
    ).dropna()
    training_orders = closed_orders.filter(f"update_ts < TIMESTAMP_NTZ '{cutoff}'")
    return training_orders.groupBy("user_id", "restaurant_id").agg(
        F.count("*").alias("visits")
    )


def train(
    warehouse: Warehouse, visits: DataFrame, num_iterations: int = 2
) -> tuple[DataFrame, DataFrame]:
    """Train, store and return the model: each user's cluster and each cluster's restaurants, ranked by `place`."""
    popularity, metrics = materialize_with_metrics(
        visits.groupBy("restaurant_id").agg(F.sum("visits").alias("popularity")),
        visits="coalesce(sum(popularity), 0)",
    )
    # Down-weight votes from popular restaurants, which carry little signal about individual preferences.
    votes = materialize(
        visits.join(popularity, "restaurant_id").selectExpr(
            "*", "visits / ln(2 + popularity) AS vote"
        )
    )
    initial_cluster = F.shiftrightunsigned(F.xxhash64("restaurant_id"), 1)
    user_clusters = _assign_cluster_by_vote(
        votes.withColumn("circle", initial_cluster), "user_id"
    )
    for _ in range(num_iterations):
        restaurant_clusters = _assign_cluster_by_vote(
            lookup_join(votes, user_clusters, "user_id"), "restaurant_id"
        )
        user_clusters = _assign_cluster_by_vote(
            lookup_join(votes, restaurant_clusters, "restaurant_id"), "user_id"
        )
    visited_counts = visits.groupBy("user_id").agg(F.count("*").alias("tried"))
    clusters = warehouse.store_report(
        "recommender_circles", user_clusters.join(visited_counts, "user_id")
    )

    share_sql = f"popularity / {metrics['visits'] + 1}"
    visitor_counts = (
        votes.join(clusters, "user_id")
        .groupBy("circle", "restaurant_id", "popularity")
        .count()
    )
    scores = visitor_counts.selectExpr(
        "circle", "restaurant_id", f"count + {share_sql} AS score"
    ).unionByName(
        popularity.selectExpr(
            f"{_GLOBAL_CLUSTER_ID}L AS circle", "restaurant_id", f"{share_sql} AS score"
        )
    )
    scores_with_sort_key = scores.selectExpr("*", "-score AS worse")
    rankings = with_window_measures(
        scores_with_sort_key,
        ["circle"],
        ["worse", "restaurant_id"],
        place=count_before(),
    )
    return clusters, warehouse.store_report(
        "recommender_rankings", rankings.drop("worse")
    )


def _assign_cluster_by_vote(votes: DataFrame, group_key: str) -> DataFrame:
    # Round so that floating-point summation order cannot decide a tie.
    vote_totals = votes.groupBy(group_key, "circle").agg(
        F.expr("round(sum(vote), 6) AS tally")
    )
    return vote_totals.groupBy(group_key).agg(
        F.expr("max(struct(tally, circle)).circle AS circle")
    )


def recommend(
    clusters: DataFrame, rankings: DataFrame, visits: DataFrame, top_k: int = 5
) -> DataFrame:
    """Return the `top_k` highest-scoring unvisited restaurants for each user.

    For a user who has visited n restaurants, these are within the first n + `top_k` positions of their cluster's
    ranking or the global ranking, so lower positions can be skipped.
    """
    lookup_keys = clusters.selectExpr(
        "user_id", "tried", f"explode(array(circle, {_GLOBAL_CLUSTER_ID})) AS circle"
    ).selectExpr(
        "user_id", "circle", f"explode(sequence(0, tried + {top_k - 1})) AS place"
    )
    # Salt the join to avoid skew: every user looks up the top positions of the global ranking.
    candidates = salted_lookup_join(
        lookup_keys, rankings, "circle", "place", spread_by="user_id"
    )
    candidate_scores = candidates.groupBy("user_id", "restaurant_id").agg(
        F.max("score").alias("score")
    )
    rank_window = Window.partitionBy("user_id").orderBy(
        F.desc("score"), "restaurant_id"
    )
    ranked_df = candidate_scores.join(
        visits, ["user_id", "restaurant_id"], "left_anti"
    ).select(
        "user_id",
        F.row_number().over(rank_window).alias("recommendation_rank"),
        "restaurant_id",
        "score",
    )
    return ranked_df.filter(F.col("recommendation_rank") <= top_k)


def recommend_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    """Train on order history and store five restaurant recommendations for each customer."""
    warehouse = empty_warehouse(spark)
    visits = materialize(
        count_visits(read_staged_orders(spark, folder), TRAINING_CUTOFF)
    )
    return warehouse.store_report(
        "recommendations", recommend(*train(warehouse, visits), visits)
    )
