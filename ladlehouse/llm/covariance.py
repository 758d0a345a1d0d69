"""Minimum covariance determinant (MCD) estimation for many groups at once, using only SQL expressions.

Each estimate is the mean and covariance of the most concentrated half of a group. It is initialized at the
coordinate-wise median, refined with the concentration steps (C-steps) of Rousseeuw and Van Driessen (1999), and then
reweighted. A minimum variance is added to the diagonal so that constant features or large numbers of duplicates cannot
make the matrix singular.

An estimate is a struct of the means `m0`, `m1`, ... and the Cholesky factor `l0_0`, `l1_0`, ... of the covariance.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladlehouse.llm.runtime import checkpoint_with_metrics
from ladlehouse.operators.lookups import broadcast_if_small, lookup_join
from ladlehouse.scratch import FIELD_BYTES

# Squared distances are ranked in log-scale bins. The bin that crosses the 50% support threshold is included in full.
_BINS_PER_DOUBLING = 32

_SUPPORT, _REWEIGHTED_SUPPORT = 0.5, 0.975


def fit_robust_covariance(
    points_df: DataFrame,
    min_stddevs: Sequence[float],
    *,
    min_rows: int,
    max_steps: int = 20,
    tolerance: float = 0.02,
) -> DataFrame:
    """Fit an `estimate` for each `group` that has at least `min_rows` rows with a `point` (an array of doubles).

    Iteration stops when no group's log determinant decreases by more than `tolerance`. Each step is a single pass that
    partially aggregates moments by group and distance bin, so a group's rows are never shuffled to one partition.
    """
    num_dims = len(min_stddevs)
    tril_indices = [(i, j) for i in range(num_dims) for j in range(i + 1)]
    moment_terms = {"n": "1"} | {f"s{i}": f"point[{i}]" for i in range(num_dims)}
    moment_terms |= {f"s{i}_{j}": f"point[{i}] * point[{j}]" for i, j in tril_indices}
    moment_aggs = [
        F.expr(f"sum({term}) AS {name}") for name, term in moment_terms.items()
    ]

    def estimate_from_moments(moments_df: DataFrame, support: float) -> DataFrame:
        # Correct for the lower variance of the central `support` fraction of a normal sample.
        correction = support / chi_square_cdf(
            chi_square_quantile(support, num_dims), num_dims + 2
        )
        means_df = moments_df.selectExpr(
            "*", *(f"s{i} / n AS m{i}" for i in range(num_dims))
        )
        covariance_exprs = {
            (i, j): f"{correction}D * (s{i}_{j} / n - m{i} * m{j})"
            for i, j in tril_indices
        }
        return _with_estimate(means_df, covariance_exprs, min_stddevs)

    # Quantizing keeps the median's frequency table small, and the result is independent of partitioning.
    grid_steps = enumerate(stddev / 4 for stddev in min_stddevs)
    median_aggs = (
        F.expr(f"median(rint(point[{i}] / {step}D)) * {step}D AS m{i}")
        for i, step in grid_steps
    )
    medians_df = (
        points_df.groupBy("group")
        .agg(F.count("*").alias("n"), *median_aggs)
        .filter(F.col("n") >= min_rows)
    )
    initial_df = _with_estimate(
        medians_df, dict.fromkeys(tril_indices, "0D"), min_stddevs
    )
    estimates_df, _ = store_estimates(
        initial_df.select("group", "estimate", F.lit(math.inf).alias("log_det"))
    )

    window = Window.partitionBy("group", "before")
    closer_count = F.sum("n").over(window.orderBy("bin")) - F.col("n")
    for _ in range(max_steps):
        distances_df = with_squared_distance(
            lookup_join(points_df, estimates_df, "group"), num_dims
        )
        distance_bin = F.expr(
            f"floor({_BINS_PER_DOUBLING} * log2(squared_distance + 0.01)) AS bin"
        )
        bins_df = distances_df.groupBy(
            "group", F.col("log_det").alias("before"), distance_bin
        ).agg(*moment_aggs)
        support_df = bins_df.withColumn(
            "inner", closer_count <= _SUPPORT * F.sum("n").over(window)
        ).filter(F.col("inner"))
        moments_df = support_df.groupBy("group", "before").agg(
            *(F.sum(name).alias(name) for name in moment_terms)
        )
        refitted_df = estimate_from_moments(moments_df, _SUPPORT).select(
            "group", "estimate", "log_det", "before"
        )
        estimates_df, metrics = store_estimates(
            refitted_df, gain="coalesce(max(before - log_det), 0)"
        )
        if metrics["gain"] <= tolerance:
            break

    distances_df = with_squared_distance(
        lookup_join(points_df, estimates_df, "group"), num_dims
    )
    is_inlier = (
        f"squared_distance <= {chi_square_quantile(_REWEIGHTED_SUPPORT, num_dims)}D"
    )
    # Filter inside the aggregates: a row filter would be pushed into the join, with every distance term inlined again.
    inlier_aggs = (
        F.expr(f"sum({term}) FILTER (WHERE {is_inlier}) AS {name}")
        for name, term in moment_terms.items()
    )
    reweighted_df = estimate_from_moments(
        distances_df.groupBy("group").agg(*inlier_aggs), _REWEIGHTED_SUPPORT
    )
    return store_estimates(reweighted_df.select("group", "estimate"))[0]


def with_squared_distance(df: DataFrame, num_dims: int) -> DataFrame:
    """Add the Mahalanobis `squared_distance` of each `point` from its `estimate`, using forward substitution."""
    whitened_exprs = []
    for i in range(num_dims):
        solved_terms = "".join(f" - estimate.l{i}_{j} * z{j}" for j in range(i))
        whitened_exprs.append(
            f"(point[{i}] - estimate.m{i}{solved_terms}) / estimate.l{i}_{i} AS z{i}"
        )
    sum_of_squares = " + ".join(f"z{i} * z{i}" for i in range(num_dims))
    return df.selectExpr("*", *whitened_exprs).select(
        *df.columns, F.expr(sum_of_squares).alias("squared_distance")
    )


def chi_square_cdf(x: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, half_x, total = dof / 2, x / 2, 0.0
    for k in count():
        term = math.exp(
            (shape + k) * math.log(half_x) - half_x - math.lgamma(shape + k + 1)
        )
        total += term
        if k > half_x and term < 1e-18:
            return total


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the inverse of `chi_square_cdf` by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def store_estimates(
    df: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the estimates and return them with their metrics, adding a broadcast hint if they are small enough."""
    fixed_bytes = FIELD_BYTES * (len(df.columns) + len(df.schema["estimate"].dataType))
    checkpointed_df, metrics = checkpoint_with_metrics(
        df,
        size=f"coalesce(sum({fixed_bytes} + octet_length(group)), 0)",
        **metric_exprs,
    )
    return broadcast_if_small(checkpointed_df, metrics["size"]), metrics


def _with_estimate(
    groups: DataFrame,
    covariance_exprs: dict[tuple[int, int], str],
    min_stddevs: Sequence[float],
) -> DataFrame:
    """Add `estimate` and `log_det`, given the means as columns and the lower triangle of the covariance as SQL."""
    cholesky_exprs = []
    for (i, j), entry in covariance_exprs.items():
        residual = entry + "".join(f" - l{i}_{k} * l{j}_{k}" for k in range(j))
        cholesky_entry = (
            f"sqrt({residual} + {min_stddevs[i] ** 2}D)"
            if i == j
            else f"({residual}) / l{j}_{j}"
        )
        cholesky_exprs.append(f"{cholesky_entry} AS l{i}_{j}")
    dims = range(len(min_stddevs))
    estimate = F.struct(
        *(f"m{i}" for i in dims), *(f"l{i}_{j}" for i, j in covariance_exprs)
    )
    log_det = F.expr(" + ".join(f"2 * ln(l{i}_{i})" for i in dims))
    return groups.selectExpr("*", *cholesky_exprs).withColumns(
        {"estimate": estimate, "log_det": log_det}
    )
