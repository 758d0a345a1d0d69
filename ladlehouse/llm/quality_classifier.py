"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so fitting needs only the normal
equations, which have a fixed size and are accumulated per partition. All labelled rows are used.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladlehouse.llm.runtime import configure_session, checkpoint_with_metrics
from ladlehouse.llm.text_statistics import RATIOS, compute_text_counts
from ladlehouse.operators.lookups import lookup_join

STATISTICS = (*RATIOS.values(), "ln(n_words + 1)", "ln((n_words + 1) / (n_lines + 1))")

# Each partition emits a full matrix, so it should have far more input rows than the matrix has.
_ROWS_PER_PARTITION = 20_000
_ROWS_PER_STEP = 2048

# Number of calibration bins per unit of ridge score.
_SCORE_STEPS = 200


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose dot products approximate a Gaussian kernel. The last feature is a constant bias term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, bandwidths: np.ndarray, size: int, seed: int) -> FourierFeatures:
        """Sample random features for the kernel exp(-|(x - y) / bandwidths|^2 / 2)."""
        rng = np.random.default_rng(seed)
        frequencies = rng.normal(size=(len(bandwidths), size)) / bandwidths[:, None]
        return cls(frequencies, rng.uniform(0, 2 * np.pi, size))

    def of(self, statistics: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        """Transform a column of vectors in chunks, yielding each chunk's row slice and feature matrix."""
        vectors = statistics.flatten().to_numpy().reshape(-1, len(self.frequencies))
        for start in range(0, len(vectors), _ROWS_PER_STEP):
            rows = slice(start, start + _ROWS_PER_STEP)
            cosines = math.sqrt(2 / len(self.phases)) * np.cos(
                vectors[rows] @ self.frequencies + self.phases
            )
            yield rows, np.column_stack([cosines, np.ones(len(cosines))])


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model. Ridge scores are calibrated to `probabilities` by interpolating between the `knots`."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column | str) -> Column:
        """Return the probability of label 1 for each vector from `document_statistics`."""

        @F.arrow_udf("double")
        def predict_probability(vectors: pa.Array) -> pa.Array:
            ridge_scores = np.empty(len(vectors))
            for rows, feature_matrix in self.features.of(vectors):
                ridge_scores[rows] = feature_matrix @ self.weights
            return pa.array(np.interp(ridge_scores, self.knots, self.probabilities))

        return predict_probability(statistics)


def document_statistics(documents: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and a `statistics` vector computed over its full `text`.

    Null text is treated as empty, and other columns are ignored.
    """
    return compute_text_counts(documents, "doc_id").selectExpr(
        "doc_id", f"array({', '.join(STATISTICS)}) AS statistics"
    )


def fit_quality_classifier(
    statistics: DataFrame,
    labels: DataFrame,
    *,
    size: int = 512,
    bandwidth: float = 3,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityClassifier:
    """Fit a classifier with `size` random features on the output of `document_statistics`.

    Training rows are those whose `doc_id` has a `quality` of 0 or 1 in `labels`. `bandwidth` is in standard deviations
    of each statistic. The isotonic calibration is fitted on leave-one-out scores, which ridge regression gives in
    closed form, so every calibration score is out-of-sample.

    Null labels and null ids are skipped, and multiple labels for one document are averaged. Duplicate documents count
    once per occurrence. If there are no labelled documents, every score is 0.5.
    """
    spark = statistics.sparkSession
    configure_session(spark)
    targets = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("avg(double(quality)) AS target"))
    )
    stddev_exprs = ", ".join(
        f"coalesce(stddev_pop(statistics[{index}]), 0)"
        for index in range(len(STATISTICS))
    )
    labelled, metrics = checkpoint_with_metrics(
        lookup_join(statistics.select("doc_id", "statistics"), targets, "doc_id"),
        n="count(*)",
        spreads=f"array({stddev_exprs})",
    )
    features = FourierFeatures.draw(
        bandwidth * np.maximum(metrics["spreads"], 0.01), size, seed
    )
    if not metrics["n"]:
        return QualityClassifier(
            features, np.zeros(size + 1), np.zeros(1), np.full(1, 0.5)
        )

    coalesced = labelled.coalesce(math.ceil(metrics["n"] / _ROWS_PER_PARTITION))
    equations = coalesced.mapInArrow(
        partial(_compute_normal_equations, features=features),
        "row long, sums array<double>",
    )
    summed = (
        equations.groupBy("row")
        .applyInArrow(_sum_normal_equations, equations.schema)
        .toArrow()
        .sort_by("row")
    )
    system = (
        summed["sums"].combine_chunks().flatten().to_numpy().reshape(size + 1, size + 2)
    )
    # OpenBLAS's threaded LU solver can deadlock in a process that has forked, as every PySpark application has.
    eigenvalues, eigenvectors = np.linalg.eigh(system[:, :-1])
    inverse = eigenvectors / (np.maximum(eigenvalues, 0) + ridge) @ eigenvectors.T
    weights = inverse @ system[:, -1]

    score_loo = partial(
        _score_leave_one_out,
        features=features,
        solution=spark.sparkContext.broadcast((weights, inverse)),
    )
    score_bin = F.expr(
        f"round(least(greatest(score, -1), 2) * {_SCORE_STEPS}) / {_SCORE_STEPS} AS score"
    )
    binned = labelled.mapInArrow(score_loo, "score double, target double").groupBy(
        score_bin
    )
    knots, means, counts = np.array(
        sorted(binned.agg(F.avg("target"), F.count("*")).collect())
    ).T
    return QualityClassifier(
        features, weights, knots, isotonic_regression(means, counts)
    )


def isotonic_regression(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the non-decreasing weighted least-squares fit to `values`, using pool adjacent violators (PAVA)."""
    pools: list[tuple[float, float, int]] = []
    for value, weight in zip(values, weights, strict=True):
        total, length = value * weight, 1
        while pools and pools[-1][0] * weight > total * pools[-1][1]:
            prev_total, prev_weight, prev_length = pools.pop()
            total, weight, length = (
                total + prev_total,
                weight + prev_weight,
                length + prev_length,
            )
        pools.append((total, weight, length))
    return np.array(
        [total / weight for total, weight, length in pools for _ in range(length)]
    )


def _compute_normal_equations(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures
) -> Iterator[pa.RecordBatch]:
    num_features = len(features.phases) + 1
    system = np.zeros((num_features, num_features + 1))
    for batch in batches:
        targets = batch["target"].to_numpy()
        for rows, feature_matrix in features.of(batch["statistics"]):
            system[:, :-1] += feature_matrix.T @ feature_matrix
            system[:, -1] += targets[rows] @ feature_matrix
    yield pa.record_batch({"row": np.arange(num_features), "sums": list(system)})


def _sum_normal_equations(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = sum(
        batch["sums"].flatten().to_numpy().reshape(len(batch), -1).sum(axis=0)
        for batch in batches
    )
    yield pa.record_batch({"row": [key[0].as_py()], "sums": [total]})


def _score_leave_one_out(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures, solution: Broadcast
) -> Iterator[pa.RecordBatch]:
    weights, inverse = solution.value
    for batch in batches:
        for rows, feature_matrix in features.of(batch["statistics"]):
            targets = batch["target"].to_numpy()[rows]
            leverage = ((feature_matrix @ inverse) * feature_matrix).sum(axis=1)
            scores = (feature_matrix @ weights - leverage * targets) / (1 - leverage)
            yield pa.record_batch({"score": scores, "target": targets})
