"""Test text counts against SQL, robust estimates against injected outliers, and the classifier on held-out labels."""

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ladlehouse.llm import queries
from ladlehouse.llm.covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    with_squared_distance,
)
from ladlehouse.llm.quality_classifier import (
    FourierFeatures,
    document_statistics,
    fit_quality_classifier,
    isotonic_regression,
)
from ladlehouse.llm.quality_rules import drop_low_quality, evaluate_quality
from ladlehouse.llm.text_statistics import BASE_COUNTS_SQL, compute_text_counts
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    LABELS,
    documents,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import make_arrow_table, make_dataframe, values

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_counts(rows):
    with duckdb.connect() as connection:
        connection.register("documents", make_arrow_table(DOCUMENTS_SCHEMA, rows))
        return sorted(connection.execute(BASE_COUNTS_SQL).fetchall())


def corrupt_text(text, variant):
    """Corrupt text by inserting symbols or uppercasing it, depending on `variant`."""
    return (text.replace(" ", " | "), text.replace(" ", "$$$ "), text.upper())[
        variant % 3
    ]


def test_edge_case_counts_and_fallback_to_base_rules_for_small_corpus(spark):
    rows = [(doc_id, *row[1:]) for doc_id, row in enumerate(make_edge_case_rows())]
    rows += [
        (100, "a b c a b c d b c d e a", None, None),
        (101, "a a a a", None, None),
        (102, "a a a", None, None),
    ]
    verdicts_df = evaluate_quality(documents(spark, rows))
    assert values(verdicts_df, *BASE_COLUMNS) == compute_base_counts(rows)
    assert values(verdicts_df.filter("doc_id >= 100"), "doc_id", "n_repeat_words") == [
        (100, 10),
        (101, 4),
        (102, 0),
    ]
    assert set(values(verdicts_df, "kept != base_failed", "distance")) == {(True, None)}


def test_text_counts_plan_has_no_redundant_splits_or_sorts_and_no_python_udfs(
    spark, sample_folder
):
    counts_df = compute_text_counts(
        spark.read.parquet(f"{sample_folder}/documents.parquet"), "doc_id"
    )
    plan = counts_df._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("split("), plan.count("sort_array("), "Python" in plan) == (
        2,
        2,
        False,
    )


def test_chi_square_quantiles():
    actual = [chi_square_quantile(*case) for case in ((0.5, 2), (0.95, 1), (0.975, 6))]
    assert actual == pytest.approx([2 * np.log(2), 3.841459, 14.449375])


def test_robust_covariance_handles_one_third_outliers_and_constant_groups(
    strained_spark,
):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.9], [0.9, 1]])
    inliers = rng.multivariate_normal([5, 0], covariance, 4000)
    outliers = rng.normal([7, -2], 0.3, (2000, 2))
    rows = [("mixed", point) for point in [*inliers.tolist(), *outliers.tolist()]]
    rows += [("constant", [1.0, 2.0])] * 20 + [("small", [0.0, 0.0])] * 9
    points_df = make_dataframe(
        strained_spark, "group string, point array<double>", rows
    )
    estimates_df = fit_robust_covariance(points_df, [0.01, 0.01], min_rows=10)

    actual = dict(estimates_df.collect())
    assert actual.keys() == {"mixed", "constant"}
    assert tuple(actual["constant"]) == pytest.approx((1, 2, 0.01, 0, 0.01))
    mean = np.array(actual["mixed"][:2])
    cholesky = np.array([[actual["mixed"].l0_0, 0], actual["mixed"][3:]])
    # Reweighting inflates the covariance by 10% to correct for trimmed tails, but with so many outliers it trims few inliers.
    assert cholesky @ cholesky.T == pytest.approx(1.1 * np.cov(inliers.T), rel=0.02)
    assert mean == pytest.approx(inliers.mean(axis=0), abs=0.02)
    for row in with_squared_distance(
        points_df.join(estimates_df, "group").filter("group = 'mixed'"), 2
    ).take(20):
        assert row.squared_distance == pytest.approx(
            np.sum(np.linalg.solve(cholesky, row.point - mean) ** 2)
        )


def test_quality_filter_uses_per_source_baseline(strained_spark):
    def generate_prose_with_hashes(seed):
        return " ".join(f"{word}#" for word in generate_prose(seed).split())

    clean_rows = [(n, generate_prose(n), "en", "web") for n in range(80)] + [
        (100 + n, generate_prose_with_hashes(n), "en", None) for n in range(55)
    ]
    clean_rows += [(200, generate_prose("hot"), "en", "web")] * 60 + [
        (None, generate_prose("rare"), None, "rare")
    ]
    low_quality_rows = [
        (300 + n, corrupt_text(generate_prose(n), n), "en", "web") for n in range(12)
    ]
    low_quality_rows += [
        (1, generate_prose_with_hashes(1), "en", "web"),
        (400, corrupt_text(generate_prose(0), 1), "en", "rare"),
        (401, None, None, None),
    ]
    input_df = documents(strained_spark, [*clean_rows, *low_quality_rows])
    filtered_df = drop_low_quality(input_df)
    assert filtered_df.columns == input_df.columns
    assert values(filtered_df, "doc_id", "text", "lang", "source") == values(
        make_dataframe(strained_spark, DOCUMENTS_SCHEMA, clean_rows)
    )


def test_quality_verdicts_on_sample_corpus(spark, medium_folder):
    rows = values(
        spark.read.parquet(f"{medium_folder}/documents.parquet"),
        "doc_id",
        "text",
        "lang",
        "source",
    )
    verdicts_df = queries.quality_verdicts(spark, medium_folder)
    assert values(verdicts_df, *BASE_COLUMNS) == compute_base_counts(rows)
    labelled_df = verdicts_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{medium_folder}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


@given(st.lists(st.tuples(st.floats(0, 1), st.integers(1, 9)), min_size=1, max_size=8))
def test_isotonic_regression_matches_min_max_formula(pairs):
    means, weights = np.array(pairs).T
    ends = range(1, len(pairs) + 1)
    expected = [
        max(
            min(np.average(means[i:j], weights=weights[i:j]) for j in ends[k:])
            for i in range(k + 1)
        )
        for k in range(len(pairs))
    ]
    assert isotonic_regression(means, weights) == pytest.approx(expected)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    column = make_arrow_table(
        "point array<double>", [(point,) for point in points.tolist()]
    )["point"].combine_chunks()
    ((_, features),) = FourierFeatures.draw(np.full(3, 2.0), 20_000, seed=0).of(column)
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert features @ features.T - 1 == pytest.approx(kernel, abs=0.03)


def test_per_partition_aggregation_matches_global_ridge_solution(spark, monkeypatch):
    monkeypatch.setattr("ladlehouse.llm.quality_classifier._ROWS_PER_PARTITION", 10)
    rows = [
        (
            1000 + n,
            corrupt_text(generate_prose(n), n) if n % 4 == 0 else generate_prose(n),
        )
        for n in range(90)
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id, _ in rows[:70]]
    statistics_df = document_statistics(
        documents(spark, [*rows, *(row[:2] for row in make_edge_case_rows())])
    )
    labels_with_edge_cases = [*labels, labels[0], (1080, None), (None, 1), (5, 0)]
    model = fit_quality_classifier(
        statistics_df, make_dataframe(spark, LABELS, labels_with_edge_cases), size=32
    )

    training_table = (
        statistics_df.filter("doc_id BETWEEN 1000 AND 1069").orderBy("doc_id").toArrow()
    )
    ((_, features),) = model.features.of(training_table["statistics"].combine_chunks())
    expected = np.linalg.solve(
        features.T @ features + 0.1 * np.eye(33),
        features.T @ [label for _, label in labels],
    )
    assert model.weights == pytest.approx(expected)
    scores = statistics_df.select("doc_id", model.score("statistics")).collect()
    assert all(0 <= score <= 1 for _, score in scores)
    assert all(
        (score >= 0.5) == (doc_id % 4 > 0)
        for doc_id, score in scores
        if (doc_id or 0) >= 1070
    )


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([(1, 0)], 0), ([(1, 1), (2, 1)], 1)]
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, expected):
    statistics_df = document_statistics(
        documents(spark, [(1, generate_prose(1)), (2, None)])
    )
    model = fit_quality_classifier(
        statistics_df, make_dataframe(spark, LABELS, labels), size=8
    )
    assert values(statistics_df.select(model.score("statistics"))) == [(expected,)] * 2


def test_held_out_scores_on_sample_corpus_are_accurate_and_calibrated(
    spark, large_folder
):
    labels_df = spark.read.parquet(f"{large_folder}/labels.parquet")
    held_out_df = (
        queries.quality_scores(spark, large_folder)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    accuracy, brier_score = held_out_df.selectExpr(
        "avg(int(predicted = quality))", "avg(pow(score - quality, 2))"
    ).first()
    assert accuracy > 0.98 and brier_score < 0.02
