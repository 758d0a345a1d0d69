"""Rejecting documents whose statistics lie far from what is usual for their language and source. All plain SQL."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladlehouse.llm.covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    store_estimates,
    with_squared_distance,
)
from ladlehouse.llm.runtime import configure_session, checkpoint_to_parquet
from ladlehouse.llm.text_statistics import RATIOS, compute_text_counts
from ladlehouse.operators.lookups import lookup_join

# The least standard deviation of each ratio. Most clean texts have no symbol or repeat at all, so their spread says
# nothing about how much is harmless: a refrain, an address, a line in capitals.
MIN_STDDEVS = {
    "word_length": 0.06,
    "symbols": 0.03,
    "capitals": 0.06,
    "non_letters": 0.1,
    "repeated_lines": 0.18,
    "repeated_words": 0.18,
}

# A document is held against the first of these groups that is large enough.
_GROUPINGS = (("lang", "source"), ("lang",), ())


@dataclass(frozen=True)
class QualityRules:
    """The base rules, and what makes an outlier among the documents that pass them.

    `tail` is the share of a normal population that would be rejected, and a group needs `min_group_rows` passing
    documents for an estimate of its own. `least_deviations` names the ratios that are looked at.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    tail: float = 1e-6
    min_group_rows: int = 50
    least_deviations: Mapping[str, float] = field(default_factory=MIN_STDDEVS.copy)


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Per row: `doc_id`, the counts of `text_counts`, `base_failed`, `kept`, and the Mahalanobis `distance`.

    A null or empty text fails the base rules. A null `lang` or `source` is a value like any other. A small group is
    held against its whole language, or else the whole corpus; if even that is too small, `distance` is null and the
    base rules alone decide. Repeated rows each count and each get their verdict, an empty table gives no rows, and
    other columns are ignored.
    """
    return _apply_quality_rules(
        documents, F.col("doc_id").cast("long").alias("doc_id"), rules
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows that `judge_quality` keeps, with all their columns unchanged.

    Each row is stored beside its counts, so no text has to be shuffled to its verdict. The fit reads only the counts.
    """
    return (
        _apply_quality_rules(documents, F.struct("*").alias("row"), rules)
        .filter("kept")
        .select("row.*")
    )


def _apply_quality_rules(
    documents: DataFrame, carried: Column, rules: QualityRules
) -> DataFrame:
    configure_session(documents.sparkSession)
    size = len(rules.least_deviations)
    counts = checkpoint_to_parquet(
        compute_text_counts(documents, carried, "lang", "source")
    )
    rows = counts.selectExpr(
        "*",
        f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words AS base_failed",
        f"array({', '.join(RATIOS[name] for name in rules.least_deviations)}) AS point",
    )
    groups = [F.to_json(F.array(*names).cast("array<string>")) for names in _GROUPINGS]
    points = rows.filter("NOT base_failed").select(
        F.explode(F.array(*groups)).alias("group"), "point"
    )
    estimates = fit_robust_covariance(
        points, list(rules.least_deviations.values()), min_rows=rules.min_group_rows
    )
    nearest = _resolve_group_estimates(
        counts.select(*_GROUPINGS[0]).distinct(), groups, estimates
    )

    measured = with_squared_distance(
        lookup_join(rows.withColumn("group", groups[0]), nearest, "group", how="left"),
        size,
    )
    is_usual = F.coalesce("squared_distance", F.lit(0)) <= chi_square_quantile(
        1 - rules.tail, size
    )
    return measured.select(
        *counts.drop("lang", "source").columns,
        "base_failed",
        # Being generated keeps a filter on this column from being pushed down, which would spell out every term anew.
        F.explode(F.array(~F.col("base_failed") & is_usual)).alias("kept"),
        F.sqrt("squared_distance").alias("distance"),
    )


def _resolve_group_estimates(
    origins: DataFrame, groups: Sequence[Column], estimates: DataFrame
) -> DataFrame:
    """For the finest `group` of each language and source, the `estimate` of the first of `groups` that has one."""
    choices = origins.select(
        groups[0].alias("own"), F.posexplode(F.array(*groups)).alias("level", "group")
    )
    available = lookup_join(choices, estimates, "group").groupBy(
        F.col("own").alias("group")
    )
    return store_estimates(
        available.agg(F.min_by("estimate", "level").alias("estimate"))
    )[0]
