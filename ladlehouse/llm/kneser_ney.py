"""An interpolated, modified Kneser-Ney language model (Chen and Goodman, 1998), for scoring texts by perplexity.

No pruning or sampling is applied. Spark writes the n-gram counts to sorted hash arrays that workers memory-map, so
scoring needs no shuffle and the model never passes through the driver. The model is about the size of its training
text and should fit in one machine's page cache; the corpus being scored can be any size.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ladlehouse.files import Folder
from ladlehouse.llm.arrays import hash_rows
from ladlehouse.llm.ngram_counts import (
    NGRAM_COLUMNS,
    VOCABULARY_ORDER,
    NgramTables,
    count_ngrams,
)
from ladlehouse.llm.runtime import estimate_num_partitions, configure_session

# Discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

_MANIFEST = "model.json"
_COUNT_STAT_COLUMNS = ("total", "distinct", "once", "twice", "thrice", "four_times")
_SCORE_SCHEMA = pa.schema(
    {
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "base_score": pa.float64(),
        "score": pa.float64(),
        "perplexity": pa.float64(),
    }
)


@dataclass(frozen=True)
class KneserNeyModel:
    """A persisted model. Tokenization splits on ASCII whitespace, lowercases A-Z and appends an end-of-text token.

    `discounts` has one row per n-gram order. `unigrams` holds the sum of the adjusted unigram counts, followed by the
    number of unigrams with a count of 1, 2 and 3+.
    """

    tables: NgramTables
    train_tokens: int
    vocabulary_size: int
    unigrams: Sequence[int]
    discounts: Sequence[Sequence[float]]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KneserNeyModel:
        """Load a model written by `fit_kneser_ney` and distribute it to the executors."""
        configure_session(spark)
        model_dir = Folder(spark, folder)
        manifest = json.loads(model_dir.read_file(_MANIFEST))
        tables = NgramTables(**manifest.pop("tables") | {"folder": model_dir.path})
        for order in range(tables.order + 1):
            tables.distribute(spark, order)
        return cls(tables, **manifest)

    def score(self, text: Column | str) -> Column:
        """Return a struct column with the full text's log10 probability (`score`) and per-token `perplexity`.

        The struct also holds `n_tokens`, the in-vocabulary token count `n_known`, and `base_score`, the log10
        probability under an add-one smoothed unigram baseline. Null or empty text has only the end-of-text token. All
        out-of-vocabulary words map to one unseen token, so an empty model assigns every text probability 1.
        """

        @F.arrow_udf(from_arrow_schema(_SCORE_SCHEMA))
        def score_udf(texts: pa.Array) -> pa.Array:
            token_ids, occurrences, offsets = self.tables.tokens(texts, padding=1)

            def sum_per_text(values: np.ndarray) -> np.ndarray:
                values[offsets[:-1]] = 0
                return np.add.reduceat(values, offsets[:-1])

            n_tokens = np.diff(offsets) - 1
            n_known = sum_per_text((occurrences > 0).astype(np.int64))
            base_score = sum_per_text(
                np.log10(
                    (occurrences + 1.0) / (self.train_tokens + self.vocabulary_size + 1)
                )
            )
            score = sum_per_text(np.log10(self._probabilities(token_ids)))
            columns = [n_tokens, n_known, base_score, score, 10 ** (-score / n_tokens)]
            return pa.record_batch(columns, schema=_SCORE_SCHEMA).to_struct_array()

        return score_udf(text)

    def _probabilities(self, token_ids: np.ndarray) -> np.ndarray:
        """Return each token's probability given the preceding tokens. Stored n-grams never cross text boundaries."""
        probabilities = np.full(len(token_ids), 1 / (self.vocabulary_size + 1))
        hashes, (total, *successor_counts) = 0, self.unigrams
        for order, discounts in enumerate(np.array(self.discounts), 1):
            hashes = hash_rows([np.roll(token_ids, order - 1)], hashes)
            count, *context_stats = self.tables.look_up(
                order, hashes, 1 if order == self.tables.order else NGRAM_COLUMNS
            )
            backoff_mass = sum(
                discount * n
                for discount, n in zip(discounts[1:], successor_counts, strict=True)
            )
            mass = (
                count
                - discounts.take(count, mode="clip")
                + backoff_mass * probabilities
            )
            np.divide(mass, total, out=probabilities, where=np.greater(total, 0))
            if context_stats:
                total, *successor_counts = (
                    np.roll(column, 1) for column in context_stats
                )
        return probabilities


def fit_kneser_ney(
    documents: DataFrame, folder: str, *, order: int = 3, shard_bytes: int = 6 * 2**20
) -> KneserNeyModel:
    """Fit a model on the full `text` of every row and save it to a new folder, which must be writable by all executors.

    There is at least one shard per `shard_bytes` of text, which bounds task memory. Null text is treated as empty,
    duplicate rows are counted each time, other columns are ignored, and empty input produces an empty model.
    """
    spark = documents.sparkSession
    configure_session(spark)
    model_dir = Folder(spark, folder)
    if order < 1:
        raise ValueError("The order must be at least 1")
    if model_dir.holds(_MANIFEST):
        raise FileExistsError(f"{model_dir.path} already holds a model")
    text_df = documents.select("text")
    min_shards = max(
        estimate_num_partitions(text_df, shard_bytes),
        spark.sparkContext.defaultParallelism,
    )
    tables = NgramTables(
        model_dir.path,
        f"counts-{uuid.uuid4().hex}",
        order,
        (min_shards - 1).bit_length(),
    )
    count_ngrams(text_df, tables)

    schema = ", ".join(f"{name} long" for name in ("order", *_COUNT_STAT_COLUMNS))
    shard_stats_df = spark.range(2**tables.shard_bits).mapInArrow(
        partial(_compute_count_stats, tables), schema
    )
    stats = {
        row[0]: row[1:]
        for row in shard_stats_df.groupBy("order").sum(*_COUNT_STAT_COLUMNS).collect()
    }
    total, distinct, n1, n2 = stats[1][:4]
    discounts = [
        estimate_discounts(*stats[ngram_order][2:])
        for ngram_order in range(1, order + 1)
    ]
    model = KneserNeyModel(
        tables,
        *stats[VOCABULARY_ORDER][:2],
        (total, n1, n2, distinct - n1 - n2),
        discounts,
    )
    model_dir.create_file(_MANIFEST, json.dumps(asdict(model)).encode())
    return KneserNeyModel.load(spark, folder)


def estimate_discounts(*counts_of_counts: int) -> tuple[float, ...]:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from the number of n-grams with a count of 1, 2, 3 and 4."""
    if all(counts_of_counts):
        scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
        discounts = [
            k - (k + 1) * scale * counts_of_counts[k] / counts_of_counts[k - 1]
            for k in (1, 2, 3)
        ]
        if min(discounts) > 0:
            return 0.0, *discounts
    return FALLBACK_DISCOUNTS


def _compute_count_stats(
    tables: NgramTables, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard_id in (
        shard_id for batch in batches for shard_id in batch["id"].to_pylist()
    ):
        rows = []
        for order in range(tables.order + 1):
            shard = tables.shard(order, shard_id)
            counts = shard.columns[1 if order == VOCABULARY_ORDER else 0].astype(
                np.int64
            )
            entries_per_code = np.bincount(shard.codes, minlength=len(counts))
            counts_of_counts = (
                entries_per_code[counts == count].sum() for count in (1, 2, 3, 4)
            )
            rows.append(
                [
                    order,
                    entries_per_code @ counts,
                    entries_per_code[counts > 0].sum(),
                    *counts_of_counts,
                ]
            )
        yield pa.record_batch(
            list(np.transpose(rows)), names=["order", *_COUNT_STAT_COLUMNS]
        )
