"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlehouse.llm.arrays import (
    slice_by_bytes,
    flatten_bytes,
    hash_rows,
    find_run_starts,
)
from ladlehouse.llm.runtime import configure_session

UNDETERMINED = "und"

# Maximum size of the model matrix (languages x buckets), which is collected to the driver and broadcast.
MAX_MODEL_BYTES = 2**28

# Texts are processed in windows of this many characters to bound memory use regardless of text length.
_WINDOW = 2**16

# Maximum number of languages a task buffers counts for before it flushes the oldest.
_OPEN_LANGUAGES = 16


@dataclass(frozen=True)
class CharacterNgrams:
    """Lowercased character n-grams of length 1 to `longest`, hashed into 2 ** `bucket_bits` buckets."""

    longest: int = 4
    bucket_bits: int = 18

    def count(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield partial counts as (row, bucket, count) arrays sorted by row. They sum to the sparse count matrix."""
        row_offset = 0
        for chunk in slice_by_bytes(pc.utf8_lower(texts.fill_null("")), _WINDOW):
            code_points = np.frombuffer(
                flatten_bytes(chunk)[0].tobytes().decode().encode("utf-32-le"), "<u4"
            )
            key_dtype = np.promote_types(
                np.uint32, np.min_scalar_type(len(chunk) << self.bucket_bits)
            )
            rows = np.repeat(
                np.arange(len(chunk), dtype=key_dtype), pc.utf8_length(chunk).to_numpy()
            )
            for start in range(0, len(code_points), _WINDOW):
                window = slice(start, start + _WINDOW + self.longest - 1)
                keys = np.sort(
                    np.concatenate(list(self._cells(code_points[window], rows[window])))
                )
                run_starts = find_run_starts(keys)
                row, bucket = np.divmod(
                    keys[run_starts].astype(np.int64), 2**self.bucket_bits
                )
                yield row_offset + row, bucket, np.diff(run_starts, append=len(keys))
            row_offset += len(chunk)

    def _cells(self, code_points: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
        hashes = np.zeros(min(len(code_points), _WINDOW), np.uint64)
        for offset in range(self.longest):
            last_chars = code_points[offset : offset + _WINDOW]
            hashes = hash_rows([last_chars], hashes[: len(last_chars)])
            keys = rows[: len(last_chars)] << self.bucket_bits | (
                hashes >> 64 - self.bucket_bits
            ).astype(rows.dtype)
            yield keys[rows[: len(last_chars)] == rows[offset : offset + _WINDOW]]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model. `log_likelihoods` has a row for each language and a column for each bucket."""

    ngrams: CharacterNgrams
    languages: Sequence[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def predict(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a struct of the full text's most likely language (`lang_pred`) and posterior probability (`score`).

        Returns "und" and 0 if the text is null or has no letters, or if the model has no languages. Ties are broken
        alphabetically.
        """
        configure_session(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @F.arrow_udf("lang_pred string, score double")
        def predict_udf(texts: pa.Array) -> pa.Array:
            return broadcast_model.value.predict_batch(texts)

        return predict_udf(F.make_valid_utf8(text))

    def predict_batch(self, texts: pa.Array) -> pa.StructArray:
        """Predict the language of each text in an Arrow array. See `predict` for the output format."""
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            text_log_likelihoods = np.zeros((len(self.languages), len(texts)))
            for rows, buckets, counts in self.ngrams.count(texts):
                run_starts = find_run_starts(rows)
                for total, weights in zip(
                    text_log_likelihoods, self.log_likelihoods, strict=True
                ):
                    total[rows[run_starts]] += np.add.reduceat(
                        weights[buckets] * counts, run_starts
                    )
            # Rescale to avoid overconfident scores, since each character is counted once per n-gram length.
            log_joint = (
                text_log_likelihoods / self.ngrams.longest + self.log_priors[:, None]
            )
            has_letter = (
                pc.match_substring_regex(texts, r"\p{L}")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            labels[has_letter] = log_joint.argmax(axis=0)[has_letter]
            scores[has_letter] = (
                1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)[has_letter]
            )
        predictions = pa.array([*self.languages, UNDETERMINED]).take(labels)
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores)], ["lang_pred", "score"]
        )


def fit_language_identifier(
    documents: DataFrame,
    ngrams: CharacterNgrams = CharacterNgrams(),
    smoothing: float = 0.1,
) -> LanguageIdentifier:
    """Fit a model on the full `text` of every row that has a non-null `lang` and at least one letter.

    Duplicate rows are counted each time, other columns are ignored, and empty input produces a model with no
    languages. Counts are pre-aggregated in each task, so a dominant language does not skew the shuffle.
    """
    configure_session(documents.sparkSession)
    num_buckets = 2**ngrams.bucket_bits
    input_df = documents.select(
        F.col("lang").cast("string"), F.make_valid_utf8("text").alias("text")
    )
    train_df = input_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    max_languages = MAX_MODEL_BYTES // (4 * num_buckets)
    doc_counts = dict(sorted(train_df.groupBy("lang").count().take(max_languages + 1)))
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"A model of {num_buckets} buckets can hold only {max_languages} languages"
        )
    languages = list(doc_counts)

    partial_counts = train_df.mapInArrow(
        partial(_count, ngrams=ngrams, languages=languages), "cell long, count long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.full((len(languages), num_buckets), smoothing, np.float32)
    counts.ravel()[totals["cell"].to_numpy()] += totals["count"].to_numpy()
    counts /= counts.sum(axis=1, keepdims=True, dtype=np.float64)
    priors = np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1)
    return LanguageIdentifier(
        ngrams, languages, np.log(priors), np.log(counts, out=counts)
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageIdentifier,
    *,
    min_score: float = 0.65,
    languages: Sequence[str] = (),
) -> DataFrame:
    """Keep rows whose predicted language scores at least `min_score` and is in `languages`, if given.

    Rows are returned unchanged. If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    pred = model.predict(documents.sparkSession, "text")
    return documents.filter(
        (pred["score"] >= min_score)
        & pred["lang_pred"].isin(*(languages or model.languages))
    )


def _count(
    batches: Iterator[pa.RecordBatch], ngrams: CharacterNgrams, languages: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    num_buckets, totals = 2**ngrams.bucket_bits, {}

    def flush_counts(language_id: int) -> pa.RecordBatch:
        counts = totals.pop(language_id)
        nonzero_buckets = np.flatnonzero(counts)
        return pa.record_batch(
            {
                "cell": language_id * num_buckets + nonzero_buckets,
                "count": counts[nonzero_buckets],
            }
        )

    for batch in batches:
        labels = pc.index_in(
            batch["lang"], pa.array(languages, batch["lang"].type)
        ).to_numpy()
        for language_id in np.unique(labels).tolist():
            if language_id not in totals:
                if len(totals) == _OPEN_LANGUAGES:
                    yield flush_counts(next(iter(totals)))
                totals[language_id] = np.zeros(num_buckets, np.int64)
            for _, buckets, counts in ngrams.count(
                batch["text"].filter(labels == language_id)
            ):
                np.add.at(totals[language_id], buckets, counts)
    yield from map(flush_counts, list(totals))
