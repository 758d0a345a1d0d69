"""Queries that run each corpus operator on a full input table, reducing large outputs to digests.

The input folder contains `documents.parquet` (doc_id, text, lang, source), `pages.parquet` (page_id, url, html) and
`labels.parquet` (doc_id, quality). Tokenizer files are loaded from TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlehouse.llm.byte_bpe import ByteBpe
from ladlehouse.llm.corpus import in_fold, read_table
from ladlehouse.llm.exact_duplicates import find_exact_duplicates
from ladlehouse.llm.kneser_ney import fit_kneser_ney
from ladlehouse.llm.language_id import fit_language_identifier
from ladlehouse.llm.minhash import MinHashConfig
from ladlehouse.llm.near_duplicates import find_near_duplicates
from ladlehouse.llm.packing import pack_documents
from ladlehouse.llm.page_differencing import extract_main_text
from ladlehouse.llm.quality_classifier import (
    document_statistics,
    fit_quality_classifier,
)
from ladlehouse.llm.quality_rules import evaluate_quality
from ladlehouse.llm.runtime import checkpoint_to_parquet
from ladlehouse.llm.token_files import read_token_files, write_token_files
from ladlehouse.llm.tokenizing import get_vocabulary_path
from ladlehouse.scratch import new_scratch_path


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a trigram language model trained on six sevenths of the corpus."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "text", in_fold(2, 7).alias("held_out")
    )
    model = fit_kneser_ney(
        documents.filter("NOT held_out"), new_scratch_path(spark, "language-model")
    )
    scored = documents.withColumn("found", model.score("text"))
    return scored.select(
        "doc_id",
        "held_out",
        "found.n_tokens",
        "found.n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "found.base_score",
        "found.score",
        "found.perplexity",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, base rule result and outlier check for its language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results = evaluate_quality(read_table(spark, folder, "documents"))
    return results.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, length and checksum."""
    output_path = new_scratch_path(spark, "token-files")
    write_token_files(
        read_table(spark, folder, "documents"),
        output_path,
        get_vocabulary_path("byte_bpe_50k.json"),
        end_id=0,
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on labels for two thirds of the corpus."""
    statistics = checkpoint_to_parquet(
        document_statistics(read_table(spark, folder, "documents"))
    )
    model = fit_quality_classifier(
        statistics, read_table(spark, folder, "labels").filter(~in_fold(1, 3))
    )
    scored = statistics.select(
        "doc_id",
        in_fold(1, 3).alias("held_out"),
        model.score("statistics").alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking texts that share 85% of their five-word shingles."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), MinHashConfig(percent=85)
    )


def byte_bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded bytes."""
    bpe = ByteBpe(spark, get_vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    encoded = read_table(spark, folder, "documents").select(
        "doc_id", bpe.round_trip("text").alias("found")
    )
    return encoded.select(
        "doc_id",
        F.size("found.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("found.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("found.decoded", 256).alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on four fifths of the corpus."""
    documents = read_table(spark, folder, "documents")
    prediction_col = fit_language_identifier(documents.filter(~in_fold(0, 5))).predict(
        spark, "text"
    )
    predictions = documents.select(
        "doc_id", in_fold(0, 5).alias("held_out"), prediction_col.alias("found")
    )
    return predictions.select("doc_id", "held_out", "found.*")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to an exact-duplicate group, ignoring whitespace differences."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each segment's position and checksum."""
    segments = pack_documents(
        read_table(spark, folder, "documents"),
        get_vocabulary_path("word_bpe_49k.json"),
        end_id=1,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
