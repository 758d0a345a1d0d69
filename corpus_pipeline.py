"""Pipeline from raw documents to packed training sequences: filter, deduplicate, tokenize and pack.

Each stage takes the session, the previous stage's output and the input folder. All stages except the last only filter
rows, preserving their values and any extra columns. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ladlehouse.llm.corpus import read_table
from ladlehouse.llm.exact_duplicates import drop_exact_duplicates
from ladlehouse.llm.language_id import filter_by_language, fit_language_identifier
from ladlehouse.llm.near_duplicates import drop_near_duplicates
from ladlehouse.llm.packing import pack_documents
from ladlehouse.llm.quality_rules import drop_low_quality
from ladlehouse.llm.runtime import checkpoint_to_parquet
from ladlehouse.llm.tokenizing import get_vocabulary_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null, short or repetitive text, and outliers within each language and source."""
    return drop_low_quality(docs)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents not clearly in a corpus language. A null or incorrect `lang` alone does not drop a document."""
    return filter_by_language(docs, fit_language_identifier(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical or differ only in whitespace, keeping one row with the smallest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per connected component of texts sharing 80% of their five-word shingles."""
    return drop_near_duplicates(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and split its token ids into chunks assigned to 2,048-token sequences."""
    return pack_documents(docs, get_vocabulary_path("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality_rules", quality_rules),
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `<sf_dir>/documents.parquet`, storing each result as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs
