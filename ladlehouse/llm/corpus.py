"""Shared helpers for the corpus operators and for filtering documents by their results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladlehouse.llm.runtime import configure_session

# Word separators (ASCII whitespace), for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Configure the session and read `<folder>/<name>.parquet`."""
    configure_session(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a document is in `fold` of `num_folds` deterministic hash-based folds. Null ids match no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def row_key(*content_columns: str) -> Column:
    """Build a key from `doc_id` and a hash of `content_columns`, to identify rows even with duplicate or null ids."""
    hashes = (F.xxhash64(name) for name in content_columns)
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(*hashes).alias("content"),
    )


def filter_by_keys(
    df: DataFrame, key: Column, keys_df: DataFrame, *, once: bool = False
) -> DataFrame:
    """Return the rows whose `key` is in the single-column `keys_df`, unchanged and regardless of their column names.

    If `once` is set, keep only one row per key.
    """
    keyed_df = df.select(key.alias("key"), F.struct("*").alias("row"))
    if once:
        keyed_df = deduplicate_by_key(keyed_df, F.xxhash64(F.col("row").cast("string")))
    return keyed_df.join(keys_df.toDF("key"), "key", "left_semi").select("row.*")


def deduplicate_by_key(df: DataFrame, order_by: Column) -> DataFrame:
    """Keep the first row per `key`. Each task deduplicates before the shuffle, so hot keys do not cause skew."""
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(order_by))
    return df.withColumn("place", row_number).filter("place = 1").drop("place")
