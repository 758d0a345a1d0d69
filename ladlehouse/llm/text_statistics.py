"""Counts that describe a text, and ratios of them on scales where clean prose is roughly normal. All are plain SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladlehouse.llm.corpus import WHITE_SPACE, text_or_empty

# The square root evens out the variance of a share, which would otherwise shrink with the share itself.
RATIOS = {
    "word_length": "ln((word_chars + 1) / (n_words + 1))",
    "symbols": "sqrt(n_symbols / greatest(word_chars, 1))",
    "capitals": "sqrt(n_capitals / greatest(word_chars, 1))",
    "non_letters": "sqrt(n_non_letters / greatest(word_chars, 1))",
    "repeated_lines": "sqrt(n_dup_lines / greatest(n_lines, 1))",
    "repeated_words": "sqrt(n_repeat_words / greatest(n_words, 1))",
}

# DuckDB's statement of the counts on which the base quality rules rest, for documents with unique ids.
BASE_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER reading || ' ' || lead(word, 2) OVER reading AS three
    FROM placed WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS size FROM repeated, range(3) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(size, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

# A text's windows of three words are sorted, so that equal ones are neighbours and no text takes quadratic time.
_WINDOWS = """sort_array(transform(slice(words, 3, size(words)),
    (third, at) -> struct(concat_ws(' ', words[at], words[at + 1], third) AS three, at AS start)))"""
_REPEAT_STARTS = """sort_array(filter(windows,
    (own, at) -> own.three = get(windows, at - 1).three OR own.three = get(windows, at + 1).three).start)"""
_WORDS_COVERED = """aggregate(transform(starts, (start, at) -> least(3, start - get(starts, at - 1))),
    0L, (total, more) -> total + more)"""


def compute_text_counts(documents: DataFrame, *carried: Column | str) -> DataFrame:
    """The columns `carried`, followed by counts over the whole `text`. A null or empty text counts 0 of everything.

    - `n_words`: runs of characters other than ASCII white space; `word_chars`: the code points in them
    - `n_symbols`: characters out of `#*$%&|<>`; `n_capitals`; `n_non_letters`, white space aside
    - `n_lines`: lines that have a word; `n_dup_lines`: those equal to an earlier one
    - `n_repeat_words`: words in any window of three that occurs more than once
    """
    split = documents.select(
        F.struct(*carried).alias("carried"),
        F.array_remove(F.split(text_or_empty(), f"[{WHITE_SPACE}]+"), "").alias(
            "words"
        ),
        F.filter(
            F.split(text_or_empty(), "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")
        ).alias("lines"),
        F.regexp_replace(text_or_empty(), rf"[a-z{WHITE_SPACE}]+", "").alias("rare"),
    )
    repeats = split.withColumn("windows", F.expr(_WINDOWS)).withColumn(
        "starts", F.expr(_REPEAT_STARTS)
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("rare", F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count("rare", F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count("rare", F.lit(r"[^\p{L}\p{M}]")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.expr(_WORDS_COVERED),
    }
    return repeats.select(
        "carried.*", *(count.cast("long").alias(name) for name, count in counts.items())
    )
