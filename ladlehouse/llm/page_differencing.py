"""Main text extraction by diffing each web page against its nearest neighbour on the same host.

Pages with similar URLs almost always share a template, so aligning their lines by longest common subsequence finds the
template regardless of how its markup is named. Two cases that diffing cannot detect are resolved from the markup:
boilerplate that varies between pages, such as ads and comments, and paragraphs that legitimately appear in both
articles.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Hashable, Iterator, Sequence
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ladlehouse.llm.html_lines import FURNITURE, LINKS, PARAGRAPH, Page, parse_page
from ladlehouse.llm.runtime import configure_session
from ladlehouse.session import get_shuffle_partitions

# Captures the host (without user info or port) and the path with its query string.
_URL = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#]*@)?([^/?#:]*)[^/?#]*([^#]*)"

_PARSED_SCHEMA = pa.schema(
    {
        "range": pa.int32(),
        "is_guest": pa.bool_(),
        "key": pa.string(),
        "host": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "lines": pa.list_(pa.binary()),
        "marks": pa.binary(),
        "headline": pa.int32(),
        "frames": pa.list_(pa.list_(pa.int32())),
        "declared": pa.bool_(),
    }
)
_EXTRACTED_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "n_chars": pa.int64(),
        "partner_id": pa.int64(),
        "n_shared_lines": pa.int64(),
    }
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text from each page's full `html`.

    Returns one row per input row with `page_id`, `url`, `text` (blocks joined by newlines), `n_chars` (its length in
    code points), `partner_id` (the page it was diffed against) and `n_shared_lines`. The partner is the neighbour in
    URL order with the longer common path prefix, or the earlier one on a tie; duplicates of the page are skipped. A
    page with no partner or no URL is extracted using its markup alone.

    Null or empty HTML produces empty text, and duplicate rows each get a result. Empty input returns no rows, and other
    columns are ignored.

    Pages are parsed before their only shuffle, which range-partitions them evenly by URL, so a large host is spread
    over many tasks. Pages at a range boundary are replicated to the adjacent partition so that no neighbour is missed.
    """
    spark = pages.sparkSession
    configure_session(spark)
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _URL, group) for group in (1, 2)
    )
    sort_key = F.concat_ws("\0", F.lower(host), path, "page_id").alias("key")
    keyed = pages.select(
        sort_key,
        F.lower(host).alias("host"),
        F.col("page_id").cast("long"),
        "url",
        "html",
    )
    keyed = keyed.withColumns(
        {name: F.make_valid_utf8(name) for name in ("key", "host", "url", "html")}
    )

    ranges = keyed.select("key").repartitionByRange(
        get_shuffle_partitions(spark), "key"
    )
    bounds_df = (
        ranges.withColumn("range", F.spark_partition_id())
        .groupBy("range")
        .agg(F.min("key"), F.max("key"))
    )
    bounds = sorted((min_key, max_key) for _, min_key, max_key in bounds_df.collect())
    parsed = keyed.mapInArrow(
        partial(_parse_pages, bounds=bounds), from_arrow_schema(_PARSED_SCHEMA)
    )
    ordered = parsed.repartitionById(max(len(bounds), 1), "range").sortWithinPartitions(
        "key", F.xxhash64("lines")
    )
    return ordered.mapInArrow(
        _diff_adjacent_pages, from_arrow_schema(_EXTRACTED_SCHEMA)
    )


def find_lcs_positions(left: Sequence[Hashable], right: Sequence[Hashable]) -> set[int]:
    """Return the positions in `left` of a longest common subsequence with `right` (Hirschberg, linear space)."""
    line_ids = {
        line: line_id for line_id, line in enumerate(set(left).intersection(right))
    }
    positions = [index for index, line in enumerate(left) if line in line_ids]
    left_ids, right_ids = (
        np.array([line_ids[line] for line in lines if line in line_ids])
        for lines in (left, right)
    )
    return {positions[index] for index in _align(left_ids, right_ids, 0)}


def extract_main_lines(page: Page, shared_positions: set[int]) -> list[bytes]:
    """Return the article's lines, given the positions of the lines that the page shares with its partner."""
    cum_lengths = _cumulative_content_lengths(page, shared_positions)
    # The article is the innermost container that holds most of the page's unique content.
    candidates = (
        frame
        for frame in page.frames
        if page.declared
        or 2 * (cum_lengths[frame[1]] - cum_lengths[frame[0]]) >= cum_lengths[-1]
    )
    start, stop = next(candidates, (0, len(page.lines)))
    is_delimited = page.declared or stop - start < len(page.lines)

    def is_main_content(index: int, flags: int) -> bool:
        if flags & FURNITURE or not (start <= index < stop or index == page.headline):
            return False
        if index in shared_positions:
            return (
                is_delimited
                and start <= index < stop
                and flags & (PARAGRAPH | LINKS) == PARAGRAPH
            )
        return page.declared or index == page.headline or not flags & LINKS

    return [
        line
        for index, line in enumerate(page.lines)
        if is_main_content(index, page.marks[index])
    ]


def _cumulative_content_lengths(page: Page, shared_positions: set[int]) -> list[int]:
    """Return cumulative line lengths, counting shared, boilerplate and link lines as zero."""
    content_mask = (
        index not in shared_positions and not flags & (FURNITURE | LINKS)
        for index, flags in enumerate(page.marks)
    )
    return list(
        accumulate(
            (
                len(line) * is_content
                for line, is_content in zip(page.lines, content_mask, strict=True)
            ),
            initial=0,
        )
    )


def _is_duplicate_page(page: Page, shared_positions: set[int]) -> bool:
    unique_length = _cumulative_content_lengths(page, shared_positions)[-1]
    total_length = _cumulative_content_lengths(page, set())[-1]
    return (
        not unique_length
        or page.headline in shared_positions
        and 5 * unique_length < total_length
    )


def _align(left: np.ndarray, right: np.ndarray, offset: int) -> Iterator[int]:
    if np.array_equal(left, right) or len(left) == 1 and left[0] in right:
        yield from range(offset, offset + len(left))
    elif len(left) > 1 and len(right):
        middle = len(left) // 2
        forward = _lcs_lengths(left[:middle], right)
        backward = _lcs_lengths(left[middle:][::-1], right[::-1])
        split_index = int(np.argmax(forward + backward[::-1]))
        yield from _align(left[:middle], right[:split_index], offset)
        yield from _align(left[middle:], right[split_index:], offset + middle)


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the length of the longest common subsequence of `left` and each prefix of `right`."""
    row = np.zeros(len(right) + 1, np.int32)
    for line in left:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (right == line)))
    return row


def _parse_pages(
    batches: Iterator[pa.RecordBatch], bounds: list[tuple[str, str]]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parsed = []
        for row in batch.to_pylist():
            row |= parse_page(row.pop("html"))._asdict()
            partition_id = max(
                bisect_right(bounds, row["key"], key=lambda key_range: key_range[0])
                - 1,
                0,
            )
            parsed.append(row | {"range": partition_id, "is_guest": False})
            for boundary_key, adjacent_id in zip(
                bounds[partition_id], (partition_id - 1, partition_id + 1), strict=True
            ):
                if row["key"] == boundary_key and 0 <= adjacent_id < len(bounds):
                    parsed.append(row | {"range": adjacent_id, "is_guest": True})
        yield pa.RecordBatch.from_pylist(parsed, _PARSED_SCHEMA)


def _diff_adjacent_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    prev_row = current_row = None
    for rows in chain((batch.to_pylist() for batch in batches), [[None]]):
        extracted = []
        for next_row in rows:
            if current_row and not current_row["is_guest"]:
                neighbours = [
                    row
                    for row in (prev_row, next_row)
                    if row and row["host"] == current_row["host"] != ""
                ]
                extracted.append(_extract_page_text(current_row, neighbours))
            prev_row, current_row = current_row, next_row
        yield pa.RecordBatch.from_pylist(extracted, _EXTRACTED_SCHEMA)


def _extract_page_text(row: dict, neighbours: list[dict]) -> dict:
    page = Page(*(row[name] for name in Page._fields))
    partner_id = None
    shared_positions = set()
    for neighbour in sorted(
        neighbours,
        key=lambda other: -len(os.path.commonprefix([other["key"], row["key"]])),
    ):
        lcs_positions = find_lcs_positions(page.lines, neighbour["lines"])
        if not _is_duplicate_page(page, lcs_positions):
            partner_id = neighbour["page_id"]
            shared_positions = lcs_positions
            break
    text = b"\n".join(extract_main_lines(page, shared_positions)).decode()
    return row | {
        "text": text,
        "n_chars": len(text),
        "partner_id": partner_id,
        "n_shared_lines": len(shared_positions),
    }
