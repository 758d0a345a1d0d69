"""Parse paginated API responses, handling errors, duplicates and missing pages.

A response is *valid* if its status is 200 and its body is a single standard JSON array. A poll's *page* at an offset
is its latest valid response for that offset. A poll is *complete* if its pages are contiguous from its lowest offset
to an empty page, so an error is never mistaken for data or for the end of the results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladlehouse.functions.payloads import (
    Field,
    box_numbers,
    unbox_numbers,
    extract_fields,
    with_parsed_json,
)
from ladlehouse.operators.increments import union_all
from ladlehouse.operators.lookups import lookup_join
from ladlehouse.scratch import materialize
from ladlehouse.session import repartition_for_parallelism

PAGE_SIZE = 50

_POLL_KEY = ("poll_id", "endpoint")


@dataclass(frozen=True)
class PaginationResult:
    """Each poll's stop offset and the contiguous non-empty pages that precede it."""

    polls: DataFrame
    pages: DataFrame

    def summary(self) -> DataFrame:
        """Return one row per poll with response, failure, page and record counts, completeness and stop offset."""
        read_counts = self.pages.groupBy(*_POLL_KEY).agg(
            F.expr("count(*) AS pages"), F.expr("sum(size) AS records")
        )
        return self.polls.join(read_counts, list(_POLL_KEY), "left").selectExpr(
            *_POLL_KEY,
            "responses",
            "failed_responses",
            "coalesce(pages, 0) AS pages_read",
            "coalesce(records, 0) AS records_read",
            "is_complete",
            "stop_offset",
        )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response body into a `records` array of variants, or null if the response is invalid."""
    body_expr = f"if(http_status = 200, {box_numbers('body')}, NULL)"
    parsed = with_parsed_json(
        repartition_for_parallelism(responses), body_expr, "answer", single_quotes=False
    )
    return parsed.selectExpr(
        *_POLL_KEY,
        "page_offset",
        "response_id",
        "try_cast(answer AS array<variant>) AS records",
    )


def resolve_pagination(
    parsed: DataFrame, page_size: int = PAGE_SIZE
) -> PaginationResult:
    """Find each poll's contiguous pages, from its lowest offset to the first empty or missing page.

    Uses aggregation instead of a loop: each non-empty page generates the next expected offset, and pagination stops
    at the lowest offset that has no records and is a whole number of pages from the start.
    """
    offsets = materialize(
        parsed.groupBy(*_POLL_KEY, "page_offset").agg(
            F.expr("count(*) AS responses"),
            F.expr("count_if(records IS NULL) AS failed_responses"),
            F.expr(
                "max(response_id) FILTER (WHERE records IS NOT NULL) AS response_id"
            ),
            F.expr(
                "max_by(size(records), response_id) FILTER (WHERE records IS NOT NULL) AS size"
            ),
        )
    )
    next_offsets = offsets.filter("size > 0").selectExpr(
        *_POLL_KEY, f"page_offset + {page_size} AS page_offset"
    )
    count_aggs = [F.sum(name).alias(name) for name in ("responses", "failed_responses")]
    all_offsets = (
        union_all([offsets, next_offsets])
        .groupBy(*_POLL_KEY, "page_offset")
        .agg(*count_aggs, F.expr("max(size) AS size"))
    )
    offset_groups = all_offsets.groupBy(
        *_POLL_KEY, F.expr(f"pmod(page_offset, {page_size})")
    ).agg(
        *count_aggs,
        F.expr("min(page_offset) AS start_offset"),
        F.expr(
            "min(struct(page_offset AS stop_offset, size IS NOT NULL AS is_complete))"
            " FILTER (WHERE coalesce(size, 0) = 0) AS stop"
        ),
    )
    first_group = F.expr(
        "min_by(struct(start_offset, stop.stop_offset, stop.is_complete), start_offset) AS lane"
    )
    polls = materialize(
        offset_groups.groupBy(*_POLL_KEY)
        .agg(*count_aggs, first_group)
        .selectExpr("* EXCEPT (lane)", "lane.*")
    )
    pages = lookup_join(
        offsets, polls.drop("responses", "failed_responses"), *_POLL_KEY
    )
    return PaginationResult(
        polls,
        pages.filter(
            f"page_offset < stop_offset AND pmod(page_offset - start_offset, {page_size}) = 0"
        ),
    )


def read_records(
    responses: DataFrame, /, **fields: Field
) -> tuple[DataFrame, DataFrame]:
    """Return the records from all complete polls, and the incomplete polls formatted as rejected rows.

    Each record has `response_id`, `entry_index`, `list_position`, `object_value` as standard JSON, and `fields`.
    """
    parsed = materialize(parse_responses(responses))
    pagination = resolve_pagination(parsed)
    pages = parsed.join(
        pagination.pages.filter("is_complete").select("response_id"),
        "response_id",
        "left_semi",
    )
    exploded = pages.selectExpr(
        "response_id", "page_offset", "posexplode(records) AS (entry_index, record)"
    )
    records = exploded.selectExpr(
        "* EXCEPT (page_offset)",
        "page_offset + entry_index AS list_position",
        f"{unbox_numbers('to_json(record)')} AS object_value",
    )
    incomplete_polls = pagination.polls.filter("NOT is_complete").selectExpr(
        "'incomplete_poll' AS reason", "to_json(struct(*)) AS payload"
    )
    return (
        extract_fields(records, "record", "object_value", **fields).drop("readable"),
        incomplete_polls,
    )
