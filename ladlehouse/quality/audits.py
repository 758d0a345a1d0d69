"""Audit SCD history, late-arriving rows and API polling for anomalies that constraints do not catch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlehouse.functions.times import OPEN_END, seconds_between
from ladlehouse.operators.increments import union_all, union_tagged
from ladlehouse.operators.lookups import semi_join, lookup_join
from ladlehouse.operators.sequences import (
    max_before,
    previous_non_null,
    with_window_measures,
)
from ladlehouse.operators.versions import get_current_versions
from ladlehouse.plans.core import StagedCore
from ladlehouse.scratch import materialize
from ladlehouse.session import run_concurrently
from ladlehouse.sources.pages import parse_responses, resolve_pagination
from ladlehouse.sources.tables import RESPONSES, InputTables
from ladlehouse.warehouse import catalog
from ladlehouse.warehouse.spec import TableSpec


def find_interval_anomalies(
    users: DataFrame, restaurants: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per version and finding, with the start time of the version it was compared against.

    A version is `inverted` if it ends before it starts, `moved` if the product previously belonged to another
    restaurant, and `off_menu` if it is still current although its restaurant has since published a menu without it.
    """

    def to_findings(
        df: DataFrame, dimension: str, finding: str, related_from: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{dimension}' AS dimension_name",
            f"{dimension}_id AS natural_key",
            "active_from",
            f"'{finding}' AS finding",
            f"{related_from} AS related_from",
        )

    next_active_from = f"nullif(active_to, {OPEN_END}) + INTERVAL 1 SECOND"
    inverted = [
        to_findings(
            history.filter("active_to < active_from"),
            dimension,
            "inverted",
            next_active_from,
        )
        for dimension, history in (
            ("user", users),
            ("restaurant", restaurants),
            ("product", products),
        )
    ]
    product_versions = products.select("product_id", "restaurant_id", "active_from")
    previous_version = previous_non_null("struct(restaurant_id, active_from)")
    with_previous = with_window_measures(
        product_versions, ["product_id"], ["active_from"], before=previous_version
    )
    moved = to_findings(
        with_previous.filter("restaurant_id != before.restaurant_id"),
        "product",
        "moved",
        "before.active_from",
    )
    current_menus = get_current_versions(restaurants).selectExpr(
        "restaurant_id", "active_from AS menu_from"
    )
    off_menu = lookup_join(
        get_current_versions(products), current_menus, "restaurant_id"
    ).filter("active_from < menu_from")
    return union_all(
        [*inverted, moved, to_findings(off_menu, "product", "off_menu", "menu_from")]
    )


def find_late_rows(read_table: Callable[[TableSpec], DataFrame]) -> DataFrame:
    """Return rows whose timestamp was behind their table's high-water mark on arrival.

    `superseded` is true if a newer version of the same object had already arrived. Events have no object ID.
    """
    timestamped_feeds = (*catalog.DOCUMENT_FEEDS, catalog.STAGED_DELIVERIES)
    feed_dfs = {
        feed.name: read_table(feed).selectExpr("id", "update_ts AS row_ts", "object_id")
        for feed in timestamped_feeds
    }
    feed_dfs[catalog.STAGED_EVENTS.name] = read_table(catalog.STAGED_EVENTS).selectExpr(
        "id", "event_ts AS row_ts"
    )
    staged_rows = union_tagged(feed_dfs, "table_name")
    with_high_water_mark = with_window_measures(
        staged_rows, ["table_name"], ["id"], high_water_ts=max_before("row_ts")
    )
    late_rows = materialize(with_high_water_mark.filter("row_ts < high_water_ts"))
    object_key = ("object_id", "table_name")
    histories = with_window_measures(
        semi_join(staged_rows, late_rows, *object_key),
        object_key,
        ["id"],
        newest=max_before("row_ts"),
    )
    superseded_flags = histories.selectExpr(
        "table_name", "id", "coalesce(newest > row_ts, false) AS superseded"
    )
    return late_rows.join(superseded_flags, ["table_name", "id"], "left").select(
        "table_name",
        "id",
        "row_ts",
        "high_water_ts",
        F.floor(seconds_between("row_ts", "high_water_ts"))
        .cast("bigint")
        .alias("lag_seconds"),
        "superseded",
    )


def audit_history_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Find user, restaurant and product versions that cause incorrect point-in-time lookups."""
    core = StagedCore(InputTables(spark, folder).read)
    users, products = run_concurrently(spark, lambda: core.users, lambda: core.products)
    return find_interval_anomalies(users, core.restaurants, products)


def audit_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows that arrived behind their feed's high-water mark, which a timestamp cursor would have missed."""
    return find_late_rows(InputTables(spark, folder).read)


def audit_api_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Check each recorded poll of the courier API for errors, gaps and incomplete pagination."""
    return resolve_pagination(
        parse_responses(InputTables(spark, folder).read(RESPONSES))
    ).summary()
