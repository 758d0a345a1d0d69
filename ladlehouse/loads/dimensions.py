"""Load the seven dimension tables from staging.

The `merge_` functions are idempotent and accept batches of staged rows in any order. Incremental loads, backfills and
streams all share them. Each matching `load_` function passes in the rows after its cursor. A batch is merged with the
existing rows for the affected keys, so earlier payloads are never reparsed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from ladlehouse.loads.steps import (
    ID_RANGE_AGGREGATES,
    ValidationResult,
    read_increment,
    sifted,
)
from ladlehouse.operators.increments import union_all
from ladlehouse.operators.lookups import (
    semi_join,
    anti_join,
    lookup_join,
    with_ids,
    without_ids,
)
from ladlehouse.operators.versions import (
    get_earliest_rows,
    get_latest_rows,
    get_current_versions,
)
from ladlehouse.plans import dimensions
from ladlehouse.plans.dimensions import accepted, rejected
from ladlehouse.plans.documents import VERSION_ORDER
from ladlehouse.scratch import materialize_with_count, materialize_with_metrics
from ladlehouse.session import in_background
from ladlehouse.warehouse import catalog
from ladlehouse.warehouse.merge import (
    ChangeSet,
    append_new_rows,
    insert_missing,
    merge,
    empty_change_set,
    plan_merge,
    fetch_matching_rows,
)
from ladlehouse.warehouse.spec import TableSpec
from ladlehouse.warehouse.store import Warehouse

# Maps each foreign key of orders and deliveries to the column that holds the parent's natural key.
_NATURAL_KEYS = {
    "user_id": "user_key",
    "restaurant_id": "restaurant_key",
    "courier_id": "courier_key",
    "timestamp_id": "update_ts",
}


def merge_couriers(warehouse: Warehouse, staged: DataFrame) -> ChangeSet:
    """Insert new couriers, assigning ids in staging order. A duplicate courier keeps its earliest name."""
    with sifted(
        warehouse, catalog.COURIERS, dimensions.validate_couriers(staged), "courier_id"
    ) as valid:
        first_seen = get_earliest_rows(valid.rows, ["courier_id"], ["staging_id"])
        return insert_missing(
            warehouse,
            catalog.COURIERS,
            first_seen,
            order=["staging_id"],
            one_per_key=True,
        )


def merge_late_couriers(warehouse: Warehouse, staged: DataFrame) -> ChangeSet:
    """Merge courier rows behind the cursor. A row staged before the existing one overrides the courier's name."""
    with sifted(
        warehouse, catalog.COURIERS, dimensions.validate_couriers(staged), "courier_id"
    ) as valid:
        existing, _ = fetch_matching_rows(
            warehouse[catalog.COURIERS], valid.rows.selectExpr("courier_id")
        )
        first_seen = get_earliest_rows(
            existing.drop("id").unionByName(valid.rows), ["courier_id"], ["staging_id"]
        )
        return merge(
            warehouse,
            catalog.COURIERS,
            first_seen,
            replacing=existing,
            order=["staging_id"],
            one_per_key=True,
        )


def merge_users(warehouse: Warehouse, staged: DataFrame) -> ChangeSet:
    """Merge user versions into the SCD2 history by timestamp, including late-arriving ones."""
    with sifted(
        warehouse, catalog.USERS, dimensions.validate_users(staged), "user_id"
    ) as valid:
        return _merge_history(warehouse, catalog.USERS, valid)


def merge_restaurants(warehouse: Warehouse, staged: DataFrame) -> ChangeSet:
    """Merge restaurant versions into the SCD2 history by timestamp, including late-arriving ones."""
    validated = dimensions.validate_restaurants(staged).drop("menu")
    with sifted(warehouse, catalog.RESTAURANTS, validated, "restaurant_id") as valid:
        warehouse.backlog(catalog.RESTAURANTS_BACKLOG).note(valid.rows)
        return _merge_history(warehouse, catalog.RESTAURANTS, valid)


def merge_timestamps(
    warehouse: Warehouse, orders: DataFrame, deliveries: DataFrame
) -> ChangeSet:
    """Insert the staged order and delivery timestamps that are missing from the time dimension."""
    validated = dimensions.validate_timestamps(orders, deliveries)
    with in_background(
        warehouse.spark,
        partial(warehouse.quarantine, catalog.TIMESTAMPS, rejected(validated)),
    ):
        return insert_missing(
            warehouse,
            catalog.TIMESTAMPS,
            dimensions.build_time_dimension(accepted(validated)),
            one_per_key=True,
        )


def merge_products(warehouse: Warehouse, staged: DataFrame) -> ChangeSet:
    """Merge the menus of restaurant rows that `merge_restaurants` has already processed.

    The history of every product on an incoming menu, or on a menu that it corrects, is rebuilt from its entries across
    all restaurants. A product that moves between restaurants therefore keeps exactly one current version.
    """
    validated = dimensions.validate_menu_entries(
        accepted(dimensions.validate_restaurants(staged))
    )
    with sifted(
        warehouse, catalog.PRODUCTS, validated, "restaurant_id", **ID_RANGE_AGGREGATES
    ) as valid:
        append_new_rows(warehouse[catalog.MENU_ENTRIES], valid.rows, **valid.totals)
        entries, existing = _get_affected_products(warehouse, staged)
        restaurant_versions = warehouse.read(catalog.RESTAURANTS).selectExpr(
            "staging_id", "id AS restaurant_id"
        )
        versions = dimensions.build_product_history(
            entries.drop("restaurant_id").join(restaurant_versions, "staging_id")
        )
        changes = plan_merge(
            warehouse, catalog.PRODUCTS, versions, replacing=existing, one_per_key=True
        )
        warehouse.backlog(catalog.RESTAURANTS_BACKLOG).note(
            entries.selectExpr("restaurant_id").distinct()
        )
        _enqueue_orders_for_changed_products(warehouse, changes)
        return changes.write()


def merge_deliveries(warehouse: Warehouse, staged: DataFrame) -> ChangeSet:
    """Upsert the latest valid row per delivery. Rows with an unknown courier are held for retry."""
    return _merge_latest(
        warehouse, catalog.DELIVERIES, staged, dimensions.validate_deliveries(staged)
    )


def merge_orders(
    warehouse: Warehouse, staged: DataFrame, *, retry_all: bool = False
) -> ChangeSet:
    """Upsert the latest valid row per order. Rows with an unknown user or restaurant are held for retry.

    Every order in the batch is linked to the current user and restaurant versions. With `retry_all`, so is every order
    that has a held row, even if that row remains unresolved.
    """
    return _merge_latest(
        warehouse, catalog.ORDERS, staged, dimensions.validate_orders(staged), retry_all
    )


def load_couriers(warehouse: Warehouse, until: int | None = None) -> ChangeSet:
    """Incrementally load staged couriers, up to staging id `until` if given."""
    return _load_incremental(warehouse, catalog.COURIERS, merge_couriers, until)


def load_users(warehouse: Warehouse, until: int | None = None) -> ChangeSet:
    """Incrementally load staged users."""
    return _load_incremental(warehouse, catalog.USERS, merge_users, until)


def load_restaurants(warehouse: Warehouse, until: int | None = None) -> ChangeSet:
    """Incrementally load staged restaurants."""
    return _load_incremental(warehouse, catalog.RESTAURANTS, merge_restaurants, until)


def load_products(warehouse: Warehouse) -> ChangeSet:
    """Incrementally load staged menus, up to the restaurant dimension's cursor."""
    until = warehouse.core_cursors.position(catalog.RESTAURANTS.name, default=None)
    if until is None:
        return empty_change_set(warehouse[catalog.PRODUCTS])
    return _load_incremental(warehouse, catalog.PRODUCTS, merge_products, until)


def load_deliveries(warehouse: Warehouse, until: int | None = None) -> ChangeSet:
    """Incrementally load staged deliveries and retry held rows whose courier now exists."""
    return _load_incremental(warehouse, catalog.DELIVERIES, merge_deliveries, until)


def load_orders(
    warehouse: Warehouse, until: int | None = None, *, retry_all: bool = False
) -> ChangeSet:
    """Incrementally load staged orders and retry held rows whose parents now exist (all of them with `retry_all`)."""
    return _load_incremental(
        warehouse,
        catalog.ORDERS,
        partial(merge_orders, retry_all=retry_all),
        until,
        always=retry_all,
    )


def load_timestamps(
    warehouse: Warehouse,
    orders_until: int | None = None,
    deliveries_until: int | None = None,
) -> ChangeSet:
    """Incrementally load order and delivery timestamps, using a separate cursor for each feed."""
    orders = read_increment(
        warehouse, "dm_timestamps_orders", catalog.STAGED_ORDERS, orders_until
    )
    deliveries = read_increment(
        warehouse,
        "dm_timestamps_deliveries",
        catalog.STAGED_DELIVERIES,
        deliveries_until,
    )
    if orders.mark is None and deliveries.mark is None:
        return empty_change_set(warehouse[catalog.TIMESTAMPS])
    changes = merge_timestamps(warehouse, orders.rows, deliveries.rows)
    warehouse.core_cursors.advance(
        {
            "dm_timestamps_orders": orders.mark,
            "dm_timestamps_deliveries": deliveries.mark,
        }
    )
    return changes


def _load_incremental(
    warehouse: Warehouse,
    spec: TableSpec,
    merge_batch: Callable[[Warehouse, DataFrame], ChangeSet],
    until: int | None,
    always: bool = False,
) -> ChangeSet:
    increment = read_increment(
        warehouse, spec.name, catalog.CORE_CURSOR_FEEDS[spec.name], until
    )
    if increment.mark is None and not always and not should_retry(warehouse, spec):
        return empty_change_set(warehouse[spec])
    changes = merge_batch(warehouse, increment.rows)
    warehouse.core_cursors.advance({spec.name: increment.mark})
    return changes


def _merge_history(
    warehouse: Warehouse, spec: TableSpec, versions: ValidationResult
) -> ChangeSet:
    key = spec.key[0]
    existing, existing_count = fetch_matching_rows(
        warehouse[spec], versions.rows.selectExpr(key)
    )
    all_versions = existing.drop("id", "active_to").unionByName(versions.rows)
    history = dimensions.build_scd2_history(
        all_versions, key, size=existing_count + versions.size
    )
    return merge(warehouse, spec, history, replacing=existing, one_per_key=True)


def _get_affected_products(
    warehouse: Warehouse, staged: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return all menu entries and existing versions of the products affected by the staged restaurant rows."""
    entries = warehouse[catalog.MENU_ENTRIES]
    products = warehouse[catalog.PRODUCTS]
    if products.is_empty:
        return entries.read(), products.no_rows()
    matched_entries, _ = fetch_matching_rows(
        entries,
        staged.selectExpr("object_id AS restaurant_id", "update_ts AS active_from"),
    )
    product_ids = matched_entries.selectExpr("product_id")
    return (
        semi_join(entries.read_near(product_ids), product_ids, "product_id"),
        semi_join(products.read_near(product_ids), product_ids, "product_id"),
    )


def _enqueue_orders_for_changed_products(
    warehouse: Warehouse, changes: ChangeSet
) -> None:
    backlog = warehouse.backlog(catalog.ORDERS_BACKLOG)
    if backlog.everything_due:
        return
    if changes.inserted:
        held_items = warehouse.read(catalog.HELD_ITEMS).filter(
            "reason = 'unknown_product'"
        )
        backlog.note(
            semi_join(
                held_items,
                changes.rows.filter("change_kind = 'inserted'"),
                "product_id",
            )
        )
    if changes.deleted:
        deleted_ids = changes.rows.filter("change_kind = 'deleted'").selectExpr(
            "id AS product_id"
        )
        orphaned_sales = semi_join(
            warehouse.read(catalog.SALES), deleted_ids, "product_id"
        )
        backlog.note(
            semi_join(
                warehouse.read(catalog.ORDERS),
                orphaned_sales.selectExpr("order_id AS id"),
                "id",
            )
        )


def _merge_latest(
    warehouse: Warehouse,
    spec: TableSpec,
    staged: DataFrame,
    validated: DataFrame,
    retry_all: bool = False,
) -> ChangeSet:
    """Upsert the latest row per key across the batch, the retried rows and the matching existing rows."""
    (key,) = spec.key
    held_table = warehouse[catalog.HELD_ROWS[spec]]
    parents_changed = should_retry(warehouse, spec)
    retried = held_table.no_rows()
    has_retries = False
    still_held = held_table.no_rows()
    if retry_all:
        retried = held_table.read()
        has_retries = not held_table.is_empty
    elif parents_changed:
        blocked_ids, blocked_count = _get_blocked_staging_ids(warehouse, spec)
        retried, has_retries = materialize_with_count(
            without_ids(held_table.read(), blocked_ids, blocked_count)
        )
        still_held = with_ids(held_table.read(), blocked_ids, blocked_count)
    affected_keys = staged.selectExpr(f"object_id AS {key}").union(
        retried.selectExpr(key)
    )
    existing, _ = fetch_matching_rows(warehouse[spec], affected_keys)
    candidates = union_all(
        [
            validated.withColumnsRenamed(_NATURAL_KEYS),
            retried,
            existing.selectExpr(*retried.columns),
        ]
    )

    is_resolved = " AND ".join(f"{column} IS NOT NULL" for column in spec.parents)
    unresolved_id_expr = f"if({is_resolved}, NULL, staging_id)"
    metric_exprs = {
        "first_id": f"min({unresolved_id_expr})",
        "last_id": f"max({unresolved_id_expr})",
        "waiting": f"count_if(NOT ({is_resolved}))",
        "timeless": "count_if(timestamp_id IS NULL)",
    }
    indexed = candidates.selectExpr("*", "monotonically_increasing_id() AS _row")
    with sifted(
        warehouse, spec, indexed, key, words="count_if(_row % 64 = 0)"
    ) as valid:
        # Parent lookups carry only key columns. The ids are joined back to items and addresses after deduplication.
        foreign_keys, metrics = materialize_with_metrics(
            _resolve_foreign_keys(warehouse, spec, valid.rows), **metric_exprs
        )
        resolved_keys = foreign_keys.filter(is_resolved)
        unresolved_ids = foreign_keys.filter(f"NOT ({is_resolved})").select("_row")
        bitmap_words = min(valid.totals["words"], metrics["waiting"])
        resolved = without_ids(valid.rows, unresolved_ids, bitmap_words)
        unresolved = with_ids(valid.rows, unresolved_ids, bitmap_words).drop("_row")
        latest, latest_keys = (
            get_latest_rows(df, [key], [*VERSION_ORDER, "_row"])
            for df in (resolved, resolved_keys)
        )
        upserts = latest.join(
            latest_keys.select(key, *spec.parents).hint("merge"), key, "left"
        )
        changes = plan_merge(
            warehouse, spec, upserts, replacing=existing, one_per_key=True
        )
        if changes.inserted or changes.updated:
            _enqueue_dependants(warehouse, changes)
            changes.write()

        if has_retries:
            held_table.overwrite(
                union_all([still_held, unresolved]).dropDuplicates(["staging_id"])
            )
        else:
            append_new_rows(
                held_table, unresolved, metrics["first_id"], metrics["last_id"]
            )
        if not held_table.is_empty:
            # The time dimension grows on every run, so track it only for rows loaded before their timestamps.
            time_dim = catalog.TIMESTAMPS
            missing_timestamps = (
                metrics["timeless"]
                or not parents_changed
                and time_dim.name in held_table.marks.get("awaited", {})
            )
            tracked_parents = [
                parent
                for parent in spec.parents.values()
                if missing_timestamps or parent is not time_dim
            ]
            held_table.mark(
                awaited={
                    parent.name: warehouse[parent].last_id for parent in tracked_parents
                }
            )
        return changes


def _get_blocked_staging_ids(
    warehouse: Warehouse, spec: TableSpec
) -> tuple[DataFrame, int]:
    """Return the staging ids of held rows, once per unresolved user, restaurant or courier, and their count."""
    held_rows = warehouse.read(catalog.HELD_ROWS[spec])
    blocked_dfs = []
    for foreign_key, parent in spec.parents.items():
        if parent is not catalog.TIMESTAMPS:
            join_key = _NATURAL_KEYS[foreign_key]
            blocked_dfs.append(
                anti_join(
                    held_rows,
                    warehouse.read(parent).selectExpr(f"{parent.key[0]} AS {join_key}"),
                    join_key,
                )
            )
    return materialize_with_count(union_all(blocked_dfs).select("staging_id"))


def _enqueue_dependants(warehouse: Warehouse, changes: ChangeSet) -> None:
    changed = changes.rows.filter("change_kind != 'unchanged'")
    order_keys = changed.selectExpr(
        "explode(array_distinct(array(order_key, old.order_key))) AS order_key"
    )
    warehouse.backlog(catalog.ORDERS_BACKLOG).note(order_keys)
    if changes.table.spec is catalog.DELIVERIES and changes.updated:
        reassigned = changed.filter("courier_id != old.courier_id").selectExpr(
            "id AS delivery_id", "old.courier_id"
        )
        warehouse.backlog(catalog.FORMER_COURIERS).note(reassigned)


def _resolve_foreign_keys(
    warehouse: Warehouse, spec: TableSpec, df: DataFrame
) -> DataFrame:
    """Return each `_row` with its key, version and foreign keys (the current parent row's id, or null if unmatched)."""
    resolved = df
    for foreign_key, parent in spec.parents.items():
        join_key = _NATURAL_KEYS[foreign_key]
        parent_key = parent.key[0]
        parent_table = warehouse[parent]
        # Only the time dimension has more rows than the tables that reference it.
        read_pruned = (
            parent_table.read_candidates
            if parent is catalog.TIMESTAMPS
            else parent_table.read_near
        )
        parent_rows = (
            parent_table.read()
            if warehouse[spec].is_empty
            else read_pruned(df.selectExpr(f"{join_key} AS {parent_key}"))
        )
        current = (
            get_current_versions(parent_rows)
            if "active_to" in parent.columns
            else parent_rows
        )
        resolved = lookup_join(
            resolved,
            current.selectExpr(f"{parent_key} AS {join_key}", f"id AS {foreign_key}"),
            join_key,
            how="left",
        )
    return resolved.select("_row", *spec.key, *VERSION_ORDER, *spec.parents)


def should_retry(warehouse: Warehouse, spec: TableSpec) -> bool:
    """Return whether `spec` has held rows and a tracked parent table has gained rows since the last attempt."""
    if (
        spec not in catalog.HELD_ROWS
        or (held_table := warehouse[catalog.HELD_ROWS[spec]]).is_empty
    ):
        return False
    last_ids = {
        parent.name: warehouse[parent].last_id for parent in spec.parents.values()
    }
    return (
        "awaited" not in held_table.marks
        or not held_table.marks["awaited"].items() <= last_ids.items()
    )
