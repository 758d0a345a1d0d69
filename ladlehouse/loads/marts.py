"""Load the two marts from the core layer.

After the initial load, a mart recomputes only the restaurant-days or courier-months affected by core changes. Each
group is fully recomputed from the facts, so rounding errors never accumulate and empty groups are deleted.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from ladlehouse.operators.constraints import ConstraintViolation, conform_to_schema
from ladlehouse.operators.increments import union_all
from ladlehouse.operators.lookups import semi_join, anti_join, lookup_join
from ladlehouse.operators.versions import get_current_versions
from ladlehouse.plans import marts
from ladlehouse.plans.marts import STANDARD_TERMS, PayTerms
from ladlehouse.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from ladlehouse.session import in_background
from ladlehouse.warehouse import catalog, views
from ladlehouse.warehouse.merge import ChangeSet, merge, empty_change_set
from ladlehouse.warehouse.spec import TableSpec
from ladlehouse.warehouse.store import Warehouse


def read_product_owners(warehouse: Warehouse) -> DataFrame:
    """Return the owning restaurant of every product version, keyed by the id that the fact table references."""
    products = views.products(warehouse).drop("restaurant_name")
    owners = marts.get_product_owners(products, warehouse.read(catalog.RESTAURANTS))
    return views.key_by_version_id(warehouse, catalog.PRODUCTS, owners)


def load_settlement_report(
    warehouse: Warehouse,
    *,
    current_menu_only: bool = True,
    terms: PayTerms = STANDARD_TERMS,
    strict: bool = False,
) -> ChangeSet:
    """Refresh the daily settlement for each restaurant.

    With `current_menu_only`, sales of products no longer on their restaurant's menu are excluded. Rows that violate a
    constraint are quarantined or, if `strict`, fail the load before anything is written.
    """
    mart = catalog.SETTLEMENTS
    config_signature = (
        f"current_menu_only={current_menu_only} fee_share={terms.fee_share}"
    )
    backlog_specs = (
        catalog.SALES_BACKLOGS[mart],
        catalog.RESTAURANTS_BACKLOG,
        catalog.SETTLEMENTS_BACKLOG,
    )
    backlogs = [warehouse.backlog(spec) for spec in backlog_specs]
    get_owners = partial(_get_settlement_owners, warehouse, current_menu_only)
    if warehouse.due_days(mart).begin(config_signature) is None or any(
        backlog.everything_due for backlog in backlogs
    ):
        _save_settlement_owners(warehouse, get_owners())
        settled_sales = marts.get_settled_sales(
            warehouse.read(catalog.SALES), warehouse.read(catalog.SETTLED_OWNERS)
        )
        changes = _merge_mart_rows(
            warehouse,
            mart,
            marts.compute_daily_settlements(settled_sales, terms),
            None,
            strict,
        )
    elif all(backlog.nothing_due for backlog in backlogs):
        return empty_change_set(warehouse[mart])
    else:
        menus_changed = not warehouse.backlog(catalog.RESTAURANTS_BACKLOG).nothing_due
        _enqueue_stale_settlements(
            warehouse, materialize(get_owners()) if menus_changed else None
        )
        changes = _merge_mart_rows(
            warehouse, mart, *_recompute_stale_settlements(warehouse, terms), strict
        )
    for backlog in backlogs:
        backlog.clear()
    warehouse.due_days(mart).clear(config_signature)
    return changes


def load_courier_ledger(
    warehouse: Warehouse, *, terms: PayTerms = STANDARD_TERMS, strict: bool = False
) -> ChangeSet:
    """Refresh the monthly payout for each courier.

    Rows that violate a constraint are quarantined or, if `strict`, fail the load before anything is written.
    """
    mart = catalog.LEDGER
    config_signature = repr(terms)
    stale_days = warehouse.due_days(mart).begin(config_signature)
    if stale_days == []:
        return empty_change_set(warehouse[mart])

    sales = warehouse.read(catalog.SALES)
    deliveries = warehouse.read(catalog.DELIVERIES)
    stale_keys = None
    sales_backlog = warehouse.backlog(catalog.SALES_BACKLOGS[mart])
    courier_backlog = warehouse.backlog(catalog.FORMER_COURIERS)
    if (
        stale_days
        and not sales_backlog.everything_due
        and not courier_backlog.everything_due
    ):
        months = sorted({day.replace(day=1) for day in stale_days})
        month_filters = (
            f"order_date BETWEEN DATE '{month}' AND last_day(DATE '{month}')"
            for month in months
        )
        sales = sales.filter(" OR ".join(month_filters))
        stale_keys = _get_affected_courier_months(
            warehouse, sales_backlog.keys(), courier_backlog.keys()
        )
        candidate_deliveries = warehouse[catalog.DELIVERIES].read_near(
            sales.selectExpr("delivery_id AS id")
        )
        deliveries = semi_join(candidate_deliveries, stale_keys, "courier_id")
        sales = sales.join(
            deliveries.selectExpr("id AS delivery_id"), "delivery_id", "left_semi"
        )

    orders = marts.courier_orders(
        sales, deliveries.drop("delivery_id").withColumnRenamed("id", "delivery_id")
    )
    if stale_keys is not None:
        orders = semi_join(orders, stale_keys, *mart.key)
        stale_keys = views.join_parent(
            warehouse, stale_keys, catalog.DELIVERIES, "courier_id", "courier_id"
        )
    courier_columns = ("courier_id", "id AS courier_ref", "courier_name")
    ledger = views.join_parent(
        warehouse,
        marts.compute_monthly_ledger(orders, terms),
        catalog.DELIVERIES,
        "courier_id",
        *courier_columns,
    )
    changes = _merge_mart_rows(warehouse, mart, ledger, stale_keys, strict)
    sales_backlog.clear()
    # The month to recompute for a former courier is unknown until the fact load processes the reassigned delivery.
    if stale_keys is None or warehouse.backlog(catalog.ORDERS_BACKLOG).nothing_due:
        courier_backlog.clear()
    warehouse.due_days(mart).clear(config_signature)
    return changes


def update_courier_names(warehouse: Warehouse, couriers: DataFrame) -> None:
    """Update the ledger rows of each given `courier_id` with its current name from the dimension."""
    mart = catalog.LEDGER
    current = semi_join(warehouse.read(catalog.COURIERS), couriers, "courier_id")
    renamed, renamed_count = materialize_with_count(
        _get_renamed_rows(warehouse, mart, current, "courier")
    )
    if renamed_count:
        _merge_mart_rows(
            warehouse, mart, renamed, renamed.select(*mart.key), strict=False
        )


def _get_renamed_rows(
    warehouse: Warehouse, mart: TableSpec, current: DataFrame, entity: str
) -> DataFrame:
    """Return the existing and quarantined mart rows whose `entity` was renamed in `current`, with the new name."""
    existing = union_all(
        warehouse.read(spec).select(*mart.values)
        for spec in (mart, catalog.REJECTED_MART_ROWS[mart])
    )
    joined = lookup_join(
        existing,
        current.selectExpr(f"{entity}_id", f"{entity}_name AS name"),
        f"{entity}_id",
    )
    return joined.filter(f"{entity}_name != name").selectExpr(
        f"* EXCEPT ({entity}_name, name)", f"name AS {entity}_name"
    )


def _get_affected_courier_months(
    warehouse: Warehouse, changed_sales: DataFrame, former_couriers: DataFrame
) -> DataFrame:
    """Return the courier-months affected by `changed_sales`, for each delivery's current and former couriers."""
    deliveries = warehouse[catalog.DELIVERIES].read_candidates(
        changed_sales.selectExpr("delivery_id AS id")
    )
    couriers = deliveries.selectExpr("id AS delivery_id", "courier_id").union(
        former_couriers
    )
    month_exprs = (
        "year(order_date) AS settlement_year",
        "month(order_date) AS settlement_month",
    )
    return materialize(
        changed_sales.join(couriers, "delivery_id")
        .selectExpr("courier_id", *month_exprs)
        .distinct()
    )


def _get_settlement_owners(warehouse: Warehouse, current_menu_only: bool) -> DataFrame:
    owners = read_product_owners(warehouse)
    return (owners.filter("on_menu") if current_menu_only else owners).select(
        *catalog.SETTLED_OWNERS.columns
    )


def _save_settlement_owners(warehouse: Warehouse, owners: DataFrame) -> None:
    warehouse[catalog.SETTLED_OWNERS].overwrite(
        owners, last_product=warehouse[catalog.PRODUCTS].last_id or 0
    )


def _enqueue_stale_settlements(
    warehouse: Warehouse, new_owners: DataFrame | None
) -> None:
    """Enqueue the restaurant-days with changed sales, or with sales of products that changed owner or left a menu."""
    owners_table = warehouse[catalog.SETTLED_OWNERS]
    key_columns = ("product_id", "restaurant_id")
    sales = warehouse.backlog(catalog.SALES_BACKLOGS[catalog.SETTLEMENTS]).keys()
    owners = owners_table.read().select(*key_columns)
    if new_owners is not None:
        owners = (
            owners.union(new_owners.select(*key_columns)).groupBy(*key_columns).count()
        )
        # Product versions created since the last run have no previously settled sales.
        owner_diff = owners.filter(
            f"count = 1 AND product_id <= {owners_table.marks['last_product']}"
        )
        changed_products, changed_count = materialize_with_count(owner_diff)
        if changed_count:
            candidate_sales = (
                warehouse[catalog.SALES]
                .read_near(changed_products)
                .select(*sales.columns)
            )
            sales = sales.union(
                semi_join(candidate_sales.distinct(), changed_products, "product_id")
            )
    stale_keys = sales.join(owners, "product_id").selectExpr(
        "restaurant_id", "order_date AS settlement_date"
    )
    warehouse.backlog(catalog.SETTLEMENTS_BACKLOG).note(stale_keys.distinct())
    if new_owners is not None:
        _save_settlement_owners(warehouse, new_owners)


def _recompute_stale_settlements(
    warehouse: Warehouse, terms: PayTerms
) -> tuple[DataFrame, DataFrame]:
    """Return updated rows for stale restaurant-days and renamed restaurants, and the keys of the rows to replace."""
    mart = catalog.SETTLEMENTS
    stale_keys = warehouse.backlog(catalog.SETTLEMENTS_BACKLOG).keys()
    stale_days = [
        day for (day,) in stale_keys.select("settlement_date").distinct().collect()
    ]
    owners = semi_join(
        warehouse.read(catalog.SETTLED_OWNERS), stale_keys, "restaurant_id"
    )
    settled_sales = marts.get_settled_sales(
        warehouse.read(catalog.SALES).filter(_date_in_sql("order_date", stale_days)),
        owners,
    )
    settlements = marts.compute_daily_settlements(
        semi_join(settled_sales, stale_keys, *mart.key), terms
    )
    restaurant_backlog = warehouse.backlog(catalog.RESTAURANTS_BACKLOG)
    if restaurant_backlog.nothing_due:
        return settlements, stale_keys

    # A rename does not affect amounts, so update the existing rows without reading the sales.
    current = semi_join(
        get_current_versions(warehouse.read(catalog.RESTAURANTS)),
        restaurant_backlog.keys(),
        "restaurant_id",
    )
    renamed = materialize(
        anti_join(
            _get_renamed_rows(warehouse, mart, current, "restaurant"),
            stale_keys,
            *mart.key,
        )
    )
    return conform_to_schema(settlements, mart.values, mart.defaults).unionByName(
        renamed
    ), stale_keys.union(renamed.select(*mart.key))


def _date_in_sql(column: str, days: Iterable[date]) -> str:
    """Build a SQL predicate testing whether `column` is in `days`. Uses literals to allow predicate pushdown."""
    literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return f"({column} IN ({literals}))" if literals else "false"


def _merge_mart_rows(
    warehouse: Warehouse,
    mart: TableSpec,
    df: DataFrame,
    stale_keys: DataFrame | None,
    strict: bool,
) -> ChangeSet:
    """Replace the mart rows matching `stale_keys` with `df`, or all rows if `stale_keys` is None."""
    validated, violations = materialize_with_metrics(
        marts.conform_to_mart(df, mart),
        size="count_if(size(reasons) > 0)",
        example=f"min(if(size(reasons) > 0, to_json(struct({', '.join(mart.key)}, reasons)), NULL))",
    )
    if strict and violations["size"]:
        raise ConstraintViolation(
            f"{mart}: {violations['size']} rows fail, such as {violations['example']}"
        )

    def update_quarantine() -> None:
        quarantine = warehouse[catalog.REJECTED_MART_ROWS[mart]]
        if violations["size"] or not quarantine.is_empty:
            unaffected = (
                quarantine.no_rows()
                if stale_keys is None
                else anti_join(quarantine.read(), stale_keys, *mart.key)
            )
            quarantine.overwrite(
                unaffected.unionByName(validated.filter("size(reasons) > 0"))
            )

    existing = warehouse.read(mart)
    if stale_keys is not None:
        existing = semi_join(
            warehouse[mart].read_near(stale_keys.select(*mart.dated_by)),
            stale_keys,
            *mart.key,
        )
    with in_background(warehouse.spark, update_quarantine):
        return merge(
            warehouse, mart, marts.filter_valid_rows(validated), replacing=existing
        )
