"""Schemas and constraints for all warehouse tables.

The `stg` layer holds the raw feeds, `dds` the snowflake-schema core and `cdm` the two marts. The `work` layer holds
load state persisted between runs, and `quarantine` holds rejected rows.

A column such as `restaurant_id` is the natural key in its own dimension and in the marts, and a surrogate key in the
core tables that reference that dimension.
"""

from __future__ import annotations

from ladlehouse.functions.money import (
    EXACT_TYPE,
    PRECISE_MONEY_TYPE,
    MONEY_TYPE,
    RATING_TYPE,
    TOTAL_TYPE,
)
from ladlehouse.functions.times import FIRST_YEAR, LAST_YEAR
from ladlehouse.warehouse.spec import ID, TEXT, TIME, TableSpec

_IN_CALENDAR = f"BETWEEN {FIRST_YEAR} AND {LAST_YEAR}"
_ENVELOPE_SCHEMA = {"id": ID, "object_id": TEXT, "object_value": TEXT}
_TIMESTAMPED_ENVELOPE_SCHEMA = {**_ENVELOPE_SCHEMA, "update_ts": TIME}
_CURSOR_LOG_SCHEMA = {
    "id": ID,
    "table_name": TEXT,
    "cut_param": "bigint",
    "update_ts": TIME,
}
_VALIDITY_COLUMNS = {"active_from": TIME, "active_to": TIME}


def _non_negative_rules(*columns: str) -> dict[str, str]:
    return {name: f"`{name}` >= 0" for name in columns}


def _columns_without_surrogate_keys(spec: TableSpec) -> dict[str, str]:
    return {
        name: data_type
        for name, data_type in spec.values.items()
        if name not in spec.parents
    }


# Staging layer.

STAGED_ACCOUNTS = TableSpec(
    "stg", "bonussystem_users", {"id": ID, "order_user_id": TEXT}
)
STAGED_RANKS = TableSpec(
    "stg",
    "bonussystem_ranks",
    {
        "id": ID,
        "name": TEXT,
        "bonus_percent": PRECISE_MONEY_TYPE,
        "min_payment_threshold": PRECISE_MONEY_TYPE,
    },
    defaults={"bonus_percent": 0, "min_payment_threshold": 0},
)
STAGED_EVENTS = TableSpec(
    "stg",
    "bonussystem_events",
    {"id": ID, "event_ts": TIME, "event_type": TEXT, "event_value": TEXT},
)
STAGED_USERS = TableSpec("stg", "ordersystem_users", _TIMESTAMPED_ENVELOPE_SCHEMA)
STAGED_RESTAURANTS = TableSpec(
    "stg", "ordersystem_restaurants", _TIMESTAMPED_ENVELOPE_SCHEMA
)
STAGED_ORDERS = TableSpec("stg", "ordersystem_orders", _TIMESTAMPED_ENVELOPE_SCHEMA)
STAGED_COURIERS = TableSpec("stg", "deliverysystem_couriers", _ENVELOPE_SCHEMA)
STAGED_DELIVERIES = TableSpec(
    "stg", "deliverysystem_deliveries", _TIMESTAMPED_ENVELOPE_SCHEMA
)
STAGING_CURSORS = TableSpec("stg", "cut_param", _CURSOR_LOG_SCHEMA)

# Core layer. Columns from `staging_id` onwards, and the fact table's order date and status, are denormalized so that
# incremental merges and mart refreshes need not re-read staging or rejoin the large dimensions.

COURIERS = TableSpec(
    "dds",
    "dm_couriers",
    {"id": ID, "courier_id": TEXT, "courier_name": TEXT, "staging_id": ID},
    key=("courier_id",),
)
USERS = TableSpec(
    "dds",
    "dm_users",
    {
        "id": ID,
        "user_id": TEXT,
        "user_name": TEXT,
        "user_login": TEXT,
        **_VALIDITY_COLUMNS,
        "staging_id": ID,
    },
    key=("user_id", "active_from"),
)
RESTAURANTS = TableSpec(
    "dds",
    "dm_restaurants",
    {
        "id": ID,
        "restaurant_id": TEXT,
        "restaurant_name": TEXT,
        **_VALIDITY_COLUMNS,
        "staging_id": ID,
    },
    key=("restaurant_id", "active_from"),
)
TIMESTAMPS = TableSpec(
    "dds",
    "dm_timestamps",
    {
        "id": ID,
        "ts": TIME,
        "year": "smallint",
        "month": "smallint",
        "day": "smallint",
        "date": "date",
        "time": TEXT,
    },
    key=("ts",),
    dated_by=("ts",),
    date_of={"ts": "date"},
    checks={
        "year": f"year {_IN_CALENDAR}",
        "month": "month BETWEEN 1 AND 12",
        "day": "day BETWEEN 1 AND 31",
    },
)
PRODUCTS = TableSpec(
    "dds",
    "dm_products",
    {
        "id": ID,
        "product_id": TEXT,
        "restaurant_id": ID,
        "product_name": TEXT,
        "product_price": MONEY_TYPE,
        **_VALIDITY_COLUMNS,
    },
    key=("product_id", "active_from"),
    checks=_non_negative_rules("product_price"),
    defaults={"product_price": 0},
    parents={"restaurant_id": RESTAURANTS},
)
DELIVERIES = TableSpec(
    "dds",
    "dm_deliveries",
    {
        "id": ID,
        "delivery_id": TEXT,
        "timestamp_id": ID,
        "courier_id": ID,
        "address": TEXT,
        "courier_rate": RATING_TYPE,
        "tip_sum": PRECISE_MONEY_TYPE,
        "staging_id": ID,
        "update_ts": TIME,
        "courier_key": TEXT,
        "order_key": TEXT,
    },
    key=("delivery_id",),
    dated_by=("update_ts",),
    optional=("order_key",),
    defaults={"courier_rate": 0, "tip_sum": 0},
    parents={"courier_id": COURIERS, "timestamp_id": TIMESTAMPS},
)
ORDERS = TableSpec(
    "dds",
    "dm_orders",
    {
        "id": ID,
        "user_id": ID,
        "restaurant_id": ID,
        "timestamp_id": ID,
        "order_key": TEXT,
        "order_status": TEXT,
        "staging_id": ID,
        "update_ts": TIME,
        "user_key": TEXT,
        "restaurant_key": TEXT,
        "items": f"array<struct<product_id:string,quantity:int,price:{EXACT_TYPE}>>",
    },
    key=("order_key",),
    dated_by=("update_ts",),
    optional=("items",),
    parents={
        "user_id": USERS,
        "restaurant_id": RESTAURANTS,
        "timestamp_id": TIMESTAMPS,
    },
)
_SALE_AMOUNTS = {
    "count": "int",
    "price": MONEY_TYPE,
    "total_sum": MONEY_TYPE,
    "bonus_payment": MONEY_TYPE,
    "bonus_grant": MONEY_TYPE,
}
SALES = TableSpec(
    "dds",
    "fct_product_sales",
    {
        "id": ID,
        "order_id": ID,
        "product_id": ID,
        "delivery_id": ID,
        **_SALE_AMOUNTS,
        "order_date": "date",
        "order_status": TEXT,
    },
    key=("order_id", "product_id"),
    dated_by=("order_date",),
    checks=_non_negative_rules(*_SALE_AMOUNTS),
    defaults=dict.fromkeys(_SALE_AMOUNTS, 0),
    parents={"order_id": ORDERS, "product_id": PRODUCTS, "delivery_id": DELIVERIES},
)
CORE_CURSORS = TableSpec("dds", "cut_param", _CURSOR_LOG_SCHEMA)

# Data marts.

SETTLEMENT_AMOUNTS = {
    "orders_count": "int",
    "orders_total_sum": MONEY_TYPE,
    "orders_bonus_payment_sum": MONEY_TYPE,
    "orders_bonus_granted_sum": MONEY_TYPE,
    "order_processing_fee": MONEY_TYPE,
    "restaurant_reward_sum": MONEY_TYPE,
}
SETTLEMENTS = TableSpec(
    "cdm",
    "dm_settlement_report",
    {
        "id": ID,
        "restaurant_id": TEXT,
        "restaurant_name": TEXT,
        "settlement_date": "date",
        **SETTLEMENT_AMOUNTS,
    },
    key=("restaurant_id", "settlement_date"),
    dated_by=("settlement_date",),
    checks={
        "settlement_date": f"year(settlement_date) {_IN_CALENDAR}",
        **_non_negative_rules(*SETTLEMENT_AMOUNTS),
    },
    defaults=dict.fromkeys(SETTLEMENT_AMOUNTS, 0),
)
LEDGER_AMOUNTS = {
    "orders_count": "int",
    "orders_total_sum": MONEY_TYPE,
    "rate_avg": RATING_TYPE,
    "order_processing_fee": MONEY_TYPE,
    "courier_order_sum": MONEY_TYPE,
    "courier_tips_sum": MONEY_TYPE,
    "courier_reward_sum": MONEY_TYPE,
}
LEDGER = TableSpec(
    "cdm",
    "dm_courier_ledger",
    {
        "id": ID,
        "courier_id": TEXT,
        "courier_ref": TEXT,
        "courier_name": TEXT,
        "settlement_year": "int",
        "settlement_month": "int",
        **LEDGER_AMOUNTS,
    },
    key=("courier_id", "settlement_year", "settlement_month"),
    dated_by=("settlement_year", "settlement_month"),
    checks={
        "settlement_year": f"settlement_year {_IN_CALENDAR}",
        "settlement_month": "settlement_month BETWEEN 1 AND 12",
        **_non_negative_rules(*LEDGER_AMOUNTS),
        "rate_avg": "rate_avg > 0",
    },
    defaults={name: 0 for name in LEDGER_AMOUNTS if name != "rate_avg"},
)

BONUS_FEEDS = (STAGED_ACCOUNTS, STAGED_RANKS, STAGED_EVENTS)
DOCUMENT_FEEDS = (STAGED_USERS, STAGED_RESTAURANTS, STAGED_ORDERS)
ENVELOPE_FEEDS = (*DOCUMENT_FEEDS, STAGED_COURIERS, STAGED_DELIVERIES)
PAYLOAD_FEEDS = (*ENVELOPE_FEEDS, STAGED_EVENTS)
ACTIVITY_FEEDS = (STAGED_ORDERS, STAGED_DELIVERIES, STAGED_EVENTS)
FEEDS = (*BONUS_FEEDS, *ENVELOPE_FEEDS)
DIMENSIONS = (COURIERS, USERS, RESTAURANTS, TIMESTAMPS, PRODUCTS, DELIVERIES, ORDERS)
CORE = (*DIMENSIONS, SALES)
MARTS = (SETTLEMENTS, LEDGER)
LAYER_TABLES = (*FEEDS, STAGING_CURSORS, *CORE, CORE_CURSORS, *MARTS)

# Maps each core cursor to the staging table whose ids it tracks.
CORE_CURSOR_FEEDS = {
    "dm_couriers": STAGED_COURIERS,
    "dm_users": STAGED_USERS,
    "dm_restaurants": STAGED_RESTAURANTS,
    "dm_products": STAGED_RESTAURANTS,
    "dm_orders": STAGED_ORDERS,
    "dm_timestamps_orders": STAGED_ORDERS,
    "fct_product_sales": STAGED_ORDERS,
    "dm_deliveries": STAGED_DELIVERIES,
    "dm_timestamps_deliveries": STAGED_DELIVERIES,
}

# Payload arrays, exploded once on arrival and joined in later runs.
MENU_ENTRIES = TableSpec(
    "work",
    "menu_entries",
    {
        "staging_id": ID,
        "entry_index": "int",
        "restaurant_id": TEXT,
        "active_from": TIME,
        "product_id": TEXT,
        "product_name": TEXT,
        "product_price": MONEY_TYPE,
    },
)
BONUS_LINES = TableSpec(
    "work",
    "bonus_lines",
    {
        "staging_id": ID,
        "order_key": TEXT,
        "product_id": TEXT,
        "bonus_payment": EXACT_TYPE,
        "bonus_grant": EXACT_TYPE,
    },
)

# Valid rows held until their dependencies arrive.
_UNMATCHED_ITEM_SCHEMA = {
    "order_id": ID,
    "order_key": TEXT,
    "item_index": "int",
    "product_id": TEXT,
    "reason": TEXT,
}
HELD_ROWS = {
    DELIVERIES: TableSpec(
        "work", "held_deliveries", _columns_without_surrogate_keys(DELIVERIES)
    ),
    ORDERS: TableSpec("work", "held_orders", _columns_without_surrogate_keys(ORDERS)),
}
HELD_ITEMS = TableSpec(
    "work", "held_items", _UNMATCHED_ITEM_SCHEMA, replaced_by="order_id"
)
PENDING_ORDERS = TableSpec("work", "pending_orders", {"order_key": TEXT, "lacks": TEXT})

# Keys that the fact and mart loads must reprocess in their next run.
ORDERS_BACKLOG = TableSpec("work", "orders_due", {"order_key": TEXT})
RESTAURANTS_BACKLOG = TableSpec("work", "restaurants_due", {"restaurant_id": TEXT})
SALES_BACKLOGS = {
    SETTLEMENTS: TableSpec(
        "work", "products_due", {"product_id": ID, "order_date": "date"}
    ),
    LEDGER: TableSpec(
        "work", "deliveries_due", {"delivery_id": ID, "order_date": "date"}
    ),
}
SETTLEMENTS_BACKLOG = TableSpec(
    "work", "settlements_due", {"restaurant_id": TEXT, "settlement_date": "date"}
)
FORMER_COURIERS = TableSpec(
    "work", "former_couriers", {"delivery_id": ID, "courier_id": ID}
)

# The restaurant each product version is attributed to in the settlement mart, and the months already backfilled.
SETTLED_OWNERS = TableSpec(
    "work",
    "settled_owners",
    {"product_id": ID, "restaurant_id": TEXT, "restaurant_name": TEXT},
)
BACKFILLED_MONTHS = TableSpec(
    "work",
    "backfilled_months",
    {
        "run_month": "date",
        "orders_count": "bigint",
        "deliveries_count": "bigint",
        "sales_count": "bigint",
        "sales_total": TOTAL_TYPE,
    },
)

# Quarantine tables for rejected rows, by target table.
REJECTED_ROW_SCHEMA = {
    "staging_id": ID,
    "entry_index": "int",
    "object_id": TEXT,
    "reason": TEXT,
    "payload": TEXT,
}
REJECTED_ROWS = {
    target: TableSpec(
        "quarantine", target.name, {**REJECTED_ROW_SCHEMA, "fingerprint": TEXT}
    )
    for target in (*PAYLOAD_FEEDS, *DIMENSIONS, BONUS_LINES)
}
REJECTED_ITEMS = TableSpec(
    "quarantine", SALES.name, _UNMATCHED_ITEM_SCHEMA, replaced_by="order_id"
)
REJECTED_MART_ROWS = {
    mart: TableSpec(
        "quarantine", mart.name, {**mart.values, "reasons": "array<string>"}
    )
    for mart in MARTS
}

WORK_TABLES = (
    MENU_ENTRIES,
    BONUS_LINES,
    *HELD_ROWS.values(),
    HELD_ITEMS,
    PENDING_ORDERS,
    ORDERS_BACKLOG,
    RESTAURANTS_BACKLOG,
    *SALES_BACKLOGS.values(),
    SETTLEMENTS_BACKLOG,
    FORMER_COURIERS,
    SETTLED_OWNERS,
    BACKFILLED_MONTHS,
)
SUPPORT_TABLES = (
    *WORK_TABLES,
    *REJECTED_ROWS.values(),
    REJECTED_ITEMS,
    *REJECTED_MART_ROWS.values(),
)
ALL_TABLES = (*LAYER_TABLES, *SUPPORT_TABLES)
