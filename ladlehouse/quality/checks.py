"""Constraint checks for the core layer and the marts.

Core constraints (not-null, unique, foreign key and range) are checked on staging data before loading; mart constraints
are checked on the mart rows. Each staging check takes a table reader function, such as `Warehouse.read`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlehouse.functions.money import PRECISE_MONEY_TYPE
from ladlehouse.functions.times import in_supported_range, timestamp_text
from ladlehouse.jobs.setup import build_loaded_warehouse
from ladlehouse.loads.export import publish
from ladlehouse.loads.refresh import load_marts
from ladlehouse.operators.constraints import find_duplicate_keys
from ladlehouse.operators.increments import union_all, union_tagged
from ladlehouse.plans import documents
from ladlehouse.scratch import materialize
from ladlehouse.sources.tables import InputTables
from ladlehouse.warehouse import catalog
from ladlehouse.warehouse.spec import TableSpec
from ladlehouse.warehouse.store import Warehouse

Reader = Callable[[TableSpec], DataFrame]

_PARSERS = {
    catalog.STAGED_USERS: documents.users,
    catalog.STAGED_RESTAURANTS: documents.restaurants,
    catalog.STAGED_ORDERS: documents.orders,
    catalog.STAGED_COURIERS: documents.couriers,
    catalog.STAGED_DELIVERIES: documents.deliveries,
    catalog.STAGED_EVENTS: documents.bonus_transactions,
    catalog.STAGED_ACCOUNTS: lambda accounts: accounts.withColumnRenamed(
        "id", "staging_id"
    ),
}

# Each mapping below is staging table -> rule name -> SQL expression for the array of values to check in a parsed row.
_REQUIRED_FIELDS = {
    catalog.STAGED_USERS: {"name": "array(user_name)", "login": "array(user_login)"},
    catalog.STAGED_RESTAURANTS: {
        "name": "array(restaurant_name)",
        "menu._id": "menu.product_id",
        "menu.name": "menu.product_name",
        "menu.price": "menu.price",
    },
    catalog.STAGED_ORDERS: {
        "user.id": "array(user_id)",
        "restaurant.id": "array(restaurant_id)",
        "final_status": "array(order_status)",
        "order_items.id": "items.product_id",
        "order_items.quantity": "items.quantity",
        "order_items.price": "items.price",
    },
    catalog.STAGED_COURIERS: {"name": "array(courier_name)"},
    catalog.STAGED_DELIVERIES: {
        "order_id": "array(order_key)",
        "courier_id": "array(courier_id)",
        "address": "array(address)",
        "rate": "array(rate)",
        "tip_sum": "array(tip)",
    },
    catalog.STAGED_EVENTS: {
        "order_id": "array(order_key)",
        "product_payments.product_id": "payments.product_id",
        "product_payments.bonus_payment": "payments.bonus_payment",
        "product_payments.bonus_grant": "payments.bonus_grant",
    },
}
_FOREIGN_KEYS = {
    catalog.STAGED_ORDERS: {
        "order_user": "array(user_id)",
        "order_restaurant": "array(restaurant_id)",
        "order_product": "array_distinct(items.product_id)",
    },
    catalog.STAGED_DELIVERIES: {
        "delivery_courier": "array(courier_id)",
        "delivery_order": "array(order_key)",
    },
    catalog.STAGED_EVENTS: {"bonus_order": "array(order_key)"},
    catalog.STAGED_ACCOUNTS: {"account_user": "array(order_user_id)"},
}
_RANGE_RULES = {
    catalog.STAGED_ORDERS: {
        "order_year": f"array({in_supported_range('update_ts')})",
        "item_price": "transform(items, item -> item.price >= 0)",
        "item_quantity": "transform(items, item -> item.quantity >= 0)",
    },
    catalog.STAGED_RESTAURANTS: {
        "menu_price": "transform(menu, entry -> entry.price >= 0)"
    },
    catalog.STAGED_DELIVERIES: {
        "delivery_year": f"array({in_supported_range('update_ts')})",
        "delivery_rate": "array(abs(rate) < 9.9995)",
    },
    catalog.STAGED_EVENTS: {
        "bonus_payment": "transform(payments, line -> line.bonus_payment >= 0)",
        "bonus_grant": "transform(payments, line -> line.bonus_grant >= 0)",
    },
}


def _parse_feed(read_table: Reader, feed: TableSpec) -> DataFrame:
    return _PARSERS[feed](read_table(feed))


def _evaluate_rules(
    read_table: Reader,
    rules: Mapping[TableSpec, Mapping[str, str]],
    template: str = "{}",
) -> DataFrame:
    """Return one row per staged row and rule, with the rule's result in `found`. Each table is parsed only once."""

    def evaluate_feed(feed: TableSpec) -> DataFrame:
        rule_structs = (
            f"struct('{name}' AS rule_name, {template.format(sql)} AS found)"
            for name, sql in rules[feed].items()
        )
        return _parse_feed(read_table, feed).selectExpr(
            "staging_id AS id", f"inline(array({', '.join(rule_structs)}))"
        )

    return union_tagged(
        {feed.name: evaluate_feed(feed) for feed in rules}, "table_name"
    )


def find_missing_fields(read_table: Reader) -> DataFrame:
    """Return one row per parseable row and missing required field, with the number of null values."""
    null_counts = _evaluate_rules(
        read_table,
        _REQUIRED_FIELDS,
        "if(readable, size(filter({}, value -> value IS NULL)), 0)",
    )
    return null_counts.filter("found > 0").toDF(
        "table_name", "id", "field_name", "missing_count"
    )


def find_duplicate_staging_keys(read_table: Reader) -> DataFrame:
    """Return one row per uniqueness rule and duplicate key in staging."""

    def find_duplicate_versions(feed: TableSpec) -> DataFrame:
        duplicates = find_duplicate_keys(read_table(feed), "object_id", "update_ts")
        return duplicates.withColumn("update_ts", timestamp_text("update_ts"))

    def find_duplicates(
        df: DataFrame, first_key: str, second_key: str = "''"
    ) -> DataFrame:
        return find_duplicate_keys(
            df.selectExpr(first_key, f"{second_key} AS second").dropna(),
            first_key,
            "second",
        )

    deliveries = (
        _parse_feed(read_table, catalog.STAGED_DELIVERIES)
        .select("order_key", "delivery_id")
        .distinct()
    )
    orders = _parse_feed(read_table, catalog.STAGED_ORDERS).withColumn(
        "products", F.col("items.product_id")
    )
    latest_orders = documents.get_latest_parsed_rows(orders, "order_key", "products")
    duplicates_by_rule = {
        "user_version": find_duplicate_versions(catalog.STAGED_USERS),
        "restaurant_version": find_duplicate_versions(catalog.STAGED_RESTAURANTS),
        "courier": find_duplicates(read_table(catalog.STAGED_COURIERS), "object_id"),
        "order_delivery": find_duplicates(deliveries, "order_key"),
        "order_item": find_duplicates(latest_orders, "order_key", "explode(products)"),
        "bonus_line": find_duplicates(
            _parse_feed(read_table, catalog.STAGED_EVENTS),
            "order_key",
            "explode(payments.product_id)",
        ),
    }
    return union_tagged(
        {
            name: df.toDF("key_1", "key_2", "occurrences")
            for name, df in duplicates_by_rule.items()
        },
        "rule_name",
    )


def find_orphaned_keys(read_table: Reader) -> DataFrame:
    """Return one row per rule and foreign key value with no parent in staging. Rules are named `<child>_<parent>`."""
    references = (
        _evaluate_rules(read_table, _FOREIGN_KEYS)
        .selectExpr("rule_name", "id", "explode(found) AS missing_key")
        .dropna()
    )
    child_keys = references.groupBy("rule_name", "missing_key").agg(
        F.expr("count(*) AS child_rows"), F.expr("min(id) AS first_child_id")
    )
    keys_by_parent = {
        "user": read_table(catalog.STAGED_USERS).select("object_id"),
        "restaurant": read_table(catalog.STAGED_RESTAURANTS).select("object_id"),
        "courier": read_table(catalog.STAGED_COURIERS).select("object_id"),
        "order": read_table(catalog.STAGED_ORDERS).select("object_id"),
        "product": _parse_feed(read_table, catalog.STAGED_RESTAURANTS).selectExpr(
            "explode(menu.product_id) AS object_id"
        ),
    }
    parent_keys = union_tagged(keys_by_parent, "parent").distinct()
    join_condition = F.expr(
        "substring_index(rule_name, '_', -1) = parent AND missing_key = object_id"
    )
    return child_keys.join(parent_keys, join_condition, "left_anti")


def evaluate_range_rules(read_table: Reader) -> DataFrame:
    """Count checked values and violations per rule and failing row. All other rows are grouped under a null `id`."""
    rule_results = _evaluate_rules(read_table, _RANGE_RULES).selectExpr(
        "table_name",
        "rule_name",
        "if(array_contains(found, false), id, NULL) AS id",
        "array_size(array_compact(found)) AS checked",
        "array_size(filter(found, holds -> NOT holds)) AS violations",
    )
    return rule_results.groupBy("table_name", "rule_name", "id").agg(
        F.expr("sum(checked) AS checked"), F.expr("sum(violations) AS violations")
    )


def summarize_range_checks(findings: DataFrame) -> DataFrame:
    """Return exactly one summary row per range rule, including rules with no values to check."""
    rule_names_sql = ", ".join(
        f"'{name}'" for rules in _RANGE_RULES.values() for name in rules
    )
    all_rules = findings.sparkSession.sql(
        f"SELECT explode(array({rule_names_sql})) AS rule_name"
    )
    return (
        union_all([findings, all_rules])
        .groupBy("rule_name")
        .agg(
            F.expr("coalesce(sum(checked), 0) AS checked"),
            F.expr("coalesce(sum(violations), 0) AS violations"),
            F.expr("count(id) AS violating_rows"),
            F.expr("min(id) AS first_id"),
        )
    )


def find_mart_range_violations(warehouse: Warehouse) -> DataFrame:
    """Return one row per quarantined mart row and out-of-range column, with the invalid value."""

    def read_violations(
        mart: TableSpec, party_column: str, period_expr: str, amounts: Mapping[str, str]
    ) -> DataFrame:
        map_entries_sql = ", ".join(
            f"'{name}', CAST({name} AS {PRECISE_MONEY_TYPE})" for name in amounts
        )
        violations = warehouse.read(catalog.REJECTED_MART_ROWS[mart]).selectExpr(
            "*", "explode(reasons) AS column_name"
        )
        return violations.selectExpr(
            f"{party_column} AS party_id",
            f"{period_expr} AS period_start",
            "column_name",
            f"map({map_entries_sql})[column_name] AS bad_value",
            "orders_count",
            "orders_total_sum",
        )

    month_expr = "make_date(settlement_year, settlement_month, 1)"
    violations_by_mart = {
        "settlement": read_violations(
            catalog.SETTLEMENTS,
            "restaurant_id",
            "settlement_date",
            catalog.SETTLEMENT_AMOUNTS,
        ),
        "ledger": read_violations(
            catalog.LEDGER, "courier_id", month_expr, catalog.LEDGER_AMOUNTS
        ),
    }
    return union_tagged(violations_by_mart, "mart_name")


def check_required_fields(
    spark: SparkSession, folder: str, *, save_to: str | None = None
) -> DataFrame:
    """Find missing payload fields that would violate a not-null constraint or break a join in the core layer."""
    return publish(
        find_missing_fields(InputTables(spark, folder).read), save_to, "required_fields"
    )


def check_unique_keys(
    spark: SparkSession, folder: str, *, save_to: str | None = None
) -> DataFrame:
    """Find duplicate keys that would violate a unique constraint or cause join fan-out in the core layer."""
    return publish(
        find_duplicate_staging_keys(InputTables(spark, folder).read),
        save_to,
        "unique_keys",
    )


def check_foreign_keys(
    spark: SparkSession, folder: str, *, save_to: str | None = None
) -> DataFrame:
    """Find foreign keys across the three source systems that have no parent row in staging."""
    return publish(
        find_orphaned_keys(InputTables(spark, folder).read), save_to, "foreign_keys"
    )


def check_value_ranges(
    spark: SparkSession, folder: str, *, save_to: str | None = None
) -> DataFrame:
    """Publish the staged rows that would violate a core range constraint, and return a summary per rule."""
    findings = materialize(evaluate_range_rules(InputTables(spark, folder).read))
    publish(findings.filter("id IS NOT NULL"), save_to, "value_ranges")
    return summarize_range_checks(findings)


def check_mart_constraints(
    spark: SparkSession, folder: str, *, strict: bool = False
) -> DataFrame:
    """List daily settlement and monthly ledger constraint violations. If `strict`, raise instead of writing them."""
    warehouse = build_loaded_warehouse(spark, folder)
    load_marts(warehouse, strict=strict)
    return find_mart_range_violations(warehouse)
