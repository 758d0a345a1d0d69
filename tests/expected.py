"""Expected results for multi-run jobs, computed from full loads of the input before and after it changes."""

from tempfile import TemporaryDirectory

import pyarrow as pa
import pyarrow.parquet as pq

from ladlehouse.statements import prepend_ctes
from ladlehouse.warehouse import catalog
from tests.support import INPUT_TABLES, run_sql, run_named_sql


def build_cursor_filters(folder, **feeds):
    (cursors,) = run_named_sql("cursors", folder)
    return {feed: f"id <= {cursors[name]}" for name, feed in feeds.items()}


def diff_statement_results(name, folder, cursor_filters, key_columns, compare_columns):
    """Diff a statement's filtered and full results, yielding (key and change kind, old row, new row) per change."""
    old, new = (
        {
            tuple(row[k] for k in key_columns): row
            for row in run_named_sql(name, folder, filters)
        }
        for filters in (cursor_filters, None)
    )
    for key in old.keys() | new.keys():
        before, after = old.get(key, {}), new.get(key, {})
        if any(before.get(column) != after.get(column) for column in compare_columns):
            kind = "updated" if before and after else "inserted" if after else "deleted"
            yield dict(
                zip(key_columns, key, strict=True), change_kind=kind
            ), before, after


def expected_version_changes(name, folder, cursor_filters, key, *attributes):
    columns = (*attributes, "active_to")
    return [
        change
        | {column: after.get(column) for column in columns}
        | {"old_active_to": before.get("active_to")}
        for change, before, after in diff_statement_results(
            name, folder, cursor_filters, (key, "active_from"), columns
        )
    ]


def merge_user_history(folder):
    cursor_filters = build_cursor_filters(folder, dm_users=catalog.STAGED_USERS)
    return expected_version_changes(
        "load_users", folder, cursor_filters, "user_id", "user_name", "user_login"
    )


def merge_product_history(folder):
    cursor_filters = build_cursor_filters(
        folder, dm_products=catalog.STAGED_RESTAURANTS
    )
    attributes = ("restaurant_id", "product_name", "product_price")
    return expected_version_changes(
        "load_products", folder, cursor_filters, "product_id", *attributes
    )


def expected_restatement(name, folder, mart, amount_columns, metric, reward_column):
    cursor_filters = build_cursor_filters(
        folder,
        fct_product_sales=catalog.STAGED_ORDERS,
        dm_deliveries=catalog.STAGED_DELIVERIES,
    )
    return [
        change
        | {f"old_{metric}": before.get(metric), f"new_{metric}": after.get(metric)}
        | {
            "old_reward_sum": before.get(reward_column),
            "new_reward_sum": after.get(reward_column),
        }
        | {"reward_change": after.get(reward_column, 0) - before.get(reward_column, 0)}
        for change, before, after in diff_statement_results(
            name, folder, cursor_filters, mart.key, amount_columns
        )
    ]


def settlement_restatement(folder):
    columns = (catalog.SETTLEMENT_AMOUNTS, "orders_count", "restaurant_reward_sum")
    return expected_restatement(
        "settlement_report_all_versions", folder, catalog.SETTLEMENTS, *columns
    )


def ledger_restatement(folder):
    columns = (catalog.LEDGER_AMOUNTS, "rate_avg", "courier_reward_sum")
    return expected_restatement("courier_ledger", folder, catalog.LEDGER, *columns)


HELD_ORDERS_SQL = """-- uses: order_rows, user_versions, restaurant_versions
SELECT order_key FROM order_rows
WHERE year(update_ts) BETWEEN 2022 AND 2499 AND order_status || user_id || restaurant_id IS NOT NULL
  AND (user_id NOT IN (SELECT user_id FROM user_versions)
       OR restaurant_id NOT IN (SELECT restaurant_id FROM restaurant_versions))"""


def upsert_orders_two_runs(folder):
    cursor_filters = build_cursor_filters(
        folder,
        dm_orders=catalog.STAGED_ORDERS,
        dm_users=catalog.STAGED_USERS,
        dm_restaurants=catalog.STAGED_RESTAURANTS,
    )
    new_orders_sql = f"SELECT object_id AS order_key FROM ordersystem_orders WHERE NOT {cursor_filters[catalog.STAGED_ORDERS]}"
    upsert_keys = {
        row["order_key"]
        for row in run_sql(new_orders_sql, folder)
        + run_sql(prepend_ctes(HELD_ORDERS_SQL), folder, cursor_filters)
    }
    first_run = {
        row["order_key"]: row | {"first_run": 1, "last_run": 1}
        for row in run_named_sql("load_orders", folder, cursor_filters)
    }
    second_run = {
        row["order_key"]: row
        | {"first_run": 1 if row["order_key"] in first_run else 2, "last_run": 2}
        for row in run_named_sql("load_orders", folder)
        if row["order_key"] in upsert_keys
    }
    return list((first_run | second_run).values())


CORE_COUNTS_SQL = """-- uses: sale_rows
SELECT (SELECT count(*) FROM winning_orders) AS orders_count,
       (SELECT count(*) FROM winning_deliveries) AS deliveries_count,
       count(*) AS sales_count, coalesce(sum(total_sum), 0) AS sales_total
FROM sale_rows"""


def backfill_by_month(folder):
    month_exprs = {
        catalog.STAGED_ORDERS: "date_trunc('month', update_ts)::DATE",
        catalog.STAGED_DELIVERIES: "date_trunc('month', update_ts)::DATE",
        catalog.STAGED_EVENTS: "date_trunc('month', event_ts)::DATE",
    }
    months_sql = " UNION ".join(
        f"SELECT {expr} AS run_month FROM {feed.name}"
        for feed, expr in month_exprs.items()
    )

    def get_cumulative_totals(run):
        filters = {
            feed: f"{expr} <= DATE '{run['run_month']}'"
            for feed, expr in month_exprs.items()
        }
        return run_sql(prepend_ctes(CORE_COUNTS_SQL), folder, filters)[0]

    return [run | get_cumulative_totals(run) for run in run_sql(months_sql, folder)]


def replay_repaired_rows(folder):
    literals = (
        row
        for row in run_named_sql("rewritten_payloads", folder)
        if row["text_form"] == "literal"
    )
    repairs = {
        (row["table_name"], row["id"]): {"object_value": row["literal"]}
        for row in literals
    }
    with TemporaryDirectory() as repaired_folder:
        for spec in INPUT_TABLES:
            table = pq.read_table(f"{folder}/{spec.name}.parquet")
            rows = [
                row | repairs.get((spec.name, row.get("id")), {})
                for row in table.to_pylist()
            ]
            pq.write_table(
                pa.Table.from_pylist(rows, table.schema),
                f"{repaired_folder}/{spec.name}.parquet",
            )
        stats_by_table = {}
        for state, source in (("old", folder), ("new", repaired_folder)):
            for row in run_named_sql("refresh_restart_after_stop", source):
                stats = stats_by_table.setdefault(
                    row["table_name"], {"table_name": row["table_name"]}
                )
                stats |= {
                    f"{state}_{name}": row[name] for name in ("row_count", "amount")
                }
    return list(stats_by_table.values())


MULTI_RUN_EXPECTATIONS = {
    "replay_repaired_rows": replay_repaired_rows,
    "merge_user_history": merge_user_history,
    "merge_product_history": merge_product_history,
    "settlement_restatement": settlement_restatement,
    "ledger_restatement": ledger_restatement,
    "upsert_orders_two_runs": upsert_orders_two_runs,
    "backfill_by_month": backfill_by_month,
}
