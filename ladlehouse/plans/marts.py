"""Restaurant settlement and courier payout calculations.

Amounts keep full precision until a row is conformed to its mart schema, so no value is derived from a rounded one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladlehouse.functions.money import MONEY_TYPE, RATING_TYPE
from ladlehouse.operators.constraints import violated_rules, conform_to_schema
from ladlehouse.operators.lookups import lookup_join
from ladlehouse.operators.versions import get_current_versions
from ladlehouse.plans.documents import CLOSED
from ladlehouse.warehouse.spec import TableSpec

_COURIER_MONTH = ("courier_id", "settlement_year", "settlement_month")


@dataclass(frozen=True)
class PayTier:
    """A courier pay tier: its minimum monthly average rating, and the percentage and minimum payout per order."""

    from_rating: Decimal
    percent: int
    floor: int

    @property
    def share_sql(self) -> str:
        """SQL expression for this tier's percentage of `order_total`."""
        return f"order_total * {Decimal(self.percent) / 100}BD"


@dataclass(frozen=True)
class PayTerms:
    """The company's fee on sales, the couriers' share of tips, and the pay tiers in ascending order.

    The first tier also applies to ratings below its threshold.
    """

    fee_share: Decimal = Decimal("0.25")
    tip_share: Decimal = Decimal("0.95")
    tiers: tuple[PayTier, ...] = (
        PayTier(Decimal("0"), percent=5, floor=100),
        PayTier(Decimal("4"), percent=7, floor=150),
        PayTier(Decimal("4.5"), percent=8, floor=175),
        PayTier(Decimal("4.9"), percent=10, floor=200),
    )

    def pick(self, tier_values: Sequence[object]) -> str:
        """Return SQL that selects the value for the month's tier. Compares sums to avoid rounding the average rating."""
        sql = str(tier_values[0])
        for tier, value in zip(self.tiers[1:], tier_values[1:], strict=True):
            sql = f"if(rate_sum >= {tier.from_rating}BD * orders_count, {value}, {sql})"
        return sql


STANDARD_TERMS = PayTerms()


def get_product_owners(products_df: DataFrame, restaurants_df: DataFrame) -> DataFrame:
    """Return each current product's restaurant, that restaurant's current name, and whether the product is `on_menu`."""
    current_restaurants_df = get_current_versions(restaurants_df).selectExpr(
        "restaurant_id", "restaurant_name", "active_from AS menu_from"
    )
    joined_df = lookup_join(
        get_current_versions(products_df), current_restaurants_df, "restaurant_id"
    )
    return joined_df.selectExpr(
        "product_id",
        "restaurant_id",
        "restaurant_name",
        "active_from = menu_from AS on_menu",
    )


def get_settled_sales(sales_df: DataFrame, owners_df: DataFrame) -> DataFrame:
    """Return the sales of closed orders, attributed to the product's owner rather than the order's restaurant."""
    closed_sales_df = sales_df.filter(f"order_status = '{CLOSED}'").withColumnRenamed(
        "order_date", "settlement_date"
    )
    return lookup_join(closed_sales_df, owners_df, "product_id")


def compute_daily_settlements(
    settled_sales_df: DataFrame, terms: PayTerms = STANDARD_TERMS
) -> DataFrame:
    """Compute the unrounded settlement per restaurant and day: sales minus the fee and bonus point payments."""
    daily_totals_df = settled_sales_df.groupBy(
        "restaurant_id", "restaurant_name", "settlement_date"
    ).agg(
        F.expr("count(DISTINCT order_id) AS orders_count"),
        F.expr("sum(total_sum) AS orders_total_sum"),
        F.expr("sum(bonus_payment) AS orders_bonus_payment_sum"),
        F.expr("sum(bonus_grant) AS orders_bonus_granted_sum"),
    )
    return daily_totals_df.selectExpr(
        "*",
        f"orders_total_sum * {terms.fee_share}BD AS order_processing_fee",
        f"orders_total_sum * {1 - terms.fee_share}BD - orders_bonus_payment_sum AS restaurant_reward_sum",
    )


def courier_orders(sales_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Aggregate sales to one row per order, regardless of status, so that each rating and tip is counted once."""
    order_totals_df = sales_df.groupBy("delivery_id", "order_id", "order_date").agg(
        F.expr("sum(total_sum) AS order_total")
    )
    joined_df = order_totals_df.join(
        deliveries_df.select("delivery_id", "courier_id", "courier_rate", "tip_sum"),
        "delivery_id",
    )
    return joined_df.selectExpr(
        "*",
        "year(order_date) AS settlement_year",
        "month(order_date) AS settlement_month",
    )


def _aggregate_by_courier_month(orders_df: DataFrame, *extra_aggs: str) -> DataFrame:
    agg_exprs = (
        "count(*) AS orders_count",
        "sum(CAST(courier_rate AS decimal(8,3))) AS rate_sum",
        *extra_aggs,
    )
    return orders_df.groupBy(*_COURIER_MONTH).agg(*map(F.expr, agg_exprs))


def compute_monthly_ledger(
    orders_df: DataFrame, terms: PayTerms = STANDARD_TERMS
) -> DataFrame:
    """Compute one unrounded ledger row per courier and month.

    The tier depends on the whole month. Summing the pay for every tier and selecting one afterwards needs a single
    aggregation, in which partial aggregation spreads even the busiest courier's orders across all tasks.
    """
    pay_by_tier = {
        f"pay_{index}": f"sum(greatest({tier.share_sql}, {tier.floor}))"
        for index, tier in enumerate(terms.tiers)
    }
    monthly_totals_df = _aggregate_by_courier_month(
        orders_df,
        "sum(order_total) AS orders_total_sum",
        "sum(tip_sum) AS courier_tips_sum",
        *(f"{agg_sql} AS {name}" for name, agg_sql in pay_by_tier.items()),
    )
    # Reduce the precision so that adding the share of tips does not lose decimal places.
    order_pay_sql = f"try_cast({terms.pick(list(pay_by_tier))} AS decimal(28,4))"
    return monthly_totals_df.selectExpr(
        *_COURIER_MONTH,
        "orders_count",
        "orders_total_sum",
        "rate_sum / orders_count AS rate_avg",
        f"orders_total_sum * {terms.fee_share}BD AS order_processing_fee",
        f"{order_pay_sql} AS courier_order_sum",
        "courier_tips_sum",
        f"{order_pay_sql} + courier_tips_sum * {terms.tip_share}BD AS courier_reward_sum",
    )


def compute_order_payouts(
    orders_df: DataFrame, terms: PayTerms = STANDARD_TERMS
) -> DataFrame:
    """Compute the courier payout for each order, along with the monthly rating and tier that determine it."""
    share_sql = terms.pick([tier.share_sql for tier in terms.tiers])
    floor_sql = terms.pick([tier.floor for tier in terms.tiers])
    return lookup_join(
        orders_df, _aggregate_by_courier_month(orders_df), *_COURIER_MONTH
    ).selectExpr(
        "order_id",
        *_COURIER_MONTH,
        f"try_cast(order_total AS {MONEY_TYPE}) AS order_total",
        f"CAST(rate_sum / orders_count AS {RATING_TYPE}) AS rate_avg",
        f"{terms.pick([tier.percent for tier in terms.tiers])} AS payout_percent",
        f"{floor_sql} AS payout_floor",
        f"{floor_sql} > {share_sql} AS floor_applied",
        f"try_cast(greatest({share_sql}, {floor_sql}) AS {MONEY_TYPE}) AS payout",
    )


def conform_to_mart(df: DataFrame, mart: TableSpec) -> DataFrame:
    """Round values to the mart's column types, then list each row's constraint violations in `reasons`."""
    return conform_to_schema(df, mart.values, mart.defaults).withColumn(
        "reasons", violated_rules(mart.row_rules)
    )


def filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows with no constraint violations."""
    return validated_df.filter("size(reasons) = 0").drop("reasons")
