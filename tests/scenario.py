"""Synthetic data for one day at two restaurants, small enough to verify every amount by hand."""

from datetime import timedelta

from ladlehouse.warehouse import catalog
from tests.support import at, stage_rows

INITIAL_TS = at("2022-01-01")
PRICES = {"p1": "250.10", "p2": "1000.00", "p3": "99.99"}


def restaurant(key, name, prices, update_ts=INITIAL_TS):
    menu = [
        {"_id": product, "name": product.upper(), "price": price}
        for product, price in prices.items()
    ]
    return key, {"name": name, "menu": menu}, update_ts


def order(
    key,
    time,
    restaurant_key,
    quantities,
    status="CLOSED",
    prices=PRICES,
    day="2022-03-31",
    user="u1",
):
    items = [
        {"id": product, "quantity": quantity, "price": prices[product]}
        for product, quantity in quantities.items()
    ]
    references = {"user": {"id": user}, "restaurant": {"id": restaurant_key}}
    return (
        key,
        {**references, "final_status": status, "order_items": items},
        at(f"{day} {time}"),
    )


def delivery(order_key, order_time, courier_key, rating, tip, key=None):
    payload = {
        "order_id": order_key,
        "courier_id": courier_key,
        "address": "Elm 1",
        "rate": rating,
        "tip_sum": tip,
    }
    return (
        key or f"d-{order_key}",
        payload,
        at(f"2022-03-31 {order_time}") + timedelta(minutes=40),
    )


def make_bonus_event(order_key, **bonuses):
    lines = [
        {"product_id": key, "bonus_payment": paid, "bonus_grant": granted}
        for key, (paid, granted) in bonuses.items()
    ]
    return (
        at("2022-03-31"),
        "bonus_transaction",
        {"order_id": order_key, "product_payments": lines},
    )


def stage_initial_batch(warehouse):
    """Stage six orders: o5 has no bonus event, o6 has no delivery yet, o4 is cancelled and o3 is delivered in April."""
    stage_rows(
        warehouse,
        catalog.STAGED_USERS,
        ("u1", {"name": "Ann", "login": "ann"}, INITIAL_TS),
    )
    stage_rows(
        warehouse,
        catalog.STAGED_COURIERS,
        ("c1", {"name": "Kim"}),
        ("c2", {"name": "Lee"}),
    )
    stage_rows(
        warehouse,
        catalog.STAGED_RESTAURANTS,
        restaurant("r1", "Alpha", {"p1": 250.10, "p2": 1000}),
        restaurant("r2", "Beta", {"p3": 99.99}),
    )
    stage_rows(
        warehouse,
        catalog.STAGED_ORDERS,
        order("o5", "08:00", "r1", {"p1": 1}),
        order("o6", "08:30", "r2", {"p3": 2}),
        order("o4", "09:00", "r2", {"p3": 30}, status="CANCELLED"),
        order("o1", "10:00", "r1", {"p1": 1, "p2": 3}),
        order("o2", "11:00", "r1", {"p1": 2}),
        order("o3", "23:40", "r2", {"p3": 1}),
    )
    stage_rows(
        warehouse,
        catalog.STAGED_DELIVERIES,
        delivery("o5", "08:00", "c1", 1, 0),
        delivery("o4", "09:00", "c2", 4, 20),
        delivery("o1", "10:00", "c1", 5, 100),
        delivery("o2", "11:00", "c1", 4, 10.5),
        delivery("o3", "23:40", "c2", 3, 0),
    )
    stage_rows(
        warehouse,
        catalog.STAGED_EVENTS,
        make_bonus_event("o6", p3=(0, 10)),
        make_bonus_event("o4", p3=(0, 0)),
        make_bonus_event("o1", p1=(50, 10), p2=(0, 150)),
        make_bonus_event("o2", p1=(0, 25)),
        make_bonus_event("o3", p3=(0, 5)),
    )


def stage_late_batch(warehouse):
    """Stage an update that renames Alpha and drops p2, one new order, and the late-arriving delivery for o6."""
    stage_rows(
        warehouse,
        catalog.STAGED_RESTAURANTS,
        restaurant("r1", "Alpha Two", {"p1": 300}, at("2022-03-31 23:45")),
    )
    stage_rows(
        warehouse,
        catalog.STAGED_ORDERS,
        order("o7", "23:50", "r1", {"p1": 1}, prices={"p1": 300}),
    )
    deliveries = delivery("o7", "23:50", "c1", 5, 0), delivery(
        "o6", "23:45", "c2", 5, 0
    )
    stage_rows(warehouse, catalog.STAGED_DELIVERIES, *deliveries)
    stage_rows(warehouse, catalog.STAGED_EVENTS, make_bonus_event("o7", p1=(0, 15)))
