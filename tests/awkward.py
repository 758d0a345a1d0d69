"""Small, seeded input tables that cover a wide range of edge cases and data quality issues.

All names, addresses and corrupted payloads are synthetic. Keys and timestamps are drawn from small pools to force
collisions, and every table is skewed, with one hot key holding about a third of the rows.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from ladlehouse.sources.tables import EXPORT_LINES, ORDER_DOCUMENTS, RESPONSES
from ladlehouse.warehouse import catalog

NAMES = ["Ann", "ann", "Ann ", "O'Hara", 'The "Pit"', "Жанна 🍜", "None", "a\\b", ""]
ADDRESSES = ["", "Elm 1", "elm 1", *(f"Oak {number}" for number in range(400))]
STATUSES = ["CLOSED"] * 12 + ["CANCELLED", "CANCELLED", "OPEN", "closed", " CLOSED"]
PRICES = [100, 250.1, 99.995, "12.50", 0, 3000, 1234.565, "1.5e2"]
THRESHOLDS = [100, 100, 900, 9000]
EDGE_CASE_NUMBERS = [
    -5,
    -0.004,
    "12,50",
    "",
    "n/a",
    "+1",
    "01",
    1.5,
    5000000000000,
    None,
    True,
    [1],
]
EDGE_CASE_TEXTS = [None, 7, ["x"], {"id": "x"}, False]

USERS = [f"u{number}" for number in range(40)]
RESTAURANTS = [f"r{number}" for number in range(8)]
COURIERS = [f"c{number}" for number in range(12)]
PRODUCTS = [f"p{number}" for number in range(20)]

STAGING_CURSOR = datetime(2023, 3, 12, 2, 30, 0, 500000)


class EdgeCaseGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def chance(self, probability):
        return self.random.random() < probability

    def key(self, pool):
        return pool[0] if self.chance(1 / 3) else self.random.choice([*pool, "unknown"])

    def time(self):
        """Return a timestamp in early 2023 (including the New York DST gap) or, rarely, from late 2021."""
        days = [
            datetime(2023, 1, 31, 23, 30),
            datetime(2023, 1, 9, 12),
            datetime(2023, 3, 12, 2, 30),
        ]
        day = (
            datetime(2021, 12, 31, 12)
            if self.chance(0.03)
            else self.random.choice(days)
        )
        return day + timedelta(
            seconds=self.random.choice(
                [0, 0, 0.5, 1, 61.000001, 900, 14400, 28800.5, 200000]
            )
        )

    def document(self, **fields):
        """Build a document, occasionally dropping a field or replacing its value with an invalid one."""
        document = {}
        for name, value in fields.items():
            is_number = name in (
                "price",
                "quantity",
                "rate",
                "tip_sum",
                "bonus_payment",
                "bonus_grant",
            )
            if not self.chance(0.01):
                edge_cases = EDGE_CASE_NUMBERS if is_number else EDGE_CASE_TEXTS
                document[name] = (
                    self.random.choice(edge_cases)
                    if self.chance(0.04 if is_number else 0.015)
                    else value
                )
        return document

    def entries(self, documents):
        return (
            documents + [self.random.choice([None, 3, "x", []])]
            if self.chance(0.05)
            else documents
        )

    def text(self, document):
        json_text = json.dumps(document, ensure_ascii=self.chance(0.5))
        if self.chance(0.06):
            literal = repr({**document, "note": None, "gap": "\xa0"})
            return self.random.choice(
                [
                    "",
                    json_text[:-3],
                    json_text + " x",
                    json_text * 2,
                    f"[{json_text}]",
                    literal,
                ]
            )
        return repr(document) if self.chance(0.5) else json_text

    def user(self):
        return self.document(
            name=self.random.choice(NAMES[:4]),
            login=self.random.choice(["a", "a", "a", "b"]),
        )

    def restaurant(self):
        menu = [
            self.document(
                _id=self.key(PRODUCTS),
                name=self.random.choice(NAMES),
                price=self.random.choice(PRICES[:3]),
            )
            for _ in range(self.random.randrange(9))
        ]
        return self.document(name=self.random.choice(NAMES), menu=self.entries(menu))

    def order(self, products):
        items = [
            self.document(
                id=product,
                quantity=self.random.choice([1, 2, "3", 0]),
                price=self.random.choice(PRICES),
            )
            for product in products
        ]
        return self.document(
            user=self.document(id=self.key(USERS)),
            restaurant=self.document(id=self.key(RESTAURANTS)),
            final_status=self.random.choice(STATUSES),
            order_items=self.entries(items),
        )

    def delivery(self, order_key):
        return self.document(
            order_id=order_key,
            courier_id=self.key(COURIERS),
            address=self.random.choice(ADDRESSES),
            rate=self.random.choice([5, 5, 5, 5, 4, 4.4995, "4.9", 0, 0, 9.9995, -1]),
            tip_sum=self.random.choice([0, 0, 10.5, 0.004995, "33.333335", 80, -400]),
        )

    def transaction(self, order_key, products):
        lines = [
            self.document(
                product_id=product,
                bonus_payment=self.random.choice([0, 0, 0, 10.005, 900]),
                bonus_grant=2.5,
            )
            for product in products
        ]
        return self.document(order_id=order_key, product_payments=self.entries(lines))

    def with_ids(self, rows):
        self.random.shuffle(rows)
        return [(3 * index + 1, *row) for index, row in enumerate(rows)]

    def activity(self):
        orders, deliveries, events = [], [], []
        for number in range(220):
            key = f"o{number}"
            products = [self.key(PRODUCTS) for _ in range(self.random.randrange(5))]
            hot_key_rows = 130 if number == 0 else 0
            for _ in range(hot_key_rows or self.random.choice([1, 1, 1, 2, 3])):
                orders.append((key, self.text(self.order(products)), self.time()))
            for _ in range(
                hot_key_rows or self.random.choice([0, 1, 1, 1, 1, 1, 2, 2])
            ):
                delivery_id = (
                    f"d{self.random.randrange(220) if self.chance(0.08) else number}"
                )
                deliveries.append(
                    (delivery_id, self.text(self.delivery(key)), self.time())
                )
            for _ in range(
                hot_key_rows or self.random.choice([0, 1, 1, 1, 1, 1, 1, 1, 2])
            ):
                event_type = (
                    "Bonus_Transaction" if self.chance(0.03) else "bonus_transaction"
                )
                events.append(
                    (
                        self.time(),
                        event_type,
                        self.text(self.transaction(key, dict.fromkeys(products))),
                    )
                )
        return orders, deliveries + deliveries[::9], events

    def export_line(self, collection):
        pool, body = (
            (USERS, self.user())
            if collection == "users"
            else (RESTAURANTS, self.restaurant())
        )
        if isinstance(body.get("menu"), list):
            valid_items = [
                item
                for item in body["menu"]
                if isinstance(item, dict) and isinstance(item.get("_id"), str)
            ]
            body["menu"] = [
                {**item, "_id": {"$oid": item["_id"]}} for item in valid_items
            ]
        timestamp = {"$date": self.time().isoformat(timespec="milliseconds") + "Z"}
        return collection, self.text(
            self.document(_id={"$oid": self.key(pool)}, update_ts=timestamp) | body
        )

    def source_order(self, number):
        prices = [250.1, 1e7, float("nan"), float("-inf"), None]
        items = [
            {
                "id": self.key(PRODUCTS),
                "quantity": 1,
                "price": self.random.choice(prices),
            },
            None,
        ]
        user = None if self.chance(0.1) else {"id": self.key(USERS)}
        return (
            f"o{number}",
            user,
            {"id": "r0"},
            "CLOSED",
            items,
            None if self.chance(0.1) else self.time(),
        )

    def page(self, endpoint, size):
        if endpoint == "couriers":
            return json.dumps(
                [
                    self.document(_id=self.key(COURIERS), name="Late")
                    for _ in range(size)
                ]
            )
        numbers = [self.random.randrange(240) for _ in range(size)]
        metadata = [
            self.document(delivery_id=f"d{number}", delivery_ts=str(self.time()))
            for number in numbers
        ]
        return json.dumps(
            [
                self.delivery(f"o{number}") | meta
                for number, meta in zip(numbers, metadata, strict=True)
            ]
        )

    def responses(self):
        rows = []
        for endpoint in ("couriers", "deliveries"):
            full = self.page(endpoint, 50)
            short = self.page(endpoint, 7)
            retry = self.page(endpoint, 9)
            end = "[]"
            polls = [
                [
                    (0, 200, full),
                    (50, 200, short),
                    (50, 200, retry),
                    (100, 200, end),
                    (150, 200, full),
                ],
                [
                    (10, None, None),
                    (10, 200, self.page(endpoint, 50)),
                    (35, 200, end),
                    (60, 200, end),
                    (60, 500, end),
                ],
                [(0, 200, self.page(endpoint, 50)), (100, 200, short), (150, 200, end)],
                [
                    (0, 200, self.page(endpoint, 50)),
                    (50, 503, end),
                    (50, 200, '{"error": "busy"}'),
                    (50, 200, "[] x"),
                ],
                [(0, 200, full[:-9]), (0, 200, "[{'_id': 'c1'}]"), (50, 200, end)],
                [(0, 200, end)],
            ]
            for poll_id, responses in enumerate(polls):
                rows += [
                    (poll_id, endpoint, *response, STAGING_CURSOR)
                    for response in responses
                ]
        return self.with_ids(rows)


def generate_edge_case_tables(seed=1):
    """Generate edge-case rows for every input table."""
    gen = EdgeCaseGenerator(seed)
    orders, deliveries, events = gen.activity()
    user_keys = [USERS[0]] * 40 + USERS[:-2] * 2
    restaurant_keys = [RESTAURANTS[0]] * 12 + RESTAURANTS * 4
    staged = {
        catalog.STAGED_USERS: [
            (key, gen.text(gen.user()), gen.time()) for key in user_keys
        ],
        catalog.STAGED_RESTAURANTS: [
            (key, gen.text(gen.restaurant()), gen.time()) for key in restaurant_keys
        ],
        catalog.STAGED_COURIERS: [
            (key, gen.text(gen.document(name=gen.random.choice(NAMES))))
            for key in COURIERS * 2
        ],
        catalog.STAGED_ORDERS: orders,
        catalog.STAGED_DELIVERIES: deliveries,
        catalog.STAGED_EVENTS: events,
        catalog.STAGED_ACCOUNTS: [(gen.key(USERS),) for _ in range(60)],
        catalog.STAGED_RANKS: [
            (f"rank {n}", Decimal(n), Decimal(threshold))
            for n, threshold in enumerate(THRESHOLDS)
        ],
    }
    tables = {feed: gen.with_ids(rows) for feed, rows in staged.items()}

    micros = round(STAGING_CURSOR.replace(tzinfo=UTC).timestamp() * 1e6)
    id_feeds = catalog.CORE_CURSOR_FEEDS | {
        feed.name: feed for feed in (catalog.STAGED_ACCOUNTS, catalog.STAGED_EVENTS)
    }
    cursors = {
        name: 2 * len(tables[feed]) + len(name) for name, feed in id_feeds.items()
    }
    cursors |= {feed.name: micros for feed in catalog.DOCUMENT_FEEDS}
    cursors |= {
        catalog.STAGED_COURIERS.name: 20,
        catalog.STAGED_DELIVERIES.name: micros // 10**6,
    }
    cursors |= {"dmx": 1, "DM_users": 2}
    cursor_log = [
        (name, position - lag, STAGING_CURSOR)
        for name, position in cursors.items()
        for lag in (0, 9)
    ]
    return tables | {
        catalog.STAGING_CURSORS: gen.with_ids(cursor_log),
        ORDER_DOCUMENTS: [gen.source_order(number) for number in range(190, 240)],
        EXPORT_LINES: [
            gen.export_line(collection) for collection in ["users", "restaurants"] * 40
        ]
        * 2,
        RESPONSES: gen.responses(),
    }
