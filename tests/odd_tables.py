"""Generate a small archive with far more data quality issues than a real one.

All data, including the corrupted text, is synthetic. It has nulls in every column, duplicate rows and keys,
tied timestamps, and skew: one order, seller, customer and product each account for about a third of the rows.
"""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

LISTED_SELLERS = [f"S{i:03d}" for i in range(1, 15)] + ["Sé", "S￮", "S\U0001f600"]
SELLERS = LISTED_SELLERS + ["s001", " S002 ", "S999", "", "NULL"]
STATES = [
    "KA",
    "MH",
    "TN",
    "ka",
    " KA ",
    "NULL",
    "",
    'K"A',
    "K,A",
    "K\nA",
    "K\\",
    "Ünï",
]
ORDERS = [f"O{i:06d}" for i in range(260)] + [
    "O" + "9" * 18,
    "O" + "9" * 19,
    "o000001",
    "O000002 ",
    "O7",
]
BAD_TIMES = [
    "NA",
    "pending",
    "17/03/2025 09:40",
    "2025-02-30 10:00:00",
    "2025-03-04 25:00:00",
    "",
    " ",
]
BAD_INTEGERS = ["two", "1.0", "1e1", "2147483648", "", "٣", "1 2", ":"]
BAD_NUMBERS = ["NA", "NaN", "Infinity", "12,50", "1e999", "12f", "0x10", ".", ""]
FIRST_DAY = datetime(2025, 1, 1)

# Valid timestamps whose UTC month or week can fall outside Python's supported date range.
EXTREME_TIMES = {
    "earliest": "0001-01-01",
    "before year 1": "0001-01-01T00:00:00+05:30",
    "after year 9999": "9999-12-31T23:00:00-05:00",
}

HEADER = (
    "seller_id,seller_state,month,orders,revenue,late_orders,late_rate,avg_review_score"
)
GOOD_LINES = [
    "S001,KA,2024-01-01,3,10.50,1,0.3333333333333333,4.5",
    '"S002","K,""A""","2024-02-29","+4","1.005","0","0","1e0"',
    " S003 , KA , 2024-01-01 , 3 , -1.005 , 1 , .5 , 5. ",
    ',"",NULL,"NULL",,"",NULL,',
    "S004,TN,2024-01-01,9223372036854775807,9999999999.994,0,0,1",
    'S005,"""",2024-01-01,1,1e2,0,0,1',
]
BAD_LINES = [
    "",
    "S001,KA,2024-01-01,3,10.50,1,0.3",
    "S001,KA,2024-01-01,3,10.50,1,0.3,4.5,extra",
    'S001,K"A,2024-01-01,3,10.50,1,0.3,4.5',
    'S001,"KA,2024-01-01,3,10.50,1,0.3,4.5',
    'S001, "KA",2024-01-01,3,10.50,1,0.3,4.5',
    "S001,KA,2023-02-29,3,10.50,1,0.3,4.5",
    "S001,KA,2024-1-1,3,10.50,1,0.3,4.5",
    "S001,KA,2024-01-01,3.0,10.50,1,0.3,4.5",
    "S001,KA,2024-01-01,9223372036854775808,10.50,1,0.3,4.5",
    "S001,KA,2024-01-01,3,9999999999.995,1,0.3,4.5",
    "S001,KA,2024-01-01,3,10.50,null,0.3,4.5",
    "S001,KA,2024-01-01,3,10.50,1,NaN,4.5",
    "S001,KA,2024-01-01,3,10.50,1,0.3,1e999",
]


class _RandomDataGenerator(random.Random):
    def skewed(self, values: list):
        """Return the first value with probability 1/3, otherwise a random value or occasionally null."""
        return (
            values[0] if self.random() < 1 / 3 else self.or_odd(self.choice(values), [])
        )

    def or_odd(self, value, edge_cases: list):
        sample = self.random()
        return (
            None
            if sample < 0.05
            else self.choice(edge_cases) if edge_cases and sample < 0.12 else value
        )

    def moment(self) -> datetime:
        """Return a random timestamp in the first half of 2025, often on the first or last second of a day."""
        return FIRST_DAY + timedelta(
            days=self.randrange(181), seconds=self.choice([0, 0, 9000, 43200, 86399])
        )

    def written(self, ts: datetime) -> str | None:
        local_ts = ts + timedelta(hours=5, minutes=30)
        variants = [
            f"{ts}",
            f"{ts}",
            f"{ts.isoformat()}.250Z",
            f"{local_ts.isoformat()}+05:30",
            f"\t{ts} ",
        ]
        return self.or_odd(self.choice([*variants, f"{ts.date()}"]), BAD_TIMES)

    def sent(self, values: tuple, event_time: datetime) -> list[tuple]:
        """Add a source file and arrival time to a record, sometimes duplicating it or delaying it by months."""
        rows = []
        for _ in range(self.choice([1, 1, 1, 2])):
            day_offset = (event_time - FIRST_DAY).days + self.choice([0, 0, 0, 8, 70])
            arrived_at = FIRST_DAY + timedelta(days=day_offset - day_offset % 5 + 5)
            rows.append(
                (*values, f"{arrived_at:%m%d}_{self.randrange(2)}.csv", arrived_at)
            )
        return rows


def _make_feeds(rng: _RandomDataGenerator) -> dict[str, list[tuple]]:
    sellers, orders, items, reviews = [], [], [], []
    for _ in range(70):
        sellers += rng.sent(
            (rng.skewed(LISTED_SELLERS), rng.skewed(STATES), rng.or_odd("Town", [""])),
            rng.moment(),
        )
    order_defaults = {
        order_id: (rng.moment(), rng.skewed(SELLERS)) for order_id in [*ORDERS, None]
    }
    customer_ids = [f"C{i}" for i in range(60)]
    product_ids = [f"PR{i}" for i in range(400)]
    for _ in range(600):
        order_id = rng.skewed(ORDERS)
        purchased_at, seller_id = (
            order_defaults[order_id]
            if rng.random() < 0.7
            else (rng.moment(), rng.skewed([None, *SELLERS]))
        )
        timestamps = [
            purchased_at,
            purchased_at + timedelta(days=rng.choice([5, 7])),
            purchased_at + timedelta(days=rng.randint(-1, 11)),
        ]
        status = rng.or_odd("delivered", ["shipped", ""])
        orders += rng.sent(
            (
                order_id,
                rng.skewed(customer_ids),
                status,
                *map(rng.written, timestamps),
                seller_id,
            ),
            timestamps[2],
        )
    for _ in range(900):
        order_id = rng.skewed([*ORDERS, "O404404"])
        purchased_at, seller_id = order_defaults.get(order_id, order_defaults[None])
        price = rng.choice(
            [
                "10",
                "0",
                "1.005",
                "0.125",
                " 2.5e1 ",
                "-3.10",
                "990.00",
                f"{rng.uniform(1, 50):.2f}",
            ]
        )
        item = (
            order_id,
            rng.or_odd(rng.choice("123"), BAD_INTEGERS),
            seller_id if rng.random() < 0.7 else rng.skewed(SELLERS),
            (
                rng.skewed(product_ids)
                if seller_id in LISTED_SELLERS[:6]
                else rng.choice(product_ids)
            ),
            rng.or_odd(
                rng.choice(["1", "1", "2", "0", "-1", "+3", " 12\t"]), BAD_INTEGERS
            ),
            rng.or_odd(price, BAD_NUMBERS),
            rng.or_odd(rng.choice(["0.00", "2.675", "-1"]), BAD_NUMBERS),
        )
        items += rng.sent(item, purchased_at)
    for _ in range(500):
        order_id = rng.skewed([*ORDERS, "O404404"])
        reviewed_at = order_defaults.get(order_id, order_defaults[None])[0] + timedelta(
            days=rng.randint(-2, 26)
        )
        score = rng.or_odd(
            rng.choice("12345"), ["0", "10", "-2147483648", *BAD_INTEGERS]
        )
        reviews += rng.sent(
            (
                rng.or_odd(f"RV{rng.randrange(450)}", []),
                order_id,
                score,
                rng.written(reviewed_at),
            ),
            reviewed_at,
        )
    return {
        "feed_sellers": sellers,
        "feed_orders": orders,
        "feed_order_items": items,
        "feed_order_reviews": reviews,
    }


def _make_serving_rows(rng: _RandomDataGenerator) -> list[tuple]:
    months = [date(2022 + index // 12, index % 12 + 1, 1) for index in range(8, 22)] + [
        date(2023, 2, 15)
    ]
    rows = []
    for row_id in rng.sample(range(10_000), 700):
        key = (rng.or_odd(rng.choice(SELLERS), []), rng.or_odd(rng.choice(months), []))
        seller_id, month = (
            (LISTED_SELLERS[0], months[3]) if rng.random() < 1 / 3 else key
        )
        order_count = rng.choice([0, 4, 4, 10, 25])
        late_count = rng.randint(0, order_count // 2)
        loaded_at = datetime(2023, rng.randint(3, 10), 1)
        measures = (
            rng.or_odd(order_count, []),
            rng.or_odd(
                Decimal(
                    rng.choice(
                        [
                            "100.00",
                            "100.00",
                            "0.00",
                            "-5.25",
                            f"{rng.uniform(1, 900):.2f}",
                        ]
                    )
                ),
                [],
            ),
            rng.or_odd(late_count, []),
            rng.or_odd(late_count / max(order_count, 1), [math.nan]),
            rng.or_odd(
                rng.choice([4.0, 5 - 4 * late_count / max(order_count, 1)]),
                [math.nan, math.inf],
            ),
        )
        rows.append(
            (
                row_id,
                seller_id,
                rng.skewed(STATES),
                month,
                *measures,
                f"load_{loaded_at:%m}.csv",
                loaded_at,
            )
        )
    return rows


def _make_stage_lines() -> list[tuple]:
    uploads = [
        {"good.csv": GOOD_LINES, "header_only.csv": []},
        {"same_again.csv": GOOD_LINES, "notes.txt": BAD_LINES, "loud.CSV": BAD_LINES},
        {"load_03.csv": BAD_LINES, "big.csv": GOOD_LINES * 9},
        *(
            {
                f"bad_{i}.csv": [*GOOD_LINES[:i], bad_line, bad_line],
                f"beside_{i}.csv": GOOD_LINES[:1],
            }
            for i, bad_line in enumerate(BAD_LINES)
        ),
        {"last.csv": GOOD_LINES[::-1]},
    ]
    return [
        (file_name, line_no, text, FIRST_DAY + timedelta(days=day_offset))
        for day_offset, files in enumerate(uploads)
        for file_name, records in files.items()
        for line_no, text in enumerate([HEADER, *records], start=1)
    ]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for all six archive tables, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    return {
        **_make_feeds(rng),
        "serving_rows": _make_serving_rows(rng),
        "stage_lines": _make_stage_lines(),
    }
