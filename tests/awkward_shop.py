"""Generate a small raw zone of mostly edge cases. All names, addresses and corrupt files are synthetic test data.

Values are drawn from short lists, so ties, duplicates and boundary timestamps are common. Keys are skewed: one user,
order, session and product each account for about a third of their table.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

OPS = ["I", "I", "U", "U", "U", "U", "D", "u", "d", None]
USER_STATUSES = [
    "active",
    "active",
    "active",
    "premium",
    "inactive",
    "suspended",
    "Active",
    "active ",
    "",
    None,
]
ORDER_STATUSES = (
    ["completed"] * 5 + ["pending"] * 3 + ["cancelled"] * 2 + ["Completed", "", None]
)
EVENT_TYPES = [
    "view",
    "view",
    "click",
    "click",
    "add_to_cart",
    "add_to_cart",
    "purchase",
    "View",
    "wish",
    None,
]
REFERRERS = [
    "search",
    "search",
    "direct",
    "social",
    "Search",
    "",
    "BUY",
    "START",
    "búsqueda",
    "\U0001f600",
    "￮",
    None,
]
AMOUNTS = [
    "10",
    "19.99",
    "1.005",
    "-1.005",
    "-0.004",
    " 7.50 ",
    "+3",
    "0",
    "99999999.99",
    "99999999.995",
    "1,204.50",
]
BAD_TIMES = [
    None,
    "",
    "n/a",
    "2026",
    "10:00:00",
    "31/03/2026 18:20",
    "2026-02-30",
    "2026-03-12 25:61:00",
    "1769963672",
]
BOUNDARIES = [
    "2026-01-20",
    "2026-02-01",
    "2026-02-15",
    "2026-03-01",
    "2026-03-08",
    "2026-04-01",
    "2026-05-01",
]
FILE_DATES = ["20251230", "20260102", "20260315"]
TIME_OFFSETS = [
    timedelta(seconds=n)
    for n in (0, 0, -1e-6, 1e-6, 20, 60, 300, 600, 1800, 3600, 7200, 86400, -86400)
]
LANDING_DELAYS = [
    timedelta(seconds=n)
    for n in (0, 30, 30, 60, 120, 3600, 7200, 7201, -300, -301, 86400, 9 * 86400)
]


class EdgeCaseShopGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[tuple]]:
        users_load = [self.user(f"u{n}") for n in range(0, 60, 2)]
        events = self.events(900)
        return {
            "users_load": users_load,
            "users_cdc": self.changes(150, lambda _: self.user(self.some("u", 60))),
            "users_reload": users_load[:20]
            + [self.user(f"u{n}") for n in range(45, 70)],
            "orders_load": [self.order(f"o{n}", self.time()) for n in range(0, 200, 2)],
            "orders_cdc": self.changes(500, self.changed_order),
            "order_items": [self.item(n) for n in range(1200)],
            "products": [self.product(n) for n in range(14)],
            "click_events": events,
            "event_files": [self.event_file(n, events) for n in range(25)],
            "cdc_files": list(dict(self.csv_file(n) for n in range(60)).items()),
        }

    def some(self, prefix: str, cardinality: int, nullable: bool = False) -> str | None:
        if nullable and self.random.random() < 0.08:
            return self.pick([None, None, ""])
        return f"{prefix}{self.pick([0, self.random.randrange(cardinality), self.random.randrange(cardinality)])}"

    def time(self) -> datetime:
        return (
            datetime.fromisoformat(self.pick(BOUNDARIES))
            + self.pick(TIME_OFFSETS)
            + self.pick(TIME_OFFSETS[:8])
        )

    def time_text(self, ts: datetime) -> str | None:
        variants = [
            ts.isoformat(),
            ts.isoformat(" "),
            f" {ts.isoformat()}Z ",
            f"{(ts + timedelta(hours=5, minutes=30)).isoformat()}+05:30",
            f"{(ts - timedelta(minutes=30)).isoformat()}-00:30",
            f"{ts:%Y-%m-%d} {ts.hour}:{ts:%M:%S.%f}999",
            f"{ts:%Y-%m-%d}",
        ]
        return self.pick(BAD_TIMES if self.random.random() < 0.08 else variants)

    def user(self, user_id: str) -> tuple:
        mailbox = self.random.randrange(400)
        street = self.random.randrange(300)
        return (
            user_id,
            self.pick(["Ada", "Ada", 'Bo "B", Jr\\', None]),
            self.pick(
                [
                    f"m{mailbox}@mail.invalid",
                    f" M{mailbox}@Mail.Invalid ",
                    " ",
                    None,
                    None,
                ]
            ),
            self.pick(
                [
                    f"{street} Row\nTown",
                    f"m{mailbox}@mail.invalid",
                    "",
                    None,
                    None,
                    None,
                ]
            ),
            self.pick(
                [
                    "2026-01-05",
                    "2026-01-05 00:00:00",
                    "2026-03-31 23:00:00-05:00",
                    "n/a",
                ]
            ),
            self.pick(USER_STATUSES),
        )

    def order(self, order_id: str, ts: datetime) -> tuple:
        order_date = self.time_text(
            self.pick([ts - self.pick(LANDING_DELAYS), ts, self.time()])
        )
        amount = self.pick([*AMOUNTS, "NaN", None])
        return (
            order_id,
            self.some("u", 65, nullable=True),
            order_date,
            amount,
            self.pick(ORDER_STATUSES),
        )

    def changed_order(self, ts: datetime) -> tuple:
        """Generate an order row for the CDC feed, usually with a recurring key and otherwise with a likely new one."""
        known_id = self.some("o", 200)
        new_id = f"n{self.random.randrange(1000)}"
        return self.order(self.pick([known_id, known_id, known_id, new_id]), ts)

    def changes(self, count: int, make_row) -> list[tuple]:
        rows = []
        for row_no in self.random.sample(range(1, 3_000_000), count):
            op, ts = self.pick(OPS), self.time()
            key, *values = make_row(ts)
            if op == "D" and self.pick([True, False]):
                values = [None] * len(values)
            rows.append((op, key, *values, ts, 2 * row_no))
            if self.random.random() < 0.1:
                rows.append((op, key, *values, ts, 2 * row_no + 1))
        return rows

    def item(self, index: int) -> tuple:
        quantity = self.pick([1, 1, 1, 1, 2, 2, 3, 0, -1] * 3 + [None])
        price = self.pick(
            [Decimal("10.00"), Decimal("19.99"), Decimal("0.00")] * 9 + [None]
        )
        return (
            f"i{index}",
            self.some("o", 230),
            self.some("p", 16, nullable=True),
            quantity,
            price,
        )

    def product(self, index: int) -> tuple:
        category = self.pick(["Toys", "Toys", "toys", "Décor", None])
        name = self.pick(["Cup", None])
        price = self.pick([Decimal("5.00"), None])
        return f"p{index}", name, category, price, self.pick([0, 70, None])

    def events(self, count: int) -> list[tuple]:
        rows_by_key = {}
        for _ in range(count):
            event_time = self.time()
            event_id = (
                None
                if self.random.random() < 0.03
                else f"e{self.random.randrange(count * 2)}"
            )
            landed_at = event_time + self.pick(LANDING_DELAYS)
            if self.random.random() < 0.02:
                event_time = event_time.replace(year=self.pick([1969, 2031]))
            rows_by_key[event_id, landed_at] = (
                event_id,
                self.some("u", 25, nullable=True),
                self.pick(EVENT_TYPES),
                self.some("p", 40, nullable=True),
                self.time_text(event_time),
                self.some("s", 200, nullable=True),
                self.pick(["desktop", "desktop", "mobile", "tv", None]),
                self.pick(REFERRERS),
                landed_at,
            )
        distinct_rows = list(rows_by_key.values())
        return distinct_rows + self.random.choices(distinct_rows, k=count // 10)

    def event_file(self, index: int, events: list[tuple]) -> tuple[str, str]:
        columns = [
            "event_id",
            "user_id",
            "event_type",
            "product_id",
            "timestamp",
            "session_id",
            "device",
            "referrer",
        ]
        overrides = [
            {},
            {},
            {"user_id": 17},
            {"device": True},
            {"referrer": 'a}{"b\\', "Event_ID": "x"},
            {
                "context": {"event_id": "inner", "tags": [{"a": {}}, "}"]},
                "score": -1.5e300,
                "flags": [],
            },
        ]
        malformed = [
            "timed out",
            '{"event_id": "cut',
            "[1]",
            "{event_id: 7}",
            ",",
            "}",
            '{"a": NaN}',
            "{'a': 1}",
            "7",
        ]
        content = ""
        for event in self.random.sample(events[:150], self.pick([0, 1, 8, 30])):
            fields = {
                name: value
                for name, value in zip(columns, event)
                if self.random.random() < 0.95
            }
            payload = json.dumps(
                fields | self.pick(overrides), ensure_ascii=self.pick([True, False])
            )
            content += self.pick([payload] * 12 + ["{}", self.pick(malformed)])
            content += self.pick(["", "", " ", "\n", "\r\n", "\n \n"])
        return f"clickstream/2026/03/{index + 1:02d}/07/events-{index}.json.gz", content

    def csv_file(self, index: int) -> tuple[str, str]:
        table = self.pick(["users", "orders"])
        is_full_load = self.random.random() < 0.2
        name = (
            f"LOAD{index:08d}"
            if is_full_load
            else f"{self.pick(FILE_DATES)}-1200{index:02d}000"
        )

        def format_field(value: str | None) -> str:
            value = value or ""
            should_quote = (
                any(char in value for char in '",\n') or self.random.random() < 0.1
            )
            return '"' + value.replace('"', '""') + '"' if should_quote else value

        content = self.pick(["", "", "\n"])
        for _ in range(self.pick([0, 1, 5, 12])):
            values = (
                self.user(self.some("u", 60))
                if table == "users"
                else self.order(self.some("o", 200), self.time())
            )
            values = values if is_full_load else (self.pick(OPS), *values)
            values = self.pick(
                [values] * 8 + [values[:2], (*values, "more\nthan fits")]
            )
            content += ",".join(map(format_field, values)) + self.pick(
                ["\n", "\n", "\n\n"]
            )
        return f"cdc/{table}/{name}{self.pick(['.csv'] * 9 + ['.csv.tmp'])}", self.pick(
            [content, content.rstrip("\n")]
        )
