"""Small shop datasets for tests. All IDs, locations, text and malformed lines are synthetic."""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ordermart import schemas
from ordermart.schemas import FieldType, Table

Shop = dict[Table, list[tuple]]

INPUT_TABLES = (
    *schemas.FEEDS,
    schemas.CUSTOMER_UPDATES,
    schemas.ORDER_UPDATES,
    schemas.SELLER_SNAPSHOTS,
    schemas.LANDING_LINES,
    schemas.LANDING_PARENT_LINES,
)

# Small enough to compute expected results by hand. Order o6 has an unknown customer; product p3 has no category.
SMALL_SHOP = {
    schemas.CUSTOMERS: """
        c1,u1,00123,Alba,AA
        c1,u1,00123,Alba,AA
        c2,u1,00124,Alba,AA
        c3,u3,,,
        c4,u4,00125,Brea,BB
    """,
    schemas.SELLERS: "s1,00900,Alba,AA",
    schemas.TRANSLATION: """
        toys,toys
        livros,books
    """,
    schemas.PRODUCTS: """
        p1,toys,20,50,1,100,10,1,5
        p2,livros,,,,,,,
        p3,,20,50,1,100,10,1,5
    """,
    schemas.ORDERS: """
        o1,c1,delivered,2023-01-01 10:00:00,2023-01-02 10:00:00,,2023-01-05 10:00:00,2023-01-05 10:00:00
        o2,c1,canceled,2023-02-01 00:00:00,2023-02-01 10:00:00,,,2023-02-05 10:00:00
        o3,c2,shipped,2023-01-31 23:59:59,2023-02-01 10:00:00,2023-02-05 10:00:00,,2023-02-05 10:00:00
        o4,c3,processing,2023-01-02 10:00:00,2023-01-02 10:00:00,,,2023-01-05 10:00:00
        o5,c3,processing,2023-01-03 10:00:00,2023-01-03 10:00:00,,,2023-01-05 10:00:00
        o6,c9,invoiced,2023-03-01 10:00:00,2023-03-01 10:00:00,,,2023-03-05 10:00:00
    """,
    schemas.ITEMS: """
        o1,1,p1,s1,2023-01-03 10:00:00,10.00,1.00
        o1,2,p2,s1,2023-01-03 10:00:00,20.00,2.00
        o2,1,p1,s1,2023-02-05 10:00:00,30.00,3.00
        o3,1,p3,s1,2023-02-05 10:00:00,40.00,4.00
        o6,1,p2,s1,2023-03-05 10:00:00,50.00,5.00
    """,
    schemas.PAYMENTS: """
        o1,1,credit_card,3,20.00
        o1,2,voucher,3,13.00
        o2,1,credit_card,1,33.00
        o3,1,boleto,1,44.00
        o6,1,credit_card,1,55.00
    """,
    schemas.REVIEWS: "r1,o1,5,,,2023-01-31 10:00:00,2023-02-01 10:00:00",
}

EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\",
        '\\"',
        "#note",
        "null",
        "\t",
    ),
    *(
        "two\nlines",
        "two\r\nlines",
        "return\r",
        "📦",
        "ｚ",
        "é",
        "é",
        "длинный " * 300,
    ),
]
INVALID_TIMESTAMPS = [
    *(
        "",
        "n/a",
        "2023-06",
        "2023-02-30 10:00:00",
        "2023-05-01 24:00:00",
        "2023-05-01 23:59:60",
    ),
    *(
        "0000-01-01 00:00:00",
        "2023-05-01T10:00:00",
        "2023-5-1 10:00:00",
        " 2023-05-01 10:00:00",
    ),
    *(
        "2023-05-01 10:00:00\n",
        "2023-05-01 10:00:00.5",
        "２０２３-05-01 10:00:00",
        "2023-05-01 10:00:00 ",
    ),
    *(
        "13/06/2023 13:15:14",
        "06/13/2023 13:15:14",
        "13/06/2023 13:15:14 late",
        "2023-05-01 10:00:00 by\nhand" * 3,
    ),
]
# Month and year boundaries, a leap day, and daylight saving time gaps and overlaps in New York.
BOUNDARY_TIMESTAMPS = [
    datetime(2023, 1, 31, 23, 59, 59),
    datetime(2023, 2, 1),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 3, 9, 2, 30),
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 12, 31, 23, 59, 59),
    datetime(2024, 1, 1),
    datetime(2024, 2, 29, 12),
    datetime(2024, 8, 15, 9),
    datetime(2024, 10, 2, 9),
]

_PARSERS = {
    FieldType.INT: int,
    FieldType.LONG: int,
    FieldType.MONEY: Decimal,
    FieldType.DATE: date.fromisoformat,
    FieldType.MOMENT: datetime.fromisoformat,
}


def parse_csv_rows(table: Table, text: str) -> list[tuple]:
    """Parse indented, headerless CSV lines into typed rows."""
    records = csv.reader(line.strip() for line in text.strip().splitlines())
    parsers = [_PARSERS.get(field.kind, str) for field in table.fields]
    return [
        tuple(
            parse(value) if value else None
            for parse, value in zip(parsers, row, strict=True)
        )
        for row in records
    ]


def build_small_shop(extra_csv: dict[Table, str] | None = None) -> Shop:
    """Build the ``SMALL_SHOP`` dataset, appending any extra CSV rows given for each table."""
    extra_csv = extra_csv or {}
    return {
        table: parse_csv_rows(table, SMALL_SHOP.get(table, ""))
        + parse_csv_rows(table, extra_csv.get(table, ""))
        for table in INPUT_TABLES
    }


def to_arrow_table(table: Table, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(table.columns, row)) for row in rows], to_arrow_schema(table.schema)
    )


def write(shop: Shop, directory: Path) -> str:
    """Write every input table as Parquet and return the directory. Tables missing from ``shop`` are written empty."""
    for table in INPUT_TABLES:
        pq.write_table(
            to_arrow_table(table, shop.get(table, [])),
            directory / f"{table.name}.parquet",
        )
    return str(directory)


def csv_line(row, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(row)
    return buffer.getvalue().removesuffix("\r\n")


def generate_edge_case_shop(seed: int = 7) -> Shop:
    """Generate a dataset from a small pool of edge-case values, with many ties, duplicates, orphans and hot keys."""
    return _EdgeCaseShopGenerator(seed).tables()


class _EdgeCaseShopGenerator:
    STATUSES = ["delivered"] * 4 + [
        "processing",
        "invoiced",
        "invoiced",
        "shipped",
        "canceled",
        "DELIVERED",
        "x" * 21,
    ]
    AMOUNTS = [
        "0.00",
        "0.01",
        "0.05",
        "10.00",
        "-10.00",
        "10.00",
        "33.33",
        "-0.07",
        "98765432109.87",
    ]
    CITIES = ["Alba"] * 6 + [
        " ALBA ",
        "Álba",
        "Álba",
        "alba  nova",
        "Brea",
        'Brea, "old"',
        "",
        None,
        "x" * 101,
    ]

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> Shop:
        shop = {
            schemas.CUSTOMERS: [self.account(f"c{n % 70}") for n in range(76)],
            schemas.SELLERS: [(f"s{n % 14}", *self.place()) for n in range(1, 17)],
            schemas.TRANSLATION: [
                (name, "same")
                for name in ("toys", "é", "ｚ", "📦", 'a,"b"', "twice", "unused")
            ]
            + [("twice", "again")],
            schemas.PRODUCTS: [self.product(f"p{n % 30}") for n in range(1, 33)],
            schemas.ORDERS: [self.order(f"o{n}") for n in range(240)],
            schemas.ITEMS: list(
                {row[:2]: row for row in (self.item() for _ in range(1200))}.values()
            ),
            schemas.PAYMENTS: list(
                {row[:2]: row for row in (self.payment() for _ in range(500))}.values()
            ),
            schemas.REVIEWS: [self.review(f"r{n % 190}") for n in range(200)],
            schemas.CUSTOMER_UPDATES: [
                (n, *self.account(self.key("c", 74)), *self.logged())
                for n in range(150)
            ],
            schemas.ORDER_UPDATES: [self.order_update(n) for n in range(400)],
            schemas.SELLER_SNAPSHOTS: [self.sighting() for _ in range(120)],
        }
        for rows in shop.values():
            rows += self.random.choices(rows, k=len(rows) // 10 + 1)
            self.random.shuffle(rows)
        landing_feeds = {
            schemas.LANDING_LINES: (
                schemas.ORDERS,
                schemas.ITEMS,
                schemas.PAYMENTS,
                schemas.REVIEWS,
                schemas.SELLERS,
            ),
            schemas.LANDING_PARENT_LINES: (
                schemas.CUSTOMERS,
                schemas.SELLERS,
                schemas.PRODUCTS,
            ),
        }
        return shop | {
            table: self.landing_lines(shop, feeds)
            for table, feeds in landing_feeds.items()
        }

    def key(self, prefix: str, cardinality: int) -> str:
        """Return a random ID, skewed so that about a third of calls return the same hot key."""
        return f"{prefix}{0 if self.random.random() < 1 / 3 else self.random.randrange(cardinality)}"

    def moment(self) -> datetime:
        return self.pick(BOUNDARY_TIMESTAMPS) + timedelta(
            days=self.pick([0, 0, 0, 1, 2, 30, 90])
        )

    def time(self, timestamp: datetime, optional: bool = False) -> str | None:
        invalid_or_null = self.pick([None] * 20 * optional + INVALID_TIMESTAMPS)
        return (
            invalid_or_null
            if self.random.random() < (0.15 if optional else 0.07)
            else timestamp.isoformat(" ")
        )

    def later(self, timestamp: datetime, optional: bool = False) -> str | None:
        shifted = [
            timestamp + timedelta(hours=hours)
            for hours in (-30, -1, 0, 1, 24, 100, 240, 900)
        ]
        extremes = [datetime(1, 1, 1), datetime(1582, 10, 10), datetime(9999, 12, 31)]
        return self.time(self.pick(shifted * 6 + extremes), optional)

    def money(self) -> Decimal:
        return Decimal(self.pick(self.AMOUNTS))

    def place(self) -> tuple:
        zip_codes = [
            "01234",
            "1234",
            " 1234 ",
            "99999",
            "5",
            "123456",
            "12a",
            "",
            None,
            "1" * 11,
        ]
        return (
            self.pick(zip_codes),
            self.pick(self.CITIES),
            self.pick(["AA", "AA", "BB", "aa ", "É", "", None, "unknown"]),
        )

    def account(self, customer_id: str) -> tuple:
        return (
            customer_id,
            self.pick("uuuc") + str(self.random.randrange(150)),
            *self.place(),
        )

    def product(self, product_id: str) -> tuple:
        category = self.pick(
            ["toys", "é", "ｚ", "📦", 'a,"b"'] * 3 + ["twice", "TOYS", "", None]
        )
        return (
            product_id,
            category,
            *(self.pick([None, 0, -1, 1, 2, 30, 500, 2**31 - 1]) for _ in range(7)),
        )

    def order(self, order_id: str) -> tuple:
        purchased_at = self.moment()
        milestones = [self.later(purchased_at, optional=True) for _ in range(3)]
        return (
            order_id,
            self.key("c", 78),
            self.pick(self.STATUSES),
            self.time(purchased_at),
            *milestones,
            self.later(purchased_at),
        )

    def item(self) -> tuple:
        order_id = self.key("o", 250)
        line_number = (
            self.random.randrange(-(2**20), 2**20)
            if order_id == "o0"
            else self.random.randint(1, 8)
        )
        product_id = f"p{self.random.randrange(32)}"
        return (
            order_id,
            line_number,
            product_id,
            self.key("s", 15),
            self.later(self.moment()),
            self.money(),
            self.money(),
        )

    def payment(self) -> tuple:
        order_id = self.key("o", 250)
        sequence_number = self.random.randint(1, 1000 if order_id == "o0" else 3)
        payment_type = self.pick(
            ["credit_card", "credit_card", "voucher", "VOUCHER", "voucher "]
        )
        return (
            order_id,
            sequence_number,
            payment_type,
            self.pick([-1, 0, 1, 1, 3, 7]),
            self.money(),
        )

    def review(self, review_id: str) -> tuple:
        texts = [self.pick([None, None, *EDGE_CASE_STRINGS]) for _ in range(2)]
        created_at = self.moment()
        score = self.pick([-1, 0, 1, 2, 3, 4, 5, 5, 10])
        return (
            review_id,
            self.key("o", 250),
            score,
            *texts,
            self.time(created_at),
            self.later(created_at, optional=True),
        )

    def logged(self, changed_at: datetime | None = None) -> tuple:
        changed_at = changed_at or self.moment()
        return changed_at, changed_at + timedelta(
            seconds=self.pick([0, 5, 86400, 86401, 10**7])
        )

    def order_update(self, update_id: int) -> tuple:
        near_export_time = datetime(2025, 1, 1) + timedelta(
            hours=self.pick([-121, -1, 0, 0, 1, 119, 120, 121, 240])
        )
        timestamps = self.logged(self.pick([near_export_time] * 4 + [None]))
        order_id = self.pick([self.key("o", 60), f"new{self.random.randrange(30)}"])
        return (
            update_id,
            order_id,
            self.key("c", 78),
            self.pick(self.STATUSES),
            *timestamps,
        )

    def sighting(self) -> tuple:
        location = self.pick(
            [("1", "Alba", "AA")] * 5
            + [("1", None, "AA"), (None, None, None), ("1", "", "AA")]
        )
        return (
            f"s{self.random.randrange(2, 18)}",
            *location,
            date(2023, self.pick([1, 2, 4, 7, 10, 12]), 1),
        )

    def landing_lines(self, shop: Shop, feeds: tuple[Table, ...]) -> list[tuple]:
        lines = []
        for feed in feeds:
            first_batch, overlapping_batch = (
                list(map(self.line, shop[feed][:150])) for _ in range(2)
            )
            files = {
                "first": first_batch,
                "overlapping": overlapping_batch,
                "resent": first_batch,
                "reversed": first_batch[::-1],
            }
            for name, records in files.items():
                file_lines = [csv_line(feed.columns), *records, csv_line(feed.columns)]
                lines += [
                    (f"{feed.name}_{name}.csv", n, feed.name, text)
                    for n, text in enumerate(file_lines, start=1)
                ]
        return lines

    def line(self, row: tuple) -> str:
        values = list(row)
        if self.random.random() < 0.3:
            edge_case_values = [
                "",
                "x" * 33,
                "1,5",
                "1.234",
                "1.",
                "+1",
                " 1",
                "007",
                "-0",
                "1.5",
                "1" * 10,
                "1" * 17,
                "٣",
            ]
            values[self.random.randrange(len(values))] = self.pick(edge_case_values)
        text = (
            csv_line(values, self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
            .replace("\n", " ")
            .replace("\r", " ")
        )
        return self.pick(
            [text] * 30
            + ["", text + ",", text + '"', '"' + text, text[:9], " " + text, text + "x"]
        )
