"""Small synthetic tables of edge-case test data.

They cover nulls in every nullable column, duplicate rows, orphaned foreign keys, key skew (one
customer and one order with a third of the rows), strings that need quoting or resemble keywords, and
timestamps that fall on filter boundaries or in a DST gap of the test session's time zone.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillscope.sources import catalog
from tillscope.sources.tables import Table

ARROW_TYPES_BY_SQL_TYPE = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

TEXTS = [
    None,
    "",
    " ",
    " padded ",
    "NA",
    "null",
    "all",
    "All",
    "007",
    "b",
    "B",
    "Café",
    "Ωmega",
    "～ wide",
    "\U0001f355 astral",
    'a 7" frame',
    '"',
    "comma, here",
    "tab\there",
    "back\\",
    'back\\"quote',
    "two\nlines",
    "two\r\nlines",
    "return\r",
    "#hash",
]

TIMES = [
    datetime(2023, 1, 1),
    datetime(2022, 12, 31, 23, 59, 59, 999999),
    datetime(2023, 1, 31, 23),
    datetime(2023, 2, 1, 1),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 12, 1),
    datetime(2023, 12, 1, 0, 0, 1),
    datetime(2024, 1, 1),
    datetime(2024, 2, 29, 12),
    datetime(2024, 3, 10, 2, 15),
    datetime(2024, 6, 28, 23, 59, 59),
    datetime(2024, 6, 29),
    datetime(2024, 7, 4, 2, 45),
    datetime(2024, 12, 31, 2, 45),
]

PRICES = [0.1, 0.2, 0.0001, 1.005, 2.5, 19.99, 19.99, 250.0, 2300.75]
EDGE_CASE_PRICES = [None, 0.0, -19.99, 1234567.8912]


def write_table(
    folder: Path, table: Table, rows: list[tuple], part_name: str | None = None
) -> None:
    """Write rows to NAME.parquet, or to a part file in that directory if `part_name` is given."""
    schema = pa.schema(
        (name, ARROW_TYPES_BY_SQL_TYPE[sql_type])
        for name, sql_type in table.columns.items()
    )
    path = folder / f"{table.name}.parquet"
    if part_name:
        path = path / f"{part_name}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every catalog table, keyed by table name."""
    generator = _TableGenerator(seed)
    return {table.name: getattr(generator, table.name)() for table in catalog.TABLES}


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    rows_by_table = generate_edge_case_tables(seed)
    for table in catalog.TABLES:
        write_table(folder, table, rows_by_table[table.name])


class _TableGenerator(random.Random):
    def mostly(self, typical_values, edge_cases, edge_case_rate=0.15):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else typical_values
        )

    def time(self) -> datetime:
        random_time = datetime(2022, 6, 1) + timedelta(
            minutes=self.randrange(900 * 24 * 60)
        )
        return self.mostly([random_time], TIMES, 0.3)

    def load_date(self, event_time: datetime) -> date:
        return event_time.date() + timedelta(
            days=self.mostly([1], [-1, 0, 2, 200, 700], 0.3)
        )

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.sample(rows, len(rows) // 10)
        self.shuffle(rows)
        return rows

    def retail_lines(self) -> list[tuple]:
        products = [
            "MOONFERN MUG OCHRE",
            "MOONFERN MUG TEAL",
            "WOOLCOMET DOOR HOOK OCHRE",
            "LAMP",
        ]
        countries = [
            "Eldmark",
            "Eldmark",
            "Norvessa",
            "Côte Vermeil",
            "São Brelo",
            "ELDMARK",
        ]
        customer_ids = ["000417"] * 30 + [f"{i:03d}" for i in range(45)] + ["7"]
        rows = []
        for invoice_no in range(300):
            customer_id = self.mostly(customer_ids, TEXTS + [None] * 10)
            invoice_time = self.time()
            for _ in range(self.randint(1, 4)):
                sold_at = self.mostly([invoice_time], [self.time()], 0.05)
                quantity = self.mostly([1, 2, 3, 12], [None, 0, -1, -3])
                quantity, price = self.mostly(
                    [(quantity, self.mostly(PRICES, EDGE_CASE_PRICES))],
                    [(3_000_000_000, 0.0001)],
                    0.003,
                )
                rows.append(
                    (
                        f"{invoice_no}",
                        self.mostly(products, TEXTS, 0.3),
                        quantity,
                        sold_at,
                        price,
                    )
                    + (
                        customer_id,
                        self.mostly(countries, TEXTS),
                        self.load_date(sold_at),
                    )
                )
        return self.with_repeats(rows)

    def internet_sales(self) -> list[tuple]:
        rows = []
        for order_no in range(300):
            customer_key = self.mostly([1] * 30 + list(range(60)), [None, 999], 0.06)
            order_time = self.time()
            for line_no in range(1, self.randint(2, 4)):
                date_key = self.mostly([int(f"{order_time:%Y%m%d}")], [-1], 0.04)
                amounts = tuple(
                    self.mostly(PRICES, EDGE_CASE_PRICES, 0.08) for _ in range(3)
                )
                rows.append(
                    (
                        f"SO{order_no}",
                        line_no,
                        customer_key,
                        self.randrange(22),
                        date_key,
                    )
                    + (
                        self.mostly([order_time], [None], 0.08),
                        *amounts,
                        self.load_date(order_time),
                    )
                )
        null_date_row = (
            "SO-A",
            1,
            60,
            1,
            20230101,
            None,
            5.0,
            1.0,
            1.0,
            date(2023, 1, 2),
        )
        null_amount_row = (
            "SO-B",
            1,
            61,
            1,
            20230101,
            TIMES[0],
            None,
            1.0,
            1.0,
            date(2024, 7, 1),
        )
        return self.with_repeats([*rows, null_date_row, null_amount_row])

    def dim_customer(self) -> list[tuple]:
        geo_keys = {key: self.mostly(range(8), [None, 99]) for key in range(65)} | {
            1: 0,
            60: 0,
            61: 1,
        }
        return [
            (key, geo_key, self.choice(TEXTS), self.choice(TEXTS))
            for key, geo_key in geo_keys.items()
        ]

    def dim_geography(self) -> list[tuple]:
        names = ["Eldmark", "Eldmark", "eldmark", "Norvessa", "all", "", None, "Ωmega"]
        return [
            (key, *self.choices(TEXTS, k=3), name) for key, name in enumerate(names)
        ]

    def dim_product(self) -> list[tuple]:
        return [
            (
                key,
                self.mostly(range(4), [None, 9]),
                self.mostly(["Bike", "Bell"], TEXTS[:6], 0.5),
            )
            for key in range(20)
        ]

    def dim_subcategory(self) -> list[tuple]:
        return [(0, "Road"), (1, "Road"), (2, None), (3, "")]

    def dim_date(self) -> list[tuple]:
        days = (datetime(2022, 7, 1) + timedelta(days=n) for n in range(950))
        return [(int(f"{day:%Y%m%d}"), day) for day in days]

    def pizza_order_details(self) -> list[tuple]:
        pizza_ids = [f"p{i}" for i in range(28)]
        rows = [
            (
                self.mostly(range(330), [5], 0.33),
                self.mostly(
                    pizza_ids[:4] * 8 + pizza_ids, [None, "", "P1", "p1 "], 0.06
                ),
                self.mostly([1, 1, 2], [None, 0, -1, 21]),
            )
            for _ in range(1000)
        ]
        return self.with_repeats(rows)

    def pizza_orders(self) -> list[tuple]:
        invalid_times = [
            None,
            "",
            "24:00:00",
            "12:60:00",
            "9:05:00",
            "18:05",
            "12:00:00\n",
            " 12:00:00",
        ]
        valid_times = ["00:00:00", "02:30:00", "12:15:09", "18:05:00", "23:59:59"]
        order_dates = [
            date(2024, 3, 1),
            date(2024, 3, 10),
            date(2024, 8, 30),
            date(2024, 9, 6),
        ]
        order_dates += [date(2024, 2, 29), date(2024, 12, 30)]
        return [
            (
                order_id,
                self.mostly(order_dates, [None], 0.06),
                self.mostly(valid_times, invalid_times),
            )
            for order_id in range(3, 320)
        ]

    def pizzas(self) -> list[tuple]:
        return [
            (
                f"p{i}",
                self.mostly([f"t{i // 2}"], [None, "lost"], 0.1),
                self.mostly(["S", "M", "L"], [None, "", "s"]),
                self.mostly(PRICES, [None, 0.0]),
            )
            for i in range(28)
        ]

    def pizza_types(self) -> list[tuple]:
        categories = ["Garden", "Classic", "Garden", "All", None, "", "garden", "Crème"]
        names = ["Twin", "Twin", None, *TEXTS[10:21]]
        return [
            (f"t{i}", name, categories[i % len(categories)])
            for i, name in enumerate(names)
        ]

    def churn_features(self) -> list[tuple]:
        invalid_dates = [
            None,
            "",
            "2023-02-30",
            "2023-2-3",
            "2023-02-03 ",
            "2023-02-03\n",
            "0000-01-01",
        ]
        snapshots = []
        for _ in range(400):
            recency = self.randrange(600)
            churn = self.mostly([int(self.random() < recency / 600)], [None], 0.3)
            channels = ["web", "Web", "app", ""] + (["kiosk"] if churn is None else [])
            numeric_features = (
                self.mostly([recency], [None, 0, 1000, 1001, -1], 0.1),
                self.mostly(range(1, 9), [None, 0, 1000], 0.1),
                self.mostly(PRICES, [None, 1.0, 50000.0, 50000.01], 0.1),
                self.mostly(range(900), [None, 1001], 0.1),
                self.mostly([30000.0, 45000.5], [None]),
            )
            snapshots.append(
                (
                    self.mostly(range(150), [7], 0.33),
                    self.mostly([f"{self.time():%F}"], invalid_dates),
                )
                + (
                    *numeric_features,
                    self.mostly(["Care", "Trades"], TEXTS),
                    self.mostly(channels, [None]),
                )
                + (churn,)
            )
        return [
            (row_id, *row)
            for row_id, row in enumerate(self.with_repeats(snapshots), start=1)
        ]
