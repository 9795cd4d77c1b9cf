"""Generate a small marketplace dataset with data quality problems.

All values are synthetic, and many are deliberately malformed. The generated tables have skewed
keys (one key holds about a third of the rows), nulls, duplicate rows and orphaned foreign keys.
"""

import csv
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starmart.sources.schemas import EXPORTS, FILE_ROW, SOURCES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(3,2)": pa.decimal128(3, 2),
}

_BAD_TIMES = [
    "",
    "soon",
    "2023-02-30 10:15:00",
    "27/03/2023 14:05",
    "2024-01-01 24:00:00",
]
_BAD_NUMBERS = ["", "x", "N/A", "NaN", "84,90", "9" * 24, "1e", "١٢"]
_CITIES = [
    "São Luís",
    "sao luis",
    "SA\u0303O  LUI\u0301S ",
    "Ouro\xa0Fino",
    "ouro fino",
    " ",
    "",
]
_STATES = ["AA", "AA", "BB", "CC", "aa"]
_CATEGORIES = ["casa", "jogos", "livros", "Casa", "roupa", "sem_nome"]
_STATUSES = ["delivered"] * 6 + [
    "created",
    "approved",
    "shipped",
    "canceled",
    "Delivered",
]
_WORDS = (
    "good GOOD bad not very very, ótimo Ótimo não muito péssimo plain box arrived it's 10 "
    'o\u0301timo "quoted" back\\slash 😊 ... \r\n \n N/A'
).split(" ")
_TRANSLATIONS = [
    ("casa", "home"),
    ("jogos", 'games, "toys"'),
    ("casa", "house"),
    ("sem_nome", None),
    ("sem_nome", "late"),
    ("livros", "home"),
    (None, "unsorted"),
]
_LEXICON = [
    ("good", "polar", Decimal("0.60")),
    ("bad", "polar", Decimal("-0.65")),
    ("ótimo", "polar", Decimal("0.85")),
    ("péssimo", "polar", Decimal("-1.00")),
    ("plain", "polar", Decimal("0.10")),
    ("box", "polar", None),
    ("very", "intensifier", None),
    ("muito", "intensifier", Decimal("0.50")),
    ("not", "negator", None),
    ("não", "negator", None),
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate records for all input tables, without the ``file_row`` column."""
    generator = _RandomValueGenerator(seed)
    table_specs = {
        "raw_customers": (generator.customer, 200),
        "raw_sellers": (generator.seller, 60),
        "raw_products": (generator.product, 80),
        "raw_geolocation": (generator.point, 300),
        "raw_orders": (generator.order, 240),
        "raw_order_items": (generator.line, 500),
        "raw_order_payments": (generator.payment, 200),
        "raw_order_reviews": (generator.review, 240),
        "order_updates": (generator.update, 240),
    }
    tables = {
        name: generator.table(row_factory, count)
        for name, (row_factory, count) in table_specs.items()
    }
    tables |= {"category_translation": _TRANSLATIONS, "sentiment_lexicon": _LEXICON}
    return {
        name: [dict(zip(SOURCES[name].columns, row, strict=True)) for row in rows]
        for name, rows in tables.items()
    }


def write(tables: dict[str, list[dict]], output_dir: Path) -> str:
    """Write all input tables as Parquet in reverse ``file_row`` order; omitted tables are empty."""
    output_dir.mkdir(exist_ok=True)
    for name, source in SOURCES.items():
        dtypes = ({FILE_ROW: "bigint"} if source.ordered else {}) | dict(source.columns)
        schema = pa.schema(
            {column: _ARROW_TYPES.get(dtypes[column], pa.string()) for column in dtypes}
        )
        rows = [
            {FILE_ROW: 3 * i + 1} | row for i, row in enumerate(tables.get(name, []))
        ]
        pq.write_table(
            pa.Table.from_pylist(rows[::-1], schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_exports(tables: dict[str, list[dict]], output_dir: Path) -> str:
    """Write the nine export tables as plain CSV files."""
    for name, source in EXPORTS.items():
        with (output_dir / f"{name}.csv").open(
            "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(file, list(source.columns), lineterminator="\n")
            writer.writeheader()
            writer.writerows(tables[name])
    return str(output_dir)


class _RandomValueGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self._update_id = 0

    def table(self, row_factory, count: int) -> list[tuple]:
        rows = [row_factory() for _ in range(count)]
        return rows + self.sample(rows, count // 10)

    def holes(self, *row) -> tuple:
        return tuple(None if self.random() < 0.06 else value for value in row)

    def key(self, prefix: str, cardinality: int) -> str:
        return f"{prefix}{0 if self.random() < 1 / 3 else self.randrange(cardinality)}"

    def number(self, value: int | float) -> str:
        variants = [str(value), f" {value} ", f"0{value}", f"{value}e0", f"{value:.3f}"]
        return self.choice(_BAD_NUMBERS if self.random() < 0.08 else variants)

    def time(self, timestamp: datetime) -> str:
        variants = [f"{timestamp}"] * 4 + [
            timestamp.isoformat(),
            f" {timestamp} ",
            f"{timestamp.date()}",
        ]
        return self.choice(_BAD_TIMES if self.random() < 0.04 else variants)

    def moment(self, days: int = 500) -> datetime:
        return datetime(2024, 9, 30) - timedelta(minutes=37 * self.randrange(days * 39))

    def address(self) -> tuple:
        return (
            self.number(int(self.key("", 45))),
            self.choice(_CITIES),
            self.choice(_STATES),
        )

    def customer(self) -> tuple:
        return self.holes(self.key("c", 90), self.key("u", 60), *self.address())

    def seller(self) -> tuple:
        return self.holes(self.key("s", 25), *self.address())

    def product(self) -> tuple:
        measurements = [
            self.number(self.choice([0, 12, 12.5, 300, 10**15])) for _ in range(4)
        ]
        return self.holes(self.key("p", 40), self.choice(_CATEGORIES), 1, *measurements)

    def point(self) -> tuple:
        prefix = int(self.key("", 40))
        lat = -20 + prefix % 7 * 0.3 + self.random() / 9
        lng = -45 + prefix / 9 + self.random() / 9
        if self.random() < 0.1:
            lat, lng = self.choice(
                [(lng, lat), (float("nan"), lng), (lat, float("inf"))]
            )
        return self.holes(self.number(prefix), lat, lng, *self.address()[1:])

    def order(self) -> tuple:
        purchased_at = self.moment()
        hour_offsets = [
            0,
            self.randint(-2, 30),
            self.randint(0, 90),
            self.randint(-9, 500),
            240,
        ]
        timestamps = [
            self.time(purchased_at + timedelta(hours=offset)) for offset in hour_offsets
        ]
        return self.holes(
            self.key("o", 200), self.key("c", 95), self.choice(_STATUSES), *timestamps
        )

    def line(self) -> tuple:
        ids = (
            self.key("o", 205),
            self.randint(1, 3),
            self.key("p", 43),
            self.key("s", 27),
        )
        cents = [self.choice([0, -150, 1999, self.randrange(50_000)]) for _ in range(2)]
        deadline = self.time(self.moment())
        if self.random() < 0.04:
            cents[0], deadline = 10**18 - 1, self.choice(
                ["0001-01-01", "9999-12-31 23:59:59"]
            )
        return self.holes(*ids, deadline, *[Decimal(n) / 100 for n in cents])

    def payment(self) -> tuple:
        method = self.choice(["card", "card", "voucher", "Card ", "slip"])
        amounts = self.number(self.randint(0, 4)), self.number(
            self.randrange(-999, 99_999) / 1000
        )
        return self.holes(self.key("o", 205), self.randint(1, 2), method, *amounts)

    def review(self) -> tuple:
        title, message = (
            " ".join(self.choices(_WORDS, k=self.randrange(n))) for n in (3, 12)
        )
        ids = self.key("r", 200), self.key("o", 205)
        timestamps = self.time(self.moment()), self.time(self.moment(days=40))
        return self.holes(*ids, self.randint(0, 6), title, message, *timestamps)

    def update(self) -> tuple:
        self._update_id += 1
        return self._update_id, self.moment(days=40).replace(minute=0), *self.order()
