"""Synthetic input tables for tests, including intentionally malformed values."""

from __future__ import annotations

import random
import uuid
from datetime import date, datetime, time, timedelta
from math import inf, nan
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq

from buyerscope import MODEL_FEATURES, Scaler, SegmentModel
from buyerscope.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
    "array<array<double>>": pa.list_(pa.list_(pa.float64())),
}


class Purchase(NamedTuple):
    purchase_id: int
    customer_id: str | None = "A"
    txn_date: date | None = date(2024, 3, 6)
    product: str | None = "Kettle"
    region: str | None = "North"
    units_purchased: int | None = 1
    unit_price: float | None = 100.0
    booked_at: datetime = datetime(2024, 3, 6, 12)


class Request(NamedTuple):
    request_id: int
    customer_id: str | None = "A"
    monetary: float | None = 0.0
    frequency: int | None = 0
    recency: int | None = 0
    avg_purchase_interval: float | None = 0.0
    customer_lifetime: int | None = 0
    purchase_std_days: float | None = None
    remark: str | None = None
    requested_at: datetime = datetime(2024, 10, 1, 12)


# Four short purchase histories whose features are easy to compute by hand.
FOUR_CUSTOMERS = [
    Purchase(1, "1", date(2024, 1, 6), "Laptop", "North", 4, 1000.0),
    Purchase(2, "1", date(2024, 6, 30), "Monitor", "South", 2, 200.0),
    Purchase(3, "1", date(2024, 12, 7), "Laptop", "North", 1, 900.0),
    Purchase(4, "2", date(2023, 1, 1), "Headphones", "West", 5, 50.0),
    Purchase(5, "3", date(2024, 7, 1), "Tablet", "East", 2, 300.0),
    Purchase(6, "3", date(2024, 7, 1), "Smartphone", "East", 1, 400.0),
    Purchase(7, "4", date(2023, 12, 31), "Monitor", "West", 3, 100.0),
    Purchase(8, "4", date(2024, 12, 31), "Tablet", "North", 1, 500.0),
]

IDENTITY_SCALER = Scaler(MODEL_FEATURES, (0.0,) * 5, (1.0,) * 5)


def recency_model(*recencies: float) -> SegmentModel:
    """Build an unscaled model whose cluster centers differ only in recency."""
    return SegmentModel.of(
        IDENTITY_SCALER, [(recency, 0, 0, 0, 0) for recency in recencies]
    )


def stored(saved_on: date, model: SegmentModel) -> tuple:
    """Convert a model to a ``stored_models`` row."""
    return (
        saved_on,
        model.features,
        model.scaler.means,
        model.scaler.scales,
        model.centers,
    )


def arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table using the declared schema of the named input table."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(", "))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path | str, **tables: list[tuple]) -> str:
    """Append one Parquet file to each named table in ``data_dir``."""
    for name, rows in tables.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table(name, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
        )
    return str(data_dir)


# Near-identical strings. The last two sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "north",
    "North ",
    "Café",
    "Café",
    'a,"b"',
    "a\nb",
    "it's \\",
    "～",
    "\U0001f600",
]

_PRODUCTS = [
    "Kettle",
    "Lamp",
    "Router",
    "Drone",
    "Cable",
    "Sofa",
    "Flat",
    *EDGE_CASE_STRINGS[:8],
]
_REGIONS = ["North", "South", "East", "West", "Ghost town", *EDGE_CASE_STRINGS[:4]]
_BOUNDARY_DAYS = [
    date(2023, 1, 1),
    date(2024, 2, 29),
    date(2024, 6, 30),
    date(2024, 7, 1),
    date(2024, 12, 31),
]
_INVALID_DAYS = [
    None,
    date(1970, 1, 1),
    date(2022, 12, 31),
    date(2025, 1, 1),
    date(2096, 2, 29),
]

_MODELS = {
    date(2023, 4, 3): SegmentModel.of(
        Scaler(
            MODEL_FEATURES,
            (200.0, 6.0, 16000.0, 220.0, 64.0),
            (160.0, 8.0, 32000.0, 200.0, 80.0),
        ),
        [
            (-1, 0, 3, 1, 1),
            (0.5, 0, 0, 0, 0),
            (-0.5, 0, 0, 0, 0),
            (-1, 2, 0.25, 1.5, -0.5),
        ],
    ),
    date(2024, 1, 8): SegmentModel.of(
        Scaler(
            MODEL_FEATURES,
            (186.3, 7.9, 20108.5, 247.1, 71.1),
            (175.0, 13.1, 50892.6, 235.6, 92.1),
        ),
        [
            (-0.8, 1.2, 0.1, 1.3, -0.5),
            (-0.3, -0.4, -0.3, 0.6, 1.4),
            (1.6, -0.5, -0.3, -0.9, -0.5),
            (-0.9, 1.6, 4.7, 1.6, 0),
        ],
    ),
    date(2024, 9, 2): SegmentModel.of(
        Scaler(
            MODEL_FEATURES,
            (211.5, 9.3, 22549.2, 279.5, 64.1),
            (210.2, 16.1, 59302.1, 259.8, 96.0),
        ),
        [
            (1.3, -0.4, -0.3, -0.8, -0.4),
            (-0.8, 0.2, 0.1, 1.2, -0.1),
            (90, 0, 0, 0, 0),
            (-0.3, -0.4, -0.3, 0.5, 1.9),
            (-0.5, -0.4, -0.3, -0.8, -0.4),
            (-1, 15.2, 19.8, 1.6, -0.6),
        ],
    ).reordered(MODEL_FEATURES[::-1]),
}


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate edge-case rows for every input table."""
    rng = random.Random(7)
    purchases = _make_edge_case_purchases(rng)
    positions = [0.0, 1.0, -0.5, 7.0, nan, inf, None]
    demand_lines = [
        (*row[:6], rng.choice(positions) if rng.random() < 0.1 else rng.random())
        for row in purchases[-1500:]
    ]
    return {
        "purchases": _with_duplicates(rng, purchases),
        "demand_lines": _with_duplicates(rng, demand_lines),
        "score_requests": _with_duplicates(rng, _make_edge_case_requests(rng)),
        "till_exports": _make_edge_case_till_exports(),
        "price_bands": [
            ("Kettle", 20.0, 60.0),
            ("Lamp", 15.5, 99.9),
            ("Router", 50.0, 300.0),
            ("Cable", 2.0, 14.0),
            ("Sofa", 900.0, 6000.0),
            ("Flat", 10.0, 10.0),
            ("Never sold", 30.0, 40.0),
            ("", 100.0, 200.0),
            ("Café", 100.0, 900.0),
        ],
        "region_metadata": [
            ("North", 150_000, 55_000),
            ("South", 180_000, 0),
            ("East", 120_000, 42_000),
            ("Ghost town", 0, 10_000),
            ("", -5, -5),
            ("Unvisited", 1_000, 20_000),
        ],
        "stored_models": [
            stored(saved_on, model) for saved_on, model in _MODELS.items()
        ],
        **_make_edge_case_orders(rng),
    }


def _random_date(rng: random.Random) -> date:
    return (
        rng.choice(_BOUNDARY_DAYS)
        if rng.random() < 0.1
        else date(2023, 1, 1) + timedelta(rng.randrange(731))
    )


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 20) + rows[-20:] + [rows[0]] * 50
    rng.shuffle(all_rows)
    return all_rows


def _make_edge_case_purchases(rng: random.Random) -> list[Purchase]:
    customers = [
        *EDGE_CASE_STRINGS,
        "x" * 2000,
        "CUST-99999",
        "CUST-100000",
        *(f"CUST-{n:05d}" for n in range(150)),
    ]
    visits = [
        ("walk-in", date(2024, 3, 5) if n % 2 else _random_date(rng))
        for n in range(14_000)
    ]
    visits += [
        (customer_id, _random_date(rng))
        for customer_id in customers
        for _ in range(rng.choice([1, 1, 2, 2, 3, 5, 9, 14, 30]))
    ]
    rows = []
    for purchase_id, (customer_id, txn_date) in zip(
        rng.sample(range(-200_000, 800_000), len(visits)), visits
    ):
        delay = timedelta(rng.choice([-2, 6, 7, 120]) if rng.random() < 0.15 else 0)
        price = rng.choice(
            [10.0, 5000.0, rng.uniform(10, 900), *[round(rng.uniform(10, 900), 2)] * 12]
        )
        line_item = (
            rng.choice(_PRODUCTS),
            rng.choice(_REGIONS),
            rng.choice([1, 1, 2, 3, 15, 50]),
            price,
        )
        booked_at = datetime.combine(txn_date + delay, rng.choice([time.min, time.max]))
        rows.append(Purchase(purchase_id, customer_id, txn_date, *line_item, booked_at))

    invalid_values = {
        "customer_id": [None],
        "txn_date": _INVALID_DAYS,
        "product": [None],
        "region": [None],
        "units_purchased": [None, 0, -3, 51, 2**62],
        "unit_price": [None, nan, inf, -inf, 0.0, -20.0, 9.99, 5000.01],
    }
    valid_row = Purchase(0, "flawed")
    edge_cases = [
        valid_row._replace(**{column: value})
        for column, values in invalid_values.items()
        for value in values
    ]
    edge_cases += [Purchase(0, None, None, None, None, None, nan)] * 2
    edge_cases += [Purchase(0, f"twin {n}") for n in range(4)] + [
        Purchase(0, "bought twice")
    ] * 2
    edge_cases += [
        Purchase(0, "returner", date(2023, 1, 1) + timedelta(days))
        for days in (0, 180, 361)
    ]
    return rows + [
        row._replace(purchase_id=2**40 + n) for n, row in enumerate(edge_cases)
    ]


def _make_edge_case_requests(rng: random.Random) -> list[Request]:
    customers = [None, *EDGE_CASE_STRINGS, *(f"CUST-{n:05d}" for n in range(30))]
    boundary_timestamps = [
        datetime(2023, 4, 2, 23, 59, 59),
        datetime(2023, 4, 3),
        datetime(2024, 9, 2),
        datetime(1969, 12, 28, 6),
    ]
    rows = [
        Request(
            0,
            rng.choice(customers),
            rng.lognormvariate(9, 1.5),
            rng.randrange(1, 40),
            rng.randrange(700),
            rng.uniform(0, 250),
            rng.randrange(700),
            requested_at=(
                rng.choice(boundary_timestamps)
                if rng.random() < 0.2
                else datetime.combine(_random_date(rng), time(9))
            ),
        )
        for _ in range(300)
    ]
    edge_case_values = {
        "monetary": [None, nan, inf, -inf, -310.4, 2.5e12],
        "frequency": [None, -1, 2**40],
        "recency": [None, -20, 2**31 - 1],
        "avg_purchase_interval": [None, nan, inf],
        "customer_lifetime": [None],
        "purchase_std_days": [nan],
        "remark": ["so, so long " * 500],
    }
    rows += [
        rng.choice(rows)._replace(**{column: value})
        for column, values in edge_case_values.items()
        for value in values
    ]
    equidistant_request = Request(
        0, "tie", 16000.0, 6, 200, 64.0, 220, requested_at=datetime(2023, 5, 1)
    )
    null_features_request = Request(
        0, "blank", None, None, None, None, None, requested_at=datetime(2025, 6, 1)
    )
    rows += [equidistant_request, null_features_request]
    return [
        row._replace(request_id=n)
        for n, row in zip(rng.sample(range(10_000), len(rows)), rows)
    ]


def _make_edge_case_till_exports() -> list[tuple]:
    valid_row = ["42", "2024-03-06", "Kettle", "North", "3", "19.90"]
    variants = [
        [
            "0000000007",
            "0",
            "123456",
            "9" * 18,
            "9" * 19,
            "-12",
            "+12",
            "guest",
            "４２",
            "42\n",
            "\t42",
            "4 2",
        ],
        [
            "2024-03-06 23:59:59",
            "2024-03-06 24:00:00",
            "2024-03-06 10:60:00",
            "2024-03-06T10:00:00",
            "2023-02-29",
        ]
        + [
            "2024-02-29",
            "2024-3-6",
            "2024-13-01",
            "07/03/2024",
            "2022-12-31",
            "0000-01-01",
            "2024-03-06\n",
            "2024",
        ],
        EDGE_CASE_STRINGS,
        EDGE_CASE_STRINGS,
        ["0", "50", "51", "-1", "007", "3.0", "two", "1e1", "8" * 22, "٣"],
        [
            "10",
            "5000.00",
            "5000.01",
            "-35.00",
            "149,90",
            "1e3",
            "NaN",
            "Infinity",
            ".5",
            "5.",
            "9" * 400,
        ],
    ]
    rows = [
        (*valid_row[:field_index], value, *valid_row[field_index + 1 :])
        for field_index, values in enumerate(variants)
        for value in (*values, None, "", "   ", f" {valid_row[field_index]}  ")
    ]
    return [
        (export_id, *row) for export_id, row in enumerate([valid_row, valid_row, *rows])
    ]


def _make_edge_case_orders(rng: random.Random) -> dict[str, list[tuple]]:
    timestamps = [None, datetime(2001, 8, 1, 23, 59), datetime(2002, 1, 1)]
    timestamps += [datetime(1998, month, 1, 1) for month in range(1, 13)]
    quantities = [None, nan, 0.9, 1.0, 2.9, 17.0, 50.0, 50.1]
    lineitem = [
        (rng.randrange(45), rng.choice([None, *range(9)]), rng.choice(quantities))
        for _ in range(400)
    ]
    orders = [
        (key, rng.choice([None, *range(12)]), rng.choice(timestamps))
        for key in range(40)
    ]
    return {
        "orders": [*orders, (99, 3, datetime(1999, 9, 9))],
        "part": list(enumerate([10.0, 5000.0, 901.5, 75.25, 9.99, 5000.5, nan, None])),
        "lineitem": lineitem + lineitem[:30] + [(99, 2, 3.0)] * 5_000,
    }
