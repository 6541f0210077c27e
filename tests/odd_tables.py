"""Synthetic input tables for a small retail chain, covering edge cases and malformed rows."""

import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from shelfcast.schemas import INPUT_SCHEMAS
from tests.support import make_arrow_table, month

FAMILIES = [
    "TEA",
    "tea",
    "TEA ",
    'PIPES, 1/2"',
    "two\r\nlines\\",
    "\uff5e",
    "\U0001f35c",
    "",
    None,
]
EDGE_CASE_DATES = [
    None,
    "",
    "2021-02-30",
    "2021-2-3",
    "03/04/2021",
    "2021",
    "0000-01-01",
    " 2021-03-04",
]
EDGE_CASE_AMOUNTS = [None, "", "NA", "NaN", "inf", "-3", "12,50"]
EDGE_CASE_AMOUNTS += [" 7 ", "+5E1", ".5", "1e999", "0.0", "5d"]
NUM_MONTHS = 50
REVISED_MONTHS = [1, 31, 44, 49, 50]


def _random_date_text(rng: random.Random, day: date) -> str | None:
    if rng.random() < 0.03:
        return rng.choice(EDGE_CASE_DATES)
    return day.isoformat() + rng.choice(["", "", "", " 10:00:00", "Tnoon"])


def _random_amount_text(rng: random.Random, amount: float) -> str | None:
    return rng.choice(EDGE_CASE_AMOUNTS) if rng.random() < 0.08 else str(amount)


def _make_sale_row(
    rng: random.Random, month_index: int, store: int | None, family: str | None
) -> tuple:
    day = month(month_index).replace(day=rng.randint(1, 4))
    amount = (store or 1) * (20 + month_index + 3 * (month_index % 12)) + rng.randint(
        0, 40
    ) / 4
    onpromotion = rng.choice(["0", "0", "2", "3.9", "-4", None, "?"])
    return (
        _random_date_text(rng, day),
        store,
        family,
        _random_amount_text(rng, amount),
        onpromotion,
    )


def _make_sales_rows(rng: random.Random) -> list[tuple]:
    sales = []
    for store in (1, 2, 3, 4, 5, 9, None):
        for family in FAMILIES:
            start = rng.choice([0, 0, 0, 9, 30])
            end = rng.choice([NUM_MONTHS] * 3 + [35])
            for month_index in range(start, end):
                n_rows = rng.choice([0, 2, 2, 2, 2, 2, 3, 3]) * (4 if store == 1 else 1)
                sales += [
                    _make_sale_row(rng, month_index, store, family)
                    for _ in range(n_rows)
                ]
    # Add series with zero sales, or with dates entirely before or after the oil quotes.
    sales += [
        (month(month_index).isoformat(), 2, "ZEROS", "0", "0")
        for month_index in range(NUM_MONTHS)
    ]
    sales += [("2020-01-05", store, "EARLY", "4", "0") for store in (0, 3)]
    sales += [(month(NUM_MONTHS - 1).isoformat(), 3, "LATE", "4", "0")]
    rows = [(2**40 + i if i % 50 else None, *sale) for i, sale in enumerate(sales)]
    return rows + rows[::37]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    days = [month(0) + timedelta(days=offset) for offset in range(NUM_MONTHS * 30)]
    received_at = datetime(2024, 3, 1, tzinfo=timezone.utc)
    revisions = [
        (
            i,
            *_make_sale_row(
                rng, rng.choice(REVISED_MONTHS), rng.choice([0, 1, 3, None]), family
            ),
            received_at + timedelta(hours=rng.randint(0, 2)),
        )
        for i, family in enumerate(rng.choices(["TEA", "EARLY", "NEW", None], k=250))
    ]
    trial_errors = [
        1.0,
        2.0,
        2.0,
        5.0,
        8.0,
        None,
        float("nan"),
        float("inf"),
        -float("inf"),
    ]
    trial_params = [
        None,
        [],
        [{"name": "eta", "value": 0.1}, {"name": "eta", "value": None}, None],
    ]
    return {
        "daily_sales": _make_sales_rows(rng),
        "daily_transactions": [
            (
                _random_date_text(rng, day),
                store,
                _random_amount_text(rng, rng.randint(-5, 99) / 2),
            )
            for store in (1, 1, 2, 3, 7, None)
            for day in rng.sample(days, 150)
        ],
        "stores": [
            (1, "Ärna", "North", "web", "3"),
            (1, "Ärna", "North", "web", "3.0"),
            (2, None, "North", "market", "1"),
            (2, 'Brix, "Old"\n', "South", "market", "10"),
            (2, 'Brix, "Old"\n', "South", "market", "9"),
            (3, " ÄRNA ", "south", "kiosk", " 2 "),
            (4, "Brix", "South", "kiosk", "junk"),
            (5, "Colm", "", "kiosk", "2.7"),
            (8, "Colm", "North", None, "2"),
            (None, "Colm", "North", "kiosk", "2"),
        ],
        "oil_quotes": [("2020-03-10", "."), ("2023-11-20", None)]
        + [
            (
                _random_date_text(rng, day),
                _random_amount_text(rng, rng.randint(160, 400) / 4),
            )
            for day in rng.choices(days[75:1400], k=400)
        ],
        "holiday_events": [
            (
                _random_date_text(rng, day),
                rng.choice(["Holiday", "\tWork Day\u00a0", "straße", None]),
                rng.choice(["National", " regional", "LOCAL ", "Other", None]),
                rng.choice(["ärna", "NORTH", "South ", "", None]),
                rng.choice(["Fair", 'a "b"\\\nc', " ", None]),
                rng.choice(
                    ["False", "False", "False", "True", "T", "1", "yes", " true", None]
                ),
            )
            for day in rng.choices(days[::9], k=250)
        ],
        "sales_files": [
            (
                1,
                "a.csv",
                'id,date,store_nbr,family,sales\n1,2020-01-01,1,TEA,4\n2,x,1,TEA,-1\n"\n',
            ),
            (2, "a.csv", '\ufeffsales,family\r\n2.5,"A,B"\r\n\r\n2.5,"A,B"\r\n'),
            (3, "empty.csv", ""),
            (4, "lost.csv", None),
        ],
        "sales_revisions": revisions + revisions[::9],
        "tuning_trials": [
            (
                trial_id,
                "aA b"[trial_id % 4],
                trial_id // 4,
                rng.choice(trial_params),
                rng.choice(trial_errors),
            )
            for trial_id in range(120)
        ]
        + [(500, "failed", 3, None, None)],
        "loss_logs": [(1, '{"loss": [4, 2], "val_loss": []}'), (2, None)],
    }


def write_edge_case_tables(output_dir: Path, **overrides: list[tuple]) -> str:
    """Write the tables as Parquet, applying per-table overrides, and return the directory path."""
    tables = {**make_edge_case_tables(), **overrides}
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
