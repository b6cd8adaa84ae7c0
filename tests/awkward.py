"""Small extracts made up mostly of edge-case rows. All names, addresses and malformed texts are synthetic."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.sources.extracts import SCHEMAS, extract_path

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Few distinct ids, to force duplicate keys; 9 and 10 sort differently as strings and as numbers.
IDS = [1, 1, 1, 2, 2, 9, 10, -1, 2**62, None]
DATES = [
    *[
        "2024-01-31",
        "2024-02-01",
        "2024-02-29",
        "2024-04-30",
        "2024-11-20",
        "2024-12-02",
        "2024-12-05",
    ]
    * 3,
    *[
        " 2024-02-01\t",
        "2024-02-01 00:00:00",
        "2024-01-31T23:30:00-06:00",
        "2024-02-01T00:10:00.000001+05:30",
    ],
    *[
        "2024-03-01 02:10:00 ",
        "2024-12-31T23:59:59.999999Z",
        "1969-12-31 23:59:59.5",
        "1970-01-01",
    ],
    *[
        "2024-02-30",
        "2024-2-1",
        "2024",
        "3/7/2024",
        "2024-02-01 24:00:00",
        "2024-02-01Z",
        'so, "soon"',
        "a\nb",
        None,
    ],
]
QUANTITIES = [
    *"1122347",
    "11",
    "04",
    " 3",
    "+2",
    "0",
    "-1",
    "2.5",
    "1,200",
    "2147483647",
    "2147483648",
    "٣",
    None,
]
JSON_NUMBERS = [
    0,
    0,
    1,
    1,
    1,
    2,
    3,
    12,
    -1,
    2**31 - 1,
    -(2**31),
    2**31,
    "3",
    2.5,
    True,
    None,
    [1],
    {"n": 1},
]
MALFORMED_JSON = [
    None,
    "",
    "{}",
    "ping ✓",
    "[1]",
    '"text"',
    "7",
    '{"quantity":1} trailing',
    '{"quantity":1,"store_i',
]
MALFORMED_JSON += [
    '{"quantity":1},"x":2',
    '{"quantity":1},"_body":{"quantity":9}',
    '{"quantity":1}] [',
]
TEXTS = ["a", "a", "a", "A", " a", "é", "É", "", "😀", "～", "MASKED st", None]
COUNTRIES = ["USA", "USA", "Canada", "Mexico", "usa", "Canada ", "*", None]
REGIONS = ["North", "South", "north", None]
PRICES = [1.0, 1.0, 1.0, 2.5, 0.1, 0.0, -3.0, None]
SNAPSHOTS = [datetime(2024, month, 1, 2, 10, tzinfo=UTC) for month in (1, 3, 7, 2, 12)]


def to_arrow(name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table for the named extract. Row values must follow the schema's column order."""
    schema = pa.schema(
        (column, ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_extracts(
    output_dir: Path, rows_by_name: Mapping[str, Sequence[tuple]]
) -> str:
    """Write all extracts as Parquet; those missing from ``rows_by_name`` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            to_arrow(name, rows_by_name.get(name, [])),
            extract_path(str(output_dir), name),
        )
    return str(output_dir)


def tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    pick = rng.choice
    pos_files = [
        "transactions_202401.csv",
        "transactions_202407.csv",
        "transactions_202412 [late] 100%.csv",
    ]
    names = [
        'The "Old" Mill',
        "Jars, Tins & Co",
        "Hall\nUnit 4",
        " Kiosk 9\\B ",
        "007",
        None,
    ]
    days = [date(2024, 1, 29) + timedelta(n) for n in (0, 1, 2, 3, 3, 5, 9, 10, 31)]
    return {
        "pos_transactions": [
            (
                pick(DATES),
                pick(IDS),
                pick(IDS),
                pick([*IDS, 5, 6]),
                pick(QUANTITIES),
                pick(pos_files),
            )
            for _ in range(1500)
        ],
        "product_returns": [
            (pick(DATES), pick([*IDS, 7]), pick(IDS), pick(QUANTITIES))
            for _ in range(300)
        ]
        + [(None,) * 4] * 2,
        "stores": [
            (
                store,
                pick(IDS),
                pick("XY"),
                pick(names),
                "c",
                "s",
                pick(COUNTRIES),
                pick([0, 9, 10, None]),
                1,
                "s.csv",
            )
            for store in (1, 1, 1, 2, 2, 10, 10, 2**62, None, None)
        ],
        "sales_regions": [
            (pick(IDS), pick(REGIONS), pick(names), pick(["r1.csv", "r2.csv"]))
            for _ in range(12)
        ],
        "calendar_days": [
            (day, pick(["c1.csv", "c2.csv"])) for day in (*days, None, None)
        ],
        "order_messages": _random_messages(rng, _random_order),
        "inventory_messages": _random_messages(rng, _random_inventory_reading),
        "customer_docs": [
            (
                f"c{n}",
                pick(SNAPSHOTS),
                pick([*IDS, *range(20, 60)]),
                pick(TEXTS),
                pick(TEXTS),
                pick(TEXTS),
            )
            + (
                pick(["x", "x", "X ", "y"]),
                "s",
                pick(COUNTRIES),
                "M",
                pick("lllh"),
                pick([*"GGGG", None]),
                pick(TEXTS),
            )
            for n in range(130)
        ],
        "product_docs": [
            (
                f"p{n}",
                pick(SNAPSHOTS),
                pick([*IDS, 7, 8]),
                pick(TEXTS),
                pick(PRICES),
                pick(PRICES),
                pick(TEXTS),
            )
            for n in range(60)
        ]
        + [
            (f"nan{n}", snapshot_ts, 6, "unpriced", math.nan, 1.0, None)
            for n, snapshot_ts in enumerate(SNAPSHOTS)
        ],
        "reader_grants": _grants(rng),
        "catalog_tags": _tags(rng),
        "run_events": _random_events(rng),
    }


def _random_order(rng: random.Random) -> dict:
    ids = {
        name: rng.choice([*IDS, "1"])
        for name in ("product_id", "customer_id", "store_id")
    }
    dates = {
        "transaction_date": rng.choice([*DATES, "", 20240201]),
        "stock_date": rng.choice(DATES),
    }
    return {
        **dates,
        **ids,
        "quantity": rng.choice(JSON_NUMBERS),
        "order_id": rng.choice([*"abcdA", 5]),
        "Quantity": 1,
    }


def _random_inventory_reading(rng: random.Random) -> dict:
    dates = {"inventory_date": rng.choice(DATES), "stock_date": rng.choice(DATES)}
    counts = {
        name: rng.choice(JSON_NUMBERS) for name in ("stock_on_hand", "reorder_flag")
    }
    return {
        **dates,
        "store_id": rng.choice(IDS),
        "product_id": rng.choice(IDS),
        **counts,
    }


def _random_messages(rng: random.Random, make_payload) -> list[tuple]:
    messages = []
    for partition, start_offset in ((0, 0), (1, 2**20 - 100), (2, 2**40)):
        for offset in sorted(rng.sample(range(start_offset, start_offset + 260), 230)):
            fields = {
                name: value
                for name, value in make_payload(rng).items()
                if rng.random() > 0.05
            }
            text = (
                rng.choice(MALFORMED_JSON)
                if rng.random() < 0.08
                else json.dumps(fields, ensure_ascii=False)
            )
            sent_at = datetime(2024, 1, 29, tzinfo=UTC) + timedelta(
                rng.randrange(20) / 2, 0, rng.choice([0, 0, 1])
            )
            messages.append(
                (
                    offset,
                    partition,
                    sent_at,
                    rng.choice([b"k", "ü".encode(), None]),
                    text and text.encode(),
                )
            )
    rng.shuffle(messages)
    return messages


def _grants(rng: random.Random) -> list[tuple]:
    values = {
        "group": [
            "Admin",
            "admin",
            "Data_Compliance",
            "pipeline_service_principals",
            "USA",
        ],
        "country": [country for country in COUNTRIES if country] + ["Admin"],
        "region": ["North", "South"],
    }
    fixed_grants = [
        ("admin", "group", "Admin"),
        ("admin", "region", "North"),
        ("etl", "group", "pipeline_service_principals"),
        ("etl", "country", "USA"),
        ("compliance", "group", "Data_Compliance"),
        ("compliance", "country", "USA"),
        *[
            ("ca", "country", "Canada"),
            ("manager", "region", "North"),
            ("manager", "region", "South"),
        ]
        * 2,
        ("CA", "group", "Admin"),
    ]
    random_grants = [
        (f"r{rng.randrange(12)}", kind, rng.choice(values[kind]))
        for kind in list(values) * 9
    ]
    return [
        (f"{user}@example.com", kind, value)
        for user, kind, value in fixed_grants + random_grants
    ]


def _tags(rng: random.Random) -> list[tuple]:
    pick = rng.choice
    table_names = [
        "t1",
        "t2",
        "t3",
        "event_log_1",
        "event-log",
        "xxmaterialization",
        "Event_log",
    ]
    assignments = [
        *[
            ("classification", value)
            for value in ("PII", "pii", "PII ", "Public", "", None)
        ],
        *[("data_country", value) for value in ("USA", "Mars", None)],
        *[("owner_team", value) for value in ("Analytics", "", "MISSING", None)],
        *[("data_sensitivity", value) for value in ("low", "High", None)],
        *[("cost_center", "x"), (None, None), (None, "PII")],
    ]
    retail_tags = [
        ("silver", "silver_customers", "customer_address", "classification", "PII"),
        ("silver", "silver_customers", "__end_at", "classification", "PII"),
        ("silver", "silver_customers", "no_such_column", "classification", "PII"),
        ("silver", "silver_customers", "FIRST_NAME", "classification", "PII"),
        ("silver", "silver_customers", None, "classification", "PII"),
        ("gold", "dim_customers", None, "data_country", None),
        ("gold", "dim_customers", "customer_country", "data_country", "Mars"),
        ("gold", "dim_customers", "customer_country", "classification", "PII"),
        ("gold", "dim_stores", "store_country", "data_country", "USA"),
    ]
    other_catalog_tags = [
        (
            pick("uv"),
            pick(["gold", "gold", "silver", "Gold"]),
            pick(table_names),
            pick([None, None, "a", "b"]),
        )
        + pick(assignments)
        for _ in range(300)
    ]
    return [("retail", *tag) for tag in retail_tags * 2] + other_catalog_tags


def _random_events(rng: random.Random) -> list[tuple]:
    pick = rng.choice
    datasets = [f"{catalog}.gold.t{n}" for catalog in "uv" for n in range(1, 30)]
    chain = ["retail.gold.dim_customers", *(f"chain.gold.t{n}" for n in range(15))]
    details = [
        ("flow_definition", {"output_dataset": b, "input_datasets": [a]})
        for a, b in zip(chain, chain[1:])
    ]
    for _ in range(70):
        inputs = [pick([*datasets, None, 5]) for _ in range(rng.randrange(3))]
        details += [
            (
                "flow_definition",
                {
                    "output_dataset": pick([*datasets, None, 5]),
                    "input_datasets": inputs,
                },
            ),
            (
                "flow_progress",
                {
                    "metrics": {
                        "num_output_rows": pick(
                            [5, "7", -2, 2**40, 2**63, 1.5, "n/a", True]
                        )
                    }
                },
            ),
            (
                "pipeline_state_change",
                {
                    "state": pick(
                        ["INITIALIZING", "COMPLETED", "FAILED", "CANCELED", "failed"]
                    )
                },
            ),
        ]
    events = []
    for i, (event_type, body) in enumerate(details):
        text = json.dumps({event_type: body})
        if i >= len(chain):
            event_type, text = pick(
                [(event_type, text)] * 9
                + [("user_action", text), (event_type, text[:-1]), (event_type, None)]
            )
        event_time = datetime(2024, 5, 1, tzinfo=UTC) + timedelta(
            rng.randrange(12) / 4, 0, pick([0, 0, 250])
        )
        events.append((1000 - i, pick("aaabc"), event_time, event_type, text))
    return [*events, (0, "silent", SNAPSHOTS[0], "user_action", None)]
