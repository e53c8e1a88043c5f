"""Small test datasets. All ids, phone numbers and messages are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from math import inf, isfinite, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidelog import schemas
from tidelog.functions.times import DAY_MS, HOUR_MS, utc_millis
from tidelog.session import create_local_dataframe

_STAGED_COLUMNS = [
    name
    for name in schemas.VISITS.columns
    if name not in ("is_fraud", "sync_mechanism")
]
IMPORTS_SCHEMA = StructType(
    [
        StructField("row_no", LongType()),
        *(StructField(name, StringType()) for name in _STAGED_COLUMNS),
    ]
).add("remark", StringType())

SCHEMAS = {
    "visits": schemas.SOURCE_VISITS.schema,
    "visit_log": schemas.VISIT_LOG,
    "visit_changes": schemas.FEED_MESSAGES,
    "visit_deletes": schemas.VISIT_DELETES,
    "visit_imports": IMPORTS_SCHEMA,
    "app_users": schemas.APP_USERS,
    "stores": schemas.STORES,
    "branches": schemas.BRANCHES,
    "cashiers": schemas.CASHIERS,
    "sync_watermarks": schemas.SYNC_WATERMARKS,
    "sync_runs": schemas.SYNC_RUNS,
}

JANUARY, FEBRUARY, MARCH = (utc_millis(f"2025-0{month}-10") for month in (1, 2, 3))
WATERMARK_MS = utc_millis("2025-11-30T23:30")


def visit(
    visit_id: str, created_at: int | None, updated_at: int | None, **overrides
) -> dict:
    required = {
        name: name[0] for name in ("customer_id", "branch_id", "store_id", "cashier_id")
    }
    timestamps = {"created_at": created_at, "updated_at": updated_at}
    return {
        "id": visit_id,
        **required,
        "is_deleted": 0,
        "is_fraud": 0,
        **timestamps,
        **overrides,
    }


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema, filling missing columns with null."""
    schema = SCHEMAS[table_name].toNullable()
    return create_local_dataframe(
        spark, ([row.get(column) for column in schema.names] for row in rows), schema
    )


def moment(epoch_ms: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(
        microseconds=int(epoch_ms * 1000)
    )


def message(offset: int, payload: str | dict | None, received_ms: float = 0) -> dict:
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    return {"feed_offset": offset, "received_at": moment(received_ms), "payload": text}


def make_cdc_event(op: str, ts_ms: int, **row_image) -> dict:
    return {"op": op, "ts_ms": ts_ms, "before" if op == "d" else "after": row_image}


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name].toNullable())),
        path,
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    for table_name in SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    return write_tables(folder)


# Timestamps at and around every boundary used by a plan, plus some invalid values.
_EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -1,
    -40 * DAY_MS,
    1_735_735_795,
    utc_millis("2024-12-31T23:59:59.999"),
    utc_millis("2025-09-15"),
    utc_millis("2025-10-01") - 1,
    utc_millis("2025-10-01"),
    utc_millis("2025-10-01") + 1,
    utc_millis("2025-11-10"),
    WATERMARK_MS - 60_001,
    WATERMARK_MS - 60_000,
    WATERMARK_MS - 1,
    WATERMARK_MS,
]
_POST_WATERMARK_TIMESTAMPS = [
    WATERMARK_MS + 1,
    WATERMARK_MS + 7 * DAY_MS,
    utc_millis("2026-01-01") + 1,
]
_VALUES_BY_COLUMN = {
    "phone_number": [
        None,
        "",
        "0000000000",
        "0000000000",
        "001",
        "001 ",
        "٠٠١",
        "￿",
        "😀",
    ],
    "seen": [None, 0, 1],
    "state": [None, 0, 1, 2],
    "points": [None, nan, inf, -0.0, 0.0, -7.0, 0.25, 4e12, *map(float, range(1, 30))],
    "receipt": [None, 0.0, -3.5, 12.5, 12.5, 12.5, 0.1],
    "country_code": [None, "", "+000"],
    "remaining": [None, 0.0, -1.0, 5.0, 8.0],
    "customer_id": ["", "c1", "C1", "c2", "c3", "c4", "c5", "c6", "stranger"],
    "branch_id": ["b1", "b2", "b3", "b1 "],
    "store_id": ["s1", "s1", "s2", "s3", "S1", ""],
    "cashier_id": ["k1", "k2", "k3", "nobody"],
    "expired": [None, 0, 1, 2],
    "order_id": [None, "", "line\nbreak 'and' \"quotes\"  ", "é" * 40_000],
    "is_deleted": [0, 0, 0, 0, 1, -1],
    "is_fraud": [0, 0, 0, 1, 2],
    "sync_mechanism": [None, "queue"],
    "is_bulk_points": [None, "", "queue"],
}
# Deliberately malformed input strings.
_STAGED_NUMBERS = [
    *(
        None,
        "",
        "  ",
        " 7 ",
        "+7",
        "-0",
        "007",
        "1.50",
        "32768",
        "2147483648",
        "9" * 19,
        "9" * 400,
    ),
    *(
        "n/a",
        "12,50",
        "1e3",
        ".5",
        "5.",
        "NaN",
        "12d",
        "٣",
        "7\n",
        "\t7",
        "- 7",
        "2024-01-01",
    ),
]
_MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    '{"ts_ms": 5}',
    '{"op": "c", "ts_ms": 5, "after": {"id": "v1"',
    '{"op": "c", "ts_ms": 5, "after": {"id": "v1"}} and more',
    '{"op": "C", "ts_ms": 5, "after": {"id": "v1"}}',
    '{"op": "c", "ts_ms": 5.0, "after": {"id": "v1"}}',
    '{"op": "c", "ts_ms": 5, "after": {"id": 1}}',
    '{"op": "d", "ts_ms": 5, "after": {"id": "v1"}}',
    '{"op": "u", "ts_ms": 5, "after": {"id": "v1", "points": "3"}}',
    '{"op": "u", "ts_ms": 5, "after": {"id": "v1", "channel": 3}}',
    '{"op": "u", "ts_ms": 5, "after": {"id": "v1", "is_fraud": 40000}}',
]


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    """Write tables of edge-case values that still satisfy their key and not-null constraints."""
    rng = random.Random(seed)
    ids = ["", " ", "V1", "v1 ", "é", "é", *(f"v{i}" for i in range(70))]

    def make_random_visit(visit_id: str, updated_at_choices: list) -> dict:
        values = {
            name: rng.choice(options) for name, options in _VALUES_BY_COLUMN.items()
        }
        return visit(
            visit_id,
            rng.choice(_EDGE_CASE_TIMESTAMPS + _POST_WATERMARK_TIMESTAMPS),
            rng.choice(updated_at_choices),
            **values,
        )

    visit_log = [{**make_random_visit("v1", [WATERMARK_MS]), "batch_id": 3}]
    for visit_id in ids[:60]:
        for batch_id in rng.sample(range(4, 20), rng.choice([1, 1, 2, 3, 9])):
            row = {
                **make_random_visit(visit_id, [0, *_EDGE_CASE_TIMESTAMPS[1:]]),
                "batch_id": batch_id,
            }
            visit_log += [row] * rng.choice([1, 1, 2])
    latest_by_id = {
        row["id"]: row
        for row in sorted(visit_log, key=lambda r: (r["updated_at"], r["batch_id"]))
    }

    visits = []
    for visit_id in rng.sample(ids, 66):
        new_row = make_random_visit(
            visit_id, [None, *_EDGE_CASE_TIMESTAMPS, *_POST_WATERMARK_TIMESTAMPS * 3]
        )
        existing_row = latest_by_id.get(visit_id, new_row)
        row = rng.choice(
            [
                new_row,
                new_row,
                existing_row,
                existing_row,
                {**existing_row, "country_code": "edited"},
            ]
        )
        visits.append({**row, "channel": rng.choice([None, "app"])})

    payloads = list(_MALFORMED_PAYLOADS)
    for _ in range(150):
        row = rng.choice(
            [
                make_random_visit(rng.choice(ids[40:]), _EDGE_CASE_TIMESTAMPS),
                rng.choice(visits[:20]),
            ]
        )
        row_image = {
            name: value
            for name, value in row.items()
            if not (isinstance(value, float) and not isfinite(value))
        }
        event = make_cdc_event(
            rng.choice("cuuud"), rng.choice(_EDGE_CASE_TIMESTAMPS[1:]), **row_image
        )
        event.setdefault(
            "before",
            rng.choice([None, "x", {"updated_at": rng.choice(_EDGE_CASE_TIMESTAMPS)}]),
        )
        payloads += [json.dumps(event, ensure_ascii=rng.random() < 0.5)] * rng.choice(
            [1, 1, 2]
        )
    rng.shuffle(payloads)
    arrival_times = [
        WATERMARK_MS + hour * HOUR_MS + jitter
        for hour in range(30)
        for jitter in (0, 0.9, 1)
    ]

    imports = []
    for row_no in range(120):
        row = {name: "1" for name in _STAGED_COLUMNS} | {
            "id": rng.choice([None, *ids[::9], *"abcdefghij"])
        }
        row[rng.choice(_STAGED_COLUMNS[1:])] = rng.choice(_STAGED_NUMBERS)
        imports.append({**row, "row_no": (row_no * 37) % 120 - 5})

    def make_random_timestamps() -> dict:
        return {
            "created_at": rng.choice(_EDGE_CASE_TIMESTAMPS),
            "updated_at": rng.choice(_EDGE_CASE_TIMESTAMPS),
        }

    runs = []
    for run_id in range(6, 24):
        started_ms = WATERMARK_MS + run_id // 2 * 9 * HOUR_MS + 0.7
        finished_at = rng.choice([None, moment(started_ms + 1500.5)])
        outcome = rng.choice(["ok", "ok", "failed", "OK"])
        runs.append(
            {
                "run_id": run_id,
                "started_at": moment(started_ms),
                "finished_at": finished_at,
                "outcome": outcome,
            }
        )

    return write_tables(
        folder,
        visits=visits,
        visit_log=visit_log,
        visit_changes=[
            message(offset * 3, payload, rng.choice(arrival_times))
            for offset, payload in enumerate(payloads)
        ],
        visit_deletes=[
            {"id": rng.choice(ids), "deleted_at": rng.choice(_EDGE_CASE_TIMESTAMPS[1:])}
            for _ in range(40)
        ],
        visit_imports=imports,
        app_users=[
            {
                "customer_id": customer_id,
                "phone_number": rng.choice([None, "002", "003"]),
                **make_random_timestamps(),
            }
            for customer_id in (
                *_VALUES_BY_COLUMN["customer_id"][:-1],
                "idle1",
                "idle2",
                "idle3",
            )
        ],
        stores=[
            {
                "store_id": "s1",
                "store_name": "One",
                "point_value": Decimal("0.0125"),
                "sync_listed": 1,
            },
            {
                "store_id": "s2",
                "store_name": "One",
                "sync_listed": 2,
                **make_random_timestamps(),
            },
            {
                "store_id": "",
                "point_value": Decimal(0),
                "sync_listed": 1,
                **make_random_timestamps(),
            },
        ],
        branches=[
            {"branch_id": "b1", "store_id": "s1", **make_random_timestamps()},
            {"branch_id": "b2", **make_random_timestamps()},
        ],
        cashiers=[
            {
                "cashier_id": "k1",
                "branch_id": "b1",
                "modified_at": moment(WATERMARK_MS + 0.9),
            },
            {"cashier_id": "k2", "modified_at": moment(-0.5)},
            {"cashier_id": "k3", "branch_id": "b2"},
        ],
        sync_watermarks=[
            {"table_name": "visits", "watermark": WATERMARK_MS - 60_000},
            {"table_name": "Visits", "watermark": 1},
            {"table_name": "../coupons: old", "watermark": 2},
            {"table_name": "coupons", "watermark": 3},
        ],
        sync_runs=runs,
    )
