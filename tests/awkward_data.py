"""Small synthetic tables that cover the edge cases the schemas allow.

All values are synthetic, including the deliberately corrupted archive rows and messages. The data is skewed:
one parent has a third of the children and changes, and one child has a third of the lake's rows. Timestamps
cluster around the boundaries used by the predefined queries.
"""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lakeward.entities import CHILD, DOUBLE, INT, PARENT, TEXT, Entity
from lakeward.functions.times import HOUR, MICROSECOND, SECOND, to_micros
from lakeward.sources.dataset import SCHEMAS

HOT = "hot"
EDGE_CASE_KEYS = [
    HOT,
    "hot ",
    "HOT",
    "",
    " ",
    "o'1",
    'a"b\\',
    "回放",
    "\u00e9",
    "e\u0301",
    "\uffee",
    "\U0001f600",
    "null",
]
EDGE_CASE_STRINGS = [
    None,
    None,
    "",
    " ",
    "a",
    "a ",
    "A",
    "null",
    "回放",
    "x\ny",
    "\uffee",
    "\U0001f600",
    "z" * 70,
    "z" * 71,
]
EDGE_CASE_INTEGERS = [None, 0, 1, 2, 7, -3, 2**31 - 1, -(2**31)]
EDGE_CASE_TTLS = [
    None,
    0.5,
    2.5,
    -2.5,
    3.7,
    0.49999999999999994,
    2147483647.49,
    -2147483648.49,
    *[7.0] * 30,
]
OVERFLOWING_TTLS = [2147483647.5, -2147483648.5, 1e300, math.inf, -math.inf, math.nan]
BOUNDARY_TIME_STRINGS = """
    2022-04-05 2023-03-12T02:30 2023-08-01 2023-09-10 2023-09-11 2023-09-17 2023-10-10
    2023-11-05T01:30 2023-11-08 2023-11-09 2023-11-09T23:59:59 2023-11-10 2023-11-16
    2023-11-20T17:08 2023-11-25 2023-12-01 2023-12-05 2023-12-07 2023-12-10 2023-12-11
"""
BOUNDARY_TIMES = [
    datetime.fromisoformat(text) for text in BOUNDARY_TIME_STRINGS.split()
]
EXTREME_TIMES = [
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(9999, 12, 30, 1, 2, 3, 456789),
]
CAPTURE_TIME = datetime(2023, 12, 5)
BURST_TIME = datetime(2023, 11, 24, 2, 41, 17)


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write the tables as Parquet files, using an empty table for any that is omitted."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    parent_keys = EDGE_CASE_KEYS + [f"p{i}" for i in range(400)]
    parents = [_row(rng, PARENT, key) for key in parent_keys]
    parents[0] |= {
        "create_time": BURST_TIME,
        "upload_ttl": 1.5,
        "workflow_input": "長" * 40_000,
    }
    for parent in parents[-70:]:
        parent["create_time"] = BURST_TIME + rng.randrange(1_000_000) * MICROSECOND

    foreign_keys = [HOT] * 220 + [None, "unknown"] * 15 + parent_keys
    child_keys = EDGE_CASE_KEYS + [f"c{i}" for i in range(4500)]
    children = [
        _row(rng, CHILD, key) | {CHILD.family_key: rng.choice(foreign_keys)}
        for key in child_keys
    ]

    lake_children = _generate_archive_rows(rng, CHILD, children)
    return {
        "src_workflow": parents[:1] + rng.sample(parents[1:], 360),
        "src_result": rng.sample(children, 4200),
        "lake_workflows": _generate_archive_rows(rng, PARENT, parents),
        "lake_results": lake_children + lake_children[:1] * 2200,
        "workflow_changes": _generate_changes(rng, parents),
        "result_messages": _messages(rng, children[:150], foreign_keys),
        "requested_keys": [
            {"request_id": i, "workflow_id": rng.choice(foreign_keys)}
            for i in range(600)
        ],
        "copy_log": [_generate_log_entry(rng, i) for i in range(150)],
        "quarantine_log": [
            _generate_quarantine_entry(rng, i, foreign_keys + child_keys[:600])
            for i in range(1500)
        ],
        "scanned_workflow": [
            row | {"read_seq": rng.randrange(6000)} for row in rng.sample(parents, 340)
        ],
        "scanned_result": [
            row | {"read_seq": rng.randrange(300)} for row in rng.sample(children, 4000)
        ],
    }


def _random_time(rng: random.Random) -> datetime:
    if rng.random() < 0.02:
        return rng.choice(EXTREME_TIMES)
    jitter = rng.randrange(-(10**11), 10**11) * MICROSECOND
    return rng.choice(BOUNDARY_TIMES) + rng.choice(
        [timedelta(), -MICROSECOND, MICROSECOND, SECOND / 10, *[jitter] * 4]
    )


def _random_value(rng: random.Random, data_type) -> object:
    if data_type == DOUBLE:
        return rng.choice(EDGE_CASE_TTLS + OVERFLOWING_TTLS)
    if data_type in (TEXT, INT):
        return rng.choice(
            EDGE_CASE_STRINGS if data_type == TEXT else EDGE_CASE_INTEGERS
        )
    return None if rng.random() < 0.03 else _random_time(rng)


def _row(rng: random.Random, entity: Entity, key: str | None) -> dict:
    return {
        field.name: _random_value(rng, field.dataType) for field in entity.schema
    } | {entity.key: key}


def _mutate_row(rng: random.Random, entity: Entity, row: dict) -> dict:
    field = rng.choice(entity.schema.fields[1:])
    return row | {
        field.name: (
            rng.choice(EDGE_CASE_KEYS)
            if field.name == CHILD.family_key
            else _random_value(rng, field.dataType)
        )
    }


def _to_utc(local_time: datetime | None) -> datetime | None:
    return local_time and (local_time - 8 * HOUR).replace(tzinfo=UTC)


def _generate_archive_rows(
    rng: random.Random, entity: Entity, rows: list[dict]
) -> list[dict]:
    archive_rows = []
    for row in rows:
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 1, 3])):
            copy = _mutate_row(rng, entity, row) if rng.random() < 0.08 else dict(row)
            copy["create_time"] = (copy["create_time"] or BURST_TIME) + rng.choice(
                [0] * 50 + [8, -13]
            ) * HOUR
            for name in entity.time_columns:
                copy[name] = _to_utc(copy[name])
            for name in entity.rounded:
                copy[name] = (
                    round(copy[name])
                    if copy[name] is not None and abs(copy[name]) < 2**31 - 0.5
                    else None
                )
            archive_rows.append(
                {entity.renamed.get(name, name): value for name, value in copy.items()}
            )
    return archive_rows


def _generate_changes(rng: random.Random, parents: list[dict]) -> list[dict]:
    current_rows = {parent[PARENT.key]: parent for parent in parents[:120]}
    events = []
    for key in rng.choices([HOT] * 90 + list(current_rows), k=2000):
        before = current_rows[key]
        after = rng.choice(
            [
                current_rows[key],
                _mutate_row(rng, PARENT, current_rows[key]),
                parents[len(key)],
            ]
        )
        current_rows[key] = after = after | {PARENT.key: key}
        edge_case_images = [
            None,
            after | {PARENT.key: None},
            after | {PARENT.key: rng.choice(list(current_rows))},
        ]
        op = rng.choice(["r", "c", "u", "u", "u", "u", "u", "d", "U", ""])
        events.append(
            (
                op,
                rng.choice([before] * 90 + edge_case_images),
                rng.choice([after] * 90 + edge_case_images),
            )
        )
    key_change_rows = [_row(rng, PARENT, f"renamed{i}") for i in range(70)]
    events += [("u", key_change_rows[i - 1], key_change_rows[i]) for i in range(70)]
    rng.shuffle(events)

    changes = []
    for position, (op, before, after) in enumerate(events):
        committed_at = _to_utc(
            CAPTURE_TIME
            + rng.randrange(-150, 150) * HOUR / 2
            + rng.choice([0, 1]) * MICROSECOND
        )
        captured_at = rng.choice(
            [
                None,
                committed_at + HOUR,
                committed_at + rng.randrange(-100, 20_000) * SECOND,
            ]
        )
        change = {
            "seq": position * 3 - 50,
            "op": op,
            "committed_at": committed_at,
            "captured_at": captured_at,
        }
        changes += [change | {"before": before, "after": after}] * rng.choice(
            [1, 1, 1, 2]
        )
    rng.shuffle(changes)
    return changes


def _messages(
    rng: random.Random, children: list[dict], foreign_keys: list[str | None]
) -> list[dict]:
    payloads = [None, "", "null", "[]", "7", "reader restarted", '{"heartbeat":true}']
    for _ in range(700):
        row = _mutate_row(rng, CHILD, rng.choice(children)) | rng.choice(
            [{}, {}, {CHILD.family_key: rng.choice(foreign_keys)}]
        )
        image = {
            name: to_micros(value) if isinstance(value, datetime) else value
            for name, value in row.items()
        }
        image = rng.choice(
            [image] * 15
            + [None, image | {"id": 5}, {"ID": "a"}, {"id": row["id"], "extra": [1]}]
        )
        op = rng.choice(["r", "c", "u", "u", "u", "d", "C", None])
        seq = rng.choice([rng.randrange(300)] * 20 + [None, "7", 1.5])
        envelope = {"before" if op == "d" else "after": image, "op": op, "seq": seq}
        text = json.dumps(envelope, ensure_ascii=rng.random() < 0.5)
        payloads += rng.choice(
            [[text]] * 15
            + [[text, text], [f" {text}\n"], [text[:-1]], [text + "]"], [f"[{text}]"]]
        )
    return [
        {
            "message_id": i,
            "received_at": _to_utc(CAPTURE_TIME + (i - 9) * SECOND),
            "payload": payload,
        }
        for i, payload in enumerate(payloads)
    ]


def _generate_log_entry(rng: random.Random, log_id: int) -> dict:
    start = rng.choice(BOUNDARY_TIMES) + rng.randrange(-3, 3) * HOUR
    return {
        "log_id": log_id,
        "entity": rng.choice(["parent", "child", "child", "Parent"]),
        "slice_start": start,
        "slice_end": start
        + rng.choice([HOUR, HOUR, HOUR, 50 * HOUR, MICROSECOND, timedelta(), -HOUR]),
        "attempt": rng.choice([1, 2, None]),
        "outcome": rng.choice(["done", "done", "done", "Done", "write_error", None]),
        "logged_at": start,
    }


def _generate_quarantine_entry(
    rng: random.Random, entry_id: int, keys: list[str | None]
) -> dict:
    return {
        "entry_id": entry_id,
        "entity": rng.choice(["parent", "parent", "child", "child", "Child"]),
        "row_key": rng.choice(keys),
        "rule": rng.choice(["null_create_time", None]),
        "quarantined_at": _to_utc(CAPTURE_TIME),
    }
