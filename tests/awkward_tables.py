"""Small synthetic tables of edge cases: ties, duplicates, window boundaries and extreme values."""

import json
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import START
from tidemark.functions.time import DAY, EPOCH, HOUR, MICROSECOND, MILLISECOND, SECOND

TICK = MICROSECOND
TIME = pa.timestamp("us", "UTC")
ARRIVAL_GAPS = [
    0 * TICK,
    TICK,
    250 * MILLISECOND,
    SECOND,
    10 * SECOND,
    60 * SECOND,
    120 * SECOND,
]
LONG_ARRIVAL_GAPS = [HOUR, HOUR + TICK, DAY, DAY + TICK]
EVENT_TIME_STEPS = [
    TICK,
    999 * TICK,
    500 * MILLISECOND - TICK,
    500 * MILLISECOND,
    10 * SECOND,
]
EDGE_CASE_TIMES = [
    None,
    EPOCH,
    EPOCH - TICK,
    EPOCH + TICK,
    EPOCH + MILLISECOND,
    datetime(1, 1, 2, tzinfo=timezone.utc),
    datetime(1582, 10, 10, tzinfo=timezone.utc),
]
FAR_FUTURE_TIME = datetime(9999, 12, 30, 23, 59, 59, 999_999, tzinfo=timezone.utc)
VALUES = [21.5, 21.5, 22.0, 45.67, -99.0, 0.0, None, math.nan]

# Synthetic payloads that are deliberately malformed or unusual.
EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b" \t\r\n",
    b"{}",
    b"17",
    b"null",
    b"boot",
    b"{broken}",
    b'[{"sensor_id":1,"timestamp":5}]',
    b'{"sensor_id":1,"timestamp":"2025-03',
    b'{"sensor_id":1,"timestamp":5,"nested":{"cut":1}',
    b'{"sensor_id":1,"timestamp":5,"note":"\xc3("}',
    b'{"sensor_id":1,"timestamp":5,"note":"\xed\xa0\x80"}',
    b'{"sensor_id":"007","timestamp":5,"temperature":"-1.5","humidity":"45.67"}',
    b'{"sensor_id":"7\\n","timestamp":5}',
    b'{"sensor_id":"3000000000","timestamp":5}',
    b'{"sensor_id":3000000000,"timestamp":5}',
    b'{"sensor_id":7.0,"timestamp":5}',
    b'{"sensor_id":[7],"timestamp":5}',
    b'{"sensor_id":null,"timestamp":6,"humidity":"NaN"}',
    b'{"timestamp":5}',
    b'{"sensor_id":7,"timestamp":5}',
    b'{"sensor\\u005fid":8,"timestamp":-1,"":1,"a.b":[],"Timestamp":{},"\xc3\xa9":1e400}',
    b'{"sensor_id":7,"timestamp":"1741000000"}',
    b'{"sensor_id":7,"timestamp":1741000000000}',
    b'{"sensor_id":7,"timestamp":18446745814709}',
    b'{"sensor_id":7,"timestamp":1741000000.5}',
    b'{"sensor_id":7,"timestamp":"2025-02-30T00:00:00"}',
    b'{"sensor_id":7,"timestamp":"0001-01-01T00:00:00+01:00"}',
    b'{"sensor_id":7,"humidity":{"raw":[8]},"temperature":3,"timestamp":9}',
    b'{"sensor_id":7,"timestamp":9,"temperature":"1e2","humidity":true}',
    b'{"sensor_id":7,"timestamp":9,"temperature":""}',
]


def write_tables(output_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    arrivals = _generate_arrivals(rng, [1, 2, 3, -5, 2**31 - 1], 60)
    tables = {
        "sensor_readings": _generate_readings(rng),
        "sensor_messages": _generate_records(rng, arrivals),
        "published_messages": _generate_records(rng, rng.choices(arrivals, k=120)),
        "probe_frames": _generate_frames(rng),
        "sensor_marks": _generate_random_table(
            rng,
            20,
            sensor_id=(pa.int64(), range(1, 14)),
            latest_time=(
                TIME,
                [
                    *EDGE_CASE_TIMES[:4],
                    START + HOUR,
                    START + HOUR + TICK,
                    FAR_FUTURE_TIME,
                ],
            ),
            saved_at=(TIME, [START]),
        ),
        "offset_commits": _generate_random_table(
            rng,
            30,
            consumer_group=(pa.string(), ["dedup", "dedup", "Dedup", "alerts", ""]),
            msg_partition=(pa.int64(), range(5)),
            next_offset=(pa.int64(), [-1, 0, 63, 64, 65, 130, 2**40]),
            committed_at=(TIME, [START, START + TICK]),
        ),
        "sensor_inspections": _generate_random_table(
            rng,
            12,
            sensor_id=(pa.int64(), range(1, 8)),
            inspected_at=(TIME, [START, START + HOUR]),
            clock_faulty=(pa.bool_(), [True, False, None]),
        ).append_column("inspection_id", pa.array(range(12))),
        "events": _generate_random_table(
            rng,
            300,
            event_id=(
                pa.int64(),
                [*range(-20, 150), 2**32, 2**62, 2**63 - 1, -(2**63)],
            ),
            ts=(
                pa.timestamp("us"),
                [None, EPOCH, *(START + n * 20 * HOUR for n in range(50))],
            ),
            user_id=(pa.int64(), [None, 1, 1, 2, 2**40]),
            value=(pa.float64(), VALUES),
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _generate_arrivals(
    rng: random.Random, keys: list, rows_per_key: int
) -> list[tuple]:
    """Generate (key, event time, arrival time) tuples in random order."""
    arrivals = []
    for key in keys:
        arrived_at = START + rng.choice(ARRIVAL_GAPS)
        times = [arrived_at]
        for n in range(rows_per_key):
            arrived_at += rng.choice(
                LONG_ARRIVAL_GAPS if rng.random() < 0.2 else ARRIVAL_GAPS
            )
            time_weights = {
                arrived_at: 25,
                times[-1] + rng.choice(EVENT_TIME_STEPS): 25,
                times[-1]
                - rng.choice([*EVENT_TIME_STEPS, 10 * SECOND + TICK, HOUR]): 15,
                rng.choice(times): 15,
                arrived_at + rng.choice(LONG_ARRIVAL_GAPS): 3,
            }
            is_clock_stuck = 20 <= n < 26
            times.append(
                times[-1]
                if is_clock_stuck
                else rng.choices([*time_weights], time_weights.values())[0]
            )
            event_time = (
                rng.choice(EDGE_CASE_TIMES) if rng.random() < 0.1 else times[-1]
            )
            arrivals.append(
                (
                    key,
                    FAR_FUTURE_TIME if (key, n) == (keys[1], 40) else event_time,
                    arrived_at,
                )
            )
    rng.shuffle(arrivals)
    return arrivals


def _generate_readings(rng: random.Random) -> pa.Table:
    values = [*VALUES, -0.0, math.inf]
    rows = [
        (
            3 * n - 99,
            key,
            rng.choice(values),
            rng.choice(values),
            event_time,
            arrived_at,
        )
        for n, (key, event_time, arrived_at) in enumerate(
            _generate_arrivals(rng, [*range(8), -5, 2**40, None], 60)
        )
    ]
    return _build_table_with_duplicates(
        rng,
        rows,
        reading_id=pa.int64(),
        sensor_id=pa.int64(),
        temperature=pa.float64(),
        humidity=pa.float64(),
        event_time=TIME,
        arrived_at=TIME,
    )


def _generate_records(rng: random.Random, arrivals: list[tuple]) -> pa.Table:
    messages = [
        (_generate_payload(rng, key, event_time), key, arrived_at)
        for key, event_time, arrived_at in arrivals
    ]
    messages += [
        (payload, key, arrived_at + HOUR)
        for payload, key, arrived_at in rng.sample(messages, 20)
    ]
    messages += [
        (payload, 7, rng.choice(arrivals)[2]) for payload in 2 * EDGE_CASE_PAYLOADS
    ]
    offsets, rows = [0, 60, 2**40], []
    for payload, key, arrived_at in messages:
        partition = rng.randrange(3)
        offsets[partition] += rng.choice([1] * 12 + [2, 64])
        key_choices = [None, b"", b"\xff", f"0{key}".encode(), *4 * [str(key).encode()]]
        rows.append(
            (
                rng.choice(key_choices),
                payload,
                "made-up",
                partition,
                offsets[partition],
                arrived_at,
                1,
            )
        )
    return _build_table_with_duplicates(
        rng,
        rows,
        msg_key=pa.binary(),
        msg_value=pa.binary(),
        topic=pa.string(),
        msg_partition=pa.int64(),
        msg_offset=pa.int64(),
        msg_timestamp=TIME,
        msg_timestamp_type=pa.int32(),
    )


def _generate_payload(
    rng: random.Random, sensor_id: int, event_time: datetime | None
) -> bytes:
    timestamp_choices = [None]
    if event_time:
        local_time = event_time.astimezone(
            timezone(timedelta(minutes=rng.choice([-210, 330])))
        )
        naive_iso = event_time.replace(tzinfo=None).isoformat()
        timestamp_choices = [naive_iso, f"{naive_iso}Z", local_time.isoformat()]
        timestamp_choices += (
            [] if event_time.microsecond else [(event_time - EPOCH) // SECOND]
        )
    fields = {"sensor_id": sensor_id, "timestamp": rng.choice(timestamp_choices)}
    fields |= {
        name: rng.choice(VALUES)
        for name in rng.choices(["temperature", "humidity"], k=3)
    }
    if rng.random() < 0.5:
        fields["battery"] = rng.choice(
            [80, -1, "80", 1.5, 2**31, None, {"mv": 3}, True]
        )
    shuffled_fields = dict(rng.sample(list(fields.items()), len(fields)))
    text = json.dumps(shuffled_fields, indent=rng.choice([None, 1])).replace(
        "NaN", '"NaN"'
    )
    return rng.choice([text, f" {text}\r\n"]).encode()


def _generate_frames(rng: random.Random) -> pa.Table:
    probes = [
        ("a", "bc"),
        ("ab", "c"),
        ("A", "bc"),
        ("", " "),
        ("\u00e9", ""),
        ("e\u0301", ""),
    ]
    payload_choices = [
        [None, 2**53 + 1, -(2**63)],
        [None, [], [None, math.nan, -0.0, math.inf, 2e23, 5e-324]],
        [None, {}, {"battery_mv": 3000, "firmware": ""}],
        [None, "", 'say "\\n"\n\0 \U0001f321', "null"],
    ]
    rows = [
        (n, *probe, event_time, arrived_at, *map(rng.choice, payload_choices))
        for n, (probe, event_time, arrived_at) in enumerate(
            _generate_arrivals(rng, [*probes, (None, "x")], 45)
        )
    ]
    return _build_table_with_duplicates(
        rng,
        rows,
        frame_id=pa.int64(),
        site=pa.string(),
        device=pa.string(),
        taken_at=TIME,
        arrived_at=TIME,
        pulses=pa.int64(),
        samples=pa.list_(pa.float64()),
        health=pa.struct({"battery_mv": pa.int32(), "firmware": pa.string()}),
        note=pa.string(),
    )


def _build_table_with_duplicates(
    rng: random.Random, rows: list[tuple], **column_types: pa.DataType
) -> pa.Table:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )


def _generate_random_table(
    rng: random.Random, num_rows: int, **columns: tuple
) -> pa.Table:
    return pa.table(
        {
            name: pa.array(rng.choices(values, k=num_rows), dtype)
            for name, (dtype, values) in columns.items()
        }
    )
