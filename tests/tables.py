"""Input tables for tests. All rows are synthetic, including the deliberately corrupted export files."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from lanetally.models import lstm, transformer
from lanetally.runtime import create_small_df
from lanetally.sources.columns import to_ddl
from lanetally.sources.counts import COUNT_COLUMNS
from lanetally.sources.feeds import GATE_FEED, OD_FEED

MONDAY = datetime(2024, 3, 18)
FEED_START = datetime(2024, 3, 31)
STEP = timedelta(minutes=15)

_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_TENSOR = pa.struct(
    {
        "tensor_name": pa.string(),
        "shape": pa.list_(pa.int32()),
        "weights": pa.list_(pa.float32()),
    }
)


def _schema(columns):
    return pa.schema(
        {name: _TYPES.get(dtype, dtype) for name, dtype in columns.items()}
    )


SCHEMAS = {
    "traffic_counts": _schema(COUNT_COLUMNS),
    "od_matrix": _schema(OD_FEED.columns),
    "gate_data": _schema(GATE_FEED.columns),
    "feed_exports": _schema(
        {
            "export_id": "bigint",
            "source_name": "string",
            "feed": "string",
            "body": "string",
        }
    ),
    "feed_sources": _schema(
        {
            "source_name": "string",
            "list_position": "bigint",
            "database_name": "string",
            "target_table": "string",
        }
    ),
    "forecast_models": _schema(
        {"model_name": "string", "quantile_level": "double", "intercept": "double"}
        | {"lag_weights": pa.list_(pa.float64())}
    ),
    "lstm_checkpoints": _schema(
        {"checkpoint_name": "string"}
        | dict.fromkeys(("seq_len", "hidden_size", "num_layers"), pa.int32())
        | {"state_dict": pa.list_(_TENSOR)}
    ),
    "transformer_models": _schema(
        {"model_name": "string"}
        | dict.fromkeys(
            ("context_length", "patch_size", "hidden_size", "num_heads", "num_layers"),
            pa.int32(),
        )
        | {"quantile_levels": pa.list_(pa.float64()), "state_dict": pa.list_(_TENSOR)}
    ),
    "weather_observations": _schema(
        {"device_id": "string", "observed_at": "timestamp_ntz"}
        | dict.fromkeys(("rain_mm", "snow_cm", "wind_kmh", "visibility_m"), "double")
    ),
}


def write(data_dir, **tables):
    """Append one Parquet file to each named table in ``data_dir``. Rows may be dicts or tuples."""
    for name, rows in tables.items():
        schema, table_dir = SCHEMAS[name], Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


def make_count_row(
    start, count, direction="north", category="car", device_id="cam", **overrides
):
    """Build a traffic count row. ``start`` is a timestamp or a number of ``STEP`` intervals after ``MONDAY``."""
    start = MONDAY + start * STEP if isinstance(start, int) else start
    bucket = {
        "start_time": start,
        "end_time": start and start + STEP,
        "interval_minutes": 15.0,
    }
    dimensions = {"direction": direction, "category": category, "device_id": device_id}
    return dimensions | bucket | {"vehicle_count": count} | overrides


def assign_ids(rows):
    return [{"id": 3 * index + 1} | row for index, row in enumerate(rows)]


def make_counts_df(spark, rows):
    return create_small_df(
        spark,
        ([row[name] for name in COUNT_COLUMNS] for row in assign_ids(rows)),
        to_ddl(COUNT_COLUMNS),
    )


def make_crossing_row(start=FEED_START, **overrides):
    times = {
        "trajectory_start_time": start,
        "trajectory_end_time": start,
        "received_at": start or FEED_START,
    }
    dimensions = {
        "device_id": "cam",
        "port": None,
        "gate_name": "north",
        "category": "car",
        "source_name": "a",
    }
    return dimensions | times | overrides


def make_movement_row(count, start=FEED_START, **overrides):
    times = {
        "starttime": start,
        "endtime": start and start + STEP,
        "received_at": (start or FEED_START) + STEP,
    }
    dimensions = {
        "deviceid": "cam",
        "port": None,
        "origin": "A",
        "destination": "B",
        "category": "car",
        "source_name": "a",
    }
    return dimensions | times | {"vehicle_count": count} | overrides


def make_random_state_dict(hidden_size, num_layers):
    return _make_random_tensors(lstm.tensor_shapes(hidden_size, num_layers))


def _make_random_tensors(shapes):
    rng = np.random.default_rng(1)
    return [
        (name, shape, rng.uniform(-0.7, 0.7, shape).ravel().tolist())
        for name, shape in shapes.items()
    ]


def make_edge_case_tables():
    """Build small versions of all tables, covering nulls, duplicates, ties, boundary values and outliers."""
    rng = random.Random(7)
    return {
        "traffic_counts": _make_edge_case_counts(rng),
        "gate_data": _make_edge_case_crossings(rng),
        "od_matrix": _make_edge_case_movements(rng),
        "feed_exports": [
            (export_id, "a", feed, body)
            for export_id, (feed, body) in enumerate(_make_edge_case_exports())
        ],
        "feed_sources": [
            ("b", 5, "b db", " shared/é\t"),
            ("a", 2, "a-db live", None),
            ("faulty", 6, "faulty", "shared/é"),
            ("c", 9, "c", "shared/é"),
            ("unset", 7, "", "own"),
            ("silent", 11, "silent", " "),
        ],
        "forecast_models": [
            ("base", 0.3, 0.25, [0.5, 0.125] + [0.0] * 93 + [0.25] + [1 / 2048] * 160),
            ("base", 0.7, 9.0, [1.0] * 256),
            ("long", 0.9, -1.0, [1 / 256] * 300),
            ("short", 0.5, 0.0, [0.75, 0.25]),
        ],
        "lstm_checkpoints": [
            ("standard", 12, 5, 2, make_random_state_dict(5, 2)),
            ("compact", 6, 3, 1, make_random_state_dict(3, 1)),
        ],
        "transformer_models": [
            (
                "standard",
                24,
                8,
                4,
                2,
                2,
                [0.1, 0.4, 0.6],
                _make_random_tensors(transformer.tensor_shapes(3, 8, 4, 2, 3)),
            )
        ],
        "weather_observations": _make_edge_case_weather(rng),
    }


def _make_edge_case_weather(rng):
    def sample_reading(normal_value, extreme_value):
        return rng.choice(
            [normal_value] * 8 + [extreme_value, None, float("nan"), -999.0]
        )

    devices = ["cam", "cam", " cam:80\t", "None", None]
    times = [None, *(MONDAY + timedelta(minutes=20 * step) for step in range(14 * 72))]
    value_pairs = [(2.4, 2.5), (0.0, 0.5), (20.0, 62.0), (1000.0, 0.0)]
    return [
        (
            rng.choice(devices),
            rng.choice(times),
            *(sample_reading(*pair) for pair in value_pairs),
        )
        for _ in range(2000)
    ]


def _make_edge_case_counts(rng):
    rows = []
    lanes = [
        ("north", "car", "cam"),
        ("south", "car", "cam"),
        ("south", "van", "cam:80"),
        ("east", "van", "None"),
    ]
    for slot in range(14 * 96):
        for direction, category, device in lanes:
            is_outage = category == "van" and 1000 <= slot < 1030
            if rng.random() < 0.7 and not is_outage:
                surge_factor = 15 if 500 <= slot < 506 or rng.random() < 0.01 else 1
                count = surge_factor * (rng.randrange(5) + 12 * (32 <= slot % 96 < 72))
                rows.append(make_count_row(slot, count, direction, category, device))
    # The fullwidth letter sorts before the emoji in code point order, but after it in UTF-16 order.
    directions = [None, "", " ", "unknown", "Ａ", "\U0001f697" * 31, "x" * 256]
    for _ in range(300):
        start = rng.choice(
            [None, *[MONDAY + timedelta(seconds=rng.uniform(0, 14 * 86400))] * 9]
        )
        category = rng.choice([None, "", "Car", "car ", "car"])
        device = rng.choice([None, "None", "cam", "spare"])
        row = make_count_row(
            start,
            rng.choice([None, 0, -3, 4, 10]),
            rng.choice(directions),
            category,
            device,
        )
        rows.append(
            row
            | rng.choice([{}, {"end_time": None}, {"interval_minutes": float("nan")}])
        )
    rows += [
        make_count_row(slot, -1, "drain", "test", "drain")
        for slot in (0, 1, 3, 6, 95, *range(96, 192))
    ]
    rows += [
        make_count_row(slot, 7, "steady", "steady", "steady")
        for slot in range(400, 700)
    ]
    rows += [
        make_count_row(slot, 30, "paused", "paused", "paused")
        for slot in (*range(300), *range(1100, 1110))
    ]
    rows += [
        make_count_row(slot, 5, "young", "young", "young") for slot in range(650, 690)
    ]
    rows += [
        make_count_row(-60 * 96, 2, "stray", "stray"),
        make_count_row(9, 2, "stray", "stray"),
    ]
    rows += [make_count_row(5, 2**40, "absurd", "test")]
    rows += [make_count_row(800, 1)] * (len(rows) // 2)
    rng.shuffle(rows)
    return assign_ids(rows)


def _make_random_sensor_fields(rng):
    start = FEED_START + timedelta(seconds=rng.uniform(0, 2 * 86400))
    return (
        rng.choice([start] * 19 + [None]),
        rng.choice(["cam", "cam", " cam\t", " cam　", "c am", "", None]),
        {
            "port": rng.choice(
                [None, None, "80", " 80\r\n", "nan", " nan ", "NaN", "", " "]
            ),
            "category": rng.choice(["car"] * 6 + ["Car", "car ", "", None]),
            "source_name": rng.choice(
                ["a", "a", "b", "c", "faulty", "unset", "unregistered"]
            ),
            "received_at": start
            + timedelta(minutes=rng.choice([-5, 1, 1, 61, 80, 1500])),
        },
    )


def _make_edge_case_crossings(rng):
    gates = ["north", "north", "A - B", "café", "café", "", None]
    sensors = [_make_random_sensor_fields(rng) for _ in range(900)]
    rows = [
        make_crossing_row(
            start, device_id=host, gate_name=rng.choice(gates), **overrides
        )
        for start, host, overrides in sensors
    ]
    rows += [
        row | {"received_at": row["received_at"] + timedelta(days=1)}
        for row in rows[:40]
    ]
    dst_gap_start = FEED_START + timedelta(hours=2)
    epsilon = timedelta(microseconds=1)
    rows += [
        make_crossing_row(dst_gap_start + offset, device_id="edge")
        for offset in (-epsilon, 2 * STEP - epsilon, 4 * STEP - 2 * epsilon)
    ]
    cutoff = dst_gap_start + 5 * STEP
    rows += [
        make_crossing_row(dst_gap_start, received_at=time, trajectory_end_time=None)
        for time in (cutoff, cutoff + epsilon)
    ]
    return rows + [make_crossing_row(dst_gap_start)] * (len(rows) // 2)


def _make_edge_case_movements(rng):
    zones = ["A", "B", "A - B", "", None]
    rows = []
    for start, host, overrides in (_make_random_sensor_fields(rng) for _ in range(500)):
        od_pair = {"origin": rng.choice(zones), "destination": rng.choice(zones)}
        rows.append(
            make_movement_row(
                rng.choice([2.7, 3.9, 0.0, -0.5, -2.7, 40.0]),
                start,
                deviceid=host,
                **od_pair,
                **overrides,
            )
        )
    invalid_rows = [
        make_movement_row(count, source_name="faulty")
        for count in (None, float("nan"), float("inf"), -float("inf"))
    ]
    return (
        rows
        + rows[:20]
        + invalid_rows * 2
        + [make_movement_row(None, source_name="faulty", deviceid="only unusable")]
    )


def _make_edge_case_exports():
    gate_header = (
        "category;trajectory_start_time;trajectory_end_time;name;device_id;port"
    )
    od_header = "Origin;Destination;Category;StartTime;EndTime;DeviceID;Count"
    times = [
        "2024-03-31 02:14:59.9999999",
        "2024-03-31T02:15:00",
        "2024-02-30 10:00:00",
        "2024-04-01 24:00:00",
        "",
    ]
    times += [
        "2024-04-01 10:00:60",
        "2024-4-1 10:00:00",
        " 2024-04-01 10:00:00",
        "2024-04-01 10:00:00Z",
        "2024-04-01",
    ]
    counts = [
        "2.7",
        "3.9",
        "-1.5",
        "007",
        "2,5",
        "n/a",
        "",
        "1e3",
        "+2",
        ".5",
        "5.",
        " 5",
        "٥",
        "NaN",
    ]
    counts += ["2.99999999999999999", "-0." + "9" * 40, "9007199254740993"]
    gate_lines = [f"car;{time};junk;; cam ;nan" for time in times] + [
        "",
        ";;;;;",
        "car;cut off",
        " ",
    ]
    od_lines = [f"A;;car;2024-04-01 10:00:00;;cam;{count}" for count in counts]
    valid_line = "car;2024-04-01 10:00:00;;north;cam; 80"
    return [
        ("gate", "\n".join([gate_header, *gate_lines])),
        ("gate", "\r\n".join([gate_header.upper(), *gate_lines, ""])),
        ("gate", "\n".join([gate_header, *[valid_line] * 2500, "last;line"])),
        (
            "gate",
            "Device ID;Name;speed;Trajectory Start Time;Category\ncam;north;50;2024-04-01 10:00:00;bus",
        ),
        ("od", "\n".join([od_header, *od_lines])),
        ("od", f"{od_header}\r\n{od_lines[0]}\r\r\n{od_lines[0]}\r"),
        ("od", od_header.replace("StartTime", "Start Time") + "\n" + od_lines[0]),
        ("od", f"{od_header};count;ORIGIN\n{od_lines[0]};1;A"),
        ("od", f"{gate_header}\n{valid_line}"),
        ("Gate", f"{gate_header}\n{valid_line}"),
        ("gate", f" {gate_header}\n{valid_line}"),
        ("gate", f"\n{gate_header}\n{valid_line}"),
        ("gate", gate_header),
        ("gate", ""),
        ("od", None),
    ]
