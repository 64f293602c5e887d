"""Small synthetic test tables containing edge cases and deliberately malformed rows."""

import csv
import io
import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from fareline.schema import CATEGORICAL_COLUMNS, FARE_COLUMNS, JSON_ROW_NUMBER
from fareline.sources.catalog import TABLE_SCHEMAS, table_path

NAN, INF = float("nan"), float("inf")

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}

AIRLINES = [
    "Alder",
    'Fly "B"',
    "Cée, Air",
    "Cée, Air",
    "alder",
    "O'Hare\\",
    "Ａ",
    "\U0001d400",
]
CITIES = ["Arn", "Bel", "Cor", "Arn ", "霧"]
EDGE_CASE_STRINGS = ["", " ", "NaN", "null", "17", "true", "${x}", "[1]", "%41+"]
HEADER = ",".join(["", *FARE_COLUMNS[1:]])

# The morning on which daylight saving time starts in the test session's time zone.
START_TIME = datetime(2026, 3, 8, 0, 30)

MALFORMED_PAYLOADS = [
    None,
    "",
    "  ",
    "{}",
    " {} ",
    "[1, 2]",
    "[{}]",
    "7",
    "null",
    "beat",
    '"text"',
    "{} {}",
    "{}x",
    '{"MSE": 4',
    "{'MSE': 4}",
    '{"mse": 4}',
    '{"MSE": "4"}',
    '{"MSE": [4]}',
    '{"MSE": Infinity}',
    '{"MSE": 0}',
    '{"transformed": 3}',
    '{"airline": {"a": 1}, "flight": 12, "price": true}',
    '{"airline":"A"}],"x":[1',
    '{"airline":"A"}],"closed":true}',
    '{}],"items":[{}',
    "{},{}]}",
]


def write_table(folder, name, rows):
    columns = [column.split() for column in TABLE_SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, table_path(folder, name))


def write_empty(folder):
    for name in TABLE_SCHEMAS:
        write_table(folder, name, [])


def write(folder):
    rng = random.Random(11)
    fares = [
        [row_index, *_generate_offer(rng)] for row_index in _generate_offsets(rng, 1500)
    ]
    codes = {name: {} for name in CATEGORICAL_COLUMNS}
    tables = {
        "fares": fares,
        "fare_csv_lines": _generate_csv_lines(rng),
        "fare_messages": _generate_topic_messages(rng, 500, lambda: _fields(rng)),
        "encoded_messages": _generate_topic_messages(
            rng, 300, lambda: _generate_envelope(rng, codes)
        ),
        "result_messages": _generate_topic_messages(
            rng, 500, lambda: _generate_result(rng)
        ),
        "metric_messages": _generate_topic_messages(
            rng, 450, lambda: {"MSE": rng.expovariate(1e-6)}
        ),
        "run_log_lines": _generate_log_lines(rng),
        "run_metrics": _reports(rng),
        "experiments": [("nightly", START_TIME), ("unused", START_TIME)],
        "saved_codes": [
            ("airline", "Alder", 4),
            ("airline", "Gone", 9),
            ("flight", "F1", 0),
        ],
        "warmup_fares": [
            (
                i,
                *(rng.randrange(3) for _ in CATEGORICAL_COLUMNS),
                2.5 + i,
                9,
                4000 + i**3,
            )
            for i in range(6)
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_table(folder, name, rows)


def _generate_offsets(rng, count):
    """Yield strictly increasing offsets that start below zero and have a few large gaps."""
    offset = -40
    for _ in range(count):
        offset += rng.choices([1, 3, 70_000], [90, 9, 1])[0]
        yield offset


def _generate_offer(rng):
    flight = 0 if rng.random() < 0.35 else int(rng.paretovariate(0.6))
    seat_class = rng.choices([0, 1, 2], [2, 3, 1])[0]
    days_left = rng.randrange(-1, 50)
    price = (
        900 * (1 + flight * 7 % 5) * [3, 1, 6][seat_class] * (1 + 5 / (days_left + 4))
    )
    values = [
        rng.choices(AIRLINES, [9, 5, 3, 1, 1, 1, 1, 1])[0],
        "F" + "/codeshare" * 300 if flight == 9 else f"F{flight}",
        rng.choices(CITIES, [9, 5, 3, 1, 1])[0],
        rng.choice(["Dawn", "Noon", "Dusk"]),
        rng.choice(["none", "one"]),
        rng.choice(["Dawn", "Noon", "Dusk"]),
        rng.choice(CITIES[:3]),
        ["Plus", "Saver", "Suite"][seat_class],
        rng.choices([round(rng.uniform(1, 20), 2), NAN, INF, 0.0], [97, 1, 1, 1])[0],
        days_left,
        rng.choices(
            [int(price * rng.uniform(0.9, 1.1)), 0, -5, 9999, 10000], [196, 1, 1, 1, 1]
        )[0],
    ]
    if rng.random() < 0.05:
        values[rng.randrange(len(CATEGORICAL_COLUMNS))] = rng.choice(EDGE_CASE_STRINGS)
    return [None if rng.random() < 0.01 else value for value in values]


def _generate_csv_lines(rng):
    headers = {
        "a 1+%.csv": HEADER,
        "b.csv": f"{HEADER},currency",
        "_c.csv": f"{HEADER},seats_left",
        "d.csv": None,
        "É.csv": HEADER.replace("price", "Price"),
        "f.csv": "  ",
    }
    edge_case_numbers = [
        "13.0",
        " 7 ",
        "-0.5",
        "+4",
        "NaN",
        "12,480",
        "88000000000",
        "1e3",
        ".5",
        "5.",
        " ",
    ]
    rows = [
        ("only_header.csv", 1, HEADER),
        ("headless.csv", 2, "1,A,F,X,d,s,a,Y,c,2.5,3,900"),
    ]
    for file_name, header in headers.items():
        rows.append((file_name, 1, header))
        for line_no in range(2, 90):
            fields = [rng.randrange(200), *_generate_offer(rng), "9"][
                : rng.choice([13] * 9 + [12] * 9 + [4])
            ]
            if rng.random() < 0.15 and file_name != "b.csv":
                fields[min(rng.choice([0, 9, 10, 11]), len(fields) - 1)] = rng.choice(
                    edge_case_numbers
                )
            buffer = io.StringIO()
            csv.writer(buffer, lineterminator="").writerow(fields)
            malformed_line = rng.choice([None, "", "   ", ",,,", HEADER, "#1,A"])
            is_malformed = rng.random() < 0.06 and file_name != "b.csv"
            rows.append(
                (
                    file_name,
                    line_no,
                    malformed_line if is_malformed else buffer.getvalue(),
                )
            )
    return rows


def _generate_topic_messages(rng, count, payload_factory):
    rows = []
    for offset in _generate_offsets(rng, count):
        if rows and rng.random() < 0.05:
            rows.append((offset, *rng.choice(rows)[1:]))
            continue
        payload = json.dumps(payload_factory(), ensure_ascii=rng.random() < 0.5)
        sent_at = START_TIME + timedelta(seconds=rng.randrange(5 * 3600))
        rows.append((offset, rng.choice(["1", "2", None]), payload, sent_at))
    for index, payload in zip(
        rng.sample(range(count), len(MALFORMED_PAYLOADS)), MALFORMED_PAYLOADS
    ):
        rows[index] = (*rows[index][:2], payload, rows[index][3])
    return rows


def _corrupt_fields(rng, fields):
    if rng.random() < 0.1:
        fields[rng.choice(list(fields))] = rng.choice(
            [NAN, None, "n/a", 3, 2.5, [], {"a": "b"}]
        )
    if rng.random() < 0.03:
        del fields[rng.choice(list(fields))]
    return fields


def _fields(rng):
    values = [rng.randrange(10**6), *_generate_offer(rng)]
    return _corrupt_fields(
        rng, dict(zip([JSON_ROW_NUMBER, *FARE_COLUMNS[1:]], values)) | {"note": "x"}
    )


def _generate_envelope(rng, codes):
    raw = _fields(rng)
    encoded = dict(raw)
    for name, mapping in codes.items():
        if isinstance(raw.get(name), str):
            encoded[name] = mapping.setdefault(raw[name], len(mapping)) + (
                rng.random() < 0.01
            )
    return _corrupt_fields(rng, {"not_transformed": raw, "transformed": encoded})


def _generate_result(rng):
    price = rng.choices([float(rng.randrange(1000, 9000, 100)), 90_000.0], [99, 1])[0]
    error = rng.choices([rng.gauss(0, 900), 5000.0], [9, 1])[0]
    airline = rng.choice([*AIRLINES, "", "NaN"])
    result = {"true_value": price, "predicted_value": price + error, "airline": airline}
    return _corrupt_fields(rng, result | {"metric_rmse": -1})


def _generate_log_lines(rng):
    edge_case_lines = [
        None,
        "",
        "Time: 3 seconds, RAM: 4.5 Mb.",
        "RAM: 70.5, Time: 2.5e-05",
        "time: 1.5 RAM: 2.5",
        "Time: -1.5 RAM: 2.5",
        "Time: 1,5 RAM: 2.5",
        "Time: x Time: 9.5 RAM: 80.25 RAM: 1.0",
    ]
    rows = [
        ("single.txt", 4, "Time: 1.5 RAM: 2.5"),
        ("none.txt", 1, None),
        (".txt", 1, "x"),
    ]
    rows += [
        ("far.txt", n, f"Time: {1 + n % 3}.0 RAM: {900.5 if n else 1.5}")
        for n in range(400)
    ]
    config_names = [
        "nodes_1_opt_False",
        "nodes_01_opt_True",
        "nodes_12_opt_True",
        "nodes_2_opt_true",
        "a b",
    ]
    for file_name in [
        *(f"{name}.txt" for name in config_names),
        "nodes_3_opt_True.TXT",
        "x.txt.bak",
    ]:
        for line_no in range(1, 90, 2):
            ram = 40.1 if "True" in file_name else rng.uniform(30, 50)
            line = f"Time: {rng.lognormvariate(2, 0.3)} seconds, RAM: {ram} Mb."
            is_edge_case = rng.random() < 0.2 and ram != 40.1
            rows.append(
                (
                    file_name,
                    line_no,
                    rng.choice(edge_case_lines) if is_edge_case else line,
                )
            )
    return rows


def _reports(rng):
    rows = [
        (
            f"run{rng.randrange(12)}",
            rng.choices(["nightly", "Nightly", "sweep", "rare"], [9, 3, 5, 0.3])[0],
            rng.choice(["MSE", "MAE", "mse", None]) or "MSE",
            rng.choice([1.0, 2.0, rng.random(), rng.random(), None, NAN, INF]),
            START_TIME + timedelta(hours=rng.randrange(4)),
        )
        for _ in range(200)
    ]
    return [*rows, *rows[:20], ("run0", "never_valid", "MSE", NAN, START_TIME)]
