"""Small input tables covering edge cases. All IDs, amounts and malformed lines are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.schema import (
    PAYMENT_FIELDS,
    PROFILE_CATEGORICAL_FEATURES,
    PROFILE_NUMERIC_FEATURES,
)

NAN = float("nan")

_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "params": pa.list_(pa.struct([("param", pa.string()), ("setting", pa.string())])),
}

TABLE_SCHEMAS = {
    "payments": {**PAYMENT_FIELDS, "received_at": "timestamp_ntz"},
    "export_files": {
        "file_id": "bigint",
        "file_name": "string",
        "delivered_at": "timestamp_ntz",
    },
    "export_lines": {"file_id": "bigint", "line_no": "bigint", "raw_line": "string"},
    "ledger_entries": {
        "customer_id": "string",
        "transaction_amount": "double",
        "transaction_date": "string",
    },
    "risk_labels": {"customer_id": "string", "is_high_risk": "bigint"},
    "score_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "customer_id": "string",
        **{
            c: "double" if c.endswith(("mean", "std")) else "bigint"
            for c in PROFILE_NUMERIC_FEATURES
        },
        **{name: PAYMENT_FIELDS[name] for name in PROFILE_CATEGORICAL_FEATURES},
    },
    "prediction_log": {
        "prediction_id": "bigint",
        "run_id": "bigint",
        "score": "double",
        "outcome": "bigint",
        "scored_at": "timestamp_ntz",
    },
    "model_runs": {
        "run_id": "bigint",
        "experiment": "string",
        "model_name": "string",
        "run_status": "string",
        "started_at": "timestamp_ntz",
        "params": "params",
    },
    "field_definitions": {"field_name": "string", "meaning": "string"},
}

START = datetime(2024, 1, 1)
HEADER = ",".join(PAYMENT_FIELDS)

_CUSTOMERS = ["hot"] * 20 + [f"c{i}" for i in range(36)] + ["C1", "c1 ", "", None]
_CATEGORIES = [
    *["top_up"] * 5,
    *[
        "Top_Up",
        "a.b",
        "a`b",
        'x, "y"',
        "it's",
        "${x}",
        "back\\slash",
        "",
        "MISSING",
        "nan",
        "ALL",
    ],
    *["café", "cafe\u0301", "�", "\U0001f3ae", None],
]


def write_table(
    data_dir: Path, name: str, rows: list[dict], part: str | None = None
) -> None:
    """Write rows as a Parquet table, or as one ``part`` file of it. Missing columns are null."""
    schema = pa.schema(
        [(column, _TYPES[dtype]) for column, dtype in TABLE_SCHEMAS[name].items()]
    )
    path = data_dir / f"{name}.parquet"
    if part is not None:
        path /= f"{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    # Streaming queries ignore dotfiles, so write to one and rename it to avoid partial reads.
    temp_path = path.with_name(".draft")
    pq.write_table(pa.Table.from_pylist(rows, schema), temp_path)
    temp_path.rename(path)


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all nine tables and return the directory. Tables not provided are written empty."""
    for name in TABLE_SCHEMAS:
        write_table(data_dir, name, tables.get(name, []))
    return str(data_dir)


def make_export_line(**overrides: str) -> str:
    """Build a CSV export line from valid defaults and the given field overrides."""
    defaults = (
        "t,b,a,s,c,XTS,999,p,q,top_up,till,-12.5,12,2024-03-05T10:00:00Z,2,0".split(",")
    )
    return ",".join((dict(zip(PAYMENT_FIELDS, defaults)) | overrides).values())


def awkward_tables() -> dict[str, list[dict]]:
    """Build tables with ties, duplicates, gaps, similar strings, bin-edge values and key skew."""
    rng = random.Random(7)
    lines_by_file = make_export_lines_by_file()
    return {
        "payments": _generate_payments(rng),
        "export_files": [
            {
                "file_id": file_id,
                "file_name": f"in box/{file_id % 9}.csv",
                "delivered_at": START,
            }
            for file_id in [*lines_by_file, 99]
            if file_id != 8
        ],
        "export_lines": [
            {"file_id": file_id, "line_no": line_no, "raw_line": text}
            for file_id, lines in lines_by_file.items()
            for line_no, text in enumerate(lines, 1)
            if text is not None
        ],
        "ledger_entries": _generate_ledger(rng),
        "risk_labels": [
            {
                "customer_id": customer_id,
                "is_high_risk": rng.choice([0, 0, 0, 1, 1, 2, None]),
            }
            for customer_id in ["hot", "", "stranger", *[f"c{i}" for i in range(32)]]
        ],
        "score_requests": _generate_requests(rng),
        "prediction_log": _generate_predictions(rng),
        "model_runs": _generate_model_runs(),
        "field_definitions": [
            {"field_name": name, "meaning": meaning}
            for name, meaning in [
                *[
                    ("amount", "money"),
                    ("amount", "Money"),
                    ("amount", "money"),
                    ("amount", None),
                ],
                *[
                    ("Amount ", "padded"),
                    ("stale", None),
                    (None, "nameless"),
                    ("batch_id", ""),
                ],
            ]
        ],
    }


def blank_tables() -> dict[str, list[dict]]:
    """Build minimal tables in which almost every nullable column is null."""
    return {
        "payments": [
            {"customer_id": customer_id, "received_at": START + timedelta(days=100 * i)}
            for i, customer_id in enumerate(["a", "a", "b", None])
        ],
        "export_files": [{"file_id": 1, "file_name": "1.csv", "delivered_at": START}],
        "export_lines": [
            {"file_id": 1, "line_no": line_no, "raw_line": text}
            for line_no, text in enumerate([HEADER, "," * 15, ",,,,a" + "," * 11], 1)
        ],
        "ledger_entries": [{"customer_id": "a"}, {}],
        "risk_labels": [{"customer_id": "a", "is_high_risk": 1}, {"customer_id": "b"}],
        "score_requests": [{"request_id": 1, "requested_at": START, "value_mean": 5.0}],
        "prediction_log": [{"prediction_id": 1, "run_id": 1, "scored_at": START}],
        "model_runs": [
            {"run_id": 1, "experiment": "", "run_status": "", "started_at": START}
        ],
        "field_definitions": [{}],
    }


def make_export_lines_by_file() -> dict[int, list[str | None]]:
    """Return export lines keyed by file ID. None marks a missing line number."""
    invalid_times = [
        *[
            "2024-02-30 10:00:00",
            "2024-03-05",
            "2024-03-05 24:00:00",
            "2024/03/05 10:00:00",
        ],
        *[
            "2024-03-05 10:00:60",
            "2024-03-05 10:00:00.1234567",
            "2024-03-05 10:00:00+3",
        ],
    ]
    valid_times = ["2024-02-29 23:59:59.5-04:30", '"2024-03-10T02:30:00.000001"', "N/A"]
    texts = [
        '"a,b"',
        '"say ""hi"""',
        '""""',
        '""',
        '"NA"',
        "na",
        " x ",
        "\\",
        "#",
        "x\u2028",
        "\0",
    ]
    malformed = ['"open', 'mid"dle', '"a"b', ' "a"', '"a" ', '"""']
    numbers = [
        "+1",
        "1.",
        ".5",
        "1e3",
        " 1",
        "1" * 19,
        "١",
        "-",
        "1\u0085",
        "nan",
        "-0",
        "007",
    ]
    return {
        1: [
            HEADER,
            make_export_line(),
            make_export_line(),
            "",
            make_export_line(customer_id="d"),
            HEADER,
            " ",
        ],
        2: [
            HEADER,
            *[
                make_export_line(transaction_start_time=t)
                for t in invalid_times + valid_times
            ],
        ],
        3: [
            HEADER,
            *[make_export_line(product_category=text) for text in texts + malformed],
        ],
        4: [
            HEADER,
            *[make_export_line(amount=n) for n in numbers],
            make_export_line(abs_value="1.5"),
        ],
        5: [
            HEADER,
            *[make_export_line(fraud_result=n) for n in numbers],
            make_export_line() + ",",
        ],
        6: ["", '"a ""b""",,a', "1,NA,", "2", "-3,1.5,NULL", "", "4,2,"],
        7: [HEADER],
        8: [
            make_export_line(),
            make_export_line(customer_id="unlisted", abs_value="9" * 18),
        ],
        9: [
            '"broken',
            "a,b",
            make_export_line(product_id='"' + 'long"", ' * 20000 + '"'),
        ],
        10: [
            None,
            make_export_line(),
            None,
            None,
            make_export_line(country_code="x", amount="y"),
            "a,b",
        ],
        11: ["", ""],
    }


def _generate_payments(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(400):
        # Use multiples of ten days so that many payments are exactly 30 or 90 days apart.
        event_time = START + timedelta(
            days=10 * rng.choice([*range(9), *range(13, 28)]),
            hours=rng.choice([0, 0, 2, 23]),
            microseconds=rng.choice([0, 0, 0, 1, -1, 1_800_000_000]),
        )
        amount = rng.choice(
            [0.0, -0.0, NAN, None, 30.0, -30.0, *[rng.uniform(-90, 210)] * 9]
        )
        rows.append(
            {
                "transaction_id": rng.choice([f"t{rng.randrange(900)}"] * 15 + [None]),
                "batch_id": rng.choice(["b1", "b2", None]),
                "account_id": rng.choice(
                    ["house", "MISSING", None, f"a{rng.randrange(400)}"]
                ),
                "subscription_id": f"s{rng.randrange(5000)}",
                "customer_id": rng.choice(_CUSTOMERS),
                "currency_code": rng.choice(["XTS"] * 8 + ["xts", None]),
                "country_code": rng.choice([999, 999, None]),
                "provider_id": rng.choice(["p1", "p2", "p10", None]),
                "product_id": rng.choice(["q1", "q2", "q" * 3000, None]),
                "product_category": rng.choice(_CATEGORIES),
                "channel_id": rng.choice(["web", "Web", "nan", "MISSING", None, None]),
                "amount": amount,
                "abs_value": rng.choice([None, 0, 30, 300, rng.randrange(300)]),
                "transaction_start_time": rng.choice([event_time] * 30 + [None]),
                "pricing_strategy": rng.choice([2, 10, -1, None, None]),
                "fraud_result": rng.choice(
                    [0, 0, 0, 0, 1, int((amount or 0) > 90), 2, None]
                ),
                "received_at": event_time
                + timedelta(days=rng.choice([0, 0, 1, 2, 45, -1])),
            }
        )
    for row in rng.sample(rows, 60):
        overrides = rng.choice(
            [{}, {"amount": None}, {"amount": NAN}, {"channel_id": "zz"}]
        )
        delay = timedelta(days=rng.choice([0, 0, 70]))
        rows.append(row | overrides | {"received_at": row["received_at"] + delay})
    late_update = {
        "received_at": datetime(2024, 7, 1),
        "provider_id": "new",
        "pricing_strategy": 7,
    }
    # This time falls in New York's DST gap, when the clocks jump from 02:00 to 03:00.
    dst_gap = {
        "customer_id": "night",
        "transaction_start_time": datetime(2024, 3, 10, 2, 30),
    }
    return [
        *rows,
        rows[0] | late_update | {"fraud_result": None},
        rows[1] | dst_gap,
        {"customer_id": "blank", "received_at": datetime(2024, 9, 1)},
        {
            "transaction_start_time": datetime(2024, 10, 31, 5),
            "received_at": datetime(2024, 11, 1),
        },
    ]


def _generate_ledger(rng: random.Random) -> list[dict]:
    dates = [
        *[
            "2024-03-05",
            "2024/03/05",
            "2024/02/29T23:59:59.123456Z",
            "2024-03-10 02:30:00+03:00",
        ],
        *[
            "2024-03/05",
            "2023-02-29",
            "2024-03-05Z",
            "2024-03-05 10:00",
            " 2024-03-05",
            "2024-3-5",
        ],
        *[
            "2024-03-05 24:00:00",
            "2024-03-05\n",
            "0000-01-01",
            "2024-03-05T",
            "",
            "soon",
            None,
        ],
    ]
    return [
        {
            "customer_id": rng.choice([*_CUSTOMERS[18:24], "own", None]),
            "transaction_amount": rng.choice([NAN, None, 0.1, -7.5, 1e6]),
            "transaction_date": date,
        }
        for date in dates * 2
    ]


def _generate_requests(rng: random.Random) -> list[dict]:
    choices = {
        "bigint": [None, 0, 2, 10, 30, 999],
        "double": [None, NAN, 0.0, 2.0, 11.5, 300.0],
    }
    choices["string"] = [None, "MISSING", "unheard of", "p1", "top_up", "web", "XTS"]
    schema = TABLE_SCHEMAS["score_requests"]
    rows = [
        {
            name: rng.choice(choices.get(dtype, [START]))
            for name, dtype in schema.items()
        }
        | {"request_id": request_id}
        for request_id in range(30)
    ]
    rows[0]["recency"], rows[1]["country_code"], rows[2]["value_std"] = -1, -1, -0.5
    return [*rows, *rows[:5], {"request_id": 30, "requested_at": START}]


def _generate_predictions(rng: random.Random) -> list[dict]:
    # Multiplying 0.07, 0.29 or 0.58 by 100 doesn't give an exact integer in floating point.
    scores = [
        0.0,
        1.0,
        0.5,
        0.07,
        0.29,
        0.58,
        0.99,
        0.28999999999999,
        NAN,
        None,
        -1.0,
        1.01,
    ]
    cases = [
        (rng.choice([1, 1, 2]), rng.choice([*scores, *[rng.random()] * 8]), outcome)
        for outcome in [0, 0, 1, 1, 2, None] * 40
    ]
    cases += [(run_id, 0.5, outcome) for run_id in (3, 4) for outcome in (0, 1, 1)]
    cases += [(5, 0.2, 0), (5, 0.3, 0), (6, None, 1), (77, 1.0, 1)]
    rows = [
        dict(
            zip(TABLE_SCHEMAS["prediction_log"], (i, *case, START + timedelta(days=i)))
        )
        for i, case in enumerate(cases)
    ]
    return rows + rng.sample(rows, 40)


def _generate_model_runs() -> list[dict]:
    params = [("depth", "4"), ("rate", None), None, (None, "x"), ("a", "")]
    runs = [
        (1, "base", "forest", "finished", params),
        (2, "Base", None, "finished", []),
        (3, "base", "logit", "finished", None),
        (4, "base", "logit", "finished", params[1:4]),
        (5, "base", "logit", "finished", None),
        (6, "other", "logit", "failed", None),
        (7, "other", "logit", "Finished", None),
    ]
    return [
        dict(zip(TABLE_SCHEMAS["model_runs"], (*run[:4], START, run[4])))
        for run in runs
    ]
