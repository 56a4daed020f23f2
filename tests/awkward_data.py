"""Copies of the standard tables with synthetic edge-case rows appended."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.making import INF, NAN, at, make_account, make_transaction

_TIMESTAMPS = [
    *(None, "", " 2025-01-10 12:00:00", "2025-01-10 12:00:00\n", "2025-1-10 12:00:00"),
    *(
        "2025-01-10T12:00:00",
        "2025-01-10 24:00:00",
        "2025-02-29 00:00:00",
        "2024-02-29 23:59:59",
    ),
    *(
        "2025-03-09 02:30:00",
        "2025-03-09 03:10:00",
        "2024-11-03 01:30:00",
        "1969-12-31 23:59:59",
    ),
    "0001-01-01 00:00:00",
]
_AMOUNTS = [None, NAN, INF, -INF, 0.0, -0.0, -1.0, -0.5, 10.0, 100.0, 1000.0, 1000.01]
_COORDINATES = [
    (None, 1.0),
    (NAN, 1.0),
    (1.0, INF),
    (91.0, 0.0),
    (0.0, 0.0),
    (-40.0, 80.0),
    (40.0, 260.0),
]
_MERCHANTS = [
    None,
    "",
    "\t\xa0",
    " CORNER shop\xa0",
    "FRAUD_Corner Shop",
    'Café "Zwölf", 東京',
]
_FLAG_TEXTS = [
    "RULE_VIOLATION:TRY_2X (a); RULE_VIOLATION:TRY_2X; RULE_VIOLATION:TRY_2X; RULE_VIOLATION:B",
    "RULE_VIOLATION: \xa0held by hand\t(see; notes); INFO:Checked",
    "RULE_VIOLATION:(no name); rule_violation:LOWER",
    "RULE_VIOLATION:A RULE_VIOLATION:B",
]
_CSV_FILES = [
    [
        ',"trans_date_trans_time",merchant,amt,is_fraud',
        '0,2025-04-08 10:00:00," a, ""b"" ", 1e2 ,1',
        '1,2025-04-08 10:00:00,"open,5,0',
        "",
        '2,2025-04-31 10:00:00,"",1e999,2',
        "3,,x,5d,",
        "4,,too,wide,0,0",
        "5,,x,5,-1",
    ],
    ["Unnamed: 0,trans_num,trans_date_trans_time"],
    ["", "a,b"],
]
_UPLOAD_BODIES = [
    '{"account_id": "a", "lat": "40", "long": 1e1, "city_pop": 12.0, "dob": "1990-02-30"}',
    '{"account_id": "fleet", "lat": 0, "long": 0, "account_creation_date": "2025-01-11"}',
    '{"account_id": "stranger", "last": "M\\u00fcller \\"Jr\\"", "more": {"lat": 5, "zip": "1"}}',
    '{"account_id": "a"} and more',
    '[{"account_id": "a"}]',
    '{"account_id": 7}',
]


def _build_transactions() -> list[dict]:
    overrides = [
        *({"trans_date_trans_time": timestamp} for timestamp in _TIMESTAMPS),
        *({"amt": amount} for amount in _AMOUNTS),
        *({"merch_lat": lat, "merch_long": long} for lat, long in _COORDINATES),
        *({"merchant": merchant} for merchant in _MERCHANTS),
        *(
            {"account_id": account_id}
            for account_id in (None, "stranger", "homeless", "adrift")
        ),
        *(
            {"is_fraud": 2},
            {"is_fraud": None},
            {"category": None},
            {"lat": None, "city_pop": None},
        ),
        *(
            {"account_id": "fleet", "trans_date_trans_time": at(seconds=n * n)}
            for n in range(600)
        ),
    ]
    rows = [
        make_transaction(f"odd-{index}", **fields)
        for index, fields in enumerate(overrides)
    ]
    duplicate = make_transaction(
        "copied", account_id="fleet", trans_date_trans_time=at(seconds=4)
    )
    return rows + [duplicate] * 300


def _build_results(signals: list[dict]) -> list[dict]:
    """Build result rows for a small run in which one transaction appears twice."""
    return [
        make_transaction(f"odd-{index % 3}", run_id=1, row_no=10 * index, **signal)
        for index, signal in enumerate(signals)
    ]


def _build_edge_case_rows() -> dict[str, list[dict]]:
    arrival_times = [datetime(2025, 4, 2, 8), datetime(2025, 4, 3, 8)]
    return {
        "card_transactions": _build_transactions(),
        "accounts": [
            make_account(),
            make_account("fleet", account_creation_date="2024-12-12T12:00:00.000001"),
            make_account(
                "homeless", lat=None, account_creation_date="2025-01-10T12:00:00.5"
            ),
            make_account(
                "adrift", long=NAN, account_creation_date="2025-01-10 12:00:00"
            ),
        ],
        "new_transactions": [
            *(
                row | {"received_at": arrival_times[0]}
                for row in _build_transactions()[:41] * 2
            ),
            make_transaction("copied", account_id="a", received_at=arrival_times[0]),
            make_transaction(
                "odd-3",
                account_id="fleet",
                merchant="New Stall",
                received_at=arrival_times[1],
            ),
        ],
        "csv_lines": [
            {"file_id": file_id, "line_no": 5 + 2 * index, "line_text": line}
            for file_id, lines in enumerate(_CSV_FILES)
            for index, line in enumerate(lines)
        ],
        "account_uploads": [
            {"upload_id": index, "received_at": arrival_times[0], "body": body}
            for index, body in enumerate(_UPLOAD_BODIES)
        ],
        "legit_companies": [{"line_no": -1, "company": "\tCorner Shop "}],
        "past_flags": _build_results(
            [{"rule_flags": text, "rule_triggered": 1} for text in _FLAG_TEXTS]
        ),
        "past_anomaly_scores": _build_results(
            [{"anomaly_score": score} for score in (-INF, -0.0, 0.0, -0.1)]
        ),
        "past_classifier_scores": _build_results(
            [{"fraud_probability": p} for p in (1.0, -0.0, INF, 0.25)]
        ),
    }


def write_edge_case_copy(data_dir: str, target_dir: Path) -> str:
    """Copy the tables to `target_dir` with the edge-case rows appended."""
    for name, rows in _build_edge_case_rows().items():
        original = pq.read_table(f"{data_dir}/{name}.parquet")
        edge_cases = pa.Table.from_pylist(rows, original.schema)
        pq.write_table(
            pa.concat_tables([original, edge_cases]), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def write_empty_copy(data_dir: str, target_dir: Path) -> str:
    """Write empty tables with the original schemas to `target_dir`."""
    for name in _build_edge_case_rows():
        empty_table = pq.read_schema(f"{data_dir}/{name}.parquet").empty_table()
        pq.write_table(empty_table, target_dir / f"{name}.parquet")
    return str(target_dir)
