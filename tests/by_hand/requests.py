"""Reference parsing, validation and feature extraction for scoring requests, using the standard `json` module."""

import json
from collections import Counter

from tests.support import Tables

REQUEST_KEYS = ("Pclass", "Sex", "Age", "SibSp", "Parch", "Ticket", "Fare", "Embarked")
ALLOWED_VALUES = {
    "Pclass": (1, 2, 3),
    "Sex": ("female", "male"),
    "SibSp": range(9),
    "Parch": range(7),
    "Embarked": ("C", "Q", "S"),
}


def _parse_body(body: str | None) -> list[dict] | None:
    try:
        parsed = json.loads(body or "")
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    if len(parsed) < 2:
        data = parsed.get("data")
        return (
            data
            if isinstance(data, list) and all(isinstance(item, dict) for item in data)
            else None
        )
    lengths = {len(value) for value in parsed.values() if isinstance(value, list)} or {
        1
    }
    if len(lengths) > 1:
        return None
    return [
        {k: v[i] if isinstance(v, list) else v for k, v in parsed.items()}
        for i in range(lengths.pop())
    ]


def _cast_field(key: str, value):
    if key in ("Sex", "Ticket", "Embarked"):
        return value if isinstance(value, str) else None
    return float(value) if type(value) in (int, float) else None


def parse_request_records(tables: Tables) -> list[tuple]:
    rows = []
    for request_id, body in {
        row["request_id"]: row["body"] for row in tables.rows("score_requests")
    }.items():
        records = _parse_body(body)
        for record_no, record in [(-1, {})] if records is None else enumerate(records):
            rows.append(
                (
                    request_id,
                    record_no,
                    records is None,
                    *(_cast_field(key, record.get(key)) for key in REQUEST_KEYS),
                )
            )
    return rows


def errors(record: tuple) -> list[str]:
    invalid_fields = [
        key
        for key, value in zip(REQUEST_KEYS, record[3:])
        if value is None or value not in ALLOWED_VALUES.get(key, [value])
    ]
    return ["body"] if record[2] else invalid_fields


def expected_validation_results(tables: Tables) -> list[tuple]:
    return [
        (*record[:2], not errors(record), errors(record))
        for record in parse_request_records(tables)
    ]


def expected_model_features(tables: Tables) -> list[tuple]:
    valid_records = [
        record for record in parse_request_records(tables) if not errors(record)
    ]
    ticket_counts = Counter(row["ticket"] for row in tables.rows("passengers"))
    request_ticket_counts = Counter((record[0], record[8]) for record in valid_records)
    expected = []
    for (
        request_id,
        record_no,
        _,
        pclass,
        sex,
        age,
        sibsp,
        parch,
        ticket,
        fare,
        port,
    ) in valid_records:
        group_size = ticket_counts[ticket] + request_ticket_counts[request_id, ticket]
        relatives = sibsp + parch
        features = [
            sex == "male",
            age,
            group_size > 1,
            fare / group_size,
            *(pclass == level for level in (3, 2, 1)),
        ]
        features += [
            *(port == level for level in "CQS"),
            relatives == 0,
            relatives == 1,
            relatives in (2, 3),
            relatives >= 4,
        ]
        expected.append((request_id, record_no, group_size, list(map(float, features))))
    return expected
