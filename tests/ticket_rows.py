"""Small ticket tables and raw input lines for tests. The lines are synthetic, and many are deliberately malformed."""

import json
from datetime import date, datetime
from decimal import Decimal

TICKET_SCHEMA = (
    "id bigint, created_at timestamp_ntz, updated_at timestamp_ntz, member_id bigint, status string, priority int, "
    "refund_amount decimal(10,2), subject string, body string, details string"
)
MEMBER_SCHEMA = "member_id bigint, membership_id bigint, created_at timestamp_ntz, updated_at timestamp_ntz"

EARLY = "2024-03-10 02:30:00"
LATE = "2024-11-05 10:00:00"


def to_json_line(**fields):
    return json.dumps(fields, ensure_ascii=False).encode()


def make_raw_line_rows(lines_by_day):
    """Build (line_id, date, line) rows with sequential IDs, assigning each list of lines a consecutive date."""
    dated_lines = [
        (date(2024, 11, day), line)
        for day, lines in enumerate(lines_by_day, 1)
        for line in lines
    ]
    return [(line_id, *dated_line) for line_id, dated_line in enumerate(dated_lines)]


EDGE_CASE_LINES = make_raw_line_rows(
    [
        [to_json_line(id=50), b"export interrupted"],
        [to_json_line(id=-1, desk="a"), to_json_line(id=0, desk=None)],
        [
            to_json_line(
                id=5,
                updated_at=EARLY,
                status="open  ",
                subject="😀" * 39 + "  cut",
                details={"tags": []},
            ),
            to_json_line(
                id=5,
                updated_at=EARLY,
                status=" new\t",
                details={"tags": ["a", "b"], "device": {"os": "x" * 50}},
            ),
            b'{"id":9,"status":"caf\xe9 \xe2\x82","body":"\\u00e9\\n","details":null}',
        ],
        [
            to_json_line(id=70),
            to_json_line(id="71"),
            to_json_line(id=72, created_at="2024-11-05T10:15:00Z"),
        ],
        [
            to_json_line(id=5, updated_at=LATE),
            to_json_line(id=5),
            to_json_line(id=7),
            to_json_line(id=9),
            to_json_line(id=10, Status="no"),
        ],
        [
            to_json_line(id=7, updated_at=LATE),
            to_json_line(id=50, status="   ", details='{"tags": ["text"]}', priority=1),
        ],
    ]
)

EDGE_CASE_TICKETS = [
    {"id": -3, "created_at": datetime(2024, 11, 1)},
    {
        "id": 5,
        "created_at": datetime(2024, 3, 10, 2, 30, 0, 999_999),
        "updated_at": datetime(2024, 11, 5, 10, 0, 0, 5),
    },
    {"id": 6, "created_at": datetime(2024, 12, 20), "status": "late"},
    {
        "id": 7,
        "created_at": datetime(2024, 11, 30, 23, 59, 59, 999_999),
        "status": "no time",
    },
    {
        "id": 9,
        "created_at": datetime(2024, 12, 1),
        "updated_at": datetime(2024, 12, 2),
        "status": " newer ",
    },
    {"id": 10},
    {
        "id": 11,
        "created_at": datetime(2024, 12, 15),
        "refund_amount": Decimal("99999999.99"),
    },
    {
        "id": 80,
        "subject": "",
        "body": ' "a"\r\n\t😀\\  ' * 9_000,
        "details": '{"tags": []}',
        "priority": 0,
    },
    {
        "id": 2**63 - 1,
        "created_at": datetime(2024, 12, 16),
        "refund_amount": Decimal("0.10"),
    },
]
