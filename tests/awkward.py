"""Generate a small loan portfolio with many edge cases.

All data is synthetic, including the notes and the deliberately corrupted lines. Timestamps are
sampled from a short list, so ties, exact boundaries and DST transitions are common. One skewed
account has a third of the rows, and every column except the row IDs is nullable.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

from duecourse import schema
from tests.support import write_tables

SKEWED_ACCOUNT = 7
ACCOUNTS = [SKEWED_ACCOUNT] * 12 + [None] * 3 + list(range(100, 121))

BILLING_DAYS = [
    datetime(2023 + month // 12, month % 12 + 1, 5) for month in range(6, 27)
]
DST_TRANSITIONS = [datetime(2024, 3, 10, 2, 30), datetime(2024, 11, 3, 1, 30)]
MICROSECOND = timedelta(microseconds=1)
OFFSETS = [
    timedelta(hours=hours) + micros * MICROSECOND
    for hours in (-720, -168, -24, 0, 0, 9, 24, 72, 144, 168, 372)
    for micros in (-1, 0, 0, 0, 1)
]

CATEGORIES = {
    "experian_bucket": [*schema.BUREAU_GRADES, "", "a"],
    "due_level_tenor_type": [
        *schema.TENOR_TYPES,
        *[schema.PAY_LATER] * 5,
        "pl only",
        "PL only ",
    ],
    "type": [*schema.CHANNELS, *[schema.CALL] * 4, schema.SMS, "call", "", "ALL"],
    "disp_outcome": ["PAID", "PTP", "PTP", "RNR", "ptp"],
    "call_type": ["OUTBOUND"] * 5 + ["INBOUND"],
    "call_status": ["ANSWERED", "NOT_ANSWERED", "NOT_ANSWERED", "answered"],
    "contact_category": [
        schema.REACHED,
        schema.NOT_REACHED,
        schema.NOT_REACHED,
        "voicemail",
    ],
    "response_sentiment": [*schema.SENTIMENTS, ""],
    "label": ['said "soon", maybe', "café \\", " NA ", "நாளை", '"', "long, " * 2500],
}

EDGE_CASE_CELLS = {
    "bigint": [
        "1.0",
        " 2 ",
        "1.5",
        "1e2",
        "25e-1",
        "+3",
        "--",
        "9" * 20,
        "0x1F",
        ".0",
        "1_0",
        ".",
    ],
    "double": [
        "1e3",
        ".5",
        "5.",
        " -2.5 ",
        "12,480.50",
        "inf",
        "1d",
        "₹9",
        "e5",
        "1.#IND",
    ],
    "timestamp_ntz": [
        "2024-02-30",
        "13/13/2024",
        "2024-3-5",
        "2024-03-05 24:00",
        "2024-03-05T9:05",
        "5 MAR 2024 09:05:30.25",
        "5 Foo 2024",
        "2024-03-05 09:05:60",
        "2024-03-05 09:05:30+05:30",
        "0000-01-01",
        "240305",
    ],
    "string": ["NA", "null", "na"],
}
DATE_FORMATS = [
    "%Y-%m-%d",
    "%Y/%m/%d",
    "%m/%d/%Y",
    "%d/%m/%Y",
    "%d %b %Y",
    "%b %d, %Y",
    "%Y%m%d",
]

PLANS = [
    ("training", date(2023, 9, 5), 6, 12),
    ("month_end", date(2024, 1, 31), 4, 1),
    ("leap_day", date(2024, 2, 29), 2, 12),
    ("before_data", date(2001, 6, 15), 2, 2),
    ("paused", date(2024, 6, 5), 0, 12),
    ("negative_count", date(2024, 6, 5), -2, 12),
    ("no_length", date(2024, 6, 5), 2, 0),
    ("negative_length", date(2024, 6, 5), 1, -3),
]


def write_edge_case_tables(folder, seed=0):
    rng = random.Random(seed)
    dues = _with_duplicates(rng, "due_id", [_random_due(rng) for _ in range(450)])
    contacts = _with_duplicates(
        rng, "contact_id", [_random_contact(rng) for _ in range(1200)]
    )
    restatements = [
        _random_due(rng)
        | {
            "restatement_id": restatement_id,
            "due_id": rng.randrange(400, 560),
            "restated_at": datetime(2025, 4, rng.randint(1, 3)),
            "fl_cancelled": rng.choice([0, 0, 1, None, 2]),
        }
        for restatement_id in range(200)
    ]
    feed = []
    for contact_id in rng.sample(range(1100, 1600), 250):
        contact = _random_contact(rng)
        delay = rng.choice(
            [-MICROSECOND, timedelta(hours=48), timedelta(hours=48) + MICROSECOND]
        )
        received_at = (contact["created_at"] or datetime(2025, 4, 1)) + delay
        feed.append(contact | {"contact_id": contact_id, "received_at": received_at})
    return write_tables(
        folder,
        dues=dues,
        contacts=contacts,
        due_restatements=_with_redeliveries(rng, restatements),
        contact_feed=_with_redeliveries(rng, feed),
        due_csv=_make_csv_export(rng, "dues", dues, schema.DUE_FIELDS),
        contact_csv=_make_csv_export(
            rng, "contacts", contacts[:600], schema.CONTACT_FIELDS
        ),
        window_plans=PLANS,
        followup_trial=_with_duplicates(
            rng, "trial_id", [_random_trial_row(rng) for _ in range(300)]
        ),
    )


def _random_due(rng):
    due_date = rng.choice(BILLING_DAYS) + rng.choice([timedelta(0)] * 100 + OFFSETS)
    return _row(
        rng, schema.DUE_FIELDS, lan=rng.choice([*ACCOUNTS, 200]), due_date=due_date
    )


def _random_trial_row(rng):
    due = _random_due(rng)
    arm = rng.choice([*schema.TRIAL_ARMS * 3, "", "sms"])
    return _row(rng, schema.TRIAL, lan=due["lan"], due_date=due["due_date"], arm=arm)


def _random_contact(rng):
    day = rng.choice([*BILLING_DAYS, *DST_TRANSITIONS, datetime(1970, 1, 1)])
    created_at = day + rng.choice(OFFSETS)
    return _row(
        rng,
        schema.CONTACT_FIELDS,
        lan=rng.choice([*ACCOUNTS, 300]),
        created_at=created_at,
        disp_outcome_date=created_at + timedelta(days=rng.choice([-1, 0, 3, 30])),
    )


def _row(rng, fields, **overrides):
    def random_value(name, dtype):
        if dtype == "string":
            return rng.choice(CATEGORIES.get(name, ["fixed", "mixed", "AUTO"]))
        if dtype == "double":
            return rng.choice(
                [rng.random()] * 5 + [0.0, 0.5, 1.0, 1.5, -3.0, 9e6, float("nan")]
            )
        return (
            rng.choice([0, 1] * 10 + [2, -1])
            if name.startswith("fl_")
            else rng.randint(1, 5)
        )

    row = {
        name: random_value(name, dtype) for name, dtype in fields.items()
    } | overrides
    return {name: None if rng.random() < 0.06 else value for name, value in row.items()}


def _with_duplicates(rng, id_col, rows):
    rows = _with_redeliveries(rng, rows)
    return [row | {id_col: index} for index, row in enumerate(rows)]


def _with_redeliveries(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 20) + [rows[0]] * 40
    rng.shuffle(rows)
    return rows


def _make_csv_export(rng, name, rows, fields):
    headers = [
        list(fields),
        sorted(fields),
        [*list(fields)[:-2], "unused"],
        list(fields),
    ]
    rows_per_file = [rows[0::3], rows[1::3], rows[2::3], []]
    lines = []
    for file_index, (header, file_rows) in enumerate(zip(headers, rows_per_file)):
        file_lines = [_format_csv_line(rng, header)]
        for row in file_rows:
            cells = [
                _format_cell(rng, row.get(field), fields.get(field, "string"))
                for field in header
            ]
            line = _format_csv_line(rng, cells)
            corrupted = [
                f"{line},",
                line[:40],
                f'"{line}',
                f'"a"b{line}',
                f'a"b{line}',
                "",
                "  ",
            ]
            file_lines.append(rng.choice(corrupted) if rng.random() < 0.15 else line)
        lines += [
            (f"{name} [{file_index}].csv", line_no, text)
            for line_no, text in enumerate(file_lines, 1)
        ]
    line_ids = rng.sample(range(10 * len(lines)), len(lines))
    return [(line_id, *line) for line_id, line in sorted(zip(line_ids, lines))]


def _format_cell(rng, value, dtype):
    if rng.random() < 0.1:
        return rng.choice(EDGE_CASE_CELLS[dtype])
    if isinstance(value, datetime):
        return value.strftime(
            rng.choice(DATE_FORMATS) + rng.choice(["", " %H:%M", "T%X.%f"])
        )
    return "" if value is None else str(value)


def _format_csv_line(rng, cells):
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(cells)
    return buffer.getvalue()
