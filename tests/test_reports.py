"""Test the exact reports against hand-computed results on a small dataset."""

from datetime import date
from math import sqrt

import pytest

from duecourse.catalog import JOBS
from duecourse.schema import NOT_REACHED, REACHED
from tests.support import at, sorted_rows, write_tables

JAN, FEB, MAR, APR = (date(2024, month, 1) for month in (1, 2, 3, 4))

# Account, due date, bounce stage (0 = paid, 4 = unresolved), and bureau grade.
DUES = [
    (1, "2024-01-05", 1, "A"),
    (1, "2024-02-05", 4, "A"),
    (1, "2024-04-05", 0, "B"),
    (2, "2024-01-05", 1, None),
    (2, "2024-02-05", 0, None),
]

# Account, timestamp, channel, whether the customer was reached, outcome, and promise-to-pay date.
CONTACTS = [
    (1, "2024-01-05 02:30", "CALL", False, None, None),
    (1, "2024-01-06 01:00", "CALL", True, "PTP", "2024-01-08"),
    (1, "2024-01-08 23:00", "SMS", True, "PAID", None),
    (1, "2024-01-12 02:30", "CALL", False, None, None),
    (2, "2024-02-05 00:00", "CALL", True, "PTP", "2024-02-06"),
]

# Account, due date, trial arm, and whether the due was still unpaid after five days.
TRIAL_ROWS = [
    (1, "2024-04-05", "NONE", 1),
    (1, "2024-04-05", "NONE", 0),
    (1, "2024-04-05", "SMS", 0),
    (1, "2024-05-05", "SMS", 1),
    (2, "2024-05-05", "sms", 0),
]

EXPECTED = {
    "monthly_bounce_funnel": [
        (JAN, 2, 2, 2, 0, 0, 0, 200.0, 200.0, 1.0, 1.0),
        (FEB, 2, 2, 1, 1, 1, 1, 200.0, 100.0, 0.5, 0.5),
        (APR, 1, 1, 0, 0, 0, 0, 100.0, 0.0, 0.0, 0.0),
    ],
    "roll_rates": [
        (JAN, "bounced", "paid", 1, 0.5),
        (JAN, "bounced", "unresolved", 1, 0.5),
        (FEB, "unresolved", "paid", 1, 1.0),
    ],
    "vintage_curves": [
        (JAN, 0, 2, 2, 0, 0.0),
        (JAN, 1, 2, 2, 1, 0.5),
        (JAN, 2, 2, 0, 1, 0.5),
        (JAN, 3, 2, 1, 1, 0.5),
    ],
    "bounce_spell_survival": [(1, 2, 1, 0.5, 0.5), (2, 1, 1, 1.0, 0.0)],
    "account_month_panel": [
        (1, JAN, 1, 1, 4, 0.0),
        (1, FEB, 1, 1, 0, 1.0),
        (1, MAR, 0, 0, 0, 1.0),
        (1, APR, 1, 0, 0, 2.0),
        (2, JAN, 1, 1, 0, 3.0),
        (2, FEB, 1, 0, 1, 4.0),
    ],
    "bounce_response_times": [
        (
            0,
            1,
            at("2024-01-05"),
            4,
            at("2024-01-05 02:30"),
            at("2024-01-06 01:00"),
            2,
            25,
        ),
        (1, 1, at("2024-02-05"), 0, None, None, None, None),
        (3, 2, at("2024-01-05"), 0, None, None, None, None),
    ],
    "promise_keeping": [
        (
            1,
            1,
            at("2024-01-06 01:00"),
            date(2024, 1, 8),
            at("2024-01-08 23:00"),
            "kept",
        ),
        (4, 2, at("2024-02-05"), date(2024, 2, 6), None, "unpaid"),
    ],
    "call_pressure": [
        (1, 3, 2, at("2024-01-06 01:00"), 0),
        (2, 1, 1, at("2024-02-05"), 0),
    ],
    "unanswered_call_streaks": [
        (1, 3, 2, 1, 1, at("2024-01-06 01:00")),
        (2, 1, 0, 0, 0, at("2024-02-05")),
    ],
    "channel_transitions": [
        ("CALL", False, "CALL", 1, 1, 1.0, 22),
        ("CALL", True, "SMS", 1, 1, 1.0, 70),
        ("SMS", True, "CALL", 1, 0, 1.0, 75),
    ],
    "plan_window_counts": [
        ("two", 0, date(2024, 1, 5), date(2024, 3, 4), 4, 5, 2, 2, 0.25),
        ("two", 1, date(2024, 2, 5), date(2024, 4, 4), 2, 1, 2, 1, 0.5),
    ],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    stage_flags = ("fl_bounce", "fl_bounce_tp3", "fl_bounce_tp5", "fl_unresolved")
    dues = [
        {"due_id": n, "lan": lan, "due_date": at(day), "experian_bucket": grade}
        | {
            "pre_due_pos": 100.0,
            "bounce_pos": 100.0 * bool(stage),
            "monthend_pos": float(n),
        }
        | {flag: int(stage > i) for i, flag in enumerate(stage_flags)}
        for n, (lan, day, stage, grade) in enumerate(DUES)
    ]
    contacts = [
        {"contact_id": n, "lan": lan, "created_at": at(time), "type": channel}
        | {
            "call_type": "OUTBOUND",
            "contact_category": REACHED if reached else NOT_REACHED,
        }
        | {
            "disp_outcome": outcome,
            "disp_outcome_date": promised_date and at(promised_date),
        }
        for n, (lan, time, channel, reached, outcome, promised_date) in enumerate(
            CONTACTS
        )
    ]
    trial = [
        {
            "trial_id": n,
            "lan": lan,
            "due_date": at(day),
            "arm": arm,
            "fl_bounce_tp5": unpaid,
        }
        for n, (lan, day, arm, unpaid) in enumerate(TRIAL_ROWS)
    ]
    tables = {"dues": dues, "contacts": contacts, "followup_trial": trial}
    plans = [("two", date(2024, 1, 5), 2, 2)]
    return write_tables(tmp_path_factory.mktemp("worked"), window_plans=plans, **tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, worked_dir, name):
    assert sorted_rows(JOBS[name](spark, worked_dir)) == EXPECTED[name]


def test_trial_effects_use_grade_of_latest_strictly_earlier_due(spark, worked_dir):
    effects = sorted_rows(JOBS["followup_trial_effects"](spark, worked_dir))
    assert len(effects) == 28
    assert [row for row in effects if row[2]] == [
        ("A", "NONE", 2, 1, 0.5, None, None),
        ("A", "SMS", 1, 1, 1.0, 0.5, sqrt(0.125)),
        ("B", "SMS", 1, 0, 0.0, None, None),
        ("all", "NONE", 2, 1, 0.5, None, None),
        ("all", "SMS", 2, 1, 0.5, 0.0, 0.5),
    ]
