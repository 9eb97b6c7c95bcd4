"""Tests for feature transforms: hand-computed expected values and physical plan checks."""

import pytest

from duecourse.catalog import JOBS
from duecourse.features.contacts import (
    join_call_gaps,
    with_contact_gaps,
    with_nearest_due,
    with_next_due,
)
from duecourse.features.dues import DUE_SEQUENCE_COLUMNS, enrich_dues
from duecourse.features.profiles import (
    CONTACT_FEATURES,
    DUE_FEATURES,
    profile_contacts,
    profile_dues,
)
from duecourse.schema import CONTACTS, DUES
from tests.support import at, make_df, get_physical_plan, sorted_rows


@pytest.fixture
def dues(spark):
    rows = [
        (4, 1, at("2024-04-05"), "PL only", 1),
        (5, 2, at("2024-01-05"), "mixed", 1),
        (2, 1, at("2024-02-05"), "PL only", None),
        (6, 2, at("2024-01-15"), None, 0),
        (1, 1, at("2024-01-05"), "PL only", 0),
        (3, 1, at("2024-03-05"), "EMI only", 1),
    ]
    columns = ("due_id", "lan", "due_date", "due_level_tenor_type", "fl_bounce_tp5")
    return make_df(spark, DUES, [dict(zip(columns, row)) for row in rows])


def create_contacts_df(spark, rows):
    columns = ("contact_id", "lan", "created_at", "type")
    return make_df(spark, CONTACTS, [dict(zip(columns, row)) for row in rows])


@pytest.fixture
def contacts(spark):
    rows = [
        (1, 1, at("2024-01-05 00:00"), "CALL"),
        (2, 1, at("2024-01-05 23:00"), "SMS"),
        (3, 1, at("2024-01-06 01:00"), "CALL"),
        (4, 1, at("2024-05-01 00:00"), "DISPOSITION"),
        (5, 2, at("2024-01-10 00:00"), "SMS"),
        (6, 3, at("2024-01-10 00:00"), None),
    ]
    return create_contacts_df(spark, rows)


def test_gaps_and_streaks_are_computed_per_account_in_date_order(dues):
    assert sorted_rows(enrich_dues(dues), "due_id", *DUE_SEQUENCE_COLUMNS) == [
        (1, None, 1, 0),
        (2, 31, 2, 1),
        (3, 29, 0, 0),
        (4, 31, 1, 1),
        (5, None, 0, 0),
        (6, 10, 0, 0),
    ]


def test_due_profile(dues):
    profile_df = profile_dues(enrich_dues(dues))
    assert profile_df.columns == ["lan", *DUE_FEATURES] and len(DUE_FEATURES) == 23
    columns = [
        "lan",
        *DUE_FEATURES[:4],
        "avg_bounce_pos",
        "prop_fl_bounce",
        "prop_fl_bounce_tp5",
    ]
    assert sorted_rows(profile_df, *columns) == [
        (1, 91 / 3, 2, 1.5, 4, None, 0.0, 2 / 3),
        (2, 10.0, 0, None, 2, None, 0.0, 0.5),
    ]


def test_streaks_can_be_counted_as_rows(dues):
    profile_df = profile_dues(enrich_dues(dues), streak_count="rows")
    assert sorted_rows(profile_df, "lan", "num_pl_streaks") == [(1, 4), (2, 2)]


def test_contact_gaps(contacts):
    gaps_df = with_contact_gaps(contacts)
    assert sorted_rows(
        gaps_df, "contact_id", "time_since_last_contact", "time_since_last_call"
    ) == [
        (1, None, None),
        (2, 0, None),
        (3, 0, 1),
        (4, 115, None),
        (5, None, None),
        (6, None, None),
    ]


def test_contact_profile(contacts):
    profile_df = profile_contacts(with_contact_gaps(contacts))
    assert (
        profile_df.columns == ["lan", *CONTACT_FEATURES] and len(CONTACT_FEATURES) == 19
    )
    assert sorted_rows(
        profile_df, "lan", "total_contacts", "call_frequency", "is_message_only"
    ) == [
        (1, 4, 0.5, 0),
        (2, 1, 0.0, 1),
        (3, 0, 0.0, 1),
    ]


def test_label_comes_from_next_due_even_when_null(contacts, dues):
    assert sorted_rows(
        with_next_due(contacts, dues), "contact_id", "due_id", "fl_bounce_tp5"
    ) == [
        (1, 1, 0),
        (2, 2, None),
        (3, 2, None),
        (4, None, None),
        (5, 6, 0),
        (6, None, None),
    ]


def test_nearest_due_breaks_ties_by_earlier_date(contacts, dues):
    nearest_due_ids = dict(
        sorted_rows(with_nearest_due(contacts, dues), "contact_id", "due_id")
    )
    assert nearest_due_ids == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: None}


def test_duplicate_call_timestamps_fan_out_in_join_but_not_in_contact_gaps(spark):
    first_ts = at("2024-01-01")
    second_ts = at("2024-01-04")
    calls = [
        (1, 1, first_ts, "CALL"),
        (2, 1, second_ts, "CALL"),
        (3, 1, second_ts, "CALL"),
    ]
    rows = [*calls, (4, 1, second_ts, "SMS")]
    contacts_df = create_contacts_df(spark, rows)
    columns = ("contact_id", "time_since_last_call")
    assert sorted_rows(with_contact_gaps(contacts_df), *columns) == [
        (1, None),
        (2, 3),
        (3, 0),
        (4, None),
    ]
    fan_out_rows = [(contact_id, gap) for contact_id in (2, 3, 4) for gap in (0, 3)]
    assert sorted_rows(join_call_gaps(contacts_df), *columns) == [
        (1, None),
        *fan_out_rows,
    ]


@pytest.mark.parametrize(
    "name",
    [
        "due_enrichment",
        "due_profile",
        "window_due_profile",
        "tenor_runs",
        "contact_gaps",
        "contact_profile",
        "window_contact_profile",
        "contact_next_due",
        "contact_nearest_due",
        "contact_enrichment",
        "due_point_in_time_features",
    ],
)
def test_plan_has_one_shuffle_one_sort_and_prunes_columns(spark, sample_dir, name):
    plan = get_physical_plan(JOBS[name](spark, sample_dir))
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)
    assert not any(
        token in plan for token in ("Join", "Python", "label#", "annual_limit#")
    )
