"""Check that sketch estimates stay within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations

import pytest

from duecourse.features.training import TRAINING_WINDOWS
from duecourse.reports import jobs
from duecourse.reports.sketches import PERCENTILES, QUANTILE_MEASURES
from duecourse.schema import CHANNELS, REACHED
from tests.support import sorted_rows, table_rows, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a dataset whose monthly account cardinality exceeds the capacity of every sketch."""
    rng = random.Random(0)
    hot_keys = [1] * 330 + [2] * 11 + [3] * 7 + [4] * 4 + [None] * 648

    def make_row(row_id):
        lan = rng.choice(hot_keys) or rng.randrange(10**5)
        time = datetime(2024, 1 + row_id % 2, 9)
        ids = {"due_id": row_id, "contact_id": row_id, "lan": lan}
        contact = {"created_at": time, "type": "SMS", "contact_category": REACHED}
        return (
            ids
            | contact
            | {"due_date": time, "fl_bounce": 1, "bounce_pos": rng.random()}
        )

    rows = [make_row(row_id) for row_id in range(160_000)]
    return write_tables(tmp_path_factory.mktemp("crowded"), dues=rows, contacts=rows)


@pytest.fixture(params=["awkward_dir", "crowded_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def month(timestamp):
    return timestamp.date().replace(day=1)


def test_approx_window_reach(spark, data_dir):
    contacts = [row for row in table_rows(data_dir, "contacts") if row["created_at"]]
    actual = {
        row[:2]: row[2:]
        for row in sorted_rows(jobs.approx_window_reach(spark, data_dir))
    }
    assert len(actual) == 24
    for key, start, end in TRAINING_WINDOWS:
        in_window = [
            row for row in contacts if start <= row["created_at"].date() <= end
        ]
        for channel in (*CHANNELS, "ALL"):
            attempted = [row for row in in_window if channel in (row["type"], "ALL")]
            reached = [row for row in attempted if row["contact_category"] == REACHED]
            count, *estimates = actual[key, channel]
            assert count == len(attempted)
            for estimate, rows in zip(estimates, (attempted, reached)):
                exact = len({row["lan"] for row in rows} - {None})
                assert abs(estimate - exact) <= 0.05 * exact


def test_approx_due_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for row in table_rows(data_dir, "dues"):
        for name in QUANTILE_MEASURES:
            if row[name] is not None and row[name] == row[name]:
                groups[row["due_level_tenor_type"], name].append(row[name])
    actual = {
        row[:3]: row[3:]
        for row in sorted_rows(jobs.approx_due_quantiles(spark, data_dir))
    }
    assert len(actual) == len(groups) * len(PERCENTILES)
    for (tenor, name), values in groups.items():
        values.sort()
        for percentile in PERCENTILES:
            count, estimate = actual[tenor, name, percentile]
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.002 * count + 1
            assert count == len(values) and min_rank <= max_rank
            assert (
                min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
            )


def test_approx_heavy_accounts(spark, data_dir):
    contacts = [
        row for row in table_rows(data_dir, "contacts") if row["lan"] is not None
    ]
    pairs = [
        (month(row["created_at"]), row["lan"]) for row in contacts if row["created_at"]
    ]
    counts = Counter(pairs)
    totals = Counter(month_start for month_start, _ in pairs)
    actual = {
        row[:2]: row[2:]
        for row in sorted_rows(jobs.approx_heavy_accounts(spark, data_dir))
    }
    assert {
        key for key, count in counts.items() if count >= 0.01 * totals[key[0]]
    } <= actual.keys()
    for key, (estimate, total) in actual.items():
        assert total == totals[key[0]]
        assert abs(estimate - counts[key]) <= 0.005 * total <= counts[key]


def test_approx_bounce_overlap(spark, data_dir):
    bounced = defaultdict(set)
    for row in table_rows(data_dir, "dues"):
        if row["fl_bounce"] == 1 and row["due_date"] and row["lan"] is not None:
            bounced[month(row["due_date"])].add(row["lan"])
    actual = sorted_rows(jobs.approx_bounce_overlap(spark, data_dir))
    assert [row[:2] for row in actual] == list(combinations(sorted(bounced), 2))
    for a, b, union, overlap in actual:
        exact_union = len(bounced[a] | bounced[b])
        assert abs(union - exact_union) <= 0.05 * exact_union
        assert (
            abs(overlap - len(bounced[a] & bounced[b])) <= 0.05 * exact_union
            and 0 <= overlap <= union
        )
