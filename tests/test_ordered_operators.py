"""Compare scans, as-of joins and history features with plain Python, with and without slicing."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import groupby, product

import pytest
from pyspark.sql import functions as F

from duecourse.operators import ordered, sequences, skew
from duecourse.operators.ordered import OrderedGroups
from duecourse.operators.timeline import (
    TimedTable,
    RunningTotal,
    asof_join,
    with_history,
)
from tests.support import (
    assert_same_table,
    at,
    make_df,
    get_physical_plan,
    sorted_rows,
    setting,
)

COLUMNS = {"id": "bigint", "key": "string", "time": "timestamp_ntz", "value": "bigint"}


@pytest.fixture(
    params=[10_000, 7, pytest.param(1, marks=pytest.mark.exhaustive)],
    ids=["whole", "sliced", "row_by_row"],
)
def slice_rows(request, spark):
    with setting(spark, skew.SLICE_ROWS_SETTING, request.param):
        yield request.param


def generate_random_rows(seed, count):
    rng = random.Random(seed)
    times = [
        None,
        *(at("2024-03-08") + timedelta(hours=13 * step) for step in range(12)),
    ]
    keys = ["hot"] * 5 + ["warm", "warm", "", "a", f"only {seed}", None]
    return [
        (row_id, rng.choice(keys), rng.choice(times), rng.choice([1, 1, 1, 2, None]))
        for row_id in range(count)
    ]


def group_rows_by_key(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[2] is None, row[2], row[0])):
        groups[row[0] if row[1] is None else row[1]].append(row)
    return groups.values()


def first_non_null(values):
    return next((value for value in values if value is not None), None)


def test_scans(spark, slice_rows):
    rows = generate_random_rows(1, 200)
    df = make_df(spark, COLUMNS, rows)
    is_one = F.col("value") == 1
    scans = {
        "place": ordered.row_number(),
        "total": ordered.running_sum("value"),
        "previous": ordered.previous("value"),
        "following": ordered.following("value"),
        "last_before": ordered.last_before("value"),
        "first_after": ordered.first_after("value"),
        "gap": sequences.gap_days("time"),
        "gap_of_ones": sequences.gap_days_among("time", is_one),
        "run": sequences.run_number("value"),
        "streak": sequences.streak_position(is_one),
        "starts": sequences.streak_start(is_one),
        "ends": sequences.streak_end(is_one),
    }
    result_df = OrderedGroups.of(df, ["key"], ["time", "id"]).annotate(df, **scans)

    expected = []
    for group in group_rows_by_key(rows):
        _, _, times, values = zip(*group)
        for i, (row_id, _, time, value) in enumerate(group):
            before, after = values[:i][::-1], values[i + 1 :]
            run_lengths = [len(list(run)) for _, run in groupby(values[: i + 1])]
            last_one_time = first_non_null(
                t for t, v in zip(times[:i][::-1], before) if v == 1
            )
            expected.append(
                (
                    row_id,
                    i + 1,
                    sum(filter(None, values[: i + 1])),
                    first_non_null(before[:1]),
                    first_non_null(after[:1]),
                    first_non_null(before),
                    first_non_null(after),
                    (time - times[i - 1]).days if i and time else None,
                    (
                        (time - last_one_time).days
                        if time and last_one_time and value == 1
                        else None
                    ),
                    len(run_lengths),
                    run_lengths[-1] * (value == 1),
                    int(value == 1 and before[:1] != (1,)),
                    int(value == 1 and after[:1] != (1,)),
                )
            )
    assert sorted_rows(result_df, "id", *scans) == sorted(expected)


@pytest.mark.parametrize(
    "direction, strict",
    [*product(["backward", "forward"], [False, True]), ("nearest", False)],
)
def test_asof_join(spark, slice_rows, direction, strict):
    left = generate_random_rows(2, 120)
    right = generate_random_rows(3, 30)

    def find_match(key, time):
        is_joinable = key is not None and time is not None
        candidates = sorted(
            (t, i, v) for i, k, t, v in right if is_joinable and k == key and t
        )
        exact = [c for c in candidates if c[0] == time and not strict]
        earlier = [c for c in candidates if c[0] < time] + exact
        later = [c for c in candidates if c[0] > time]
        by_direction = {
            "backward": earlier[-1:],
            "forward": (exact + later)[:1],
            "nearest": earlier[-1:] + later[:1],
        }
        return min(
            by_direction[direction], key=lambda c: abs(c[0] - time), default=(None,) * 3
        )

    tables = (
        TimedTable(make_df(spark, COLUMNS, rows), "time", "id")
        for rows in (left, right)
    )
    joined_df = asof_join(*tables, ["key"], direction, strict=strict)
    assert joined_df.columns == [
        "id_x",
        "key",
        "time_x",
        "value_x",
        "id_y",
        "time_y",
        "value_y",
    ]
    assert sorted_rows(joined_df, "id_x", "time_y", "id_y", "value_y") == [
        (row_id, *find_match(key, time)) for row_id, key, time, _ in left
    ]


def test_asof_join_rejects_unknown_direction(spark):
    table = TimedTable(make_df(spark, COLUMNS, []), "time", "id")
    with pytest.raises(ValueError, match="direction"):
        asof_join(table, table, ["key"], "sideways")


@pytest.mark.parametrize("inclusive", [False, True])
def test_with_history(spark, slice_rows, inclusive):
    rows = generate_random_rows(4, 60)
    events = generate_random_rows(5, 120)
    lookback = timedelta(hours=26)
    result_df = with_history(
        TimedTable(make_df(spark, COLUMNS, rows), "time", "id"),
        TimedTable(make_df(spark, COLUMNS, events), "time", "id"),
        ["key"],
        {
            "ever": RunningTotal(F.col("value")),
            "lately": RunningTotal(F.col("value"), lookback),
        },
        {"latest": F.col("value")},
        inclusive=inclusive,
    )

    def values_until(key, cutoff):
        matches = [
            (t, i, v)
            for i, k, t, v in events
            if key is not None and k == key and t and v
        ]
        return [
            v for t, _, v in sorted(matches) if t < cutoff or t == cutoff and inclusive
        ]

    expected = [
        (
            i,
            sum(past),
            sum(past) - sum(values_until(key, time - lookback)),
            first_non_null(past[::-1]),
        )
        for i, key, time, _ in rows
        if time and (past := values_until(key, time)) is not None
    ]
    assert sorted_rows(result_df, "id", "ever", "lately", "latest") == expected


def crowded(spark, num_rows=90_000):
    """Build skewed rows with one timestamp: a third share a hot key and a sixth have a null key."""
    return spark.range(num_rows).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 <> 1 THEN id div 30 END AS key",
        "TIMESTAMP_NTZ '2024-01-05' AS time",
    )


def get_max_partition_size(df):
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.fixture
def many_tasks(spark):
    with (
        setting(spark, skew.SLICE_ROWS_SETTING, 1000),
        setting(spark, "spark.sql.shuffle.partitions", 40),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        yield


def test_hot_key_with_tied_timestamps_is_split_across_partitions(spark, many_tasks):
    df = crowded(spark)
    numbered_df = OrderedGroups.of(df, ["key"], ["time", "id"]).annotate(
        df, n=ordered.row_number()
    )
    assert get_max_partition_size(numbered_df.filter("n > 0")) < 9000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_spreads_hot_keys(spark, many_tasks, how):
    left = crowded(spark)
    right = spark.range(2000).selectExpr("id div 2 AS key", "id AS partner")
    joined_df = skew.salted_join(left, right, ["key"], how)
    checksum = [F.count("*"), F.bit_xor(F.xxhash64(*joined_df.columns))]
    assert (
        joined_df.agg(*checksum).first()
        == left.join(right, "key", how).agg(*checksum).first()
    )
    assert get_max_partition_size(joined_df) < joined_df.count() / 7


def test_slice_size_grows_to_limit_slice_count(spark, many_tasks, monkeypatch):
    monkeypatch.setattr(skew, "MAX_SLICES", 8)
    assert (
        4 <= len(OrderedGroups.of(crowded(spark), ["key"], ["time", "id"]).cuts) <= 10
    )


def test_scans_are_correct_when_window_buffer_spills(spark):
    df = spark.range(60_000).selectExpr(
        "id", "if(id % 7001 = 0, struct(id), NULL) AS rare"
    )
    with setting(spark, skew.SLICE_ROWS_SETTING, 15_000):
        result_df = OrderedGroups.of(df, [], ["id"]).annotate(
            df, before=ordered.last_before("rare"), after=ordered.first_after("rare")
        )
    expected_df = df.selectExpr(
        "id",
        "if(id > 0, (id - 1) div 7001 * 7001, NULL) AS before",
        "if(id < 56008, (id div 7001 + 1) * 7001, NULL) AS after",
    )
    assert_same_table(
        result_df.selectExpr("id", "before.id AS before", "after.id AS after"),
        expected_df,
    )


def test_scans_share_one_shuffle_and_sort_without_skew(spark):
    df = make_df(spark, COLUMNS, generate_random_rows(6, 50))
    plan = get_physical_plan(
        OrderedGroups.of(df, ["key"], ["time", "id"]).annotate(
            df,
            gap=sequences.gap_days("time"),
            streak=sequences.streak_position(F.col("value") == 1),
            ends=sequences.streak_end(F.col("value") == 1),
        )
    )
    assert (plan.count("Exchange"), plan.count("Sort ["), plan.count("Join")) == (
        1,
        1,
        0,
    )


def test_null_keys_are_spread_across_partitions_without_a_join(spark, many_tasks):
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, id div 30, NULL) AS key")
    numbered_df = OrderedGroups.of(df, ["key"], ["id"]).annotate(
        df, n=ordered.row_number()
    )
    assert (
        get_physical_plan(numbered_df).count("Exchange"),
        get_physical_plan(numbered_df).count("Join"),
    ) == (1, 0)
    assert get_max_partition_size(numbered_df.filter("n = 1")) < 2000
