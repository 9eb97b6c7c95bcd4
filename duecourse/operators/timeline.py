"""Temporal joins, implemented by unioning two tables into one ordered timeline per key.

Row pairs are never materialized: the cost is one shuffle and one sort of the combined tables,
regardless of how many rows a key has on either side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecourse.functions.values import alias_columns, all_not_null
from duecourse.operators.ordered import (
    OrderedGroups,
    Scan,
    first_after,
    last_before,
    running_sum,
)

EVENT = "_event"
"""Struct column holding an event's fields within ``scan_timeline``. Null on non-event rows."""


class TimedTable(NamedTuple):
    """A DataFrame with its time column and an optional id column for breaking ties.

    Without an id, ties are broken by a row hash, so results remain independent of partitioning.
    """

    df: DataFrame
    time: str
    id: str | None = None

    def tie_break(self) -> Column:
        """Return the tiebreaker for rows with the same timestamp."""
        return F.col(self.id) if self.id else F.xxhash64(*self.df.columns)


def scan_timeline(
    rows: TimedTable,
    events: TimedTable,
    by: Sequence[str],
    scans: Mapping[str, Scan],
    *,
    events_first: bool,
) -> DataFrame:
    """Run scans over rows and events in time order, and return the rows with the results.

    ``events_first`` controls whether events sort before rows with the same timestamp. Events with
    a null key or time are ignored; rows with a null key or time are kept and sort last.
    """

    def build_sort_columns(table: TimedTable, comes_first: bool) -> list[Column]:
        time = F.col(table.time)
        sorts_last = F.lit(not comes_first)
        return alias_columns(
            {"_time": time, "_side": sorts_last, "_id": table.tie_break()}
        )

    payload = F.struct(*(name for name in events.df.columns if name not in by)).alias(
        EVENT
    )
    valid_events = events.df.filter(all_not_null(*by, events.time))
    merged = rows.df.select(
        "*", *build_sort_columns(rows, not events_first)
    ).unionByName(
        valid_events.select(*by, *build_sort_columns(events, events_first), payload),
        allowMissingColumns=True,
    )
    timeline = OrderedGroups.of(merged, by, ["_time", "_side", "_id"])
    # Restore the time and id from the sort keys to avoid shuffling each of them twice.
    restored_cols = {
        name: F.col(sort_key).cast(rows.df.schema[name].dataType)
        for name, sort_key in ((rows.time, "_time"), (rows.id, "_id"))
        if name
    }
    return (
        timeline.annotate(merged, **scans)
        .filter(F.col("_side") == events_first)
        .withColumns(restored_cols)
        .drop("_time", "_side", "_id", EVENT)
    )


def nearest_event(
    target_time: Column, before: Column, after: Column, time_field: str
) -> Column:
    """Return the event struct closest in time to ``target_time``, preferring ``before`` on ties."""
    return F.when(
        after[time_field] - target_time < target_time - before[time_field], after
    ).otherwise(F.coalesce(before, after))


def asof_join(
    left: TimedTable,
    right: TimedTable,
    by: Sequence[str],
    direction: Literal["backward", "forward", "nearest"],
    *,
    strict: bool = False,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """As-of join each left row to at most one right row with the same key, with no time limit.

    ``backward`` matches the latest right row at or before the left time, highest id on ties.
    ``forward`` matches the earliest at or after it, lowest id on ties. ``nearest`` matches the
    closer of the backward match and the earliest later row, preferring backward. ``strict``
    excludes exact timestamp matches for ``backward`` and ``forward``.

    All added columns come from the matched row and are null if there is no match; a null key or
    time never matches. ``suffixes`` are appended to column names present on both sides.
    """
    left_time = F.col(left.time)
    before = F.col("_before")
    after = F.col("_after")
    matches = {
        "backward": before,
        "forward": after,
        "nearest": nearest_event(left_time, before, after, right.time),
    }
    if direction not in matches:
        raise ValueError(
            f"direction must be one of {', '.join(matches)}, not {direction!r}"
        )
    if strict and direction == "nearest":
        raise ValueError("a nearest match cannot be strict")
    match = F.when(left_time.isNotNull(), matches[direction])

    # The optimizer prunes any scan that the chosen direction does not use.
    scans = {"_before": last_before(EVENT), "_after": first_after(EVENT)}
    scanned = scan_timeline(
        left, right, by, scans, events_first=(direction == "forward") == strict
    )

    right_cols = [name for name in right.df.columns if name not in by]
    shared_cols = set(right_cols) & set(left.df.columns)
    return scanned.select(
        *(
            F.col(name).alias(name + suffixes[0] * (name in shared_cols))
            for name in left.df.columns
        ),
        *(
            match[name].alias(name + suffixes[1] * (name in shared_cols))
            for name in right_cols
        ),
    )


class RunningTotal(NamedTuple):
    """The sum of an event value over all history, or over the lookback window ``within``.

    Windowed sums are maintained by subtracting events as they expire, which is exact for integers.
    """

    value: Column
    within: timedelta | None = None


def with_history(
    rows: TimedTable,
    events: TimedTable,
    by: Sequence[str],
    totals: Mapping[str, RunningTotal],
    latest: Mapping[str, Column] | None = None,
    *,
    upcoming: Mapping[str, Column] | None = None,
    inclusive: bool = False,
) -> DataFrame:
    """Add running totals and latest non-null values of each key's earlier events to dated rows.

    For a row at ``t``, a lookback window covers ``[t - within, t)``. With ``inclusive``, events
    with the same timestamp are included and it covers ``(t - within, t]``. The cost per row is
    constant, whereas a sliding window frame rescans the whole window for every row.

    ``upcoming`` uses the same sort to add the first non-null values from subsequent events, meaning
    those not yet included in the row's history.
    """
    latest, upcoming = latest or {}, upcoming or {}
    lookbacks = sorted(
        {total.within for total in totals.values() if total.within is not None}
    )
    if lookbacks and lookbacks[0] <= timedelta(0):
        raise ValueError("a span must be longer than zero")
    delay = F.col("_delay")
    is_arrival = delay == timedelta(0)
    changes = {
        name: F.when(is_arrival, value)
        for name, value in {**latest, **upcoming}.items()
    }
    is_relevant = is_arrival
    for name, (value, within) in totals.items():
        changes[name] = F.when(is_arrival, value)
        if within is not None:
            changes[name] = changes[name].when(delay == within, -value)
            is_relevant |= (delay == within) & (value != 0)

    delays = (
        F.explode(F.lit([timedelta(0), *lookbacks]))
        if lookbacks
        else F.lit(timedelta(0))
    )
    entries = events.df.withColumn("_delay", delays).filter(is_relevant)
    time = F.col(events.time)
    changelog = entries.select(
        *by,
        F.when(is_arrival, time).otherwise(time + delay).alias("_at"),
        events.tie_break().alias("_entry"),
        *alias_columns(changes),
    )
    scans = {name: running_sum(F.col(EVENT)[name]) for name in totals}
    scans |= {name: last_before(F.col(EVENT)[name]) for name in latest}
    scans |= {name: first_after(F.col(EVENT)[name]) for name in upcoming}
    dated_rows = rows._replace(df=rows.df.filter(all_not_null(rows.time)))
    return scan_timeline(
        dated_rows,
        TimedTable(changelog, "_at", "_entry"),
        by,
        scans,
        events_first=inclusive,
    )
