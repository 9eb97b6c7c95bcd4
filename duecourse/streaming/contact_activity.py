"""Contact profiles and episodes, maintained incrementally from daily aggregates.

Contacts on the same calendar day are less than 24 hours apart, so gaps and episodes depend only on
each day's first and last timestamp. An account's aggregates grow with the number of days rather
than the number of contacts, and a late-arriving contact is simply added to its day.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duecourse.features.contacts import (
    GAP_CHANNELS,
    filter_dated_contacts,
    is_channel,
    is_customer_reached,
)
from duecourse.features.profiles import (
    CHANNEL_SHARES,
    CONTACT_FEATURES,
    GAP_MEANS,
    contact_count_aggregates,
    with_channel_mix,
)
from duecourse.functions.times import truncate_to_day, elapsed_days
from duecourse.functions.values import (
    to_flag,
    alias_columns,
    number,
    coalesce_zero,
    all_not_null,
)
from duecourse.operators.grouping import aggregate_high_cardinality
from duecourse.operators.skew import repartition_by_row_count
from duecourse.schema import PAID
from duecourse.storage.folder import Folder
from duecourse.storage.scratch import materialize
from duecourse.storage.tables import COMPACT_AFTER, AppendTable, KeyedTable
from duecourse.streaming.base import UpdatingJob


class ContactProfiles(UpdatingJob):
    """Incrementally maintain the 19 contact features for each account."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        feature_types = {
            name: (
                "double"
                if name.startswith("avg_") or name in CHANNEL_SHARES
                else "bigint"
            )
            for name in CONTACT_FEATURES
        }
        columns = {"lan": "bigint", **feature_types}
        self._days = AppendTable(
            folder / "days", compact_after=COMPACT_AFTER, lookup="lan"
        )
        self._profiles = KeyedTable(folder / "profiles", ["lan"], columns, lookup="lan")

    def prepare(self, contacts_df: DataFrame) -> DataFrame:
        return contacts_df.filter(all_not_null("lan")).select(
            "lan",
            "created_at",
            "type",
            "contact_category",
            "response_sentiment",
            "call_duration",
        )

    def process(self, batch_df: DataFrame, tag: str) -> None:
        appended_df = self._days.append(_aggregate_daily(batch_df), tag)
        self._profiles.merge(_profile_from_daily(self._days.look_up(appended_df)), tag)

    def read(self) -> DataFrame:
        return self._profiles.read()


def _aggregate_daily(contacts_df: DataFrame) -> DataFrame:
    duration = number("call_duration")
    aggs = contact_count_aggregates() | {
        "talk_seconds": F.sum(duration),
        "talks": F.count(duration),
    }
    for gap, channel in GAP_CHANNELS.items():
        ts = F.when(is_channel(channel), F.col("created_at"))
        aggs |= {
            f"n_{gap}": F.count(ts),
            f"min_{gap}": F.min(ts),
            f"max_{gap}": F.max(ts),
        }
    dated_df = contacts_df.withColumn("day", truncate_to_day("created_at"))
    return aggregate_high_cardinality(dated_df, ["lan", "day"], *alias_columns(aggs))


def _profile_from_daily(partial_aggs_df: DataFrame) -> DataFrame:
    sum_cols = [
        *contact_count_aggregates(),
        "talk_seconds",
        "talks",
        *(f"n_{gap}" for gap in GAP_CHANNELS),
    ]
    sums = alias_columns({name: F.sum(name) for name in sum_cols})
    partitioned_df = repartition_by_row_count(partial_aggs_df, ["lan"])
    daily_df = partitioned_df.groupBy("lan", "day").agg(
        *sums,
        *(F.min(f"min_{gap}").alias(f"min_{gap}") for gap in GAP_CHANNELS),
        *(F.max(f"max_{gap}").alias(f"max_{gap}") for gap in GAP_CHANNELS),
    )
    prior_days = (
        Window.partitionBy("lan")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    interday_gaps = {
        gap: elapsed_days(F.max(f"max_{gap}").over(prior_days), f"min_{gap}")
        for gap in GAP_CHANNELS
    }
    means = {
        mean_col: F.when(
            F.sum(f"n_{gap}") > 1, coalesce_zero(F.sum(gap)) / (F.sum(f"n_{gap}") - 1)
        )
        for mean_col, gap in GAP_MEANS.items()
    }
    means["avg_call_duration"] = F.try_divide(F.sum("talk_seconds"), F.sum("talks"))
    totals_df = (
        daily_df.withColumns(interday_gaps)
        .groupBy("lan")
        .agg(*sums, *alias_columns(means))
    )
    return with_channel_mix(totals_df, ["lan"])


class ContactEpisodes(UpdatingJob):
    """Sessionize each account's contacts into episodes, split at gaps over ``inactivity_gap``."""

    EPISODES = {
        "lan": "bigint",
        "episode_start": "timestamp_ntz",
        "episode_end": "timestamp_ntz",
        "contact_rows": "bigint",
        "answered": "bigint",
        "paid": "bigint",
    }

    def __init__(self, folder: Folder, inactivity_gap: timedelta = timedelta(hours=72)):
        if inactivity_gap < timedelta(days=1):
            raise ValueError("the silence that ends an episode must be a day or longer")
        super().__init__(folder)
        self._quiet = inactivity_gap
        keys = ["lan", "episode_start"]
        self._episodes = KeyedTable(
            folder / "episodes", keys, self.EPISODES, lookup="lan"
        )

    def prepare(self, contacts_df: DataFrame) -> DataFrame:
        dated_df = filter_dated_contacts(contacts_df)
        return dated_df.select("lan", "created_at", "contact_category", "disp_outcome")

    def process(self, batch_df: DataFrame, tag: str) -> None:
        daily_df = materialize(
            batch_df.groupBy("lan", truncate_to_day("created_at"))
            .agg(
                F.min("created_at").alias("episode_start"),
                F.max("created_at").alias("episode_end"),
                F.count("*").alias("contact_rows"),
                F.count_if(is_customer_reached()).alias("answered"),
                F.count_if(F.col("disp_outcome") == PAID).alias("paid"),
            )
            .select(*self.EPISODES, F.lit(True).alias("is_new"))
        )
        stored_df = self._episodes.look_up(daily_df, before=tag)
        intervals_df = daily_df.unionByName(
            stored_df.withColumn("is_new", F.lit(False))
        )
        self._episodes.merge(
            self._join_spans(intervals_df), tag, remove=~all_not_null("episode_end")
        )

    def _join_spans(self, intervals_df: DataFrame) -> DataFrame:
        """Merge intervals into episodes and return the episodes affected by a new interval.

        Stored episodes absorbed by a merge get a null ``episode_end``, marking them for deletion.
        """
        by_start = Window.partitionBy("lan").orderBy("episode_start", "is_new")
        prev_end = F.max("episode_end").over(
            by_start.rowsBetween(Window.unboundedPreceding, -1)
        )
        sessionized_df = intervals_df.withColumn(
            "opens",
            prev_end.isNull() | (F.col("episode_start") - prev_end > self._quiet),
        ).withColumn("episode", F.sum(to_flag(F.col("opens"))).over(by_start))
        by_episode = Window.partitionBy("lan", "episode")
        aggs = {
            name: F.sum(name).over(by_episode)
            for name in ("contact_rows", "answered", "paid")
        }
        aggs["episode_end"] = F.when(
            F.col("opens"), F.max("episode_end").over(by_episode)
        )
        aggs["touched"] = F.max("is_new").over(by_episode)
        return (
            sessionized_df.withColumns(aggs)
            .filter(F.col("touched") & (F.col("opens") | ~F.col("is_new")))
            .select(*self.EPISODES)
        )

    def read(self) -> DataFrame:
        return self._episodes.read()
