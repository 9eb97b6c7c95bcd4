"""Streaming jobs that maintain streaks, window rates and risk scores from new and restated dues."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecourse.concurrency import run_concurrently
from duecourse.features.dues import (
    TIME_ORDER,
    filter_dated_dues,
    group_dues_by_account,
    is_pay_later,
)
from duecourse.features.profiles import DUE_FLAGS
from duecourse.functions.values import (
    to_flag,
    alias_columns,
    number,
    coalesce_zero,
    all_not_null,
    safe_divide,
)
from duecourse.models.fitting import with_score
from duecourse.operators.month_windows import WindowPlan, assign_windows
from duecourse.operators.sequences import summarize_streaks
from duecourse.plans.restatements import DueStore
from duecourse.storage.folder import Folder
from duecourse.storage.scratch import materialize
from duecourse.storage.tables import COMPACT_AFTER, AppendTable, KeyedTable
from duecourse.streaming.base import AppendingJob, UpdatingJob


class DueStreaks(UpdatingJob):
    """Incrementally maintain each account's pay-later streaks.

    A late-arriving due can split a streak anywhere, so the date and pay-later flag of every due
    are stored.
    """

    STREAKS = {
        "lan": "bigint",
        "total_num_dues": "bigint",
        "last_due_date": "timestamp_ntz",
        "num_pl_streaks": "bigint",
        "longest_pl_streak": "bigint",
        "current_pl_streak": "bigint",
    }

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._dues = AppendTable(
            folder / "dues", compact_after=COMPACT_AFTER, lookup="lan"
        )
        self._streaks = KeyedTable(
            folder / "streaks", ["lan"], self.STREAKS, lookup="lan"
        )

    def prepare(self, dues: DataFrame) -> DataFrame:
        return filter_dated_dues(dues).select(
            "lan", *TIME_ORDER, is_pay_later().alias("pay_later")
        )

    def process(self, batch: DataFrame, tag: str) -> None:
        new_dues = self._dues.append(batch, tag)
        history = materialize(self._dues.look_up(new_dues))
        summary = summarize_streaks(
            history,
            group_dues_by_account(history),
            F.col("pay_later"),
            n=F.count("*"),
            last=F.max("due_date"),
        ).select("lan", "n", "last", "streaks", "longest_streak", "open_streak")
        self._streaks.merge(summary.toDF(*self.STREAKS), tag)

    def read(self) -> DataFrame:
        return self._streaks.read()


class WindowDueRates(UpdatingJob):
    """Incrementally maintain flag rates per window and account from a stream of restatements.

    The table stores sums and counts. Each batch subtracts the superseded versions and adds the
    new ones, which avoids rereading an account's other dues.
    """

    def __init__(self, folder: Folder, plan: WindowPlan):
        super().__init__(folder)
        self._plan = plan
        self._dues = DueStore(folder / "dues")
        self._totals = KeyedTable(folder / "rates", ["window_key", "lan"], lookup="lan")

    def create(self, dues: DataFrame) -> WindowDueRates:
        """Store the initial snapshot of the dues and their totals, unless they already exist."""
        run_concurrently(
            self.folder.spark,
            lambda: self._dues.create(dues),
            lambda: self._totals.create(self._sum(dues.withColumn("sign", F.lit(1)))),
        )
        return self

    def prepare(self, restatements: DataFrame) -> DataFrame:
        return restatements

    def process(self, batch: DataFrame, tag: str) -> None:
        changes = self._dues.apply(batch, tag)
        signed_dues = changes.added.withColumn("sign", F.lit(1)).unionByName(
            changes.withdrawn.withColumn("sign", F.lit(-1))
        )
        has_no_dues = F.col("total_num_dues") == 0
        self._totals.add_up(
            materialize(self._sum(signed_dues)), tag, remove=has_no_dues
        )

    def _sum(self, signed_dues: DataFrame) -> DataFrame:
        sign = F.col("sign")
        sums = {"total_num_dues": F.sum(sign)}
        for name in DUE_FLAGS:
            sums[name] = F.sum(sign * coalesce_zero(number(name)))
            sums[f"known_{name}"] = F.sum(sign * to_flag(all_not_null(name)))
        windowed = assign_windows(
            signed_dues.filter(all_not_null("lan")), "due_date", self._plan
        )
        return windowed.groupBy(*self._totals.keys).agg(*alias_columns(sums))

    def read(self) -> DataFrame:
        rates = {
            f"prop_{name}": safe_divide(name, f"known_{name}") for name in DUE_FLAGS
        }
        return self._totals.read().select(
            *self._totals.keys, "total_num_dues", *alias_columns(rates)
        )


class DueScoring(AppendingJob):
    """Score each incoming due dated ``start_date`` or later, using its own billing columns."""

    columns = {
        "due_id": "bigint",
        "lan": "bigint",
        "fl_bounce_tp5": "bigint",
        "score": "double",
    }

    def __init__(self, folder: Folder, model: PipelineModel, start_date: date):
        super().__init__(folder)
        self._model = model
        self._since = start_date

    def prepare(self, dues: DataFrame) -> DataFrame:
        dues_to_score = dues.filter(F.col("due_date") >= F.lit(self._since))
        return with_score(self._model, dues_to_score).select(*self.columns)
