"""A store of per-window repayment profiles that rolls forward monthly."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecourse.concurrency import run_concurrently
from duecourse.features.dues import enrich_dues
from duecourse.features.profiles import profile_dues
from duecourse.operators.month_windows import MonthWindow, WindowPlan, assign_windows
from duecourse.storage.folder import Folder
from duecourse.storage.scratch import materialize, temporary_steps


class WindowStore:
    """Stores one folder per window and a numbered manifest per run defining the current windows.

    A run writes any missing windows, then its manifest. Readers use the latest manifest, so a
    roll-forward is atomic to them, and an interrupted one can be completed by rerunning it.
    """

    def __init__(self, folder: Folder):
        self._windows = folder / "windows"
        self._runs = folder / "runs"

    def roll_to(self, dues: DataFrame, plan: WindowPlan) -> None:
        """Make the plan's windows the current ones. Windows already stored are left untouched."""
        target_windows = list(plan)
        if target_windows == self.windows():
            return
        run_no = len(self._runs.names()) + 1
        missing = [
            window for window in target_windows if not self._folder_of(window).exists()
        ]
        if missing:
            self._write(dues, missing, run_no)
        manifest = {
            "start": plan.start.isoformat(),
            "count": plan.count,
            "months": plan.months,
        }
        (self._runs / f"{run_no:06d}.json").create_once(
            lambda file: file.write_json(manifest)
        )

    def windows(self) -> list[MonthWindow]:
        """Return the current windows, or an empty list if no run has completed."""
        runs = self._runs.names()
        if not runs:
            return []
        manifest = (self._runs / runs[-1]).read_json()
        return list(
            WindowPlan(**manifest | {"start": date.fromisoformat(manifest["start"])})
        )

    def read(self) -> DataFrame:
        """Read the profiles of the current windows, each with the ``run_no`` that wrote it."""
        window_dfs = [self._folder_of(window).read() for window in self.windows()]
        if not window_dfs:
            raise FileNotFoundError(f"{self._runs.path} lists no finished run")
        return reduce(DataFrame.unionByName, window_dfs)

    def retired(self) -> list[str]:
        """Return the paths of windows that are no longer current, for retention cleanup."""
        current_paths = {self._folder_of(window).path for window in self.windows()}
        stored_paths = ((self._windows / name).path for name in self._windows.names())
        return [path for path in stored_paths if path not in current_paths]

    @temporary_steps()
    def _write(self, dues: DataFrame, windows: list[MonthWindow], run_no: int) -> None:
        windowed_dues = assign_windows(enrich_dues(dues), "due_date", windows)
        profiles = profile_dues(windowed_dues, within=["window_key"])
        if len(windows) > 1:
            profiles = materialize(profiles, ["window_key"])

        def write_window(window: MonthWindow) -> None:
            window_df = profiles.filter(F.col("window_key") == window.key).drop(
                "window_key"
            )
            key_col = F.lit(window.key).alias("window_key")
            run_col = F.lit(run_no).cast("long")
            self._folder_of(window).publish(
                window_df.select(key_col, "*", run_col.alias("run_no"))
            )

        run_concurrently(
            dues.sparkSession, *(partial(write_window, window) for window in windows)
        )

    def _folder_of(self, window: MonthWindow) -> Folder:
        return self._windows / f"{window.start}_{window.end}"
