"""The one model job with an exact result in closed form, in DuckDB SQL. Tests compare the two."""

from __future__ import annotations

from duecourse.features.jobs_sql import WINDOWS, build_window_join_sql
from duecourse.plans.jobs_sql import NEXT_MONTH_LABELS

WINDOW_BASELINE_METRICS_SQL = f"""
WITH examples AS (
    SELECT window_key, coalesce(avg(fl_bounce_tp5), 0) AS score, label_tp5 AS label
    FROM {build_window_join_sql("dues", "due_date")} JOIN {NEXT_MONTH_LABELS} USING (window_key, lan)
    WHERE label_tp5 IN (0, 1) GROUP BY window_key, lan, label_tp5
), ranked AS (
    SELECT *, (rank() OVER so_far + count() OVER so_far) / 2 AS mid_rank,
           sum(label) OVER so_far / sum(label) OVER everyone
           - sum(1 - label) OVER so_far / sum(1 - label) OVER everyone AS spread
    FROM examples
    WINDOW everyone AS (PARTITION BY window_key), so_far AS (PARTITION BY window_key ORDER BY score)
)
SELECT window_key,
       count() FILTER (label = 1) AS positives, count() FILTER (label = 0) AS negatives,
       CASE WHEN positives * negatives > 0
            THEN (sum(mid_rank * label) - positives * (positives + 1) / 2) / positives / negatives
       END AS auc,
       CASE WHEN positives * negatives > 0 THEN max(abs(spread)) END AS ks
FROM {WINDOWS} LEFT JOIN ranked USING (window_key) GROUP BY window_key"""
