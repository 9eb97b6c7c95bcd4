"""Batch reference queries in DuckDB SQL. Tests compare each stream's final result with these."""

from __future__ import annotations

from duecourse.features.jobs_sql import (
    CONTACT_PROFILE_SQL,
    FLAG_RATES,
    build_enriched_dues_sql,
    known,
    build_contact_due_match_sql,
    whole,
    build_window_join_sql,
)
from duecourse.plans.jobs_sql import RESTATED_DUES, nan_to_null_columns
from duecourse.reports.jobs_sql import DATED_CONTACTS, DATED_DUES
from duecourse.schema import CONTACT_FEED, CONTACT_FIELDS
from duecourse.sources.jobs_sql import parsed_lines, cast_cell

STREAM_CONTACT_INGEST_SQL = f"""
SELECT DISTINCT {nan_to_null_columns(CONTACT_FEED)}, {whole("created_at", "received_at", 1)} AS delay_seconds
FROM contact_feed WHERE lan IS NOT NULL AND created_at IS NOT NULL"""

STREAM_DAILY_CONTACTS_SQL = """
SELECT created_at::DATE AS contact_day,
       if(type IN ('CALL', 'SMS', 'DISPOSITION'), type, 'OTHER') AS channel,
       count() FILTER (NOT is_late) AS on_time, count() FILTER (is_late) AS late,
       count() FILTER (NOT is_late AND contact_category = 'answered/contactable') AS answered
FROM (SELECT DISTINCT *, received_at > created_at + INTERVAL 48 HOUR AS is_late FROM contact_feed)
WHERE created_at IS NOT NULL GROUP BY contact_day, channel"""

STREAM_CSV_INTAKE_SQL = f"""
SELECT file_name, count() FILTER (loaded) AS loaded_lines,
       count() FILTER (NOT loaded) AS quarantined_lines,
       count() FILTER (loaded AND moment IS NULL) AS undated_lines,
       count(DISTINCT account) FILTER (loaded) AS accounts,
       min(moment) FILTER (loaded) AS earliest, max(moment) FILTER (loaded) AS latest
FROM (SELECT DISTINCT file_name FROM contact_csv)
LEFT JOIN (SELECT file_name, loaded, {cast_cell("lan", "bigint")} AS account,
                  {cast_cell("created_at", "timestamp_ntz")} AS moment
           FROM {parsed_lines("contact_csv", CONTACT_FIELDS)}) USING (file_name)
GROUP BY file_name"""

STREAM_CONTACT_PROFILE_SQL = CONTACT_PROFILE_SQL

STREAM_CONTACT_EPISODES_SQL = f"""
WITH marked AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY lan ORDER BY created_at, contact_id)
                           + INTERVAL 72 HOUR AS opens
    FROM {DATED_CONTACTS}
), numbered AS (
    SELECT *, count() FILTER (opens) OVER (PARTITION BY lan ORDER BY created_at) AS episode
    FROM marked
)
SELECT lan, min(created_at) AS episode_start, max(created_at) AS episode_end,
       count() AS contact_rows,
       count() FILTER (contact_category = 'answered/contactable') AS answered,
       count() FILTER (disp_outcome = 'PAID') AS paid
FROM numbered GROUP BY lan, episode"""

STREAM_CONTACT_LABELS_SQL = f"""
SELECT contact_id, lan, due_id, due_date, fl_bounce_tp3, fl_bounce_tp5,
       CASE WHEN lan IS NULL OR created_at IS NULL THEN 'unusable'
            WHEN due_id IS NULL THEN 'pending' ELSE 'labelled' END AS label_status
FROM {build_contact_due_match_sql()}"""

STREAM_UNWORKED_BOUNCES_SQL = f"""
SELECT due_id, lan, due_date, {known("bounce_pos")} AS bounce_pos
FROM {DATED_DUES} AS d
WHERE fl_bounce = 1 AND NOT EXISTS (
    FROM contacts AS c
    WHERE c.lan = d.lan AND created_at BETWEEN due_date AND due_date + INTERVAL 72 HOUR)"""

STREAM_DUE_STREAKS_SQL = f"""
SELECT lan, count() AS total_num_dues, max(due_date) AS last_due_date,
       sum(is_pl_streak_end)::BIGINT AS num_pl_streaks, max(current_pl_streak) AS longest_pl_streak,
       arg_max(current_pl_streak, place) AS current_pl_streak
FROM {build_enriched_dues_sql(DATED_DUES)} GROUP BY lan"""

STREAM_WINDOW_DUE_RATES_SQL = f"""
SELECT window_key, lan, count() AS total_num_dues, {FLAG_RATES}
FROM {build_window_join_sql(RESTATED_DUES, "due_date")} WHERE lan IS NOT NULL GROUP BY window_key, lan"""
