"""DuckDB reference queries that fully recompute the stored tables, for comparison in tests."""

from __future__ import annotations

from duecourse.features.jobs_sql import (
    GAP_COLUMNS,
    WINDOWS,
    build_contact_profiles_sql,
    build_contact_gaps_sql,
    build_due_profiles_sql,
    build_enriched_dues_sql,
    known,
    build_contact_due_match_sql,
    build_window_join_sql,
)
from duecourse.schema import CONTACT_FIELDS, DUE_FIELDS, DUES, Columns
from duecourse.sources.jobs_sql import loaded_rows

_PER_WINDOW = "window_key, lan"


def nan_to_null_columns(columns: Columns) -> str:
    """Build a select list of the columns, replacing NaN with null in double columns."""
    return ", ".join(
        f"{known(name)} AS {name}" if dtype == "double" else name
        for name, dtype in columns.items()
    )


_LATEST_RESTATEMENTS = """(
    SELECT * FROM due_restatements
    QUALIFY row_number() OVER (
        PARTITION BY due_id ORDER BY restated_at DESC, restatement_id DESC) = 1)"""

RESTATED_DUES = f"""(
    SELECT {nan_to_null_columns(DUES)}, 'kept' AS origin FROM dues ANTI JOIN due_restatements USING (due_id)
    UNION ALL
    SELECT {nan_to_null_columns(DUES)}, if(due_id IN (SELECT due_id FROM dues), 'updated', 'inserted')
    FROM {_LATEST_RESTATEMENTS} WHERE fl_cancelled IS DISTINCT FROM 1)"""

NEXT_MONTH_LABELS = f"""(
    SELECT window_key, lan, due_id AS label_due_id,
           fl_bounce_tp3 AS label_tp3, fl_bounce_tp5 AS label_tp5
    FROM {WINDOWS} JOIN dues
      ON due_date::DATE > window_end AND due_date::DATE <= window_end + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY window_key, lan ORDER BY due_date, due_id) = 1)"""


def _profiles_by_period(dues: str, contacts: str) -> str:
    return f"""
WITH billed AS MATERIALIZED {build_enriched_dues_sql(dues)},
contacted AS MATERIALIZED {build_contact_gaps_sql(contacts)}
SELECT 'all' AS period_key, *
FROM {build_due_profiles_sql("billed")} FULL JOIN {build_contact_profiles_sql("contacted")} USING (lan)
UNION ALL
SELECT *
FROM {build_due_profiles_sql(build_window_join_sql("billed", "due_date"), _PER_WINDOW)}
FULL JOIN {build_contact_profiles_sql(build_window_join_sql("contacted", "created_at"), _PER_WINDOW)}
USING (window_key, lan)"""


CSV_FEATURE_BUILD_SQL = _profiles_by_period(
    loaded_rows("due_csv", DUE_FIELDS, "due_id"),
    loaded_rows("contact_csv", CONTACT_FIELDS, "contact_id"),
)

MERGED_CONTACTS = """(
    SELECT * FROM contacts ANTI JOIN contact_feed USING (contact_id)
    UNION ALL BY NAME SELECT DISTINCT * EXCLUDE (received_at) FROM contact_feed)"""

FEATURE_STORE_REFRESH_SQL = _profiles_by_period(RESTATED_DUES, MERGED_CONTACTS)

_CHANGED_COLUMN_COUNT = " + ".join(
    f"({name} IS DISTINCT FROM lag({name}) OVER w)::BIGINT" for name in DUE_FIELDS
)

DUE_VERSION_HISTORY_SQL = f"""
WITH versions AS (
    SELECT DISTINCT {nan_to_null_columns(DUES)}, restatement_id, restated_at AS known_from,
           fl_cancelled IS NOT DISTINCT FROM 1 AS cancelled
    FROM due_restatements
    UNION ALL SELECT {nan_to_null_columns(DUES)}, NULL, NULL, false FROM dues)
SELECT due_id, count(restatement_id) OVER w AS version_no, restatement_id, known_from,
       lead(known_from) OVER w AS known_to, cancelled, lan, due_date, fl_bounce_tp3, fl_bounce_tp5,
       if(row_number() OVER w > 1, {_CHANGED_COLUMN_COUNT}, NULL) AS changed_columns
FROM versions WINDOW w AS (PARTITION BY due_id ORDER BY known_from NULLS FIRST, restatement_id)"""

TABLE_FEATURE_BUILD_SQL = f"""
WITH billed AS {build_enriched_dues_sql()}, labelled AS {build_contact_due_match_sql()},
due_split AS {build_window_join_sql("billed", "due_date")},
contact_split AS {build_window_join_sql("labelled", "created_at")},
written(output_name, period_key, lan, control) AS (
    SELECT 'due_enrichment', 'all', lan, current_pl_streak FROM billed
    UNION ALL SELECT 'contact_next_due', 'all', lan, fl_bounce_tp5 FROM labelled
    UNION ALL SELECT 'due_window_split', window_key, lan, current_pl_streak FROM due_split
    UNION ALL SELECT 'contact_window_split', window_key, lan, fl_bounce_tp5 FROM contact_split
    UNION ALL SELECT 'due_profile', 'all', lan, num_pl_streaks FROM {build_due_profiles_sql("billed")}
    UNION ALL SELECT 'window_due_profile', window_key, lan, num_pl_streaks
              FROM {build_due_profiles_sql("due_split", _PER_WINDOW)}
    UNION ALL SELECT 'contact_profile', 'all', lan, count(type)
              FROM contacts WHERE lan IS NOT NULL GROUP BY lan
    UNION ALL SELECT 'window_contact_profile', window_key, lan, count(type)
              FROM contact_split WHERE lan IS NOT NULL GROUP BY window_key, lan
), expected(output_name, period_key) AS (
    SELECT unnest(['due_enrichment', 'contact_next_due', 'due_profile', 'contact_profile']), 'all'
    UNION ALL
    SELECT unnest(['due_window_split', 'contact_window_split',
                   'window_due_profile', 'window_contact_profile']), window_key
    FROM {WINDOWS}
)
SELECT output_name, period_key, count(written.period_key) AS row_count,
       count(DISTINCT lan) AS accounts, coalesce(sum(control), 0)::BIGINT AS control_total
FROM expected LEFT JOIN written USING (output_name, period_key)
GROUP BY output_name, period_key"""

DUE_WINDOW_SPLIT_SQL = f"""
SELECT window_key, window_start, window_end, due_id, lan, due_date,
       time_since_last_due, current_pl_streak, is_pl_streak_end
FROM {build_window_join_sql(build_enriched_dues_sql(), "due_date")}"""

CONTACT_WINDOW_SPLIT_SQL = f"""
SELECT window_key, window_start, window_end, contact_id, lan, created_at,
       due_date, fl_bounce_tp3, fl_bounce_tp5
FROM {build_window_join_sql(build_contact_due_match_sql(), "created_at")}"""

WINDOW_TRAINING_SET_SQL = f"""
WITH billed AS {build_enriched_dues_sql(build_window_join_sql("dues", "due_date"), _PER_WINDOW)},
contacted AS {build_contact_gaps_sql(build_window_join_sql("contacts", "created_at"), _PER_WINDOW)}
SELECT *
FROM {build_due_profiles_sql("billed", _PER_WINDOW)}
LEFT JOIN {build_contact_profiles_sql("contacted", _PER_WINDOW)} USING (window_key, lan)
LEFT JOIN {NEXT_MONTH_LABELS} USING (window_key, lan)"""

_ROLLED_WINDOWS = f"""(
    SELECT * FROM {WINDOWS} WHERE window_key <> 'sep_23'
    UNION ALL SELECT 'mar_24', DATE '2024-03-05', DATE '2025-03-04')"""

WINDOW_ROLL_FORWARD_SQL = f"""
SELECT *, if(window_key = 'mar_24', 2, 1)::BIGINT AS run_no
FROM {build_due_profiles_sql(build_window_join_sql(build_enriched_dues_sql(), "due_date", _ROLLED_WINDOWS), _PER_WINDOW)}"""

DUE_RESTATEMENT_UPSERT_SQL = f"SELECT * FROM {RESTATED_DUES}"

DUE_PROFILE_REFRESH_SQL = f"""
WITH touched AS (
    SELECT lan FROM dues SEMI JOIN due_restatements USING (due_id)
    UNION SELECT lan FROM {_LATEST_RESTATEMENTS} WHERE fl_cancelled IS DISTINCT FROM 1)
SELECT *, lan IN (SELECT lan FROM touched WHERE lan IS NOT NULL) AS refreshed
FROM {build_due_profiles_sql(build_enriched_dues_sql(RESTATED_DUES))}"""

CONTACT_LABEL_REFRESH_SQL = f"""
SELECT contact_id, o.lan,
       o.due_id AS old_due_id, o.due_date AS old_due_date,
       o.fl_bounce_tp3 AS old_fl_bounce_tp3, o.fl_bounce_tp5 AS old_fl_bounce_tp5,
       n.due_id AS new_due_id, n.due_date AS new_due_date,
       n.fl_bounce_tp3 AS new_fl_bounce_tp3, n.fl_bounce_tp5 AS new_fl_bounce_tp5
FROM {build_contact_due_match_sql()} AS o JOIN {build_contact_due_match_sql(RESTATED_DUES)} AS n USING (contact_id)
WHERE (o.due_id, o.due_date, o.fl_bounce_tp3, o.fl_bounce_tp5)
      IS DISTINCT FROM (n.due_id, n.due_date, n.fl_bounce_tp3, n.fl_bounce_tp5)"""

CONTACT_FEED_MERGE_SQL = f"""
WITH merged AS (
    SELECT contact_id, lan, created_at, type, 'kept' AS origin
    FROM contacts ANTI JOIN contact_feed USING (contact_id)
    UNION
    SELECT contact_id, lan, created_at, type,
           if(contact_id IN (SELECT contact_id FROM contacts), 'updated', 'inserted')
    FROM contact_feed)
SELECT contact_id, lan, created_at, type, {GAP_COLUMNS}, origin FROM {build_contact_gaps_sql("merged")}"""

CALL_PERIOD_EXTRACT_SQL = """
SELECT contact_id, row_number() OVER (ORDER BY created_at, contact_id) AS seq_no,
       lan, created_at, call_type, call_status, disp_outcome, label
FROM contacts
WHERE type = 'CALL' AND created_at::DATE BETWEEN DATE '2023-09-05' AND DATE '2024-09-04'"""

ACCOUNT_TIMELINE_SQL = """
WITH events(lan, kind, source_id, event_time, detail) AS (
    SELECT lan, 'due', due_id, due_date, due_level_tenor_type FROM dues
    UNION ALL SELECT lan, 'contact', contact_id, created_at, type FROM contacts)
SELECT lan, row_number() OVER history AS seq_no, kind, source_id, event_time, detail,
       count() FILTER (kind = 'due')
           OVER (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS dues_before
FROM events WHERE lan IS NOT NULL
WINDOW history AS (PARTITION BY lan ORDER BY event_time NULLS LAST, kind, source_id)"""
