"""The quality jobs stated in DuckDB SQL. Tests compare the two."""

from __future__ import annotations

from duecourse.features.jobs_sql import (
    WINDOWS,
    build_enriched_dues_sql,
    known,
    build_contact_due_match_sql,
    build_window_join_sql,
)
from duecourse.plans.jobs_sql import nan_to_null_columns
from duecourse.schema import CONTACT_FIELDS, CONTACTS, DUE_FIELDS, DUES, Columns
from duecourse.sources.jobs_sql import parsed_lines, detect_date_format, cast_cell


def _violations_sql(table: str, row_id: str, **rules: str) -> str:
    return "\nUNION ALL ".join(
        f"SELECT {row_id}, '{name}' AS rule_name, lan FROM {table} AS t WHERE {broken}"
        for name, broken in rules.items()
    )


def _date_format_audit_sql(export: str, lines: str, column: str) -> str:
    return f"""
    SELECT '{export}' AS export_name, file_name, date_form, count() AS cells,
           count() FILTER (date_form = 'month_first' AND day(t) <= 12 AND day(t) <> month(t))
               AS ambiguous,
           min(t) AS earliest, max(t) AS latest
    FROM (SELECT file_name, {detect_date_format(column)} AS date_form, {cast_cell(column, "timestamp_ntz")} AS t
          FROM {parsed_lines(lines, {column: "timestamp_ntz"})} WHERE loaded)
    GROUP BY file_name, date_form"""


def _cell_audit_sql(export: str, lines: str, fields: Columns) -> str:
    cells = ", ".join(
        f"{{column_name: '{name}', absent: {name} IS NULL, lost: ({cast_cell(name, kind)}) IS NULL}}"
        for name, kind in fields.items()
    )
    return f"""
    SELECT '{export}' AS export_name, file_name, column_name,
           count() FILTER (loaded) AS loaded_lines,
           count() FILTER (NOT loaded) AS quarantined_lines,
           count() FILTER (loaded AND absent) AS missing_cells,
           count() FILTER (loaded AND lost AND NOT absent) AS unreadable_cells
    FROM (SELECT file_name, loaded, unnest([{cells}], recursive := true)
          FROM (SELECT DISTINCT file_name FROM {lines})
          LEFT JOIN {parsed_lines(lines, fields)} USING (file_name))
    GROUP BY file_name, column_name"""


DUE_VALIDATION_SQL = _violations_sql(
    "dues",
    "due_id",
    no_lan="lan IS NULL",
    no_due_date="due_date IS NULL",
    repeated_key="""EXISTS (
        FROM dues AS e WHERE e.lan = t.lan AND e.due_date = t.due_date AND e.due_id < t.due_id)""",
    unknown_tenor="due_level_tenor_type NOT IN ('PL only', 'EMI only', 'mixed')",
    bad_flag="""fl_bounce NOT IN (0, 1) OR fl_bounce_tp3 NOT IN (0, 1)
        OR fl_bounce_tp5 NOT IN (0, 1) OR fl_unresolved NOT IN (0, 1)
        OR fl_current_due NOT IN (0, 1)""",
    flag_order="fl_bounce_tp3 = 1 AND fl_bounce = 0 OR fl_bounce_tp5 = 1 AND fl_bounce_tp3 = 0",
    negative_balance="pre_due_pos < 0",
    ratio_range=f"""{known("proportion_of_payment")} NOT BETWEEN 0 AND 1
        OR {known("credit_utilization")} NOT BETWEEN 0 AND 1""",
)

CONTACT_VALIDATION_SQL = _violations_sql(
    "contacts",
    "contact_id",
    no_lan="lan IS NULL",
    no_time="created_at IS NULL",
    no_type="type IS NULL",
    unknown_account="lan IS NOT NULL AND NOT EXISTS (FROM dues WHERE dues.lan = t.lan)",
    unknown_type="type NOT IN ('CALL', 'SMS', 'DISPOSITION')",
    unknown_category="""contact_category
        NOT IN ('answered/contactable', 'not answered/uncontactable')""",
    unknown_sentiment="""response_sentiment NOT IN ('positive response', 'negative response',
        'neutral response', 'unclassified_response_sentiment')""",
    negative_duration="call_duration < 0",
)

CONTACT_REPEAT_REMOVAL_SQL = f"""
SELECT contact_id, lan, created_at, type, count() OVER alike AS copies
FROM (SELECT {nan_to_null_columns(CONTACTS)} FROM contacts)
WINDOW alike AS (PARTITION BY {", ".join(CONTACT_FIELDS)})
QUALIFY contact_id = min(contact_id) OVER alike"""

DUE_REPEAT_REMOVAL_SQL = f"""
SELECT due_id, lan, due_date, count() OVER alike AS copies
FROM (SELECT {nan_to_null_columns(DUES)} FROM dues)
WINDOW alike AS (PARTITION BY {", ".join(DUE_FIELDS)})
QUALIFY due_id = min(due_id) OVER alike"""

DUE_LOAD_ORDER_AUDIT_SQL = f"""
SELECT l.lan, count() AS due_rows, count() FILTER (l.time_since_last_due < 0) AS backward_steps,
       avg(l.time_since_last_due) AS avg_gap_loaded, avg(s.time_since_last_due) AS avg_gap_sorted,
       sum(l.is_pl_streak_end)::BIGINT AS streaks_loaded,
       sum(s.is_pl_streak_end)::BIGINT AS streaks_sorted
FROM {build_enriched_dues_sql(order="due_id")} AS l JOIN {build_enriched_dues_sql()} AS s USING (due_id)
WHERE l.lan IS NOT NULL GROUP BY l.lan"""

WINDOW_LEAKAGE_AUDIT_SQL = f"""
WITH successors AS (
    SELECT *, lead(due_date) OVER history AS next_date,
           lead(due_level_tenor_type) OVER history AS next_type
    FROM dues WHERE lan IS NOT NULL AND due_date IS NOT NULL
    WINDOW history AS (PARTITION BY lan ORDER BY due_date, due_id)
), findings AS (
    SELECT window_key, lan, 'label' AS kind, due_date::DATE > window_end AS leaks
    FROM {build_window_join_sql(build_contact_due_match_sql(), "created_at")} WHERE due_id IS NOT NULL
    UNION ALL
    SELECT window_key, lan, 'streak', next_type = 'PL only' AND next_date::DATE > window_end
    FROM {build_window_join_sql("successors", "due_date")} WHERE due_level_tenor_type = 'PL only'
)
SELECT window_key,
       count() FILTER (kind = 'label') AS labelled_contacts,
       count() FILTER (kind = 'label' AND leaks) AS leaked_labels,
       count() FILTER (kind = 'streak') AS pl_dues,
       count() FILTER (kind = 'streak' AND leaks) AS hidden_streak_ends,
       count(DISTINCT lan) FILTER (leaks) AS affected_accounts
FROM {WINDOWS} LEFT JOIN findings USING (window_key) GROUP BY window_key"""

CSV_DATE_FORM_AUDIT_SQL = f"""
{_date_format_audit_sql("dues", "due_csv", "due_date")}
UNION ALL {_date_format_audit_sql("contacts", "contact_csv", "created_at")}"""

CSV_CELL_AUDIT_SQL = f"""
{_cell_audit_sql("dues", "due_csv", DUE_FIELDS)}
UNION ALL {_cell_audit_sql("contacts", "contact_csv", CONTACT_FIELDS)}"""
