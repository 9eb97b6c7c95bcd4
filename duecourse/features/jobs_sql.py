"""Naive DuckDB SQL reference implementations that the feature jobs are tested against."""

from __future__ import annotations

WINDOWS = """(
    SELECT lower(strftime(opens, '%b_%y')) AS window_key,
           opens::DATE AS window_start,
           (opens + INTERVAL 12 MONTH)::DATE - 1 AS window_end
    FROM generate_series(DATE '2023-09-05', DATE '2024-02-05', INTERVAL 1 MONTH) AS months(opens)
)"""

FLAG_RATES = """
    coalesce(avg(fl_bounce), 0) AS prop_fl_bounce,
    coalesce(avg(fl_unresolved), 0) AS prop_fl_unresolved,
    coalesce(avg(fl_current_due), 0) AS prop_fl_current_due,
    coalesce(avg(fl_bounce_tp3), 0) AS prop_fl_bounce_tp3,
    coalesce(avg(fl_bounce_tp5), 0) AS prop_fl_bounce_tp5"""

GAP_COLUMNS = """time_since_last_contact, time_since_last_call, time_since_last_sms,
    time_since_last_disposition_event"""

_AVERAGED_COLUMNS = """mob_due pre_due_pos due_loan_count monthend_pos bounce_pos unresolved_pos
    current_bounce_pos current_unresolved_pos emi_amount_expected_retro bounce_tp3_pos
    bounce_tp5_pos current_monthend_pos proportion_of_payment credit_utilization""".split()


def known(column: str) -> str:
    """Build SQL that casts a column to DOUBLE and replaces NaN with null."""
    return f"if(isnan({column}::DOUBLE), NULL, {column}::DOUBLE)"


def whole(start: str, end: str, unit_seconds: int = 86_400) -> str:
    """Build SQL for the elapsed time, floored to units of ``unit_seconds`` (days by default)."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / {unit_seconds}e6)::BIGINT"


def build_window_join_sql(table: str, time_col: str, windows: str = WINDOWS) -> str:
    """Build SQL that joins each row to every window containing its date."""
    return f"""(SELECT * FROM {windows} AS w JOIN {table} AS r
                ON r.{time_col}::DATE BETWEEN w.window_start AND w.window_end)"""


def build_enriched_dues_sql(
    dues: str = "dues", keys: str = "lan", order: str = "due_date, due_id"
) -> str:
    """Build SQL adding gaps and streaks to dues, using gaps-and-islands row number differences."""
    partition_keys = f"{keys}, CASE WHEN lan IS NULL THEN due_id END"
    return f"""(
    SELECT *,
           is_pl * row_number() OVER (PARTITION BY {partition_keys}, is_pl, island ORDER BY place)
               AS current_pl_streak,
           is_pl * (place = max(place) OVER (PARTITION BY {partition_keys}, is_pl, island))::BIGINT
               AS is_pl_streak_end
    FROM (
        SELECT *,
               {whole("lag(due_date) OVER history", "due_date")} AS time_since_last_due,
               row_number() OVER history AS place,
               place - row_number() OVER (PARTITION BY {partition_keys}, is_pl ORDER BY {order}) AS island
        FROM (SELECT *, (due_level_tenor_type IS NOT DISTINCT FROM 'PL only')::BIGINT AS is_pl
              FROM {dues})
        WINDOW history AS (PARTITION BY {partition_keys} ORDER BY {order})))"""


def build_contact_gaps_sql(contacts: str = "contacts", keys: str = "lan") -> str:
    """Build SQL that adds the four gap columns to contacts."""
    overall_gap = whole("lag(created_at) OVER history", "created_at")
    channel_gap = whole("lag(created_at) OVER channel", "created_at")
    return f"""(
    SELECT *,
           CASE WHEN lan IS NOT NULL THEN {overall_gap} END AS time_since_last_contact,
           CASE WHEN lan IS NOT NULL AND type = 'CALL' THEN {channel_gap} END
               AS time_since_last_call,
           CASE WHEN lan IS NOT NULL AND type = 'SMS' THEN {channel_gap} END AS time_since_last_sms,
           CASE WHEN lan IS NOT NULL AND type = 'DISPOSITION' THEN {channel_gap} END
               AS time_since_last_disposition_event
    FROM {contacts}
    WINDOW history AS (PARTITION BY {keys} ORDER BY created_at, contact_id),
           channel AS (PARTITION BY {keys}, type ORDER BY created_at, contact_id))"""


def build_contact_due_match_sql(
    dues: str = "dues", side: str = ">=", best: str = ""
) -> str:
    """Build SQL for an as-of join from contacts to dues.

    ``side`` is the operator comparing the due date to the contact time. The earliest matching due
    is selected, or the latest if ``best="DESC"``.
    """
    return f"""(
    SELECT c.*, d.due_id, d.due_date, d.fl_bounce_tp3, d.fl_bounce_tp5,
           d.fl_bounce AS due_fl_bounce, d.fl_unresolved AS due_fl_unresolved
    FROM contacts AS c LEFT JOIN {dues} AS d ON d.lan = c.lan AND d.due_date {side} c.created_at
    QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY due_date {best}, due_id {best}) = 1
    )"""


def build_due_profiles_sql(
    enriched_dues: str, keys: str = "lan", streaks: str = "sum(is_pl_streak_end)"
) -> str:
    """Build SQL that aggregates the 23 repayment features."""
    return f"""(
    SELECT {keys},
           avg(time_since_last_due) AS avg_duration_between_dues,
           {streaks}::BIGINT AS num_pl_streaks,
           avg(current_pl_streak) FILTER (is_pl_streak_end = 1) AS avg_pl_streak_length,
           count(due_date) AS total_num_dues,
           {", ".join(f"avg({known(name)}) AS avg_{name}" for name in _AVERAGED_COLUMNS)},
           {FLAG_RATES}
    FROM {enriched_dues} WHERE lan IS NOT NULL GROUP BY {keys})"""


def build_contact_profiles_sql(contacts_with_gaps: str, keys: str = "lan") -> str:
    """Build SQL that aggregates the 19 contact features."""
    return f"""(
    SELECT {keys},
           count() FILTER (type = 'CALL') AS call_count,
           count() FILTER (type = 'SMS') AS sms_count,
           count() FILTER (type = 'DISPOSITION') AS field_count,
           count(type) AS total_contacts,
           count() FILTER (contact_category = 'answered/contactable') AS answered,
           count() FILTER (contact_category = 'not answered/uncontactable') AS not_answered,
           count() FILTER (response_sentiment = 'positive response') AS pos_response,
           count() FILTER (response_sentiment = 'negative response') AS neg_response,
           count() FILTER (response_sentiment = 'neutral response') AS neu_response,
           count() FILTER (response_sentiment = 'unclassified_response_sentiment')
               AS unknown_response,
           avg(time_since_last_call) AS avg_time_between_calls,
           avg(time_since_last_sms) AS avg_time_between_sms,
           avg(time_since_last_disposition_event) AS avg_time_between_field,
           avg(time_since_last_contact) AS avg_time_between_all,
           avg({known("call_duration")}) AS avg_call_duration,
           call_count / greatest(total_contacts, 1) AS call_frequency,
           sms_count / greatest(total_contacts, 1) AS sms_frequency,
           field_count / greatest(total_contacts, 1) AS field_frequency,
           (call_count = 0 AND field_count = 0)::BIGINT AS is_message_only
    FROM {contacts_with_gaps} WHERE lan IS NOT NULL GROUP BY {keys})"""


DUE_ENRICHMENT_SQL = f"""
SELECT due_id, lan, due_date, time_since_last_due, current_pl_streak, is_pl_streak_end
FROM {build_enriched_dues_sql()}"""

TENOR_RUNS_SQL = f"""
SELECT lan, row_number() OVER (PARTITION BY lan ORDER BY min(place)) AS run_no, is_pl,
       count() AS run_length, count() FILTER (fl_bounce = 1) AS bounced_dues,
       min(due_date) AS first_due_date, max(due_date) AS last_due_date
FROM {build_enriched_dues_sql()} WHERE lan IS NOT NULL GROUP BY lan, is_pl, island"""

CONTACT_GAPS_SQL = f"SELECT contact_id, lan, created_at, type, {GAP_COLUMNS} FROM {build_contact_gaps_sql()}"

CALL_GAP_JOIN_SQL = f"""
SELECT c.contact_id, k.contact_id AS call_id, c.lan, c.created_at, c.type, k.time_since_last_call
FROM contacts AS c LEFT JOIN {build_contact_gaps_sql()} AS k
  ON k.lan = c.lan AND k.created_at = c.created_at AND k.type = 'CALL'"""

CONTACT_NEXT_DUE_SQL = f"""
SELECT contact_id, lan, created_at, due_id, due_date, fl_bounce_tp3, fl_bounce_tp5
FROM {build_contact_due_match_sql()}"""

CONTACT_PREVIOUS_DUE_SQL = f"""
SELECT contact_id, lan, created_at, due_id, due_date, due_fl_bounce, due_fl_unresolved,
       {whole("due_date", "created_at")} AS days_since_due
FROM {build_contact_due_match_sql(side="<=", best="DESC")}"""

CONTACT_NEAREST_DUE_SQL = f"""
SELECT contact_id, lan, created_at, due_id, due_date
FROM (FROM {build_contact_due_match_sql(side="<=", best="DESC")} UNION ALL FROM {build_contact_due_match_sql(side=">")})
QUALIFY row_number() OVER (
    PARTITION BY contact_id ORDER BY abs(epoch_us(due_date) - epoch_us(created_at)), due_date
) = 1"""

CONTACT_ENRICHMENT_SQL = f"""
SELECT gaps.*, nearest.due_date AS due_date_x, later.due_id, later.due_date AS due_date_y,
       later.fl_bounce_tp3, later.fl_bounce_tp5
FROM ({CONTACT_GAPS_SQL}) AS gaps
JOIN ({CONTACT_NEAREST_DUE_SQL}) AS nearest USING (contact_id)
JOIN ({CONTACT_NEXT_DUE_SQL}) AS later USING (contact_id)"""

DUE_PROFILE_SQL = f"SELECT * FROM {build_due_profiles_sql(build_enriched_dues_sql())}"

LEGACY_DUE_PROFILE_SQL = f"""
SELECT * FROM {build_due_profiles_sql(build_enriched_dues_sql(order="due_id"), streaks="count()")}"""

CONTACT_PROFILE_SQL = (
    f"SELECT * FROM {build_contact_profiles_sql(build_contact_gaps_sql())}"
)

BILLED_ACCOUNTS_SQL = "SELECT DISTINCT lan FROM dues WHERE lan IS NOT NULL"

ACCOUNT_COVERAGE_SQL = """
SELECT lan, coalesce(d.n, 0) AS due_rows, coalesce(c.n, 0) AS contact_rows,
       CASE WHEN c.n IS NULL THEN 'dues_only' WHEN d.n IS NULL THEN 'contacts_only' ELSE 'both' END
           AS coverage,
       least(d.low, c.low) AS first_seen, greatest(d.high, c.high) AS last_seen
FROM (SELECT lan, count() AS n, min(due_date) AS low, max(due_date) AS high
      FROM dues GROUP BY lan) AS d
FULL JOIN (SELECT lan, count() AS n, min(created_at) AS low, max(created_at) AS high
           FROM contacts GROUP BY lan) AS c USING (lan)
WHERE lan IS NOT NULL"""

WINDOW_DUE_PROFILE_SQL = f"""
SELECT * FROM {build_due_profiles_sql(build_window_join_sql(build_enriched_dues_sql(), "due_date"), "window_key, lan")}"""

WINDOW_CONTACT_PROFILE_SQL = f"""
SELECT * FROM {build_contact_profiles_sql(build_window_join_sql(build_contact_gaps_sql(), "created_at"), "window_key, lan")}"""

WINDOW_LOCAL_DUE_FEATURES_SQL = f"""
SELECT window_key, due_id, lan, time_since_last_due, current_pl_streak, is_pl_streak_end
FROM {build_enriched_dues_sql(build_window_join_sql("dues", "due_date"), "window_key, lan")}"""

DUE_POINT_IN_TIME_FEATURES_SQL = f"""
WITH billing AS (
    SELECT d.due_id, d.lan, d.due_date, count(e.due_id) AS prior_dues,
           avg(e.fl_bounce) AS prior_bounce_rate,
           {whole("max(e.due_date) FILTER (e.fl_bounce = 1)", "d.due_date")} AS days_since_bounce
    FROM dues AS d LEFT JOIN dues AS e ON e.lan = d.lan AND e.due_date < d.due_date
    WHERE d.lan IS NOT NULL AND d.due_date IS NOT NULL
    GROUP BY d.due_id, d.lan, d.due_date
), contacting AS (
    SELECT due_id,
           count() FILTER (created_at >= due_date - INTERVAL 720 HOUR) AS contacts_30d,
           count() FILTER (created_at >= due_date - INTERVAL 720 HOUR
                           AND contact_category = 'answered/contactable') AS answered_30d,
           last(response_sentiment ORDER BY created_at, contact_id)
               FILTER (response_sentiment IS NOT NULL) AS last_sentiment
    FROM dues AS d LEFT JOIN contacts AS c ON c.lan = d.lan AND c.created_at < d.due_date
    GROUP BY due_id
)
SELECT * FROM billing JOIN contacting USING (due_id)"""
