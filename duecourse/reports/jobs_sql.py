"""The exact reports stated in DuckDB SQL. Tests compare the two."""

from __future__ import annotations

from duecourse.features.jobs_sql import (
    CONTACT_PROFILE_SQL,
    DUE_PROFILE_SQL,
    WINDOWS,
    build_enriched_dues_sql,
    known,
    build_contact_due_match_sql,
    whole,
    build_window_join_sql,
)

DATED_DUES = "(FROM dues WHERE lan IS NOT NULL AND due_date IS NOT NULL)"
DATED_CONTACTS = "(FROM contacts WHERE lan IS NOT NULL AND created_at IS NOT NULL)"

MONTHLY_BOUNCE_FUNNEL_SQL = f"""
SELECT date_trunc('month', due_date)::DATE AS due_month,
       count() AS due_rows, count(DISTINCT lan) AS accounts,
       count() FILTER (fl_bounce = 1) AS bounced, count() FILTER (fl_bounce_tp3 = 1) AS open_tp3,
       count() FILTER (fl_bounce_tp5 = 1) AS open_tp5,
       count() FILTER (fl_unresolved = 1) AS unresolved,
       coalesce(sum({known("pre_due_pos")}), 0) AS due_balance,
       coalesce(sum({known("bounce_pos")}), 0) AS bounced_balance,
       bounced / greatest(count(fl_bounce), 1) AS bounce_rate,
       if(due_balance = 0, 0, bounced_balance / due_balance) AS value_bounce_rate
FROM dues WHERE due_date IS NOT NULL GROUP BY due_month"""

SEGMENT_BOUNCE_CUBE_SQL = f"""
SELECT grouping(experian_bucket, due_level_tenor_type, line_bucket)::BIGINT AS rolled_up,
       experian_bucket, due_level_tenor_type, line_bucket,
       count() AS due_rows, count(DISTINCT lan) AS accounts,
       coalesce(sum({known("pre_due_pos")}), 0) AS due_balance,
       coalesce(avg(fl_bounce), 0) AS prop_fl_bounce,
       coalesce(avg(fl_bounce_tp5), 0) AS prop_fl_bounce_tp5,
       coalesce(avg(fl_unresolved), 0) AS prop_fl_unresolved
FROM dues GROUP BY CUBE (experian_bucket, due_level_tenor_type, line_bucket) HAVING count() > 0"""

VINTAGE_CURVES_SQL = f"""
WITH billed AS (
    SELECT lan, date_trunc('month', due_date)::DATE AS month, bool_or(fl_unresolved = 1) AS bad
    FROM {DATED_DUES} GROUP BY ALL
), ages AS (
    SELECT lan, min(month) AS cohort_month, min(month) FILTER (bad) AS bad_month,
           unnest(range(date_diff('month', min(month), (SELECT max(month) FROM billed)) + 1))
               AS month_no
    FROM billed GROUP BY lan
)
SELECT cohort_month, month_no, count() AS cohort_accounts, count(billed.month) AS billed_accounts,
       count() FILTER (date_diff('month', cohort_month, bad_month) <= month_no) AS bad_accounts,
       bad_accounts / cohort_accounts AS bad_share
FROM ages LEFT JOIN billed
  ON billed.lan = ages.lan AND date_diff('month', cohort_month, billed.month) = month_no
GROUP BY cohort_month, month_no"""

ACCOUNT_MONTH_PANEL_SQL = f"""
WITH billed AS (SELECT *, date_trunc('month', due_date) AS month FROM {DATED_DUES}),
grid AS (
    SELECT lan, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS shown
    FROM billed GROUP BY lan
), contacted AS (
    SELECT lan, date_trunc('month', created_at) AS shown, count() AS n FROM contacts GROUP BY ALL
)
SELECT lan, shown::DATE AS panel_month, count() FILTER (month = shown) AS due_rows,
       count() FILTER (month = shown AND fl_bounce = 1) AS bounced,
       coalesce(n, 0) AS contact_rows,
       last(monthend_pos ORDER BY due_date, due_id)
           FILTER (month <= shown AND NOT isnan(monthend_pos)) AS monthend_pos
FROM grid JOIN billed USING (lan) LEFT JOIN contacted USING (lan, shown)
GROUP BY lan, shown, n"""

_STATE_TRANSITIONS = f"""(
    SELECT due_date,
           CASE WHEN fl_unresolved = 1 THEN 'unresolved' WHEN fl_bounce_tp5 = 1 THEN 'tp5'
                WHEN fl_bounce_tp3 = 1 THEN 'tp3' WHEN fl_bounce = 1 THEN 'bounced'
                ELSE 'paid' END AS from_state,
           lead(from_state) OVER (PARTITION BY lan ORDER BY due_date, due_id) AS to_state
    FROM {DATED_DUES})"""

ROLL_RATES_SQL = f"""
SELECT date_trunc('month', due_date)::DATE AS due_month, from_state, to_state, count() AS moves,
       count() / sum(count()) OVER (PARTITION BY due_month, from_state) AS move_share
FROM {_STATE_TRANSITIONS} WHERE to_state IS NOT NULL GROUP BY due_month, from_state, to_state"""

ROLL_RATE_FORECAST_SQL = f"""
WITH RECURSIVE moves AS {_STATE_TRANSITIONS},
states(state_name) AS (VALUES ('unresolved'), ('tp5'), ('tp3'), ('bounced'), ('paid')),
seen AS (
    SELECT from_state, to_state, count() / sum(count()) OVER (PARTITION BY from_state) AS chance
    FROM moves WHERE to_state IS NOT NULL GROUP BY from_state, to_state
), chances AS (
    FROM seen UNION ALL
    SELECT state_name, state_name, (state_name NOT IN (SELECT from_state FROM seen))::INT
    FROM states
), path AS (
    SELECT 0::BIGINT AS step_no, state_name, count(from_state)::DOUBLE AS expected_accounts
    FROM states LEFT JOIN moves ON from_state = state_name AND to_state IS NULL GROUP BY state_name
    UNION ALL
    SELECT step_no + 1, to_state, sum(expected_accounts * chance)
    FROM path JOIN chances ON from_state = state_name WHERE step_no < 12 GROUP BY step_no, to_state
)
SELECT * FROM path"""

BOUNCE_SPELL_SURVIVAL_SQL = f"""
WITH marked AS (
    SELECT *, count() FILTER (fl_bounce <> 1) OVER history AS spell,
           lead(fl_bounce) OVER history AS next_flag
    FROM {DATED_DUES} WHERE fl_bounce IS NOT NULL
    WINDOW history AS (PARTITION BY lan ORDER BY due_date, due_id)
), hazards AS (
    SELECT spell_length, count() AS at_risk, count() FILTER (next_flag <> 1) AS cured,
           cured / at_risk AS cure_rate
    FROM (SELECT next_flag,
                 row_number() OVER (PARTITION BY lan, spell ORDER BY due_date, due_id)
                     AS spell_length
          FROM marked WHERE fl_bounce = 1)
    WHERE next_flag IS NOT NULL GROUP BY spell_length
)
SELECT *, product(1 - cure_rate) OVER (ORDER BY spell_length) AS still_bouncing FROM hazards"""

STREAK_BOUNCE_RATES_SQL = f"""
SELECT current_pl_streak, is_pl_streak_end, count() AS due_rows, count(DISTINCT lan) AS accounts,
       coalesce(avg(fl_bounce), 0) AS prop_fl_bounce,
       coalesce(avg(fl_bounce_tp3), 0) AS prop_fl_bounce_tp3,
       coalesce(avg(fl_bounce_tp5), 0) AS prop_fl_bounce_tp5
FROM {build_enriched_dues_sql()} WHERE lan IS NOT NULL GROUP BY current_pl_streak, is_pl_streak_end"""

DUE_CONTACT_EFFORT_SQL = f"""
SELECT d.due_id, d.lan, d.due_date, d.fl_bounce_tp3, d.fl_bounce_tp5,
       count(contact_id) AS contact_rows, count() FILTER (type = 'CALL') AS call_count,
       count() FILTER (type = 'SMS') AS sms_count,
       count() FILTER (type = 'DISPOSITION') AS field_count,
       count() FILTER (contact_category = 'answered/contactable') AS answered,
       coalesce(sum(call_duration) FILTER ({known("call_duration")} > 0), 0) AS talk_seconds,
       min(created_at) AS first_contact_at, last(type ORDER BY created_at, contact_id) AS last_type
FROM dues AS d LEFT JOIN {build_contact_due_match_sql()} AS c ON c.due_id = d.due_id GROUP BY ALL"""

CONTACT_OUTCOME_RATES_SQL = f"""
WITH banded AS (
    SELECT *, {whole("created_at", "due_date")} AS lead_days,
           CASE WHEN lead_days > 30 THEN '31+' WHEN lead_days > 7 THEN '8-30'
                WHEN lead_days > 2 THEN '3-7' ELSE '0-2' END AS lead_band,
           row_number() OVER (PARTITION BY type, response_sentiment, lead_band, due_id) AS nth
    FROM {build_contact_due_match_sql()} WHERE due_id IS NOT NULL)
SELECT type, response_sentiment, lead_band, count() AS contact_rows,
       count(DISTINCT due_id) AS due_rows,
       coalesce(avg(fl_bounce_tp3) FILTER (nth = 1), 0) AS prop_fl_bounce_tp3,
       coalesce(avg(fl_bounce_tp5) FILTER (nth = 1), 0) AS prop_fl_bounce_tp5
FROM banded GROUP BY type, response_sentiment, lead_band"""

BOUNCE_RESPONSE_TIMES_SQL = f"""
WITH bounces AS (
    SELECT due_id, lan, due_date,
           (SELECT min(e.due_date) FROM dues AS e WHERE e.lan = d.lan AND e.due_date > d.due_date)
               AS next_date
    FROM {DATED_DUES} AS d WHERE fl_bounce = 1)
SELECT due_id, b.lan, due_date, count(contact_id) AS attempts, min(created_at) AS first_attempt_at,
       min(created_at) FILTER (contact_category = 'answered/contactable') AS first_answer_at,
       {whole("due_date", "first_attempt_at", 3600)} AS hours_to_attempt,
       {whole("due_date", "first_answer_at", 3600)} AS hours_to_answer
FROM bounces AS b LEFT JOIN contacts AS c
  ON c.lan = b.lan AND created_at >= due_date AND created_at < coalesce(next_date, 'infinity')
GROUP BY due_id, b.lan, due_date"""

PROMISE_KEEPING_SQL = f"""
SELECT p.contact_id, p.lan, p.created_at, p.disp_outcome_date::DATE AS promised_date,
       min(k.created_at) AS paid_at,
       CASE WHEN promised_date IS NULL OR promised_date < p.created_at::DATE THEN 'invalid'
            WHEN paid_at IS NULL THEN 'unpaid'
            WHEN paid_at::DATE > promised_date THEN 'late' ELSE 'kept' END AS promise_status
FROM {DATED_CONTACTS} AS p LEFT JOIN contacts AS k
  ON k.lan = p.lan AND k.created_at > p.created_at AND k.disp_outcome = 'PAID'
WHERE p.disp_outcome = 'PTP' GROUP BY p.contact_id, p.lan, p.created_at, p.disp_outcome_date"""

COLLECTION_WORKLIST_SQL = f"""
WITH latest AS (
    SELECT *, date_trunc('month', due_date)::DATE AS due_month FROM {DATED_DUES}
    QUALIFY row_number() OVER (PARTITION BY lan, due_month ORDER BY due_date DESC, due_id DESC) = 1
), ranked AS (
    SELECT due_month,
           row_number() OVER (PARTITION BY due_month ORDER BY unresolved_pos DESC, lan) AS rank_no,
           lan, due_id, unresolved_pos
    FROM latest WHERE fl_unresolved = 1 AND {known("unresolved_pos")} > 0
)
SELECT *, (SELECT max(created_at) FROM contacts AS c
           WHERE c.lan = ranked.lan AND contact_category = 'answered/contactable'
             AND created_at < due_month + INTERVAL 1 MONTH) AS last_answered_at
FROM ranked WHERE rank_no <= 100"""

UNANSWERED_CALL_STREAKS_SQL = f"""
WITH calls AS (
    SELECT lan, created_at, contact_category = 'answered/contactable' AS answered,
           sum(answered::INT) OVER (PARTITION BY lan ORDER BY created_at, contact_id) AS stretch
    FROM {DATED_CONTACTS}
    WHERE type = 'CALL'
      AND contact_category IN ('answered/contactable', 'not answered/uncontactable')
), stretches AS (
    SELECT lan, stretch, count() AS n, count() FILTER (NOT answered) AS missed,
           max(created_at) FILTER (answered) AS answered_at
    FROM calls GROUP BY lan, stretch
)
SELECT lan, sum(n)::BIGINT AS call_count, count() FILTER (missed > 0) AS streaks,
       max(missed) AS longest_streak, arg_max(missed, stretch) AS open_streak,
       max(answered_at) AS last_answered_at
FROM stretches GROUP BY lan"""

CALL_PRESSURE_SQL = f"""
WITH loads AS (
    SELECT lan, created_at,
           count() OVER (PARTITION BY lan ORDER BY epoch_us(created_at)
                         RANGE 168 * 3600000000 - 1 PRECEDING) AS calls
    FROM {DATED_CONTACTS} WHERE type = 'CALL' AND call_type = 'OUTBOUND')
SELECT lan, count() AS call_count, max(calls) AS peak_calls,
       first(created_at ORDER BY calls DESC, created_at) AS peak_at,
       count() FILTER (calls > 7) AS calls_over_limit
FROM loads GROUP BY lan"""

CALL_HOUR_ANSWER_RATES_SQL = f"""
SELECT isodow(created_at) AS weekday_no, hour(created_at) AS hour_no, count() AS call_count,
       count() FILTER (call_status = 'ANSWERED') AS answered,
       count() FILTER (disp_outcome = 'PTP') AS promises, answered / call_count AS answer_rate,
       avg({known("call_duration")}) FILTER (call_status = 'ANSWERED') AS avg_talk_seconds
FROM contacts WHERE created_at IS NOT NULL AND type = 'CALL' AND call_type = 'OUTBOUND'
GROUP BY weekday_no, hour_no"""

CHANNEL_TRANSITIONS_SQL = f"""
WITH steps AS (
    SELECT type AS from_type,
           contact_category IS NOT DISTINCT FROM 'answered/contactable' AS from_answered,
           lead(type) OVER history AS to_type, lead(from_answered) OVER history AS got_through,
           {whole("created_at", "lead(created_at) OVER history", 3600)} AS gap
    FROM {DATED_CONTACTS} WHERE type IN ('CALL', 'SMS', 'DISPOSITION')
    WINDOW history AS (PARTITION BY lan ORDER BY created_at, contact_id))
SELECT from_type, from_answered, to_type, count() AS moves,
       count() FILTER (got_through) AS to_answered,
       count() / sum(count()) OVER (PARTITION BY from_type, from_answered) AS move_share,
       list(gap ORDER BY gap)[(count() + 1) // 2] AS median_gap_hours
FROM steps WHERE to_type IS NOT NULL GROUP BY from_type, from_answered, to_type"""

WINDOW_CALENDAR_SQL = """
SELECT plan_name, window_no, lower(strftime(window_start, '%b_%y')) AS window_key, window_start,
       (window_start + to_months(interval_magnitude))::DATE - 1 AS window_end
FROM (SELECT *, (start_date + to_months(window_no::INT))::DATE AS window_start
      FROM (SELECT *, unnest(range(num_intervals)) AS window_no FROM window_plans))"""

PLAN_WINDOW_COUNTS_SQL = f"""
SELECT plan_name, window_no, window_start, window_end,
       due_rows, contact_rows, due_accounts, contact_accounts, tp5_rate
FROM (SELECT w.*, count(due_id) AS due_rows, count(DISTINCT lan) AS due_accounts,
             avg(fl_bounce_tp5) AS tp5_rate
      FROM ({WINDOW_CALENDAR_SQL}) AS w
      LEFT JOIN dues ON due_date::DATE BETWEEN window_start AND window_end GROUP BY ALL)
JOIN (SELECT plan_name, window_no, count(contact_id) AS contact_rows,
             count(DISTINCT lan) AS contact_accounts
      FROM ({WINDOW_CALENDAR_SQL})
      LEFT JOIN contacts ON created_at::DATE BETWEEN window_start AND window_end GROUP BY ALL)
USING (plan_name, window_no)"""

WINDOW_DRIFT_SQL = f"""
WITH measures(measure_name) AS (
    VALUES ('pre_due_pos'), ('emi_amount_expected_retro'), ('credit_utilization'), ('mob_due')
), seen AS (
    SELECT window_key, due_id, measure_name, {known("raw")} AS value
    FROM {build_window_join_sql("dues", "due_date")} UNPIVOT INCLUDE NULLS (
        raw FOR measure_name
        IN (pre_due_pos, emi_amount_expected_retro, credit_utilization, mob_due))
), cuts AS (
    SELECT measure_name, unnest([sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)]) AS cut
    FROM (SELECT measure_name, list(value ORDER BY value) AS sorted FROM seen
          WHERE window_key = 'sep_23' AND value IS NOT NULL GROUP BY measure_name)
), binned AS (
    SELECT window_key, measure_name, due_id, if(value IS NULL, 10, count() FILTER (cut < value)) bin
    FROM seen LEFT JOIN cuts USING (measure_name) GROUP BY window_key, measure_name, due_id, value
), shares AS (
    SELECT window_key, measure_name, bin,
           sum(count(due_id)) OVER (PARTITION BY window_key, measure_name)::BIGINT AS due_rows,
           (count(due_id) + 0.5)::DOUBLE / (due_rows + 5.5) AS share
    FROM (SELECT * FROM {WINDOWS}, measures, range(11) AS bins(bin))
    LEFT JOIN binned USING (window_key, measure_name, bin) GROUP BY window_key, measure_name, bin
)
SELECT p.window_key, measure_name, p.due_rows,
       sum((p.share - q.share) * ln(p.share / q.share)) AS psi
FROM shares AS p JOIN shares AS q USING (measure_name, bin)
WHERE q.window_key = 'sep_23' AND p.window_key <> 'sep_23' GROUP BY ALL"""

PROFILE_CORRELATIONS_SQL = f"""
WITH profiles AS (FROM ({DUE_PROFILE_SQL}) FULL JOIN ({CONTACT_PROFILE_SQL}) USING (lan)),
cells AS (
    FROM (SELECT lan, COLUMNS(* EXCLUDE (lan))::DOUBLE
          FROM (FROM profiles UNION ALL BY NAME SELECT NULL AS lan))
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (lan))))
), pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b,
           a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
    FROM cells AS a JOIN cells AS b ON a.lan IS NOT DISTINCT FROM b.lan AND a.feature < b.feature
)
SELECT feature_a, feature_b, count(x) AS accounts,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs GROUP BY feature_a, feature_b"""

ATTRIBUTE_INFORMATION_VALUE_SQL = """
WITH shares AS (
    SELECT attribute_name, attribute_value,
           count() FILTER (fl_bounce_tp5 = '0') AS goods,
           count() FILTER (fl_bounce_tp5 = '1') AS bads,
           (goods + 0.5) / sum(goods + 0.5) OVER (PARTITION BY attribute_name) AS g,
           (bads + 0.5) / sum(bads + 0.5) OVER (PARTITION BY attribute_name) AS b
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dues WHERE fl_bounce_tp5 IN (0, 1))
    UNPIVOT INCLUDE NULLS (attribute_value FOR attribute_name IN (
        experian_bucket, fl_amz_thin, line_bucket, annual_limit, due_loan_count,
        due_level_tenor_type, due_level_interest_type,
        cust_level_tenor_type, cust_level_interest_type))
    GROUP BY attribute_name, attribute_value)
SELECT attribute_name, attribute_value, goods, bads, ln(g / b) AS weight_of_evidence,
       sum((g - b) * ln(g / b)) OVER (PARTITION BY attribute_name) AS information_value
FROM shares"""

FOLLOWUP_TRIAL_EFFECTS_SQL = """
WITH graded AS (
    SELECT arm, t.fl_bounce_tp5 = 0 AS was_repaid,
           if(experian_bucket IN ('A', 'B', 'C', 'D', 'E'), experian_bucket, 'other') AS grade
    FROM followup_trial AS t LEFT JOIN dues AS d ON d.lan = t.lan AND d.due_date < t.due_date
    WHERE t.fl_bounce_tp5 IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY trial_id ORDER BY d.due_date DESC, due_id DESC) = 1
), cells AS (
    SELECT bureau_grade, unnest(['NONE', 'SMS', 'CALL', 'DISPOSITION']) AS arm
    FROM (SELECT unnest(['A', 'B', 'C', 'D', 'E', 'other', 'all']) AS bureau_grade)
), rates AS (
    SELECT bureau_grade, cells.arm, count(was_repaid) AS bounces,
           count() FILTER (was_repaid) AS repaid, avg(was_repaid::INT) AS repay_rate,
           repay_rate * (1 - repay_rate) / bounces AS variance
    FROM cells LEFT JOIN graded ON graded.arm = cells.arm AND bureau_grade IN (grade, 'all')
    GROUP BY bureau_grade, cells.arm
)
SELECT r.* EXCLUDE (variance), r.repay_rate - control.repay_rate AS uplift,
       sqrt(r.variance + control.variance) AS std_error
FROM rates AS r LEFT JOIN rates AS control
  ON control.bureau_grade = r.bureau_grade AND control.arm = 'NONE' AND r.arm <> 'NONE'
"""
