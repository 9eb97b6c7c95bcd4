"""Schemas, categorical values and schema validation for the loan tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

Columns = Mapping[str, str]
"""A mapping of column names to Spark SQL types, in table order."""

# The columns of a dues export, in the order that the billing system writes them.
DUE_FIELDS: Columns = {
    "lan": "bigint",
    "due_date": "timestamp_ntz",
    "mob_due": "bigint",
    "fl_amz_thin": "bigint",
    "experian_bucket": "string",
    "pre_due_pos": "double",
    "due_loan_count": "bigint",
    "due_level_tenor_type": "string",
    "due_level_interest_type": "string",
    "cust_level_tenor_type": "string",
    "cust_level_interest_type": "string",
    "line_bucket": "bigint",
    "age": "bigint",
    "emi_counter": "bigint",
    "fl_bounce": "bigint",
    "monthend_pos": "double",
    "bounce_pos": "double",
    "fl_unresolved": "bigint",
    "unresolved_pos": "double",
    "fl_current_due": "bigint",
    "current_bounce_pos": "double",
    "fl_current_unresolved": "bigint",
    "current_unresolved_pos": "double",
    "emi_amount_expected_retro": "double",
    "fl_bounce_tp3": "bigint",
    "fl_bounce_hybrid": "bigint",
    "bounce_tp3_pos": "double",
    "fl_bounce_tp5": "bigint",
    "bounce_tp5_pos": "double",
    "current_monthend_pos": "double",
    "annual_limit": "bigint",
    "proportion_of_payment": "double",
    "credit_utilization": "double",
    "current_pl_only_streak": "bigint",
    "previous_pl_only_streak": "bigint",
    "fl_pl_only": "bigint",
}

# The columns of a contacts export, in the order that the dialler writes them.
CONTACT_FIELDS: Columns = {
    "lan": "bigint",
    "created_at": "timestamp_ntz",
    "disp_source": "string",
    "type": "string",
    "disp_outcome": "string",
    "disp_outcome_date": "timestamp_ntz",
    "label": "string",
    "call_type": "string",
    "call_status": "string",
    "call_duration": "double",
    "fl_bounce": "bigint",
    "fl_current_due": "bigint",
    "contact_category": "string",
    "response_sentiment": "string",
}

DUES: Columns = {"due_id": "bigint", **DUE_FIELDS}
CONTACTS: Columns = {"contact_id": "bigint", **CONTACT_FIELDS}
CONTACT_FEED: Columns = {
    "contact_id": "bigint",
    "received_at": "timestamp_ntz",
    **CONTACT_FIELDS,
}
RESTATEMENTS: Columns = {
    "restatement_id": "bigint",
    "due_id": "bigint",
    "restated_at": "timestamp_ntz",
    "fl_cancelled": "bigint",
    **DUE_FIELDS,
}
TRIAL: Columns = {
    "trial_id": "bigint",
    "lan": "bigint",
    "due_date": "timestamp_ntz",
    "bounce_pos": "double",
    "arm": "string",
    "fl_bounce_tp3": "bigint",
    "fl_bounce_tp5": "bigint",
}
CSV_LINES: Columns = {
    "line_id": "bigint",
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}
WINDOW_PLANS: Columns = {
    "plan_name": "string",
    "start_date": "date",
    "num_intervals": "int",
    "interval_magnitude": "int",
}

# Categorical values as written by the source systems. Comparisons always use an exact match.
PAY_LATER = "PL only"
TENOR_TYPES = (PAY_LATER, "EMI only", "mixed")
BUREAU_GRADES = ("A", "B", "C", "D", "E")

CALL = "CALL"
SMS = "SMS"
FIELD_VISIT = "DISPOSITION"
CHANNELS = (CALL, SMS, FIELD_VISIT)
NO_CONTACT = "NONE"
TRIAL_ARMS = (NO_CONTACT, *CHANNELS)

REACHED = "answered/contactable"
NOT_REACHED = "not answered/uncontactable"

POSITIVE = "positive response"
NEGATIVE = "negative response"
NEUTRAL = "neutral response"
UNCLASSIFIED = "unclassified_response_sentiment"
SENTIMENTS = (POSITIVE, NEGATIVE, NEUTRAL, UNCLASSIFIED)

INBOUND = "INBOUND"
OUTBOUND = "OUTBOUND"
CALL_ANSWERED = "ANSWERED"
CALL_NOT_ANSWERED = "NOT_ANSWERED"
PAID = "PAID"
PROMISE_TO_PAY = "PTP"


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def require_columns(df: DataFrame, columns: Columns, table_name: str) -> DataFrame:
    """Return ``df`` unchanged, or raise ``SchemaError`` listing all missing or mistyped columns."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {dtype}"
        for name, dtype in columns.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaError(f"{table_name}: {'; '.join(mismatches)}")
    return df
