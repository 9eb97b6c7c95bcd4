"""Validation rules for dues and contacts. Every rule runs on every row, even if others fail."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecourse import schema
from duecourse.features.dues import group_dues_by_account
from duecourse.features.profiles import DUE_FLAGS, get_distinct_accounts
from duecourse.functions.values import any_of, number, all_not_null
from duecourse.operators.ordered import last_before
from duecourse.operators.skew import lookup_join
from duecourse.storage.scratch import materialize
from duecourse.storage.folder import Folder


def validate_dues(dues: DataFrame) -> DataFrame:
    """Add ``broken_rules`` to every due. Nulls are violations only in the account or due date."""
    schema.require_columns(dues, schema.DUES, "dues")
    bounce_flags = [
        F.col(name) for name in ("fl_bounce", "fl_bounce_tp3", "fl_bounce_tp5")
    ]
    ratios = [number(name) for name in ("proportion_of_payment", "credit_utilization")]
    rules = {
        "no_lan": ~all_not_null("lan"),
        "no_due_date": ~all_not_null("due_date"),
        "repeated_key": F.col("due_date") == F.col("_earlier_date"),
        "unknown_tenor": ~F.col("due_level_tenor_type").isin(*schema.TENOR_TYPES),
        "bad_flag": any_of(~F.col(name).isin(0, 1) for name in DUE_FLAGS),
        "flag_order": any_of(
            (early == 0) & (late == 1)
            for early, late in zip(bounce_flags, bounce_flags[1:])
        ),
        "negative_balance": number("pre_due_pos") < 0,
        "ratio_range": any_of(~ratio.between(0, 1) for ratio in ratios),
    }
    with_previous_date = group_dues_by_account(dues).annotate(
        dues, _earlier_date=last_before("due_date")
    )
    return with_previous_date.select(*dues.columns, _broken_rules(rules))


def validate_contacts(contacts: DataFrame, dues: DataFrame) -> DataFrame:
    """Add ``broken_rules`` to every contact, flagging rows that profiles would skip or miscount."""
    schema.require_columns(contacts, schema.CONTACTS, "contacts")
    schema.require_columns(dues, {"lan": schema.DUES["lan"]}, "dues")
    rules = {
        "no_lan": ~all_not_null("lan"),
        "no_time": ~all_not_null("created_at"),
        "no_type": ~all_not_null("type"),
        "unknown_account": all_not_null("lan") & ~all_not_null("_billed"),
        "unknown_type": ~F.col("type").isin(*schema.CHANNELS),
        "unknown_category": ~F.col("contact_category").isin(
            schema.REACHED, schema.NOT_REACHED
        ),
        "unknown_sentiment": ~F.col("response_sentiment").isin(*schema.SENTIMENTS),
        "negative_duration": number("call_duration") < 0,
    }
    billed_accounts = materialize(get_distinct_accounts(dues)).withColumn(
        "_billed", F.lit(True)
    )
    joined = lookup_join(contacts, billed_accounts, ["lan"], "left")
    return joined.select(*contacts.columns, _broken_rules(rules))


def _broken_rules(rules: Mapping[str, Column]) -> Column:
    rule_names = F.array(
        *(F.when(condition, name) for name, condition in rules.items())
    )
    return F.array_compact(rule_names).alias("broken_rules")


def write_validated(validated: DataFrame, folder: Folder) -> DataFrame:
    """Write the rows in one pass, partitioned into ``status=clean`` and ``status=quarantined``."""
    status = F.when(F.size("broken_rules") == 0, "clean").otherwise("quarantined")
    return folder.publish(validated.withColumn("status", status), ["status"])


def list_violations(published: DataFrame, id_column: str) -> DataFrame:
    """Explode the quarantined rows into one row per violated rule."""
    quarantined = published.filter(F.col("status") == "quarantined")
    return quarantined.select(
        id_column, F.explode("broken_rules").alias("rule_name"), "lan"
    )
