"""SCD Type 2 history of dues: every version with its validity period."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecourse.functions.values import equals_or_false, to_flag, replace_nan_with_null
from duecourse.operators.ordered import (
    OrderedGroups,
    following,
    last_before,
    running_sum,
)
from duecourse.schema import DUE_FIELDS, DUES
from duecourse.storage.folder import Folder
from duecourse.storage.scratch import materialize, temporary_steps
from duecourse.storage.tables import KeyedTable

# Columns derived from a version's position in the due's history.
_DERIVED_VERSION_COLUMNS = ("version_no", "known_to", "changed_columns")
_VERSION_COLUMNS = ("restatement_id", "known_from", "cancelled")


class DueHistory:
    """Versioned dues: version 0 is the initial load, followed by restatements in time and id order.

    A version is valid from ``known_from`` until ``known_to``; null means open-ended.
    ``changed_columns`` counts the due's columns that differ from the previous version.
    """

    def __init__(self, folder: Folder):
        self.table = KeyedTable(folder, ["due_id", "restatement_id"], lookup="due_id")

    def create(self, dues: DataFrame) -> DueHistory:
        """Write the initial dues as version 0, unless the history already exists."""
        self.table.create(
            replace_nan_with_null(dues.select(*DUES)).selectExpr(
                "*",
                "bigint(NULL) AS restatement_id",
                "CAST(NULL AS timestamp_ntz) AS known_from",
                "false AS cancelled",
                "0L AS version_no",
                "CAST(NULL AS timestamp_ntz) AS known_to",
                "bigint(NULL) AS changed_columns",
            )
        )
        return self

    @temporary_steps()
    def apply(self, restatements: DataFrame, tag: str) -> None:
        """Merge a batch of restatements into the history, upserting only new or changed versions.

        Batches may arrive out of order, and replaying an already stored restatement is a no-op.
        """
        incoming = replace_nan_with_null(restatements).select(
            *DUES,
            "restatement_id",
            F.col("restated_at").alias("known_from"),
            equals_or_false("fl_cancelled", 1).alias("cancelled"),
        )
        existing = materialize(self.table.look_up(restatements, before=tag))
        existing_ids = existing.select("restatement_id").dropna()
        new_versions = incoming.dropDuplicates(["restatement_id"]).join(
            existing_ids, "restatement_id", "left_anti"
        )
        versions = materialize(
            existing.withColumn("former", F.struct(*_DERIVED_VERSION_COLUMNS))
            .unionByName(new_versions, allowMissingColumns=True)
            .withColumn("restated", to_flag(F.col("restatement_id").isNotNull()))
        )
        order_by = ["restated", "known_from", "restatement_id"]
        recomputed = OrderedGroups.of(versions, ["due_id"], order_by).annotate(
            versions,
            version_no=running_sum("restated"),
            known_to=following("known_from"),
            changed_columns=last_before(F.struct(*DUE_FIELDS)).then(
                _count_changed_columns
            ),
        )
        upserts = recomputed.filter(
            ~F.struct(*_DERIVED_VERSION_COLUMNS).eqNullSafe(F.col("former"))
        )
        self.table.merge(
            upserts.select(*DUES, *_VERSION_COLUMNS, *_DERIVED_VERSION_COLUMNS), tag
        )

    def known_at(self, as_of: datetime) -> DataFrame:
        """Return the dues as known at a wall-clock time, for reproducing downstream outputs."""
        as_of_ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
        has_started = F.col("known_from").isNull() | (F.col("known_from") <= as_of_ts)
        not_expired = F.col("known_to").isNull() | (F.col("known_to") > as_of_ts)
        return (
            self.table.read()
            .filter(has_started & not_expired & ~F.col("cancelled"))
            .select(*DUES)
        )


def _count_changed_columns(earlier: Column) -> Column:
    equal_flags = F.array(
        *(earlier[name].eqNullSafe(F.col(name)) for name in DUE_FIELDS)
    )
    return F.when(
        earlier.isNotNull(),
        F.array_size(F.array_remove(equal_flags, True)).cast("long"),
    )
