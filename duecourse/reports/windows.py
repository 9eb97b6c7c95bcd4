"""Window size and distribution drift reports, used to choose a window split."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duecourse.functions.times import truncate_to_day, truncate_to_month, month_range
from duecourse.functions.values import array_sum, alias_columns, number, all_not_null
from duecourse.operators.grouping import fill_missing_groups
from duecourse.operators.month_windows import WindowPlan, assign_windows, expand_plans
from duecourse.operators.ranks import exact_quantiles
from duecourse.storage.scratch import temporary_steps

DRIFT_MEASURES = (
    "pre_due_pos",
    "emi_amount_expected_retro",
    "credit_utilization",
    "mob_due",
)

_NUM_BINS = 10


def count_plan_windows(
    plans: DataFrame, dues: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Count the dues, contacts and distinct accounts in each window of each plan.

    An account is counted once per window, on the active day whose previous active day is null or
    before the window start. This lets rows be pre-aggregated by (day, previous day) before the
    join to the windows, so the size of the join input is bounded by the date range.
    """
    due_days = dues.select(
        "lan", truncate_to_day("due_date").alias("day"), "fl_bounce_tp5"
    )
    contact_days = contacts.select("lan", truncate_to_day("created_at").alias("day"))
    activity_window = Window.partitionBy("lan", "is_due").orderBy("day")
    day_pair_totals = (
        due_days.withColumn("is_due", F.lit(True))
        .unionByName(
            contact_days.withColumn("is_due", F.lit(False)), allowMissingColumns=True
        )
        .filter(all_not_null("day"))
        .groupBy("lan", "is_due", "day")
        .agg(
            F.count("*").alias("rows"),
            F.sum(number("fl_bounce_tp5")).alias("unpaid"),
            F.count("fl_bounce_tp5").alias("known"),
        )
        .withColumn("previous", F.lag("day").over(activity_window))
        .groupBy("is_due", "day", "previous")
        .agg(
            F.count("lan").alias("accounts"),
            *(F.sum(name).alias(name) for name in ("rows", "unpaid", "known")),
        )
    )
    windows = expand_plans(plans).drop("window_key")
    window_months = windows.withColumn(
        "month", F.explode(month_range("window_start", "window_end"))
    )
    is_first_active_day = "(previous IS NULL OR previous < window_start)"
    count_exprs = {
        "due_rows": F.expr("sum(rows) FILTER (WHERE is_due)"),
        "contact_rows": F.expr("sum(rows) FILTER (WHERE NOT is_due)"),
        "due_accounts": F.expr(
            f"sum(accounts) FILTER (WHERE is_due AND {is_first_active_day})"
        ),
        "contact_accounts": F.expr(
            f"sum(accounts) FILTER (WHERE NOT is_due AND {is_first_active_day})"
        ),
    }
    window_stats = (
        day_pair_totals.join(window_months, truncate_to_month("day") == F.col("month"))
        .filter("day BETWEEN window_start AND window_end")
        .groupBy("plan_name", "window_no")
        .agg(
            *alias_columns(count_exprs),
            F.try_divide(F.sum("unpaid"), F.sum("known")).alias("tp5_rate"),
        )
    )
    return windows.join(window_stats, ["plan_name", "window_no"], "left").fillna(
        0, list(count_exprs)
    )


@temporary_steps()
def population_stability(dues: DataFrame, plan: WindowPlan) -> DataFrame:
    """Compute the population stability index (PSI) of ``DRIFT_MEASURES`` per window.

    Each later window is compared with the first, which is the baseline. The bins are the
    baseline's exact deciles plus one for missing values. Additive smoothing of 0.5 per bin keeps
    the index finite when a bin is empty.
    """
    baseline = plan.window(0)
    measures = dues.select(
        "due_date", *(number(name).alias(name) for name in DRIFT_MEASURES)
    )
    baseline_values = _unpivot_measures(
        assign_windows(measures, "due_date", [baseline])
    )
    deciles = exact_quantiles(
        baseline_values, ["measure_name"], "value", _NUM_BINS
    ).collect()

    def assign_bin(name: str) -> Column:
        edges = (row["value"] for row in deciles if row["measure_name"] == name)
        bin_index = sum(((F.col(name) > edge).cast("int") for edge in edges), F.lit(0))
        return F.when(F.col(name).isNull(), _NUM_BINS).otherwise(bin_index)

    binned = measures.withColumns({name: assign_bin(name) for name in DRIFT_MEASURES})
    bin_counts = {
        f"bin_{index}": F.count_if(F.col("value") == index)
        for index in range(_NUM_BINS + 1)
    }
    group_keys = ["window_key", "measure_name"]
    histograms = (
        _unpivot_measures(assign_windows(binned, "due_date", plan))
        .groupBy(*group_keys)
        .agg(F.count("*").alias("due_rows"), *alias_columns(bin_counts))
    )
    expected_groups = list(product([window.key for window in plan], DRIFT_MEASURES))
    shares = F.array(
        *(
            (F.col(name) + 0.5) / (F.col("due_rows") + len(bin_counts) / 2)
            for name in bin_counts
        )
    )
    is_baseline = F.col("window_key") == baseline.key
    baseline_shares = F.max(F.when(is_baseline, shares)).over(
        Window.partitionBy("measure_name")
    )
    psi_terms = F.zip_with(shares, "first_shares", lambda p, q: (p - q) * F.log(p / q))
    return (
        fill_missing_groups(histograms, group_keys, expected_groups)
        .fillna(0)
        .withColumn("first_shares", baseline_shares)
        .filter(~is_baseline)
        .select(*group_keys, "due_rows", array_sum(psi_terms).alias("psi"))
    )


def _unpivot_measures(df: DataFrame) -> DataFrame:
    return df.unpivot("window_key", list(DRIFT_MEASURES), "measure_name", "value")
