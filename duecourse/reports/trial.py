"""Treatment effect estimates for the randomised trial of bounce follow-ups."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duecourse.features.dues import TIME_ORDER, to_timed_dues
from duecourse.operators.grouping import fill_missing_groups
from duecourse.operators.timeline import TimedTable, asof_join
from duecourse.schema import BUREAU_GRADES, NO_CONTACT, TRIAL_ARMS


def filter_complete_trial_rows(trial: DataFrame) -> DataFrame:
    """Return the trial rows with a valid arm and a valid five-day outcome."""
    return trial.filter(
        F.col("arm").isin(*TRIAL_ARMS) & F.col("fl_bounce_tp5").isin(0, 1)
    )


def trial_effects(trial: DataFrame, dues: DataFrame) -> DataFrame:
    """Compute each arm's repayment rate, uplift over control, and the uplift's standard error.

    The control arm gets no follow-up. Results are reported per bureau grade and overall
    (``all``). Each bounce takes the grade of its account's latest earlier due, which was known
    before randomisation, or ``other`` if that grade is missing or invalid.
    """
    bounces = TimedTable(filter_complete_trial_rows(trial), "due_date", "trial_id")
    grade_history = to_timed_dues(dues.select("lan", *TIME_ORDER, "experian_bucket"))
    bucket = F.col("experian_bucket")
    grade = F.when(bucket.isin(*BUREAU_GRADES), bucket).otherwise("other")
    counts = (
        asof_join(bounces, grade_history, ["lan"], "backward", strict=True)
        .withColumn("bureau_grade", F.explode(F.array(grade, F.lit("all"))))
        .groupBy("bureau_grade", "arm")
        .agg(
            F.count("*").alias("bounces"),
            F.count_if(F.col("fl_bounce_tp5") == 0).alias("repaid"),
        )
    )
    expected_groups = list(product([*BUREAU_GRADES, "other", "all"], TRIAL_ARMS))
    rate = F.col("repay_rate")
    is_control = F.col("arm") == NO_CONTACT
    variance = F.try_divide(rate * (1 - rate), "bounces")

    def get_control_value(metric: Column) -> Column:
        grade_window = Window.partitionBy("bureau_grade")
        return F.when(~is_control, F.max(F.when(is_control, metric)).over(grade_window))

    return (
        fill_missing_groups(counts, ["bureau_grade", "arm"], expected_groups)
        .fillna(0)
        .withColumn("repay_rate", F.try_divide("repaid", "bounces"))
        .withColumn("uplift", rate - get_control_value(rate))
        .withColumn("std_error", F.sqrt(variance + get_control_value(variance)))
    )
