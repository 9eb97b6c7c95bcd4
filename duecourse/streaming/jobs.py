"""Jobs that backfill the streaming tables from a data folder and return the final result.

The input is split into ``deliveries`` batches, and the query resumes from its checkpoint for each.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecourse.features.training import TRAINING_WINDOWS
from duecourse.models.events import TRAINING_CUTOFF, fit_billing_risk
from duecourse.models.fitting import load_or_fit_model
from duecourse.operators.month_windows import WindowPlan
from duecourse.sources.line_archive import LineArchive
from duecourse.sources.tables import read_contacts, read_dues, read_table
from duecourse.sources.text_lines import scan_text
from duecourse.storage.runs import open_run
from duecourse.streaming.base import file_stream_reader
from duecourse.streaming.contact_activity import ContactEpisodes, ContactProfiles
from duecourse.streaming.dues import DueScoring, DueStreaks, WindowDueRates
from duecourse.streaming.intake import ContactIngest, CsvIntake, DailyContacts
from duecourse.streaming.matching import ContactLabels, UnworkedBounces
from duecourse.streaming.replay import backfill, deliver

DELIVERIES = 3


def stream_contact_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Ingest the contact feed exactly once, recording each contact's arrival delay."""
    inputs = [read_table(spark, data_dir, "contact_feed")]
    run_dir = open_run(output, "stream_contact_ingest", inputs, deliveries=deliveries)
    return backfill(ContactIngest(run_dir), inputs, deliveries)


def stream_daily_contacts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Count contacts per day and channel, tracking those over 48 hours late separately."""
    inputs = [read_table(spark, data_dir, "contact_feed")]
    run_dir = open_run(output, "stream_daily_contacts", inputs, deliveries=deliveries)
    return backfill(DailyContacts(run_dir), inputs, deliveries)


def stream_csv_intake(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Ingest the exported contact files as they arrive in a folder, and return the file ledger."""
    lines = read_table(spark, data_dir, "contact_csv")
    run_dir = open_run(output, "stream_csv_intake", [lines], deliveries=deliveries)
    archive = LineArchive(lines)
    feed_dir = run_dir / "feed"
    archive.restore(feed_dir / "waiting", delivery=F.crc32("file_name") % deliveries)
    intake = CsvIntake(run_dir, archive.identify)
    line_stream = scan_text(
        file_stream_reader(spark), (feed_dir / "inbox").make().pattern
    )
    for _ in deliver([feed_dir], deliveries):
        intake.catch_up(line_stream)
    return intake.read()


def stream_contact_profile(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Maintain each account's 19 contact features, including late-arriving contacts."""
    inputs = [read_contacts(spark, data_dir)]
    run_dir = open_run(output, "stream_contact_profile", inputs, deliveries=deliveries)
    return backfill(ContactProfiles(run_dir), inputs, deliveries)


def stream_contact_episodes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Sessionize each account's collection activity into episodes with a 72-hour inactivity gap."""
    inputs = [read_contacts(spark, data_dir)]
    run_dir = open_run(output, "stream_contact_episodes", inputs, deliveries=deliveries)
    return backfill(ContactEpisodes(run_dir), inputs, deliveries)


def stream_contact_labels(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Maintain each contact's next-due label from streams of contacts and dues."""
    inputs = [read_contacts(spark, data_dir), read_dues(spark, data_dir)]
    run_dir = open_run(output, "stream_contact_labels", inputs, deliveries=deliveries)
    return backfill(ContactLabels(run_dir), inputs, deliveries)


def stream_unworked_bounces(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Maintain alerts for bounces with no follow-up contact within three days."""
    inputs = [read_dues(spark, data_dir), read_contacts(spark, data_dir)]
    run_dir = open_run(output, "stream_unworked_bounces", inputs, deliveries=deliveries)
    return backfill(UnworkedBounces(run_dir), inputs, deliveries)


def stream_due_streaks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Maintain each account's pay-later streaks as dues arrive out of order."""
    inputs = [read_dues(spark, data_dir)]
    run_dir = open_run(output, "stream_due_streaks", inputs, deliveries=deliveries)
    return backfill(DueStreaks(run_dir), inputs, deliveries)


def stream_window_due_rates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DELIVERIES,
    plan: WindowPlan = TRAINING_WINDOWS,
) -> DataFrame:
    """Maintain per-window bounce rates as dues are corrected, added and cancelled."""
    dues = read_dues(spark, data_dir)
    restatements = read_table(spark, data_dir, "due_restatements")
    run_dir = open_run(
        output,
        "stream_window_due_rates",
        [dues, restatements],
        deliveries=deliveries,
        plan=plan,
    )
    return backfill(
        WindowDueRates(run_dir, plan).create(dues), [restatements], deliveries
    )


def stream_due_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DELIVERIES,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Fit and save a risk model on dues before ``cutoff``, then score later dues as they arrive."""
    dues = read_dues(spark, data_dir)
    run_dir = open_run(
        output, "stream_due_scoring", [dues], deliveries=deliveries, cutoff=cutoff
    )
    model = load_or_fit_model(run_dir / "model", lambda: fit_billing_risk(dues, cutoff))
    return backfill(DueScoring(run_dir, model, cutoff), [dues], deliveries)
