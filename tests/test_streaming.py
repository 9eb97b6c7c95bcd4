"""Check that streams match batch results across restarts and update their output on late data."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from duecourse.catalog import JOBS
from duecourse.operators import skew
from duecourse.operators.skew import lookup_join
from duecourse.schema import CONTACT_FEED, CONTACTS, DUES
from duecourse.sources.jobs_sql import CONTACT_CSV_LOAD_SQL
from duecourse.storage import tables
from duecourse.streaming import contact_activity, jobs
from duecourse.streaming.base import read_parquet_stream
from duecourse.streaming.contact_activity import ContactEpisodes, ContactProfiles
from duecourse.streaming.intake import ContactIngest, CsvIntake, DailyContacts
from duecourse.streaming.matching import ContactLabels, UnworkedBounces
from tests.interruptions import stop_after_each
from tests.support import (
    assert_same_table,
    at,
    make_df,
    sorted_rows,
    run_sql,
    setting,
    get_reference_sql,
)


def run_with_restarts(spark, job, data_dir, output_dir):
    """Run the job, interrupting and restarting it after each commit of its second micro-batch."""
    with stop_after_each("batch-1"):
        for restarts in range(5):
            try:
                return job(spark, data_dir, output_dir), restarts
            except StreamingQueryException as error:
                assert "Stopped" in str(error)
    raise AssertionError("the job made no progress")


@pytest.mark.parametrize(
    "name",
    [
        "stream_contact_episodes",
        "stream_contact_labels",
        "stream_contact_profile",
        "stream_due_streaks",
        "stream_unworked_bounces",
        "stream_window_due_rates",
    ],
)
def test_restarts_do_not_change_results(spark, awkward_dir, folder, name):
    result_df, restarts = run_with_restarts(spark, JOBS[name], awkward_dir, folder.path)
    assert restarts >= 1
    assert_same_table(result_df, run_sql(awkward_dir, get_reference_sql(JOBS[name])))


def test_late_contacts_are_written_to_side_table_exactly_once(
    spark, awkward_dir, folder
):
    result_df, restarts = run_with_restarts(
        spark, jobs.stream_daily_contacts, awkward_dir, folder.path
    )
    assert restarts == 2
    assert_same_table(
        result_df, run_sql(awkward_dir, get_reference_sql(jobs.stream_daily_contacts))
    )
    late_sql = """SELECT DISTINCT contact_id FROM contact_feed
              WHERE received_at > created_at + INTERVAL 48 HOUR"""
    late_df = DailyContacts(folder).late_contacts.read()
    assert_same_table(late_df.select("contact_id"), run_sql(awkward_dir, late_sql))


def test_csv_files_are_loaded_exactly_once(spark, awkward_dir, folder):
    ledger_df, restarts = run_with_restarts(
        spark, jobs.stream_csv_intake, awkward_dir, folder.path
    )
    intake = CsvIntake(folder)
    assert restarts == 2
    assert_same_table(
        ledger_df, run_sql(awkward_dir, get_reference_sql(jobs.stream_csv_intake))
    )
    assert_same_table(intake.contacts(), run_sql(awkward_dir, CONTACT_CSV_LOAD_SQL))
    quarantined_count = sum(
        lines for (lines,) in sorted_rows(ledger_df, "quarantined_lines")
    )
    assert intake.quarantine().count() == quarantined_count


def test_ingest_replays_uncommitted_batch_without_duplicates(
    spark, awkward_dir, folder
):
    jobs.stream_contact_ingest(spark, awkward_dir, folder.path)
    for commit_file in Path(folder.path, "checkpoint", "commits").glob("*2*"):
        commit_file.unlink()
    result_df = jobs.stream_contact_ingest(spark, awkward_dir, folder.path)
    assert_same_table(
        result_df, run_sql(awkward_dir, get_reference_sql(jobs.stream_contact_ingest))
    )
    invalid_sql = """SELECT DISTINCT contact_id FROM contact_feed
                  WHERE lan IS NULL OR created_at IS NULL"""
    quarantined_df = ContactIngest(folder).read("quarantined").select("contact_id")
    assert_same_table(quarantined_df, run_sql(awkward_dir, invalid_sql))


class StreamInputDirectory:
    """A streaming file source that tests append rows to. Rows default to account 1."""

    def __init__(self, folder, columns):
        self.folder, self.columns = folder, columns
        self.stream = read_parquet_stream(folder, columns)

    def drop(self, *rows):
        df = make_df(
            self.folder.spark, self.columns, [{"lan": 1, **row} for row in rows]
        )
        df.write.mode("append").parquet(self.folder.path)


@pytest.fixture
def contacts(folder):
    return StreamInputDirectory(folder / "contacts-in", CONTACTS)


@pytest.fixture
def dues(folder):
    return StreamInputDirectory(folder / "dues-in", DUES)


def test_late_contact_merges_two_episodes_in_running_query(folder, contacts):
    episodes = ContactEpisodes(folder)
    query = episodes.start(contacts.stream, every="100 milliseconds")
    try:
        contacts.drop(
            {"created_at": at("2024-01-01")}, {"created_at": at("2024-01-07")}
        )
        query.processAllAvailable()
        assert episodes.read().count() == 2
        contacts.drop({"created_at": at("2024-01-04")})
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted_rows(episodes.read()) == [
        (1, at("2024-01-01"), at("2024-01-07"), 3, 0, 0)
    ]


def test_label_is_pending_until_due_arrives_and_updates_to_earlier_due(
    folder, contacts, dues
):
    labels, history = ContactLabels(folder), []
    for source, row in [
        (contacts, {"contact_id": 1, "created_at": at("2024-01-01")}),
        (dues, {"due_id": 8, "due_date": at("2024-02-05")}),
        (dues, {"due_id": 9, "due_date": at("2024-01-05")}),
    ]:
        source.drop(row)
        labels.catch_up(contacts.stream, dues.stream)
        history += sorted_rows(labels.read(), "label_status", "due_id")
    assert history == [("pending", None), ("labelled", 8), ("labelled", 9)]


def test_late_contact_retracts_alert(folder, contacts, dues):
    alerts = UnworkedBounces(folder)
    dues.drop({"due_id": 1, "due_date": at("2024-01-05"), "fl_bounce": 1})
    alerts.catch_up(dues.stream, contacts.stream)
    assert alerts.read().count() == 1
    contacts.drop({"contact_id": 1, "created_at": at("2024-01-08")})
    alerts.catch_up(dues.stream, contacts.stream)
    assert alerts.read().count() == 0


def test_ingest_deduplicates_messages_before_shuffle(folder):
    feed = StreamInputDirectory(folder / "feed-in", CONTACT_FEED)
    feed.drop(
        *({"contact_id": n % 2, "created_at": at("2024-01-05")} for n in range(50_000))
    )
    ingest = ContactIngest(folder)
    query = ingest.start(feed.stream)
    query.awaitTermination()
    (state,) = query.lastProgress["stateOperators"]
    assert ingest.read().count() == 2
    assert state["customMetrics"]["numDroppedDuplicateRows"] < 50


def test_single_account_batch_reads_and_writes_one_bucket(
    spark, folder, contacts, monkeypatch
):
    profiles, files_read = ContactProfiles(folder), []

    def lookup_join_spy(df, *args):
        files_read.extend(df.inputFiles())
        return lookup_join(df, *args)

    def list_state_files():
        return set(Path(folder.path).glob("*/commits/**/*.parquet"))

    contacts.drop(*({"lan": lan, "created_at": at("2024-01-05")} for lan in range(200)))
    with setting(spark, tables.BUCKETS_SETTING, 8):
        profiles.catch_up(contacts.stream)
    initial_files = list_state_files()
    monkeypatch.setattr(tables, "lookup_join", lookup_join_spy)
    contacts.drop({"created_at": at("2024-01-09")})
    profiles.catch_up(contacts.stream)

    assert (
        len(initial_files),
        len(files_read),
        len(list_state_files() - initial_files),
    ) == (16, 2, 2)
    assert sorted_rows(
        profiles.read().dropna(subset="avg_time_between_all"), "lan"
    ) == [(1,)]


def test_profile_aggregation_keeps_partitions_small(spark, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 100)
    rows = [
        {"lan": n, "created_at": at("2024-01-01"), "type": "SMS"} for n in range(3000)
    ]
    daily_df = contact_activity._aggregate_daily(make_df(spark, CONTACTS, rows))
    for df in (daily_df, contact_activity._profile_from_daily(daily_df)):
        partition_sizes = df.rdd.glom().map(len).collect()
        assert sum(partition_sizes) == 3000 and max(partition_sizes) < 200
