"""Test streaming jobs against batch boundaries, late data, duplicates, restarts and crashes.

The malformed lines used here are synthetic test data.
"""

from __future__ import annotations

import json
import time
from collections import Counter
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, every

from pushtide.analytics.words import top_words
from pushtide.jobs.reports import pages_to_dashboard
from pushtide.plans.catalog import get_duckdb_sql
from pushtide.plans.common_sql import (
    NAMED_SIGHTINGS_CTE,
    PAGE_ITEMS_CTE,
    VALID_POSTS_CTE,
)
from pushtide.sinks.tables import Table, read_log, read_published
from pushtide.sources.tables import FEED, PAGES, POSTS, SIGHTINGS
from pushtide.streaming.boards import BoardStream, RunReportStream
from pushtide.streaming.chart import PushChartStream
from pushtide.streaming.collector import CollectorStream, PollGapStream
from pushtide.streaming.dashboard import DashboardStream, PageDashboardStream
from pushtide.streaming.feed import FeedIngestStream, NaiveTotalsStream
from pushtide.streaming.horizon import ThrottleStream
from pushtide.streaming.installations import PerPollerDashboardStream
from pushtide.streaming.live import LiveDashboardStream, MinuteAnalysesStream
from pushtide.streaming.milestones import MilestoneStream
from pushtide.streaming.totals import RunningMetrics, TopWordsStream, TotalsStream
from pushtide.streaming.vocabulary import RunningVocabulary, SparseVocabulary
from pushtide.streaming.warm_start import WarmStartStream
from pushtide.streaming.windows import (
    ActivityStream,
    PushSessionStream,
    PushWindowStream,
)
from tests.helpers import (
    assert_same_rows,
    at,
    make_dataframe,
    write_landing_file,
    line,
    make_page_body,
    record,
    to_sorted_rows,
    run_sql,
    make_sighting,
    to_arrow,
)
from tests.odd_tables import generate_edge_case_rows


class Deployment:
    """Test harness with input, output and checkpoint directories. Each delivery restarts the job."""

    def __init__(self, spark, job_type, folder: Path, **options):
        self.spark, self.folder = spark, folder
        self.new_job = lambda: job_type(spark, str(folder / "output"), **options)

    def deliver(self, *batches: list[tuple], job=None):
        job = job or self.new_job()
        for rows in batches:
            write_landing_file(to_arrow(job.source.schema, rows), self.folder / "input")
        rows = job.source.stream(
            self.spark, str(self.folder / "input"), files_per_batch=1
        )
        job.catch_up(rows, str(self.folder / "checkpoint"))
        return job

    def deliver_and_crash(self, rows: list[tuple]):
        """Fail the job after all its tables are written but before Spark checkpoints the batch."""
        job = self.new_job()
        original_commit = job.commit
        job.commit = lambda *args, **kwargs: original_commit(*args, **kwargs) or 1 / 0
        with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
            self.deliver(rows, job=job)


def run_with_replay(spark, job_type, folder, sort_key=None):
    """Run a job on the edge-case rows in three overlapping batches, replaying the second."""
    rows = generate_edge_case_rows()[job_type.source]
    if sort_key:
        rows.sort(key=sort_key)
    first_split = len(rows) // 3
    second_split = len(rows) * 4 // 5
    deployment = Deployment(spark, job_type, folder)
    deployment.deliver(rows[: first_split + 1])
    deployment.deliver_and_crash(rows[first_split : second_split + 1])
    return deployment.deliver(rows[second_split:] + rows[:20])


SORT_KEYS = {
    SIGHTINGS: itemgetter(1, 0),
    FEED: itemgetter(1, 0),
    PAGES: itemgetter(2, 0),
}


@pytest.mark.parametrize(
    "job_type, query, ordered",
    [
        (TotalsStream, "stream_total_repos", False),
        (TopWordsStream, "stream_top10", False),
        (NaiveTotalsStream, "stream_feed_totals_compat", False),
        (PushChartStream, "stream_push_chart", False),
        (ActivityStream, "stream_active_sliding", False),
        (PushSessionStream, "stream_push_sessions", False),
        (PageDashboardStream, "stream_pages_to_dashboard", False),
        (MinuteAnalysesStream, "stream_minute_analyses", True),
        (PollGapStream, "stream_poll_gaps", True),
        (ThrottleStream, "stream_dedup_horizon", True),
        (MilestoneStream, "stream_star_milestones", True),
    ],
)
def test_result_is_independent_of_batching(
    spark, odd_dir, tmp_path, job_type, query, ordered
):
    job = run_with_replay(
        spark, job_type, tmp_path, SORT_KEYS[job_type.source] if ordered else None
    )
    assert_same_rows(job.result(), run_sql(get_duckdb_sql(query), odd_dir))


def assert_feed_quarantine(job, odd_dir):
    quarantined_df = job.quarantine.read().select(
        "line_id", "lang", "record_no", "reason"
    )
    assert_same_rows(
        quarantined_df, run_sql(get_duckdb_sql("feed_quarantine"), odd_dir)
    )


def test_dashboard_is_independent_of_batching(spark, odd_dir, tmp_path):
    job = run_with_replay(spark, DashboardStream, tmp_path)
    assert_same_rows(job.result(), run_sql(get_duckdb_sql("stream_dashboard"), odd_dir))
    assert_feed_quarantine(job, odd_dir)


def test_feed_is_ingested_exactly_once(spark, odd_dir, tmp_path):
    job = run_with_replay(spark, FeedIngestStream, tmp_path)
    assert_same_rows(
        job.result(), run_sql(get_duckdb_sql("stream_feed_ingest"), odd_dir)
    )
    assert_same_rows(
        job.records.read(), run_sql(get_duckdb_sql("feed_records"), odd_dir)
    )
    assert_feed_quarantine(job, odd_dir)


def test_collector_deduplicates_by_repo_name(spark, odd_dir, tmp_path):
    job = run_with_replay(spark, CollectorStream, tmp_path, SORT_KEYS[PAGES])
    assert_same_rows(
        job.result(), run_sql(get_duckdb_sql("stream_collect_pages"), odd_dir)
    )
    invalid_pages = run_sql(
        f"WITH {PAGE_ITEMS_CTE} SELECT page_id FROM requests WHERE NOT good", odd_dir
    )
    assert_same_rows(job.quarantine.read().select("page_id"), invalid_pages)
    assert_one_line_per_valid_page(job, odd_dir)


def assert_one_line_per_valid_page(job, odd_dir):
    sql = f"WITH {PAGE_ITEMS_CTE} SELECT page_id AS line_id FROM requests WHERE good"
    assert_same_rows(job.feed.table.read().select("line_id"), run_sql(sql, odd_dir))


def test_per_poller_dashboards_are_independent_of_batching(spark, odd_dir, tmp_path):
    job = run_with_replay(spark, PerPollerDashboardStream, tmp_path, SORT_KEYS[PAGES])
    assert_same_rows(
        job.result(), run_sql(get_duckdb_sql("stream_pages_to_boards"), odd_dir)
    )
    assert_one_line_per_valid_page(job, odd_dir)


def test_pages_are_routed_to_boards_by_poller(spark, tmp_path, capsys):
    tool_record = record("a/x", 5, 3, "tool")
    job = Deployment(
        spark, PerPollerDashboardStream, tmp_path, languages=["Go"], echo=3
    ).deliver(
        [
            (
                1,
                7,
                at(10),
                "Go",
                make_page_body(tool_record, record("b/y", 0, 0, None)),
            ),
            (2, 7, at(70), "Go", make_page_body(record("a/x", 65, 9, "again"))),
            (3, 8, at(71), "Go", make_page_body(record("b/y", 70, 5, None))),
            (4, 8, at(130), "Go", make_page_body(tool_record)),
            (5, 8, at(190), "Go", '{"message": "slow down"}'),
        ]
    )
    assert to_sorted_rows(job.result().drop("lang")) == [
        (7, at(60), 2, 2, 1.5),
        (7, at(120), 2, 1, 1.5),
        (8, at(120), 0, 0, 0.0),
        (8, at(180), 2, 0, 4.0),
        (8, at(240), 2, 0, 4.0),
    ]
    first, second, _, summary = capsys.readouterr().out.splitlines()
    assert (
        json.loads(first)["Go"][0] == tool_record
        and second == '{"Go":[]}'
        and "1 more" in summary
    )
    board_job = BoardStream(spark, str(tmp_path / "boards"), ["Go"])
    board_job.catch_up(
        POSTS.stream(spark, job.posts.pattern), str(tmp_path / "following")
    )
    boards_df = board_job.result().drop("post_id", "lang")
    assert to_sorted_rows(boards_df) == [(7, 2, 1, 1.5), (8, 2, 0, 4.0)]


def test_batch_writes_nothing_for_idle_boards(spark, tmp_path):
    job = Deployment(
        spark, PerPollerDashboardStream, tmp_path, languages=["Go"], echo=0
    ).deliver(
        [
            (n, n, at(10), "Go", make_page_body(record("a/x", 5, 3, "old tool")))
            for n in range(30)
        ],
        [(30, 7, at(70), "Go", make_page_body(record("b/y", 65, 5, "tool")))],
    )
    output = tmp_path / "output"
    assert to_sorted_rows(job.figures.totals.increments.read_newest()) == [
        ("7:Go", 1, 5, 1)
    ]
    assert to_sorted_rows(read_log(spark, f"{output}/recent_words_increments")) == [
        ("7:Go", "tool", 0, 1)
    ]
    (post,) = job.posts.read_newest().collect()
    payload = json.loads(post.payload)
    assert (payload["countrepository"], payload["AverageStar"]) == ([2], [4.0])
    assert payload["Toptenwords"] == [[["tool", 2], ["old", 1]]]


def test_page_dashboard_matches_batch_job(spark, tmp_path):
    """Cover an invalid first record, a repeat push, and a final minute with no new repositories."""
    batches = [
        [
            (
                1,
                1,
                at(10),
                "Go",
                make_page_body(
                    record("a/x", 5, 2, "tool"), record("b/y", 5, "n/a", "bad")
                ),
            )
        ],
        [(2, 1, at(70), "Go", make_page_body(record("b/y", 65, 4, "good")))],
        [(3, 1, at(130), "Go", make_page_body(record("a/x", 125, 9, "again")))],
    ]
    deployment = Deployment(spark, PageDashboardStream, tmp_path)
    deployment.deliver(*batches[:2])
    result_df = deployment.deliver(batches[2]).result()
    assert to_sorted_rows(result_df) == [("Go", 2, 1, 3.0, "(good,1),(tool,1)")]
    pages_df = PAGES.read(spark, str(tmp_path / "input"))
    assert_same_rows(
        result_df, pages_to_dashboard(pages_df, str(tmp_path / "batch"), ["Go"])
    )


def test_run_reports_include_late_posts_and_are_written_as_text(
    spark, odd_dir, tmp_path
):
    job = run_with_replay(spark, RunReportStream, tmp_path)
    expected = run_sql(get_duckdb_sql("stream_board_run_reports"), odd_dir)
    assert_same_rows(job.result(), expected)
    written_rows = sorted(map(tuple, job.reports.read().collect()), key=itemgetter(0))
    assert written_rows == [
        (board_id, text) for board_id, _, _, text in to_sorted_rows(expected)
    ]


def test_late_posts_split_run_stored_as_endpoints_only(spark, tmp_path):
    def make_post(minute, total):
        payload = json.dumps({"LanguageName": ["Go"], "countrepository": [total]})
        return minute, 1, at(60 * minute), payload

    def get_final_run_totals():
        return to_sorted_rows(
            job.result().filter("line_no = 2").select("run_no", "line")
        )

    deployment = Deployment(spark, RunReportStream, tmp_path, languages=["Go"])
    monotonic_posts = [
        make_post(m, m) for m in (*range(0, 400, 20), *range(900, 1000, 20))
    ]
    job = deployment.deliver(monotonic_posts[:8], monotonic_posts[8:])
    assert to_sorted_rows(job.turning.read().select("post_id")) == [
        (0,),
        (380,),
        (900,),
        (980,),
    ]

    # Late posts: one keeps totals monotonic, one is last in its hour, one is in a multi-hour gap.
    job = deployment.deliver(
        [make_post(179, 170), make_post(239, 300), make_post(600, 370)]
    )
    assert get_final_run_totals() == [
        (1, "Go:300:0.0"),
        (2, "Go:380:0.0"),
        (3, "Go:980:0.0"),
    ]


def test_warm_start_loads_history_once(spark, tmp_path):
    history_dir = tmp_path / "history"
    history_rows = [
        make_sighting(1, 900, "a/x", "Go", stars=1, description="old"),
        make_sighting(2, 0, None),
    ]
    write_landing_file(to_arrow(SIGHTINGS.schema, history_rows), history_dir)
    deployment = Deployment(spark, WarmStartStream, tmp_path, history=str(history_dir))
    known_and_new = line(Go=[record("a/x", 0, 9, "new"), record("b/y", 0, 4, "tool")])
    job = deployment.deliver([(1, at(50), known_and_new), (2, at(51), "not json")])
    assert to_sorted_rows(job.snapshot.read(before=1).drop("top_words")) == [
        ("Go", 1, 0, 1.0)
    ]
    assert to_sorted_rows(job.result()) == [("Go", 1, 1, 2.5, "(old,1),(tool,1)")]

    write_landing_file(
        to_arrow(SIGHTINGS.schema, [make_sighting(3, 0, "never/read")]), history_dir
    )
    job = deployment.deliver([(3, at(5), line(C=[record("b/y", 0, None, None)]))])
    assert to_sorted_rows(job.result()) == [
        ("C", 0, 1, 0.0, ""),
        ("Go", 1, 0, 1.0, "(old,1)"),
    ]
    assert to_sorted_rows(job.quarantine.read().select("line_id")) == [(2,)]


def test_retraction_reads_only_matching_hour_partition_of_late_rows(spark, tmp_path):
    fields = "seen_at timestamp, sighting_id bigint, lang string, batch_time timestamp"
    schema = f"full_name string, {fields}, original struct<{fields}>"
    metrics = RunningMetrics(spark, str(tmp_path))

    def apply_late_rows(batch_id, lang, hours):
        late_sighting = (at(-batch_id), 0, lang, at(10**6 + batch_id))
        rows = [
            (f"a/{hour}", *late_sighting, (at(9), 0, "C", at(3600 * hour)))
            for hour in hours
        ]
        changes_df = metrics.signed_changes(
            make_dataframe(spark, schema, rows), batch_id
        )
        return to_sorted_rows(changes_df.select("lang", "sign").distinct())

    assert apply_late_rows(0, "Go", range(30)) == [("C", -1), ("Go", 1)]
    # Corrupt every hour partition except the first so that reading any of them fails.
    for file in sorted(tmp_path.glob("late_firsts/hour=*/*.parquet"))[1:]:
        file.write_text("damaged")
    assert apply_late_rows(1, "Java", [0]) == [("Go", -1), ("Java", 1)]


def test_late_post_does_not_overwrite_newer_post(spark, odd_dir, tmp_path):
    job = run_with_replay(spark, BoardStream, tmp_path)
    assert_same_rows(
        job.result(), run_sql(get_duckdb_sql("stream_board_latest"), odd_dir)
    )
    sql = f"""
        WITH {VALID_POSTS_CTE} SELECT post_id FROM dashboard_posts EXCEPT SELECT post_id FROM usable
    """
    assert_same_rows(job.quarantine.read().select("post_id"), run_sql(sql, odd_dir))


def test_push_windows_count_excluded_late_and_future_rows(spark, odd_dir, tmp_path):
    job = run_with_replay(spark, PushWindowStream, tmp_path)
    assert_same_rows(
        job.result(), run_sql(get_duckdb_sql("stream_push_windows"), odd_dir)
    )
    sql = f"""
        WITH {NAMED_SIGHTINGS_CTE}
        SELECT if(pushed_at > seen_at, 'future', 'late') AS timeliness, count(*) AS sightings
        FROM named WHERE pushed_at NOT BETWEEN seen_at - INTERVAL 10 MINUTE AND seen_at GROUP BY 1
    """
    assert_same_rows(job.set_aside.read(), run_sql(sql, odd_dir))


def test_dashboard_snapshot_after_each_batch(spark, tmp_path, monkeypatch):
    deployment = Deployment(spark, DashboardStream, tmp_path)

    def read_snapshot():
        return to_sorted_rows(deployment.new_job().result())

    first_record = record("a/x", 30, 3, "Foo bar")
    deployment.deliver(
        [
            (1, at(40), line(Python=[first_record, first_record], Java=[])),
            (2, at(41), "not json"),
        ]
    )
    assert read_snapshot() == [("Python", 1, 1, 3.0, "(Foo,1),(bar,1)")]

    # A repeat push is counted, but the repository keeps its original stars and words.
    repeat_push_line = line(
        Python=[record("a/x", 90, 9, "New")], Ruby=[record("r/y", 0, 1, "gem")]
    )
    deployment.deliver([(3, at(100), repeat_push_line)])
    second_snapshot = [
        ("Python", 1, 1, 3.0, "(Foo,1),(bar,1)"),
        ("other", 1, 0, 1.0, "(gem,1)"),
    ]
    assert read_snapshot() == second_snapshot

    deployment.deliver([])
    assert read_snapshot() == second_snapshot

    # A late line holds the repository's earliest record. Fail just before the snapshot write.
    original_write = Table.write

    def fail_on_snapshot_write(table, *args):
        return (
            1 / 0 if table.path.endswith("snapshot") else original_write(table, *args)
        )

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "write", fail_on_snapshot_write)
        deployment.deliver([(4, at(10), line(Go=[record("a/x", 5, 7, "Old")]))])
    assert read_snapshot() == second_snapshot
    deployment.deliver()
    assert read_snapshot() == [("Go", 1, 0, 7.0, "(Old,1)"), second_snapshot[1]]


def test_dashboard_reads_each_line_once(spark, odd_dir, tmp_path):
    job = DashboardStream(spark, str(tmp_path / "output"))
    feed_path = FEED.path_in(odd_dir)
    query = job.start(
        FEED.stream(spark, feed_path), str(tmp_path / "checkpoint"), every=None
    )
    query.awaitTermination()
    assert query.lastProgress.numInputRows == len(generate_edge_case_rows()[FEED])


def test_warm_start_reads_each_line_once(spark, odd_dir, tmp_path):
    job = WarmStartStream(spark, str(tmp_path / "output"), SIGHTINGS.path_in(odd_dir))
    lines_df = FEED.stream(spark, FEED.path_in(odd_dir))
    query = job.start(lines_df, str(tmp_path / "checkpoint"), every=None)
    query.awaitTermination()
    assert query.lastProgress.numInputRows == len(generate_edge_case_rows()[FEED])


def test_collector_reads_pages_once_for_ids_and_once_for_bodies(
    spark, odd_dir, tmp_path
):
    job = CollectorStream(spark, str(tmp_path / "output"), echo=0)
    pages_df = PAGES.stream(spark, PAGES.path_in(odd_dir))
    query = job.start(pages_df, str(tmp_path / "checkpoint"), every=None)
    query.awaitTermination()
    assert query.lastProgress.numInputRows == 2 * len(generate_edge_case_rows()[PAGES])


def test_live_dashboard_prints_logs_and_posts_on_each_trigger(spark, tmp_path, capsys):
    job = LiveDashboardStream(spark, str(tmp_path / "output"))
    landing_dir = tmp_path / "input"
    landing_dir.mkdir()
    query = job.start(
        job.source.stream(spark, str(landing_dir)),
        str(tmp_path / "checkpoint"),
        every=1,
    )
    try:
        for n in (0, 2):
            text = line(Go=[record(f"a/{n}", 60 * n, n, "tool")])
            write_landing_file(
                to_arrow(job.source.schema, [(n, at(60 * n), text)]), landing_dir
            )
            wait_for(query, lambda: len(job.heard.commits()) > n // 2)
        wait_for(query, lambda: job.report.last_number() > job.heard.last_number())
    finally:
        query.stop()
    stdout = capsys.readouterr().out
    assert "Batch 0" in stdout and "|Go  |2    |1     |1.0      |(tool,2) |" in stdout
    document = (
        read_published(spark, str(tmp_path / "output/document"), "text").first().value
    )
    assert json.loads(document)["Toptenwords"] == [[["tool", 2]]]
    assert read_log(spark, str(tmp_path / "output/run_log"), "text").count() == 3
    assert [row.line for row in job.report.read().collect()] == [
        "1647248400:1647248580",
        *("Python:0:0.0", "Java:0:0.0", "Go:2:1.0"),
        *("Python:", "Java:", "Go:(tool,2)"),
    ]


def wait_for(query, condition, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert not query.awaitTermination(1) and time.monotonic() < deadline


def test_outage_is_reported_as_minutes_with_zero_pushes(spark, tmp_path, capsys):
    job = MinuteAnalysesStream(
        spark, str(tmp_path / "output"), ["Go", "Java"], board_id=4
    )
    text = line(Go=[record("a/x", 58, 1, "tool")], Java=[record("b/y", 58, 7, None)])
    write_landing_file(to_arrow(FEED.schema, [(1, at(59), text)]), tmp_path / "input")
    query = job.start(
        FEED.stream(spark, str(tmp_path / "input")), str(tmp_path / "checkpoint"), 1
    )
    try:
        wait_for(query, lambda: query.lastProgress and query.lastProgress.batchId >= 2)
    finally:
        query.stop()
    first_output, *_, idle_output = capsys.readouterr().out.split("Batch ")[1:4]
    # Java has no words, so it appears in three analyses but not in top words or the joined result.
    assert (first_output.count("|Java|"), first_output.count("|Go  |")) == (3, 5)
    assert (
        "20220314090100:20220314090200" in idle_output
        and "|Go  |1    |0     |1.0 " in idle_output
    )
    assert read_log(spark, str(tmp_path / "output/run_log"), "text").count() == 2
    assert to_sorted_rows(
        job.minutes.read().filter("lang = 'Java'").select("tick", "repos", "pushed")
    ) == [
        (at(0), 1, 1),
        (at(60), 1, 0),
    ]
    posts_df = job.posts.read().select("board_id", "posted_at").distinct()
    assert to_sorted_rows(posts_df) == [(4, at(60)), (4, at(120))]


def test_top_words_stay_exact_with_infrequent_vocabulary_scans(spark, tmp_path):
    batches = [
        {f"w{n:02}": 1000 - n if n < 10 else 50 - n for n in range(30)},
        {"w03": 7, "w25": 500, "new": 3, "w29": -21},
        # A word outside the tracked leaders reaches the top 10 only if its prior count is included.
        {"w25": 480},
        {"w25": 40},
        # Retracting top words promotes words that no later batch has updated.
        {"w01": -999, "w02": -998, "w04": -996},
        {"w05": 1},
    ]
    vocabulary = RunningVocabulary(spark, str(tmp_path), leaders=12)
    expected_counts = Counter()
    for batch_id, batch in enumerate(batches):
        expected_counts.update(batch)
        rows = [("C", "few", 1), *(("Go", word, n) for word, n in batch.items())]
        counts_df = vocabulary.add(
            make_dataframe(spark, "lang string, word string, n bigint", rows), batch_id
        )
        expected_top = sorted(
            expected_counts.items(), key=lambda entry: (-entry[1], entry[0])
        )[:10]
        assert to_sorted_rows(top_words(counts_df)) == [
            ("C", 1, "few", batch_id + 1),
            *(("Go", rank, *entry) for rank, entry in enumerate(expected_top, 1)),
        ]
        unchanged_df = (
            vocabulary.recent.read().groupBy("lang").agg(every(col("added") == 0))
        )
        assert to_sorted_rows(unchanged_df) == [
            ("C", batch_id == 0),
            ("Go", batch_id in (0, 2, 4)),
        ]

    # The count of a word outside the tracked leaders is fetched only if it could reach the top 10.
    for delta, expected_rows in ((1, []), (30, [("Go", "w28", 22)])):
        changes_df = make_dataframe(
            spark, "lang string, word string, n bigint", [("Go", "w28", delta)]
        )
        assert (
            to_sorted_rows(
                vocabulary.contenders(changes_df, len(batches)).filter("word = 'w28'")
            )
            == expected_rows
        )


def test_top_words_stay_exact_with_appended_deltas(spark, tmp_path):
    initial_counts = {f"w{n:02}": 1000 - n if n < 10 else 50 - n for n in range(30)}
    batches = [
        {"Go": initial_counts, "C": initial_counts},
        {"Go": {"w25": 500}},
        # A word outside the tracked leaders reaches the top 10 only if its prior count is included.
        {"Go": {"w25": 480}},
        # All leaders are recomputed; then three top words are retracted from a language idle so far.
        {"Go": {"w03": 7}},
        {"C": {"w01": -999, "w02": -998, "w04": -996}},
    ]
    vocabulary = SparseVocabulary(spark, str(tmp_path), leaders=12, every=4)
    expected_counts = {"Go": Counter(), "C": Counter()}
    for batch_id, batch in enumerate(batches):
        rows = [
            (lang, *entry) for lang, words in batch.items() for entry in words.items()
        ]
        changes_df = make_dataframe(spark, "lang string, word string, n bigint", rows)
        expected = []
        for lang, words in sorted(batch.items()):
            expected_counts[lang].update(words)
            expected_top = sorted(
                expected_counts[lang].items(), key=lambda entry: (-entry[1], entry[0])
            )[:10]
            expected += [
                (lang, rank, *entry) for rank, entry in enumerate(expected_top, 1)
            ]
        replays = int(batch_id == 2)
        for _ in range(1 + replays):
            assert (
                to_sorted_rows(top_words(vocabulary.add(changes_df, batch_id)))
                == expected
            )
    assert list(vocabulary.recent.base.commits()) == [0, 3]


def test_throttle_deduplicates_late_rows_per_repo_and_evicts_expired_state(
    spark, tmp_path
):
    job = Deployment(spark, ThrottleStream, tmp_path).deliver(
        [make_sighting(1, 0, "old/x"), make_sighting(2, 10, "a/x")],
        [
            make_sighting(3, 3609, "a/x"),
            make_sighting(4, 3610, "a/x"),
            make_sighting(5, 5, "late/x"),
        ],
        [make_sighting(6, 11_000, "a/x")],
        # Under an hour before an emitted row, exactly an hour before it, and over two hours late.
        [
            make_sighting(7, 7401, "a/x"),
            make_sighting(8, 7400, "a/x"),
            make_sighting(9, 3799, "too/late"),
        ],
    )
    assert to_sorted_rows(job.result().select("sighting_id")) == [
        (1,),
        (2,),
        (4,),
        (5,),
        (6,),
        (8,),
    ]
    assert to_sorted_rows(job.remembered.read().select("sighting_id")) == [
        (4,),
        (6,),
        (8,),
    ]
    assert to_sorted_rows(job.late.read().select("sighting_id")) == [(9,)]


def test_rows_exceeding_max_delay_are_routed_to_late_table(spark, tmp_path):
    def make_push(n, seen_at):
        return make_sighting(n, seen_at, f"a/{n}", pushed=seen_at)

    job = Deployment(spark, PushWindowStream, tmp_path, max_delay=600).deliver(
        [
            make_push(1, 0),
            make_push(2, 3600),
            make_sighting(3, 3600, "a/future", pushed=10**7),
        ],
        [make_push(4, 3600)],
        [make_push(1, 0), make_push(5, 0), make_push(6, 3300)],
    )
    counts_df = job.result().select("window_start", col("pushed"))
    assert to_sorted_rows(counts_df) == [(at(0), 1), (at(3300), 1), (at(3600), 2)]
    late_df = read_log(spark, str(tmp_path / "output/late"))
    assert to_sorted_rows(late_df.select("full_name")) == [("a/1",), ("a/5",)]


def test_rejects_mismatched_output_and_checkpoint(spark, tmp_path):
    job = Deployment(spark, TotalsStream, tmp_path).deliver(
        [make_sighting(1, 0, "a/x")]
    )
    stream_df = job.source.stream(spark, str(tmp_path / "input"))
    with pytest.raises(ValueError, match="not written with"):
        job.catch_up(stream_df, str(tmp_path / "another-checkpoint"))
    with pytest.raises(ValueError, match="lacks the batches"):
        TotalsStream(spark, str(tmp_path / "another")).catch_up(
            stream_df, str(tmp_path / "checkpoint")
        )
