"""Tests for batch job output and rerun behavior."""

from __future__ import annotations

import json
from datetime import date, datetime
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.sql.functions import col, when

from pushtide.analytics.pushes import count_pushed_repos_as_of
from pushtide.analytics.stars import compute_rounded_running_mean
from pushtide.jobs import history, ingest, reports, summaries
from pushtide.jobs.registry import RepoRegistry
from pushtide.plans.catalog import get_duckdb_sql
from pushtide.plans.common_sql import FIRST_SIGHTINGS_CTE
from pushtide.sinks.tables import SnapshotTable, Table, read_log, read_published
from pushtide.sources.feed import decode_lines, get_valid_records
from pushtide.sources.records import RECORD_FIELDS
from pushtide.sources.tables import FEED, LANGUAGES, PAGES, SIGHTINGS
from tests.helpers import (
    assert_same_rows,
    at,
    make_dataframe,
    to_sorted_rows,
    run_sql,
    make_sighting,
    to_tuples,
)
from tests.odd_tables import MIDNIGHT, generate_edge_case_rows


@pytest.fixture
def sightings(spark, odd_dir):
    return SIGHTINGS.load(spark, odd_dir)


def read_text_lines(table_path: Path) -> list[str]:
    files = sorted(table_path.glob("commit=*/part-*"))
    return [line for file in files for line in file.read_text().splitlines()]


def parse_items(body):
    try:
        items = json.loads(body)["items"]
    except (TypeError, ValueError, KeyError):
        return None
    return items if isinstance(items, list) else None


def test_collect_pages_keeps_first_occurrence_of_each_repo(spark, odd_dir, tmp_path):
    def to_raw_string(value):
        return value if value is None or isinstance(value, str) else json.dumps(value)

    seen_names = {None}
    expected = []
    invalid_pages = []
    for page_id, _, _, lang, body in sorted(
        set(generate_edge_case_rows()[PAGES]), key=lambda p: (p[2], p[0])
    ):
        if parse_items(body) is None:
            invalid_pages.append((page_id, body))
            continue
        new_records = []
        for item in parse_items(body):
            if isinstance(item, dict) and item.get("full_name") not in seen_names:
                seen_names.add(item["full_name"])
                new_records.append(
                    {field: to_raw_string(item.get(field)) for field in RECORD_FIELDS}
                )
        names = ",".join(item["full_name"] for item in new_records)
        expected.append((page_id, lang, len(new_records), names, {lang: new_records}))

    result = to_sorted_rows(
        ingest.collect_pages(PAGES.load(spark, odd_dir), str(tmp_path))
    )
    assert [(*row[:4], json.loads(row[4])) for row in result] == sorted(expected)
    assert sorted(read_text_lines(tmp_path / "feed")) == sorted(
        row[4] for row in result
    )
    quarantine_df = read_published(spark, str(tmp_path / "quarantine"))
    assert to_sorted_rows(quarantine_df.select("page_id", "text")) == sorted(
        invalid_pages
    )


def test_export_sightings_round_trips_through_chunked_lines(spark, odd_dir, tmp_path):
    burst_rows = [
        make_sighting(600_000 + 997 * n, MIDNIGHT + 15, f"burst/{n}")
        for n in range(170)
    ]
    rows = [*generate_edge_case_rows()[SIGHTINGS], *burst_rows]
    exported_df = ingest.export_sightings(
        make_dataframe(spark, SIGHTINGS.schema, rows), str(tmp_path)
    )

    def get_group_key(row):
        return row[1].replace(second=0, microsecond=0), row[2]

    expected_chunks, expected_records = [], []
    named_rows = sorted(
        {r for r in rows if r[3] is not None},
        key=lambda r: (get_group_key(r), r[1], r[0]),
    )
    for key, members in groupby(named_rows, get_group_key):
        members = list(members)
        for start in range(0, len(members), 50):
            chunk = members[start : start + 50]
            expected_chunks.append(
                (*key, start // 50 + 1, len(chunk), chunk[0][0], chunk[-1][0])
            )
            expected_records += [
                (chunk[0][0], n, key[1], *row[3:]) for n, row in enumerate(chunk, 1)
            ]
    assert max(chunk[2] for chunk in expected_chunks) > 3
    assert to_sorted_rows(exported_df.drop("line")) == expected_chunks

    lines_df = exported_df.selectExpr(
        "first_id AS line_id", "tick AS received_at", "line"
    )
    decoded_df = get_valid_records(decode_lines(lines_df))
    decoded_df = decoded_df.select("line_id", "record_no", "lang", *RECORD_FIELDS)
    assert to_sorted_rows(decoded_df) == sorted(expected_records)
    assert sorted(zip(read_text_lines(tmp_path / "feed"))) == to_sorted_rows(
        exported_df.select("line")
    )


def test_route_sightings_partitions_by_language_bucket(
    spark, odd_dir, sightings, tmp_path
):
    ingest.route_sightings(sightings, LANGUAGES.load(spark, odd_dir), str(tmp_path))
    partition_dirs = {
        path.name for path in tmp_path.glob("routed/commit=*/lang_bucket=*")
    }
    assert partition_dirs == {
        "lang_bucket=Python",
        "lang_bucket=Go",
        "lang_bucket=other",
    }


def test_rounded_running_mean_accumulates_rounding_error(spark):
    samples = [(0, 1), (0, 0), (0, 0), *((60 * tick, 0) for tick in range(1, 98))]
    rows = [
        make_sighting(n, seen_at, f"a/{n}", stars=stars)
        for n, (seen_at, stars) in enumerate(samples)
    ]
    means_df = compute_rounded_running_mean(
        make_dataframe(spark, SIGHTINGS.schema, rows)
    )
    result = to_sorted_rows(means_df.drop("lang", "tick"))
    assert (result[0], result[1], result[-1]) == (
        (3, 0.3, 1 / 3),
        (4, 0.2, 0.25),
        (100, 0.2, 0.01),
    )


def test_rounded_running_mean_matches_python_reference(spark, folder):
    sql = f"""
        WITH {FIRST_SIGHTINGS_CTE}
        SELECT lang, date_trunc('minute', seen_at), list(stargazers_count)
        FROM firsts WHERE stargazers_count IS NOT NULL GROUP BY ALL ORDER BY 1, 2
    """
    expected = []
    for lang, ticks in groupby(to_tuples(run_sql(sql, folder)), lambda row: row[0]):
        mean, previous_stars = None, []
        for _, tick, stars in ticks:
            n = len(previous_stars)
            tick_count = len(stars)
            tick_mean = round(sum(stars) / len(stars), 1)
            mean = (
                round(
                    (round(mean * n, 1) + round(tick_mean * tick_count, 1))
                    / (n + tick_count),
                    1,
                )
                if n
                else tick_mean
            )
            previous_stars += stars
            expected.append(
                (
                    lang,
                    tick,
                    n + tick_count,
                    mean,
                    sum(previous_stars) / (n + tick_count),
                )
            )
    assert (
        to_sorted_rows(compute_rounded_running_mean(SIGHTINGS.load(spark, folder)))
        == expected
    )


def test_pushed_repo_count_includes_both_window_bounds(spark):
    rows = [
        make_sighting(n, 500, f"a/{n}", pushed=pushed_at)
        for n, pushed_at in enumerate([0, -1, 60, 61])
    ]
    result = count_pushed_repos_as_of(
        make_dataframe(spark, SIGHTINGS.schema, rows), datetime(2022, 3, 14, 9, 1)
    )
    assert to_sorted_rows(result) == [("Python", at(60), 2)]


@pytest.fixture
def short_run(spark):
    rows = [
        make_sighting(1, 30, "a/x", pushed=30, stars=1, description="b a b a c"),
        *(make_sighting(n, 90, f"a/{n}", pushed=90, stars=0) for n in (2, 3, 4)),
        make_sighting(5, 100, "a/x", "Go", pushed=95, stars=9, description="New"),
        make_sighting(6, 100, "j/x", "Java", stars=1234),
    ]
    return make_dataframe(spark, SIGHTINGS.schema, rows)


def test_write_report_produces_single_ordered_file(short_run, tmp_path):
    reports.write_report(short_run, str(tmp_path))
    assert len(list(tmp_path.glob("report/commit=*/part-*"))) == 1
    assert read_text_lines(tmp_path / "report") == [
        "1647248400:1647248520",
        "Python:4:0.2",
        "Java:1:1234.0",
        "Go:0:0.0",
        "Python:(a,2),(b,2),(c,1)",
        "Java:",
        "Go:",
    ]


def test_publish_document_replaces_previous_version(spark, short_run, tmp_path):
    reports.publish_document(short_run.filter("sighting_id = 1"), str(tmp_path))
    reports.publish_document(short_run, str(tmp_path))
    (published_row,) = read_published(
        spark, str(tmp_path / "document"), "text"
    ).collect()
    assert published_row.value == (
        '{"LanguageName":["Python"],"countrepository":[4],"countoneminutepush":[3],'
        '"AverageStar":[0.2],"Toptenwords":[[["a",2],["b",2],["c",1]]]}'
    )


def test_show_dashboard_prints_results_and_registers_view(spark, short_run, capsys):
    reports.show_dashboard(short_run)
    assert "(a,2),(b,2),(c,1)" in capsys.readouterr().out
    assert to_sorted_rows(spark.sql("SELECT lang, avg_stars FROM results")) == [
        ("Python", 0.25)
    ]


def test_run_log_records_each_tick_once_in_order(spark, tmp_path):
    for times in ([5, 70], [5, 70], [250], [70]):
        lines_df = make_dataframe(
            spark, FEED.schema, [(time, at(time), None) for time in times]
        )
        reports.log_batches(lines_df, str(tmp_path))
    assert read_text_lines(tmp_path / "run_log") == [
        f"20220314090{minute}00:20220314090{minute + 1}00" for minute in range(5)
    ]


def test_backfill_overwrites_only_reprocessed_ticks(odd_dir, sightings, tmp_path):
    history.backfill_dashboard(sightings, str(tmp_path))
    early_df = sightings.filter(col("seen_at") < at(MIDNIGHT - 3600))
    result = history.backfill_dashboard(early_df, str(tmp_path))
    assert_same_rows(result, run_sql(get_duckdb_sql("dashboard_history"), odd_dir))


def test_rollup_rerun_overwrites_only_target_day_partition(
    odd_dir, sightings, tmp_path
):
    is_second_day = col("seen_at") >= at(MIDNIGHT)
    corrupted_df = sightings.withColumn(
        "lang", when(is_second_day, "Cobol").otherwise(col("lang"))
    )
    history.roll_up_activity(corrupted_df, str(tmp_path))
    result = history.roll_up_activity(sightings, str(tmp_path), date(2022, 3, 15))
    assert_same_rows(result, run_sql(get_duckdb_sql("activity_rollup"), odd_dir))
    assert len(list(tmp_path.glob("activity/commit=*/day=2022-03-14"))) == 1


def test_registry_handles_out_of_order_overlapping_and_failed_loads(
    spark, odd_dir, tmp_path, monkeypatch
):
    rows = generate_edge_case_rows()[SIGHTINGS]
    first_df, second_df, third_df = (
        make_dataframe(spark, SIGHTINGS.schema, batch)
        for batch in (rows[:500], rows[400:900], rows[900:])
    )
    registry = RepoRegistry(spark, str(tmp_path), fold_every=3)
    registry.load(third_df)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "write", lambda *_: 1 / 0)
        registry.load(first_df)
    for batch_df in (second_df, first_df, second_df):
        registry.load(batch_df)
    assert_same_rows(
        registry.read(), run_sql(get_duckdb_sql("repo_registry_upsert"), odd_dir)
    )


def test_small_registry_load_writes_only_the_increment(spark, sightings, tmp_path):
    registry = RepoRegistry(spark, str(tmp_path))
    log_path = str(tmp_path / "registry_increments")
    registry.load(sightings)
    initial_count = read_log(spark, log_path).count()
    new_rows = [make_sighting(640_000 + n, 0, f"new/{n}") for n in range(50)]
    registry.load(make_dataframe(spark, SIGHTINGS.schema, new_rows))
    assert read_log(spark, log_path).count() - initial_count == 50 + 1
    assert not (tmp_path / "registry").exists()


def test_late_arriving_rows_reassign_words_to_previous_day(
    spark, tmp_path, monkeypatch
):
    def merge_batch(*rows):
        batch = [
            make_sighting(n, MIDNIGHT + offset, name, description=text)
            for n, offset, name, text in rows
        ]
        batch = make_dataframe(spark, SIGHTINGS.schema, batch)
        result = summaries.merge_vocabulary(batch, str(tmp_path))
        return to_sorted_rows(result.select("word", "n_before", "n_added"))

    merge_batch(
        (1, -90, "a/old", "old"),
        (2, 5, "b/moved", "moved gone"),
        (3, 9, "c/new", "today old"),
    )
    late_rows = [(4, -30, "d/late", "late"), (5, -20, "b/moved", "moved")]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(SnapshotTable, "write", lambda *_: 1 / 0)
        merge_batch(*late_rows)
    expected = [("late", 1, 0), ("moved", 1, 0), ("old", 1, 1), ("today", 0, 1)]
    assert merge_batch(*late_rows) == merge_batch(*late_rows) == expected


def test_merge_vocabulary_handles_partial_days_and_replays(
    odd_dir, sightings, tmp_path
):
    first_day_df = sightings.filter(col("seen_at") < at(MIDNIGHT - 3600))
    partial_df = sightings.filter(col("seen_at") < at(MIDNIGHT + 600))
    for batch_df in (first_day_df, partial_df, sightings, sightings, first_day_df):
        result = summaries.merge_vocabulary(batch_df, str(tmp_path))
    assert_same_rows(result, run_sql(get_duckdb_sql("vocabulary_merge"), odd_dir))
