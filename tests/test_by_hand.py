"""Test queries on small synthetic inputs against hand-computed results."""

from __future__ import annotations

import json

import pytest

from pushtide.plans.catalog import QUERIES
from pushtide.sources.tables import FEED, PAGES, POSTS, SIGHTINGS
from tests.helpers import (
    at,
    line,
    make_page_body,
    record,
    to_sorted_rows,
    make_sighting,
)
from tests.odd_tables import write_tables

ERROR_BODY = '{"message": "slow down"}'


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, table, rows: to_sorted_rows(
        QUERIES[query_name](spark, write_tables(tmp_path, {table: rows}))
    )


def names(*full_names: str) -> str:
    return make_page_body(*map(record, full_names))


def make_post(post_id: int, seconds: float, **counters: tuple) -> tuple:
    repo_counts, push_counts = zip(*counters.values())
    payload = {
        "LanguageName": list(counters),
        "countrepository": repo_counts,
        "countoneminutepush": push_counts,
        "AverageStar": [0.25, 0.35],
        "Toptenwords": [[["b", 2], ["a", 9]]],
    }
    return post_id, 1, at(seconds), json.dumps(payload)


def test_spike_requires_five_pushes_and_more_than_three_times_baseline(run):
    pushes_by_tick = {0: 50, 30: 5, 31: 5, 32: 4}
    rows = [
        make_sighting(100 * tick + n, 60 * tick, f"a/{n}", pushed=60 * tick)
        for tick, count in pushes_by_tick.items()
        for n in range(count)
    ]
    assert run("push_spikes", SIGHTINGS, rows) == [("Python", at(60 * 31), 5, 5 / 30)]


def test_rate_limit_window_includes_ties_and_excludes_lower_bound(run):
    request_times = [0, *[30] * 29, 60, 61, 61]
    rows = [(n, 1, at(time), "Go", None) for n, time in enumerate(request_times)]
    assert run("rate_limit_audit", PAGES, [*rows, rows[-1]]) == [(1, 33, 32, 2, at(61))]


def test_turnover_compares_only_with_previous_valid_page(run):
    bodies = [names("a", "b"), ERROR_BODY, names("b", "c", "c"), names("a"), names()]
    rows = [(n, 1, at(15.5 * n), "Go", body) for n, body in enumerate(bodies)]
    assert run("page_turnover", PAGES, rows) == [
        (2, 1, "Go", 31.0, 2, 1, False),
        (3, 1, "Go", 15.5, 1, 1, True),
        (4, 1, "Go", 15.5, 0, 0, False),
    ]


def test_trending_words_compare_with_previous_clock_hour(run):
    descriptions = [
        (0, "a", "x y y"),
        (1, "b", "x x y z z"),
        (1, "a", "again"),
        (3, "c", "x"),
    ]
    rows = [
        make_sighting(n, 3600 * hour, name, description=text)
        for n, (hour, name, text) in enumerate(descriptions)
    ]
    assert run("trending_words", SIGHTINGS, rows) == [
        ("Python", at(3600), 1, "z", 2, 0),
        ("Python", at(3600), 2, "x", 2, 1),
        ("Python", at(3 * 3600), 1, "x", 1, 0),
    ]


def test_poll_gap_exceeds_one_minute_and_counts_failures_strictly_within_bounds(run):
    requests = [
        (0, names()),
        (60, names()),
        (60, ERROR_BODY),
        (90, None),
        (121, names()),
        (999, ERROR_BODY),
    ]
    rows = [(n, 1, at(time), "Go", body) for n, (time, body) in enumerate(requests)]
    assert run("stream_poll_gaps", PAGES, rows) == [(1, "Go", at(60), at(121), 1)]


def test_streaming_chart_zero_fills_leading_and_trailing_ticks(run):
    rows = [
        (1, at(5), "ping"),
        (2, at(70), line(Go=[record("a", 65)])),
        (3, at(190), line(C=[])),
    ]
    chart = run("stream_push_chart", FEED, rows)
    assert [(label, go_pushes) for _, label, _, _, go_pushes in chart] == [
        ("09:00:00", 0),
        ("09:01:00", 1),
        ("09:02:00", 0),
        ("09:03:00", 0),
    ]


POSTS_WITH_RESTARTS = [
    make_post(1, 60, Go=(5, 2), C=(1, 1)),
    make_post(2, 120.5, Go=(9, 1)),
    make_post(3, 240, Go=(9, 4), C=(3, None)),
    make_post(4, 310, Java=(2, 2), Go=(1, 1)),
]


def test_counter_increments_are_computed_per_run(run):
    result = run("board_counter_increments", POSTS, POSTS_WITH_RESTARTS)
    assert [(*row[:2], row[3], *row[5:]) for row in result] == [
        (1, "C", 1, 1, 1, None),
        (1, "Go", 1, 5, 2, None),
        (2, "Go", 1, 4, -1, 60.5),
        (3, "C", 1, 2, -1, 180.0),
        (3, "Go", 1, 0, 3, 119.5),
        (4, "Go", 2, 1, 1, None),
        (4, "Java", 2, 2, 2, None),
    ]


def test_restart_begins_new_report(run):
    assert [
        row[3] for row in run("stream_board_run_reports", POSTS, POSTS_WITH_RESTARTS)
    ] == [
        "1647248400:1647248640",
        *(
            "Python:0:0.0",
            "Java:0:0.0",
            "Go:9:0.2",
            "Python:",
            "Java:",
            "Go:(b,2),(a,9)",
        ),
        "1647248640:1647248700",
        *(
            "Python:0:0.0",
            "Java:2:0.2",
            "Go:1:0.3",
            "Python:",
            "Java:(b,2),(a,9)",
            "Go:",
        ),
    ]


@pytest.mark.parametrize("copies", [1, 2, 300])
def test_change_history_edge_cases_are_unaffected_by_hot_keys(run, copies):
    rows = [
        make_sighting(1, 0, "a/a"),
        make_sighting(2, 10, "a/a"),
        make_sighting(2, 10, "a/a", stars=5),
        make_sighting(2, 15, "a/a"),
        make_sighting(3, 20, "a/a", description=""),
        make_sighting(4, 20, "a/a", "Go", description=""),
        make_sighting(5, 30, "a/a"),
        make_sighting(6, 40, None),
        make_sighting(7, None, "", None),
        make_sighting(None, 50, "", None),
    ]
    assert run("repo_change_history", SIGHTINGS, rows * copies) == [
        ("", 1, None, None, None, None, 2),
        ("a/a", 1, "Python", None, at(0), at(20), 3),
        ("a/a", 2, "Python", "", at(20), at(20), 1),
        ("a/a", 3, "Go", "", at(20), at(30), 1),
        ("a/a", 4, "Python", None, at(30), None, 1),
    ]


@pytest.mark.parametrize("busy_rows", [0, 2, 250])
def test_push_frequency_edge_cases_are_unaffected_by_hot_key_threshold(
    run, monkeypatch, busy_rows
):
    monkeypatch.setattr("pushtide.operators.ordered.BUSY_ROWS", busy_rows)
    rows = [
        make_sighting(1, 0, "a/a", "Go"),
        make_sighting(2, 10, "a/a", pushed=-1000),
        make_sighting(3, 20, "a/a", pushed=10),
        make_sighting(4, 30, "a/a", pushed=10),
        make_sighting(4, 40, "a/a", pushed=15),
        *(
            make_sighting(5 + n, 50, "", "Go", pushed_at)
            for n, pushed_at in enumerate([0, 70.5, 9000])
        ),
        make_sighting(8, 60, "never/pushed"),
        make_sighting(9, 70, "once/pushed", pushed=65),
        make_sighting(10, 80, None, pushed=75),
        make_sighting(11, None, "no/language", None, pushed=0),
        make_sighting(12, 90, "no/language", pushed=85),
    ]
    assert run("push_frequency", SIGHTINGS, rows * 2) == [
        ("Go", 3, 2, 70.5),
        ("Python", 0, 1, None),
        ("Python", 1, 1, None),
        (None, 2, 1, None),
    ]
