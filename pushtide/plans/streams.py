"""Queries that run a streaming job over all available input and return its final result.

All files are processed in one micro-batch, so the result does not depend on file order.
"""

from __future__ import annotations

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from pushtide.plans.common_sql import (
    FEED_RECORDS_CTE,
    FIRST_SIGHTINGS_CTE,
    TOP_WORDS_CTE,
    LINE_CHART_SQL,
    NAMED_SIGHTINGS_CTE,
    PAGE_ITEMS_CTE,
    PUSHED_CTE,
    RUNS_CTE,
    TOKENS_CTE,
    VALID_POSTS_CTE,
    build_dashboard_sql,
    build_posted_metric_sql,
    build_ticks_sql,
)
from pushtide.sources.tables import FEED, PAGES, SIGHTINGS
from pushtide.storage import new_scratch_path
from pushtide.streaming.boards import BoardStream, RunReportStream
from pushtide.streaming.chart import PushChartStream
from pushtide.streaming.collector import CollectorStream, PollGapStream
from pushtide.streaming.dashboard import DashboardStream, PageDashboardStream
from pushtide.streaming.feed import FeedIngestStream, NaiveTotalsStream
from pushtide.streaming.horizon import ThrottleStream
from pushtide.streaming.installations import PerPollerDashboardStream
from pushtide.streaming.job import StreamJob
from pushtide.streaming.live import LiveDashboardStream, MinuteAnalysesStream
from pushtide.streaming.milestones import MilestoneStream
from pushtide.streaming.totals import TopWordsStream, TotalsStream
from pushtide.streaming.warm_start import WarmStartStream
from pushtide.streaming.windows import (
    ActivityStream,
    PushSessionStream,
    PushWindowStream,
)

Job = TypeVar("Job", bound=StreamJob)

_ON_TIME = """
on_time AS (FROM named WHERE pushed_at BETWEEN seen_at - INTERVAL 10 MINUTE AND seen_at)"""

_ROUTED = (
    "CASE WHEN lang IN ('Python', 'Java', 'Go') THEN lang ELSE 'other' END AS lang"
)


def _run_and_get_result(
    job_type: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    return _run_job(job_type, spark, job_type.source.path_in(data_dir)).result()


def _run_job(job_type: type[Job], spark: SparkSession, path: str, **options) -> Job:
    scratch_dir = new_scratch_path(spark, "stream")
    job = job_type(spark, f"{scratch_dir}/output", **options)
    job.catch_up(job.source.stream(spark, path), f"{scratch_dir}/checkpoint")
    return job


def stream_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw feed into per-language totals, recent pushes, mean stars and top words."""
    return _run_and_get_result(DashboardStream, spark, data_dir)


_FEED_SIGHTINGS = f"""{FEED_RECORDS_CTE},
repo_sightings AS (
    SELECT * REPLACE ({_ROUTED}), received_at AS seen_at,
           [line_id, array_no, record_no] AS sighting_id
    FROM records WHERE fault IS NULL
)"""

STREAM_DASHBOARD_SQL = f"""
WITH {_FEED_SIGHTINGS}, {build_dashboard_sql("feed_lines", "received_at")}
SELECT * FROM board WHERE top_words IS NOT NULL
"""


def stream_live_console(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the production dashboard stream, which also prints, logs, reports and posts each batch."""
    return _run_and_get_result(LiveDashboardStream, spark, data_dir)


STREAM_LIVE_CONSOLE_SQL = STREAM_DASHBOARD_SQL


def stream_minute_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live job's four metrics per tracked language and tick, including empty ticks."""
    return _run_and_get_result(MinuteAnalysesStream, spark, data_dir)


STREAM_MINUTE_ANALYSES_SQL = f"""
WITH {_FEED_SIGHTINGS}, {FIRST_SIGHTINGS_CTE}, {NAMED_SIGHTINGS_CTE}, {TOKENS_CTE}, {PUSHED_CTE}, {build_ticks_sql("feed_lines", "received_at")},
grid AS (SELECT tick, unnest(['Python', 'Java', 'Go']) AS lang FROM ticks),
totals AS (
    SELECT tick, g.lang, count(full_name) AS repos, coalesce(avg(stargazers_count), 0) AS avg_stars
    FROM grid g LEFT JOIN firsts f ON f.lang = g.lang AND seen_at < tick + INTERVAL 1 MINUTE
    GROUP BY ALL
),
leaders AS (
    SELECT tick, g.lang, word, count(*) AS n
    FROM grid g JOIN tokens t ON t.lang = g.lang AND seen_at < tick + INTERVAL 1 MINUTE
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY tick, g.lang ORDER BY n DESC, word) <= 10
)
SELECT tick, lang, repos, coalesce(pushed, 0) AS pushed, avg_stars,
       coalesce(string_agg('(' || word || ',' || n || ')', ',' ORDER BY n DESC, word), '')
           AS top_words
FROM totals LEFT JOIN pushed USING (tick, lang) LEFT JOIN leaders USING (tick, lang) GROUP BY ALL
"""


def stream_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-language metrics from the feed, bootstrapping state from stored sightings."""
    history_path = SIGHTINGS.path_in(data_dir)
    return _run_job(
        WarmStartStream, spark, FEED.path_in(data_dir), history=history_path
    ).result()


STREAM_WARM_START_SQL = f"""
WITH {FEED_RECORDS_CTE},
firsts AS (
    FROM (
        SELECT *, false AS fed, [sighting_id] AS place FROM repo_sightings
        UNION ALL BY NAME
        SELECT *, true AS fed, received_at AS seen_at, [line_id, array_no, record_no] AS place
        FROM records WHERE fault IS NULL
    )
    WHERE full_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY fed, seen_at, place) = 1
),
{TOKENS_CTE}, {TOP_WORDS_CTE}
SELECT lang, count(*) FILTER (NOT fed) AS stored_repos, count(*) FILTER (fed) AS fed_repos,
       coalesce(avg(stargazers_count), 0) AS avg_stars,
       (
           SELECT coalesce(string_agg('(' || word || ',' || n || ')', ',' ORDER BY word_rank), '')
           FROM leaders WHERE leaders.lang = firsts.lang
       ) AS top_words
FROM firsts GROUP BY lang
"""


def stream_push_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the line chart of pushes per tick and tracked language from the feed."""
    return _run_and_get_result(PushChartStream, spark, data_dir)


STREAM_PUSH_CHART_SQL = f"""
WITH {_FEED_SIGHTINGS}, {NAMED_SIGHTINGS_CTE}, {PUSHED_CTE}, {build_ticks_sql("feed_lines", "received_at")}
{LINE_CHART_SQL}
"""


def stream_collect_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate search page results, emitting each repository once."""
    return _run_and_get_result(CollectorStream, spark, data_dir)


STREAM_COLLECT_PAGES_SQL = f"""
WITH {PAGE_ITEMS_CTE}
SELECT full_name, page_id, lang, record ->> 'pushed_at' AS pushed_at,
       record ->> 'stargazers_count' AS stargazers_count, description
FROM first_items
"""


def stream_pages_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the dashboard directly from search pages so that every push is counted."""
    return _run_and_get_result(PageDashboardStream, spark, data_dir)


STREAM_PAGES_TO_DASHBOARD_SQL = f"""
WITH {PAGE_ITEMS_CTE},
repo_sightings AS (
    SELECT * REPLACE ({_ROUTED}), fetched_at AS seen_at, [page_id, item_no] AS sighting_id
    FROM items WHERE fault IS NULL
),
{build_dashboard_sql("search_pages", "fetched_at")}
SELECT * FROM board WHERE top_words IS NOT NULL
"""


def stream_pages_to_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming pipeline end to end and return each poller's board metrics by minute."""
    dashboard_job = _run_job(PerPollerDashboardStream, spark, PAGES.path_in(data_dir))
    _run_job(BoardStream, spark, dashboard_job.posts.pattern)
    return dashboard_job.result()


STREAM_PAGES_TO_BOARDS_SQL = f"""
WITH {PAGE_ITEMS_CTE},
kept AS (SELECT *, date_trunc('minute', fetched_at) AS tick FROM items WHERE fault IS NULL),
firsts AS (
    FROM kept QUALIFY 1 =
        row_number() OVER (PARTITION BY poller_id, full_name ORDER BY fetched_at, page_id, item_no)
),
pushes AS (
    SELECT poller_id, tick, lang, count(DISTINCT full_name) AS pushed
    FROM kept WHERE pushed_at BETWEEN tick AND tick + INTERVAL 60 SECOND GROUP BY ALL
),
grid AS (
    SELECT *, unnest(['Python', 'Java', 'Go']) AS lang
    FROM (SELECT DISTINCT poller_id, date_trunc('minute', fetched_at) AS tick FROM search_pages)
),
totals AS (
    SELECT g.*, count(*) AS repos, coalesce(avg(stargazers_count), 0) AS mean
    FROM grid g JOIN firsts f ON f.poller_id = g.poller_id AND f.lang = g.lang AND f.tick <= g.tick
    GROUP BY ALL HAVING bool_or(regexp_matches(description, '[a-zA-Z]'))
)
SELECT poller_id AS board_id, tick + INTERVAL 1 MINUTE AS posted_at, lang,
       coalesce(repos, 0) AS repos, coalesce(pushed, 0) AS pushed,
       printf('%.1f', coalesce(mean, 0))::DOUBLE AS avg_stars
FROM grid LEFT JOIN (
    FROM totals LEFT JOIN pushes USING (poller_id, tick, lang)
) USING (poller_id, tick, lang)
"""


def stream_poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps longer than one tick between valid pages, per poller and language."""
    return _run_and_get_result(PollGapStream, spark, data_dir)


STREAM_POLL_GAPS_SQL = f"""
WITH {PAGE_ITEMS_CTE},
spells AS (
    SELECT poller_id, lang,
           lag(fetched_at) OVER (PARTITION BY poller_id, lang ORDER BY fetched_at) AS gap_start,
           fetched_at AS gap_end
    FROM requests WHERE good
)
SELECT *, (
    SELECT count(*) FROM requests r
    WHERE r.poller_id = spells.poller_id AND r.lang = spells.lang
      AND r.fetched_at > gap_start AND r.fetched_at < gap_end
) AS failed_requests
FROM spells WHERE gap_end > gap_start + INTERVAL 60 SECOND
"""


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed exactly once and return line and record counts per tick."""
    return _run_and_get_result(FeedIngestStream, spark, data_dir)


STREAM_FEED_INGEST_SQL = f"""
WITH {FEED_RECORDS_CTE}
SELECT date_trunc('minute', received_at) AS tick, count(DISTINCT line_id) AS line_count,
       count(*) FILTER (NOT good) AS bad_lines, count(record_no) - count(fault) AS good_records,
       count(fault) AS bad_records
FROM checked_lines LEFT JOIN records USING (line_id, received_at) GROUP BY 1
"""


def stream_feed_totals_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accumulate feed totals and pushes without deduplication, mapping unknown languages to Go."""
    return _run_and_get_result(NaiveTotalsStream, spark, data_dir)


STREAM_FEED_TOTALS_COMPAT_SQL = f"""
WITH {FEED_RECORDS_CTE}
SELECT CASE WHEN lang IN ('Python', 'Java') THEN lang ELSE 'Go' END AS lang,
       count(full_name) AS repos,
       count(*) FILTER (pushed_at >= date_trunc('minute', received_at)) AS pushed_total,
       coalesce(sum(stargazers_count), 0)::BIGINT AS star_sum, count(stargazers_count) AS star_count
FROM arrays
LEFT JOIN (FROM records WHERE fault IS NULL) USING (line_id, received_at, lang, array_no)
GROUP BY 1
"""


def stream_board_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for the tracked languages from each board's latest valid post."""
    return _run_and_get_result(BoardStream, spark, data_dir)


STREAM_BOARD_LATEST_SQL = f"""
WITH {VALID_POSTS_CTE}
SELECT board_id, lang, post_id, {build_posted_metric_sql("countrepository", "lang")} AS repos,
       {build_posted_metric_sql("countoneminutepush", "lang")} AS pushed,
       {build_posted_metric_sql("AverageStar", "lang", "DOUBLE")} AS avg_stars
FROM (SELECT *, unnest(['Python', 'Java', 'Go']) AS lang FROM latest)
"""


def stream_board_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a text report per installation and run from the posted payloads."""
    return _run_and_get_result(RunReportStream, spark, data_dir)


STREAM_BOARD_RUN_REPORTS_SQL = f"""
WITH {VALID_POSTS_CTE}, {RUNS_CTE},
lasts AS (
    SELECT *, epoch(date_trunc('minute', posted_at))::BIGINT AS minute,
           min(minute) OVER (PARTITION BY board_id, run_no) - 60 AS start
    FROM runs QUALIFY place = max(place) OVER (PARTITION BY board_id, run_no)
),
cells AS (SELECT *, unnest(['Python', 'Java', 'Go']) AS lang, unnest(range(3)) AS i FROM lasts)
SELECT board_id, run_no, 1 AS line_no, start || ':' || minute AS line FROM lasts
UNION ALL
SELECT board_id, run_no, 2 + i, printf(
    '%s:%d:%.1f', lang, {build_posted_metric_sql("countrepository", "lang")},
    {build_posted_metric_sql("AverageStar", "lang", "DOUBLE")}
) FROM cells
UNION ALL
SELECT board_id, run_no, 5 + i, concat(lang, ':', array_to_string([
    '(' || (pair ->> 0) || ',' || (pair ->> 1) || ')'
    FOR pair IN ((doc -> '$.Toptenwords[*]')[list_position(langs, lang)] -> '$[*]')[:10]
], ',')) FROM cells
"""


def stream_total_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each language's repository count and mean stars over a stream of sightings."""
    return _run_and_get_result(TotalsStream, spark, data_dir)


STREAM_TOTAL_REPOS_SQL = f"""
WITH {FIRST_SIGHTINGS_CTE}
SELECT lang, count(*) AS repos, coalesce(avg(stargazers_count), 0) AS avg_stars
FROM firsts GROUP BY lang
"""


def stream_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's ten most frequent words over a stream of sightings."""
    return _run_and_get_result(TopWordsStream, spark, data_dir)


STREAM_TOP10_SQL = (
    f"WITH {FIRST_SIGHTINGS_CTE}, {TOKENS_CTE}, {TOP_WORDS_CTE} SELECT * FROM leaders"
)


def stream_push_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pushed repositories per event-time minute, allowing sightings up to ten minutes late."""
    return _run_and_get_result(PushWindowStream, spark, data_dir)


STREAM_PUSH_WINDOWS_SQL = f"""
WITH {NAMED_SIGHTINGS_CTE}, {_ON_TIME}
SELECT date_trunc('minute', pushed_at) AS window_start, lang, count(DISTINCT full_name) AS pushed
FROM on_time GROUP BY ALL
"""


def stream_active_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active repositories and owners in five-minute windows that slide every minute."""
    return _run_and_get_result(ActivityStream, spark, data_dir)


STREAM_ACTIVE_SLIDING_SQL = f"""
WITH {NAMED_SIGHTINGS_CTE}
SELECT tick - to_minutes(back) AS window_start, lang, count(DISTINCT full_name) AS repos,
       count(DISTINCT split_part(full_name, '/', 1)) AS owners
FROM (SELECT *, unnest(range(5)) AS back FROM named) GROUP BY ALL
"""


def stream_push_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each repository's pushes using a 30-minute inactivity gap."""
    return _run_and_get_result(PushSessionStream, spark, data_dir)


STREAM_PUSH_SESSIONS_SQL = f"""
WITH {NAMED_SIGHTINGS_CTE}, {_ON_TIME},
marked AS (
    SELECT *, pushed_at - INTERVAL 30 MINUTE
              > lag(pushed_at) OVER (PARTITION BY full_name ORDER BY pushed_at) AS opens
    FROM (SELECT DISTINCT full_name, pushed_at FROM on_time)
)
SELECT full_name, min(pushed_at) AS session_start, max(pushed_at) AS session_end, count(*) AS pushes
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY full_name ORDER BY pushed_at) AS session
    FROM marked
)
GROUP BY full_name, session
"""


def stream_dedup_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sightings, suppressing a repository for one hour after it was last emitted."""
    return _run_and_get_result(ThrottleStream, spark, data_dir)


STREAM_DEDUP_HORIZON_SQL = f"""
WITH RECURSIVE {FIRST_SIGHTINGS_CTE},
passed AS (
    SELECT sighting_id, full_name, seen_at, lang FROM firsts
    UNION ALL
    SELECT s.sighting_id, s.full_name, s.seen_at, s.lang
    FROM passed p JOIN repo_sightings s
    ON s.full_name = p.full_name AND s.seen_at >= p.seen_at + INTERVAL 60 MINUTE
    QUALIFY row_number() OVER (PARTITION BY s.full_name ORDER BY s.seen_at, s.sighting_id) = 1
)
SELECT * FROM passed
"""


def stream_star_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a repository first reaches 10, 100, 1,000 or 10,000 stars."""
    return _run_and_get_result(MilestoneStream, spark, data_dir)


STREAM_STAR_MILESTONES_SQL = f"""
WITH {NAMED_SIGHTINGS_CTE}
SELECT full_name, milestone, seen_at AS reached_at, stargazers_count AS stars
FROM (
    SELECT *, unnest([10, 100, 1000, 10000])::BIGINT AS milestone,
           first(stargazers_count) OVER (PARTITION BY full_name ORDER BY seen_at, sighting_id)
               AS first_stars
    FROM named WHERE stargazers_count IS NOT NULL
)
WHERE first_stars < milestone AND stargazers_count >= milestone
QUALIFY row_number() OVER (PARTITION BY full_name, milestone ORDER BY seen_at, sighting_id) = 1
"""
