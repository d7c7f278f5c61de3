"""Queries that combine the four dashboard metrics and analyze payloads posted to dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pushtide.analytics import boards, dashboard
from pushtide.jobs import history, reports
from pushtide.plans.common_sql import (
    FIRST_SIGHTINGS_CTE,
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
from pushtide.sources.tables import FEED, LANGUAGES, PAGES, POSTS, SIGHTINGS
from pushtide.storage import new_scratch_path

_TRACKED = "tracked(place, lang) AS (VALUES (1, 'Python'), (2, 'Java'), (3, 'Go'))"

_ZERO_FILLED = """
coalesce(repos, 0) AS repos, coalesce(pushed, 0) AS pushed, coalesce(avg_stars, 0) AS avg_stars,
coalesce(top_words, '') AS top_words"""


def dashboard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the four metrics into one table, print it and register it as the `results` view."""
    return reports.show_dashboard(SIGHTINGS.load(spark, data_dir))


DASHBOARD_JOIN_SQL = (
    f"WITH {build_dashboard_sql()} SELECT * FROM board WHERE top_words IS NOT NULL"
)


def dashboard_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the dashboard into a single row with one column per language and metric."""
    return dashboard.pivot_by_language(
        dashboard.build_current_dashboard(SIGHTINGS.load(spark, data_dir))
    )


DASHBOARD_WIDE_SQL = f"""
WITH {build_dashboard_sql()}, {_TRACKED}
PIVOT (SELECT lower(lang) AS lang, {_ZERO_FILLED} FROM tracked LEFT JOIN board USING (lang))
ON lang IN ('python', 'java', 'go')
USING max(repos) AS repos, max(pushed) AS pushed, max(avg_stars) AS avg_stars,
      max(top_words) AS top_words
"""


def dashboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a dashboard snapshot as of the end of each tick."""
    output_path = new_scratch_path(spark, "history")
    return history.backfill_dashboard(SIGHTINGS.load(spark, data_dir), output_path)


DASHBOARD_HISTORY_SQL = f"""
WITH {FIRST_SIGHTINGS_CTE}, {NAMED_SIGHTINGS_CTE}, {TOKENS_CTE}, {PUSHED_CTE}, {build_ticks_sql()},
counts AS (
    SELECT tick, lang, word, count(*) AS n
    FROM ticks JOIN tokens ON seen_at < tick + INTERVAL 1 MINUTE
    WHERE lang IN ('Python', 'Java', 'Go') GROUP BY tick, lang, word
    QUALIFY row_number() OVER (PARTITION BY tick, lang ORDER BY n DESC, word) <= 10
),
lists AS (
    SELECT tick, lang,
           string_agg('(' || word || ',' || n || ')', ',' ORDER BY n DESC, word) AS top_words
    FROM counts GROUP BY tick, lang
),
totals AS (
    SELECT tick, lang, count(*) AS repos, avg(stargazers_count) AS avg_stars
    FROM ticks JOIN firsts ON seen_at < tick + INTERVAL 1 MINUTE GROUP BY tick, lang
)
SELECT tick, lang, {_ZERO_FILLED}
FROM lists JOIN totals USING (tick, lang) LEFT JOIN pushed USING (tick, lang)
"""


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a text report with the run's time range and each language's totals and top words."""
    return reports.write_report(
        SIGHTINGS.load(spark, data_dir), new_scratch_path(spark, "report")
    )


RUN_REPORT_SQL = f"""
WITH {build_dashboard_sql()}, {_TRACKED},
filled AS (SELECT place, lang, {_ZERO_FILLED} FROM tracked LEFT JOIN board USING (lang))
SELECT 1::BIGINT AS line_no,
       concat_ws(':', epoch(min(tick))::BIGINT, epoch(max(tick))::BIGINT + 60) AS line
FROM ticks
UNION ALL SELECT 1 + place, printf('%s:%d:%.1f', lang, repos, avg_stars) FROM filled
UNION ALL SELECT 4 + place, lang || ':' || top_words FROM filled
"""


def publish_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest dashboard as a column-oriented JSON payload for the web page."""
    output_path = new_scratch_path(spark, "document")
    return reports.publish_document(SIGHTINGS.load(spark, data_dir), output_path)


PUBLISH_PAYLOAD_SQL = rf"""
WITH {build_dashboard_sql()}
SELECT (SELECT max(tick) FROM ticks) AS tick, concat(
    '{{"LanguageName":[', string_agg('"' || lang || '"', ',' ORDER BY lang),
    '],"countrepository":[', string_agg(repos, ',' ORDER BY lang),
    '],"countoneminutepush":[', string_agg(pushed, ',' ORDER BY lang),
    '],"AverageStar":[', string_agg(printf('%.1f', avg_stars), ',' ORDER BY lang),
    '],"Toptenwords":[', string_agg(
        '[' || regexp_replace(top_words, '\((\w+),(\d+)\)', '["\1",\2]', 'g') || ']', ','
        ORDER BY lang
    ), ']}}'
) AS payload
FROM board WHERE top_words IS NOT NULL AND lang IN ('Python', 'Java', 'Go')
"""


def pages_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch pipeline from search responses to a dashboard row per tracked language."""
    tracked_languages = [
        row.lang for row in LANGUAGES.load(spark, data_dir).filter("tracked").collect()
    ]
    output_path = new_scratch_path(spark, "dashboard")
    return reports.pages_to_dashboard(
        PAGES.load(spark, data_dir), output_path, tracked_languages
    )


PAGES_TO_DASHBOARD_SQL = f"""
WITH {PAGE_ITEMS_CTE},
repo_sightings AS (
    SELECT *, fetched_at AS seen_at, [page_id, item_no] AS sighting_id
    FROM items WHERE fault IS NULL
),
{build_dashboard_sql("search_pages", "fetched_at")}
SELECT lang, {_ZERO_FILLED} FROM language_list LEFT JOIN board USING (lang) WHERE tracked
"""


def batch_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the run log with one 'start:end' line per feed tick, including empty ticks."""
    return reports.log_batches(
        FEED.load(spark, data_dir), new_scratch_path(spark, "run-log")
    )


BATCH_LOG_LINES_SQL = f"""
WITH {build_ticks_sql("feed_lines", "received_at")}
SELECT tick,
       strftime(tick, '%Y%m%d%H%M%S:') || strftime(tick + INTERVAL 1 MINUTE, '%Y%m%d%H%M%S')
           AS log_line,
       count(DISTINCT line_id) AS line_count
FROM ticks LEFT JOIN feed_lines ON tick = date_trunc('minute', received_at) GROUP BY tick
"""


def board_push_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each board's push count line chart from its posts."""
    return history.chart_boards(
        POSTS.load(spark, data_dir), new_scratch_path(spark, "charts")
    )


BOARD_PUSH_CHART_SQL = f"""
WITH {VALID_POSTS_CTE}
SELECT post_id, board_id,
       row_number() OVER (PARTITION BY board_id ORDER BY posted_at, post_id) AS point_no,
       strftime(posted_at, '%H:%M:%S') AS time_label,
       {build_posted_metric_sql("countoneminutepush", "'Python'")} AS python_pushed,
       {build_posted_metric_sql("countoneminutepush", "'Java'")} AS java_pushed,
       {build_posted_metric_sql("countoneminutepush", "'Go'")} AS go_pushed
FROM usable
"""


def board_word_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the word lists in each board's latest valid post into ranked rows."""
    return boards.extract_top_words(
        boards.latest_posts(boards.filter_valid_posts(POSTS.load(spark, data_dir)))
    )


BOARD_WORD_LISTS_SQL = f"""
WITH {VALID_POSTS_CTE},
lists AS (
    SELECT board_id, lang,
           (doc -> '$.Toptenwords[*]')[list_position(langs, lang)] -> '$[*]' AS pairs
    FROM (SELECT *, unnest(list_distinct(langs)) AS lang FROM latest)
)
SELECT board_id, lang, word_rank, pair ->> 0 AS word, try_cast(pair ->> 1 AS BIGINT) AS n
FROM (SELECT *, unnest(pairs) AS pair, generate_subscripts(pairs, 1) AS word_rank FROM lists)
WHERE word_rank <= 10
"""


def board_counter_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repository and push deltas from the cumulative counters that installations post."""
    return boards.compute_counter_deltas(POSTS.load(spark, data_dir))


BOARD_COUNTER_INCREMENTS_SQL = f"""
WITH {VALID_POSTS_CTE}, {RUNS_CTE},
cells AS (
    SELECT *, {build_posted_metric_sql("countrepository", "lang")} AS repos,
           {build_posted_metric_sql("countoneminutepush", "lang")} AS pushes
    FROM (SELECT *, unnest(list_distinct(langs)) AS lang FROM runs)
)
SELECT post_id, lang, board_id, run_no, posted_at, repos - lag(repos, 1, 0) OVER run AS new_repos,
       pushes - lag(pushes, 1, 0) OVER run AS pushed,
       (epoch_us(posted_at) - epoch_us(lag(posted_at) OVER run)) / 1e6 AS span_seconds
FROM cells WINDOW run AS (PARTITION BY board_id, run_no, lang ORDER BY place)
"""
