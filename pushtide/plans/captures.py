"""Queries on the raw captures: search pages and feed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pushtide.analytics import captures, pollers
from pushtide.jobs import ingest
from pushtide.plans.common_sql import (
    FEED_RECORDS_CTE,
    NAMED_SIGHTINGS_CTE,
    PAGE_ITEMS_CTE,
)
from pushtide.sources.feed import decode_lines, get_valid_records
from pushtide.sources.tables import FEED, PAGES, SIGHTINGS
from pushtide.storage import new_scratch_path


def collect_pages_to_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valid page to a feed line containing only previously unseen repositories."""
    return ingest.collect_pages(
        PAGES.load(spark, data_dir), new_scratch_path(spark, "collector")
    )


def envelope_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored sightings as feed lines of at most 50 records."""
    return ingest.export_sightings(
        SIGHTINGS.load(spark, data_dir), new_scratch_path(spark, "export")
    )


def envelope_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode the sightings, returning the records a historical replay would deliver."""
    encoded_df = captures.build_chunked_feed_lines(SIGHTINGS.load(spark, data_dir))
    lines_df = encoded_df.selectExpr(
        "first_id AS line_id", "tick AS received_at", "line"
    )
    return get_valid_records(decode_lines(lines_df))


ENVELOPE_ROUNDTRIP_SQL = f"""
WITH {NAMED_SIGHTINGS_CTE}
SELECT first(sighting_id) OVER (PARTITION BY tick, lang, n // 50 ORDER BY n) AS line_id, lang,
       n % 50 + 1 AS record_no, tick AS received_at, full_name,
       date_trunc('second', pushed_at) AS pushed_at, stargazers_count, description
FROM (
    SELECT *, row_number() OVER (PARTITION BY tick, lang ORDER BY seen_at, sighting_id) - 1 AS n
    FROM named
)
"""


def page_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the items of all search responses into a typed table."""
    return ingest.load_page_items(
        PAGES.load(spark, data_dir), new_scratch_path(spark, "items")
    )


PAGE_ITEMS_SQL = f"""
WITH {PAGE_ITEMS_CTE}
SELECT page_id, item_no, lang, fetched_at, full_name, pushed_at, stargazers_count, description
FROM items
"""


def page_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each poller's complete pages, incomplete pages, API errors and malformed responses."""
    return pollers.summarize_page_health(PAGES.load(spark, data_dir))


PAGE_HEALTH_SQL = f"""
WITH {PAGE_ITEMS_CTE}
SELECT poller_id, lang, count(*) AS requests,
       count(*) FILTER (good AND NOT partial) AS complete_pages,
       count(*) FILTER (good AND partial) AS incomplete_pages,
       count(*) FILTER (NOT good AND json_type(doc) = 'OBJECT') AS api_errors,
       count(*) FILTER (json_type(doc) IS DISTINCT FROM 'OBJECT') AS broken_pages,
       coalesce(sum(json_array_length(doc, '$.items')) FILTER (good), 0)::BIGINT AS items
FROM (
    SELECT *, coalesce((doc -> 'incomplete_results')::TEXT = 'true', false) AS partial FROM requests
)
GROUP BY poller_id, lang
"""


def page_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each page's repositories absent from the previous page, to show if polling keeps up."""
    return pollers.page_turnover(PAGES.load(spark, data_dir))


PAGE_TURNOVER_SQL = f"""
WITH {PAGE_ITEMS_CTE},
paired AS (
    SELECT *, lag(names) OVER w AS before, lag(fetched_at) OVER w AS before_at
    FROM (SELECT *, list_distinct(doc ->> '$.items[*].full_name') AS names FROM requests WHERE good)
    WINDOW w AS (PARTITION BY poller_id, lang ORDER BY fetched_at, page_id)
)
SELECT page_id, poller_id, lang, (epoch_us(fetched_at) - epoch_us(before_at)) / 1e6 AS gap_seconds,
       len(names) AS repos, repos - len(list_intersect(names, before)) AS new_repos,
       repos > 0 AND len(before) > 0 AND new_repos = repos AS no_overlap
FROM paired WHERE before_at IS NOT NULL
"""


def rate_limit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each poller against the search API's rate limit of 30 requests per minute."""
    return pollers.rate_limit_audit(PAGES.load(spark, data_dir))


RATE_LIMIT_AUDIT_SQL = """
SELECT poller_id, count(*) AS requests, max(n) AS peak_load, count(*) FILTER (n > 30) AS over_limit,
       min(fetched_at) FILTER (n > 30) AS first_over_at
FROM (
    SELECT a.page_id, a.poller_id, a.fetched_at, count(DISTINCT b.page_id) AS n
    FROM search_pages a JOIN search_pages b USING (poller_id)
    WHERE b.fetched_at <= a.fetched_at AND b.fetched_at > a.fetched_at - INTERVAL 60 SECOND
    GROUP BY ALL
)
GROUP BY poller_id
"""


def feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid feed records into a typed table."""
    return ingest.load_feed_records(
        FEED.load(spark, data_dir), new_scratch_path(spark, "records")
    )


FEED_RECORDS_SQL = f"""
WITH {FEED_RECORDS_CTE}
SELECT line_id, lang, record_no, received_at, full_name, pushed_at, stargazers_count, description
FROM records WHERE fault IS NULL
"""


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every feed line and record that fails validation, with the failure reason."""
    quarantined_df = ingest.quarantine_feed(
        FEED.load(spark, data_dir), new_scratch_path(spark, "quarantine")
    )
    return quarantined_df.select("line_id", "lang", "record_no", "reason")


FEED_QUARANTINE_SQL = f"""
WITH {FEED_RECORDS_CTE}
SELECT line_id, lang, record_no, fault AS reason FROM records WHERE fault IS NOT NULL
UNION ALL SELECT line_id, '', 0, 'bad_line' FROM checked_lines WHERE NOT good
"""


def merge_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pages, feed and sightings into one row per repository, flagging its sources."""
    source_dfs = (table.load(spark, data_dir) for table in (PAGES, FEED, SIGHTINGS))
    return ingest.merge_captures(*source_dfs, new_scratch_path(spark, "captures"))


MERGE_CAPTURES_SQL = f"""
WITH {PAGE_ITEMS_CTE}, {FEED_RECORDS_CTE}
SELECT full_name, min(moment) AS first_at,
       ['pages', 'feed', 'sightings'][first(capture ORDER BY moment, capture)] AS first_source,
       bool_or(capture = 1) AS in_pages, bool_or(capture = 2) AS in_feed,
       bool_or(capture = 3) AS in_sightings
FROM (
    SELECT full_name, fetched_at AS moment, 1 AS capture FROM items
    UNION ALL SELECT full_name, received_at, 2 FROM records
    UNION ALL SELECT full_name, seen_at, 3 FROM repo_sightings
)
WHERE full_name IS NOT NULL GROUP BY full_name
"""


def repo_rename_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repository names linked by renames, transfers or reuse, which distort counts by name."""
    return captures.group_renamed_repos(PAGES.load(spark, data_dir))


REPO_RENAME_GROUPS_SQL = rf"""
WITH RECURSIVE {PAGE_ITEMS_CTE},
pairs AS (
    SELECT DISTINCT full_name, record ->> 'id' AS id
    FROM items WHERE full_name IS NOT NULL AND regexp_full_match(record ->> 'id', '-?\d+')
),
reach(full_name, other) AS (
    SELECT full_name, full_name FROM pairs
    UNION
    SELECT reach.full_name, b.full_name
    FROM reach JOIN pairs a ON a.full_name = reach.other JOIN pairs b ON a.id = b.id
)
SELECT DISTINCT full_name, group_name, count(DISTINCT full_name) OVER w AS name_count,
       count(DISTINCT id) OVER w AS id_count
FROM (SELECT full_name, min(other) AS group_name FROM reach GROUP BY 1) JOIN pairs USING (full_name)
WINDOW w AS (PARTITION BY group_name)
"""
