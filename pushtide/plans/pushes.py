"""Queries on push activity."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pushtide.analytics import pushes
from pushtide.jobs.history import roll_up_activity
from pushtide.plans.common_sql import (
    FIRST_SIGHTINGS_CTE,
    LINE_CHART_SQL,
    NAMED_SIGHTINGS_CTE,
    PUSHED_CTE,
    build_ticks_sql,
)
from pushtide.sources.tables import SIGHTINGS
from pushtide.storage import new_scratch_path


def pushed_per_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct pushed repositories per tick and language."""
    return pushes.count_pushed_repos_per_tick(SIGHTINGS.load(spark, data_dir))


PUSHED_PER_TICK_SQL = f"""
WITH {NAMED_SIGHTINGS_CTE}, {PUSHED_CTE}
SELECT tick, lang, count(DISTINCT full_name) AS repos_seen, coalesce(max(pushed), 0) AS pushed
FROM named LEFT JOIN pushed USING (tick, lang) GROUP BY tick, lang
"""


def pushed_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running total of recent pushes to newly seen repositories by language and tick."""
    return pushes.compute_cumulative_pushes(SIGHTINGS.load(spark, data_dir))


PUSHED_RUNNING_SQL = f"""
WITH {FIRST_SIGHTINGS_CTE}
SELECT *, sum(pushed) OVER (PARTITION BY lang ORDER BY tick)::BIGINT AS pushed_total
FROM (
    SELECT lang, tick, count(*) FILTER (pushed_at >= tick) AS pushed
    FROM (SELECT *, date_trunc('minute', seen_at) AS tick FROM firsts) GROUP BY lang, tick
)
"""


def pushed_asof(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Count repositories pushed in the 60 seconds up to `as_of` (default: end of the last tick)."""
    return pushes.count_pushed_repos_as_of(SIGHTINGS.load(spark, data_dir), as_of)


PUSHED_ASOF_SQL = """
SELECT lang, as_of,
       count(DISTINCT full_name) FILTER (pushed_at BETWEEN as_of - INTERVAL 60 SECOND AND as_of)
           AS pushed
FROM (
    SELECT *, date_trunc('minute', max(seen_at) OVER ()) + INTERVAL 60 SECOND AS as_of
    FROM repo_sightings
)
GROUP BY lang, as_of
"""


def push_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the push count line chart with one row per tick and a column per tracked language."""
    return pushes.build_line_chart(
        pushes.build_push_grid(SIGHTINGS.load(spark, data_dir))
    )


PUSH_SERIES_SQL = f"""
WITH {NAMED_SIGHTINGS_CTE}, {PUSHED_CTE}, {build_ticks_sql()}
{LINE_CHART_SQL}
"""


def push_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect ticks where a language's push count spikes above its trailing 30-minute average."""
    return pushes.push_spikes(SIGHTINGS.load(spark, data_dir))


PUSH_SPIKES_SQL = f"""
WITH {NAMED_SIGHTINGS_CTE}, {PUSHED_CTE}, {build_ticks_sql()}
SELECT a.lang, a.tick, a.pushed, coalesce(sum(b.pushed), 0) / 30 AS baseline
FROM pushed a
LEFT JOIN pushed b ON a.lang = b.lang AND b.tick < a.tick AND b.tick >= a.tick - INTERVAL 30 MINUTE
WHERE a.pushed >= 5 AND a.tick >= (SELECT min(tick) FROM ticks) + INTERVAL 30 MINUTE
GROUP BY a.lang, a.tick, a.pushed HAVING a.pushed * 10 > coalesce(sum(b.pushed), 0)
"""


def latest50_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the search page from the 50 most recently pushed repositories per language."""
    return pushes.get_latest_pushed_repos(SIGHTINGS.load(spark, data_dir))


LATEST50_PER_LANGUAGE_SQL = f"""
WITH {NAMED_SIGHTINGS_CTE}
SELECT lang,
       row_number() OVER (PARTITION BY lang ORDER BY max(pushed_at) DESC, full_name) AS repo_rank,
       full_name, max(pushed_at) AS pushed_at
FROM named WHERE pushed_at <= seen_at GROUP BY lang, full_name QUALIFY repo_rank <= 50
"""


def push_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of pushes per repository and the median time between pushes."""
    return pushes.push_frequency(SIGHTINGS.load(spark, data_dir))


PUSH_FREQUENCY_SQL = f"""
WITH {FIRST_SIGHTINGS_CTE},
gaps AS (
    SELECT full_name, count(pushed_at) OVER (PARTITION BY full_name) AS pushes,
           epoch_us(pushed_at)
               - lag(epoch_us(pushed_at)) OVER (PARTITION BY full_name ORDER BY pushed_at) AS gap
    FROM (SELECT DISTINCT full_name, pushed_at FROM repo_sightings)
)
SELECT lang, pushes, count(DISTINCT full_name) AS repos,
       quantile_disc(gap, 0.5) / 1e6 AS median_gap_seconds
FROM firsts JOIN gaps USING (full_name) GROUP BY lang, pushes
"""


def collection_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag between each push and its first sighting, per language."""
    return pushes.collection_lag(SIGHTINGS.load(spark, data_dir))


COLLECTION_LAG_SQL = f"""
WITH {NAMED_SIGHTINGS_CTE}
SELECT lang, count(*) AS pushes, count(*) FILTER (lag < 0) AS future_pushes,
       count(*) FILTER (lag BETWEEN 0 AND 60) AS within_minute,
       count(*) FILTER (lag > 60 AND lag <= 3600) AS within_hour,
       count(*) FILTER (lag > 3600) AS older, quantile_disc(lag, 0.5) AS median_lag_seconds
FROM (
    SELECT lang, (epoch_us(seen_at) - epoch_us(pushed_at)) / 1e6 AS lag
    FROM named WHERE pushed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY full_name, pushed_at ORDER BY seen_at, sighting_id) = 1
)
GROUP BY lang
"""


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up activity per language at minute, hour and day grain."""
    return roll_up_activity(
        SIGHTINGS.load(spark, data_dir), new_scratch_path(spark, "activity")
    )


ACTIVITY_ROLLUP_SQL = f"""
WITH {NAMED_SIGHTINGS_CTE}
SELECT grain, date_trunc(grain, seen_at) AS period_start, lang, count(*) AS sightings,
       count(DISTINCT full_name) AS repos,
       count(DISTINCT (full_name, pushed_at)) FILTER (pushed_at IS NOT NULL) AS pushes
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM named) GROUP BY ALL
"""
