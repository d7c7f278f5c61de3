"""Queries on star counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pushtide.analytics import stars
from pushtide.plans.common_sql import FIRST_SIGHTINGS_CTE
from pushtide.sources.tables import SIGHTINGS

_STAR_ENDS = """
star_ends AS (
    SELECT full_name, first(stargazers_count ORDER BY seen_at, sighting_id) AS first_stars,
           last(stargazers_count ORDER BY seen_at, sighting_id) AS last_stars
    FROM repo_sightings WHERE stargazers_count IS NOT NULL GROUP BY full_name
)"""


def avg_stars_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a running mean rounded at every tick with the exact mean to show rounding drift."""
    return stars.compute_rounded_running_mean(SIGHTINGS.load(spark, data_dir))


def star_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact star count percentiles per language."""
    return stars.compute_star_distribution(SIGHTINGS.load(spark, data_dir))


STAR_DISTRIBUTION_SQL = f"""
WITH {FIRST_SIGHTINGS_CTE}
SELECT lang, len(stars) AS repos, len(list_filter(stars, lambda s: s = 0)) AS zero_star_repos,
       stars[(repos * 50 + 99) // 100] AS p50, stars[(repos * 90 + 99) // 100] AS p90,
       stars[(repos * 99 + 99) // 100] AS p99, stars[-1] AS max_stars
FROM (
    SELECT lang, list(stargazers_count ORDER BY stargazers_count) AS stars
    FROM firsts WHERE stargazers_count IS NOT NULL GROUP BY lang
)
"""


def top_starred_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's ten most starred repositories and their share of its stars."""
    return stars.get_top_starred_repos(SIGHTINGS.load(spark, data_dir))


TOP_STARRED_REPOS_SQL = f"""
WITH {FIRST_SIGHTINGS_CTE}
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY stars DESC, full_name) AS repo_rank,
       full_name, stars,
       coalesce(stars / nullif(sum(stars) OVER (PARTITION BY lang), 0), 0) AS star_share
FROM (SELECT *, stargazers_count AS stars FROM firsts WHERE stargazers_count IS NOT NULL)
QUALIFY repo_rank <= 10
"""


def star_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top ten repositories by stars gained over the observation period."""
    return stars.get_top_star_gainers(SIGHTINGS.load(spark, data_dir))


STAR_GAINERS_SQL = f"""
WITH {FIRST_SIGHTINGS_CTE}, {_STAR_ENDS}
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY gain DESC, full_name) AS repo_rank,
       full_name, first_stars, last_stars, gain
FROM (SELECT *, last_stars - first_stars AS gain FROM firsts JOIN star_ends USING (full_name))
WHERE gain > 0 QUALIFY repo_rank <= 10
"""


def star_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the means of first-seen and latest star counts per language."""
    return stars.compute_star_staleness(SIGHTINGS.load(spark, data_dir))


STAR_STALENESS_SQL = f"""
WITH {FIRST_SIGHTINGS_CTE}, {_STAR_ENDS}
SELECT lang, count(*) AS repos, count(*) FILTER (first_stars <> last_stars) AS changed_repos,
       avg(first_stars) AS first_avg, avg(last_stars) AS latest_avg
FROM firsts JOIN star_ends USING (full_name) WHERE stargazers_count IS NOT NULL GROUP BY lang
"""
