"""Queries on repositories, their languages and their owners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from pushtide.analytics import languages, repos
from pushtide.functions.clock import HOUR
from pushtide.jobs.history import record_versions
from pushtide.jobs.ingest import route_sightings
from pushtide.jobs.registry import RepoRegistry
from pushtide.operators.ticks import collect_last_period
from pushtide.plans.common_sql import (
    FIRST_SIGHTINGS_CTE,
    NAMED_SIGHTINGS_CTE,
    TOKENS_CTE,
)
from pushtide.sources.tables import LANGUAGES, SIGHTINGS
from pushtide.storage import new_scratch_path


def first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first sighting of each repository across all languages."""
    sightings = SIGHTINGS.load(spark, data_dir)
    first_sightings = repos.get_first_sightings(
        sightings, "pushed_at", "stargazers_count", "description"
    )
    return first_sightings.select("full_name", *sightings.drop("full_name").columns)


FIRST_SEEN_SQL = (
    f"WITH {FIRST_SIGHTINGS_CTE} SELECT full_name, * EXCLUDE (full_name) FROM firsts"
)


def total_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct repositories by the language of their first sighting."""
    first_sightings = repos.get_first_sightings(SIGHTINGS.load(spark, data_dir))
    return first_sightings.groupBy("lang").agg(count("*").alias("repos"))


TOTAL_REPOS_SQL = f"WITH {FIRST_SIGHTINGS_CTE} SELECT lang, count(*) AS repos FROM firsts GROUP BY lang"


def avg_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, count and mean of stars per language for the bar chart."""
    first_sightings = repos.get_first_sightings(
        SIGHTINGS.load(spark, data_dir), "stargazers_count"
    )
    star_sum = col("star_sum").try_cast("bigint").alias("star_sum")
    return repos.compute_language_totals(first_sightings).select(
        "lang", star_sum, "star_count", repos.compute_avg_stars()
    )


AVG_STARS_SQL = f"""
WITH {FIRST_SIGHTINGS_CTE}
SELECT lang, coalesce(sum(stargazers_count), 0)::BIGINT AS star_sum,
       count(stargazers_count) AS star_count, coalesce(avg(stargazers_count), 0) AS avg_stars
FROM firsts GROUP BY lang
"""


def totals_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each language's running repository count and mean stars by tick."""
    return repos.compute_running_totals(SIGHTINGS.load(spark, data_dir))


TOTALS_RUNNING_SQL = f"""
WITH {FIRST_SIGHTINGS_CTE}
SELECT DISTINCT lang, tick, count(*) OVER (PARTITION BY lang, tick) AS new_repos,
       count(*) OVER history AS repos, coalesce(avg(stargazers_count) OVER history, 0) AS avg_stars
FROM (SELECT *, date_trunc('minute', seen_at) AS tick FROM firsts)
WINDOW history AS (PARTITION BY lang ORDER BY tick)
"""


def zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals for every listed language, zero-filling those with no data."""
    return repos.compute_listed_language_totals(
        SIGHTINGS.load(spark, data_dir), LANGUAGES.load(spark, data_dir)
    )


ZERO_FILL_SQL = f"""
WITH {FIRST_SIGHTINGS_CTE}
SELECT lang, tracked, count(full_name) AS repos, coalesce(avg(stargazers_count), 0) AS avg_stars
FROM language_list LEFT JOIN firsts USING (lang) GROUP BY ALL
"""


def language_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route sightings to their tracked language or to 'other' and return the routing counts."""
    sightings = SIGHTINGS.load(spark, data_dir)
    language_list = LANGUAGES.load(spark, data_dir)
    return route_sightings(sightings, language_list, new_scratch_path(spark, "routing"))


LANGUAGE_ROUTE_SQL = """
SELECT lang, CASE WHEN tracked THEN lang ELSE 'other' END AS lang_bucket,
       count(DISTINCT sighting_id) AS sightings, count(DISTINCT full_name) AS repos
FROM repo_sightings LEFT JOIN language_list USING (lang) GROUP BY ALL
"""


def repo_registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last hour's sightings into the registry, then all earlier ones as late data."""
    sightings = SIGHTINGS.load(spark, data_dir)
    is_last_hour = col("seen_at") >= collect_last_period(sightings, "seen_at", HOUR)
    registry = RepoRegistry(spark, new_scratch_path(spark, "registry"))
    registry.load(sightings.filter(is_last_hour))
    registry.load(sightings.filter(~is_last_hour))
    return registry.read()


REPO_REGISTRY_UPSERT_SQL = f"""
WITH {NAMED_SIGHTINGS_CTE}
SELECT full_name, min(seen_at) AS first_seen_at,
       first(lang ORDER BY seen_at, sighting_id) AS first_lang, max(seen_at) AS last_seen_at,
       last(lang ORDER BY seen_at, sighting_id) AS lang,
       last(description ORDER BY seen_at, sighting_id) AS description,
       last(stargazers_count ORDER BY seen_at, sighting_id)
           FILTER (stargazers_count IS NOT NULL) AS stars,
       max(pushed_at) AS last_pushed_at, count(*) AS sightings
FROM named GROUP BY full_name
"""


def repo_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each repository's language and description."""
    return record_versions(
        SIGHTINGS.load(spark, data_dir), new_scratch_path(spark, "versions")
    )


REPO_CHANGE_HISTORY_SQL = f"""
WITH {NAMED_SIGHTINGS_CTE},
marked AS (
    SELECT *, lang IS DISTINCT FROM lag(lang) OVER w
              OR description IS DISTINCT FROM lag(description) OVER w AS changed
    FROM named WINDOW w AS (PARTITION BY full_name ORDER BY seen_at, sighting_id)
),
numbered AS (
    SELECT *, count_if(changed) OVER (PARTITION BY full_name ORDER BY seen_at, sighting_id)::BIGINT
              AS version_no
    FROM marked
)
SELECT full_name, version_no, lang, description, min(seen_at) AS valid_from,
       lead(min(seen_at)) OVER (PARTITION BY full_name ORDER BY version_no) AS valid_to,
       count(*) AS sightings
FROM numbered GROUP BY full_name, version_no, lang, description
"""


def cohort_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly retention for cohorts of repositories first seen in the same hour."""
    return repos.compute_cohort_retention(SIGHTINGS.load(spark, data_dir))


COHORT_RETURN_SQL = f"""
WITH {FIRST_SIGHTINGS_CTE},
cohorts AS (
    SELECT full_name, date_trunc('hour', seen_at) AS cohort_hour,
           count(*) OVER (PARTITION BY cohort_hour) AS cohort_size
    FROM firsts
)
SELECT cohort_hour, date_diff('hour', cohort_hour, date_trunc('hour', seen_at)) AS hours_later,
       count(DISTINCT full_name) AS repos, cohort_size, repos / cohort_size AS return_rate
FROM repo_sightings JOIN cohorts USING (full_name) GROUP BY cohort_hour, hours_later, cohort_size
"""


def state_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly state growth (repository names and vocabulary) with input volume."""
    return repos.compute_state_growth(SIGHTINGS.load(spark, data_dir))


STATE_GROWTH_SQL = f"""
WITH {FIRST_SIGHTINGS_CTE}, {TOKENS_CTE},
events AS (
    SELECT seen_at, 'sighting' AS kind FROM (SELECT DISTINCT * FROM repo_sightings)
    UNION ALL SELECT seen_at, 'repo' FROM firsts
    UNION ALL SELECT min(seen_at), 'word' FROM tokens GROUP BY lang, word
)
SELECT *, sum(new_repos) OVER (ORDER BY hour_start)::BIGINT AS total_repos,
       sum(new_words) OVER (ORDER BY hour_start)::BIGINT AS total_words
FROM (
    SELECT date_trunc('hour', seen_at) AS hour_start,
           count(*) FILTER (kind = 'sighting') AS sightings,
           count(*) FILTER (kind = 'repo') AS new_repos,
           count(*) FILTER (kind = 'word') AS new_words
    FROM events GROUP BY 1
)
"""


def language_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repositories whose latest language differs from their first, per language pair."""
    return languages.find_language_changes(SIGHTINGS.load(spark, data_dir))


LANGUAGE_SWITCHES_SQL = f"""
SELECT first_lang, lang AS last_lang, count(*) AS repos,
       count(*) / sum(count(*)) OVER (PARTITION BY first_lang) AS repo_share
FROM ({REPO_REGISTRY_UPSERT_SQL}) GROUP BY first_lang, lang QUALIFY first_lang <> lang
"""


def language_share_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each language's hourly share of active repositories and its rank."""
    return languages.compute_hourly_shares(SIGHTINGS.load(spark, data_dir))


LANGUAGE_SHARE_HOURLY_SQL = f"""
WITH {NAMED_SIGHTINGS_CTE},
active AS (
    SELECT date_trunc('hour', seen_at) AS hour_start, lang, count(DISTINCT full_name) AS repos
    FROM named GROUP BY ALL
)
SELECT a.*, a.repos / sum(a.repos) OVER (PARTITION BY a.hour_start) AS repo_share,
       rank() OVER (PARTITION BY a.hour_start ORDER BY a.repos DESC) AS lang_rank,
       coalesce(b.repos, 0) AS repos_before
FROM active a
LEFT JOIN active b ON a.lang = b.lang AND a.hour_start = b.hour_start + INTERVAL 1 HOUR
"""


def owner_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all owners by pushes, with their repository, language and star counts."""
    return languages.owner_leaderboard(SIGHTINGS.load(spark, data_dir))


OWNER_LEADERBOARD_SQL = f"""
WITH {FIRST_SIGHTINGS_CTE}
SELECT split_part(full_name, '/', 1) AS owner_name, count(*) AS repos,
       count(DISTINCT lang) AS langs, coalesce(sum(stargazers_count), 0)::BIGINT AS star_sum,
       sum(n)::BIGINT AS pushes, rank() OVER (ORDER BY sum(n) DESC) AS owner_rank
FROM firsts
JOIN (SELECT full_name, count(DISTINCT pushed_at) AS n FROM repo_sightings GROUP BY 1)
USING (full_name)
GROUP BY owner_name
"""


def owner_language_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shared owner count and Jaccard similarity for each language pair."""
    return languages.compute_owner_overlap(SIGHTINGS.load(spark, data_dir))


OWNER_LANGUAGE_OVERLAP_SQL = f"""
WITH {FIRST_SIGHTINGS_CTE},
uses AS (
    SELECT *, count(*) OVER (PARTITION BY lang) AS size
    FROM (SELECT DISTINCT split_part(full_name, '/', 1) AS owner, lang FROM firsts)
)
SELECT a.lang AS lang_a, b.lang AS lang_b, count(*) AS owners,
       owners / (max(a.size) + max(b.size) - owners) AS jaccard
FROM uses a JOIN uses b ON a.owner = b.owner AND a.lang < b.lang GROUP BY a.lang, b.lang
"""
