"""Text analytics queries over repository descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pushtide.analytics import words
from pushtide.jobs.summaries import merge_vocabulary
from pushtide.plans.common_sql import FIRST_SIGHTINGS_CTE, TOP_WORDS_CTE, TOKENS_CTE
from pushtide.sources.tables import SIGHTINGS
from pushtide.storage import new_scratch_path

_HELD = "held AS (SELECT DISTINCT full_name, lang, stargazers_count, word FROM tokens)"


def _load_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.get_first_descriptions(SIGHTINGS.load(spark, data_dir))


def description_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each collected repository's description into one row per word."""
    return words.tokenize_descriptions(_load_descriptions(spark, data_dir))


DESCRIPTION_TOKENS_SQL = f"""
WITH {FIRST_SIGHTINGS_CTE}, {TOKENS_CTE} SELECT full_name, word_no, lang, word FROM tokens
"""


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return occurrence and repository counts for every word, per language."""
    return words.compute_word_counts(_load_descriptions(spark, data_dir))


WORD_COUNTS_SQL = f"""
WITH {FIRST_SIGHTINGS_CTE}, {TOKENS_CTE}
SELECT lang, word, count(*) AS n, count(DISTINCT full_name) AS repos FROM tokens GROUP BY ALL
"""


def top10_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words per language."""
    return words.top_words(words.build_vocabulary(_load_descriptions(spark, data_dir)))


TOP10_WORDS_SQL = (
    f"WITH {FIRST_SIGHTINGS_CTE}, {TOKENS_CTE}, {TOP_WORDS_CTE} SELECT * FROM leaders"
)


def vocabulary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest day's word counts into the stored vocabulary and return the result."""
    return merge_vocabulary(
        SIGHTINGS.load(spark, data_dir), new_scratch_path(spark, "vocabulary")
    )


VOCABULARY_MERGE_SQL = f"""
WITH {FIRST_SIGHTINGS_CTE}, {TOKENS_CTE}
SELECT lang, word, count(*) FILTER (seen_at < cut) AS n_before,
       count(*) FILTER (seen_at >= cut) AS n_added, count(*) AS n,
       CASE WHEN n_before = 0 THEN 'inserted' WHEN n_added = 0 THEN 'unchanged' ELSE 'updated' END
           AS outcome
FROM (SELECT *, (SELECT date_trunc('day', max(seen_at)) FROM repo_sightings) AS cut FROM tokens)
GROUP BY lang, word
"""


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top ten lowercased words by repository count, excluding stop words."""
    return words.get_top_keywords(_load_descriptions(spark, data_dir))


TOP_KEYWORDS_SQL = f"""
WITH {FIRST_SIGHTINGS_CTE}, {TOKENS_CTE}
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY repos DESC, word) AS word_rank,
       word, repos
FROM (
    SELECT lang, lower(word) AS word, count(DISTINCT full_name) AS repos FROM tokens GROUP BY 1, 2
)
WHERE word NOT IN ('a', 'an', 'and', 'for', 'in', 'is', 'of', 'on', 'the', 'this', 'to', 'with')
QUALIFY word_rank <= 10
"""


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's ten most overrepresented words relative to all descriptions."""
    return words.distinctive_words(_load_descriptions(spark, data_dir))


DISTINCTIVE_WORDS_SQL = f"""
WITH {FIRST_SIGHTINGS_CTE}, {TOKENS_CTE}, {_HELD},
shares AS (
    SELECT DISTINCT lang, word, count(*) OVER (PARTITION BY lang, word) AS repos,
           repos / count(DISTINCT full_name) OVER (PARTITION BY lang) AS p,
           count(*) OVER (PARTITION BY word) / count(DISTINCT full_name) OVER () AS q
    FROM held
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY p * ln(p / q) DESC, word) AS word_rank,
       word, repos, p * ln(p / q) AS score
FROM shares WHERE p > q QUALIFY word_rank <= 10
"""


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words with the largest hour-over-hour increase among new repositories."""
    return words.trending_words(SIGHTINGS.load(spark, data_dir))


TRENDING_WORDS_SQL = f"""
WITH {FIRST_SIGHTINGS_CTE}, {TOKENS_CTE},
hourly AS (
    SELECT lang, date_trunc('hour', seen_at) AS hour_start, word, count(*) AS n
    FROM tokens GROUP BY ALL
),
compared AS (
    SELECT a.*, coalesce(b.n, 0) AS n_before
    FROM hourly a LEFT JOIN hourly b
    ON a.lang = b.lang AND a.word = b.word AND a.hour_start = b.hour_start + INTERVAL 1 HOUR
)
SELECT lang, hour_start,
       row_number() OVER (PARTITION BY lang, hour_start ORDER BY n - n_before DESC, word)
           AS word_rank,
       word, n, n_before
FROM compared WHERE n > n_before AND hour_start > (SELECT min(seen_at) FROM repo_sightings)
QUALIFY word_rank <= 10
"""


def top_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent bigrams per language."""
    return words.get_top_bigrams(_load_descriptions(spark, data_dir))


TOP_WORD_PAIRS_SQL = f"""
WITH {FIRST_SIGHTINGS_CTE}, {TOKENS_CTE}
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, phrase) AS phrase_rank,
       phrase, count(*) AS n
FROM (
    SELECT lang, word || ' ' || lead(word) OVER (PARTITION BY full_name ORDER BY word_no) AS phrase
    FROM tokens
)
WHERE phrase IS NOT NULL GROUP BY lang, phrase QUALIFY phrase_rank <= 10
"""


def frequent_word_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word pairs and triples that frequently co-occur in a description."""
    return words.find_frequent_word_sets(_load_descriptions(spark, data_dir))


FREQUENT_WORD_SETS_SQL = f"""
WITH {FIRST_SIGHTINGS_CTE}, {TOKENS_CTE}, {_HELD},
described AS (SELECT count(DISTINCT full_name) FROM held),
common AS (FROM held QUALIFY count(*) OVER (PARTITION BY word) * 100 >= (FROM described)),
pairs AS (
    SELECT full_name, a.word || ' ' || b.word AS words, b.word AS last_word
    FROM common a JOIN common b USING (full_name) WHERE a.word < b.word
)
SELECT words, set_size::BIGINT AS set_size, count(*) AS repos,
       count(*) / (FROM described) AS support
FROM (
    SELECT words, 2 AS set_size FROM pairs
    UNION ALL
    SELECT words || ' ' || word, 3 FROM pairs JOIN common USING (full_name) WHERE last_word < word
)
GROUP BY 1, 2 HAVING repos >= 5 AND repos * 100 >= (FROM described)
"""


def word_star_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average star count per word alongside the language average."""
    return words.compute_avg_stars_by_word(SIGHTINGS.load(spark, data_dir))


WORD_STAR_MEANS_SQL = f"""
WITH {FIRST_SIGHTINGS_CTE}, {TOKENS_CTE}, {_HELD}
SELECT lang, word, count(stargazers_count) AS repos, avg(stargazers_count) AS avg_stars,
       (SELECT avg(stargazers_count) FROM firsts WHERE firsts.lang = held.lang) AS lang_avg_stars
FROM held GROUP BY lang, word HAVING repos >= 10
"""


def keyword_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's TextRank centrality in its language's word adjacency graph."""
    return words.keyword_rank(_load_descriptions(spark, data_dir))
