"""Queries that return estimates from sketches and machine learning models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pushtide.analytics import sketches
from pushtide.analytics.words import get_first_descriptions
from pushtide.jobs import summaries
from pushtide.models import forecast, language, repush, stars, topics
from pushtide.sources.tables import SIGHTINGS
from pushtide.storage import new_scratch_path


def approx_distinct_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly and cumulative distinct repositories per language from stored sketches."""
    output_path = new_scratch_path(spark, "sketches")
    return summaries.sketch_names(SIGHTINGS.load(spark, data_dir), output_path)


def approx_star_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate star count quartiles and tail quantiles per language and day in bounded memory."""
    return sketches.estimate_star_quantiles(SIGHTINGS.load(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each language's most frequent words without storing its full vocabulary."""
    return sketches.estimate_frequent_words(
        get_first_descriptions(SIGHTINGS.load(spark, data_dir))
    )


def approx_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the latest day's new repositories using a Bloom filter of previously seen names."""
    output_path = new_scratch_path(spark, "known-names")
    return summaries.find_new_repos(SIGHTINGS.load(spark, data_dir), output_path)


def language_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of held-out repositories from their descriptions."""
    output_path = new_scratch_path(spark, "language-model")
    return language.train_and_check(SIGHTINGS.load(spark, data_dir), output_path)


def star_count_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict star counts of held-out repositories from their language and description."""
    output_path = new_scratch_path(spark, "star-model")
    return stars.train_and_check(SIGHTINGS.load(spark, data_dir), output_path)


def push_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast push counts for the last 240 ticks of each tracked language."""
    return forecast.forecast_pushes(SIGHTINGS.load(spark, data_dir))


def repush_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each known repository's likelihood of another push in the last six hours of data."""
    return repush.compute_repush_scores(SIGHTINGS.load(spark, data_dir))


def description_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from descriptions, with each topic's top words and share per language."""
    return topics.extract_topics(
        get_first_descriptions(SIGHTINGS.load(spark, data_dir))
    )
