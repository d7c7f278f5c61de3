"""Batch inference jobs that apply a saved model to new sightings."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from pushtide.analytics.repos import get_first_sightings
from pushtide.models import language, stars
from pushtide.sinks.tables import publish


def label_languages(sightings: DataFrame, model: str, output: str) -> DataFrame:
    """Predict each repository's language from its description and write the result to `labelled`."""
    repos = get_first_sightings(sightings, "description")
    return publish(
        language.predict_language(PipelineModel.load(model), repos),
        f"{output}/labelled",
    )


def score_stars(sightings: DataFrame, model: str, output: str) -> DataFrame:
    """Predict ln(1 + stars) for each repository and write the result to `scored`."""
    repos = get_first_sightings(sightings, "stargazers_count", "description")
    return publish(stars.score(PipelineModel.load(model), repos), f"{output}/scored")
