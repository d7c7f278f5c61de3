"""Predict a repository's star count from its language and description.

Star counts span five orders of magnitude, so a ridge regression estimates ln(1 + stars).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_append, col, concat, lit, log1p

from pushtide.analytics.stars import get_first_sightings_with_stars
from pushtide.models.features import (
    extract_description_terms,
    split_train_test,
    build_term_hasher,
)
from pushtide.session import create_small_dataframe

# Regularization halves the coefficient of a term that appears in about this many repositories.
PRIOR_REPOS = 40

MAX_ITERATIONS = 15


def _feature_terms() -> Column:
    return array_append(extract_description_terms(), concat(lit("lang:"), "lang"))


def train(repos: DataFrame) -> PipelineModel:
    """Fit the model on rows with `lang`, `description` and a non-negative `stargazers_count`."""
    examples = repos.select(
        _feature_terms().alias("terms"), log1p("stargazers_count").alias("label")
    )
    num_examples = examples.count()
    if num_examples == 0:
        examples = create_small_dataframe(
            repos.sparkSession, [(["unknown"], 0.0)], examples.schema
        )
    ridge = LinearRegression(
        predictionCol="predicted",
        regParam=PRIOR_REPOS / max(num_examples, 1),
        standardization=False,
        solver="l-bfgs",
        maxIter=MAX_ITERATIONS,
    )
    return Pipeline(stages=[build_term_hasher(), ridge]).fit(examples)


def score(model: PipelineModel, repos: DataFrame) -> DataFrame:
    """Add `predicted`, the expected ln(1 + stars), to rows with `lang` and `description`."""
    return model.transform(repos.withColumn("terms", _feature_terms())).select(
        *repos.columns, "predicted"
    )


def train_and_check(sightings: DataFrame, output: str) -> DataFrame:
    """Train and save the star count model, then return its predictions on the test set.

    The model is saved to the `output` directory, which must not exist yet.
    """
    repos = get_first_sightings_with_stars(sightings, "description").filter(
        col("stargazers_count") >= 0
    )
    train_df, test_df = split_train_test(repos)
    model = train(train_df)
    model.save(output)
    log_stars = log1p("stargazers_count").alias("log_stars")
    return score(model, test_df).select("full_name", log_stars, "predicted")
