"""Classify a repository's language from its description.

Naive Bayes trains in a single pass, which matters more here than a marginal gain in accuracy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from pushtide.analytics.words import get_first_descriptions
from pushtide.functions.languages import TRACKED_LANGUAGES
from pushtide.functions.text import has_words
from pushtide.models.features import (
    extract_description_terms,
    split_train_test,
    build_term_hasher,
)
from pushtide.operators.grouped import union_all
from pushtide.session import create_small_dataframe

# Additive smoothing. Many features are unused, so 1.0 would dominate the counts of a rare language.
SMOOTHING = 0.1


def train(
    repos: DataFrame, languages: Sequence[str] = TRACKED_LANGUAGES
) -> PipelineModel:
    """Fit the classifier on rows with a `description` and a `lang` that is one of `languages`."""
    # One blank example per language keeps every class in the model, even without training data.
    placeholders = create_small_dataframe(
        repos.sparkSession, zip(languages), "lang string"
    )
    examples = union_all(repos, placeholders).select(
        extract_description_terms().alias("terms"),
        (array_position(lit(list(languages)), col("lang")) - 1).alias("label"),
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_lang", labels=[*languages]
    )
    stages = [build_term_hasher(), NaiveBayes(smoothing=SMOOTHING), label_decoder]
    return Pipeline(stages=stages).fit(examples)


def predict_language(model: PipelineModel, repos: DataFrame) -> DataFrame:
    """Add `predicted_lang` to rows with a `description`."""
    predictions = model.transform(
        repos.withColumn("terms", extract_description_terms())
    )
    return predictions.select(*repos.columns, "predicted_lang")


def train_and_check(
    sightings: DataFrame, output: str, languages: Sequence[str] = TRACKED_LANGUAGES
) -> DataFrame:
    """Train and save the language classifier, then return its predictions on the test set.

    The model is saved to the `output` directory, which must not exist yet.
    """
    repos = get_first_descriptions(sightings).filter(
        col("lang").isin(*languages) & has_words()
    )
    train_df, test_df = split_train_test(repos)
    model = train(train_df, languages)
    model.save(output)
    return predict_language(model, test_df).select(
        "full_name", "lang", "predicted_lang"
    )
