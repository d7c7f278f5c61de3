"""Feature extraction and train/test splitting shared by the description-based models."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    floor,
    lit,
    pmod,
    unix_seconds,
    when,
)

from pushtide.functions.clock import MINUTE
from pushtide.functions.text import has_words, keywords
from pushtide.storage import checkpoint

# Dimension of the hashed feature space, which fixes the model size.
NUM_FEATURES = 1 << 16

# Repositories first seen in every fifth clock minute are held out.
HOLD_OUT_EVERY = 5


def extract_description_terms() -> Column:
    """Return a description's keywords, plus an indicator term for whether it contains any text."""
    indicator = when(has_words(), "has:words").when(
        col("description").isNull(), "has:nothing"
    )
    return array_append(
        coalesce(keywords(), array()), indicator.otherwise("has:symbols")
    )


def build_term_hasher() -> HashingTF:
    """Build the pipeline stage that hashes the `terms` column into binary `features`."""
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )


def split_train_test(first_sightings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split first sightings deterministically into training and test sets."""
    first_sightings = checkpoint(first_sightings)
    is_test = pmod(floor(unix_seconds("seen_at") / MINUTE), lit(HOLD_OUT_EVERY)) == 0
    return first_sightings.filter(~is_test), first_sightings.filter(is_test)
