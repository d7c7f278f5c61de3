"""Predict which known repositories will be pushed again soon and are therefore worth retaining."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lit,
    log1p,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from pushtide.analytics.repos import filter_named_sightings
from pushtide.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    add_seconds,
)
from pushtide.storage import checkpoint

HORIZON = 6 * HOUR


def compute_repush_scores(sightings: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Return the score and actual outcome of each repository known at the cutoff.

    The cutoff is one horizon before the latest sighting. The model is trained on a snapshot from
    one horizon earlier still, so all of its labels are observed before the cutoff.
    """
    histories = checkpoint(_build_repo_histories(sightings, horizon))
    train_df = _build_examples(histories, "earlier")
    test_df = _build_examples(histories, "current")
    if train_df.select("pushed_again").distinct().count() == 2:
        labelled_df = train_df.withColumn("label", col("pushed_again").cast("double"))
        model = LogisticRegression(regParam=0.01, maxIter=20, tol=1e-4).fit(labelled_df)
        scored_df = model.transform(test_df).withColumn(
            "score", vector_to_array("probability")[1]
        )
    else:
        # Training needs both classes, so fall back to ranking by push count.
        scored_df = test_df.withColumn("score", col("pushes") / (col("pushes") + 1))
    return scored_df.select("full_name", "pushed_again", "score")


def _build_repo_histories(sightings: DataFrame, horizon: int) -> DataFrame:
    """Snapshot each repository at the `earlier` and `current` cutoffs, with the outcome of each."""
    (end_micros,) = sightings.select(unix_micros(F.max("seen_at"))).first()
    current_cutoff = add_seconds(timestamp_micros(lit(end_micros)), -horizon)
    earlier_cutoff = add_seconds(current_cutoff, -horizon)
    seen_at = col("seen_at")
    pushed_at = col("pushed_at")
    pushes = (
        filter_named_sightings(sightings)
        .groupBy("full_name", "pushed_at")
        .agg(
            F.min(seen_at).alias("first_seen"),
            F.max(when(seen_at < earlier_cutoff, seen_at)).alias("last_before_earlier"),
            F.max(when(seen_at < current_cutoff, seen_at)).alias("last_before_current"),
            F.max(seen_at).alias("last_of_all"),
        )
    )

    def build_snapshot(
        cutoff: Column, last_before_cutoff: str, last_in_horizon: str
    ) -> Column:
        return struct(
            cutoff.alias("cut"),
            count(when(col("first_seen") < cutoff, pushed_at)).alias("pushes"),
            F.min("first_seen").alias("first_seen"),
            F.max(last_before_cutoff).alias("last_seen"),
            (
                count_if((col(last_in_horizon) >= cutoff) & (pushed_at >= cutoff)) > 0
            ).alias("pushed_again"),
        )

    return pushes.groupBy("full_name").agg(
        build_snapshot(
            earlier_cutoff, "last_before_earlier", "last_before_current"
        ).alias("earlier"),
        build_snapshot(current_cutoff, "last_before_current", "last_of_all").alias(
            "current"
        ),
    )


def _build_examples(histories: DataFrame, snapshot_col: str) -> DataFrame:
    """Return the repositories known at a snapshot's cutoff, with point-in-time `features`."""

    def log_hours(start_col: str, end_col: str) -> Column:
        return log1p(micros_between(start_col, end_col) / (HOUR * MICROS_PER_SECOND))

    features = array(
        log1p("pushes"),
        log_hours("first_seen", "last_seen"),
        log_hours("first_seen", "cut"),
        log_hours("last_seen", "cut"),
    )
    known_repos = histories.select("full_name", f"{snapshot_col}.*").filter(
        col("last_seen").isNotNull()
    )
    return known_repos.withColumn("features", array_to_vector(features))
