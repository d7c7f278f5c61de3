"""One-step-ahead forecasts of the number of recent pushes at each tick."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from pushtide.analytics.pushes import build_push_grid
from pushtide.functions.languages import TRACKED_LANGUAGES
from pushtide.operators.fold import with_fold

# The weight that each candidate smoother gives to the latest tick.
SMOOTHING_RATES = (0.01, 0.05, 0.1, 0.2, 0.4, 0.7, 0.9)

# Per-tick decay factor for a smoother's accumulated squared error.
ERROR_DECAY = 0.995

_STATE_SCHEMA = (
    "state struct<forecast:double,levels:array<double>,errors:array<double>>"
)


def forecast_pushes(
    sightings: DataFrame, languages: Sequence[str] = TRACKED_LANGUAGES, ticks: int = 240
) -> DataFrame:
    """Return the last `ticks` ticks per language, each with its one-step-ahead `forecast`.

    A low-volume series is mostly noise and needs heavy smoothing, while a high-volume one needs
    little. Several exponential smoothers therefore run over the whole series, and each tick uses
    the one with the lowest recent error.
    """

    def update_state(state: dict | None, row: dict) -> dict:
        pushed = float(row["pushed"])
        num_rates = len(SMOOTHING_RATES)
        if state is None:
            return {
                "forecast": 0.0,
                "levels": [pushed] * num_rates,
                "errors": [0.0] * num_rates,
            }
        smoothers = list(zip(state["errors"], state["levels"], SMOOTHING_RATES))
        return {
            "forecast": min(smoothers)[1],
            "levels": [level + rate * (pushed - level) for _, level, rate in smoothers],
            "errors": [
                ERROR_DECAY * error + (pushed - level) ** 2
                for error, level, _ in smoothers
            ],
        }

    series = with_fold(
        build_push_grid(sightings, languages),
        "lang",
        "tick",
        _STATE_SCHEMA,
        update_state,
    )
    recency_rank = row_number().over(Window.partitionBy("lang").orderBy(desc("tick")))
    latest_ticks = series.withColumn("age", recency_rank).filter(col("age") <= ticks)
    return latest_ticks.select("lang", "tick", "pushed", "state.forecast")
