"""Validate sketches against exact results and models against held-out data."""

from __future__ import annotations

from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_micros, when

from pushtide.analytics import sketches
from pushtide.analytics.words import get_first_descriptions, keyword_rank
from pushtide.jobs import scoring, summaries
from pushtide.models import forecast, language, repush, stars, topics
from pushtide.plans import estimates
from pushtide.plans.common_sql import (
    FIRST_SIGHTINGS_CTE,
    NAMED_SIGHTINGS_CTE,
    TOKENS_CTE,
)
from pushtide.sources.tables import SIGHTINGS
from tests.helpers import (
    assert_same_rows,
    at,
    get_data_folder,
    make_dataframe,
    to_sorted_rows,
    run_sql,
    make_sighting,
)

HELD_OUT_PREDICATE = "minute(seen_at) % 5 = 0"


def query_exact_rows(sql, folder):
    return to_sorted_rows(
        run_sql(
            f"WITH {FIRST_SIGHTINGS_CTE}, {NAMED_SIGHTINGS_CTE}, {TOKENS_CTE} {sql}",
            folder,
        )
    )


def root_mean_square(errors):
    return np.sqrt(np.mean(np.square(list(errors))))


def test_approx_distinct_repos_is_within_five_percent(spark, folder):
    expected = query_exact_rows(
        """SELECT DISTINCT lang, hour, count(DISTINCT full_name) OVER (PARTITION BY lang, hour),
                  count(DISTINCT full_name) OVER (PARTITION BY lang ORDER BY hour)
           FROM (SELECT *, date_trunc('hour', seen_at) AS hour FROM named)""",
        folder,
    )
    result = to_sorted_rows(estimates.approx_distinct_repos(spark, folder))
    assert [row[:2] for row in result] == [row[:2] for row in expected]
    for estimated, exact in zip(result, expected):
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_stored_sketches_update_incrementally_and_merge_across_hours(spark, tmp_path):
    def make_batch(start, stop):
        return spark.range(start, stop).select(
            timestamp_seconds(col("id")).alias("seen_at"),
            lit("Go").alias("lang"),
            (col("id") % 70_000).cast("string").alias("full_name"),
        )

    summaries.sketch_names(make_batch(0, 50_000), str(tmp_path))
    summaries.sketch_names(make_batch(40_000, 100_000), str(tmp_path))
    stored_sketches = summaries.get_sketches_table(spark, str(tmp_path)).read()
    assert sketches.estimate_distinct_repos(
        stored_sketches
    ).first().repos == pytest.approx(70_000, rel=0.03)
    assert stored_sketches.select(F.max(F.length("sketch"))).first()[0] < 17_000


def test_star_quantile_rank_error_is_within_half_a_percent(spark, folder):
    exact_rows = query_exact_rows(
        """SELECT lang, date_trunc('day', seen_at), list(stargazers_count)
           FROM firsts WHERE stargazers_count IS NOT NULL GROUP BY ALL""",
        folder,
    )
    stars_by_lang_day = {
        (lang, day): np.array(counts) for lang, day, counts in exact_rows
    }
    result = to_sorted_rows(estimates.approx_star_quantiles(spark, folder))
    assert [row[:3] for row in result] == [
        (*key, p) for key in stars_by_lang_day for p in (25, 50, 75, 90, 99)
    ]
    for lang, day, percentile, repo_count, value in result:
        counts = stars_by_lang_day[lang, day]
        assert repo_count == len(counts) and value in counts
        assert (counts < value).sum() <= (percentile + 0.5) / 100 * repo_count + 1
        assert (counts <= value).sum() >= (percentile - 0.5) / 100 * repo_count - 1


def assert_dominant_words(result, exact_counts):
    totals = Counter()
    for (lang, _), n in exact_counts.items():
        totals[lang] += n
    reported = {
        (lang, word): (n, total) for lang, word, n, total in to_sorted_rows(result)
    }
    assert {
        key for key, n in exact_counts.items() if n > 0.005 * totals[key[0]]
    } <= set(reported)
    for key, (estimate, total) in reported.items():
        assert total == totals[key[0]]
        assert exact_counts[key] >= 0.003 * total
        assert abs(estimate - exact_counts[key]) <= 0.002 * total


def test_approx_top_words_finds_heavy_hitters(spark, folder):
    exact_rows = query_exact_rows(
        "SELECT lang, word, count(*) FROM tokens GROUP BY ALL", folder
    )
    result = estimates.approx_top_words(spark, folder)
    assert_dominant_words(result, {(lang, word): n for lang, word, n in exact_rows})


def test_finds_heavy_hitters_when_vocabulary_exceeds_sketch_capacity(spark):
    rng = Random(2)
    lengths = rng.choices([1, 2, 6], k=90_000)
    words = ["".join(rng.choices("abcdefghijklmn", k=length)) for length in lengths]
    rows = [("Go", " ".join(words[i : i + 30])) for i in range(0, len(words), 30)]
    result = sketches.estimate_frequent_words(
        make_dataframe(spark, "lang string, description string", rows)
    )
    assert_dominant_words(result, Counter(("Go", word) for word in words))


def test_approx_first_seen_reports_only_new_repos_with_high_recall(spark, folder):
    new_repos = query_exact_rows(
        """SELECT full_name, seen_at, lang FROM firsts
           WHERE seen_at >= (SELECT date_trunc('day', max(seen_at)) FROM repo_sightings)""",
        folder,
    )
    reported = to_sorted_rows(estimates.approx_first_seen(spark, folder))
    assert set(reported) <= set(new_repos)
    assert 0 <= len(new_repos) - len(reported) <= max(3, 0.02 * len(new_repos))


def test_textrank_scores_words_by_adjacency(spark):
    texts = ["hub a hub b b", "c hub", "alone", "same same", None]
    rows = [
        make_sighting(n, n, f"a/{n}", description=text) for n, text in enumerate(texts)
    ]
    result = to_sorted_rows(
        keyword_rank(
            get_first_descriptions(make_dataframe(spark, SIGHTINGS.schema, rows))
        )
    )
    hub_score = (0.15 + 0.85 * 3 * 0.15) / (1 - 0.85**2)
    assert [row[1:3] for row in result] == [("a", 1), ("b", 1), ("c", 1), ("hub", 3)]
    leaf_scores = [
        0.15 + 0.85 * hub_score * transition_prob
        for transition_prob in (0.5, 0.25, 0.25)
    ]
    assert [row[3] for row in result] == pytest.approx(
        [*leaf_scores, hub_score], rel=0.01
    )


def test_textrank_matches_power_iteration(spark, folder):
    edges = query_exact_rows(
        """SELECT a.lang, a.word, b.word, count(*) FROM tokens a JOIN tokens b USING (full_name)
           WHERE abs(a.word_no - b.word_no) = 1 AND a.word <> b.word GROUP BY ALL""",
        folder,
    )
    degrees = Counter(edge[:2] for edge in edges)
    node_index = {node: n for n, node in enumerate(degrees)}
    source, target, weight = np.array(
        [(node_index[lang, a], node_index[lang, b], n) for lang, a, b, n in edges]
    ).T
    transition_probs = weight / np.bincount(source, weight)[source]
    expected_scores = np.ones(len(node_index))
    for _ in range(150):
        expected_scores = 0.15 + 0.85 * np.bincount(
            target, expected_scores[source] * transition_probs
        )
    result = to_sorted_rows(
        keyword_rank(get_first_descriptions(SIGHTINGS.load(spark, folder)))
    )
    assert [row[:3] for row in result] == [(*node, n) for node, n in degrees.items()]
    np.testing.assert_allclose([row[3] for row in result], expected_scores, rtol=0.01)


def test_language_classifier_beats_baseline_and_saved_model_reproduces_predictions(
    spark, folder, tmp_path
):
    sightings = SIGHTINGS.load(spark, folder)
    model_path = str(tmp_path / "model")
    result = language.train_and_check(sightings, model_path)
    repos = query_exact_rows(
        f"""SELECT full_name, lang, {HELD_OUT_PREDICATE} FROM firsts
            WHERE lang IN ('Python', 'Java', 'Go') AND regexp_matches(description, '[a-zA-Z]')""",
        folder,
    )
    predictions = to_sorted_rows(result)
    assert [row[:2] for row in predictions] == [row[:2] for row in repos if row[2]]
    assert {row[2] for row in predictions} <= {"Python", "Java", "Go"}
    train_label_counts = Counter(
        lang for _, lang, is_held_out in repos if not is_held_out
    )
    if train_label_counts.total() >= 1000:
        majority_class = max(train_label_counts, key=train_label_counts.get)
        accuracy_gain = np.mean(
            [
                (lang == predicted) - (lang == majority_class)
                for _, lang, predicted in predictions
            ]
        )
        assert accuracy_gain >= 0.10
    saved_model_result = scoring.label_languages(sightings, model_path, str(tmp_path))
    assert_same_rows(
        saved_model_result.join(result, "full_name", "semi").select(*result.columns),
        result,
    )


def test_star_regressor_beats_baseline_and_saved_model_reproduces_predictions(
    spark, folder, tmp_path
):
    sightings = SIGHTINGS.load(spark, folder)
    model_path = str(tmp_path / "model")
    result = stars.train_and_check(sightings, model_path)
    repos = query_exact_rows(
        f"""SELECT full_name, {HELD_OUT_PREDICATE}, ln(1 + stargazers_count)
            FROM firsts WHERE stargazers_count >= 0""",
        folder,
    )
    predictions = to_sorted_rows(result)
    assert {n: v for n, v, _ in predictions} == pytest.approx(
        {n: v for n, is_held_out, v in repos if is_held_out}
    )
    assert np.isfinite([row[2] for row in predictions]).all()
    train_labels = [label for _, is_held_out, label in repos if not is_held_out]
    if len(train_labels) >= 2000:
        baseline_rmse = root_mean_square(
            label - np.mean(train_labels) for _, label, _ in predictions
        )
        assert (
            root_mean_square(label - predicted for _, label, predicted in predictions)
            < baseline_rmse
        )
    saved_model_result = scoring.score_stars(
        sightings, model_path, str(tmp_path)
    ).select("full_name", "predicted")
    assert_same_rows(
        saved_model_result.join(result, "full_name", "semi"), result.drop("log_stars")
    )


def test_star_regressor_beats_mean_baseline_by_two_percent_on_large_table(spark):
    folder = get_data_folder("sf0.1")
    ((train_count, train_mean),) = query_exact_rows(
        f"""SELECT count(*), avg(ln(1 + stargazers_count))
            FROM firsts WHERE stargazers_count >= 0 AND NOT {HELD_OUT_PREDICATE}""",
        folder,
    )
    predictions = to_sorted_rows(estimates.star_count_model(spark, folder))
    rmse = root_mean_square(label - predicted for _, label, predicted in predictions)
    assert train_count >= 10_000 and rmse <= 0.98 * root_mean_square(
        row[1] - train_mean for row in predictions
    )


def test_held_out_rows_do_not_leak_into_training(spark, tmp_path):
    rows = [
        make_sighting(n, 60, f"t/{n}", "Go", stars=1, description="word")
        for n in range(3)
    ]
    rows += [
        make_sighting(n, 0, f"h/{n}", "Java", stars=999, description="word")
        for n in range(3, 30)
    ]
    sightings = make_dataframe(spark, SIGHTINGS.schema, rows)
    language_predictions = language.train_and_check(
        sightings, str(tmp_path / "language")
    )
    assert {row.predicted_lang for row in language_predictions.collect()} == {"Go"}
    star_predictions = stars.train_and_check(sightings, str(tmp_path / "stars"))
    assert [row.predicted for row in star_predictions.collect()] == pytest.approx(
        [np.log(2)] * 27
    )


def test_forecast_beats_naive_last_value_baseline(spark):
    folder = get_data_folder("sf0.01")
    result = to_sorted_rows(estimates.push_forecast(spark, folder))
    assert len(result) == 3 * 240
    consecutive_pairs = [
        (prev, curr) for prev, curr in zip(result, result[1:]) if prev[0] == curr[0]
    ]
    baseline_rmse = root_mean_square(
        curr[2] - prev[2] for prev, curr in consecutive_pairs
    )
    assert (
        root_mean_square(curr[2] - curr[3] for _, curr in consecutive_pairs)
        < 0.9 * baseline_rmse
    )


def test_forecast_uses_only_earlier_ticks(spark):
    steady_rows = [make_sighting(n, 60 * n, "a/x", pushed=60 * n) for n in range(5)]
    spike_rows = [make_sighting(9 + n, 240, f"b/{n}", pushed=240) for n in range(50)]
    result = forecast.forecast_pushes(
        make_dataframe(spark, SIGHTINGS.schema, steady_rows + spike_rows), ["Python"]
    )
    assert to_sorted_rows(result.select("tick", "pushed"))[-2:] == [
        (at(180), 1),
        (at(240), 51),
    ]
    assert [row[3] for row in to_sorted_rows(result)] == pytest.approx([0, 1, 1, 1, 1])


def test_forecast_uses_full_history(spark):
    def compute_last_forecast(initial_pushes: int) -> float:
        ticks = [*[0] * initial_pushes, *range(2, 700, 2)]
        rows = [
            make_sighting(n, 60 * tick, f"a/{n}", pushed=60 * tick)
            for n, tick in enumerate(ticks)
        ]
        sightings = make_dataframe(spark, SIGHTINGS.schema, rows)
        return forecast.forecast_pushes(sightings, ["Python"], ticks=1).first().forecast

    # The two series differ only in their first tick, 698 ticks before the forecast.
    original = compute_last_forecast(1)
    perturbed = compute_last_forecast(2)
    assert original != perturbed and (original, perturbed) == pytest.approx(
        (0.5, 0.5), abs=0.02
    )


def test_repush_scores_meet_minimum_auc(spark, folder):
    expected = query_exact_rows(
        """SELECT full_name, count(*) FILTER (seen_at >= cut AND pushed_at >= cut) > 0
           FROM (SELECT *, max(seen_at) OVER () - INTERVAL 6 HOUR AS cut FROM repo_sightings)
           WHERE full_name IS NOT NULL
           GROUP BY full_name HAVING bool_or(seen_at < cut)""",
        folder,
    )
    result = to_sorted_rows(estimates.repush_prediction(spark, folder))
    assert [row[:2] for row in result] == expected
    assert all(0 <= row[2] <= 1 for row in result)
    positive_scores, negative_scores = (
        np.array([row[2] for row in result if row[1] == y]) for y in (True, False)
    )
    if min(len(positive_scores), len(negative_scores)) >= 200:
        assert (
            np.sign(positive_scores[:, None] - negative_scores[None, :]).mean() + 1
        ) / 2 >= 0.62


@pytest.mark.parametrize("horizon", [3600, 3 * 3600])
def test_repush_scores_use_only_sightings_before_cutoff(spark, odd_dir, horizon):
    sightings = SIGHTINGS.load(spark, odd_dir)
    max_seen_micros = sightings.select(unix_micros(F.max("seen_at"))).first()[0]
    is_before_cutoff = unix_micros("seen_at") < max_seen_micros - horizon * 1_000_000
    masked_sightings = sightings.withColumn(
        "pushed_at", when(is_before_cutoff, col("pushed_at"))
    )
    scores, masked_scores = (
        {
            row.full_name: row.score
            for row in repush.compute_repush_scores(df, horizon).collect()
        }
        for df in (sightings, masked_sightings)
    )
    assert len(set(scores.values())) > 1
    assert scores == pytest.approx(masked_scores, abs=1e-6)


def test_topics_separate_two_vocabularies(spark):
    rng = Random(3)
    vocabularies = {
        "Go": ["cloud", "proxy", "node", "mesh"],
        "Java": ["shop", "cart", "hotel", "bank"],
    }
    rows = [
        (lang, " ".join(rng.sample(vocabularies[lang], 3)))
        for lang in list(vocabularies) * 300
    ]
    descriptions = make_dataframe(
        spark, "lang string, description string", [*rows, ("Forth", None), ("C", "the")]
    )
    result = topics.extract_topics(descriptions, topics=2, leading_words=4).collect()
    assert len(result) == 4
    for lang, words in vocabularies.items():
        lang_topics = sorted(
            (row for row in result if row.lang == lang), key=lambda row: -row.share
        )
        assert set(lang_topics[0].leading_words.split()) == set(words)
        assert sum(row.share for row in lang_topics) == pytest.approx(1)


def test_finds_rare_word_topic_in_large_vocabulary(spark):
    rng = Random(4)
    topic_words = ["quark", "gluon", "boson", "lepton"]
    common_words = [
        "x" + "".join(letters) for letters in product("abcdefghijklmn", repeat=3)
    ]
    rows = [("Go", word) for word in common_words * 20]
    rows += [("Forth", " ".join(rng.sample(topic_words, 3))) for _ in range(16)]
    descriptions = make_dataframe(spark, "lang string, description string", rows)
    result = topics.extract_topics(descriptions, topics=1, steps=3).collect()
    assert len(common_words) > 2_000
    assert {(row.lang, row.share) for row in result} == {("Go", 1), ("Forth", 1)}
    assert set(result[0].leading_words.split()) == set(topic_words)
