"""Test generic operators against Python reference implementations, with keys spanning many slices."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate, combinations, groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from pushtide.operators import centrality as centrality_module
from pushtide.operators import chunks, joins
from pushtide.operators.bloom import build_bloom_filter, filter_definitely_absent
from pushtide.operators.centrality import centrality
from pushtide.operators.components import find_component_roots
from pushtide.operators.fold import with_fold
from pushtide.operators.itemsets import find_frequent_itemsets
from pushtide.operators.ordered import with_previous_row, with_running_total
from pushtide.operators.quantiles import cumulative_histogram, percentile
from pushtide.operators.runs import find_runs
from pushtide.operators.throttle import throttle
from pushtide.operators.ticks import generate_ticks, get_tick_span
from tests.helpers import at, make_dataframe, to_sorted_rows


def group_by_key(rows):
    return {
        key: list(group) for key, group in groupby(sorted(rows), lambda row: row[0])
    }


@pytest.fixture(scope="module")
def series() -> list[tuple]:
    """Return (key, time, value) rows with one hot key and frequently repeated values."""
    rng = Random(3)
    times = rng.sample(range(-500, 1500), 600)
    return [
        (rng.choice("hhhhhhab"), t, rng.choice([1, 1, 1, 1, 2, None])) for t in times
    ]


def create_series_df(spark, series):
    return make_dataframe(spark, "key string, time int, value int", series)


@pytest.mark.parametrize("widths", [[], [50], [400, 7]])
def test_running_total_accumulates_across_slices(spark, series, widths):
    slice_exprs = [floor(col("time") / width) for width in widths]
    result = with_running_total(
        create_series_df(spark, series), ["key"], ["time"], slice_exprs, "time"
    )
    expected = [
        (key, row[1], running_total, sum(r[1] for r in rows))
        for key, rows in group_by_key(series).items()
        for row, running_total in zip(rows, accumulate(r[1] for r in rows))
    ]
    assert to_sorted_rows(result.select("key", "time", "through", "total")) == expected


@pytest.mark.parametrize(
    "size, limits",
    [
        (1, {"BLOCK_ROWS": 1}),
        (7, {"BLOCK_ROWS": 20, "TASK_ROWS": 150}),
        (50, {"BLOCK_ROWS": 1, "MAX_CUTS_PER_KEY": 4}),
    ],
)
def test_chunking_is_independent_of_block_size(spark, monkeypatch, size, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(chunks, name, limit)
    rng = Random(5)
    rows = [
        (
            key,
            rng.randrange(-3, 3),
            rng.getrandbits(63),
            rng.choice([None, f"text {n}"]),
        )
        for key, count in {"a": 1, "b": 21, "c": 22, "d": 600}.items()
        for n in range(count)
    ]
    invalid_rows = [
        (None, 0, 1, "no key"),
        ("d", None, 2, "no time"),
        ("d", 0, None, "no id"),
    ]
    input_rows = [*rows, *rows[::9], *rows[:1] * 100, *rows[-1:] * 200, *invalid_rows]
    rng.shuffle(input_rows)
    input_df = make_dataframe(
        spark, "key string, time bigint, id bigint, text string", input_rows
    )
    result = chunks.split_into_ordered_chunks(
        input_df, ["key"], ["time", "id"], size
    ).collect()
    assert sorted(
        (key, chunk_no, list(map(tuple, members))) for key, chunk_no, members in result
    ) == [
        (key, start // size + 1, [row[1:] for row in group[start : start + size]])
        for key, group in group_by_key(rows).items()
        for start in range(0, len(group), size)
    ]


def test_chunking_handles_groups_near_block_size(spark, monkeypatch):
    monkeypatch.setattr(chunks, "BLOCK_ROWS", 4)
    group_sizes = {"": 3, "full": 4, "over": 5, "twice": 8, "copied": 2}
    # All rows share the same id, so rows within a key differ only by time.
    rows = [
        (key, time, 7, None)
        for key, size in group_sizes.items()
        for time in range(size)
    ]
    invalid_rows = [
        (None, 0, 1, "no key"),
        ("full", None, 2, "no time"),
        ("full", 0, None, "no id"),
    ]
    input_rows = [*rows, *rows[-1:] * 20, *invalid_rows * 5]
    input_df = make_dataframe(
        spark, "key string, time bigint, id bigint, text string", input_rows
    )
    result = chunks.split_into_ordered_chunks(input_df, ["key"], ["time", "id"], 2)
    assert to_sorted_rows(result.select("key", "chunk_no", "members.time")) == sorted(
        (key, start // 2 + 1, list(range(size))[start : start + 2])
        for key, size in group_sizes.items()
        for start in range(0, size, 2)
    )
    assert chunks.split_into_ordered_chunks(
        input_df.limit(0), ["key"], ["time", "id"], 2
    ).isEmpty()


def test_previous_row_is_found_across_slices(spark, series):
    slice_expr = floor(col("time") / 20)
    result = with_previous_row(
        create_series_df(spark, series), ["key"], ["time"], slice_expr, "value"
    )
    expected = [
        (key, row[1], *previous_row[1:])
        for key, rows in group_by_key(series).items()
        for previous_row, row in zip([(key, None, None), *rows], rows)
    ]
    assert (
        to_sorted_rows(result.select("key", col("time").alias("own"), "previous.*"))
        == expected
    )


@pytest.mark.parametrize("width", [1, 9, 60, 10_000])
def test_find_runs_is_independent_of_slice_width(spark, series, width):
    slice_expr = floor(col("time") / width)
    result = find_runs(
        create_series_df(spark, series), "key", ["time"], slice_expr, ["value"]
    )
    expected = []
    for key, rows in group_by_key(series).items():
        runs = [list(run) for _, run in groupby(rows, lambda row: row[2])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        for run_no, (run, end_time) in enumerate(zip(runs, end_times), 1):
            expected.append((key, run_no, run[0][2], run[0][1], end_time, len(run)))
    assert to_sorted_rows(result) == expected


@pytest.mark.parametrize("width", [None, 9])
def test_find_runs_deduplicates_with_and_without_slices(spark, series, width):
    slice_expr = width and floor(col("time") / width)
    input_df = create_series_df(
        spark, [*series, *series[::3], *series[:1] * 40, (None, 0, 1)]
    )
    expected = find_runs(
        create_series_df(spark, series), "key", ["time"], lit(0), ["value"]
    )
    result = find_runs(input_df, "key", ["time"], slice_expr, ["value"])
    assert result.dtypes == expected.dtypes
    assert to_sorted_rows(result) == to_sorted_rows(expected)


def test_percentiles_are_exact_across_bigint_range(spark):
    rng = Random(4)
    values = [
        rng.randrange(-(2**bits), 2**bits) for bits in rng.choices(range(63), k=997)
    ]
    values += [2**63 - 1, 2**63 - 2, -(2**63)]
    histogram_df = cumulative_histogram(
        make_dataframe(spark, "v bigint", [(v,) for v in values]), [], "v"
    )
    percents = [1, 25, 50, 99, 100]
    result = histogram_df.agg(
        *(percentile("v", percent) for percent in percents)
    ).first()
    assert list(result) == [sorted(values)[percent * 10 - 1] for percent in percents]


@pytest.mark.parametrize("step", [1 / 64, 0.25, 1, 4])
def test_throttle_period_starts_at_last_emitted_row(spark, step):
    rng, period = Random(5), 10
    rows = {(rng.choice("hhhhab"), rng.randrange(2000) * step) for _ in range(2500)}
    expected = []
    for key, group in group_by_key(rows).items():
        next_allowed_time = 0
        for _, time in group:
            if time >= next_allowed_time:
                expected.append((key, at(time), 1))
                next_allowed_time = time + period
    tied_rows = [
        (key, at(time), tiebreaker) for key, time in rows for tiebreaker in (2, 1)
    ]
    input_df = make_dataframe(spark, "key string, time timestamp, tie int", tied_rows)
    assert (
        to_sorted_rows(
            throttle(input_df, "key", ("time", "tie"), period, input_df.limit(0))
        )
        == expected
    )


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain = Random(6).sample(range(100, 160), 60)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(500, 800))]
    edges += [(1, 2), (2, 3), (3, 1), (2, 1), (7, 7)]
    roots_df = find_component_roots(
        make_dataframe(spark, "a int, b int", edges), "a", "b"
    )
    expected = [(2, 1), (3, 1), *((n, 100) for n in range(101, 160))]
    assert to_sorted_rows(roots_df) == [
        *expected,
        *((n, 500) for n in [*range(501, 800), 999]),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_centrality_matches_exact_solution_within_tolerance(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(centrality_module, "EDGES_PER_PART", 40)
    rng = Random(7)
    candidate_edges = list(combinations(range(2, 50), 2))
    graphs = {
        "star": {(0, leaf): 1 for leaf in range(1, 400)},
        "path": {(n, n + 1): rng.choice([1, 1000]) for n in range(60)},
        "mixed": {(0, 1): 10**6, **dict.fromkeys(rng.sample(candidate_edges, 99), 2)},
    }
    rows = [
        (name, a, b, w) for name, edges in graphs.items() for (a, b), w in edges.items()
    ]
    edges_df = make_dataframe(
        spark, "graph string, left int, right int, weight int", rows
    )
    result = centrality(edges_df, "graph")
    for name, score_rows in group_by_key(to_sorted_rows(result)).items():
        nodes = sorted({node for edge in graphs[name] for node in edge})
        weights = np.zeros((len(nodes), len(nodes)))
        for (a, b), weight in graphs[name].items():
            weights[nodes.index(a), nodes.index(b)] = weight
        weights = weights + weights.T
        coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
        expected_scores = np.linalg.solve(coefficients, np.full(len(nodes), 0.15))
        assert [row[1:3] for row in score_rows] == list(
            zip(nodes, (weights > 0).sum(axis=0))
        )
        np.testing.assert_allclose(
            [row[3] for row in score_rows], expected_scores, rtol=0.01
        )
        assert np.mean([row[3] for row in score_rows]) == pytest.approx(1)


def test_frequent_itemsets_handle_large_high_frequency_basket(spark):
    rng = Random(8)
    baskets = [(rng.sample(range(60), rng.randint(1, 9)), 1) for _ in range(400)]
    baskets.append((list(range(30, 70)), 200))
    support_counts = Counter()
    for items, frequency in baskets:
        for size in (2, 3):
            support_counts.update(
                dict.fromkeys(combinations(sorted(items), size), frequency)
            )
    result = find_frequent_itemsets(
        make_dataframe(spark, "items array<int>, n bigint", baskets), 5, 1
    )
    assert to_sorted_rows(result) == sorted(
        (list(s), n, n / 600) for s, n in support_counts.items() if n >= 6
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).select("id", col("id").cast("string").alias("key"))
    absent_df = filter_definitely_absent(
        keys_df, "key", build_bloom_filter(keys_df.filter("id < 20000"), "key")
    )
    min_id, absent_count = absent_df.agg(F.min("id"), F.count("*")).first()
    assert min_id >= 20_000
    assert absent_count > 20_000 * 0.995


def test_fold_keeps_state_across_arrow_batches_and_resets_per_key(spark):
    input_df = spark.range(25_000).selectExpr("id >= 24990 AS key", "id AS time")
    result = with_fold(
        input_df, "key", "time", "count bigint", lambda state, row: (state or 0) + 1
    )
    assert to_sorted_rows(result.groupBy("key").max("count")) == [
        (False, 24_990),
        (True, 10),
    ]


def test_generate_ticks_spans_multiple_days(spark):
    times_df = make_dataframe(
        spark, "time timestamp", [(at(59),), (at(3000 * 60 + 1),)]
    )
    assert to_sorted_rows(generate_ticks(get_tick_span(times_df, "time"))) == [
        (at(60 * n),) for n in range(3001)
    ]
