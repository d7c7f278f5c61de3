"""Scalability tests covering physical plans and data skew handling."""

from __future__ import annotations

import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    floor,
    format_string,
    length,
    lit,
    sha2,
    spark_partition_id,
    timestamp_millis,
    timestamp_seconds,
    when,
)

from pushtide.analytics.captures import build_chunked_feed_lines
from pushtide.analytics.pushes import push_frequency
from pushtide.analytics.repos import SIGHTING_ORDER_COLUMNS, build_change_history
from pushtide.analytics.words import compute_avg_stars_by_word
from pushtide.operators.joins import ready_to_join
from pushtide.operators.ordered import with_row_number
from pushtide.operators.throttle import throttle
from pushtide.plans.catalog import QUERIES
from pushtide.sources import feed, pages
from pushtide.sources.tables import FEED, LANGUAGES, PAGES, POSTS, SIGHTINGS
from pushtide.storage import checkpoint
from tests.helpers import make_dataframe

NUM_ROWS = 30_000
NUM_TASKS = 16


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_total_repos_prunes_description_and_pushes_down_filter(spark, odd_dir):
    plan = get_physical_plan(QUERIES["total_repos"](spark, odd_dir))
    assert "description" not in plan
    assert "PushedFilters: [IsNotNull(full_name)]" in plan


@pytest.mark.parametrize(
    "name",
    ["top10_words", "latest50_per_language", "top_starred_repos", "trending_words"],
)
def test_top_n_queries_apply_partial_limit_before_shuffle(spark, odd_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, odd_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


def test_json_documents_are_parsed_once(spark, odd_dir):
    records_df = feed.get_valid_records(feed.decode_lines(FEED.load(spark, odd_dir)))
    sightings_df = pages.extract_page_sightings(
        pages.decode_pages(PAGES.load(spark, odd_dir))
    )
    for df in (records_df, sightings_df):
        assert (
            sum("from_json" in node for node in get_physical_plan(df).splitlines()) == 1
        )


def test_repeated_join_does_not_reshuffle_large_side(spark):
    large_df = checkpoint(spark.range(NUM_ROWS).selectExpr("id % 1000 AS key", "id"))
    with ready_to_join(large_df, ["key"], "merge") as partitioned_df:
        for _ in range(2):
            joined_df = partitioned_df.join(
                spark.range(10).toDF("key").hint("merge"), "key"
            )
            rows_per_task = measure_shuffle_read_rows(spark, joined_df.collect)
    assert sum(rows_per_task) == 10


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory) -> str:
    """Write skewed tables with one heavily duplicated row and one hot key for all other rows."""
    data_dir = str(tmp_path_factory.mktemp("hot"))
    skewed_id = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    base_df = spark.range(0, NUM_ROWS, 1, 4).select(
        skewed_id.alias("id"), timestamp_millis(skewed_id * 500).alias("time")
    )
    body_expr = """format_string('{"items":[{"id":1,"full_name":"n%d"}]}', id)"""
    exprs_by_table = {
        SIGHTINGS: ["id", "time", "'Go'", "'hot/repo'", "time", "id", "string(id % 2)"],
        PAGES: ["id", "1L", "time", "'Go'", body_expr],
        POSTS: ["id", "1L", "time", """'{"LanguageName":[]}'"""],
        FEED: ["id", "time", """'{"Go":[{"full_name":"hot/repo"}]}'"""],
    }
    for table, exprs in exprs_by_table.items():
        column_names = [column.split()[0] for column in table.schema.split(", ")]
        base_df.selectExpr(*exprs).toDF(*column_names).write.parquet(
            table.path_in(data_dir)
        )
    return data_dir


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory) -> str:
    """Write sightings of many repositories sharing an owner, language, timestamp and one word."""
    data_dir = str(tmp_path_factory.mktemp("crowded"))
    spark.range(0, NUM_ROWS, 1, 4).selectExpr(
        "id * 100 AS sighting_id",
        "timestamp_seconds(0) AS seen_at",
        "'Go' AS lang",
        "'bot/' || id AS full_name",
        "timestamp_seconds(-id) AS pushed_at",
        "id AS stargazers_count",
        "'hub ' || translate(id, '0123456789', 'abcdefghij') AS description",
    ).write.parquet(SIGHTINGS.path_in(data_dir))
    make_dataframe(spark, LANGUAGES.schema, [("Go", True)]).write.parquet(
        LANGUAGES.path_in(data_dir)
    )
    return data_dir


def assert_no_skew(spark, build_query: Callable[[SparkSession], DataFrame]) -> None:
    """Assert that no task reads a large share of the rows, even with AQE and auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", NUM_TASKS)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    rows_per_task = measure_shuffle_read_rows(
        spark, lambda: build_query(session).write.format("noop").mode("append").save()
    )
    assert 0 < max(rows_per_task) < NUM_ROWS / 4


def measure_shuffle_read_rows(spark, action: Callable[[], object]) -> list[int]:
    """Run an action and return the number of shuffle records read by each task."""
    return [
        metrics.shuffleReadMetrics().recordsRead()
        for metrics in collect_task_metrics(spark, action)
    ]


def collect_task_metrics(spark, action: Callable[[], object]) -> list:
    """Run an action and return the Spark metrics for each of its tasks."""
    spark_context = spark.sparkContext._jsc.sc()
    first_stage_id = spark_context.dagScheduler().nextStageId()
    action()
    spark_context.listenerBus().waitUntilEmpty()
    to_java_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    return [
        task.taskMetrics().get()
        for stage_id in range(
            first_stage_id, spark_context.dagScheduler().nextStageId()
        )
        for task in to_java_list(
            spark_context.statusStore().taskList(stage_id, 0, 1000)
        )
    ]


@pytest.mark.parametrize(
    "name",
    [
        "first_seen",
        "repo_change_history",
        "envelope_pack",
        "push_frequency",
        "page_turnover",
        "rate_limit_audit",
        "repo_rename_groups",
        "board_push_chart",
        "board_counter_increments",
        "stream_board_run_reports",
        "stream_pages_to_boards",
        "stream_total_repos",
        "stream_feed_ingest",
        "stream_dedup_horizon",
        "stream_push_sessions",
        "stream_poll_gaps",
    ],
)
def test_query_avoids_skew_on_hot_key(spark, hot_dir, name):
    assert_no_skew(spark, lambda session: QUERIES[name](session, hot_dir))


@pytest.mark.parametrize(
    "name",
    [
        "dashboard_history",
        "distinctive_words",
        "keyword_rank",
        "language_route",
        "envelope_pack",
        "collection_lag",
        "owner_leaderboard",
        "stream_active_sliding",
    ],
)
def test_query_avoids_skew_on_single_language(spark, crowded_dir, monkeypatch, name):
    # Lower the threshold: the whole test table is smaller than one split of a real high-degree node.
    monkeypatch.setattr("pushtide.operators.centrality.EDGES_PER_PART", NUM_ROWS // 60)
    assert_no_skew(spark, lambda session: QUERIES[name](session, crowded_dir))


def test_avg_stars_by_word_avoids_skew_on_single_language(spark, crowded_dir):
    assert_no_skew(
        spark,
        lambda session: compute_avg_stars_by_word(
            SIGHTINGS.load(session, crowded_dir), 1
        ),
    )


def test_throttle_avoids_skew_on_previously_emitted_hot_key(spark, hot_dir):
    def throttle_next_batch(session):
        sightings_df = SIGHTINGS.load(session, hot_dir)
        emitted_df = sightings_df.filter("sighting_id = 0").distinct()
        return throttle(
            sightings_df, "full_name", SIGHTING_ORDER_COLUMNS, 3600, emitted_df
        )

    assert_no_skew(spark, throttle_next_batch)


def test_feed_chunking_shuffles_descriptions_once(spark, tmp_path):
    # Build synthetic descriptions from hashes so shuffle compression cannot shrink them.
    hashes = (sha2(format_string(f"{n} %d", "id"), 512) for n in range(8))
    spark.range(0, NUM_ROWS, 1, 4).select(
        col("id").alias("sighting_id"),
        timestamp_millis(col("id") * 10).alias("seen_at"),
        lit("Go").alias("lang"),
        lit("hot/repo").alias("full_name"),
        timestamp_seconds(lit(0)).alias("pushed_at"),
        col("id").alias("stargazers_count"),
        concat(*hashes).alias("description"),
    ).write.parquet(SIGHTINGS.path_in(str(tmp_path)))
    sightings_df = SIGHTINGS.load(spark, str(tmp_path))
    description_bytes = sightings_df.select(F.sum(length("description"))).first()[0]
    task_metrics = collect_task_metrics(
        spark,
        lambda: build_chunked_feed_lines(sightings_df).write.save(
            format="noop", mode="append"
        ),
    )
    assert (
        0
        < sum(metrics.shuffleWriteMetrics().bytesWritten() for metrics in task_metrics)
        < 1.25 * description_bytes
    )


def test_feed_chunking_scans_sightings_at_most_three_times(spark, tmp_path):
    # The data spans ten ticks, each split into several blocks.
    spark.range(0, NUM_ROWS, 1, 4).selectExpr(
        "id AS sighting_id",
        "timestamp_millis(id * 20) AS seen_at",
        "'Go' AS lang",
        "'bot/' || id AS full_name",
    ).write.parquet(SIGHTINGS.path_in(str(tmp_path)))
    sightings_df = SIGHTINGS.load(spark, str(tmp_path))
    task_metrics = collect_task_metrics(
        spark,
        lambda: build_chunked_feed_lines(sightings_df).write.save(
            format="noop", mode="append"
        ),
    )
    assert (
        NUM_ROWS
        <= sum(metrics.inputMetrics().recordsRead() for metrics in task_metrics)
        <= 3 * NUM_ROWS
    )


def test_with_row_number_sorts_input_once(spark):
    input_df = spark.range(NUM_ROWS).selectExpr("id % 3 AS key", "id")
    plan = get_physical_plan(
        with_row_number(input_df, ["key"], ["id"], [floor(col("id") / 100)], "position")
    )
    post_shuffle_plan = plan[: plan.index("Exchange")]
    assert "SortMergeJoin" in post_shuffle_plan and "Window" in post_shuffle_plan
    assert post_shuffle_plan.count("Sort [") == 1


def test_change_history_shuffles_descriptions_once(spark, tmp_path):
    # Build synthetic descriptions from hashes so shuffle compression cannot shrink them.
    hashes = (sha2(format_string(f"{n} %d", "id"), 512) for n in range(8))
    spark.range(0, NUM_ROWS, 1, 4).select(
        col("id").alias("sighting_id"),
        timestamp_seconds("id").alias("seen_at"),
        lit("Go").alias("lang"),
        expr("if(id % 50 = 0, 'hot/repo', 'owner/' || id % 1000)").alias("full_name"),
        concat(*hashes).alias("description"),
    ).write.parquet(SIGHTINGS.path_in(str(tmp_path)))
    sightings_df = SIGHTINGS.load(spark, str(tmp_path))
    description_bytes = sightings_df.select(F.sum(length("description"))).first()[0]
    assert (
        0
        < measure_shuffle_write_bytes(spark, lambda: build_change_history(sightings_df))
        < 1.25 * description_bytes
    )


def measure_shuffle_write_bytes(spark, build_query: Callable[[], DataFrame]) -> int:
    task_metrics = collect_task_metrics(
        spark, lambda: build_query().write.save(format="noop", mode="append")
    )
    return sum(metrics.shuffleWriteMetrics().bytesWritten() for metrics in task_metrics)


def test_change_history_does_not_coalesce_hot_key_slices_into_one_partition(
    spark, hot_dir
):
    history_df = build_change_history(SIGHTINGS.load(spark, hot_dir))
    partition_counts_df = history_df.groupBy(spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < NUM_ROWS / 4


def test_push_frequency_does_not_slice_non_skewed_keys(spark):
    sightings_df = spark.range(0, NUM_ROWS, 1, 4).selectExpr(
        "id AS sighting_id",
        "timestamp_seconds(id * 60) AS seen_at",
        "'Go' AS lang",
        "if(id % 50 = 0, 'hot/repo', 'owner/' || id % 500) AS full_name",
        "timestamp_seconds(id * 60) AS pushed_at",
    )
    # Each push is shuffled three times: for counting, deduplication and sorting.
    assert (
        0
        < sum(
            measure_shuffle_read_rows(
                spark, lambda: push_frequency(sightings_df).collect()
            )
        )
        < 3.5 * NUM_ROWS
    )
