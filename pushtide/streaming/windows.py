"""Tumbling, sliding and session windows over a stream of sightings.

Spark does not support exact distinct counts on streams. Instead, each batch counts the members that
are new to a window and merges those counts into the affected daily partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    col,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    stack,
    timestamp_seconds,
    unix_seconds,
    when,
)

from pushtide.analytics.repos import filter_named_sightings
from pushtide.functions.clock import (
    HOUR,
    MINUTE,
    TICK_SECONDS,
    floor_time,
    add_seconds,
    tick_of,
)
from pushtide.functions.numbers import clear_bits, bit_mask
from pushtide.functions.text import owner_of
from pushtide.operators.grouped import sum_by
from pushtide.operators.ordered import cumulative_window
from pushtide.session import run_concurrently
from pushtide.sinks.tables import (
    MergeOnReadTable,
    PartitionedTable,
    SnapshotTable,
    partition_by_day,
)
from pushtide.sources.tables import SIGHTINGS
from pushtide.storage import checkpoint, staged
from pushtide.streaming.arrivals import StreamDeduplicator
from pushtide.streaming.hourly import HourlyLog, hours_since_epoch
from pushtide.streaming.job import StreamJob

# Maximum delay between a push and its sighting for the push to be counted.
ALLOWED_LAG = 10 * MINUTE

ACTIVITY_WINDOW = 5 * MINUTE
SESSION_GAP = 30 * MINUTE

_MEMBER_KEY = ["hour", "lang", "is_owner", "member"]


def _classify_timeliness() -> Column:
    """Classify a sighting's push as 'on_time', 'late' or 'future'; null if `pushed_at` is null."""
    pushed_at = col("pushed_at")
    seen_at = col("seen_at")
    return (
        when(pushed_at > seen_at, "future")
        .when(pushed_at >= add_seconds(seen_at, -ALLOWED_LAG), "on_time")
        .when(pushed_at.isNotNull(), "late")
    )


def _sum_window_counts(counts: DataFrame) -> DataFrame:
    return sum_by(counts, "window_start", "lang")


class PushWindowStream(StreamJob):
    """Count distinct repositories per language and push minute in the `windows` table.

    The `set_aside` table counts the sightings whose push is too old or in the future.
    """

    source = SIGHTINGS

    def __init__(self, spark: SparkSession, output: str, max_delay: int | None = None):
        super().__init__(spark, output)
        self._new = StreamDeduplicator(spark, output, max_delay)
        self.windows = PartitionedTable(
            spark,
            f"{output}/windows",
            "window_start timestamp, lang string, pushed bigint",
            partition_by_day("window_start"),
        )
        self.set_aside = SnapshotTable(
            spark, f"{output}/set_aside", "timeliness string, sightings bigint"
        )

    def streams(self, rows: DataFrame) -> dict[str, DataFrame]:
        on_time = col("timeliness") == "on_time"
        classified = (
            filter_named_sightings(rows)
            .withColumn("timeliness", _classify_timeliness())
            .dropna(subset="timeliness")
        )
        # Deduplicate on-time pushes by repository name and excluded sightings by id. The latter
        # use `seen_at` as their event time, so a future-dated push cannot advance the watermark.
        event_time = when(on_time, classified.pushed_at).otherwise(classified.seen_at)
        members = classified.select(
            "timeliness",
            tick_of(event_time).alias("window_start"),
            "lang",
            when(on_time, classified.full_name).alias("full_name"),
            when(~on_time, classified.sighting_id).alias("sighting_id"),
        )
        return {"members": self._new.follow(members, "window_start")}

    def commit(self, batch_id: int, members: DataFrame) -> None:
        members = self._new.take(members, batch_id)
        on_time = col("timeliness") == "on_time"
        one = lit(1)
        push_counts = members.filter(on_time).select(
            "window_start", "lang", one.alias("pushed")
        )
        excluded = members.filter(~on_time).select("timeliness", one.alias("sightings"))
        all_excluded = self.set_aside.read(before=batch_id).unionByName(excluded)
        run_concurrently(
            self.spark,
            lambda: self.windows.merge(push_counts, _sum_window_counts, batch_id),
            lambda: self.set_aside.write(sum_by(all_excluded, "timeliness"), batch_id),
        )

    def result(self) -> DataFrame:
        return self.windows.read()


class ActivityStream(StreamJob):
    """Count distinct repositories and owners in five-minute windows that slide every minute.

    Counts are stored in `windows`. Keying state by window and member would take ten keys per
    sighting. Instead, the `members` log stores a 60-bit mask per hour and member, marking the
    windows of that hour in which the member has already been counted.
    """

    source = SIGHTINGS
    stages_batches = False

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._members = HourlyLog(spark, f"{output}/members")
        self.windows = PartitionedTable(
            spark,
            f"{output}/windows",
            "window_start timestamp, lang string, repos bigint, owners bigint",
            partition_by_day("window_start"),
        )

    def streams(self, rows: DataFrame) -> dict[str, DataFrame]:
        return {
            "sightings": filter_named_sightings(rows).select(
                "seen_at", "lang", "full_name"
            )
        }

    def commit(self, batch_id: int, sightings: DataFrame) -> None:
        with staged(_build_window_masks(sightings), self.spark) as masks:
            hours = {row.hour for row in masks.select("hour").distinct().collect()}
            logged = self._members.read(
                masks.schema, lambda hour: hour in hours, before=batch_id
            )
            logged = logged.join(masks, _MEMBER_KEY, "semi")
            previous_masks = logged.groupBy(*_MEMBER_KEY).agg(
                bit_or("mask").alias("known")
            )
            joined = masks.join(previous_masks, _MEMBER_KEY, "left")
            new_masks = joined.select(
                *_MEMBER_KEY, clear_bits("mask", "known").alias("mask")
            )
            new_masks = checkpoint(new_masks.filter(col("mask") != 0))
        run_concurrently(
            self.spark,
            lambda: self._members.append(new_masks.hint("rebalance", "hour"), batch_id),
            lambda: self.windows.merge(
                checkpoint(_count_window_members(new_masks)),
                _sum_window_counts,
                batch_id,
            ),
        )

    def result(self) -> DataFrame:
        return self.windows.read()


def _build_window_masks(sightings: DataFrame) -> DataFrame:
    """Build a `mask` per hour and member, marking the start minute of each window it falls in."""
    offsets = explode(lit(list(range(0, -ACTIVITY_WINDOW, -TICK_SECONDS))))
    windows = sightings.withColumn("offset", offsets)
    start = add_seconds("seen_at", col("offset"))
    minute = floor(pmod(unix_seconds(start), lit(HOUR)) / TICK_SECONDS)
    repo_masks = windows.groupBy(
        hours_since_epoch(start).alias("hour"), "lang", "full_name"
    ).agg(bit_or(bit_mask(minute)).alias("mask"))
    repo_and_owner = stack(lit(2), lit(False), "full_name", lit(True), owner_of())
    members = repo_masks.select(
        "hour", "lang", "mask", repo_and_owner.alias("is_owner", "member")
    )
    return members.groupBy(*_MEMBER_KEY).agg(bit_or("mask").alias("mask"))


def _count_window_members(masks: DataFrame) -> DataFrame:
    counts_by_mask = masks.groupBy("hour", "lang", "mask").agg(
        count_if(~col("is_owner")).alias("repos"), count_if("is_owner").alias("owners")
    )
    minutes = counts_by_mask.withColumn(
        "minute", explode(sequence(lit(0), lit(HOUR // TICK_SECONDS - 1)))
    )
    start = timestamp_seconds(col("hour") * HOUR + col("minute") * TICK_SECONDS)
    active_minutes = minutes.filter(bit_get("mask", "minute") == 1)
    return _sum_window_counts(
        active_minutes.select(start.alias("window_start"), "lang", "repos", "owners")
    )


class PushSessionStream(StreamJob):
    """Sessionize each repository's pushes with a 30-minute inactivity gap.

    A late push can merge two sessions at any time, so sessions are never final. Each batch appends
    sessions for its new pushes to the `sessions` table, which merges those within the gap.
    """

    source = SIGHTINGS

    def __init__(self, spark: SparkSession, output: str, max_delay: int | None = None):
        super().__init__(spark, output)
        self._new = StreamDeduplicator(spark, output, max_delay)
        self.sessions = MergeOnReadTable(
            spark,
            f"{output}/sessions",
            "full_name string, session_start timestamp, session_end timestamp, pushes bigint",
            _sessionize,
        )

    def streams(self, rows: DataFrame) -> dict[str, DataFrame]:
        pushes = (
            filter_named_sightings(rows)
            .filter(_classify_timeliness() == "on_time")
            .select("full_name", "pushed_at")
        )
        return {"pushes": self._new.follow(pushes, "pushed_at")}

    def commit(self, batch_id: int, pushes: DataFrame) -> None:
        pushes = self._new.take(pushes, batch_id)
        pushed_at = col("pushed_at")
        fragments = pushes.withColumns(
            {"session_start": pushed_at, "session_end": pushed_at, "pushes": lit(1)}
        )
        self.sessions.add(fragments, batch_id)

    def result(self) -> DataFrame:
        return self.sessions.read()


def _sessionize(fragments: DataFrame) -> DataFrame:
    """Merge session fragments that are at most `SESSION_GAP` apart.

    Fragments are pre-aggregated into half-hour buckets by start time to limit skew: even the
    busiest repository has at most 48 rows per day to sort.
    """
    buckets = _merge_fragments(fragments, floor_time("session_start", SESSION_GAP))
    window = cumulative_window(["full_name"], ["session_start"])
    previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = buckets.withColumn(
        "opens", col("session_start") > add_seconds(previous_end, SESSION_GAP)
    )
    numbered = flagged.withColumn("session", count_if("opens").over(window))
    return _merge_fragments(numbered, col("session"))


def _merge_fragments(fragments: DataFrame, group_key: Column) -> DataFrame:
    """Aggregate session fragments into one row per repository and group key."""
    merged = fragments.groupBy("full_name", group_key.alias("group")).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("pushes").alias("pushes"),
    )
    return merged.drop("group")
