"""Reconstruct conversation threads from quoted text, using only Spark SQL functions.

In mail and forum archives, quoting (one ">" per level) is often the only link from a reply to its
parent. Quoted passages are normalized and hashed, so that re-wrapping, case and punctuation do not
matter, and joined to their source messages. A message's parent is the one it quotes most directly.
If several sources have the same text, the one whose own quote the reply also repeats is preferred,
and otherwise the latest.

Messages have the columns `message_id`, `topic`, `sent` (a number that increases with time), `role`
and `text`; other columns are ignored. Quotes are first matched within a topic, such as a subject or
a whole mailing list, and null is treated as a regular topic. A null text is treated as empty and a
null time as 0. Ties on `sent` are ordered by ascending id. Rows are deduplicated by id, keeping the
greatest text, and rows with a null id are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    count,
    desc,
    expr,
    flatten,
    floor,
    format_string,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from pushtide.functions.numbers import coalesce_zero
from pushtide.llm.corpus import (
    Stage,
    evaluate_once,
    deduplicate_by_id,
    staging,
    materialize_to_storage,
)
from pushtide.operators.dedup import last_by
from pushtide.operators.grouped import union_all
from pushtide.operators.ordered import cumulative_window, with_row_number

TURN_FORMAT = "<|%s|>\n%s<|end|>\n"
UNKNOWN_ROLE = "unknown"

_QUOTE_PREFIX_PATTERN = r"^[ \t>]*"
_ATTRIBUTION_PATTERN = r"(?md)^[^\n]*\bwrote:[ \t\r]*\n(?=\s*>)"
_QUOTED_LINE_PATTERN = r"(?md)^[ \t]*>[^\n]*\n?"
_PASSAGE_END_PATTERN = r"[.!?]\s|\n[ \t\r]*\n"

# Each depth of a conversation is split into this many time buckets to number rows in parallel.
_NUM_TIME_BUCKETS = 4_096

_THREAD_COLUMNS = ("conversation_id", "position", "depth", "parent_id")


def strip_quotes(text: Column) -> Column:
    """Remove quoted lines and the "... wrote:" attribution lines that precede them."""
    unquoted = regexp_replace(_strip_attributions(text), _QUOTED_LINE_PATTERN, "")
    return btrim(regexp_replace(unquoted, r"\n{3,}", "\n\n"), lit(" \t\r\n"))


def extract_passages(text: Column) -> Column:
    """Extract distinct sentences with their quote `level` (0 if unquoted) and normalized `form`."""

    def parse_line(line: Column) -> Column:
        level = regexp_count(regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), lit(">"))
        return struct(
            level.alias("level"),
            regexp_replace(line, _QUOTE_PREFIX_PATTERN, "").alias("body"),
        )

    def extract_by_level(lines: Column) -> Column:
        def extract_sentences(level: Column) -> Column:
            bodies = transform(lines, lambda x: when(x["level"] == level, x["body"]))
            sentences = split(lower(array_join(bodies, "\n", "")), _PASSAGE_END_PATTERN)
            forms = transform(
                sentences,
                lambda sentence: regexp_replace(sentence, r"[^\p{L}\p{N}]+", ""),
            )
            return transform(
                array_distinct(array_remove(forms, "")),
                lambda form: struct(level.alias("level"), form.alias("form")),
            )

        return flatten(transform(array_distinct(lines["level"]), extract_sentences))

    return evaluate_once(
        transform(split(_strip_attributions(text), "\n"), parse_line), extract_by_level
    )


def _strip_attributions(text: Column) -> Column:
    return regexp_replace(coalesce(text, lit("")), _ATTRIBUTION_PATTERN, "")


def thread_messages(messages: DataFrame, across_topics: bool = False) -> DataFrame:
    """Assign each message to a conversation and strip its quoted text.

    Adds `parent_id`, `conversation_id` (the root message's id), `depth` (0-based), `position`
    (1-based, ordered by depth and time) and `chat` (the turn formatted for training). A message
    with no quotes, or none that match an earlier message in its topic, starts a new conversation.

    Set `across_topics` if a reply can change topic, for example by editing the subject. A quote
    level with no source in its own topic is then matched against all messages.
    """
    messages = messages.select(
        "message_id",
        "topic",
        coalesce_zero(col("sent").cast("long")).alias("sent"),
        "role",
        "text",
    )
    messages = deduplicate_by_id(messages, "message_id")
    with staging() as stage:
        ancestry = _resolve_thread_roots(
            stage(_find_parents(messages, across_topics, stage)), stage
        )
        positions = stage(
            _places(messages.select("message_id", "sent"), ancestry, stage)
        )
        turns = messages.withColumn("text", strip_quotes(col("text")))
        chat = format_string(TURN_FORMAT, coalesce("role", lit(UNKNOWN_ROLE)), "text")
        threaded = turns.join(positions, "message_id")
        return materialize_to_storage(
            threaded.select(*_THREAD_COLUMNS, *messages.columns, chat.alias("chat"))
        )


def _places(sent_times: DataFrame, ancestry: DataFrame, stage: Stage) -> DataFrame:
    """Compute each message's thread position. Text is excluded so it is shuffled only once."""
    threaded = sent_times.join(ancestry, "message_id", "left").withColumns(
        {
            "conversation_id": coalesce("root", "message_id"),
            "depth": coalesce_zero(col("depth")),
        }
    )
    threaded = stage(threaded.drop("root"))
    order_cols = ["depth", "sent", "message_id"]
    bucket_cols = [col("depth"), _compute_time_bucket(threaded, "sent")]
    numbered = with_row_number(
        threaded, ["conversation_id"], order_cols, bucket_cols, "position"
    )
    return numbered.select("message_id", *_THREAD_COLUMNS)


def _compute_time_bucket(df: DataFrame, time_col: str) -> Column:
    earliest, latest = df.agg(
        coalesce_zero(F.min(time_col)), coalesce_zero(F.max(time_col))
    ).first()
    return floor(col(time_col) / ((latest - earliest) // _NUM_TIME_BUCKETS + 1))


def _hash_passages(found: Column) -> Column:
    """Hash the `extract_passages` output. `nested` hashes the whole next quote level, or is null."""

    def get_forms(level: Column) -> Column:
        return F.filter(found, lambda passage: passage["level"] == level)["form"]

    def hash_level(level: Column) -> Column:
        def build_structs(nested_hash: Column) -> Column:
            return transform(
                get_forms(level),
                lambda form: struct(
                    level.alias("level"),
                    xxhash64(form).alias("passage"),
                    length(form).alias("length"),
                    nested_hash.alias("nested"),
                ),
            )

        return evaluate_once(
            evaluate_once(
                get_forms(level + 1), lambda x: when(size(x) > 0, xxhash64(x))
            ),
            build_structs,
        )

    return flatten(transform(array_distinct(found["level"]), hash_level))


def _find_parents(messages: DataFrame, across_topics: bool, stage: Stage) -> DataFrame:
    """Return `message_id` and `parent_id` for each message that quotes an earlier one."""
    passages = stage(
        messages.select(
            struct("sent", "message_id").alias("message"),
            xxhash64("topic").alias("topic"),
            inline(evaluate_once(extract_passages(col("text")), _hash_passages)),
        )
    )
    time_bucket = _compute_time_bucket(passages, "message.sent")
    topic_passages = passages.withColumn("passage", xxhash64("topic", "passage"))
    best_sources = _find_best_sources(topic_passages, time_bucket, stage)
    if across_topics:
        best_sources = _add_cross_topic_sources(
            stage(best_sources), passages, time_bucket, stage
        )
    return best_sources.select(
        "message_id", col("source.message_id").alias("parent_id")
    )


def _add_cross_topic_sources(
    best_sources: DataFrame, found: DataFrame, time_bucket: Column, stage: Stage
) -> DataFrame:
    """Search all topics for the sources of quotes shallower than any matched in `best_sources`."""
    matched_levels = best_sources.select("message_id", col("level").alias("explained"))
    quotes = found.filter("level > 0").withColumn(
        "message_id", col("message.message_id")
    )
    quotes = quotes.join(matched_levels, "message_id", "left")
    unmatched = stage(
        quotes.filter("explained IS NULL OR level < explained").select(*found.columns)
    )
    if unmatched.isEmpty():
        return best_sources
    originals = found.filter("level = 0").join(
        unmatched.select("passage").distinct(), "passage", "semi"
    )
    cross_topic_sources = _find_best_sources(
        stage(union_all(unmatched, originals)), time_bucket, stage
    )
    return last_by(
        union_all(best_sources, cross_topic_sources), ["message_id"], ["nearness"]
    )


def _find_best_sources(
    found: DataFrame, time_bucket: Column, stage: Stage
) -> DataFrame:
    """Return the best-matching earlier `source` and its quote `level` for each `message_id`.

    Each quote votes for its earliest source, its latest source, and the latest source with the same
    nested quote. Candidates are ranked by shallowest quote level, then quoted length (down-weighting
    passages that have several sources), then nested quote match, then recency.
    """
    # Aggregate to one row per passage, however many sources it has. Staging makes the join a plain
    # shuffle join, so Spark can split the skewed partition of a heavily quoted passage.
    originals = found.filter("level = 0").groupBy("passage")
    sources = stage(
        originals.agg(F.min("message").alias("source"), count("*").alias("authors"))
    )
    occurrences = found.drop("topic").join(sources, "passage")
    earliest = occurrences.filter("level > 0 AND source < message")
    ambiguous = stage(occurrences.filter("authors > 1").drop("source"))
    latest = _find_latest_sources(ambiguous, ["passage"], time_bucket)
    nested_matches = _find_latest_sources(
        ambiguous.filter("nested IS NOT NULL"), ["passage", "nested"], time_bucket
    )

    candidate_keys = ["message_id", "level", "source"]
    weight = expr("1000L * length div authors").alias("weight")
    any_confirmed = F.max("confirmed").alias("confirmed")

    def build_votes(quotes: DataFrame, is_nested_match: bool) -> DataFrame:
        confirmed = lit(is_nested_match).alias("confirmed")
        return quotes.select(
            "message.message_id", "level", "source", "passage", weight, confirmed
        )

    votes = union_all(
        build_votes(earliest, False),
        build_votes(latest, False),
        build_votes(nested_matches, True),
    )
    distinct_votes = (
        votes.repartition("message_id")
        .groupBy(*candidate_keys, "passage", "weight")
        .agg(any_confirmed)
    )
    scores = distinct_votes.groupBy(*candidate_keys).agg(
        F.sum("weight").alias("weight"), any_confirmed
    )
    order_cols = ["nearness", "weight", "confirmed", "source"]
    return last_by(
        scores.withColumn("nearness", -col("level")), ["message_id"], order_cols
    )


def _find_latest_sources(
    occurrences: DataFrame, keys: list[str], time_bucket: Column
) -> DataFrame:
    """Return the quotes in `occurrences`, each with the latest earlier `source` matching on `keys`.

    Occurrences are sorted within each time bucket. Only one row per bucket is sorted across buckets.
    """
    bucket_keys = [*keys, "period"]
    source_message = when(col("level") == 0, col("message"))
    occurrences = occurrences.withColumns(
        {"period": time_bucket, "writer": source_message}
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_per_bucket = occurrences.groupBy(*bucket_keys).agg(
        F.max("writer").alias("last")
    )
    prior_sources = latest_per_bucket.withColumn(
        "last", F.max("last").over(preceding_window)
    )
    # Sort a message's quotes before its unquoted passages so it cannot be its own source.
    source_in_bucket = F.max("writer").over(
        cumulative_window(bucket_keys, ["message", desc("level")])
    )
    joined = occurrences.join(prior_sources.hint("merge"), bucket_keys)
    with_source = joined.withColumn("source", coalesce(source_in_bucket, "last"))
    return with_source.filter("level > 0 AND source IS NOT NULL")


def _resolve_thread_roots(parents: DataFrame, stage: Stage) -> DataFrame:
    """Add each reply's `root` and `depth`.

    Uses pointer jumping, so a chain of length n takes log n iterations. Resolved replies leave the
    working set, so one long chain does not force all the others through every iteration.
    """
    pending = parents.withColumns(
        {"root": col("parent_id"), "depth": lit(1).cast("long")}
    )
    resolved = []
    while not pending.isEmpty():
        pointers = (
            union_all(pending, *resolved)
            .drop("parent_id")
            .toDF("root", "beyond", "further")
        )
        joined = stage(pending.join(pointers, "root", "left"))
        resolved.append(joined.filter("beyond IS NULL").select(*pending.columns))
        pending = joined.filter("beyond IS NOT NULL").selectExpr(
            "message_id", "parent_id", "beyond AS root", "depth + further AS depth"
        )
    return union_all(pending, *resolved)
