"""Tests for source decoding. All malformed documents here are synthetic."""

from __future__ import annotations

import json
from random import Random

import pytest
from pyspark.sql.functions import array_size, col

from pushtide.sources import feed, pages, posts
from pushtide.sources.tables import FEED, PAGES, POSTS, SIGHTINGS
from tests.helpers import (
    assert_same_rows,
    at,
    make_dataframe,
    line,
    record,
    to_sorted_rows,
)


def decode_feed_entries(spark, *texts):
    rows = [(line_id, at(0), text) for line_id, text in enumerate(texts)]
    return feed.decode_lines(make_dataframe(spark, FEED.schema, rows))


@pytest.fixture(scope="module")
def documents() -> list[tuple[str, object]]:
    """Return random JSON strings, some corrupted, paired with their parsed value (None if invalid)."""
    rng = Random(1)
    keys = ["Go", "items", "full_name", "incomplete_results", "LanguageName"]

    def generate_value(depth):
        kind = rng.random()
        if depth > 3 or kind < 0.25:
            return rng.choice([None, 1, "x", "", True, {"full_name": "a/b"}])
        children = [generate_value(depth + 1) for _ in range(rng.randint(0, 3))]
        return (
            children if kind < 0.6 else {rng.choice(keys): child for child in children}
        )

    def maybe_corrupt(text):
        split_index = rng.randrange(len(text) + 1)
        suffix = rng.choice([",null]", "}", " ", ',"a":1', "{}"])
        return rng.choice(
            [text] * 5 + [text[:split_index], text[split_index:], text + suffix]
        )

    def try_parse_json(text):
        try:
            return json.loads(text)
        except ValueError:
            return None

    return [
        (text, try_parse_json(text))
        for text in (maybe_corrupt(json.dumps(generate_value(0))) for _ in range(4000))
    ]


def test_line_validation_matches_strict_json_parser(spark, documents):
    def is_valid_line(doc):
        return isinstance(doc, dict) and all(
            isinstance(records, list) and all(isinstance(r, dict) for r in records)
            for records in doc.values()
        )

    entries_df = decode_feed_entries(spark, *(text for text, _ in documents)).filter(
        feed.is_first_in_line()
    )
    result = to_sorted_rows(
        entries_df.select("line_id", ~col("reason").eqNullSafe("bad_line"))
    )
    assert result == [(i, is_valid_line(doc)) for i, (_, doc) in enumerate(documents)]


def test_page_validation_matches_strict_json_parser(spark, documents):
    def classify_page(doc):
        if not isinstance(doc, dict):
            return "broken", None
        if not isinstance(doc.get("items"), list):
            return "api_error", None
        is_incomplete = doc.get("incomplete_results") is True
        return "incomplete" if is_incomplete else "complete", len(doc["items"])

    rows = [(i, 1, at(0), "Go", text) for i, (text, _) in enumerate(documents)]
    decoded_df = pages.decode_pages(make_dataframe(spark, PAGES.schema, rows))
    result = to_sorted_rows(decoded_df.select("page_id", "status", array_size("items")))
    assert result == [(i, *classify_page(doc)) for i, (_, doc) in enumerate(documents)]


def test_post_validation_matches_strict_json_parser(spark, documents):
    rows = [(i, 1, at(0), text) for i, (text, _) in enumerate(documents)]
    decoded_df = posts.decode_posts(make_dataframe(spark, POSTS.schema, rows))
    assert to_sorted_rows(decoded_df.select("post_id", posts.is_valid_post())) == [
        (i, isinstance(doc, dict) and isinstance(doc.get("LanguageName"), list))
        for i, (_, doc) in enumerate(documents)
    ]


def test_records_take_language_from_their_array_key(spark):
    text = line(Go=[record("a/x")], Python=[record("b/y"), record("c/z")], Java=[])
    records_df = feed.get_valid_records(decode_feed_entries(spark, text))
    assert to_sorted_rows(records_df.select("lang", "record_no", "full_name")) == [
        ("Go", 1, "a/x"),
        ("Python", 1, "b/y"),
        ("Python", 2, "c/z"),
    ]


def test_rejects_invalid_records_with_first_error_and_keeps_valid_records(spark):
    text = line(
        Go=[
            record(None, "never", "n/a"),
            record("a/x", "2022-03-14T24:00:00Z", "n/a"),
            record("a/x", "2022-03-14T09:00:60Z"),
            record("a/x", "2022-03-14T09:00:30Z\n"),
            record("a/x", stars=2**63),
            record("a/x", stars=3.0),
            record("b/y", stars="12"),
            {"full_name": "c/z"},
        ]
    )
    entries_df = decode_feed_entries(spark, text)
    reasons = ["no_name", "bad_time", "bad_time", "bad_time", "bad_stars", "bad_stars"]
    rejected_df = feed.get_rejected_entries(entries_df).select(
        "record_no", "reason", "line"
    )
    assert to_sorted_rows(rejected_df) == [
        (i + 1, reason, text) for i, reason in enumerate(reasons)
    ]
    valid_df = feed.get_valid_records(entries_df).select(
        "record_no", "pushed_at", "stargazers_count"
    )
    assert to_sorted_rows(valid_df) == [(7, at(30), 12), (8, None, None)]


def test_verbatim_decoding_preserves_numeric_literals(spark):
    json_like_text = ',"description": 1.50'
    first_item = (
        f'{{"stargazers_count" : 1.50, "description": {json.dumps(json_like_text)}}}'
    )
    body = (
        f'{{"items": [{first_item}, {{"stargazers_count": 1e3, "description": 12}}]}}'
    )
    pages_df = make_dataframe(spark, PAGES.schema, [(1, 1, at(0), "Go", body)])
    items_df = pages.explode_raw_items(pages.decode_pages(pages_df, verbatim=True))
    values_df = items_df.select("record.stargazers_count", "record.description")
    assert to_sorted_rows(values_df) == [("1.50", json_like_text), ("1e3", "12")]


@pytest.mark.parametrize("fmt", ["json", "orc"])
def test_reads_tables_from_json_and_orc(spark, odd_dir, tmp_path, fmt):
    pages_df = PAGES.load(spark, odd_dir)
    pages_df.write.format(fmt).save(str(tmp_path / "pages"))
    assert_same_rows(PAGES.read(spark, str(tmp_path / "pages"), fmt), pages_df)


def test_only_feed_supports_text_format(spark, tmp_path):
    (tmp_path / "lines.txt").write_text(line(Go=[record("a/x")]) + "\nping\n")
    entries_df = feed.decode_lines(FEED.read(spark, str(tmp_path), "text"))
    assert to_sorted_rows(entries_df.select("full_name", "reason")) == [
        ("a/x", None),
        (None, "bad_line"),
    ]
    with pytest.raises(ValueError, match="plain text"):
        SIGHTINGS.read(spark, str(tmp_path), "text")


def test_text_reader_preserves_duplicate_lines_and_order(spark, tmp_path):
    texts = [f"line {n % 3}" * (n % 5 > 0) for n in range(600)]
    (tmp_path / "lines.txt").write_text("".join(f"{text}\n" for text in texts))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    lines_by_id = dict(
        to_sorted_rows(FEED.read(session, str(tmp_path), "text").drop("received_at"))
    )
    assert list(lines_by_id.values()) == texts
