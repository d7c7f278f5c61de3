from __future__ import annotations

from datetime import date, datetime, timezone
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pushtide.functions import clock, numbers, text
from pushtide.functions.languages import bucket_language
from tests.helpers import make_dataframe, to_sorted_rows


def evaluate(spark, column_type, values, expression):
    """Evaluate the expression on the values as a `lang` column and return results in input order."""
    df = make_dataframe(spark, f"i int, lang {column_type}", list(enumerate(values)))
    return [
        value for _, value in to_sorted_rows(df.select("i", expression(col("lang"))))
    ]


def test_tokenizer_strips_all_but_ascii_letters_and_spaces(spark):
    cases = {
        "real-time\tA\nb é C++ 3.9  x": ["realtimeAb", "C", "x"],
        "no\u00a0break 😀 Go": ["nobreak", "Go"],
        "123 !!": [],
        "": [],
        None: None,
    }
    assert evaluate(spark, "string", cases, text.words) == list(cases.values())


def test_tokenizer_does_not_truncate_long_descriptions(spark):
    (words,) = evaluate(spark, "string", ["word " * 50_000 + "last"], text.words)
    assert (len(words), words[-1]) == (50_001, "last")


def test_keywords_are_lowercased_after_cleaning(spark):
    # The Kelvin sign would become an ASCII k if the text were lower-cased first.
    cases = {"The Tool for the TOOL \u212a": ["tool"], "of the": []}
    assert evaluate(spark, "string", cases, text.keywords) == list(cases.values())


def test_owner_is_text_before_first_slash(spark):
    names = ["a/b/c", "plain", "/x", ""]
    assert evaluate(spark, "string", names, text.owner_of) == ["a", "plain", "", ""]


def test_bucket_language_requires_exact_match(spark):
    langs = ["Python", "python", "Go ", "Ruby", "Go"]
    buckets = evaluate(spark, "string", langs, lambda _: bucket_language())
    assert buckets == ["Python", "other", "other", "other", "Go"]


def test_one_decimal_rounds_exact_binary_value(spark):
    rng = Random(1)
    values = [n / 20 for n in [*range(-40, 4000), *rng.sample(range(10**13), 999)]]
    assert evaluate(spark, "double", values, numbers.one_decimal) == [
        f"{v:.1f}" for v in values
    ]


def test_sums_of_large_counts_do_not_overflow(spark):
    df = make_dataframe(spark, "stars bigint", [(2**63 - 1,)] * 3)
    assert (
        df.select(
            numbers.safe_divide(F.sum(numbers.widen_count("stars")), lit(3))
        ).first()[0]
        == 2.0**63
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamps_are_truncated_and_formatted_in_utc(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    # Cover a time in New York's daylight saving gap and a pre-epoch timestamp.
    timestamps = [
        datetime(2022, 3, 13, 2, 30, 59, 999_999, timezone.utc),
        datetime(1969, 12, 31, 23, 59, 30, 500, timezone.utc),
    ]

    def apply(expression):
        return evaluate(session, "timestamp", timestamps, expression)

    assert apply(clock.tick_of) == [
        t.replace(second=0, microsecond=0) for t in timestamps
    ]
    assert apply(clock.utc_date) == [date(2022, 3, 13), date(1969, 12, 31)]
    assert apply(lambda t: clock.format_utc(t, "HH:mm:ss")) == ["02:30:59", "23:59:30"]
