"""Quality rules as a short-circuit cascade, in SQL functions only.

A document is rejected by the first rule that it breaks, and later rules never see it. The expected
work is least when rules run in falling order of rejections per cost (Hellerstein and Stonebraker,
1993), so both are measured on a sample. The order decides which rule is named, never the verdict.

Everything is computed within a row, so nothing is shuffled and repeated rows stay. A null text
counts as empty, which has too few words. Added columns replace any of the same name.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    posexplode,
    reflect,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from pushtide.llm.corpus import evaluate_once, get_unused_column_name
from pushtide.llm.words import WORD_PATTERN, extract_words

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SAMPLE_ROWS = 2_000


def _count_chars(text: Column, characters: str) -> Column:
    return length(text) - length(regexp_replace(text, f"{characters}+", ""))


def _split_nonblank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice or more, its first occurrence included."""

    def window(start: Column) -> Column:
        return concat_ws(" ", *(words[start + step] for step in range(REPEAT_WINDOW)))

    def starts_of_repeats(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            return entry["window"].isin(
                *(get(ordered, at + side)["window"] for side in (-1, 1))
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        own = transform(
            starts,
            lambda start, at: least(get(starts, at + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(own, lit(0), lambda total, part: total + part)

    def count(windows: Column) -> Column:
        entries = transform(
            windows, lambda w, at: struct(w.alias("window"), at.alias("start"))
        )
        exact = evaluate_once(
            evaluate_once(sort_array(entries), starts_of_repeats), covered
        )
        return when(_count_duplicates(windows) == 0, 0).otherwise(exact)

    windows = transform(sequence(lit(0), size(words) - REPEAT_WINDOW), window)
    return when(size(words) <= REPEAT_WINDOW, 0).otherwise(
        evaluate_once(windows, count)
    )


# What rules can ask about a text and its words.
METRICS: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: size(words),
    "word_chars": lambda text, words: length(concat_ws("", words)),
    "n_symbols": lambda text, words: _count_chars(text, "[#*$%&|<>]"),
    "n_capitals": lambda text, words: _count_chars(text, r"\p{Lu}"),
    "n_digits": lambda text, words: _count_chars(text, "[0-9]"),
    "n_lines": lambda text, words: size(_split_nonblank_lines(text)),
    "n_dup_lines": lambda text, words: evaluate_once(
        _split_nonblank_lines(text), _count_duplicates
    ),
    "n_repeat_words": lambda text, words: _count_repeated_words(words),
}

Rule = Callable[[Mapping[str, Column]], Column]

# Each rule says, from the measures, whether a document is rejected.
RULES: dict[str, Rule] = {
    "too_short": lambda m: m["n_words"] < MIN_WORDS,
    "repeated_words": lambda m: 100 * m["n_repeat_words"]
    > MAX_REPEAT_PERCENT * m["n_words"],
    "repeated_lines": lambda m: 100 * m["n_dup_lines"] > 70 * m["n_lines"],
    "symbols": lambda m: 100 * m["n_symbols"] > 25 * m["n_words"],
    "shouting": lambda m: 100 * m["n_capitals"] > 50 * m["word_chars"],
    "digits": lambda m: 100 * m["n_digits"] > 50 * m["word_chars"],
    "long_words": lambda m: m["word_chars"] > 25 * m["n_words"],
}


class RuleProfile(NamedTuple):
    """The share of sampled documents that a rule rejects, and its mean time for one."""

    name: str
    rejected: float
    nanoseconds: float


def _add_metrics(
    docs: DataFrame,
    report: Sequence[str],
    columns: Callable[[Mapping[str, Column]], dict[str, Column]],
) -> DataFrame:
    """Add the reported measures, and `columns` of all measures. Others are computed on demand."""
    words = get_unused_column_name(docs)
    text = coalesce("text", lit(""))
    measures = {name: of(text, col(words)).cast("long") for name, of in METRICS.items()}
    docs = docs.withColumn(words, extract_words(text))
    docs = docs.withColumns({name: measures[name] for name in report})
    return docs.withColumns(
        columns(measures | {name: col(name) for name in report})
    ).drop(words)


def profile_rules(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleProfile]:
    """Time every rule on about `sample_rows` documents, by the executors' own clocks.

    Measures in `report` are computed for every document anyway, so they cost a rule nothing.
    """
    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )

    def now() -> Column:
        return reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def trials(measures: Mapping[str, Column]) -> dict[str, Column]:
        timed = (
            array(now(), rule(measures).cast("long"), now()) for rule in rules.values()
        )
        return {"trials": array(*timed)}

    runs = _add_metrics(sample, report, trials).select(
        posexplode("trials").alias("rule", "trial")
    )
    began, rejected, ended = (col("trial")[part] for part in range(3))
    means = runs.groupBy("rule").agg(
        avg(coalesce(rejected, lit(0))), avg(ended - began)
    )
    found = {rule: figures for rule, *figures in means.collect()}
    return [
        RuleProfile(name, *found.get(rule, (0.0, 0.0)))
        for rule, name in enumerate(rules)
    ]


def order_rules_by_efficiency(profiles: Sequence[RuleProfile]) -> list[str]:
    """The rules by falling rejections per cost; among equals the cheaper, then the earlier."""
    ranked = sorted(
        profiles, key=lambda p: (-p.rejected / max(p.nanoseconds, 1), p.nanoseconds)
    )
    return [profile.name for profile in ranked]


def apply_rules(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add `kept`, the `failed_rule` that stopped a document, and the measures in `report`.

    The sample serves the order only. Every document is judged, on its whole text.
    """
    order = order_rules_by_efficiency(profile_rules(docs, rules, report, sample_rows))

    def cascade(measures: Mapping[str, Column]) -> dict[str, Column]:
        return {
            "failed_rule": coalesce(
                *(when(rules[name](measures), name) for name in order)
            )
        }

    return _add_metrics(docs, report, cascade).withColumn(
        "kept", col("failed_rule").isNull()
    )
