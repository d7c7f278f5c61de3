"""Tests for quote-based message threading. All messages are synthetic."""

from __future__ import annotations

import pytest

from pushtide.llm.quotations import thread_messages
from tests.helpers import make_dataframe

MESSAGES_SCHEMA = "message_id bigint, topic string, sent bigint, role string, text string, depth string"

CHAIN_LENGTH = 11
ROWS = [
    # A question, two answers (one with a re-wrapped quote, one with a partial quote) and a reply.
    (1, "tea", 10, "ann", "How long should green tea steep? I keep getting it bitter."),
    (
        2,
        "tea",
        30,
        "bo",
        "Ann wrote:\n> how long should\n> GREEN tea steep?\n\nTwo minutes.",
    ),
    (
        3,
        "tea",
        20,
        "cy",
        "Use cooler water.\r\n> I keep getting it bitter.\r\nThat helps.",
    ),
    (4, "tea", 25, "ann", "> > I keep getting it bitter.\n> That helps.\nIt did!"),
    # The parent message is missing, but the grandparent is present.
    (5, "tea", 40, None, "Agreed.\n> Something lost.\n>> Two minutes."),
    # The quoted text comes from another topic, the same message or a later message.
    (6, "jam", 50, "bo", "> Two minutes.\nNo."),
    (7, "jam", 60, "cy", "Pectin sets it.\n> Pectin sets it.\n> Sugar keeps it."),
    (8, "jam", 70, "bo", "Sugar keeps it."),
    # A passage shared by many messages gets a lower weight than a unique one.
    *((10 + n, "thanks", n, "bo", "Thank you very much.") for n in range(4)),
    (14, "thanks", 4, "cy", "Thank you very much. See you."),
    (15, "thanks", 5, "ann", "> Thank you very much. See you.\nBye."),
    # Two turns in the same conversation have identical text.
    (30, "story", 0, "ann", "Tell a story."),
    (31, "story", 1, "bo", "A fox woke.\n> Tell a story."),
    (32, "story", 2, "ann", "Go on.\n> A fox woke.\n> > Tell a story."),
    (33, "story", 3, "bo", "It ran.\n> Go on.\n> > A fox woke."),
    (34, "story", 4, "ann", "Go on.\n> It ran.\n> > Go on."),
    (35, "story", 5, "bo", "It slept.\n> Go on.\n> > It ran."),
    # Four identical answers: message 46 replies to the second, and 47 to the latest one before it.
    # The fourth answer is sent much later.
    *((40 + n, "poll", n, "ann", f"Is day {n} free?") for n in range(3)),
    *((43 + n, "poll", 3 + n, "bo", f"Yes.\n> Is day {n} free?") for n in range(3)),
    (46, "poll", 6, "ann", "Booked.\n> Yes.\n> > Is day 1 free?"),
    (47, "poll", 50_000, "cy", "Good.\n> Yes."),
    (48, "poll", 90_000, "cy", "Yes.\n> Is day 1 free?"),
    # A more recent message that matches only part of the quote is not chosen as the parent.
    (50, "part", 0, "ann", "The long way round is safer. Go left."),
    (51, "part", 1, "bo", "The long way round is safer."),
    (52, "part", 2, "cy", "Fine.\n> The long way round is safer. Go left."),
    # Nulls, a timestamp tie, a duplicate row and a very long text.
    (20, None, None, None, None),
    (21, None, None, "bo", "word " * 40_000),
    *[(22, None, 0, "cy", "> " + "word " * 40_000)] * 2,
    (None, "tea", 1, "bo", "Two minutes."),
    *(
        (100 + n, "chain", n, "bo", f"Step {n}.\n> Step {n - 1}.")
        for n in range(1, CHAIN_LENGTH + 1)
    ),
]


@pytest.fixture(scope="module")
def turns(spark) -> dict:
    threaded = thread_messages(
        make_dataframe(spark, MESSAGES_SCHEMA, [(*row, "clash") for row in ROWS])
    ).collect()
    assert len(threaded) == len(ROWS) - 2
    return {turn.message_id: turn for turn in threaded}


def get_thread_position(turn) -> tuple:
    return turn.conversation_id, turn.position, turn.depth, turn.parent_id


def test_links_replies_to_quoted_messages(turns):
    assert [get_thread_position(turns[n]) for n in (1, 3, 2, 4, 5)] == [
        (1, 1, 0, None),
        (1, 2, 1, 1),
        (1, 3, 1, 1),
        (1, 4, 2, 3),
        (1, 5, 2, 2),
    ]


def test_strips_quotes_and_attributions(turns):
    assert turns[3].text == "Use cooler water.\r\nThat helps."
    assert turns[2].chat == "<|bo|>\nTwo minutes.<|end|>\n"
    assert turns[5].chat == "<|unknown|>\nAgreed.<|end|>\n"


def test_parent_must_be_earlier_message_in_same_topic(turns):
    assert [get_thread_position(turns[n]) for n in (6, 7, 8)] == [
        (n, 1, 0, None) for n in (6, 7, 8)
    ]


def test_links_replies_across_topics_when_enabled(spark):
    rows = [
        (1, "tea", 1, "ann", "Steep it briefly."),
        (2, "was: tea", 2, "bo", "How briefly?\n> Steep it briefly."),
        (3, "tea", 3, "ann", "A minute.\n> How briefly?\n> > Steep it briefly."),
        # A match in the same topic takes priority over a more recent one in another topic.
        # A message sent after the reply is never its parent.
        (4, "eggs", 4, "cy", "A minute."),
        (5, "tea", 5, "bo", "Thanks.\n> A minute."),
        (6, "jam", 6, "bo", "No.\n> Sugar keeps it."),
        (7, "eggs", 7, "cy", "Sugar keeps it."),
    ]
    messages = make_dataframe(spark, MESSAGES_SCHEMA, [(*row, "clash") for row in rows])
    threaded = (
        thread_messages(messages, across_topics=True).orderBy("message_id").collect()
    )
    assert [turn.parent_id for turn in threaded] == [None, 1, 2, None, 3, None, None]


def test_unique_passage_outweighs_common_passage(turns):
    assert turns[15].parent_id == 14


def test_message_with_only_repeated_sentences_can_be_parent(turns):
    assert [get_thread_position(turns[30 + n]) for n in range(1, 6)] == [
        (30, n + 1, n, 29 + n) for n in range(1, 6)
    ]


def test_breaks_parent_ties_by_nested_quote_then_recency(turns):
    assert [turns[n].parent_id for n in (46, 47, 52)] == [44, 45, 50]


def test_handles_edge_cases(turns):
    assert (turns[20].text, get_thread_position(turns[20])) == ("", (20, 1, 0, None))
    assert (turns[22].text, get_thread_position(turns[22])) == ("", (21, 2, 1, 21))


def test_handles_long_reply_chain(turns):
    assert get_thread_position(turns[100 + CHAIN_LENGTH]) == (
        101,
        CHAIN_LENGTH,
        CHAIN_LENGTH - 1,
        99 + CHAIN_LENGTH,
    )


def test_handles_empty_input(spark):
    assert thread_messages(make_dataframe(spark, MESSAGES_SCHEMA, [])).collect() == []
