"""Tests for threading messages by their quoted text. All messages are synthetic."""

from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql.functions import lit

from stallmark.llm.quotations import (
    build_conversations,
    parse_messages,
    infer_reply_links,
)
from stallmark.sources.scratch import materialize
from tests.compare import get_physical_plan
from tests.llm.samples import prose
from tests.tables import make_df

SCHEMA = "message_id long, sent_at timestamp_ntz, role string, text string"

LONG_TEXT = prose("long", 30_000)

# (message ID, minute offset, role, text)
MESSAGES = [
    (1, 0, "user", "How do I boil an egg? Mine always\ncrack in the pot."),
    (
        2,
        1,
        "assistant",
        "Sam wrote:\r\n\r\n> MINE always crack\r\n> in the pot.\r\n\r\nStart with cold water.",
    ),
    (
        3,
        2,
        "user",
        "> > How do I boil an egg?\n>\n>Start with cold water.\nThat worked. Thanks.",
    ),
    (4, 3, "assistant", "Prick the shell.\n  > How do I boil an egg?"),
    (5, 4, "user", "> A message that was lost.\n>> Prick the shell.\nWith a pin?"),
    (
        6,
        5,
        "user",
        "> Something long from another list altogether. Thanks.\nUnrelated.",
    ),
    (10, 0, "user", "Hello there."),
    (11, 1, "assistant", "> Hello there.\nFirst answer."),
    (12, 1, "assistant", "> Hello there.\nAnswer at the same time."),
    (13, 200, "user", "Hello there."),
    (14, 400, "assistant", "> Hello there.\nAnswer to the later copy."),
    (20, 0, "user", "Ping.\n> Pong."),
    (21, 0, "user", "Pong.\n> Ping."),
    (30, None, None, "Undated.\n> Ping."),
    (31, 0, "user", "> Undated."),
    (40, 0, "user", None),
    (50, 0, "user", LONG_TEXT),
    (51, 1, "assistant", "Too long.\n> " + LONG_TEXT.replace("\n", "\n> ")),
    (None, 9, "user", "No id."),
    *(
        (
            200 - step,
            step,
            "user",
            f"Step {step} of the chain.\n> Step {step - 1} of the chain.",
        )
        for step in range(11)
    ),
]


@pytest.fixture(scope="module")
def messages(cluster):
    start = datetime(2025, 1, 1)
    rows = [
        (
            message_id,
            None if minute is None else start + timedelta(minutes=minute),
            *rest,
        )
        for message_id, minute, *rest in MESSAGES
    ]
    conflicting_columns = dict.fromkeys(
        ["lines", "passages", "level", "turn", "content", "row"], lit("extra")
    )
    return make_df(cluster, SCHEMA, rows + rows[:3]).withColumns(conflicting_columns)


@pytest.fixture(scope="module")
def conversations(messages):
    return {
        (row.conversation_id, row.part): row
        for row in build_conversations(messages, turns_per_row=8).collect()
    }


def test_replies_are_threaded_under_quoted_messages(conversations):
    assert {
        key: [turn.message_id for turn in row.turns]
        for key, row in conversations.items()
    } == {
        (1, 0): [1, 2, 3],
        (4, 0): [1, 4, 5],
        (6, 0): [6],
        (10, 0): [10, 11],
        (12, 0): [10, 12],
        (13, 0): [13, 14],
        (20, 0): [20],
        (21, 0): [21],
        (30, 0): [30, 31],
        (40, 0): [40],
        (50, 0): [50, 51],
        (200, 0): list(range(200, 192, -1)),
        (200, 1): [192, 191, 190],
    }


def make_messages(spark, emails):
    """Build a messages DataFrame from (message ID, minute offset, text) tuples."""
    start = datetime(2025, 1, 1)
    rows = [
        (
            message_id,
            None if minute is None else start + timedelta(minutes=minute),
            "user",
            text,
        )
        for message_id, minute, text in emails
    ]
    return make_df(spark, SCHEMA, rows)


def test_interleaved_threads_with_shared_footer_are_not_merged(spark):
    # Synthetic test emails.
    notice = "This list is archived in public."
    signature = "Sent from my pocket telephone."
    footer = f"{notice} {signature}"
    emails = [
        (1, 0, f"Is the pool open? {footer}"),
        (2, 1, f"Who has the key? {footer}"),
        (3, 2, f"Until six. {footer}\n> Is the pool open? {footer}"),
        (4, 3, f"Lost a glove. {notice}"),
        (5, 4, f"Who has the key? {signature}"),
        (6, 5, f"Found a hat. {signature}"),
        (7, 6, f"The porter. {footer}\n> Who has the key? {footer}"),
    ]
    rows = build_conversations(make_messages(spark, emails)).collect()
    assert sorted([turn.message_id for turn in row.turns] for row in rows) == [
        [1, 3],
        [2, 7],
        [4],
        [5],
        [6],
    ]


def test_reply_links_match_brute_force_pairwise_comparison(cluster):
    # Synthetic emails drawn from a small sentence pool, to produce many duplicates, partial matches and ties.
    rng = Random(7)
    words = [f"w{i}" + "x" * rng.randrange(4) for i in range(150)]

    def sample_words():
        return rng.choices(
            words, [1 / rank**1.3 for rank in range(1, 151)], k=rng.randint(1, 5)
        )

    def format_body(levels):
        return "\n".join(
            ">" * level + ". ".join(sentences) + "."
            for level, sentences in enumerate(levels)
        )

    emails = [
        (
            message_id,
            rng.choice([None, *range(0, 300, 10)]),
            [sample_words(), sample_words(), sample_words()],
        )
        for message_id in range(150)
    ]
    expected = {}
    for message_id, minute, levels in emails:
        for level in (2, 1) if minute is not None else ():
            candidates = [
                (
                    sum(len(word) for word in levels[level] if word in unquoted_words),
                    -1 if parent_minute is None else parent_minute,
                    parent_id,
                )
                for parent_id, parent_minute, (unquoted_words, *_) in emails
                if parent_minute is None or parent_minute < minute
            ]
            if candidates and 2 * max(candidates)[0] >= sum(map(len, levels[level])):
                expected[message_id] = (message_id, max(candidates)[2], level)
    parsed_df = parse_messages(
        make_messages(
            cluster,
            [
                (message_id, minute, format_body(levels))
                for message_id, minute, levels in emails
            ],
        )
    )
    links_df = infer_reply_links(materialize(parsed_df)).select(
        "message_id", "parent_id", "level"
    )
    assert sorted(map(tuple, links_df.collect())) == sorted(expected.values())


def test_turns_exclude_quoted_text(conversations):
    assert conversations[1, 0].text == (
        "<|im_start|>user\nHow do I boil an egg? Mine always\ncrack in the pot.<|im_end|>\n"
        "<|im_start|>assistant\nStart with cold water.<|im_end|>\n"
        "<|im_start|>user\nThat worked. Thanks.<|im_end|>\n"
    )
    assert conversations[30, 0].turns == [(30, "unknown", "Undated."), (31, "user", "")]
    assert conversations[40, 0].turns == [(40, "user", "")]
    assert [turn.content for turn in conversations[50, 0].turns] == [
        LONG_TEXT,
        "Too long.",
    ]


def test_nested_quotes_are_parsed_without_python_udfs(messages):
    parsed_df = parse_messages(messages)
    assert [
        passage.level for passage in parsed_df.filter("message_id = 3").first().passages
    ] == [2, 1, 0, 0]
    assert "Python" not in get_physical_plan(parsed_df)


def test_empty_input_produces_no_conversations(spark):
    assert build_conversations(make_df(spark, SCHEMA, [])).collect() == []
