"""Tests for quote parsing, reply linking and thread formatting. All messages are synthetic."""

import random

import pytest

from skyledger.llm.corpus import TABLE_SCHEMAS
from skyledger.llm.quote_parsing import parse_quotes
from skyledger.llm.threads import format_chats, link_replies
from tests.llm.corpora import generate_text, table, with_conflicting_columns

DISCUSSION = [
    (1, 0, "ann", "Shall we meet on Monday? The room is free all day."),
    (1, 1, "bob", "Ann wrote:\n> SHALL we meet\n> on Monday?\n\nMonday suits me."),
    (1, 2, "cat", "> The room is free all day.\nWhich room?"),
    (
        1,
        3,
        "ann",
        "> Ann wrote:\n> > Shall we meet on Monday?\n>\n> Monday suits me.\nGood.",
    ),
    (1, 4, "bob", ">> Which room?\n> A reply that got lost.\nThe blue one."),
    (1, 5, None, "> Words from elsewhere.\nThanks."),
    (2, 0, "dan", "Words from elsewhere."),
    (2, 1, "eve", "> Not yet said.\nOdd."),
    (2, 2, "dan", "Not yet said."),
]


def make_messages_df(spark, rows):
    return with_conflicting_columns(table(spark, rows, TABLE_SCHEMAS["conversations"]))


def get_parent_turns(linked_df):
    rows = linked_df.collect()
    turn_by_message = {row.message: row.turn for row in rows}
    return {
        (row.conv_id, row.turn): (turn_by_message.get(row.parent), row.quote_depth)
        for row in rows
    }


@pytest.fixture(scope="module")
def discussion(spark):
    return link_replies(make_messages_df(spark, DISCUSSION))


def test_strips_quotes_from_message_text(spark):
    expected = {
        "> a\nfirst\n\n> b\n\n\nsecond\n": "first\n\nsecond",
        "On Monday, Ann wrote:\r\n\r\n> a\r\nreply": "reply",
        "as she wrote:\nno quote > here \n": "as she wrote:\nno quote > here \n",
        "```\n>>> 1 + 1\n```\n> a": "```\n>>> 1 + 1\n```",
        "```\n> the fence never closes": "```",
        ">" * 50_000: "",
        None: "",
    }
    texts_df = table(
        spark, [(text, text) for text in expected], "given string, text string"
    )
    assert dict(parse_quotes(texts_df).drop("passages").collect()) == expected


def test_parses_many_code_blocks_without_truncation(spark):
    code = "```\n>>> 1 + 1\n```"
    texts_df = table(spark, [(f"{code}\n> a quote\n" * 30_000,)], "text string")
    assert parse_quotes(texts_df).first().text == "\n".join([code] * 30_000)


def test_replies_link_to_quoted_messages(discussion):
    assert get_parent_turns(discussion) == {
        (1, 0): (None, None),
        (1, 1): (0, 1),
        (1, 2): (0, 1),
        (1, 3): (1, 1),
        (1, 4): (2, 2),
        (1, 5): (4, None),
        (2, 0): (None, None),
        (2, 1): (0, None),
        (2, 2): (1, None),
    }


def test_chats_follow_reply_order_and_exclude_quotes(discussion):
    chats = (
        format_chats(discussion, "%s: %s|")
        .filter("conv_id = 1")
        .orderBy("thread")
        .collect()
    )
    assert [(chat.turns, chat.text) for chat in chats] == [
        ([0, 1, 3], f"ann: {DISCUSSION[0][3]}|bob: Monday suits me.|ann: Good.|"),
        ([2, 4, 5], "cat: Which room?|bob: The blue one.|unknown: Thanks.|"),
    ]


def test_reconstructs_deep_reply_tree_and_splits_long_threads(spark):
    rng = random.Random(1)
    texts = [generate_text(turn, 12) for turn in range(300)]
    parents = {
        turn: rng.randrange(turn) if turn > 100 else turn - 1 for turn in range(1, 300)
    }
    rows = [
        (1, turn, "user", f"> {texts[parent]}\n{texts[turn]}")
        for turn, parent in parents.items()
    ]
    linked_df = link_replies(make_messages_df(spark, [(1, 0, "user", texts[0]), *rows]))
    assert {
        turn: parent
        for (_, turn), (parent, _) in get_parent_turns(linked_df).items()
        if turn
    } == parents
    chats = (
        format_chats(linked_df, turns_per_chat=40).orderBy("thread", "part").collect()
    )
    assert sorted(turn for chat in chats for turn in chat.turns) == list(range(300))
    assert all(
        [parents[turn] for turn in chat.turns[1:]] == chat.turns[:-1] for chat in chats
    )
    assert chats[1].turns == list(range(40, 80))


def test_handles_nulls_ties_and_duplicate_rows(spark):
    long_text = "\n".join(generate_text(line, 5) for line in range(20_000))
    reply = (None, 1, "b", f"> {generate_text(7, 5)}")
    rows = [(None, None, None, None), (None, 1, "a", long_text), reply, reply]
    (chat,) = format_chats(
        link_replies(make_messages_df(spark, rows)), "%s:%s|"
    ).collect()
    assert (chat.conv_id, chat.turns, chat.n_quoting) == (None, [None, 1, 1], 1)
    assert chat.text == f"unknown:|a:{long_text}|b:|"


def test_empty_input_returns_no_rows(spark):
    assert format_chats(link_replies(make_messages_df(spark, []))).collect() == []
