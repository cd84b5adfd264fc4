"""Tests for linking replies by their quoted text. All messages and names are synthetic."""

from shelfcast.llm.chat import format_chats, link_replies
from shelfcast.runtime import create_local_dataframe

MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
THREAD = [
    (1, 0, "user", "Which oven is best\nfor flat bread?\n\nThanks"),
    (
        1,
        1,
        "assistant",
        "Kim wrote:\r\n\r\n> WHICH oven is   best for\r\n> flat bread?\r\n\r\nA stone one.\n\nThanks",
    ),
    (
        1,
        2,
        "user",
        " > > for flat bread?\n > A stone one.\nHow hot? 2 > 1\n>\n> Thanks\n    Welcome.",
    ),
    (1, 3, "critic", ">Which oven is best\n\n> Thanks\nNone."),
    (1, 4, "user", "> something never said\n>> How hot? 2 > 1\nVery."),
    (1, 5, "user", "> Said only later.\nOdd."),
    (1, 6, "user", "Said only later."),
    (2, 7, "user", "> A stone one.\nWrong thread."),
]


def test_links_replies_and_strips_quotes(spark, many_ranges):
    actual = sorted(
        link_replies(create_local_dataframe(spark, THREAD, MESSAGE_SCHEMA)).collect()
    )
    turn_by_key = {row.message_key: row.turn for row in actual}
    assert [
        (turn_by_key.get(row.reply_to), row.quote_level, row.text) for row in actual
    ] == [
        (None, None, THREAD[0][3]),
        (0, 1, "A stone one.\n\nThanks"),
        (1, 1, "How hot? 2 > 1\n    Welcome."),
        (0, 1, "None."),
        (2, 2, "Very."),
        (None, None, "Odd."),
        (None, None, "Said only later."),
        (None, None, "Wrong thread."),
    ]


def test_first_reply_continues_chat_and_later_replies_start_new_chats(spark):
    actual = format_chats(
        create_local_dataframe(spark, THREAD, MESSAGE_SCHEMA), template="%s: %s|"
    ).collect()
    chats = {tuple(turn.sent for turn in row.turns): row.transcript for row in actual}
    assert sorted(chats) == [(0, 1, 2, 4), (3,), (5,), (6,), (7,)]
    assert chats[3,] == "critic: None.|" and chats[0, 1, 2, 4].endswith(
        "Welcome.|user: Very.|"
    )


def test_splits_long_thread_of_identical_messages_into_ordered_parts(
    spark, many_ranges
):
    messages_df = spark.range(300).selectExpr(
        "1 AS conv_id", "id AS turn", "'user' AS role", "'> Me too\nMe too' AS text"
    )
    actual = sorted(format_chats(messages_df, turns_per_part=128).collect())
    assert [(row.chat_key, row.part) for row in actual] == [
        (actual[0].chat_key, part) for part in range(3)
    ]
    assert [turn for row in actual for turn in row.turns] == [
        (turn, "user", "Me too") for turn in range(300)
    ]


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "\n".join(f"line {i}" for i in range(20_000))
    reply = (None, 1, None, "> " + long_text.replace("\n", "\n> ") + "\nToo long.")
    rows = [
        (None, None, "user", long_text),
        reply,
        reply,
        (3, 1, "a", "Hi"),
        (3, 1, "b", "> Hi"),
        (4, 0, "user", None),
    ]
    chats = [
        row.turns
        for row in format_chats(
            create_local_dataframe(spark, rows, MESSAGE_SCHEMA)
        ).collect()
    ]
    expected = [[(None, "user", long_text), (1, "unknown", "Too long.")]]
    expected += [[(1, "a", "Hi")], [(1, "b", "")], [(0, "user", "")]]
    assert len(chats) == len(expected) and all(chat in chats for chat in expected)
