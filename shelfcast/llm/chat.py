"""Turning messages that quote one another, as in mail and forums, into chats, in plain DataFrame operations.

Each message is parsed into passages with their quote level. Normalised passages are hashed, quoted
ones are joined to the messages that first said them, and the links give the order of replies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    flatten,
    floor,
    format_string,
    inline,
    length,
    lit,
    lower,
    ltrim,
    md5,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from shelfcast.functions.nested import make_struct
from shelfcast.llm.frames import restore_input_rows
from shelfcast.llm.sweep import with_running_aggregates
from shelfcast.runtime import checkpoint_rows

TURN_TEMPLATE = "<|%s|>\n%s<|end|>\n"
TURNS_PER_PART = 128

_QUOTE_MARKER_PATTERN = r"(?dm)(?:^|\G)[ \t]*+>"
# Neighbouring lines that are not blank and have the same quote marks.
_PARAGRAPH_PATTERN = r"(?dm)^(>*+)[ \t]*+\S.*+(?:\n\1(?!>)[ \t]*+\S.*+)*+"
# A quoted line, with the line that introduces it, such as "On Monday, Kim wrote:".
_QUOTED_LINE_PATTERN = r"(?dm)^(?:.*+(?<=wrote:)\n++)?>.*+\n?"


def link_replies(
    messages: DataFrame,
    thread_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Take the quotes out of each text, and add ``message_key``, ``reply_to`` and ``quote_level``.

    A quoted paragraph or line is traced to the latest earlier message of the thread that has it as
    its own words, whatever the case, spacing or wrapping. A message replies to the one that it quotes
    at the lowest level, then at the greatest length, then the latest. ``reply_to`` is that message's
    key, or null if no quote can be traced.

    Rows equal in thread, order, role and text are one message. Null is a thread like any other, a
    null order comes first, and messages with the same order never answer each other. A null text
    becomes empty.
    """
    rows = _parse_messages(
        messages.select(
            thread_col, order_col, role_col, text_col, struct("*").alias("row")
        )
    )
    linked = rows.join(_find_parent_links(rows).drop("sent"), "message", "left")
    keys = {"message_key": F.hex("message"), "reply_to": F.hex("parent")}
    return restore_input_rows(
        linked, **{text_col: col("text")}, **keys, quote_level=col("level")
    )


def format_chats(
    messages: DataFrame,
    template: str = TURN_TEMPLATE,
    turns_per_part: int = TURNS_PER_PART,
    thread_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """The chains of replies that ``link_replies`` finds, as chats without quotes.

    A message continues its parent's chat if it is the first reply; any other begins a chat. So every
    message is in exactly one. A row has the ``thread``, the ``chat_key`` (that of its first message), the
    ``turns`` (``sent``, ``role``, ``text``) and their ``transcript``, in which ``template`` takes each role
    and text. A long chat fills several rows, numbered by ``part``.

    A null role is written as ``unknown``. A hash decides between equally early replies. Other input
    columns are left out, and odd rows are treated as in ``link_replies``.
    """
    rows = _parse_messages(messages.select(thread_col, order_col, role_col, text_col))
    first_replies = (
        _find_parent_links(rows)
        .groupBy("parent")
        .agg(F.min(struct("sent", "message"))["message"].alias("message"))
    )
    turn = struct("sent", coalesce("role", lit("unknown")).alias("role"), "text")
    turns = rows.select("message", "thread", turn.alias("turn"))
    placed = turns.join(
        _compute_chain_positions(first_replies), "message", "left"
    ).fillna({"position": 0})
    parts = placed.groupBy(
        "thread",
        F.hex(coalesce("head", "message")).alias("chat_key"),
        floor(col("position") / turns_per_part).alias("part"),
    ).agg(sort_array(collect_list(struct("position", "turn")))["turn"].alias("turns"))
    written = transform(
        "turns", lambda turn: format_string(template, turn["role"], turn["text"])
    )
    return parts.withColumn("transcript", array_join(written, ""))


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Each message once, with a key, its own words as ``text``, and its ``passages``. Quotes go no further as text.

    The first four columns are the thread, the order, the role and the text.
    """
    named = messages.toDF("thread", "sent", "role", "text", *messages.columns[4:])
    key = unhex(
        md5(to_json(struct("thread", col("sent").cast("string"), "role", md5("text"))))
    )
    tidy = regexp_replace(
        replace(coalesce("text", lit("")), lit("\r\n"), lit("\n")),
        _QUOTE_MARKER_PATTERN,
        ">",
    )
    own_words = btrim(regexp_replace("text", _QUOTED_LINE_PATTERN, ""), lit("\n"))
    passages = flatten(
        transform(
            regexp_extract_all("text", lit(_PARAGRAPH_PATTERN), 0), _extract_passages
        )
    )
    parsed = named.withColumns({"message": key, "text": tidy}).withColumns(
        {"text": own_words, "passages": passages}
    )
    return checkpoint_rows(parsed.dropDuplicates(["message"]))


def _extract_passages(paragraph: Column) -> Column:
    """Hash, quote level and length of a paragraph and of each of its lines, since a reply may rewrap or trim."""
    level = length(regexp_extract(paragraph, "^>*", 0))
    lines = transform(
        split(regexp_replace(lower(paragraph), r"[ \t]{2,}+|\t", " "), "\n"),
        lambda line: rtrim(ltrim(line, lit("> "))),
    )

    def described(parts: Column) -> Column:
        units = array_union(parts["lines"], array(array_join(parts["lines"], " ")))
        return transform(
            units,
            lambda unit: make_struct(
                passage=xxhash64("thread", unit),
                level=parts["level"],
                length=length(unit),
            ),
        )

    # Passed as the argument of a lambda, the lines are computed once however often they are used.
    return transform(array(make_struct(level=level, lines=lines)), described)[0]


def _find_parent_links(rows: DataFrame) -> DataFrame:
    """The ``parent`` of each message that has one, and the ``level`` at which it is quoted.

    Quotes are merged with originals in sorted order and take the last one before them, so a passage
    that everyone says and quotes yields one row per quote, not one per pair.
    """
    passages = rows.select("sent", "message", inline("passages")).withColumn(
        "is_own", col("level") == 0
    )
    said = when(col("is_own"), struct("passage", "sent", "message"))
    swept = with_running_aggregates(
        passages, ["passage", "sent", "is_own", "message"], F.max, {"source": said}
    )
    traced = swept.where("NOT is_own AND source.passage = passage")
    evidence = traced.groupBy(
        "message",
        "sent",
        "level",
        col("source.sent").alias("parent_sent"),
        col("source.message").alias("parent"),
    ).agg(F.sum("length").alias("length"))
    best = F.max(
        struct(-col("level"), "length", "parent_sent", "parent", "level")
    ).alias("best")
    return (
        evidence.groupBy("message", "sent")
        .agg(best)
        .select("message", "sent", "best.parent", "best.level")
    )


def _compute_chain_positions(links: DataFrame) -> DataFrame:
    """The ``head`` of each linked message's chain and its ``position`` in it. Every pass doubles the reach."""
    reached = checkpoint_rows(
        links.selectExpr(
            "message", "parent AS head", "1L AS position", "false AS is_done"
        )
    )
    while not reached.where("NOT is_done").isEmpty():
        onward = reached.toDF("head", "next_head", "next_position", "next_is_done")
        jumped = (
            reached.where("NOT is_done")
            .join(onward, "head", "left")
            .selectExpr(
                "message",
                "coalesce(next_head, head) AS head",
                "position + zeroifnull(next_position) AS position",
                "coalesce(next_is_done, true) AS is_done",
            )
        )
        reached = checkpoint_rows(reached.where("is_done").unionByName(jumped))
    return reached.drop("is_done")
