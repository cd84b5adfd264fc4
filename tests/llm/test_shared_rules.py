"""Test that every operator handles empty input and column name collisions. All rows are synthetic."""

import pytest

from shelfcast.llm.chat import format_chats, link_replies
from shelfcast.llm.decontamination import find_contamination
from shelfcast.llm.fingerprints import with_fingerprint
from shelfcast.llm.jaccard_join import similarity_classes
from shelfcast.llm.language_id import train_language_model
from shelfcast.llm.piece_codec import encode_texts, load_piece_model
from shelfcast.llm.quality import train_quality_model
from shelfcast.llm.substring_dedup import remove_repeats
from shelfcast.llm.url_filter import apply_url_rules
from shelfcast.runtime import create_local_dataframe
from tests.llm.texts import with_columns_named

SCHEMA = "doc_id bigint, text string, lang string, page_id bigint, url string, conv_id int, turn int, role string"
ROW = (1, "a few words", "en", 1, "http://a.test/", 1, 0, "user")
INTERNAL_COLUMN_NAMES = [
    "id",
    "row",
    "salt",
    "digest",
    "key",
    "message",
    "kept",
    "variant",
    "root",
    "level",
    "a.b",
    "a b",
]

OPERATORS = {
    "substring dedup": (remove_repeats, {"n_words": 3, "n_removed": 0}),
    "language id": (
        lambda df: train_language_model(df).identify(df),
        {"lang_pred": "en", "score": 1, "spans": [("en", 0, 11)]},
    ),
    "url filter": (
        lambda df: apply_url_rules(
            df, df.selectExpr("'test' AS host", "'/' AS path", "'block' AS verdict")
        ),
        {"host": "a.test", "path": "/", "rule": "test/", "verdict": "block"},
    ),
    "fingerprints": (with_fingerprint, {"fingerprint": None}),
    "jaccard join": (similarity_classes, {"class_id": 1, "n_links": 0}),
    "chat": (
        link_replies,
        {"message_key": None, "reply_to": None, "quote_level": None},
    ),
    "sentencepiece": (
        lambda df: encode_texts(df, load_piece_model(df.sparkSession)),
        {"token_ids": None, "n_tokens": 3, "round_trip": True},
    ),
    "quality": (
        lambda df: train_quality_model(
            df, df.selectExpr("doc_id", "1 AS quality")
        ).score(df),
        {"score": None, "predicted": 1},
    ),
    "decontamination": (
        lambda df: find_contamination(df, df.selectExpr("7 AS item_id", "text")),
        {"matches": [(7, 1)], "contaminated": True},
    ),
}
parametrize_operators = pytest.mark.parametrize(
    ("operator", "outputs"), OPERATORS.values(), ids=OPERATORS
)


@parametrize_operators
def test_overwrites_existing_output_columns_and_preserves_others(
    spark, operator, outputs
):
    df = with_columns_named(
        create_local_dataframe(spark, [ROW], SCHEMA), *INTERNAL_COLUMN_NAMES, *outputs
    )
    result = operator(df)
    (row,) = result.collect()
    assert result.columns == df.columns
    assert row[: -len(outputs)] == (*ROW, *INTERNAL_COLUMN_NAMES)
    for name, value in outputs.items():
        assert row[name] != name if value is None else row[name] == value


@parametrize_operators
def test_empty_input_returns_empty_result(spark, operator, outputs):
    df = create_local_dataframe(spark, [], SCHEMA)
    result = operator(df)
    assert (result.columns, result.collect()) == ([*df.columns, *outputs], [])


def test_format_chats_handles_extra_columns_and_empty_input(spark):
    df = with_columns_named(
        create_local_dataframe(spark, [ROW], SCHEMA),
        *INTERNAL_COLUMN_NAMES,
        "thread",
        "part",
        "transcript"
    )
    assert [row.transcript for row in format_chats(df).collect()] == [
        "<|user|>\na few words<|end|>\n"
    ]
    assert format_chats(df.limit(0)).collect() == []
