"""Tests for language identification on synthetic languages, two of which share a script."""

import itertools
import random

import numpy as np
import pytest

from shelfcast.llm.arrays import lengths_to_offsets
from shelfcast.llm.language_id import train_language_model, viterbi
from shelfcast.runtime import TooLargeError, create_local_dataframe
from tests.checks import assert_rows_equal
from tests.llm.texts import make_documents, random_text

LANGUAGES = {
    "north": ["sk", "hal", "vik", "on", "ø", "ter"],
    "south": ["ña", "lo", "on", "que", "mi", "ter"],
    "east": ["да", "но", "ст", "ий"],
    "isles": ["か", "の", "山", "す"],
}
TRAINING_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(8)
    rows = [
        (lang, random_text(rng, 80, LANGUAGES[lang]))
        for lang in ["north", *LANGUAGES]
        for _ in range(20)
    ]
    return create_local_dataframe(
        spark,
        [*rows, (None, "да"), ("north", None), ("digits", "123")],
        TRAINING_SCHEMA,
    ).repartition(3)


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(training)


def identify_languages(spark, model, texts):
    return sorted(model.identify(make_documents(spark, enumerate(texts))).collect())


def test_identifies_language_of_held_out_texts(spark, model):
    rng = random.Random(9)
    cases = [(lang, size) for lang in LANGUAGES for size in (8, 30, 300)] + [
        ("south", 50_000)
    ]
    actual = identify_languages(
        spark,
        model,
        [random_text(rng, size, LANGUAGES[lang]).title() for lang, size in cases],
    )
    assert [row.lang_pred for row in actual] == [lang for lang, _ in cases]
    assert all(
        0.95 < row.score <= 1 and row.spans == [(row.lang_pred, 0, len(row.text))]
        for row in actual
    )
    assert (
        sorted(model.languages) == sorted(LANGUAGES) and model.languages[0] == "north"
    )


def test_creates_span_for_quotation_but_not_loanword(spark, model):
    north = "Skhal 🙂 øvik, halsk vikø. " * 6
    south = "Ñalo quemi, loña mique! " * 3
    texts = [north + south + north, f"{north}lo {north}", f"{north}да"]
    quotation_row, loanword_row, mixed_script_row = identify_languages(
        spark, model, texts
    )
    north_end = len(north)
    south_end = len(north + south)
    assert quotation_row.spans == [
        ("north", 0, north_end),
        ("south", north_end, south_end),
        ("north", south_end, south_end + north_end),
    ]
    assert (quotation_row.lang_pred, quotation_row.score) == (
        "north",
        pytest.approx(0.8),
    )
    assert len(loanword_row.spans) == 1
    assert mixed_script_row.spans == [
        ("north", 0, north_end),
        ("east", north_end, north_end + 2),
    ]


def test_handles_texts_without_letters_or_in_unknown_script(spark, model):
    *no_letter_rows, unknown_script_row = identify_languages(
        spark, model, [None, "", " ", "12 + 3 = 🙂", "\u0301", None, "ελληνικά"]
    )
    assert [row[2:] for row in no_letter_rows] == [("und", 0.0, [])] * 6
    assert (
        unknown_script_row.lang_pred == "north" and 0 < unknown_script_row.score < 0.6
    )


def test_model_trained_on_empty_input_predicts_undetermined(spark, training):
    actual_df = train_language_model(training.limit(0)).identify(
        make_documents(spark, [(1, "skhal")])
    )
    assert_rows_equal(actual_df, [(1, "skhal", "und", 0.0, [])])


def test_rejects_too_many_languages(training):
    with pytest.raises(TooLargeError, match="too many languages"):
        train_language_model(training, max_languages=3)


@pytest.mark.parametrize("penalty", [0, 0.7, 3])
def test_viterbi_matches_exhaustive_search(penalty):
    offsets = lengths_to_offsets([3, 0, 6, 1, 6, 5, 0])
    scores = np.random.default_rng(0).normal(size=(offsets[-1], 3))
    labels = viterbi(scores, offsets, penalty)
    for start, end in zip(offsets, offsets[1:]):
        path_scores = {
            path: scores[range(start, end), path].sum()
            - penalty * np.count_nonzero(np.diff(path))
            for path in itertools.product(range(3), repeat=end - start)
        }
        assert tuple(labels[start:end]) == max(path_scores, key=path_scores.get)
