"""Test that each corpus pipeline stage removes only the bad data injected for it."""

import random

import pytest

import corpus_pipeline
from shelfcast.llm.piece_codec import decode_ids, load_piece_model
from shelfcast.runtime import create_local_dataframe
from tests.checks import assert_rows_equal
from tests.llm.texts import random_text, with_columns_named

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_rng = random.Random(16)
CLEAN_TEXTS = [random_text(_rng, 150) for _ in range(30)]
OWN_WORDS = random_text(_rng, 120) + " end"
ITEM = random_text(_rng, 15)
# Synthetic low-quality texts, exact and near duplicates, a repeated passage with and without unique text, and a leaked benchmark item.
INJECTED_TEXTS = [
    *(random_text(_rng, 80).upper().replace(" ", "!! ") for _ in range(10)),
    CLEAN_TEXTS[0],
    f"{CLEAN_TEXTS[1]} and more",
    f"{OWN_WORDS} {' '.join(CLEAN_TEXTS[2].split()[:60])}",
    " ".join(CLEAN_TEXTS[3].split()[:70]),
    f"{random_text(_rng, 100)} {ITEM} {random_text(_rng, 100)}",
    None,
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": (
            [
                (i, text, "xx", None, len(text or ""))
                for i, text in enumerate(CLEAN_TEXTS + INJECTED_TEXTS)
            ],
            DOCUMENT_SCHEMA,
        ),
        "labels": (
            [(doc_id, int(doc_id < 30)) for doc_id in range(15, 36)],
            "doc_id bigint, quality int",
        ),
        "benchmark": ([(1, ITEM)], "item_id bigint, text string"),
    }
    for name, table in tables.items():
        create_local_dataframe(spark, *table).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_only_clean_text_is_tokenized(spark, corpus_dir):
    result = decode_ids(corpus_pipeline.run(spark, corpus_dir), load_piece_model(spark))
    expected = [*enumerate(CLEAN_TEXTS), (42, OWN_WORDS)]
    assert_rows_equal(
        result.select("doc_id", "decoded", "n_chars"),
        [(doc_id, text, len(text)) for doc_id, text in expected],
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, corpus_dir, tmp_path, monkeypatch, capsys
):
    def run_with_filters(**predicates):
        stages = [
            (name, lambda _, docs, __, predicate=predicate: docs.where(predicate))
            for name, predicate in predicates.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        corpus_pipeline.main([corpus_dir, str(tmp_path)])

    failing_predicate = "boolean(raise_error('stopped at ' || doc_id))"
    with pytest.raises(Exception, match="stopped at"):
        run_with_filters(first="doc_id < 10", second=failing_predicate)
    run_with_filters(first=failing_predicate, second="doc_id > 6")
    report = [line.split() for line in capsys.readouterr().out.splitlines()]
    assert [(name, count) for name, count, _ in report] == [
        ("first", "10"),
        ("second", "3"),
    ]
    assert_rows_equal(
        spark.read.parquet(report[-1][-1]).select("doc_id"), [(7,), (8,), (9,)]
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_classifier", 3),
        ("jaccard_join", 4),
        ("substring_dedup", 5),
        ("decontamination", 5),
        ("sentencepiece", 5),
    ],
)
def test_stages_handle_edge_case_rows_extra_columns_and_empty_input(
    spark, corpus_dir, name, kept
):
    stage = dict(corpus_pipeline.STAGES)[name]
    long_text = random_text(random.Random(17), 200_000)
    rows = [
        (None,) * 5,
        (1, "", None, None, 0),
        *[(2, CLEAN_TEXTS[0], "xx", "a", 1)] * 2,
        (None, long_text, None, None, None),
    ]
    docs = with_columns_named(
        create_local_dataframe(spark, rows, DOCUMENT_SCHEMA),
        "score",
        "class_id",
        "n_words",
        "matches",
        "row",
    )
    result = stage(spark, docs, corpus_dir)
    assert [row.score for row in result.collect()] == ["score"] * kept
    assert name == "sentencepiece" or result.dtypes == docs.dtypes
    assert stage(spark, docs.limit(0), corpus_dir).collect() == []
