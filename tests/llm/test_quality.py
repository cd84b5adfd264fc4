"""Test that the quality classifier trains on a bounded sample and generalizes to held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import quality
from shelfcast.llm.quality import TrainingSettings, keep_good, train_quality_model
from shelfcast.runtime import create_local_dataframe
from tests.checks import assert_rows_equal
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents, random_text, random_words

LABEL_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def corpus():
    """Generate prose for even IDs and low-quality text (all caps, menus or one repeated word) for odd IDs."""
    rng = random.Random(6)
    spam_formatters = [
        lambda words: "!! ".join(words).upper(),
        " | ".join,
        lambda words: f"{words[0]} " * len(words),
    ]
    return [
        (
            doc_id,
            (rng.choice(spam_formatters) if doc_id % 2 else " ".join)(
                random_words(rng, rng.randint(20, 200))
            ),
        )
        for doc_id in range(400)
    ]


@pytest.fixture(scope="module")
def labels(spark):
    return create_local_dataframe(
        spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(200)], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(spark, corpus, labels):
    return train_quality_model(make_documents(spark, corpus), labels)


def test_classifies_held_out_texts(spark, corpus, model):
    long_doc = (1000, random_text(random.Random(7), 200_000))
    assert_rows_equal(
        keep_good(make_documents(spark, [*corpus[200:], long_doc]), model),
        [*corpus[200::2], long_doc],
    )


def test_scores_match_softmax_of_mean_embedding(spark, corpus, model):
    rows = corpus[:20] + list(enumerate(EDGE_CASE_TEXTS[3:], 20))
    for row in model.score(make_documents(spark, rows)).collect():
        buckets, weights = quality._build_feature_bag(
            pa.array([row.text]), model.training
        )
        exp_logits = np.exp(
            weights @ model.embeddings[buckets] @ model.output.astype(float)
        )
        assert (row.score, row.predicted) == (
            pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-4),
            row.score >= 0.5,
        )


def test_training_ignores_row_order_duplicates_and_invalid_labels(
    spark, corpus, labels, model
):
    noisy_rows = [*corpus[::-1], *corpus[:50], (None, "no id"), (900, None), (901, " ")]
    extra_labels = create_local_dataframe(
        spark,
        [(0, 1), (None, 0), (300, None), (302, 7), (900, 1), (901, 1), (999, 0)],
        LABEL_SCHEMA,
    )
    retrained_model = train_quality_model(
        make_documents(spark, noisy_rows, 5), labels.union(extra_labels)
    )
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


@pytest.mark.parametrize(
    "training", [TrainingSettings(max_rows=30), TrainingSettings(max_bytes=20_000)]
)
def test_sample_respects_limits_without_truncating_texts(
    spark, corpus, labels, training
):
    sample = quality._sample_labeled_texts(
        make_documents(spark, corpus).toDF("id", "text"),
        labels.toDF("id", "label"),
        training,
    )
    texts = sample["text"].to_pylist()
    assert (
        10 < len(texts) <= training.max_rows
        and len("".join(texts).encode()) <= training.max_bytes
    )
    assert set(texts) <= {text for _, text in corpus[:200]}


def test_model_without_training_data_rejects_only_null_or_blank_texts(spark, labels):
    docs = make_documents(spark, enumerate(EDGE_CASE_TEXTS))
    scored = train_quality_model(docs.limit(0), labels).score(docs)
    assert_rows_equal(
        scored.select("score", "predicted"),
        [(0.0, 0)] * 3 + [(0.5, 1)] * (len(EDGE_CASE_TEXTS) - 3),
    )


def test_training_collects_only_weights_to_driver(
    spark, corpus, labels, model, monkeypatch
):
    original_to_arrow = type(labels).toArrow
    collected_columns = []
    monkeypatch.setattr(
        type(labels),
        "toArrow",
        lambda df: collected_columns.extend(df.columns) or original_to_arrow(df),
    )
    spark_model = train_quality_model(make_documents(spark, corpus), labels)
    assert collected_columns == ["weights"]

    texts_df = make_documents(spark, corpus).toDF("id", "text")
    labels_df = labels.toDF("id", "label")
    sample = quality._sample_labeled_texts(texts_df, labels_df, model.training).sort_by(
        "place"
    )
    bags = [
        quality._build_feature_bag(pa.array([text]), model.training)
        for text in sample["text"].to_pylist()
    ]
    local_model = quality._fit_sgd(bags, sample["label"].to_pylist(), model.training)
    assert np.array_equal(
        spark_model.embeddings, local_model.embeddings
    ) and np.array_equal(spark_model.output, local_model.output)
