"""Test the built-in corpus queries against the sample tables."""

import hashlib
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from shelfcast.llm import queries, queries_sql
from shelfcast.llm.piece_codec import load_piece_model
from tests.brute_force import table
from tests.checks import assert_matches_sql, assert_rows_equal, to_pandas
from tests.llm.test_jaccard_join import brute_force
from tests.llm.texts import EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def docs(sample_dir):
    return table(sample_dir, "documents")


@pytest.fixture(scope="module")
def odd_corpus_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    texts = [*EDGE_CASE_TEXTS, " so\t\tand so " * 9]
    tables = {
        "documents": {"doc_id": range(len(texts)), "text": texts},
        "pages": {"page_id": range(len(texts)), "url": texts},
        "benchmark": {"item_id": [1, 2], "text": ["So and so, so and", None]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def hash_buckets(ids, n_buckets):
    return ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_buckets)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_passages, queries_sql.WORDS_LEFT_AFTER_REPEATS),
        (queries.url_verdicts, queries_sql.LONGEST_FITTING_URL_RULES),
        (queries.benchmark_contamination, queries_sql.CONTAINED_BENCHMARK_ITEMS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus_dir"])
def test_query_matches_reference_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_near_duplicates_match_brute_force(spark, sample_dir, docs):
    assert_rows_equal(
        queries.near_duplicate_classes(spark, sample_dir),
        brute_force(zip(docs.doc_id, docs.text)),
    )


def test_tokens_match_sentencepiece_library(spark, sample_dir, docs):
    reference_tokenizer = SentencePieceProcessor(model_proto=load_piece_model(spark))
    encoded_docs = [
        None if text is None else reference_tokenizer.encode(text) for text in docs.text
    ]
    expected = [
        (doc_id, token_ids, len(token_ids or []), True)
        for doc_id, token_ids in zip(docs.doc_id, encoded_docs)
    ]
    assert_rows_equal(queries.document_tokens(spark, sample_dir), expected)


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir, docs):
    result = to_pandas(queries.document_languages(spark, sample_dir)).merge(
        docs, validate="one_to_one"
    )
    assert len(result) == len(docs) and result.score.between(0, 1).all()
    assert result.held_out.equals(hash_buckets(result.doc_id, 4) == 2)
    test_set = result[result.held_out].dropna(subset=["text", "lang"])
    assert (test_set.lang_pred == test_set.lang).mean() > 0.97


def test_quality_accuracy_on_held_out_documents(spark, sample_dir, docs):
    result = to_pandas(queries.quality_scores(spark, sample_dir))
    assert (
        sorted(result.doc_id) == sorted(docs.doc_id)
        and result.score.between(0, 1).all()
    )
    assert result.held_out.equals(hash_buckets(result.doc_id, 3) == 1)
    test_set = (
        result[result.held_out]
        .merge(table(sample_dir, "labels"))
        .merge(docs)
        .dropna(subset=["text", "quality"])
    )
    assert (test_set.predicted == test_set.quality).mean() > 0.97


def test_all_pages_round_trip_through_archives(spark, sample_dir):
    pages = table(sample_dir, "pages").sort_values("page_id")
    payloads = {page.page_id: (page.html or "").encode() for page in pages.itertuples()}
    canonical_ids = {
        payload: page_id
        for page_id, payload in payloads.items()
        if len(payload) >= 1000
    }
    expected = []
    for page_id, payload in payloads.items():
        record_fields = (
            ("response", None)
            if canonical_ids.get(payload, page_id) == page_id
            else ("revisit", canonical_ids[payload])
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields)
        )
    result = queries.archived_pages(spark, sample_dir)
    assert_rows_equal(result.select(result.columns[:5]), expected)
