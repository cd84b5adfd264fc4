"""Predefined queries over a directory with the tables ``documents``, ``labels``, ``benchmark`` and ``pages``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    trim,
    zeroifnull,
)

from shelfcast.llm.capture_index import capture_histories
from shelfcast.llm.decontamination import find_contamination
from shelfcast.llm.jaccard_join import similarity_classes
from shelfcast.llm.language_id import train_language_model
from shelfcast.llm.piece_codec import encode_texts, load_piece_model
from shelfcast.llm.quality import train_quality_model
from shelfcast.llm.substring_dedup import remove_repeats
from shelfcast.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from shelfcast.llm.warc import write_archives
from shelfcast.runtime import (
    create_local_dataframe,
    new_work_folder,
    ensure_min_partitions,
)
from shelfcast.sources.tables import read_table

URL_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words of each document that duplicate an earlier 20-word passage, and hash the remaining words."""
    deduplicated = remove_repeats(_read_documents(spark, data_dir))
    single_spaced = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(single_spaced, 256).alias("kept_sha256")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and how many documents share 80% of its five-word shingles."""
    return similarity_classes(_read_documents(spark, data_dir)).drop("text")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to its text."""
    return encode_texts(_read_documents(spark, data_dir), load_piece_model(spark)).drop(
        "text"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(1, 3)
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and maximum containment."""
    contamination = find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "contaminated",
        col("matches.item_id").alias("item_ids"),
        zeroifnull(array_max("matches.containment")).alias("containment"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and its spans, holding out a quarter of the documents from training."""
    docs = _read_documents(spark, data_dir, "lang")
    held_out = _in_fold(2, 4)
    predictions = train_language_model(docs.where(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page. Pages that match no rule are allowed."""
    rules = create_local_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in the shared folder, and return the index that is read back from the archives."""
    archive_dir = new_work_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    index = capture_histories(spark, archive_dir)
    record_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return index.select(
        *record_columns, "url_key", "timestamp", "position", "capture_number"
    )


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return ensure_min_partitions(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "text", *extra_columns
        )
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in ``fold`` when split into ``n_folds`` folds by a hash of its id."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold
