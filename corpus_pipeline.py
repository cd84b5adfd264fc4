"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination and tokenization.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.jaccard_join import drop_near_duplicates
from shelfcast.llm.piece_codec import encode_texts, load_piece_model
from shelfcast.llm.quality import keep_good, train_quality_model
from shelfcast.llm.substring_dedup import drop_duplicate_substrings
from shelfcast.runtime import new_work_folder, ensure_min_partitions
from shelfcast.sources.parts import PartFolder
from shelfcast.sources.tables import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labeled documents and drop low-quality, null and blank texts."""
    return keep_good(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, exact duplicates and repeated rows, keeping the lowest id in each group."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages of 20+ words, drop documents left empty, and recompute ``n_chars``."""
    return drop_duplicate_substrings(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids: null for null text, an empty array for empty text."""
    return encode_texts(docs, load_piece_model(spark)).drop("text")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("jaccard_join", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each output in ``folder`` for the next stage to read.

    ``folder`` defaults to a new directory in the shared folder. Rerunning with the same one resumes after
    the last completed stage and ignores partial output from a failed stage. Use a new folder for new data.
    """
    checkpoints = PartFolder(spark, folder or new_work_folder(spark, "corpus"))
    docs = ensure_min_partitions(read_table(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        path = checkpoints.find(name) or checkpoints.write_once(
            name, stage(spark, docs, sf_dir).write.parquet
        )
        docs = spark.read.parquet(path)
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Clean and tokenize a corpus, then list how many documents each stage kept and where they are."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir",
        help="the folder with the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument(
        "folder", help="where the result of each stage is stored; reuse it to resume"
    )
    options = parser.parse_args(arguments)
    spark = SparkSession.builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
    ).getOrCreate()
    run(spark, options.data_dir, options.folder)
    paths = PartFolder(spark, options.folder).finished()
    for name, _ in STAGES:
        print(
            f"{name:<20} {spark.read.parquet(paths[name]).count():>15,}  {paths[name]}"
        )


if __name__ == "__main__":
    main()
