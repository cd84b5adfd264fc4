"""A quality classifier on subword embeddings (Joulin et al., "Bag of tricks for efficient text classification").

Words, character n-grams and word bigrams are hashed to learned embeddings. A text is represented by
its mean embedding, and a softmax layer classifies it as good or poor. Both layers are trained on an
executor by stochastic gradient descent over a bounded sample; scoring is a projection over all rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, octet_length, struct, xxhash64

from shelfcast.llm.arrays import segment_sums
from shelfcast.llm.frames import Columns, with_computed_columns
from shelfcast.llm.subwords import Subwords
from shelfcast.llm.words import Words
from shelfcast.runtime import checkpoint_rows, distribute_library

_PIECE_BYTES = 1 << 16


@dataclass(frozen=True)
class TrainingSettings:
    """Model and training hyperparameters.

    ``max_rows`` and ``max_bytes`` limit the sample of labelled texts, which is selected by id hash and
    is the only data the training process holds in memory. A small sample is trained for more than
    ``epochs`` epochs, until ``min_steps`` is reached. A word has many character n-grams but only one
    word bigram, so the bigram is weighted by ``pair_weight`` in the mean.
    """

    max_rows: int = 4000
    max_bytes: int = 16 << 20
    gram_lengths: tuple[int, ...] = (2, 3, 4)
    bucket_bits: int = 18
    pair_bits: int = 16
    pair_weight: int = 5
    dimensions: int = 8
    epochs: int = 4
    min_steps: int = 4000
    learning_rate: float = 0.2
    seed: int = 12345

    def features(self, words: pa.Array) -> Subwords:
        return Subwords.of(words, self.gram_lengths, self.bucket_bits)

    def pair_features(self, words: Words) -> np.ndarray:
        """Return the bucket of the bigram ending at each word. Bigram buckets follow the subword buckets.

        A bigram's hash is the difference of its word hashes, so all doubled words share a bucket and
        repetition is learned independently of the word. First words share another, which encodes text length.
        """
        hashes = words.hashes()
        buckets = (hashes - np.roll(hashes, 1) >> 64 - self.pair_bits).astype(np.intp)
        buckets[words.offsets[:-1][words.counts > 0]] = 1
        return buckets + (1 << self.bucket_bits)


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier: one embedding per bucket and a softmax layer with columns for poor and good."""

    training: TrainingSettings
    embeddings: np.ndarray
    output: np.ndarray

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score``, the probability that a text is good, and ``predicted``, 1 if the score is at least 0.5.

        A null, empty or blank text scores 0. Each row is scored independently.
        """
        # Mean pooling and the output layer are both linear, so one scalar per bucket gives the same log-odds.
        log_odds = docs.sparkSession.sparkContext.broadcast(
            self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        )
        score_fn = partial(_score_chunk, self.training, log_odds)
        return with_computed_columns(
            docs, col(text_col), score_fn, "score double, predicted int"
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    training: TrainingSettings = TrainingSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Train a classifier on the texts whose id is labelled 1 (good) or 0 (poor) in ``labels``.

    Other labels, null ids and texts without words are ignored, and duplicate rows count once.
    With no training data, every text with words scores 0.5. The model does not depend on the
    order or partitioning of the input.
    """
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    int_labels = labels.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    )
    distribute_library(docs.sparkSession)
    weight_chunks = _sample_labeled_texts(
        texts,
        int_labels,
        training,
        lambda df: df.repartition(1).mapInArrow(
            partial(_train_partition, training), "weights binary"
        ),
    )
    if not weight_chunks.num_rows:
        return _fit_sgd([], [], training)
    weights = np.concatenate(
        [
            np.frombuffer(chunk.as_buffer(), np.float32)
            for chunk in weight_chunks["weights"]
        ]
    )
    output, embeddings = np.split(weights, [2 * training.dimensions])
    return QualityModel(
        training, embeddings.reshape(-1, training.dimensions), output.reshape(-1, 2)
    )


def keep_good(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Filter to the rows that the model predicts to be good, leaving their columns unchanged."""
    rows = docs.select(struct("*").alias("row"), col(text_col).alias("text"))
    return model.score(rows).where("predicted = 1").select("row.*")


def _sample_labeled_texts(
    texts: DataFrame,
    labels: DataFrame,
    training: TrainingSettings,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> pa.Table:
    """Collect a sample of untruncated labelled texts within the ``max_rows`` and ``max_bytes`` limits.

    If ``transform`` is given, it is applied to the sample in Spark and only its result is collected.
    Texts are sampled by id, and at most ``max_rows`` ids are broadcast.
    """
    valid_labels = (
        labels.where("label IN (0, 1)")
        .distinct()
        .join(texts.select("id").distinct(), "id")
    )
    sampled_labels = valid_labels.orderBy(
        xxhash64("id", lit(training.seed)), "label"
    ).limit(training.max_rows)
    valid_texts = texts.where(
        col("text").rlike(r"\S") & (octet_length("text") <= training.max_bytes)
    )
    joined = valid_texts.join(broadcast(sampled_labels), "id").distinct()
    labelled = checkpoint_rows(
        joined.withColumn("place", xxhash64("id", "label", "text"))
    )

    # Collect the sizes first, so that no process ever holds more than max_bytes of text.
    sizes = (
        labelled.select("place", octet_length("text"))
        .orderBy("place")
        .limit(training.max_rows)
        .collect()
    )
    count = np.searchsorted(
        np.cumsum([size for _, size in sizes]), training.max_bytes, "right"
    )
    in_sample = col("place") <= sizes[count - 1].place if count else lit(False)
    sample = labelled.where(in_sample)
    return (transform(sample) if transform else sample).toArrow()


def _train_partition(
    training: TrainingSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train on a sample and yield the softmax weights, then the embeddings in chunks. Yield nothing if it is empty.

    A text's features take several times its size, and a process retains that memory long after freeing them.
    """
    if not (non_empty_batches := [batch for batch in batches if batch.num_rows]):
        return
    sample = pa.Table.from_batches(non_empty_batches)
    order = np.argsort(sample["place"].to_numpy(), kind="stable")
    bags = [
        _build_feature_bag(sample["text"][row : row + 1].combine_chunks(), training)
        for row in order
    ]
    model = _fit_sgd(bags, sample["label"].take(order).to_pylist(), training)
    for chunk in (
        model.output,
        *np.array_split(model.embeddings, 1 + model.embeddings.nbytes // _PIECE_BYTES),
    ):
        yield pa.record_batch({"weights": [chunk.tobytes()]})


def _build_feature_bag(
    text: pa.Array, training: TrainingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature buckets of one text and their relative frequencies."""
    words = Words.of(text)
    vocabulary, vocab_indices = words.distinct()
    features, counts = training.features(vocabulary).bag(np.bincount(vocab_indices))
    buckets, bucket_indices = np.unique(
        np.append(features, training.pair_features(words)), return_inverse=True
    )
    counts = np.append(counts, np.full(len(vocab_indices), training.pair_weight))
    return buckets.astype(np.int32), (
        np.bincount(bucket_indices, counts) / counts.sum()
    ).astype(np.float32)


def _fit_sgd(
    bags: list[tuple[np.ndarray, np.ndarray]],
    labels: list[int],
    training: TrainingSettings,
) -> QualityModel:
    """Minimise cross-entropy by SGD, one text per step, with a learning rate that decays linearly to zero."""
    rng = np.random.default_rng(training.seed)
    embeddings = np.zeros(
        (2**training.bucket_bits + 2**training.pair_bits, training.dimensions),
        np.float32,
    )
    output = rng.normal(
        0, training.dimensions**-0.5, (training.dimensions, 2)
    ).astype(np.float32)
    epochs = max(training.epochs, math.ceil(training.min_steps / max(len(bags), 1)))
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for step, row in enumerate(order):
        learning_rate = training.learning_rate * (1 - step / len(order))
        buckets, freqs = bags[row]
        vectors = embeddings.take(buckets, axis=0)
        mean = freqs @ vectors
        logits = mean @ output
        error = np.exp(logits - np.logaddexp(*logits))
        error[labels[row]] -= 1
        # Divide by the squared norm of the frequencies so the update to the mean is independent of text length.
        embeddings[buckets] = vectors - np.outer(
            freqs * (learning_rate / (freqs @ freqs)), output @ error
        )
        output -= learning_rate * np.outer(mean, error) / (1 + mean @ mean)
    return QualityModel(training, embeddings, output)


def _score_chunk(
    training: TrainingSettings, log_odds: Broadcast, texts: pa.Array
) -> Columns:
    words = Words.of(texts)
    vocabulary, vocab_indices = words.distinct()
    features = training.features(vocabulary)
    weights = log_odds.value
    word_totals = features.word_totals(weights[: features.size])[vocab_indices]
    word_totals += training.pair_weight * weights[training.pair_features(words)]
    text_totals = segment_sums(word_totals, words.offsets, np.float64)
    n_features = (
        segment_sums(features.word_sizes()[vocab_indices], words.offsets)
        + training.pair_weight * words.counts
    )
    scores = np.where(
        n_features > 0,
        0.5 + 0.5 * np.tanh(text_totals / np.maximum(n_features, 1) / 2),
        0,
    )
    return scores, scores >= 0.5
