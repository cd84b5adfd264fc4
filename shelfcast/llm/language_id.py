"""Language identification with detection of language switches within a text.

A word's scripts determine its candidate languages, which are scored with naive Bayes over character
n-grams. The Viterbi algorithm then labels all words in a text jointly, with a penalty per language
switch so that loanwords are ignored while quotations are detected.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    owners,
    run_offsets,
    segment_sums,
)
from shelfcast.llm.frames import Columns, chunk_bounds, with_computed_columns
from shelfcast.llm.subwords import Subwords
from shelfcast.llm.words import Words
from shelfcast.runtime import collect_at_most, distribute_library

UNDETERMINED = "und"
SWITCH_PENALTY = 15.0
MAX_LANGUAGES = 250

MIN_SCRIPT_SHARE = 0.02
"""Minimum fraction of a language's words that must use a script for it to count as one of that language's scripts."""

# The main Unicode blocks of each script. All other letters are treated as one additional script.
_SCRIPTS = {
    "Latin": [(0x41, 0x2AF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Sinhala": [(0xD80, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Lao": [(0xE80, 0xEFF)],
    "Tibetan": [(0xF00, 0xFFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# The space, modifier letters and combining accents, which belong to no script.
_SCRIPT_NEUTRAL_RANGES = [(0x20, 0x20), (0x2B0, 0x36F)]

_NGRAM_LENGTHS = (1, 2, 3, 4)
_BUCKET_BITS = 17
_NUM_BUCKETS = 1 << _BUCKET_BITS
_SCRIPT_BITS = np.arange(len(_SCRIPTS) + 1, dtype=np.uint32)
# Each language's count vector holds bucket counts followed by script counts, and is aggregated in slices.
_SLICE_SIZE = 2048
_COUNTS_SCHEMA = "lang string, slice int, counts array<bigint>"
_CHUNK_BYTES = 3 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Log priors, script bitmasks and bucket log probabilities per language, ordered by descending frequency."""

    languages: list[str]
    priors: np.ndarray
    scripts: np.ndarray
    weights: np.ndarray

    def identify(
        self, docs: DataFrame, text_col: str = "text", penalty: float = SWITCH_PENALTY
    ) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``spans``, which segments the text by language using code point offsets.

        The prediction is the language with the most letters, with ties going to the one more frequent in
        training. The score is its fraction of the letters times the probability that its words are in that
        language. A text in an unknown script is still assigned a known language.

        A text that is null or has no letters gets ``und``, score 0 and no spans, as does every text
        if the model is empty. Each row is classified independently.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        ddl = "lang_pred string, score double, spans array<struct<lang: string, start: int, end: int>>"
        max_chunk_bytes = _CHUNK_BYTES // (1 + len(self.languages) // 8)
        return with_computed_columns(
            docs,
            col(text_col),
            partial(_identify_chunk, broadcast_model, penalty),
            ddl,
            max_chunk_bytes,
        )

    def word_scores(self, features: Subwords, penalty: float) -> np.ndarray:
        """Return a word-by-language score matrix; a language ruled out by script costs more than two switches."""
        # Normalise by the number of n-gram lengths, since overlapping n-grams count each letter several times.
        scores = np.column_stack(
            [features.word_totals(weights) for weights in self.weights]
        ) / len(_NGRAM_LENGTHS)
        shared_scripts = np.bitwise_count(
            _compute_script_masks(features)[:, None] & self.scripts
        )
        is_candidate = shared_scripts == shared_scripts.max(axis=1, keepdims=True)
        best_scores = np.where(is_candidate, scores, -np.inf).max(axis=1, keepdims=True)
        return np.where(
            is_candidate,
            (scores - best_scores) * (shared_scripts > 0),
            -2 * penalty - 1,
        )


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Train a model from per-language n-gram and script counts, ignoring rows with a null text or language.

    Tasks accumulate counts in fixed-size arrays, so model size depends only on the number of
    languages. Raises ``TooLargeError`` if there are more than ``max_languages``.
    """
    distribute_library(docs.sparkSession)
    labelled_df = (
        docs.select(col(lang_col).cast("string"), text_col)
        .toDF("lang", "text")
        .dropna()
    )
    totals_df = (
        labelled_df.mapInArrow(_count, _COUNTS_SCHEMA)
        .repartition("lang", "slice")
        .mapInArrow(_sum_counts, _COUNTS_SCHEMA)
    )
    slices = collect_at_most(
        totals_df,
        max_languages * (_NUM_BUCKETS // _SLICE_SIZE + 1),
        "slices of counts: too many languages",
    )
    counts = {
        lang: np.concatenate(list(lang_slices["counts"]))
        for lang, lang_slices in slices.sort_values("slice").groupby("lang")
    }
    languages = sorted(
        (lang for lang in counts if counts[lang].any()),
        key=lambda lang: (-counts[lang].sum(), lang),
    )

    count_matrix = np.array([counts[lang] for lang in languages], np.float32).reshape(
        -1, _NUM_BUCKETS + _SLICE_SIZE
    )
    ngram_counts = count_matrix[:, :_NUM_BUCKETS]
    script_counts = count_matrix[:, _NUM_BUCKETS : _NUM_BUCKETS + len(_SCRIPT_BITS)]
    ngram_totals = ngram_counts.sum(axis=1, keepdims=True)
    # Smooth all languages with the same probability floor so unseen n-grams do not favour low-resource ones.
    weights = np.log(ngram_counts / ngram_totals + np.float32(0.01 / _NUM_BUCKETS))
    uses_script = script_counts >= MIN_SCRIPT_SHARE * script_counts.sum(
        axis=1, keepdims=True
    )
    script_masks = (uses_script << _SCRIPT_BITS).sum(axis=1, dtype=np.uint32)
    return LanguageModel(
        languages,
        np.log(ngram_totals.ravel() / ngram_totals.sum()),
        script_masks,
        weights,
    )


def viterbi(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Return the row labels that maximise each sequence's total score minus ``penalty`` per label switch.

    Sequences are decoded as one batch, sorted longest first so that the active ones always form a prefix.
    """
    lengths = np.diff(offsets)
    step_offsets = lengths_to_offsets(
        len(lengths) - np.bincount(lengths, minlength=1).cumsum()[:-1]
    )
    step_ids = owners(step_offsets)
    row_indices = (
        offsets[:-1][np.argsort(-lengths, kind="stable")][
            np.arange(len(step_ids)) - step_offsets[step_ids]
        ]
        + step_ids
    )
    step_bounds = list(zip(step_offsets[:-1].tolist(), step_offsets[1:].tolist()))

    # Score of the best path to each label, relative to the best path overall.
    path_scores = scores[row_indices]
    previous = np.zeros((len(lengths), scores.shape[1]), scores.dtype)
    for start, end in step_bounds:
        current = path_scores[start:end]
        current += np.maximum(previous[: end - start], -penalty)
        current -= current.max(axis=1, keepdims=True)
        previous = current

    labels = path_scores.argmax(axis=1)
    can_keep_label = path_scores >= -penalty
    positions = np.arange(len(row_indices))
    next_labels = labels[:0]
    for start, end in reversed(step_bounds):
        active = slice(start, start + len(next_labels))
        np.copyto(
            labels[active],
            next_labels,
            where=can_keep_label[positions[active], next_labels],
        )
        next_labels = labels[start:end]
    result = np.empty_like(labels)
    result[row_indices] = labels
    return result


def _extract_word_features(words: Words) -> tuple[Subwords, np.ndarray, np.ndarray]:
    """Return features of the distinct normalised words, positions of words with letters, and their feature indices."""
    vocabulary, vocab_indices = words.distinct()
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(vocabulary), r"[^\pL\pM]+", ""
    ).dictionary_encode()
    has_letter = pc.match_substring_regex(normalised.dictionary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    vocab_indices = normalised.indices.to_numpy()[vocab_indices]
    positions = np.flatnonzero(has_letter[vocab_indices])
    features = Subwords.of(
        normalised.dictionary.filter(has_letter), _NGRAM_LENGTHS, _BUCKET_BITS
    )
    return features, positions, lengths_to_offsets(has_letter)[vocab_indices[positions]]


def _compute_script_masks(features: Subwords) -> np.ndarray:
    """Return a bitmask of the scripts used by each word."""
    mask_lookup = np.full(
        int(features.points.max(initial=0)) + 1, 1 << len(_SCRIPTS), np.uint32
    )
    for mask, blocks in [
        (0, _SCRIPT_NEUTRAL_RANGES),
        *((1 << index, ranges) for index, ranges in enumerate(_SCRIPTS.values())),
    ]:
        for first, last in blocks:
            mask_lookup[first : last + 1] = mask
    return np.bitwise_or.reduceat(mask_lookup[features.points], features.offsets[:-1])


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_NUM_BUCKETS + _SLICE_SIZE, np.int64))
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for bounds in chunk_bounds(texts, _CHUNK_BYTES):
                features, _, feature_indices = _extract_word_features(
                    Words.of(texts[bounds])
                )
                frequencies = np.bincount(feature_indices)
                script_masks, mask_indices = np.unique(
                    _compute_script_masks(features), return_inverse=True
                )
                script_counts = np.bincount(mask_indices, frequencies) @ (
                    script_masks[:, None] >> _SCRIPT_BITS & 1
                )
                chunk_counts = np.append(
                    np.bincount(*features.bag(frequencies), _NUM_BUCKETS), script_counts
                )
                counts[lang][: len(chunk_counts)] += chunk_counts.astype(np.int64)
    slices = {
        (lang, slice_id): slice_counts
        for lang, lang_counts in counts.items()
        for slice_id, slice_counts in enumerate(lang_counts.reshape(-1, _SLICE_SIZE))
    }
    yield from _slices_to_batches(slices)


def _sum_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(_SLICE_SIZE, np.int64))
    for batch in batches:
        keys = zip(batch["lang"].to_pylist(), batch["slice"].to_pylist())
        for key, slice_counts in zip(
            keys, batch["counts"].flatten().to_numpy().reshape(-1, _SLICE_SIZE)
        ):
            totals[key] += slice_counts
    yield from _slices_to_batches(totals)


def _slices_to_batches(
    slices: dict[tuple[str, int], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    if slices:
        languages, slice_ids = zip(*slices)
        yield pa.record_batch(
            {
                "lang": languages,
                "slice": np.int32(slice_ids),
                "counts": list(slices.values()),
            }
        )


def _identify_chunk(shared: Broadcast, penalty: float, texts: pa.Array) -> Columns:
    model: LanguageModel = shared.value
    n_texts = len(texts)
    n_languages = len(model.languages)
    if not n_languages:
        return (
            pa.repeat(UNDETERMINED, n_texts),
            np.zeros(n_texts),
            pa.array([[]] * n_texts),
        )
    words = Words.of(texts)
    features, positions, feature_indices = _extract_word_features(words)
    offsets = np.searchsorted(positions, words.offsets)
    scores = model.word_scores(features, penalty)[feature_indices]
    scores[offsets[:-1][np.diff(offsets) > 0]] += model.priors
    labels = viterbi(scores, offsets, penalty)

    run_bounds = run_offsets(owners(offsets), labels)
    text_indices = np.searchsorted(offsets, run_bounds[:-1], "right") - 1
    span_labels = labels[run_bounds[:-1]]
    letter_counts = np.zeros((n_texts, n_languages))
    np.add.at(
        letter_counts,
        (text_indices, span_labels),
        segment_sums(np.diff(features.offsets)[feature_indices] - 1, run_bounds),
    )
    predictions = letter_counts.argmax(axis=1)
    span_offsets = np.searchsorted(run_bounds[:-1], offsets)
    logits = segment_sums(
        segment_sums(scores, run_bounds, np.float64)
        * (span_labels == predictions[text_indices])[:, None],
        span_offsets,
    )
    confidence = np.exp(
        logits[np.arange(n_texts), predictions] - np.logaddexp.reduce(logits, axis=1)
    )
    letter_fractions = letter_counts.max(axis=1) / np.maximum(
        letter_counts.sum(axis=1), 1
    )

    lang_codes = pa.array([*model.languages, UNDETERMINED])
    bounds = _span_bounds(
        texts, text_indices, words.code_point_starts(positions[run_bounds[:-1]])
    )
    spans = pa.StructArray.from_arrays(
        [lang_codes.take(span_labels), *bounds], ["lang", "start", "end"]
    )
    return (
        lang_codes.take(np.where(letter_fractions > 0, predictions, n_languages)),
        letter_fractions * confidence,
        to_list_array(spans, span_offsets),
    )


def _span_bounds(
    texts: pa.Array, text_indices: np.ndarray, first_word_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return span starts and ends that cover each text without gaps, given the offset of each span's first word."""
    starts = np.where(np.diff(text_indices, prepend=-1) == 0, first_word_offsets, 0)
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
    return starts, np.where(
        np.diff(text_indices, append=-1) == 0,
        np.roll(starts, -1),
        lengths[text_indices],
    )
