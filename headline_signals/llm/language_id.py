"""Word-based language identification with backoff to progressively shorter character n-grams.

Follows Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification" (2016).
A word seen in any language is scored by its log relative frequency in each. An out-of-vocabulary word gets the mean
score of its known n-grams at the longest length with a match. The language with the highest total is predicted.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, octet_length

from headline_signals.llm.batches import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
    split_text_batches,
    to_binary_array,
)
from headline_signals.llm.corpus import bounded_sample
from headline_signals.llm.hashing import SortedHashIndex, hash_spans
from headline_signals.llm.texts import LETTER, MARK, TextBuffer, is_code_point_start

UNDETERMINED = "und"
MAX_NGRAM = 4
MAX_TRAINING_BYTES = 2**25

# Pseudocount for unseen features, expressed as occurrences in the largest language.
_SMOOTHING_COUNT = 0.1


class LanguageProfiles(NamedTuple):
    """Sparse (CSR) mapping from sorted feature ``hashes`` to language indices (``speakers``) and their ``gains``.

    A gain is the log relative frequency minus that of an unseen feature, so a missing entry has a gain of 0.
    """

    languages: list[str]
    max_ngram: int
    hashes: np.ndarray
    offsets: np.ndarray
    speakers: np.ndarray
    gains: np.ndarray


class _PaddedWords:
    """Words from a byte array, padded with a space on each side so that n-grams capture word boundaries."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        padded = TextBuffer(
            to_binary_array(data[concat_ranges(starts, ends - starts)], ends - starts),
            b" ",
            b" ",
        )
        is_char_start = is_code_point_start(padded.data)
        self._data = padded.data
        self._n_characters = padded.count(is_char_start)
        self._characters = np.append(np.flatnonzero(is_char_start), len(is_char_start))

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all code point n-grams and the n-gram count per word."""
        counts = np.maximum(self._n_characters - n + 1, 0)
        char_indices = concat_ranges(
            lengths_to_offsets(self._n_characters)[:-1], counts
        )
        return (
            hash_spans(
                self._data,
                self._characters[char_indices],
                self._characters[char_indices + n],
                seed=n,
            ),
            counts,
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_text_batches(batches, 2**22):
        texts = TextBuffer(pc.utf8_lower(chunk["text"]))
        starts, ends, counts = texts.runs(texts.classes() >= MARK)
        words = to_binary_array(
            texts.data[concat_ranges(starts, ends - starts)], ends - starts
        )
        occurrences = pa.table(
            {"lang": chunk["lang"].take(parent_indices(counts)), "text": words}
        )
        word_counts = occurrences.group_by(
            ["lang", "text"], use_threads=False
        ).aggregate([([], "count_all")])
        yield from word_counts.rename_columns(["lang", "text", "count"]).to_batches()


def _count_features(
    max_ngram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert word counts to feature counts for each whole word (``n`` = 0) and its n-grams."""
    for chunk in split_text_batches(batches):
        words = TextBuffer(chunk["text"], after=b"")
        spans = words.data, words.offsets[:-1], words.offsets[1:]
        padded = _PaddedWords(*spans)
        for n in range(max_ngram + 1):
            hashes, counts = (
                padded.ngrams(n)
                if n
                else (hash_spans(*spans), np.ones(len(chunk), np.int64))
            )
            rows = chunk.select(["lang", "count"]).take(parent_indices(counts))
            occurrences = pa.table(rows).append_column(
                "hash", pa.array(hashes.view(np.int64))
            )
            feature_counts = occurrences.group_by(
                ["lang", "hash"], use_threads=False
            ).aggregate([("count", "sum")])
            feature_counts = feature_counts.append_column(
                "n", pa.array(np.full(len(feature_counts), n, np.int8))
            )
            yield from feature_counts.rename_columns(
                ["lang", "hash", "count", "n"]
            ).to_batches()


def fit_language_profiles(
    docs: DataFrame, max_ngram: int = MAX_NGRAM, max_bytes: int = MAX_TRAINING_BYTES
) -> LanguageProfiles:
    """Fit a profile per ``lang`` by counting words (lowercased runs of letters and marks) and character n-grams.

    Trains on a random sample of whole texts of at most ``max_bytes`` in total, split evenly across languages, which
    also bounds the profile size. Rows with a null language or text are ignored.
    """
    labelled = docs.select(
        "doc_id", "lang", make_valid_utf8("text").alias("text")
    ).dropna(subset=["lang", "text"])
    sample = bounded_sample(
        labelled, "doc_id", octet_length("text"), max_bytes, ["lang"]
    ).drop("doc_id")
    total = F.sum("count").alias("count")
    words = (
        sample.mapInArrow(_count_words, "lang string, text binary, count bigint")
        .groupBy("lang", "text")
        .agg(total)
    )
    features = words.mapInArrow(
        partial(_count_features, max_ngram),
        "lang string, hash bigint, count bigint, n byte",
    )
    table = features.groupBy("lang", "n", "hash").agg(total).toArrow()

    languages = sorted(pc.unique(table["lang"]).to_pylist())
    lang_indices = pc.index_in(
        table["lang"], pa.array(languages, table["lang"].type)
    ).to_numpy()
    hashes = table["hash"].to_numpy().view(np.uint64)
    n = table["n"].to_numpy()
    counts = table["count"].to_numpy()
    totals = np.zeros((max_ngram + 1, len(languages)))
    np.add.at(totals, (n, lang_indices), counts)
    gains = np.log(
        counts
        / totals[n, lang_indices]
        * totals.max(axis=1, initial=0)[n]
        / _SMOOTHING_COUNT
    ).astype(np.float32)
    order = np.lexsort((lang_indices, hashes))
    unique_hashes, run_lengths = np.unique(hashes, return_counts=True)
    return LanguageProfiles(
        languages,
        max_ngram,
        unique_hashes,
        lengths_to_offsets(run_lengths),
        lang_indices[order],
        gains[order],
    )


def _score_texts(
    profiles: LanguageProfiles,
    index: SortedHashIndex,
    texts: TextBuffer,
    word_mask: np.ndarray,
) -> np.ndarray:
    """Return the summed word scores, with one row per text and one column per language."""
    starts, ends, counts = texts.runs(word_mask)
    totals = np.zeros((len(counts), len(profiles.languages)))

    def accumulate_scores(
        features: np.ndarray, text_indices: np.ndarray, weights: np.ndarray
    ) -> None:
        entry_starts = profiles.offsets[features]
        n_languages = profiles.offsets[features + 1] - entry_starts
        entries = concat_ranges(entry_starts, n_languages)
        flat_indices = (text_indices * totals.shape[1]).repeat(
            n_languages
        ) + profiles.speakers[entries]
        gains = profiles.gains[entries] * weights.repeat(n_languages)
        totals[:] += np.bincount(flat_indices, gains, totals.size).reshape(totals.shape)

    text_indices, features = parent_indices(counts), index.find(
        hash_spans(texts.data, starts, ends)
    )
    is_scored = features >= 0
    accumulate_scores(
        features[is_scored], text_indices[is_scored], np.ones(is_scored.sum())
    )
    for n in range(profiles.max_ngram, 0, -1):
        starts, ends, text_indices = (
            starts[~is_scored],
            ends[~is_scored],
            text_indices[~is_scored],
        )
        hashes, n_ngrams = _PaddedWords(texts.data, starts, ends).ngrams(n)
        features = index.find(hashes)
        n_known = segment_sums(features >= 0, n_ngrams)
        accumulate_scores(
            features[features >= 0],
            text_indices.repeat(n_known),
            1 / n_known.repeat(n_known),
        )
        is_scored = n_known > 0
    return totals


def _predict_languages(
    stored: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    profiles = LanguageProfiles(*stored.value)
    index = SortedHashIndex(profiles.hashes)
    labels = pa.array([UNDETERMINED, *profiles.languages])
    for chunk in split_text_batches(batches):
        predictions = np.zeros(len(chunk), np.int64)
        scores = np.zeros(len(chunk))
        if profiles.languages:
            texts = TextBuffer(pc.utf8_lower(chunk["text"]))
            classes = texts.classes()
            gains = _score_texts(profiles, index, texts, classes >= MARK)
            has_letter = texts.count(classes == LETTER) > 0
            predictions = has_letter * (gains.argmax(axis=1) + 1)
            scores = has_letter / np.exp(gains - gains.max(axis=1, keepdims=True)).sum(
                axis=1
            )
        yield pa.record_batch(
            [chunk["doc_id"], labels.take(predictions), scores],
            ["doc_id", "lang_pred", "score"],
        )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its posterior probability (``score``) for each row, including duplicates.

    Scores every word of the text, without a shuffle. Ties go to the language whose name sorts first. Null texts and
    texts without letters get ``und`` with score 0, as do all texts if the profiles contain no languages.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(tuple(profiles))
    texts = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        partial(_predict_languages, broadcast_profiles),
        "doc_id bigint, lang_pred string, score double",
    )
