"""Word-by-word tokenization using a vocabulary file from the ``tokenizers`` library.

BPE never merges across pre-tokenizer boundaries. A text's token ids are therefore the concatenation of its words' ids,
provided that every word boundary is also a pre-tokenizer boundary. Two such boundaries are independent of the Unicode
version: before whitespace, and between an ASCII letter and a period or comma.
"""

import os
import unicodedata
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit, regexp_extract_all

from headline_signals.llm.batches import (
    from_binary_array,
    lengths_to_offsets,
    segment_sums,
    slice_texts,
    to_binary_array,
)
from headline_signals.llm.texts import LETTER, OTHER, TextBuffer
from headline_signals.sources.files import broadcast_file

WORD_PATTERN = r"(?U)\s*+(?:[^\s.,]++(?<=[A-Za-z])|\S++)|\s++"
MAX_VOCABULARY_BYTES = 2**28

_WORDS_PER_CALL = 512
# Synthetic pre-split text used to verify that a tokenizer splits at the same word boundaries.
_PROBE_WORDS = (
    "It's",
    " the",
    " end",
    ".",
    "  Of",
    " 12",
    " cafés",
    ",",
    "\n\nand",
    " \t(so)",
    " on",
    "...",
    " \n",
)


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: the submitting machine's ``TOKENIZER_DIR``)."""
    if directory is None and "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "name the folder of the vocabulary files, or set TOKENIZER_DIR"
        )
    return f"{directory or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def split_words(text: Column) -> Column:
    """Split text losslessly into words, each keeping its leading whitespace. Null gives an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def _split_words_batch(column: pa.ChunkedArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split a batch of texts within a task, returning the words and the word count per text."""
    texts = TextBuffer(column.combine_chunks(), after=b"")
    prev = texts.data[:-1]
    curr = texts.data[1:]
    classes = texts.classes()[:-1]
    is_ascii = prev < 0x80
    is_word_start = np.zeros(len(texts.data), bool)
    is_word_start[1:] = ((curr == ord(" ")) | (curr == ord("\n"))) & (
        (classes != OTHER) | is_ascii & (prev > ord(" "))
    )
    is_word_start[1:] |= (
        ((curr == ord(".")) | (curr == ord(","))) & (classes == LETTER) & is_ascii
    )
    is_word_start[texts.offsets[:-1][texts.lengths > 0]] = True
    starts = np.flatnonzero(is_word_start)
    words = to_binary_array(texts.data, np.diff(starts, append=len(texts.data)))
    return words.view(pa.string()), np.diff(np.searchsorted(starts, texts.offsets))


def _is_plain_word(word: str) -> bool:
    """Return whether a word is safe to concatenate with other such words and keeps its offsets when normalized."""
    return (
        word[0] in " \n"
        and not word[-1].isspace()
        and unicodedata.is_normalized("NFKC", word)
    )


class WordEncoder:
    """Encodes without adding special tokens, truncating or padding. Special tokens in the input get their own ids."""

    def __init__(self, tokenizer_json: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def _one_by_one(self, words: list[str], dtype: str) -> pa.BinaryArray:
        ids = [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                words, add_special_tokens=False
            )
        ]
        return to_binary_array(
            np.fromiter(chain.from_iterable(ids), dtype),
            np.fromiter(map(len, ids), int),
        )

    def _as_one_text(self, words: list[str], dtype: str) -> pa.BinaryArray:
        """Encode the words as one string to reduce per-text overhead, then map tokens back to words by offset."""
        encoding = self.tokenizer.encode("".join(words), add_special_tokens=False)
        word_ids = np.searchsorted(
            list(accumulate(map(len, words))),
            [start for start, _ in encoding.offsets],
            "right",
        )
        return to_binary_array(
            np.array(encoding.ids, dtype), np.bincount(word_ids, minlength=len(words))
        )

    def encode(self, words: pa.Array, dtype: str = "<u4") -> pa.BinaryArray:
        """Return each word's token ids, packed as ``dtype`` integers."""
        parts = [pa.array([], pa.binary())]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words.slice(start, _WORDS_PER_CALL).to_numpy(zero_copy_only=False)
            plain = np.fromiter(map(_is_plain_word, batch), bool)
            encoded = self._one_by_one(
                batch[~plain].tolist(), dtype
            ), self._as_one_text(batch[plain].tolist(), dtype)
            parts.append(
                pa.concat_arrays(encoded).take(plain.argsort(kind="stable").argsort())
            )
        return pa.concat_arrays(parts)

    def encode_texts(
        self, texts: pa.ChunkedArray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (row slice, token ids, token counts) per chunk of texts. Each distinct word is encoded once."""
        slices = list(slice_texts(texts))
        chunks = [
            (words.dictionary_encode(), n_words)
            for words, n_words in (_split_words_batch(texts[rows]) for rows in slices)
        ]
        distinct = pa.concat_arrays(
            [words.dictionary for words, _ in chunks]
        ).dictionary_encode()
        encoded = self.encode(distinct.dictionary)
        offsets = lengths_to_offsets([len(words.dictionary) for words, _ in chunks])
        for rows, (words, n_words), offset in zip(slices, chunks, offsets):
            ids, n_ids = from_binary_array(
                encoded.take(distinct.indices[offset:].take(words.indices)), "<u4"
            )
            yield rows, ids, segment_sums(n_ids, n_words)

    def cuts_between_words(self) -> bool:
        """Return whether encoding word by word gives the same token ids as encoding the full text."""
        added = self.tokenizer.get_added_tokens_decoder().values()
        if any(
            token.lstrip
            or token.rstrip
            or any(c.isspace() or c in ".," for c in token.content)
            for token in added
        ):
            return False
        encoded_text, *encoded_words = self._one_by_one(
            ["".join(_PROBE_WORDS), *_PROBE_WORDS], "<u4"
        ).to_pylist()
        return encoded_text == b"".join(encoded_words)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file to the executors. Raise ``ValueError`` if its tokens can span word boundaries."""
    vocabulary = broadcast_file(spark, path, MAX_VOCABULARY_BYTES)
    if not WordEncoder(vocabulary.value).cuts_between_words():
        raise ValueError(f"{path} does not encode a text word by word")
    return vocabulary
