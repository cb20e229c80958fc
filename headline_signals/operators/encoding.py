"""Subword token ids for neural model training, using any ``tokenizers`` vocabulary file."""

import os
import re
import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    concat,
    count_if,
    explode,
    least,
    lit,
    size,
)

from headline_signals.defaults import MAX_LEN
from headline_signals.sources.files import broadcast_file

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
PAD_ID = 50256
PROFILE_BUDGETS = (64, 128, 256, 512)
MAX_VOCABULARY_BYTES = 2**28

# Limit the input per call: the tokenizer uses on the order of a hundred bytes of memory per character.
_CHARS_PER_CALL = 2**17
_INITIAL_CHARS_PER_TOKEN = 6
# A space between non-whitespace characters. Common pre-tokenizers split before it, so no token spans the boundary.
_WORD_START = re.compile(r"(?<=\S) (?=\S)")
# Synthetic text used to check that splitting at these boundaries does not change a tokenizer's output.
_PROBE_CHUNKS = (
    "It's",
    " one",
    " of",
    " the",
    " 12",
    " 345",
    " (cafés),",
    " -",
    " in",
    " New",
    " York.",
)


def get_default_vocabulary_path() -> str:
    """Return the path of the byte-level BPE vocabulary in the submitting machine's ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"name a vocabulary file, or set TOKENIZER_DIR to the folder of {DEFAULT_VOCABULARY}"
        )
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_VOCABULARY}"


class _ChunkedEncoder:
    """Encodes text in bounded chunks, with the same result as encoding it in a single call.

    Chunking is disabled for tokenizers whose tokens can span words, as they have no safe split point.
    """

    def __init__(self, tokenizer_json: bytes, max_len: int | None = None):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        added_tokens = [
            token
            for token in self._tokenizer.get_added_tokens_decoder().values()
            if not token.special
        ]
        probe_matches = [
            token_id for chunk in _PROBE_CHUNKS for token_id in self._ids(chunk)
        ] == self._ids("".join(_PROBE_CHUNKS))
        self._can_cut = probe_matches and not any(
            token.rstrip or " " in token.content for token in added_tokens
        )
        self._max_len = max_len
        if max_len is not None:
            self._tokenizer.enable_truncation(max_len)

    def _ids(self, text: str, special_tokens: bool = False) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=special_tokens
        )[0].ids

    def _next_cut(self, text: str, min_offset: int) -> int:
        boundary = self._can_cut and _WORD_START.search(text, min_offset)
        return boundary.start() if boundary else len(text)

    def leading_ids(self, text: str, special_tokens: bool) -> list[int]:
        """Encode a growing prefix until it yields ``max_len`` ids or covers the whole text."""
        stop = self._next_cut(text, self._max_len * _INITIAL_CHARS_PER_TOKEN)
        while len(
            ids := self._ids(text[:stop], special_tokens)
        ) < self._max_len and stop < len(text):
            stop = self._next_cut(text, 2 * stop)
        return ids

    def count(self, text: str) -> int:
        n_tokens = start = 0
        while start < len(text):
            stop = self._next_cut(text, start + _CHARS_PER_CALL)
            n_tokens = n_tokens + len(self._ids(text[start:stop]))
            start = stop
        return n_tokens


class Vocabulary:
    """A vocabulary file broadcast to the executors. Special tokens in the input are encoded as plain text."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self._definition = broadcast_file(
            spark, path or get_default_vocabulary_path(), MAX_VOCABULARY_BYTES
        )

    def token_ids(
        self, text: Column, max_len: int, special_tokens: bool = False
    ) -> Column:
        """Return the token ids truncated to ``max_len``. Start and end tokens, if requested, count toward the limit."""
        tokenizer_broadcast = self._definition

        @arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _ChunkedEncoder(tokenizer_broadcast.value, max_len)
            for texts in batches:
                ids = [
                    encoder.leading_ids(text.as_py() or "", special_tokens)
                    for text in texts
                ]
                yield pa.array(ids, pa.list_(pa.int32()))

        return encode(text)

    def token_count(self, text: Column) -> Column:
        """Return the number of tokens in the untruncated text."""
        tokenizer_broadcast = self._definition

        @arrow_udf("bigint")
        def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _ChunkedEncoder(tokenizer_broadcast.value)
            for texts in batches:
                yield pa.array(
                    [encoder.count(text.as_py() or "") for text in texts], pa.int64()
                )

        return count(text)


def with_encoding(
    samples: DataFrame,
    vocabulary: Vocabulary,
    max_len: int = MAX_LEN,
    pad_id: int = PAD_ID,
    special_tokens: bool = False,
) -> DataFrame:
    """Add ``input_ids`` and ``attention_mask`` for ``titles``, both right-padded to ``max_len``."""
    encoded = samples.withColumn(
        "input_ids", vocabulary.token_ids(col("titles"), max_len, special_tokens)
    )
    n_tokens = size("input_ids")
    return encoded.withColumns(
        {
            "input_ids": concat(
                "input_ids", array_repeat(lit(pad_id), max_len - n_tokens)
            ),
            "attention_mask": concat(
                array_repeat(lit(1), n_tokens), array_repeat(lit(0), max_len - n_tokens)
            ),
        }
    )


def profile_truncation(
    samples: DataFrame,
    vocabulary: Vocabulary,
    token_budgets: Sequence[int] = PROFILE_BUDGETS,
) -> DataFrame:
    """Count truncated samples, retained tokens and padding tokens per token budget and class."""
    lengths = samples.select(
        "var_class", vocabulary.token_count(col("titles")).alias("length")
    )
    length = col("length")
    max_len = col("max_len")
    return (
        lengths.withColumn("max_len", explode(lit(sorted(set(token_budgets)))))
        .groupBy("max_len", "var_class")
        .agg(
            F.count("*").alias("n_samples"),
            count_if(length > max_len).alias("n_truncated"),
            F.sum(length).alias("tokens_total"),
            F.sum(least(length, max_len)).alias("tokens_kept"),
        )
        .withColumn("tokens_padded", col("n_samples") * max_len - col("tokens_kept"))
    )
