"""BPE encoding and decoding using lookup tables of distinct corpus words and vocabulary pieces.

A corpus has far fewer distinct words than total words, and merging is the expensive part of BPE. Spark therefore splits
the texts, encodes each distinct word once, and joins the token ids back by position. The most frequent words are
broadcast, up to a size limit, and joined map-side. Only the remaining words are shuffled, and none of them is a hot key.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    get,
    greatest,
    length,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from headline_signals.llm.batches import (
    from_binary_array,
    from_list_array,
    list_lengths,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
    segment_sums,
    to_list_array,
)
from headline_signals.llm.corpus import is_most_frequent
from headline_signals.llm.hashing import SortedHashIndex
from headline_signals.llm.tokenizing import (
    WordEncoder,
    broadcast_vocabulary,
    split_words,
)
from headline_signals.sources.scratch import materialize
from headline_signals.sources.tables import create_dataframe

MAX_BROADCAST_BYTES = 2**27

# Bytes that byte-level BPE maps to themselves. The rest map to U+0100 and up, in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_ENTRY_BYTES = 12
_WORDS_PER_BATCH = 2**17
# Per-row overhead far exceeds the cost of a lookup, so ids are joined to their pieces in chunks of this many per row.
_RUN_IDS = 8


def _word_key(word: Column) -> Column:
    return xxhash64(word)


def _assemble_token_ids(
    common: Broadcast, id_type: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assemble token ids in word order from the ``common`` lookup, using the next ``rare_ids`` entry on a miss."""
    common_keys, common_ids = common.value
    index = SortedHashIndex(common_keys)
    for batch in batches:
        for rows in slice_by_size(list_lengths(batch["keys"]) + 1, _WORDS_PER_BATCH):
            word_keys, n_words = from_list_array(batch["keys"][rows])
            pos = index.find(word_keys.view(np.uint64))
            encoded = common_ids.take(pa.array(pos, mask=pos < 0))
            if encoded.null_count:
                encoded = pc.replace_with_mask(
                    encoded,
                    pos < 0,
                    batch["rare_ids"][rows].flatten().cast(pa.binary()),
                )
            ids, n_ids = from_binary_array(encoded, id_type)
            id_lists = to_list_array(ids.astype(np.int32), segment_sums(n_ids, n_words))
            yield pa.record_batch([batch["doc_id"][rows], id_lists], ["doc_id", "ids"])


def _concat_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each row's pieces. Relies on the map-side join keeping them ordered by position."""

    def build_batch(rows: pa.Array, texts: list[bytearray]) -> pa.RecordBatch:
        decoded = pa.array(
            [text.decode(errors="replace") for text in texts], pa.string()
        )
        return pa.record_batch([rows, decoded], ["row", "text"])

    pending_row = None
    pending_text = bytearray()
    last_position = -1
    for batch in batches:
        positions = batch["position"].to_numpy()
        if (np.diff(positions, prepend=last_position)[positions > 0] != 1).any():
            raise RuntimeError("the pieces of a text are out of order")
        data, lengths = from_binary_array(batch["piece"])
        text_starts = np.flatnonzero(positions == 0)
        last_position = positions[-1]
        continuation, *new_texts = map(
            bytearray, np.split(data, lengths_to_offsets(lengths)[text_starts])
        )
        pending_text += continuation
        if new_texts:
            rows = batch["row"].take(text_starts)
            if pending_row is not None:
                rows, new_texts = pa.concat_arrays([pending_row, rows]), [
                    pending_text,
                    *new_texts,
                ]
            yield build_batch(rows[:-1], new_texts[:-1])
            pending_row = rows[-1:]
            pending_text = new_texts[-1]
    if pending_row is not None:
        yield build_batch(pending_row, [pending_text])


class BytePairCodec:
    """Encodes and decodes exactly as the ``tokenizers`` library does with the vocabulary file at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._definition = broadcast_vocabulary(spark, path)
        self._tokenizer = WordEncoder(self._definition.value).tokenizer
        self._id_type = (
            "<u2" if max(self._tokenizer.get_vocab().values()) < 2**16 else "<u4"
        )

    def word_table(self, docs: DataFrame) -> DataFrame:
        """Return each distinct ``word`` with its ``count``, packed ``ids`` and hash ``key`` (null on collision)."""
        definition = self._definition
        id_type = self._id_type

        @arrow_udf("binary")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = WordEncoder(definition.value)
            return (encoder.encode(words, id_type) for words in batches)

        counts_df = (
            docs.select(explode(split_words(col("text"))).alias("word"))
            .groupBy("word")
            .count()
        )
        keyed_df = counts_df.withColumn("key", _word_key(col("word")))
        unique_key = when(count("*").over(Window.partitionBy("key")) == 1, col("key"))
        return keyed_df.withColumn("key", unique_key).withColumn("ids", encode("word"))

    def encode(
        self, docs: DataFrame, broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Return ``doc_id`` and the token ``ids`` of the full ``text`` for every row, including duplicates.

        Null or empty text yields no tokens. Texts are not shuffled if the word table fits in ``broadcast_bytes``;
        otherwise each is shuffled once.
        """
        words_df = materialize(self.word_table(docs))
        fits_broadcast = is_most_frequent(
            words_df, length("ids") + _ENTRY_BYTES, broadcast_bytes
        )
        is_common = col("key").isNotNull() & fits_broadcast
        common = self._broadcast_words(words_df.filter(is_common))
        rare_df = words_df.filter(~is_common)

        df = docs.select(col("doc_id").cast("bigint"), "text")
        if rare_df.count():
            df = self._with_rare_ids(df, common, rare_df)
        else:
            df = df.withColumn("rare_ids", lit(None).cast("array<binary>"))
        keys = transform(split_words(col("text")), _word_key).alias("keys")
        assemble_ids = partial(_assemble_token_ids, common, self._id_type)
        return df.select("doc_id", keys, "rare_ids").mapInArrow(
            assemble_ids, "doc_id bigint, ids array<int>"
        )

    def _broadcast_words(self, words_df: DataFrame) -> Broadcast:
        table = words_df.select("key", "ids").toArrow()
        keys = table["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        ids = table["ids"].combine_chunks().cast(pa.binary())
        return self._spark.sparkContext.broadcast((keys[order], ids.take(order)))

    @staticmethod
    def _with_rare_ids(
        df: DataFrame, common: Broadcast, rare_df: DataFrame
    ) -> DataFrame:
        """Add ``rare_ids``: the token ids of each text's words that are not in ``common``, ordered by position."""

        @arrow_udf("array<int>")
        def find_rare_positions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            index = SortedHashIndex(common.value[0])
            for key_lists in batches:
                word_keys, n_words = from_list_array(key_lists)
                is_rare = index.find(word_keys.view(np.uint64)) < 0
                yield to_list_array(
                    concat_ranges(0, n_words)[is_rare].astype(np.int32),
                    segment_sums(is_rare, n_words),
                )

        df = df.withColumn(
            "identity", struct("doc_id", xxhash64("text").alias("content"))
        )
        words_df = df.select("identity", split_words(col("text")).alias("words"))
        positions = explode(find_rare_positions(transform("words", _word_key))).alias(
            "position"
        )
        probe_df = words_df.select("*", positions).select(
            "identity", "position", get("words", "position").alias("word")
        )
        ordered_ids = sort_array(
            collect_set(struct("position", F.hex("ids").alias("ids")))
        )
        matched_df = (
            probe_df.join(rare_df, "word")
            .groupBy("identity")
            .agg(ordered_ids.alias("found"))
        )
        rare_ids = transform("found", lambda word: unhex(word["ids"]))
        return df.join(
            matched_df.select("identity", rare_ids.alias("rare_ids")),
            "identity",
            "left",
        )

    def piece_table(self) -> DataFrame:
        """Return a lookup table from each token ``id`` of a byte-level vocabulary to its ``piece`` bytes."""
        if type(self._tokenizer.decoder).__name__ != "ByteLevel":
            raise ValueError(
                "only a vocabulary with a byte-level decoder can be decoded"
            )
        non_printable = [b for b in range(256) if b not in _PRINTABLE_BYTES]
        char_to_byte = {chr(b): b for b in _PRINTABLE_BYTES} | {
            chr(256 + i): b for i, b in enumerate(non_printable)
        }
        pieces = [
            (
                token_id,
                (
                    bytes(map(char_to_byte.get, token))
                    if char_to_byte.keys() >= set(token)
                    else token.encode()
                ),
            )
            for token, token_id in self._tokenizer.get_vocab().items()
        ]
        return create_dataframe(self._spark, pieces, "id int, piece binary")

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Replace each row's ``ids`` with the decoded ``text``, including special tokens, without a shuffle.

        A null list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
        """
        row = struct(
            lit(0).alias("ids"),
            *(encoded_df[name] for name in encoded_df.drop("ids", "text").columns),
        )
        ids = coalesce("ids", array().cast("array<int>"))
        chunk_starts = sequence(lit(1), greatest(size(ids), lit(1)), lit(_RUN_IDS))
        chunks = transform(
            chunk_starts, lambda start: F.slice(ids, start, _RUN_IDS)
        ).alias("runs")
        exploded_chunks = posexplode_outer("runs").alias("position", "run")
        df = encoded_df.select(row.alias("row"), chunks).select("row", exploded_chunks)
        # Safe to broadcast: the table is bounded by the vocabulary file, whose size is validated.
        lookup_df = broadcast(self.piece_table())
        offsets = range(_RUN_IDS)
        for i in offsets:
            df = df.join(
                lookup_df.toDF(f"id_{i}", f"piece_{i}"),
                get("run", i) == col(f"id_{i}"),
                "left",
            )
        piece = concat(*(coalesce(f"piece_{i}", lit(b"")) for i in offsets)).alias(
            "piece"
        )
        pieces_df = df.select(
            when(col("position") == 0, col("row")).alias("row"), "position", piece
        )
        decoded_df = pieces_df.mapInArrow(
            _concat_pieces, pieces_df.select("row").schema.add("text", "string")
        )
        return decoded_df.select("row.*", "text").drop("ids")
