"""Jobs that run the operators on the corpus tables in ``data_dir`` with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from headline_signals.llm.bpe import BytePairCodec
from headline_signals.llm.chat import (
    format_and_digest,
    format_conversations,
    text_parts,
)
from headline_signals.llm.corpus import is_held_out, read_corpus_table
from headline_signals.llm.factorization import FactorizationMachine
from headline_signals.llm.jaccard import JaccardJoin
from headline_signals.llm.language_id import fit_language_profiles, identify_languages
from headline_signals.llm.packing import (
    split_into_pieces,
    pack_sequences,
    assign_sequences,
)
from headline_signals.llm.quality import evaluate_quality
from headline_signals.llm.sharding import assign_shards
from headline_signals.llm.tokenizing import vocabulary_path
from headline_signals.llm.top_k import quantize, top_k
from headline_signals.llm.toxicity import fit_toxicity, score_toxicity
from headline_signals.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from headline_signals.sources.tables import create_dataframe

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"

# Host, path and action.
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def _with_held_out(df: DataFrame) -> DataFrame:
    return df.select(
        "doc_id", is_held_out(col("doc_id")).alias("held_out"), *df.columns[1:]
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> FactorizationMachine:
    """Fit the toxicity model on the labelled documents that are not held out."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out(col("doc_id"))
    )
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _with_held_out(score_toxicity(docs, toxicity_model(spark, data_dir)))


def _with_parts(conversations: DataFrame) -> DataFrame:
    return conversations.withColumn("parts", text_parts(col("text")))


def chat_texts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Format each conversation as training text, with its loss mask and token count."""
    turns = _with_parts(read_corpus_table(spark, data_dir, "conversations"))
    return format_conversations(turns, vocabulary_path(BYTE_VOCABULARY, tokenizer_dir))


def chat_digests(
    conversations: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Format plain-text conversations and compute digests of the turns and loss mask parsed back from the output."""
    return format_and_digest(
        _with_parts(conversations), vocabulary_path(BYTE_VOCABULARY, tokenizer_dir)
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is divisible by ``query_every``.

    Searches all embeddings, quantized in steps of 1/256.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return top_k(vectors.filter(col("vec_id") % query_every == 0), vectors, k)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _with_held_out(
        identify_languages(
            docs, fit_language_profiles(docs.filter(~is_held_out(col("doc_id"))))
        )
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded text."""
    codec = BytePairCodec(spark, vocabulary_path(BYTE_VOCABULARY, tokenizer_dir))
    encoded = codec.encode(read_corpus_table(spark, data_dir, "documents")).withColumns(
        {
            "n_tokens": size("ids").cast("bigint"),
            "ids_sha256": sha2(array_join(col("ids").cast("array<string>"), ","), 256),
        }
    )
    return (
        codec.decode(encoded)
        .withColumn("decoded_sha256", sha2("text", 256))
        .drop("text")
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, width: int = 4, percent: int = 85
) -> DataFrame:
    """Return each document's shingle count and the smallest id in its connected component of near-duplicates."""
    return JaccardJoin(
        read_corpus_table(spark, data_dir, "documents"), width, percent
    ).components()


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's training sequence and offset, with a checksum in place of its token ids."""
    pieces = split_into_pieces(docs, vocabulary_path(WORD_VOCABULARY, tokenizer_dir))
    return assign_sequences(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the packing manifest for all documents."""
    return packing_manifest(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_sequences(docs, vocabulary_path(WORD_VOCABULARY, tokenizer_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each page against ``URL_RULES``. Pages that match no rule are allowed."""
    rules = create_dataframe(
        spark, URL_RULES, "host string, path string, action string"
    )
    return apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, perplexity and bounds, and whether it passes the filters."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents"))


def shard_manifest(spark: SparkSession, data_dir: str, n_shards: int = 16) -> DataFrame:
    """Return each document's size, checksum, shard and slot. Null text is treated as empty.

    ``law`` names the balancing guarantee: shard row counts differ by at most one. A row's shard therefore also depends
    on the other rows, so ``grown_shard`` (its assignment after adding a shard to the ring) is left null.
    """
    text = coalesce("text", lit(""))
    sizes = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("bigint") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(sizes, n_shards).withColumn(
        "grown_shard", lit(None).cast("int")
    )
