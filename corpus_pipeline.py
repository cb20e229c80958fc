"""From raw documents to packed training sequences: quality rules, toxicity, near duplicates, packing.

Every stage processes full texts and returns an empty result for empty input. The first three preserve all columns.
Rows that share a ``doc_id``, including null, are deduplicated to the one whose text sorts last.

Run it as ``python corpus_pipeline.py DATA_DIR OUT_DIR``, or submit it to a cluster.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from headline_signals.llm.corpus import read_corpus_table, configure_arrow_batch_size
from headline_signals.llm.jaccard import drop_near_duplicates
from headline_signals.llm.packing import pack_pieces
from headline_signals.llm.quality import drop_low_quality
from headline_signals.llm.queries import WORD_VOCABULARY, toxicity_model
from headline_signals.llm.tokenizing import vocabulary_path
from headline_signals.llm.toxicity import drop_toxic
from headline_signals.sources.scratch import new_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outside their language's perplexity range.

    Null and empty texts count as too short, and a null language is treated as a separate language.
    """
    configure_arrow_batch_size(spark)
    return drop_low_quality(docs)


def keep_harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled corpus.

    Rows are scored independently, and null text is treated as empty. Without labels, nothing is dropped.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates (Jaccard similarity >= 0.8 on five-word shingles), keeping the smallest id per group.

    Documents with no words or no id are never grouped and are always kept.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents, pack them into 4,096-token sequences, and add a checksum of each piece's token ids.

    Null or empty text yields only the end token. Text that exceeds one sequence is split into pieces.
    """
    configure_arrow_batch_size(spark)
    return pack_pieces(docs, vocabulary_path(WORD_VOCABULARY)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", keep_harmless),
    ("ngram_jaccard_join", keep_one_of_each),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage writes Parquet to a new directory named after it, which the next stage reads. These are created under
    ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
    """
    out_dir = out_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out_dir}/{name}")
        docs = spark.read.parquet(f"{out_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("out_dir", help="a new folder for the stages' results")
    arguments = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(),
        arguments.data_dir,
        arguments.out_dir,
    )
