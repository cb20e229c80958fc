"""Toxicity scoring with a factorization machine over hashed terms.

The model learns per-term weights and pairwise interactions, such as an insult co-occurring with a mention of a group.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    make_valid_utf8,
    size,
    xxhash64,
)

from headline_signals.llm.batches import (
    from_list_array,
    segment_unique,
    slice_texts,
    to_list_array,
)
from headline_signals.llm.corpus import bounded_sample
from headline_signals.llm.factorization import (
    N_FACTORS,
    STEPS,
    FactorizationMachine,
    fit_factorization_machine,
)
from headline_signals.llm.hashing import hash_spans
from headline_signals.llm.texts import OTHER, TextBuffer
from headline_signals.sources.scratch import materialize

THRESHOLD = 0.3
HASH_BITS = 20
STEM_BYTES = 4
MAX_TRAINING_ROWS = 30_000
MAX_TRAINING_TERMS = 2**24


def _terms(column: pa.Array, hash_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashed lowercase words and stems. Stems generalize to unseen word forms."""
    texts = TextBuffer(pc.utf8_lower(column))
    words = texts.runs(texts.classes() != OTHER)
    stems = hash_spans(
        texts.data,
        words.starts,
        np.minimum(words.ends, words.starts + STEM_BYTES),
        seed=1,
    )
    hashes = np.column_stack((texts.hashes(words), stems)).ravel()
    return segment_unique(
        (hashes >> np.uint64(64 - hash_bits)).astype(np.int32), 2 * words.counts
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = MAX_TRAINING_TERMS,
    hash_bits: int = HASH_BITS,
    n_factors: int = N_FACTORS,
    steps: int = STEPS,
) -> FactorizationMachine:
    """Fit a model to predict ``toxic`` (0 or 1) from the full ``text``, joining ``docs`` to ``labels`` on ``doc_id``.

    The training set is a random sample of at most ``max_rows`` labels and ``max_terms`` terms. Rows with a null label
    or id are dropped, and examples are deduplicated by text and label. If either class is missing, every text gets the
    same score: the smoothed fraction of toxic labels, or 0.1 if there are no labels.
    """

    @arrow_udf("array<int>")
    def extract_terms(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_list_array(*_terms(texts[rows], hash_bits))
                for rows in slice_texts(texts)
            ]
        )

    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    sampled_labels = broadcast(
        valid_labels.orderBy(xxhash64("doc_id"), "toxic").limit(max_rows)
    )
    labelled_docs = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    key = xxhash64("text", "toxic").alias("key")
    examples = labelled_docs.select(
        key, "toxic", extract_terms(make_valid_utf8("text")).alias("terms")
    ).distinct()
    sample = (
        bounded_sample(materialize(examples), "key", size("terms") + 1, max_terms)
        .toArrow()
        .sort_by("key")
    )
    pa.default_memory_pool().release_unused()
    return fit_factorization_machine(
        *from_list_array(sample["terms"]),
        sample["toxic"].to_numpy(),
        2**hash_bits,
        n_factors,
        steps,
    )


def toxicity_score(
    spark: SparkSession, model: FactorizationMachine, text: Column
) -> Column:
    """Return the probability that the full, untruncated text is toxic. Null or empty text gets the bias-only score."""
    broadcast_params = spark.sparkContext.broadcast(tuple(model))
    hash_bits = len(model.weights).bit_length() - 1

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        local_model = FactorizationMachine(*broadcast_params.value)
        scores = [
            local_model.probabilities(*_terms(texts[rows], hash_bits))
            for rows in slice_texts(texts)
        ]
        return pa.array(np.concatenate(scores))

    return score(make_valid_utf8(text))


def score_toxicity(
    docs: DataFrame, model: FactorizationMachine, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) per row, keeping duplicates."""
    scored = docs.select(
        "doc_id", toxicity_score(docs.sparkSession, model, col("text")).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: FactorizationMachine, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows scoring below ``threshold``, preserving all columns. Requires no shuffle."""
    return docs.filter(
        toxicity_score(docs.sparkSession, model, col("text")) < threshold
    )
