"""Text preprocessing for the MLlib classifiers, implemented as pipeline stages that are saved with the model."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from headline_signals.functions.labels import LABELS
from headline_signals.functions.text import WORD_PATTERN

# Number of hash buckets. Feature hashing bounds the model size without dropping any words.
N_FEATURES = 2**16
N_DENSE_FEATURES = 2**11

FEATURES = "features"
DENSE_FEATURES = "dense_features"

_MIN_TRAINING_TASKS = 4
_ROWS_PER_TASK = 50_000


def placeholder_samples(spark: SparkSession) -> DataFrame:
    """Return one sample with empty text per class."""
    labels_df = spark.range(0, len(LABELS), numPartitions=1)
    return labels_df.select(
        col("id").cast("int").alias("label"), lit("").alias("titles")
    )


def text_preparation(max_len: int) -> PipelineModel:
    """Build a stateless pipeline that hashes the first ``max_len`` words of ``titles`` into two binary vectors.

    Both vectors cover every word; the lower-dimensional one is for models with many weights per feature. Binary
    features work better than term counts because every headline of a day repeats the company name.
    """
    tokens_expr = f"slice(regexp_extract_all(lower(titles), r'{WORD_PATTERN}', 0), 1, {int(max_len)})"
    tokenizer = SQLTransformer(
        statement=f"SELECT *, {tokens_expr} AS words FROM __THIS__"
    )
    dims = {FEATURES: N_FEATURES, DENSE_FEATURES: N_DENSE_FEATURES}
    hashers = [
        HashingTF(inputCol="words", outputCol=name, numFeatures=n, binary=True)
        for name, n in dims.items()
    ]
    return PipelineModel([tokenizer, *hashers])


def vectorize(
    preprocessor: PipelineModel, df: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Apply ``preprocessor`` and return only ``passthrough_cols`` and the vector columns, dropping the text."""
    features_df = preprocessor.transform(df)
    return features_df.select(*passthrough_cols, *_vector_columns(features_df))


def _vector_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, VectorUDT)]


def repartition_for_training(features_df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition and sort labels and vectors by a content hash, scaling the partition count with ``n_rows``.

    The perceptron averages over groups of rows, so its weights would otherwise depend on the cluster layout.
    """
    train_df = features_df.select("label", *_vector_columns(features_df))
    hashed_df = train_df.withColumn("draw", xxhash64("label", FEATURES))
    n_partitions = max(_MIN_TRAINING_TASKS, n_rows // _ROWS_PER_TASK)
    return (
        hashed_df.repartition(n_partitions, "draw")
        .sortWithinPartitions("draw")
        .drop("draw")
    )


def training_vectors(
    preprocessor: PipelineModel, df: DataFrame, label_counts: Sequence[int]
) -> DataFrame:
    """Build the training set, adding an empty sample per missing label as MLlib's naive Bayes omits unseen labels."""
    missing_labels = [label for label in LABELS if not label_counts[label]]
    if missing_labels:
        placeholder_df = vectorize(
            preprocessor,
            placeholder_samples(df.sparkSession).filter(
                col("label").isin(missing_labels)
            ),
            "label",
        )
        df = df.select(*placeholder_df.columns).union(placeholder_df)
    return repartition_for_training(df, sum(label_counts))
