"""Distributed inference for pre-trained transformers with ONNX Runtime.

An encoder is a directory containing ``model.onnx`` and ``tokenizer.json``, as written by standard export tools. The
model takes ``input_ids`` and ``attention_mask``. Its first output is either per-token hidden states from a base
encoder, or one row per text, such as the logits of a fine-tuned classifier.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, raise_error, size, when

from headline_signals.defaults import MAX_LEN
from headline_signals.functions.labels import LABELS, label_to_class
from headline_signals.functions.logits import argmax
from headline_signals.models.features import FEATURES
from headline_signals.operators.encoding import Vocabulary
from headline_signals.sources.files import broadcast_file

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_SIZE = 16
MAX_MODEL_BYTES = 2**30


def _open_session(model_bytes: bytes):
    import onnxruntime

    options = onnxruntime.SessionOptions()
    # Spark already runs one task per core.
    options.intra_op_num_threads = 1
    available = onnxruntime.get_available_providers()
    providers = [
        name
        for name in ("CUDAExecutionProvider", "CPUExecutionProvider")
        if name in available
    ]
    return onnxruntime.InferenceSession(model_bytes, options, providers)


def _forward(session, token_ids: list[list[int]]) -> np.ndarray:
    """Return one output row per text. Pads to the batch's longest sequence and mean-pools non-padding token states."""
    lengths = np.array([len(ids) for ids in token_ids])
    mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
    ids = np.zeros(mask.shape, np.int64)
    ids[mask] = np.concatenate(token_ids)
    inputs = {
        "input_ids": ids,
        "attention_mask": mask.astype(np.int64),
        "token_type_ids": np.zeros_like(ids),
    }
    output = session.run(
        None, {spec.name: inputs[spec.name] for spec in session.get_inputs()}
    )[0]
    if output.ndim == 3:
        output = (output * mask[:, :, None]).sum(axis=1) / np.maximum(lengths, 1)[
            :, None
        ]
    return output.astype(np.float32)


def encoder_output(
    spark: SparkSession,
    folder: str,
    text: Column,
    max_len: int = MAX_LEN,
    batch_size: int = BATCH_SIZE,
) -> Column:
    """Return the encoder output for the first ``max_len`` tokens of each text. The model is loaded once per task."""
    broadcast_model = broadcast_file(spark, f"{folder}/model.onnx", MAX_MODEL_BYTES)

    @arrow_udf("array<float>")
    def infer(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        session = _open_session(broadcast_model.value)
        for batch in batches:
            starts = range(0, len(batch), batch_size)
            rows = [
                row
                for start in starts
                for row in _forward(session, batch.slice(start, batch_size).to_pylist())
            ]
            yield pa.array(rows, pa.list_(pa.float32()))

    return infer(
        Vocabulary(spark, f"{folder}/tokenizer.json").token_ids(
            text, max_len, special_tokens=True
        )
    )


def classify_with_encoder(
    df: DataFrame, folder: str, max_len: int = MAX_LEN, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Score ``titles`` with a fine-tuned classifier, adding its three ``logits`` and the ``predicted_class``."""
    logits = encoder_output(df.sparkSession, folder, col("titles"), max_len, batch_size)
    predicted_class = label_to_class(argmax([col("logits")[label] for label in LABELS]))
    shape_error = raise_error(
        f"{folder} does not give one logit for each of DOWN, FLAT and UP"
    )
    validated_class = when(size("logits") == len(LABELS), predicted_class).otherwise(
        shape_error
    )
    return df.withColumn("logits", logits).withColumn(
        "predicted_class", validated_class
    )


class EncoderFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage that embeds ``titles`` with a frozen encoder, producing features for a downstream classifier."""

    folder = Param(
        Params._dummy(), "folder", "the encoder's folder, which must stay where it is"
    )
    max_len = Param(Params._dummy(), "max_len", "the token budget")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        folder = self.getOrDefault(self.folder)
        max_len = self.getOrDefault(self.max_len)
        embedding = encoder_output(dataset.sparkSession, folder, col("titles"), max_len)
        return dataset.withColumn(FEATURES, array_to_vector(embedding))


def encoder_preparation(folder: str, max_len: int) -> PipelineModel:
    """Build the preprocessing pipeline for a frozen encoder. It requires no fitting."""
    stage = EncoderFeatures()
    stage.set(stage.folder, folder)
    stage.set(stage.max_len, max_len)
    return PipelineModel([stage])
