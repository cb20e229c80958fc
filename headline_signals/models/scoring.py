"""Fitting and scoring of end-to-end text classification pipelines."""

import logging
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col

from headline_signals.defaults import EPOCHS, MAX_LEN, SEED
from headline_signals.functions.labels import CLASSES, LABELS, class_column_names
from headline_signals.models.candidates import (
    Candidate,
    Classifier,
    FitResult,
    candidate_named,
)
from headline_signals.models.features import (
    text_preparation,
    training_vectors,
    vectorize,
)
from headline_signals.sources.outputs import VersionedOutput, OutputVersion, count_by
from headline_signals.sources.scratch import materialize

logger = logging.getLogger(__name__)


def build_pipeline_model(
    preprocessor: PipelineModel, classifier: Classifier
) -> PipelineModel:
    """Combine preprocessing, the classifier and the label-to-class mapping into one persistable pipeline."""
    mapping = SQLTransformer(
        statement=f"SELECT *, array{CLASSES}[int(prediction)] AS predicted_class FROM __THIS__"
    )
    return PipelineModel([*preprocessor.stages, classifier, mapping])


def fit_with_convergence_check(
    candidate: Candidate, train_df: DataFrame, epochs: int, seed: int
) -> FitResult:
    """Run all epochs in a single fit on vectorized data, and warn if it hits the step limit before converging."""
    result = candidate.fit(train_df, None, epochs, seed)
    level, status = (
        (logging.INFO, "converged")
        if result.converged
        else (logging.WARNING, "stopped before converging")
    )
    logger.log(
        level,
        "%s:%s %s after %d steps",
        candidate.name,
        candidate.settings_text(),
        status,
        result.n_steps,
    )
    return result


def fit_model(
    samples: DataFrame,
    candidate: Candidate,
    max_len: int = MAX_LEN,
    epochs: int = EPOCHS,
    seed: int = SEED,
) -> PipelineModel:
    """Fit a classifier on the ``titles`` and ``label`` columns of all samples, without a validation split."""
    preprocessor = text_preparation(max_len)
    features_df = materialize(vectorize(preprocessor, samples, "label"))
    label_counts = count_by(features_df, "label")
    train_df = training_vectors(
        preprocessor, features_df, [label_counts.get(label, 0) for label in LABELS]
    )
    return build_pipeline_model(
        preprocessor,
        fit_with_convergence_check(candidate, train_df, epochs, seed).model,
    )


def stored_model(
    output: VersionedOutput, samples: DataFrame, candidate: str, source: Any
) -> OutputVersion:
    """Return the version in ``output`` matching ``source`` and the model config, or fit one on all samples."""
    estimator = candidate_named(candidate)
    metadata = {
        "model_name": estimator.name,
        "settings": estimator.settings_text(),
        "max_len": MAX_LEN,
    }
    inputs = {"source": source, **metadata}
    version = output.made_from(inputs)
    if version is None:
        max_date = samples.agg(F.max("news_date")).first()[0]
        version = output.publish(
            fit_model(samples, estimator).save,
            inputs=inputs,
            trained_through=max_date,
            **metadata,
        )
    return version


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Score ``titles``, adding class probabilities, the predicted label and class, and ``confidence``."""
    scored_df = model.transform(df).withColumn(
        "probabilities", vector_to_array(col("probability"))
    )
    return scored_df.select(
        *df.columns,
        *(
            col("probabilities")[label].alias(name)
            for label, name in enumerate(class_column_names("p"))
        ),
        col("prediction").cast("int"),
        "predicted_class",
        array_max("probabilities").alias("confidence"),
    )
