"""Resumable training of multiple candidates on a shared split, with a checkpoint after every epoch."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit, log, when

from headline_signals.concurrency import run_concurrently
from headline_signals.defaults import MAX_LEN, SEED, TEST_RATIO, VAL_RATIO
from headline_signals.functions import confusion
from headline_signals.functions.labels import CLASS_NAMES
from headline_signals.models.candidates import Candidate, Classifier
from headline_signals.models.features import (
    N_DENSE_FEATURES,
    N_FEATURES,
    text_preparation,
    training_vectors,
    vectorize,
)
from headline_signals.models.scoring import build_pipeline_model
from headline_signals.operators.samples import count_by_split, with_split
from headline_signals.sources.outputs import JobFolder, VersionedOutput, OutputVersion
from headline_signals.sources.scratch import cached

logger = logging.getLogger(__name__)

# Clip probabilities to this minimum so a confident misclassification cannot make the loss infinite.
_MIN_PROBABILITY = 1e-15


@dataclass(frozen=True)
class TrainingConfig:
    """Settings shared by all candidates in a run."""

    max_len: int = MAX_LEN
    val_ratio: float = VAL_RATIO
    test_ratio: float = TEST_RATIO
    seed: int = SEED


@dataclass(frozen=True)
class EpochResult:
    """Checkpoint path and metrics of a completed epoch. A metric is None if its split is empty."""

    number: int
    path: str
    train_loss: float | None
    val_f1: float | None
    val_matrix: list[int]


def best_epoch(history: Sequence[EpochResult]) -> EpochResult:
    """Return the earliest epoch with the highest validation macro-F1."""
    return max(history, key=lambda epoch: epoch.val_f1 or 0.0)


def _in_split(name: str) -> Column:
    return col("split_name") == name


class TrainingRun:
    """Splits and vectorizes the samples once, then trains and evaluates candidates on the persisted result.

    ``source`` identifies where the samples came from. If the folder has outputs for the same source and config,
    the run resumes from them; otherwise it recomputes them.
    """

    def __init__(
        self,
        folder: JobFolder,
        samples: DataFrame,
        key: Sequence[str],
        config: TrainingConfig,
        source: Any,
        preprocessor_factory: Callable[[int], PipelineModel] = text_preparation,
    ):
        self.folder = folder
        self.protocol = config
        self.preparation = preprocessor_factory(config.max_len)
        split_output = folder.output("split")
        inputs = {
            "source": source,
            "features": [N_FEATURES, N_DENSE_FEATURES],
            **asdict(config),
        }
        self._split = split_output.made_from(inputs)
        if self._split is None:
            split_df = with_split(
                samples, key, config.val_ratio, config.test_ratio, config.seed
            )
            passthrough_cols = dict.fromkeys([*key, "news_date", "label", "split_name"])
            self._split = split_output.save(
                vectorize(self.preparation, split_df, *passthrough_cols), inputs=inputs
            )
        self.vectors = split_output.read(self._split)
        counts = count_by_split(self.vectors)
        self.sizes = {name: sum(by_label) for name, by_label in counts.items()}
        class_counts = {
            name: sum(by_label[label] for by_label in counts.values())
            for label, name in enumerate(CLASS_NAMES)
        }
        folder.report(
            "split",
            samples=sum(self.sizes.values()),
            classes=class_counts,
            **self.sizes,
        )
        self.train_rows = training_vectors(
            self.preparation, self.vectors.filter(_in_split("train")), counts["train"]
        )
        self._held_out = self.vectors.filter(~_in_split("train")).select(
            *self.train_rows.columns, "split_name"
        )
        self._fitted: dict[str, Classifier] = {}

    @contextmanager
    def cached(self) -> Iterator[None]:
        """Cache the feature vectors for all fits and evaluations inside the context.

        PySpark compresses serialized blocks, whereas the default storage level uses twelve bytes per vector entry.
        """
        storage_level = StorageLevel.MEMORY_AND_DISK
        with cached(self.train_rows, storage_level), cached(
            self._held_out, storage_level
        ):
            yield

    def train(self, candidate: Candidate, epochs: int) -> list[EpochResult]:
        """Train for up to ``epochs`` epochs, resuming from the last checkpoint with matching settings."""
        if epochs < 1:
            raise ValueError("training needs at least one epoch")
        history: list[EpochResult] = []
        inputs = {"split": self._split.uid, "settings": candidate.settings}
        for epoch_no in range(1, (epochs if candidate.iterative else 1) + 1):
            checkpoint = self.folder.output(
                f"checkpoints/{candidate.name}/epoch_{epoch_no}"
            )
            version = checkpoint.made_from(inputs)
            if version is None:
                previous_model = (
                    self.model_at(candidate, history[-1]) if history else None
                )
                fit = candidate.fit(
                    self.train_rows, previous_model, 1, self.protocol.seed
                )
                version_no = checkpoint.next_number()
                save_model = partial(fit.model.save, checkpoint.folder(version_no))
                metrics, _ = run_concurrently(
                    self.folder.spark, [partial(self.validate, fit.model), save_model]
                )
                convergence = {"n_steps": fit.n_steps, "converged": fit.converged}
                version = checkpoint.finish(
                    version_no, inputs=inputs, metrics=metrics, **convergence
                )
                self._fitted[version.path] = fit.model
            epoch = EpochResult(epoch_no, version.path, **version.note["metrics"])
            logger.info(
                "%s, epoch %d: loss %s, val F1 %s",
                candidate.name,
                epoch_no,
                epoch.train_loss,
                epoch.val_f1,
            )
            history.append(epoch)
        return history

    def model_at(self, candidate: Candidate, epoch: EpochResult) -> Classifier:
        """Return an epoch's classifier, from memory if this run fitted it and otherwise from its checkpoint."""
        return self._fitted.get(epoch.path) or candidate.load(epoch.path)

    def validate(self, model: Classifier) -> dict[str, Any]:
        """Compute training loss and validation metrics in a single pass, excluding the test split."""
        likelihood = vector_to_array(col("probability"))[col("label")]
        loss = -log(greatest(likelihood, lit(_MIN_PROBABILITY)))
        matrix = confusion.confusion_matrix_agg(
            "label", "prediction", "split_name = 'val'"
        )
        eval_df = self.train_rows.withColumn("split_name", lit("train")).union(
            self._held_out.filter(_in_split("val"))
        )
        metrics_df = model.transform(eval_df).agg(
            avg(when(_in_split("train"), loss)).alias("train_loss"),
            matrix.alias("val_matrix"),
        )
        return (
            metrics_df.withColumn("val_f1", confusion.macro_f1("val_matrix"))
            .first()
            .asDict()
        )

    def test_matrix(self, model: Classifier) -> list[int]:
        """Compute the model's confusion matrix on the test split."""
        scored_df = model.transform(self._held_out.filter(_in_split("test")))
        return scored_df.agg(
            confusion.confusion_matrix_agg("label", "prediction")
        ).first()[0]

    def keep(
        self, model: Classifier, output: VersionedOutput, **metadata: Any
    ) -> OutputVersion:
        """Publish the classifier as a loadable pipeline that includes preprocessing and label mapping."""
        max_date = (
            self.vectors.filter(_in_split("train")).agg(F.max("news_date")).first()[0]
        )
        save_model = build_pipeline_model(self.preparation, model).save
        return output.publish(
            save_model,
            max_len=self.protocol.max_len,
            trained_through=max_date,
            **metadata,
        )
