"""Monitor the evaluation metrics of running training jobs."""

from pyspark.sql import DataFrame, SparkSession

from headline_signals.operators.evaluation import CHECKPOINT_KEY, compute_split_metrics
from headline_signals.streaming.runner import StreamJob

METRICS_SCHEMA = (
    "candidate_id bigint, epoch_no int, split_name string, n_scores bigint, n_invalid bigint, accuracy double, "
    "macro_f1 double"
)


def stream_evaluation_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert accuracy and macro-F1 per checkpoint and split into ``metrics`` as scores are logged."""
    job = StreamJob(
        spark, "stream_evaluation_monitor", data_dir, out_dir, files_per_batch, interval
    )
    metrics = job.table("metrics", METRICS_SCHEMA, [*CHECKPOINT_KEY, "split_name"])
    job.for_each_batch(compute_split_metrics(job.source("eval_logits")), metrics.merge)
    return metrics.read()
