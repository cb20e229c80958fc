"""Classification metrics, all derived from one confusion matrix per group.

A matrix is a row-major array of nine counts, with true labels as rows and predicted labels as columns. Counts are
additive, so groups of any size are aggregated map-side and only the nine partial counts are shuffled.

Columns are passed by name and the formulas are written in SQL. A report has over a thousand terms, and building each
through the Column API would take longer than computing it.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from headline_signals.functions.labels import LABELS

# Per-class placeholders: hits = true positives, calls = predicted positives, support = actual positives.
CLASS_METRICS = {
    "precision": "try_divide({hits}, {calls})",
    "recall": "try_divide({hits}, {support})",
    "f1": "try_divide(2 * {hits}, {support} + {calls})",
}


def _sum_expr(terms: Iterable[str]) -> str:
    return f"({' + '.join(terms)})"


def _cell_expr(matrix: str, actual: int, predicted: int) -> str:
    return f"{matrix}[{actual * len(LABELS) + predicted}]"


def _support(matrix: str, label: int) -> str:
    return _sum_expr(_cell_expr(matrix, label, predicted) for predicted in LABELS)


def _predicted_count_expr(matrix: str, label: int) -> str:
    return _sum_expr(_cell_expr(matrix, actual, label) for actual in LABELS)


def _total_count_expr(matrix: str) -> str:
    return _sum_expr(_support(matrix, label) for label in LABELS)


def _metric_expr(matrix: str, metric: str, label: int) -> str:
    terms = {
        "hits": _cell_expr(matrix, label, label),
        "support": _support(matrix, label),
        "calls": _predicted_count_expr(matrix, label),
    }
    return f"coalesce({CLASS_METRICS[metric].format(**terms)}, 0)"


def confusion_matrix_agg(
    actual: str, predicted: str, condition: str = "true"
) -> Column:
    """Aggregate the rows matching ``condition`` into a confusion matrix, ignoring null and unknown labels."""
    cells = (
        f"count_if({condition} AND {actual} = {row} AND {predicted} = {col})"
        for row in LABELS
        for col in LABELS
    )
    return expr(f"array({', '.join(cells)})")


def explode_cells(matrix: str) -> Column:
    """Explode the matrix into one row per cell: ``actual``, ``predicted``, the count ``n`` and its ``row_total``."""
    structs = (
        f"struct({row} AS actual, {col} AS predicted, "
        f"{_cell_expr(matrix, row, col)} AS n, {_support(matrix, row)} AS row_total)"
        for row in LABELS
        for col in LABELS
    )
    return expr(f"inline(array({', '.join(structs)}))")


def size(matrix: str) -> Column:
    """Return the total number of samples in the matrix."""
    return expr(_total_count_expr(matrix))


def support(matrix: str, label: int) -> Column:
    """Return the number of samples whose true label is ``label``."""
    return expr(_support(matrix, label))


def class_metric(matrix: str, metric: str, label: int) -> Column:
    """Return one of ``CLASS_METRICS`` for the given label, or 0 if it is undefined."""
    return expr(_metric_expr(matrix, metric, label))


def accuracy(matrix: str) -> Column:
    """Return the fraction of correct predictions, or null if there are no samples."""
    return expr(
        f"try_divide({_sum_expr(_cell_expr(matrix, label, label) for label in LABELS)}, {_total_count_expr(matrix)})"
    )


def macro_average(matrix: str, metric: str) -> Column:
    """Return a metric's unweighted mean over the observed true or predicted labels, or null if there are no samples."""
    n_observed = _sum_expr(
        f"int({_support(matrix, label)} + {_predicted_count_expr(matrix, label)} > 0)"
        for label in LABELS
    )
    return expr(
        f"try_divide({_sum_expr(_metric_expr(matrix, metric, label) for label in LABELS)}, {n_observed})"
    )


def weighted_average(matrix: str, metric: str) -> Column:
    """Return a metric's support-weighted mean, or null if there are no samples."""
    weighted_sum = _sum_expr(
        f"{_metric_expr(matrix, metric, label)} * {_support(matrix, label)}"
        for label in LABELS
    )
    return expr(f"try_divide({weighted_sum}, {_total_count_expr(matrix)})")


def macro_f1(matrix: str) -> Column:
    """Return macro F1, the model selection metric. MLlib's "f1" is support-weighted and favours majority classes."""
    return macro_average(matrix, "f1")
