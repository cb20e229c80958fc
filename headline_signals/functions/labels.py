"""The three price classes and their encodings.

``var_class`` is -1, 0 or 1. Models use ``label``, which is 0, 1 or 2. The display names are DOWN, FLAT and UP.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, signum, when

from headline_signals.defaults import CLASS_THRESHOLD
from headline_signals.functions.numbers import is_finite

CLASSES = (-1, 0, 1)
LABELS = (0, 1, 2)
CLASS_NAMES = ("DOWN", "FLAT", "UP")


def classify_price_change(
    change: Column, threshold: float | Column = CLASS_THRESHOLD
) -> Column:
    """Classify a relative price change. A change exactly at the threshold is FLAT; null or non-finite yields null."""
    return when(
        is_finite(change), when(F.abs(change) > threshold, signum(change)).otherwise(0)
    ).cast("int")


def class_to_label(var_class: Column) -> Column:
    """Map a class to its label index, or null if the class is unknown."""
    return when(var_class.isin(*CLASSES), var_class + 1)


def label_to_class(label: Column) -> Column:
    """Map a label index to its class."""
    return label - 1


def label_to_name(label: Column) -> Column:
    """Map a label index to DOWN, FLAT or UP, or null if the label is unknown."""
    return get(lit(list(CLASS_NAMES)), label)


def class_column_names(prefix: str) -> list[str]:
    """Return one column name per class in label order, e.g. ``n_down``, ``n_flat`` and ``n_up`` for prefix ``n``."""
    return [f"{prefix}_{name.lower()}" for name in CLASS_NAMES]
