"""Turning a model's raw scores into predictions, probabilities and losses.

Scores are passed as one column per label, which keeps the arithmetic inside generated code.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, exp, greatest, when


def argmax(scores: Sequence[Column]) -> Column:
    """The index of the largest score, the first on ties; null if the scores are."""
    largest = greatest(*scores)
    return coalesce(
        *(when(score == largest, index) for index, score in enumerate(scores))
    )


def subtract_max(scores: Sequence[Column]) -> list[Column]:
    """Shift the scores so that the largest is 0. Probabilities stay the same and ``exp`` cannot overflow."""
    largest = greatest(*scores)
    return [score - largest for score in scores]


def total(values: Sequence[Column]) -> Column:
    """The sum of several columns of one row."""
    return reduce(operator.add, values)


def softmax(scores: Sequence[Column]) -> list[Column]:
    """The probability of each label."""
    odds = [exp(score) for score in subtract_max(scores)]
    return [value / total(odds) for value in odds]


def select_by_index(values: Sequence[Column], index: Column) -> Column:
    """The value at an index that differs from row to row."""
    return coalesce(
        *(when(index == position, value) for position, value in enumerate(values))
    )
