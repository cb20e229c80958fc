"""Temperature scaling: fit one logit divisor per candidate to minimise its validation loss.

The loss is convex in the inverse temperature (the ``sharpness`` column). Each pass over the scores evaluates loss
and slope on a grid of inverse temperatures for all candidates at once, and narrows each candidate's bracket to the
two grid points between which the slope changes sign. The tangents at those points give a lower bound on the loss, so
the search stops once the optimality gap is within tolerance rather than after a fixed number of passes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from headline_signals.functions.labels import class_column_names
from headline_signals.functions.logits import subtract_max, select_by_index, total
from headline_signals.operators.evaluation import CHECKPOINT_KEY, logits
from headline_signals.sources.lookups import broadcast_if_small
from headline_signals.sources.scratch import materialize

MIN_TEMPERATURE = 0.05
MAX_TEMPERATURE = 20.0
LOSS_TOLERANCE = 5e-7

_GRID_SIZE = 16


def _build_search_grid(low: Column, high: Column) -> Column:
    interior_points = [
        low * F.pow(high / low, i / _GRID_SIZE) for i in range(1, _GRID_SIZE)
    ]
    return array_distinct(array(low, *interior_points, high))


def _narrow_bracket(scores: DataFrame) -> DataFrame:
    """Evaluate each candidate's search grid (the ``ladder`` column) and keep the points that bracket the minimum."""
    inv_temperature = col("sharpness")
    exp_logits = [exp(inv_temperature * logit) for logit in logits()]
    true_logit = select_by_index(logits(), col("true_label"))
    expected_logit = total(
        [weight * logit for weight, logit in zip(exp_logits, logits(), strict=True)]
    ) / total(exp_logits)
    grid_points = (
        scores.withColumn("sharpness", explode("ladder"))
        .groupBy("candidate_id", "sharpness")
        .agg(
            avg(_cross_entropy(inv_temperature)).alias("loss"),
            avg(expected_logit - true_logit).alias("slope"),
        )
    )
    point = struct("sharpness", "loss", "slope")
    lower_point = F.max(when(col("slope") <= 0, point))
    upper_point = F.min(when(col("slope") > 0, point))
    return grid_points.groupBy("candidate_id").agg(
        coalesce(lower_point, upper_point).alias("low"),
        coalesce(upper_point, lower_point).alias("high"),
    )


def _cross_entropy(inv_temperature: Column) -> Column:
    """Return the per-row cross-entropy. Assumes all logits are at most 0."""
    log_sum_exp = log(total([exp(inv_temperature * logit) for logit in logits()]))
    return log_sum_exp - inv_temperature * select_by_index(logits(), col("true_label"))


def _optimality_gap() -> Column:
    """Bound the excess loss at the bracket's better endpoint, using the intersection of the two endpoint tangents."""
    low, high = col("low"), col("high")
    width = high["sharpness"] - low["sharpness"]
    intersection_offset = try_divide(
        low["loss"] - high["loss"] + high["slope"] * width, high["slope"] - low["slope"]
    )
    lower_bound = low["loss"] + low["slope"] * intersection_offset
    # A bracket at the limit of double precision cannot be narrowed further.
    return when(
        width > 1e-12 * low["sharpness"], least(low["loss"], high["loss"]) - lower_bound
    ).otherwise(0.0)


def fit_temperatures(
    scores: DataFrame,
    min_temperature: float = MIN_TEMPERATURE,
    max_temperature: float = MAX_TEMPERATURE,
    tolerance: float = LOSS_TOLERANCE,
) -> DataFrame:
    """Return each candidate's best temperature and loss before and after scaling. Expects one epoch per candidate."""
    shifted_logits = dict(
        zip(class_column_names("logit"), subtract_max(logits()), strict=True)
    )
    scores = materialize(
        scores.withColumns(shifted_logits).select(
            *CHECKPOINT_KEY, "true_label", *shifted_logits
        )
    )

    initial_grid = _build_search_grid(
        lit(1 / max_temperature), lit(1 / min_temperature)
    )
    brackets = broadcast_if_small(
        _narrow_bracket(scores.withColumn("ladder", initial_grid))
    )
    while not brackets.filter(_optimality_gap() > tolerance).isEmpty():
        grid = _build_search_grid(col("low.sharpness"), col("high.sharpness"))
        candidate_grids = brackets.select("candidate_id", grid.alias("ladder"))
        brackets = broadcast_if_small(
            _narrow_bracket(scores.join(candidate_grids, "candidate_id"))
        )

    best = when(col("low.loss") <= col("high.loss"), col("low")).otherwise(col("high"))
    temperature = least(
        greatest(1 / best["sharpness"], lit(min_temperature)), lit(max_temperature)
    )
    fitted = brackets.select(
        "candidate_id",
        temperature.alias("temperature"),
        best["loss"].alias("loss_after"),
    )
    unscaled = scores.groupBy("candidate_id", col("epoch_no").alias("best_epoch")).agg(
        count("*").alias("n_val"), avg(_cross_entropy(lit(1.0))).alias("loss_before")
    )
    return unscaled.join(fitted, "candidate_id")
