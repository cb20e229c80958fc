"""A second-order factorization machine (Rendle, 2010) over sets of hashed terms.

A set's logit is the sum of a bias, the term weights and the pairwise inner products of the term factors. There is no
length normalization, so a predictive term or pair contributes equally in long and short texts. This relies on nearly
all weights and factors being exactly 0, since a long text has millions of uninformative pairs.
"""

from typing import NamedTuple

import numpy as np

from headline_signals.llm.batches import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
)

N_FACTORS = 4
STEPS = 240
BATCH_SIZE = 384

# Learning rates, and lasso penalties per pass over the training set.
_WEIGHT_RATE, _FACTOR_RATE = 0.3, 0.3
_WEIGHT_PENALTY, _FACTOR_PENALTY = 0.5, 1.0
_INIT_SCALE = 0.1
# Number of most frequent terms, and of most predictive terms, to include in the all-pairs interaction test.
_MAX_TESTED_TERMS = 512
# The z-score that none of the tested pairs is expected to exceed by chance.
_SIGNIFICANCE_THRESHOLD = 5.0
_STRONG_WEIGHT_THRESHOLD = 1.0


class FactorizationMachine(NamedTuple):
    """Model parameters. Each term has one value in ``weights`` and one column in ``factors``."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, terms: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute the logit for each of the concatenated term sets.

        Pairwise interactions are computed in linear time as (squared sum - sum of squares) / 2.
        """
        factors = self.factors.take(terms, axis=1)
        interactions = (
            segment_sums(factors, sizes, np.float64) ** 2
            - segment_sums(factors**2, sizes, np.float64)
        ).sum(axis=0) / 2
        return (
            self.bias
            + segment_sums(self.weights[terms], sizes, np.float64)
            + interactions
        )

    def probabilities(self, terms: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(self.logits(terms, sizes) / 2)


def _log_odds(probability: np.ndarray | float) -> np.ndarray | float:
    return np.log(probability / (1 - probability))


def _proximal_step(
    values: np.ndarray, gradients: np.ndarray, rates: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Take a gradient step, then soft-threshold each column by shrinking its norm, stopping at 0."""
    updated = values - rates * gradients
    norms = np.sqrt((updated**2).sum(axis=0))
    return updated * np.maximum(0, 1 - rates * penalties / np.maximum(norms, 1e-12))


class _TrainingSet:
    """Concatenated term sets with one label per set."""

    def __init__(
        self, terms: np.ndarray, sizes: np.ndarray, labels: np.ndarray, n_terms: int
    ):
        self._terms = terms
        self._sizes = sizes
        self._labels = labels
        self._starts = lengths_to_offsets(sizes)
        self._prior = (labels.sum() + 0.1) / (len(labels) + 1)
        self._support = sum(
            np.bincount(chunk, minlength=n_terms) for chunk in np.array_split(terms, 8)
        )
        # Evidence measures the log-odds gap between a term's positive rate and the prior, smoothed to damp rare terms.
        # It scales the learning rate of the term's weight and divides its penalty, as in the adaptive lasso.
        positive_terms = terms[labels.repeat(sizes)]
        pseudocount = 1 / min(self._prior, 1 - self._prior)
        positive_rates = (
            np.bincount(positive_terms, minlength=n_terms) + pseudocount * self._prior
        ) / (self._support + pseudocount)
        self._evidence = (
            _log_odds(positive_rates) - _log_odds(self._prior)
        ) ** 2 / 2 + 1e-6

    def _batch(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (
            self._terms[concat_ranges(self._starts[rows], self._sizes[rows])],
            self._sizes[rows],
            self._labels[rows],
        )

    def descend(
        self, factor_mask: np.ndarray, n_factors: int, steps: int, seed: int
    ) -> FactorizationMachine:
        """Minimize the regularized logistic loss with mini-batch proximal AdaGrad.

        Factors are learned only for the terms selected by ``factor_mask``.
        """
        n_rows = len(self._sizes)
        n_terms = len(self._support)
        rng = np.random.default_rng(seed)
        bias = _log_odds(self._prior)
        weights = np.zeros(n_terms, np.float32)
        factors = np.zeros((n_factors, n_terms), np.float32)
        local_indices = np.zeros(n_terms, np.int64)
        factors[:, factor_mask] = rng.normal(
            0, _INIT_SCALE, (n_factors, factor_mask.sum())
        )
        bias_accum = 1.0
        weight_accum = np.full(n_terms, 0.1)
        factor_accum = np.full(n_terms, 0.1)
        for _ in range(steps):
            batch, lengths, labels = self._batch(
                rng.choice(n_rows, min(BATCH_SIZE, n_rows), replace=False)
            )
            active_terms, counts = np.unique(batch, return_counts=True)
            local_indices[active_terms] = np.arange(len(active_terms))
            batch = local_indices[batch]
            support_fraction = counts / self._support[active_terms]
            evidence = self._evidence[active_terms]
            batch_model = FactorizationMachine(
                bias, weights[active_terms], factors.take(active_terms, axis=1)
            )
            residuals = batch_model.probabilities(batch, lengths) - labels

            bias_accum += residuals.sum() ** 2
            bias -= _WEIGHT_RATE * residuals.sum() / np.sqrt(bias_accum)

            gradients = np.bincount(batch, residuals.repeat(lengths), len(active_terms))
            weight_accum[active_terms] += gradients**2
            rates = _WEIGHT_RATE * evidence / np.sqrt(weight_accum[active_terms])
            weights[active_terms] = _proximal_step(
                batch_model.weights[None],
                gradients,
                rates,
                _WEIGHT_PENALTY * support_fraction / evidence,
            )[0]

            has_factor = factor_mask[active_terms]
            batch, lengths, factor_terms = (
                batch[has_factor[batch]],
                segment_sums(has_factor[batch], lengths),
                active_terms[has_factor],
            )
            batch_factors = batch_model.factors.take(batch, axis=1)
            occurrence_gradients = (
                segment_sums(batch_factors, lengths, np.float64).repeat(lengths, axis=1)
                - batch_factors
            ) * residuals.repeat(lengths)
            gradients = np.zeros((n_factors, len(factor_terms)))
            np.add.at(
                gradients.T,
                np.searchsorted(factor_terms, active_terms[batch]),
                occurrence_gradients.T,
            )
            factor_accum[factor_terms] += (gradients**2).sum(axis=0)
            rates = _FACTOR_RATE / np.sqrt(factor_accum[factor_terms])
            penalties = _FACTOR_PENALTY * support_fraction[has_factor]
            factors[:, factor_terms] = _proximal_step(
                factors[:, factor_terms], gradients, rates, penalties
            )
        return FactorizationMachine(float(bias), weights, factors)

    def interacting_terms(self, additive_model: FactorizationMachine) -> np.ndarray:
        """Return the terms of pairs whose rows have significantly biased residuals under the additive model."""
        rankings = self._support, self._support * self._evidence
        candidates = np.union1d(
            *(
                np.argsort(-ranking, kind="stable")[:_MAX_TESTED_TERMS]
                for ranking in rankings
            )
        )
        term_to_column = np.full(len(self._support), len(candidates))
        term_to_column[candidates] = np.arange(len(candidates))
        residual_sums, sums_of_squares = np.zeros((2, len(candidates), len(candidates)))
        for rows in np.array_split(
            np.arange(len(self._sizes)), len(self._sizes) // (4 * BATCH_SIZE) + 1
        ):
            batch, lengths, labels = self._batch(rows)
            indicators = np.zeros((len(rows), len(candidates) + 1), np.float32)
            indicators[parent_indices(lengths), term_to_column[batch]] = 1
            residuals = (
                indicators[:, :-1]
                * (additive_model.probabilities(batch, lengths) - labels).astype(
                    np.float32
                )[:, None]
            )
            residual_sums += residuals.T @ indicators[:, :-1]
            sums_of_squares += residuals.T @ residuals
        # A term with biased residuals scores highly with any frequent term, so a pair must outscore both of its terms.
        scores = residual_sums**2 / np.maximum(sums_of_squares, 1e-12)
        excess_scores = scores - np.maximum.outer(scores.diagonal(), scores.diagonal())
        return candidates[(excess_scores > _SIGNIFICANCE_THRESHOLD**2).any(axis=0)]


def fit_factorization_machine(
    terms: np.ndarray,
    sizes: np.ndarray,
    labels: np.ndarray,
    n_terms: int,
    n_factors: int = N_FACTORS,
    steps: int = STEPS,
    seed: int = 0,
) -> FactorizationMachine:
    """Fit a model to concatenated term sets and their boolean labels. Single-class input gives a constant model.

    An additive model is trained briefly first. The full fit then learns factors only for terms that have a large
    weight in that model or show interactions in its residuals.
    """
    training_set = _TrainingSet(terms, sizes, labels, n_terms)
    factor_mask = np.zeros(n_terms, bool)
    if labels.all() or not labels.any():
        return training_set.descend(factor_mask, n_factors, 0, seed)
    additive_model = training_set.descend(factor_mask, 0, steps // 4, seed)
    factor_mask[training_set.interacting_terms(additive_model)] = True
    return training_set.descend(
        factor_mask | (np.abs(additive_model.weights) > _STRONG_WEIGHT_THRESHOLD),
        n_factors,
        steps,
        seed,
    )
