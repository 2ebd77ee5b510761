"""Sparse rule ensembles (Friedman and Popescu, "Predictive learning via rule ensembles", 2008).

Shallow boosted trees generate candidate rules: the path to each node is a conjunction of threshold
conditions. L1-regularised (lasso) logistic regression then selects a small subset. The resulting
model is interpretable and compiles to a single Spark expression.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_CUTS_PER_FEATURE = 64
_LEARNING_RATE = 0.2
_ROW_SHARE, _FEATURE_SHARE = 0.7, 0.5
_MIN_GAIN = 1.0
_NEWTON_STEPS, _SWEEPS, _TOLERANCE = 25, 20, 1e-3


class Condition(NamedTuple):
    """A split condition: ``feature > threshold`` if ``above``, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, np.ndarray] | Column) -> np.ndarray | Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log-odds are the intercept plus the weights of matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 as a native Spark expression over a feature struct."""
        terms = [
            F.when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_rule_ensemble(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 3,
    penalty: float = 0.03,
) -> RuleEnsemble:
    """Fit an ensemble to 0/1 labels, falling back to the smoothed prior if a class is missing.

    ``penalty`` is the L1 regularisation strength. It is scaled by the square root of the row
    count, because the gradient of an uninformative rule grows at that rate.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(prior, {})
    candidates = sorted(set(_Booster(features, labels, prior).paths(trees, depth)))
    # Deduplicate rules that match the same rows, keeping the shortest.
    rules_by_coverage = {
        np.packbits(_evaluate_rule(rule, features)).tobytes(): rule
        for rule in sorted(candidates, key=len, reverse=True)
    }
    rules = sorted(rules_by_coverage.values(), key=len)
    design = np.array(
        [
            np.ones(len(labels), bool),
            *(_evaluate_rule(rule, features) for rule in rules),
        ]
    )
    intercept, *weights = lasso_logistic(
        design, labels, penalty * np.sqrt(len(labels))
    ).tolist()
    return RuleEnsemble(intercept, {rule: w for rule, w in zip(rules, weights) if w})


def lasso_logistic(design: np.ndarray, labels: np.ndarray, price: float) -> np.ndarray:
    """Fit logistic regression with L1 strength ``price``, leaving the first term unpenalised.

    ``design`` has one row per term. Each Newton step minimises a quadratic approximation by
    coordinate descent over the active set: terms with a nonzero weight or that would gain from one.
    """
    patterns, pattern_ids = np.unique(
        np.packbits(design, axis=0), axis=1, return_inverse=True
    )
    terms = np.unpackbits(patterns, axis=0, count=len(design)).astype(np.float32)
    counts = np.bincount(pattern_ids.ravel())
    positives = np.bincount(pattern_ids.ravel(), labels)
    penalties = np.full(len(design), price)
    penalties[0] = 0

    def compute_logits(weights: np.ndarray) -> np.ndarray:
        return weights[weights != 0] @ terms[weights != 0]

    def compute_loss(weights: np.ndarray) -> float:
        logits = compute_logits(weights)
        return (
            counts @ np.logaddexp(0, logits)
            - positives @ logits
            + penalties @ np.abs(weights)
        )

    weights = np.zeros(len(design))
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(compute_logits(weights))
        gradient = terms @ (counts * probs - positives).astype(np.float32)
        active = (weights != 0) | (np.abs(gradient) > penalties)
        scaled = terms[active]
        scaled *= np.sqrt(
            counts * np.maximum(probs * (1 - probs), 1e-4), dtype=np.float32
        )
        step = np.zeros_like(weights)
        step[active] = _solve_lasso_step(
            scaled @ scaled.T, gradient[active], weights[active], penalties[active]
        )
        prev_loss = compute_loss(weights)
        while (
            np.abs(step).max() > _TOLERANCE and compute_loss(weights + step) > prev_loss
        ):
            step /= 2
        weights += step
        if prev_loss - compute_loss(weights) < _TOLERANCE:
            break
    return weights


def _solve_lasso_step(
    hessian: np.ndarray,
    gradient: np.ndarray,
    initial_weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Run coordinate descent on an L1-penalised quadratic and return the change in weights."""
    weights = initial_weights.copy()
    gradient = gradient.astype(np.float64)
    for _ in range(_SWEEPS):
        for term, row in enumerate(hessian):
            rho = weights[term] * row[term] - gradient[term]
            weight = np.sign(rho) * max(abs(rho) - penalties[term], 0) / row[term]
            if weight != weights[term]:
                gradient += (weight - weights[term]) * row
                weights[term] = weight
    return weights - initial_weights


class _Booster:
    """Gradient-boosted trees over binned features, used only to generate candidate rules."""

    def __init__(
        self, features: Mapping[str, np.ndarray], labels: np.ndarray, prior: float
    ):
        self._features, self._labels = features, labels
        self._log_odds = np.full(len(labels), prior)
        levels = np.linspace(0, 1, _CUTS_PER_FEATURE)
        self._bins = {
            name: np.searchsorted(
                np.union1d(
                    np.quantile(values, levels), values.min() + levels * np.ptp(values)
                ),
                values,
            )
            for name, values in features.items()
        }

    def paths(self, trees: int, depth: int) -> Iterator[Rule]:
        """Yield each tree's paths, cycling through depths and subsampling rows and features."""
        rng = np.random.default_rng(0)
        names = list(self._features)
        for tree in range(trees):
            probs = _sigmoid(self._log_odds)
            sample_mask = rng.random(len(probs)) < _ROW_SHARE
            moments = (
                np.array([self._labels - probs, probs * (1 - probs)]) * sample_mask
            )
            sampled_features = rng.permutation(names)[
                : max(1, round(_FEATURE_SHARE * len(names)))
            ]
            rows = np.arange(len(probs))
            yield from self._grow(
                (), rows, moments, sampled_features.tolist(), 1 + tree % depth
            )

    def _grow(
        self,
        path: Rule,
        rows: np.ndarray,
        moments: np.ndarray,
        names: Sequence[str],
        depth: int,
    ) -> Iterator[Rule]:
        """Split a node recursively and yield the paths. Leaves update their rows' log-odds."""
        residual, variance = moments[:, rows]
        splits = (
            self._split(name, rows, residual, variance) for name in names if depth
        )
        gain, name, split_bin = max(splits, default=(0, "", 0))
        if gain < _MIN_GAIN:
            self._log_odds[rows] += (
                _LEARNING_RATE * residual.sum() / (variance.sum() + 1)
            )
            return
        values = self._features[name][rows]
        above = self._bins[name][rows] > split_bin
        threshold = float(values[above].min() + values[~above].max()) / 2
        for side in (False, True):
            branch = tuple(sorted([*path, Condition(name, side, threshold)]))
            yield branch
            yield from self._grow(
                branch, rows[above == side], moments, names, depth - 1
            )

    def _split(
        self, name: str, rows: np.ndarray, residual: np.ndarray, variance: np.ndarray
    ) -> tuple[float, str, int]:
        """Return a feature's best split as (gain, feature name, last bin of the left child)."""
        bins = self._bins[name][rows]
        grad, hess = (
            np.cumsum(np.bincount(bins, moment)) for moment in (residual, variance)
        )
        scores = grad**2 / (hess + 1) + (grad[-1] - grad) ** 2 / (hess[-1] - hess + 1)
        return scores.max() - scores[-1], name, int(scores.argmax())


def _evaluate_rule(
    rule: Rule, features: Mapping[str, np.ndarray] | Column
) -> np.ndarray | Column:
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum the terms pairwise to keep the expression tree shallow."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
