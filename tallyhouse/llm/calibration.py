"""Convert raw classifier scores to probabilities with Platt scaling (Platt, 1999)."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_RIDGE_PENALTY = 0.01


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert ``log_odds`` to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(log_odds / 2))


class Calibration(NamedTuple):
    """A linear mapping from score to log-odds, and the logistic ``loss`` of the fit."""

    slope: float
    intercept: float
    loss: float

    @classmethod
    def fit(
        cls, scores: np.ndarray, positives: np.ndarray, negatives: np.ndarray
    ) -> "Calibration":
        """Fit to a histogram of positive and negative example counts for each of ``scores``.

        Labels are smoothed with one pseudo-count of the opposite label per class, so small or
        perfectly separable samples never yield 0 or 1. With no examples, every probability is 0.5.
        """
        counts = positives + negatives
        targets = positives * (1 - 1 / (positives.sum() + 2)) + negatives / (
            negatives.sum() + 2
        )
        design = np.column_stack([scores, np.ones(len(scores))])

        def compute_loss(coefs: np.ndarray) -> float:
            log_odds = design @ coefs
            return (
                counts @ np.logaddexp(0, log_odds)
                - targets @ log_odds
                + _RIDGE_PENALTY * coefs @ coefs / 2
            )

        coefs = np.zeros(2)
        for _ in range(30):
            probs = sigmoid(design @ coefs)
            gradient = design.T @ (counts * probs - targets) + _RIDGE_PENALTY * coefs
            hessian = (
                design.T * counts * probs * (1 - probs)
            ) @ design + _RIDGE_PENALTY * np.eye(2)
            step = np.linalg.solve(hessian, gradient)
            coefs = min(
                (coefs - step / 2**halvings for halvings in range(12)), key=compute_loss
            )
        return cls(float(coefs[0]), float(coefs[1]), float(compute_loss(coefs)))

    def cheapest_threshold(
        self,
        scores: np.ndarray,
        positives: np.ndarray,
        negatives: np.ndarray,
        false_negative_cost: float,
    ) -> float:
        """Return the probability threshold that minimizes misclassification cost on a histogram.

        Ties go to the threshold closest to the optimum for a perfectly calibrated model.
        """
        probs = sigmoid(scores * self.slope + self.intercept)
        bayes_threshold = 1 / (1 + false_negative_cost)

        def compute_cost(threshold: float) -> tuple[float, float]:
            y_pred = probs >= threshold
            return false_negative_cost * positives[~y_pred].sum() + negatives[
                y_pred
            ].sum(), abs(threshold - bayes_threshold)

        return min(
            [bayes_threshold, *(step / 20 for step in range(1, 20))], key=compute_cost
        )

    def probability(self, score: Column) -> Column:
        """Return the calibrated probability for a column of raw scores."""
        return 0.5 * (1 + F.tanh((score * self.slope + self.intercept) / 2))
