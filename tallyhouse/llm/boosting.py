"""Small gradient-boosted trees for binary classification that compile to a SQL expression."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.calibration import sigmoid

_L2_REGULARIZATION = 1.0
_MIN_SPLIT_GAIN = 0.5


class Split(NamedTuple):
    """A split node. Rows with ``feature`` <= ``threshold`` go to ``low``. Leaves are floats."""

    feature: int
    threshold: float
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to the log-odds of the positive class."""

    trees: tuple[Split | float, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int = 40,
        max_depth: int = 4,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit each tree as one Newton step on the logistic loss (Chen and Guestrin, KDD 2016)."""
        margins, fitted_trees = np.zeros(len(labels)), []
        for _ in range(trees):
            probs = sigmoid(margins)
            fitted_trees.append(
                _grow_tree(
                    features,
                    labels - probs,
                    probs * (1 - probs),
                    max_depth,
                    learning_rate,
                )
            )
            margins += _predict_tree(fitted_trees[-1], features)
        return cls(tuple(fitted_trees))

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row of ``features``."""
        return sum(_predict_tree(tree, features) for tree in self.trees)

    def sql(self, features_expr: str) -> str:
        """Return SQL that computes the log-odds from the array expression ``features_expr``."""

        def tree_to_sql(tree: Split | float) -> str:
            if not isinstance(tree, Split):
                return f"{tree!r}D"
            condition = f"{features_expr}[{tree.feature}] <= {tree.threshold!r}D"
            return f"IF({condition}, {tree_to_sql(tree.low)}, {tree_to_sql(tree.high)})"

        return " + ".join(map(tree_to_sql, self.trees))


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> Split | float:
    def score_node(residual_sum, hessian_sum):
        return residual_sum**2 / (hessian_sum + _L2_REGULARIZATION)

    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_score = score_node(residual_sum, hessian_sum) + _MIN_SPLIT_GAIN
    best_split = None
    for feature in range(features.shape[1] if max_depth else 0):
        values, bins = np.unique(features[:, feature], return_inverse=True)
        low_sums = [
            np.bincount(bins, weights).cumsum()[:-1]
            for weights in (residuals, hessians)
        ]
        scores = score_node(*low_sums) + score_node(
            residual_sum - low_sums[0], hessian_sum - low_sums[1]
        )
        if scores.max(initial=0) > best_score:
            best_bin = scores.argmax()
            best_score = scores[best_bin]
            best_split = (feature, float(values[best_bin : best_bin + 2].mean()))
    if best_split is None:
        return float(learning_rate * residual_sum / (hessian_sum + _L2_REGULARIZATION))
    low_mask = features[:, best_split[0]] <= best_split[1]
    children = [
        _grow_tree(
            features[mask],
            residuals[mask],
            hessians[mask],
            max_depth - 1,
            learning_rate,
        )
        for mask in (low_mask, ~low_mask)
    ]
    return Split(*best_split, *children)


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    low_mask = features[:, tree.feature] <= tree.threshold
    return np.where(
        low_mask, _predict_tree(tree.low, features), _predict_tree(tree.high, features)
    )
