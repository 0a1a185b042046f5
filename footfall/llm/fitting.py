"""Univariate logistic regression and gradient-boosted trees, fitted to samples of bounded size."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression of ``labels`` on ``values`` and return the intercept and slope.

    Targets are smoothed away from 0 and 1 (Platt, 1999), so the coefficients stay finite for separable classes.
    """
    n_positives = labels.sum()
    targets = np.where(
        labels,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )
    design_matrix = np.column_stack([np.ones(len(values)), values])

    def loss(coefs: np.ndarray) -> float:
        return np.sum(
            np.logaddexp(0, design_matrix @ coefs) - targets * (design_matrix @ coefs)
        )

    coefs = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(design_matrix @ coefs)
        hessian = design_matrix.T @ (
            design_matrix * (probs * (1 - probs))[:, None]
        ) + 1e-9 * np.eye(2)
        newton_step = np.linalg.solve(hessian, design_matrix.T @ (targets - probs))
        coefs = min(
            (
                coefs + newton_step * step_size
                for step_size in (1, 1 / 2, 1 / 8, 1 / 64, 0)
            ),
            key=loss,
        )
    return float(coefs[0]), float(coefs[1])


@dataclass(frozen=True)
class TreeNode:
    """A decision tree node that splits on a boolean feature. Each child is another node or a leaf value."""

    feature: int
    if_set: TreeNode | float
    otherwise: TreeNode | float


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 40,
    max_depth: int = 4,
    learning_rate: float = 0.4,
) -> list[TreeNode | float]:
    """Fit gradient-boosted trees with logistic loss. Each takes a Newton step, and their outputs sum to the logit."""
    trees, logits = [], np.zeros(len(labels))
    for _ in range(n_trees):
        probs = sigmoid(logits)
        trees.append(
            _grow_tree(
                features,
                learning_rate * (labels - probs),
                probs * (1 - probs),
                max_depth,
            )
        )
        logits += predict_tree(trees[-1], features)
    return trees


def _grow_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> TreeNode | float:
    resid_sum = residuals.sum()
    hess_sum = hessians.sum()
    if depth:
        resid_if_set = residuals @ features
        hess_if_set = hessians @ features
        gains = resid_if_set**2 / (hess_if_set + 1) + (
            resid_sum - resid_if_set
        ) ** 2 / (hess_sum - hess_if_set + 1)
        best_feature = int(gains.argmax())
        if gains[best_feature] > resid_sum**2 / (hess_sum + 1) + 0.05:
            masks = features[:, best_feature], ~features[:, best_feature]
            return TreeNode(
                best_feature,
                *(
                    _grow_tree(
                        features[mask], residuals[mask], hessians[mask], depth - 1
                    )
                    for mask in masks
                ),
            )
    return float(resid_sum / (hess_sum + 1))


def predict_tree(tree: TreeNode | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, TreeNode):
        return np.full(len(features), tree)
    branch_predictions = (
        predict_tree(branch, features) for branch in (tree.if_set, tree.otherwise)
    )
    return np.where(features[:, tree.feature], *branch_predictions)
