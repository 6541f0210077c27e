"""Linear classifier trained with the non-negative positive-unlabelled risk (Kiryo et al., 2017)."""

from typing import NamedTuple

import numpy as np

_NUM_STEPS = 300
_LEARNING_RATE = 0.2
# L1 penalty on the sparse weights, relative to one positive example's contribution to the risk.
_SPARSITY_PENALTY = 0.05


class DesignMatrix(NamedTuple):
    """A few dense features, shaped (features, rows), followed by sparse features in COO format."""

    dense: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @property
    def row_count(self) -> int:
        return self.dense.shape[1]

    def margins(self, weights: np.ndarray) -> np.ndarray:
        dense_weights, sparse_weights = np.split(weights, [len(self.dense)])
        sparse_margins = np.bincount(
            self.rows, sparse_weights[self.columns] * self.values, self.row_count
        )
        return (dense_weights[:, None] * self.dense).sum(axis=0) + sparse_margins

    def gradient(self, margin_grads: np.ndarray, width: int) -> np.ndarray:
        """Return the gradient of the mean loss, given the loss derivative at each row's margin."""
        sparse_grad = np.bincount(
            self.columns, margin_grads[self.rows] * self.values, width - len(self.dense)
        )
        return (
            np.concatenate([(self.dense * margin_grads).sum(axis=1), sparse_grad])
            / self.row_count
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins, -50, 50)))


def logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the logistic loss and its derivative, treating the examples as negative."""
    return np.logaddexp(0, margins), sigmoid(margins)


def sigmoid_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``logistic_loss``, but bounded: a smooth approximation of the 0-1 loss."""
    loss = sigmoid(margins)
    return loss, loss * (1 - loss)


def risk_gradient(
    positive: DesignMatrix,
    unlabelled: DesignMatrix,
    prior: float,
    weights: np.ndarray,
    loss_fn=sigmoid_loss,
) -> np.ndarray:
    """Return the gradient of ``prior * R_p(+) + max(0, R_u(-) - prior * R_p(-))``.

    If the estimated negative-class risk is below zero, return the negated gradient of that term
    instead, so that the update moves it back toward zero.
    """
    width = len(weights)
    margins = positive.margins(weights)
    pos_as_neg_loss, pos_as_neg_grads = loss_fn(margins)
    unlabelled_loss, unlabelled_grads = loss_fn(unlabelled.margins(weights))
    negative_risk_grad = unlabelled.gradient(unlabelled_grads, width)
    negative_risk_grad -= prior * positive.gradient(pos_as_neg_grads, width)
    if unlabelled_loss.mean() < prior * pos_as_neg_loss.mean():
        return -negative_risk_grad
    return negative_risk_grad - prior * positive.gradient(loss_fn(-margins)[1], width)


def fit_weights(
    positive: DesignMatrix, unlabelled: DesignMatrix, prior: float, width: int
) -> np.ndarray:
    """Minimise the risk with Adam, constraining the sparse feature weights to be non-negative.

    The sigmoid loss is robust to label noise, but its gradient vanishes far from a good fit, so the
    convex logistic loss runs first as a warm start.
    """
    weights = np.zeros(width)
    sparse_slice = slice(len(positive.dense), None)
    for loss_fn in (logistic_loss, sigmoid_loss):
        first_moment = np.zeros(width)
        second_moment = np.zeros(width)
        for step in range(1, _NUM_STEPS + 1):
            gradient = risk_gradient(positive, unlabelled, prior, weights, loss_fn)
            gradient[sparse_slice] += _SPARSITY_PENALTY * prior / positive.row_count
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            direction = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
            )
            weights -= _LEARNING_RATE * (1 - step / _NUM_STEPS) * direction
            weights[sparse_slice] = np.maximum(weights[sparse_slice], 0)
    return weights
