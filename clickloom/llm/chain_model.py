"""A binary linear-chain conditional random field (CRF; Lafferty, McCallum and Pereira, 2001).

The score of a label sequence is the sum of ``features @ weights`` over items labelled 1, plus ``transitions[a, b]`` for
each transition from label ``a`` to label ``b``. Sequences are batched by concatenating their items, and ``lengths``
holds the length of each sequence.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from clickloom.llm.batches import lengths_to_offsets
from clickloom.llm.label_model import sigmoid


class ChainMarginals(NamedTuple):
    """Per-item marginal probabilities of label 1, expected transition counts and the log partition function."""

    marginals: np.ndarray
    transitions: np.ndarray
    log_partition: float


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> ChainMarginals:
    """Compute exact marginals. With binary labels, each message is a single log-odds value."""
    forward = _forward_pass(scores, transitions, lengths)
    backward = _forward_pass(scores[::-1], transitions.T, lengths[::-1])[::-1]
    last_idx = lengths_to_offsets(lengths)[1:][lengths > 0] - 1
    src_idx = np.delete(np.arange(len(scores)), last_idx)

    labels = np.arange(2)
    pairs = (
        transitions
        + forward[src_idx, None, None] * labels[:, None]
        + backward[src_idx + 1, None, None] * labels
    )
    pairs = np.exp(pairs - pairs.max(axis=(1, 2), keepdims=True))
    log_normalizers = np.logaddexp(
        transitions[0, 0], forward[src_idx] + transitions[1, 0]
    )
    return ChainMarginals(
        sigmoid(forward + backward - scores),
        (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0),
        log_normalizers.sum() + np.logaddexp(0, forward[last_idx]).sum(),
    )


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    l2_penalty: float = 1.0,
    max_iter: int = 80,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and transitions that maximize the L2-regularized conditional log-likelihood."""
    src_idx = np.delete(
        np.arange(len(labels)), lengths_to_offsets(lengths)[1:][lengths > 0] - 1
    )
    observed = np.concatenate(
        [
            labels @ features,
            np.bincount(2 * labels[src_idx] + labels[src_idx + 1], minlength=4),
        ]
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        posterior = forward_backward(
            features @ params[:-4], params[-4:].reshape(2, 2), lengths
        )
        expected = np.concatenate(
            [posterior.marginals @ features, posterior.transitions.ravel()]
        )
        loss = (
            posterior.log_partition
            - observed @ params
            + l2_penalty * params @ params / 2
        )
        return loss, expected - observed + l2_penalty * params

    best_params = _minimise_lbfgs(objective, np.zeros(len(observed)), max_iter)
    return best_params[:-4], best_params[-4:].reshape(2, 2)


def _forward_pass(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each item's log-odds given the sequence up to that item, vectorizing each step across sequences."""
    longest_first = np.argsort(-lengths)
    starts = lengths_to_offsets(lengths)[longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    log_odds = scores.astype(np.float64)
    for step in range(1, len(active_counts)):
        item_idx = starts[: active_counts[step]] + step
        messages = np.logaddexp(
            transitions[0], log_odds[item_idx - 1, None] + transitions[1]
        )
        log_odds[item_idx] += messages[:, 1] - messages[:, 0]
    return log_odds


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimize a strictly convex function using L-BFGS with backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    loss, grad = objective(params)
    for _ in range(max_iter):
        direction, alphas = grad, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ direction / (param_delta @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            direction = (
                direction
                * (history[-1][0] @ history[-1][1])
                / (history[-1][1] @ history[-1][1])
            )
        else:
            direction = direction / (1 + np.linalg.norm(grad))
        for param_delta, grad_delta in history:
            direction = (
                direction
                + (alphas.pop() - grad_delta @ direction / (param_delta @ grad_delta))
                * param_delta
            )
        if grad @ direction < 1e-9 * (1 + abs(loss)):
            break
        while (trial := objective(params - direction))[
            0
        ] > loss - 1e-4 * grad @ direction:
            direction = direction / 2
        history.append((-direction, trial[1] - grad))
        params, (loss, grad) = params - direction, trial
    return params
