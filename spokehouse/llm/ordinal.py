"""Fit a cumulative-link (proportional odds) regression to a bounded sample of sparse rows.

All grades share one linear score, split by ordered thresholds: the probability of a grade above
threshold ``j`` is ``sigmoid(score - threshold[j])`` (McCullagh, 1980).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

_LBFGS_HISTORY_SIZE = 8
_MAX_ITERATIONS = 80
_PENALTY = 0.05
_SMOOTHING = 1e-6


class SparseBlock(NamedTuple):
    """A block of examples: features in sparse COO format, plus each example's grade rank."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    ranks: np.ndarray


def fit_cumulative_link(
    blocks: Sequence[SparseBlock], width: int, family_starts: Sequence[int] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Fit ``width`` feature weights and ascending thresholds by penalized maximum likelihood.

    Ranks must be consecutive integers from 0. Features that separate the grades no better than
    chance get zero weight. The chance level is computed per feature family, so a few dense features
    need not beat the strongest spurious correlation among a million sparse ones. ``family_starts``
    lists the family boundaries. Examples are processed in blocks to keep temporary arrays small.
    """
    n_thresholds = max((int(b.ranks.max()) for b in blocks), default=0)
    weights = np.zeros(width)
    if not n_thresholds:
        return weights, np.empty(0)
    feature_scales = _compute_feature_scales(blocks, width, family_starts)
    used, blocks = np.flatnonzero(feature_scales), _select_used_columns(
        blocks, feature_scales > 0
    )
    scale = feature_scales[used]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        steps = params[:n_thresholds]
        coefs = params[n_thresholds:]
        scaled_coefs = coefs * scale
        thresholds = _to_ordered_thresholds(steps)
        loss = _PENALTY / 2 * (coefs @ coefs)
        threshold_grad = 0.0
        weight_grad = 0.0
        for row, column, value, ranks in blocks:
            scores = np.bincount(row, value * scaled_coefs[column], len(ranks))
            nll, score_grad, block_threshold_grad = _negative_log_likelihood(
                scores, thresholds, ranks
            )
            loss += nll
            threshold_grad += block_threshold_grad
            weight_grad += np.bincount(column, value * score_grad[row], len(used))
        step_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, np.exp(steps[1:])
        )
        return loss, np.concatenate([step_grad, weight_grad * scale + _PENALTY * coefs])

    solution = _minimize(objective, np.zeros(n_thresholds + len(used)))
    weights[used] = solution[n_thresholds:] * scale
    return weights, _to_ordered_thresholds(solution[:n_thresholds])


def _to_ordered_thresholds(steps: np.ndarray) -> np.ndarray:
    """Build thresholds from the first threshold and log gaps, which guarantees ascending order."""
    return np.cumsum(np.append(steps[0], np.exp(steps[1:])))


def _select_used_columns(
    blocks: Sequence[SparseBlock], is_used: np.ndarray
) -> list[SparseBlock]:
    """Drop unused columns from each block and reindex the rest from 0."""
    new_index = np.cumsum(is_used, dtype=np.int32) - 1
    filtered = []
    for row, column, value, ranks in blocks:
        mask = is_used[column]
        filtered.append(
            SparseBlock(row[mask], new_index[column[mask]], value[mask], ranks)
        )
    return filtered


def _compute_feature_scales(
    blocks: Sequence[SparseBlock], width: int, family_starts: Sequence[int]
) -> np.ndarray:
    """Compute scales that standardize features and shrink them by their explained variance ratio.

    Most words are rare and would overfit a small sample without shrinkage. For an uninformative
    feature, the fraction of variance explained by the grades times the sample size is roughly
    chi-squared, and the maximum over ``m`` such features is about ``2 ln m``. Features that do not
    exceed this level get a scale of 0.
    """
    counts = np.bincount(np.concatenate([block.ranks for block in blocks]))
    sums = np.zeros((len(counts), width))
    mean_square = np.zeros(width)
    for row, column, value, ranks in blocks:
        sums += np.bincount(ranks[row] * width + column, value, sums.size).reshape(
            sums.shape
        )
        mean_square += np.bincount(column, value**2, width) / counts.sum()
    mean = sums.sum(axis=0) / counts.sum()
    between_class_var = (sums**2 / counts[:, None]).sum(axis=0) / counts.sum() - mean**2
    explained = between_class_var / (mean_square - mean**2 + _SMOOTHING)
    families = np.split(mean_square, family_starts)
    levels = [
        2 * np.log(max(np.count_nonzero(family), 1)) / counts.sum()
        for family in families
    ]
    chance_level = np.repeat(levels, list(map(len, families)))
    return np.where(explained > chance_level, explained, 0) / np.sqrt(
        mean_square + _SMOOTHING
    )


def _negative_log_likelihood(
    scores: np.ndarray, thresholds: np.ndarray, ranks: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the loss and its gradients with respect to the scores and the thresholds."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower, upper = edges[ranks], edges[ranks + 1]
    upper_nll = np.logaddexp(0, scores - upper)
    lower_nll = np.logaddexp(0, lower - scores)
    gap_term = -np.expm1(lower - upper)
    p_above = -np.expm1(-upper_nll)
    p_below = -np.expm1(-lower_nll)
    gap_grad = 1 / gap_term - 1
    edge_grad = np.bincount(ranks, p_below + gap_grad, len(edges))
    edge_grad -= np.bincount(ranks + 1, p_above + gap_grad, len(edges))
    return (
        float(np.sum(upper_nll + lower_nll - np.log(gap_term))),
        p_above - p_below,
        edge_grad[1:-1],
    )


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize ``objective`` using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(_MAX_ITERATIONS):
        step = -_newton_direction(gradient, history)
        # Overflow gives a non-finite loss, so the step is halved like any other rejected step.
        with np.errstate(all="ignore"):
            while not (trial := objective(params + step))[0] <= loss + 1e-4 * (
                gradient @ step
            ):
                step /= 2
        improvement = loss - trial[0]
        grad_diff = trial[1] - gradient
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
        params, (loss, gradient) = params + step, trial
        if improvement <= 1e-6 * loss:
            break
    return params


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
