"""Batched forward-backward inference for linear-chain models."""

from typing import NamedTuple

import numpy as np

_LANE_STEPS = 64
_TOLERANCE = 1e-12


class Posterior(NamedTuple):
    """Marginal label probabilities at each position (``labels``) and expected transition counts (``moves``)."""

    labels: np.ndarray
    moves: np.ndarray


def forward_backward(
    potentials: np.ndarray, transitions: np.ndarray, is_chain_start: np.ndarray
) -> Posterior:
    """Compute the posterior for a batch of concatenated chains.

    Args:
        potentials: exponentiated emission scores, indexed by position and label.
        transitions: exponentiated transition scores, indexed by label and next label.
        is_chain_start: boolean mask marking the first position of each chain.
    """
    ones = np.ones((len(transitions), 1))
    alpha = (
        _compute_forward_messages(potentials, transitions, is_chain_start) * potentials
    )
    beta = _compute_forward_messages(
        potentials[::-1], transitions.T, np.roll(is_chain_start, -1)[::-1]
    )[::-1]
    marginals = alpha * beta
    left, right = alpha[:-1], (potentials * beta)[1:]
    weight = ~is_chain_start[1:, None] / (((left @ transitions) * right) @ ones)
    return Posterior(
        marginals / (marginals @ ones), transitions * (left.T @ (right * weight))
    )


def _compute_forward_messages(
    potentials: np.ndarray, transitions: np.ndarray, is_chain_start: np.ndarray
) -> np.ndarray:
    """Compute the label distribution at each position given the preceding positions.

    Iterating over a long chain one word at a time vectorises poorly, so positions are split into short lanes that
    are processed in lockstep. Each lane is recomputed until its input message matches the previous lane's output.
    """
    num_positions, num_labels = potentials.shape
    padding = -num_positions % _LANE_STEPS
    emissions = np.pad(potentials, ((0, padding), (0, 0)), constant_values=1).reshape(
        -1, _LANE_STEPS, num_labels
    )
    emissions = np.ascontiguousarray(emissions.transpose(1, 2, 0))
    reset_mask = np.pad(is_chain_start, (0, padding)).reshape(-1, _LANE_STEPS).T
    num_lanes = reset_mask.shape[1]
    messages = np.empty_like(emissions)
    lane_inputs = np.full((num_labels, num_lanes + 1), 1 / num_labels)
    pending = np.arange(num_lanes)
    while len(pending):
        active = slice(num_lanes) if 2 * len(pending) > num_lanes else pending
        message = lane_inputs[:, active]
        for step in range(_LANE_STEPS):
            messages[step][:, active] = message = np.where(
                reset_mask[step, active], 1 / num_labels, message
            )
            message = transitions.T @ (message * emissions[step][:, active])
            message /= message.sum(axis=0)
        next_lanes = np.arange(num_lanes)[active] + 1
        changed = (
            np.abs(lane_inputs[:, next_lanes] - message) > _TOLERANCE * message
        ).any(axis=0)
        lane_inputs[:, next_lanes] = message
        pending = next_lanes[changed & (next_lanes < num_lanes)]
    return messages.transpose(2, 0, 1).reshape(-1, num_labels)[:num_positions]
