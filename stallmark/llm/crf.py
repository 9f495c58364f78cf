"""A linear-chain conditional random field with two labels, bad and good, trained on chain-level labels.

A labelling's score is the sum of `features @ weights` over its good lines, plus `coupling` for each adjacent pair
with the same label. With two labels, any other transition matrix differs from this only in the weights.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from stallmark.llm.arrays import expand_runs, lengths_to_offsets

REGULARIZATION = 0.05
FINITE_DIFFERENCE_STEP = 1e-6

# Optimization stops once the relative decrease in loss over the last LBFGS_HISTORY_SIZE steps falls below this.
TOLERANCE = 1e-3
LBFGS_HISTORY_SIZE = 10


def marginals(
    logits: np.ndarray, coupling: float | np.ndarray, chain_lengths: np.ndarray
) -> np.ndarray:
    """Compute the probability that each line is good, using forward-backward over concatenated chains.

    `logits` holds the unary log odds of each line; pass one column per model to evaluate several at once. Each step
    is vectorized across chains, which are sorted longest first so that the active ones always form a prefix.
    """
    sort_indices = np.argsort(-chain_lengths)
    offsets = lengths_to_offsets(chain_lengths)
    active_counts = np.searchsorted(
        -chain_lengths[sort_indices], -np.arange(1, chain_lengths.max(initial=0))
    )
    marginal_logits = logits.astype(np.float64)
    for start_indices, direction in ((offsets[:-1], 1), (offsets[1:] - 1, -1)):
        line_indices = start_indices[sort_indices]
        belief = logits[line_indices]
        for num_active in active_counts:
            line_indices = line_indices[:num_active] + direction
            belief = belief[:num_active]
            message = np.logaddexp(belief + coupling, 0) - np.logaddexp(
                belief, coupling
            )
            marginal_logits[line_indices] += message
            belief = logits[line_indices] + message
    return (1 + np.tanh(marginal_logits / 2)) / 2


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize `objective` using L-BFGS with backtracking line search. The loss must have a positive lower bound."""
    loss, gradient = objective(params)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    losses = deque([np.inf], maxlen=LBFGS_HISTORY_SIZE)
    while losses[0] - loss > TOLERANCE * loss:
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            step, grad_delta = history[-1]
            direction *= step @ grad_delta / (grad_delta @ grad_delta)
        else:
            direction /= 1 + np.abs(gradient).sum()
        for step, grad_delta in history:
            direction = (
                direction
                + (alphas.pop() - grad_delta @ direction / (step @ grad_delta)) * step
            )
        while (trial := objective(params + direction))[0] > loss:
            direction /= 2
        if direction @ (trial[1] - gradient) > 0:
            history.append((direction, trial[1] - gradient))
        losses.append(loss)
        params, (loss, gradient) = params + direction, trial
    return params


@dataclass(frozen=True)
class ChainModel:
    weights: np.ndarray
    coupling: float

    def good(self, features: np.ndarray, chain_lengths: np.ndarray) -> np.ndarray:
        """Return the probability that each line is good, given its whole chain."""
        return marginals(features @ self.weights, self.coupling, chain_lengths)

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        chain_lengths: np.ndarray,
        line_weights: np.ndarray,
        labels: np.ndarray,
    ) -> "ChainModel":
        """Maximize the likelihood of the 0/1 chain labels, each modelled as the label of a line sampled by `line_weights`.

        Line labels are latent, so a good line in a bad text is not trained as a negative example. The Jacobian of
        the marginals is symmetric, so a single perturbed pass backpropagates the gradient through forward-backward
        (Domke, "Implicit Differentiation by Perturbation", 2010).
        """
        chain_indices, features = expand_runs(chain_lengths)[0], features.astype(
            np.float64
        )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            logits = features @ params[:-1]
            coupling = params[-1]
            probs = marginals(logits, coupling, chain_lengths)
            likelihoods = (
                np.abs(1 - labels - np.bincount(chain_indices, line_weights * probs))
                * 0.999
                + 0.0005
            )
            grad_probs = (
                line_weights * ((1 - 2 * labels) * 0.999 / likelihoods)[chain_indices]
            )
            perturbed_probs = marginals(
                np.column_stack([logits + FINITE_DIFFERENCE_STEP * grad_probs, logits]),
                coupling + np.array([0, FINITE_DIFFERENCE_STEP]),
                chain_lengths,
            )
            grad_logits, dprobs_dcoupling = (
                perturbed_probs.T - probs
            ) / FINITE_DIFFERENCE_STEP
            loss = REGULARIZATION * params @ params / 2 - np.log(likelihoods).sum()
            return loss, REGULARIZATION * params + np.append(
                grad_logits @ features, dprobs_dcoupling @ grad_probs
            )

        best_params = _minimize(objective, np.zeros(features.shape[1] + 1))
        return cls(best_params[:-1], float(best_params[-1]))
