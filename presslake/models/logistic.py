"""L2-regularised logistic regression for large datasets, solved by Newton's method.

Each pass aggregates the loss, gradient and Hessian, and the solver converges in about ten passes.
The features are strongly correlated, so Spark's L-BFGS takes several hundred.
"""

from collections.abc import Generator, Iterator, Mapping, Sequence
from functools import partial

import numpy as np

from presslake.models.design import Chunk, DesignMatrix, packed_design
from presslake.models.lockstep import fit_with_shared_passes
from presslake.models.scorers import LinearModel
from presslake.models.training_set import TrainingSet

# Stop after a step whose predicted relative decrease in the objective is within this tolerance.
TOLERANCE = 1e-9


def fit_logistic_regressions(
    train: TrainingSet, parts: Sequence[TrainingSet], c: float, max_iterations: int
) -> list[LinearModel]:
    """Fit one model per subset in `parts`, minimising `c` * log loss + ||weights||^2 / 2.

    The penalty applies to the weights of features standardised over the subset; the intercept is not penalised.
    """
    with packed_design(train, parts) as design:
        solutions = fit_with_shared_passes(
            [_minimise_loss(design.size, c, max_iterations) for _ in parts],
            partial(_compute_loss_and_derivatives, design),
        )
    return [
        scaling.model(weights)
        for scaling, weights in zip(design.scalings, solutions, strict=True)
    ]


def _compute_loss_and_derivatives(
    design: DesignMatrix, asked: Mapping[int, np.ndarray]
) -> Iterator[np.ndarray]:
    """Compute the block matrix [[Hessian, gradient], [gradient, loss]] at each subset's weights in `asked`."""
    scalings = {part_id: design.scalings[part_id] for part_id in asked}
    unscaled_weights = np.array(
        [scalings[part_id].unscaled(weights) for part_id, weights in asked.items()]
    )

    def compute_chunk_terms(chunk: Chunk) -> Iterator[np.ndarray]:
        for (part_id, scaling), all_margins in zip(
            scalings.items(), chunk.margins(unscaled_weights), strict=True
        ):
            mask = chunk.members[part_id]
            features = chunk.values[mask]
            signs = 2 * chunk.labels[mask] - 1
            margins = all_margins[mask]
            losses = np.logaddexp(0, -margins)
            error_probs = np.exp(-np.logaddexp(0, margins))
            matrix = scaling.gram(features, signs, error_probs * np.exp(-losses))
            residuals = -signs * error_probs
            matrix[:-2, -1] = (
                residuals @ features - residuals.sum() * scaling.mean
            ) * scaling.scale
            matrix[-2:, -1] = residuals.sum(), losses.sum()
            yield matrix

    return design.summed(compute_chunk_terms, len(asked))


def _minimise_loss(
    num_weights: int, c: float, max_iterations: int
) -> Generator[np.ndarray, np.ndarray, np.ndarray]:
    penalty_mask = np.append(np.ones(num_weights - 1), 0)
    best_weights = np.zeros(num_weights)
    best_objective = np.inf
    weights = np.zeros(num_weights)
    for _ in range(max_iterations):
        loss_terms = c * (yield weights)
        objective = loss_terms[-1, -1] + penalty_mask @ weights**2 / 2
        if objective > best_objective * (1 + TOLERANCE):
            weights = (best_weights + weights) / 2
            continue
        gradient = loss_terms[:-1, -1] + penalty_mask * weights
        step = np.linalg.solve(loss_terms[:-1, :-1] + np.diag(penalty_mask), gradient)
        best_weights = weights
        best_objective = objective
        weights = weights - step
        if gradient @ step / 2 <= TOLERANCE * objective:
            return weights
    return best_weights
