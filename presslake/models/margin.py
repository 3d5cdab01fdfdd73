"""Linear support vector machine with squared hinge loss, solved exactly by Newton's method.

The loss reduces to least squares on the rows inside the margin, so each pass aggregates their normal
equations, and the solver converges within a few dozen passes (Keerthi and DeCoste, 2005). Spark's
`LinearSVC` takes about a thousand passes on these features and still stops short of the optimum.
"""

from collections.abc import Generator, Iterator, Mapping, Sequence

import numpy as np

from presslake.models.design import Chunk, DesignMatrix, packed_design
from presslake.models.lockstep import fit_with_shared_passes
from presslake.models.scorers import LinearModel
from presslake.models.training_set import TrainingSet
from presslake.schemas import LABELS

# Convergence threshold for the gradient norm relative to its initial value; below it only rounding error remains.
TOLERANCE = 1e-9


def fit_linear_svm(train: TrainingSet, c: float, max_iterations: int) -> LinearModel:
    """Fit an SVM on standardised features, minimising `c` * class-balanced loss + ||weights||^2 / 2.

    The intercept is treated as the weight of a constant feature, so it is also penalised.
    """
    return fit_linear_svms(train, [train], c, max_iterations)[0]


def fit_linear_svms(
    train: TrainingSet, parts: Sequence[TrainingSet], c: float, max_iterations: int
) -> list[LinearModel]:
    """Fit the `fit_linear_svm` model on each subset in `parts`, sharing passes over one cached copy of `train`."""
    class_weights = np.zeros((len(parts), len(LABELS)))
    for part_class_weights, part in zip(class_weights, parts, strict=True):
        for label, class_size in part.class_sizes.items():
            part_class_weights[label] = (
                2 * c * part.size / (len(part.class_sizes) * class_size)
            )

    with packed_design(train, parts) as design:
        current_weights = None

        def run_pass(requests: Mapping[int, np.ndarray]) -> Iterator[np.ndarray]:
            nonlocal current_weights
            previous_weights, current_weights = current_weights, np.zeros(
                (len(parts), design.size)
            )
            for part_id, weights in requests.items():
                current_weights[part_id] = design.scalings[part_id].unscaled(weights)
            return _compute_objective_deltas(
                design, class_weights, list(requests), previous_weights, current_weights
            )

        solutions = fit_with_shared_passes(
            [_minimise_loss(design.size, max_iterations) for _ in parts], run_pass
        )
    return [
        scaling.model(weights)
        for scaling, weights in zip(design.scalings, solutions, strict=True)
    ]


def _compute_objective_deltas(
    design: DesignMatrix,
    class_weights: np.ndarray,
    part_ids: Sequence[int],
    previous_weights: np.ndarray | None,
    current_weights: np.ndarray,
) -> Iterator[np.ndarray]:
    """Compute each subset's objective matrix update from the rows that crossed the margin since the previous pass."""
    scalings = design.scalings

    def compute_chunk_deltas(chunk: Chunk) -> Iterator[np.ndarray]:
        is_in_margin = chunk.members & (chunk.margins(current_weights) < 1)
        was_in_margin = chunk.members & (
            previous_weights is not None and chunk.margins(previous_weights) < 1
        )
        # Few rows cross the margin in later passes, so the output matrix dominates the cost of a product.
        # Rows leaving the margin therefore share one product with those entering it, using negated weights.
        for part_id in part_ids:
            changed_rows = np.flatnonzero(
                is_in_margin[part_id] != was_in_margin[part_id]
            )
            labels = chunk.labels[changed_rows]
            directions = np.where(is_in_margin[part_id, changed_rows], 1, -1)
            sample_weights = directions * class_weights[part_id, labels]
            yield (
                scalings[part_id].gram(
                    chunk.values[changed_rows], 2 * labels - 1, sample_weights
                )
                if len(changed_rows)
                else 0
            )

    return design.summed(compute_chunk_deltas, len(part_ids))


def _minimise_loss(
    num_weights: int, max_iterations: int
) -> Generator[np.ndarray, np.ndarray, np.ndarray]:
    # With v = [weights, -1], the objective is locally the quadratic form v^T M v / 2, where M is this matrix.
    matrix = np.diag([1.0] * num_weights + [0.0])
    best_weights = None
    best_objective = np.inf
    weights = np.zeros(num_weights)
    initial_grad_norm = None
    for _ in range(max_iterations):
        augmented = np.append(weights, -1)
        matrix += yield weights
        objective = augmented @ matrix @ augmented / 2
        grad_norm = np.linalg.norm(matrix[:-1] @ augmented)
        initial_grad_norm = (
            grad_norm if initial_grad_norm is None else initial_grad_norm
        )
        if objective > best_objective and grad_norm > TOLERANCE * initial_grad_norm:
            weights = (best_weights + weights) / 2
            continue
        best_weights, best_objective = weights, objective
        if grad_norm <= TOLERANCE * initial_grad_norm:
            break
        weights = np.linalg.solve(matrix[:-1, :-1], matrix[:-1, -1])
    return best_weights
