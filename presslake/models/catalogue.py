"""Registry of models that can be trained by name."""

from presslake.models import linear, trees
from presslake.models.stacking import Learner
from presslake.schemas import (
    BASE_MODELS,
    BOOSTED,
    DEEP_BOOSTING,
    ENSEMBLE,
    FOREST,
    FOREST_STACK,
    LOGISTIC,
    SVM,
)

LEARNERS: dict[str, Learner] = {
    LOGISTIC: linear.fit_logistic,
    SVM: linear.fit_calibrated_svm,
    BOOSTED: trees.fit_boosted_trees,
    DEEP_BOOSTING: trees.fit_deep_boosting,
    FOREST: trees.fit_random_forest,
}

# Maps each stacked ensemble to the base learners whose probabilities it combines.
STACKS: dict[str, dict[str, Learner]] = {
    ENSEMBLE: {name: LEARNERS[name] for name in BASE_MODELS},
    FOREST_STACK: {name: LEARNERS[name] for name in (DEEP_BOOSTING, FOREST, LOGISTIC)},
}
