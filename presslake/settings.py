"""Settings for feature engineering and model training."""

import os
from collections.abc import Mapping
from dataclasses import Field, dataclass, fields
from typing import Self

from presslake.errors import InvalidInputError

ENVIRONMENT_PREFIX = "PRESSLAKE_"


@dataclass(frozen=True)
class LearningSettings:
    """Sample options, transformer and model hyperparameters, and the random seed.

    The subject can leak the label, and duplicate content can end up in different splits;
    `with_subject=False` and `distinct_content=True` prevent this leakage. Models train on a stratified
    sample of at most `max_train_rows` training rows. The transformers are still fitted on the full
    train split, and every sample is scored. `deep_leaf_rows` is the minimum leaf size for depth-6
    boosting; a value of 1 leaves the trees unpruned, which generalises worse on small datasets.
    """

    seed: int = 42
    with_subject: bool = True
    distinct_content: bool = False
    max_train_rows: int = 500_000
    max_terms: int = 5000
    components: int = 300
    folds: int = 3
    max_iterations: int = 5000
    boosted_trees: int = 300
    boosted_depth: int = 3
    deep_leaf_rows: int = 20
    learning_rate: float = 0.05
    forest_trees: int = 200
    forest_depth: int = 15

    @classmethod
    def from_environment(cls, environment: Mapping[str, str] = os.environ) -> Self:
        """Load settings from environment variables such as `PRESSLAKE_MAX_TERMS`, falling back to the defaults."""
        overrides = {
            setting: environment.get(ENVIRONMENT_PREFIX + setting.name.upper())
            for setting in fields(cls)
        }
        return cls(
            **{
                setting.name: _parse_setting(setting, value)
                for setting, value in overrides.items()
                if value is not None
            }
        )


def _parse_setting(setting: Field, value: str) -> int | float | bool:
    try:
        return (
            {"true": True, "false": False}[value.lower()]
            if setting.type is bool
            else setting.type(value)
        )
    except (KeyError, ValueError):
        raise InvalidInputError(
            f"The setting {setting.name} must be {setting.type.__name__}, not {value!r}."
        ) from None


DEFAULT_SETTINGS = LearningSettings()
