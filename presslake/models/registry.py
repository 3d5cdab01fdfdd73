"""Registry of named models, each linked to the feature transformers it was trained with.

A name resolves to a small metadata document. Large model components are saved only once, so a
stacked ensemble shares them with its base models and publishing an alias does not copy them.
"""

from dataclasses import asdict
from functools import partial

from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.sql import SparkSession

from presslake.errors import MissingInputError
from presslake.models.binned import TreeEnsemble
from presslake.models.scorers import (
    CalibratedSvm,
    Classifier,
    LinearModel,
    LogisticLink,
    Scorer,
    Stack,
)
from presslake.session import run_concurrently
from presslake.sources import folders
from presslake.sources.documents import StoredDocument, read_document

BEST_MODEL = "best_model"

COMPONENT_TYPES = {
    model_cls.__name__: model_cls
    for model_cls in (
        GBTClassificationModel,
        LogisticRegressionModel,
        RandomForestClassificationModel,
        TreeEnsemble,
    )
}


class ModelRegistry:
    """Saves and loads named models under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = f"{root}/models"
        self._parts: dict[str, Model | TreeEnsemble] = {}

    def save(
        self,
        name: str,
        scorer: Scorer,
        transformers: str,
        built_from: str | None = None,
    ) -> None:
        """Save `scorer` as `name`, replacing any existing model with that name."""
        metadata = {
            "scorer": self._describe(scorer),
            "transformers": transformers,
            "built_from": built_from,
        }
        self._document(name).replace(metadata)

    def publish(self, name: str, alias: str = BEST_MODEL) -> None:
        """Point `alias` at the model currently saved as `name`."""
        self._document(alias).replace(read_document(self.spark, self.path(name)))

    def load(self, name: str) -> Scorer:
        """Load the model saved as `name`, raising `MissingInputError` if it or any component is missing."""
        return self._restore(read_document(self.spark, self.path(name))["scorer"])

    def transformers_of(self, name: str) -> str:
        """Return the directory of the feature transformers for the model `name`."""
        return read_document(self.spark, self.path(name))["transformers"]

    def path(self, name: str) -> str:
        """Return the directory of the current version of `name`."""
        version_dir = self._document(name).current_folder()
        if version_dir is None:
            raise MissingInputError(
                f"No model named {name} is saved in {self.folder}; train it first."
            )
        return version_dir

    def is_built_from(self, name: str, inputs: str) -> bool:
        """Return whether `name` exists and was trained on the input version identified by `inputs`."""
        version_dir = self._document(name).current_folder()
        return (
            version_dir is not None
            and read_document(self.spark, version_dir)["built_from"] == inputs
        )

    def _document(self, name: str) -> StoredDocument:
        return StoredDocument(self.spark, f"{self.folder}/{name}")

    def _describe(self, scorer: Scorer) -> dict:
        match scorer:
            case Stack(bases, meta):
                return {
                    "bases": {
                        name: self._describe(base) for name, base in bases.items()
                    },
                    "meta": asdict(meta),
                }
            case CalibratedSvm(members):
                return {
                    "members": [[asdict(svm), asdict(link)] for svm, link in members]
                }
            case Classifier(model):
                return {"model": self._save_part(model)}
            case LinearModel():
                return asdict(scorer)

    def _restore(self, spec: dict) -> Scorer:
        match spec:
            case {"bases": bases, "meta": meta}:
                base_models = run_concurrently(
                    self.spark,
                    (partial(self._restore, base) for base in bases.values()),
                )
                return Stack(
                    dict(zip(bases, base_models, strict=True)), LogisticLink(**meta)
                )
            case {"members": members}:
                return CalibratedSvm(
                    [
                        (LinearModel(**svm), LogisticLink(**link))
                        for svm, link in members
                    ]
                )
            case {"model": component_key}:
                return Classifier(self._load_part(component_key))
            case {"coefficients": coefficients, "intercept": intercept}:
                return LinearModel(coefficients, intercept)

    def _save_part(self, model: Model | TreeEnsemble) -> str:
        component_key = f"{type(model).__name__}/{model.uid}"
        if component_key not in self._parts:
            model.save(f"{self.folder}/parts/{component_key}")
            self._parts[component_key] = model
        return component_key

    def _load_part(self, component_key: str) -> Model | TreeEnsemble:
        if component_key not in self._parts:
            path = f"{self.folder}/parts/{component_key}"
            if not folders.exists(self.spark, path):
                raise MissingInputError(f"A part of a saved model is missing: {path}.")
            self._parts[component_key] = COMPONENT_TYPES[
                component_key.partition("/")[0]
            ].load(path)
        return self._parts[component_key]
