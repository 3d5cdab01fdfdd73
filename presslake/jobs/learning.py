"""End-to-end ML job: split silver data, build features, then train, evaluate and publish models."""

import logging
from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from presslake.errors import InvalidInputError, MissingInputError
from presslake.features.featurizer import Embedder, Featurizer
from presslake.jobs.samples import SampleStore, build_split_count_aggregates
from presslake.jobs.silver import SilverLayer
from presslake.jobs.stages import select_stages, require_up_to_date, write_tables
from presslake.models.catalogue import LEARNERS, STACKS
from presslake.models.registry import ModelRegistry
from presslake.models.scorers import Scorer, Stack, score_all
from presslake.models.stacking import fit_meta_learner, should_share_passes
from presslake.models.training_set import TrainingSet, with_feature_vector
from presslake.models.trees import validation_curve
from presslake.models.tuning import GridResult, search_logistic_grid
from presslake.operators import evaluation
from presslake.operators.sizing import spread
from presslake.schemas import (
    ARTICLE_KEY,
    BOOSTED,
    MODELS,
    SPLITS,
    TEST,
    TRAIN,
    TUNED_LOGISTIC,
    VALIDATION,
)
from presslake.session import run_concurrently
from presslake.settings import DEFAULT_SETTINGS, LearningSettings
from presslake.sources.documents import StoredDocument
from presslake.sources.store import StoredTable

log = logging.getLogger(__name__)

LEARNING_STAGES = ("samples", "split", "features", "train", "evaluate", "publish")


class Learning:
    """Builds samples, features, models and reports under `root`, by default from the silver table there.

    Each stage records the inputs and settings it ran with. It is skipped while those are unchanged,
    and raises if its upstream stage is stale.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        embedder: Embedder,
        settings: LearningSettings = DEFAULT_SETTINGS,
        silver: SilverLayer | None = None,
    ):
        self.spark = spark
        self.root = root
        self.embedder = embedder
        self.settings = settings
        self.silver = silver or SilverLayer(spark, root)
        self.samples = SampleStore(spark, root, settings)
        self.transformers = StoredDocument(spark, f"{root}/transformers")
        self.features = StoredTable(
            spark, f"{root}/learning/features", partition_by=("split",)
        )
        self.registry = ModelRegistry(spark, root)
        self.scores = StoredTable(spark, f"{root}/learning/scores")
        self.reports_folder = f"{root}/learning/reports"

    def run(self, models: Sequence[str] = MODELS, only: str | None = None) -> None:
        """Run all stages, or the one named by `only`. The last entry in `models` is published as the best."""
        stages = {
            "samples": lambda: self.samples.build(self.silver),
            "split": self.samples.split,
            "features": self.build_features,
            "train": lambda: self.train(models),
            "evaluate": lambda: self.evaluate(models),
            "publish": lambda: self.publish(models, best=models[-1]),
        }
        selected_stages = select_stages(LEARNING_STAGES, only)
        if "samples" not in selected_stages:
            require_up_to_date(
                self.samples.table, self.samples.inputs(self.silver), "samples"
            )
        for name in selected_stages:
            stages[name]()

    def build_features(self) -> None:
        """Fit the transformers on the train split, save them, and write the features for every split."""
        inputs = self._feature_inputs()
        if self.features.is_built_from(inputs):
            return
        counts = self.samples.splits.receipt().metrics
        if not (counts[f"{TRAIN}_fake"] and counts[f"{TRAIN}_real"]):
            raise InvalidInputError(
                f"Learning needs train samples of both classes, but the counts are {counts}."
            )
        featurizer = Featurizer.fit(
            spread(self.samples.of(TRAIN)),
            self.embedder,
            self.transformers,
            self.settings,
        )
        split_dfs = {
            split: featurizer.transform(spread(self.samples.of(split)), ARTICLE_KEY)
            for split in SPLITS
        }
        width_metrics = {
            f"{block}_width": lit(width) for block, width in featurizer.widths.items()
        }
        self.features.replace_by_partition(
            split_dfs,
            inputs,
            transformers=lit(featurizer.folder),
            **width_metrics,
            **build_split_count_aggregates(),
        )

    def train(self, models: Sequence[str]) -> None:
        """Fit any missing or stale `models` concurrently, saving each as it finishes."""
        inputs = self._model_inputs()
        missing = [
            name for name in models if not self.registry.is_built_from(name, inputs)
        ]
        if not missing:
            return
        train = self._training_set()

        def fit_base_model(name: str) -> None:
            self._save(name, LEARNERS[name](train, self.settings), inputs)

        stacks = [name for name in missing if name in STACKS]
        tasks = {}
        base_models = [base for name in missing for base in STACKS.get(name, [name])]
        pending = [
            base
            for base in dict.fromkeys(base_models)
            if not self.registry.is_built_from(base, inputs)
        ]
        for name in stacks:
            shared_pass_bases = [
                base
                for base, learner in STACKS[name].items()
                if base in pending and should_share_passes(learner, train)
            ]
            save_callbacks = {
                base: partial(self._save, base, inputs=inputs)
                for base in shared_pass_bases
            }
            tasks[name] = partial(
                fit_meta_learner, train, STACKS[name], self.settings, save_callbacks
            )
            pending = [base for base in pending if base not in shared_pass_bases]
        tasks = {base: partial(fit_base_model, base) for base in pending} | tasks
        fitted = dict(
            zip(tasks, run_concurrently(self.spark, tasks.values()), strict=True)
        )
        for name in stacks:
            self._save(
                name,
                Stack(
                    {base: self.registry.load(base) for base in STACKS[name]},
                    fitted[name],
                ),
                inputs,
            )

    def tune_logistic(self) -> GridResult:
        """Run a logistic regression grid search on the train split and save the refitted best model."""
        inputs = self._model_inputs()
        result = search_logistic_grid(self._training_set(), self.settings)
        self._save(TUNED_LOGISTIC, result.model, inputs)
        return result

    def evaluate(self, models: Sequence[str]) -> None:
        """Score every sample with all `models` in one pass and write the evaluation reports."""
        inputs = self._score_inputs(models)
        if self._report("metrics").is_built_from(inputs):
            return
        scorers = {name: self.registry.load(name) for name in models}
        features_df = with_feature_vector(self.features.read())
        self.scores.replace(
            score_all(features_df, scorers).select(*ARTICLE_KEY, "split", *models),
            inputs,
        )
        scores_df = self.scores.read().unpivot(
            ["label", "split"], list(models), "model", "probability_real"
        )
        test_scores_df = scores_df.filter(col("split") == TEST)
        report_builders = {
            "class_report": partial(evaluation.class_report, scores_df),
            "test_confusion_matrix": partial(
                evaluation.confusion_matrix, test_scores_df
            ),
            "test_roc_curve": partial(evaluation.roc_curve, test_scores_df),
        }
        if BOOSTED in models:
            validation_df = features_df.filter(col("split") == VALIDATION)
            report_builders["boosting_curve"] = partial(
                validation_curve, scorers[BOOSTED].model, validation_df
            )
        write_reports = partial(
            write_tables, self.spark, self.reports_folder, report_builders, inputs
        )
        metrics_df, _ = run_concurrently(
            self.spark, [partial(evaluation.metric_table, scores_df), write_reports]
        )
        # Write the metrics last, because they mark the stage as complete.
        self._report("metrics").replace(metrics_df, inputs)

    def publish(self, models: Sequence[str], best: str) -> None:
        """Write a summary table of `models` with their paths and metrics, and publish `best`."""
        inputs = self._score_inputs(models)
        require_up_to_date(self._report("metrics"), inputs, "evaluate")
        model_col = col("model")
        path_col = coalesce(
            *(when(model_col == name, self.registry.path(name)) for name in models)
        )
        summary_df = self.report("metrics").withColumns(
            {"path": path_col, "is_best": model_col == best}
        )
        self._report("models").replace(summary_df, inputs)
        self.registry.publish(best)

    def report(self, name: str) -> DataFrame:
        """Read a saved report, such as 'metrics', 'class_report' or 'models'."""
        return self._report(name).read()

    def _report(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.reports_folder}/{name}")

    def _training_set(self) -> TrainingSet:
        return TrainingSet.of(
            self.features.read().filter(col("split") == TRAIN), self.settings
        )

    def _save(self, name: str, scorer: Scorer, inputs: str) -> None:
        self.registry.save(
            name, scorer, self.features.receipt().metrics["transformers"], inputs
        )
        log.info("Saved the model %s at %s", name, self.registry.path(name))

    @cached_property
    def _embedder_state(self) -> str:
        return self.embedder.state()

    def _feature_inputs(self) -> str:
        sizes = (
            f"{self.settings.max_terms} terms, {self.settings.components} components"
        )
        return f"{self.samples.split_state()} with {sizes}, embedder {self._embedder_state}"

    def _model_inputs(self) -> str:
        require_up_to_date(self.features, self._feature_inputs(), "features")
        return f"{self.features.state()} with {self.settings}"

    def _score_inputs(self, models: Sequence[str]) -> str:
        inputs = self._model_inputs()
        stale = [
            name for name in models if not self.registry.is_built_from(name, inputs)
        ]
        if stale:
            raise MissingInputError(
                f"The train stage has not finished for {', '.join(stale)}; run it first."
            )
        return ", ".join(map(self.registry.path, models))
