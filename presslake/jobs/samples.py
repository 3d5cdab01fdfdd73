"""Storage for the ML samples and their stratified train/validation/test split."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from presslake.functions.verdicts import is_fake, is_real
from presslake.jobs.silver import SilverLayer
from presslake.jobs.stages import require_up_to_date
from presslake.operators.samples import build_learning_samples
from presslake.operators.sizing import shuffles_sized_for
from presslake.operators.splits import with_stratified_split
from presslake.schemas import SPLITS
from presslake.settings import LearningSettings
from presslake.sources.store import StoredTable

log = logging.getLogger(__name__)

NUM_LOGGED_SAMPLES = 5


class SampleStore:
    """Stores the samples under `root`, plus a copy partitioned by split so each can be read independently."""

    def __init__(self, spark: SparkSession, root: str, settings: LearningSettings):
        self.settings = settings
        self.table = StoredTable(spark, f"{root}/learning/samples")
        self.splits = StoredTable(
            spark, f"{root}/learning/splits", partition_by=("split",)
        )

    def inputs(self, silver: SilverLayer) -> dict:
        """Return the silver table state and content options that the samples depend on."""
        return {"silver": silver.table.state(), **self._content_options()}

    def build(self, silver: SilverLayer) -> None:
        """Build the samples from `silver`, unless they are already up to date."""
        inputs = self.inputs(silver)
        if self.table.is_built_from(inputs):
            return
        article_count = silver.articles().count()
        samples_df = build_learning_samples(
            silver.articles(), **self._content_options()
        )
        with shuffles_sized_for(samples_df):
            receipt = self.table.replace(
                samples_df, inputs, silver_records=lit(article_count)
            )
        log.info(
            "%d silver records gave %d samples after dropping copies",
            article_count,
            receipt.records,
        )
        if log.isEnabledFor(logging.INFO):
            for sample in self.table.read().take(NUM_LOGGED_SAMPLES):
                log.info("Sample with label %d and id %d: %.80r", *sample)

    def split(self) -> None:
        """Write a 60/20/20 split stratified by class, recording the counts in the write receipt."""
        inputs = self._split_inputs()
        if not self.splits.is_built_from(inputs):
            splits_df = with_stratified_split(self.table.read(), self.settings.seed)
            self.splits.replace(splits_df, inputs, **build_split_count_aggregates())

    def of(self, split: str) -> DataFrame:
        """Return the samples in `split`, scanning only its partition."""
        return self.splits.read().filter(col("split") == split)

    def split_state(self) -> str:
        """Return the state of the split table. Raises unless it was built from the current samples."""
        require_up_to_date(self.splits, self._split_inputs(), "split")
        return self.splits.state()

    def _split_inputs(self) -> str:
        return f"{self.table.state()} with seed {self.settings.seed}"

    def _content_options(self) -> dict[str, bool]:
        return {
            "with_subject": self.settings.with_subject,
            "distinct_content": self.settings.distinct_content,
        }


def build_split_count_aggregates() -> dict[str, Column]:
    """Return a count aggregate for each split and class, keyed by names such as `train_fake`."""
    class_conditions = {"fake": is_fake(), "real": is_real()}
    return {
        f"{split}_{class_name}": count_if((col("split") == split) & condition)
        for split in SPLITS
        for class_name, condition in class_conditions.items()
    }
