"""End-to-end lake job: load uploads through bronze, records and silver into the registered gold table."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from presslake.errors import MissingInputError
from presslake.jobs.bronze import BronzeFiles, BronzeRecords
from presslake.jobs.gold import Gold
from presslake.jobs.silver import ORIGIN_LANDING, SilverLayer
from presslake.jobs.stages import select_stages, require_up_to_date, missing_stage_error
from presslake.operators.curation import standard_subject_map
from presslake.sources.store import WriteReceipt, fingerprint_content

LAKE_STAGES = ("bronze", "records", "silver", "gold")


class DataLake:
    """The lake layers under `root`, a local directory or a URI such as `s3a://bucket/news`."""

    def __init__(
        self, spark: SparkSession, root: str, subject_map: DataFrame | None = None
    ):
        self.subject_map = (
            standard_subject_map(spark) if subject_map is None else subject_map
        )
        self.bronze = BronzeFiles(spark, root)
        self.records = BronzeRecords(spark, root)
        self.silver = SilverLayer(spark, root)
        self.gold = Gold(spark, root)

    def refresh(
        self, uploads_df: DataFrame | None = None, only: str | None = None
    ) -> dict[str, WriteReceipt]:
        """Run all stages, or the one named by `only`, and return each stage's write receipt.

        Stages with unchanged inputs are skipped, so an interrupted run resumes where it stopped.
        Only new class files are parsed, and only the affected year partitions are rewritten; a receipt
        covers its stage's most recent write. A stage raises if its upstream stage is stale.
        """
        stages = {
            "bronze": lambda: self._copy_files(uploads_df),
            "records": self._read_records,
            "silver": self._build_silver,
            "gold": self._publish_gold,
        }
        return {name: stages[name]() for name in select_stages(LAKE_STAGES, only)}

    def _copy_files(self, uploads_df: DataFrame | None) -> WriteReceipt:
        if uploads_df is None:
            raise MissingInputError(
                "The bronze stage needs the landing zone's uploads."
            )
        return self.bronze.ingest(uploads_df)

    def _read_records(self) -> WriteReceipt:
        require_up_to_date(self.bronze.manifest, self.bronze.state(), "bronze")
        last_processed = self.records.last_delivery()
        latest = self.bronze.state()["delivery"]
        if last_processed == latest:
            return self.records.table.receipt()
        return self.records.extract(
            self.bronze.files(), range((last_processed or 0) + 1, latest + 1)
        )

    def _build_silver(self) -> WriteReceipt:
        inputs = self._silver_inputs()
        previous_inputs = self.silver.inputs_of(ORIGIN_LANDING)
        if self.silver.is_built_from(ORIGIN_LANDING, inputs):
            return self.silver.table.receipt()
        is_incremental = (
            previous_inputs is not None
            and previous_inputs["subjects"] == inputs["subjects"]
        )
        changed_df = (
            self.records.changed_since(previous_inputs["delivery"])
            if is_incremental
            else None
        )
        return self.silver.build(
            self.records.articles(),
            self.subject_map,
            ORIGIN_LANDING,
            inputs,
            changed_df,
        )

    def _publish_gold(self) -> WriteReceipt:
        if not self.silver.is_built_from(ORIGIN_LANDING, self._silver_inputs()):
            raise missing_stage_error("silver")
        return self.gold.publish(self.silver)

    def _silver_inputs(self) -> dict:
        inputs = {"delivery": self.bronze.state()["delivery"]}
        require_up_to_date(self.records.table, inputs, "records")
        return inputs | {"subjects": self._subjects_state}

    @cached_property
    def _subjects_state(self) -> str:
        return fingerprint_content(self.subject_map)
