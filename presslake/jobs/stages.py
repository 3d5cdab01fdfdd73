"""Shared helpers for multi-stage jobs: stage selection, freshness checks and concurrent table writes."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from presslake.errors import MissingInputError
from presslake.session import run_concurrently
from presslake.sources.store import WriteReceipt, StoredTable


def select_stages(stages: Sequence[str], only: str | None) -> Sequence[str]:
    """Return all `stages`, or just the one named by `only`."""
    if only is None:
        return stages
    if only not in stages:
        raise ValueError(f"Unknown stage {only!r}; choose one of {', '.join(stages)}.")
    return (only,)


def require_up_to_date(table: StoredTable, inputs: str | dict, stage: str) -> None:
    """Raise unless `stage` has built `table` from the current `inputs`."""
    if not table.is_built_from(inputs):
        raise missing_stage_error(stage)


def missing_stage_error(stage: str) -> MissingInputError:
    """Return the error to raise when the upstream `stage` has not completed for the current inputs."""
    return MissingInputError(
        f"The {stage} stage has not finished for the present inputs; run it first."
    )


def write_tables(
    spark: SparkSession,
    folder: str,
    tables: Mapping[str, Callable[[], DataFrame]],
    built_from: str | None = None,
) -> dict[str, WriteReceipt]:
    """Build and overwrite the tables at `folder/<name>` concurrently, and return their write receipts by name."""

    def write_table(name: str) -> WriteReceipt:
        return StoredTable(spark, f"{folder}/{name}").replace(
            tables[name](), built_from
        )

    return dict(
        zip(
            tables,
            run_concurrently(spark, (partial(write_table, name) for name in tables)),
            strict=True,
        )
    )
