"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source mixing.

Each stage consumes the previous stage's output. All stages except the last return the same schema.
`run` returns the mix. `build`, which also backs the CLI, persists each stage's output and is resumable.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    inline,
    length,
    size,
    struct,
    when,
)

from presslake.errors import PresslakeError
from presslake.llm.decontamination import with_benchmark_overlap
from presslake.llm.mixing import mix_sources
from presslake.llm.quality import with_quality_score
from presslake.llm.queries import (
    QUALITY_THRESHOLD,
    TABLE_COLUMNS,
    train_quality_network,
    read_corpus_table,
    repeating_weights,
)
from presslake.llm.repeats import remove_duplicate_substrings
from presslake.llm.simhash import drop_near_duplicates
from presslake.llm.staging import eager_shuffle_cleanup, materialise
from presslake.operators.sizing import spread
from presslake.session import build_session
from presslake.sources.store import StoredTable
from presslake.sources.tables import fingerprint_table

COLUMNS = TABLE_COLUMNS["documents"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in `sf_dir`. Null text is scored as empty."""
    scored_df = with_quality_score(
        spread(docs.select(*COLUMNS)), train_quality_network(spark, sf_dir)
    )
    return scored_df.filter(col("score") >= QUALITY_THRESHOLD).select(*COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest doc_id per cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(spread(docs.select(*COLUMNS)))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings and drop documents that become empty as a result.

    Documents with no duplicate substrings, including null and empty ones, pass through unchanged.
    """
    deduped_df = remove_duplicate_substrings(
        spread(docs.select(*COLUMNS)), whole_characters=True
    )
    remaining_text = col("kept").cast("string")
    shortened = struct(
        remaining_text.alias("text"),
        length(remaining_text).cast("long").alias("n_chars"),
    )
    output_rows = when(size("removed") == 0, array(struct("text", "n_chars"))).when(
        remaining_text != "", array(shortened)
    )
    # Drop rows via inline: a filter on the result would make Spark evaluate the substring removal twice.
    return deduped_df.select("doc_id", "lang", "source", inline(output_rows)).select(
        *COLUMNS
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in `sf_dir`. Null and empty texts are kept."""
    overlap_df = with_benchmark_overlap(
        spread(docs.select(*COLUMNS)), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return overlap_df.filter(size("overlap.spans") == 0).select(*COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix: one row per document segment of `taken` words, at `position` in block (`shard`, `slot`).

    Documents with no words produce no rows.
    """
    segments_df = mix_sources(
        spread(docs.select(*COLUMNS)), repeating_weights
    ).filled_segments()
    content_cols = {
        "taken": size("tokens").cast("long"),
        "text": array_join("tokens", " "),
    }
    return segments_df.withColumns(content_cols).select(
        "doc_id", "source", "shard", "slot", "position", *content_cols
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
]
# Side inputs that a stage reads in addition to the previous stage's output.
SIDE_TABLES = {
    "quality_classifier": ["labels"],
    "benchmark_decontamination": ["benchmark"],
}


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs


def build(spark: SparkSession, sf_dir: str, root: str) -> dict[str, StoredTable]:
    """Refresh each stage's table at `root/<stage>` and return the tables keyed by stage name.

    A stage is skipped if its table was already built from the current inputs, so an interrupted run resumes
    and a new benchmark reruns only decontamination and mixing. Use a new root after changing a stage's code.
    """
    # Fingerprint side inputs up front so that a missing table fails the run before any stage executes.
    side_fingerprints = {
        name: [
            fingerprint_table(spark, sf_dir, side_table) for side_table in side_tables
        ]
        for name, side_tables in SIDE_TABLES.items()
    }
    docs = read_corpus_table(spark, sf_dir, "documents")
    upstream_fingerprint = fingerprint_table(spark, sf_dir, "documents")
    tables = {}
    for name, stage in STAGES:
        table = tables[name] = StoredTable(
            spark, f"{root}/{name}", options={"compression": "zstd"}
        )
        input_fingerprint = "; ".join(
            [upstream_fingerprint, *side_fingerprints.get(name, [])]
        )
        if not table.is_built_from(input_fingerprint):
            result_df = stage(spark, docs, sf_dir)
            with eager_shuffle_cleanup(spark):
                table.replace(result_df, input_fingerprint)
        docs = table.read()
        upstream_fingerprint = table.state()
    return tables


def main(arguments: Sequence[str] | None = None) -> None:
    """Build the training mix and print each stage's row count and output size."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("root", help="folder for the stages' tables")
    parser.add_argument(
        "--tables",
        required=True,
        help="folder of the tables documents, labels and benchmark",
    )
    args = parser.parse_args(arguments)
    try:
        tables = build(build_session("corpus-pipeline"), args.tables, args.root)
    except PresslakeError as error:
        raise SystemExit(str(error)) from error
    for name, table in tables.items():
        write_stats = table.receipt()
        print(
            f"{name}: {write_stats.records:,} rows, {write_stats.bytes_written:,} bytes in {table.path}"
        )


if __name__ == "__main__":
    main()
