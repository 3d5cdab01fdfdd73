"""Test that splits and folds are exact, deterministic and independent of row order."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, corr, desc, lit, xxhash64

from presslake.operators import splits
from presslake.operators.curation import curate
from presslake.operators.samples import build_learning_samples
from presslake.plans import samples, samples_sql
from presslake.sources.tables import read_articles
from tests.helpers import assert_same_rows, collect_rows, fetch_sql_rows


def keys(spark, fake_count, real_count):
    return spark.range(fake_count + real_count).selectExpr(
        f"int(id >= {fake_count}) AS label", "id AS article_id"
    )


def fetch_sample_contents(data_dir):
    return {
        (label, article_id): content
        for label, article_id, content in fetch_sql_rows(
            data_dir, samples_sql.LEARNING_SAMPLES
        )
    }


def test_stratified_split_assigns_each_sample_once_in_expected_proportions(
    spark, data_dir
):
    assignments = collect_rows(samples.stratified_split(spark, data_dir))
    assert sorted(row[:2] for row in assignments) == sorted(
        fetch_sample_contents(data_dir)
    )
    counts = Counter((split, label) for label, _, split in assignments)
    for split, _, fake_count, real_count, _ in fetch_sql_rows(
        data_dir, samples_sql.SPLIT_LABEL_COUNTS
    ):
        assert (counts[split, 0], counts[split, 1]) == (fake_count, real_count)


@pytest.mark.parametrize(("fakes", "reals"), [(1, 2), (3, 0), (5, 6), (40_001, 20_003)])
def test_stratified_split_matches_slicing_each_class_sorted_by_hash(
    spark, fakes, reals
):
    sort_key = xxhash64(lit("split 42"), "label", "article_id")
    assignments = sorted(
        splits.with_stratified_split(keys(spark, fakes, reals), 42)
        .select("label", sort_key, "split")
        .collect()
    )
    for label, size in enumerate((fakes, reals)):
        test_size = math.ceil(size / 5)
        validation_size = math.ceil((size - test_size) / 4)
        expected = (
            ["train"] * (size - test_size - validation_size)
            + ["validation"] * validation_size
            + ["test"] * test_size
        )
        assert [row.split for row in assignments if row.label == label] == expected


def test_split_depends_on_seed_but_not_on_row_or_id_order(spark):
    df = keys(spark, 3000, 2000)
    split_df = splits.with_stratified_split(df, 42)
    assert_same_rows(
        splits.with_stratified_split(df.orderBy(desc("article_id")).repartition(3), 42),
        split_df,
    )
    assert splits.with_stratified_split(df, 43).exceptAll(split_df).count() > 2000
    assert (
        abs(
            split_df.select(
                corr("article_id", (col("split") == "train").cast("int"))
            ).first()[0]
        )
        < 0.05
    )


def test_hash_split_assigns_duplicate_content_to_same_split(spark, data_dir):
    contents = fetch_sample_contents(data_dir)
    assignments = collect_rows(samples.stable_split(spark, data_dir))
    assert sorted(row[:2] for row in assignments) == sorted(contents)
    assert len({(contents[row[:2]], row[2]) for row in assignments}) == len(
        set(contents.values())
    )
    for label in (0, 1):
        counts = Counter(
            {
                contents[row[:2]]: row[2] for row in assignments if row[0] == label
            }.values()
        )
        for split, fraction in {"train": 0.6, "validation": 0.2, "test": 0.2}.items():
            assert (
                abs(counts[split] - fraction * counts.total())
                <= 2.5 * math.sqrt(counts.total()) + 1
            )


def test_folds_are_evenly_sized_and_weights_balance_classes(spark, data_dir):
    assignments = samples.stratified_folds(spark, data_dir).collect()
    assert sorted(row[:2] for row in assignments) == sorted(
        fetch_sample_contents(data_dir)
    )
    rows_by_label = defaultdict(list)
    for row in assignments:
        rows_by_label[row.label].append(row)
    for rows in rows_by_label.values():
        fold_sizes = Counter(row.fold for row in rows)
        assert (
            set(fold_sizes) == {0, 1, 2}
            and max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
        )
        assert sum(row.class_weight for row in rows) == pytest.approx(
            len(assignments) / len(rows_by_label)
        )


def test_samples_can_exclude_subject_and_deduplicate_content(spark, odd_dir):
    raw_df = read_articles(spark, odd_dir)
    samples_df = build_learning_samples(
        curate(raw_df), with_subject=False, distinct_content=True
    )
    expected = {
        (row.label, f"{row.title or ''} {row.text or ''}") for row in raw_df.collect()
    }
    assert_same_rows(samples_df.select("label", "content"), list(expected))


def test_articles_without_ids_get_unique_negative_ids(spark, odd_dir):
    sample_rows = build_learning_samples(
        curate(read_articles(spark, odd_dir).drop("article_id"))
    ).collect()
    assert (
        len({row.article_id for row in sample_rows if row.article_id < 0})
        == len(sample_rows)
        > 0
    )
