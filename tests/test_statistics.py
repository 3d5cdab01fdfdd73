"""Check significance tests and approximate statistics against reference calculations in plain Python."""

import math
import random
import statistics
import string
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from presslake.operators import evaluation, significance, words
from presslake.operators.lengths import compute_length_measures
from presslake.operators.profiling import ColumnProfiler
from presslake.plans import evaluation as evaluation_queries
from presslake.plans import evaluation_sql, exploration, exploration_sql
from presslake.schemas import RAW_FIELDS
from presslake.sources.tables import create_local_dataframe, read_articles
from tests.helpers import assert_same_rows, exact_auc, collect_rows, fetch_sql_rows

SCORE_SCHEMA = "model string, split string, label int, probability_real double"


def assert_is_quantile(estimate, values, percentile):
    assert estimate in values
    assert sum(value < estimate for value in values) <= (percentile + 0.1) / 100 * len(
        values
    )
    assert sum(value <= estimate for value in values) >= (percentile - 0.1) / 100 * len(
        values
    )


def assert_top_words_within_bounds(estimated, true_counts):
    assert {row.label for row in estimated} == set(true_counts)
    for label, counts in true_counts.items():
        rows = sorted(
            (row for row in estimated if row.label == label),
            key=lambda row: (-row.estimate, row.word),
        )
        error_bound = math.ceil(counts.total() / 10_000)
        assert [row.place for row in rows] == list(range(1, min(20, len(counts)) + 1))
        assert all(row.total_words == counts.total() for row in rows)
        assert all(
            counts[row.word] and abs(row.estimate - counts[row.word]) <= error_bound
            for row in rows
        )
        max_omitted_count = max(
            (counts[word] for word in counts.keys() - {row.word for row in rows}),
            default=0,
        )
        assert (
            max_omitted_count <= min(counts[row.word] for row in rows) + 2 * error_bound
        )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_t_tests_match_pooled_variance_formula(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    raw_rows = read_articles(spark, data_dir).collect()
    results = exploration.t_tests(spark, data_dir).collect()
    assert [result.measure for result in results] == ["text_length", "title_length"]
    for result, column in zip(results, ["text", "title"], strict=True):
        fake, real = (
            [len(row[column] or "") for row in raw_rows if row.label == label]
            for label in (0, 1)
        )
        dof = len(raw_rows) - 2
        pooled_variance = (
            sum(
                (len(values) - 1) * statistics.variance(values)
                for values in (fake, real)
            )
            / dof
        )
        t = (statistics.mean(fake) - statistics.mean(real)) / math.sqrt(
            pooled_variance * (1 / len(fake) + 1 / len(real))
        )
        x = np.linspace(abs(t), abs(t) + 60, 400_001)
        scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
            dof * math.pi
        )
        p = 2 * np.trapezoid(scale * (1 + x**2 / dof) ** (-(dof + 1) / 2), x)
        expected = (statistics.mean(fake), statistics.mean(real), t, dof, p)
        assert tuple(result)[1:6] == pytest.approx(expected, rel=1e-5, abs=0)
        assert result.significant == (p < 0.05)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(0, "a"), (0, "bb"), (0, "c")],
        [(0, "a"), (1, "bb")],
        [(0, "a"), (0, "b"), (1, "cc")],
    ],
)
def test_t_test_returns_null_without_two_classes_or_variance(spark, rows):
    raw_df = create_local_dataframe(
        spark,
        [(label, text, text) for label, text in rows],
        "label int, text string, title string",
    )
    results_df = significance.t_tests(compute_length_measures(raw_df))
    assert (
        collect_rows(results_df.select("t_statistic", "p_value", "significant"))
        == [(None,) * 3] * 2
    )


def test_constant_column_is_detected_after_merging_partition_variances(spark):
    # With 49 rows per task, floating-point rounding makes the merged mean 1 / 49 * 49 differ from 1.
    measures_df = spark.range(0, 196, 1, 4).selectExpr(
        "int(id >= 98) AS label",
        "1 AS text_length",
        "int(id) AS title_length",
        "1 AS word_count",
    )
    t_statistics = dict(
        significance.t_tests(measures_df).select("measure", "t_statistic").collect()
    )
    correlations = dict(
        significance.label_correlations(measures_df)
        .select("measure", "correlation")
        .collect()
    )
    assert t_statistics["text_length"] is None and t_statistics["title_length"] < 0
    assert correlations["word_count"] is None and correlations["title_length"] > 0


def test_chi_square_matches_sum_over_contingency_table(spark, data_dir):
    pairs = [
        pair
        for pair in collect_rows(
            read_articles(spark, data_dir).select("subject", "label")
        )
        if pair[0] is not None
    ]
    observed = Counter(pairs)
    subjects = Counter(pair[0] for pair in pairs)
    labels = Counter(pair[1] for pair in pairs)
    expected = {
        cell: subjects[cell[0]] * labels[cell[1]] / len(pairs)
        for cell in product(subjects, labels)
    }
    statistic = sum(
        (observed[cell] - count) ** 2 / count for cell, count in expected.items()
    )
    result = exploration.chi_square(spark, data_dir).first()
    assert result[:3] == pytest.approx(
        (len(pairs), statistic, max(0, len(subjects) - 1))
    )
    assert result.significant == (result.p_value < 0.05)


@pytest.mark.parametrize(
    ("cells", "statistic", "dof"),
    [
        (
            {("a", 0): 10, ("a", 1): 20, ("b", 0): 30, ("b", 1): 15},
            75 * 412.5**2 / (30 * 45 * 40 * 35),
            1,
        ),
        ({("a", 0): 2, ("a", 1): 2, ("b", 0): 2, ("b", 1): 3}, 0.0, 1),
        ({("a", 0): 3, ("b", 0): 4, (None, 1): 5}, 0.0, 0),
        ({("a", 0): 3, ("a", 1): 4}, 0.0, 0),
    ],
)
def test_chi_square_applies_yates_correction_and_handles_degenerate_tables(
    spark, cells, statistic, dof
):
    result = significance.chi_square(
        create_local_dataframe(
            spark, Counter(cells).elements(), "subject string, label int"
        )
    ).first()
    assert result[1:4] == pytest.approx(
        (statistic, dof, math.erfc(math.sqrt(statistic / 2)))
    )


def test_estimated_length_quantiles_are_within_rank_tolerance(spark, data_dir):
    values = defaultdict(list)
    for label, measure, value in fetch_sql_rows(
        data_dir, exploration_sql.MEASURE_VALUES
    ):
        values[measure, label].append(value)
    estimates = exploration.estimated_length_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * len(values)
    for measure, label, percentile, n, estimate in estimates:
        assert n == len(values[measure, label])
        assert_is_quantile(estimate, values[measure, label], percentile)


def test_estimated_profile_is_close_to_exact_profile(spark, data_dir):
    raw_rows = read_articles(spark, data_dir).collect()
    columns = {name: [row[name] for row in raw_rows] for name in RAW_FIELDS}
    columns["label"] = [("fake", "real")[row.label] for row in raw_rows]
    profile = exploration.estimated_column_profile(spark, data_dir).collect()
    assert [row.column_name for row in profile] == list(columns)
    for row in profile:
        non_null_values = [
            value for value in columns[row.column_name] if value is not None
        ]
        lengths = [len(value) for value in non_null_values]
        assert (row.row_count, row.missing_count) == (
            len(raw_rows),
            len(raw_rows) - len(non_null_values),
        )
        assert (row.min_length, row.max_length) == (
            min(lengths, default=None),
            max(lengths, default=None),
        )
        assert row.distinct_estimate == pytest.approx(
            len(set(non_null_values)), rel=0.05
        )
        if non_null_values:
            assert_is_quantile(row.median_length_estimate, lengths, 50)


def test_top_values_stay_exact_when_ties_exceed_broadcast_limit(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr("presslake.operators.profiling.MAX_BROADCAST_KEYS", 20)
    expected = fetch_sql_rows(odd_dir, exploration_sql.COLUMN_TOP_VALUES)
    assert_same_rows(
        ColumnProfiler(read_articles(spark, odd_dir)).top_values(), expected
    )


def test_estimated_top_words_are_within_error_bounds(spark, data_dir):
    true_counts = defaultdict(Counter)
    for label, word, occurrences in fetch_sql_rows(
        data_dir, exploration_sql.WORD_COUNTS
    ):
        true_counts[label][word] = occurrences
    assert_top_words_within_bounds(
        exploration.estimated_top_words(spark, data_dir).collect(), true_counts
    )


def test_estimated_top_words_stay_within_bounds_when_vocabulary_exceeds_sketch_capacity(
    spark,
):
    vocabulary = [
        "".join(letters) for letters in product(string.ascii_lowercase[:16], repeat=4)
    ]
    rng = random.Random(3)
    tokens_by_label = {
        0: vocabulary,
        1: rng.choices(
            vocabulary, [1 / (n + 50) for n in range(len(vocabulary))], k=200_000
        ),
    }
    rows = [
        (label, " ".join(tokens[i : i + 20]))
        for label, tokens in tokens_by_label.items()
        for i in range(0, len(tokens), 20)
    ]
    raw_df = create_local_dataframe(spark, rows, "label int, text string").repartition(
        2
    )
    estimated = words.estimated_top_words(
        raw_df, create_local_dataframe(spark, [], "word string")
    ).collect()
    assert_top_words_within_bounds(
        estimated, {label: Counter(tokens) for label, tokens in tokens_by_label.items()}
    )


def test_estimated_auc_is_close_to_exact_auc(spark, data_dir):
    exact = {
        row[:2]: (row[2], row[4])
        for row in fetch_sql_rows(data_dir, evaluation_sql.METRIC_TABLE)
    }
    estimates = evaluation_queries.estimated_auc(spark, data_dir).collect()
    assert {row[:2] for row in estimates} == set(exact)
    for model, split, real_count, fake_count, estimate in estimates:
        assert (real_count + fake_count, estimate) == pytest.approx(
            exact[model, split], abs=0.002
        )


def test_exact_and_estimated_auc_handle_clustered_and_tied_scores(
    spark, session_settings
):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = np.random.default_rng(5)
    labels = rng.integers(0, 2, 60_000)
    logits = rng.normal(labels, 1.0)
    scores_by_model = {
        "near_one": 1 - 1e-9 * np.exp(-logits),
        "three_values": np.round(1 / (1 + np.exp(-logits)) * 2) / 2,
        "one_hot_value": np.where(
            rng.random(len(labels)) < 1 / 3, 0.5, 1 / (1 + np.exp(-logits))
        ),
    }
    rows = [
        (name, "test", *row)
        for name, scores in scores_by_model.items()
        for row in zip(labels, scores, strict=True)
    ]
    scores = create_local_dataframe(spark, rows, SCORE_SCHEMA)
    expected = {
        name: exact_auc(labels, values) for name, values in scores_by_model.items()
    }
    estimated = dict(
        evaluation.estimated_auc(scores).select("model", "auc_estimate").collect()
    )
    assert dict(
        evaluation.metric_table(scores).select("model", "auc").collect()
    ) == pytest.approx(expected, abs=1e-12)
    assert estimated == pytest.approx(expected, abs=0.002)
