"""Boundary tests for dashboard panels, using synthetic articles and hand-calculated expected values."""

import pytest

from presslake.operators import article_panels, count_panels
from presslake.operators.cells import articles_to_cells
from presslake.operators.curation import with_date_columns, with_lengths
from presslake.sources.tables import create_local_dataframe
from tests.helpers import collect_rows


def articles(spark, rows):
    defaults = {
        "label": 0,
        "title": "title",
        "text": "text",
        "subject": "US",
        "date": "2017-03-05",
    }
    schema = "label int, title string, text string, subject string, date string"
    return with_date_columns(
        with_lengths(
            create_local_dataframe(
                spark, [(defaults | row).values() for row in rows], schema
            )
        )
    )


def make_labeled_rows(fake_count, real_count, **fields):
    return [{"label": 0, **fields}] * fake_count + [{"label": 1, **fields}] * real_count


def panel(spark, build_panel, rows, *columns):
    return collect_rows(
        build_panel(articles_to_cells(articles(spark, rows))).select(*columns)
    )


@pytest.mark.parametrize(
    ("fakes", "expected"),
    [
        (40, [(40.0, "Balanced"), (60.0, "Balanced")]),
        (39, [(39.0, "Under-represented"), (61.0, "Over-represented")]),
    ],
)
def test_balanced_range_includes_40_and_60_percent(spark, fakes, expected):
    assert (
        panel(
            spark,
            count_panels.label_balance,
            make_labeled_rows(fakes, 100 - fakes),
            "percentage",
            "status",
        )
        == expected
    )


def test_period_risk_uses_exclusive_thresholds_and_requires_10_articles(spark):
    months = enumerate([(4, 6), (41, 59), (6, 4), (61, 39), (9, 0)], 1)
    rows = [
        row
        for month, counts in months
        for row in make_labeled_rows(*counts, date=f"2017-{month}-1")
    ]
    assert panel(
        spark,
        count_panels.period_risk,
        rows + make_labeled_rows(10, 0, date=None),
        "fake_rate",
        "risk_level",
    ) == [
        (61.0, "High Risk"),
        (60.0, "Medium Risk"),
        (41.0, "Medium Risk"),
        (40.0, "Low Risk"),
    ]


def test_top_fake_subjects_requires_10_articles_per_subject(spark):
    rows = (
        make_labeled_rows(9, 0, subject="nine")
        + make_labeled_rows(1, 9, subject="ten")
        + make_labeled_rows(2, 18, subject=None)
    )
    rows += make_labeled_rows(1, 31, subject="half up")
    expected = [("ten", 10.0), (None, 10.0), ("half up", 3.13)]
    assert (
        panel(spark, count_panels.top_fake_subjects, rows, "subject", "fake_rate")
        == expected
    )


def test_text_length_on_boundary_falls_in_upper_bucket(spark):
    rows = [
        {"text": None},
        *(
            {"text": "😱" * length}
            for length in (0, 499, 500, 999, 1000, 2999, 3000, 5000)
        ),
    ]
    buckets = {
        "0-500": 2,
        "500-1000": 2,
        "1000-2000": 1,
        "2000-3000": 1,
        "3000-5000": 1,
        "5000+": 2,
    }
    assert (
        dict(
            panel(spark, count_panels.length_buckets, rows, "length_bucket", "articles")
        )
        == buckets
    )
    categories = {"Short": 4, "Medium": 2, "Long": 3}
    assert (
        dict(
            panel(
                spark,
                count_panels.fake_share_by_length,
                rows,
                "length_category",
                "total",
            )
        )
        == categories
    )


def test_titles_of_50_to_100_characters_are_medium(spark):
    rows = [
        {"title": None},
        *({"title": "x" * length} for length in (0, 49, 50, 100, 101)),
    ]
    bands = article_panels.title_bands(articles(spark, rows)).first()
    assert (
        bands.short_titles,
        bands.medium_titles,
        bands.long_titles,
        bands.avg_title_length,
    ) == (2, 2, 1, 60.0)


def test_null_titles_are_grouped_and_rank_last_in_ties(spark):
    rows = (
        make_labeled_rows(1, 1, title=None, subject=None)
        + make_labeled_rows(2, 0, title="")
        + make_labeled_rows(1, 0, title="once")
    )
    expected = [(1, "", 2, 1, "0", "US"), (2, None, 2, 2, "0, 1", None)]
    assert (
        collect_rows(article_panels.duplicate_titles(articles(spark, rows))) == expected
    )
