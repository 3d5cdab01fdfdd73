"""Test block classifier training by evaluating on held-out pages. All pages are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from presslake.llm.html_text import DEFAULT_WEIGHTS, BlockFeatures, main_text
from presslake.llm.html_training import fit_block_weights
from presslake.sources.tables import create_local_dataframe
from tests.llm.samples import generate_text

LABELED_PAGES_SCHEMA = "html string, text string"
ZERO_FEATURES = BlockFeatures(*[0.0] * len(DEFAULT_WEIGHTS))
PAGE_TEMPLATES = [
    "<header>{other}</header><nav>{menu}</nav><article>{article}</article><aside><p>{other}</p></aside>",
    '<div class="menu">{menu}</div><div class="post">{article}</div><div class="comments"><p>{other}</p></div>',
    "<div>{menu}</div><div>{article}</div><div>{menu}</div><div>© Site. All rights reserved.</div>",
    "<table><tr><td>{menu}<td>{article}<tr><td>© Site</table>",
]


def page(seed):
    rng = random.Random(seed)
    title, *paragraphs = (
        generate_text(rng.random(), rng.randint(4, 70)) + "."
        for _ in range(rng.randint(3, 8))
    )
    menu = "".join(
        f'<li><a href="/{n}">{generate_text(rng.random(), 2)}</a></li>'
        for n in range(rng.randint(2, 9))
    )
    article = f"<h1>{title}</h1>" + "".join(
        f"<p>{paragraph}</p>" for paragraph in paragraphs
    )
    html = rng.choice(PAGE_TEMPLATES).format(
        article=article, menu=menu, other=generate_text(rng.random(), 40) + "."
    )
    return html, "\n".join([title, *paragraphs])


def test_weights_trained_from_zero_prior_generalize_to_held_out_pages(spark):
    train_df = create_local_dataframe(
        spark, map(page, range(200)), LABELED_PAGES_SCHEMA
    )
    weights = fit_block_weights(train_df.repartition(3), prior=ZERO_FEATURES)
    assert (
        sum(
            main_text(html, weights) == text
            for html, text in map(page, range(200, 300))
        )
        >= 98
    )
    assert fit_block_weights(train_df.repartition(5), prior=ZERO_FEATURES) == weights


def test_training_overrides_prior_only_for_observed_features(spark):
    def make_link_list_page(seed):
        lines = [generate_text(seed + i, 3) for i in range(6)]
        links = "".join(f'<p><a href="/">{line}</a></p>' for line in lines)
        return f"<nav><a href='/'>Home</a></nav><div>{links}</div>", "\n".join(lines)

    weights = fit_block_weights(
        create_local_dataframe(
            spark, map(make_link_list_page, range(50)), LABELED_PAGES_SCHEMA
        )
    )
    html, text = make_link_list_page(1000)
    assert main_text(html) != text == main_text(html, weights)
    assert weights.notice_wording == pytest.approx(DEFAULT_WEIGHTS.notice_wording)


def test_handles_edge_cases_and_column_name_collisions(spark):
    labeled_rows = [
        page(1),
        page(1),
        (page(2)[0], ""),
        (f"<p>{generate_text(3, 100_000)}", generate_text(3, 100_000)),
    ]
    ignored_rows = [(None, "lost"), ("", ""), (page(4)[0], None)]
    combined_df = create_local_dataframe(
        spark, labeled_rows + ignored_rows, LABELED_PAGES_SCHEMA
    ).withColumn("pattern", lit("mine"))
    assert (
        fit_block_weights(combined_df)
        == fit_block_weights(
            create_local_dataframe(spark, labeled_rows, LABELED_PAGES_SCHEMA)
        )
        != DEFAULT_WEIGHTS
    )
    assert (
        fit_block_weights(
            create_local_dataframe(spark, ignored_rows, LABELED_PAGES_SCHEMA)
        )
        == DEFAULT_WEIGHTS
    )
    assert (
        fit_block_weights(create_local_dataframe(spark, [], LABELED_PAGES_SCHEMA))
        == DEFAULT_WEIGHTS
    )
