"""Test the min-cut solver against brute force, and main text extraction on synthetic HTML pages."""

import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from presslake.llm import queries
from presslake.llm.html_text import main_text, with_main_text
from presslake.llm.min_cut import solve_min_cut
from presslake.sources.tables import create_local_dataframe
from tests.llm.samples import collect_sorted_by_id, generate_text, read_parquet_rows

ONE, TWO, THREE, OTHER = (generate_text(seed, 45) + "." for seed in range(4))
ARTICLE = f"<h1>Title</h1><p>{ONE}</p><p>Yes.</p><h2>Part two</h2><p>{TWO}</p>"
EXPECTED = f"Title\n{ONE}\nYes.\nPart two\n{TWO}"
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)
COMMENTS = f"<div><b>reader</b><p>{OTHER}</p></div>" * 3
FRAGMENTS = [
    *"<>/=\"'&#; x",
    *"<p> </p> <div> </div> <a> </a> <b> </b> <h2> </h3> <li> <![ <!-- <svg/>".split(),
]

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{OTHER}</header><nav>{MENU}</nav><main><article>{ARTICLE}</article>
        <section id="comments"><article><p>{OTHER * 9}</p></article></section></main>
        <aside><p>{OTHER}</p></aside><footer>{OTHER}</footer>""",
    "classes": f"""<div class="cookie-notice">{OTHER}</div><div id="page" class="has-sidebar">
        <div class="topMenu">{MENU}</div><div class="post-body">{ARTICLE}
        <div class="share-buttons">Share this</div></div>
        <div class="sidebar"><p>{OTHER}</p></div><div class="comment-list">{COMMENTS}</div></div>""",
    "unnamed": f"""<div>{MENU}</div><div>We use cookies. <a href="#">Accept</a></div><div><div>{ARTICLE}</div>
        <div><h3>More</h3>{MENU}<p>{OTHER}</p></div><div>{COMMENTS}</div></div>
        <div>© Site. All rights reserved.</div>""",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<td>{MENU}<tr><td colspan=3>© Site</table>",
    "whole page form": f"<form>{MENU}<div>{ARTICLE}</div><select><option>{OTHER}</select><button>Go</button></form>",
    "bare": f"<title>Site</title>{MENU}{ARTICLE}<h3>3 comments</h3>{COMMENTS}",
    "furniture inside": f"""<article><header><h1>Title</h1><p class="byline">By someone</p></header><p>{ONE}</p>
        <div class="ad-slot">{OTHER}</div><p>Yes.</p><script>document.write("<p>{OTHER}</p>")</script><h2>Part two</h2>
        <p hidden>{OTHER}</p><p>{TWO}<!-- {OTHER} --></p><form><label>{OTHER}</label></form>
        <footer>{OTHER}</footer></article>""",
    "teasers in main": f"<main><article>{ARTICLE}</article><div>{COMMENTS}</div><article><p>{OTHER}</article></main>",
    "site name as heading": f"<div><h1>Site</h1></div><div>{MENU}</div><div>{ARTICLE.replace('h1', 'h2')}</div>",
    "headline apart": f"{MENU}<div>{ARTICLE.replace('</h1>', '</h1></div><div class=content>')}</div>{COMMENTS}",
    "sections": f"""<nav>{MENU}</nav><article><h1>Title</h1><section><p>{ONE}</p><p>Yes.</p></section>
        <section><h2>Part two</h2><div><div>{TWO}</div></div></section></article>""",
    "subjects as classes": f'{MENU}<article class="post category-social tag-search has-comments">{ARTICLE}</article>',
    "short article, long comments": f"""<div class="layout-with-sidebar"><main>{ARTICLE}</main><aside>{OTHER}</aside>
        </div><div id="comments">{COMMENTS * 3}</div>""",
    "wrapper of both columns": f"""<div class="content-sidebar"><div class="entry">{ARTICLE.replace("h1", "h2")}</div>
        <div class="sidebar">{OTHER}</div></div>""",
    "menu left open": f"<nav>{MENU}<article>{ARTICLE}</article><footer>{OTHER}</footer>",
    "header left open": f"<body><header><p>{OTHER}</p>{MENU}<main>{ARTICLE}</main><p>{OTHER}</p></body>",
    "article header left open": f"{MENU}<article><header>{ARTICLE}</article>",
    "button left open": f"<button>Menu{MENU}<article>{ARTICLE}</article>",
    "teaser in a menu": f"<nav><article><h1>Teaser</h1><p>{OTHER}</p></article></nav><div>{ARTICLE}</div>",
    "nested comments": f"<article>{ARTICLE}<section>{f'<article><p>{OTHER}</p></article>' * 4}</section></article>",
    "nested body": f"<article>{ARTICLE.replace('</h1>', '</h1><article>')}</article></article>",
    "labelled advert": f'<article>{ARTICLE}<div aria-label="Advertisement"><p>{OTHER}</p></div></article>',
    "links amid the text": f"<article>{ARTICLE.replace('<h2>', f'<h2>Read more</h2>{MENU}<h2>')}</article>",
    "sidebar left open": f"<aside><p>{OTHER}</p>{MENU}<article>{ARTICLE}</article><footer>{OTHER}</footer>",
    "names run together": f"""<div id="topnav">{OTHER}</div><article>{ARTICLE}<div class="adbox"><p>{OTHER}</p></div>
        <div class="commentbox"><p>{OTHER * 4}</p></div><p class="pagefooter">{OTHER}</p></article>""",
    "hidden by a style sheet": f"""<style>/* {{ */ p {{margin: 0}} .x, #y {{display: none}}</style>
        <article>{ARTICLE.replace("Yes.", 'Yes<span class="a x">No</span>.')}<div id="y"><p>{OTHER}</p></div>""",
    "shown again by a style sheet": f"""<style>.tab {{display: none}} .tab.on {{display: block}}
        @media print {{ .x {{margin: 0}} .wide {{display: none}} }}</style>
        <style media="print">.wide {{display: none}}</style>
        <article>{ARTICLE.replace("<p>", '<p class="tab on">').replace("<h2>", '<h2 class="wide">')}</article>""",
    "revealed by a script": f"<style>#app {{display: none}}</style>{MENU}<div id='app'>{ARTICLE}</div>",
    "body in parts": f"""{MENU}<div class="part">{ARTICLE.replace("<h2>", '</div><div class="part"><h2>')}</div>
        <div class="part"><h3>More</h3>{MENU}<p>{OTHER}</p></div>""",
    "body in unnamed parts": f"""<body><div>{MENU}</div><div><div>{ARTICLE.replace("<h2>", "</div><div><h2>")}</div>
        <div>{COMMENTS}</div></div><div><p>{OTHER}</p></div></body>""",
    "body in rows": f"""{MENU}<div class="row"><div class="text">
        {ARTICLE.replace("<h2>", '</div></div><div class="row"><div class="text"><h2>')}</div></div>
        <div class="row"><div class="text"><p>© Site. {OTHER[:200]}</p></div></div>""",
    "named subheading": f"{MENU}<div>{ARTICLE.replace('<h2>', '<h2 class=subheader>')}</div>",
    "advert in a paragraph": ARTICLE.replace(
        "Yes.", '<b class="address">Yes.</b><span class="ad-1">Buy now</span>'
    ),
    "advert with markup": f'<article>{ARTICLE}<span class="sponsored">Buy <a href="/">now</a> {OTHER}</span></article>',
    "site name before the headline": f"<div><h1>Site</h1></div><article>{ARTICLE}</article>",
    "unnamed box beside": f"<body><div>{MENU}</div><div>{ARTICLE}</div><div><p>{OTHER}</p></div></body>",
}


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(st.tuples(*[st.integers(0, 6)] * 3), max_size=14),
)
def test_min_cut_finds_minimum_cost_labeling(node_scores, edges):
    def compute_cost(labels):
        unary_cost = sum(
            abs(score)
            for score, label in zip(node_scores, labels)
            if (score > 0) != label
        )
        return unary_cost + sum(
            weight for left, right, weight in edges if labels[left] != labels[right]
        ), sum(labels)

    assert compute_cost(solve_min_cut(node_scores, edges)) == min(
        map(compute_cost, product([False, True], repeat=7))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(LAYOUTS[layout]) == EXPECTED


def test_keeps_related_work_section():
    assert main_text(ARTICLE.replace("Part two", "Related work")) == EXPECTED.replace(
        "Part two", "Related work"
    )


def test_smoothing_overrides_block_classifier():
    page = f'<div><p>{ONE}</p><p><a href="/report">The report</a></p><p>{TWO}</p></div>'
    assert main_text(page, smoothness=0) == f"{ONE}\n{TWO}"
    assert main_text(page) == f"{ONE}\nThe report\n{TWO}"


def test_short_list_with_one_link_is_not_classified_as_menu():
    page = f'<div><p>{ONE}</p><ul><li>eggs<li><a href="/flour">flour</a><li>salt</ul><p>{TWO}</p>{MENU}</div>'
    assert main_text(page) == f"{ONE}\neggs\nflour\nsalt\n{TWO}"


@pytest.mark.parametrize("piece", ["{", "}", "/*", ".a ", "display "])
def test_malformed_css_does_not_hide_content(piece):
    assert (
        main_text(
            f"<style>.b {{display: none}}{piece * 50_000}</style><p class='a'>{ONE}"
        )
        == ONE
    )


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<article><p>\n A&amp;B &lt;p&gt; caf&#xE9;&nbsp; un<b>bro</b>ken<br>line &amp;amp;<ul><li>one<li>two</ul>"
    page += "<table><tr><td>3<td>4</table><pre>a\n  b</pre></article>"
    assert main_text(page) == "A&B <p> café unbroken line &amp;\none\ntwo\n3\n4\na b"


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_markup_never_raises(fragments):
    assert all(
        line == " ".join(line.split())
        for line in main_text("".join(fragments)).splitlines()
    )


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert main_text("<article>" + "<p><b>Line.<br>" * 20_000).count("Line.") == 20_000
    assert main_text("<article>" + f"<div>{THREE}" * 5000).count(THREE) == 5000
    assert main_text(f"<article><p>{ONE} &#{'9' * 5000};") == f"{ONE} \ufffd"


@pytest.mark.parametrize("opening", ["<a ", "<!--", "</a ", "<?", "<a b='"])
def test_drops_unterminated_markup(opening):
    assert main_text(f"<article><p>{ONE}" + opening * 50_001) == ONE


def test_handles_edge_cases_and_column_name_collisions(spark):
    html_inputs = [
        None,
        "",
        f"<nav>{MENU}</nav><footer>{OTHER}</footer>",
        ONE,
        LAYOUTS["table"],
        LAYOUTS["table"],
    ]
    pages_df = create_local_dataframe(
        spark, enumerate(html_inputs), "page_id long, html string"
    ).withColumn("text", lit(1))
    assert [
        row.text for row in collect_sorted_by_id(with_main_text(pages_df), "page_id")
    ] == ["", "", "", ONE, EXPECTED, EXPECTED]
    assert with_main_text(pages_df.filter("page_id < 0")).collect() == []


def test_query_returns_article_text_blocks(spark, medium_dir):
    expected = []
    for page in read_parquet_rows(medium_dir, "pages"):
        blocks = re.split(
            "<p>|</h1>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert list(
        map(
            tuple,
            collect_sorted_by_id(queries.page_texts(spark, medium_dir), "page_id"),
        )
    ) == sorted(expected)
