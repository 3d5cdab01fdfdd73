"""Main-text extraction from web pages by minimum-cut labelling.

A linear classifier scores each text block with the log-odds of being content, which become its edge
capacity from the source or to the sink. Smoothness edges connect consecutive blocks, weighted by their
proximity in the element tree, as well as non-adjacent siblings. The minimum cut therefore keeps a
short line inside an article and drops a long one inside a menu.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from presslake.llm.arrays import iter_byte_values
from presslake.llm.html_blocks import (
    CONTENT_TAGS,
    HEADINGS,
    Block,
    Element,
    parse_blocks,
)
from presslake.llm.min_cut import solve_min_cut

# Tags and class, id or role keywords that commonly identify boilerplate or article content.
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
COMMENT_WORDS = set(
    "comment commentlist comments discussion disqus replies reply respond responses".split()
)
BOILERPLATE_WORDS = COMMENT_WORDS | set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner breadcrumb breadcrumbs "
    "byline complementary consent contentinfo cookie cookies copyright crumbs dialog disclaimer foot footer gdpr "
    "header legal login masthead menu modal nav navbar navigation newsletter notice overlay pager pagination popup "
    "promo recommended related search share sharing side sidebar signup social sponsor sponsored subscribe tags "
    "toolbar topbar trending widget".split()
)
CONTENT_WORDS = set("article content entry main post story".split())
# Prefixes and suffixes joined to boilerplate keywords without a separator: `topnav`, `adbox`.
POSITION_WORDS = "bottom global left main page right side site sub top user".split()
LAYOUT_WORDS = "area bar block box container form links list panel section slot unit wrap wrapper".split()
COMPOUND_WORDS = {
    prefix + word: word for prefix in POSITION_WORDS for word in BOILERPLATE_WORDS
} | {word + suffix: word for word in BOILERPLATE_WORDS for suffix in LAYOUT_WORDS}
# Words after these qualifiers describe an element's contents or topic, not its role: `has-sidebar`, `tag-legal`.
QUALIFIERS = set("category has no tag topic with without".split())
# Tags that structure an article's body text and so never count as its container.
TEXT_TAGS = HEADINGS | set(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
PAGE_TAGS = {"", "html", "body"}
# Boilerplate tags that precede an article, and so end up enclosing it if their end tag is missing.
LEADING_TAGS = {"aside", "header", "menu", "nav"}

NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|\bcookies\b|privacy policy|newsletter|^advertisement|^sponsored",
    re.I,
)
CLOSING_HEADING_PATTERN = re.compile(
    r"(\d+ )?(reader )?(comments?|responses|replies|leave a (comment|reply)|read (more|next)"
    r"|related( (articles?|content|links?|news|pages?|posts?|reading|stories|topics))?)[\W\d]*",
    re.IGNORECASE,
)
SENTENCE_TERMINATORS = tuple('.!?…。"”')
MAX_NOTICE_LENGTH = 300
MIN_PARAGRAPH_LENGTH = 100
MAX_EDGE_DISTANCE = 8
COST_SCALE = 100


class BlockFeatures(NamedTuple):
    """A block's feature vector. Also used for the classifier's weights, in log-odds of being content."""

    constant: float
    length: float
    linked_share: float
    ends_sentence: float
    notice_wording: float
    headline: float
    in_furniture: float
    in_marked_content: float
    beside_marked_content: float
    in_densest_container: float


# Hand-tuned so that markup outweighs text features, and a short plain line is labelled by its neighbours alone.
DEFAULT_WEIGHTS = BlockFeatures(-3.5, 2.5, -4.0, 0.5, -2.0, 6.0, -18.0, 2.0, -2.0, 4.0)
DEFAULT_SMOOTHNESS = 2.0


def with_main_text(
    pages: DataFrame,
    *,
    html_column: str = "html",
    weights: BlockFeatures = DEFAULT_WEIGHTS,
    smoothness: float = DEFAULT_SMOOTHNESS,
) -> DataFrame:
    """Add a `text` column with the content blocks of each full page in document order, one per line.

    Character references are decoded and whitespace within a block, including `<br>`, is collapsed to
    one space. Null, empty and contentless pages return an empty string, and malformed markup is
    parsed on a best-effort basis. Each row is processed independently, so duplicates are preserved
    and there is no shuffle. Any existing `text` column is replaced.
    """

    @arrow_udf("string")
    def extract_main_text(html_batch: pa.Array) -> pa.Array:
        texts = (
            main_text(html.decode(errors="replace"), weights, smoothness)
            for html in iter_byte_values(html_batch)
        )
        return pa.array(texts, pa.string(), size=len(html_batch))

    return pages.withColumn("text", extract_main_text(html_column))


def main_text(
    html: str,
    weights: BlockFeatures = DEFAULT_WEIGHTS,
    smoothness: float = DEFAULT_SMOOTHNESS,
) -> str:
    """Return the text of a page's blocks on the content side of the minimum cut."""
    blocks, elements = parse_blocks(html)
    costs = [
        round(COST_SCALE * math.sumprod(weights, features))
        for features in extract_block_features(blocks, elements)
    ]
    edges = [
        (left, right, round(COST_SCALE * smoothness * weight))
        for left, right, weight in _iter_smoothness_edges(blocks)
    ]
    return "\n".join(
        block.text
        for block, is_content in zip(blocks, solve_min_cut(costs, edges), strict=True)
        if is_content
    )


def extract_block_features(
    blocks: list[Block], elements: list[Element]
) -> Iterator[BlockFeatures]:
    """Yield the classifier features for each block of a page."""
    keywords = {element: _extract_name_words(element) for element in elements}
    content_elements = {
        node
        for node in elements
        if node.tag in CONTENT_TAGS or keywords[node] & CONTENT_WORDS
    }
    in_content = _collect_subtrees(content_elements, elements)
    in_boilerplate = _find_boilerplate(blocks, keywords, in_content)
    boilerplate_mask = [
        block.element in in_boilerplate or in_closing_section
        for block, in_closing_section in zip(blocks, _flag_closing_sections(blocks))
    ]
    candidates = [
        block
        for block, is_boilerplate in zip(blocks, boilerplate_mask, strict=True)
        if not is_boilerplate
    ]
    content_blocks = [block for block in candidates if block.element in in_content]
    densest = _find_densest_container(content_blocks or candidates)
    in_densest = _collect_subtrees(
        {densest, *_find_continuations(densest, candidates)}, elements
    )
    if content_ancestor := _find_content_ancestor(densest, content_elements):
        in_content = _collect_subtrees({content_ancestor}, elements) | in_densest
    headlines = _find_headlines(candidates, in_densest)
    plain_lists = _find_plain_lists(candidates)
    for block, is_boilerplate in zip(blocks, boilerplate_mask, strict=True):
        element = block.element
        yield BlockFeatures(
            constant=1,
            length=min(1, math.log1p(len(block.text) / 40) / 2),
            linked_share=0 if element.box.parent in plain_lists else block.linked_share,
            ends_sentence=block.text.endswith(SENTENCE_TERMINATORS),
            notice_wording=_is_notice(block),
            headline=element in headlines,
            in_furniture=is_boilerplate,
            in_marked_content=element in in_content,
            beside_marked_content=bool(content_blocks) and element not in in_content,
            in_densest_container=element in in_densest,
        )


def _find_boilerplate(
    blocks: list[Block], keywords: dict[Element, set[str]], in_content: set[Element]
) -> set[Element]:
    """Return all elements in subtrees that the markup identifies as boilerplate.

    Signals such as a `content-sidebar` class, a form tag or being hidden by CSS are ignored on an
    element that wraps the article itself. Headings in a header inside the content are also exempt.
    An unclosed menu, header or sidebar is treated as ending where the article begins.
    """
    elements = list(keywords)
    text_lengths = Counter()
    wrappers = set()
    content_parents = set()
    for block in blocks:
        text_lengths[block.element] += _non_link_text_length(block)
    for element in reversed(elements):
        text_lengths[element.parent] += text_lengths[element]
        is_comment = element.tag != "article" and keywords[element] & COMMENT_WORDS
        if (
            element in wrappers or element.tag in ("h1", *CONTENT_TAGS)
        ) and not is_comment:
            wrappers.add(element.parent)
        if keywords[element] & CONTENT_WORDS and not is_comment:
            if element in content_parents:
                wrappers.add(element)
            if not keywords[element] & BOILERPLATE_WORDS:
                content_parents.add(element.parent)

    def is_boilerplate(element: Element) -> bool:
        if (
            element.tag in BOILERPLATE_TAGS - {"form"}
            or keywords[element]
            and keywords[element] <= COMMENT_WORDS
        ):
            return True
        wraps_article = (
            element in wrappers and 2 * text_lengths[element] > text_lengths[None]
        )
        has_boilerplate_signal = (
            element.tag == "form"
            or element.concealed
            or keywords[element] & BOILERPLATE_WORDS
        )
        return bool(has_boilerplate_signal) and not wraps_article

    boilerplate = (
        set(filter(is_boilerplate, elements))
        | _find_nested_articles(blocks, elements) - wrappers
    )
    unclosed = {
        node
        for node in boilerplate & wrappers
        if node.tag in LEADING_TAGS and not node.ended
    }
    in_unclosed = _collect_subtrees(unclosed - in_content, elements)
    in_unclosed -= _collect_subtrees(
        {node for node in in_unclosed if node.tag in CONTENT_TAGS}, elements
    )
    headers = {
        node
        for node in boilerplate & in_content
        if node.tag == "header" or "header" in keywords[node]
    } - unclosed
    header_boilerplate = {
        element
        for element in _collect_subtrees(headers, elements)
        if element.box.tag not in HEADINGS
    }
    return (
        _collect_subtrees(boilerplate - headers - unclosed, elements)
        | header_boilerplate
        | in_unclosed
    )


def _find_nested_articles(blocks: list[Block], elements: list[Element]) -> set[Element]:
    """Return articles nested in an article that has its own paragraph, the HTML convention for user comments."""
    articles = [element for element in elements if element.tag == "article"]
    if len(articles) < 2:
        return set()
    nearest_article = {None: None}
    for element in elements:
        nearest_article[element] = (
            element if element.tag == "article" else nearest_article[element.parent]
        )
    paragraphs = (
        block
        for block in blocks
        if block.element.box.tag == "p"
        and _non_link_text_length(block) >= MIN_PARAGRAPH_LENGTH
    )
    articles_with_text = {nearest_article[block.element] for block in paragraphs} - {
        None
    }
    return {
        article
        for article in articles
        if nearest_article[article.parent] in articles_with_text
    }


def _flag_closing_sections(blocks: list[Block]) -> Iterator[bool]:
    """Yield whether each block falls under a closing heading such as "3 comments".

    The section extends to the end of its enclosing element or the next sibling heading of equal or higher rank.
    """
    heading = None
    for block in blocks:
        box = block.element.box
        if heading:
            starts_new_section = (
                box.tag in HEADINGS
                and box.tag <= heading.tag
                and box.parent is heading.parent
            )
            if starts_new_section or heading.parent not in _iter_ancestors(
                box, box.depth - heading.parent.depth
            ):
                heading = None
        if (
            not heading
            and box.tag in HEADINGS - {"h1"}
            and CLOSING_HEADING_PATTERN.fullmatch(block.text)
        ):
            heading = box
        yield heading is not None


def _find_densest_container(blocks: list[Block]) -> Element | None:
    """Return the container with the most non-link text, discounted by depth. A headline's container scores triple."""
    scores, headline_containers = Counter(), set()
    top_heading = min(
        (
            block.element.box.tag
            for block in blocks
            if block.element.box.tag in ("h1", "h2")
        ),
        default="",
    )
    for block in blocks:
        containers = [
            node
            for node in _iter_ancestors(block.element.box, MAX_EDGE_DISTANCE)
            if node.tag not in TEXT_TAGS
        ]
        for level, container in enumerate(containers):
            scores[container] += _non_link_text_length(block) * 0.5 ** max(
                0, level - (block.element.box.tag not in TEXT_TAGS)
            )
        if top_heading and block.element.box.tag == top_heading:
            headline_containers.update(containers[:1])
    return max(
        scores,
        key=lambda node: scores[node] * (1 + 2 * (node in headline_containers)),
        default=None,
    )


def _find_continuations(
    container: Element | None, blocks: list[Block]
) -> Iterator[Element]:
    """Yield nearby containers that continue `container`: those with the same structure and only body text.

    Containers with a class may each have their own wrapper. Those without must be siblings of
    `container`, below the page's top level.
    """
    if container is None or container.tag in CONTENT_TAGS | PAGE_TAGS | {"td"}:
        return
    has_class = bool(container.attributes.get("class"))
    if not has_class and container.parent.tag in PAGE_TAGS:
        return

    def get_signature(element: Element) -> tuple:
        return (
            element.tag,
            element.depth,
            element.attributes.get("class" if has_class else "id"),
        )

    def matches_container(element: Element) -> bool:
        if element is container or get_signature(element) != get_signature(container):
            return False
        is_cousin = element.parent.parent is container.parent.parent and get_signature(
            element.parent
        ) == get_signature(container.parent)
        return element.parent is container.parent or has_class and is_cousin

    blocks_by_candidate = defaultdict(list)
    for block in blocks:
        for candidate in filter(
            matches_container, _iter_ancestors(block.element.box, MAX_EDGE_DISTANCE)
        ):
            blocks_by_candidate[candidate].append(block)
    for candidate, candidate_blocks in blocks_by_candidate.items():
        paragraphs = [
            block
            for block in candidate_blocks
            if block.element.box.tag == "p" and block.element.box.parent is candidate
        ]
        if sum(map(_non_link_text_length, paragraphs)) >= MIN_PARAGRAPH_LENGTH and all(
            map(_is_body_text, candidate_blocks)
        ):
            yield candidate


def _find_plain_lists(blocks: list[Block]) -> set[Element]:
    """Return lists in which most items have no links, so an occasional link does not indicate a menu."""
    votes = Counter()
    for block in blocks:
        if block.element.box.tag == "li":
            votes[block.element.box.parent] += 1 if block.linked_share == 0 else -1
    return {
        element
        for element, net_votes in votes.items()
        if net_votes > 0 and element.tag in ("ol", "ul")
    }


def _find_content_ancestor(
    container: Element | None, content_elements: set[Element]
) -> Element | None:
    """Return the nearest article enclosing `container`, falling back to its nearest ancestor in `content_elements`."""
    ancestors = (
        [
            node
            for node in _iter_ancestors(container, container.depth)
            if node in content_elements
        ]
        if container
        else []
    )
    return min(ancestors, key=lambda node: node.tag != "article", default=None)


def _find_headlines(blocks: list[Block], in_densest: set[Element]) -> set[Element]:
    """Return the `h1` headings in the densest container.

    Unless the container starts with one, also include preceding `h1` headings with no menu in between.
    """
    first_index = next(
        (index for index, block in enumerate(blocks) if block.element in in_densest), 0
    )
    preceding_blocks = (
        blocks[:first_index]
        if first_index and blocks[first_index].element.box.tag != "h1"
        else []
    )
    adjacent_blocks = takewhile(
        lambda block: block.linked_share < 0.5, reversed(preceding_blocks)
    )
    candidates = chain(
        adjacent_blocks, (block for block in blocks if block.element in in_densest)
    )
    return {block.element for block in candidates if block.element.box.tag == "h1"}


def _iter_smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    """Yield smoothness edges with weight 1 between adjacent same-tag siblings, halved per extra step in the tree."""
    last_sibling = {}
    for index, block in enumerate(blocks):
        box = block.element.box
        if index:
            previous_box = blocks[index - 1].element.box
            distance = len(
                set(_iter_ancestors(box, MAX_EDGE_DISTANCE, previous_box))
                ^ set(_iter_ancestors(previous_box, MAX_EDGE_DISTANCE, box))
            )
            yield index - 1, index, 0.5 ** (
                max(0, distance - 2) + (box.tag != previous_box.tag)
            )
        sibling_key = box.parent, box.tag, box.attributes.get("class")
        if last_sibling.get(sibling_key, index) < index - 1:
            yield last_sibling[sibling_key], index, 0.5
        last_sibling[sibling_key] = index


def _iter_ancestors(
    element: Element, max_levels: int, reference: Element | None = None
) -> Iterator[Element]:
    """Yield `element` and its ancestors, up to `max_levels` above the deeper of `element` and `reference`."""
    min_depth = max(element.depth, (reference or element).depth) - max_levels
    while element and element.depth >= min_depth:
        yield element
        element = element.parent


def _collect_subtrees(roots: set[Element], elements: list[Element]) -> set[Element]:
    subtree_elements = set(roots) - {None}
    for element in elements if subtree_elements else ():
        if element.parent in subtree_elements:
            subtree_elements.add(element)
    return subtree_elements


def _extract_name_words(element: Element) -> set[str]:
    if not element.attributes or element.tag in PAGE_TAGS:
        return set()
    # A heading's id repeats its text and says nothing about its role.
    attribute_keys = (
        ("class",) if element.tag in HEADINGS else ("class", "id", "role", "itemprop")
    )
    names = " ".join(
        element.attributes.get(key) or "" for key in attribute_keys
    ).split()
    # Skip multi-word labels: they are free text, such as the title of the labelled element.
    if (
        len(label := (element.attributes.get("aria-label") or "").split()) == 1
        and element.tag not in CONTENT_TAGS
    ):
        names += label
    tokenised_names = (
        map(str.lower, NAME_WORD_PATTERN.findall(name)) for name in names
    )
    role_words = (
        word
        for words in tokenised_names
        for word in takewhile(lambda word: word not in QUALIFIERS, words)
    )
    words = {COMPOUND_WORDS.get(word, word) for word in role_words}
    # On a subheading, "header" (as in `section-header`) refers to the heading itself, not the page header.
    return (
        words - {"header"} if element.tag in HEADINGS and element.tag != "h1" else words
    )


def _is_body_text(block: Block) -> bool:
    return (
        block.element.box.tag in TEXT_TAGS
        and block.linked_share < 0.5
        and not _is_notice(block)
    )


def _is_notice(block: Block) -> bool:
    return len(block.text) <= MAX_NOTICE_LENGTH and bool(
        NOTICE_PATTERN.search(block.text)
    )


def _non_link_text_length(block: Block) -> float:
    return len(block.text) * (1 - block.linked_share)
