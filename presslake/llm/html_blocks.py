"""Parse a web page into a sequence of visible text blocks, each with its position in the element tree."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags, grouped by how they affect text extraction.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark nobr "
    "picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
INVISIBLE_TAGS = set(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CONTENT_TAGS = {"article", "main"}
# Maps a start tag to the open elements it implicitly closes, since their end tags may be omitted.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
VISIBILITY_STYLE_PATTERN = re.compile(r"(display|visibility)\s*:", re.IGNORECASE)
CSS_COMMENT_PATTERN = re.compile(r"/\*.*?(\*/|\Z)", re.DOTALL)
CLASS_OR_ID_PATTERN = re.compile(r"[.#][\w-]+")
ADVERT_CLASS_PATTERN = re.compile(
    r"(?<!\S)(inline[-_])?(ads?|advert|advertisement|sponsored)(?![a-z0-9])",
    re.IGNORECASE,
)
MARKUP_START_PATTERN = re.compile(r"<[A-Za-z/!?]")
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """An HTML element. `box` is its nearest block-level ancestor, or the element itself if it is not inline.

    `ended` is true if it has an end tag. `concealed` is true if it is hidden only by a style sheet,
    which a script may override.
    """

    tag: str
    attributes: dict[str, str | None]
    parent: "Element | None" = None
    box: "Element | None" = None
    depth: int = 0
    hidden: bool = False
    in_link: bool = False
    ended: bool = False
    concealed: bool = False


@dataclass
class Block:
    """The text between two block boundaries, and the innermost element that contains all of it."""

    text: str
    linked_share: float
    element: Element


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return a page's text blocks in document order and all its elements, parents first. Accepts any string."""
    parser = _BlockParser()
    # Truncate numeric character references: int() rejects thousands of digits, and eight already exceed Unicode.
    parser.feed(LONG_CHAR_REF_PATTERN.sub(r"&#\1", html.removeprefix("\ufeff")))
    # Browsers drop an unterminated tag or comment. close() would reparse it from each `<`, in quadratic time.
    if not MARKUP_START_PATTERN.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.blocks, parser.elements


def _find_common_ancestor(left: Element, right: Element) -> Element:
    while left is not right:
        left, right = (
            (left.parent, right) if left.depth > right.depth else (left, right.parent)
        )
    return left


def _parse_visibility_selectors(css: str) -> tuple[set[str], set[str]]:
    """Return the `.class` and `#id` selectors that a style sheet hides unconditionally, and those any rule shows."""
    hidden, shown, depth = set(), set(), 0
    for rule in CSS_COMMENT_PATTERN.sub("", css).split("}"):
        *preludes, declarations = rule.split("{")
        depth += len(preludes)
        if preludes and HIDDEN_STYLE_PATTERN.search(declarations):
            if depth == 1:
                hidden.update(
                    filter(
                        CLASS_OR_ID_PATTERN.fullmatch,
                        map(str.strip, preludes[-1].split(",")),
                    )
                )
        elif preludes and VISIBILITY_STYLE_PATTERN.search(declarations):
            shown.update(CLASS_OR_ID_PATTERN.findall(preludes[-1]))
        depth = max(0, depth - 1)
    return hidden, shown


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.current = Element("", {})
        self.current.box = self.current
        self.elements, self.blocks = [self.current], []
        self.open_tags, self.texts = Counter(), []
        self.hidden_names, self.shown_names = set(), set()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        hidden = (
            tag in INVISIBLE_TAGS
            or "hidden" in attributes
            or bool(HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
        )
        concealed = (
            bool(self.hidden_names)
            and tag not in CONTENT_TAGS
            and self.is_concealed(attributes)
        )
        if tag in INLINE_TAGS and attributes:
            # Hide inline ads in a paragraph now, since they form no separate block that could be classified later.
            in_paragraph = self.current.box.tag == "p"
            hidden = (
                hidden
                or concealed
                or in_paragraph
                and bool(ADVERT_CLASS_PATTERN.search(attributes.get("class") or ""))
            )
        if tag in CONTENT_TAGS:
            self.handle_endtag("button")
            self.handle_endtag("select")
        if tag == "br":
            self.handle_data(" ")
        elif tag not in INLINE_TAGS and tag not in INVISIBLE_TAGS:
            while (
                self.current.box.tag == "p"
                or self.current.box.tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                self.handle_endtag(self.current.box.tag)
            if not (hidden or self.current.hidden):
                self.end_block()
        if tag not in VOID_TAGS:
            parent = self.current
            in_link = parent.in_link or tag == "a" and "href" in attributes
            self.current = Element(
                tag,
                attributes,
                parent,
                parent.box,
                parent.depth + 1,
                hidden or parent.hidden,
                in_link,
            )
            if tag not in INLINE_TAGS:
                self.current.box, self.current.concealed = self.current, concealed
            self.elements.append(self.current)
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in HEADINGS and self.current.box.tag in HEADINGS:
            tag = self.current.box.tag
        target_open_count = self.open_tags[tag] - 1
        while self.open_tags[tag] > target_open_count >= 0:
            element = self.current
            if element.tag not in INLINE_TAGS and not element.hidden:
                if tag in INLINE_TAGS and tag != "a":
                    return
                self.end_block()
            element.ended = element.tag == tag
            self.open_tags[element.tag] -= 1
            self.current = element.parent

    def handle_data(self, data: str) -> None:
        if not self.current.hidden:
            self.texts.append((data, self.current))
        elif self.current.tag == "style" and self.current.attributes.get("media") in (
            None,
            "all",
            "screen",
        ):
            hidden, shown = _parse_visibility_selectors(data)
            self.hidden_names |= hidden
            self.shown_names |= shown

    def is_concealed(self, attributes: dict[str, str | None]) -> bool:
        selectors = {
            f"#{attributes.get('id') or ''}",
            *(f".{name}" for name in (attributes.get("class") or "").split()),
        }
        return bool(selectors & self.hidden_names) and not selectors & self.shown_names

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse `<![...>` as a comment, as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        texts, self.texts = self.texts, []
        if visible := [
            (length, element)
            for data, element in texts
            if (length := len(data.strip()))
        ]:
            link_density = sum(
                length for length, element in visible if element.in_link
            ) / sum(length for length, _ in visible)
            container = _find_common_ancestor(visible[0][1], visible[-1][1])
            self.blocks.append(
                Block(
                    " ".join("".join(data for data, _ in texts).split()),
                    link_density,
                    container,
                )
            )
