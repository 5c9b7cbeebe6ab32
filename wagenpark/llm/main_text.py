"""Extract the main article text from a web page by scoring its DOM tree.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors with a lower weight at
each level. An element's score is discounted by its link density. The top-scoring container is kept, along with siblings
that score well or look like prose. Elements whose tag or attributes mark them as boilerplate are excluded, as are
comment threads, which are also detected by their structure.
"""

import re
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import compress, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagenpark.llm.documents import valid_text

# Standard HTML tags, grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
GROUPING_TAGS = frozenset(
    "blockquote details dl figure hgroup ol table tbody tfoot thead tr ul".split()
)
SECTION_TAGS = frozenset(
    "article aside body center div fieldset footer form header html main nav section td th".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | GROUPING_TAGS | SECTION_TAGS
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea title video".split()
)
POST_TAGS = frozenset("article div li section".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# Maps a start tag to the open elements it implicitly closes, as their end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr"},
}

# Keywords in a tag, class, id or role that mark an element as comments, boilerplate or a likely article container.
COMMENT_KEYWORDS = frozenset("comment comments replies reply".split())
BOILERPLATE_KEYWORDS = COMMENT_KEYWORDS | frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs
    complementary consent contentinfo cookie cookies dialog footer gdpr header masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related share sharing sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())

ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
ARTICLE_BONUS = 25
SIMILAR_SIBLING_SCORE_RATIO = 0.2
OTHER_SIBLING_SCORE_RATIO = 0.6
BYLINE_LENGTH = 60
PROSE_LENGTH = 80
PROSE_LINK_DENSITY = 0.25
MENU_LINK_DENSITY = 0.5

_NAME_WORDS = re.compile(r"(?<![A-Za-z])[a-z]+|[A-Z][a-z]+|[A-Z]+(?![a-z])")
_QUALIFIERS = re.compile(r"\b(has|with|no|tag|category)-\S*")
_COMMENT_HEADING = re.compile(
    rf"[\W\d]*(readers?'? )?({'|'.join(sorted(COMMENT_KEYWORDS))})[\W\d]*",
    re.IGNORECASE,
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the `html` column with a `text` column containing each page's main article.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments are removed.
    Character references are decoded, whitespace within a block is collapsed, and the blocks are joined in document
    order with a blank line between them. Malformed HTML is parsed on a best-effort basis, at any nesting depth.

    All rows and other columns are preserved, except that an existing `text` column is overwritten. A page that is
    null, empty or has no article yields an empty string, and ties between containers go to the first. Rows are
    processed independently, without a shuffle, so null ids, duplicate rows and empty input need no special handling.
    """

    @F.arrow_udf("string")
    def extract_article(htmls: pa.Array) -> pa.Array:
        return pa.array(
            ["\n\n".join(extract_article_blocks(html.as_py())) for html in htmls],
            pa.string(),
        )

    return pages.withColumn("text", extract_article(valid_text("html"))).drop("html")


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: "_Element | None"
    unread: bool = False
    furniture: bool = False
    names_article: bool = False
    names_thread: bool = False
    holds_main: bool = False
    style_class: str | None = None
    holds_headline: bool = False
    in_article: bool = False
    has_prose: bool = False
    length: int = 0
    link_length: int = 0
    points: float = 0
    first_block: int = sys.maxsize
    last_block: int = -1

    def lineage(self) -> Iterator["_Element"]:
        element = self
        while element:
            yield element
            element = element.parent

    def sections(self) -> Iterator["_Element"]:
        """Yield the sections among this element and its ancestors, nearest first, up to a fixed depth."""
        return (
            node
            for node in islice(self.lineage(), 4 * len(ANCESTOR_WEIGHTS))
            if node.tag in SECTION_TAGS
        )

    def markup(self) -> tuple[str, str | None]:
        return self.tag, self.style_class

    def span_blocks(self, first: int, last: int) -> None:
        self.first_block, self.last_block = min(self.first_block, first), max(
            self.last_block, last
        )

    def link_density(self) -> float:
        return self.link_length / max(self.length, 1)

    def score(self) -> float:
        return (
            (self.points + ARTICLE_BONUS * self.names_article)
            * (1 - self.link_density())
            if self.points
            else 0
        )


class _Block(NamedTuple):
    element: _Element
    text: str
    link_length: int

    def is_prose(self) -> bool:
        return len(
            self.text
        ) >= PROSE_LENGTH and self.link_length < PROSE_LINK_DENSITY * len(self.text)

    def is_sentence(self) -> bool:
        return self.text.endswith((".", "!", "?"))

    def is_heading(self) -> bool:
        return self.element.tag in HEADING_TAGS and not self.link_length

    def signs(self, body: "_Block") -> bool:
        """Return whether this block looks like the byline (author or date) for the post text in `body`."""
        is_styled_differently = (
            self.link_length > 0 or self.element.markup() != body.element.markup()
        )
        is_label = (
            len(self.text) <= BYLINE_LENGTH
            and not self.is_sentence()
            and self.element.tag not in HEADING_TAGS
        )
        return is_styled_differently and is_label and self is not body


def extract_article_blocks(html: str) -> list[str]:
    """Return the text blocks of a page's article, in document order."""
    page = _Page()
    # Browsers treat a marked section as a comment, whereas the parser may reject it.
    page.feed(html.replace("<![", "<!_["))
    page.close()
    blocks = _remove_comment_threads(page.elements, _remove_boilerplate(page))
    if not blocks:
        return []
    _score_elements(page.elements, blocks)
    article_elements = _select_article_elements(page.elements, blocks)
    for element in page.elements:
        is_menu = (
            element.tag not in PARAGRAPH_TAGS
            and element.link_density() > MENU_LINK_DENSITY
            and not element.has_prose
        )
        if element.parent in article_elements and not is_menu:
            article_elements.add(element)
    return [block.text for block in blocks if block.element in article_elements]


def _remove_boilerplate(page: "_Page") -> list[_Block]:
    """Drop boilerplate blocks, exempting the headline in an article's header and elements that only wrap the content.

    A wrapper contains either the main element or most of the non-comment text. In the second case it must also contain
    a headline or, on a page with no prose elsewhere, contain a heading and either have an article keyword or be a form.
    """
    text_lengths = Counter()
    with_heading = {block.element for block in page.blocks if block.is_heading()}
    for block in page.blocks:
        text_lengths[block.element] += len(block.text) - block.link_length
    for element in reversed(page.elements[1:]):
        element.parent.holds_main |= element.holds_main
        element.parent.holds_headline |= element.holds_headline or element.tag == "h1"
        text_lengths[element.parent] += (
            0
            if element.names_thread and not element.holds_headline
            else text_lengths[element]
        )
        if element in with_heading:
            with_heading.add(element.parent)
    for element in page.elements[1:]:
        outside_length = text_lengths[page.elements[0]] - text_lengths[element]
        has_most_text = (
            element.holds_headline
            and element.tag != "header"
            and text_lengths[element] > outside_length
        )
        may_wrap = (
            element in with_heading
            and not element.names_thread
            and (element.names_article or element.tag == "form")
        )
        is_wrapper = (
            element.holds_main
            or has_most_text
            or (may_wrap and outside_length < PROSE_LENGTH < text_lengths[element] / 3)
        )
        element.furniture = element.parent.furniture or (
            element.furniture and not is_wrapper
        )
        element.in_article = element.parent.in_article or (
            element.names_article and not element.furniture
        )
        element.furniture &= not (element.tag == "h1" and element.in_article)
    return [block for block in page.blocks if not block.element.furniture]


def _remove_comment_threads(
    elements: list[_Element], blocks: list[_Block]
) -> list[_Block]:
    """Drop groups of siblings with matching markup that form a comment thread, along with the heading above them.

    A thread must follow the first prose block after the headline. It must also have a comments heading, or else be
    separate from the article's paragraphs and either have a byline on every post or be a series of posts without
    headings after the article ends.
    """
    prose_indices = defaultdict(list)
    sibling_groups = defaultdict(list)
    keep_mask = bytearray([True] * len(blocks))
    headline_idx = next(
        (idx for idx, block in enumerate(blocks) if block.element.tag == "h1"), -1
    )
    for idx, block in enumerate(blocks):
        block.element.span_blocks(idx, idx)
        if idx > headline_idx and block.is_prose() and not block.is_heading():
            prose_indices[next(block.element.sections(), elements[0])].append(idx)
    for element in reversed(elements[1:]):
        element.parent.span_blocks(element.first_block, element.last_block)
        if (
            element.tag in POST_TAGS
            and element.last_block >= 0
            and not element.holds_headline
        ):
            sibling_groups[element.parent, element.markup()].append(element)
    article = next(iter(prose_indices), None)

    def is_thread(posts: list[_Element], start: int) -> bool:
        if blocks[start - 1].is_heading() and _COMMENT_HEADING.fullmatch(
            blocks[start - 1].text
        ):
            return True
        inner, outer = (
            [prose_indices.get(node) for node in islice(posts[0].parent.sections(), 2)]
            + [None, None]
        )[:2]
        if posts[0].tag != "article" and (
            (inner and inner[0] < start) or (outer and outer[0] < start <= outer[-1])
        ):
            return False
        ends = [(blocks[post.first_block], blocks[post.last_block]) for post in posts]
        if len(posts) > 1 and (
            all(a.signs(b) for a, b in ends)
            or all(b.link_length and b.signs(a) for a, b in ends)
        ):
            return True
        follows_article = (
            article.holds_headline
            and len(prose_indices[article]) > 1
            and article.last_block < start
        )
        is_separate = posts[0].parent is not article.parent and not posts[0].in_article
        return (
            len(posts) > 2
            and follows_article
            and is_separate
            and not any(first.is_heading() for first, _ in ends)
        )

    for posts in sibling_groups.values():
        start = posts[-1].first_block
        if article and prose_indices[article][0] < start and is_thread(posts, start):
            keep_mask[start - 1] &= not blocks[start - 1].is_heading()
            for post in posts:
                keep_mask[post.first_block : post.last_block + 1] = bytes(
                    post.last_block + 1 - post.first_block
                )
    return list(compress(blocks, keep_mask))


def _score_elements(elements: list[_Element], blocks: list[_Block]) -> None:
    for block in blocks:
        element, text, link_length = block
        element.length += len(text)
        element.link_length += link_length
        element.has_prose |= block.is_prose()
        non_link_ratio = max(0, 1 - link_length / len(text))
        points = (
            min(len(text) / 25, 1) + min(len(text) / 100, 3) + text.count(",")
        ) * non_link_ratio
        for container, weight in zip(
            element.sections(), ANCESTOR_WEIGHTS, strict=False
        ):
            container.points += points * weight
    for element in reversed(elements[1:]):
        element.parent.has_prose |= element.has_prose
        element.parent.length += element.length
        element.parent.link_length += element.link_length


def _select_article_elements(
    elements: list[_Element], blocks: list[_Block]
) -> set[_Element]:
    """Return the top-scoring container, siblings that continue it, and the headings, lists and quotes between them."""
    best = max((element for element in elements if element.length), key=_Element.score)
    best_points = best.points
    # Expand to the enclosing <article>, then to any wrappers that contain no other text.
    if article := next(
        (node for node in best.lineage() if node.tag == "article"), None
    ):
        best = article
    while best.parent and best.parent.length == best.length:
        best = best.parent

    # If the headline is a sibling of the container, their parent wraps the article, so short siblings count too.
    siblings = [node for node in elements if node.parent is best.parent and node.length]
    in_wrapper = (
        not article
        and any(node.tag == "h1" for node in siblings)
        and best.parent.tag not in ("body", "html")
    )
    with_sentence = {
        node
        for block in blocks
        if block.is_sentence()
        for node in islice(block.element.lineage(), 3)
    }

    def is_article_content(sibling: _Element) -> bool:
        if sibling.link_density() >= PROSE_LINK_DENSITY:
            return False
        is_title_block = (
            sibling.first_block == sibling.last_block == best.first_block - 1
        )
        if sibling.tag == "h1" or (
            sibling.holds_headline and (sibling.in_article or is_title_block)
        ):
            return not best.holds_headline
        if sibling.tag in PARAGRAPH_TAGS:
            return not article and (
                sibling.length >= PROSE_LENGTH
                or (in_wrapper and sibling in with_sentence)
            )
        has_same_markup = sibling.markup() == best.markup()
        if (
            has_same_markup
            and (best.style_class or best.tag == "section")
            and in_wrapper
            and sibling in with_sentence
        ):
            return True
        min_ratio = (
            SIMILAR_SIBLING_SCORE_RATIO
            if has_same_markup or sibling.names_article
            else OTHER_SIBLING_SCORE_RATIO
        )
        return sibling.points >= min_ratio * best_points and (
            not article or sibling.tag == "article"
        )

    selected = [
        idx
        for idx, sibling in enumerate(siblings)
        if sibling is best or is_article_content(sibling)
    ]
    has_title = any(
        siblings[idx].holds_headline or siblings[idx].tag == "h1" for idx in selected
    )
    start = selected[0] - (
        selected[0] > 0
        and not has_title
        and siblings[selected[0] - 1].tag in HEADING_TAGS
    )
    between = (
        node for node in siblings[start : selected[-1]] if node.tag not in SECTION_TAGS
    )
    return {siblings[idx] for idx in selected} | {
        node for node in between if node.link_density() < MENU_LINK_DENSITY
    }


class _Page(HTMLParser):
    """Parses HTML into elements (parents before children) and the text blocks between their boundaries."""

    def __init__(self) -> None:
        super().__init__()
        self.elements = [_Element("html", None)]
        self.blocks = []
        self._open = [("", self.elements[0])]
        self._open_tags = Counter()
        self._pieces, self._link_length = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag == "hr":
                self._end_block()
            self._pieces.append(" " * (tag == "br"))
            return
        if tag in BLOCK_TAGS:
            self._end_block()
            self.handle_endtag("p")
            for open_tag, _ in reversed(
                self._open[-4:] if tag in IMPLIED_END_TAGS else ()
            ):
                if open_tag in IMPLIED_END_TAGS[tag]:
                    self.handle_endtag(open_tag)
                if open_tag in IMPLIED_END_TAGS[tag] or open_tag in GROUPING_TAGS:
                    break
        elif tag == "a":
            self.handle_endtag("a")
        self._open.append((tag, self._element_for(tag, dict(attrs))))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            if self._open[-1][0] in BLOCK_TAGS:
                self._end_block()
            self._open_tags[self._open.pop()[0]] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1][1].unread:
            self._pieces.append(data)
            self._link_length += (
                len(" ".join(data.split())) if self._open_tags["a"] else 0
            )

    def close(self) -> None:
        super().close()
        self._end_block()

    def _element_for(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        """Return the element that owns the text inside a tag. For plain inline tags this is the enclosing element."""
        parent = self._open[-1][1]
        attr_text = " ".join(
            attributes.get(name) or ""
            for name in ("class", "id", "role", "itemprop")
            if attributes
        )
        words = {
            word.lower() for word in _NAME_WORDS.findall(_QUALIFIERS.sub("", attr_text))
        }.union(tag.split("-"))
        is_boilerplate = tag in BOILERPLATE_TAGS or (
            tag not in ("html", "body") and not words.isdisjoint(BOILERPLATE_KEYWORDS)
        )
        is_hidden = "hidden" in attributes or bool(
            _HIDING_STYLE.search(attributes.get("style") or "")
        )
        is_inline_boilerplate = (
            is_boilerplate and tag not in BLOCK_TAGS and not self._open_tags["pre"]
        )
        if parent.unread or is_hidden or is_inline_boilerplate or tag in IGNORED_TAGS:
            return _Element(tag, parent, unread=True)
        if tag not in BLOCK_TAGS:
            return parent
        element = _Element(
            tag,
            parent,
            furniture=is_boilerplate,
            names_article=not words.isdisjoint(ARTICLE_KEYWORDS),
            names_thread=is_boilerplate and not words.isdisjoint(COMMENT_KEYWORDS),
            holds_main="main" in (tag, attributes.get("role")),
            style_class=attributes.get("class"),
        )
        self.elements.append(element)
        return element

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = next(
                node for node in self._open[-1][1].lineage() if not node.unread
            )
            self.blocks.append(_Block(element, text, self._link_length))
        self._pieces, self._link_length = [], 0
