"""Parse a web page into text blocks and extract numeric features from each block and its neighbours.

Markup is often missing or misleading, so blocks are not classified here. Markup hints are exposed as features,
along with the word share and link density of the element that provides the hint.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

import numpy as np

FEATURES = (
    "n_words",
    "link_density",
    "previous_n_words",
    "previous_link_density",
    "next_n_words",
    "next_link_density",
    "heading_rank",
    "is_prose",
    "side_of_title",
    "in_title_container",
    "in_wordiest_container",
    "article_hint",
    "furniture_hint",
    "hinted_share",
    "hinted_link_density",
)

# HTML tags grouped by their role in text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object option script select style svg template textarea title "
    "video".split()
)
_HEADING_RANKS = {f"h{level}": 7 - level for level in range(1, 7)}
_PROSE_TAGS = frozenset("blockquote p pre".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BLOCK_TAGS = frozenset(
    "address article body caption center dd details div dl dt fieldset figcaption figure head header hgroup hr html "
    "legend li main ol section summary table tbody td tfoot th thead tr ul".split()
).union(_HEADING_RANKS, _PROSE_TAGS, _BOILERPLATE_TAGS)
_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "a": {"a"},
}
# Tokens in an element's class, id or role that usually indicate boilerplate. Those in the second set are
# equally likely to name an article section.
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs byline comment comments "
    "complementary consent contentinfo cookie cookies footer gdpr masthead menu nav navbar navigation newsletter "
    "notice pager pagination popup promo replies sidebar signup sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
_AMBIGUOUS_NAMES = frozenset(
    "advertising alert copyright dialog disclaimer discussion login modal recommended related reply search share "
    "sharing social".split()
)
_ARTICLE_NAME = re.compile(
    r"(?:^|\s)(?:article|(?:article|entry|post|story)[-_]*(?:body|content|text))(?:\s|$)"
)
_HEADER_NAME = re.compile(r"(?:^|\s)(?:(?:main|site|top)[-_]?)?header(?:\s|$)")
_MODIFIER_NAME = re.compile(r"(?:^|\s)(?:category|has|is|no|tag|with|without)[-_]\S*")
_HEADER_WORDS = 25
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True, eq=False)
class _Container:
    """A block-level element spanning the text blocks with indices in ``[first, end)``.

    The hints score, from 0 to 2, how strongly its own markup indicates an article or boilerplate such as a menu.
    """

    outer: _Container | None
    tag: str = ""
    first: int = 0
    end: int = 0
    article_hint: int = 0
    furniture_hint: int = 0

    def holds(self, block_idx: int) -> bool:
        return self.first <= block_idx < self.end


def _get_markup_hints(tag: str, attrs: dict[str, str]) -> tuple[int, int]:
    article_hint = {"article": 2, "main": 1}.get(tag, 0)
    boilerplate_hint = 2 * (tag in _BOILERPLATE_TAGS or tag == "header")
    if attrs and tag not in ("html", "body", "main", *_HEADING_RANKS):
        names = _MODIFIER_NAME.sub(
            "", " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
        )
        tokens = set(re.findall("[a-z]+", names))
        is_boilerplate = bool(tokens & _BOILERPLATE_NAMES or _HEADER_NAME.search(names))
        article_hint = max(
            article_hint, attrs.get("role") == "main", bool(_ARTICLE_NAME.search(names))
        )
        boilerplate_hint = max(
            boilerplate_hint, 2 * is_boilerplate, bool(tokens & _AMBIGUOUS_NAMES)
        )
    return article_hint, boilerplate_hint


class _Element(NamedTuple):
    """An open element, with the state inherited from its ancestors."""

    tag: str
    box: _Container
    is_unseen: bool = False
    is_link: bool = False


class _TextBlock(NamedTuple):
    text: str
    n_words: int
    n_link_words: int
    element: _Element


class _TextBlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[_TextBlock] = []
        self.boxes = [_Container(_Container(None))]
        self._open = [_Element("", self.boxes[0])]
        self._n_open = Counter()
        self._parts: list[str] = []
        self._n_link_words, self._owner = 0, None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            if self._open[-1].box.tag == "p":
                self.handle_endtag("p")
            self.end_block()
        elif tag == "br":
            self._parts.append(" ")
        if self._open[-1].tag in _CLOSED_BY.get(tag, ()):
            self.handle_endtag(self._open[-1].tag)
        if tag not in _VOID_TAGS:
            self._open.append(
                self._element(
                    tag, {name: (value or "").lower() for name, value in attrs}
                )
            )
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed = []
        while self._n_open[tag] and not (closed and closed[-1].tag == tag):
            closed.append(self._open.pop())
            self._n_open[closed[-1].tag] -= 1
        containers = [element.box for element in closed if element.tag in _BLOCK_TAGS]
        if containers or tag in _BLOCK_TAGS:
            self.end_block()
        for container in containers:
            container.end = len(self.blocks)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_unseen:
            self._parts.append(data)
            self._n_link_words += len(data.split()) if element.is_link else 0
            if self._owner is None and not data.isspace():
                self._owner = element

    def end_block(self) -> None:
        if self._parts and not self._open[-1].is_unseen:
            if words := "".join(self._parts).split():
                self.blocks.append(
                    _TextBlock(
                        " ".join(words), len(words), self._n_link_words, self._owner
                    )
                )
            self._parts, self._n_link_words, self._owner = [], 0, None

    def close(self) -> None:
        super().close()
        unclosed, self._open = self._open, self._open[:1]
        self.end_block()
        for container in (self.boxes[0].outer, *(element.box for element in unclosed)):
            container.end = len(self.blocks)

    def _element(self, tag: str, attrs: dict[str, str]) -> _Element:
        _, container, is_hidden, is_link = self._open[-1]
        if attrs and tag not in ("html", "body", "main"):
            is_hidden = (
                is_hidden
                or "hidden" in attrs
                or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
            )
        if tag in _BLOCK_TAGS:
            self.boxes.append(
                container := _Container(
                    container,
                    tag,
                    len(self.blocks),
                    len(self.blocks),
                    *_get_markup_hints(tag, attrs),
                )
            )
        return _Element(
            tag,
            container,
            is_hidden or tag in _HIDDEN_TAGS,
            is_link or (tag == "a" and "href" in attrs),
        )


class _PageLayout:
    """The text layout of a page. ``title`` is the index of the ``h1`` whose section has the most non-link words."""

    def __init__(self, parser: _TextBlockParser):
        self._blocks = parser.blocks
        self._whole = parser.boxes[0]
        self._words_before = [0, *accumulate(block.n_words for block in parser.blocks)]
        self._plain_before = [
            0,
            *accumulate(
                max(block.n_words - block.n_link_words, 0) for block in parser.blocks
            ),
        ]
        headings = [
            i for i, block in enumerate(parser.blocks) if block.element.box.tag == "h1"
        ]
        sections = [
            _Container(None, first=i, end=end)
            for i, end in zip(headings, [*headings[1:], len(parser.blocks)])
        ]
        self.title = max(sections, key=self._plain_words).first if sections else -1
        self._articles, self._furniture = {}, {}
        for container in parser.boxes:
            article, boilerplate = (
                lookup.get(container.outer, self._whole)
                for lookup in (self._articles, self._furniture)
            )
            self._articles[container] = (
                container if container.article_hint > article.article_hint else article
            )
            overrides_ancestor = container.furniture_hint >= max(
                boilerplate.furniture_hint, 1
            ) and not self._wraps_page(container, article)
            self._furniture[container] = (
                container if overrides_ancestor else boilerplate
            )
        self._containers = self._title_container(), self._wordiest_container()
        self._article = self._main_article()

    def _plain_words(self, container: _Container) -> int:
        return self._plain_before[container.end] - self._plain_before[container.first]

    def _share(self, container: _Container) -> float:
        return (self._plain_words(container) + 1) / (self._plain_words(self._whole) + 1)

    def _wraps_page(self, container: _Container, article: _Container) -> bool:
        """Check if a container wraps the title and its text, or nearly all text, making its hint uninformative."""
        if self.title < 0:
            return self._share(container) > 0.8 and not article.article_hint
        return container.holds(self.title) and (
            article.article_hint > 0 or self._plain_words(container) > _HEADER_WORDS
        )

    def _title_container(self) -> _Container:
        container = (
            self._blocks[self.title].element.box if self.title >= 0 else self._whole
        )
        while container.outer and (
            container.end - container.first < 2 or container.tag in ("header", "hgroup")
        ):
            container = container.outer
        return _Container(None) if container.tag in ("", "html", "body") else container

    def _wordiest_container(self) -> _Container:
        word_counts = Counter()
        for block in self._blocks:
            if self._furniture[block.element.box].furniture_hint < 2:
                word_counts[block.element.box.outer] += (
                    block.n_words - block.n_link_words
                )
        return max(word_counts, key=word_counts.get, default=_Container(None))

    def _main_article(self) -> _Container:
        """Return the article enclosing the title, or else the most words, falling back to the whole page."""
        anchors = [self._blocks[self.title].element.box] if self.title >= 0 else []
        candidates = (
            self._articles.get(container, self._whole)
            for container in (*anchors, self._containers[1])
        )
        return next(
            (container for container in candidates if container.article_hint),
            self._whole,
        )

    def features(self, block_idx: int) -> tuple:
        """Return the layout features of a block.

        Position relative to an element is encoded as 1 (inside or after), -1 (outside or before) or 0 (no element).
        """
        block_container = self._blocks[block_idx].element.box
        boilerplate = self._furniture[block_container]
        n_boilerplate_words = (
            self._words_before[boilerplate.end] - self._words_before[boilerplate.first]
        )
        return (
            _HEADING_RANKS.get(block_container.tag, 0),
            block_container.tag in _PROSE_TAGS,
            0 if self.title < 0 else 1 if block_idx >= self.title else -1,
            *(
                1 if container.holds(block_idx) else -1 if container.end else 0
                for container in self._containers
            ),
            self._article.article_hint if self._article.holds(block_idx) else -1,
            boilerplate.furniture_hint,
            self._share(boilerplate),
            (
                1 - self._plain_words(boilerplate) / max(n_boilerplate_words, 1)
                if boilerplate.furniture_hint
                else 0
            ),
        )


def text_blocks(html: str | None) -> tuple[list[str], np.ndarray]:
    """Return a page's visible text blocks in document order, and a row of ``FEATURES`` for each.

    Character references are decoded, and runs of whitespace, including line breaks, are collapsed to one space.
    """
    parser = _TextBlockParser()
    parser.feed((html or "").replace("<![", "<! ["))
    parser.close()
    stats = [
        (0, 0),
        *(
            (block.n_words, min(block.n_link_words / block.n_words, 1))
            for block in parser.blocks
        ),
        (0, 0),
    ]
    layout = _PageLayout(parser)
    features = [
        (*stats[i + 1], *stats[i], *stats[i + 2], *layout.features(i))
        for i in range(len(parser.blocks))
    ]
    return [block.text for block in parser.blocks], np.array(
        features, np.float32
    ).reshape(-1, len(FEATURES))
