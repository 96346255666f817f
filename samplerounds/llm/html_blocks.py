"""Flatten a web page into text blocks, with features that separate main content from boilerplate.

Each page is parsed in a single linear-time pass, even if its markup is malformed.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

# Elements that contain prose, elements that contain other blocks, and void elements (no end tag).
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "blockquote caption dd dl dt figcaption li ol p pre ul".split()
)
CONTAINER_TAGS = frozenset(
    "address article aside body center details dialog div fieldset figure footer form header "
    "hgroup html main menu nav section summary table tbody td tfoot th thead tr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not readable text, and elements that mark boilerplate.
SKIPPED_TAGS = "iframe noembed noframes noscript script style textarea title".split()
CONTROL_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Words in a class, id or role that indicate boilerplate or article content.
BOILERPLATE_HINTS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising alert banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer "
    "discussion foot footer gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo recommended related replies reply respond share sharing "
    "side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
ARTICLE_HINTS = frozenset("article content entry main post story".split())
# Words indicating that a class describes the layout, as in "has-sidebar", not the element itself.
LAYOUT_HINTS = frozenset("category has layout no tag with without".split())
# Boilerplate hints that sites also use on article wrappers, as in "content-sidebar-wrap".
WRAPPER_HINTS = frozenset("footer header menu nav navbar side sidebar widget".split())
# Minimum number of non-link words for an element to be treated as the article wrapper.
MIN_WRAPPED_WORDS = 30

FEATURES = (
    "in_frame",
    "in_article",
    "page_marks_article",
    "is_paragraph",
    "is_heading",
    "near_headline",
    "container_share",
    "n_words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*(?:>|\Z))",
    re.S,
)
_END_TAG_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.I) for name in SKIPPED_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
# Maps a start tag to the open elements it implicitly closes.
_CLOSED_BY = {"li": ("li",), "dd": ("dd", "dt"), "dt": ("dd", "dt"), "a": ("a",)}
# Containers treated as part of their parent rather than as a separate page region.
_INNER_CONTAINERS = frozenset(
    "figure header hgroup table tbody tfoot th thead tr".split()
)


class ElementContext(NamedTuple):
    """Context that text inherits from its enclosing element and that element's ancestors.

    ``containers`` holds the IDs of the three nearest containers, innermost first. ``frame`` is the
    ID of the nearest enclosing boilerplate element, or 0 if there is none.
    """

    tag: str = ""
    block_tag: str = ""
    containers: tuple[int, int, int] = (0, -1, -2)
    in_link: bool = False
    frame: int = 0
    in_article: bool = False
    hidden: bool = False


class _BoilerplateElement(NamedTuple):
    """A likely boilerplate element. ``outer`` is the ID of its nearest boilerplate ancestor."""

    outer: int
    is_form: bool
    may_wrap: bool


class TextBlock(NamedTuple):
    """Text between two block-level tags, with entities decoded and whitespace collapsed."""

    text: str
    n_words: int
    link_density: float
    context: ElementContext


def extract_text_blocks(page: str) -> list[TextBlock]:
    """Return the page's visible, non-blank text blocks in document order."""
    parser = _BlockParser()
    for kind, value, attributes in _tokenize_html(page):
        if kind == "text":
            parser.text(value)
        elif kind == "start":
            parser.start(value, attributes)
        else:
            parser.end(value)
    parser.end_block()
    return _unwrap_main_content(parser.blocks, parser.frames)


def extract_block_features(blocks: list[TextBlock]) -> np.ndarray:
    """Return a page's feature matrix, with one row of ``FEATURES`` per block."""
    non_link_words, headline_container, has_article_markup = Counter(), None, False
    for _, n_words, link_density, context in blocks:
        if not context.frame:
            non_link_words[context.containers[0]] += n_words * (1 - link_density)
            has_article_markup |= context.in_article
            if (
                headline_container is None
                and context.block_tag == "h1"
                and link_density < 1
            ):
                headline_container = context.containers[0]
    max_words = max([1, *non_link_words.values()])

    block_stats = [
        (0, 0),
        *((block.n_words, block.link_density) for block in blocks),
        (0, 0),
    ]
    rows = [
        (
            context.frame > 0,
            context.in_article,
            has_article_markup,
            context.block_tag in PARAGRAPH_TAGS,
            context.block_tag in HEADING_TAGS,
            (
                3 - context.containers.index(headline_container)
                if headline_container in context.containers
                else 0
            ),
            non_link_words[context.containers[0]] / max_words,
            *block_stats[i + 1],
            *block_stats[i],
            *block_stats[i + 2],
        )
        for i, (*_, context) in enumerate(blocks)
    ]
    return np.array(rows, float).reshape(len(rows), len(FEATURES))


def _unwrap_main_content(
    blocks: list[TextBlock], boilerplate: list[_BoilerplateElement]
) -> list[TextBlock]:
    """Clear the boilerplate marker from blocks in an article wrapper, such as a page-wide form.

    A wrapper contains most of the non-link text and, unless it is a form, a headline. Pages with a
    headline or article markup outside their boilerplate are left unchanged.
    """
    non_link_words = Counter()
    ids_with_headline = set()
    for _, n_words, link_density, context in blocks:
        is_headline = context.block_tag == "h1" and link_density < 1
        if not context.frame and (is_headline or context.in_article):
            return blocks
        non_link_words[context.frame] += n_words * (1 - link_density)
        if is_headline:
            ids_with_headline.add(context.frame)

    element_id = max(non_link_words, key=non_link_words.get, default=0)
    has_most_text = non_link_words[element_id] >= max(
        MIN_WRAPPED_WORDS, non_link_words.total() / 2
    )
    if not (
        has_most_text
        and boilerplate[element_id].may_wrap
        and (boilerplate[element_id].is_form or element_id in ids_with_headline)
    ):
        return blocks
    wrapper_ids = set()
    while element_id:
        wrapper_ids.add(element_id)
        element_id = boilerplate[element_id].outer

    def unwrap(block: TextBlock) -> TextBlock:
        return block._replace(context=block.context._replace(frame=0))

    return [
        unwrap(block) if block.context.frame in wrapper_ids else block
        for block in blocks
    ]


def _tokenize_html(page: str) -> Iterator[tuple[str, str, str]]:
    """Yield ``(kind, value, attributes)`` for text and tags, skipping comments and scripts."""
    pos = 0
    while markup := _MARKUP_PATTERN.search(page, pos):
        if markup.start() > pos:
            yield "text", page[pos : markup.start()], ""
        pos = markup.end()
        closing_slash, name, attributes = markup.groups()
        if name is None:
            continue
        name = name.lower()
        if (
            name in _END_TAG_PATTERNS
            and not closing_slash
            and not attributes.endswith("/")
        ):
            pos = _END_TAG_PATTERNS[name].search(page, pos).start()
        elif name not in _END_TAG_PATTERNS:
            yield "end" if closing_slash else "start", name, attributes
    yield "text", page[pos:], ""


class _BlockParser:
    """Tracks the stack of open elements and splits text at block-level start and end tags."""

    def __init__(self):
        self.blocks: list[TextBlock] = []
        self.frames = [_BoilerplateElement(0, is_form=False, may_wrap=True)]
        self._open = [ElementContext()]
        self._n_open = Counter()
        self._n_containers = 0
        self._pieces: list[tuple[str, ElementContext]] = []

    def text(self, raw: str) -> None:
        if not self._open[-1].hidden:
            self._pieces.append((_unescape_html(raw), self._open[-1]))

    def start(self, tag: str, attributes: str) -> None:
        is_block = tag in PARAGRAPH_TAGS or tag in CONTAINER_TAGS or tag == "hr"
        if is_block:
            self.end("p")
        if self._open[-1].tag in _CLOSED_BY.get(tag, ()):
            self.end(self._open[-1].tag)
        if tag == "br":
            self.text(" ")
        elif tag not in VOID_TAGS and (
            is_block or not f" {attributes}".endswith((" /", '"/', "'/"))
        ):
            self._open.append(self._inside(self._open[-1], tag, attributes, is_block))
            self._n_open[tag] += 1

    def end(self, tag: str) -> None:
        is_block = tag in PARAGRAPH_TAGS or tag in CONTAINER_TAGS
        if is_block:
            self.end_block()
        while self._n_open[tag]:
            current_tag = self._open[-1].tag
            if (
                not is_block
                and tag not in CONTROL_TAGS
                and current_tag in CONTAINER_TAGS
            ):
                return
            self._n_open[self._open.pop().tag] -= 1
            if current_tag == tag:
                return

    def end_block(self) -> None:
        if not self._pieces:
            return
        fragments, self._pieces = self._pieces, []
        if words := "".join(text for text, _ in fragments).split():
            lengths = [len(text.strip()) for text, _ in fragments]
            n_link_chars = sum(
                length
                for length, fragment in zip(lengths, fragments)
                if fragment[1].in_link
            )
            context = fragments[lengths.index(max(lengths))][1]
            link_density = n_link_chars / sum(lengths)
            self.blocks.append(
                TextBlock(" ".join(words), len(words), link_density, context)
            )

    def _inside(
        self, parent: ElementContext, tag: str, attributes: str, is_block: bool
    ) -> ElementContext:
        is_root = tag in ("html", "body")
        boilerplate_hints, has_article_hint, is_hidden = _parse_attribute_hints(
            "" if is_root else attributes
        )
        is_boilerplate = tag in BOILERPLATE_TAGS or boilerplate_hints
        if parent.in_article and (tag == "header" or boilerplate_hints == {"header"}):
            is_boilerplate = False
        boilerplate_id = parent.frame
        if tag == "main":
            boilerplate_id = 0
        elif is_boilerplate:
            is_ambiguous = (
                tag == "form" or tag not in BOILERPLATE_TAGS
            ) and boilerplate_hints <= WRAPPER_HINTS
            may_wrap = is_ambiguous and self.frames[boilerplate_id].may_wrap
            self.frames.append(
                _BoilerplateElement(boilerplate_id, tag == "form", may_wrap)
            )
            boilerplate_id = len(self.frames) - 1
        containers = parent.containers
        if tag in CONTAINER_TAGS and tag not in _INNER_CONTAINERS:
            self._n_containers += 1
            containers = (self._n_containers, *containers[:-1])
        return ElementContext(
            tag,
            tag if is_block else parent.block_tag,
            containers,
            parent.in_link or tag == "a",
            boilerplate_id,
            parent.in_article or tag in ("article", "main") or has_article_hint,
            parent.hidden or is_hidden or tag in CONTROL_TAGS,
        )


def _parse_attribute_hints(attributes: str) -> tuple[frozenset, bool, bool]:
    """Parse an element's attributes into ``(boilerplate_hints, has_article_hint, is_hidden)``."""
    if not attributes:
        return frozenset(), False, False
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    words = _extract_hint_words(
        " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return words & BOILERPLATE_HINTS, not words.isdisjoint(ARTICLE_HINTS), is_hidden


@lru_cache(maxsize=4096)
def _extract_hint_words(names: str) -> frozenset:
    word_sets = (
        {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", n)}
        for n in names.split()
    )
    return frozenset().union(
        *(words for words in word_sets if words.isdisjoint(LAYOUT_HINTS))
    )


def _unescape_html(raw: str) -> str:
    """Decode character references, truncating long numbers to avoid Python's int digit limit."""
    return (
        html.unescape(_NUMERIC_CHARREF_PATTERN.sub(r"&#\1", raw)) if "&" in raw else raw
    )
