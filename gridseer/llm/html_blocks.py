"""Parse HTML into text blocks annotated with metadata from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Inline elements, and void elements (which have no end tag).
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby s
    samp small source span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements whose content is not rendered as page text. They do not split the enclosing block.
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe input noscript object script select style svg template textarea title video".split()
)

# Tags, ARIA roles, and class or id keywords that identify boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie
    cookies footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
# A class such as `has-sidebar` describes the surrounding layout rather than the element itself.
_LAYOUT_WORDS = frozenset("has no with without".split())

# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Element(NamedTuple):
    """An HTML element and its inherited state. ``article_depth`` is 2 in an article, 1 in ``main`` only, otherwise 0.

    ``article`` is the ``number`` of the element that set this depth.
    """

    tag: str = ""
    number: int = 0
    parent: int = 0
    article_depth: int = 0
    article: int = 0
    is_furniture: bool = False
    is_unseen: bool = False


@dataclass(frozen=True)
class Block:
    """Whitespace-normalised text between block-level tags, with its enclosing block-level element."""

    text: str
    link_density: float
    holder: Element


def parse_text_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in document order, tolerating missing and unmatched end tags as browsers do."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [Element()]
        self._holders = [Element()]
        self._n_open = Counter()
        self._parts: list[str] = []
        self._n_elements = self._n_link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif _is_block_tag(tag):
            self._end_what_was_left_open(tag)
            if not self._open[-1].is_unseen:
                self.end_block()
        if tag not in _VOID_TAGS:
            self._push(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if _is_block_tag(tag) and not self._open[-1].is_unseen:
            self.end_block()
        n_open = self._n_open[tag]
        while n_open and self._n_open[tag] == n_open:
            closed = self._open.pop()
            self._n_open[closed.tag] -= 1
            if closed is self._holders[-1]:
                self._holders.pop()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._parts.append(data)
            self._n_link_chars += len(data.strip()) if self._n_open["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. Some versions of ``HTMLParser`` fail on it."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.blocks.append(
                Block(text, self._n_link_chars / len(text), self._holders[-1])
            )
        self._parts, self._n_link_chars = [], 0

    def _end_what_was_left_open(self, next_tag: str) -> None:
        while (container := self._holders[-1]).tag in (
            "p",
            "head",
            *_IMPLIED_END_TAGS.get(next_tag, ()),
        ):
            if self._open[-1].is_unseen and not container.is_unseen:
                break
            self.handle_endtag(container.tag)

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == "a" and "href" not in attributes:
            return
        parent = self._open[-1]
        role = attributes.get("role")
        is_article = (
            tag == "article"
            or role == "article"
            or attributes.get("itemprop") == "articleBody"
        )
        depth = max(
            parent.article_depth, 2 if is_article else int("main" in (tag, role))
        )
        is_boilerplate = _is_boilerplate(tag, attributes, in_article=depth == 2)
        is_ignored = (
            tag in _IGNORED_TAGS
            or _is_hidden(attributes)
            or (is_boilerplate and tag in _INLINE_TAGS)
        )
        self._n_elements += 1
        element = Element(
            tag,
            self._n_elements,
            self._holders[-1].number,
            depth,
            self._n_elements if depth > parent.article_depth else parent.article,
            is_boilerplate or (parent.is_furniture and tag != "main"),
            parent.is_unseen or is_ignored,
        )
        self._open.append(element)
        self._n_open[tag] += 1
        if _is_block_tag(tag):
            self._holders.append(element)


def _is_block_tag(tag: str) -> bool:
    return tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_style = (
        "style" in attributes
        and _HIDDEN_STYLE_PATTERN.search(attributes["style"]) is not None
    )
    return (
        has_hidden_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


def _is_boilerplate(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    """Return whether the markup indicates boilerplate. Headers count except in an article, where they hold its title."""
    if (
        tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
        or (tag == "header" and not in_article)
    ):
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    names = f"{attributes.get('class', '')} {'' if tag in HEADINGS else attributes.get('id', '')}".split()
    word_sets = [
        {word.lower() for word in _NAME_WORD_PATTERN.findall(name)} for name in names
    ]
    if not in_article and any(
        words - {"site", "top"} == {"header"} for words in word_sets
    ):
        return True
    return any(
        words & _BOILERPLATE_WORDS and not words & _LAYOUT_WORDS for words in word_sets
    )
