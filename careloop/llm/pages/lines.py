"""Parse HTML into lines of text and classify each line by its markup."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# Line roles inferred from the markup: site boilerplate, unclassified, or article prose.
FURNITURE, UNMARKED, PROSE = range(3)

# HTML elements grouped by role.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_LAYOUT_TAGS = frozenset(
    """address article body br center details div dl fieldset figure hgroup hr html legend main ol section
    summary table tbody tfoot thead tr ul""".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _LAYOUT_TAGS

# Keywords in class, id and role attributes that identify boilerplate or article content.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
_ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# References this long can exceed Python's integer parsing limit, and are not valid code points anyway.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{1000,};?")


class Line(NamedTuple):
    """The text of one block. Lines in the same ``group`` share a tag, class and parent element."""

    text: str
    role: int
    group: int
    is_headline: bool


def extract_visible_lines(html: str) -> list[Line]:
    """Return a page's visible lines in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(_OVERSIZED_CHARREF_PATTERN.sub("�", html))
    parser.close()
    blocks, page_chars = parser.blocks, parser.chars
    # An element containing the headline and most of the page is not boilerplate, regardless of its tag or attributes.
    content = [
        block
        for block in blocks
        if block.zone is None or block.zone.is_mostly(page_chars)
    ]
    for container in ("main", "article"):
        container_blocks = [block for block in content if container in block.within]
        if (
            any(block.element.tag == "h1" for block in container_blocks)
            or 0 < _count_chars(container_blocks) >= _count_chars(content) / 4
        ):
            has_headline = any(block.element.tag == "h1" for block in container_blocks)
            content = [
                b
                for b in content
                if container in b.within or b.element.tag == "h1" and not has_headline
            ]

    roles = {id(block): block.role() for block in content}
    groups = {}
    return [
        Line(
            block.text,
            roles.get(id(block), FURNITURE),
            groups.setdefault(block.kind(), len(groups)),
            block.element.tag == "h1",
        )
        for block in blocks
    ]


@dataclass(eq=False)
class _Element:
    """An open element and its inherited state: nearest ``block``, innermost boilerplate ``zone`` and ``within`` flags."""

    tag: str
    parent: "_Element | None" = None
    classes: str = ""
    block: "_Element | None" = None
    zone: "_Element | None" = None
    within: frozenset = field(default_factory=frozenset)
    chars: int = 0
    headlines: int = 0

    def is_mostly(self, page_chars: int) -> bool:
        """Return whether this closed element wraps the article: it contains a headline and over half the page's text."""
        return (
            self.headlines > 0
            and 2 * self.chars > page_chars
            and "article" not in self.parent.within
        )


class _Block(NamedTuple):
    text: str
    element: _Element
    zone: _Element | None
    within: frozenset
    is_links: bool

    def role(self) -> int:
        """Classify a block that has not already been identified as boilerplate."""
        is_prose = self.element.tag in _PROSE_TAGS and not self.within.isdisjoint(
            ("article", "main", "named")
        )
        if is_prose and not self.element.classes:
            return PROSE
        return (
            FURNITURE
            if self.is_links and not is_prose and self.element.tag != "h1"
            else UNMARKED
        )

    def kind(self) -> tuple:
        """Return the block's grouping key: parent element, tag and classes."""
        return self.element.parent, self.element.tag, self.element.classes


class _BlockParser(HTMLParser):
    """Collects the text between block boundaries. Missing and unmatched end tags are tolerated."""

    def __init__(self):
        super().__init__()
        self.blocks: list[_Block] = []
        self.chars = 0
        self._headlines = 0
        self._open = _Element("")
        self._open.block = self._open
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._is_links = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and "unseen" not in self._open.within:
            self._end_line()
        if tag in _BLOCK_TAGS and tag != "br":
            current_tag = self._open.block.tag
            if (
                current_tag == "p"
                or current_tag == tag
                and tag in ("li", "dd", "dt", "td", "th")
            ):
                self.handle_endtag(current_tag)
        if tag not in _VOID_TAGS:
            self._push(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and "unseen" not in self._open.within:
            self._end_line()
        if self._open_tags[tag]:
            while self._pop().tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        if "unseen" not in self._open.within:
            self._pieces.append(data)
            self._is_links &= "a" in self._open.within or not any(
                map(str.isalnum, data)
            )

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` sections as comments, as browsers do; the base class rejects most of them."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        while self._open.parent:
            self._pop()

    def _push(self, tag: str, attrs: dict[str, str]) -> None:
        parent = self._open
        flags = {tag} & {"a", "article", "main"}
        element = _Element(
            tag,
            parent,
            attrs.get("class", ""),
            parent.block,
            parent.zone,
            parent.within,
        )
        attr_words = set()
        # Skip headings, whose ids are derived from their text, and spans, whose classes are often syntax highlighting.
        if (
            attrs
            and tag in _BLOCK_TAGS
            and tag not in ("html", "body", "main", "h1", "h2", "h3", "h4")
        ):
            attr_words = {
                word.lower()
                for name in ("class", "id", "role")
                for word in _NAME_WORD_PATTERN.findall(attrs.get(name, ""))
            }
        is_boilerplate = (
            not attr_words.isdisjoint(_BOILERPLATE_KEYWORDS) or tag in _BOILERPLATE_TAGS
        )
        is_hidden = "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(
            attrs.get("style", "")
        )
        if tag in _INVISIBLE_TAGS or is_hidden:
            flags.add("unseen")
        elif is_boilerplate:
            element.zone = element
        if not attr_words.isdisjoint(_ARTICLE_KEYWORDS):
            flags.add("named")
        if tag in _BLOCK_TAGS:
            element.block = element
        # The article's header is boilerplate, except for its headline.
        in_article_header = (
            parent.zone
            and parent.zone.tag == "header"
            and parent.zone.within & {"article", "main"}
        )
        if in_article_header and tag in ("h1", "h2"):
            element.zone = parent.zone.parent.zone
        element.within, element.chars, element.headlines = (
            parent.within | flags,
            -self.chars,
            -self._headlines,
        )
        self._headlines += tag in ("h1", "main")
        self._open = element
        self._open_tags[tag] += 1

    def _pop(self) -> _Element:
        element = self._open
        if element.block is element and "unseen" not in element.within:
            self._end_line()
        element.chars += self.chars
        element.headlines += self._headlines
        self._open = element.parent
        self._open_tags[element.tag] -= 1
        return element

    def _end_line(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            block = self._open.block
            self.blocks.append(
                _Block(text, block, block.zone, block.within, self._is_links)
            )
            self.chars += len(text)
        self._pieces, self._is_links = [], True


def _count_chars(blocks: list[_Block]) -> int:
    return sum(len(block.text) for block in blocks)
