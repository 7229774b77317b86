"""Parse a web page into text blocks, each with its DOM path.

Like a browser, the parser tolerates unclosed paragraphs and list items, unmatched end tags and truncated pages.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by how the parser treats them.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rb rp rt ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)
_ROOT_TAGS = frozenset(("html", "head", "body"))
HEADING_TAGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))

# Maps a start tag to the open elements that it implicitly closes.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "has-sidebar" or "tag-cookies" do not describe the element's own role.
_IGNORED_LABEL_PREFIX = re.compile(r"(?:has|with|without|no|tag|category)[-_]")
_LONG_NUMERIC_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    labels: tuple[tuple[str, ...], ...]  # classes, id and role, each split into tokens
    parent: "Element | None"
    path: int  # path id, shared by elements with the same sequence of tags and classes from the root
    depth: int
    is_hidden: bool
    first: int  # the element contains the blocks in the index range [first, end)
    end: int = 0


@dataclass(slots=True)
class Block:
    element: Element
    text: str
    link_share: float


def _extract_labels(attributes: dict[str, str]) -> tuple[tuple[str, ...], ...]:
    labels = (
        label
        for name in ("class", "id", "role")
        for label in attributes.get(name, "").split()
    )
    tokenized = (
        _NAME_TOKEN_PATTERN.findall(label)
        for label in labels
        if not _IGNORED_LABEL_PREFIX.match(label)
    )
    return tuple(
        tuple(token.lower() for token in tokens) for tokens in tokenized if tokens
    )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.elements = [Element("body", (), None, 0, 0, False, 0)]
        self._current = self.elements[0]
        self._open_tags: Counter[str] = Counter()
        self._paths: dict[tuple[int, str, str], int] = {}
        self._texts: list[str] = []
        self._linked, self._in_link = 0, False

    def _end_block(self) -> None:
        if words := "".join(self._texts).split():
            self.blocks.append(
                Block(
                    self._current, " ".join(words), self._linked / sum(map(len, words))
                )
            )
        self._texts, self._linked = [], 0

    def _leave(self) -> Element:
        closed = self._current
        if not closed.is_hidden:
            self._end_block()
            self._in_link = False
        closed.end, self._current = len(self.blocks), closed.parent
        self._open_tags[closed.tag] -= 1
        return closed

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in _ROOT_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = (
            tag in _NON_TEXT_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        if tag in _INLINE_TAGS and not is_hidden and not self._current.is_hidden:
            self._in_link |= tag == "a" and "href" in attributes
            return
        if tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS:
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ())
            ):
                self._leave()
        parent = self._current
        if not (is_hidden := is_hidden or parent.is_hidden):
            self._end_block()
        # Paragraphs share a path regardless of class, while containers are distinguished by class or id.
        path_key = (
            parent.path,
            tag,
            "" if tag == "p" else attributes.get("class") or attributes.get("id", ""),
        )
        path_id = self._paths.setdefault(path_key, len(self._paths) + 1)
        self._current = Element(
            tag,
            _extract_labels(attributes),
            parent,
            path_id,
            parent.depth + 1,
            is_hidden,
            len(self.blocks),
        )
        self.elements.append(self._current)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._leave().tag != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag in ("p", "br"):
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if not self._current.is_hidden:
            self._texts.append(data)
            if self._in_link:
                self._linked += sum(map(len, data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip `<![...>` sections as browsers do. The base class would fail on an unknown keyword."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        # Discard a truncated tag or comment. The base class would emit it as text, and is slow to do so.
        if _MARKUP_START.match(self.rawdata):
            self.rawdata = ""
        super().close()
        while self._current:
            self._leave()


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return the page's visible text blocks and its elements, both in document order. The first element is the root."""
    parser = _BlockParser()
    # Truncate numeric character references: eight digits already exceed the Unicode range, and Python refuses to
    # parse integers with thousands of digits.
    parser.feed(
        _LONG_NUMERIC_REFERENCE.sub(r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}"))
    )
    parser.close()
    return parser.blocks, parser.elements
