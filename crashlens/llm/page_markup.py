"""Markup heuristics for locating a page's article, expressed as weights on text block scores.

Classes and ids are only hints. A "sidebar" may be the layout that wraps everything, and "side-effects" a section of the
article, so a boilerplate token in a label lowers a score but never to zero.
"""

from collections.abc import Iterator, Sequence, Set
from itertools import accumulate

from crashlens.llm.page_blocks import HEADING_TAGS, Block, Element

# Weights for labels made up only of boilerplate tokens, and for compounds that are probably or possibly boilerplate.
_UNLIKELY, _DOUBTFUL, PLAUSIBLE = 0.05, 0.3, 0.7

# Tags, and tokens in a class, id or role, that mark an element as boilerplate or as the article.
_BOILERPLATE_TAG_WEIGHTS = dict.fromkeys(
    ("aside", "dialog", "footer", "menu", "nav"), 0.0
) | {"form": 0.1, "header": _UNLIKELY}
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog foot footer header masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo related replies reply share sharing side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
_ARTICLE_TAGS = frozenset(("article", "main"))
_ARTICLE_NAMES = frozenset(("article", "content", "entry", "main", "post", "story"))
# Tokens that describe an element's position or layout rather than its content.
_LAYOUT_NAMES = frozenset(
    "area bar block body bottom box button buttons col column container inner item layout left link links list outer "
    "page panel posts right section site slot text top unit wrap wrapper".split()
)
_STRUCTURAL_NAMES = _BOILERPLATE_NAMES | _ARTICLE_NAMES | _LAYOUT_NAMES
_MIN_PARAGRAPH_LENGTH = 60


def iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    """Yield an element and then its ancestors, up to the root."""
    while element:
        yield element
        element = element.parent


def _has_article_markup(element: Element) -> bool:
    return element.tag in _ARTICLE_TAGS or any(
        not _ARTICLE_NAMES.isdisjoint(label) and _BOILERPLATE_NAMES.isdisjoint(label)
        for label in element.labels
    )


def _markup_weight(element: Element) -> float:
    """Return a weight for how likely an element is to be article content, based only on its own tag and labels."""
    weight = _BOILERPLATE_TAG_WEIGHTS.get(element.tag, 1.0)
    for label in element.labels:
        if _BOILERPLATE_NAMES.issuperset(label):
            weight = min(weight, _UNLIKELY)
        elif not _BOILERPLATE_NAMES.isdisjoint(label) and not _has_article_markup(
            element
        ):
            is_likely_boilerplate = label[
                -1
            ] in _BOILERPLATE_NAMES or _STRUCTURAL_NAMES.issuperset(label)
            weight = min(weight, _DOUBTFUL if is_likely_boilerplate else PLAUSIBLE)
    return weight


class PageMarkup:
    """A page's `title` element and its candidate article `regions`, inferred from the markup."""

    def __init__(self, blocks: Sequence[Block], elements: Sequence[Element]) -> None:
        self._blocks, self._elements = blocks, elements
        self._own_credits = {element: _markup_weight(element) for element in elements}
        path_weights = self._credits(frozenset())
        headings = [
            block.element for block in blocks if block.element.tag in HEADING_TAGS
        ]
        title_candidates = (
            heading for heading in headings if path_weights[heading] >= _DOUBTFUL
        )
        self.title = min(
            title_candidates, key=lambda heading: heading.tag, default=None
        )
        self._titled = self._around_title()
        self.regions = {
            node
            for node in elements
            if path_weights[node] >= _DOUBTFUL and _has_article_markup(node)
        }
        self.regions |= {self._titled} - {None}

    def _around_title(self) -> Element | None:
        """Return the smallest container that holds the title and at least two paragraphs after it."""
        is_prose = (
            (1 - block.link_share) * len(block.text) >= _MIN_PARAGRAPH_LENGTH
            for block in self._blocks
        )
        paragraph_counts = list(accumulate(is_prose, initial=0))
        for element in iter_self_and_ancestors(self.title):
            if (
                element.parent
                and element.tag != "section"
                and paragraph_counts[element.end] > paragraph_counts[self.title.end] + 1
            ):
                return element
        return None

    def _credits(self, trusted: Set[Element]) -> dict[Element, float]:
        """Map each element to the minimum weight on its path. An article header's `h1` inherits from the article."""
        path_weights = {None: 1.0}
        for element in self._elements:
            parent = element.parent
            if (
                element.tag == "h1"
                and parent.parent
                and _has_article_markup(parent.parent)
            ):
                is_header = parent.tag == "header" or any(
                    "header" in label for label in parent.labels
                )
                parent = parent.parent if is_header else parent
            inherited = 1.0 if element.tag == "main" else path_weights[parent]
            path_weights[element] = (
                inherited
                if element in trusted
                else min(inherited, self._own_credits[element])
            )
        return path_weights

    def region_around(self, element: Element) -> Element | None:
        """Return an element's enclosing region: an `article` tag, else the title's container, else the outermost."""
        enclosing = [
            node for node in iter_self_and_ancestors(element) if node in self.regions
        ]
        candidates = [
            *(node for node in enclosing if node.tag == "article"),
            *({self._titled} & {*enclosing}),
            *enclosing[-1:],
        ]
        return candidates[0] if candidates else None

    def weights(
        self,
        regions: Set[Element],
        outside_weight: float,
        trusted: Set[Element] = frozenset(),
    ) -> list[float]:
        """Return each block's weight, scaled by `outside_weight` if regions are given and it is outside all of them.

        The markup of `trusted` elements is ignored.
        """
        path_weights = self._credits(trusted)
        region_weights = {None: outside_weight if regions else 1.0}
        for element in self._elements:
            region_weights[element] = (
                1.0 if element in regions else region_weights[element.parent]
            )
        return [
            path_weights[block.element] * region_weights[block.element]
            for block in self._blocks
        ]
