"""Main content extraction from web pages using tag-path ratios.

An article's blocks share a few root-to-leaf tag paths that contain long, punctuated text, while boilerplate paths
contain short labels and links (Wu et al., "Web News Extraction via Path Ratios", 2013). For each page:

1. Sum the non-link text length and punctuation per path, and divide by the path's block count to get two ratios.
2. Combine the sums and ratios into one score. The best path after weighting by markup is taken as the article's.
3. Discard boilerplate hints in the names of that path's ancestors as false positives, and reweight all paths.
4. Smooth scores over neighbouring blocks with similar paths, which boosts headings, lists and quotations.
5. Keep the paths that reach a given fraction of the best score, along with the blocks interleaved with theirs.
"""

import math
import re
from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from crashlens.llm.batches import map_texts
from crashlens.llm.page_blocks import HEADING_TAGS, Block, Element, parse_blocks
from crashlens.llm.page_markup import PLAUSIBLE, PageMarkup, iter_self_and_ancestors

CONTENT_THRESHOLD = 0.4

_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？،؛؟।]")
# Weights for text outside the candidate article regions and outside the selected region, respectively.
_OUTSIDE_CANDIDATES, _OUTSIDE_ARTICLE = 0.1, 0.01
# The score of a single letter. A page whose best weighted path scores less is treated as all boilerplate.
_MIN_SCORE = 1
_MAX_LINK_SHARE = 0.7
_SMOOTHING_KERNEL = {
    distance: math.exp(-(distance**2) / 8) for distance in (-2, -1, 1, 2)
}
_DECAY_PER_STEP = 0.5


def _common_ancestor(element: Element, other: Element) -> Element:
    while element is not other:
        element, other = (
            (element.parent, other)
            if element.depth > other.depth
            else (element, other.parent)
        )
    return element


def _path_similarity(element: Element, other: Element) -> float:
    """Return 1 for paths that differ in at most their last tag, decaying as the tree distance grows."""
    tree_distance = (
        element.depth + other.depth - 2 * _common_ancestor(element, other).depth
    )
    return _DECAY_PER_STEP ** max(tree_distance - 2, 0) ** 2


def path_ratios(blocks: Sequence[Block]) -> dict[int, float]:
    """Score each path by the geometric mean of its text length, its punctuation count, and their per-block averages."""
    totals = defaultdict(lambda: [0, 0.0, 0.0])
    for block in blocks:
        total = totals[block.element.path]
        total[0] += 1
        total[1] += (1 - block.link_share) * len(block.text)
        total[2] += (1 - block.link_share) * len(_PUNCTUATION.findall(block.text))
    return {
        path: (
            length * (length / count) * (1 + punctuation) * (1 + punctuation / count)
        )
        ** 0.25
        for path, (count, length, punctuation) in totals.items()
    }


def _smoothed_path_scores(
    blocks: Sequence[Block], scores: Sequence[float], weights: Sequence[float]
) -> dict[int, float]:
    """Return each path's maximum block score, including scores propagated from neighbours by a Gaussian kernel."""
    smoothed = defaultdict(float)
    for i, block in enumerate(blocks):
        best_score = max(smoothed[block.element.path], scores[i])
        # Near the DOM root, adjacency alone is not evidence of content, except for headings.
        if scores[i] and (block.element.depth > 1 or block.element.tag in HEADING_TAGS):
            for offset, kernel_weight in _SMOOTHING_KERNEL.items():
                j = i + offset
                if (
                    0 <= j < len(blocks)
                    and (propagated := weights[i] * kernel_weight * scores[j])
                    > best_score
                ):
                    best_score = max(
                        best_score,
                        propagated * _path_similarity(block.element, blocks[j].element),
                    )
        smoothed[block.element.path] = best_score
    return smoothed


def _is_link_block(block: Block) -> bool:
    return block.link_share > _MAX_LINK_SHARE and block.element.tag not in (
        "p",
        *HEADING_TAGS,
    )


def _expand_to_container(
    selected: set[int], blocks: Sequence[Block], region: Element | None
) -> list[int]:
    """Return the block indices of the element that contains the selected blocks.

    Leading and trailing navigation blocks are excluded unless the region is an `<article>` element.
    """
    first, last = min(selected), max(selected)
    if region and region.tag == "article":
        return list(range(min(region.first, first), max(region.end, last + 1)))
    container = _common_ancestor(blocks[first].element, blocks[last].element)
    while (
        container.parent
        and container.end - container.first == 1
        and container is not region
    ):
        container = container.parent
    block_range = (
        range(container.first, container.end)
        if container.parent
        else range(first, last + 1)
    )
    text_parents = {
        blocks[i].element.parent for i in block_range if not _is_link_block(blocks[i])
    } - {container}
    return [
        i
        for i in block_range
        if first < i < last
        or not _is_link_block(blocks[i])
        or blocks[i].element.parent in text_parents
    ]


def extract_main_blocks(html: str, threshold: float = CONTENT_THRESHOLD) -> list[str]:
    """Return the text of each content block, in document order."""
    blocks, elements = parse_blocks(html)
    markup = PageMarkup(blocks, elements)
    ratios = path_ratios(blocks)

    def score_blocks(weights: Sequence[float]) -> list[float]:
        return [
            weight * ratios[block.element.path]
            for block, weight in zip(blocks, weights, strict=True)
        ]

    scores = score_blocks(markup.weights(markup.regions, _OUTSIDE_CANDIDATES))
    if not (candidates := [i for i, score in enumerate(scores) if score >= _MIN_SCORE]):
        return []
    best_idx = max(
        candidates, key=lambda i: (blocks[i].element.tag not in HEADING_TAGS, scores[i])
    )
    region = markup.region_around(blocks[best_idx].element)
    weights = markup.weights(
        {region} - {None},
        _OUTSIDE_ARTICLE,
        set(iter_self_and_ancestors(blocks[best_idx].element)),
    )
    scores = score_blocks(weights)

    path_scores = _smoothed_path_scores(blocks, scores, weights)
    cutoff = threshold * scores[best_idx]
    on_content_path = (
        i for i, block in enumerate(blocks) if path_scores[block.element.path] >= cutoff
    )
    selected = {
        best_idx,
        *(i for i in on_content_path if scores[i] and not _is_link_block(blocks[i])),
    }
    selected.update(
        i
        for i in _expand_to_container(selected, blocks, region)
        if weights[i] >= PLAUSIBLE
    )
    if markup.title and markup.title.end == min(selected):
        selected.update(range(markup.title.first, markup.title.end))
    return [blocks[i].text for i in sorted(selected)]


def extract_main_text(
    pages: DataFrame,
    carry: Sequence[str] = ("page_id", "url"),
    threshold: float = CONTENT_THRESHOLD,
) -> DataFrame:
    """Extract the main content of each row's full `html` as `text`, passing through the `carry` columns. No shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with a space.
    Null, empty and boilerplate-only pages produce an empty string. Duplicate rows and null ids are preserved.
    """

    def extract_batch(html_batch: pa.Array) -> list[list[str]]:
        return [
            [
                " ".join(extract_main_blocks(html.decode(errors="replace"), threshold))
                for html in html_batch.to_pylist()
            ]
        ]

    return map_texts(pages, extract_batch, "text string", carry, text="html")
