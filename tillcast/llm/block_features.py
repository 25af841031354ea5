"""Named binary features for text blocks, derived from their ancestors, text and position in the page."""

import re
from bisect import bisect
from collections import Counter
from itertools import accumulate

from tillcast.llm.html_blocks import HEADING_TAGS, TextBlock, Element, ParsedPage

# Tags that mark an element as boilerplate on their own.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav select svg video".split()
)
_CONTENT_MARKERS = frozenset({"article", "main", ".content"})
_HEADER_MARKERS = frozenset({"header", ".header"})
_PAGE_CHROME_MARKERS = _HEADER_MARKERS | {"footer", ".footer", "nav"}
_CONTAINER_TAGS = frozenset(
    {"article", "body", "center", "div", "form", "main", "section", "td"}
)
_TEXT_STRUCTURE_TAGS = frozenset({"blockquote", "dl", "figure", "ol", "pre", "ul"})
_BOILERPLATE_PATTERN = re.compile(
    "©|all rights reserved|cookies|subscribe|sign (?:in|up)|log in|share this|advertisement|sponsored"
)
_CHAR_COUNT_BINS = (12, 30, 80, 200, 500)
_LINK_DENSITY_BINS = (0.01, 0.3, 0.7)


class PageOutline:
    """The structure of a page: each element's own and inherited markers, the headline and the core container.

    The core is the container that directly holds the most non-link text, with a preference for the one near the
    headline.
    """

    def __init__(self, page: ParsedPage):
        self.page = page
        self._plain = list(
            accumulate(
                (len(block.text) - block.link_chars for block in page.blocks), initial=0
            )
        )
        self._n_titles = list(
            accumulate((block.element.tag == "h1" for block in page.blocks), initial=0)
        )
        self.marks: dict[Element | None, frozenset[str]] = {None: frozenset()}
        self.containers: dict[Element | None, Element | None] = {None: None}
        for element in page.elements:
            self.marks[element] = self.marks[element.parent] | self._own_marks(element)
            self.containers[element] = (
                element
                if element.tag in _CONTAINER_TAGS
                else self.containers[element.parent]
            )
        self.headline = self._find_headline()
        self.story = self._find_story()
        self.core = self._find_core()

    def _plain_chars(self, start: int, end: int) -> int:
        return self._plain[end] - self._plain[start]

    def _own_marks(self, element: Element) -> set[str]:
        markers = {f".{role}" for role in element.purposes}
        if (
            element.tag in _BOILERPLATE_TAGS
            or element.tag in _CONTENT_MARKERS
            or element.tag in _TEXT_STRUCTURE_TAGS
        ):
            markers.add(element.tag)
        has_title = self._n_titles[element.end] > self._n_titles[element.first]
        text_ratio = self._plain_chars(element.first, element.end) / max(
            self._plain[-1], 1
        )
        # An element that wraps a title and most of the page, such as a "layout-with-sidebar", is not boilerplate.
        is_wrapper = element.tag in _CONTENT_MARKERS or (
            text_ratio > 0.5 and element.end - element.first > 2
        )
        return markers & _CONTENT_MARKERS if has_title and is_wrapper else markers

    def furniture(self, block: TextBlock) -> frozenset[str]:
        """Return the boilerplate markers on the elements that enclose a block."""
        return self.marks[block.element] - _CONTENT_MARKERS - _TEXT_STRUCTURE_TAGS

    def _find_headline(self) -> int | None:
        """Return the block index of the heading most likely to be the article's title rather than the site's."""

        def score(index: int) -> tuple:
            block = self.page.blocks[index]
            in_content = bool(self.marks[block.element] & _CONTENT_MARKERS)
            in_title = self.page.title.startswith(block.text[:40])
            return (
                in_content or not self.furniture(block),
                (block.element.tag == "h1") + in_title,
                in_content,
                -index,
            )

        heading_indices = (
            index
            for index, block in enumerate(self.page.blocks)
            if block.element.tag in ("h1", "h2")
            and self.furniture(block) <= _HEADER_MARKERS
        )
        return max(heading_indices, key=score, default=None)

    def _find_story(self) -> Element | None:
        """Return the headline's innermost container that is an ``article`` or has enough non-link text after it."""
        if self.headline is None:
            return None
        story = self.containers[self.page.blocks[self.headline].element]
        min_chars = min(200, self._plain[-1] // 10)
        while (
            story.parent
            and story.tag != "article"
            and self._plain_chars(self.headline + 1, story.end) <= min_chars
        ):
            story = self.containers[story.parent]
        return story

    def _find_core(self) -> Element:
        scores = Counter({self.page.elements[0]: 0})
        for index, block in enumerate(self.page.blocks):
            if not self.furniture(block):
                score = (len(block.text) - block.link_chars) * (
                    4 if _contains_block(self.story, index) else 1
                )
                container = self.containers[block.element]
                scores[container] += score
                if container.parent:
                    scores[self.containers[container.parent]] += score * (
                        0.9 if container is block.element else 0.55
                    )
        return max(scores, key=scores.get)


def _contains_block(element: Element | None, block_index: int) -> bool:
    return element is not None and element.first <= block_index < element.end


def _extract_text_features(block: TextBlock) -> list[str]:
    text = block.text
    link_density = block.link_chars / len(block.text)
    features = [
        f"chars:{bisect(_CHAR_COUNT_BINS, len(text))}",
        f"links:{bisect(_LINK_DENSITY_BINS, link_density)}",
    ]
    if text[-1] in '.!?"”»。':
        features.append("sentence")
    if len(text) < _CHAR_COUNT_BINS[-2] and _BOILERPLATE_PATTERN.search(text.lower()):
        features.append("stock phrase")
    return features


def extract_block_features(outline: PageOutline) -> list[list[str]]:
    """Return the feature names for each block of a page."""
    page, block_features = outline.page, []
    all_markers = frozenset().union(
        *(outline.marks[block.element] for block in page.blocks)
    )
    # The absence of boilerplate markers is a stronger signal on pages that mark up their header, footer or navigation.
    has_article = "article" in all_markers
    has_chrome = bool(all_markers & _PAGE_CHROME_MARKERS)
    # Number of named containers between the core and each of its descendants, capped at 2.
    depths = {outline.core: 0}
    for element in page.elements:
        if element.parent in depths:
            is_named_container = element.is_named and element.tag in _CONTAINER_TAGS
            depths[element] = min(2, depths[element.parent] + is_named_container)

    for index, block in enumerate(page.blocks):
        element, markers, boilerplate = (
            block.element,
            outline.marks[block.element],
            outline.furniture(block),
        )
        side = (
            "none"
            if outline.headline is None
            else (index > outline.headline) - (index < outline.headline)
        )
        in_story = _contains_block(outline.story, index)
        depth = depths.get(element)
        tag = "core" if element is outline.core else element.tag
        features = [
            "bias",
            f"tag:{tag}",
            *(f"in:{marker}" for marker in sorted(markers)),
            *_extract_text_features(block),
        ]
        if boilerplate:
            features.append(
                "furniture" if boilerplate - _HEADER_MARKERS else f"header:{side}"
            )
        else:
            features += [
                f"core:{depth}",
                f"story:{in_story},{side}",
                f"region:{in_story},{depth},{side}",
            ]
            features += [
                f"plainly in:{marker},{has_chrome}"
                for marker in sorted(markers & _CONTENT_MARKERS) or [None]
            ]
        if has_article and "article" not in markers:
            features.append("beside the article")
        if element.tag in HEADING_TAGS:
            is_content_heading = (
                bool(markers & _CONTENT_MARKERS)
                or outline.containers[element] is outline.core
            )
            features.append(f"heading:{side},{is_content_heading}")
        block_features.append(features)
    return block_features


def infer_block_labels(outline: PageOutline) -> list[bool] | None:
    """Infer from the markup whether each block is main text, or return None if the page cannot be labelled.

    An annotated page uses its explicit labels. Otherwise, if the core is inside an ``article`` element, the main text
    is that element's blocks, excluding boilerplate but including the headline.
    """
    blocks = outline.page.blocks
    if any(block.element.label for block in blocks):
        return [bool(block.element.label) for block in blocks]
    article = outline.core
    while article and article.tag != "article":
        article = article.parent
    if article is None:
        return None
    return [
        _contains_block(article, index)
        and (index == outline.headline or not outline.furniture(block))
        for index, block in enumerate(blocks)
    ]
