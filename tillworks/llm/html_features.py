"""Extract categorical features for the leaf blocks of a page. All feature weights are learned.

Three landmarks indicate where the article is: the ``article`` element, the headline's container,
and the element with the highest text density. A block's features cover its position relative to
each landmark, its ancestors' tags and name tokens, the preceding heading, and its own text. A token
yields different features depending on whether its ancestor contains the landmarks, because
``has-sidebar`` on a wrapper around the article means something different from ``sidebar`` next to it.
"""

import re
from collections import Counter
from collections.abc import Iterator

from tillworks.llm.html_blocks import HEADING_TAGS, Block, Element, Page

# Number of nearest named ancestors whose name tokens are used as features.
MAX_ANCESTORS = 5
# Headings up to this length are treated as section labels for the blocks that follow.
MAX_LABEL_CHARS = 40

_WORD = re.compile(r"[^\W\d]+")


def extract_block_features(page: Page) -> list[tuple[str, ...]]:
    """Return a tuple of features for each block of the page."""
    if not page.blocks:
        return []
    headline = _find_headline(page)
    landmarks = _find_landmarks(page, headline)
    landmark_counts = Counter(
        ancestor for element in landmarks.values() for ancestor in element.lineage()
    )
    landmark_coverage = {
        ancestor: "all" if n == len(landmarks) else "some"
        for ancestor, n in landmark_counts.items()
    }

    block_features = []
    element_features = {}
    heading = None
    headline_position = "above" if headline else "no"
    for block, next_block in zip(page.blocks, [*page.blocks[1:], None]):
        element = block.element
        if element not in element_features:
            element_features[element] = (
                *_ancestor_features(element, landmark_coverage),
                *_position_features(element, landmarks),
            )
        if block is headline:
            heading, headline_position = None, "below"
        elif element.tag in HEADING_TAGS:
            heading = block
        text_features = _text_features(block, heading, next_block)
        block_features.append(
            (
                *element_features[element],
                f"headline={block is headline or headline_position}",
                *text_features,
            )
        )
    return block_features


def _find_headline(page: Page) -> Block | None:
    """Return the longest ``h1`` or ``h2`` that appears in the page title, else the longest ``h1``."""

    def sort_key(block: Block) -> tuple[bool, int]:
        return block.text in page.title, len(block.text)

    def is_candidate(block: Block) -> bool:
        return block.element.tag == "h1" or (
            block.element.tag == "h2" and sort_key(block)[0]
        )

    return max(filter(is_candidate, page.blocks), key=sort_key, default=None)


def _find_landmarks(page: Page, headline: Block | None) -> dict[str, Element]:
    density = Counter()
    for text, link_chars, element in page.blocks:
        container = element.parent or element
        density[container] += 2 * (len(text) - link_chars)
        if container.parent:
            density[container.parent] += len(text) - link_chars
    headline_ancestors = list(headline.element.lineage()) if headline else []
    articles = [
        element
        for element in page.elements
        if element.tag == "article" and element.plain
    ]
    largest_article = max(articles, key=lambda element: element.plain, default=None)
    candidates = {
        "article": next(
            (element for element in headline_ancestors if element.tag == "article"),
            largest_article,
        ),
        "headed": next(
            (
                element
                for element in headline_ancestors
                if element.plain > headline_ancestors[0].plain
            ),
            None,
        ),
        "densest": max(density, key=density.get),
    }
    return {name: element for name, element in candidates.items() if element}


def _ancestor_features(
    element: Element, landmark_coverage: dict[Element, str]
) -> Iterator[str]:
    parent = element.parent or element
    yield from ("always", f"tag={element.tag}", f"parent={parent.tag}")
    yield f"links_around={round(3 * parent.linked / (parent.linked + parent.plain))}"
    for tag, ancestor in element.marks.items():
        yield f"under={tag}:{ancestor in landmark_coverage}"
        if tag in ancestor.parent.marks:
            yield f"nested={tag}"
    ancestor = element.nearest_named()
    for _ in range(MAX_ANCESTORS):
        if not ancestor:
            break
        coverage = landmark_coverage.get(ancestor, "none")
        distance = min(element.depth - ancestor.depth, 2)
        for token in ancestor.names:
            yield from (
                f"name={token}:{coverage}",
                f"name={token}:{coverage}:{distance}",
            )
            if coverage != "all":
                yield from (f"name={token}", f"name={token}:{ancestor.tag}")
        ancestor = ancestor.named_above


def _position_features(
    element: Element, landmarks: dict[str, Element]
) -> Iterator[str]:
    named_element = element.nearest_named()
    positions = []
    for name, landmark in landmarks.items():
        if landmark.holds(element):
            positions.append(f"{name}=inside")
            wrapper_tag = (
                named_element.tag
                if named_element and named_element.depth > landmark.depth
                else None
            )
            yield f"{name}=inside:{min(element.depth - landmark.depth, 3)}:{wrapper_tag}"
            if (
                article := element.marks.get("article")
            ) and article.depth > landmark.depth:
                yield f"{name}=above_article"
        else:
            positions.append(
                f"{name}={'before' if element.number < landmark.number else 'after'}"
            )
    yield from (*positions, "&" + "&".join(positions))


def _text_features(
    block: Block, heading: Block | None, next_block: Block | None
) -> Iterator[str]:
    text, link_chars, element = block
    yield f"size={min(len(text).bit_length(), 9)}"
    yield f"links={round(3 * link_chars / len(text))}"
    yield f"sentence={text[-1] in '.!?…。'}"
    if next_block and block is heading:
        yield f"heads_links={round(3 * next_block.linked / len(next_block.text))}"
    if (
        heading
        and len(heading.text) <= MAX_LABEL_CHARS
        and heading.element.parent.holds(element)
    ):
        words = _WORD.findall(heading.text.lower())
        named_element = element.nearest_named()
        if named_element and len(words) > 1 and set(words) <= set(named_element.names):
            yield "named_after_heading"
        for word in words:
            yield from (f"heading={word}", f"heading={word}:{block is heading}")
