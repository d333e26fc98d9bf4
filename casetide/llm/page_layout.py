"""Extract ancestor, text and layout features for each leaf block of a page.

Two elements help locate the article when the markup has no region keywords. The *core* is the
element whose children contain the most non-link text. The *story* is the ``article`` enclosing the
core, or else the smallest element that contains the core, its content region, and its headline or
structurally similar siblings.
"""

import re
from collections import Counter
from typing import NamedTuple

from casetide.llm.page_blocks import Block, Element, parse_leaf_blocks

HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# When selecting the core, text length is multiplied by this factor for each article signal.
PROMINENCE_FACTOR = 5
# A wrapper's non-link text must exceed the text outside all regions by this many characters.
WRAPPER_MARGIN = 80
# Maximum length of text that may be just a notice.
NOTICE_CHARS = 250

# Headings that start a boilerplate section, and common boilerplate phrases.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"[\W\d]*((reader |user )?(comments?|replies|responses)|leave a (comment|reply)|read next"
    r"|(related|more) (articles|posts|stories))[\W\d]*",
    re.IGNORECASE,
)
_BOILERPLATE_PHRASE_PATTERN = re.compile(
    r"©|rights reserved|cookies|privacy policy|advertisement|sponsored"
)


def page_blocks(page: str) -> list[Block]:
    """Parse a page into leaf blocks without mistaking the article's wrappers for boilerplate.

    A ``form`` around the whole page, or a class such as ``has-sidebar``, does not mark a region.
    An element is detected as a wrapper if it contains an ``h1`` and, excluding its nested regions,
    the bulk of the non-link text.
    """
    blocks = parse_leaf_blocks(page)
    prose_chars = Counter({(): WRAPPER_MARGIN})
    for block in blocks:
        prose_chars[block.element.named] += block.prose
    h1_ancestors = [
        block.element.named for block in blocks if block.element.block_tag == "h1"
    ]
    wrapper_offsets = max([(), *h1_ancestors], key=prose_chars.get)
    return parse_leaf_blocks(page, wrapper_offsets) if wrapper_offsets else blocks


def extract_block_features(blocks: list[Block]) -> list[list[str]]:
    """Return the names of each block's active ancestor, text and position features."""
    candidates = _find_candidate_blocks(blocks)
    layout = _analyze_layout(blocks, candidates) if candidates else _PageLayout()
    features = []
    for i, block in enumerate(blocks):
        text, element, position = block.text, block.element, layout.place(i)
        has_boilerplate_phrase = len(text) <= NOTICE_CHARS and bool(
            _BOILERPLATE_PHRASE_PATTERN.search(text.lower())
        )
        context = (
            layout.kind if i in layout.story and i in candidates else "surroundings"
        )
        matches_core = element.signature == layout.signature
        features.append(
            [
                "bias",
                *[f"ancestor {tag}" for tag in element.ancestry],
                *[f"region {region}" for region in element.regions],
                f"innermost {element.innermost_region}",
                f"leaf {element.block_tag}",
                f"leaf {element.block_tag} in content {'content' in element.regions}",
                f"length {min(len(text).bit_length(), 10)}",
                f"links {round(4 * block.link_share)}",
                f"linked {block.link_share > 0.5} paragraph {element.block_tag == 'p'}",
                f"sentence {text[-1] in '.!?…。'}",
                f"stock phrase {has_boilerplate_phrase} in content {element.innermost_region == 'content'}",
                context,
                f"{context} under headline {layout.headline_adjoins}",
                f"eligible {i in candidates}",
                position,
                f"{position} of {layout.kind}",
                f"{position} like core {matches_core}",
                f"{position} of {layout.kind} like core {matches_core}",
                f"{position} in {element.innermost_region}",
                f"{position} heading {element.block_tag in HEADING_TAGS}",
            ]
        )
    return features


class _PageLayout(NamedTuple):
    """The block ranges of the core and story, and the ``signature`` of the core's longest block."""

    core: range = range(0)
    story: range = range(0)
    kind: str = "nothing"
    headline: int | None = None
    headline_adjoins: bool = False
    signature: int | None = None

    def place(self, index: int) -> str:
        if index == self.headline:
            return "headline" if self.headline_adjoins else "distant headline"
        if index in self.core:
            return "core"
        side = "before" if index < self.core.start else "after"
        return f"story {side}" if index in self.story else side


def _analyze_layout(blocks: list[Block], candidates: dict[int, Element]) -> _PageLayout:
    anchor, depth = _find_core(blocks, candidates)
    core = _ancestor_block_range(blocks, anchor, depth)
    element = candidates[anchor]
    parent_range = _ancestor_block_range(blocks, anchor, depth - 1)
    sibling_signatures = {
        blocks[i].element.signature for i in parent_range if i not in core
    }
    has_h1 = any(blocks[i].element.block_tag == "h1" for i in core)
    if (
        element.signature in sibling_signatures
        and len(parent_range) < len(blocks)
        and not has_h1
    ):
        depth -= 1
    headline = _find_headline(
        candidates, anchor, _ancestor_block_range(blocks, anchor, depth).start
    )
    is_adjacent = False
    if headline is not None:
        depth = min(
            [depth, *[block.shared for block in blocks[headline + 1 : anchor + 1]]]
        )
        headline_element = candidates[headline]
        is_adjacent = depth >= headline_element.depth - 1 - (
            headline_element.innermost_region == "header"
        )
    if "article" in element.ancestry or 0 < element.content_depth < depth:
        depth = element.content_depth
    story = _ancestor_block_range(blocks, anchor, depth)
    if element.content_depth:
        kind = "article" if "article" in element.ancestry else "content"
    elif not is_adjacent and sum(blocks[i].prose for i in story) <= NOTICE_CHARS:
        kind = "scrap"
    else:
        kind = "page" if len(story) == len(blocks) else "section"
    return _PageLayout(core, story, kind, headline, is_adjacent, element.signature)


def _find_headline(
    candidates: dict[int, Element], anchor: int, start: int
) -> int | None:
    """Return the index of the nearest ``h1`` before ``anchor``, or else an ``h2`` at the text start.

    ``anchor`` is the core's longest block. If it is in a content region, the headline must be too.
    """
    required_regions = candidates[anchor].regions & {"content"}
    tags = {
        i: element.block_tag
        for i, element in candidates.items()
        if required_regions <= element.regions
    }
    h1_indices = [i for i in range(anchor, -1, -1) if tags.get(i) == "h1"]
    h2_indices = [i for i in (start - 1, start) if tags.get(i) == "h2"]
    return next(iter(h1_indices + h2_indices), None)


def _find_core(blocks: list[Block], candidates: dict[int, Element]) -> tuple[int, int]:
    """Return the index of the core's longest block and the depth of the core."""
    parents = {block.element.path[1] for block in blocks}
    h1_containers = {
        element.path[1 + (element.innermost_region == "header")]
        for element in candidates.values()
        if element.block_tag == "h1"
    }
    containers, scores = {}, Counter()
    for i, element in candidates.items():
        # Treat bare text in a table cell, or next to other blocks, as an implicit paragraph.
        levels_up = 0 if element.block_tag == "td" or element.path[0] in parents else 1
        containers[i] = element.path[levels_up], element.depth - levels_up
        signals = (
            "article" in element.ancestry,
            element.content_depth,
            h1_containers & {*element.path},
        )
        scores[containers[i]] += blocks[i].prose * PROMINENCE_FACTOR ** sum(
            map(bool, signals)
        )
    core = max(scores, key=scores.get)
    children = [i for i, container in containers.items() if container == core]
    return max(children, key=lambda i: blocks[i].prose), core[1]


def _ancestor_block_range(blocks: list[Block], index: int, depth: int) -> range:
    """Return the range of blocks inside the ancestor of ``blocks[index]`` at ``depth``."""
    start, stop = index, index + 1
    while start > 0 and blocks[start].shared >= depth:
        start -= 1
    while stop < len(blocks) and blocks[stop].shared >= depth:
        stop += 1
    return range(start, stop)


def _find_candidate_blocks(blocks: list[Block]) -> dict[int, Element]:
    """Map block index to element for blocks not excluded by a boilerplate region or heading.

    A boilerplate heading such as "Comments" excludes everything after it within its parent.
    """
    candidates, excluded_depth = {}, None
    for i, (text, element, _, shared_depth) in enumerate(blocks):
        if excluded_depth is not None and shared_depth >= excluded_depth:
            continue
        excluded_depth = None
        allowed_regions = (
            ("content", "header") if "content" in element.regions else ("",)
        )
        if element.block_tag in HEADING_TAGS[
            1:
        ] and _BOILERPLATE_HEADING_PATTERN.fullmatch(text):
            excluded_depth = element.depth - 1
        elif (
            element.innermost_region in allowed_regions
            and "comments" not in element.regions
        ):
            candidates[i] = element
    return candidates
