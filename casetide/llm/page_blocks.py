"""Parse a web page into the text blocks at the leaves of its DOM."""

import html
import re
from collections import defaultdict
from collections.abc import Collection
from typing import NamedTuple

# On a labelled page, data-label="main" or "boilerplate" labels all text inside an element.
LABEL_ATTRIBUTE = "data-label"
# Cap on the distinct ancestor tags, and on the regions, tracked per block. Keeps deep nesting cheap.
MAX_ANCESTOR_FEATURES = 32

# HTML elements that are inline, void (no content), or whose content is not rendered.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
# Start tag -> (open tags it implicitly closes, containers that prevent this if they lie between).
IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}
# Page region -> tags and class, id or role keywords that commonly identify it.
REGION_KEYWORDS = {
    "comments": "comment comments commentlist disqus discussion replies reply respond",
    "advert": "ad ads adsbygoogle advert adverts advertisement advertising banner promo promoted "
    "promotion sponsor sponsored",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall "
    "popup",
    "form": "button fieldset form login newsletter search signup subscribe",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination share sharing "
    "social tags toolbar",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "footer": "colophon contentinfo copyright foot footer legal",
    "header": "header logo masthead topbar",
    "content": "article content entry main post story",
}
# A header that also matches one of these keywords is an article header, not the site header.
ARTICLE_KEYWORDS = frozenset("article entry post story".split())

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])
        (?:[^<>]*/>|.*?(?:</(?P=raw)\s*>|\Z))
    | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*)
        (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Used to truncate numeric character references: eight digits already exceed the Unicode range,
# and int() raises on strings with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_REGION_KEYWORD_SETS = {
    region: frozenset(words.split()) for region, words in REGION_KEYWORDS.items()
}


class Element(NamedTuple):
    """An open element and the state it inherits from its ancestors."""

    tag: str = ""
    block_tag: str = ""
    # Page offsets of the innermost block element and its two nearest block ancestors.
    path: tuple[int, int, int] = (-1, -1, -1)
    # Block nesting depth of this element, and of the enclosing ``article`` or other content region.
    depth: int = 0
    content_depth: int = 0
    # Hash shared by elements of a page with the same path of tags, classes and table cells.
    signature: int = 0
    ancestry: frozenset[str] = frozenset()
    regions: frozenset[str] = frozenset()
    innermost_region: str = ""
    # Page offsets of the ancestors that match a boilerplate region, excluding headers.
    named: tuple[int, ...] = ()
    linked: bool = False
    hidden: bool = False
    label: str = ""


class Block(NamedTuple):
    """The text between two block-level tags, and the ``element`` that contains most of it.

    ``shared`` is the number of block ancestors this block has in common with the previous one.
    """

    text: str
    element: Element
    link_share: float
    shared: int

    @property
    def prose(self) -> float:
        """The number of characters outside links."""
        return len(self.text) * (1 - self.link_share)


def parse_leaf_blocks(page: str, wrapper_offsets: Collection[int] = ()) -> list[Block]:
    """Return the visible blocks in page order, with entities decoded and whitespace collapsed.

    Parses any input in linear time: missing end tags are implied and unmatched ones are ignored.
    Elements at ``wrapper_offsets`` are not treated as boilerplate, even if they match its keywords.
    """
    stack = _OpenElementStack(wrapper_offsets)
    blocks = []
    fragments = []
    offset = 0

    def add_text(text: str) -> None:
        if text and not stack.current.hidden:
            text = _LONG_CHAR_REF_PATTERN.sub(r"&#\1", text) if "&#" in text else text
            fragments.append((html.unescape(text), stack.current))

    def flush_block() -> None:
        if fragments and (
            text := " ".join("".join(fragment for fragment, _ in fragments).split())
        ):
            element = max(fragments, key=lambda pair: len(pair[0].strip()))[1]
            link_chars = sum(
                len(fragment.strip()) for fragment, parent in fragments if parent.linked
            )
            blocks.append(
                Block(
                    text, element, min(link_chars / len(text), 1), stack.stayed_open()
                )
            )
        fragments.clear()

    for markup in _MARKUP_PATTERN.finditer(page):
        add_text(page[offset : markup.start()])
        offset = markup.end()
        tag = (markup["tag"] or "").lower()
        if tag == "br":
            add_text(" ")
        elif tag and tag not in INLINE_TAGS:
            flush_block()
        if markup["slash"]:
            stack.close(tag)
        elif tag and tag not in VOID_TAGS and tag not in ("html", "head", "body"):
            stack.open(tag, markup["attributes"], offset)
    add_text(page[offset:])
    flush_block()
    return blocks


class _OpenElementStack:
    """The stack of open elements, with an index from each tag to its stack positions."""

    def __init__(self, wrapper_offsets: Collection[int]):
        self._wrappers = wrapper_offsets
        self._stack = [Element()]
        self._places = defaultdict(lambda: [0])
        self._least_depth = 0
        self.current = self._stack[0]

    def open(self, tag: str, attribute_text: str, offset: int) -> None:
        if tag not in INLINE_TAGS:
            self.close("p")
        if tag in IMPLIED_END_TAGS:
            tags_to_close, containers = IMPLIED_END_TAGS[tag]
            innermost = max(
                [*tags_to_close, *containers], key=lambda name: self._places[name][-1]
            )
            if innermost in tags_to_close:
                self.close(innermost)
        if tag in NON_RENDERED_TAGS and attribute_text.endswith("/"):
            return
        is_wrapper = offset in self._wrappers
        self.current = _create_child_element(
            self.current, tag, attribute_text, offset, is_wrapper
        )
        self._places[tag].append(len(self._stack))
        self._stack.append(self.current)

    def close(self, tag: str) -> None:
        if stack_index := self._places[tag][-1]:
            while len(self._stack) > stack_index:
                self._places[self._stack.pop().tag].pop()
            self.current = self._stack[-1]
            self._least_depth = min(self._least_depth, self.current.depth)

    def stayed_open(self) -> int:
        """Return the number of block elements that have stayed open since the previous call."""
        depth, self._least_depth = self._least_depth, self.current.depth
        return depth


def _create_child_element(
    parent: Element, tag: str, attribute_text: str, offset: int, is_wrapper: bool
) -> Element:
    pairs = _ATTRIBUTE_PATTERN.findall(attribute_text)
    attributes = {name.lower(): value.strip("\"'") for name, value in pairs}
    identifiers = " ".join(
        attributes[name] for name in ("class", "id", "role") if name in attributes
    )
    tokens = {tag, *map(str.lower, _NAME_WORD_PATTERN.findall(identifiers))}
    if is_wrapper:
        tokens &= _REGION_KEYWORD_SETS["content"]
    region = next(
        (
            name
            for name, keywords in _REGION_KEYWORD_SETS.items()
            if not keywords.isdisjoint(tokens)
        ),
        "",
    )
    regions = parent.regions | {region} if region else parent.regions
    if region == "header" and tokens & ARTICLE_KEYWORDS:
        regions |= {"content"}
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
    is_inline = tag in INLINE_TAGS
    depth = parent.depth + (not is_inline)
    signature = hash(
        (parent.signature, tag, attributes.get("class"), tag == "td" and offset)
    )
    opens_content = (
        tag == "article" or region == "content" and "article" not in parent.ancestry
    )
    is_informative = not is_inline and (region or not is_wrapper)
    track_tag = is_informative and len(parent.ancestry) < MAX_ANCESTOR_FEATURES
    track_boilerplate = (
        region not in ("", "header", "content")
        and len(parent.named) < MAX_ANCESTOR_FEATURES
    )
    return Element(
        tag=tag,
        block_tag=parent.block_tag if is_inline else tag,
        path=parent.path if is_inline else (offset, *parent.path[:2]),
        depth=depth,
        content_depth=depth if opens_content else parent.content_depth,
        signature=parent.signature if is_inline else signature,
        ancestry=parent.ancestry | {tag} if track_tag else parent.ancestry,
        regions=regions,
        innermost_region=region or parent.innermost_region,
        named=(*parent.named, offset) if track_boilerplate else parent.named,
        linked=parent.linked or tag == "a" and "href" in attributes,
        hidden=parent.hidden or is_hidden or tag in NON_RENDERED_TAGS,
        label=attributes.get(LABEL_ATTRIBUTE, parent.label),
    )
