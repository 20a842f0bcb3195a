"""A lenient HTML parser that converts a page into a tree of text blocks.

Inline elements are merged into the surrounding text. Scripts, styles and other invisible content
are skipped, and omitted optional end tags are inferred.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

# Trees are traversed recursively, so very deep pages keep only this many outer and inner levels
# intact. In between, elements that add no semantic information are replaced by their children.
OUTER_LEVELS, INNER_LEVELS = 48, 16

# HTML tags, grouped by how they are parsed.
INVISIBLE_TAGS = "script style title textarea noscript template iframe".split()
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q s samp small span "
    "strike strong sub sup time tt u var".split()
)
DOCUMENT_TAGS = frozenset({"html", "head", "body"})
HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))
# Maps each start tag to the open elements it implicitly closes, innermost first.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}

# Tags and class, id or role keywords that indicate boilerplate rather than main content.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion footer header "
    "hidden masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies reply share sidebar signup social sponsor sponsored subscribe widget".split()
)
_SEMANTIC_TAGS = BOILERPLATE_TAGS | {"article", "main"}
# Modifier classes like `has-sidebar`, `tag-social` or `comments-open` do not indicate element type.
_MODIFIER_RE = re.compile(
    r"(has|with|without|no|tag|category)[-_].*|.*[-_](open|closed|enabled|disabled|free)"
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_TOKEN_RE = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    rf"|<({'|'.join(INVISIBLE_TAGS)})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES_PATTERN})>?",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_RE = re.compile(
    r"[A-Z]?[a-z][a-z0-9]*|[A-Z][A-Z0-9]*(?![a-z])|[0-9][a-z0-9]*"
)


class Text(NamedTuple):
    """A text block and the number of its characters that are inside links."""

    text: str
    linked: int


class Element(NamedTuple):
    """A block element, labelled with its tag and keywords from its class, id and role."""

    label: str
    children: list[Element | Text]


def parse(page: str | None) -> Element:
    """Parse HTML into a block tree, decoding character references and collapsing whitespace."""
    builder = _TreeBuilder()
    parts = _TOKEN_RE.split(page or "")
    builder.add_text(parts[0])
    for slash, tag, attributes, text in zip(
        *(parts[offset::5] for offset in range(2, 6))
    ):
        if slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    builder.end_block()
    for element in builder.deep:
        _limit_depth(element)
    return builder.root


@lru_cache(2**14)
def is_furniture(label: str) -> bool:
    """Return whether an element's label marks it as boilerplate."""
    tag, *words = label.split(" ")
    return tag in BOILERPLATE_TAGS or not BOILERPLATE_WORDS.isdisjoint(words)


def iter_text_blocks(element: Element, with_furniture: bool = True) -> Iterator[str]:
    """Yield an element's text blocks in document order."""
    for child in element.children:
        if isinstance(child, Text):
            yield child.text
        elif with_furniture or not is_furniture(child.label):
            yield from iter_text_blocks(child, with_furniture)


def _build_label(tag: str, attributes: str) -> str:
    """Build a label that is stable across pages that share a template.

    Numbers, heading anchors and secondary classes are omitted, but boilerplate keywords are kept.
    """
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_RE.findall(attributes)
    }
    classes = [
        name
        for name in attrs.get("class", "").split()
        if not _MODIFIER_RE.fullmatch(name)
    ]
    element_id = (
        "" if tag in HEADING_TAGS else re.sub(r"\d\w*", "", attrs.get("id", ""))
    )

    def split_names(*names: str) -> list[str]:
        words = _NAME_WORD_RE.findall(" ".join(names))
        return [word.lower() for word in words if not word.isdigit()]

    hints = BOILERPLATE_WORDS.intersection(
        split_names(*classes, element_id, attrs.get("role", ""))
    )
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        hints |= {"hidden"}
    return " ".join(
        dict.fromkeys(
            [tag, *split_names(classes[0] if classes else element_id), *sorted(hints)]
        )
    )


def _limit_depth(root: Element) -> None:
    """Unwrap elements above the inner levels unless they add a new semantic tag or keyword."""
    elements, heights = [root], {}
    for element in elements:
        elements += [child for child in element.children if isinstance(child, Element)]
    for element in reversed(elements):
        child_heights = (heights.get(id(child), 0) for child in element.children)
        heights[id(element)] = 1 + max(child_heights, default=0)

    stack = [(child, root.children, frozenset()) for child in reversed(root.children)]
    root.children.clear()
    while stack:
        block, siblings, ancestor_hints = stack.pop()
        if heights.get(id(block), 0) <= INNER_LEVELS:
            siblings.append(block)
            continue
        tag, *words = block.label.split(" ")
        hints = (_SEMANTIC_TAGS & {tag}) | BOILERPLATE_WORDS.intersection(words)
        if hints - ancestor_hints:
            siblings.append(Element(block.label, []))
            siblings, ancestor_hints = siblings[-1].children, ancestor_hints | hints
        stack += [
            (child, siblings, ancestor_hints) for child in reversed(block.children)
        ]


class _TreeBuilder:
    """Parser state: the stack of open elements and the text buffered for the current block."""

    def __init__(self) -> None:
        self.root = Element("body", [])
        # Elements at depth OUTER_LEVELS, whose subtrees may need flattening.
        self.deep: list[Element] = []
        self._open = [("body", self.root.children)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        # The depth at which the current link was opened, or 0 outside links.
        self._link_depth, self._linked = 0, 0

    def add_text(self, text: str) -> None:
        self._pieces.append(html.unescape(text))
        if self._link_depth:
            self._linked += len(self._pieces[-1])

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._open[-1][1].append(Text(text, min(self._linked, len(text))))
            self._pieces, self._linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS or tag in DOCUMENT_TAGS:
            if tag in ("br", "hr"):
                self._pieces.append(" ")
            return
        label = _build_label(tag, attributes) if attributes else tag
        if tag in INLINE_TAGS:
            if tag == "a" and "href" in attributes.lower():
                self._link_depth = len(self._open)
            if not (is_furniture(label) or self._open_tags[tag]):
                return
        elif attributes.endswith("/") and (tag == "svg" or self._open_tags["svg"]):
            return
        else:
            for implied_tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                if self._open[-1][0] == implied_tag:
                    self.end(implied_tag)
        self.end_block()
        element = Element(label, [])
        if len(self._open) == OUTER_LEVELS:
            self.deep.append(element)
        self._open[-1][1].append(element)
        self._open.append((tag, element.children))
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._open_tags[tag]:
            self.end_block()
            closed_tag = None
            while closed_tag != tag:
                closed_tag, _ = self._open.pop()
                self._open_tags[closed_tag] -= 1
            if len(self._open) < self._link_depth:
                self._link_depth = 0
        elif tag not in INLINE_TAGS:
            self._pieces.append(" ")
