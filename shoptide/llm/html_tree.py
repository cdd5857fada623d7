"""A lenient HTML parser that builds a tree of block elements with text nodes as leaves."""

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from html import unescape

TEXT_TAG = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("article body center div main section td".split())

# Element categories from the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var".split()
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
_TAGS_ALLOWED_IN_PARAGRAPH = frozenset(
    "button label math object select svg template".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
} | dict.fromkeys(HEADING_TAGS, HEADING_TAGS)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <[!?][^>]*+>?
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Node:
    """An element, or a text run with its inline markup. Counts cover the node's entire subtree."""

    tag: str
    parent: "Node | None"
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0

    def walk(
        self, skipping: frozenset["Node"] | set["Node"] = frozenset()
    ) -> list["Node"]:
        """Return this node and its descendants in document order, excluding the subtrees in ``skipping``."""
        visited, stack = [], [self]
        while stack:
            node = stack.pop()
            if node not in skipping:
                visited.append(node)
                stack += node.children[::-1]
        return visited

    def lineage(self) -> list["Node"]:
        """Return this node and its ancestors, up to the body."""
        nodes = [self]
        while nodes[-1].parent:
            nodes.append(nodes[-1].parent)
        return nodes


def parse(html: str, is_box: Callable[[dict[str, str]], bool]) -> Node:
    """Parse a page into its body node, dropping scripts, styles, comments and hidden elements.

    Only text nodes have counts. An inline element between blocks gets a node if ``is_box`` accepts its attributes.
    """
    builder, position = _TreeBuilder(is_box), 0
    while markup := _MARKUP.search(html, position):
        builder.add_text(html[position : markup.start()])
        closing, tag, attributes = markup.groups()
        position, tag = markup.end(), tag and tag.lower()
        if tag in (None, "html", "head", "body"):
            continue
        if closing:
            builder.close(tag)
        elif tag not in _RAW_TEXT_END:
            builder.open(tag, attributes)
        elif not attributes.endswith("/"):
            position = _RAW_TEXT_END[tag].search(html, position).end()
    builder.add_text(html[position:])
    builder.end_text()
    return builder.body


class _TreeBuilder:
    def __init__(self, is_box: Callable[[dict[str, str]], bool]):
        self._is_box = is_box
        self.body = self._current = Node("body", None)
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link = False
        self._link_chars = self._tags = self._link_tags = 0

    def add_text(self, raw_text: str) -> None:
        if raw_text and (self._pieces or not raw_text.isspace()):
            self._pieces.append(text := _decode_entities(raw_text))
            if self._in_link:
                self._link_chars += len(" ".join(text.split()))

    def open(self, tag: str, raw_attrs: str) -> None:
        attributes = (
            {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE.findall(raw_attrs)
            }
            if raw_attrs
            else {}
        )
        hidden = bool(attributes) and _is_hidden(attributes)
        if tag in ("br", "hr"):
            self.end_text()
        elif tag in _VOID_TAGS or (
            raw_attrs.endswith("/") and tag in _TAGS_ALLOWED_IN_PARAGRAPH
        ):
            self._tags += 1
        elif (
            tag in _INLINE_TAGS
            and not hidden
            and not self._open[tag]
            and not self._starts_box(attributes)
        ):
            self._tags += 1
            if tag == "a":
                self._in_link = "href" in attributes
                self._link_tags += self._in_link
        else:
            self._open_element(tag, attributes, hidden)

    def close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if tag in HEADING_TAGS and self._current.tag in HEADING_TAGS:
            tag = self._current.tag
        if self._open[tag]:
            self.end_text()
            while self._leave() != tag:
                pass
        elif tag not in _INLINE_TAGS:
            self.end_text()

    def end_text(self) -> None:
        """Flush the text buffered since the last block boundary into a leaf node."""
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            counts = (
                len(text),
                min(self._link_chars, len(text)),
                self._tags,
                self._link_tags,
            )
            self._current.children.append(
                Node(TEXT_TAG, self._current, {}, [], text, *counts)
            )
            # End any unclosed link opened in this text run so it does not extend over the rest of the page.
            self._in_link &= not self._link_tags
        self._pieces = []
        self._link_chars = self._tags = self._link_tags = 0

    def _starts_box(self, attributes: dict[str, str]) -> bool:
        return (
            bool(attributes)
            and not self._pieces
            and self._current.tag in CONTAINER_TAGS
            and self._is_box(attributes)
        )

    def _open_element(self, tag: str, attributes: dict[str, str], hidden: bool) -> None:
        self.end_text()
        if (
            self._current.tag == "p"
            and tag not in _INLINE_TAGS
            and tag not in _TAGS_ALLOWED_IN_PARAGRAPH
        ):
            self._leave()
        while self._current.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._leave()
        element = Node(tag, self._current, attributes)
        if not hidden:
            self._current.children.append(element)
        self._current = element
        self._open[tag] += 1

    def _leave(self) -> str:
        tag, self._current = self._current.tag, self._current.parent
        self._open[tag] -= 1
        return tag


def _is_hidden(attributes: dict[str, str]) -> bool:
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    return "style" in attributes and bool(_HIDDEN_STYLE.search(attributes["style"]))


def _decode_entities(raw_text: str) -> str:
    try:
        return unescape(raw_text)
    except ValueError:
        # Python refuses to parse integers with thousands of digits; they are not valid code points anyway.
        return unescape(re.sub(r"&#\d{100,};?", "\ufffd", raw_text))
