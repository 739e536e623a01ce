"""Parse HTML into a tree of block-level elements and their text blocks."""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

from skyhex.llm.markup import END, START, parse_attributes, tokenize_html
from skyhex.llm.tree_matching import Tree

# HTML tags, grouped by how they affect text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = HEADING_TAGS | set(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary table tbody"
    " tfoot th thead tr ul".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _BOILERPLATE_TAGS
    | set("article center details div fieldset main section td".split())
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = _VOID_TAGS | {"html", "head", "body"}
# Elements that each start tag implicitly closes, in addition to an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"td", "th", "tr"},
}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"}) | dict.fromkeys(
    HEADING_TAGS, HEADING_TAGS
)

# Keywords in class, id and role attributes that mark ads and other boilerplate.
_AD_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner promo sponsor sponsored".split()
)
_BOILERPLATE_KEYWORDS = _AD_KEYWORDS | set(
    "alert breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies"
    " dialog footer header masthead menu nav navbar navigation newsletter notice pagination popup"
    " related replies share sidebar subscribe".split()
)
_NO_MARKERS: frozenset[str] = frozenset()
_MARKER_ATTRIBUTES = frozenset("class hidden id role style".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Elements nested deeper than this are merged into their ancestor, as in a browser.
_MAX_DEPTH = 100
# Layout limits per node: identical unnamed containers kept separate, and total children.
_NAMELESS_TWINS, _MAX_CHILDREN = 8, 64


@dataclass(eq=False)
class Element:
    """A block-level HTML element.

    Attributes:
        label: The tag and first class, id or role, used to match elements across pages.
        furniture: Whether this element or an ancestor is marked as boilerplate.
        number: The index of its node in the page layout, if it has one.
    """

    tag: str
    label: str
    parent: "Element | None" = None
    furniture: bool = False
    depth: int = 0
    n_chars: int = 0
    number: int | None = None
    children: list["Element"] = field(default_factory=list)
    tags_within: set[str] = field(default_factory=set)

    def upwards(self) -> Iterator["Element"]:
        element = self
        while element:
            yield element
            element = element.parent

    def enclosing(self, *tags: str) -> "Element | None":
        return next(
            (element for element in self.upwards() if element.tag in tags), None
        )

    def is_box(self) -> bool:
        """Return whether this is a layout container rather than a prose element."""
        return not self.parent or (bool(self.children) and self.tag not in _PROSE_TAGS)


class Block(NamedTuple):
    """The text between two block boundaries, with the number of characters inside links."""

    element: Element
    text: str
    link_chars: int


class Page(NamedTuple):
    """A parsed page: its text blocks in document order, its elements and its ``layout``.

    The layout is the element tree with repeated siblings collapsed into one node, so articles that
    differ only in paragraph count have the same layout.
    """

    blocks: list[Block]
    elements: list[Element]
    layout: Tree


def parse_page(html: str) -> Page:
    """Parse any string as HTML, skipping text in scripts, styles, controls and hidden elements."""
    parser = _PageParser()
    for token_type, value, raw_attrs in tokenize_html(html):
        if token_type == START:
            parser.start_tag(value, raw_attrs)
        elif token_type == END:
            parser.end_tag(value)
        else:
            parser.add_text(value)
    parser.end_block()
    _propagate_boilerplate(parser.elements)
    return Page(parser.blocks, parser.elements, _build_layout(parser.elements))


class _OpenTag(NamedTuple):
    """An open tag and the parser state that applies to the text inside it.

    Text is ``doubtful`` if an inline element marks it as boilerplate. Such text is kept only when
    surrounded by other text in its block: a ``share-price`` span within a sentence is kept, while a
    trailing ``share`` link is dropped.
    """

    tag: str
    element: Element
    unread: bool = False
    in_link: bool = False
    doubtful: bool = False


class _PageParser:
    def __init__(self) -> None:
        self.elements = [Element("page", "page")]
        self.blocks = []
        self._open = [_OpenTag("", self.elements[0])]
        self._n_open = defaultdict(int)
        self._pieces = []
        self._n_sure = 0
        self._link_chars = 0

    def start_tag(self, tag: str, raw_attrs: str) -> None:
        if tag in _IGNORED_TAGS:
            if tag in ("br", "hr"):
                self.end_block()
            return
        names = ""
        markers = _NO_MARKERS
        skip_text = tag in _NON_CONTENT_TAGS
        attrs = parse_attributes(raw_attrs) if raw_attrs else {}
        if not _MARKER_ATTRIBUTES.isdisjoint(attrs):
            names = " ".join(attrs.get(name) or "" for name in ("class", "id", "role"))
            markers = _BOILERPLATE_KEYWORDS.intersection(
                map(str.lower, _NAME_WORD.findall(names))
            )
            skip_text |= "hidden" in attrs or bool(
                _HIDDEN_STYLE.search(attrs.get("style") or "")
            )
        is_link = tag == "a" and "href" in attrs
        maybe_boilerplate = False
        if tag in _BLOCK_TAGS:
            while (
                open_tag := self._open[-1].element.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.end_tag(open_tag)
            self.end_block()
            element = self._new_element(
                tag, names, markers | {tag} if tag in _BOILERPLATE_TAGS else markers
            )
        else:
            element = self._open[-1].element
            markers = _filter_inline_markers(markers, element)
            skip_text = skip_text or not markers.isdisjoint(_AD_KEYWORDS)
            maybe_boilerplate = bool(markers)
            # Do not track formatting-only tags, so a misplaced end tag cannot close a block.
            if not (skip_text or maybe_boilerplate or is_link or self._n_open[tag]):
                return
        context = self._open[-1]
        flags = (
            context.unread or skip_text,
            context.in_link or is_link,
            context.doubtful or maybe_boilerplate,
        )
        self._open.append(_OpenTag(tag, element, *flags))
        self._n_open[tag] += 1

    def end_tag(self, tag: str) -> None:
        target_count = self._n_open[tag] - 1
        while self._n_open[tag] > target_count >= 0:
            if self._open[-1].tag in _BLOCK_TAGS:
                self.end_block()
            self._n_open[self._open.pop().tag] -= 1

    def add_text(self, data: str) -> None:
        context = self._open[-1]
        if context.unread or (context.doubtful and not self._n_sure):
            return
        self._pieces.append(data)
        if not (context.doubtful or data.isspace()):
            self._n_sure = len(self._pieces)
            self._link_chars += len(data.strip()) if context.in_link else 0

    def end_block(self) -> None:
        if not self._pieces:
            return
        text = "".join(self._pieces[: self._n_sure]).strip()
        # The ASCII space is the only printable whitespace character.
        if "  " in text or not text.isprintable():
            text = " ".join(text.split())
        if text:
            element = self._open[-1].element
            element.n_chars += len(text)
            self.blocks.append(Block(element, text, min(self._link_chars, len(text))))
        self._pieces, self._n_sure, self._link_chars = [], 0, 0

    def _new_element(self, tag: str, names: str, markers: frozenset[str]) -> Element:
        parent = self._open[-1].element
        if parent.depth == _MAX_DEPTH:
            return parent
        if tag in HEADING_TAGS or (
            markers == {"header"} and parent.enclosing("article", "main")
        ):
            markers = frozenset()
        # Strip digits from the name because they usually vary between pages.
        label = (
            f"{tag}.{re.sub('[0-9]+', '', names.split()[0])}" if names.strip() else tag
        )
        element = Element(tag, label, parent, bool(markers), parent.depth + 1)
        parent.children.append(element)
        self.elements.append(element)
        return element


def _filter_inline_markers(markers: frozenset[str], element: Element) -> frozenset[str]:
    """Drop markers that do not apply here, e.g. ``comment`` for syntax highlighting in ``pre``."""
    if element.tag == "pre":
        return _NO_MARKERS
    return markers - {"header"} if element.tag in HEADING_TAGS else markers


def _propagate_boilerplate(elements: list[Element]) -> None:
    """Propagate the boilerplate flag down, clearing it on article wrappers like ``has-sidebar``."""
    for element in reversed(elements):
        element.tags_within.add(element.tag)
        if element.parent:
            element.parent.n_chars += element.n_chars
            element.parent.tags_within |= element.tags_within
    for element in elements[1:]:
        if element.parent.furniture:
            element.furniture = True
        elif element.furniture:
            tags = element.tags_within
            has_most_text = 2 * element.n_chars > elements[0].n_chars
            has_article = "h1" in tags and (
                "article" in tags or (has_most_text and "p" in tags)
            )
            element.furniture = not ("main" in tags or has_article)


def _build_layout(elements: list[Element]) -> Tree:
    """Build the layout tree from elements in parent-first order and assign their node indices."""
    subtrees: dict[Element, Tree] = {}
    child_positions: dict[Element, int] = {}
    for element in reversed(elements):
        child_trees, positions_by_tree = [], {}
        for child in element.children:
            positions = positions_by_tree.setdefault(subtrees[child], [])
            is_unnamed_container = (
                child.children and child.label == child.tag and child.is_box()
            )
            needs_node = len(positions) < (
                _NAMELESS_TWINS if is_unnamed_container else 1
            )
            if needs_node and len(child_trees) < _MAX_CHILDREN:
                positions.append(len(child_trees))
                child_trees.append(subtrees[child])
            if positions:
                child_positions[child] = positions[-1]
        subtrees[element] = Tree(element.label, tuple(child_trees))

    elements[0].number = 0
    for element in elements:
        if element.children and element.number is not None:
            indices = subtrees[element].child_numbers(element.number)
            for child in element.children:
                child.number = (
                    indices[child_positions[child]]
                    if child in child_positions
                    else None
                )
    return subtrees[elements[0]]
