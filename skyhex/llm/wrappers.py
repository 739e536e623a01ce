"""Per-host wrappers: the template tree shared by a host's pages and its content nodes."""

import hashlib
import json
from collections import defaultdict
from collections.abc import Collection, Iterable
from typing import NamedTuple

from skyhex.llm.dom import HEADING_TAGS, Block, Element, Page
from skyhex.llm.tree_matching import Tree, align_nodes

# Pick the first container with this share of the largest one's text, as comments follow articles.
_MIN_SHARE = 1 / 3


class Slot(NamedTuple):
    """Statistics for one template tree node, aggregated over all pages of a host.

    Attributes:
        is_template: Whether the node's text repeats across many pages or is mostly links.
        mean_chars: Mean text length per page.
        constants: Digests of the node's few texts that appear on nearly every page.
    """

    slot: int
    is_template: bool
    mean_chars: float
    constants: Collection[int] = ()


class Wrapper:
    """Content extractor for one host. Without a ``tree``, it uses single-page heuristics."""

    def __init__(self, tree: str | None, slots: Iterable[dict] | None = None) -> None:
        self._tree = Tree.from_lists(json.loads(tree)) if tree else Tree("")
        self._slots = {record["slot"]: Slot(**record) for record in slots or ()}
        self._last_layout, self._last_alignment = None, {}

    def align(self, layout: Tree) -> dict[int, int]:
        """Map layout nodes to matching slots. Caches the last layout, as most pages repeat it."""
        if layout != self._last_layout:
            self._last_layout, self._last_alignment = layout, align_nodes(
                layout, self._tree
            )
        return self._last_alignment

    def main_text(self, page: Page) -> str:
        """Return the article's title and non-boilerplate blocks, one per line."""
        blocks = candidate_blocks(page)
        alignment = self.align(page.layout)
        slots = _infer_single_page_slots(blocks)
        slots |= {
            node: self._slots[slot]
            for node, slot in alignment.items()
            if slot in self._slots
        }
        has_titled_article = _find_titled_article(page) is not None

        def is_content(block: Block) -> bool:
            if has_titled_article and block.element.tag == "h1":
                return True
            slot = slots[block.element.number]
            return not (
                slot.is_template
                or slot.constants
                and digest(block.text) in slot.constants
            )

        blocks = list(filter(is_content, blocks))
        if blocks and not has_titled_article:
            blocks = _select_article_blocks(_find_main_container(blocks, slots), blocks)
        return "\n".join(block.text for block in blocks)


def candidate_blocks(page: Page) -> list[Block]:
    """Return the blocks that the page's markup does not exclude from the article."""
    main_elements = (element for element in page.elements if element.tag == "main")
    scope = _find_titled_article(page) or next(main_elements, page.elements[0])
    scoped_blocks = (block for block in page.blocks if scope in block.element.upwards())
    return [block for block in scoped_blocks if not block.element.furniture]


def link_chars(block: Block) -> int:
    """Count a block's link characters. Titles count as 0, as they often link to their own page."""
    return 0 if block.element.tag == "h1" else block.link_chars


def digest(text: str) -> int:
    return int.from_bytes(
        hashlib.blake2b(text.encode(), digest_size=8).digest(), signed=True
    )


def _find_titled_article(page: Page) -> Element | None:
    articles = (
        elem for elem in page.elements if elem.tag == "article" and not elem.furniture
    )
    titled = (article for article in articles if "h1" in article.tags_within)
    return max(titled, key=lambda article: article.n_chars, default=None)


def _infer_single_page_slots(blocks: list[Block]) -> dict[int | None, Slot]:
    """Infer fallback slot statistics for nodes that appear on no other page."""
    char_counts = defaultdict(int)
    link_char_counts = defaultdict(int)
    for block in blocks:
        char_counts[block.element.number] += len(block.text)
        link_char_counts[block.element.number] += link_chars(block)
    return {
        node: Slot(-1, 2 * link_char_counts[node] > n, n)
        for node, n in char_counts.items()
    }


def _find_main_container(blocks: list[Block], slots: dict[int | None, Slot]) -> Element:
    """Find the container with a title and other text, else the first with a high mean length."""
    nodes: dict[Element, set] = defaultdict(set)
    for block in blocks:
        nodes[next(filter(Element.is_box, block.element.upwards()))].add(
            block.element.number
        )
    weights = {
        box: sum(slots[node].mean_chars for node in ids) for box, ids in nodes.items()
    }
    max_weight = max(weights.values())
    text_heavy = (
        box for box, weight in weights.items() if weight >= _MIN_SHARE * max_weight
    )
    titled = (
        box for box, ids in nodes.items() if len(ids) > 1 and _has_child(box, "h1")
    )
    # The root only qualifies if no nested container has more direct text.
    main = next(
        box
        for box in (*titled, *text_heavy)
        if box.parent or weights[box] == max_weight
    )
    while main.parent in nodes and main.parent.parent:
        main = main.parent
    return main.enclosing("article") or main


def _select_article_blocks(main: Element, blocks: list[Block]) -> list[Block]:
    """Select blocks in ``main`` and its continuations, plus the title and intervening headings."""

    def is_main(element: Element) -> bool:
        is_next_section = (
            element.label == main.label == "section" and element.parent is main.parent
        )
        return is_next_section or element.number == main.number

    in_main = [any(map(is_main, block.element.upwards())) for block in blocks]
    start = in_main.index(True)
    end = len(in_main) - in_main[::-1].index(True)
    titles = [block for block in blocks[:start] if block.element.tag == "h1"]
    body = zip(blocks[start:end], in_main[start:end])
    content = [
        block
        for block, is_inside in body
        if is_inside or block.element.tag in HEADING_TAGS
    ]
    return content if "h1" in main.tags_within else titles[-1:] + content


def _has_child(element: Element, tag: str) -> bool:
    return any(child.tag == tag for child in element.children)
