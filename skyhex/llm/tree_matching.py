"""Simple tree matching (Yang, 1991) and alignment-based tree merging (Zhai and Liu, 2005)."""

from collections.abc import Container, Iterator
from itertools import accumulate
from typing import NamedTuple


class Tree(NamedTuple):
    """An ordered tree whose node IDs are assigned in preorder, starting at 0."""

    label: str
    children: tuple["Tree", ...] = ()

    @staticmethod
    def from_lists(nested: list) -> "Tree":
        """Rebuild a tree from the nested lists produced by a JSON round trip."""
        label, children = nested
        return Tree(label, tuple(map(Tree.from_lists, children)))

    def size(self) -> int:
        return 1 + sum(child.size() for child in self.children)

    def child_numbers(self, node_id: int) -> list[int]:
        return list(
            accumulate((child.size() for child in self.children), initial=node_id + 1)
        )


class Matching(NamedTuple):
    """The number of matched nodes between two trees, and their aligned child pairs."""

    size: int = 0
    pairs: tuple[tuple[int, int, "Matching"], ...] = ()


def match_trees(one: Tree, other: Tree) -> Matching:
    """Return the maximum matching that preserves labels, parents and sibling order."""
    if one.label != other.label:
        return Matching()
    child_matchings = [
        [match_trees(left, right) for right in other.children] for left in one.children
    ]
    n_rows = len(one.children)
    n_cols = len(other.children)
    scores = [[0] * (n_cols + 1) for _ in range(n_rows + 1)]
    for i in reversed(range(n_rows)):
        for j in reversed(range(n_cols)):
            scores[i][j] = max(
                scores[i + 1][j],
                scores[i][j + 1],
                scores[i + 1][j + 1] + child_matchings[i][j].size,
            )

    pairs, i, j = [], 0, 0
    while scores[i][j]:
        if (
            child_matchings[i][j].size
            and scores[i][j] == scores[i + 1][j + 1] + child_matchings[i][j].size
        ):
            pairs.append((i, j, child_matchings[i][j]))
            i, j = i + 1, j + 1
        elif scores[i][j] == scores[i + 1][j]:
            i += 1
        else:
            j += 1
    return Matching(1 + scores[0][0], tuple(pairs))


def align_nodes(one: Tree, other: Tree) -> dict[int, int]:
    """Map each matched node ID in ``one`` to the corresponding node ID in ``other``."""

    def walk(
        left: Tree, right: Tree, matching: Matching, *node_ids: int
    ) -> Iterator[tuple]:
        yield node_ids
        left_ids = left.child_numbers(node_ids[0])
        right_ids = right.child_numbers(node_ids[1])
        for i, j, child_matching in matching.pairs:
            children = left.children[i], right.children[j]
            yield from walk(*children, child_matching, left_ids[i], right_ids[j])

    matching = match_trees(one, other)
    return dict(walk(one, other, matching, 0, 0)) if matching.size else {}


def merged(one: Tree, other: Tree, matching: Matching | None = None) -> Tree:
    """Merge two trees with the same root label, combining each matched pair into one node."""
    children, left_start, right_start = [], 0, 0
    for i, j, child_matching in (matching or match_trees(one, other)).pairs:
        children += [*one.children[left_start:i], *other.children[right_start:j]]
        children.append(merged(one.children[i], other.children[j], child_matching))
        left_start, right_start = i + 1, j + 1
    return Tree(
        one.label,
        (*children, *one.children[left_start:], *other.children[right_start:]),
    )


def label_paths(tree: Tree, above: str = "") -> set[str]:
    """Return the label path of every non-root node. Only nodes with the same path can match."""
    paths = [f"{above} {child.label}" for child in tree.children]
    return set(paths).union(*map(label_paths, tree.children, paths))


def prune_tree(tree: Tree, paths: Container[str], above: str = "") -> Tree:
    """Return the tree without the subtrees rooted at ``paths`` (see :func:`label_paths`)."""
    child_paths = ((child, f"{above} {child.label}") for child in tree.children)
    children = (
        prune_tree(child, paths, path)
        for child, path in child_paths
        if path not in paths
    )
    return Tree(tree.label, tuple(children))
