"""Wrapper induction: infer the tree shared by a site's pages, made up of template nodes and content slots.

Pages are incrementally aligned with the wrapper by simple tree matching (Yang, "Identifying Syntactic Differences
Between Two Programs", 1991), and unmatched nodes are inserted. Adjacent siblings with the same label share one
slot, so an article's paragraphs are treated as varying together even if one of them is identical on every page.
"""

import itertools
import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np

from funnelmill.llm.page_tree import TEXT_TAG, Node

# Tags, and class, id or role tokens, that indicate boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer header hidden masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related reply share sidebar social sponsor sponsored subscribe widget".split()
)

# A node is part of the template if its text is identical in at least this fraction of the pages containing it.
_TEMPLATE_TEXT_THRESHOLD = 0.8

# Above this many child pairs, NumPy computes the same matching faster than pure Python.
_MAX_PURE_PYTHON_PAIRS = 400


@dataclass(slots=True, eq=False)
class Slot:
    """A wrapper node, with the (page index, node) pairs that were aligned to it."""

    label: tuple[str, frozenset[str]]
    children: list["Slot"]
    members: list[tuple[int, Node]] = field(default_factory=list)


def build_slot_tree(node: Node, page_idx: int) -> Slot:
    """Build the wrapper for one page. Bare ``div`` and ``td`` siblings define the layout, so they are not merged."""
    children = []
    for _, siblings in itertools.groupby(
        (build_slot_tree(child, page_idx) for child in node.children),
        lambda slot: slot.label,
    ):
        children.append(next(siblings))
        for sibling in siblings:
            if sibling.label == ("div", frozenset()) or sibling.label[0] == "td":
                children.append(sibling)
            else:
                merge_into_wrapper(children[-1], sibling)
    return Slot((node.tag, node.names), children, [(page_idx, node)])


def match_trees(left: Slot, right: Slot) -> tuple[float, list[tuple[int, int, list]]]:
    """Return the weight and child pairs of the maximum-weight tree matching that preserves ancestry and order.

    Nodes match if they have the same tag. The weight is higher if their names, or their first texts, are also equal.
    """
    if left.label[0] != right.label[0]:
        return 0, []
    if left.label[0] == TEXT_TAG:
        return (
            1
            + bool(
                left.members
                and right.members
                and left.members[0][1].text == right.members[0][1].text
            ),
            [],
        )
    use_numpy = len(left.children) * len(right.children) > _MAX_PURE_PYTHON_PAIRS
    weight, pairs = (_align_numpy if use_numpy else _align_python)(
        left.children, right.children
    )
    return weight + (4 if left.label == right.label else 1), pairs


def _align_python(lefts: list[Slot], rights: list[Slot]) -> tuple[int, list]:
    matches = [[match_trees(left, right) for right in rights] for left in lefts]
    dp = [[0] * (len(rights) + 1) for _ in range(len(lefts) + 1)]
    for i in reversed(range(len(lefts))):
        for j in reversed(range(len(rights))):
            dp[i][j] = max(
                dp[i + 1][j], dp[i][j + 1], dp[i + 1][j + 1] + matches[i][j][0]
            )
    pairs, i, j = [], 0, 0
    while dp[i][j]:
        if matches[i][j][0] and dp[i][j] == dp[i + 1][j + 1] + matches[i][j][0]:
            pairs.append((i, j, matches[i][j][1]))
            i, j = i + 1, j + 1
        elif dp[i][j] == dp[i + 1][j]:
            i += 1
        else:
            j += 1
    return dp[0][0], pairs


def _align_numpy(lefts: list[Slot], rights: list[Slot]) -> tuple[int, list]:
    """Row-vectorised :func:`_align_python`. Stores only checkpoint rows of the DP table and recomputes the rest."""
    get_weights = _make_weight_fn(lefts, rights)
    stride = math.isqrt(len(lefts))
    checkpoints = {len(lefts): np.zeros(len(rights) + 1, np.int32)}

    def compute_rows(
        start: int,
    ) -> list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        stop = min(start + stride, len(lefts))
        rows, next_row = [], checkpoints[stop]
        for i in reversed(range(start, stop)):
            weights, row = get_weights(i), next_row.copy()
            row[:-1] = np.maximum.accumulate(
                np.maximum(next_row[:-1], next_row[1:] + weights)[::-1]
            )[::-1]
            rows.append((i, weights, row, next_row))
            next_row = row
        checkpoints[start] = next_row
        return rows[::-1]

    starts = range(0, len(lefts), stride)
    pairs = []
    j = 0
    for start in reversed(starts):
        compute_rows(start)
    for i, weights, row, next_row in itertools.chain.from_iterable(
        map(compute_rows, starts)
    ):
        while row[j]:
            if weights[j] and row[j] == next_row[j + 1] + weights[j]:
                pairs.append((i, j, match_trees(lefts[i], rights[j])[1]))
                j += 1
                break
            if row[j] == next_row[j]:
                break
            j += 1
    return int(checkpoints[0][0]), pairs


def _make_weight_fn(
    lefts: list[Slot], rights: list[Slot]
) -> Callable[[int], np.ndarray]:
    """Return a function that maps an index into ``lefts`` to its match weights against all ``rights``.

    Only texts present on both sides affect the weight, so trees that differ only in other texts are scored once.
    """
    shared_texts = set(_iter_first_member_texts(lefts)) & set(
        _iter_first_member_texts(rights)
    )
    interned = {}

    def canonicalise(slot: Slot, texts: set[str]) -> Slot:
        """Return the tree with only ``texts`` retained, interned so that equivalent trees share one object."""
        children = [canonicalise(child, texts) for child in slot.children]
        members = [
            (page_idx, node)
            for page_idx, node in slot.members[:1]
            if node.text in texts
        ]
        key = slot.label, *children, *(node.text for _, node in members)
        return interned.setdefault(key, Slot(slot.label, children, members))

    left_trees = [canonicalise(left, shared_texts) for left in lefts]
    right_trees = {}
    shapes = {}
    trees_by_text = {}
    tree_idx = np.array(
        [
            right_trees.setdefault(canonicalise(right, shared_texts), len(right_trees))
            for right in rights
        ]
    )
    shape_idx = np.array(
        [
            shapes.setdefault(canonicalise(tree, set()), len(shapes))
            for tree in right_trees
        ]
    )
    for tree in right_trees:
        for text in _iter_first_member_texts([tree]):
            trees_by_text.setdefault(text, set()).add(tree)

    @lru_cache(maxsize=256)
    def compute_shape_weights(left: Slot) -> np.ndarray:
        return np.array([match_trees(left, shape)[0] for shape in shapes], np.int32)

    @lru_cache(maxsize=256)
    def compute_tree_weights(left: Slot) -> np.ndarray:
        weights = compute_shape_weights(canonicalise(left, set())).take(shape_idx)
        for tree in set().union(
            *(trees_by_text[text] for text in _iter_first_member_texts([left]))
        ):
            weights[right_trees[tree]] = match_trees(left, tree)[0]
        return weights

    return lambda i: compute_tree_weights(left_trees[i]).take(tree_idx)


def _iter_first_member_texts(slots: list[Slot]) -> Iterator[str]:
    for slot in slots:
        yield from (node.text for _, node in slot.members[:1] if node.tag == TEXT_TAG)
        yield from _iter_first_member_texts(slot.children)


def merge_into_wrapper(wrapper: Slot, tree: Slot, pairs: list | None = None) -> None:
    """Merge ``tree`` into ``wrapper`` in place, following their tree matching."""
    wrapper.members += tree.members
    children, wrapper_pos, tree_pos = [], 0, 0
    for i, j, child_pairs in match_trees(wrapper, tree)[1] if pairs is None else pairs:
        merge_into_wrapper(wrapper.children[i], tree.children[j], child_pairs)
        children += [
            *wrapper.children[wrapper_pos:i],
            *tree.children[tree_pos:j],
            wrapper.children[i],
        ]
        wrapper_pos, tree_pos = i + 1, j + 1
    wrapper.children = [
        *children,
        *wrapper.children[wrapper_pos:],
        *tree.children[tree_pos:],
    ]


def extract_site_texts(pages: list[Node]) -> list[str]:
    """Extract the content-slot text of each of a site's ``pages``, as blocks separated by blank lines.

    Menus and adverts can also vary, so slots marked up as boilerplate are excluded. When the pages do not show
    whether a slot varies (e.g. there is only one page), fall back to the ``article`` or ``main`` element.
    """
    wrapper = build_slot_tree(pages[0], 0)
    for page_idx, page in enumerate(pages[1:], 1):
        merge_into_wrapper(wrapper, build_slot_tree(page, page_idx))
    candidates = [
        list(_iter_non_boilerplate_texts(page, page.size, 0)) for page in pages
    ]
    semantic_nodes = list(map(_select_semantic_content, candidates))
    # Deduplicate pages by content so that copies of one article are not mistaken for template text.
    distinct_pages = set(
        {
            tuple(node.text for node in texts): i
            for i, texts in enumerate(semantic_nodes)
        }.values()
    )
    content = {
        *itertools.chain.from_iterable(semantic_nodes),
        *_iter_varying_nodes(wrapper),
    }
    content -= set(_iter_template_nodes(wrapper, distinct_pages, in_article=False))
    return [
        "\n\n".join(node.text for _, node in texts if node in content)
        for texts in candidates
    ]


def _iter_varying_nodes(slot: Slot) -> Iterator[Node]:
    """Yield text nodes from slots filled by multiple pages, unless nearly all of those pages share the node's text."""
    for child in slot.children:
        yield from _iter_varying_nodes(child)
    if slot.label[0] == TEXT_TAG:
        nodes_by_page, texts_by_page = _group_nodes_by_page(slot)
        counts = Counter(texts_by_page.values())
        for page_idx, nodes in nodes_by_page.items():
            if counts[texts_by_page[page_idx]] < _TEMPLATE_TEXT_THRESHOLD * len(
                texts_by_page
            ):
                yield from nodes


def _iter_template_nodes(
    slot: Slot, distinct_pages: set[int], in_article: bool
) -> Iterator[Node]:
    """Yield text nodes that are constant across pages or, outside an article, belong to slots that are mostly links."""
    in_article = in_article or slot.label[0] == "article"
    for child in slot.children:
        yield from _iter_template_nodes(child, distinct_pages, in_article)
    if slot.label[0] != TEXT_TAG:
        return
    nodes_by_page, texts_by_page = _group_nodes_by_page(slot)
    counts = Counter(
        texts for page_idx, texts in texts_by_page.items() if page_idx in distinct_pages
    )
    min_count = max(
        3 if in_article else 2,
        _TEMPLATE_TEXT_THRESHOLD * counts.total(),
        len(distinct_pages) / 2 if in_article else 0,
    )
    is_menu = (
        not in_article
        and sum(2 * node.linked_size - node.size for _, node in slot.members) > 0
    )
    for page_idx, nodes in nodes_by_page.items():
        is_constant = counts[texts_by_page[page_idx]] >= min_count
        yield from (
            node
            for node in nodes
            if is_constant or is_menu and 2 * node.linked_size > node.size
        )


def _group_nodes_by_page(
    slot: Slot,
) -> tuple[dict[int, list[Node]], dict[int, tuple[str, ...]]]:
    """Return a slot's nodes and their texts, each grouped by page index."""
    nodes_by_page = {}
    for page_idx, node in slot.members:
        nodes_by_page.setdefault(page_idx, []).append(node)
    return nodes_by_page, {
        page_idx: tuple(node.text for node in nodes)
        for page_idx, nodes in nodes_by_page.items()
    }


def _select_semantic_content(texts: list[tuple[int, Node]]) -> list[Node]:
    """Select the ``texts`` in the narrowest region that contains at least half of the non-link text.

    The regions are, in order: ``article``, ``article`` plus ``main``, and the whole page.
    """

    def unlinked_size(depth: int) -> int:
        return sum(
            node.size - node.linked_size for region, node in texts if region >= depth
        )

    depths = {region for region, _ in texts}
    innermost = max(
        (depth for depth in depths if 2 * unlinked_size(depth) >= unlinked_size(0)),
        default=0,
    )
    return [node for region, node in texts if region >= innermost]


def _iter_non_boilerplate_texts(
    node: Node, page_size: int, region: int
) -> Iterator[tuple[int, Node]]:
    markers = (node.names & _BOILERPLATE_NAMES) | (_BOILERPLATE_TAGS & {node.tag})
    is_content_header = region and markers == {"header"}
    if (
        markers
        and not is_content_header
        and not (2 * node.size > page_size and _is_content_container(node))
    ):
        return
    if node.tag == TEXT_TAG:
        yield region, node
    region = max(region, 2 if node.tag == "article" else node.tag == "main")
    for child in node.children:
        yield from _iter_non_boilerplate_texts(child, page_size, region)


def _is_content_container(node: Node) -> bool:
    """Return whether an element marked as boilerplate wraps the content, e.g. a page-wide form or ``with-sidebar``."""
    return node.tag in ("main", "h1") or any(map(_is_content_container, node.children))
