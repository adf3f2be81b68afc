"""Extract features for each DOM node from its subtree, attributes, ancestors, siblings and page."""

import re

import numpy as np
import pyarrow as pa

from quotewatch.llm.arrays import lengths_to_offsets, dense_ids, pair_ids
from quotewatch.llm.main_text.dom import CONTENT_BIT, HINT_WORDS, ROOT, TEXT, DomForest

# Tags grouped by role. Each group is one feature.
TAG_GROUPS = {
    "text": (TEXT,),
    "root": (ROOT,),
    "paragraph": ("p", "blockquote", "pre", "figcaption", "caption"),
    "title": ("h1",),
    "heading": ("h2", "h3", "h4", "h5", "h6"),
    "item": ("li", "dt", "dd", "td", "th"),
    "list": ("ul", "ol", "dl", "table", "tbody", "thead", "tfoot", "tr", "figure"),
    "article": ("article",),
    "main": ("main",),
    "apart": ("nav", "menu", "aside", "footer", "dialog"),
    "header": ("header",),
    "form": ("form", "fieldset"),
    "control": ("button", "label", "legend", "option", "select"),
}
TAG_TO_GROUP = {
    tag: group_id for group_id, tags in enumerate(TAG_GROUPS.values()) for tag in tags
}

# Keywords typical of the short boilerplate blocks around an article.
BOILERPLATE_PATTERN = re.compile(
    "©|advertis|comment|cookie|log in|newsletter|privacy|reply|reserved|sign |sponsor|subscribe"
)
BOILERPLATE_CHARS = 240

# Penalty per aside-like ancestor, used to down-weight text when finding a page's densest container.
ASIDE_DISCOUNT = 20


class Tree:
    """Array representation of a forest, with non-recursive aggregations over subtrees and ancestors."""

    def __init__(self, parents: tuple[int, ...], roots: list[int]):
        self.places = np.arange(len(parents))
        self.roots = np.array(roots)
        sizes = [1] * (len(parents) + 1)
        for node in range(len(parents) - 1, -1, -1):
            sizes[parents[node]] += sizes[node]
        self.ends = self.places + sizes[:-1]
        self.is_child = np.array(parents) >= 0
        self.parent = np.where(self.is_child, parents, self.places)
        self.page = np.cumsum(~self.is_child) - 1
        self.root = self.roots[self.page]

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum integer values over each node's subtree."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum integer values over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.ends, values, len(values) + 1)[:-1])

    def of_children(self, values: np.ndarray) -> np.ndarray:
        """Sum values over each node's direct children."""
        return np.bincount(self.parent, values * self.is_child, len(values))

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self where ``mask`` is true, falling back to its root."""
        ancestors = np.where(mask, self.places, self.parent)
        while ((next_ancestors := ancestors[ancestors]) != ancestors).any():
            ancestors = next_ancestors
        return ancestors

    def best_of_page(self, values: np.ndarray) -> np.ndarray:
        """Return the argmax of ``values`` within each node's page, breaking ties by document order."""
        is_max = values == np.maximum.reduceat(values, self.roots)[self.page]
        return np.minimum.reduceat(
            np.where(is_max, self.places, len(values)), self.roots
        )[self.page]

    def holds(self, outer: np.ndarray, inner: np.ndarray) -> np.ndarray:
        """Return whether each ``inner`` node is in the subtree of the corresponding ``outer`` node."""
        return (outer <= inner) & (inner < self.ends[outer])


def extract_node_features(forest: DomForest) -> tuple[np.ndarray, np.ndarray]:
    """Return the node feature matrix and labels. A label is true if the node's subtree contains labelled main text."""
    parents, tags, hints, class_names, texts, link_shares, n_tags, labels = zip(
        *forest.nodes
    )
    tree, hints = Tree(parents, forest.roots), np.array(hints)
    tag_group = np.array([TAG_TO_GROUP.get(tag, -1) for tag in tags])
    in_group = {name: tag_group == group_id for group_id, name in enumerate(TAG_GROUPS)}
    node_chars = np.array([len(text) for text in texts])
    node_nonlink_chars = np.rint(node_chars * (1 - np.array(link_shares))).astype(
        np.int64
    )
    chars = tree.below(node_chars)
    nonlink_chars = tree.below(node_nonlink_chars)
    depth = tree.above(tree.is_child)
    link_density = _safe_ratio(chars - nonlink_chars, chars)
    page_share = _safe_ratio(nonlink_chars, nonlink_chars[tree.root])
    n_boilerplate = tree.below(
        [
            len(text) <= BOILERPLATE_CHARS
            and bool(BOILERPLATE_PATTERN.search(text.lower()))
            for text in texts
        ]
    )
    is_container = ~(
        in_group["text"]
        | in_group["paragraph"]
        | in_group["title"]
        | in_group["heading"]
    )
    container = tree.nearest(is_container)
    n_blocks = tree.below(in_group["text"])

    subtree_features = [
        chars,
        link_density,
        page_share,
        n_blocks,
        _safe_ratio(chars, n_blocks),
        _safe_ratio(n_boilerplate, n_blocks),
    ]
    subtree_features += [
        _safe_ratio(chars, tree.below(n_tags)),
        _safe_ratio(tree.below([t.endswith(".") for t in texts]), n_blocks),
    ]
    subtree_features += [
        tree.below(in_group[name])
        for name in ("paragraph", "title", "article", "main", "control")
    ]
    context_features = [
        depth,
        tag_group[tree.parent],
        link_density[container],
        page_share[container],
        _safe_ratio(n_boilerplate, n_blocks)[container],
    ]
    context_features += [
        link_density[tree.parent[container]],
        page_share[tree.parent[container]],
        tree.below(in_group["control"])[container],
    ]
    context_features += [
        tree.above(mask)
        for mask in (in_group["article"], in_group["main"], hints & CONTENT_BIT)
    ]

    # The page share of the nearest boilerplate marker distinguishes a sidebar from a wrapper such as "has-sidebar".
    has_boilerplate_tag = (
        in_group["apart"] | in_group["header"] | in_group["form"] | in_group["control"]
    )
    boilerplate_features = [
        tree.above(in_group[name]) for name in ("apart", "header", "control")
    ]
    for mask in (has_boilerplate_tag, hints > CONTENT_BIT):
        boilerplate_features.append(
            np.where(tree.above(mask) > 0, page_share[tree.nearest(mask)], 2)
        )
    is_aside = (has_boilerplate_tag | (hints > CONTENT_BIT)) & (
        tree.below(in_group["title"] | in_group["main"]) == 0
    )
    boilerplate_features.append(n_asides := tree.above(is_aside))

    text_score = np.bincount(
        container, node_nonlink_chars / (1 + ASIDE_DISCOUNT * n_asides), len(container)
    )
    densest = tree.best_of_page(text_score)
    title = tree.best_of_page(in_group["title"] * (1 + nonlink_chars[tree.parent]))
    position = lengths_to_offsets(node_nonlink_chars)[:-1]
    page_features = [
        _safe_ratio(position - position[tree.root], nonlink_chars[tree.root]),
        _safe_ratio(text_score[container], text_score[densest]),
    ]
    page_features += [
        tree.below(mask & (n_asides == 0))[tree.root]
        for mask in (in_group["article"], in_group["title"])
    ]
    for ref_node in (densest, title):
        common_ancestor = tree.nearest(tree.holds(tree.places, ref_node))
        page_features += [
            np.sign(tree.places - ref_node),
            depth[ref_node] - depth[common_ancestor],
            depth[container] - depth[common_ancestor],
        ]
        page_features += [
            in_group["root"][common_ancestor],
            page_share[common_ancestor],
        ]

    hint_features = [hints >> bit & 1 for bit in range(len(HINT_WORDS))]
    tag_class_ids = pair_ids(
        dense_ids(pa.array(tags)), dense_ids(pa.array(class_names))
    )
    sibling_features = _sibling_features(
        tree, tag_class_ids, chars, is_container & (n_blocks > 1)
    )
    columns = [
        *in_group.values(),
        *hint_features,
        *subtree_features,
        *context_features,
        *boilerplate_features,
        *page_features,
        *sibling_features,
    ]
    return np.array(columns, np.float32).T, tree.below(labels) > 0


def _sibling_features(
    tree: Tree, tag_class_ids: np.ndarray, chars: np.ndarray, is_multi_block: np.ndarray
) -> list[np.ndarray]:
    """Compute sibling features. Repeated multi-block containers with the same tag and class suggest comments or teasers."""
    n_siblings = tree.of_children(np.ones(len(tag_class_ids)))[tree.parent]
    sibling_group = pair_ids(tree.parent, tag_class_ids)
    group_size = np.bincount(sibling_group)[sibling_group]
    has_next = tree.is_child & (tree.ends < tree.ends[tree.parent])
    next_chars, previous_chars = np.full((2, len(tag_class_ids)), -1)
    next_chars[has_next], previous_chars[tree.ends[has_next]] = (
        chars[tree.ends[has_next]],
        chars[has_next],
    )
    parent_share = _safe_ratio(chars, chars[tree.parent])
    mean_chars = _safe_ratio(chars[tree.parent], n_siblings)
    return [
        n_siblings,
        group_size,
        parent_share,
        mean_chars,
        next_chars,
        previous_chars,
        tree.above(is_multi_block & (group_size > 1)),
    ]


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
