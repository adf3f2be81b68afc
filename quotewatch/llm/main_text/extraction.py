"""Score DOM nodes with boosted trees and select the highest-scoring consistent subtree of each page.

The model predicts whether each node's subtree contains main text. Independent predictions can conflict, for
example when a well-written comment appears in a section that is clearly not the article. Decoding therefore
finds the most likely labelling under two constraints: a node is selected only if its parent is, and an element
only if at least one of its children is.
"""

import math
from collections.abc import Sequence
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewatch.llm.boosting import BoostedTrees, BoostingParams, fit_trees
from quotewatch.llm.frames import text_or_empty, with_arrow_columns
from quotewatch.llm.main_text.dom import DomForest, Node
from quotewatch.llm.main_text.features import extract_node_features
from quotewatch.llm.main_text.layouts import training_pages

# Maximum number of labelled pages used to fit the model.
TRAINING_PAGES = 1_200
BOOSTING = BoostingParams(
    n_trees=60, depth=6, learning_rate=0.4, l2=5.0, min_leaf_weight=2.0, n_bins=32
)


def fit_extractor(
    labelled_df: DataFrame, max_pages: int = TRAINING_PAGES, html_column: str = "html"
) -> BoostedTrees:
    """Fit the node classifier on at most ``max_pages`` distinct pages, sampled by hash.

    Labels are embedded in the HTML: ``data-main="1"`` labels an element's text as main text, and
    ``data-main="0"`` on a descendant overrides it.

    Raises:
        ValueError: If no page has any text labelled as main text.
    """
    pages = labelled_df.select(
        F.make_valid_utf8(text_or_empty(html_column)).alias("html")
    ).distinct()
    return _fit(
        pages.orderBy(F.xxhash64("html")).limit(max_pages).toArrow()["html"].to_pylist()
    )


@cache
def stock_extractor(n_pages: int = TRAINING_PAGES, seed: int = 42) -> BoostedTrees:
    """Fit the node classifier on synthetic pages with common layouts. Takes a few seconds; cached per process."""
    return _fit(training_pages(n_pages, seed))


def extract_main_text(
    pages: DataFrame, model: BoostedTrees, html_column: str = "html"
) -> DataFrame:
    """Add each page's main ``text`` and its length in code points, ``n_chars``, in one pass without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and the selected blocks are joined
    with a single space in document order. Malformed HTML is parsed on a best-effort basis, with no size or depth
    limit. Null or empty pages, and pages without main text, produce an empty string.
    """

    def extract_chunk(chunk: pa.Array) -> dict:
        texts = pa.array(extract_main_texts(chunk.to_pylist(), model), pa.string())
        return {"text": texts, "n_chars": pc.utf8_length(texts).cast(pa.int64())}

    return with_arrow_columns(
        pages,
        extract_chunk,
        "text string, n_chars bigint",
        F.make_valid_utf8(text_or_empty(html_column)),
    )


def extract_main_texts(pages: list[str], model: BoostedTrees) -> list[str]:
    """Return the main text of each page."""
    forest = DomForest(pages)
    selected = decode(
        forest.nodes, model.log_odds(extract_node_features(forest)[0]).tolist()
    )
    blocks = [
        node.text if is_selected else ""
        for node, is_selected in zip(forest.nodes, selected)
    ]
    return [
        " ".join(filter(None, blocks[start:end]))
        for start, end in zip(forest.roots, [*forest.roots[1:], None])
    ]


def decode(nodes: Sequence[Node], log_odds: Sequence[float]) -> list[bool]:
    """Return a mask of the consistent node selection that maximises total log-odds, using dynamic programming.

    The bottom-up pass scores each node as its log-odds plus the sum of its positive child scores, or plus the
    best child score if none is positive. The top-down pass selects the children that contributed to the score.
    """
    scores = list(log_odds)
    positive_child_sum = [0.0] * len(nodes)
    best_child_score = [-math.inf] * len(nodes)
    best_child = [-1] * len(nodes)
    for idx in range(len(nodes) - 1, -1, -1):
        if not nodes[idx].text:
            scores[idx] += positive_child_sum[idx] or best_child_score[idx]
        if (parent := nodes[idx].parent) >= 0:
            positive_child_sum[parent] += max(scores[idx], 0.0)
            if scores[idx] > best_child_score[parent]:
                best_child_score[parent], best_child[parent] = scores[idx], idx
    selected: list[bool] = []
    for idx, node in enumerate(nodes):
        is_positive = scores[idx] > 0
        selected.append(
            is_positive
            if node.parent < 0
            else selected[node.parent]
            and (is_positive or best_child[node.parent] == idx)
        )
    return selected


def _fit(pages: list[str]) -> BoostedTrees:
    forest = DomForest(pages)
    if not any(node.label for node in forest.nodes):
        raise ValueError("No training page marks any main text.")
    features, labels = extract_node_features(forest)
    return fit_trees(features, labels.astype(float), BOOSTING)
