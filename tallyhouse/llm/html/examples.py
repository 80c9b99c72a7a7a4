"""Generate node-level training labels for unlabelled corpora.

Pages that mark their article with semantic tags are labelled from those tags. They generalise poorly to pages
without such tags, so the model is also trained on synthetic ``layouts``, whose main text is marked with
``data-main`` attributes that are excluded from the features. Manually annotated pages can use the same attribute.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import pack_binary
from tallyhouse.llm.html.dom import Page
from tallyhouse.llm.html.features import Forest
from tallyhouse.llm.html.hints import Hint


def get_node_labels(pages: list[Page], forest: Forest) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each node contains main text, and whether that label is reliable enough for training.

    ``data-main`` marks main text, and ``data-main="no"`` excludes a subtree from it. An unannotated page is used
    only if it has exactly one non-boilerplate article element, containing at least 20% of the text. Nodes inside
    that article with a weak boilerplate cue are ambiguous and are excluded from training.
    """
    annotations = np.zeros(len(forest.parents), np.int64)
    for root, page in zip(forest.roots.tolist(), pages):
        for node, is_main in page.marked.items():
            annotations[root + node] = 1 if is_main else 2
    is_annotated = forest.summed(annotations)[forest.root_of] > 0

    is_article = (forest.hints & Hint.ARTICLE > 0) & ~forest.furnished
    in_article = forest.inherited(is_article) & ~forest.furnished
    has_main_article = (forest.summed(is_article) == 1) & (
        5 * forest.summed(forest.own_length * in_article) >= forest.length
    )
    is_unambiguous = has_main_article[forest.root_of] & ~(
        in_article & forest.inherited(forest.cues > 0)
    )

    main_text_length = (
        np.where(is_annotated, forest.inherited(annotations) == 1, in_article)
        * forest.own_length
    )
    return forest.summed(main_text_length) > 0, (is_annotated | is_unambiguous) & (
        forest.length > 0
    )


def sample_labelled_nodes(html_docs: list[str], max_nodes: int) -> pa.Array:
    """Deterministically sample up to ``max_nodes`` nodes per page, packing each node's features followed by its label."""
    pages = [Page(html) for html in html_docs]
    forest = Forest(pages)
    labels, is_usable = get_node_labels(pages, forest)
    sampled_nodes = [np.zeros(0, np.int64)]
    for root, page in zip(forest.roots.tolist(), pages):
        candidates = root + np.flatnonzero(is_usable[root : root + len(page.parents)])
        sampled_nodes.append(
            np.random.default_rng(len(candidates)).permutation(candidates)[:max_nodes]
        )
    rows = np.column_stack([forest.feature_rows(), labels])[
        np.concatenate(sampled_nodes)
    ].astype(np.float32)
    return pack_binary(
        rows.ravel(), np.cumsum(list(map(len, sampled_nodes))) * rows.shape[1]
    )
