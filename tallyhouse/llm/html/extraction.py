"""Train the node classifier and decode its scores into a consistent selection of main text for each page."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, isnotnull, xxhash64

from tallyhouse.llm.arrays import unpack
from tallyhouse.llm.html.boosting import BoostedTrees, fit_boosted_trees
from tallyhouse.llm.html.dom import Page
from tallyhouse.llm.html.examples import sample_labelled_nodes
from tallyhouse.llm.html.features import Forest
from tallyhouse.llm.html.layouts import SyntheticLayout
from tallyhouse.llm.texts import decode_texts, text_udf

MAX_PAGES = 200
SYNTHETIC_LAYOUT_COUNT = 2_400
MAX_NODES_PER_PAGE = 40


def train_extractor(
    pages_df: DataFrame,
    *,
    html: str = "html",
    max_pages: int = MAX_PAGES,
    num_layouts: int = SYNTHETIC_LAYOUT_COUNT,
    max_nodes_per_page: int = MAX_NODES_PER_PAGE,
) -> BoostedTrees:
    """Fit the classifier on up to ``max_pages`` pages, sampled by HTML hash, and ``num_layouts`` synthetic layouts.

    Pages are parsed and labelled on the executors. Each contributes at most ``max_nodes_per_page`` random nodes,
    which bounds the training set size. Null pages and pages with no identifiable article are ignored; see
    ``examples``. Pages are deduplicated, and if the input is empty the model is trained on synthetic layouts only.
    """
    spark = pages_df.sparkSession
    html_df = pages_df.select(pages_df[html].alias("html")).filter(isnotnull("html"))
    hashes_df = (
        html_df.select(xxhash64("html").alias("draw"))
        .distinct()
        .orderBy("draw")
        .limit(max_pages)
    )
    sampled_df = html_df.filter(
        xxhash64("html").isin(hashes_df.toArrow()["draw"].to_pylist())
    ).distinct()
    sample_nodes_udf = text_udf(
        spark,
        lambda batch: sample_labelled_nodes(decode_texts(batch), max_nodes_per_page),
        "binary",
    )

    def sample_synthetic_nodes(seeds: pa.Array) -> pa.Array:
        return sample_labelled_nodes(
            [SyntheticLayout(seed).page() for seed in seeds.to_pylist()],
            max_nodes_per_page,
        )

    synthetic_df = spark.range(num_layouts).select(
        arrow_udf(sample_synthetic_nodes, "binary")("id")
    )
    flat_examples, _ = unpack(
        sampled_df.select(sample_nodes_udf("html"))
        .union(synthetic_df)
        .toArrow()
        .column(0)
        .sort(),
        np.float32,
    )
    if not len(flat_examples):
        raise ValueError("there are neither labelled pages nor layouts to learn from")
    examples = flat_examples.reshape(-1, len(Forest([Page("")]).features()) + 1)
    return fit_boosted_trees(examples[:, :-1], examples[:, -1])


def with_main_text(
    pages_df: DataFrame,
    model: BoostedTrees,
    *,
    html: str = "html",
    output: str = "text",
) -> DataFrame:
    """Add a column with each page's main text: one line per block in document order, with HTML entities decoded.

    Whitespace within a block, including line breaks, is collapsed to a single space. Null, empty and boilerplate-only
    pages yield an empty string. Malformed HTML does not raise, and as much text as possible is recovered; see
    ``markup``. Pages are never truncated, and parsing uses about 1 KB of memory per element. Duplicate rows yield the
    same text, and empty input yields empty output. Other columns are preserved, except that an existing column
    named by ``output`` is replaced.
    """
    extract_udf = text_udf(
        pages_df.sparkSession,
        lambda batch: pa.array(extract_main_texts(batch, model), pa.string()),
        "string",
    )
    return pages_df.withColumn(output, extract_udf(pages_df[html]))


def extract_main_texts(html_docs: pa.Array, model: BoostedTrees) -> list[str]:
    pages = [Page(html) for html in decode_texts(html_docs)]
    forest = Forest(pages)
    keep_mask = decode_tree(forest, model.logits(forest.feature_rows()))
    return [
        page.text(keep_mask[root:]) for page, root in zip(pages, forest.roots.tolist())
    ]


def decode_tree(forest: Forest, logits: np.ndarray) -> np.ndarray:
    """Return a mask of the most likely set of main-text nodes that is consistent with the tree structure.

    An element contains main text if and only if at least one of its children does, so descendants of a dropped node
    are dropped and no empty element is kept. A bottom-up pass scores each node as its logit plus the scores of its
    positive-scoring children, or of its best child if none is positive. A top-down pass then applies those choices.
    """
    parents, num_nodes = forest.parents, len(logits)
    scores = np.where(forest.own_length > 0, logits, -np.inf)
    positive_child_sum = np.zeros(num_nodes)
    best_child_score = np.full(num_nodes, -np.inf)
    for level in reversed(forest.levels):
        level_parents = parents[level]
        np.add.at(positive_child_sum, level_parents, np.maximum(scores[level], 0))
        np.maximum.at(best_child_score, level_parents, scores[level])
        scores[level_parents] = (
            logits[level_parents]
            + positive_child_sum[level_parents]
            + np.minimum(best_child_score[level_parents], 0)
        )
    keep_mask = scores > 0
    for level in forest.levels:
        level_parents = parents[level]
        keep_mask[level] = keep_mask[level_parents] & (
            (scores[level] > 0) | (scores[level] == best_child_score[level_parents])
        )
    # Keep whitespace-only runs under a kept parent so that words in adjacent runs stay separated.
    is_blank = forest.is_text & (forest.own_length == 0)
    keep_mask[is_blank] = keep_mask[parents[is_blank]]
    return keep_mask
