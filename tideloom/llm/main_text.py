"""Extract the main text of web pages by scoring DOM nodes with boosted trees and decoding a consistent selection."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tideloom.llm.boosting import BoostedTrees, fit_trees
from tideloom.llm.dom import DomForest
from tideloom.llm.frames import bounded_sample, sanitised_text_col, with_arrow_columns
from tideloom.llm.page_layouts import generate_synthetic_pages


def _fit_node_classifier(pages: Sequence[str]) -> BoostedTrees:
    """Fit a classifier that predicts whether a node's subtree contains any main text."""
    forest = DomForest(pages)
    has_text = forest.below(forest.characters) > 0
    has_main_text = forest.below(forest.characters * forest.labels) > 0
    return fit_trees(
        forest.features()[has_text],
        has_main_text[has_text],
        50,
        depth=6,
        rate=0.3,
        feature_share=0.5,
    )


def default_model(n_pages: int = 800) -> BoostedTrees:
    """Fit a deterministic model on ``n_pages`` synthetic pages (see ``page_layouts``). Takes a few seconds."""
    return _fit_node_classifier(generate_synthetic_pages(n_pages))


def fit_model(
    labelled_df: DataFrame, html: str = "html", max_pages: int = 1000
) -> BoostedTrees:
    """Fit a model on at most ``max_pages`` pages whose main text is labelled with ``dom.LABEL_ATTRIBUTE``."""
    sample_df = bounded_sample(
        labelled_df.select(sanitised_text_col(html).alias("html")), max_pages, "html"
    )
    return _fit_node_classifier(sample_df.toArrow()["html"].to_pylist())


def decode(forest: DomForest, margins: np.ndarray) -> np.ndarray:
    """Return the node mask that maximises total log odds without keeping any descendant of a dropped node.

    A bottom-up pass scores each node as its own margin plus its children's positive scores. A top-down pass keeps
    a node if its score is positive and its parent is kept.
    """
    scores = margins.copy()
    for level in reversed(forest.levels):
        np.add.at(scores, forest.parents[level], np.maximum(scores[level], 0))
    keep_mask = scores > 0
    for level in forest.levels:
        keep_mask[level] &= keep_mask[forest.parents[level]]
    return keep_mask


def extract_main_text_batch(pages: Sequence[str], model: BoostedTrees) -> list[str]:
    forest = DomForest(pages)
    margins = model.margins(forest.features()) * (forest.below(forest.characters) > 0)
    return forest.texts(decode(forest, margins))


def extract_main_text(
    df: DataFrame, model: BoostedTrees, html: str = "html"
) -> DataFrame:
    """Add each page's main ``text`` and its length ``n_chars``, without a shuffle.

    Character references are decoded, whitespace is collapsed, and blocks are joined by single spaces in document
    order. Malformed markup is parsed on a best-effort basis. Null or empty HTML and boilerplate-only pages yield "".
    """

    def extract(batch: pa.Array) -> dict:
        texts = extract_main_text_batch(batch.to_pylist(), model)
        return {"text": texts, "n_chars": [len(text) for text in texts]}

    return with_arrow_columns(
        df, "text string, n_chars long", extract, sanitised_text_col(html)
    )
