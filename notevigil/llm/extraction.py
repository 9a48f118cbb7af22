"""Extract the main text of web pages by classifying DOM nodes with gradient-boosted trees.

The model predicts each node's log odds of containing main text. Thresholding nodes independently
could keep a paragraph inside a dropped sidebar. Decoding instead finds the most likely selection in
which every selected node has a selected parent and, unless it is a text leaf, a selected child.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from notevigil.llm.boosting import BoostedTrees, fit_boosted_trees
from notevigil.llm.dom import Page, extract_node_features
from notevigil.llm.fitting import collect_bounded_sample
from notevigil.llm.layouts import generate_synthetic_pages
from notevigil.llm.tables import PassthroughColumns
from notevigil.llm.words import per_text

N_SYNTHETIC_PAGES = 2_000


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Add a `text` column with the main content blocks of `html`, separated by blank lines.

    Blocks stay in document order. Character references are decoded, and whitespace and line breaks
    within a block are collapsed to one space. `model` defaults to the starter model. Null or empty
    HTML, or a page with no main text, produces an empty string. A block with log odds of exactly
    zero is dropped. Pages are parsed independently and in full, with no length or depth limit, so
    duplicate rows get identical results and empty input returns no rows. An existing `text` column
    is overwritten, and all other columns pass through.
    """
    passthrough = PassthroughColumns(pages, "html")
    model = model or starter_model()
    text = per_text(
        lambda htmls: pa.array(predict_main_texts(htmls.to_pylist(), model)),
        "string",
        "html",
    )
    return passthrough.restore(passthrough.rows.withColumn("text", text), "text")


def fit_extraction_model(
    labelled_df: DataFrame, max_rows: int = 2_000, max_bytes: int = 32 << 20
) -> BoostedTrees:
    """Train on pairs of `html` and main `text`, formatted like the output of `extract_main_text`.

    Training uses a deterministic sample of at most `max_rows` pages and `max_bytes` bytes of HTML.
    Rows with a null in either column are dropped. Raises ValueError if no rows remain.
    """
    sample = collect_bounded_sample(
        labelled_df.select("html", "text").dropna(), "html", max_rows, max_bytes
    )
    if not len(sample):
        raise ValueError("there is no labelled page to learn from")
    return _fit(zip(*sample.to_pydict().values()))


@cache
def starter_model() -> BoostedTrees:
    """Return a model trained on synthetic pages with common layouts; needs no labelled data."""
    return _fit(generate_synthetic_pages(N_SYNTHETIC_PAGES))


def predict_main_texts(htmls: list[str], model: BoostedTrees) -> list[str]:
    """Return the predicted main text of each HTML page."""
    pages = [Page(html) for html in htmls]
    page_ends = np.cumsum([len(page.nodes) for page in pages])
    texts = []
    for page, log_odds in zip(
        pages, np.split(model.log_odds(extract_node_features(pages)), page_ends)
    ):
        selected = decode(
            [node[0] for node in page.nodes], page.blocks.keys(), log_odds.tolist()
        )
        texts.append(
            "\n\n".join(text for node, text in page.blocks.items() if selected[node])
        )
    return texts


def decode(
    parents: list[int], leaves: Iterable[int], log_odds: list[float]
) -> list[bool]:
    """Return the tree-consistent node selection that maximises total log odds.

    Parents must precede their children. The bottom-up pass computes each node's gain as its own log
    odds plus its children's positive gains, or the best child's gain if none is positive. The
    top-down pass selects exactly those children of each selected node.
    """
    positive_gain = [0.0] * len(parents)
    best_gain = [-math.inf] * len(parents)
    best_child = {}
    for leaf in leaves:
        best_gain[leaf] = 0.0
    gains = list(log_odds)
    for node, parent in reversed(list(enumerate(parents))):
        gains[node] += positive_gain[node] or best_gain[node]
        positive_gain[parent] += max(gains[node], 0.0)
        if node and gains[node] >= best_gain[parent]:
            best_gain[parent], best_child[parent] = gains[node], node
    selected = [gains[0] > 0]
    for node, parent in enumerate(parents[1:], start=1):
        selected.append(
            selected[parent] and (gains[node] > 0 or best_child[parent] == node)
        )
    return selected


def _fit(examples: Iterable[tuple[str, str]]) -> BoostedTrees:
    pages, labels = [], []
    for html, text in examples:
        pages.append(Page(html))
        labels += _label_main_text_nodes(pages[-1], text)
    return fit_boosted_trees(extract_node_features(pages), np.array(labels))


def _label_main_text_nodes(page: Page, text: str) -> list[bool]:
    """Label nodes containing main text. Among duplicate blocks, match non-boilerplate first."""
    unmatched = Counter(text.split("\n\n"))
    labels = [False] * len(page.nodes)
    for node in sorted(page.blocks, key=lambda leaf: page.nodes[leaf][4] > 0):
        if unmatched[page.blocks[node]] > 0:
            unmatched[page.blocks[node]] -= 1
            while not labels[node]:
                labels[node], node = True, page.nodes[node][0]
    return labels
