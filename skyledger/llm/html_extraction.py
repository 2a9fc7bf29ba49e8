"""Main text extraction from HTML: boosted trees score every DOM node, and a decoder finds the best valid selection.

Extraction is a single pass over the pages with no shuffle. The model has a fixed size of about 100 KB.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import char_length, xxhash64
from pyspark.sql.types import StringType

from skyledger.llm.batches import Batches, map_batches, slice_text_batches
from skyledger.llm.boosting import BoostedTrees
from skyledger.llm.columns import struct_except, text_or_empty
from skyledger.llm.dom import Dom
from skyledger.llm.dom_features import node_features

# Maximum number of pages and of DOM nodes in the labelled training sample.
TRAINING_PAGES, TRAINING_NODES = 2000, 400_000
_HTML_BATCH_BYTES = 2 << 20
# A text node this long will not match a page's main text by chance.
_MIN_DISTINCTIVE_CHARS = 24


def choose_nodes(dom: Dom, log_odds: np.ndarray) -> np.ndarray:
    """Return a mask of the nodes that maximize the total score, subject to the tree constraints.

    A selected node requires its parent, and a selected element requires at least one child. A node's score is its
    log odds times the text nodes in its subtree, so a container weighs as much as all its paragraphs combined.
    """
    text_counts = np.append(0, np.cumsum(dom.is_kind("text")))
    gains = (log_odds * (text_counts[dom.end] - text_counts[:-1])).tolist()
    parents = dom.parent.tolist()
    best_child = [-1] * len(gains)
    for node in reversed(range(len(gains))):
        if best_child[node] >= 0:
            gains[node] += min(gains[best_child[node]], 0)
        if (parent := parents[node]) >= 0:
            gains[parent] += max(gains[node], 0)
            if best_child[parent] < 0 or gains[node] >= gains[best_child[parent]]:
                best_child[parent] = node
    selected = []
    for node, parent in enumerate(parents):
        has_gain = gains[node] > 0
        selected.append(
            has_gain
            if parent < 0
            else selected[parent] and (has_gain or best_child[parent] == node)
        )
    return np.array(selected)


def _parse_pages(pages: pa.Array) -> Dom:
    return Dom.parse(
        page.decode(errors="replace")
        for page in pages.cast(pa.large_binary()).to_pylist()
    )


def _node_labels(dom: Dom, main_texts: list[str]) -> np.ndarray:
    """Label each node by whether its subtree contains any of the page's main text."""
    lines = [
        {" ".join(line.split()) for line in text.split("\n")} for text in main_texts
    ]
    normalized = [" ".join(text.split()) for text in main_texts]
    text_nodes = np.flatnonzero(dom.is_kind("text"))
    is_main = np.zeros(len(dom.kind), bool)
    shares_line = np.bincount(dom.line[text_nodes])[dom.line[text_nodes]] > 1
    for node, page, is_fragment in zip(
        text_nodes, dom.page[text_nodes], shares_line, strict=True
    ):
        text = " ".join(dom.texts[node].split())
        is_main[node] = text in lines[page] or (
            (is_fragment or len(text) >= _MIN_DISTINCTIVE_CHARS)
            and text in normalized[page]
        )
    prefix_sums = np.append(0, np.cumsum(is_main))
    return prefix_sums[dom.end] > prefix_sums[:-1]


@dataclass(frozen=True)
class MainTextModel:
    """Separates article text from surrounding and embedded boilerplate: menus, notices, ads, forms and comments."""

    trees: BoostedTrees

    def extract(self, pages: DataFrame) -> DataFrame:
        """Replace `html` with the extracted main `text` and `n_chars`, overwriting any columns with those names.

        Character references are decoded, whitespace within a block is collapsed, and blocks are joined with
        newlines; `<br>` ends a block. Null or empty pages, and pages without an article, produce empty text.
        Pages of any length and depth are parsed in full and independently, so duplicate rows get the same text.
        Other columns pass through regardless of name, and empty input produces empty output.
        """
        trees = self.trees

        def extract_batches(batches: Batches) -> Batches:
            for batch in slice_text_batches(batches, _HTML_BATCH_BYTES):
                dom = _parse_pages(batch["text"])
                texts = dom.page_texts(
                    choose_nodes(dom, trees.log_odds(node_features(dom)))
                )
                yield pa.record_batch(
                    {"rest": batch["rest"], "text": pa.array(texts, pa.string())}
                )

        passthrough = struct_except(pages, "html", "text", "n_chars").alias("rest")
        inputs = pages.select(passthrough, text_or_empty("html").alias("text"))
        extracted = map_batches(
            inputs,
            extract_batches,
            inputs.select("rest").schema.add("text", StringType()),
        )
        return extracted.select(
            "rest.*", "text", char_length("text").cast("long").alias("n_chars")
        )


def train_main_text_model(
    labelled: DataFrame,
    max_pages: int = TRAINING_PAGES,
    max_nodes: int = TRAINING_NODES,
) -> MainTextModel:
    """Train on pages' `html` and main `text` (one block per line). Nulls count as empty and duplicates count once.

    Samples the `max_pages` pages with the lowest hashes, capping each at an equal share of `max_nodes`.
    Features are computed on all executors and the model is fitted in one task. Raises ValueError on empty input.
    """
    nodes_per_page = max(max_nodes // max_pages, 1)

    def featurize(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, _HTML_BATCH_BYTES):
            dom = _parse_pages(batch["text"])
            nodes = np.vstack(
                [_node_labels(dom, batch["main_text"].to_pylist()), node_features(dom)]
            ).T
            pages = np.split(nodes, np.flatnonzero(dom.is_kind("page"))[1:])
            sampled = [
                np.random.default_rng(0).permutation(page)[:nodes_per_page].tobytes()
                for page in pages
            ]
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "width": [nodes.shape[1]] * len(batch),
                    "nodes": sampled,
                }
            )

    def fit(batches: Batches) -> Batches:
        pages = {page["key"]: page for batch in batches for page in batch.to_pylist()}
        if sorted_pages := [pages[key] for key in sorted(pages)]:
            flat_nodes = np.frombuffer(
                b"".join(page["nodes"] for page in sorted_pages), np.uint8
            )
            nodes = flat_nodes.reshape(-1, sorted_pages[0]["width"]).T.copy()
            trees = BoostedTrees.fit(nodes[1:], nodes[0])
            yield pa.record_batch(
                {name: [array.tolist()] for name, array in vars(trees).items()}
            )

    pages = labelled.select(
        text_or_empty("html").alias("text"), text_or_empty().alias("main_text")
    )
    sample = (
        pages.withColumn("key", xxhash64("text", "main_text"))
        .orderBy("key")
        .limit(max_pages)
    )
    parallelism = labelled.sparkSession.sparkContext.defaultParallelism
    features = map_batches(
        sample.repartition(parallelism), featurize, "key LONG, width LONG, nodes BINARY"
    )
    schema = "splits ARRAY<ARRAY<LONG>>, limits ARRAY<ARRAY<LONG>>, values ARRAY<ARRAY<DOUBLE>>"
    if not (fitted := map_batches(features.repartition(1), fit, schema).collect()):
        raise ValueError("there are no labelled pages to learn from")
    splits, thresholds, values = fitted[0]
    return MainTextModel(
        BoostedTrees(np.array(splits), np.array(thresholds, np.uint8), np.array(values))
    )
