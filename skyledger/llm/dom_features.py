"""Language-independent DOM features for separating article content from boilerplate, one byte per feature and node."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.batches import lengths_to_offsets, utf8_bytes
from skyledger.llm.boosting import NUM_BINS
from skyledger.llm.dom import KINDS, ROLES, Dom

_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;!?"))
_IS_SPACE = np.isin(np.arange(256), list(b" \t\r\n"))
_BOILERPLATE_ROLES = sum(ROLES.values()) - ROLES["content"]

Features = Iterator[np.ndarray]


def _quantize_log(values: np.ndarray) -> np.ndarray:
    return np.minimum(
        2 * np.log2(1 + np.maximum(values, 0, dtype=np.float32)), NUM_BINS - 1
    ).astype(np.uint8)


def _quantize_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.ceil(
        np.clip(numerator / np.maximum(denominator, 1e-9), 0, 1) * (NUM_BINS - 1)
    ).astype(np.uint8)


def _count_bytes(texts: pa.Array, byte_mask: np.ndarray) -> np.ndarray:
    data, offsets = utf8_bytes(texts)
    return np.diff(np.searchsorted(np.flatnonzero(byte_mask[data]), offsets))


class _TreeAggregates:
    """Vectorized subtree and ancestor aggregates for all nodes, computed without a per-node traversal."""

    def __init__(self, dom: Dom):
        self.dom = dom
        self.nodes = np.arange(len(dom.kind))
        self.page = dom.page
        self.roots = np.flatnonzero(dom.is_kind("page"))
        self.root, self.parent = self.roots[self.page], np.where(
            dom.parent < 0, self.nodes, dom.parent
        )
        texts = pa.array(dom.texts, pa.large_string())
        own_chars = pc.utf8_length(texts).to_numpy() - _count_bytes(texts, _IS_SPACE)
        self.own_prose = np.maximum(own_chars - dom.link_chars, 0)
        self.chars, self.prose = self.within(own_chars), self.within(self.own_prose)
        self.blocks, self.stops = self.within(dom.is_kind("text")), self.within(
            _count_bytes(texts, _IS_PUNCTUATION)
        )
        self.is_content = dom.roles & ROLES["content"] > 0
        self.is_furniture = dom.roles & _BOILERPLATE_ROLES > 0
        # A layout wrapper such as `<div class="has-sidebar">` is named like boilerplate but holds the main content.
        self.holds_headline = self.within(dom.is_kind("headline", "main")) > 0
        is_wrapper = self.holds_headline & (2 * self.prose > self.prose[self.root])
        self.is_set_aside = self.above(self.is_furniture & ~is_wrapper) > 0

    def within(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.dom.end] - prefix_sums[:-1]

    def above(self, mask: np.ndarray) -> np.ndarray:
        """Count each node's ancestors in `mask`, including the node itself."""
        return np.cumsum(
            mask - np.bincount(self.dom.end[mask], minlength=len(mask) + 1)[:-1]
        )

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor in `mask` (including itself), falling back to the root."""
        ancestors = np.where(mask, self.nodes, self.parent)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors

    def best(self, scores: np.ndarray) -> np.ndarray:
        """Return the highest-scoring node on each node's page, breaking ties by document order."""
        is_page_max = scores == np.maximum.reduceat(scores, self.roots)[self.page]
        return np.minimum.reduceat(
            np.where(is_page_max, self.nodes, len(scores)), self.roots
        )[self.page]

    def density(self) -> Features:
        """Yield text length, link density and markup density features for each subtree."""
        yield _quantize_log(self.prose)
        yield _quantize_ratio(self.prose, self.chars)
        yield _quantize_ratio(self.prose, self.prose[self.root])
        yield _quantize_log(self.prose / np.maximum(self.blocks, 1))
        yield _quantize_log(self.chars / (1 + self.within(self.dom.tags)))
        yield _quantize_log(self.within(self.dom.fields))

    def markup(self) -> Features:
        """Yield features from the tags and attribute tokens of each node, its ancestors and its descendants."""
        dom = self.dom
        yield from (dom.kind == kind for kind in KINDS.values())
        for kinds in (
            ["article"],
            ["main"],
            ["list"],
            ["table"],
            ["quote", "code"],
            ["headline"],
            ["heading"],
        ):
            yield _quantize_log(self.above(dom.is_kind(*kinds)))
        boilerplate = self.nearest(self.is_furniture)
        content = self.nearest(self.is_content & ~self.is_furniture)
        yield from (dom.roles[boilerplate] & role > 0 for role in ROLES.values())
        yield from (
            self.is_content,
            self.is_furniture,
            self.is_set_aside,
            self.holds_headline,
        )
        has_content = self.within(self.is_content & ~self.is_furniture) > 0
        yield from (
            has_content,
            has_content[boilerplate],
            has_content[self.root],
            self.holds_headline[boilerplate],
        )
        yield from (
            dom.is_kind("inline")[boilerplate],
            dom.is_kind("landmark")[boilerplate],
            content > boilerplate,
        )
        yield from (
            _quantize_log(self.above(self.is_furniture)),
            _quantize_log(self.above(self.is_content)),
        )
        yield from (
            _quantize_ratio(self.prose[ancestor], self.prose[self.root])
            for ancestor in (boilerplate, content)
        )
        yield _quantize_log(self.within(self.is_furniture)[boilerplate])
        non_boilerplate_chars = self.within(self.own_prose * ~self.is_set_aside)
        yield from (
            _quantize_ratio(non_boilerplate_chars, non_boilerplate_chars[self.root]),
            _quantize_log(non_boilerplate_chars[self.root]),
        )
        yield (self.within(self.is_content & ~self.is_set_aside) > 0)[self.root]
        yield (self.within(dom.is_kind("article") & ~self.is_set_aside) > 0)[self.root]

    def siblings(self) -> Features:
        """Yield each node's depth and features comparing it with its siblings."""
        dom, parent = self.dom, self.parent
        yield _quantize_log(dom.depth)
        yield _quantize_log(np.bincount(parent, minlength=len(parent))[parent])
        yield _quantize_ratio(self.prose, self.prose[parent])
        yield _quantize_ratio(self.nodes - parent - 1, dom.end[parent] - parent)
        has_next = dom.end < dom.end[parent]
        prev_sibling = np.full(len(parent), -1)
        prev_sibling[dom.end[has_next]] = self.nodes[has_next]
        for sibling in (prev_sibling, np.where(has_next, dom.end, -1)):
            yield _quantize_log(np.append(self.prose, 0)[sibling])
            yield np.append(dom.is_kind("paragraph", "text", "headline"), False)[
                sibling
            ]
        # Comments and teasers appear as multi-block siblings generated from the same template.
        template_key = (
            (parent.astype(np.int64) << 32) + dom.template * len(KINDS) + dom.kind
        )
        _, group, sizes = np.unique(
            template_key, return_inverse=True, return_counts=True
        )
        repeated = self.nearest(
            (sizes[group] > 1)
            & (self.blocks > 1)
            & ~dom.is_kind("table", "cell", "list")
        )
        yield from (
            _quantize_log(sizes[group]),
            _quantize_log(sizes[group][repeated]),
            _quantize_log(self.blocks[repeated]),
        )
        yield _quantize_ratio(self.prose[repeated], self.chars[repeated])

    def bearings(self) -> Features:
        """Yield positional features for each node, and density features for its branch.

        Positions are relative to the page's most likely headline and its container with the most weighted text.
        """
        dom, nodes = self.dom, self.nodes
        weight = (
            self.own_prose
            * np.where(self.is_set_aside, 1, 20)
            * np.where(self.above(self.is_content) > 0, 3, 1)
        )
        container = self.nearest(
            dom.is_kind("box", "section", "article", "main", "landmark", "cell")
        )
        text_scores = np.bincount(container, weight, len(nodes))
        heading_weight = 8 * dom.is_kind("headline") + dom.is_kind("heading")
        headline = self.best(
            heading_weight
            * np.minimum(self.prose, 16)
            * np.where(self.is_set_aside, 1, 4)
        )
        main_container = self.best(text_scores)
        yield from (
            _quantize_ratio(text_scores[container], text_scores[main_container]),
            dom.is_kind("headline")[headline],
            headline < main_container,
        )
        density_features = list(self.density())
        yield from density_features
        yield from (feature[container[self.parent]] for feature in density_features)
        for anchor in (headline, main_container):
            has_anchor = (nodes <= anchor) & (anchor < dom.end)
            common_ancestor, branch = self.nearest(has_anchor), self.nearest(
                has_anchor[self.parent]
            )
            yield from (
                has_anchor,
                nodes < anchor,
                common_ancestor == anchor,
                dom.is_kind("box", "section")[branch],
            )
            yield from (
                _quantize_log(dom.depth[anchor] - dom.depth[common_ancestor]),
                _quantize_log(dom.depth - dom.depth[common_ancestor]),
            )
            yield _quantize_log(self.within(self.is_furniture)[common_ancestor])
            # An article may continue in a sibling container with the same template as the one containing the anchor.
            anchor_child = nodes.copy()
            anchor_child[dom.parent[has_anchor & (dom.parent >= 0)]] = nodes[
                has_anchor & (dom.parent >= 0)
            ]
            anchor_branch = anchor_child[common_ancestor]
            is_same_template = (dom.kind[branch] == dom.kind[anchor_branch]) & (
                dom.template[branch] == dom.template[anchor_branch]
            )
            yield from (
                is_same_template & self.is_content[branch],
                dom.is_kind("article")[anchor_branch],
                dom.is_kind("article")[common_ancestor],
            )
            yield _quantize_ratio(self.blocks[common_ancestor], self.blocks[self.root])
            prose_offsets = lengths_to_offsets(self.own_prose)
            yield _quantize_log(
                np.abs(prose_offsets[branch] - prose_offsets[dom.end[anchor]])
            )
            yield from (feature[branch] for feature in density_features)
        yield from (
            _quantize_log(self.blocks),
            _quantize_ratio(16 * self.stops, self.chars),
        )
        yield _quantize_ratio(nodes - self.root, dom.end[self.root] - self.root)


def node_features(dom: Dom) -> np.ndarray:
    """Build a feature matrix of shape (n_features, n_nodes), with values below `NUM_BINS`.

    A node's features do not depend on other pages in the batch.
    """
    aggregates = _TreeAggregates(dom)
    return np.stack(
        [*aggregates.markup(), *aggregates.siblings(), *aggregates.bearings()],
        dtype=np.uint8,
    )
