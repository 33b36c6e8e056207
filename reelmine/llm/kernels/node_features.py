"""Vectorized DOM node feature extraction, scoring and main text selection for batches of pages."""

import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelmine.kernels.arrays import from_matrix
from reelmine.kernels.hashing import mix
from reelmine.llm.kernels.boosting import BoostedTrees
from reelmine.llm.kernels.chunks import (
    CHUNK_BYTES,
    lengths_to_offsets,
    offsets_to_segment_ids,
    is_group_start,
    slice_by_text_size,
)
from reelmine.llm.kernels.dom import (
    MAIN,
    NODE_FLAGS,
    BOILERPLATE_MASK,
    BOILERPLATE_TAG_MASK,
    UNLABELED,
    Node,
    Page,
)
from reelmine.llm.kernels.lexicon import Lexicon

# Chunk size in bytes for training pages. Repeated text is only detected within a chunk.
_TRAINING_CHUNK = 1 << 23


class Extractor(NamedTuple):
    """A trained model: an attribute token lexicon and boosted trees over all features."""

    lexicon: Lexicon
    trees: BoostedTrees


class Pages:
    """The DOM trees of a batch of pages in columnar form, with nodes indexed across the batch."""

    def __init__(self, htmls: list[str], lexicon: Lexicon = Lexicon({})):
        pages = [Page(html, lexicon) for html in htmls]
        self.checksums = np.array([zlib.crc32(html.encode()) for html in htmls])
        self.bounds = lengths_to_offsets([len(page.nodes) for page in pages])
        self.page = offsets_to_segment_ids(self.bounds)
        self.root = self.bounds[self.page]
        node = Node(
            *np.array(
                [node for page in pages for node in page.nodes], np.int64
            ).T.copy()
        )
        self.node = node._replace(
            **{
                name: getattr(node, name) + self.root
                for name in ("parent", "promising", "suspect")
            }
        )
        self.texts = [text for page in pages for text in page.texts.values()]
        self.names = {
            root + local_id: tokens
            for root, page in zip(self.bounds.tolist(), pages)
            for local_id, tokens in page.names.items()
            if tokens
        }
        by_depth = np.argsort(node.depth, kind="stable")
        self._levels = np.split(
            by_depth, np.flatnonzero(is_group_start(node.depth[by_depth]))
        )[2:]

    def subtree_totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its descendants."""
        totals = values.astype(np.float64)
        for level in reversed(self._levels):
            np.add.at(totals, self.node.parent[level], totals[level])
        return totals

    def has(self, flag: str) -> np.ndarray:
        """Return a mask of the element nodes that have `flag` set."""
        return (self.node.marks & NODE_FLAGS[flag] > 0) & (self.node.is_text == 0)

    def features(self) -> np.ndarray:
        """Compute flag, subtree density, sibling and landmark features, one row per feature."""
        node = self.node
        parent = self.node.parent
        node_ids = np.arange(len(self.page))
        chars, link_chars, punctuation, title_chars = map(
            self.subtree_totals,
            (node.chars, node.link_chars, node.stops, node.title_chars),
        )
        paragraphs, articles, headlines = (
            self.subtree_totals(self.has(flag))
            for flag in ("paragraph", "article", "headline")
        )
        density = chars / self.subtree_totals(np.ones(len(node_ids)))
        link_share = _safe_ratio(link_chars, chars)
        prose_chars = chars - link_chars
        page_share = _safe_ratio(prose_chars, prose_chars[self.root])
        bitmasks = (node.marks, node.inherited_marks)
        columns = [mask & bit > 0 for mask in bitmasks for bit in NODE_FLAGS.values()]
        columns += [
            node.is_text,
            node.depth,
            chars,
            link_share,
            density,
            page_share,
            paragraphs,
        ]
        columns += [_safe_ratio(punctuation, chars), _safe_ratio(title_chars, chars)]
        columns += [articles, articles[self.root], headlines]
        columns += [
            node.name_odds[ids]
            for ids in (node_ids, parent, node.promising, node.suspect)
        ]

        siblings = np.argsort(parent, kind="stable")
        pos = np.flatnonzero(~is_group_start(parent[siblings], node.depth[siblings]))
        prev_ids = node_ids.copy()
        next_ids = node_ids.copy()
        prev_ids[siblings[pos]], next_ids[siblings[pos - 1]] = (
            siblings[pos - 1],
            siblings[pos],
        )
        columns += [np.bincount(parent)[parent], _safe_ratio(chars, chars[parent])]
        columns += [
            x[ids]
            for x in (link_share, density)
            for ids in (parent, prev_ids, next_ids)
        ]

        is_boilerplate = self._suspected(headlines > 0, page_share > 0.8)
        own_content = (node.chars - node.link_chars) * np.where(
            is_boilerplate, 0.01, 1.0
        )
        content = self.subtree_totals(own_content)
        columns += [
            is_boilerplate,
            page_share[node.suspect],
            np.sign(node.promising - node.suspect),
        ]
        columns += [
            _safe_ratio(content, content[self.root]),
            _safe_ratio(content, chars),
        ]
        is_continuation = self.has("suspect_name")[prev_ids] & (
            headlines[prev_ids[prev_ids]] > 0
        )
        columns += [
            is_continuation | is_continuation[parent] | is_continuation[parent[parent]]
        ]

        is_article = (self.has("article") | self.has("story_name")) & ~is_boilerplate
        is_candidate = (node.promising == node_ids) & (node.depth > 0) & ~is_boilerplate
        for ids in (node_ids, parent, node.promising):
            columns += [
                is_article[ids],
                is_candidate[ids],
                self.subtree_totals(is_candidate)[ids],
            ]
        boost = is_candidate[node.promising] * 1.0 + is_article[node.promising]

        prominence = (
            1
            + 4 * self.has("headline")
            + 6 * _safe_ratio(title_chars, chars)
            + 2 * boost
        )
        prominence *= (1 - 0.6 * link_share) * (1 - 0.8 * is_boilerplate)
        prominence *= np.minimum(chars, 20) ** 0.5
        container = np.where(self.has("paragraph")[parent], parent[parent], parent)
        container_score = np.bincount(
            container, own_content * (1 + 2 * boost), len(node_ids)
        )
        for rank in (
            prominence * (self.has("headline") | self.has("heading")),
            _safe_ratio(
                container_score, self.subtree_totals(container_score)[self.root]
            ),
        ):
            columns += self._relations_to_best(rank, content)
        return np.stack(columns, dtype=np.float32)

    def decode(self, log_odds: np.ndarray) -> np.ndarray:
        """Return the most likely node selection that includes every selected node's ancestors.

        A subtree's score is its root's log-odds plus the positive scores of its child subtrees.
        This keeps a low-confidence paragraph inside a high-confidence article, and drops a likely
        paragraph inside a rejected comment section.
        """
        scores, parent = log_odds.copy(), self.node.parent
        for level in reversed(self._levels):
            np.add.at(scores, parent[level], np.maximum(scores[level], 0))
        is_selected = (scores > 0) | (self.node.depth == 0)
        for level in self._levels:
            is_selected[level] &= is_selected[parent[level]]
        return is_selected

    def blocks(self, is_selected: np.ndarray) -> list[list[str]]:
        """Return the raw text of the selected nodes, grouped by page."""
        page_blocks = [[] for _ in self.bounds[1:]]
        text_nodes = np.flatnonzero(self.node.is_text)
        for text, page, selected in zip(
            self.texts, self.page[text_nodes], is_selected[text_nodes]
        ):
            if selected:
                page_blocks[page].append(text)
        return page_blocks

    def labels(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's share of main text and a mask of the nodes with labeled text.

        Labels come from the label attribute if present. Otherwise they are inferred for pages with
        a single `article` that contains the headline: the main text is that article excluding its
        menus, asides, footers and forms. The meaning of attribute tokens is ignored: a minor part
        of the article that has such tokens is labeled as boilerplate if its text recurs on other
        pages, and is left unlabeled otherwise.
        """
        node = self.node
        chars = self.subtree_totals(self.node.chars)
        is_annotated = self.subtree_totals(node.label != UNLABELED)[self.root] > 0
        is_headline_article = self.has("article") & (
            self.subtree_totals(self.has("headline")) > 0
        )
        has_single_article = self.subtree_totals(self.has("article")) == 1
        has_single_article &= self.subtree_totals(is_headline_article) == 1
        in_article = (
            node.inherited_marks & (NODE_FLAGS["article"] | BOILERPLATE_TAG_MASK)
            == NODE_FLAGS["article"]
        )
        is_minor = 2 * chars < self.subtree_totals(node.chars * in_article)[self.root]
        has_tokens = np.isin(np.arange(len(chars)), list(self.names))
        in_minor = self._inherited(in_article & is_minor & has_tokens) & ~is_annotated

        is_main = np.where(is_annotated, node.label == MAIN, in_article & ~in_minor)
        n_main = self.subtree_totals(node.chars * is_main)
        n_labeled = self.subtree_totals(
            node.chars * (~(in_minor & in_article) | self._recurring())
        )
        is_labeled = is_annotated | (has_single_article & (n_main > 0))[self.root]
        return _safe_ratio(n_main, n_labeled), is_labeled & (n_labeled > 0) & (
            node.depth > 0
        )

    def draws(self) -> np.ndarray:
        """Return a deterministic pseudorandom number in [0, 1) per node, for sampling."""
        node_keys = (
            self.checksums[self.page] << 31 | np.arange(len(self.page)) - self.root
        )
        return (mix(node_keys.view(np.uint64)) >> 11) / 2**53

    def _recurring(self) -> np.ndarray:
        """Return a mask of the text nodes whose text also appears on another page in the batch."""
        text_ids = np.flatnonzero(self.node.is_text)
        is_repeated = np.zeros(len(self.page), bool)
        doc_freq = Counter(
            text for _, text in set(zip(self.page[text_ids].tolist(), self.texts))
        )
        is_repeated[text_ids] = [doc_freq[text] > 1 for text in self.texts]
        return is_repeated

    def _inherited(self, mask: np.ndarray) -> np.ndarray:
        """Return a copy of `mask` with true values propagated to all descendants."""
        mask = mask.copy()
        for level in self._levels:
            mask[level] |= mask[self.node.parent[level]]
        return mask

    def _suspected(
        self, has_headline: np.ndarray, has_most_text: np.ndarray
    ) -> np.ndarray:
        """Flag the nodes in likely boilerplate elements, ignoring wrappers like `with-sidebar`."""
        is_wrapper = self.has("suspect_name") & has_headline
        is_wrapper |= self.has("form") & (has_headline | has_most_text)
        is_boilerplate = (self.node.marks & BOILERPLATE_MASK > 0) & (
            self.node.is_text == 0
        )
        return self._inherited(is_boilerplate & ~is_wrapper)

    def _relations_to_best(
        self, rank: np.ndarray, content: np.ndarray
    ) -> list[np.ndarray]:
        """Compute features for each node's position relative to its page's landmark.

        The landmark is the first node with the highest positive `rank`. The features include how
        much `content` has a deeper lowest common ancestor (LCA) with the landmark than the node.
        """
        node_ids = np.arange(len(rank))
        depth = self.node.depth
        landmark = np.lexsort((-rank, self.page))[self.root]
        contains_landmark = self.subtree_totals(node_ids == landmark) > 0
        lca = node_ids.copy()
        for level in self._levels:
            lca[level] = np.where(
                contains_landmark[level], level, lca[self.node.parent[level]]
            )
        branch_content = content[landmark]
        path = np.flatnonzero(contains_landmark & (depth > 0))
        branch_content[self.node.parent[path]] = content[path]
        features = [
            rank[landmark],
            depth[lca],
            branch_content[lca] - content[landmark],
            _safe_ratio(content[lca], content[self.root]),
            self.node.promising == self.node.promising[landmark],
            np.sign(node_ids - landmark),
            depth - depth[lca],
            depth[landmark] - depth[lca],
            depth[lca] - depth[self.node.promising[landmark]],
        ]
        return [np.where(rank[landmark] > 0, feature, -9) for feature in features]


def labeled_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield `tokens` and `main_share` for labeled candidate elements with attribute tokens.

    Candidates are the children of elements that contain main text; tokens are irrelevant elsewhere.
    """
    for batch in batches:
        for pages in _parse_pages(batch["html"], Lexicon({}), _TRAINING_CHUNK):
            main_share, is_labeled = pages.labels()
            element_ids = np.array(list(pages.names), int)
            elements = {
                "tokens": pa.array(list(pages.names.values()), pa.list_(pa.string())),
                "main_share": main_share[element_ids],
                "draw": pages.draws()[element_ids],
            }
            is_candidate = is_labeled & (main_share[pages.node.parent] > 0)
            yield pa.record_batch(elements).filter(is_candidate[element_ids])


def labeled_nodes(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    """Yield `features` and `main_share` for each labeled node."""
    for batch in batches:
        for pages in _parse_pages(batch["html"], lexicon, _TRAINING_CHUNK):
            main_share, is_labeled = pages.labels()
            features = from_matrix(pages.features().T)
            nodes = {
                "features": features,
                "main_share": main_share,
                "draw": pages.draws(),
            }
            yield pa.record_batch(nodes).filter(is_labeled)


def prose_samples(
    batches: Iterator[pa.RecordBatch], per_page: int
) -> Iterator[pa.RecordBatch]:
    """Sample up to `per_page` consecutive words from each page's long, link-free text nodes."""
    for batch in batches:
        for pages in _parse_pages(batch["html"], Lexicon({})):
            is_prose = (pages.node.chars > 40) & (pages.node.link_chars == 0)
            texts = []
            for checksum, blocks in zip(pages.checksums, pages.blocks(is_prose)):
                words = "".join(blocks).split()
                start = checksum % max(len(words) - per_page, 1)
                texts.append(" ".join(words[start : start + per_page]))
            yield pa.record_batch({"text": pa.array(texts, pa.string())})


def extract_main_texts(
    html_batches: Iterator[pa.Array], extractor: Extractor
) -> Iterator[pa.StructArray]:
    """Extract the main `text` of each page."""
    for htmls in html_batches:
        texts = []
        for pages in _parse_pages(htmls, extractor.lexicon):
            is_selected = pages.decode(extractor.trees.log_odds(pages.features()))
            texts += [
                " ".join("".join(blocks).split())
                for blocks in pages.blocks(is_selected)
            ]
        yield pa.StructArray.from_arrays([pa.array(texts, pa.string())], ["text"])


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _parse_pages(
    htmls: pa.Array, lexicon: Lexicon, limit: int = CHUNK_BYTES
) -> Iterator[Pages]:
    return (
        Pages(htmls[rows].to_pylist(), lexicon)
        for rows in slice_by_text_size(htmls, limit)
    )
