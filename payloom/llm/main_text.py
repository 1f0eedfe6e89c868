"""Main text extraction: score DOM nodes with boosted trees, then decode the best selection."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from payloom.arrays import RaggedArray, mix64
from payloom.llm.documents import sample_by_hash
from payloom.llm.dom import DomNodes
from payloom.llm.node_trees import NodeTrees
from payloom.llm.page_examples import generate_synthetic_examples
from payloom.llm.texts import iter_text_blocks
from payloom.scratch import materialize
from payloom.tasks import Batches, map_batches, prepare_workers


@dataclass(frozen=True)
class ExtractorSettings:
    """Training settings. The trees are fitted on at most ``max_nodes`` labelled nodes.

    Without labels, examples are synthesised from ``max_pages`` pages and ``layouts`` layouts.
    """

    trees: int = 40
    depth: int = 6
    learning_rate: float = 0.35
    max_nodes: int = 60_000
    max_pages: int = 200
    layouts: int = 1000


@dataclass(frozen=True)
class MainTextExtractor:
    """Extracts main text using the predicted log odds that a node is or contains article text."""

    trees: NodeTrees

    @classmethod
    def fit(
        cls, examples: DataFrame, settings: ExtractorSettings = ExtractorSettings()
    ) -> Self:
        """Train on pages (``html``) labelled with their article text blocks (``main_blocks``)."""
        nodes = materialize(
            _build_labelled_nodes(examples.select("html", "main_blocks"))
        )
        sample = (
            sample_by_hash(nodes, settings.max_nodes, "node").toArrow().sort_by("node")
        )
        num_features = DomNodes.parse([None]).features().shape[1]
        features = RaggedArray.from_binary(
            sample["features"], np.float32
        ).values.reshape(-1, num_features)
        labels = sample["label"].to_numpy()
        return cls(
            NodeTrees.fit(
                features, labels, settings.trees, settings.depth, settings.learning_rate
            )
        )

    @classmethod
    def fit_unlabelled(
        cls, pages: DataFrame, settings: ExtractorSettings = ExtractorSettings()
    ) -> Self:
        """Train on synthetic examples generated from unlabelled ``html``; see ``page_examples``."""
        utf8_pages = pages.select(make_valid_utf8("html").alias("html"))
        return cls.fit(
            generate_synthetic_examples(
                utf8_pages, settings.max_pages, settings.layouts
            ),
            settings,
        )

    def text(self, spark: SparkSession, html: Column) -> Column:
        """Extract the main text of each complete page, independently of all other pages.

        Character references are decoded, whitespace within a block is collapsed, and the selected
        blocks are joined with spaces in document order. A page that is null, empty or has no
        article yields an empty string. Malformed HTML is parsed much as a browser would parse it.
        """
        prepare_workers(spark)

        def main_text(pages: pa.Array) -> pa.Array:
            blocks = iter_text_blocks([pa.record_batch({"html": pages})], "html", 2**20)
            texts = [
                text
                for block in blocks
                for text in self._extract(block["html"].to_pylist())
            ]
            return pa.array(texts, pa.string())

        return arrow_udf(main_text, "string")(make_valid_utf8(html))

    def _extract(self, pages: list[str | None]) -> list[str]:
        nodes = DomNodes.parse(pages)
        keep_mask = decode_kept_nodes(
            nodes, self.trees.logits(nodes.features())
        ) & nodes.marked("text")
        blocks = [[] for _ in pages]
        for node, page in zip(
            np.flatnonzero(keep_mask).tolist(), nodes.pages[keep_mask].tolist()
        ):
            blocks[page].append(nodes.texts[node])
        return list(map(" ".join, blocks))


def decode_kept_nodes(nodes: DomNodes, logits: np.ndarray) -> np.ndarray:
    """Return the most likely node mask in which no kept node has a dropped ancestor.

    Bottom-up, a node's gain is its log odds plus the positive gains of its children. Top-down,
    a node is kept if its gain is positive and its parent is kept.
    """
    gains = logits.copy()
    for level in reversed(nodes.levels):
        np.add.at(gains, nodes.parents[level], np.maximum(gains[level], 0))
    return ~nodes.path_maxima(gains <= 0)


def _build_labelled_nodes(examples: DataFrame) -> DataFrame:
    def featurize(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches, "html"):
            pages = block["html"].fill_null("").to_pylist()
            nodes = DomNodes.parse(pages)
            main_blocks = [
                set(blocks or ()) - {""} for blocks in block["main_blocks"].to_pylist()
            ]
            is_main = np.array(
                [t in main_blocks[page] for t, page in zip(nodes.texts, nodes.pages)]
            )
            page_hashes = np.array(
                [xxhash.xxh3_64_intdigest(page.encode()) for page in pages], np.uint64
            )
            positions = (
                np.arange(len(is_main)) - np.flatnonzero(nodes.depths == 0)[nodes.pages]
            )
            rows = nodes.features()
            features = RaggedArray(
                rows.reshape(-1), np.arange(len(rows) + 1) * rows.shape[1]
            )
            yield pa.record_batch(
                {
                    "node": (page_hashes[nodes.pages] + mix64(positions)).view(
                        np.int64
                    ),
                    "features": features.to_binary(),
                    "label": np.sign(nodes.subtree_sums(is_main)),
                }
            )

    return map_batches(
        examples, featurize, "node bigint, features binary, label double"
    )
