"""Extract the main text of web pages with a tree-structured graphical model.

Every block element and text block of a page is boilerplate, content, or a wrapper around the content. Learned
potentials link each node's state to its own features and to its parent's state. Belief propagation over the tree
gives each text block's exact probability of being content. Extraction does not require a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proofmill.kernels.html_tree import PageParser, parse_html
from proofmill.llm.batches import (
    sizes_to_offsets,
    map_slices,
    broadcast_model,
    apply_text_kernel,
    sanitize_text,
)
from proofmill.llm.page_layouts import practice_page
from proofmill.llm.page_outline import NUM_FEATURES, Featurizer, Node, build_outline
from proofmill.llm.tree_model import Forest, TreeModel

BOILERPLATE, WRAPPER, CONTENT = STATES = range(3)

_PLAIN_KINDS = {"text", "title", "heading", "prose", "list", "item"}
_TREE_SCHEMA = pa.schema({"nodes": pa.int32(), "tree": pa.binary()})


@dataclass(frozen=True)
class ExtractorSettings:
    """Training set size: `practice_pages` synthetic pages, plus at most `labelled_pages` of up to `page_chars` each."""

    labelled_pages: int = 150
    page_chars: int = 200_000
    practice_pages: int = 3000


def _sample_pages(pages: DataFrame, settings: ExtractorSettings) -> DataFrame:
    html_hash = F.xxhash64("html")
    is_sampled = (
        F.pmod(html_hash, F.lit(max(pages.count(), 1))) < 4 * settings.labelled_pages
    )
    return (
        pages.filter(is_sampled & (F.length("html") <= settings.page_chars))
        .orderBy(html_hash)
        .limit(settings.labelled_pages)
    )


def pseudo_label_pages(
    pages: DataFrame,
    settings: ExtractorSettings = ExtractorSettings(),
    parser: PageParser | None = None,
) -> DataFrame:
    """Return `html` and `text` for the pages in a bounded sample with unambiguous markup: one prose-only article."""

    def label_by_markup(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [
                _extract_unambiguous_text(build_outline(parse_html(html, parser)))
                for html in htmls.to_pylist()
            ],
            pa.string(),
        )

    sample = _sample_pages(pages.select(sanitize_text("html").alias("html")), settings)
    return sample.withColumn(
        "text", apply_text_kernel(label_by_markup, "string", sample.html)
    ).dropna()


def _extract_unambiguous_text(nodes: list[Node]) -> str | None:
    article_indices = [
        index for index, node in enumerate(nodes) if node.kind == "article"
    ]
    if len(article_indices) != 1:
        return None
    subtree = set(article_indices)
    for index, node in enumerate(nodes):
        if node.parent in subtree:
            subtree.add(index)
    article, *descendants = (nodes[index] for index in sorted(subtree))
    is_plain = all(
        child.kind in _PLAIN_KINDS
        and not child.named_for
        and 2 * child.linked <= child.chars
        for child in descendants
    )
    has_title = any(child.kind == "title" for child in descendants)
    return (
        "\n".join(child.text for child in descendants if child.text)
        if is_plain and has_title and article.chars
        else None
    )


def _label_nodes(nodes: list[Node], text: str) -> np.ndarray | None:
    """Derive each node's state from the page's main text. Return None if the text does not match the page's blocks."""
    lines = set(text.split("\n")) - {""}
    content_counts = [int(node.text in lines) for node in nodes]
    if (
        "\n".join(
            node.text for node, is_content in zip(nodes, content_counts) if is_content
        )
        != text
    ):
        return None
    for index in range(len(nodes) - 1, 0, -1):
        content_counts[nodes[index].parent] += content_counts[index]
    states = np.where(content_counts, CONTENT, BOILERPLATE)
    containers = (
        index for index, node in enumerate(nodes) if node.kind not in _PLAIN_KINDS
    )
    common_ancestors = [
        index for index in containers if 0 < content_counts[index] == content_counts[0]
    ]
    states[common_ancestors[:-1]] = WRAPPER
    return states


def fit_extractor(
    labelled: DataFrame,
    settings: ExtractorSettings = ExtractorSettings(),
    parser: PageParser | None = None,
) -> TreeModel:
    """Train on synthetic pages and a bounded sample of `html` labelled with its main `text`, one block per line.

    Rows whose text is null or does not match the page's blocks are skipped. The input may be empty.
    """

    def generate_synthetic_pages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for seeds in batches:
            yield pa.record_batch(
                list(zip(*map(practice_page, seeds["id"].to_pylist()))),
                ["html", "text"],
            )

    def label_nodes(batch: pa.RecordBatch) -> pa.RecordBatch:
        featurizer, trees = Featurizer(), []
        for html, text in zip(*batch.to_pydict().values()):
            nodes = build_outline(parse_html(html, parser))
            if (states := _label_nodes(nodes, text)) is not None:
                forest = featurizer.forest(nodes)
                trees.append(
                    np.column_stack(
                        (states, forest.parents, forest.depths, forest.features)
                    ).astype(np.int32)
                )
        return pa.record_batch(
            [[len(tree) for tree in trees], [tree.tobytes() for tree in trees]],
            schema=_TREE_SCHEMA,
        )

    sampled_pages = _sample_pages(
        labelled.select(sanitize_text("html").alias("html"), "text").dropna(), settings
    )
    synthetic_pages = labelled.sparkSession.range(settings.practice_pages).mapInArrow(
        generate_synthetic_pages, "html string, text string"
    )
    rows = sorted(
        map_slices(
            sampled_pages.union(synthetic_pages),
            label_nodes,
            "nodes int, tree binary",
            sized_by="html",
        ).collect()
    )
    trees = [np.frombuffer(row.tree, np.int32).reshape(row.nodes, -1) for row in rows]
    forests = [Forest(tree[:, 1], tree[:, 2], tree[:, 3:]) for tree in trees]
    return TreeModel.fit(
        forests, [tree[:, 0] for tree in trees], NUM_FEATURES, len(STATES)
    )


def extract_main_text(
    pages: DataFrame, model: TreeModel, parser: PageParser | None = None
) -> DataFrame:
    """Add `text`, the content blocks of the full `html` in document order, one per line, and its length `n_chars`.

    Character references are decoded, and whitespace within a block is collapsed to one space. A page that is null,
    empty or has no content gives an empty string. Rows are processed independently: duplicates are preserved, and empty
    input gives empty output. Existing `text` and `n_chars` columns are overwritten; all other columns are preserved.
    """
    model_broadcast = broadcast_model(pages.sparkSession, model)

    def extract(htmls: pa.Array) -> pa.Array:
        featurizer = Featurizer()
        outlines = [
            build_outline(parse_html(html, parser)) for html in htmls.to_pylist()
        ]
        marginals, _ = model_broadcast.value.marginals(
            Forest.joining([featurizer.forest(nodes) for nodes in outlines])
        )
        content_masks = np.split(
            marginals[:, CONTENT] >= 0.5,
            sizes_to_offsets([len(nodes) for nodes in outlines])[1:-1],
        )
        blocks = (
            (node.text for node, is_content in zip(*page) if is_content and node.text)
            for page in zip(outlines, content_masks)
        )
        return pa.array(["\n".join(texts) for texts in blocks], pa.string())

    return pages.withColumn(
        "text", apply_text_kernel(extract, "string", sanitize_text("html"))
    ).withColumn("n_chars", F.length("text").cast("long"))
