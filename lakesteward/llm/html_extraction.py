"""Main text extraction from web pages, classifying blocks with a tree-structured graphical model.

Labelled pages have ``html`` and ``text`` columns, where ``text`` is the main text with blank lines
between blocks. Tasks convert them to feature trees and the model is fitted on a bounded sample.
For inference, each task runs message passing over whole batches of pages.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import compress, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length

from lakesteward.llm.page_features import (
    FEATURE_BUCKETS,
    PROSE_TAGS,
    extract_node_features,
)
from lakesteward.llm.page_layouts import generate_synthetic_page
from lakesteward.llm.page_tree import Node, parse_page
from lakesteward.llm.rows import bounded_sample, wrap_rows, unwrap_rows, utf8
from lakesteward.llm.tasks import (
    map_partitions,
    map_texts,
    materialize_and_clean_shuffle,
)
from lakesteward.llm.texts import Texts
from lakesteward.llm.tree_model import TREE_SCHEMA, Forest, TreeModel
from lakesteward.sources.dataset import create_literal_df

# These limits cap the training data collected to the driver. Extraction has no page size limit.
MAX_TRAINING_PAGES = 1000
MAX_TRAINING_PAGE_BYTES = 100_000

BLOCK_SEPARATOR = "\n\n"


def fit_extractor(
    labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> TreeModel:
    """Train on a sample of at most ``max_pages`` labelled pages. At least one is required."""
    sample_df = bounded_sample(
        labelled_pages.filter(_is_small_page()).select("html", "text"), max_pages
    )
    schema = f"{TREE_SCHEMA}, states array<int>"
    pages = sample_df.select(utf8("html").alias("html"), utf8("text").alias("text"))
    trees = map_partitions(pages, _build_labelled_trees, schema).toArrow()
    if not trees.num_rows:
        raise ValueError("There is no labelled page to learn from")
    states = pc.list_flatten(trees["states"]).to_numpy()
    return TreeModel.fit(Forest(trees), states, FEATURE_BUCKETS)


def bootstrap_labels(
    pages: DataFrame, n_sampled: int = 200, n_synthetic: int = 600
) -> DataFrame:
    """Generate labelled training pages for an unlabelled crawl.

    Combines sampled pages that have unambiguous markup (a single ``article`` containing only plain
    prose) with synthetic pages in other common layouts.
    """
    sample_df = bounded_sample(pages.select("html"), n_sampled).filter(_is_small_page())
    article_text = map_texts(_extract_article_texts, "string", "html").alias("text")
    labelled_df = materialize_and_clean_shuffle(
        sample_df.select("html", article_text)
    ).filter(col("text") != "")
    synthetic_pages = map(generate_synthetic_page, range(n_synthetic))
    return labelled_df.unionByName(
        create_literal_df(
            pages.sparkSession, synthetic_pages, "html string, text string"
        )
    )


def extract_main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Add a ``text`` column with all ``html`` blocks whose content probability exceeds 0.5.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in page order with blank lines. Pages that are null, empty or have no content produce an empty
    string. Unclosed and unmatched tags are tolerated.
    """
    text = map_texts(partial(_predict_main_texts, model), "string", "html")
    return unwrap_rows(wrap_rows(pages, text=text), text=col("text"))


def _is_small_page() -> Column:
    return octet_length("html") <= MAX_TRAINING_PAGE_BYTES


def _parse_pages(pages: Texts) -> list[list[Node]]:
    return [parse_page(html.decode(errors="replace")) for html in pages]


def _trees_to_columns(trees: list[list[Node]]) -> dict[str, list]:
    text_lengths = [sum(len(node.text) for node in nodes) or 1 for nodes in trees]
    return {
        "parents": [[node.parent for node in nodes] for nodes in trees],
        "depths": [[node.depth for node in nodes] for nodes in trees],
        "shares": [
            [len(node.text) / n for node in nodes]
            for nodes, n in zip(trees, text_lengths)
        ],
        "features": [extract_node_features(nodes) for nodes in trees],
    }


def _join_text_blocks(nodes: Iterable[Node]) -> str:
    return BLOCK_SEPARATOR.join(node.text for node in nodes if node.text)


def _predict_main_texts(model: TreeModel, pages: Texts) -> list[str]:
    trees = _parse_pages(pages)
    marginals = model.content_marginals(Forest(pa.table(_trees_to_columns(trees))))
    is_content = iter((marginals > 0.5).tolist())
    return [
        _join_text_blocks(compress(nodes, islice(is_content, len(nodes))))
        for nodes in trees
    ]


def _build_labelled_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        trees = _parse_pages(Texts.of(batch["html"]))
        target_texts = (
            text.decode(errors="replace") for text in Texts.of(batch["text"])
        )
        yield [
            *_trees_to_columns(trees).values(),
            list(map(_label_nodes, trees, target_texts)),
        ]


def _label_nodes(nodes: list[Node], main_text: str) -> list[int]:
    blocks = {" ".join(block.split()) for block in main_text.split(BLOCK_SEPARATOR)} - {
        ""
    }
    states = [int(node.text in blocks) for node in nodes]
    for index in range(len(nodes) - 1, 0, -1):
        states[nodes[index].parent] |= states[index]
    return states


def _extract_article_texts(pages: Texts) -> list[str]:
    texts = []
    for nodes in _parse_pages(pages):
        is_in_article = [False]
        for node in nodes[1:]:
            is_in_article.append(node.tag == "article" or is_in_article[node.parent])
        article_nodes = list(compress(nodes, is_in_article))
        is_plain_prose = all(
            n.text or (n.tag in PROSE_TAGS and not n.names) for n in article_nodes[1:]
        )
        texts.append(_join_text_blocks(article_nodes) if is_plain_prose else "")
    return texts
