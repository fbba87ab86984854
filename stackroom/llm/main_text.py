"""Extract article text from web pages with a decision tree over text blocks.

The features are the word count and link density of a block and its two neighbours, plus the block's zone and kind
from the markup. The tree is trained on a small labelled table and compiled to a column expression, so extraction
filters each page's blocks without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stackroom.llm.html_blocks import UNMARKED, extract_page_blocks
from stackroom.scratch import Workspace

# Feature expressions for `block`, at index `i` of a page's `blocks`. Out-of-range neighbours are treated as empty.
FEATURES = (
    "block.words",
    "block.link_density",
    "coalesce(get(blocks, i - 1).words, 0)",
    "coalesce(get(blocks, i - 1).link_density, 0)",
    "coalesce(get(blocks, i + 1).words, 0)",
    "coalesce(get(blocks, i + 1).link_density, 0)",
    "block.zone",
    "best_zone - block.zone",
    "int(block.kind = 'title')",
    "int(block.kind = 'heading')",
    "int(block.kind = 'paragraph')",
    "int(block.kind = 'other')",
)
_BEST_ZONE = f"greatest(array_max(blocks.zone), {UNMARKED}) AS best_zone"


@dataclass(frozen=True)
class BlockTree:
    """A trained decision tree, stored as a SQL predicate over `FEATURES` that is true for article blocks."""

    condition: str


def train_block_tree(labelled_pages: DataFrame, max_depth: int = 7) -> BlockTree:
    """Train on pages with `blocks` from `extract_page_blocks` and a `labels` array that is true for article blocks.

    Unlabelled blocks are ignored. Raises `ValueError` if no block has a label.
    """
    blocks = labelled_pages.selectExpr(
        "blocks", "labels", _BEST_ZONE, "posexplode(blocks) AS (i, block)"
    )
    features = array_to_vector(
        F.array(*(F.expr(feature).cast("double") for feature in FEATURES))
    )
    examples = blocks.select(
        features.alias("features"), F.get("labels", "i").cast("double").alias("label")
    )
    with Workspace(labelled_pages.sparkSession) as workspace:
        # Use a single partition so that the tree's split candidates do not depend on the input partitioning.
        examples = workspace.cache(examples.filter("label IS NOT NULL").coalesce(1))
        if examples.isEmpty():
            raise ValueError("no block has a label")
        path = workspace.new_path()
        DecisionTreeClassifier(
            maxDepth=max_depth, maxBins=128, minInstancesPerNode=10, seed=0
        ).fit(examples).save(path)
        nodes = labelled_pages.sparkSession.read.parquet(f"{path}/data").collect()
    return BlockTree(_tree_to_sql({node.id: node for node in nodes}, 0))


def extract_main_text(pages: DataFrame, tree: BlockTree) -> DataFrame:
    """Return each page's `page_id`, `url` and article `text`, with one block per line in page order.

    Character references are decoded, and whitespace within a block collapses to a single space. The text is empty
    for null or empty pages and for pages without an article. Every row is kept, regardless of its id.
    """
    block_texts = f"filter(blocks, (block, i) -> {tree.condition}).text"
    text_expr = f"transform(array(best_zone), best_zone -> array_join({block_texts}, '\\n'))[0] AS text"
    return (
        extract_page_blocks(pages)
        .selectExpr("*", _BEST_ZONE)
        .selectExpr("page_id", "url", text_expr)
    )


def _tree_to_sql(nodes: Mapping[int, Row], node_id: int) -> str:
    node = nodes[node_id]
    if node.leftChild < 0:
        return "true" if node.prediction else "false"
    condition = f"{FEATURES[node.split.featureIndex]} <= {node.split.leftCategoriesOrThreshold[0]}D"
    return f"IF({condition}, {_tree_to_sql(nodes, node.leftChild)}, {_tree_to_sql(nodes, node.rightChild)})"
