"""Extract the main text of web pages by classifying their text blocks.

A page is flattened into blocks. A decision tree then classifies each block by its word count and link
density, those of its two neighbours (the shallow features of Kohlschütter, Fankhauser and Nejdl,
2010), its heading level and its page region. Only parsing runs in a Python UDF; features, prediction
and concatenation are column expressions over the page's array of blocks, so no shuffle is needed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.batches import make_text_udf
from feedmart.llm.decision_tree import Tree, classify, fit_tree
from feedmart.llm.frames import sanitize_text, unique_column_name
from feedmart.llm.html_blocks import text_blocks
from feedmart.llm.page_layouts import LAYOUTS
from feedmart.operators.frames import create_local_df

BLOCK_SEPARATOR = "\n\n"
MAX_TRAINING_BLOCKS = 20_000

_BLOCK_METRICS = ("words", "linked_words", "heading", "zone")
_BLOCKS_TYPE = pa.list_(
    pa.struct({"text": pa.string(), **dict.fromkeys(_BLOCK_METRICS, pa.int32())})
)


def extract_main_text(pages_df: DataFrame, tree: Tree) -> DataFrame:
    """Add a `text` column holding the blocks of each page's `html` that `tree` classifies as main text.

    Blocks are concatenated in page order, separated by a blank line. Null or empty HTML, or a page with
    no such block, yields an empty string. Malformed markup is parsed on a best-effort basis, and long
    pages are not truncated. Duplicate rows get identical results, and empty input returns no rows.
    """
    blocks_col = unique_column_name(pages_df, "blocks")
    blocks = F.col(blocks_col)
    main_blocks = F.filter(
        blocks, lambda _, index: classify(tree, _block_features(blocks, index))
    )
    return (
        pages_df.withColumn(blocks_col, _parse_blocks())
        .withColumn("text", F.array_join(main_blocks["text"], BLOCK_SEPARATOR))
        .drop(blocks_col)
    )


def train_block_classifier(
    labelled_df: DataFrame,
    max_blocks: int = MAX_TRAINING_BLOCKS,
    max_depth: int = 8,
    min_samples_leaf: int = 2,
) -> Tree:
    """Train a tree for `extract_main_text` on the output of `layout_examples` or `label_blocks`.

    At most `max_blocks` blocks are sampled by hash. With no training data, the tree keeps every block.
    """
    blocks = F.col("blocks")

    def build_example(block: Column, index: Column) -> Column:
        features = F.array(*_block_features(blocks, index))
        return F.struct(
            F.xxhash64(block, features).alias("lot"),
            features.alias("features"),
            block["is_main"],
        )

    rows = (
        labelled_df.select(F.inline(F.transform(blocks, build_example)))
        .orderBy("lot")
        .limit(max_blocks)
        .collect()
    )
    features = np.array([row.features for row in rows])
    labels = np.array([row.is_main for row in rows], bool)
    return fit_tree(features, labels, max_depth, min_samples_leaf)


def layout_examples(spark: SparkSession) -> DataFrame:
    """Return the small built-in training set of labelled blocks, one row per page."""
    metric_fields = ", ".join(f"{name}: int" for name in _BLOCK_METRICS)
    schema = f"blocks array<struct<text: string, {metric_fields}, is_main: boolean>>"
    return create_local_df(
        spark, [[list(blocks)] for blocks in LAYOUTS.values()], schema
    )


def label_blocks(pages_df: DataFrame) -> DataFrame:
    """Build a training set like `layout_examples` from pages with ground-truth main `text`."""
    parsed_df = pages_df.select(
        _parse_blocks().alias("blocks"),
        F.split(sanitize_text(), BLOCK_SEPARATOR).alias("main"),
    )
    labelled_blocks = F.transform(
        "blocks",
        lambda block: block.withField(
            "is_main", F.array_contains("main", block["text"])
        ),
    )
    return parsed_df.select(labelled_blocks.alias("blocks"))


def _parse_blocks() -> Column:
    return make_text_udf(text_blocks, _BLOCKS_TYPE)(sanitize_text("html"))


def _block_features(blocks: Column, index: Column) -> list[Column]:
    """Return zone and heading level, then word count and link density of the current, previous and next block."""
    features = [blocks[index]["zone"], blocks[index]["heading"]]
    for block in (F.get(blocks, index + offset) for offset in (0, -1, 1)):
        features += [block["words"], block["linked_words"] / block["words"]]
    return [F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features]
