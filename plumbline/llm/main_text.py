"""Extract the main text of web pages by classifying their text blocks.

Each page is split into :mod:`text blocks <plumbline.llm.html_blocks>`. Body text tends to appear in
consecutive long blocks with few links, so a decision tree classifies each block by the word count
and link density of the block and its neighbours (Kohlschuetter et al., "Boilerplate Detection using
Shallow Text Features", 2010). Ads and user comments can look just like the article on these
features, so the tree also uses the page region inferred from the markup.

Extraction needs no shuffle. Only the HTML parsing runs in Python; the features and the tree are
Spark expressions over each page's array of blocks.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.csv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from plumbline.functions.text import unique_column_name
from plumbline.llm.batches import bytes_udf
from plumbline.llm.html_blocks import BLOCK, Region, text_blocks
from plumbline.llm.trees import Tree, predict, fit_tree


def extract_main_text(
    pages: DataFrame, tree: Tree, html_col: str = "html"
) -> DataFrame:
    """Add or replace a ``text`` column with the blocks classified as main text, joined by spaces in page order.

    Character references are decoded and whitespace is collapsed to single spaces. Malformed HTML is
    parsed on a best-effort basis. Null or empty pages, and pages without main text, give an empty
    string. Duplicate rows are preserved, and empty input gives empty output.
    """
    temp_col = unique_column_name("_blocks", pages.columns)
    blocks = col(temp_col)
    main_blocks = F.filter(
        blocks, lambda _, position: predict(tree, _block_features(blocks, position))
    )
    return (
        pages.withColumn(temp_col, _blocks(pages, html_col))
        .withColumn("text", array_join(main_blocks.text, " "))
        .drop(temp_col)
    )


def extract_block_table(
    pages: DataFrame, id_col: str = "page_id", html_col: str = "html"
) -> DataFrame:
    """Return one row per block, with its ``page`` and ``position``. Add ``is_main`` labels to train on your own pages."""
    exploded = posexplode(_blocks(pages, html_col)).alias("position", "block")
    return pages.select(col(id_col).alias("page"), exploded).select(
        "page", "position", "block.*"
    )


def train_classifier(
    labelled_blocks: DataFrame,
    max_blocks: int = 100_000,
    max_depth: int = 5,
    min_leaf: int = 4,
) -> Tree:
    """Fit a decision tree on :func:`extract_block_table` output with a boolean ``is_main`` label.

    At most ``max_blocks`` blocks are sampled, by page hash. Blocks with a null label only contribute
    features to their neighbours. With no labels, the tree classifies every block as main text.
    """
    block = struct(
        "position", *(field.name for field in BLOCK if field.name != "text"), "is_main"
    )
    pages = labelled_blocks.groupBy("page").agg(
        sort_array(collect_list(block)).alias("blocks")
    )
    examples = pages.select(
        "page", "blocks", posexplode("blocks.is_main").alias("position", "is_main")
    )
    features = _block_features(col("blocks"), col("position"))
    examples = examples.select(
        xxhash64("page").alias("page"),
        "position",
        "is_main",
        array(*features.values()).alias("x"),
    )
    sample = examples.dropna().orderBy("page", "position").take(max_blocks)
    feature_matrix = np.array([row.x for row in sample])
    labels = np.array([row.is_main for row in sample], bool)
    return fit_tree(list(features), feature_matrix, labels, max_depth, min_leaf)


def common_layouts(spark: SparkSession) -> DataFrame:
    """Load a small, hand-written table of labelled blocks modelled on common page layouts.

    Each layout appears twice: once with its markup-derived regions, and once as if its tags and classes gave no hints.
    """
    layouts = spark.createDataFrame(
        pyarrow.csv.read_csv(Path(__file__).with_name("common_layouts.csv"))
    )
    region_codes = create_map(
        *(
            lit(part)
            for region in Region
            for part in (region.name.lower(), region.value)
        )
    )
    unmarked_cols = {
        "page": concat("page", lit(", unmarked")),
        "region": lit(Region.OPEN.value),
    }
    return layouts.withColumn("region", region_codes[col("region")]).union(
        layouts.withColumns(unmarked_cols)
    )


def _blocks(pages: DataFrame, html_col: str) -> Column:
    return bytes_udf(pages.sparkSession, text_blocks, pa.list_(BLOCK))(html_col)


def _block_features(blocks: Column, position: Column) -> dict[str, Column]:
    """Build the feature columns for the block at ``position``. Features of missing neighbours default to 0."""
    prev_block, block, next_block = (
        get(blocks, position + offset) for offset in (-1, 0, 1)
    )
    features = {
        "region": block.region,
        "words": block.words,
        "link_density": block.link_density,
        "words_before": prev_block.words,
        "link_density_before": prev_block.link_density,
        "words_after": next_block.words,
        "link_density_after": next_block.link_density,
        "in_body": block.in_body,
        "is_prose": block.is_prose,
    }
    return {
        name: coalesce(value.cast("double"), lit(0.0))
        for name, value in features.items()
    }
