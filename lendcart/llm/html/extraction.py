"""Extract the main text from web pages, removing boilerplate such as menus, ads and comments.

Boosted trees predict the log-odds that each DOM node's subtree contains main text. Independent
per-node predictions can conflict, for example by keeping a paragraph inside a dropped sidebar.
Decoding therefore finds the most likely labelling of the whole tree in which every kept node has a
kept parent. Extraction runs within each partition and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendcart.llm.expressions import column, valid_utf8_or_empty
from lendcart.llm.frames import bounded_sample
from lendcart.llm.html.boosting import BoostedTrees, BoostingConfig, fit_trees
from lendcart.llm.html.dom import DomForest
from lendcart.llm.html.features import node_features
from lendcart.llm.html.layouts import SyntheticPageBuilder
from lendcart.llm.text import Columns, map_texts

MAX_TRAINING_PAGES = 3000
MAX_TRAINING_CHARS = 16 << 20
PARSE_BATCH_BYTES = 1 << 20


def extract_main_text(
    pages: DataFrame,
    model: BoostedTrees,
    keep_cols: Iterable[str] = ("page_id", "url"),
    html_col: str = "html",
) -> DataFrame:
    """Return ``keep_cols`` and the extracted main ``text`` for each row.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. A single ``<br>`` counts as whitespace; two end a block.

    Null pages, empty pages and pages without main text yield an empty string. Each row is parsed
    independently and in full, regardless of length, depth or malformed markup. Nodes are dropped on
    a tie. Nulls in ``keep_cols`` are preserved, other columns are ignored, and empty input returns
    no rows.
    """

    def extract_batch(html_batch: pa.Array) -> Columns:
        forest = DomForest(html_batch.to_pylist())
        is_main = decode(forest, model.log_odds(node_features(forest))) & forest.has(
            "text"
        )
        blocks = [[] for _ in forest.roots]
        for node in np.flatnonzero(is_main).tolist():
            blocks[forest.pages[node]].append(forest.texts[node])
        return {"text": pa.array(map("\n".join, blocks), pa.string())}

    html_df = pages.select(
        *map(column, keep_cols), valid_utf8_or_empty(html_col).alias("text")
    )
    return map_texts(html_df, extract_batch, "text string", PARSE_BATCH_BYTES)


def decode(forest: DomForest, log_odds: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes total log-odds while including each kept node's parent."""
    gains = log_odds.tolist()
    parents = forest.parents.tolist()
    for node in reversed(range(len(gains))):
        if gains[node] > 0 and parents[node] != node:
            gains[parents[node]] += gains[node]
    return forest.above(np.array(gains) <= 0) == 0


def fit_extractor(
    labelled_pages: DataFrame,
    config: BoostingConfig = BoostingConfig(),
    max_pages: int = MAX_TRAINING_PAGES,
    max_chars: int = MAX_TRAINING_CHARS,
) -> BoostedTrees:
    """Train the extractor on ``(html, main_text)`` rows, where ``main_text`` has one block per line.

    Samples at most ``max_pages`` pages and stops adding pages once their HTML totals ``max_chars``.
    Rows with nulls are dropped. Raises ``ValueError`` if no rows remain.
    """
    sample = bounded_sample(
        labelled_pages.select("html", "main_text").dropna(), max_pages, "html"
    )
    preceding_chars = F.expr(
        "sum(length(html)) OVER (ORDER BY xxhash64(html)) - length(html)"
    )
    rows = (
        sample.withColumn("before", preceding_chars)
        .filter(F.col("before") < max_chars)
        .collect()
    )
    if not rows:
        raise ValueError("There are no labelled pages to learn from.")
    forest = DomForest(row.html for row in rows)
    main_blocks = [set(row.main_text.split("\n")) - {""} for row in rows]
    is_main = [
        text in main_blocks[page]
        for page, text in zip(forest.pages.tolist(), forest.texts)
    ]
    return fit_trees(node_features(forest), forest.below(is_main) > 0, config)


def generate_synthetic_pages(
    spark: SparkSession, n_pages: int = MAX_TRAINING_PAGES, seed: int = 0
) -> DataFrame:
    """Generate ``n_pages`` labelled pages with varied layouts for :func:`fit_extractor`."""

    def generate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [
                SyntheticPageBuilder(page_seed) for page_seed in batch["id"].to_pylist()
            ]
            columns = {
                "html": [p.html for p in pages],
                "main_text": [p.main_text for p in pages],
            }
            yield pa.record_batch(columns)

    return spark.range(seed, seed + n_pages).mapInArrow(
        generate_batches, "html string, main_text string"
    )
