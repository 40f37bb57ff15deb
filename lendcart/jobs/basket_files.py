"""Produce basket text files that the mining job can read in strict mode."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendcart.operators.mining.baskets import (
    has_duplicate_items,
    is_valid_scan,
    build_receipt_lines,
    summarize_duplicate_items,
    split_baskets,
)
from lendcart.plans.parallel import run_concurrently
from lendcart.plans.reuse import materialize, store
from lendcart.sources.text import write_lines


def validate_basket_lines(lines_df: DataFrame, out_dir: str) -> DataFrame:
    """Write valid lines to ``baskets`` and invalid lines, unchanged, to ``quarantine``.

    A line is quarantined if it contains duplicate items, or a line break that would split it into
    two baskets in a text file. Returns a summary of the duplicate items in each affected line.
    """
    baskets_df = split_baskets(lines_df, "line")
    is_invalid = (
        has_duplicate_items()
        | F.col("line").contains("\n")
        | F.col("line").contains("\r")
    )
    quarantined_df, _ = run_concurrently(
        lines_df.sparkSession,
        [
            partial(
                store,
                baskets_df.filter(is_invalid).drop("items"),
                f"{out_dir}/quarantine",
            ),
            partial(
                write_lines,
                baskets_df.filter(~is_invalid),
                "line",
                f"{out_dir}/baskets",
            ),
        ],
    )
    return summarize_duplicate_items(split_baskets(quarantined_df, "line"), "line_id")


def export_receipts(scans_df: DataFrame, out_dir: str) -> DataFrame:
    """Write one line per receipt to ``baskets`` and the invalid scans to ``quarantine``.

    Returns the lines with their receipt ids, which the text files omit.
    """
    receipts_df, _ = run_concurrently(
        scans_df.sparkSession,
        [
            partial(materialize, build_receipt_lines(scans_df)),
            partial(
                store,
                scans_df.filter(~is_valid_scan()).distinct(),
                f"{out_dir}/quarantine",
            ),
        ],
    )
    write_lines(receipts_df, "line", f"{out_dir}/baskets")
    return receipts_df
