"""Exact frequent sequential pattern mining over shoppers' visits.

Patterns grow by one item per pass, and only candidates whose subsequences are all frequent are
counted (Srikant and Agrawal, "Mining Sequential Patterns", 1996). Visits are sorted once, by
shopper and time, into equally sized range partitions, and each pass broadcasts its candidates to
them. A shopper's history never has to fit in one row or task: a history that spans partitions is
matched in segments (:mod:`.histories`).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from lendcart.operators.mining.histories import SequencePatterns, chain, is_full_match
from lendcart.operators.mining.itemsets import min_support_count
from lendcart.plans.bounded import create_local_df, map_slices
from lendcart.plans.reuse import materialize, store

# Maximum number of patterns sent to each task at once. More require extra passes over the visits.
MAX_BROADCAST_PATTERNS = 300_000

COUNTS_SCHEMA = "number bigint, freq bigint"


def frequent_sequences(
    baskets: DataFrame,
    shopper_col: str,
    time_col: str,
    min_support: float,
    max_items: int,
) -> DataFrame:
    """Return each ``pattern`` that meets ``min_support``, with its ``freq`` and ``support``.

    A pattern is a list of two or more sorted itemsets with at most ``max_items`` items in total.
    Its support is the fraction of shoppers whose visits contain its itemsets in order, at strictly
    increasing times and with any gaps. Baskets with the same shopper and time form one visit.
    Baskets with a null shopper or time are dropped, but a shopper with only empty baskets still
    counts towards the total.
    """
    valid = (
        baskets.select(shopper_col, time_col, "items")
        .toDF("shopper", "time", "items")
        .dropna()
    )
    n_shoppers = valid.select("shopper").distinct().count()
    is_frequent = F.col("freq") >= min_support_count(min_support, n_shoppers)
    sales = valid.select("shopper", "time", F.explode("items").alias("item"))
    item_counts = sales.groupBy("item").agg(F.count_distinct("shopper").alias("freq"))
    frequent_items = store(item_counts.where(is_frequent))
    visits = sales.join(frequent_items, "item", "left_semi").groupBy("shopper", "time")
    visits = materialize(
        visits.agg(F.collect_set("item").alias("items")).sort("shopper", "time")
    )

    levels = [frequent_items.selectExpr("array(array(item)) AS pattern", "freq")]
    while len(levels) < max_items and not levels[-1].isEmpty():
        candidates = _generate_candidates(levels[-1])
        if len(levels) + 1 == max_items:
            candidates = candidates.where("size(pattern) > 1")
        levels.append(store(_count_candidates(visits, candidates).where(is_frequent)))
    patterns = reduce(DataFrame.unionByName, levels).where("size(pattern) > 1")
    return patterns.withColumn("support", F.col("freq") / n_shoppers)


def _generate_candidates(frequent: DataFrame) -> DataFrame:
    """Extend the patterns by one item, pruning candidates that have an infrequent subsequence."""
    last_set = F.element_at("pattern", -1)
    last_item = F.element_at(last_set, -1)
    item = F.col("item")
    prefixes = frequent.select(
        "pattern", _drop_item(F.size("pattern") - 1, last_item).alias("stem")
    )
    extension_items = prefixes.select("stem", last_item.alias("item")).distinct()
    in_new_visit = F.array_append("pattern", F.array(item))
    earlier_sets = F.slice("pattern", 1, F.size("pattern") - 1)
    in_last_visit = F.array_append(earlier_sets, F.array_append(last_set, item))
    extensions = F.array_compact(
        F.array(in_new_visit, F.when(item > last_item, in_last_visit))
    )
    return (
        prefixes.join(extension_items, "stem")
        .select(F.explode(extensions).alias("pattern"))
        .select("pattern", F.posexplode("pattern").alias("visit", "items"))
        .withColumn("item", F.explode("items"))
        .select("pattern", _drop_item(F.col("visit"), item).alias("part"))
        .join(frequent.selectExpr("pattern AS part"), "part", "left_semi")
        .groupBy("pattern")
        .count()
        .where("count = size(flatten(pattern))")
        .select("pattern")
    )


def _drop_item(index: Column, item: Column) -> Column:
    """Remove ``item`` from the itemset at ``index`` in ``pattern`` and drop empty itemsets."""
    itemsets = F.transform(
        "pattern",
        lambda items, i: F.when(i == index, F.array_remove(items, item)).otherwise(
            items
        ),
    )
    return F.filter(itemsets, lambda items: F.size(items) > 0)


def _count_candidates(visits: DataFrame, candidates: DataFrame) -> DataFrame:
    indexed = store(candidates.withColumn("number", F.monotonically_increasing_id()))
    slice_counts = map_slices(
        indexed, MAX_BROADCAST_PATTERNS, partial(_count_slice, visits)
    )
    counts = (
        reduce(DataFrame.union, slice_counts)
        .groupBy("number")
        .agg(F.sum("freq").alias("freq"))
    )
    return indexed.join(counts, "number").drop("number")


def _count_slice(visits: DataFrame, _: int, listed: pa.Table) -> DataFrame:
    """Return partial counts ``(number, freq)`` that sum to each pattern's shopper count."""
    if not len(listed):
        return create_local_df(visits.sparkSession, [], COUNTS_SCHEMA)
    pattern_ids = listed["number"].to_numpy()
    scan_schema = visits.drop("items").schema.toNullable()
    scan_schema = (
        scan_schema.add("summary", "binary").add("number", "long").add("freq", "long")
    )
    arrow_schema = to_arrow_schema(scan_schema)

    def to_counts_table(freq: np.ndarray) -> pa.Table:
        return pa.table({"number": pattern_ids, "freq": freq.astype(np.int64)}).filter(
            freq > 0
        )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freq, segments = _scan_range(
            SequencePatterns(listed["pattern"].combine_chunks()), batches
        )
        if segments:
            rows = [
                {**segment, "summary": segment["summary"].tobytes()}
                for segment in segments
            ]
            tables = [pa.Table.from_pylist(rows, arrow_schema), to_counts_table(freq)]
            yield from pa.concat_tables(tables, promote_options="default").to_batches()

    def merge_segments(segments: pa.Table) -> pa.Table:
        ordered = segments.sort_by("time")["summary"]
        summaries = (
            np.frombuffer(s.as_py(), np.uint8).reshape(len(pattern_ids), -1)
            for s in ordered
        )
        return to_counts_table(is_full_match(reduce(chain, summaries)))

    scan_results = store(visits.mapInArrow(scan_partition, scan_schema))
    boundary_segments = scan_results.where("summary IS NOT NULL").groupBy("shopper")
    interior_counts = scan_results.where("summary IS NULL").select("number", "freq")
    return interior_counts.union(
        boundary_segments.applyInArrow(merge_segments, COUNTS_SCHEMA)
    )


def _scan_range(
    patterns: SequencePatterns, batches: Iterator[pa.RecordBatch]
) -> tuple[np.ndarray, list[dict]]:
    """Count matches in a partition's interior histories and summarize its boundary segments."""
    freq, segments = 0, []
    for chunk in (chunk for batch in batches for chunk in patterns.parts(batch)):
        offsets = np.append(0, pc.run_end_encode(chunk["shopper"]).run_ends)
        interior_counts, summaries = patterns.match(chunk["items"], offsets)
        freq += interior_counts
        for start, summary in zip((0, offsets[-2]), summaries):
            shopper, time = (chunk[name][start].as_py() for name in ("shopper", "time"))
            if segments and segments[-1]["shopper"] == shopper:
                segments[-1]["summary"] = chain(segments[-1]["summary"], summary)
                continue
            if len(segments) == 2:
                freq += is_full_match(segments.pop()["summary"])
            segments.append({"shopper": shopper, "time": time, "summary": summary})
    return freq, segments
