"""Build baskets from text lines, point-of-sale scans and order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lendcart.functions.items import distinct_items, format_itemset, split_line
from lendcart.plans.bounded import collect_bounded

# An item code must be a valid token in a basket line: non-empty, no space, tab or line break.
ITEM_CODE_PATTERN = r"\A[^ \t\r\n]+\z"

# Cleaned baskets never contain the empty string, so it can be added to each as a sentinel.
EVERY_BASKET = ""

MAX_ITEM_CATALOG_SIZE = 512


def split_baskets(df: DataFrame, col: str = "value", dedupe: bool = False) -> DataFrame:
    """Split each line into ``items`` without cleaning; extra spaces produce the item ``''``.

    Null lines are dropped. With ``dedupe``, only the first occurrence of each item is kept.
    """
    items = split_line(F.col(col))
    lines = df.filter(F.col(col).isNotNull())
    return lines.withColumn("items", F.array_distinct(items) if dedupe else items)


def clean_baskets(df: DataFrame, col: str = "value") -> DataFrame:
    """Add the distinct, non-empty ``items`` of each line. Null lines are dropped."""
    return df.filter(F.col(col).isNotNull()).withColumn(
        "items", distinct_items(F.col(col))
    )


def has_duplicate_items() -> Column:
    """Return whether a basket contains duplicate items."""
    return F.size("items") > F.size(F.array_distinct("items"))


def require_distinct_items(baskets: DataFrame) -> DataFrame:
    """Add a lazy check that fails the job when it reads a basket with duplicate items."""
    message = F.concat(F.lit("A basket repeats an item: "), F.array_join("items", " "))
    validated = F.when(has_duplicate_items(), F.raise_error(message)).otherwise(
        F.col("items")
    )
    return baskets.withColumn("items", F.coalesce(validated, F.array()))


def summarize_duplicate_items(baskets: DataFrame, id_col: str) -> DataFrame:
    """Return the size and most frequent item (smallest on ties) of each basket with duplicates."""
    item_counts = (
        baskets.filter(has_duplicate_items())
        .select(id_col, F.explode("items").alias("item"))
        .groupBy(id_col, "item")
        .agg(F.count("*").alias("copies"))
    )
    return item_counts.groupBy(id_col).agg(
        F.expr("int(sum(copies)) AS n_items"),
        F.expr("int(count(*)) AS n_distinct"),
        F.expr("min_by(item, (-copies, item)) AS repeated_item"),
        F.expr("int(max(copies)) AS n_copies"),
    )


def group_into_baskets(
    df: DataFrame, id_col: str, item_col: str, assortment: DataFrame | None = None
) -> DataFrame:
    """Build one basket of distinct, non-null ``items`` per id, deduplicating before the shuffle.

    For low-cardinality items such as product types, pass as ``assortment`` a catalog whose
    ``item_col`` lists all of them, up to ``MAX_ITEM_CATALOG_SIZE``. Baskets are then aggregated as
    bitmasks, several times faster than as strings, and an item not in the catalog fails the job.
    """
    item_rows = df.filter(F.col(item_col).isNotNull())
    if assortment is None:
        return item_rows.groupBy(id_col).agg(F.collect_set(item_col).alias("items"))
    catalog_rows = collect_bounded(
        assortment.select(item_col).dropna().distinct(), "items", MAX_ITEM_CATALOG_SIZE
    )
    item_names = [name for (name,) in catalog_rows]
    item = F.col(item_col)
    unknown_item_error = F.raise_error(
        F.concat(F.lit("Not in the assortment: "), item.cast("string"))
    )
    position = F.array_position(F.lit(item_names), item).cast("int")
    bit_index = F.when(position > 0, position - 1).otherwise(unknown_item_error)
    encoded = item_rows.select(id_col, bit_index.alias("_n"))
    masks = [
        F.expr(
            f"bit_or(if(_n DIV 64 = {word}, shiftleft(1L, _n % 64), 0L)) AS _mask{word}"
        )
        for word in range(len(item_names) // 64 + 1)
    ]
    decoded_items = [
        F.when(
            F.expr(f"getbit(_mask{n // 64}, {n % 64}) = 1"), F.lit([name])
        ).otherwise(F.array())
        for n, name in enumerate(item_names)
    ]
    items = F.concat(
        F.array().cast(ArrayType(df.schema[item_col].dataType)), *decoded_items
    )
    return encoded.groupBy(id_col).agg(*masks).select(id_col, items.alias("items"))


def is_valid_scan() -> Column:
    """Return whether a scan has a quantity and a valid item code. Never null."""
    item = F.coalesce("item", F.lit(""))
    return F.col("quantity").isNotNull() & item.rlike(ITEM_CODE_PATTERN)


def filter_valid_scans(scans: DataFrame) -> DataFrame:
    """Return the valid scans, with only the columns needed to determine receipt contents."""
    return scans.filter(is_valid_scan()).select(
        "scan_id", "receipt_id", "item", "quantity"
    )


def net_quantities(scans: DataFrame) -> DataFrame:
    """Sum ``quantity`` per receipt and item, net of voids. Scans must already be deduplicated."""
    return scans.groupBy("receipt_id", "item").agg(F.sum("quantity").alias("quantity"))


def build_receipt_lines(scans: DataFrame) -> DataFrame:
    """Build one basket ``line`` for each receipt that is non-empty after applying voids."""
    purchased_items = net_quantities(filter_valid_scans(scans).distinct()).filter(
        "quantity > 0"
    )
    return group_into_baskets(purchased_items, "receipt_id", "item").select(
        "receipt_id",
        F.size("items").alias("n_items"),
        format_itemset("items").alias("line"),
    )
