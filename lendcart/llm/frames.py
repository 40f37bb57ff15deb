"""DataFrame sampling, lookup and filter helpers with bounded data size per node."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendcart.llm.expressions import column, row_key, text_or_empty
from lendcart.plans.reuse import store

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_FILE_BYTES = 16 << 20
MIN_ROWS_PER_SALT = 128
SIEVE_WORDS = 1 << 20

# With as many keys as bits, the Bloom filter still rejects over a third of non-matching rows.
MAX_SIEVED_KEYS = 64 * SIEVE_WORDS

_SAMPLE_HASH_RANGE = 1 << 52


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest ``keys`` hashes, regardless of partitioning.

    Rows are prefiltered by hash, so only about twice ``max_rows`` are sorted.
    """
    key_hash = F.pmod(F.xxhash64(*keys), F.lit(_SAMPLE_HASH_RANGE))
    fraction = min(1.0, 2 * max_rows / max(df.count(), 1))
    return (
        df.filter(key_hash < int(fraction * _SAMPLE_HASH_RANGE))
        .orderBy(key_hash, *df.columns)
        .limit(max_rows)
    )


def get_rows_per_salt(spark: SparkSession, n_rows: int, most: int) -> int:
    """Return how many rows of a hot key may share a salt value when ``n_rows`` are shuffled.

    Targets half of an average partition, capped at ``most``, to avoid straggler tasks.
    """
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(max(n_rows // (2 * n_partitions), MIN_ROWS_PER_SALT), most)


def join_lookup(df: DataFrame, key: Column, table: DataFrame, how: str) -> DataFrame:
    """Left, semi or anti join ``df`` to ``table``, matching ``key`` to the table's first column.

    The table is materialized, and broadcast if it is small. Otherwise a Bloom filter is built from
    its keys, and only the rows that pass it are shuffled. Falls back to a regular join when there
    are so many keys that the filter would reject too few rows to justify a second scan.
    """
    key_col = "key".rjust(max(map(len, df.columns + table.columns)) + 1, "_")
    table = store(table.withColumnRenamed(table.columns[0], key_col))
    file_stats = table.groupBy("_metadata.file_path", "_metadata.file_size").count()
    n_bytes, n_keys = (
        n or 0 for n in file_stats.agg(F.sum("file_size"), F.sum("count")).first()
    )

    def join_on_key(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right, key == F.col(key_col), how).drop(key_col)

    if n_bytes <= MAX_BROADCAST_FILE_BYTES and n_keys <= MAX_BROADCAST_ROWS:
        return join_on_key(df, F.broadcast(table))
    if n_keys > MAX_SIEVED_KEYS:
        return join_on_key(df, table)
    bloom_filter = store(_build_bloom_filter(table, F.xxhash64(key_col)))
    probed, might_match = _probe_bloom_filter(df, F.xxhash64(key), bloom_filter)
    candidates, unmatched = (
        probed.filter(cond).select(*map(column, df.columns))
        for cond in (might_match, ~might_match)
    )
    return join_on_key(candidates, table).union(join_on_key(unmatched, table.limit(0)))


def bloom_prefilter(df: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Drop most rows whose 64-bit hash ``key`` is not in ``wanted``, ahead of an exact join.

    The Bloom filter has at most ``SIEVE_WORDS`` words, so it can always be broadcast. Rows with a
    matching or null key are never dropped; saturation only raises the false positive rate.
    """
    probed, might_match = _probe_bloom_filter(
        df, F.col(key), _build_bloom_filter(wanted, F.col(key))
    )
    return probed.filter(F.isnull(key) | might_match).select(df.columns)


def semi_join(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` is in the single-column DataFrame ``keys``."""
    return join_lookup(df, key, keys, "left_semi")


def anti_join(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` is not in the single-column DataFrame ``keys``."""
    return join_lookup(df, key, keys, "left_anti")


def with_texts(
    wanted: DataFrame, docs: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Add ``text`` to ``wanted``, which must be unique on ``row``, using :func:`join_lookup`."""
    texts = docs.select(
        row_key(id_col, text_col).alias("row"), text_or_empty(text_col).alias("text")
    )
    matched_texts = semi_join(texts, F.col("row"), wanted.select("row")).dropDuplicates(
        ["row"]
    )
    return matched_texts.join(wanted, "row")


def _build_bloom_filter(wanted: DataFrame, key_hash: Column) -> DataFrame:
    word_idx, bit_mask = _bloom_position(key_hash)
    return wanted.groupBy(word_idx.alias("word")).agg(F.bit_or(bit_mask).alias("bits"))


def _probe_bloom_filter(
    df: DataFrame, key_hash: Column, bloom_filter: DataFrame
) -> tuple[DataFrame, Column]:
    """Return the rows joined to their Bloom filter word, and a predicate that tests their bit."""
    prefix = "_" * max(map(len, df.columns))
    word_col, bits_col = names = f"{prefix}word", f"{prefix}bits"
    word_idx, bit_mask = _bloom_position(key_hash)
    probed = df.join(
        F.broadcast(bloom_filter.toDF(*names)), word_idx == F.col(word_col), "left"
    )
    return probed, F.coalesce(bit_mask.bitwiseAND(F.col(bits_col)), F.lit(0)) != 0


def _bloom_position(key_hash: Column) -> tuple[Column, Column]:
    shift = F.pmod(key_hash, F.lit(64)).cast("int")
    word_idx = F.pmod(F.shiftright(key_hash, 6), F.lit(SIEVE_WORDS))
    return word_idx, F.call_function("shiftleft", F.lit(1).cast("long"), shift)
