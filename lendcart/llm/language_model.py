"""Train a recurrent language model on a full corpus and score texts without truncation.

The network (:mod:`lendcart.llm.gru`) predicts symbols. Each symbol's probability is split among
its tokens using their exact counts (:mod:`lendcart.llm.vocabulary`), so every word gets a score.

Training runs for one epoch. Texts are encoded as symbols and hash-partitioned into phases and
equal-sized shards. Each shard trains from the current parameters, and Spark averages the results
weighted by token count. Every shard is therefore representative of the corpus, even if the input
is sorted by source, and the model does not depend on the input partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendcart.llm.arrays import to_binary_array
from lendcart.llm.expressions import column, text_or_empty
from lendcart.llm.gru import Network, log_likelihoods, train
from lendcart.llm.text import Columns, map_texts, to_utf8_buffers
from lendcart.llm.vocabulary import (
    BLOCK_BYTES,
    Vocabulary,
    build_vocabulary,
    count_tokens,
    tokenize,
)
from lendcart.plans.reuse import store

LEARNING_RATES = (0.03, 0.02, 0.008)
MAX_VOCABULARY_WORDS = 1 << 18
SHARD_TOKENS = 2_000_000


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, its vocabulary and the token counts of the full training corpus."""

    network: Network
    parameters: np.ndarray
    vocabulary: Vocabulary
    counts: DataFrame


def fit_language_model(
    docs: DataFrame,
    network: Network = Network(),
    rates: Sequence[float] = LEARNING_RATES,
    max_listed_words: int = MAX_VOCABULARY_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LanguageModel:
    """Count all tokens and train on all texts, with one phase per learning rate.

    Counts for up to ``max_listed_words`` words are serialized with each task; the rest are looked
    up with a join. Null texts are treated as empty, duplicates are counted every time, and empty
    input returns an untrained model.
    """
    text = text_or_empty(text_col)
    texts = docs.select(
        F.xxhash64(column(id_col), text).alias("draw"), text.alias("text")
    )
    counts = store(count_tokens(texts))
    vocabulary = build_vocabulary(counts, network.symbols, max_listed_words)
    parameters = network.initial(vocabulary.masses)
    for phase, learning_rate in enumerate(rates):
        encoded = _encode_texts(
            texts.filter(F.pmod("draw", F.lit(len(rates))) == phase), vocabulary
        )
        n_shards = vocabulary.total // (len(rates) * SHARD_TOKENS) + 1
        parameters = _train_and_average(
            encoded, n_shards, network, parameters, learning_rate
        )
    return LanguageModel(network, parameters, vocabulary, counts)


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_tokens``, ``n_known``, ``train_tokens`` and two log10 probabilities.

    ``score`` comes from the model, with the hidden state carried across the entire text.
    ``base_score`` is a unigram baseline that gives each token the probability
    ``(count + 1) / (total + distinct + 1)``, using training counts. ``n_known`` counts the tokens
    seen in training. A null or empty text has only the end-of-text token. Duplicate rows are scored
    independently, other columns are ignored, and empty input returns no rows.
    """
    network = model.network
    parameters = model.parameters
    vocabulary = model.vocabulary

    def score_batch(batch: pa.Array) -> Columns:
        words, codes, offsets = tokenize(batch)
        symbols, counts = vocabulary.look_up(words)

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(word_values[codes], offsets[:-1])

        rare_indices = np.flatnonzero((counts < 0)[codes])
        rare_offsets = np.searchsorted(rare_indices, offsets).astype(np.int32)
        symbol_log_probs = log_likelihoods(
            network, parameters, symbols[codes]
        ) / math.log(10)
        return {
            "n_tokens": np.diff(offsets),
            "known": sum_per_text((counts > 0).astype(np.int64)),
            "log_counts": sum_per_text(np.log10(np.maximum(counts, 0) + 1)),
            "log_shares": symbol_log_probs
            - sum_per_text(np.log10(vocabulary.masses)[symbols]),
            "rare": pa.ListArray.from_arrays(
                rare_offsets, words.take(codes[rare_indices])
            ),
        }

    texts = docs.select(
        column(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    schema = "n_tokens long, known long, log_counts double, log_shares double, rare array<binary>"
    scored = map_texts(texts, score_batch, schema, BLOCK_BYTES)
    scored = store(scored.withColumn("row", F.monotonically_increasing_id()))
    rare_word_stats = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(model.counts, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("more_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("more"),
        )
    )
    log_counts = F.col("log_counts") + F.coalesce("more", F.lit(0.0))
    log_total = math.log10(vocabulary.total + vocabulary.size + 1)
    return scored.join(rare_word_stats, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("log_shares")).alias("score"),
    )


def _encode_texts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``text`` with a binary ``symbols`` column, using two bytes per symbol."""

    def encode_batch(batch: pa.Array) -> Columns:
        words, codes, offsets = tokenize(batch)
        symbols = vocabulary.look_up(words)[0][codes]
        return {"symbols": to_binary_array(symbols.view(np.uint8), 2 * offsets)}

    return map_texts(texts, encode_batch, "symbols binary", BLOCK_BYTES)


def _train_and_average(
    encoded: DataFrame,
    n_shards: int,
    network: Network,
    parameters: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    def train_shard(shard: pa.Table) -> pa.Table:
        symbols, _ = to_utf8_buffers(shard.sort_by("draw")["symbols"].combine_chunks())
        new_params, n_tokens = train(
            network, parameters, [symbols.view(np.uint16)], learning_rate
        )
        index = np.arange(len(new_params))
        weight = np.full(len(new_params), float(n_tokens))
        return pa.table({"index": index, "value": new_params, "weight": weight})

    shards = encoded.groupBy(F.pmod(F.xxhash64("draw"), F.lit(n_shards)))
    shard_params = shards.applyInArrow(
        train_shard, "index long, value float, weight double"
    )
    weighted_mean = F.sum(F.col("value") * F.col("weight")) / F.sum("weight")
    averaged = (
        shard_params.groupBy("index")
        .agg(weighted_mean.cast("float").alias("value"))
        .toArrow()
    )
    return (
        averaged.sort_by("index")["value"].to_numpy() if len(averaged) else parameters
    )
