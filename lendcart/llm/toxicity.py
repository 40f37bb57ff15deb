"""Score toxicity with sparse logistic regression over hashed word n-grams and skip-grams.

The model is trained with :mod:`lendcart.llm.ftrl` on a bounded sample of labelled texts. Its L1
penalty leaves a few thousand of four million weights nonzero, and these are serialized with the
scoring tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendcart.llm.arrays import (
    GOLDEN_RATIO,
    run_start_mask,
    hash_spans,
    mix64,
    concat_ranges,
    find_runs,
)
from lendcart.llm.expressions import column, valid_utf8_or_empty
from lendcart.llm.frames import bounded_sample
from lendcart.llm.ftrl import FtrlProximal, sigmoid
from lendcart.llm.text import Columns, Words, chunks, limit_arrow_batch_size, map_texts

SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Spaces, quotes and dashes from Latin-1 and the Unicode General Punctuation block.
UNICODE_SEPARATOR_PATTERN = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}]"

# Each feature combines a word with the words at these distances after it.
NGRAMS = ((), (1,))
SKIP_GRAMS = ((2,),)

# Word prefixes of these byte lengths act as stems, to catch unseen variants of a known insult.
# One variant of a stem may be coincidence but several are not, so the first few each get a feature.
STEM_BYTES = (4, 5, 6, 7)
STEM_FORMS = 3

# Single-word features hash into the lower half of the feature space, the rest into the upper half.
N_HASH_BUCKETS = 1 << 21
INTERCEPT_INDEX = 2 * N_HASH_BUCKETS
N_FEATURES = INTERCEPT_INDEX + 1


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Hyperparameters and sampling limits for training the model.

    Training uses at most ``max_examples`` labelled texts, sampled by a hash of their ids, and
    stops adding texts once their total feature count reaches ``max_features`` (four bytes each).
    Multi-word features are sparser and more numerous, so they are scaled by ``phrase_weight``.
    """

    max_examples: int = 20_000
    max_features: int = 30_000_000
    epochs: int = 8
    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.1
    phrase_weight: float = 0.25
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model holding the nonzero ``weights`` and their feature indices (``coordinates``)."""

    coordinates: np.ndarray
    weights: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a toxicity classifier, using texts labelled 1 as the positive class.

    Null ids and labels are dropped. An id with conflicting labels is treated as toxic, and an id
    with multiple texts is used once. With no training examples, every text scores 0.5.
    """
    valid_labels = labels.select(
        column(id_col).alias("id"), column(label_col).cast("int").alias("label")
    )
    valid_labels = (
        valid_labels.dropna()
        .groupBy("id")
        .agg(F.bool_or(F.col("label") == 1).alias("label"))
    )
    sampled_labels = bounded_sample(valid_labels, config.max_examples, "id")
    examples = (
        docs.select(
            column(id_col).alias("id"), valid_utf8_or_empty(text_col).alias("text")
        )
        .join(F.broadcast(sampled_labels), "id")
        .groupBy(F.xxhash64("id").alias("draw"), "label")
        .agg(F.min("text").alias("text"))
    )

    def featurize(texts: pa.Array) -> Columns:
        text_idx, feature_idx = _extract_features(texts)
        offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1)).astype(np.int32)
        return {
            "features": pa.ListArray.from_arrays(offsets, feature_idx.astype(np.int32))
        }

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _learn(list(_read_examples(batches, config.max_features)), config)
        feature_idx = np.flatnonzero(weights)
        yield pa.record_batch(
            {"coordinate": feature_idx, "weight": weights[feature_idx]}
        )

    featurized = map_texts(examples, featurize, "features array<int>")
    sorted_examples = featurized.repartition(1).sortWithinPartitions("draw")
    coefficients = sorted_examples.mapInArrow(
        train, "coordinate long, weight float"
    ).toArrow()
    return ToxicityModel(
        coefficients["coordinate"].to_numpy(), coefficients["weight"].to_numpy()
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and ``score``, the probability that its text as a whole is toxic.

    The score depends only on the text, which is never truncated. Null and empty texts are scored
    by the intercept alone. Duplicate rows and null ids are scored like any other row. Other
    columns are ignored, and empty input returns no rows.
    """

    @F.arrow_udf("double")
    def predict_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros(N_FEATURES, np.float32)
        weights[model.coordinates] = model.weights
        for texts in batches:
            margins = [np.zeros(0)]
            for chunk in chunks([pa.record_batch({"text": texts})]):
                text_idx, feature_idx = _extract_features(chunk["text"])
                margins.append(np.bincount(text_idx, weights[feature_idx]))
            yield pa.array(sigmoid(np.concatenate(margins)))

    score = predict_toxicity(valid_utf8_or_empty(text_col)).alias("score")
    return limit_arrow_batch_size(docs).select(column(id_col), score)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (text index, feature index) pairs, with an intercept per text."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), UNICODE_SEPARATOR_PATTERN, " "
    )
    words = Words(normalized, separators=SEPARATORS)
    hashes = words.hashes()
    remaining = words.remaining()
    keys = [np.arange(len(texts)) << 32 | INTERCEPT_INDEX, *_stem_keys(words, hashes)]
    for distances in NGRAMS + SKIP_GRAMS:
        starts = np.flatnonzero(remaining > max(distances, default=0))
        ngram_hashes = hashes[starts]
        for distance in distances:
            ngram_hashes = mix64(
                ngram_hashes * GOLDEN_RATIO
                + hashes[starts + distance]
                + np.uint64(distance)
            )
        keys.append(
            words.owners[starts] << 32
            | _to_feature_indices(ngram_hashes) + N_HASH_BUCKETS * bool(distances)
        )
    keys = np.sort(np.concatenate(keys))
    keys = keys[run_start_mask(keys)]
    return keys >> 32, keys & 0xFFFFFFFF


def _stem_keys(words: Words, hashes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield ``text_idx << 32 | feature_idx`` keys for the first few variants of each stem."""
    _, distinct_idx = np.unique(hashes ^ mix64(words.owners), return_index=True)
    for stem_size in STEM_BYTES:
        word_idx = distinct_idx[words.sizes[distinct_idx] > stem_size]
        stem_hashes = hash_spans(
            words.data, words.starts[word_idx], np.full(len(word_idx), stem_size)
        )
        keys = np.sort(words.owners[word_idx] << 32 | stem_hashes.astype(np.uint32))
        variant_rank = np.minimum(concat_ranges(0, find_runs(keys)[1]), STEM_FORMS - 1)
        yield keys >> 32 << 32 | _to_feature_indices(
            mix64(variant_rank << 32 | keys & 0xFFFFFFFF)
        )


def _to_feature_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(N_HASH_BUCKETS - 1)).astype(np.int64)


def _read_examples(
    batches: Iterable[pa.RecordBatch], max_features: int
) -> Iterator[tuple[np.ndarray, bool]]:
    feature_count = 0
    for batch in batches:
        for features, label in zip(batch["features"], batch["label"].to_pylist()):
            if feature_count < max_features:
                feature_count += len(features)
                yield features.values.to_numpy(), label


def _learn(
    examples: list[tuple[np.ndarray, bool]], config: ToxicityTrainingConfig
) -> np.ndarray:
    feature_values = _compute_log_count_ratios(examples)
    feature_values[N_HASH_BUCKETS:INTERCEPT_INDEX] *= config.phrase_weight
    # Drop zero-valued features, since their gradient is always zero.
    examples = [
        (features[feature_values[features] > 0], label) for features, label in examples
    ]
    optimizer = FtrlProximal(
        N_FEATURES, config.alpha, config.beta, config.l1, config.l2
    )
    rng = np.random.default_rng(config.seed)
    for _ in range(config.epochs):
        for index in rng.permutation(len(examples)):
            features, label = examples[index]
            optimizer.learn(features, feature_values[features], float(label))
    return optimizer.weights() * feature_values


def _compute_log_count_ratios(
    examples: list[tuple[np.ndarray, bool]], prior: float = 4.0
) -> np.ndarray:
    """Compute the smoothed log ratio of each feature's frequency in toxic versus clean texts.

    Using these as feature values lets a few insults outweigh thousands of neutral words (Wang and
    Manning, "Baselines and Bigrams", 2012). Neutral words get 0, so padding cannot hide an insult.
    """
    clean_counts, toxic_counts = counts = np.zeros((2, N_FEATURES), np.float32)
    for features, label in examples:
        counts[int(label), features] += 1
    toxic_share = (toxic_counts.sum() + 1) / (counts.sum() + 2)
    log_ratios = np.maximum(
        np.log(
            (toxic_counts / toxic_share + prior)
            / (clean_counts / (1 - toxic_share) + prior)
        ),
        0,
    )
    log_ratios[INTERCEPT_INDEX] = prior
    return log_ratios
