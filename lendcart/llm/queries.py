"""Queries that run each corpus operator on its full input table with production settings.

The data directory holds ``documents`` (doc_id, text), ``pages`` (page_id, url, html), ``benchmark``
(item_id, text) and ``labels`` (doc_id, toxic). Long outputs are reported as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendcart.llm.decontamination import find_contamination
from lendcart.llm.html.extraction import (
    generate_synthetic_pages,
    extract_main_text,
    fit_extractor,
)
from lendcart.llm.jaccard_join import find_duplicate_clusters
from lendcart.llm.language_model import fit_language_model, score_texts
from lendcart.llm.markov import fit_randomness_model, generate_labelled_strings
from lendcart.llm.packing import tokenize_and_split, pack_pieces
from lendcart.llm.quality import assess_quality
from lendcart.llm.secrets import CANDIDATE_PATTERN, KNOWN_PATTERNS, find_secrets
from lendcart.llm.suffix_dedup import PASSAGE_WORDS, remove_duplicate_substrings
from lendcart.llm.toxicity import fit_toxicity, score_toxicity
from lendcart.llm.url_rules import ALLOW, BLOCK, apply_url_rules
from lendcart.plans.bounded import create_local_df
from lendcart.sources.tables import read_table

TOXICITY_THRESHOLD = 0.3

URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position in 2048-token sequences and the CRC-32 of its token ids."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Pack the documents, replacing each piece's token ids with a checksum."""
    return pack_pieces(
        tokenize_and_split(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of known kinds.

    Spans cover the whole match, so an assignment's span starts at its keyword.
    """
    docs = read_table(spark, data_dir, "documents")

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.concat_ws(",", parts)

    def count_secrets(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda span: span.kind == kind)).cast("long")

    known_spans = F.filter("secrets", lambda span: span.kind != CANDIDATE_PATTERN.kind)
    return find_secrets(
        docs, fit_randomness_model(generate_labelled_strings(docs)), whole_matches=True
    ).select(
        "doc_id",
        *(count_secrets(rule.kind).alias(f"n_{rule.kind}") for rule in KNOWN_PATTERNS),
        F.sha2(format_spans(known_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, repetition coverage and quality filter result."""
    return assess_quality(read_table(spark, data_dir, "documents"))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, training on synthetic pages since the input has no labels."""
    model = fit_extractor(generate_synthetic_pages(spark))
    articles = extract_main_text(read_table(spark, data_dir, "pages"), model)
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_holdout(folds=4)
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select("doc_id", is_held_out, "score", predicted)


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out a seventh of them from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_holdout(folds=7)
    scored = score_texts(docs, fit_language_model(docs.filter(~is_held_out)))
    return scored.select("doc_id", is_held_out, *scored.columns[1:])


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in ``URL_RULES``, and verdict."""
    rules = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    items = F.concat_ws(",", F.sort_array(F.col("item_ids").cast("array<string>")))
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and degree at 0.8 Jaccard similarity of 5-word shingles."""
    return find_duplicate_clusters(read_table(spark, data_dir, "documents"))


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 400-byte substrings and hash the remaining text.

    ``n_repeat_words`` counts words in repeated 50-word passages, even those too short to remove.
    """
    docs = read_table(spark, data_dir, "documents")
    n_repeat_words = F.aggregate(
        "passages", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return remove_duplicate_substrings(docs, passage_words=PASSAGE_WORDS).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        n_repeat_words.alias("n_repeat_words"),
    )


QUERIES = (
    best_fit_packing,
    secret_scan,
    quality_rules,
    html_extraction,
    toxicity,
    lm_scoring,
    url_filter,
    decontamination,
    jaccard_join,
    suffix_dedup,
)


def _is_holdout(folds: int) -> Column:
    """Flag rows whose id string has a CRC-32 of 2 modulo ``folds``. Null ids are not held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % folds)
        .eqNullSafe(2)
        .alias("held_out")
    )
