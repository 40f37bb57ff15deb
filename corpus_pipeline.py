"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the previous stage's full output. All but the last preserve the ``documents`` schema.

Columns pass through regardless of name, including null values. The first stage drops null and
empty texts, and the second drops duplicate rows. Texts are never truncated, and empty input
produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendcart.llm.decontamination import drop_contaminated
from lendcart.llm.jaccard_join import drop_near_duplicates
from lendcart.llm.markov import fit_randomness_model, generate_labelled_strings
from lendcart.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from lendcart.llm.quality import filter_by_quality
from lendcart.llm.queries import packing_layout
from lendcart.llm.secrets import redact_secrets
from lendcart.llm.stages import run_stages
from lendcart.plans.workspace import new_work_folder
from lendcart.session import build_session
from lendcart.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive or symbol-heavy."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram or an entire item with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No documents are dropped."""
    redacted_df = redact_secrets(
        docs, fit_randomness_model(generate_labelled_strings(docs))
    )
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a sequence of at most 2048 tokens."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each output to the shared work directory."""
    *_, layout_df = run_stages(
        spark, STAGES, sf_dir, new_work_folder(spark, "pipeline")
    ).values()
    return layout_df


def export(spark: SparkSession, sf_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Run the pipeline with a final stage that packs token ids into the ``sequences`` table.

    Returns each stage's output table, stored under ``out_dir``. Rerun to resume an interrupted job.
    """

    def build_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        return assemble_sequences(pack_pieces(tokenize_and_split(docs)))

    return run_stages(
        spark, [*STAGES[:-1], ("sequences", build_sequences)], sf_dir, out_dir
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Convert a corpus into training sequences and print each stage's row count."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="folder for the stages' tables; reuse it to resume")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)
    for name, stage_df in export(
        build_session(args.master), args.data, args.out
    ).items():
        print(f"{name:20}{stage_df.count():16,}")


if __name__ == "__main__":
    main()
