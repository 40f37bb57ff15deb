"""Write the ``risky`` and ``notRisky`` loan id lists used by the lending desks."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendcart.operators.evaluation import deduplicate_scores
from lendcart.operators.reporting import (
    NOT_RISKY_LIST,
    RISKY_LIST,
    ids_by_class,
    risk_list,
)
from lendcart.plans.bounded import collect_bounded, create_local_df
from lendcart.plans.parallel import run_concurrently
from lendcart.plans.workspace import new_work_folder
from lendcart.sources import files
from lendcart.sources.id_lists import read_ids, write_ids

LISTS = (RISKY_LIST, NOT_RISKY_LIST)

# Control characters and space (0x00-0x20).
PADDING_CHARS = "".join(map(chr, range(0x21)))


def fail_if_lists_exist(spark: SparkSession, out_dirs: Iterable[str]) -> None:
    """Fail fast if any risk list already exists, to avoid writing only one of the two."""
    for path in (f"{out_dir}/{name}" for out_dir in out_dirs for name in LISTS):
        if files.exists(spark, path):
            raise FileExistsError(f"{path} already exists.")


def write_risk_lists(
    rows: DataFrame, folder: str, overwrite: bool = False, single_file: bool = True
) -> None:
    """Write each row's ``loan_id`` to the list specified by its ``risk_list`` column."""
    mode = "overwrite" if overwrite else "errorifexists"
    ids_by_path = {
        f"{folder}/{name}": ids_by_class(rows, name, by="risk_list") for name in LISTS
    }
    writes = [
        partial(write_ids, df, path, mode, single_file)
        for path, df in ids_by_path.items()
    ]
    run_concurrently(rows.sparkSession, writes)


def export_model_lists(
    scores_df: DataFrame,
    out_dir: str,
    risky_value: int,
    overwrite: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Write each model's predicted lists under ``model=<name>`` and return the written rows.

    Ids are trimmed, and skipped if empty after trimming. A loan that was scored twice
    is listed twice.
    """
    spark = scores_df.sparkSession
    models = [
        row.model_name
        for row in collect_bounded(scores_df.select("model_name").distinct(), "models")
    ]
    if not models:
        return create_local_df(
            spark, [], "model_name string, risk_list string, loan_id string"
        )
    model_dirs = [f"{out_dir}/model={quote(model, safe='')}" for model in models]
    if not overwrite:
        fail_if_lists_exist(spark, model_dirs)

    classified_df = scores_df.withColumns(
        {
            "model_number": F.array_position(F.lit(models), F.col("model_name")),
            "risk_list": risk_list(F.col("prediction"), risky_value),
            "loan_id": F.btrim("loan_id", F.lit(PADDING_CHARS)),
        }
    ).filter("risk_list IS NOT NULL AND loan_id <> ''")
    entries_df = deduplicate_scores(
        classified_df, "loan_id", "model_number", "risk_list"
    )
    # Stage the data partitioned by model and list, so each write scans only its own partition.
    staging_dir = new_work_folder(spark, "lists")
    entries_df = entries_df.drop("score_id", "model_name")
    entries_df.write.partitionBy("model_number", "risk_list").parquet(staging_dir)
    staged_df = spark.read.schema(entries_df.schema).parquet(staging_dir)

    def write_model_lists(model_number: int, folder: str) -> None:
        model_df = staged_df.filter(F.col("model_number") == model_number)
        write_risk_lists(model_df, folder, overwrite, single_file)

    run_concurrently(
        spark, [partial(write_model_lists, *args) for args in enumerate(model_dirs, 1)]
    )

    written_df = read_ids(
        spark, [f"{folder}/{name}" for folder in model_dirs for name in LISTS]
    )
    # The model name is URL-encoded twice: once in the directory name and again in its URI.
    return written_df.selectExpr(
        "url_decode(url_decode(regexp_extract(folder, '/model=([^/]*)/[^/]+$'))) AS model_name",
        "substring_index(folder, '/', -1) AS risk_list",
        "loan_id",
    )
