"""Read and write ID lists as headerless, single-column CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Use RFC 4180 quoting and disable trimming so that IDs round-trip with any CSV reader.
CSV_DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Force quoting of IDs that begin with a BOM, so it is not stripped at the start of a file.
    "comment": "\N{BYTE ORDER MARK}",
}


def write_ids(
    ids: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = True
) -> None:
    """Write IDs to a CSV directory. An empty list produces an empty file.

    With ``single_file``, only the final write stage runs as a single task. Disable it for
    lists too large for one file.
    """
    if len(ids.columns) != 1:
        raise ValueError(f"An id list has one column, not {ids.columns}.")
    df = ids.repartition(1) if single_file else ids
    df.write.mode(mode).options(**CSV_DIALECT).csv(path)


def read_ids(
    spark: SparkSession, paths: str | list[str], id_col: str = "loan_id"
) -> DataFrame:
    """Read lists written by ``write_ids``, with each ID's source directory URI in ``folder``."""
    df = (
        spark.read.schema("id string").options(multiLine=True, **CSV_DIALECT).csv(paths)
    )
    return df.selectExpr(
        "coalesce(id, '')", "regexp_replace(_metadata.file_path, '/[^/]*$', '')"
    ).toDF(id_col, "folder")
