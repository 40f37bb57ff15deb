"""Tests for catalog table, text file and ID list I/O."""

import csv

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from lendcart.plans.bounded import create_local_df
from lendcart.sources import files
from lendcart.sources.id_lists import read_ids, write_ids
from lendcart.sources.tables import scan_table
from lendcart.sources.text import scan_lines
from tests.awkward_tables import EDGE_CASE_IDS

KEY_COUNT_SCHEMA = "key string, n bigint"


def create_id_df(spark, ids):
    return create_local_df(spark, [(value,) for value in ids], "loan_id string")


def test_scan_table_reads_another_database_without_switching_to_it(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS lending")
    spark.range(3).write.saveAsTable("lending.book")
    assert scan_table(spark, "book", "lending").count() == 3
    assert spark.catalog.currentDatabase() == "default"
    spark.range(2).createOrReplaceTempView("book")
    assert scan_table(spark, "book", database=None).count() == 2


def test_scan_lines_preserves_blank_lines_and_whitespace(spark, tmp_path):
    (tmp_path / "baskets.txt").write_bytes("a b \n\n \r\n🍵".encode())
    lines = scan_lines(spark, str(tmp_path)).collect()
    assert [row.value for row in lines] == ["a b ", "", " ", "🍵"]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(ids=st.lists(st.text(alphabet="aØ ,\"\\\n\r\t#'🍵", max_size=5), max_size=60))
@example(ids=EDGE_CASE_IDS)
@example(
    ids=[
        "\N{BYTE ORDER MARK}L1",
        "L\x002",
        "L\x853",
        "L\N{LINE SEPARATOR}4",
        "5" * 20_000,
    ]
)
def test_id_list_round_trip(spark, tmp_path_factory, ids):
    output_dir = tmp_path_factory.mktemp("ids") / "list"
    write_ids(create_id_df(spark, ids), str(output_dir))
    assert sorted(
        row.loan_id for row in read_ids(spark, str(output_dir)).collect()
    ) == sorted(ids)
    (part_file,) = output_dir.glob("*.csv")
    with part_file.open(newline="", encoding="utf-8") as csv_file:
        assert sorted(value for (value,) in csv.reader(csv_file)) == sorted(ids)


def test_id_list_write_modes(spark, tmp_path):
    path = str(tmp_path / "list")
    write_ids(create_id_df(spark, "abcdef").repartition(3), path, single_file=False)
    assert len(list(tmp_path.glob("list/*.csv"))) > 1
    with pytest.raises(AnalysisException, match="already exists"):
        write_ids(create_id_df(spark, "x"), path)
    write_ids(create_id_df(spark, []), path, mode="overwrite")
    assert [part_file.read_text() for part_file in tmp_path.glob("list/*.csv")] == [""]
