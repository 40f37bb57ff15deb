"""Tests for invalid UTF-8, nulls and duplicate rows. The malformed bytes are synthetic."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lendcart.llm import queries
from lendcart.sources.tables import read_table


@pytest.fixture(scope="module")
def broken_dir(odd_dir, tmp_path_factory):
    output_dir = shutil.copytree(
        odd_dir, tmp_path_factory.mktemp("broken"), dirs_exist_ok=True
    )
    invalid_utf8 = [
        b"http://\xff.org/\xfe <p>token=0123456789abcdef caf\xe9 " * 12,
        b"\xf0\x9f",
        b"\x80",
    ]
    ids = pa.array(range(3))
    texts = pa.array(invalid_utf8).view(pa.string())
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), output_dir / "documents.parquet"
    )
    pages = pa.table({"page_id": ids, "url": texts, "html": texts})
    pq.write_table(pages, output_dir / "pages.parquet")
    return str(output_dir)


@pytest.mark.parametrize("query", queries.QUERIES, ids=lambda query: query.__name__)
def test_invalid_utf8_does_not_drop_rows(spark, broken_dir, query):
    assert sorted(query(spark, broken_dir).toArrow().column(0).to_pylist()) == [0, 1, 2]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES[:-1]))
def test_stage_handles_raw_input_with_nulls_and_duplicates(spark, odd_dir, name):
    docs = read_table(spark, odd_dir, "documents")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, odd_dir)
    assert result_df.dtypes == docs.dtypes
    assert set(result_df.collect()) >= set(
        docs.filter("doc_id BETWEEN 0 AND 4").collect()
    )
