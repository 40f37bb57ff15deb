"""Data directory fixtures for the edge-case, empty and sample corpora."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import BENCHMARK, CONFLICTING_COLUMN_NAMES, DOCUMENTS

PAGES = [
    (
        1,
        "https://WWW.Example.org/es/1?x=/en/1",
        "<nav><a>Home</a></nav><article><p>Text</article>",
    ),
    *[(2, "http://example.org/en/12#top", "")] * 2,
    (3, "http://notexample.org/es/", None),
    (4, "http://example.org", "<p"),
    (5, "example.com/de/", "<div>" * 3000),
    (6, "a://b://É.com/de/" + "x" * 5000, "<!-- never closed"),
    (7, "://shop.com/fr/", "<script>never closed"),
    (7, "http://shop.com/de/\n", "</p></div>"),
    (None, None, None),
]


def write_folder(output_dir, keep: bool) -> str:
    long_type, string_type = pa.int64(), pa.string()
    labels = [(doc_id, len(text or "") % 2) for doc_id, text in DOCUMENTS] + [
        (1, None),
        (99, 1),
    ]
    docs_with_length = [
        (doc_id, text, text and len(text) or None) for doc_id, text in DOCUMENTS
    ]
    tables = {
        "documents": (
            {"doc_id": long_type, "text": string_type, "n_chars": long_type},
            docs_with_length,
        ),
        "benchmark": ({"item_id": long_type, "text": string_type}, BENCHMARK),
        "labels": ({"doc_id": long_type, "toxic": pa.int32()}, labels),
        "pages": (
            {"page_id": long_type, "url": string_type, "html": string_type},
            PAGES,
        ),
    }
    for name, (column_types, rows) in tables.items():
        schema = pa.schema(
            column_types | dict.fromkeys(CONFLICTING_COLUMN_NAMES, string_type)
        )
        records = [
            dict(zip(column_types, row))
            | dict.fromkeys(CONFLICTING_COLUMN_NAMES, "clash")
            for row in rows
            if keep
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write a corpus with nulls, empty and long texts, duplicates and conflicting column names."""
    return write_folder(tmp_path_factory.mktemp("odd_corpus"), keep=True)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write empty tables with the same schemas as the edge-case corpus."""
    return write_folder(tmp_path_factory.mktemp("empty_corpus"), keep=False)


@pytest.fixture(params=["odd_dir", "empty_dir", "data_dir"])
def corpus_dir(request):
    """Parametrize a test over the edge-case, empty and sample corpora."""
    return request.getfixturevalue(request.param)
