"""End-to-end tests for the corpus pipeline, from raw documents to packed sequences."""

import zlib

import pytest

import corpus_pipeline
from lendcart.llm import frames, queries
from lendcart.plans.reuse import store
from lendcart.sources.tables import read_table
from tests.llm import brute_force
from tests.llm.corpus import BENCHMARK
from tests.support import collect_sorted_rows


def test_each_stage_transforms_previous_stage_output(spark, odd_dir):
    tables = [read_table(spark, odd_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(store(stage(spark, tables[-1], odd_dir)))
    *document_tables, packed_df = tables
    assert all(table.dtypes == tables[0].dtypes for table in document_tables)
    _, filtered, deduplicated, decontaminated, redacted = (
        [tuple(row) for row in table.select("doc_id", "text").collect()]
        for table in document_tables
    )

    assert {doc_id for doc_id, _ in filtered} == {*range(17), 24, 28, 29, 31, None}
    clusters = brute_force.similarity_classes(filtered)
    representatives = {
        str(row)
        for row, assignment in zip(filtered, clusters)
        if assignment[0] == assignment[1]
    }
    assert sorted(map(str, deduplicated)) == sorted(representatives)
    hits = brute_force.contamination(deduplicated, BENCHMARK)
    assert (
        set(decontaminated)
        == {row for row, hit in zip(deduplicated, hits) if not hit[2]}
        != set(deduplicated)
    )
    assert [doc_id for doc_id, _ in set(redacted) - set(decontaminated)] == [29]
    assert not any(brute_force.known_secrets(text) for _, text in redacted)
    assert document_tables[-1].filter("n_chars <> length(text)").isEmpty()
    assert packed_df.filter("piece = 0").count() == len(redacted) == len(decontaminated)


def test_exported_sequences_match_packed_pieces(spark, data_dir, tmp_path, capsys):
    corpus_pipeline.main([data_dir, str(tmp_path)])
    sequences = dict(
        spark.read.parquet(f"{tmp_path}/sequences/0")
        .select("sequence_id", "ids")
        .collect()
    )
    pieces = corpus_pipeline.run(spark, data_dir).collect()
    for piece in pieces:
        piece_bytes = sequences[piece.sequence_id][4 * piece.offset :][
            : 4 * piece.length
        ]
        assert zlib.crc32(piece_bytes) == piece.ids_crc32
    assert sum(map(len, sequences.values())) == 4 * sum(
        piece.length for piece in pieces
    )
    assert capsys.readouterr().out.split()[-2:] == ["sequences", str(len(sequences))]


def test_empty_corpus_produces_empty_output(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("job", [corpus_pipeline.run, queries.suffix_dedup])
def test_results_match_with_broadcast_joins_disabled(spark, odd_dir, monkeypatch, job):
    expected = collect_sorted_rows(job(spark, odd_dir))
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    assert collect_sorted_rows(job(session, odd_dir)) == expected
