"""Tests for tokenization, document splitting and best-fit sequence packing."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lendcart.llm import queries, tokens
from lendcart.llm.best_fit import best_fit_decreasing
from lendcart.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from lendcart.llm.tokens import (
    WordwiseEncoder,
    default_tokenizer_file,
    read_tokenizer_definition,
)
from tests.llm import brute_force
from tests.llm.corpus import frame, generate_text
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return WordwiseEncoder(read_tokenizer_definition(default_tokenizer_file()))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.text("  \n\t\x1c\x85\xa0\u2003\u3000's1é日😀a!,_"), min_size=1
    )
)
@example(texts=["\n\n", "1"])
def test_wordwise_encoding_matches_reference_tokenizer(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_cache_eviction_does_not_change_token_ids(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_KNOWN_BYTES", 2000)
    for text in (generate_text(seed, 60) for seed in range(20)):
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)


@given(st.lists(st.integers(1, 24), max_size=80))
def test_packing_plan_matches_brute_force_best_fit(sizes):
    loads = Counter()
    for step in best_fit_decreasing(Counter(sizes), 24):
        for item in range(step.count):
            bin_offset, index_in_bin = divmod(item, step.per_bin)
            assert (
                loads[step.first_bin + bin_offset]
                == step.offset + index_in_bin * step.size
            )
            loads[step.first_bin + bin_offset] += step.size
    assert sorted(loads.values()) == brute_force.best_fit_loads(sizes, 24)
    assert sorted(loads) == list(range(len(loads)))


def test_packing_plan_stays_small_for_trillions_of_items():
    counts = {size: 10**12 // size for size in range(1, 2049)}
    assert len(list(best_fit_decreasing(counts, 2048))) < 20_000


def test_rejects_sizes_above_capacity():
    with pytest.raises(ValueError, match="between 1 and 8"):
        list(best_fit_decreasing({9: 1}, 8))


def test_documents_are_split_and_packed_without_gaps(spark, corpus_dir, ids_of):
    expected = []
    for doc_id, text in brute_force.read_rows(corpus_dir):
        ids = np.array([*ids_of(text), 0], "<u4")
        for piece, end in enumerate(
            range((len(ids) - 1) % 2048 + 1, len(ids) + 1, 2048)
        ):
            start = max(end - 2048, 0)
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    packed_rows = queries.best_fit_packing(spark, corpus_dir).collect()
    assert_same_rows([row[:5] for row in packed_rows], expected)
    loads = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == loads[row.sequence_id]
        loads[row.sequence_id] += row.length
    assert sorted(loads.values()) == brute_force.best_fit_loads(
        [row[3] for row in expected], 2048
    )


def test_packing_is_lossless_and_independent_of_partitioning(spark, ids_of):
    docs = {doc_id: generate_text(doc_id % 9, 5 * (doc_id % 9)) for doc_id in range(60)}
    pieces_df = tokenize_and_split(frame(spark, docs.items()), capacity=32)
    packed_df = pack_pieces(pieces_df, 32)
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack_pieces(pieces_df.repartition(5), 32)
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    for row in packed_df.orderBy("piece").collect():
        ids = np.frombuffer(
            sequences[row.sequence_id], "<u4", row.length, 4 * row.offset
        )
        restored[row.doc_id] += ids.tolist()
    assert restored == {doc_id: [*ids_of(text), 0] for doc_id, text in docs.items()}
