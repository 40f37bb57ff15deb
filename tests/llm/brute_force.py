"""Brute-force reference implementations of the corpus operators, in plain Python."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import groupby

import pyarrow.parquet as pq


def read_rows(
    data_dir: str, table_name: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def sha256_hex(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, size: int) -> list:
    return [items[start : start + size] for start in range(len(items) - size + 1)]


def held_out(doc_id: int | None, n_folds: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % n_folds == 2


def repeated_ngram_positions(tokens: list[str], size: int) -> set[int]:
    ngrams = sliding_windows(tuple(tokens), size)
    counts = Counter(ngrams)
    return {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(size)
    }


def quality_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_repeated = len(repeated_ngram_positions(tokens, 8))
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeated,
        len(tokens) < 20 or 100 * n_repeated > 30 * len(tokens),
    )


def known_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    secret_patterns = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in secret_patterns
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def best_fit_loads(sizes: list[int], capacity: int) -> list[int]:
    loads = []
    for size in sorted(sizes, reverse=True):
        candidates = [load for load in loads if load + size <= capacity]
        if candidates:
            loads[loads.index(max(candidates))] += size
        else:
            loads.append(size)
    return sorted(loads)


def url_verdict(url: str | None, rules) -> tuple:
    _, scheme_separator, rest = (url or "").partition("://")
    host, slash, path = re.split("[?#]", rest)[0].partition("/")
    host, path = (lower(host), slash + path) if scheme_separator else ("", "")
    matching_rules = [
        (
            len(domain + prefix),
            len(domain),
            verdict == "block",
            domain + prefix,
            verdict,
        )
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(None, "allow"))[-2:]


def contamination(docs, benchmark, window_size: int = 10) -> list[tuple]:
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    item_ids_by_window = defaultdict(set)
    for item_id, text in benchmark:
        if item_tokens := tokenize(text):
            for window in sliding_windows(
                item_tokens, min(window_size, len(item_tokens))
            ):
                item_ids_by_window[window].add(item_id)
    lengths = set(map(len, item_ids_by_window))
    rows = []
    for doc_id, text in docs:
        tokens = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start, window in enumerate(sliding_windows(tokens, length)):
                if window in item_ids_by_window:
                    hit_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_window[window] - {None}
        rows.append((doc_id, len(tokens), sorted(hit_positions), sorted(item_ids)))
    return rows


def unigram_scores(docs) -> list[tuple]:
    tokenized_docs = [(doc_id, [*words(lower(text)), ""]) for doc_id, text in docs]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not held_out(doc_id, 7)
        for token in tokens
    )
    total = counts.total()
    return [
        (
            doc_id,
            held_out(doc_id, 7),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokenized_docs
    ]


def similarity_classes(docs, threshold: float = 0.8) -> list[tuple]:
    tokenized_docs = [tuple(words(lower(text))) for _, text in docs]
    shingle_sets = [
        set(sliding_windows(tokens, 5)) or {tokens} for tokens in tokenized_docs
    ]
    adjacency = [
        {j for j, b in enumerate(shingle_sets) if _jaccard(a, b) >= threshold}
        for a in shingle_sets
    ]
    rows = []
    for (doc_id, _), neighbors in zip(docs, adjacency):
        cluster = neighbors
        while (expanded := set().union(*(adjacency[j] for j in cluster))) != cluster:
            cluster = expanded
        ids = [docs[j][0] for j in cluster if docs[j][0] is not None]
        rows.append((doc_id, min(ids, default=None), len(cluster), len(neighbors) - 1))
    return rows


def remove_repeated_spans(docs, length: int) -> list[tuple]:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    counts = Counter(
        window for _, data in encoded_docs for window in sliding_windows(data, length)
    )
    rows = []
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for start, window in enumerate(sliding_windows(data, length)):
            if counts[window] > 1:
                removal_mask[start : start + length] = b"\x01" * length
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        rows.append(
            (
                doc_id,
                len(data),
                sum(is_removed for is_removed, _ in groupby(removal_mask)),
                deduplicated,
            )
        )
    return rows


def repeated_passages(docs, length: int) -> list[list[tuple]]:
    tokenized_docs = [tuple((text or "").encode().split()) for _, text in docs]
    counts = Counter(
        window
        for tokens in tokenized_docs
        for window in sliding_windows(tokens, length)
    )
    passages = [[] for _ in tokenized_docs]
    for tokens, spans in zip(tokenized_docs, passages):
        for start, window in enumerate(sliding_windows(tokens, length)):
            if counts[window] > 1:
                span_start = (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start
                )
                spans.append((span_start, start + length))
    return passages


def _jaccard(a: set, b: set) -> float:
    intersection_size = len(a & b)
    return intersection_size / (len(a) + len(b) - intersection_size)
