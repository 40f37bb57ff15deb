"""Compute features for each DOM node from the node itself, its subtree, ancestors, siblings and page."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np

from lendcart.llm.arrays import run_start_mask, concat_ranges, find_runs
from lendcart.llm.html.dom import BOILERPLATE_MASK, FLAGS, DomForest


def node_features(forest: DomForest) -> np.ndarray:
    """Return a matrix of language-independent features with shape ``(n_features, n_nodes)``."""
    chars = np.fromiter(map(len, forest.texts), np.int64, len(forest.texts))
    text_len = forest.below(chars)
    link_density = _safe_divide(forest.below(forest.link_chars), text_len)
    features = chain(
        _tag_and_hint_features(forest),
        _density_features(forest, chars, text_len, link_density),
        _sibling_features(forest, text_len, link_density),
        _position_features(forest, chars, text_len),
    )
    return np.array([feature.astype(np.float32) for feature in features])


def _tag_and_hint_features(forest: DomForest) -> Iterator[np.ndarray]:
    """Yield counts of tag kinds and attribute hints on each node's root path or in its subtree."""
    yield from (forest.above(forest.has(flag)) for flag in FLAGS)
    has_boilerplate_flag = forest.flags & BOILERPLATE_MASK != 0
    yield has_boilerplate_flag
    yield forest.above(has_boilerplate_flag)
    yield forest.above(_is_boilerplate(forest))
    yield forest.above(
        forest.has("header") & (forest.above(_has_content_hint(forest)) == 0)
    )
    yield forest.below(forest.has("article") | forest.has("main"))
    yield forest.below(forest.has("content"))


def _density_features(
    forest: DomForest, chars: np.ndarray, text_len: np.ndarray, link_density: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield subtree text length and density features for each node, its parent and its grandparent."""
    n_blocks = forest.below(forest.has("text"))
    n_nodes = forest.ends - np.arange(len(text_len))
    prose_chars = forest.below(_count_prose_chars(forest, chars))
    subtree_features = (
        text_len,
        link_density,
        _safe_divide(text_len, n_blocks),
        _safe_divide(text_len, n_nodes),
        _safe_divide(prose_chars, prose_chars[forest.roots][forest.pages]),
        _safe_divide(forest.below(forest.has("control")), n_blocks),
    )
    for values in subtree_features:
        yield from (
            values,
            values[forest.parents],
            values[forest.parents[forest.parents]],
        )


def _sibling_features(
    forest: DomForest, text_len: np.ndarray, link_density: np.ndarray
) -> Iterator[np.ndarray]:
    nodes = np.arange(len(text_len))
    sibling_key = 2 * forest.parents + (forest.parents != nodes)
    order = np.argsort(sibling_key, kind="stable")
    _, group_sizes = find_runs(sibling_key[order])
    rank, count = np.empty((2, len(text_len)), np.int64)
    rank[order], count[order] = concat_ranges(0, group_sizes), np.repeat(
        group_sizes, group_sizes
    )
    yield from (rank, count - rank, _safe_divide(text_len, text_len[forest.parents]))
    for shift, exists in ((1, rank > 0), (-1, rank + 1 < count)):
        sibling = np.empty_like(order)
        sibling[order] = np.roll(order, shift)
        yield from (
            np.where(exists, values[sibling], -1) for values in (text_len, link_density)
        )
    # Comments and teasers appear as repeated siblings with the same flags and subtree size.
    by_shape = np.lexsort((forest.ends - nodes, forest.flags, sibling_key))
    _, run_lengths = find_runs(
        sibling_key[by_shape], forest.flags[by_shape], (forest.ends - nodes)[by_shape]
    )
    is_repeated = np.empty(len(text_len), bool)
    is_repeated[by_shape] = np.repeat(run_lengths > 1, run_lengths)
    yield forest.above(is_repeated & (forest.ends - nodes > 2))


def _position_features(
    forest: DomForest, chars: np.ndarray, text_len: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each node's position relative to its page, the title and the container with most prose."""
    nodes = np.arange(len(text_len))
    root = forest.roots[forest.pages]
    depth = forest.above(np.ones(len(text_len)))
    offsets = np.cumsum(chars) - chars
    yield from (depth, _safe_divide(offsets - offsets[root], text_len[root]))

    is_text_block = (
        forest.has("paragraph") | forest.has("title") | forest.has("heading")
    )
    container = np.where(
        is_text_block[forest.parents], forest.parents[forest.parents], forest.parents
    )
    prose_chars = _count_prose_chars(forest, chars)
    title = _argmax_per_page(
        forest, forest.has("title") * (forest.below(prose_chars) + 1)
    )
    body = _argmax_per_page(forest, np.bincount(container, prose_chars, len(text_len)))
    is_container = forest.has("division") | forest.has("article") | forest.has("form")
    # A container around one block is only styling; one around several marks a separate section.
    is_multi_block = forest.below(forest.has("text")) > 1
    for ref_node in (title, body):
        contains_ref = (nodes <= ref_node) & (ref_node < forest.ends)
        shared_depth = forest.above(contains_ref)
        yield from (
            depth - shared_depth,
            depth[ref_node] - shared_depth,
            offsets - offsets[ref_node],
        )
        boundary_masks = (
            is_container,
            is_container & is_multi_block,
            forest.flags & BOILERPLATE_MASK != 0,
        )
        yield from (forest.above(mask & ~contains_ref) for mask in boundary_masks)
    yield title == root
    yield np.abs(offsets[body] - offsets[title])


def _has_content_hint(forest: DomForest) -> np.ndarray:
    return forest.has("article") | forest.has("main") | forest.has("content")


def _is_boilerplate(forest: DomForest) -> np.ndarray:
    """Return a mask of boilerplate-flagged nodes that contain neither a title nor ``<main>``.

    This excludes layout wrappers around the article, such as ``<div class="sidebar-left">``.
    """
    wraps_content = forest.below(forest.has("title") | forest.has("main")) > 0
    return (forest.flags & BOILERPLATE_MASK != 0) & ~wraps_content


def _count_prose_chars(forest: DomForest, chars: np.ndarray) -> np.ndarray:
    return (chars - forest.link_chars) * (forest.above(_is_boilerplate(forest)) == 0)


def _argmax_per_page(forest: DomForest, scores: np.ndarray) -> np.ndarray:
    """For each node, return the index of the first highest-scoring node on its page."""
    max_nodes = np.flatnonzero(
        scores == np.maximum.reduceat(scores, forest.roots)[forest.pages]
    )
    return max_nodes[run_start_mask(forest.pages[max_nodes])][forest.pages]


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
