"""Tests for running totals, order statistics and graph reachability across multiple partitions."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendcart.operators import distributions
from lendcart.operators.graphs import find_ancestors, connected_components
from lendcart.operators.ordering import with_running_totals
from lendcart.plans.bounded import create_local_df
from lendcart.queries import evaluation, evaluation_sql, profiling, profiling_sql
from tests import brute_force
from tests.support import assert_matches_sql, assert_same_rows, collect_sorted_rows


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so small inputs span many partitions, like large ones."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


def test_running_totals_for_group_spanning_partitions(spark, many_ranges):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaaaaabc"), position, rng.randrange(9)) for position in range(500)
    ]
    df = create_local_df(spark, rng.sample(rows, 500), "g string, position int, n int")
    expected = [
        (
            g,
            i,
            n,
            sum(r[2] for r in rows[:i] if r[0] == g),
            sum(r[2] for r in rows if r[0] == g),
        )
        for g, i, n in rows
    ]
    assert_same_rows(with_running_totals(df, ["g"], ["position"], ["n"]), expected)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (evaluation.ranking_quality, evaluation_sql.RANKING_QUALITY),
        (evaluation.gains_by_decile, evaluation_sql.GAINS_BY_DECILE),
        (profiling.feature_summary, profiling_sql.FEATURE_SUMMARY),
    ],
    ids=["ranking", "gains", "summary"],
)
def test_order_statistics_across_partitions(
    spark, awkward_dir, many_ranges, query, sql
):
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)


def test_correlation_is_null_for_constant_and_stable_with_large_offset(spark):
    df = spark.range(1, 30).selectExpr(
        "1e12 + id AS x", "double(-id * id) AS y", "0.1D AS c"
    )
    actual = {
        (a, b): rest
        for a, b, *rest in distributions.correlations(df, df.columns).collect()
    }
    ids = np.arange(1, 30)
    assert actual["x", "y"] == pytest.approx([np.corrcoef(ids, -(ids**2))[0, 1], -1])
    assert actual["x", "c"] == actual["y", "c"] == [None, None]


@pytest.mark.parametrize("n_rows", [0, 1])
def test_correlation_is_null_with_fewer_than_two_rows(spark, n_rows):
    df = spark.range(n_rows).selectExpr("id AS x", "id AS y")
    assert collect_sorted_rows(distributions.correlations(df, df.columns)) == [
        ("x", "y", None, None)
    ]


def test_iv_is_null_for_single_class_and_psi_is_null_for_empty_sample(spark):
    df = spark.range(5).selectExpr("id AS x", "1 AS outcome")
    iv_df = distributions.information_value(df, ["x"], ["x"], "outcome")
    assert set(collect_sorted_rows(iv_df.select("woe", "feature_iv"))) == {(None, None)}
    for base_df, new_df, expected in [
        (df, df.limit(0), (5, 0)),
        (df.limit(0), df, (0, 5)),
    ]:
        drift_df = distributions.population_stability(base_df, new_df, ["x"], ["x"])
        assert collect_sorted_rows(drift_df) == [("x", *expected, None)]


def test_nulls_are_imputed_with_lower_median_of_reference_rows(spark):
    rows = [(1, None), (2, None), (8, None), (9, None), (None, None), (100, 5.0)]
    df = create_local_df(spark, rows, "x int, y double")
    imputed_df = distributions.fill_with_medians(
        df, df.filter(F.isnull("y")), ["x", "y"]
    )
    assert collect_sorted_rows(imputed_df.filter("n_filled <> 1")) == [
        (100, 5.0, 0),
        (2, 0.0, 2),
    ]


def test_approx_bin_edges_are_within_rank_error_tolerance(spark, any_dir):
    loans = brute_force.load_loans(any_dir)
    edges = profiling.approx_feature_bins(spark, any_dir).collect()
    assert len(edges) == 62
    for feature, k, edge, n_rows in edges:
        assert n_rows == len(loans) and (loans[feature] == edge).any()
        min_rank = (loans[feature] < edge).mean()
        max_rank = (loans[feature] <= edge).mean()
        assert min_rank - 0.001 <= k / 32 <= max_rank + 0.001


def test_connected_components_of_long_chain_star_and_clique(spark):
    nodes = random.Random(2).sample(range(400), 400)
    chain = nodes[:200]
    star = nodes[200:390]
    clique = nodes[390:]
    edges = [
        *itertools.pairwise(chain),
        *((max(star), node) for node in star),
        *itertools.permutations(clique, 2),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, clique)
        for node in component
    ]
    assert_same_rows(
        connected_components(create_local_df(spark, edges, "a int, b int")), expected
    )


def test_find_ancestors_handles_deep_hierarchies_and_cycles(spark):
    parents = {node: node + 1 for node in range(20)} | {
        20: 14,
        30: 30,
        40: None,
        50: 51,
    }
    expected = set()
    for node in parents:
        ancestor = parents[node]
        while ancestor is not None and (node, ancestor) not in expected:
            expected.add((node, ancestor))
            ancestor = parents.get(ancestor)
    assert_same_rows(
        find_ancestors(create_local_df(spark, parents.items(), "a int, b int")),
        expected,
    )
