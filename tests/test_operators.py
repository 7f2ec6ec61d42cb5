import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.operators.distributions import (
    Distribution,
    box_plot_summary,
    histogram,
    summarise_with_medians,
    trim_quantiles,
)
from pitwall.operators.graph import connected_components
from pitwall.operators.joins import (
    join_group_summary,
    find_orphans,
    flag_non_members,
    join_in_tiles,
)
from pitwall.operators.linear import ConvergenceError, solve_fixed_point
from pitwall.operators.ranking import (
    rank_within,
    sort_rows,
    top_rows_in_latest_period,
    top_ranks,
)
from pitwall.operators.running import (
    GroupTotal,
    Lag,
    RunningMinimum,
    RunningTotal,
    Streak,
    TrailingMean,
    surrogate_key,
    with_running,
)
from pitwall.operators.shaping import explode_selections, literal_table, value_counts
from pitwall.operators.versions import deduplicate, upsert_rows
from tests.support import in_order, rows, settings

pytestmark = pytest.mark.usefixtures("many_tasks")

SCHEMA = "id bigint, grp string, value int"


def make_skewed_rows(size, values, seed=0):
    """Generate rows skewed towards one hot group key, including some with a null key."""
    rng = random.Random(seed)
    groups = rng.choices(["a", "hot", "z", None], [1, 12, 1, 3], k=size)
    return [(row_id, group, rng.choice(values)) for row_id, group in enumerate(groups)]


def column(spark, values):
    return literal_table(spark, [(value,) for value in values], "x bigint")


@pytest.mark.parametrize("size, values", [(200, [0, 1, 2, 5]), (19, [3] * 9 + [0])])
def test_running_measures_carry_across_partitions(spark, size, values):
    data = make_skewed_rows(size, values)
    actual = with_running(
        literal_table(spark, data, SCHEMA),
        ["grp"],
        ["id"],
        total=RunningTotal("value"),
        whole=GroupTotal("value"),
        least=RunningMinimum("value"),
        previous=Lag("value"),
        mean=TrailingMean("value", 5),
        streak=Streak("value > 0"),
    )
    expected = []
    for row_id, group, value in data:
        group_values = [v for _, g, v in data if g == group]
        prefix = [v for n, g, v in data if g == group and n <= row_id]
        last_five = prefix[:-1][-5:]
        previous = last_five[-1] if last_five else None
        mean = sum(last_five) / len(last_five) if last_five else None
        streak = [*prefix[::-1], 0].index(0)
        expected.append(
            (
                row_id,
                group,
                value,
                sum(prefix),
                sum(group_values),
                min(prefix),
                previous,
                mean,
                streak,
            )
        )
    assert rows(actual) == expected


def test_lag_distinguishes_null_values_from_partition_boundaries(spark):
    df = literal_table(spark, make_skewed_rows(60, [None, 1, 2]), SCHEMA)
    expected = df.selectExpr("*", "lag(value) OVER (PARTITION BY grp ORDER BY id)")
    assert rows(with_running(df, ["grp"], ["id"], before=Lag("value"))) == rows(
        expected
    )


@pytest.mark.parametrize("values", [[7] * 10 + [1, 9, None], list(range(40))])
@pytest.mark.parametrize("by", [["grp"], []])
def test_ranks_match_window_rank_when_ties_span_partitions(spark, values, by):
    df = literal_table(spark, make_skewed_rows(200, values), SCHEMA)
    partition = "PARTITION BY grp" if by else ""
    expected = df.selectExpr(
        "*", f"rank() OVER ({partition} ORDER BY value DESC NULLS FIRST) AS r"
    )
    assert rows(rank_within(df, by, ["value desc"], ["id"], "r")) == rows(expected)
    assert rows(top_ranks(df, by, ["value desc"], 15, "r")) == rows(
        expected.filter("r <= 15")
    )


def test_surrogate_keys_are_dense_in_key_order(spark):
    ids = [-(2**63), 2**63 - 1, *random.Random(0).sample(range(10**12), 300)]
    assert rows(surrogate_key(column(spark, ids), ["x"], "sk")) == list(
        enumerate(sorted(ids), 1)
    )
    assert rows(surrogate_key(column(spark, []), ["x"], "sk")) == []


def test_null_sorts_as_the_largest_value(spark):
    df = column(spark, [2, None, 1])
    assert [row.x for row in sort_rows(df, ["x"]).collect()] == [1, 2, None]
    assert [row.x for row in sort_rows(df, ["x desc"]).collect()] == [None, 2, 1]


def test_top_rows_in_latest_period_excludes_earlier_periods(spark):
    df = literal_table(
        spark, [(1, "a", 1), (2, "a", 2), (3, "a", None), (4, "b", None)], SCHEMA
    )
    assert rows(top_rows_in_latest_period(df, ["grp"], "value", ["id"], 3)) == [
        (2, "a", 2, 1)
    ]


def test_quantiles_match_numpy(spark):
    data = make_skewed_rows(300, [None, *range(-50, 1000, 7)])
    actual = Distribution(
        literal_table(spark, data, SCHEMA), "value", ["grp"]
    ).quantiles(p01=0.01, p50=0.5, p99=0.99)
    assert actual.count() == 4
    for row in actual.collect():
        values = [v for _, group, v in data if group == row.grp and v is not None]
        assert row["size"] == len(values)
        assert [row.p01, row.p50, row.p99] == pytest.approx(
            np.quantile(values, [0.01, 0.5, 0.99])
        )


def test_medians_are_exact_for_large_small_and_all_null_groups(spark):
    df = literal_table(
        spark, [*make_skewed_rows(200, [None, *range(50)]), (200, "void", None)], SCHEMA
    )
    actual = summarise_with_medians(df, ["grp"], {"m": "value"}, n="count(*)")
    assert rows(actual) == rows(df.groupBy("grp").agg(F.count("*"), F.median("value")))


@pytest.mark.parametrize(
    "values, kept",
    [([1, 2, 3, 4, 5], [2, 3, 4]), ([1, 2, 4, 10], [2, 4]), ([1, 9], []), ([], [])],
)
def test_trim_quantiles_bounds_are_inclusive(spark, values, kept):
    assert [
        x for (x,) in rows(trim_quantiles(column(spark, values), "x", 0.25, 0.75))
    ] == kept


@pytest.mark.parametrize(
    "values", [list(range(1, 35)), [-(2**63), 0, 2**63 - 1], [0, 3, 3, 30]]
)
def test_histogram_assigns_bins_with_exact_arithmetic(spark, values):
    low, span = min(values), max(values) - min(values)
    expected = Counter(
        min(int(Fraction(value - low, span) * 30), 29) for value in values
    )
    actual = histogram(value_counts(column(spark, values), "x"), 30)
    assert rows(actual, "bin", "n") == [(index, expected[index]) for index in range(30)]


def test_histogram_handles_constant_and_all_null_columns(spark):
    constant, all_null = (
        value_counts(column(spark, values), "x") for values in ([3, 3], [None])
    )
    assert rows(histogram(constant, 2)) == [(0, 2.5, 3.0, 0), (1, 3.0, 3.5, 2)]
    assert rows(histogram(all_null, 2)) == []


def test_box_plot_summary(spark):
    actual = box_plot_summary(Distribution(column(spark, [1, 2, 3, 4, 100]), "x"))
    assert rows(actual) == [(5, 2.0, 3.0, 4.0, 1, 4, 1)]
    empty = box_plot_summary(Distribution(column(spark, []), "x"))
    assert rows(empty) == [(0, None, None, None, None, None, 0)]


def test_deduplication_keeps_whole_rows(spark):
    versions = [(1, "a", None), (2, "a", 5), (3, None, 1), (4, None, None)]
    df = literal_table(spark, versions, SCHEMA)
    assert rows(deduplicate(df, ["grp"], "id")) == [("a", 1, None), (None, 3, 1)]
    assert rows(deduplicate(df, ["grp"], "id", "last")) == [
        ("a", 2, 5),
        (None, 4, None),
    ]


def test_upsert_replaces_whole_rows_unless_stored_version_is_newer(spark):
    schema = "key int, version int, value int, stamp string"
    stored = literal_table(
        spark, [(1, None, 1, "old"), (2, 5, 2, "old"), (3, 5, 3, "old")], schema
    )
    changes = [(1, 1, None, "new"), (2, 4, 9, "new"), (4, 1, 9, "new")]
    incoming = literal_table(spark, changes, schema)
    assert rows(upsert_rows(stored, incoming, ["key"], "version", ["stamp"])) == [
        (1, 1, None, "old"),
        (2, 5, 2, "old"),
        (3, 5, 3, "old"),
        (4, 1, 9, "new"),
    ]


def test_null_key_joins_its_group_summary_but_fails_membership_checks(spark):
    df = column(spark, [1, 2, 2, None])
    known_keys = column(spark, [1])
    group_counts = df.groupBy("x").count()
    assert rows(join_group_summary(df, group_counts, ["x"])) == [
        (1, 1),
        (2, 2),
        (2, 2),
        (None, 1),
    ]
    assert [flag for _, flag in rows(flag_non_members(df, known_keys, "x", "f"))] == [
        0,
        1,
        1,
        1,
    ]
    assert rows(find_orphans(df, {"x": known_keys})) == [("x", 2, 2), ("x", None, 1)]


def test_tiled_join_yields_every_pair_once(spark):
    members = [("big", n, 23) for n in range(23)] + [("small", n, 2) for n in range(2)]
    left = literal_table(spark, members, "grp string, a int, size int")
    actual = join_in_tiles(
        left, left.withColumnRenamed("a", "b"), ["grp"], "size", tile_rows=5
    )
    expected = [(g, a, b) for g, a, _ in members for h, b, _ in members if g == h]
    assert rows(actual) == in_order(expected)


def test_only_the_empty_selection_keeps_nulls(spark):
    df = literal_table(spark, [("a",), ("b",), (None,)], "era string")
    actual = explode_selections(
        df, "era", {"all": (), "both": ("a", "b"), "one": ("b",)}
    )
    assert Counter(name for _, name in rows(actual)) == {"all": 3, "both": 2, "one": 1}


def test_connected_components_of_long_chain_hub_and_pair(spark):
    chain = [(n, n + 1) for n in range(400)]
    hub = [(5000, n) for n in range(1000, 1200)]
    edges = literal_table(
        spark, [*chain, *hub, (-1, -2), (-2, -1), (-2, -2)], "a long, b long"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        labels = dict(connected_components(edges).collect())
    components = {
        frozenset(n for n in labels if labels[n] == label)
        for label in set(labels.values())
    }
    assert components == {
        frozenset(s) for s in (range(401), [5000, *range(1000, 1200)], [-1, -2])
    }


def test_fixed_point_matches_a_direct_solution(spark):
    size, rng = 30, np.random.default_rng(0)
    matrix = rng.random((size, size)) * (rng.random((size, size)) < 0.3)
    matrix *= 0.85 / matrix.sum(axis=0)
    constants = rng.normal(size=size)
    terms = [
        (int(j), int(i), float(matrix[i, j]))
        for i, j in zip(*matrix.nonzero(), strict=True)
    ]
    nodes = [(node, constant, 10.0) for node, constant in enumerate(constants.tolist())]
    system = (
        literal_table(spark, nodes, "node int, b double, leverage double"),
        literal_table(spark, terms, "node int, to_node int, weight double"),
        ["node"],
    )
    solution = solve_fixed_point(*system)
    assert solution.error <= 1e-6
    expected = np.linalg.solve(np.eye(size) - matrix, constants)
    assert [x for _, x in rows(solution.values)] == pytest.approx(expected, abs=1e-6)


def test_stalled_solver_raises_convergence_error(spark):
    constants = literal_table(
        spark, [(1, 1.0, 1.0)], "id int, b double, leverage double"
    )
    weights = literal_table(spark, [(1, 1, 1.0)], "id int, to_id int, weight double")
    with pytest.raises(ConvergenceError, match="stays at 1"):
        solve_fixed_point(constants, weights, ["id"], patience=1)
