"""Test the approximate, sketch-based profiles against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from pitwall.functions.labels import era_of
from pitwall.profiling import queries, sketches
from pitwall.sources.raw import read_tables
from pitwall.warehouse.build import open_star
from tests.archive import table
from tests.support import rows


def test_lap_quantiles_are_within_rank_error_bound(spark, archive):
    sources = read_tables(spark, archive)
    scopes = defaultdict(list)
    year_by_race = dict(sources["races"].select("race_id", "race_year").collect())
    for elapsed_ms, race in rows(
        sources["lap_times"].select("elapsed_ms", "race_id").dropna()
    ):
        for scope in {"all", str(year_by_race.get(race) or "all")}:
            scopes[scope].append(elapsed_ms)
    actual = rows(queries.approx_lap_quantiles(spark, archive))
    assert len(actual) == 5 * len(scopes)
    for scope, percentile, n, value in actual:
        min_rank = bisect_left(scopes[scope], value) + 1
        max_rank = bisect_right(scopes[scope], value)
        tolerance = 0.001 * n + 1
        assert n == len(scopes[scope]) and min_rank <= max_rank
        assert min_rank - tolerance <= percentile * n / 100 <= max_rank + tolerance


def test_laps_of_unknown_races_count_only_in_overall_scope(spark, season):
    laps = table(
        spark,
        "lap_times",
        "race_id elapsed_ms",
        [(101, 5), (101, None), (9, 7), (9, 7)],
    )
    actual = sketches.estimate_lap_quantiles(laps, season["races"], [50])
    assert rows(actual) == [("2023", 50, 1, 5), ("all", 50, 3, 7)]


def test_distinct_count_sketches_merge_across_seasons(spark, archive):
    scopes = defaultdict(list)
    for fact in (
        open_star(spark, archive).facts_of(None).withColumn("era", era_of()).collect()
    ):
        for scope in (str(fact.season), fact.era, "all"):
            scopes[scope].append((fact.driver_id, fact.team_id, fact.circuit_id))
    actual = rows(queries.approx_headline_counts(spark, archive))
    assert len(actual) == len(scopes)
    for scope, entries, *estimates in actual:
        exact_counts = [len(set(ids)) for ids in zip(*scopes[scope], strict=True)]
        assert entries == len(scopes[scope])
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_finds_frequent_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 WHEN id % 10 != 5 THEN id END"
    actual = rows(
        sketches.find_frequent_keys(
            {"ids": spark.range(1_500_000).selectExpr(key_expr)}
        )
    )
    assert actual == [
        ("ids", -1, pytest.approx(15_000, abs=0.005 * 1_350_000), 1_350_000)
    ]


def test_archive_frequent_keys_are_within_error_bounds(spark, archive):
    sources = read_tables(spark, archive)
    actual = rows(queries.approx_frequent_keys(spark, archive))
    for name, column in queries.SKEW_PRONE_COLUMNS.items():
        exact_counts = Counter(
            key for (key,) in sources[name].select(column).dropna().collect()
        )
        total = exact_counts.total()
        reported = {row[1]: row[2:] for row in actual if row[0] == f"{name}.{column}"}
        assert {
            key for key in exact_counts if exact_counts[key] >= 0.01 * total
        } <= reported.keys()
        for key, counts in reported.items():
            assert exact_counts[key] >= 0.005 * total
            assert counts == (
                pytest.approx(exact_counts[key], abs=0.005 * total),
                total,
            )
