"""Property-based tests for invariants that must hold for any input."""

from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitwall.functions.numbers import parse_decimal, parse_integer
from pitwall.operators.shaping import literal_table
from pitwall.warehouse.facts import build_facts, rejected_results
from tests.archive import ANA, BEN, ENGINE, FINISHED, NOBODY, RED, table
from tests.support import rows

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)

numeric_strings = st.from_regex(
    r"[+-]?[0-9]{1,22}(\.[0-9]{0,25})?([eE][+-]?[0-2]?[0-9])?", fullmatch=True
)
entries = st.tuples(
    st.sampled_from([101, 102, 101, 555, None]),
    st.sampled_from([ANA, BEN, ANA, NOBODY, None]),
    st.sampled_from([RED, RED, None]),
    st.sampled_from([FINISHED, ENGINE, 77]),
)


@few_examples
@given(texts=st.lists(numeric_strings, min_size=60, max_size=60))
def test_number_parsing_matches_exact_decimal_arithmetic(spark, texts):
    df = literal_table(spark, [(text,) for text in texts], "x string")
    parsed = df.select("x", parse_integer(F.col("x")), parse_decimal(F.col("x"), 9, 6))
    for text, parsed_integer, parsed_decimal in parsed.collect():
        with localcontext(prec=100):
            truncated = int(Decimal(text))
            rounded = Decimal(text).quantize(Decimal("1e-6"), ROUND_HALF_UP)
        assert parsed_integer == (truncated if -(2**63) <= truncated < 2**63 else None)
        assert parsed_decimal == (rounded if abs(rounded) < 1000 else None)


@few_examples
@given(delivered=st.lists(entries, max_size=40), partitions=st.integers(1, 5))
def test_keeps_first_valid_result_per_key_and_rejects_the_rest(
    spark, season_star, delivered, partitions
):
    result_rows = [(result_id, *entry) for result_id, entry in enumerate(delivered)]
    first_valid_ids = {}
    for result_id, race, driver, team, status in result_rows:
        if race in (101, 102) and driver in (ANA, BEN) and team and status != 77:
            first_valid_ids.setdefault((race, driver), result_id)

    columns = "result_id race_id driver_id constructor_id status_id"
    results = table(spark, "results", columns, result_rows).repartition(partitions)
    facts = rows(build_facts(results, season_star, None), "result_id")
    rejects = rows(rejected_results(results, season_star), "result_id")
    assert facts == [(result_id,) for result_id in first_valid_ids.values()]
    assert sorted(facts + rejects) == rows(results, "result_id")
