import csv
import io
import random
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from pitwall.functions.labels import era_of, status_category, stop_strategy
from pitwall.functions.numbers import parse_decimal, parse_integer, safe_ratio
from pitwall.functions.text import (
    full_name,
    is_well_quoted,
    null_if_token,
    split_fields,
)
from pitwall.functions.times import (
    age_in_years,
    audit_timestamp,
    parse_date,
    parse_lap_time,
)
from pitwall.operators.shaping import literal_table
from pitwall.vocabulary import ERAS, EXTENDED_STATUS_RULES


def assert_expression_results(spark, expression, cases, schema="x string"):
    inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
    actual = [
        row[0]
        for row in literal_table(spark, inputs, schema).select(expression).collect()
    ]
    assert dict(zip(cases, actual, strict=True)) == cases


def test_parse_integer_truncates_without_precision_loss(spark):
    cases = {
        "7": 7,
        "-7": -7,
        "+7": 7,
        " 007 ": 7,
        "2.7": 2,
        "-2.7": -2,
        ".5": 0,
        "5.": 5,
        "1e3": 1000,
        "12.5E-1": 1,
        "2." + "9" * 40: 2,
        "9007199254740993.0": 9007199254740993,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "0e999999999999": 0,
        "1e999999999999": None,
        "1e-999999999": 0,
        "0." + "0" * 30 + "4e31": 4,
        **dict.fromkeys(
            [None, "", ".", "e5", "x", "1,5", "NaN", "Infinity", "0x10", "1\t", "1\n"]
        ),
    }
    assert_expression_results(spark, parse_integer(F.col("x")), cases)


def test_parse_decimal_rounds_half_away_from_zero(spark):
    cases = {
        "2.345": Decimal("2.35"),
        " -2.345": Decimal("-2.35"),
        "2.344" + "9" * 30: Decimal("2.34"),
        "1.25e1": Decimal("12.5"),
        "999.994": Decimal("999.99"),
        "1e-999999999": 0,
        **dict.fromkeys(["999.995", "1e3", "1e400", "4,5", None]),
    }
    assert_expression_results(spark, parse_decimal(F.col("x"), 5, 2), cases)


def test_safe_ratio_rounding_matches_exact_arithmetic(spark):
    pairs = [
        (dividend, divisor)
        for dividend in range(-150, 2400, 25)
        for divisor in (3, 4, 16, 80, 2000)
    ]
    ratio = safe_ratio(F.col("a"), F.col("b"))
    for round_fn, mode in ((F.round, ROUND_HALF_UP), (F.bround, ROUND_HALF_EVEN)):
        cases = {
            (a, b): (Decimal(a) / b).quantize(Decimal("0.1"), mode) for a, b in pairs
        }
        assert_expression_results(
            spark, round_fn(ratio, 1), {**cases, (1, 0): None}, "a bigint, b bigint"
        )


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2023-2-1",
        " 2023-02-01",
        "2023-02-01T10",
        "0000-01-01",
        "2023",
        "",
        None,
    ]
    assert_expression_results(
        spark,
        parse_date(F.col("x")),
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)},
    )


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    birth_date = date(1996, 2, 29)
    cases = {
        (birth_date, date(2023, 2, 28)): 26,
        (birth_date, date(2023, 3, 1)): 27,
        (birth_date, date(2024, 2, 29)): 28,
        (None, birth_date): None,
    }
    assert_expression_results(
        spark, age_in_years("born", "day"), cases, "born date, day date"
    )


def test_parse_lap_time_returns_milliseconds_or_null(spark):
    invalid = [
        "1:60.000",
        "83.456",
        "1:23.45",
        "100:00.000",
        " 1:23.456",
        "\\N",
        "",
        None,
    ]
    cases = {
        "1:23.456": 83_456,
        "12:00.001": 720_001,
        "0:00.000": 0,
        **dict.fromkeys(invalid),
    }
    assert_expression_results(spark, parse_lap_time(F.col("x")), cases)


def test_audit_timestamps_are_in_utc(spark):
    timestamp = datetime(2025, 1, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    assert_expression_results(
        spark, audit_timestamp(timestamp), {"": datetime(2025, 1, 1)}
    )


def test_full_name_trims_only_leading_and_trailing_whitespace(spark):
    cases = {
        (None, "Lee"): "Lee",
        (None, None): "",
        ("\t\u00a0A ", " b\u2003\n"): "A   b",
        ("", "\u00a0"): "",
    }
    assert_expression_results(spark, full_name("a", "b"), cases, "a string, b string")


def test_fields_round_trip_through_csv_writer(spark):
    rng, cases = random.Random(1), {}
    for _ in range(300):
        fields = [
            "".join(rng.choices('ab ,"é\\', k=rng.randrange(5))) for _ in range(4)
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        cases[buffer.getvalue()] = fields
    assert_expression_results(spark, split_fields(F.col("x")), cases)
    assert_expression_results(
        spark, is_well_quoted(F.col("x")), dict.fromkeys(cases, True)
    )


def test_detects_malformed_quoting_at_any_line_length(spark):
    # Synthetic lines with deliberately malformed quoting.
    malformed_lines = ['1,"cut of', '1,a"b', '"a"b,2', ' "a"', '"' + 'x""' * 100_000]
    valid_lines = ['"' + 'x""' * 100_000 + '"', '"",' * 100_000]
    cases = {
        **dict.fromkeys(malformed_lines, False),
        **dict.fromkeys(valid_lines, True),
    }
    assert_expression_results(spark, is_well_quoted(F.col("x")), cases)


def test_null_tokens_are_case_sensitive(spark):
    cases = {
        **dict.fromkeys(["\\N", "NA", "", "#N/A N/A", None]),
        "na": "na",
        " NA": " NA",
    }
    assert_expression_results(spark, null_if_token(F.col("x")), cases)


def test_status_categories(spark):
    standard_cases = {
        "Finished": "Finalizado",
        "+2 Laps": "Finalizado",
        "Engine on Lap 3": "Finalizado",
        "Dampers": "Abandono mecanico",
        "TURBO": "Abandono mecanico",
        "Spun off": "Accidente",
        "107% rule": "Descalificado",
        **dict.fromkeys(["finished", "lap", "1070 rule", "Radiator", None], "Otro"),
    }
    assert_expression_results(spark, status_category(F.col("x")), standard_cases)
    extended_cases = {
        **standard_cases,
        "Radiator": "Abandono mecanico",
        "Did not prequalify": "Descalificado",
    }
    assert_expression_results(
        spark, status_category(F.col("x"), EXTENDED_STATUS_RULES), extended_cases
    )


def test_era_end_year_is_inclusive(spark):
    cases = {
        1966.0: ERAS[0],
        1966.5: ERAS[1],
        2013.0: ERAS[4],
        2014.0: ERAS[5],
        None: ERAS[0],
    }
    assert_expression_results(spark, era_of("x"), cases, "x double")


def test_stop_strategies(spark):
    cases = {
        None: "Sin dato",
        0: "Sin dato",
        1: "1 parada",
        3: "3 paradas",
        9: "4+ paradas",
    }
    assert_expression_results(spark, stop_strategy(F.col("x")), cases, "x int")
