"""The five dimensions, built from raw tables. Surrogate keys are added separately."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.labels import era_of, status_category
from pitwall.functions.numbers import parse_decimal
from pitwall.functions.text import full_name
from pitwall.functions.times import parse_date
from pitwall.operators.shaping import summarise
from pitwall.vocabulary import STATUS_RULES, UNKNOWN_ERA, TextRule


def dim_driver(drivers_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Build the driver dimension with a display name and a parsed birth date."""
    return drivers_df.select(
        "driver_id",
        "driver_ref",
        F.col("permanent_number").alias("number"),
        F.col("driver_code").alias("code"),
        full_name("forename", "surname").alias("full_name"),
        parse_date(F.col("dob")).alias("birth_date"),
        "nationality",
        *extra_columns,
    )


def dim_team(
    constructors_df: DataFrame,
    constructor_results_df: DataFrame | None,
    races_df: DataFrame,
) -> DataFrame:
    """Build the team dimension, deriving each team's era from the median year of its results.

    Teams without results get a null era. If the results source is missing, all get ``UNKNOWN_ERA``.
    """
    if constructor_results_df is None:
        teams_df = constructors_df.withColumn("era", F.lit(UNKNOWN_ERA))
    else:
        results_with_year_df = constructor_results_df.join(
            races_df.select("race_id", "race_year"), "race_id", "left"
        )
        # The median keeps one counter per distinct year, so memory does not grow with row count.
        median_years_df = summarise(
            results_with_year_df, ["constructor_id"], median_year="median(race_year)"
        )
        eras_df = median_years_df.select(
            "constructor_id", era_of("median_year").alias("era")
        )
        teams_df = constructors_df.join(eras_df, "constructor_id", "left")
    return teams_df.selectExpr(
        "constructor_id AS team_id",
        "constructor_ref AS team_ref",
        "constructor_name AS name",
        "nationality",
        "era",
    )


def dim_circuit(circuits_df: DataFrame) -> DataFrame:
    """Build the circuit dimension. Coordinates are parsed as decimals but not range-checked."""
    return circuits_df.select(
        "circuit_id",
        "circuit_ref",
        F.col("circuit_name").alias("name"),
        "locality",
        "country",
        *(
            parse_decimal(F.col(column), 9, 6).alias(column)
            for column in ("lat", "lng")
        ),
    )


def dim_race(races_df: DataFrame) -> DataFrame:
    """Build the race dimension, retaining ``circuit_id`` so corrections can look up the circuit."""
    return races_df.select(
        "race_id",
        parse_date(F.col("race_date")).alias("race_date"),
        F.col("race_year").alias("year"),
        "race_name",
        F.col("race_round").alias("round"),
        F.col("race_year").alias("season"),
        era_of("race_year").alias("era"),
        "circuit_id",
    )


def dim_status(
    statuses_df: DataFrame, rules: Sequence[TextRule] = STATUS_RULES
) -> DataFrame:
    """Build the status dimension, classifying free-text statuses into five categories."""
    status_text = F.col("status_text")
    return statuses_df.select(
        "status_id",
        status_text.alias("description"),
        status_category(status_text, rules).alias("category"),
    )
