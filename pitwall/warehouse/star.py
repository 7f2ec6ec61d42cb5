"""A single interface to the six star schema tables, whether stored or computed on the fly."""

from collections import defaultdict
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from pitwall.operators.joins import lookup_join
from pitwall.warehouse.schema import (
    DIM_CIRCUIT,
    DIM_DRIVER,
    DIM_RACE,
    DIM_STATUS,
    DIM_TEAM,
    DIMENSIONS,
    FACT,
)

TableLoader = Callable[[str], DataFrame]

# Maps each column alias used in reports to its dimension and source column.
DIMENSION_ATTRIBUTES = {
    "driver": (DIM_DRIVER, "full_name"),
    "birth_date": (DIM_DRIVER, "birth_date"),
    "team": (DIM_TEAM, "name"),
    "team_era": (DIM_TEAM, "era"),
    "circuit": (DIM_CIRCUIT, "name"),
    "country": (DIM_CIRCUIT, "country"),
    "lat": (DIM_CIRCUIT, "lat"),
    "lng": (DIM_CIRCUIT, "lng"),
    "race_name": (DIM_RACE, "race_name"),
    "race_date": (DIM_RACE, "race_date"),
    "category": (DIM_STATUS, "category"),
}


class Star:
    """Star schema whose tables are loaded lazily by ``table(name)``.

    Facts include the natural keys of all five dimensions, plus the race's season and round. Reports
    therefore join a dimension only to fetch its attributes, and need no surrogate keys.
    """

    def __init__(
        self, table_loader: TableLoader, key_table_loader: TableLoader | None = None
    ):
        self.table = cache(table_loader)
        # Lookup tables for key resolution: the dimensions, or narrower tables with the same keys.
        self.key_table = cache(key_table_loader) if key_table_loader else self.table

    @property
    def facts(self) -> DataFrame:
        return self.table(FACT.name)

    def with_facts(self, facts: DataFrame) -> "Star":
        """Return a star with the same dimensions and the given fact table."""
        return Star(
            lambda name: facts if name == FACT.name else self.table(name),
            self.key_table,
        )

    def with_natural_ids(self) -> "Star":
        """Return a star with natural keys and ``round`` joined onto the facts for reporting.

        Published facts reference their dimensions only by surrogate key.
        """
        facts = self.facts
        for dimension in DIMENSIONS:
            columns = [
                dimension.natural_key,
                *(["round"] if dimension is DIM_RACE else []),
            ]
            lookup_df = self.table(dimension.name).select(
                dimension.surrogate_key, *columns
            )
            facts = lookup_join(facts, lookup_df, dimension.surrogate_key)
        return self.with_facts(facts)

    def facts_of(self, season: int | None) -> DataFrame:
        """Return the facts for ``season``, or all facts with a non-null season if it is None."""
        facts = self.facts
        return facts.filter(
            "season IS NOT NULL" if season is None else facts["season"] == season
        )

    def join(self, df: DataFrame, *attributes: str) -> DataFrame:
        """Add the requested ``DIMENSION_ATTRIBUTES``, with one natural-key join per dimension.

        Call this after filtering or aggregating to add the attributes to as few rows as possible.
        """
        columns_by_dimension = defaultdict(list)
        for name in attributes:
            dimension, column = DIMENSION_ATTRIBUTES[name]
            columns_by_dimension[dimension].append(f"{column} AS {name}")
        for dimension, columns in columns_by_dimension.items():
            join_key = dimension.natural_key
            df = lookup_join(
                df, self.table(dimension.name).selectExpr(join_key, *columns), join_key
            )
        return df
