"""Schemas of the published warehouse tables: columns, comments, defaults, keys and constraints.

The catalog, the database export and the constraint checks all use these definitions.
"""

from dataclasses import dataclass

SMALLINT_RANGE = (-32768, 32767)


@dataclass(frozen=True)
class ColumnSpec:
    """Column definition.

    ``small`` restricts an integer to ``SMALLINT_RANGE``; ``default`` is a SQL expression.
    """

    name: str
    type: str
    comment: str
    required: bool = False
    max_length: int | None = None
    small: bool = False
    default: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """Table definition, including the name of its raw source table."""

    name: str
    source: str
    comment: str
    columns: tuple[ColumnSpec, ...]

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]


class DimensionSpec(TableSpec):
    """Dimension definition. The first two columns are the surrogate key and the natural key."""

    @property
    def surrogate_key(self) -> str:
        return self.columns[0].name

    @property
    def natural_key(self) -> str:
        return self.columns[1].name


def _build_dimension_spec(
    entity: str, source: str, comment: str, *attributes: ColumnSpec
) -> DimensionSpec:
    columns = (
        ColumnSpec(
            f"{entity}_sk", "bigint", "Surrogate key, 1 to N in id order", required=True
        ),
        ColumnSpec(f"{entity}_id", "bigint", "Id in the source archive", required=True),
        *attributes,
        ColumnSpec("created_at", "timestamp_ntz", "When the row was loaded, in UTC"),
    )
    return DimensionSpec(f"dim_{entity}", source, comment, columns)


DIM_DRIVER = _build_dimension_spec(
    "driver",
    "drivers",
    "One row per person; namesakes stay apart",
    ColumnSpec("driver_ref", "string", "Short name for use in links", max_length=50),
    ColumnSpec("number", "int", "Permanent car number"),
    ColumnSpec("code", "string", "Three-letter code on timing screens", max_length=3),
    ColumnSpec(
        "full_name", "string", "Forename and surname", required=True, max_length=100
    ),
    ColumnSpec("birth_date", "date", "Null unless delivered as a real date"),
    ColumnSpec("nationality", "string", "Nationality as delivered", max_length=50),
)
DIM_TEAM = _build_dimension_spec(
    "team",
    "constructors",
    "One row per constructor",
    ColumnSpec("team_ref", "string", "Short name for use in links", max_length=50),
    ColumnSpec("name", "string", "Display name", required=True, max_length=100),
    ColumnSpec("nationality", "string", "Nationality as delivered", max_length=50),
    ColumnSpec("era", "string", "Era of the median year of activity", max_length=50),
)
DIM_CIRCUIT = _build_dimension_spec(
    "circuit",
    "circuits",
    "One row per track",
    ColumnSpec("circuit_ref", "string", "Short name for use in links", max_length=50),
    ColumnSpec("name", "string", "Display name", required=True, max_length=100),
    ColumnSpec("locality", "string", "Nearest town", max_length=100),
    ColumnSpec("country", "string", "Country as delivered", max_length=50),
    ColumnSpec("lat", "decimal(9,6)", "Latitude in degrees"),
    ColumnSpec("lng", "decimal(9,6)", "Longitude in degrees"),
)
DIM_RACE = _build_dimension_spec(
    "race",
    "races",
    "The calendar: one row per race",
    ColumnSpec("race_date", "date", "Race day", required=True),
    ColumnSpec("year", "int", "Calendar year", required=True, small=True),
    ColumnSpec("race_name", "string", "Display name", max_length=100),
    ColumnSpec("round", "int", "Place in the calendar of the season", small=True),
    ColumnSpec("season", "int", "Championship year", required=True, small=True),
    ColumnSpec("era", "string", "Technical era of the year", max_length=50),
)
DIM_STATUS = _build_dimension_spec(
    "status",
    "statuses",
    "The ways in which an entry can end",
    ColumnSpec(
        "description", "string", "Text as delivered", required=True, max_length=100
    ),
    ColumnSpec(
        "category", "string", "One of five categories", required=True, max_length=50
    ),
)
DIMENSIONS = (DIM_DRIVER, DIM_TEAM, DIM_CIRCUIT, DIM_RACE, DIM_STATUS)

FACT = TableSpec(
    "fact_result",
    "results",
    "One row per driver and race",
    (
        *(
            ColumnSpec(
                dimension.surrogate_key,
                "bigint",
                f"Row of {dimension.name}",
                required=True,
            )
            for dimension in DIMENSIONS
        ),
        ColumnSpec("grid", "int", "Starting place; 0 for a pit-lane start", small=True),
        ColumnSpec(
            "finish", "int", "Finishing place, also for retired cars", small=True
        ),
        ColumnSpec(
            "points", "decimal(5,2)", "Points as awarded", required=True, default="0"
        ),
        ColumnSpec(
            "laps", "int", "Laps completed", required=True, small=True, default="0"
        ),
        ColumnSpec(
            "pit_stops", "int", "Stops recorded", required=True, small=True, default="0"
        ),
        ColumnSpec("time_ms", "bigint", "Race time; null for lapped and retired cars"),
        ColumnSpec("places_gained", "int", "Grid minus finish", small=True),
        ColumnSpec(
            "retired",
            "boolean",
            "Did not reach the flag",
            required=True,
            default="false",
        ),
        ColumnSpec(
            "loaded_at", "timestamp_ntz", "When the row was first loaded, in UTC"
        ),
        ColumnSpec("season", "int", "Season of the race; the partition column"),
    ),
)
FACT_KEY = ["race_id", "driver_id"]
FACT_SURROGATE_KEY = ["driver_sk", "race_sk"]
# Output schemas for fact queries.
FACT_MEASURES = (
    "grid int, finish int, points double, laps int, pit_stops int, time_ms bigint, "
    "places_gained int, retired boolean"
)
FACT_COLUMNS = (
    "race_id bigint, driver_id bigint, driver_sk bigint, team_sk bigint, circuit_sk bigint, "
    f"race_sk bigint, status_sk bigint, season int, {FACT_MEASURES}"
)

TABLES = (*DIMENSIONS, FACT)
REQUIRED_SOURCES = tuple(table.source for table in TABLES)
OPTIONAL_SOURCES = ("pit_stops", "constructor_results")
