"""Schema definitions for all raw sources."""

from typing import NamedTuple


class Field(NamedTuple):
    """A column's CSV header name, raw table column name and data type."""

    header: str
    name: str
    type: str


class SourceLayout(NamedTuple):
    """A source's CSV file name and column definitions."""

    file_name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


_RACE_ID = Field("raceId", "race_id", "bigint")
_DRIVER_ID = Field("driverId", "driver_id", "bigint")
_CONSTRUCTOR_ID = Field("constructorId", "constructor_id", "bigint")
_CIRCUIT_ID = Field("circuitId", "circuit_id", "bigint")
_STATUS_ID = Field("statusId", "status_id", "bigint")
_POINTS = Field("points", "points", "decimal(5,2)")
_ELAPSED_MS = Field("milliseconds", "elapsed_ms", "bigint")
_LAP = Field("lap", "lap", "int")
_NATIONALITY = Field("nationality", "nationality", "string")
_STANDING_FIELDS = (
    _POINTS,
    Field("position", "position", "int"),
    Field("wins", "wins", "int"),
)
_RESULT_FIELDS = (
    Field("resultId", "result_id", "bigint"),
    _RACE_ID,
    _DRIVER_ID,
    _CONSTRUCTOR_ID,
    _STATUS_ID,
    Field("grid", "grid", "int"),
    Field("positionOrder", "position_order", "int"),
    _POINTS,
    Field("laps", "laps", "int"),
    _ELAPSED_MS,
    Field("number", "car_number", "int"),
)

LAYOUTS = {
    "races": SourceLayout(
        "races.csv",
        (
            _RACE_ID,
            Field("year", "race_year", "int"),
            Field("round", "race_round", "int"),
            _CIRCUIT_ID,
            Field("name", "race_name", "string"),
            Field("date", "race_date", "string"),
        ),
    ),
    "results": SourceLayout("results.csv", _RESULT_FIELDS),
    "drivers": SourceLayout(
        "drivers.csv",
        (
            _DRIVER_ID,
            Field("driverRef", "driver_ref", "string"),
            Field("number", "permanent_number", "int"),
            Field("code", "driver_code", "string"),
            Field("forename", "forename", "string"),
            Field("surname", "surname", "string"),
            Field("dob", "dob", "string"),
            _NATIONALITY,
        ),
    ),
    "constructors": SourceLayout(
        "constructors.csv",
        (
            _CONSTRUCTOR_ID,
            Field("constructorRef", "constructor_ref", "string"),
            Field("name", "constructor_name", "string"),
            _NATIONALITY,
        ),
    ),
    "circuits": SourceLayout(
        "circuits.csv",
        (
            _CIRCUIT_ID,
            Field("circuitRef", "circuit_ref", "string"),
            Field("name", "circuit_name", "string"),
            Field("location", "locality", "string"),
            Field("country", "country", "string"),
            Field("lat", "lat", "string"),
            Field("lng", "lng", "string"),
        ),
    ),
    "statuses": SourceLayout(
        "status.csv", (_STATUS_ID, Field("status", "status_text", "string"))
    ),
    "pit_stops": SourceLayout(
        "pit_stops.csv",
        (
            _RACE_ID,
            _DRIVER_ID,
            Field("stop", "stop_no", "int"),
            _LAP,
            _ELAPSED_MS,
            Field("duration", "duration_text", "string"),
        ),
    ),
    "lap_times": SourceLayout(
        "lap_times.csv",
        (
            _RACE_ID,
            _DRIVER_ID,
            _LAP,
            Field("position", "track_position", "int"),
            _ELAPSED_MS,
        ),
    ),
    "qualifying": SourceLayout(
        "qualifying.csv",
        (
            Field("qualifyId", "qualify_id", "bigint"),
            _RACE_ID,
            _DRIVER_ID,
            _CONSTRUCTOR_ID,
            Field("position", "qualifying_position", "int"),
            Field("q1", "q1", "string"),
            Field("q2", "q2", "string"),
            Field("q3", "q3", "string"),
        ),
    ),
    "constructor_results": SourceLayout(
        "constructor_results.csv",
        (
            Field("constructorResultsId", "constructor_result_id", "bigint"),
            _RACE_ID,
            _CONSTRUCTOR_ID,
            _POINTS,
        ),
    ),
    "driver_standings": SourceLayout(
        "driver_standings.csv",
        (
            Field("driverStandingsId", "standing_id", "bigint"),
            _RACE_ID,
            _DRIVER_ID,
            *_STANDING_FIELDS,
        ),
    ),
    "constructor_standings": SourceLayout(
        "constructor_standings.csv",
        (
            Field("constructorStandingsId", "standing_id", "bigint"),
            _RACE_ID,
            _CONSTRUCTOR_ID,
            *_STANDING_FIELDS,
        ),
    ),
    "seasons": SourceLayout(
        "seasons.csv", (Field("year", "year", "int"), Field("title", "title", "string"))
    ),
    "sprint_results": SourceLayout("sprint_results.csv", _RESULT_FIELDS),
}

# Schema of the feed of corrected and late-arriving results. Each update replaces the full row.
RESULT_UPDATES_SCHEMA = (
    "update_id bigint, issued_at timestamp_ntz, received_at timestamp_ntz, race_id bigint, "
    "driver_id bigint, constructor_id bigint, status_id bigint, grid int, position_order int, "
    "points decimal(5,2), laps int, elapsed_ms bigint"
)

SCHEMAS = {
    **{name: layout.schema for name, layout in LAYOUTS.items()},
    "result_updates": RESULT_UPDATES_SCHEMA,
    "race_divisions": "race_id bigint, division_id bigint",
}
