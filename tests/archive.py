"""Small test archives. All names and results are synthetic."""

from decimal import Decimal

from pitwall.operators.shaping import literal_table
from pitwall.sources.layouts import SCHEMAS
from pitwall.sources.raw import Sources

ANA, BEN, CAI, NOBODY = 10, 20, 30, 99
RED, BLUE = 1, 2
FINISHED = 1
LAPPED = 2
ENGINE = 3
COLLISION = 4
RADIATOR = 5
STATUSES = ["Finished", "+1 Lap", "Engine", "Collision", "Radiator"]

RESULT_COLUMNS = (
    "result_id race_id driver_id constructor_id grid position_order points status_id"
)
UPDATE_COLUMNS = RESULT_COLUMNS.replace("result_id", "update_id")

# Result 9 duplicates the key of result 8; result 10 has an unknown driver. Ana misses race 103.
SEASON_RESULTS = [
    (1, 101, ANA, RED, 1, 1, 25, FINISHED),
    (2, 101, BEN, RED, 3, 2, 18, LAPPED),
    (3, 101, CAI, BLUE, 2, 3, 0, ENGINE),
    (4, 102, ANA, RED, 2, 2, 18, FINISHED),
    (5, 102, BEN, RED, 0, 1, 25, FINISHED),
    (6, 102, CAI, BLUE, 1, 3, 15, FINISHED),
    (7, 103, BEN, RED, 1, 2, None, COLLISION),
    (8, 103, CAI, BLUE, 2, 1, 12.5, FINISHED),
    (9, 103, CAI, BLUE, 4, 3, 1, FINISHED),
    (10, 103, NOBODY, BLUE, 3, 4, 0, FINISHED),
]


def table(spark, name, columns, values):
    """Build a raw table from values for a subset of its columns, filling the rest with nulls."""
    fields = [field.split() for field in SCHEMAS[name].split(", ")]

    def cast_value(value, dtype):
        return (
            Decimal(f"{value:.2f}")
            if value is not None and "decimal" in dtype
            else value
        )

    records = [dict(zip(columns.split(), row, strict=True)) for row in values]
    full_rows = [
        [cast_value(row.get(column), dtype) for column, dtype in fields]
        for row in records
    ]
    return literal_table(spark, full_rows, SCHEMAS[name])


def make_small_season(spark):
    """Build sources for a 2023 season with three races, three drivers and two teams."""
    tables = {
        "drivers": (
            "driver_id forename surname dob",
            [
                (ANA, "Ana", "Aro", "1996-02-29"),
                (BEN, "Ben", "Bö", "1990-06-01"),
                (CAI, None, "Cai", "unknown"),
            ],
        ),
        "constructors": (
            "constructor_id constructor_name",
            [(RED, "Red"), (BLUE, "Blue")],
        ),
        "circuits": (
            "circuit_id circuit_name country lat lng",
            [(7, "Ring", "X", "1.5", "2,5")],
        ),
        "races": (
            "race_id race_year race_round circuit_id race_name race_date",
            [
                (101, 2023, 1, 7, "One", "2023-02-28"),
                (102, 2023, 2, 7, "Two", "2023-06-01"),
                (103, 2023, 3, 7, "Three", "2023-09-03"),
            ],
        ),
        "statuses": ("status_id status_text", list(enumerate(STATUSES, start=1))),
        "results": (RESULT_COLUMNS, SEASON_RESULTS),
        "pit_stops": (
            "race_id driver_id stop_no lap",
            [(101, ANA, 1, 10), (101, ANA, 1, 10), (102, BEN, 1, 20), (103, ANA, 1, 5)],
        ),
        "constructor_results": (
            "constructor_result_id race_id constructor_id",
            [(1, 101, RED)],
        ),
    }
    return _make_sources(spark, tables)


def make_sources_for_results(
    spark, results, year_of=lambda race: 2023, circuit_of=lambda race: 1
):
    """Build sources in which every foreign key in ``results`` has a matching row."""
    races, drivers, teams = ({row[column] for row in results} for column in (1, 2, 3))
    tables = {
        "drivers": (
            "driver_id surname",
            [(driver, f"D{driver}") for driver in drivers],
        ),
        "constructors": (
            "constructor_id constructor_name",
            [(team, f"T{team}") for team in teams],
        ),
        "circuits": (
            "circuit_id",
            [(circuit,) for circuit in set(map(circuit_of, races))],
        ),
        "races": (
            "race_id race_year race_round circuit_id",
            [(race, year_of(race), 1, circuit_of(race)) for race in races],
        ),
        "statuses": ("status_id status_text", list(enumerate(STATUSES, start=1))),
        "results": (f"{RESULT_COLUMNS} laps", [(*row, 60) for row in results]),
    }
    return _make_sources(spark, tables)


def write_files(root, files):
    """Write files under ``root`` from a mapping of relative paths to text contents."""
    for name, text in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(root)


def _make_sources(spark, tables):
    return Sources(
        spark, {name: table(spark, name, *spec) for name, spec in tables.items()}.get
    )
