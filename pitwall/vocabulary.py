"""Formula 1 labels and business rules. Labels are stored in the warehouse and must not change."""

from typing import NamedTuple

# Technical eras, oldest first.
ERAS = (
    "Aspiracion natural 1950-66",
    "Era DFV 1967-76",
    "Era turbo 1977-88",
    "NA moderno 1989-2005",
    "Era V8 2006-13",
    "Era hibrida 2014+",
)
# The last year of each era except the current one.
ERA_LAST_YEARS = (1966, 1976, 1988, 2005, 2013)
# Default era for all teams when the constructor results source is missing.
UNKNOWN_ERA = "Desconocido"

# Default dashboard era filters: unfiltered, plus one per era.
ERA_SELECTIONS = {"all": (), **{era: (era,) for era in ERAS}}

# Pit stops were first recorded in this season.
FIRST_PIT_STOP_SEASON = 1994
# Strategy labels for one, two, three and four or more stops, and for no recorded stop.
STOP_STRATEGIES = ("1 parada", "2 paradas", "3 paradas", "4+ paradas")
NO_STRATEGY = "Sin dato"

# Points by finishing position, keyed by the year each system was introduced.
POINTS_SYSTEMS = {
    1950: (8, 6, 4, 3, 2),
    1960: (9, 6, 4, 3, 2, 1),
    1991: (10, 6, 4, 3, 2, 1),
    2003: (10, 8, 6, 5, 4, 3, 2, 1),
    2010: (25, 18, 15, 12, 10, 8, 6, 4, 2, 1),
}

# Result status categories.
FINISHED = "Finalizado"
MECHANICAL = "Abandono mecanico"
ACCIDENT = "Accidente"
DISQUALIFIED = "Descalificado"
OTHER = "Otro"


class TextRule(NamedTuple):
    """Assigns ``label`` to text matching any condition. Only ``keywords`` are case-insensitive."""

    label: str
    equals: tuple[str, ...] = ()
    contains: tuple[str, ...] = ()
    keywords: tuple[str, ...] = ()


# Rules mapping status text to a category. The first matching rule applies.
STATUS_RULES = (
    TextRule(FINISHED, equals=("Finished",), contains=("+", "Lap")),
    TextRule(
        MECHANICAL,
        keywords=(
            "engine",
            "gearbox",
            "transmission",
            "clutch",
            "hydraulics",
            "electrical",
            "brakes",
            "suspension",
            "overheating",
            "mechanical",
            "turbo",
            "ers",
            "battery",
            "tyre",
            "puncture",
            "wheel",
            "driveshaft",
            "steering",
            "power unit",
            "pneumatics",
            "oil pressure",
        ),
    ),
    TextRule(ACCIDENT, keywords=("accident", "collision", "spun off")),
    TextRule(
        DISQUALIFIED,
        keywords=(
            "disqualified",
            "excluded",
            "not classified",
            "did not qualify",
            "107% rule",
            "underweight",
        ),
    ),
)

# Keywords that the extended rules add to each category.
EXTRA_STATUS_KEYWORDS = {
    MECHANICAL: (
        "radiator",
        "differential",
        "water pressure",
        "fuel pressure",
        "oil leak",
        "water leak",
        "fuel leak",
        "throttle",
        "alternator",
        "exhaust",
        "heat shield fire",
        "wheel rim",
        "cv joint",
    ),
    ACCIDENT: ("safety concerns",),
    DISQUALIFIED: ("did not prequalify",),
}

EXTENDED_STATUS_RULES = tuple(
    rule._replace(keywords=rule.keywords + EXTRA_STATUS_KEYWORDS.get(rule.label, ()))
    for rule in STATUS_RULES
)
