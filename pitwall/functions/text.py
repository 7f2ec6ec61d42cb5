"""String helpers for formatting names, detecting blank lines and parsing CSV fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Case-sensitive strings treated as null in source files.
NULL_TOKENS = (
    "",
    "\\N",
    "NA",
    "NULL",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "null",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The quantifiers are possessive, so a line of any length is matched without backtracking.
_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'
_FIELD_PATTERN = f'(?:{_QUOTED_FIELD_PATTERN}|[^",]*+)'
_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"


def full_name(forename: Column | str, surname: Column | str) -> Column:
    """Join the names with a space and trim surrounding Unicode whitespace. Never returns null."""
    return F.regexp_replace(
        F.concat_ws(" ", forename, surname), _OUTER_WHITESPACE_PATTERN, ""
    )


def has_content(line: Column) -> Column:
    """Check whether a line contains a non-whitespace character. Returns null for null input."""
    return line.rlike(r"(?U)\S")


def is_well_quoted(line: Column) -> Column:
    """Check RFC 4180 quoting: quotes enclose whole fields, and embedded quotes are doubled."""
    return ~line.contains('"') | line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Fields with malformed quoting are kept verbatim."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line),
        F.lit(rf",({_QUOTED_FIELD_PATTERN}(?=,|\z)|[^,]*+)"),
        1,
    )
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def null_if_token(field: Column) -> Column:
    """Replace values listed in ``NULL_TOKENS`` with null."""
    return F.when(~field.isin(*NULL_TOKENS), field)


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"') & field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"),
        F.replace(inner, F.lit('""'), F.lit('"')),
    ).otherwise(field)
