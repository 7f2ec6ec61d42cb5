"""Plain DuckDB statements of what the queries return, as an independent check on them.

They lie in the ``sql`` folder of each package and read the raw tables as views. A statement can use
others as tables by naming them in a comment line: ``-- uses: facts, some_file as some_table``.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def statement(name: str) -> str:
    """The self-contained statement of the file ``<name>.sql``."""
    return prepend_dependency_ctes(_read(name))


def prepend_dependency_ctes(sql: str) -> str:
    """A statement, preceded by all that it uses, directly or not, as common table expressions."""
    used: dict[str, str] = {}

    def gather(text: str) -> None:
        for line in _USES_PATTERN.findall(text):
            for entry in line.split(", "):
                file, _, alias = entry.partition(" as ")
                if (alias or file) not in used:
                    gather(_read(file))
                    used[alias or file] = _read(file)

    gather(sql)
    tables = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in used.items()
    )
    return f"WITH {tables}\nSELECT * FROM (\n{sql})" if used else sql


@cache
def _read(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")
