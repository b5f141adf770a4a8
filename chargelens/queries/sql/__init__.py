"""What the queries return, stated a second time in DuckDB SQL, to test them against.

Each ``<name>.sql`` is one SELECT over the input tables. It may select from other files by their names.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__name__)
_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def names() -> list[str]:
    """The names of all statements: those of queries, and of the steps that several of them share."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """A self-contained statement: the file's SELECT, with every file that it draws on as a CTE."""
    known, bodies = set(names()), {}

    def include(name: str) -> None:
        body = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
        for used in _RELATION_PATTERN.findall(body):
            if used in known and used not in bodies:
                include(used)
        bodies[name] = body

    include(name)
    steps = ",\n".join(f"{step} AS (\n{body})" for step, body in bodies.items())
    return f"WITH {steps}\nSELECT * FROM {name}"
