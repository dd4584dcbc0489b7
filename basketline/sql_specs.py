"""Reference DuckDB SQL queries that the tests compare Spark job output against.

Each statement is a file in the ``sql`` directory next to its job. A first line such as
``-- uses: a, b`` declares dependencies on other files, which become CTEs of the same name.
"""

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.rglob("sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in files}


def _resolve_dependencies(name: str) -> list[str]:
    first_line = _load_statements()[name].partition("\n")[0]
    deps = (
        first_line.removeprefix(_USES_DIRECTIVE).split(",")
        if first_line.startswith(_USES_DIRECTIVE)
        else []
    )
    return [cte for dep in deps for cte in _resolve_dependencies(dep.strip())] + [name]


def list_spec_names() -> list[str]:
    """Return the names of all statements, including those used only as dependencies."""
    return sorted(_load_statements())


def build_sql_spec(name: str) -> str:
    """Build a self-contained query over views named after the input tables."""
    cte_names = dict.fromkeys(_resolve_dependencies(name))
    cte_definitions = ",\n".join(
        f"{cte} AS (\n{_load_statements()[cte]})" for cte in cte_names
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
