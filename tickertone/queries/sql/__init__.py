"""Independent reference implementations of the queries, written in DuckDB SQL over the input tables.

Each file is named after the result it computes and may reference another file's result by that name. The tests
compare the Spark queries against these statements.
"""

import re
from functools import cache
from importlib.resources import files


@cache
def _load_sql_files() -> dict[str, str]:
    sql_files = (
        file for file in files(__name__).iterdir() if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def list_query_names() -> set[str]:
    """Return the names of the reference SQL queries."""
    return set(_load_sql_files())


def statement(name: str) -> str:
    """Build a self-contained SQL statement for the named query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in dict.fromkeys(_steps(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _steps(name: str) -> list[str]:
    deps = [
        table
        for table in re.findall(r"(?:FROM|JOIN)\s+(\w+)", _load_sql_files()[name])
        if table in _load_sql_files()
    ]
    return [cte_name for table in deps for cte_name in _steps(table)] + [name]
