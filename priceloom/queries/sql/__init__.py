"""Independent DuckDB SQL reference implementations of the queries with exact results, over the input tables.

Each file holds one query. A `-- uses: a, b` comment line makes the queries in files a and b available as CTEs.
"""

import re
from importlib.resources import files


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()


def _resolve_dependencies(name: str) -> list[str]:
    dependencies = re.findall(
        r"\w+", " ".join(re.findall(r"^-- uses: (.*)$", _read_sql(name), re.MULTILINE))
    )
    return [
        *dict.fromkeys(
            cte
            for dependency in dependencies
            for cte in _resolve_dependencies(dependency)
        ),
        name,
    ]


def duckdb_sql(name: str) -> str:
    """Return the query in file `name` as a self-contained statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_read_sql(cte)}\n)" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
