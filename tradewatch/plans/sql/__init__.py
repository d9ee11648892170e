"""DuckDB reference SQL for the named queries. Tests compare each query's output against it.

The SQL favours readability over performance and reads from views named after the input tables. A
file may begin with `-- uses: a, b` to include other files as common table expressions (CTEs).
"""

import re
from importlib.resources import files

_MACROS = {
    # Parse a decimal string as a double; NULL if it is malformed or not finite.
    "number": (
        r"CASE WHEN regexp_full_match(\1,"
        r" ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')"
        r" AND isfinite(TRY_CAST(trim(\1) AS DOUBLE)) THEN TRY_CAST(trim(\1) AS DOUBLE) END"
    ),
    # Convert to a naive UTC timestamp, so date functions ignore the session time zone.
    "utc": r"make_timestamp(epoch_us(\1))",
    # Convert a naive UTC timestamp back to a timestamp with time zone.
    "instant": r"make_timestamptz(epoch_us(\1))",
}


def has_sql(name: str) -> bool:
    """Return whether `name` has reference SQL. Model-fitting and approximate queries have none."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def _load_sql_body(name: str) -> str:
    body = files(__name__).joinpath(f"{name}.sql").read_text()
    for macro, expansion in _MACROS.items():
        body = re.sub(rf"@{macro}\(([\w.\"]+)\)", expansion, body)
    return body


def _resolve_dependencies(name: str) -> list[str]:
    header = re.match(r"-- uses: (.*)", _load_sql_body(name))
    direct_deps = header[1].split(", ") if header else []
    return list(
        dict.fromkeys(
            cte for dep in direct_deps for cte in (*_resolve_dependencies(dep), dep)
        )
    )


def duckdb_sql(name: str) -> str:
    """Build the full SQL statement for the query `name`, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_load_sql_body(dep)})" for dep in _resolve_dependencies(name)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_load_sql_body(name)})"
        if ctes
        else _load_sql_body(name)
    )
