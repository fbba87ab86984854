"""Reference queries in plain DuckDB SQL, used to independently validate the Spark jobs.

Each statement is stored in `<package>/sql/<query>.sql`, next to the query's code, and may use the
shared CTEs in `crosscheck.sql`. It reads the archive tables through views of the same name.
"""

from __future__ import annotations

from importlib.resources import files


def with_ctes(query: str) -> str:
    """Wrap `query` in a statement that defines the shared CTEs."""
    ctes = files("stackroom").joinpath("crosscheck.sql").read_text("utf-8")
    return f"{ctes}SELECT * FROM (\n{query})"


def build_statements() -> dict[str, str]:
    """Return the complete SQL statements, keyed by query name."""
    sql_dirs = (
        package.joinpath("sql")
        for package in files("stackroom").iterdir()
        if package.is_dir()
    )
    return {
        file.name.removesuffix(".sql"): with_ctes(file.read_text("utf-8"))
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }
