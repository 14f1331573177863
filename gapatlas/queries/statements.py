"""Load the DuckDB reference statements in ``sql/``, which define the expected result of each query."""

from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"
_DEPENDENCY_PREFIX = "-- needs:"


def list_statement_names() -> list[str]:
    """Return the sorted names of all statements in ``sql/``."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load a statement with its dependencies inlined, so that it reads only from the input tables."""
    return prepend_dependencies(_read_sql_file(name))


def prepend_dependencies(sql: str) -> str:
    """Prepend the statements listed in a leading ``-- needs: ...`` line as CTEs of the same names."""
    ctes = {**_resolve_dependencies(sql), "answer": sql}
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM answer"


def _read_sql_file(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> dict[str, str]:
    first_line = sql.partition("\n")[0]
    ctes: dict[str, str] = {}
    for name in (
        first_line.removeprefix(_DEPENDENCY_PREFIX).split()
        if first_line.startswith(_DEPENDENCY_PREFIX)
        else ()
    ):
        ctes |= {
            **_resolve_dependencies(_read_sql_file(name)),
            name: _read_sql_file(name),
        }
    return ctes
