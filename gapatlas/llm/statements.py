"""Load the DuckDB statements in ``sql/``: simple reference implementations of queries or parts of them."""

from importlib import resources


def get_sql_statement(name: str) -> str:
    """Return the named SQL statement, a self-contained query over the corpus tables."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
