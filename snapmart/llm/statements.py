"""DuckDB reference queries for the corpus jobs that can be expressed in plain SQL."""

from importlib.resources import files


def statement(name: str) -> str:
    """Load the named SQL statement, which queries views named after the input tables."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
