"""Reference SQL defining each job's expected output, used as documentation and in tests.

The statements live in the ``sql`` folder next to the jobs and run on DuckDB, against views
named after the source tables. They favor clear correctness over performance.
"""

from importlib.resources import files
from string import Template

_SQL_DIRS = (files("snapmart.jobs") / "sql", files("snapmart.streaming") / "sql")


def has_statement(name: str) -> bool:
    """Return whether ``name`` has reference SQL. Samples, estimates and models are too inexact."""
    return any((folder / f"{name}.sql").is_file() for folder in _SQL_DIRS)


def statement(name: str) -> str:
    """Load a SQL statement, recursively expanding each ``${other}`` to the statement it names."""
    for folder in _SQL_DIRS:
        if (file := folder / f"{name}.sql").is_file():
            template = Template(file.read_text(encoding="utf-8"))
            return template.substitute(
                {ref: statement(ref) for ref in template.get_identifiers()}
            )
    raise KeyError(f"There is no statement named {name}.")
