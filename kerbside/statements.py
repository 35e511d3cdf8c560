"""Reference SQL that defines the expected result of each query.

Each ``.sql`` file is stored next to its query's implementation. It is written for DuckDB, favoring
clarity over scalability, and the tests compare the Spark job's output with its result. A ``$name``
placeholder references the statement in another file.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_statement_names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_files())


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` and expand its placeholders."""
    return expand_statements(_files()[name].read_text(encoding="utf-8"))


def expand_statements(sql: str) -> str:
    """Replace each ``$name`` placeholder in ``sql`` with the statement it references."""
    template = Template(sql)
    return template.substitute(
        {name: load_statement(name) for name in template.get_identifiers()}
    )
