"""Independent DuckDB SQL reference implementations that define the expected result of each exact query.

Each file in ``sql`` contains one ``SELECT`` over the loan book's tables. Dependencies on other files are declared
in lines such as ``-- uses: silver_loans, gold_label_store``.
"""

from functools import cache
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_DEPENDENCY_PREFIX = "-- uses:"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(_SQL_DIR.glob("*.sql"))
    }


def names() -> list[str]:
    """Return the names of all SQL statements, including shared intermediate results."""
    return list(_load_sql_files())


def _resolve_dependencies(name: str) -> list[str]:
    declarations = [
        line.removeprefix(_DEPENDENCY_PREFIX)
        for line in _load_sql_files()[name].splitlines()
        if line.startswith(_DEPENDENCY_PREFIX)
    ]
    dependencies = " ".join(declarations).replace(",", " ").split()
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dependency in dependencies
                    for cte_name in _resolve_dependencies(dependency)
                ),
                name,
            ]
        )
    )


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for ``name`` that reads from views named after the loan book's tables."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
