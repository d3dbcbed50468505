"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

These statements are written for clarity, using full-history windows and all-pairs joins, and share no code with
the Spark jobs. The tests compare the two implementations on small datasets.

Each file in ``sql/`` declares its dependencies in ``-- uses:`` lines. To run another statement against
tables that it defines itself, a file inlines that whole statement with a ``${name}`` placeholder.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def names() -> list[str]:
    """Return the sorted names of the available SQL statements."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def build_sql_statement(name: str) -> str:
    """Build a self-contained SQL statement, with all of its dependencies as common table expressions (CTEs)."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependency in (
            " ".join(re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE))
            .replace(",", " ")
            .split()
        ):
            add_cte(dependency)
        ctes.setdefault(
            cte_name,
            re.sub(r"\$\{(\w+)\}", lambda match: build_sql_statement(match[1]), sql),
        )

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
