"""Reference DuckDB SQL definitions of the queries, used as an independent check on the Spark code.

A `.sql` file may select from the datasets and from the definitions listed on its `-- uses:` line.
An `a as b` entry substitutes definition `a` for dataset `b` in subsequent definitions.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether the named query has a SQL definition."""
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Build a single SQL statement for the named query over the datasets, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                source, _, alias = dependency.partition(" as ")
                add_cte(source)
                if alias:
                    ctes[alias] = f"SELECT * FROM {source}\n"
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"
