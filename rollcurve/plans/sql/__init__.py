"""Reference implementations of the named queries in plain DuckDB SQL.

The statements favour clarity over speed and are independent of the Spark implementation: they use
recursive CTEs where Spark uses folds, and joins where it uses bitmaps. Each reads the input tables by
name and declares the statements it depends on in a ``-- uses:`` directive. An entry ``a=b``
substitutes statement ``b`` for ``a`` in all subsequent statements.
"""

import re
from importlib.resources import files

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    return files(__name__).joinpath(f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build the complete SQL statement for ``name``, with its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str, override: str | None = None) -> None:
        if cte_name in ctes:
            return
        sql = (
            files(__name__)
            .joinpath(f"{override or cte_name}.sql")
            .read_text(encoding="utf-8")
        )
        for dependency in " ".join(_USES_DIRECTIVE_PATTERN.findall(sql)).split():
            add_cte(*dependency.split("="))
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
