"""DuckDB SQL reference implementations that specify the results of the exact corpus queries.

The queries compare words directly and are independent of the algorithms used in the Spark code.
"""

from importlib.resources import files


def load_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
