"""Lookup of queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from forecourt.queries import history, models, pages, prices, store, streams, updates

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (store, updates, pages, prices, models, history, streams)
_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def all_queries() -> dict[str, Query]:
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def has_sql(name: str) -> bool:
    return name in _load_sql_statements()


def sql_for(name: str) -> str:
    """Build DuckDB SQL for the named query that depends only on the input tables.

    A statement may reference others by file name; these dependencies are prepended as CTEs.
    """
    statements, ctes = _load_sql_statements(), {}

    def add_cte(cte_name: str) -> None:
        for table in _TABLE_NAME_PATTERN.findall(statements[cte_name]):
            if table in statements and table not in ctes:
                add_cte(table)
        ctes[cte_name] = f"{cte_name} AS (\n{statements[cte_name]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for module in _QUERY_MODULES
        for file in files(module).iterdir()
        if file.name.endswith(".sql")
    }
